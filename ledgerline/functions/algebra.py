"""Linear algebra and lag polynomials on array columns, as SQL text for ``selectExpr`` and ``F.expr``.

A regression is one table of cross-products, the target as its last row and column. Sweeping the table
on some regressors (Goodnight 1979) leaves their coefficients, the inverse of their cross-products and
the residual sum of squares in place, so that many regressions can be solved from one table.

Arguments are SQL text as well. Every function names its lambda variables differently, so that they can be
put into each other. They stay shallow, as the analyzer's work doubles with every level or two of
lambdas; callers give each step a projection of its own (:func:`staged`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame

# A regressor counts as a combination of the others when this share of it, or less, is left over.
SINGULAR = "1e-11D"


def staged(df: DataFrame, keep: list[str], **columns: str) -> DataFrame:
    """``df`` with only the columns ``keep`` and new ``columns``, each computed once per row.

    A one-row generator stands between the steps; without it, the optimizer would copy an expression into
    every lambda that reads it. Columns in ``keep`` pass unchanged, and with them the partitioning.
    """
    fields = ", ".join(f"{text} AS {name}" for name, text in columns.items())
    return df.selectExpr(*[f"`{c}`" for c in keep], f"inline_outer(array(struct({fields})))")


def numbers(first: object, last: object) -> str:
    """Whole numbers from ``first`` to ``last``; none when ``last`` is smaller."""
    return f"slice(sequence({first}, greatest({first}, {last})), 1, greatest({last} - {first} + 1, 0))"


def zeros(n: object) -> str:
    return f"array_repeat(0D, {n})"


def total(values: str) -> str:
    return f"aggregate({values}, 0D, (sum_, add_) -> sum_ + add_)"


def dot(a: str, b: str) -> str:
    return total(f"zip_with({a}, {b}, (left_, right_) -> left_ * right_)")


def last(values: str) -> str:
    return f"element_at({values}, -1)"


def at(table: str, i: object, j: object) -> str:
    return f"get(get({table}, {i}), {j})"


def lagged(values: str, k: object) -> str:
    """Values moved back by ``k`` places, with zeros in front; the length stays."""
    return f"concat({zeros(f'least({k}, size({values}))')}, slice({values}, 1, greatest(size({values}) - {k}, 0)))"


def step_difference(values: str, lag: object = 1) -> str:
    """Values less those ``lag`` places before; the first ``lag`` drop out."""
    n = f"greatest(size({values}) - {lag}, 0)"
    return f"zip_with(slice({values}, 1 + {lag}, {n}), slice({values}, 1, {n}), (new_, old_) -> new_ - old_)"


# ---------------------------------------------------------------- regression

def cross_products(columns: str) -> str:
    """Table of the products of all pairs of columns."""
    return f"transform({columns}, one_ -> transform({columns}, two_ -> {dot('one_', 'two_')}))"


def solve(table: str, regressors: str) -> str:
    """``table`` swept on all ``regressors`` (0-based places). One that those before it explain is left out."""
    d = at("acc_", "k_", "k_")
    entry = (
        f"case when i_ = k_ then if(j_ = k_, 1D, x_) / {d} when j_ = k_ then -x_ / {d}"
        f" else x_ - {at('acc_', 'i_', 'k_')} * {at('acc_', 'k_', 'j_')} / {d} end"
    )
    swept = f"transform(acc_, (row_, i_) -> transform(row_, (x_, j_) -> {entry}))"
    return f"aggregate({regressors}, {table}, (acc_, k_) -> if({d} > {SINGULAR} * {at(table, 'k_', 'k_')}, {swept}, acc_))"


def is_used(swept: str, table: str, i: object) -> str:
    """Whether regressor ``i`` is in: an inverse has at least 1/x where the cross-products have x; what was left out
    keeps next to nothing."""
    return f"{at(swept, i, i)} * {at(table, i, i)} > 0.5D"


def coefficients(swept: str, table: str) -> str:
    """Coefficients of a solved table; 0 for regressors that others explain."""
    value = f"if({is_used(swept, table, 'c_')}, {last(f'get({swept}, c_)')}, 0D)"
    return f"transform({numbers(0, f'size({table}) - 2')}, c_ -> {value})"


def unit_errors(swept: str, table: str) -> str:
    """Standard errors of the coefficients for a residual variance of 1; NULL for regressors left out."""
    return f"transform({numbers(0, f'size({table}) - 2')}, c_ -> if({is_used(swept, table, 'c_')}, sqrt({at(swept, 'c_', 'c_')}), null))"


def eliminate(table: str, size: str) -> str:
    """The cross-products of what the first regressor does not explain, without that regressor.

    ``size`` is its product with itself before anything was taken out; if next to none of it is left, it
    explains nothing more.
    """
    d, rest = at(table, 0, 0), f"slice({table}, 2, size({table}))"
    taken = f"transform(slice(row_, 2, size(row_)), (x_, j_) -> x_ - get(row_, 0) * {at(table, 0, 'j_ + 1')} / {d})"
    return f"if({d} > {SINGULAR} * {size}, transform({rest}, row_ -> {taken}), transform({rest}, row_ -> slice(row_, 2, size(row_))))"


# ---------------------------------------------------------------- lag polynomials

def product(a: str, b: str) -> str:
    """Coefficients of the product of two polynomials, lowest power first."""
    term = f"transform({a}, (x_, i_) -> x_ * coalesce(get({b}, k_ - i_), 0D))"
    return f"transform({numbers(0, f'size({a}) + size({b}) - 2')}, k_ -> {total(term)})"


def lag_polynomial(coefficients: str, step: object) -> str:
    """1 - c1·B^step - c2·B^(2·step) … as an array."""
    return f"concat(array(1D), flatten(transform({coefficients}, c_ -> concat({zeros(f'{step} - 1')}, array(-c_)))))"


def apply_lags(values: str, coefficients: str, step: object) -> str:
    """``lag_polynomial`` applied to a series; what came before it counts as 0."""
    steps = f"transform({coefficients}, (c_, i_) -> struct(c_ as c, (i_ + 1) * {step} as lag))"
    return f"aggregate({steps}, {values}, (acc_, s_) -> zip_with(acc_, {lagged(values, 's_.lag')}, (a_, b_) -> a_ - s_.c * b_))"


def undo_lags(values: str, coefficients: str, step: object) -> str:
    """The series from which ``apply_lags`` with these coefficients makes ``values``."""
    terms = f"transform({coefficients}, (c_, i_) -> c_ * coalesce(get(past_, size(past_) - (i_ + 1) * {step}), 0D))"
    undone = f"aggregate({values}, cast(array() as array<double>), (past_, v_) -> concat(past_, array(v_ + {total(terms)})))"
    return f"if(size({coefficients}) = 0, {values}, {undone})"


def is_stable(coefficients: str) -> str:
    """Whether an autoregression with these coefficients is stationary: all its partial autocorrelations, from
    the Durbin-Levinson recursion run backwards, lie between -1 and 1."""
    r, rest = last("c_"), "slice(c_, 1, size(c_) - 1)"
    lower = f"zip_with({rest}, reverse({rest}), (a_, b_) -> (a_ + {r} * b_) / (1D - {r} * {r}))"
    # An array with a NULL marks a failure, and stays.
    return f"aggregate({coefficients}, {coefficients}, (c_, _) -> if(abs({r}) < 0.9999D, {lower}, array(cast(null as double))), c_ -> size(c_) = 0)"


# How far the roots are moved, at first a little.
_SHRINK = "array(1D, 0.99D, 0.97D, 0.94D, 0.9D, 0.8D, 0.65D, 0.45D, 0.2D, 0D)"


def stabilised(coefficients: str) -> str:
    """The coefficients, with their roots moved outwards as far as stationarity needs."""
    scaled = f"transform({_SHRINK}, f_ -> transform({coefficients}, (x_, i_) -> x_ * pow(f_, i_ + 1)))"
    return f"get(filter({scaled}, try_ -> {is_stable('try_')}), 0)"


def autoregression(correlations: str, order: object) -> str:
    """Coefficients of an autoregression of ``order`` from autocorrelations (first: lag 0), by the Durbin-Levinson recursion."""
    r = correlations
    past = f"slice({r}, 2, k_ - 1)"
    partial = f"try_divide(get({r}, k_) - {dot('phi_', f'reverse({past})')}, 1D - {dot('phi_', past)})"
    longer = "concat(zip_with(phi_, reverse(phi_), (a_, b_) -> a_ - own_ * b_), array(own_))"
    return f"aggregate({numbers(1, order)}, cast(array() as array<double>), (phi_, k_) -> get(transform(array(coalesce({partial}, 0D)), own_ -> {longer}), 0))"
