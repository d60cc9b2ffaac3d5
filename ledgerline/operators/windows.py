"""Per-series positional operators: splits, differences, previous-month and rolling-origin baselines.

They work on packed series (``first_month``, dense ``values``), where a row
position is an array index, so no operator here shuffles: the arrays are
sliced and transformed in the JVM, and exploding keeps the key partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.prepare import FIRST, IDX, N, VALUES, unpack_series
from ledgerline.spec import DEFAULT_SPEC, SeriesSpec


def train_count(n: Column, ratio: float) -> Column:
    """``floor(n * ratio)`` with both sides doubles, as in Python."""
    return F.floor(n.cast("double") * F.lit(float(ratio))).cast("int")


def array_sum(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x)


def array_mean(arr: Column) -> Column:
    return F.when(F.size(arr) > 0, array_sum(arr) / F.size(arr))


def with_split(packed: DataFrame, ratio: float = 0.9) -> DataFrame:
    """Add ``train_n`` = floor(n·ratio), the count of leading training rows of each series."""
    return packed.withColumn("train_n", train_count(F.size(VALUES), ratio))


def train_test_split(packed: DataFrame, spec: SeriesSpec = DEFAULT_SPEC, ratio: float = 0.9) -> DataFrame:
    """Long panel with ``Split`` 'train' for the first floor(n·ratio) rows of each series, else 'test'."""
    long = unpack_series(with_split(packed, ratio), spec, keep=("train_n",))
    split = F.when(F.col(IDX) < F.col("train_n"), F.lit("train")).otherwise(F.lit("test"))
    return long.select(*spec.keys, spec.time, spec.value, split.alias("Split"))


def training_request(packed: DataFrame, ratio: float = 0.9) -> DataFrame:
    """Backtest request per series: training values and a horizon covering the holdout rows.

    Columns: keys, ``first_month``, ``values`` (the training rows), ``start_month``
    (the month after the last training row) and ``months`` (the holdout length).
    """
    p = with_split(packed, ratio)
    return p.select(
        *[c for c in packed.columns if c not in (FIRST, VALUES)],
        FIRST,
        F.slice(F.col(VALUES), 1, F.col("train_n")).alias(VALUES),
        F.add_months(F.col(FIRST), F.col("train_n")).alias("start_month"),
        (F.size(VALUES) - F.col("train_n")).cast("int").alias("months"),
    )


def holdout_rows(packed: DataFrame, spec: SeriesSpec = DEFAULT_SPEC, ratio: float = 0.9) -> DataFrame:
    """The holdout part of each series in long form: keys, month, actual."""
    long = unpack_series(with_split(packed, ratio), spec, keep=("train_n",))
    return long.where(F.col(IDX) >= F.col("train_n")).select(*spec.keys, spec.time, spec.value)


def lag_difference(values: Column, lag: int = 1) -> Column:
    """One lag-``lag`` difference of an array column; the first ``lag`` entries drop out."""
    length = F.greatest(F.size(values) - lag, F.lit(0))
    return F.zip_with(F.slice(values, lag + 1, length), F.slice(values, 1, length), lambda a, b: a - b)


def difference_values(values: Column, lag: int = 1, order: int = 1) -> Column:
    """Array of ``order``-times lag-``lag`` differences, as one expression.

    Meant for ``order`` 1; for more passes use :func:`differenced`, which gives
    each pass its own projection so no pass is evaluated again per element.
    """
    out = values
    for _ in range(order):
        out = lag_difference(out, lag)
    return out


def differenced(packed: DataFrame, lag: int = 1, order: int = 1, column: str = VALUES) -> DataFrame:
    """``packed`` with ``column`` replaced by its ``order``-times lag-``lag`` differences."""
    out = packed
    for _ in range(order):
        out = out.withColumn(column, lag_difference(F.col(column), lag))
    return out


def difference(packed: DataFrame, spec: SeriesSpec = DEFAULT_SPEC, lag: int = 1, order: int = 1) -> DataFrame:
    """Per series, differences at ``lag`` applied ``order`` times; the leading rows drop out.

    Each surviving row keeps its own month, so row ``i`` of the result is the
    month ``first_month + lag·order + i``.
    """
    diffed = differenced(packed.select(*spec.keys, FIRST, VALUES), lag, order).withColumn(
        FIRST, F.add_months(F.col(FIRST), F.lit(lag * order))
    )
    long = unpack_series(diffed, spec).drop(IDX, N)
    return long.select(
        F.lit(lag).alias("Lag"), F.lit(order).alias("Order"), *spec.keys, spec.time,
        F.col(spec.value).alias("Value"),
    )


def running_sum(arr: Column) -> Column:
    """Inclusive prefix sums of an array."""
    return F.slice(
        F.aggregate(
            arr,
            F.array(F.lit(0.0)),
            lambda acc, x: F.concat(acc, F.array(F.element_at(acc, -1) + x)),
        ),
        2,
        F.size(arr),
    )


def undifference(diffs: Column, anchor: Column) -> Column:
    """Levels from first differences: the anchor plus the running sum of the differences."""
    return F.transform(running_sum(diffs), lambda s: anchor + s)


def previous_month_forecast(packed: DataFrame, spec: SeriesSpec = DEFAULT_SPEC, ratio: float = 0.9) -> DataFrame:
    """Each test row predicted by the actual of the row before it (which may be a test row too).

    The baseline sees holdout actuals that the models do not.
    """
    long = unpack_series(with_split(packed, ratio), spec, keep=("train_n", VALUES))
    prev = F.when(F.col(IDX) > 0, F.get(F.col(VALUES), F.col(IDX) - 1))
    return long.where(F.col(IDX) >= F.col("train_n")).select(
        *spec.keys, spec.time, spec.value, prev.alias("Forecast")
    )


def rolling_origin(idx: Column, train_n: Column, window: int) -> Column:
    """The origin (count of rows before the block) of a test row at 0-based position ``idx``."""
    w = max(int(window), 1)
    return train_n + F.floor((idx - train_n) / F.lit(w)).cast("int") * F.lit(w)


def rolling_forecast(
    packed: DataFrame,
    spec: SeriesSpec = DEFAULT_SPEC,
    ratio: float = 0.9,
    window: int = 2,
    method: str = "mean",
) -> DataFrame:
    """Rolling-origin baseline: the origin steps ``window`` rows at a time from the train count.

    Each block is predicted by the mean of all rows before its origin
    (``method='mean'``) or by the last of them (``'last'``). A window below 1
    counts as 1; the last block is cut at the end of the series.
    """
    long = unpack_series(with_split(packed, ratio), spec, keep=("train_n", VALUES))
    origin = rolling_origin(F.col(IDX), F.col("train_n"), window)
    history = F.slice(F.col(VALUES), 1, origin)
    if method == "mean":
        fc = F.when(origin > 0, array_mean(history))
    elif method == "last":
        fc = F.when(origin > 0, F.get(F.col(VALUES), origin - 1))
    else:
        raise ValueError(f"unknown rolling method {method!r}")
    return long.where(F.col(IDX) >= F.col("train_n")).select(
        *spec.keys, spec.time, spec.value, fc.alias("Forecast")
    )
