"""Normal and chi-squared probabilities as SQL text, evaluated in the JVM."""

from __future__ import annotations

# Wichura (1988), algorithm AS 241: numerators and denominators of rational approximations to normal quantiles, highest
# power first. The first pair is for probabilities within 0.425 of a half, the second for those beyond.
CENTRAL = (
    (2509.0809287301226727, 33430.575583588128105, 67265.770927008700853, 45921.953931549871457,
     13731.693765509461125, 1971.5909503065514427, 133.14166789178437745, 3.387132872796366608),
    (5226.495278852854561, 28729.085735721942674, 39307.89580009271061, 21213.794301586595867,
     5394.1960214247511077, 687.1870074920579083, 42.313330701600911252, 1.0),
)
TAIL = (
    (7.7454501427834140764e-4, 0.0227238449892691845833, 0.24178072517745061177, 1.27045825245236838258,
     3.64784832476320460504, 5.7694972214606914055, 4.6303378461565452959, 1.42343711074968357734),
    (1.05075007164441684324e-9, 5.475938084995344946e-4, 0.0151986665636164571966, 0.14810397642748007459,
     0.68976733498510000455, 1.6763848301838038494, 2.05319162663775882187, 1.0),
)


def _polynomial(coefficients: tuple[float, ...], x: str) -> str:
    text = f"{coefficients[0]!r}D"
    for c in coefficients[1:]:
        text = f"({text} * {x} + {c!r}D)"
    return text


def normal_quantile(p: str) -> str:
    """The value that a standard normal variable stays below with probability ``p``, for ``p`` from 1e-11 to 1 - 1e-11."""
    near, far = f"(0.180625D - ({p} - 0.5D) * ({p} - 0.5D))", f"(sqrt(-ln(least({p}, 1D - {p}))) - 1.6D)"
    central = f"({p} - 0.5D) * {_polynomial(CENTRAL[0], near)} / {_polynomial(CENTRAL[1], near)}"
    tail = f"sign({p} - 0.5D) * {_polynomial(TAIL[0], far)} / {_polynomial(TAIL[1], far)}"
    return f"if(abs({p} - 0.5D) <= 0.425D, {central}, {tail})"


def normal_upper_tail(z: str) -> str:
    """Probability that a standard normal variable exceeds ``z`` >= 0: a power series up to 3, a continued fraction beyond."""
    density = f"exp(-{z} * {z} / 2D) / sqrt(2D * pi())"
    step = f"struct(acc.term * {z} * {z} / (2 * k + 1) as term, acc.sum + acc.term * {z} * {z} / (2 * k + 1) as sum)"
    series = f"0.5D - {density} * aggregate(sequence(1, 60), struct({z} as term, {z} as sum), (acc, k) -> {step}, acc -> acc.sum)"
    fraction = f"{density} / aggregate(sequence(80, 1), {z}, (f, k) -> {z} + k / f)"
    return f"if({z} < 3D, {series}, {fraction})"


def chi_squared_upper_tail(x: str, df: str) -> str:
    """Probability that a chi-squared variable with ``df`` (whole number) degrees of freedom exceeds ``x`` >= 0.

    Closed forms: a Poisson sum for even ``df``; a normal tail and a similar sum for odd ones.
    """
    # Terms (x/2)^(k/2 - 1) / Gamma(k/2) for k = 4, 6, … or 3, 5, …, each from the one before.
    step = f"struct(acc.term * {x} / k as term, acc.sum + acc.term * {x} / k as sum)"
    more = f"slice(sequence(2, {df} + 2, 2), 1, cast(({df} - 1) / 2 as int))"
    even = f"aggregate({more}, struct(1D as term, 1D as sum), (acc, k) -> {step}, acc -> acc.sum)"
    more = f"slice(sequence(3, {df} + 3, 2), 1, greatest(cast(({df} - 3) / 2 as int), 0))"
    first = f"sqrt(2D * {x} / pi())"
    odd = f"if({df} = 1, 0D, aggregate({more}, struct({first} as term, {first} as sum), (acc, k) -> {step}, acc -> acc.sum))"
    return f"if({df} % 2 = 0, exp(-{x} / 2D) * {even}, 2D * {normal_upper_tail(f'sqrt({x})')} + exp(-{x} / 2D) * {odd})"
