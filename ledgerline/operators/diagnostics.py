"""Series diagnostics for every series at once.

All of them are array expressions on packed series, evaluated in the JVM, but for the seasonal-trend
decomposition, which runs as a NumPy kernel on the executors, one row in and one row out per series.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions import stl as STL
from ledgerline.functions.distributions import chi_squared_upper_tail, normal_quantile
from ledgerline.operators.arima import residuals
from ledgerline.operators.prepare import FIRST, VALUES, materialized
from ledgerline.operators.series_jobs import key_fields, map_packed, spread_series
from ledgerline.operators.unit_root import dickey_fuller
from ledgerline.operators.windows import array_sum, lag_difference
from ledgerline.spec import DEFAULT_SPEC, SeriesSpec

# 95% two-sided normal quantile used for correlogram bands.
Z95 = 1.96


def centred(values: Column) -> Column:
    """Values less their mean (the mean is passed as a repeated array, so it is computed once)."""
    n = F.size(values)
    # A constant series is its own mean, which a rounded sum would miss.
    mean = F.when(F.array_min(values) == F.array_max(values), F.array_min(values)).otherwise(F.try_divide(array_sum(values), n))
    return F.zip_with(values, F.array_repeat(mean, n), lambda a, b: a - b)


def autocovariances(values: Column, max_lag: Column) -> Column:
    """``c_k = Σ_{t>k} (y_t − m)(y_{t−k} − m) / n`` for k = 0 … max_lag."""
    n = F.size(values)
    d = centred(values)
    lags = F.when(n > 0, F.sequence(F.lit(0), F.greatest(max_lag, F.lit(0)))).otherwise(F.array().cast("array<int>"))
    return F.transform(
        lags,
        lambda k: array_sum(F.zip_with(F.slice(d, k + 1, n - k), F.slice(d, 1, n - k), lambda a, b: a * b)) / n,
    )


def with_acf(packed: DataFrame, max_lag: int = 20) -> DataFrame:
    """Add ``acf``: ACF_0 … ACF_K with K = min(max_lag, n − 1), NULL beyond lag 0 when c_0 = 0."""
    n = F.size(VALUES)
    keys = [c for c in packed.columns if c not in (VALUES, FIRST)]
    cov = materialized(
        packed.withColumn("_acov", autocovariances(F.col(VALUES), F.least(F.lit(max_lag), n - 1))), keys
    )
    c0 = F.array_repeat(F.get("_acov", 0), F.size("_acov"))
    acf = F.zip_with(
        F.col("_acov"), c0,
        lambda c, z: F.when(z != 0, c / z),
    )
    acf = F.when(F.size("_acov") > 0, F.concat(F.array(F.lit(1.0)), F.slice(acf, 2, F.size("_acov"))))
    return materialized(cov.withColumn("acf", acf).drop("_acov"), keys)


def acf(packed: DataFrame, spec: SeriesSpec = DEFAULT_SPEC, max_lag: int = 20) -> DataFrame:
    """One row per series and lag: ``ACF`` and its Bartlett 95% band."""
    rows = with_acf(packed, max_lag).select(
        *spec.keys, F.size(VALUES).alias("_n"), F.posexplode_outer("acf").alias("Lag", "ACF")
    ).where(F.col("Lag").isNotNull())
    w = Window.partitionBy(*spec.keys).orderBy("Lag").rowsBetween(Window.unboundedPreceding, -1)
    sq = F.sum(F.when(F.col("Lag") >= 1, F.col("ACF") * F.col("ACF"))).over(w)
    n = F.col("_n").cast("double")
    band = (
        F.when(F.col("Lag") == 0, F.lit(0.0))
        .when(F.col("Lag") == 1, F.lit(Z95) * F.sqrt(F.lit(1.0) / n))
        .otherwise(F.lit(Z95) * F.sqrt((F.lit(1.0) + F.lit(2.0) * sq) / n))
    )
    return rows.select(*spec.keys, F.col("Lag").cast("int"), "ACF", band.alias("Band"))


def durbin_levinson(r: Column, max_lag: Column, result: str = "out") -> Column:
    """Partial autocorrelations φ_kk, k = 1 … max_lag, from autocorrelations ``r`` (r[1] = lag 0).

    Folds the Durbin-Levinson recursion over the lags; a zero denominator gives NULL.
    With ``result="phi"``: the autoregression's coefficients at ``max_lag`` instead.
    """
    init = F.struct(F.array().cast("array<double>").alias("phi"), F.array().cast("array<double>").alias("out"))

    def step(acc, k):
        phi = acc["phi"]
        past = F.slice(r, 2, k - 1)
        num = F.element_at(r, k + 1) - array_sum(F.zip_with(phi, F.reverse(past), lambda a, b: a * b))
        den = F.lit(1.0) - array_sum(F.zip_with(phi, past, lambda a, b: a * b))
        kk = F.try_divide(num, den)
        new_phi = F.concat(
            F.zip_with(phi, F.reverse(phi), lambda a, b: a - kk * b), F.array(kk)
        )
        return F.struct(new_phi.alias("phi"), F.concat(acc["out"], F.array(kk)).alias("out"))

    return F.aggregate(F.sequence(F.lit(1), max_lag), init, step, lambda acc: acc[result])


def pacf(packed: DataFrame, spec: SeriesSpec = DEFAULT_SPEC, max_lag: int = 20) -> DataFrame:
    """One row per series and lag 1 … min(max_lag, n div 2 − 1): ``PACF`` and the band 1.96/√n."""
    n = F.size(VALUES)
    k = F.least(F.lit(max_lag), F.floor(n / 2).cast("int") - 1)
    with_r = with_acf(packed, max_lag).withColumn("_k", k)
    valid = F.get("acf", 1).isNotNull()
    pac = F.when(
        F.col("_k") >= 1,
        F.when(valid, durbin_levinson(F.col("acf"), F.col("_k"))).otherwise(
            F.array_repeat(F.lit(None).cast("double"), F.col("_k"))
        ),
    ).otherwise(F.array().cast("array<double>"))
    rows = with_r.select(*spec.keys, n.alias("_n"), F.posexplode_outer(pac).alias("_i", "PACF")).where(
        F.col("_i").isNotNull()
    )
    return rows.select(
        *spec.keys, (F.col("_i") + 1).cast("int").alias("Lag"), "PACF",
        (F.lit(Z95) / F.sqrt(F.col("_n").cast("double"))).alias("Band"),
    )


def ljung_box(packed: DataFrame, spec: SeriesSpec = DEFAULT_SPEC, lags: int = 10, alpha: float = 0.05) -> DataFrame:
    """Ljung-Box ``Q`` and p-value at lags 1 … ``lags``; ``WhiteNoise`` when every p-value exceeds ``alpha``.

    Series shorter than ``lags + 1`` rows or without variation are left out.
    """
    n = F.size(VALUES)
    keys = list(spec.keys)
    cov = materialized(
        packed.where(n >= lags + 1).select(
            *keys, F.size(VALUES).cast("double").alias("_nn"),
            autocovariances(F.col(VALUES), F.lit(lags)).alias("_acov"),
        ),
        keys,
    )
    cov = cov.where(F.element_at(F.col("_acov"), 1) > 0)
    c0 = F.element_at(F.col("_acov"), 1)
    nn = F.col("_nn")
    terms = materialized(
        cov.select(
            *keys, "_nn",
            F.zip_with(
                F.slice(F.col("_acov"), 2, lags),
                F.array_repeat(c0, lags),
                lambda c, z: (c / z) * (c / z),
            ).alias("_sq"),
        ),
        keys,
    )
    weights = F.transform(F.sequence(F.lit(1), F.lit(lags)), lambda k: k.cast("double"))
    per_lag = F.zip_with(F.col("_sq"), F.zip_with(F.array_repeat(nn, lags), weights, lambda a, b: a - b),
                         lambda s, d: s / d)
    cum = materialized(terms.select(*keys, "_nn", per_lag.alias("_t")), keys)
    running = F.transform(F.sequence(F.lit(1), F.lit(lags)), lambda h: array_sum(F.slice(F.col("_t"), 1, h)))
    q = F.zip_with(running, F.array_repeat(nn * (nn + 2), lags), lambda a, b: a * b)
    rows = cum.select(*spec.keys, F.posexplode_outer(q).alias("_i", "Q")).where(F.col("_i").isNotNull())
    rows = rows.select(*spec.keys, (F.col("_i") + 1).cast("int").alias("Lag"), "Q")
    rows = rows.withColumn("PValue", F.expr(chi_squared_upper_tail("Q", "Lag")))
    w = Window.partitionBy(*spec.keys)
    white = F.min(F.when(F.col("PValue") > F.lit(alpha), F.lit(1)).otherwise(F.lit(0))).over(w) == 1
    return rows.withColumn("WhiteNoise", white)


def is_white_noise(packed: DataFrame, spec: SeriesSpec = DEFAULT_SPEC, lags: int = 10, alpha: float = 0.05) -> DataFrame:
    """One row per series with the Ljung-Box verdict ``WhiteNoise``; series that cannot be tested are left out."""
    return ljung_box(packed, spec, lags, alpha).where(F.col("Lag") == 1).select(*spec.keys, "WhiteNoise")


def stl_decompose(
    packed: DataFrame, spec: SeriesSpec = DEFAULT_SPEC, period: int = 12, seasonal: int = 7, inner: int = 5
) -> DataFrame:
    """Per series and month: observed, trend, seasonal and remainder; series under two periods get NULLs and status too_short.

    ``inner`` is the number of rounds of seasonal and trend smoothing.
    """
    keys = list(spec.keys)
    parts = ["Trend", "Seasonal", "Remainder"]
    schema = T.StructType(
        [*key_fields(packed, keys), T.StructField(FIRST, T.DateType()), T.StructField(VALUES, T.ArrayType(T.DoubleType()))]
        + [T.StructField(c, T.ArrayType(T.DoubleType())) for c in parts]
    )

    def kernel(rec):
        y = np.asarray(rec[VALUES], dtype=float)
        long_enough = len(y) >= 2 * period
        season, trend, rest = STL.stl(y, period, seasonal, inner=inner) if long_enough else (None, None, None)
        yield {**rec, "Trend": trend, "Seasonal": season, "Remainder": rest}

    done = map_packed(packed.select(*keys, FIRST, VALUES), keys, kernel, schema)
    rows = done.select(*keys, FIRST, *parts, F.posexplode(VALUES).alias("_i", "Observed"))
    return rows.select(
        *keys, F.add_months(FIRST, F.col("_i")).alias(spec.time), "Observed", *[F.get(c, F.col("_i")).alias(c) for c in parts],
        F.when(F.col("Trend").isNull(), F.lit("too_short")).otherwise("ok").alias("Status"),
    )


def residual_diagnostics(
    requests: DataFrame, spec: SeriesSpec = DEFAULT_SPEC, bins: int = 10, max_lag: int = 20
) -> DataFrame:
    """One row per series on the one-step errors of its ARIMA model. ``requests`` holds packed series with their orders.

    ``Residuals`` (month, residual, residual over standard deviation), ``Histogram`` (from, to and count of ``bins`` equal
    classes of the standardised ones), ``QuantilePoints`` (normal quantile and standardised residual in ascending order),
    ``Correlogram`` (autocorrelations from lag 0) and ``Status``. Series too short for their model have NULLs;
    constant residuals have neither histogram nor quantile points.
    """
    keys = list(spec.keys)
    df = with_acf(residuals(requests, keys), max_lag)
    n = F.size(VALUES)
    mean = array_sum(F.col(VALUES)) / n
    df = materialized(df.withColumn("_mean", mean), keys)
    variance = F.aggregate(VALUES, F.lit(0.0), lambda acc, v: acc + (v - F.col("_mean")) * (v - F.col("_mean"))) / n
    df = materialized(df.withColumn("_sd", F.sqrt(variance)), keys)
    scaled = F.transform(VALUES, lambda v: F.try_divide(v - F.col("_mean"), F.col("_sd")))
    df = materialized(df.withColumn("_z", scaled), keys)
    df = materialized(df.withColumn("_sorted", F.when(F.col("_sd") > 0, F.array_sort("_z"))), keys)
    width = (F.element_at("_sorted", -1) - F.get("_sorted", F.lit(0))) / bins
    df = materialized(df.withColumn("_width", width).withColumn("_low", F.get("_sorted", F.lit(0))), keys)
    # The last class includes its upper end.
    places = F.transform("_sorted", lambda z: F.least(F.floor((z - F.col("_low")) / F.col("_width")).cast("int"), F.lit(bins - 1)))
    df = materialized(df.withColumn("_places", places), keys)
    histogram = F.transform(F.sequence(F.lit(0), F.lit(bins - 1)), lambda b: F.struct(
        (F.col("_low") + b * F.col("_width")).alias("From"), (F.col("_low") + (b + 1) * F.col("_width")).alias("To"),
        F.size(F.filter("_places", lambda p: p == b)).alias("Count"),
    ))
    month = F.transform(VALUES, lambda v, i: F.struct(
        F.add_months(FIRST, i).alias(spec.time), v.alias("Residual"), F.get("_z", i).alias("Standardised")
    ))
    quantile = normal_quantile("((i + 0.5D) / size(_sorted))")
    return df.select(
        *keys, month.alias("Residuals"), F.when(F.col("_places").isNotNull(), histogram).alias("Histogram"),
        F.expr(f"transform(_sorted, (z, i) -> struct({quantile} as Theoretical, z as Sample))").alias("QuantilePoints"),
        F.col("acf").alias("Correlogram"), "Status",
    )


STAGES = ("levels", "first_difference", "second_difference")


def random_walk_screen(packed: DataFrame, spec: SeriesSpec = DEFAULT_SPEC, max_lag: int = 20) -> DataFrame:
    """Per series and stage (levels, first and second differences): the ADF verdict.

    The correlograms (``ACF``, ``PACF`` arrays) are given for the levels and for
    the first stage that tests stationary. Stages are stacked with a ``Stage``
    key, so the tests run once over all of them.
    """
    keys = list(spec.keys)
    base = packed.select(*keys, VALUES)
    d1 = base.withColumn(VALUES, lag_difference(F.col(VALUES), 1))
    d2 = d1.withColumn(VALUES, lag_difference(F.col(VALUES), 1))
    stacked = None
    for i, (name, part) in enumerate(zip(STAGES, (base, d1, d2))):
        part = part.withColumn("Stage", F.lit(name)).withColumn("StageOrder", F.lit(i))
        stacked = part if stacked is None else stacked.unionByName(part)
    stacked = spread_series(stacked, [*keys, "Stage"])
    stage_spec = SeriesSpec((*keys, "Stage", "StageOrder"), spec.time, spec.value)
    tests = dickey_fuller(stacked, stage_spec.keys)
    first_ok = Window.partitionBy(*keys)
    first_stage = F.min(F.when(F.col("Stationary"), F.col("StageOrder"))).over(first_ok)
    tests = tests.withColumn("FirstStationary", F.col("StageOrder") == first_stage)
    corr = with_acf(stacked, max_lag)
    n = F.size(VALUES)
    k = F.least(F.lit(max_lag), F.floor(n / 2).cast("int") - 1)
    valid = F.get("acf", 1).isNotNull()
    corr = corr.withColumn(
        "PACF", F.when((k >= 1) & valid, durbin_levinson(F.col("acf"), k))
    ).select(*keys, "Stage", F.col("acf").alias("ACF"), "PACF")
    out = tests.join(corr, [*keys, "Stage"], "left")
    show = (F.col("Stage") == F.lit("levels")) | F.coalesce(F.col("FirstStationary"), F.lit(False))
    return out.select(
        *keys, "Stage", "StageOrder", "Statistic", "UsedLag", "NObs", "Critical1pct", "Stationary",
        F.coalesce(F.col("FirstStationary"), F.lit(False)).alias("FirstStationary"),
        F.when(show, F.col("ACF")).alias("ACF"), F.when(show, F.col("PACF")).alias("PACF"), "Status",
    )
