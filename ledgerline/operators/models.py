"""Forecast models over all series at once.

A model reads a *request*: one row per series with its keys, ``first_month``,
the history ``values`` (dense, month order), ``start_month`` and ``months``
(how many months to forecast from there). Each series carries its own horizon,
which is what a backtest needs. A model returns a long table: keys,
``SpendMonth``, ``ForecastSpend``, ``Status``, ``Model``. A failure is a row
status, never a failed job.

The baselines are JVM expressions. :class:`CustomModel` runs a user's
per-series Python function over packed rows on the executors.
"""

from __future__ import annotations

import datetime as _dt
import sys
from dataclasses import dataclass, field
from typing import Callable

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.operators.calendar import months_after
from ledgerline.operators.diagnostics import durbin_levinson, with_acf
from ledgerline.operators.prepare import FIRST, VALUES
from ledgerline.operators.series_jobs import spread_rows
from ledgerline.operators.windows import array_mean, array_sum
from ledgerline.session import ensure_importable, model_partitions
from ledgerline.spec import DEFAULT_SPEC, SeriesSpec


def forecast_request(packed: DataFrame, start: Column, months: int) -> DataFrame:
    """Request ``months`` months from ``start`` for every packed series."""
    return packed.withColumn("start_month", start).withColumn("months", F.lit(int(months)))


def output_schema(spec: SeriesSpec, key_types: dict[str, T.DataType] | None = None) -> T.StructType:
    key_types = key_types or {}
    return T.StructType(
        [T.StructField(k, key_types.get(k, T.StringType())) for k in spec.keys]
        + [
            T.StructField(spec.time, T.DateType()),
            T.StructField("ForecastSpend", T.DoubleType()),
            T.StructField("Status", T.StringType()),
        ]
    )


def uniform_noise(seed: int, model: str, keys: list[Column], month: Column) -> Column:
    """A reproducible draw on [-1, 1) from a hash of seed, model, series keys and month."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(model), *keys, month)
    frac = F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))
    return frac * F.lit(2.0) - F.lit(1.0)


def _explode_horizon(request: DataFrame, spec: SeriesSpec, level: Column, name: str) -> DataFrame:
    rows = request.select(
        *spec.keys,
        level.alias("_level"),
        F.explode(months_after(F.col("start_month"), F.col("months"))).alias(spec.time),
    )
    return rows.select(
        *spec.keys,
        spec.time,
        F.col("_level").alias("ForecastSpend"),
        F.when(F.col("_level").isNull(), F.lit("failed")).otherwise(F.lit("ok")).alias("Status"),
        F.lit(name).alias("Model"),
    )


@dataclass(frozen=True)
class MeanModel:
    """The mean of the history, times ``1 + randomness·u`` with ``u`` seeded on [-1, 1)."""

    name: str = "Mean"
    randomness: float = 0.0
    seed: int = 0

    def forecast(self, request: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
        out = _explode_horizon(request, spec, array_mean(F.col(VALUES)), self.name)
        if self.randomness:
            u = uniform_noise(self.seed, self.name, [F.col(k) for k in spec.keys], F.col(spec.time))
            out = out.withColumn("ForecastSpend", F.col("ForecastSpend") * (F.lit(1.0) + F.lit(self.randomness) * u))
        return out


@dataclass(frozen=True)
class LastValueModel:
    """The last value of the history for every requested month."""

    name: str = "Last"

    def forecast(self, request: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
        last = F.when(F.size(VALUES) > 0, F.element_at(F.col(VALUES), -1))
        return _explode_horizon(request, spec, last, self.name)


def _explode_path(request: DataFrame, spec: SeriesSpec, path: Column, name: str) -> DataFrame:
    """One row per requested month from an array of values, the first one for the month after the
    history. ``path`` may use ``_ahead``: how many months after the history the request ends."""
    gap = F.months_between("start_month", F.add_months(FIRST, F.size(VALUES))).cast("int")
    given = request.withColumn("_gap", gap).withColumn("_ahead", F.greatest(F.col("_gap") + F.col("months"), F.lit(0)))
    rows = given.withColumn("_path", path).select(
        *spec.keys, "_gap", "_path", F.posexplode(months_after(F.col("start_month"), F.col("months"))).alias("_i", spec.time)
    )
    value = F.get("_path", F.col("_gap") + F.col("_i"))
    status = F.when(value.isNull(), F.lit("failed")).otherwise(F.lit("ok"))
    return rows.select(*spec.keys, spec.time, value.alias("ForecastSpend"), status.alias("Status"), F.lit(name).alias("Model"))


def _steps() -> Column:
    """1, 2, ... up to the last month wanted."""
    return F.slice(F.sequence(F.lit(1), F.col("_ahead") + 1), 1, F.col("_ahead"))


@dataclass(frozen=True)
class SeasonalNaiveModel:
    """The value of the same month in the last year of the history; needs a full period."""

    name: str = "SeasonalNaive"
    period: int = 12

    def forecast(self, request: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
        start = F.size(VALUES) - self.period
        path = F.transform(_steps(), lambda h: F.get(VALUES, start + (h - 1) % self.period))
        return _explode_path(request, spec, F.when(start >= 0, path), self.name)


@dataclass(frozen=True)
class DriftModel:
    """A straight line through the first and last value of the history; needs two values."""

    name: str = "Drift"

    def forecast(self, request: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
        last = F.get(VALUES, F.size(VALUES) - 1)
        slope = F.try_divide(last - F.get(VALUES, F.lit(0)), F.size(VALUES) - 1)
        return _explode_path(request, spec, F.transform(_steps(), lambda h: last + h * slope), self.name)


@dataclass(frozen=True)
class SmoothingModel:
    """Simple exponential smoothing: every value moves the level by ``alpha`` of its distance."""

    name: str = "Smoothing"
    alpha: float = 0.3

    def forecast(self, request: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
        level = F.aggregate(VALUES, F.get(VALUES, F.lit(0)), lambda acc, x: acc + self.alpha * (x - acc))
        return _explode_horizon(request, spec, level, self.name)


@dataclass(frozen=True)
class AutoregressiveModel:
    """Autoregression of the deviations from the mean, by the Yule-Walker equations.

    Its order is ``order``, or a quarter of the history where that is less. A constant history goes on
    as it is.
    """

    name: str = "Autoregressive"
    order: int = 12

    def forecast(self, request: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
        n = F.size(VALUES)
        p = F.least(F.lit(self.order), F.floor(n / 4).cast("int"))
        fitted = with_acf(request, self.order).withColumn("_mean", array_mean(F.col(VALUES)))
        usable = (p >= 1) & F.get("acf", 1).isNotNull()
        phi = F.when(usable, durbin_levinson(F.col("acf"), p, "phi")).otherwise(F.array().cast("array<double>"))
        fitted = fitted.withColumn("_phi", phi)
        recent = F.transform(F.slice(F.reverse(VALUES), 1, F.size("_phi")), lambda x: x - F.col("_mean"))

        def step(past: Column, _: Column) -> Column:
            # The newest deviation comes first.
            return F.concat(F.array(array_sum(F.zip_with("_phi", F.slice(past, 1, F.size("_phi")), lambda a, b: a * b))), past)

        path = F.slice(F.aggregate(_steps(), recent, step), 1, F.col("_ahead"))
        return _explode_path(fitted, spec, F.transform(F.reverse(path), lambda x: x + F.col("_mean")), self.name)


def add_months_date(d: _dt.date, n: int) -> _dt.date:
    idx = d.year * 12 + d.month - 1 + n
    return _dt.date(idx // 12, idx % 12 + 1, 1)


def ship_by_value(fn: Callable) -> None:
    """Pickle ``fn``'s module by value, so a user's function runs on executors without that module.

    Functions of ``__main__`` and of this package already reach the executors.
    """
    module = sys.modules.get(getattr(fn, "__module__", None) or "")
    if module is None or module.__name__ == "__main__" or module.__name__.split(".")[0] == "ledgerline":
        return
    cloudpickle.register_pickle_by_value(module)


@dataclass(frozen=True)
class CustomModel:
    """A user's per-series model, run on every series with failures isolated.

    ``fn(history, months)`` gets a pandas frame with the month and amount columns
    of one series, in month order, and the list of months to forecast; it returns
    one value per month. An exception, or a result of the wrong length, marks that
    series' months ``failed`` with NULL values and leaves the others alone.
    """

    fn: Callable[[pd.DataFrame, list[_dt.date]], object]
    name: str = "Custom"
    partitions: int | None = field(default=None)

    def forecast(self, request: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
        spark = request.sparkSession
        ensure_importable(spark)
        ship_by_value(self.fn)
        key_types = {f.name: f.dataType for f in request.schema.fields if f.name in spec.keys}
        schema = output_schema(spec, key_types)
        fn, keys, time, value = self.fn, list(spec.keys), spec.time, spec.value

        def run(batches):
            for pdf in batches:
                out = []
                for row in pdf.itertuples(index=False):
                    rec = row._asdict()
                    first, vals = rec[FIRST], list(rec[VALUES] if rec[VALUES] is not None else [])
                    hist = pd.DataFrame(
                        {time: [add_months_date(first, i) for i in range(len(vals))], value: vals}
                    )
                    start, months = rec["start_month"], int(rec["months"] or 0)
                    dates = [add_months_date(start, i) for i in range(max(months, 0))]
                    try:
                        res = [float(v) for v in list(fn(hist, dates))]
                        if len(res) != len(dates):
                            raise ValueError("wrong number of forecasts")
                        status = "ok"
                    except Exception:
                        res, status = [None] * len(dates), "failed"
                    for d, v in zip(dates, res):
                        out.append({**{k: rec[k] for k in keys}, time: d, "ForecastSpend": v, "Status": status})
                yield pd.DataFrame(out, columns=[*keys, time, "ForecastSpend", "Status"])

        n = self.partitions or model_partitions(spark)
        cols = [*keys, FIRST, VALUES, "start_month", "months"]
        spread = spread_rows(request.select(*cols), n, keys)
        return spread.mapInPandas(run, schema).withColumn("Model", F.lit(self.name))
