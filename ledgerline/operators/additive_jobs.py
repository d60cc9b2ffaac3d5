"""Additive-model jobs over all series: forecasts at given prior scales, components, and scale tuning.

Each series carries the bank holidays of its own months. The series and the 4 × 4 prior-scale candidates
are the distributed work: candidates become rows, scored in parallel, and the
best per series is chosen with a window.
"""

from __future__ import annotations

import datetime as _dt
from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions import additive as AD
from ledgerline.operators.prepare import FIRST, VALUES
from ledgerline.operators.selection import best_candidate
from ledgerline.operators.series_jobs import add_months, key_fields, map_packed_batches
from ledgerline.spec import DEFAULT_SPEC, SeriesSpec

SCALE_COLUMNS = ("ChangepointPriorScale", "SeasonalityPriorScale")


def with_holidays(request: DataFrame, holidays: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Add ``holidays`` to each series: ``yyyy-MM-dd name`` of those that fall on the first day of a month of
    its history or of the requested months."""
    keys = list(spec.keys)
    until = F.greatest(F.add_months(FIRST, F.size(VALUES)), F.add_months("start_month", F.col("months")))
    months = request.select(*keys, F.explode(F.sequence(F.col(FIRST), until, F.expr("interval 1 month"))).alias("HolidayDate"))
    named = holidays.where(F.col("HolidayName").isNotNull()).select("HolidayDate", "HolidayName")
    found = months.join(named, "HolidayDate").groupBy(*keys).agg(F.collect_set(F.concat_ws(" ", "HolidayDate", "HolidayName")).alias("holidays"))
    return request.join(found, keys, "left")


def _holiday_matrix(calendar: dict[_dt.date, set[str]], names: list[str], dates: list[_dt.date]) -> np.ndarray:
    out = np.zeros((len(dates), len(names)))
    col = {n: j for j, n in enumerate(names)}
    for i, d in enumerate(dates):
        for n in calendar.get(d, ()):
            if n in col:
                out[i, col[n]] = 1.0
    return out


def _calendar(rec) -> dict[_dt.date, set[str]]:
    calendar: dict[_dt.date, set[str]] = defaultdict(set)
    for x in rec["holidays"] if rec["holidays"] is not None else ():
        calendar[_dt.date.fromisoformat(x[:10])].add(x[11:])
    return calendar


def _fit_one(rec, calendar, cps, sps):
    y = np.asarray(rec[VALUES], dtype=float)
    dates = [add_months(rec[FIRST], i) for i in range(len(y))]
    names = sorted({n for d in dates for n in calendar.get(d, ())})
    model = AD.fit(dates, y, _holiday_matrix(calendar, names, dates), names, cps, sps)
    return model, dates, y, names


def additive_forecast(
    request: DataFrame, spec: SeriesSpec = DEFAULT_SPEC, with_components: bool = False,
    model_name: str = "Prophet", changepoint_prior_scale: float = AD.DEFAULT_CHANGEPOINT_SCALE,
    seasonality_prior_scale: float = AD.DEFAULT_SEASONALITY_SCALE, samples: int = 200,
) -> DataFrame:
    """Additive-model values for each series' requested months (inside or after its history).

    Prior scales come from the request's ``ChangepointPriorScale`` and
    ``SeasonalityPriorScale`` columns when present, else the arguments. With
    ``with_components`` the trend, yearly, holiday parts and 80% bounds are added; the bounds
    come from ``samples`` simulated paths. ``Status`` is ok, not_converged or failed (NULL values).
    """
    keys = list(spec.keys)
    has_scales = all(c in request.columns for c in SCALE_COLUMNS)
    cols = [*keys, FIRST, VALUES, "holidays", "start_month", "months"] + (list(SCALE_COLUMNS) if has_scales else [])
    extra = (
        [T.StructField(c, T.DoubleType()) for c in ("Trend", "Yearly", "Holidays", "Lower", "Upper")]
        if with_components else []
    )
    schema = T.StructType(
        key_fields(request, keys)
        + [T.StructField(spec.time, T.DateType()), T.StructField("ForecastSpend", T.DoubleType())]
        + extra
        + [T.StructField("Status", T.StringType())]
    )
    cps0, sps0 = float(changepoint_prior_scale), float(seasonality_prior_scale)

    def kernel(records):
        for rec in records:
            calendar = _calendar(rec)
            base = {k: rec[k] for k in keys}
            months = max(int(rec["months"] or 0), 0)
            out_dates = [add_months(rec["start_month"], i) for i in range(months)]
            cps = float(rec[SCALE_COLUMNS[0]]) if has_scales and rec[SCALE_COLUMNS[0]] == rec[SCALE_COLUMNS[0]] \
                and rec[SCALE_COLUMNS[0]] is not None else cps0
            sps = float(rec[SCALE_COLUMNS[1]]) if has_scales and rec[SCALE_COLUMNS[1]] == rec[SCALE_COLUMNS[1]] \
                and rec[SCALE_COLUMNS[1]] is not None else sps0
            try:
                model, _, _, names = _fit_one(rec, calendar, cps, sps)
                comp = AD.components(model, out_dates, _holiday_matrix(calendar, names, out_dates))
                lo, hi = AD.intervals(model, out_dates, comp["yhat"], samples) if with_components else (None, None)
                status = model.status
            except (ValueError, np.linalg.LinAlgError):
                comp, lo, hi, status = None, None, None, "failed"
            for i, d in enumerate(out_dates):
                row = {**base, spec.time: d, "ForecastSpend": float(comp["yhat"][i]) if comp else None,
                       "Status": status}
                if with_components:
                    row.update({
                        "Trend": float(comp["trend"][i]) if comp else None,
                        "Yearly": float(comp["yearly"][i]) if comp else None,
                        "Holidays": float(comp["holidays"][i]) if comp else None,
                        "Lower": float(lo[i]) if comp else None,
                        "Upper": float(hi[i]) if comp else None,
                    })
                yield row

    out = map_packed_batches(request.select(*cols), keys, kernel, schema)
    return out.withColumn("Model", F.lit(model_name))


def scale_candidates() -> list[tuple[float, float, int]]:
    out = []
    for i, cps in enumerate(AD.CHANGEPOINT_SCALES):
        for j, sps in enumerate(AD.SEASONALITY_SCALES):
            out.append((cps, sps, i * len(AD.SEASONALITY_SCALES) + j))
    return out


def additive_scores(packed: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """In-sample MAPE of every prior-scale pair per series; one row per series and pair."""
    keys = list(spec.keys)
    grid = F.array(*[
        F.struct(F.lit(c).alias(SCALE_COLUMNS[0]), F.lit(s).alias(SCALE_COLUMNS[1]), F.lit(i).alias("grid_index"))
        for c, s, i in scale_candidates()
    ])
    cands = packed.select(*keys, FIRST, VALUES, "holidays", F.inline(grid))
    schema = T.StructType(
        key_fields(packed, keys)
        + [T.StructField(SCALE_COLUMNS[0], T.DoubleType()), T.StructField(SCALE_COLUMNS[1], T.DoubleType()),
           T.StructField("grid_index", T.IntegerType()), T.StructField("MAPE", T.DoubleType())]
    )

    def kernel(records):
        for rec in records:
            calendar = _calendar(rec)
            try:
                model, dates, y, names = _fit_one(rec, calendar, rec[SCALE_COLUMNS[0]], rec[SCALE_COLUMNS[1]])
                yhat = AD.components(model, dates, _holiday_matrix(calendar, names, dates))["yhat"]
                mape = AD.in_sample_mape(y, yhat)
            except (ValueError, np.linalg.LinAlgError):
                mape = None
            yield {**{k: rec[k] for k in keys}, SCALE_COLUMNS[0]: float(rec[SCALE_COLUMNS[0]]),
                   SCALE_COLUMNS[1]: float(rec[SCALE_COLUMNS[1]]), "grid_index": int(rec["grid_index"]),
                   "MAPE": mape}

    return map_packed_batches(cands, [*keys, "grid_index"], kernel, schema)


def best_scales(scores: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
    """Per series, the pair with the lowest in-sample MAPE (ties: the earlier pair in grid order)."""
    best = best_candidate(scores, spec.keys, "MAPE", ("grid_index",))
    return best.select(*spec.keys, *SCALE_COLUMNS, "MAPE")
