"""Additive trend, season and holiday forecasts over every series of the monthly panel.

Forecasts cover the 26 months after the table's last month unless another length is asked for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import prepare as P
from ledgerline.operators.additive_jobs import additive_forecast, additive_scores, best_scales, with_holidays
from ledgerline.operators.models import forecast_request
from ledgerline.sources.tables import read_table
from ledgerline.spec import DEFAULT_SPEC

SPEC = DEFAULT_SPEC
KEYS = list(SPEC.keys)
HORIZON = 26


def _inputs(spark: SparkSession, root: str):
    ts = read_table(spark, root, "transformed_spend")
    packed = P.packed_panel(ts, SPEC)
    start = F.add_months(P.table_last_month(ts, SPEC.time), 1)
    return ts, packed, start


def _request(spark, root, months=HORIZON):
    ts, packed, start = _inputs(spark, root)
    return with_holidays(forecast_request(packed, start, months), read_table(spark, root, "uk_holidays"), SPEC)


def run_additive_forecast(spark: SparkSession, root: str, months: int = HORIZON) -> DataFrame:
    """Additive forecast per series at the default prior scales (0.05, 10) with bank holidays."""
    return additive_forecast(_request(spark, root, months), SPEC)


def run_additive_components(spark: SparkSession, root: str, months: int = HORIZON) -> DataFrame:
    """The additive forecast's trend, yearly and holiday parts with 80% bounds per series and month."""
    return additive_forecast(_request(spark, root, months), SPEC, with_components=True)



def run_auto_additive_forecast(spark: SparkSession, root: str, months: int = HORIZON) -> DataFrame:
    """Additive forecast per series with the 4 × 4 prior-scale pair of lowest in-sample MAPE."""
    request = _request(spark, root, months).checkpoint()
    chosen = best_scales(additive_scores(request, SPEC), SPEC).checkpoint()
    return additive_forecast(request.join(chosen.drop("MAPE"), KEYS, "left"), SPEC)
