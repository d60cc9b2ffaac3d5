"""End-to-end forecasting jobs: model comparison and the forecast of whichever model backtests best.

The monthly panel is built once (checkpointed, as several branches read it), every model is backtested
on a 90/10 split per series, then run on all history, and the forecasts are merged. Every step keeps
one row per series (or series and month) and runs distributed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import metrics as M
from ledgerline.operators import prepare as P
from ledgerline.operators import selection as S
from ledgerline.operators import windows as W
from ledgerline.operators.models import AutoregressiveModel, DriftModel, LastValueModel, MeanModel, SeasonalNaiveModel, SmoothingModel, forecast_request
from ledgerline.operators.rolling import rolling_backtest
from ledgerline.sources.tables import read_table
from ledgerline.spec import DEFAULT_AS_OF, DEFAULT_SPEC, SeriesSpec

SPEC = DEFAULT_SPEC
KEYS = list(SPEC.keys)
RATIO = 0.9
HORIZON = 26


def _forecast(model, request: DataFrame, spec: SeriesSpec) -> DataFrame:
    return model.forecast(request, spec).select(*spec.keys, spec.time, "ForecastSpend", "Status", "Model")


def all_models() -> list:
    """Every model that runs on Spark expressions, in the order that breaks ties."""
    return [MeanModel(), LastValueModel(), SeasonalNaiveModel(), DriftModel(), SmoothingModel(), AutoregressiveModel()]


def backtest(
    packed: DataFrame, models: list, spec: SeriesSpec = DEFAULT_SPEC, ratio: float = RATIO
) -> tuple[DataFrame, DataFrame]:
    """Holdout rows with each model's forecast, error fraction and MAPE, and the suggestion per series."""
    request = W.training_request(packed, ratio)
    forecasts = None
    for m in models:
        # Kept, as both the rows and the suggestion read it, and fits are long plans.
        f = _forecast(m, request, spec).checkpoint()
        forecasts = f if forecasts is None else forecasts.unionByName(f)
    aligned = M.align_holdout(W.holdout_rows(packed, spec, ratio), forecasts, spec)
    aligned = aligned.withColumn("ErrorFraction", M.error_fraction(F.col("Forecast"), F.col(spec.value)))
    aligned = M.mape_on_rows(aligned, spec, by=("Model",))
    names = [m.name for m in models]
    per_model = aligned.groupBy(*spec.keys, "Model").agg(F.first("MAPE").alias("MAPE"))
    return aligned, S.suggest_model(per_model, names, spec)


def comparison_table(aligned: DataFrame, suggestions: DataFrame, names: list[str], spec: SeriesSpec = DEFAULT_SPEC):
    """One row per series and holdout month: actual, then ``<m> Forecast``, ``<m> Error %`` and ``<m> MAPE``
    for each model, the suggested model and its MAPE; sorted by series and month."""
    wide = aligned.groupBy(*spec.keys, spec.time, spec.value).pivot("Model", names).agg(
        F.first("Forecast").alias("Forecast"), F.first("ErrorFraction").alias("Error"), F.first("MAPE").alias("MAPE")
    )
    cols = [*spec.keys, spec.time, spec.value]
    for m in names:
        cols += [
            F.col(f"`{m}_Forecast`").alias(f"{m} Forecast"),
            F.col(f"`{m}_Error`").alias(f"{m} Error %"),
            F.col(f"`{m}_MAPE`").alias(f"{m} MAPE"),
        ]
    out = wide.select(*cols).join(suggestions, list(spec.keys), "left")
    return out.orderBy(*spec.keys, spec.time)


def run_compare_models(spark: SparkSession, root: str) -> DataFrame:
    """Holdout comparison at 0.9 of all expression models over the monthly panel, which is built once."""
    packed = P.packed_panel(read_table(spark, root, "transformed_spend"), SPEC).checkpoint()
    models = all_models()
    aligned, suggestions = backtest(packed, models, SPEC)
    return comparison_table(aligned, suggestions, [m.name for m in models], SPEC)


def final_forecasts(
    packed: DataFrame, request: DataFrame, models: list, suggestions: DataFrame,
    spec: SeriesSpec = DEFAULT_SPEC, out: str = "Suggested Forecast",
) -> DataFrame:
    """Refit every model on all history, merge one column per model, attach the suggested value."""
    long = None
    for m in models:
        f = _forecast(m, request, spec)
        long = f if long is None else long.unionByName(f)
    names = [m.name for m in models]
    wide = S.combine_forecasts(long, names, spec)
    merged = S.suggested_forecast(wide, suggestions, names, spec, out=out)
    return merged.join(suggestions.select(*spec.keys, "MAPE of Suggested Model"), list(spec.keys), "left")




def star_panel(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Packed settled active spend per Category and MarketSector, zero-filled to the cutoff; checkpointed."""
    facts, fw, cust = (read_table(spark, root, t) for t in ("spend_aggregated", "framework_category_pillar", "customers"))
    long = P.active_monthly_panel(facts, fw, cust, as_of)
    packed = long.groupBy(*KEYS).agg(
        F.min(SPEC.time).alias(P.FIRST),
        F.transform(F.array_sort(F.collect_list(F.struct(F.col(SPEC.time), F.col(SPEC.value)))),
                    lambda x: x[SPEC.value]).alias(P.VALUES),
    )
    return P.materialized(packed, KEYS).checkpoint()


def run_rolling_backtest(spark: SparkSession, root: str) -> DataFrame:
    """For non-stationary active series, mean, last-value and ARMA forecasts of monthly changes from rolling origins, scored
    on changes and levels."""
    return rolling_backtest(star_panel(spark, root), SPEC)


def run_best_baseline_forecast(spark: SparkSession, root: str, months: int = HORIZON) -> DataFrame:
    """For each active category and sector, the next ``months`` months from whichever
    model backtests best on a 90/10 split."""
    packed = star_panel(spark, root)
    models = all_models()
    _, suggestions = backtest(packed, models, SPEC)
    request = forecast_request(packed, F.add_months(F.col(P.FIRST), F.size(P.VALUES)), months)
    return final_forecasts(packed, request, models, suggestions, SPEC)
