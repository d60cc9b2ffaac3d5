"""Production forecasts: seasonal ARIMA, ARIMA and the additive model compete for every series.

Parameters are found once, on the training months, unless usable ones are stored; the backtest and the final
forecast share them. Whichever model had the lowest error on the last tenth of a series is suggested for it.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.columns import month_index
from ledgerline.operators import metrics as M
from ledgerline.operators import prepare as P
from ledgerline.operators import windows as W
from ledgerline.operators.additive_jobs import SCALE_COLUMNS, additive_forecast, additive_scores, best_scales, with_holidays
from ledgerline.operators.arima import ArimaModel, arima_model, residuals, with_best_orders
from ledgerline.operators.diagnostics import is_white_noise
from ledgerline.operators.models import forecast_request
from ledgerline.operators.tuning import ORDER_COLUMNS, latest_usable_parameters
from ledgerline.plans.jobs import HORIZON, RATIO, backtest, final_forecasts, star_panel
from ledgerline.sources.tables import read_table
from ledgerline.spec import DEFAULT_SPEC, SeriesSpec

SPEC = DEFAULT_SPEC
KEYS = list(SPEC.keys)


@dataclass(frozen=True)
class AdditiveModel:
    """The additive model with the bank holidays of each series' months."""

    holidays: DataFrame
    name: str = "Prophet"

    def forecast(self, request: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
        return additive_forecast(with_holidays(request, self.holidays, spec), spec, model_name=self.name)


@dataclass(frozen=True)
class TunedModel:
    """A model with its own parameters for every series."""

    model: object
    parameters: DataFrame

    @property
    def name(self) -> str:
        return self.model.name

    def forecast(self, request: DataFrame, spec: SeriesSpec = DEFAULT_SPEC) -> DataFrame:
        return self.model.forecast(request.join(self.parameters, list(spec.keys), "left"), spec)


def tuned_models(packed: DataFrame, holidays: DataFrame, stored: DataFrame | None = None) -> list[TunedModel]:
    """SARIMA, ARIMA and the additive model with stored parameters, or else with those found on the training months."""
    training = W.training_request(packed, RATIO).checkpoint()
    latest = None if stored is None else latest_usable_parameters(stored, SPEC)

    def parameters(name: str, columns: tuple[str, ...], search) -> DataFrame:
        if latest is None:
            return search(training).select(*KEYS, *columns).checkpoint()
        known = latest.where(F.col("Model") == name).select(*KEYS, *columns).join(training.select(*KEYS), KEYS, "left_semi")
        return known.unionByName(search(training.join(known, KEYS, "left_anti")).select(*KEYS, *columns)).checkpoint()

    additive = AdditiveModel(holidays)
    return [
        TunedModel(model, parameters(model.name, ORDER_COLUMNS, lambda r, s=seasonal: with_best_orders(r, SPEC, s)))
        for model, seasonal in ((ArimaModel(), True), (arima_model(), False))
    ] + [TunedModel(additive, parameters(additive.name, SCALE_COLUMNS, lambda r: best_scales(additive_scores(with_holidays(r, holidays, SPEC), SPEC), SPEC)))]


def _forecast(packed: DataFrame, models: list[TunedModel], months, out: str) -> DataFrame:
    _, suggestions = backtest(packed, models, SPEC)
    request = forecast_request(packed, F.add_months(P.FIRST, F.size(P.VALUES)), 0).withColumn("months", months)
    return final_forecasts(packed, request, models, suggestions.checkpoint(), SPEC, out=out)


def run_forecast_all_models(spark: SparkSession, root: str, months: int = HORIZON) -> DataFrame:
    """For the watchlist's series, the next ``months`` months by all three models and by the suggested one."""
    spend, watchlist, stored, holidays = (read_table(spark, root, t) for t in ("transformed_spend", "series_watchlist", "tuned_parameters", "uk_holidays"))
    packed = P.packed_panel(P.restrict_to_series(spend, watchlist.select(*KEYS)), SPEC).checkpoint()
    return _forecast(packed, tuned_models(packed, holidays, stored), F.lit(months), "Suggested Forecast")


def run_best_forecast_until(spark: SparkSession, root: str, end: dt.date | None = None) -> DataFrame:
    """For every active category and sector, the months after its history up to ``end`` (default: two years on); ``Forecast`` is
    the suggested model's value."""
    packed = star_panel(spark, root)
    after = F.add_months(P.FIRST, F.size(P.VALUES))
    months = F.lit(24) if end is None else F.greatest(month_index(F.lit(end), after) + 1, F.lit(0))
    return _forecast(packed, tuned_models(packed, read_table(spark, root, "uk_holidays")), months, "Forecast")


def run_holdout_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """How well the last tenth of every active series is predicted: MAE, MSE and MAPE (percent) of the month before, ARIMA, SARIMA and the
    additive model, and for the ARIMA models whether their training residuals are white noise.

    The month before is known only one month ahead, while the models see none of these months.
    """
    packed = star_panel(spark, root)
    models = tuned_models(packed, read_table(spark, root, "uk_holidays"))
    aligned, _ = backtest(packed, models, SPEC)
    columns = [*KEYS, SPEC.time, SPEC.value, "Forecast"]
    before = W.previous_month_forecast(packed, SPEC, RATIO).select(*columns, F.lit("PreviousMonth").alias("Model"))
    scores = M.error_metrics(aligned.select(*columns, "Model").unionByName(before), SPEC, by=("Model",))
    training, noise = W.training_request(packed, RATIO), None
    for tuned in models[:2]:
        errors = residuals(tuned.model.with_orders(training.join(tuned.parameters, KEYS, "left")), KEYS)
        one = is_white_noise(errors.where(F.col(P.VALUES).isNotNull()), SPEC).withColumn("Model", F.lit(tuned.name))
        noise = one if noise is None else noise.unionByName(one)
    return scores.join(noise, [*KEYS, "Model"], "left")
