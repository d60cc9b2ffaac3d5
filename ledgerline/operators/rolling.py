"""Rolling-origin forecasts: every model is refitted on all months before each origin and predicts the next block."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.arima import ArimaModel, arma_model, best_orders, residuals
from ledgerline.operators.diagnostics import is_white_noise
from ledgerline.operators.metrics import scaled_abs_error
from ledgerline.operators.models import LastValueModel, MeanModel
from ledgerline.operators.prepare import FIRST, IDX, N, VALUES, unpack_series
from ledgerline.operators.unit_root import dickey_fuller
from ledgerline.operators.windows import holdout_rows, lag_difference, training_request, with_split
from ledgerline.spec import DEFAULT_SPEC, SeriesSpec

ORIGIN = "origin"


def rolling_requests(packed: DataFrame, spec: SeriesSpec = DEFAULT_SPEC, ratio: float = 0.9, window: Column | int = 2) -> DataFrame:
    """One request per series and origin (months before it): the months up to it and the block to predict.

    Origins start at the split and move on by ``window`` months, at least one; the last block ends with the series.
    """
    step = F.greatest(F.lit(window) if isinstance(window, int) else window, F.lit(1))
    split = with_split(packed, ratio).withColumn("_step", step).where(F.size(VALUES) > F.col("train_n"))
    n = F.size(VALUES)
    rows = split.select("*", F.explode(F.sequence(F.col("train_n"), n - 1, F.col("_step"))).alias(ORIGIN))
    others = [c for c in packed.columns if c not in (*spec.keys, FIRST, VALUES)]
    return rows.select(
        *spec.keys, *others, ORIGIN, FIRST, F.slice(VALUES, F.lit(1), F.col(ORIGIN)).alias(VALUES),
        F.add_months(FIRST, F.col(ORIGIN)).alias("start_month"), F.least(F.col("_step"), n - F.col(ORIGIN)).alias("months"),
    )


def rolling_model_forecast(
    packed: DataFrame, model, spec: SeriesSpec = DEFAULT_SPEC, ratio: float = 0.9, window: Column | int = 2
) -> DataFrame:
    """Holdout rows with the actual value, the ``Forecast`` of a model refitted at every origin, and ``Status``."""
    by_origin = spec.with_keys(*spec.keys, ORIGIN)
    found = model.forecast(rolling_requests(packed, spec, ratio, window), by_origin)
    found = found.select(*spec.keys, spec.time, F.col("ForecastSpend").alias("Forecast"), "Status", "Model")
    return holdout_rows(packed, spec, ratio).join(found, [*spec.keys, spec.time])


def rolling_backtest(packed: DataFrame, spec: SeriesSpec = DEFAULT_SPEC, ratio: float = 0.9) -> DataFrame:
    """Mean, last-value and ARMA forecasts of the monthly changes of every non-stationary series, scored.

    Changes are predicted from rolling origins, as many months at a time as the ARMA model has autoregressive terms;
    its orders have the lowest AIC on the training months. One row per series and model: orders, number of months
    ``N``, ``ChangeMAE`` and ``ChangeMSE``, and ``LevelMAE`` and ``LevelMAPE`` (in percent) of the levels that the predicted changes
    lead to from the last training month. ``WhiteNoise`` judges the ARMA model's training residuals. A failed fit leaves NULL
    scores; no series is dropped.
    """
    keys = list(spec.keys)
    moving = dickey_fuller(packed, keys).where(~F.coalesce("Stationary", F.lit(False))).select(*keys)
    changes = packed.join(moving, keys, "left_semi").where(F.size(VALUES) > 2).select(
        *keys, F.add_months(FIRST, 1).alias(FIRST), lag_difference(F.col(VALUES)).alias(VALUES)
    ).checkpoint()
    training = training_request(changes, ratio).withColumns({"d": F.lit(0), "sd": F.lit(0)})
    orders = best_orders(training, spec, seasonal=False).drop("AIC").checkpoint()
    changes = changes.join(orders, keys, "left").withColumns({c: F.coalesce(c, F.lit(0)) for c in ("p", "d", "q", "sp", "sd", "sq", "s")}).checkpoint()
    arma = ArimaModel("ARMA", (0, 0, 0), (0, 0, 0, 1))
    window = F.greatest("p", F.lit(1))
    models = [MeanModel(), LastValueModel(), arma]
    rows = None
    for model in models:
        one = rolling_model_forecast(changes, model, spec, ratio, window).checkpoint()
        rows = one if rows is None else rows.unionByName(one)

    # The months before the split say where the levels start.
    levels = unpack_series(with_split(changes, ratio), spec, keep=("train_n",)).where(F.col(IDX) >= F.col("train_n")).drop(IDX, N, "train_n", spec.value)
    actual = unpack_series(packed.select(*keys, FIRST, VALUES), spec).select(*keys, spec.time, F.col(spec.value).alias("_level"))
    rows = rows.join(levels.join(actual, [*keys, spec.time]), [*keys, spec.time])
    so_far = Window.partitionBy(*keys, "Model").orderBy(spec.time)
    start = F.first(F.col("_level") - F.col(spec.value)).over(so_far)
    known = F.count("Forecast").over(so_far) == F.count(F.lit(1)).over(so_far)
    rows = rows.withColumn("_path", F.when(known, start + F.sum("Forecast").over(so_far)))
    change, level = F.col("Forecast") - F.col(spec.value), F.col("_path") - F.col("_level")
    whole = F.count("Forecast") == F.count(F.lit(1))
    scores = rows.groupBy(*keys, "Model").agg(
        F.count(F.lit(1)).cast("int").alias("N"), F.when(whole, F.avg(F.abs(change))).alias("ChangeMAE"), F.when(whole, F.avg(change * change)).alias("ChangeMSE"),
        F.when(whole, F.avg(F.abs(level))).alias("LevelMAE"), F.when(whole, 100 * F.avg(scaled_abs_error(F.col("_path"), F.col("_level")))).alias("LevelMAPE"),
    )
    fitted = residuals(training.drop("d", "sd").join(orders, keys), keys)
    noise = is_white_noise(fitted.where(F.col(VALUES).isNotNull()), spec).withColumn("Model", F.lit(arma.name))
    return scores.join(changes.select(*keys, "p", "q"), keys).join(noise, [*keys, "Model"], "left")


def rolling_arma_forecast(packed: DataFrame, spec: SeriesSpec = DEFAULT_SPEC, ratio: float = 0.9, p: int = 2, q: int = 1) -> DataFrame:
    """Holdout months predicted in blocks of ``p`` by an ARMA(p, q) model refitted on all months before each block."""
    return rolling_model_forecast(packed, arma_model(p=p, q=q), spec, ratio, max(p, 1))
