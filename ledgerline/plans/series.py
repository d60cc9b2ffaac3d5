"""Per-series jobs over the monthly panel: splits, differences, baselines, errors and parameters.

The panel is packed once (one row per series with a dense ``values`` array);
positional steps are array expressions and per-series measures are windows or
aggregates on the series keys. ``*_SQL`` statements state the same results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import calendar as C
from ledgerline.operators import metrics as M
from ledgerline.operators import prepare as P
from ledgerline.operators import selection as S
from ledgerline.operators import windows as W
from ledgerline.operators.models import LastValueModel, MeanModel, forecast_request
from ledgerline.operators.tuning import latest_usable_parameters, parameters_per_series
from ledgerline.plans.relational import PANEL_CTE, TOTALS_CTE
from ledgerline.sources.tables import read_table
from ledgerline.spec import DEFAULT_SPEC

SPEC = DEFAULT_SPEC
KEYS = list(SPEC.keys)


def _panel(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    ts = read_table(spark, root, "transformed_spend")
    return ts, P.packed_panel(ts, SPEC)


def totals_request(ts: DataFrame, start, months: int) -> DataFrame:
    """Request whose history is the monthly totals as they are (no gap filling), in month order."""
    totals = P.monthly_totals(ts, SPEC)
    packed = totals.groupBy(*SPEC.keys).agg(
        F.min(SPEC.time).alias(P.FIRST),
        F.transform(
            F.array_sort(F.collect_list(F.struct(F.col(SPEC.time), F.col(SPEC.value)))), lambda x: x[SPEC.value]
        ).alias(P.VALUES),
    )
    return forecast_request(packed, start, months)


def after_table_end(ts: DataFrame):
    """The month after the table's last month (a scalar subquery)."""
    return F.add_months(P.table_last_month(ts, SPEC.time), 1)


# ---------------------------------------------------------------- train_test_split

TRAIN_TEST_SPLIT_SQL = "WITH " + PANEL_CTE + """
SELECT Category, MarketSector, SpendMonth, EvidencedSpend,
       CASE WHEN i <= floor(CAST(n AS DOUBLE) * 0.9) THEN 'train' ELSE 'test' END AS Split
FROM panel"""


def run_train_test_split(spark: SparkSession, root: str, ratio: float = 0.9) -> DataFrame:
    """Each panel row marked 'train' (first floor(n·ratio) rows of its series) or 'test'."""
    _, packed = _panel(spark, root)
    return W.train_test_split(packed, SPEC, ratio)


# ---------------------------------------------------------------- difference / undifference

DIFFERENCE_SQL = "WITH " + PANEL_CTE + """,
d AS (
  SELECT Category, MarketSector, SpendMonth, i, EvidencedSpend AS y,
         EvidencedSpend - LAG(EvidencedSpend, 1) OVER w AS d1,
         EvidencedSpend - LAG(EvidencedSpend, 12) OVER w AS d12
  FROM panel WINDOW w AS (PARTITION BY Category, MarketSector ORDER BY SpendMonth)
),
dd AS (SELECT *, d1 - LAG(d1, 1) OVER (PARTITION BY Category, MarketSector ORDER BY SpendMonth) AS d2 FROM d)
SELECT 1 AS Lag, 1 AS "Order", Category, MarketSector, SpendMonth, d1 AS Value FROM dd WHERE i > 1
UNION ALL
SELECT 1, 2, Category, MarketSector, SpendMonth, d2 FROM dd WHERE i > 2
UNION ALL
SELECT 12, 1, Category, MarketSector, SpendMonth, d12 FROM dd WHERE i > 12"""


def run_difference(spark: SparkSession, root: str) -> DataFrame:
    """Per series, (lag 1, order 1), (lag 1, order 2) and (lag 12, order 1) differences."""
    _, packed = _panel(spark, root)
    parts = [W.difference(packed, SPEC, lag, order) for lag, order in ((1, 1), (1, 2), (12, 1))]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


UNDIFFERENCE_SQL = "WITH " + PANEL_CTE + """,
d AS (
  SELECT Category, MarketSector, SpendMonth, i,
         FIRST_VALUE(EvidencedSpend) OVER w AS anchor,
         EvidencedSpend - LAG(EvidencedSpend, 1) OVER w AS d1
  FROM panel WINDOW w AS (PARTITION BY Category, MarketSector ORDER BY SpendMonth)
)
SELECT Category, MarketSector, SpendMonth,
       anchor + SUM(d1) OVER (PARTITION BY Category, MarketSector ORDER BY SpendMonth
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS Level
FROM d WHERE i > 1"""


def run_undifference(spark: SparkSession, root: str) -> DataFrame:
    """Levels rebuilt from the panel's first differences and each series' first value."""
    _, packed = _panel(spark, root)
    diffs = W.difference_values(F.col(P.VALUES), 1, 1)
    levels = packed.select(
        *KEYS,
        F.add_months(F.col(P.FIRST), 1).alias(P.FIRST),
        W.undifference(diffs, F.element_at(F.col(P.VALUES), 1)).alias(P.VALUES),
    )
    return P.unpack_series(levels, SPEC).select(*KEYS, SPEC.time, F.col(SPEC.value).alias("Level"))


# ---------------------------------------------------------------- baselines on the holdout

PREVIOUS_MONTH_FORECAST_SQL = "WITH " + PANEL_CTE + """,
l AS (SELECT *, LAG(EvidencedSpend) OVER (PARTITION BY Category, MarketSector ORDER BY SpendMonth) AS Forecast
      FROM panel)
SELECT Category, MarketSector, SpendMonth, EvidencedSpend, Forecast
FROM l WHERE i > floor(CAST(n AS DOUBLE) * 0.9)"""


def run_previous_month_forecast(spark: SparkSession, root: str, ratio: float = 0.9) -> DataFrame:
    """Each holdout month predicted by the actual of the month before it."""
    _, packed = _panel(spark, root)
    return W.previous_month_forecast(packed, SPEC, ratio)


def _rolling_sql(kind: str) -> str:
    fc = "AVG(h.EvidencedSpend)" if kind == "mean" else "MAX(CASE WHEN h.i = o.origin THEN h.EvidencedSpend END)"
    return "WITH " + PANEL_CTE + f""",
o AS (
  SELECT *, CAST(floor(CAST(n AS DOUBLE) * 0.9) AS INTEGER) AS t FROM panel
),
o2 AS (
  SELECT *, t + CAST(floor((i - 1 - t) / 2.0) AS INTEGER) * 2 AS origin FROM o WHERE i > t
)
SELECT o.Category, o.MarketSector, o.SpendMonth, o.EvidencedSpend,
       (SELECT {fc} FROM panel h
        WHERE h.Category = o.Category AND h.MarketSector = o.MarketSector AND h.i <= o.origin) AS Forecast
FROM o2 o"""


ROLLING_MEAN_FORECAST_SQL = _rolling_sql("mean")
ROLLING_LAST_FORECAST_SQL = _rolling_sql("last")


def run_rolling_mean_forecast(spark: SparkSession, root: str, window: int = 2, ratio: float = 0.9) -> DataFrame:
    """Rolling-origin blocks of ``window`` months, each predicted by the mean of all rows before it."""
    _, packed = _panel(spark, root)
    return W.rolling_forecast(packed, SPEC, ratio, window, "mean")


def run_rolling_last_forecast(spark: SparkSession, root: str, window: int = 2, ratio: float = 0.9) -> DataFrame:
    """Rolling-origin blocks of ``window`` months, each predicted by the last value before it."""
    _, packed = _panel(spark, root)
    return W.rolling_forecast(packed, SPEC, ratio, window, "last")


# ---------------------------------------------------------------- mean-model backtest and errors

# Holdout rows with the stand-in forecast: the mean of the series' training rows.
BACKTEST_CTE = PANEL_CTE + """,
sp AS (SELECT *, CAST(floor(CAST(n AS DOUBLE) * 0.9) AS INTEGER) AS t FROM panel),
mu AS (SELECT Category, MarketSector, AVG(EvidencedSpend) AS f FROM sp WHERE i <= t GROUP BY ALL),
hold AS (SELECT sp.Category, sp.MarketSector, sp.SpendMonth, sp.EvidencedSpend AS y, mu.f
         FROM sp LEFT JOIN mu USING (Category, MarketSector) WHERE sp.i > sp.t)"""


def mean_backtest(spark: SparkSession, root: str, ratio: float = 0.9) -> tuple[DataFrame, DataFrame]:
    """Holdout actuals and the mean model's forecasts over the same months."""
    _, packed = _panel(spark, root)
    request = W.training_request(packed, ratio)
    forecasts = MeanModel("Mean").forecast(request, SPEC).where(F.col("Status") == "ok")
    return W.holdout_rows(packed, SPEC, ratio), forecasts


ALIGN_HOLDOUT_SQL = "WITH " + BACKTEST_CTE + """
SELECT Category, MarketSector, SpendMonth, y AS EvidencedSpend, f AS Forecast FROM hold WHERE f IS NOT NULL"""


def run_align_holdout(spark: SparkSession, root: str, ratio: float = 0.9) -> DataFrame:
    """Holdout actuals paired with the mean model's forecasts on key and month."""
    holdout, forecasts = mean_backtest(spark, root, ratio)
    return M.align_holdout(holdout, forecasts, SPEC).select(*KEYS, SPEC.time, SPEC.value, "Forecast")


PERCENTAGE_ERROR_SQL = "WITH " + BACKTEST_CTE + """
SELECT Category, MarketSector, SpendMonth, y AS EvidencedSpend, f AS Forecast,
       abs(f - y) / NULLIF(y, 0) AS ErrorFraction
FROM hold WHERE f IS NOT NULL"""


def run_percentage_error(spark: SparkSession, root: str, ratio: float = 0.9) -> DataFrame:
    """Per holdout row, |forecast − actual| / actual (NULL at a zero actual)."""
    holdout, forecasts = mean_backtest(spark, root, ratio)
    a = M.align_holdout(holdout, forecasts, SPEC)
    return a.select(
        *KEYS, SPEC.time, SPEC.value, "Forecast",
        M.error_fraction(F.col("Forecast"), F.col(SPEC.value)).alias("ErrorFraction"),
    )


def _holdout_with_forecast(spark: SparkSession, root: str, ratio: float) -> DataFrame:
    """Every holdout row with its forecast or NULL where the model gave none."""
    holdout, forecasts = mean_backtest(spark, root, ratio)
    f = forecasts.select(*KEYS, SPEC.time, F.col("ForecastSpend").alias("Forecast"))
    return holdout.join(f, [*KEYS, SPEC.time], "left")


MAPE_SQL = "WITH " + BACKTEST_CTE + """
SELECT Category, MarketSector, SpendMonth,
       CASE WHEN COUNT(f) OVER s = COUNT(*) OVER s
            THEN AVG(abs(f - y) / GREATEST(abs(y), pow(2.0, -52))) OVER s END AS MAPE
FROM hold WINDOW s AS (PARTITION BY Category, MarketSector)"""


def run_mape(spark: SparkSession, root: str, ratio: float = 0.9) -> DataFrame:
    """Per series, the mean model's MAPE over its holdout rows, on each holdout row."""
    rows = _holdout_with_forecast(spark, root, ratio)
    return M.mape_on_rows(rows, SPEC).select(*KEYS, SPEC.time, "MAPE")


ERROR_METRICS_SQL = "WITH " + BACKTEST_CTE + """
SELECT Category, MarketSector, CAST(COUNT(*) AS INTEGER) AS N, AVG(abs(f - y)) AS MAE, AVG((f - y) * (f - y)) AS MSE,
       100.0 * AVG(abs(f - y) / GREATEST(abs(y), pow(2.0, -52))) AS MAPE
FROM hold GROUP BY Category, MarketSector"""


def run_error_metrics(spark: SparkSession, root: str, ratio: float = 0.9) -> DataFrame:
    """MAE, MSE and MAPE in percent of the mean model per series over its holdout rows."""
    rows = _holdout_with_forecast(spark, root, ratio)
    return M.error_metrics(rows, SPEC).select(*KEYS, "N", "MAE", "MSE", "MAPE")


IQR_FILTER_SQL = "WITH " + PANEL_CTE + """,
q AS (SELECT Category, MarketSector, quantile_cont(EvidencedSpend, 0.25) AS q1,
             quantile_cont(EvidencedSpend, 0.75) AS q3 FROM panel GROUP BY ALL)
SELECT p.Category, p.MarketSector, p.SpendMonth, p.EvidencedSpend
FROM panel p JOIN q USING (Category, MarketSector)
WHERE p.EvidencedSpend BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)"""


def run_iqr_filter(spark: SparkSession, root: str) -> DataFrame:
    """Panel values within 1.5 interquartile ranges of their series' quartiles."""
    _, packed = _panel(spark, root)
    long = P.unpack_series(packed, SPEC).drop(P.IDX, P.N)
    return M.iqr_filter(long, SPEC.value, SPEC.keys)


# ---------------------------------------------------------------- forecasts on the totals

MEAN_FORECAST_SQL = "WITH " + TOTALS_CTE + """,
m AS (SELECT Category, MarketSector, AVG(v) AS mu FROM totals GROUP BY ALL),
lm AS (SELECT MAX(SpendMonth) AS l FROM transformed_spend),
months AS (SELECT CAST(unnest(generate_series(l + INTERVAL 1 MONTH, l + INTERVAL 26 MONTH, INTERVAL 1 MONTH)) AS DATE)
             AS SpendMonth FROM lm)
SELECT Category, MarketSector, SpendMonth, mu AS ForecastSpend FROM m, months"""


def run_mean_forecast(spark: SparkSession, root: str, randomness: float = 0.0, seed: int = 0) -> DataFrame:
    """Each series' mean monthly total (times seeded noise when ``randomness`` > 0) for 26 months."""
    ts = read_table(spark, root, "transformed_spend")
    request = totals_request(ts, after_table_end(ts), 26)
    out = MeanModel("Mean", randomness, seed).forecast(request, SPEC)
    return out.select(*KEYS, SPEC.time, "ForecastSpend")


COMBINE_FORECASTS_SQL = "WITH " + TOTALS_CTE + """,
m AS (SELECT Category, MarketSector, AVG(v) AS mu, arg_max(v, SpendMonth) AS last FROM totals GROUP BY ALL),
lm AS (SELECT MAX(SpendMonth) AS l FROM transformed_spend),
months AS (SELECT CAST(unnest(generate_series(l + INTERVAL 1 MONTH, l + INTERVAL 26 MONTH, INTERVAL 1 MONTH)) AS DATE)
             AS SpendMonth, CAST(unnest(range(1, 27)) AS INTEGER) AS k FROM lm)
SELECT Category, MarketSector, SpendMonth, mu AS Mean_Forecast, CASE WHEN k <= 12 THEN last END AS Last_Forecast
FROM m, months"""


def run_combine_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """Mean (26 months) and last-value (12 months) forecasts merged into one row per series and month."""
    ts = read_table(spark, root, "transformed_spend")
    start = after_table_end(ts)
    mean = MeanModel("Mean").forecast(totals_request(ts, start, 26), SPEC)
    last = LastValueModel("Last").forecast(totals_request(ts, start, 12), SPEC)
    long = mean.unionByName(last)
    return S.combine_forecasts(long, ["Mean", "Last"], SPEC)


FORECAST_CALENDAR_SQL = """
WITH s AS (SELECT Category, MarketSector, MAX(SpendMonth) AS l FROM transformed_spend
           WHERE Category IS NOT NULL AND MarketSector IS NOT NULL GROUP BY ALL),
lm AS (SELECT MAX(SpendMonth) AS l FROM transformed_spend)
SELECT 'count' AS Mode, Category, MarketSector,
       CAST(unnest(generate_series(lm.l + INTERVAL 1 MONTH, lm.l + INTERVAL 26 MONTH, INTERVAL 1 MONTH)) AS DATE)
         AS SpendMonth
FROM s, lm
UNION ALL
SELECT 'until', Category, MarketSector,
       CAST(unnest(generate_series(l + INTERVAL 1 MONTH, l + INTERVAL 24 MONTH, INTERVAL 1 MONTH)) AS DATE)
FROM s"""


def run_forecast_calendar(
    spark: SparkSession, root: str, months: int = 26, start=None, end=None
) -> DataFrame:
    """Months to forecast per series: ``months`` from a start ('count') and through an end ('until')."""
    ts = read_table(spark, root, "transformed_spend")
    series = P.monthly_totals(ts, SPEC).groupBy(*KEYS).agg(F.max(SPEC.time).alias("_last"))
    count = C.calendar_count(series, SPEC, months, start, default_start=after_table_end(ts))
    until = C.calendar_until(series, SPEC, end)
    return count.select(F.lit("count").alias("Mode"), *KEYS, SPEC.time).unionByName(
        until.select(F.lit("until").alias("Mode"), *KEYS, SPEC.time)
    )


# Holiday names of the generated calendar, as their indicator columns are named.
HOLIDAY_FEATURES_SQL = "WITH " + PANEL_CTE + """,
lm AS (SELECT MAX(SpendMonth) AS l FROM transformed_spend),
fut AS (SELECT s.Category, s.MarketSector,
               CAST(unnest(generate_series(l + INTERVAL 1 MONTH, l + INTERVAL 26 MONTH, INTERVAL 1 MONTH)) AS DATE)
                 AS SpendMonth, CAST(NULL AS DOUBLE) AS EvidencedSpend
        FROM (SELECT DISTINCT Category, MarketSector FROM panel) s, lm),
r AS (SELECT Category, MarketSector, SpendMonth, EvidencedSpend FROM panel UNION ALL SELECT * FROM fut)
SELECT r.*,
  CAST(COALESCE(MAX(CASE WHEN h.HolidayName = 'Boxing Day' THEN 1 END), 0) AS INTEGER) AS is_boxing_day,
  CAST(COALESCE(MAX(CASE WHEN h.HolidayName = 'Boxing Day (substitute)' THEN 1 END), 0) AS INTEGER)
    AS is_boxing_day_substitute,
  CAST(COALESCE(MAX(CASE WHEN h.HolidayName = 'Christmas Day' THEN 1 END), 0) AS INTEGER) AS is_christmas_day,
  CAST(COALESCE(MAX(CASE WHEN h.HolidayName = 'Christmas Day (substitute)' THEN 1 END), 0) AS INTEGER)
    AS is_christmas_day_substitute,
  CAST(COALESCE(MAX(CASE WHEN h.HolidayName = 'Early May bank holiday' THEN 1 END), 0) AS INTEGER)
    AS is_early_may_bank_holiday,
  CAST(COALESCE(MAX(CASE WHEN h.HolidayName = 'Easter Monday' THEN 1 END), 0) AS INTEGER) AS is_easter_monday,
  CAST(COALESCE(MAX(CASE WHEN h.HolidayName = 'Good Friday' THEN 1 END), 0) AS INTEGER) AS is_good_friday,
  CAST(COALESCE(MAX(CASE WHEN h.HolidayName = 'New Year''s Day' THEN 1 END), 0) AS INTEGER) AS is_new_year_s_day,
  CAST(COALESCE(MAX(CASE WHEN h.HolidayName = 'New Year''s Day (substitute)' THEN 1 END), 0) AS INTEGER)
    AS is_new_year_s_day_substitute,
  CAST(COALESCE(MAX(CASE WHEN h.HolidayName = 'Spring bank holiday' THEN 1 END), 0) AS INTEGER)
    AS is_spring_bank_holiday,
  CAST(COALESCE(MAX(CASE WHEN h.HolidayName = 'Summer bank holiday' THEN 1 END), 0) AS INTEGER)
    AS is_summer_bank_holiday
FROM r LEFT JOIN uk_holidays h ON h.HolidayDate = r.SpendMonth
GROUP BY r.Category, r.MarketSector, r.SpendMonth, r.EvidencedSpend"""


def run_holiday_features(spark: SparkSession, root: str, months: int = 26) -> DataFrame:
    """Panel rows plus each series' next ``months`` months, with one 0/1 column per bank holiday."""
    ts, packed = _panel(spark, root)
    hol = read_table(spark, root, "uk_holidays")
    panel = P.unpack_series(packed, SPEC).select(*KEYS, SPEC.time, SPEC.value)
    future = C.calendar_count(packed.select(*KEYS), SPEC, months, default_start=after_table_end(ts))
    rows = panel.unionByName(future.withColumn(SPEC.value, F.lit(None).cast("double")))
    return C.add_holiday_features(rows, hol, SPEC)


# ---------------------------------------------------------------- stored parameters

USABLE_PARAMETERS_CTE = """
usable AS (
  SELECT * FROM tuned_parameters
  WHERE (Model IN ('SARIMA', 'ARIMA') AND p IS NOT NULL AND d IS NOT NULL AND q IS NOT NULL)
     OR (Model = 'Prophet' AND ChangepointPriorScale IS NOT NULL AND SeasonalityPriorScale IS NOT NULL)
),
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY Category, MarketSector, Model
      ORDER BY TunedAt DESC, p NULLS LAST, d NULLS LAST, q NULLS LAST, sp NULLS LAST, sd NULLS LAST, sq NULLS LAST,
               s NULLS LAST, ChangepointPriorScale NULLS LAST, SeasonalityPriorScale NULLS LAST) AS rn
    FROM usable)
  WHERE rn = 1
)"""

LATEST_TUNED_PARAMETERS_SQL = "WITH " + USABLE_PARAMETERS_CTE + """
SELECT Category, MarketSector, Model, p, d, q, sp, sd, sq, s, ChangepointPriorScale, SeasonalityPriorScale, TunedAt
FROM latest"""


def run_latest_tuned_parameters(spark: SparkSession, root: str) -> DataFrame:
    """Current usable parameters per Category, MarketSector and model from the tuning history."""
    tuned = read_table(spark, root, "tuned_parameters")
    return latest_usable_parameters(tuned)


REUSE_PARAMETERS_SQL = "WITH " + TOTALS_CTE + "," + USABLE_PARAMETERS_CTE + """,
series AS (SELECT DISTINCT Category, MarketSector FROM totals),
models AS (SELECT * FROM (VALUES ('SARIMA'), ('ARIMA'), ('Prophet')) m(Model))
SELECT s.Category, s.MarketSector, m.Model, l.p, l.d, l.q, l.sp, l.sd, l.sq, l.s,
       l.ChangepointPriorScale, l.SeasonalityPriorScale, l.Model IS NULL AS NeedsTuning
FROM series s CROSS JOIN models m
LEFT JOIN latest l ON l.Category = s.Category AND l.MarketSector = s.MarketSector AND l.Model = m.Model"""


def run_reuse_parameters(spark: SparkSession, root: str) -> DataFrame:
    """Per panel series and model, its current stored parameters, or a flag that it needs tuning."""
    ts, packed = _panel(spark, root)
    tuned = read_table(spark, root, "tuned_parameters")
    return parameters_per_series(packed.select(*KEYS), tuned)
