"""Diagnostic jobs over every series of the monthly panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import diagnostics as D
from ledgerline.operators import prepare as P
from ledgerline.operators.unit_root import dickey_fuller, differences_needed
from ledgerline.plans.relational import PANEL_CTE
from ledgerline.sources.tables import read_table
from ledgerline.spec import DEFAULT_SPEC

SPEC = DEFAULT_SPEC


def _packed(spark: SparkSession, root: str) -> DataFrame:
    return P.packed_panel(read_table(spark, root, "transformed_spend"), SPEC)


ACF_SQL = "WITH " + PANEL_CTE + """,
m AS (SELECT Category, MarketSector, n, AVG(EvidencedSpend) AS mu FROM panel GROUP BY Category, MarketSector, n),
c AS (SELECT p.Category, p.MarketSector, p.i, p.EvidencedSpend - m.mu AS d FROM panel p JOIN m USING (Category, MarketSector)),
lags AS (SELECT Category, MarketSector, n, CAST(unnest(range(0, LEAST(20, n - 1) + 1)) AS INTEGER) AS Lag FROM m),
ck AS (
  SELECT l.Category, l.MarketSector, l.n, l.Lag, SUM(a.d * b.d) / l.n AS ck
  FROM lags l
  JOIN c a ON a.Category = l.Category AND a.MarketSector = l.MarketSector
  JOIN c b ON b.Category = l.Category AND b.MarketSector = l.MarketSector AND b.i = a.i - l.Lag
  GROUP BY l.Category, l.MarketSector, l.n, l.Lag
),
acf AS (
  SELECT k.Category, k.MarketSector, k.n, k.Lag,
         CASE WHEN k.Lag = 0 THEN 1.0 WHEN z.ck <> 0 THEN k.ck / z.ck END AS ACF
  FROM ck k JOIN ck z ON z.Category = k.Category AND z.MarketSector = k.MarketSector AND z.Lag = 0
)
SELECT Category, MarketSector, Lag, ACF,
       CASE WHEN Lag = 0 THEN 0.0
            WHEN Lag = 1 THEN 1.96 * sqrt(1.0 / n)
            ELSE 1.96 * sqrt((1.0 + 2.0 * SUM(CASE WHEN Lag >= 1 THEN ACF * ACF END) OVER (
                   PARTITION BY Category, MarketSector ORDER BY Lag ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
                 / n) END AS Band
FROM acf"""


def run_acf(spark: SparkSession, root: str, max_lag: int = 20) -> DataFrame:
    """Per series, autocorrelations at lags 0 … 20 with Bartlett 95% bands."""
    return D.acf(_packed(spark, root), SPEC, max_lag)


def run_pacf(spark: SparkSession, root: str, max_lag: int = 20) -> DataFrame:
    """Per series, partial autocorrelations at lags 1 … 20 (Durbin-Levinson) with 95% bands."""
    return D.pacf(_packed(spark, root), SPEC, max_lag)


def run_ljung_box(spark: SparkSession, root: str) -> DataFrame:
    """Per series, Ljung-Box statistics at lags 1 … 10 and a white-noise verdict."""
    return D.ljung_box(_packed(spark, root), SPEC)


def run_adf_test(spark: SparkSession, root: str) -> DataFrame:
    """Per series, the augmented Dickey-Fuller statistic, lag, observations, 1% value and verdict."""
    return dickey_fuller(_packed(spark, root), SPEC.keys)


def run_integration_order(spark: SparkSession, root: str) -> DataFrame:
    """Per series, the first differences needed before the Dickey-Fuller test passes; 0 on error."""
    return differences_needed(_packed(spark, root), SPEC)


def run_seasonal_integration_order(spark: SparkSession, root: str) -> DataFrame:
    """Per series, the lag-12 differencing rounds needed before the Dickey-Fuller test passes; 0 on error."""
    return differences_needed(_packed(spark, root), SPEC, period=12, out="sd")


def run_stl_decompose(spark: SparkSession, root: str) -> DataFrame:
    """Per series and month, observed, trend, seasonal and remainder components with period 12."""
    return D.stl_decompose(_packed(spark, root), SPEC)


def run_random_walk_screen(spark: SparkSession, root: str) -> DataFrame:
    """Per series, ADF on levels, first and second differences, with correlograms of the levels
    and of the first stationary stage."""
    return D.random_walk_screen(_packed(spark, root), SPEC)
