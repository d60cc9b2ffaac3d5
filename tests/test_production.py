"""Production forecasts over small tables whose best forecasts are known."""

import datetime as dt

import numpy as np
import pytest

from ledgerline.operators.additive_jobs import additive_forecast
from ledgerline.plans import jobs, production
from tests.compare import assert_same_rows
from tests.conftest import data_path

MONTHS = [dt.date(2015 + i // 12, i % 12 + 1, 1) for i in range(60)]
PARAMETERS = (
    "Category string, MarketSector string, Model string, p int, d int, q int, sp int, sd int, sq int, s int, "
    "ChangepointPriorScale double, SeasonalityPriorScale double, TunedAt timestamp"
)


def test_stored_parameters_lead_to_known_forecasts(spark, tmp_path):
    yearly = [100.0 + 40 * (i % 12) + (i % 5) for i in range(60)]
    rows = [(m, "A", "x", v) for m, v in zip(MONTHS, yearly)] + [(m, "B", "x", 5.0) for m in MONTHS]
    now = dt.datetime(2020, 1, 1)
    stored = [("A", "x", "SARIMA", 0, 0, 0, 0, 1, 0, 12, None, None, now), ("A", "x", "ARIMA", 0, 1, 0, 0, 0, 0, 0, None, None, now)]
    tables = {
        "transformed_spend": spark.createDataFrame(rows, "SpendMonth date, Category string, MarketSector string, EvidencedSpend double"),
        "series_watchlist": spark.createDataFrame([("A", "x"), ("A", "x"), ("C", None)], "Category string, MarketSector string"),
        "tuned_parameters": spark.createDataFrame(stored, PARAMETERS),
        "uk_holidays": spark.createDataFrame([(dt.date(2016, 1, 1), "New Year")], "HolidayDate date, HolidayName string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    got = production.run_forecast_all_models(spark, str(tmp_path), 14).orderBy("SpendMonth").collect()
    assert [r.SpendMonth for r in got] == [dt.date(2020 + i // 12, i % 12 + 1, 1) for i in range(14)]
    assert [r.SARIMA_Forecast for r in got] == pytest.approx([*yearly[48:], *yearly[48:50]])
    assert [r.ARIMA_Forecast for r in got] == pytest.approx([yearly[-1]] * 14)
    # The additive model finds the season too, so either may win, but never the last value.
    assert {r["Model Suggested"] for r in got} <= {"SARIMA", "Prophet"}
    assert np.abs(np.array([r["Suggested Forecast"] for r in got]) - [*yearly[48:], *yearly[48:50]]).max() < 15


def test_comparison_table_holds_the_errors_of_every_model(spark):
    root = data_path("sf0.001")
    got = jobs.run_compare_models(spark, root).select("Category", "MarketSector", "SpendMonth", "EvidencedSpend", "`Last Forecast`", "`Last MAPE`")
    series = "SELECT Category, MarketSector, SpendMonth, SUM(CASE WHEN NOT isnan(EvidencedSpend) THEN EvidencedSpend ELSE 0 END) AS y FROM transformed_spend WHERE Category IS NOT NULL AND MarketSector IS NOT NULL GROUP BY ALL"
    statement = f"""
    WITH s AS ({series}), f AS (SELECT Category, MarketSector, MIN(SpendMonth) AS a FROM s GROUP BY ALL),
    c AS (SELECT Category, MarketSector, CAST(unnest(generate_series(a, (SELECT MAX(SpendMonth) FROM transformed_spend), INTERVAL 1 MONTH)) AS DATE) AS SpendMonth FROM f),
    p AS (SELECT c.*, COALESCE(y, 0) AS y, row_number() OVER w AS i, COUNT(*) OVER (PARTITION BY Category, MarketSector) AS n
          FROM c LEFT JOIN s USING (Category, MarketSector, SpendMonth) WINDOW w AS (PARTITION BY Category, MarketSector ORDER BY SpendMonth)),
    t AS (SELECT Category, MarketSector, arg_max(y, i) AS last FROM p WHERE i <= floor(n * CAST(0.9 AS DOUBLE)) GROUP BY ALL)
    SELECT Category, MarketSector, SpendMonth, y AS EvidencedSpend, last AS "Last Forecast",
           CASE WHEN last IS NOT NULL THEN AVG(abs(last - y) / greatest(abs(y), pow(2, -52))) OVER (PARTITION BY Category, MarketSector) END AS "Last MAPE"
    FROM p LEFT JOIN t USING (Category, MarketSector) WHERE i > floor(n * CAST(0.9 AS DOUBLE))"""
    assert_same_rows(got, statement, root)


def test_additive_forecasts_follow_a_planted_trend_and_season(spark):
    season = [30 * np.sin(2 * np.pi * i / 12) for i in range(96)]
    rows = [("c", "planted", MONTHS[0], [float(200 + 2 * i + s) for i, s in enumerate(season[:84])]), ("c", "single", MONTHS[0], [5.0])]
    packed = spark.createDataFrame(rows, "Category string, MarketSector string, first_month date, values array<double>")
    request = packed.selectExpr("*", "add_months(first_month, 84) as start_month", "12 as months", "cast(null as array<string>) as holidays")
    found = additive_forecast(request, with_components=True, samples=50).orderBy("SpendMonth").collect()
    planted = [r for r in found if r.MarketSector == "planted"]
    assert np.abs(np.array([r.ForecastSpend for r in planted]) - [200 + 2 * i + season[i] for i in range(84, 96)]).max() < 15
    assert all(r.Lower <= r.ForecastSpend <= r.Upper and r.Trend + r.Yearly + r.Holidays == pytest.approx(r.ForecastSpend) for r in planted)
    assert {r.Status for r in planted} == {"ok"} and {(r.Status, r.ForecastSpend) for r in found if r.MarketSector == "single"} == {("failed", None)}
