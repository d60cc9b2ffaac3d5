"""Operators on small tables built here, including odd rows (NULL keys, NaN, repeats, gaps)."""

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.operators import diagnostics as D
from ledgerline.operators import prepare as P
from ledgerline.operators import models as MO
from ledgerline.operators.calendar import add_holiday_features
from ledgerline.operators.models import CustomModel, MeanModel, forecast_request
from ledgerline.plans import jobs
from ledgerline.spec import SeriesSpec

# Made-up harbour and park budgets: three series with gaps, up to May.
DETAIL = [
    ("2019-01-01", "Harbour", "Estates", "Fuel", "Diesel", 10.0),
    ("2019-03-01", "Harbour", "Estates", "Fuel", "Diesel", 12.5),
    ("2019-02-01", "Harbour", "Estates", "Fuel", "Heating", 7.0),
    ("2019-03-01", "Parks", "Grounds", "Tools", "Mowers", 3.0),
    ("2019-05-01", "Parks", "Grounds", "Tools", "Mowers", 4.0),
]
SCHEMA = "SpendMonth date, MarketSector string, Pillar string, Category string, SubCategory string, EvidencedSpend double"


def detail(spark, rows=DETAIL):
    data = [(dt.date.fromisoformat(r[0]), *r[1:]) for r in rows]
    return spark.createDataFrame(data, SCHEMA)


def _packed(spark, series):
    rows = [("c", k, dt.date(2020, 1, 1), [float(v) for v in vals]) for k, vals in series.items()]
    return spark.createDataFrame(rows, "Category string, MarketSector string, first_month date, values array<double>")


def test_pacf_and_ljung_box_match_brute_force(spark):
    rng = np.random.default_rng(12)
    series = {"a": rng.normal(size=40), "b": np.cumsum(rng.normal(size=30)), "flat": np.zeros(20), "short": [1.0, 2.0]}
    packed = _packed(spark, series)
    pac = {(r.MarketSector, r.Lag): r.PACF for r in D.pacf(packed).collect()}
    lb = {(r.MarketSector, r.Lag): (r.Q, r.PValue) for r in D.ljung_box(packed).collect()}
    for name in ("a", "b"):
        y = np.asarray(series[name])
        n = len(y)
        d = y - y.mean()
        r = np.array([(d[k:] * d[: n - k]).sum() / n for k in range(21)]) / ((d * d).sum() / n)
        for k in range(1, min(20, n // 2 - 1) + 1):
            toeplitz = np.array([[r[abs(i - j)] for j in range(k)] for i in range(k)])
            phi = np.linalg.solve(toeplitz, r[1: k + 1])
            assert pac[(name, k)] == pytest.approx(phi[-1], abs=1e-9)
        for h in range(1, 11):
            q = n * (n + 2) * sum(r[k] ** 2 / (n - k) for k in range(1, h + 1))
            assert lb[(name, h)][0] == pytest.approx(q, rel=1e-9)
    assert all(v is None for (s, _), v in pac.items() if s == "flat")
    assert not any(s in ("flat", "short") for s, _ in lb)


def test_custom_model_failures_stay_with_their_series(spark):
    packed = _packed(spark, {"ok": [1.0, 2.0, 3.0, 4.0], "bad": [1.0]})

    def repeat_last(history, months):
        if len(history) < 2:
            raise ValueError("too short")
        return [history["EvidencedSpend"].iloc[-1]] * len(months)

    req = forecast_request(packed, F.lit(dt.date(2021, 1, 1)), 3)
    got = {(r.MarketSector, r.Status, r.ForecastSpend) for r in CustomModel(repeat_last).forecast(req).collect()}
    assert got == {("ok", "ok", 4.0), ("bad", "failed", None)}


def test_packed_rows_are_spread_over_every_fitting_task(spark):
    from ledgerline.operators.series_jobs import spread_rows

    rows = [(f"c{i % 50}", f"s{i % 7}", float(i)) for i in range(2000)]
    packed = (
        spark.createDataFrame(rows, "Category string, MarketSector string, v double")
        .groupBy("Category", "MarketSector").agg(F.collect_list("v").alias("values"))
    )
    spread = spread_rows(packed, 8, ["Category", "MarketSector"])
    used = spread.select(F.spark_partition_id().alias("pid")).distinct().count()
    assert used == 8
    assert spread.count() == packed.count()


@pytest.mark.parametrize(
    "keys,added", [((), 1), (("MarketSector", "Category"), 3), (("MarketSector", "SubCategory"), 7)]
)
def test_each_series_gets_its_empty_months_up_to_the_last_month_of_the_table(spark, keys, added):
    out = P.fill_missing_months(detail(spark), "SpendMonth", "EvidencedSpend", keys)
    assert out.count() == len(DETAIL) + added
    assert out.where("Pillar is null and EvidencedSpend = 0").count() == added
    assert P.fill_missing_months(out, "SpendMonth", "EvidencedSpend", keys).count() == len(DETAIL) + added


def test_missing_keys_form_a_series_and_missing_amounts_count_as_nothing(spark):
    odd = [("2019-02-01", None, "Estates", None, "Other", float("nan")), ("2019-04-01", None, "Estates", None, "Other", None)]
    out = P.fill_missing_months(detail(spark, DETAIL + odd), "SpendMonth", "EvidencedSpend", ("MarketSector", "Category"))
    amounts = [r.EvidencedSpend for r in out.where("MarketSector is null").collect()]
    assert len(amounts) == 4 and not any(a is None or np.isnan(a) for a in amounts)


def test_panel_results_do_not_depend_on_partitioning(spark):
    spec = SeriesSpec(("MarketSector", "SubCategory"))
    one, many = (sorted(P.monthly_panel(df, spec).collect()) for df in (detail(spark), detail(spark).repartition(7)))
    assert one == many and len(one) == 12


def test_active_series_are_ordered_by_total_on_active_frameworks(spark):
    customers = spark.createDataFrame([(11, "Quay", "Water"), (12, "Lane", "Roads")], "CustomerKey long, CustomerName string, MarketSector string")
    frameworks = spark.createDataFrame([("F-1", "Live"), ("F-2", "Expired")], "FrameworkNumber string, Status string")
    rows = [(11, "Paint", "F-1", 50), (12, "Paint", "F-1", 70), (None, "Cement", "F-1", 60), (12, "Cement", "F-2", 900), (11, "Sand", None, 80)]
    facts = spark.createDataFrame(
        [(u, c, f, Decimal(a)) for u, c, f, a in rows], "CustomerURN long, Category string, FrameworkNumber string, EvidencedSpend decimal(18,2)"
    )
    got = [(r.Category, r.MarketSector) for r in P.active_series(facts, frameworks, customers).orderBy("Rank").collect()]
    assert got == [("Paint", "Roads"), ("Cement", "Unassigned"), ("Paint", "Water")]


def test_noise_around_the_mean_is_bounded_and_repeatable(spark):
    req = forecast_request(_packed(spark, {"s": [40.0, 60.0]}), F.lit(dt.date(2020, 3, 1)), 24)
    runs = [sorted(r.ForecastSpend for r in MeanModel("Mean", 0.2, seed=9).forecast(req).collect()) for _ in range(2)]
    assert runs[0] == runs[1] and len(set(runs[0])) > 1
    assert 40 <= runs[0][0] and runs[0][-1] <= 60


def _path(model, packed, start, months):
    rows = model.forecast(forecast_request(packed, F.lit(start), months)).orderBy("SpendMonth").collect()
    return [r.ForecastSpend for r in rows]


def test_expression_models_continue_closed_forms(spark):
    season = [float(100 + i % 12) for i in range(30)]
    packed = _packed(spark, {"season": season})
    assert _path(MO.SeasonalNaiveModel(), packed, dt.date(2022, 7, 1), 14) == [100.0 + i % 12 for i in range(30, 44)]
    # The request may start later than the month after the history.
    assert _path(MO.SeasonalNaiveModel(), packed, dt.date(2022, 9, 1), 2) == [100.0 + 32 % 12, 100.0 + 33 % 12]
    line = _packed(spark, {"line": [5.0, 7.0, 9.0]})
    assert _path(MO.DriftModel(), line, dt.date(2020, 4, 1), 3) == [11.0, 13.0, 15.0]
    assert _path(MO.SmoothingModel(alpha=0.5), line, dt.date(2020, 4, 1), 2) == [7.5, 7.5]
    y = np.random.default_rng(3).normal(size=40).cumsum()
    d = y - y.mean()
    r = [float(d[k:] @ d[: 40 - k]) for k in range(3)]
    phi = np.linalg.solve([[r[0], r[1]], [r[1], r[0]]], r[1:])
    one = phi @ d[[-1, -2]]
    want = [one + y.mean(), phi @ [one, d[-1]] + y.mean()]
    assert _path(MO.AutoregressiveModel(order=2), _packed(spark, {"ar": y}), dt.date(2023, 5, 1), 2) == pytest.approx(want)


def test_models_survive_short_and_constant_series(spark):
    packed = _packed(spark, {"one": [2.0], "flat": [0.1] * 15})
    req = forecast_request(packed, F.add_months("first_month", F.size("values")), 2)
    for model in jobs.all_models():
        rows = model.forecast(req).collect()
        assert len(rows) == 4
        assert all(r.ForecastSpend == pytest.approx(0.1) for r in rows if r.MarketSector == "flat"), model.name


def test_a_failing_model_leaves_the_others_and_the_winner_is_attached(spark):
    def broken(history, months):
        raise ValueError("made to fail")

    packed = _packed(spark, {"line": [float(i) for i in range(1, 31)]})
    models = [MeanModel(), CustomModel(broken), MO.DriftModel()]
    _, best = jobs.backtest(packed, models)
    req = forecast_request(packed, F.lit(dt.date(2022, 7, 1)), 2)
    rows = jobs.final_forecasts(packed, req, models, best).orderBy("SpendMonth").collect()
    assert [r["Suggested Forecast"] for r in rows] == pytest.approx([31.0, 32.0])


def test_diagnostics_of_constant_and_very_short_series(spark):
    packed = _packed(spark, {"six": [0.1] * 6, "twelve": [0.1] * 12, "one": [3.0], "two": [3.0, 4.0]})
    assert {r.ACF for r in D.acf(packed).where("Lag > 0 and MarketSector in ('six', 'twelve')").collect()} == {None}
    assert {r.PACF for r in D.pacf(packed).collect()} == {None}
    assert D.ljung_box(packed).count() == 0
    assert D.random_walk_screen(packed).count() == 12


def test_any_number_of_holiday_names(spark):
    names = [(dt.date(2019, 1, 1), "Feast of " + "".join("abcdefghij"[int(c)] for c in str(i))) for i in range(1001)]
    out = add_holiday_features(detail(spark).limit(1), spark.createDataFrame(names, "HolidayDate date, HolidayName string"))
    assert len(out.columns) == 6 + 1001
