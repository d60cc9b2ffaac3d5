"""Unit-root tests and ARIMA models against NumPy regressions, closed forms and planted series."""

import datetime as dt
import math
from statistics import NormalDist

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.functions.distributions import chi_squared_upper_tail, normal_quantile
from ledgerline.operators.diagnostics import residual_diagnostics, stl_decompose
from ledgerline.operators.rolling import  rolling_backtest

START = dt.date(2000, 1, 1)
KEYS = ["Category", "MarketSector"]


def _packed(spark, series, orders=None):
    rows = [("c", name, START, [float(v) for v in values], *(orders[name] if orders else ())) for name, values in series.items()]
    more = ", p int, d int, q int, sp int, sd int, sq int, s int" if orders else ""
    return spark.createDataFrame(rows, f"Category string, MarketSector string, first_month date, values array<double>{more}")


def _planted(seed, n, ar=(), ma=(), sar=0.0, sma=0.0):
    """Made-up series of a product of ordinary and yearly terms."""
    a = np.convolve(np.r_[1, -np.array(ar)], np.r_[1, np.zeros(11), -sar])
    m = np.convolve(np.r_[1, np.array(ma)], np.r_[1, np.zeros(11), sma])
    e = np.random.default_rng(seed).normal(size=n + 100)
    x = np.zeros(n + 100)
    for t in range(30, n + 100):
        x[t] = m @ e[t - np.arange(len(m))] - a[1:] @ x[t - np.arange(1, len(a))]
    return x[100:]


def _regression(x, lags, skip):
    dx = np.diff(x)
    t = np.arange(skip, len(dx))
    design = np.column_stack([np.ones(len(t)), x[t], *[dx[t - j] for j in range(1, lags + 1)]])
    beta, *_ = np.linalg.lstsq(design, dx[t], rcond=None)
    rest = dx[t] - design @ beta
    error = math.sqrt(rest @ rest / (len(t) - lags - 2) * np.linalg.inv(design.T @ design)[1, 1])
    return len(t) * math.log(rest @ rest) + 2 * lags, beta[1] / error, len(t)


def test_rolling_backtest_scores_walks_and_keeps_short_series(spark):
    walk = np.random.default_rng(4).normal(size=100).cumsum()
    got = rolling_backtest(_packed(spark, {"noise": np.random.default_rng(5).normal(size=100), "walk": walk, "short": [1.0, 2.0, 4.0, 7.0]})).collect()
    assert {(r.MarketSector, r.Model) for r in got} == {(s, m) for s in ("walk", "short") for m in ("Mean", "Last", "ARMA")}
    mean = next(r for r in got if r.MarketSector == "walk" and r.Model == "Mean")
    changes, step, path, guess = np.diff(walk), max(mean.p, 1), walk[89], []
    for origin in range(89, 99, step):
        guess += [changes[:origin].mean()] * min(step, 99 - origin)
    assert mean.ChangeMAE == pytest.approx(np.abs(changes[89:] - guess).mean())
    assert mean.LevelMAE == pytest.approx(np.abs(path + np.cumsum(guess) - walk[90:]).mean())


def test_residual_diagnostics_and_distributions(spark):
    y = np.random.default_rng(7).normal(size=50).cumsum()
    orders = {"walk": (0, 1, 0, 0, 0, 0, 0), "short": (3, 0, 3, 0, 0, 0, 0)}
    got = {r.MarketSector: r for r in residual_diagnostics(_packed(spark, {"walk": y, "short": [1.0, 2.0]}, orders)).collect()}
    walk, steps = got["walk"], np.diff(y)
    assert [x.Residual for x in walk.Residuals] == pytest.approx(steps) and walk.Residuals[0].SpendMonth == dt.date(2000, 2, 1)
    z = np.sort((steps - steps.mean()) / steps.std())
    assert [x.Sample for x in walk.QuantilePoints] == pytest.approx(z)
    assert [x.Theoretical for x in walk.QuantilePoints] == pytest.approx([NormalDist().inv_cdf((i + 0.5) / 49) for i in range(49)])
    assert [x.Count for x in walk.Histogram] == np.histogram(z, 10)[0].tolist()
    assert (got["short"].Status, got["short"].Residuals) == ("too_short", None)
    # 5% critical values of the chi-squared law for 1 to 10 degrees of freedom.
    critical = [3.841, 5.991, 7.815, 9.488, 11.070, 12.592, 14.067, 15.507, 16.919, 18.307]
    df = spark.createDataFrame([(x, k) for k, x in enumerate(critical, 1)] + [(0.0, 3), (90.0, 1)], "x double, k int")
    tails = [r[0] for r in df.select(F.expr(chi_squared_upper_tail("x", "k"))).collect()]
    assert tails[:-2] == pytest.approx([0.05] * 10, abs=2e-4) and tails[-2] == 1 and tails[-1] == pytest.approx(math.erfc(math.sqrt(45)))
    assert spark.range(1).select(F.expr(normal_quantile("0.975D"))).first()[0] == pytest.approx(1.959963984540054)


def test_a_planted_season_is_separated(spark):
    t = np.arange(96)
    season = 10 * np.sin(2 * np.pi * t / 12)
    rows = stl_decompose(_packed(spark, {"y": 0.5 * t + season, "short": [1.0] * 20})).orderBy("SpendMonth").collect()
    found = [r for r in rows if r.MarketSector == "y"]
    assert np.abs(np.array([r.Seasonal for r in found]) - season).max() < 0.5 and np.abs([r.Remainder for r in found]).max() < 0.5
    assert {(r.Trend, r.Status) for r in rows if r.MarketSector == "short"} == {(None, "too_short")}
