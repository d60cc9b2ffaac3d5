"""NumPy kernels against closed forms, brute force and planted series."""

import numpy as np
import pytest

from ledgerline.functions import additive as AD
from ledgerline.functions import stl as STL


def test_stl_components_add_up_and_find_the_season():
    t = np.arange(96)
    season = 10 * np.sin(2 * np.pi * t / 12)
    y = 0.5 * t + season + np.random.default_rng(10).normal(size=96) * 0.1
    s, tr, r = STL.stl(y)
    assert np.allclose(s + tr + r, y)
    assert np.corrcoef(s[12:-12], season[12:-12])[0, 1] > 0.99
    assert np.abs(r[12:-12]).max() < 2.0
    with pytest.raises(ValueError):
        STL.stl(y[:20])


def test_additive_model_recovers_trend_break_and_season():
    import datetime as dt

    dates = [dt.date(2015 + (i // 12), i % 12 + 1, 1) for i in range(96)]
    t = np.arange(96)
    trend = np.where(t < 60, 100 + 2 * t, 220 - 1.0 * (t - 60))
    season = 20 * np.sin(2 * np.pi * t / 12)
    y = trend + season + np.random.default_rng(11).normal(size=96)
    model = AD.fit(dates, y, None, [], 0.5, 10.0)
    comp = AD.components(model, dates, None)
    assert np.abs(comp["yhat"] - (trend + season)).mean() < 5.0
    future = [dt.date(2023, m, 1) for m in range(1, 13)]
    fc = AD.components(model, future, None)["yhat"]
    truth = 220 - 1.0 * (np.arange(96, 108) - 60) + 20 * np.sin(2 * np.pi * np.arange(96, 108) / 12)
    assert np.abs(fc - truth).mean() < 15.0
    lo, hi = AD.intervals(model, future, fc)
    assert (lo <= fc).all() and (fc <= hi).all()
