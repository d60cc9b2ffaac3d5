"""Additive trend + yearly season + holiday model, fitted at its posterior mode (NumPy kernel).

The model of Taylor & Letham (2018): a piecewise-linear trend with changepoints
in the first 80% of the history, a Fourier series for the yearly season and one
effect per holiday. Amounts are scaled by their largest absolute value and time
to [0, 1] over the history. Priors: Laplace on the trend changes (scale
``changepoint_prior_scale``), normal on the seasonal terms (``seasonality_prior_scale``)
and on the holiday effects (scale 10), normal(0, 5) on the base rate and offset,
half-normal(0, 0.5) on the noise. The mode is found by alternating a penalised
least-squares solve (the L1 term by iterative reweighting) with a noise update.
Bounds come from simulating future trend changes and noise.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

import numpy as np

YEAR_DAYS = 365.25
HOLIDAY_PRIOR_SCALE = 10.0
# Prior scales tried by the tuner: changepoint scales times seasonality scales.
CHANGEPOINT_SCALES = (0.001, 0.01, 0.1, 0.5)
SEASONALITY_SCALES = (0.01, 0.1, 1.0, 10.0)
DEFAULT_CHANGEPOINT_SCALE = 0.05
DEFAULT_SEASONALITY_SCALE = 10.0
INTERVAL_WIDTH = 0.8


@dataclass
class AdditiveFit:
    beta: np.ndarray
    sigma: float
    y_scale: float
    t0: float
    t_span: float
    changepoints: np.ndarray
    yearly: bool
    holiday_names: list[str]
    status: str = "ok"


def _days(dates: list[_dt.date]) -> np.ndarray:
    return np.array([d.toordinal() for d in dates], dtype=float)


def _changepoints(t: np.ndarray, n_changepoints: int = 25, share: float = 0.8) -> np.ndarray:
    hist = int(np.floor(len(t) * share))
    n_cp = min(n_changepoints, hist - 1)
    if n_cp <= 0:
        return np.empty(0)
    idx = np.linspace(0, hist - 1, n_cp + 1).round().astype(int)
    return t[idx[1:]]


def _design(t, days, changepoints, yearly, holidays, order=10):
    cols = [np.ones_like(t), t]
    cols += [np.maximum(t - c, 0.0) for c in changepoints]
    n_trend = len(cols)
    if yearly:
        for f in range(1, order + 1):
            ang = 2.0 * np.pi * f * days / YEAR_DAYS
            cols += [np.sin(ang), np.cos(ang)]
    n_season = len(cols) - n_trend
    if holidays is not None and holidays.shape[1]:
        cols += [holidays[:, j] for j in range(holidays.shape[1])]
    return np.column_stack(cols), n_trend, n_season


def fit(
    dates: list[_dt.date], y: np.ndarray, holidays: np.ndarray | None, holiday_names: list[str],
    changepoint_prior_scale: float = DEFAULT_CHANGEPOINT_SCALE,
    seasonality_prior_scale: float = DEFAULT_SEASONALITY_SCALE, iterations: int = 40,
) -> AdditiveFit:
    """Posterior mode of the additive model for one series (needs two rows).

    ``status`` is not_converged when the coefficients, which are at most about 1, still move by 0.001 after all ``iterations``.
    """
    y = np.asarray(y, dtype=float)
    if len(y) < 2 or not np.isfinite(y).all():
        raise ValueError("need two finite rows")
    days = _days(dates)
    t0, span = days[0], max(days[-1] - days[0], 1.0)
    t = (days - t0) / span
    y_scale = float(np.abs(y).max()) or 1.0
    ys = y / y_scale
    cps = _changepoints(t)
    yearly = (days[-1] - days[0]) >= 2 * YEAR_DAYS - 1
    x, n_trend, n_season = _design(t, days, cps, yearly, holidays)
    p = x.shape[1]
    # Prior precisions: base offset and rate N(0, 5); seasonal N(0, s); holidays N(0, 10).
    base_prec = np.zeros(p)
    base_prec[:2] = 1.0 / 25.0
    base_prec[n_trend: n_trend + n_season] = 1.0 / seasonality_prior_scale ** 2
    base_prec[n_trend + n_season:] = 1.0 / HOLIDAY_PRIOR_SCALE ** 2
    delta = slice(2, n_trend)
    beta = np.zeros(p)
    sigma = max(float(np.std(ys)), 1e-3)
    xtx = x.T @ x
    xty = x.T @ ys
    moved = 0.0
    for _ in range(iterations):
        prec = base_prec.copy()
        prec[delta] = 1.0 / (changepoint_prior_scale * (np.abs(beta[delta]) + 1e-6))
        a = xtx / sigma ** 2 + np.diag(prec)
        new_beta = np.linalg.solve(a, xty / sigma ** 2)
        rss = float(((ys - x @ new_beta) ** 2).sum())
        n = len(ys)
        sigma = float(np.sqrt(max((-n + np.sqrt(n * n + 16.0 * rss)) / 8.0, 1e-12)))
        moved = np.max(np.abs(new_beta - beta))
        beta = new_beta
        if moved < 1e-9:
            break
    status = "ok" if moved < 1e-3 else "not_converged"
    return AdditiveFit(beta, sigma, y_scale, t0, span, cps, yearly, list(holiday_names), status)


def components(model: AdditiveFit, dates: list[_dt.date], holidays: np.ndarray | None) -> dict[str, np.ndarray]:
    """Trend, yearly and holiday parts and their sum ``yhat``, in the data's units."""
    days = _days(dates)
    t = (days - model.t0) / model.t_span
    x, n_trend, n_season = _design(t, days, model.changepoints, model.yearly, holidays)
    b = model.beta * model.y_scale
    trend = x[:, :n_trend] @ b[:n_trend]
    yearly = x[:, n_trend: n_trend + n_season] @ b[n_trend: n_trend + n_season]
    hol = x[:, n_trend + n_season:] @ b[n_trend + n_season:] if x.shape[1] > n_trend + n_season else np.zeros(len(t))
    return {"trend": trend, "yearly": yearly, "holidays": hol, "yhat": trend + yearly + hol}


def intervals(
    model: AdditiveFit, dates: list[_dt.date], yhat: np.ndarray, samples: int = 200, seed: int = 0,
    width: float = INTERVAL_WIDTH,
) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper bounds: simulated future trend changes (Laplace, at the history's changepoint
    rate and mean size) plus normal noise."""
    rng = np.random.default_rng(seed)
    days = _days(dates)
    t = (days - model.t0) / model.t_span
    n_cp = len(model.changepoints)
    deltas = model.beta[2: 2 + n_cp]
    scale = float(np.mean(np.abs(deltas))) if n_cp else 0.0
    future = t > 1.0
    sims = np.zeros((samples, len(t)))
    if scale > 0 and future.any():
        tf = t[future]
        rate = n_cp  # changepoints per unit of history time
        for s in range(samples):
            n_new = rng.poisson(rate * (tf.max() - 1.0))
            if n_new:
                locs = rng.uniform(1.0, tf.max(), n_new)
                sizes = rng.laplace(0.0, scale, n_new)
                sims[s, future] = (np.maximum(tf[None, :] - locs[:, None], 0.0) * sizes[:, None]).sum(axis=0)
    sims = sims * model.y_scale + rng.normal(0.0, model.sigma * model.y_scale, sims.shape)
    lo = yhat + np.quantile(sims, (1 - width) / 2, axis=0)
    hi = yhat + np.quantile(sims, 1 - (1 - width) / 2, axis=0)
    return lo, hi


def in_sample_mape(y: np.ndarray, yhat: np.ndarray) -> float:
    eps = np.finfo(float).eps
    return float(np.mean(np.abs(y - yhat) / np.maximum(np.abs(y), eps)))
