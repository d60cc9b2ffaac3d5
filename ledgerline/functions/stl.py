"""Seasonal-trend decomposition by loess (Cleveland, Cleveland, McRae & Terpenning 1990), NumPy kernel.

Inner loop only (no robustness weights): cycle-subseries smoothing, a low-pass
filter of the smoothed cycles, and trend smoothing, repeated ``inner`` times.
All loess fits are local linear with tricube weights over the ``q`` nearest
points, as in the original method.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np


def _next_odd(x: float) -> int:
    v = int(np.ceil(x))
    return v if v % 2 == 1 else v + 1


@lru_cache(maxsize=64)
def _smoother(n: int, q: int, first: int, last: int) -> np.ndarray:
    """Weights of the values 1..n in the local linear fits with span ``q`` at the positions first..last.

    They depend on the positions alone, so series of one length share them.
    """
    pos = np.arange(1, n + 1, dtype=float)
    out = np.zeros((last - first + 1, n))
    half = (q + 1) // 2
    for i, x in enumerate(range(first, last + 1)):
        left, right = (1, n) if q >= n else (min(max(x - half + 1, 1), n - q + 1), 0)
        right = right or left + q - 1
        h = max(x - left, right - x) + max(q - n, 0) // 2
        px = pos[left - 1 : right]
        d = np.abs(px - x)
        w = np.where(d <= 0.999 * h, (1 - np.minimum(d / h, 1) ** 3) ** 3, 0.0) if h > 0 else np.ones_like(d)
        if w.sum() <= 0:
            out[i, min(max(x, 1), n) - 1] = 1.0
            continue
        w = w / w.sum()
        centre = w @ px
        spread = w @ (px - centre) ** 2
        if np.sqrt(spread) > 0.001 * (n - 1):
            w = w * (1 + (x - centre) * (px - centre) / spread)
        out[i, left - 1 : right] = w
    return out


def loess(y: np.ndarray, q: int, first: int = 1, last: int | None = None) -> np.ndarray:
    """Local linear loess of ``y`` (positions 1..n) with span ``q``, at the positions first..last."""
    return _smoother(len(y), q, first, last or len(y)) @ np.asarray(y, dtype=float)


def _moving_average(x: np.ndarray, length: int) -> np.ndarray:
    c = np.cumsum(np.concatenate([[0.0], x]))
    return (c[length:] - c[:-length]) / length


def stl(
    y, period: int = 12, seasonal: int = 7, trend: int | None = None, low_pass: int | None = None, inner: int = 5
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Seasonal, trend and remainder components of ``y``; needs two full periods."""
    y = np.asarray(y, dtype=float)
    n = y.shape[0]
    if n < 2 * period:
        raise ValueError("need at least two full periods")
    seasonal = max(3, _next_odd(seasonal))
    trend = _next_odd(1.5 * period / (1 - 1.5 / seasonal)) if trend is None else _next_odd(trend)
    low_pass = _next_odd(period + 1) if low_pass is None else _next_odd(low_pass)
    tr = np.zeros(n)
    season = np.zeros(n)
    for _ in range(inner):
        detr = y - tr
        cycle = np.zeros(n + 2 * period)
        for j in range(period):
            sub = detr[j::period]
            k = sub.shape[0]
            smooth = loess(sub, seasonal, 0, k + 1)
            cycle[j::period][: k + 2] = smooth
        low = _moving_average(_moving_average(_moving_average(cycle, period), period), 3)
        low = loess(low, low_pass)
        season = cycle[period: period + n] - low
        tr = loess(y - season, trend)
    return season, tr, y - season - tr
