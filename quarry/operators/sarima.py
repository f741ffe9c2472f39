"""Seasonal ARIMA models by conditional least squares.

A model (p, 1, q)(P, 1, Q, season) is fitted to the logarithm of a series where
all values are positive. Errors before the first observation are taken as 0.
Coefficients are found through partial autocorrelations between -1 and 1, so
every candidate is stationary and invertible, by Gauss-Newton steps with
damping; all derivatives of a step are run through the series together.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Order(NamedTuple):
    p: int
    q: int
    P: int
    Q: int


class Fit(NamedTuple):
    coefficients: list[float]  # autoregressive, moving average, then both seasonal
    aic: float
    fitted: np.ndarray  # one step ahead, in levels; NaN where differences are missing
    forecast: np.ndarray


def _stable(raw: np.ndarray) -> np.ndarray:
    """Rows of free numbers to rows of stationary autoregressive coefficients."""
    partial, found = np.tanh(raw), np.zeros((len(raw), 0))
    for i in range(raw.shape[1]):
        last = partial[:, i:i + 1]
        found = np.hstack([found - last * found[:, ::-1], last])
    return found


def _lags(short: np.ndarray, seasonal: np.ndarray, season: int) -> list[tuple[int, np.ndarray]]:
    """Lags and coefficients of (1 - short)(1 - seasonal), less the leading 1."""
    found = [(i + 1, -c) for i, c in enumerate(short.T)] + [(season * (i + 1), -c) for i, c in enumerate(seasonal.T)]
    return found + [(i + 1 + season * (j + 1), a * b) for i, a in enumerate(short.T) for j, b in enumerate(seasonal.T)]


def _errors(w: np.ndarray, raw: np.ndarray, order: Order, season: int) -> tuple[np.ndarray, list, list]:
    """One row of one-step errors per row of parameters."""
    ar, ma, sar, sma = (_stable(part) for part in np.split(raw, np.cumsum(order)[:-1], axis=1))
    left, right = _lags(ar, sar, season), _lags(-ma, -sma, season)
    e = np.repeat(w[None], len(raw), 0)
    for lag, c in left:
        if lag < len(w):
            e[:, lag:] += c[:, None] * w[:-lag]
    used = [(lag, c) for lag, c in right if lag < len(w)]
    for t in range(len(w) if used else 0):
        for lag, c in used:
            if lag <= t:
                e[:, t] -= c * e[:, t - lag]
    return e, left, right


def fit_sarima(y: np.ndarray, order: Order, season: int = 52, ahead: int = 25, steps: int = 12) -> Fit | None:
    """The fitted model, or None where the series is too short to say anything
    about its longest lag."""
    lags = season * max(order.P, order.Q) + max(order.p, order.q)
    if len(y) - season - 1 < max(lags + 1, sum(order) + 8) or not np.isfinite(y).all():
        return None
    positive = bool((y > 0).all())
    z = np.log(y) if positive else y.astype(float)
    w = np.diff(z)[season:] - np.diff(z)[:-season]
    raw, damping = np.zeros(sum(order)), 1e-3
    e = _errors(w, raw[None], order, season)[0][0]
    for _ in range(steps if len(raw) else 0):
        slopes = (_errors(w, raw + 1e-5 * np.eye(len(raw)), order, season)[0] - e).T / 1e-5
        normal, pull = slopes.T @ slopes, slopes.T @ e
        for _ in range(6):
            move = np.clip(np.linalg.solve(normal + damping * (np.diag(np.diag(normal)) + (1e-9 + 1e-3 * (e @ e)) * np.eye(len(raw))), -pull), -1, 1)
            new = np.clip(raw + move, -2.5, 2.5)
            tried = _errors(w, new[None], order, season)[0][0]
            if tried @ tried < e @ e:
                break
            damping *= 10
        else:
            break
        settled = e @ e - tried @ tried < 1e-5 * (e @ e)
        raw, e, damping = new, tried, damping / 5
        if settled:
            break
    _, left, right = _errors(w, raw[None], order, season)
    level, change, error = list(z), list(w), list(e)
    for _ in range(ahead):
        t = len(change)
        change.append(sum(-float(c[0]) * change[t - lag] for lag, c in left if lag <= t) + sum(float(c[0]) * error[t - lag] for lag, c in right if lag <= t))
        error.append(0.0)
        level.append(level[-1] + level[-season] - level[-season - 1] + change[-1])
    back = np.exp if positive else np.asarray
    fitted = np.full(len(y), np.nan)
    fitted[season + 1:] = back(z[season + 1:] - e)
    shares = [_stable(part[None])[0] for part in np.split(raw, np.cumsum(order)[:-1])]
    aic = len(w) * np.log(max(e @ e, 1e-300) / len(w)) + 2 * (len(raw) + 1)
    return Fit([float(c) for part in shares for c in part], float(aic), fitted, back(np.array(level[len(z):])))
