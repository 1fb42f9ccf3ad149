"""Per-series demand models in NumPy, run inside grouped Spark tasks.

Both models take one product's zero-filled daily series (at most one value per
calendar day, so a series is small whatever the sales volume) and return the
point forecast for the next days.

- ``fit_seasonal``: additive piecewise-linear trend with yearly and weekly
  Fourier seasonality (Taylor and Letham, "Forecasting at Scale", 2018),
  fitted at the posterior mode of the published default priors.
- ``fit_arima_111``: non-seasonal ARIMA(1,1,1) without constant (Box and
  Jenkins), fitted by exact maximum likelihood.

This module depends on NumPy and pandas only, so it can be shipped to Python
workers by value.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

# Default settings of the seasonal model.
N_CHANGEPOINTS = 25
CHANGEPOINT_RANGE = 0.8
YEARLY_PERIOD, YEARLY_ORDER = 365.25, 10
WEEKLY_PERIOD, WEEKLY_ORDER = 7.0, 3
TREND_PRIOR_SD = 5.0
SEASONALITY_PRIOR_SD = 10.0
# With less than one yearly cycle, seasonal terms can't be told from the trend
# and would run away beyond the history, so they are held near zero.
SHORT_SEASONALITY_PRIOR_SD = 0.1
CHANGEPOINT_PRIOR_SCALE = 0.05
SIGMA_PRIOR_SD = 0.5


class ModelError(RuntimeError):
    """A model could not produce a usable forecast for a series."""


def _fourier(days: np.ndarray, period: float, order: int) -> np.ndarray:
    k = np.arange(1, order + 1)
    angle = 2.0 * np.pi * np.outer(days, k) / period
    return np.hstack([np.sin(angle), np.cos(angle)])


def fit_seasonal(
    day_numbers: np.ndarray,
    values: np.ndarray,
    horizon: int,
    max_iter: int = 5000,
    tol: float = 1e-6,
) -> np.ndarray:
    """Trend + yearly + weekly forecast for ``horizon`` days after the last day.

    ``day_numbers`` are consecutive days since the epoch, ``values`` the daily
    units. The series is scaled by its largest absolute value and time to
    [0, 1]; changepoints are spread evenly over the first 80% of the history.
    The posterior mode under Normal priors (trend, seasonality), a Laplace
    prior on slope changes and a half-Normal prior on the noise scale is found
    by iteratively reweighted ridge regression, updating the noise scale in
    closed form each round. No round makes the posterior worse, so it settles:
    the fit ends when a round gains next to nothing, even where two slope changes
    could still trade places. With under a year of history the seasonal prior is
    ``SHORT_SEASONALITY_PRIOR_SD``.
    """
    y = np.asarray(values, dtype=float)
    days = np.asarray(day_numbers, dtype=float)
    n = len(y)
    if n < 3 or days[-1] <= days[0]:
        raise ModelError("series too short for the seasonal model")
    y_scale = float(np.max(np.abs(y)))
    if y_scale == 0.0:
        return np.zeros(horizon)
    ys = y / y_scale
    t0, span = days[0], days[-1] - days[0]

    hist = int(np.floor(n * CHANGEPOINT_RANGE))
    n_cp = max(0, min(N_CHANGEPOINTS, hist - 1))
    if n_cp > 0:
        cp_index = np.linspace(0, hist - 1, n_cp + 1).round().astype(int)[1:]
        cps = (days[cp_index] - t0) / span
    else:
        cps = np.zeros(0)

    def design(d: np.ndarray) -> np.ndarray:
        t = (d - t0) / span
        hinge = np.clip(t[:, None] - cps[None, :], 0.0, None)
        return np.hstack(
            [
                np.ones((len(d), 1)),
                t[:, None],
                hinge,
                _fourier(d, YEARLY_PERIOD, YEARLY_ORDER),
                _fourier(d, WEEKLY_PERIOD, WEEKLY_ORDER),
            ]
        )

    X = design(days)
    p = X.shape[1]
    delta = slice(2, 2 + n_cp)
    seasonal_sd = SEASONALITY_PRIOR_SD if span >= YEARLY_PERIOD - 1 else SHORT_SEASONALITY_PRIOR_SD
    base_precision = np.full(p, 1.0 / seasonal_sd**2)
    base_precision[:2] = 1.0 / TREND_PRIOR_SD**2
    xtx = X.T @ X
    xty = X.T @ ys

    sigma2 = max(float(np.var(ys)), 1e-4)
    delta_abs = np.ones(n_cp)
    loss = np.inf
    for _ in range(max_iter):
        precision = base_precision.copy()
        precision[delta] = 1.0 / (CHANGEPOINT_PRIOR_SCALE * np.maximum(delta_abs, 1e-6))
        theta = np.linalg.solve(xtx + sigma2 * np.diag(precision), xty)
        rss = float(np.sum((ys - X @ theta) ** 2))
        # Noise scale minimising rss/(2 s^2) + n log s + s^2 / (2 * 0.5^2).
        c = 1.0 / SIGMA_PRIOR_SD**2
        sigma2 = max((-n + np.sqrt(n * n + 4.0 * c * rss)) / (2.0 * c), 1e-12)
        delta_abs = np.abs(theta[delta])
        others = np.delete(base_precision * theta**2, np.r_[delta])
        before = loss
        loss = (rss / sigma2 + n * np.log(sigma2) + c * sigma2 + others.sum()) / 2 + delta_abs.sum() / CHANGEPOINT_PRIOR_SCALE
        if before - loss < tol * (1.0 + abs(loss)):
            break

    future = days[-1] + np.arange(1, horizon + 1, dtype=float)
    forecast = (design(future) @ theta) * y_scale
    if not np.all(np.isfinite(forecast)):
        raise ModelError("seasonal model produced a non-finite forecast")
    return forecast


def _sine_transform(x: np.ndarray) -> np.ndarray:
    """The orthonormal discrete sine transform (DST-I) of the last axis."""
    m = x.shape[-1]
    edge = np.zeros((*x.shape[:-1], 1))
    odd = np.concatenate([edge, x, edge, -x[..., ::-1]], axis=-1)
    return np.fft.rfft(odd).imag[..., 1 : m + 1] * -np.sqrt(0.5 / (m + 1))


def _arma11_filter(z: np.ndarray, phi: np.ndarray, theta: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact likelihood of a zero-mean ARMA(1,1) for a row of ``theta`` and one or many ``phi`` each.

    ``u_t = z_t - phi z_{t-1}`` is a moving average, but for its first value,
    whose variance is that of ``z``. The covariance of a moving average is a
    tridiagonal matrix T(theta) that the sine transform makes diagonal, so the sums
    over time depend on theta only, and phi and the first value's variance enter in
    closed form. Returns the concentrated log-likelihood (noise variance profiled
    out) and the moving-average part of the next forecast, in the shape of
    ``phi`` and ``theta`` broadcast together.
    """
    m = len(z)
    ends = np.zeros((2, m))
    ends[0, 0] = ends[1, -1] = 1.0
    now, before, first, last = _sine_transform(np.vstack([z, np.append(0.0, z[:-1]), ends]))
    products = [now * now, now * before, before * before, first * now, first * before, first * first, last * now, last * before, last * first]
    theta2 = theta * theta
    angle = np.pi * np.arange(1, m + 1) / (m + 1)
    sums = np.stack(products) @ (1.0 / (1.0 + theta2 + 2.0 * np.outer(np.cos(angle), theta)))
    excess = (1.0 + 2.0 * phi * theta + theta2) / (1.0 - phi * phi) - 1.0 - theta2
    u_first = sums[3] - phi * sums[4]
    scale = 1.0 + excess * sums[5]
    squares = sums[0] - 2.0 * phi * sums[1] + phi * phi * sums[2] - excess * u_first**2 / scale
    log_det = np.log((1.0 - theta2 ** (m + 1)) / (1.0 - theta2)) + np.log(scale)
    state = theta * (sums[6] - phi * sums[7] - excess * sums[8] * u_first / scale)
    return -0.5 * m * np.log(squares / m) - 0.5 * log_det, state


def fit_arima_111(values: np.ndarray, horizon: int, grid: int = 41, refinements: int = 2) -> np.ndarray:
    """ARIMA(1,1,1) without constant: forecast ``horizon`` steps after the last value.

    The differenced series follows z_t = phi z_{t-1} + e_t + theta e_{t-1}.
    (phi, theta) maximise the exact Gaussian likelihood (from the stationary
    state, with the noise variance profiled out) over the stationary and
    invertible square, searched on a vectorised grid that is refined around
    the best point. Forecast differences are accumulated onto the last value.
    A series of under four days can't show either coefficient; with both at
    zero the forecast is its last value.
    """
    y = np.asarray(values, dtype=float)
    if len(y) < 4:
        return np.full(horizon, y[-1])
    z = np.diff(y)
    if np.all(z == 0):
        return np.full(horizon, y[-1])
    lo_p, hi_p, lo_t, hi_t = -0.99, 0.99, -0.99, 0.99
    best = (0.0, 0.0)
    best_state = 0.0
    for _ in range(refinements):
        ps = np.linspace(lo_p, hi_p, grid)
        ts = np.linspace(lo_t, hi_t, grid)
        loglik, state = _arma11_filter(z, ps[:, None], ts)
        loglik[~np.isfinite(loglik)] = -np.inf
        i, j = np.unravel_index(np.argmax(loglik), loglik.shape)
        best = (float(ps[i]), float(ts[j]))
        best_state = float(state[i, j])
        step_p = (hi_p - lo_p) / (grid - 1)
        step_t = (hi_t - lo_t) / (grid - 1)
        lo_p, hi_p = max(-0.999, best[0] - 2 * step_p), min(0.999, best[0] + 2 * step_p)
        lo_t, hi_t = max(-0.999, best[1] - 2 * step_t), min(0.999, best[1] + 2 * step_t)
    phi = best[0]
    steps = np.empty(horizon)
    steps[0] = phi * z[-1] + best_state
    for h in range(1, horizon):
        steps[h] = phi * steps[h - 1]
    forecast = y[-1] + np.cumsum(steps)
    if not np.all(np.isfinite(forecast)):
        raise ModelError("ARIMA produced a non-finite forecast")
    return forecast


def _filled_series(day: np.ndarray, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Zero-filled daily series from one product's days with sales (days since the epoch)."""
    first, last = int(day.min()), int(day.max())
    values = np.zeros(last - first + 1)
    np.add.at(values, day - first, units)
    return np.arange(first, last + 1), values


def forecast_series(
    day: np.ndarray, units: np.ndarray, horizon: int, chain: tuple[str, ...], through_day: int | None = None
) -> tuple[int, np.ndarray, str] | None:
    """First day, daily units and model of one product's forecast; None if no model of ``chain`` works."""
    if unknown := set(chain) - {"seasonal", "arima", "zero"}:
        raise ValueError(f"unknown models: {sorted(unknown)}")
    days, values = _filled_series(day, units)
    last = int(days[-1])
    steps = horizon if through_day is None else int(through_day) - last
    if steps < horizon:
        raise ValueError("history must end at least `horizon` days before `through_day`")
    for model in chain:
        try:
            if model == "seasonal":
                forecast = fit_seasonal(days, values, steps)
            elif model == "arima":
                forecast = fit_arima_111(values, steps)
            else:
                forecast = np.zeros(steps)
        except (ModelError, np.linalg.LinAlgError, FloatingPointError):
            continue
        # Halves to even, as Python rounds; then floored at zero.
        quantity = np.maximum(np.rint(forecast[steps - horizon :]), 0).astype(np.int64)
        return last + 1 + steps - horizon, quantity, model
    return None


def forecast_cascade(
    pdf: pd.DataFrame,
    horizon: int = 30,
    chain: tuple[str, ...] = ("seasonal", "arima", "zero"),
    through_day: int | None = None,
) -> pd.DataFrame:
    """Forecast each product: every model in ``chain`` in turn until one succeeds.

    Input rows are ``product_id, sale_date, total_quantity_sold`` (days without
    sales may be absent). Exactly ``horizon`` rows of a product come from a single
    model: the days after its last sale, or, with ``through_day`` (days since the
    epoch), the ``horizon`` days ending on that day, forecast from the last sale.
    """
    number, products = pd.factorize(pdf["product_id"], use_na_sentinel=False)
    order = np.argsort(number, kind="stable")
    day = pd.to_datetime(pdf["sale_date"]).to_numpy(dtype="datetime64[D]").astype(np.int64)[order]
    units = pdf["total_quantity_sold"].to_numpy(dtype=float)[order]
    ends = np.cumsum(np.bincount(number))[:-1]
    found = [forecast_series(d, u, horizon, chain, through_day) for d, u in zip(np.split(day, ends), np.split(units, ends))]
    kept = [i for i, forecast in enumerate(found) if forecast]
    first = np.array([found[i][0] for i in kept], np.int64)
    dates = (first[:, None] + np.arange(horizon)).ravel().astype("datetime64[D]")
    return pd.DataFrame(
        {
            "product_id": np.repeat(np.array(products, object)[kept], horizon),
            "forecast_date": pd.to_datetime(dates).date,
            "predicted_quantity": np.concatenate([np.zeros(0, np.int64), *(found[i][1] for i in kept)]),
            "model": np.repeat(np.array([found[i][2] for i in kept], object), horizon),
        }
    )
