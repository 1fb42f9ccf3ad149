"""Demand series and forecasts: trailing mean vectors, routing, models and fallbacks."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from tillflow.operators import demand, forecast, models

D = dt.date


def _daily(spark, rows):
    return spark.createDataFrame(
        [(d, p, q) for p, d, q in rows], "sale_date date, product_id string, total_quantity_sold long"
    )


@pytest.mark.parametrize(
    "sales,expected,first_day",
    [
        ([(D(2024, 1, 1), 5)], 5, D(2024, 1, 2)),
        ([(D(2024, 1, 1), 2), (D(2024, 1, 2), 3)], 2, D(2024, 1, 3)),
        ([(D(2024, 1, 1), 3), (D(2024, 1, 2), 4)], 4, D(2024, 1, 3)),
        ([(D(2024, 1, 1), 7), (D(2024, 1, 10), 14)], 2, D(2024, 1, 11)),
        ([(D(2024, 1, 1), -9)], 0, D(2024, 1, 2)),
    ],
)
def test_trailing_mean_vectors(spark, sales, expected, first_day):
    daily = _daily(spark, [("P", d, q) for d, q in sales])
    rows = sorted(demand.forecast_trailing_mean(daily).collect(), key=lambda r: r["forecast_date"])
    assert len(rows) == 30
    assert {r["predicted_quantity"] for r in rows} == {expected}
    assert rows[0]["forecast_date"] == first_day
    assert rows[-1]["forecast_date"] == first_day + dt.timedelta(days=29)


def test_route_counts_calendar_days(spark):
    daily = _daily(
        spark,
        [
            ("short", D(2024, 1, 1), 1),
            ("short", D(2024, 2, 28), 1),
            ("model", D(2024, 1, 1), 1),
            ("model", D(2024, 2, 29), 1),
        ],
    )
    got = {r["product_id"]: (r["span_days"], r["history_days"], r["route"]) for r in demand.sold_products(daily).collect()}
    assert got == {"short": (59, 2, "short"), "model": (60, 2, "model")}


def test_gap_fill_keeps_total_and_span(spark):
    daily = _daily(spark, [("A", D(2024, 1, 1), 3), ("A", D(2024, 1, 5), 4), ("B", D(2024, 3, 1), 1)])
    filled = demand.fill_daily_gaps(daily).collect()
    a = sorted((r["sale_date"], r["quantity"]) for r in filled if r["product_id"] == "A")
    assert [q for _, q in a] == [3, 0, 0, 0, 4]
    assert sum(r["quantity"] for r in filled) == 8


def test_rolling_window_counts_only_days_in_span(spark):
    daily = _daily(spark, [("A", D(2024, 1, d), d) for d in range(1, 11)])
    rows = sorted(demand.rolling_demand(demand.fill_daily_gaps(daily)).collect(), key=lambda r: r["sale_date"])
    assert rows[0]["units_7d"] == 1 and rows[0]["avg_7d"] == 1.0
    assert rows[2]["units_7d"] == 6 and rows[2]["avg_7d"] == 2.0
    assert rows[9]["units_7d"] == sum(range(4, 11)) and rows[9]["avg_7d"] == sum(range(4, 11)) / 7


def test_seasonal_model_recovers_trend_and_weekly_cycle():
    days = np.arange(19000, 19000 + 400)
    weekly = np.array([0, 2, 4, 6, 4, 2, -3], dtype=float)
    y = 20 + 0.02 * (days - days[0]) + weekly[(days - 4) % 7]
    horizon = 14
    fc = models.fit_seasonal(days, y, horizon)
    future = days[-1] + np.arange(1, horizon + 1)
    truth = 20 + 0.02 * (future - days[0]) + weekly[(future - 4) % 7]
    assert np.max(np.abs(fc - truth)) < 1.0
    assert np.corrcoef(fc, truth)[0, 1] > 0.95


def test_arima_recovers_planted_coefficients():
    rng = np.random.default_rng(7)
    phi, theta, n = 0.6, -0.3, 3000
    e = rng.normal(size=n)
    z = np.zeros(n)
    for t in range(1, n):
        z[t] = phi * z[t - 1] + e[t] + theta * e[t - 1]
    y = 100 + np.cumsum(z)
    fc = models.fit_arima_111(y, 30)
    assert fc.shape == (30,) and np.all(np.isfinite(fc))
    # Reconstruct the fitted coefficients from the first forecast steps.
    step1 = fc[0] - y[-1]
    step2 = fc[1] - fc[0]
    assert step2 == pytest.approx(phi * step1, abs=0.15 * abs(step1) + 0.05)


def test_arima_constant_series_stays_flat():
    assert np.all(models.fit_arima_111(np.full(100, 4.0), 5) == 4.0)


def _series(n=90):
    days = pd.date_range("2024-01-01", periods=n, freq="D")
    return pd.DataFrame(
        {"product_id": "P", "sale_date": days.date, "total_quantity_sold": (np.arange(n) % 7 + 3).astype(np.int64)}
    )


def test_cascade_uses_first_model_that_works(monkeypatch):
    out = models.forecast_cascade(_series())
    assert len(out) == 30 and set(out["model"]) == {"seasonal"}
    assert (out["predicted_quantity"] >= 0).all()

    def broken(*_a, **_k):
        raise models.ModelError("made up failure for the test")

    monkeypatch.setattr(models, "fit_seasonal", broken)
    out = models.forecast_cascade(_series())
    assert set(out["model"]) == {"arima"} and len(out) == 30
    monkeypatch.setattr(models, "fit_arima_111", broken)
    out = models.forecast_cascade(_series())
    assert set(out["model"]) == {"zero"} and (out["predicted_quantity"] == 0).all()
    assert out["forecast_date"].iloc[0] == D(2024, 3, 31)


def test_demand_forecasts_thirty_per_product(spark):
    rows = [("long", D(2024, 1, 1) + dt.timedelta(days=i), (i % 7) + 1) for i in range(0, 120, 2)]
    rows += [("short", D(2024, 3, 1), 6), ("short", D(2024, 3, 3), 8)]
    out = forecast.product_demand_forecasts(_daily(spark, rows), with_model=True).collect()
    per = {}
    for r in out:
        per.setdefault(r["product_id"], []).append(r)
    assert {k: len(v) for k, v in per.items()} == {"long": 30, "short": 30}
    assert {r["model"] for r in per["short"]} == {"trailing_mean"}
    assert {r["model"] for r in per["long"]} <= {"seasonal", "arima", "zero"}
    assert all(r["predicted_quantity"] >= 0 for r in out)
    assert min(r["forecast_date"] for r in per["long"]) == D(2024, 4, 29)


def test_backtest_against_brute_force(spark):
    rows = [("A", D(2024, 11, 20) + dt.timedelta(days=i), (i * 5) % 11) for i in range(0, 40)]
    bt = demand.demand_backtest(_daily(spark, rows), D(2024, 12, 1)).first()
    hist = {d: q for _, d, q in rows if d <= D(2024, 12, 1)}
    last = max(hist)
    f = max(0, round(sum(q for d, q in hist.items() if d > last - dt.timedelta(days=7)) / 7))
    actual = [dict((d, q) for _, d, q in rows).get(D(2024, 12, 1) + dt.timedelta(days=k), 0) for k in range(1, 31)]
    assert bt["forecast"] == f and bt["actual_units"] == sum(actual)
    assert bt["mae"] == pytest.approx(sum(abs(f - a) for a in actual) / 30)
    assert bt["bias"] == pytest.approx(sum(f - a for a in actual) / 30)


def test_model_mix_counts_products_per_model(spark):
    rows = [("long", D(2024, 1, 1) + dt.timedelta(days=i), (i % 5) + 2) for i in range(100)]
    rows += [("short", D(2024, 3, 1), 6)]
    mix = {r["model"]: r for r in forecast.model_mix(
        forecast.product_demand_forecasts(_daily(spark, rows), with_model=True)).collect()}
    assert mix["trailing_mean"]["products"] == 1 and mix["trailing_mean"]["forecast_rows"] == 30
    assert mix["trailing_mean"]["predicted_units"] == 180
    assert sum(r["products"] for r in mix.values()) == 2


def _dense_arma11(z, phi, theta):
    m = len(z)
    g0 = (1 + 2 * phi * theta + theta**2) / (1 - phi**2)
    g1 = (phi + theta) * (1 + phi * theta) / (1 - phi**2)
    gam = np.empty(m + 1)
    gam[0], gam[1] = g0, g1
    for k in range(2, m + 1):
        gam[k] = phi * gam[k - 1]
    cov = np.array([[gam[abs(i - j)] for j in range(m)] for i in range(m)])
    inv_z = np.linalg.solve(cov, z)
    loglik = -0.5 * m * np.log(z @ inv_z / m) - 0.5 * np.linalg.slogdet(cov)[1]
    next_cov = np.array([gam[m - j] for j in range(m)])
    return loglik, next_cov @ inv_z


@pytest.mark.parametrize("phi,theta", [(0.5, 0.3), (-0.4, 0.6), (0.9, -0.7), (0.0, 0.0)])
def test_arma_filter_matches_dense_likelihood(phi, theta):
    rng = np.random.default_rng(11)
    z = rng.normal(size=40)
    loglik, state = models._arma11_filter(z, np.array([phi]), np.array([theta]))
    dense_loglik, dense_next = _dense_arma11(z, phi, theta)
    assert loglik[0] == pytest.approx(dense_loglik, rel=1e-9, abs=1e-9)
    assert phi * z[-1] + state[0] == pytest.approx(dense_next, rel=1e-9, abs=1e-9)


def test_arima_of_a_few_days_repeats_the_last_value():
    for values in ([3.0], [1.0, 7.0], [2.0, 0.0, 5.0]):
        assert models.fit_arima_111(np.array(values), 30).tolist() == [values[-1]] * 30


def test_unknown_model_name_is_an_error():
    history = pd.DataFrame({"product_id": ["P"], "sale_date": [D(2024, 1, 1)], "total_quantity_sold": [1]})
    with pytest.raises(ValueError, match="seasonl"):
        models.forecast_cascade(history, chain=("seasonl",))


def test_seasonal_forecast_of_a_short_history_stays_near_the_mean():
    rng = np.random.default_rng(3)
    for n in (60, 120, 250, 340):
        days = np.arange(19700, 19700 + n + 30)
        units = rng.poisson(20, n + 30).astype(float)
        error = np.abs(models.fit_seasonal(days[:n], units[:n], 30) - units[n:]).mean()
        flat = np.abs(units[n - 7 : n].mean() - units[n:]).mean()
        assert error < 2 * flat


def test_one_group_forecasts_many_products():
    rng = np.random.default_rng(5)
    frames = []
    for i, n in enumerate((1, 70, 400)):
        days = [D(2024, 1, 1) + dt.timedelta(days=2 * k) for k in range(n)]
        frames.append(pd.DataFrame({"product_id": f"P{i}", "sale_date": days, "total_quantity_sold": rng.poisson(9, n)}))
    for chain in (("seasonal",), ("arima",), ("seasonal", "arima", "zero")):
        together = models.forecast_cascade(pd.concat(frames).sort_values("sale_date", kind="stable"), 30, chain)
        alone = pd.concat([models.forecast_cascade(f, 30, chain) for f in frames], ignore_index=True)
        assert together.equals(alone)
        assert len(together) == 30 * (2 if chain == ("seasonal",) else 3)
