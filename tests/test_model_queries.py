"""Queries over model forecasts, checked against brute force and held-out data."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest

from tillflow.operators import forecast, models, pricing
from tillflow.plans import pricing as pricing_plans
from tillflow.plans.model import DEFAULT_AS_OF, RetailModel


@pytest.fixture(scope="module")
def model(spark, data_root):
    return RetailModel.from_folder(spark, os.path.join(data_root, "sf0.001"))


def _python_price(cost, avg, stock, demand):
    ref = avg if avg is not None else (cost * 1.5 if cost is not None else None)
    if stock > 50 and demand < 10:
        price, reason = ref * 0.90, pricing.REASON_DISCOUNT
    elif stock < 10 and demand > 30:
        price, reason = ref * 1.15, pricing.REASON_PREMIUM
    elif avg is None and cost is not None and cost > 1000:
        price, reason = cost * 1.8, pricing.REASON_HIGH_COST
    else:
        price, reason = ref, pricing.REASON_STANDARD
    if cost is not None and price is not None:
        price = max(price, cost * 1.10)
    r = None if ref is None else round(ref, 2)
    p = None if price is None else round(price, 2)
    return r, p, reason


def test_pricing_over_model_forecasts_matches_python(spark, model, data_root):
    forecasts = model.demand_forecasts()
    inputs = model.pricing_inputs(forecasts).collect()
    expected = sorted(
        (i["product_id"], *_python_price(i["cost_price"], i["historical_avg_price"],
                                         i["current_stock_level"], i["predicted_demand_tomorrow"]))
        for i in inputs
    )
    out = pricing_plans.product_pricing_recommendations(spark, os.path.join(data_root, "sf0.001")).collect()
    got = sorted(
        (r["product_id"], r["current_price_reference"], r["recommended_price"], r["pricing_reason"]) for r in out
    )
    assert got == expected
    assert {r["recommendation_date"] for r in out} == {DEFAULT_AS_OF}


def test_model_mix_matches_forecast_rows(model):
    fc = model.demand_forecasts(with_model=True)
    rows = fc.collect()
    mix = {r["model"]: r for r in forecast.model_mix(fc).collect()}
    for name, r in mix.items():
        mine = [x for x in rows if x["model"] == name]
        assert r["forecast_rows"] == len(mine) == 30 * r["products"]
        assert r["predicted_units"] == sum(x["predicted_quantity"] for x in mine)


def test_seasonal_model_beats_flat_zero_on_held_out_days(spark, data_root):
    m = RetailModel.from_folder(spark, os.path.join(data_root, "sf0.01"))
    top = (
        m.daily_demand.groupBy("product_id").sum("total_quantity_sold")
        .orderBy("sum(total_quantity_sold)", ascending=False).first()["product_id"]
    )
    series = {r["sale_date"]: r["total_quantity_sold"] for r in m.daily_demand.where(f"product_id = '{top}'").collect()}
    first, last = min(series), max(series)
    days = np.array([(first + dt.timedelta(days=i)) for i in range((last - first).days + 1)])
    values = np.array([series.get(d, 0) for d in days], dtype=float)
    day_no = np.array([(d - dt.date(1970, 1, 1)).days for d in days])
    train, test = slice(0, len(days) - 30), slice(len(days) - 30, None)
    fc = models.fit_seasonal(day_no[train], values[train], 30)
    mae_model = np.mean(np.abs(np.maximum(np.rint(fc), 0) - values[test]))
    mae_zero = np.mean(np.abs(values[test]))
    assert mae_model < mae_zero


def test_accuracy_trailing_rows_equal_the_backtest(spark, data_root):
    from tillflow.plans import forecasting

    folder = os.path.join(data_root, "sf0.001")
    acc = forecasting.forecast_accuracy_by_model(spark, folder)
    flat = {r["product_id"]: r for r in acc.where("model = 'trailing_mean'").collect()}
    back = {r["product_id"]: r for r in forecasting.demand_forecast_backtest(spark, folder).collect()}
    assert set(flat) == set(back)
    for pid, b in back.items():
        a = flat[pid]
        assert a["forecast_units"] == 30 * b["forecast"] and a["actual_units"] == b["actual_units"]
        assert a["mae"] == pytest.approx(b["mae"]) and a["bias"] == pytest.approx(b["bias"])
    long_ids = {r["product_id"] for r in acc.where("model = 'arima'").collect()}
    assert long_ids <= set(back)
