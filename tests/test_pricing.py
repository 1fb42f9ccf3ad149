"""Pricing rules on hand-built inputs: thresholds, rule order, floor and rounding."""

from __future__ import annotations

import datetime as dt

import pytest

from tillflow.operators import pricing

AS_OF = dt.date(2024, 12, 31)
SCHEMA = (
    "product_id string, product_name string, category string, cost_price double, "
    "current_stock_level long, predicted_demand_tomorrow long, historical_avg_price double"
)
STD = pricing.REASON_STANDARD

# (cost, average, stock, demand, expected reference price, expected price, expected reason)
VECTORS = [
    (1051.5, 2577.39, 0, 0, 2577.39, 2577.39, STD),
    (2870.13, 2509.18, 0, 0, 2509.18, 3157.14, STD),
    (787.18, None, 0, 0, 1180.77, 1180.77, STD),
    (1307.23, None, 0, 0, 1960.85, 2353.01, pricing.REASON_HIGH_COST),
    (2648.75, None, 0, 0, 3973.12, 4767.75, pricing.REASON_HIGH_COST),
    (100, 200, 51, 9, 200.0, 180.0, pricing.REASON_DISCOUNT),
    (100, 200, 50, 9, 200.0, 200.0, STD),
    (100, 200, 51, 10, 200.0, 200.0, STD),
    (100, 200, 9, 31, 200.0, 230.0, pricing.REASON_PREMIUM),
    (100, 200, 10, 31, 200.0, 200.0, STD),
    (100, 200, 9, 30, 200.0, 200.0, STD),
    (190, 200, 51, 0, 200.0, 209.0, pricing.REASON_DISCOUNT),
    (1000, None, 0, 0, 1500.0, 1500.0, STD),
    (2000, None, 51, 0, 3000.0, 2700.0, pricing.REASON_DISCOUNT),
    (None, 250.0, 0, 0, 250.0, 250.0, STD),
    (None, None, 0, 0, None, None, STD),
]


@pytest.fixture(scope="module")
def priced(spark):
    rows = [
        (f"P{i}", f"name {i}", "Books", None if c is None else float(c), s, d, None if a is None else float(a))
        for i, (c, a, s, d, *_rest) in enumerate(VECTORS)
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    assert df.columns == pricing.PRICING_INPUT_COLUMNS
    out = pricing.recommend_prices(df, AS_OF)
    assert out.columns == pricing.RECOMMENDATION_COLUMNS
    return {r["product_id"]: r for r in out.collect()}


@pytest.mark.parametrize("i", range(len(VECTORS)))
def test_pricing_vector(priced, i):
    _cost, _avg, _stock, _demand, ref, price, reason = VECTORS[i]
    row = priced[f"P{i}"]
    assert row["current_price_reference"] == ref
    assert row["recommended_price"] == price
    assert row["pricing_reason"] == reason
    assert row["recommendation_date"] == AS_OF


def test_pricing_inputs_fan_out_by_store(spark):
    dim = spark.createDataFrame(
        [("A", "a", "Books", 10.0, "x", 5), ("B", "b", "Books", 20.0, "x", 5)],
        "product_id string, product_name string, category string, cost_price double, "
        "supplier_name string, lead_time_days long",
    )
    inv = spark.createDataFrame(
        [
            ("A", "S1", 60, AS_OF),
            ("A", "S2", 5, AS_OF),
            ("A", "S3", 70, AS_OF - dt.timedelta(days=1)),
        ],
        "product_id string, store_id string, current_stock_level long, inventory_date date",
    )
    fc = spark.createDataFrame(
        [("A", AS_OF + dt.timedelta(days=1), 40), ("A", AS_OF + dt.timedelta(days=2), 99)],
        "product_id string, forecast_date date, predicted_quantity long",
    )
    fct = spark.createDataFrame(
        [("A", 12.0), ("A", 13.0), ("A", None)], "product_id string, price_per_unit double"
    )
    signals = pricing.forecast_signals(fc, pricing.historical_avg_price(fct), AS_OF)
    rows = pricing.pricing_inputs(dim, inv, signals, AS_OF, with_store=True).collect()
    by_store = {(r["product_id"], r["store_id"]): r for r in rows}
    assert len(rows) == 3
    assert by_store[("A", "S1")]["current_stock_level"] == 60
    assert by_store[("A", "S2")]["predicted_demand_tomorrow"] == 40
    assert by_store[("A", "S1")]["historical_avg_price"] == 12.5
    b = by_store[("B", None)]
    assert (b["current_stock_level"], b["predicted_demand_tomorrow"], b["historical_avg_price"]) == (0, 0, None)


def test_reason_summary(spark):
    recs = spark.createDataFrame(
        [
            ("A", "a", 100.0, 90.0, pricing.REASON_DISCOUNT, AS_OF),
            ("A", "a", 100.0, 90.0, pricing.REASON_DISCOUNT, AS_OF),
            ("B", "b", 0.0, 10.0, STD, AS_OF),
            ("C", "c", 50.0, 50.0, STD, AS_OF),
        ],
        "product_id string, product_name string, current_price_reference double, "
        "recommended_price double, pricing_reason string, recommendation_date date",
    )
    got = {r["pricing_reason"]: r for r in pricing.pricing_reason_summary(recs).collect()}
    assert got[pricing.REASON_DISCOUNT]["recommendations"] == 2
    assert got[pricing.REASON_DISCOUNT]["products"] == 1
    assert got[pricing.REASON_DISCOUNT]["avg_change_pct"] == pytest.approx(-10.0)
    assert got[STD]["avg_change_pct"] == pytest.approx(0.0)
