"""Staging, validation and deduplication on rows the tests build."""

from __future__ import annotations

import datetime as dt

import pytest

from tillflow.operators import staging

UTC = dt.timezone.utc
FEED = (
    "transaction_id string, product_id string, customer_id string, sale_date string, quantity_sold long, "
    "price_per_unit double, discount_applied double, store_id string, ingested_at timestamp"
)
CATALOG = (
    "product_id string, product_name string, category string, brand string, cost_price double, "
    "weight_kg double, dimensions_cm string, supplier_id string"
)


def _ts(h):
    return dt.datetime(2024, 1, 2, h, tzinfo=UTC)


def test_stage_sales_amounts_and_dates(spark):
    rows = [
        ("T1", "P", None, "2024-01-01", 3, 10.0, 0.1, "S", _ts(1)),
        ("T2", "P", None, "01/01/2024", -2, 10.0, 0.0, "S", _ts(1)),
        ("T3", "P", None, None, 1, None, 0.0, "S", _ts(1)),
    ]
    got = {r["transaction_id"]: r for r in staging.stage_sales(spark.createDataFrame(rows, FEED)).collect()}
    assert got["T1"]["sale_date"] == dt.date(2024, 1, 1)
    assert got["T1"]["net_sales_amount"] == 3 * 10.0 * (1 - 0.1)
    assert got["T2"]["sale_date"] is None and got["T2"]["net_sales_amount"] == -20.0
    assert got["T3"]["net_sales_amount"] is None
    assert list(got["T1"].asDict()) == staging.STG_SALES_COLUMNS


def test_stage_products_requires_columns_and_drops_extras(spark):
    df = spark.createDataFrame([("P", "n", " books", "b", 1.0, 1.0, "1 x 2 x 3cm", None, "extra")],
                               CATALOG + ", note string")
    out = staging.stage_products(df)
    assert out.columns == [c for c, _ in staging.PRODUCT_COLUMNS]
    assert out.first()["category"] == " books"
    with pytest.raises(ValueError):
        staging.stage_products(df.drop("brand"))


def test_first_broken_rule_wins(spark):
    # Made up for the test: one row per rule, and rows breaking several rules.
    rows = [
        ("A", None, None, "bad", 1, -1.0, 2.0, None, _ts(1)),
        ("B", "P1", None, "bad", 1, -1.0, 2.0, None, _ts(1)),
        ("C", "P1", None, "2024-02-30", 1, -1.0, 2.0, "S", _ts(1)),
        ("D", "P1", None, "2024-01-01", 1, 0.0, 2.0, "S", _ts(1)),
        ("E", "P1", None, "2024-01-01", 1, 5.0, 1.0, "S", _ts(1)),
        ("F", "NOPE", None, "2024-01-01", 1, 5.0, 0.0, "S", _ts(1)),
        ("G", "P1", None, "2024-01-01", -4, 5.0, 0.0, "S", _ts(1)),
        ("H", "P1", None, "2024-01-01", 1, 5.0, None, "S", _ts(1)),
    ]
    catalog = spark.createDataFrame(
        [("P1", "n", "Books", "b", 1.0, 1.0, "1x1x1", "S1"), ("P1", "n", "Books", "b", 1.0, 1.0, "1x1x1", "S1")],
        CATALOG,
    )
    classified = staging.classify_sales(spark.createDataFrame(rows, FEED), catalog)
    got = {r["transaction_id"]: r["reason"] for r in classified.collect()}
    assert got == {
        "A": "missing_product",
        "B": "missing_store",
        "C": "bad_sale_date",
        "D": "bad_price",
        "E": "bad_discount",
        "F": "unknown_product",
        "G": None,
        "H": "bad_discount",
    }
    assert classified.count() == len(rows)


def test_dedupe_picks_earliest_even_for_a_heavily_repeated_id(spark):
    rows = [("HOT", "P", None, "2024-01-01", 1, 1.0, 0.0, "S", _ts(1 + (i % 20))) for i in range(3000)]
    rows += [("HOT", "P", None, "2024-01-01", 9, 1.0, 0.0, "S", dt.datetime(2024, 1, 1, 23, tzinfo=UTC))]
    rows += [("ONE", "Q", "C", "2024-01-01", 2, 3.0, 0.0, "S", _ts(5))] * 2
    out = {r["transaction_id"]: r for r in staging.dedupe_sales(spark.createDataFrame(rows, FEED).repartition(7)).collect()}
    assert set(out) == {"HOT", "ONE"}
    assert out["HOT"]["quantity_sold"] == 9
    assert out["ONE"]["quantity_sold"] == 2
