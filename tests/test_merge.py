"""Keyed merges: batch-size independence, restarts and idempotence."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from compare import tables_dir
from pyspark.sql import functions as F

from tillflow.operators import merge, staging
from tillflow.sources.tables import RetailTables
from tillflow.sources.warehouse import Warehouse


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_merge_of_repeated_and_odd_records(spark, tmp_dir):
    feed = RetailTables.from_folder(spark, tables_dir("odd")).sale_txns
    merged = merge.merge_sales_feed(Warehouse(spark, tmp_dir), feed)
    assert _rows(merged) == _rows(merge.merge_sales_batch(None, feed))
    assert merged.count() == feed.select("transaction_id").distinct().count()


@pytest.mark.parametrize("hour", [0, 1, 13])
def test_restart_within_a_day_loses_nothing(spark, tmp_dir, hour):
    feed = RetailTables.from_folder(spark, tables_dir("sf0.001")).sale_txns
    busiest = feed.groupBy(F.to_date("ingested_at").alias("day")).count().orderBy(F.desc("count"), "day").first()["day"]
    cut = dt.datetime.combine(busiest, dt.time(hour), dt.timezone.utc)
    wh = Warehouse(spark, tmp_dir)
    merge.merge_sales_feed(wh, feed.where(feed.ingested_at < cut))
    merge.merge_sales_feed(wh, feed)
    once = merge.merge_sales_feed(wh, feed)
    assert _rows(once) == _rows(merge.merge_sales_batch(None, feed))


def test_merge_keeps_newest_record_and_arrival_range(spark):
    # Made up for the test: one transaction re-sent with a corrected quantity.
    t1 = dt.datetime(2024, 1, 2, 1, tzinfo=dt.timezone.utc)
    t2 = dt.datetime(2024, 1, 9, 1, tzinfo=dt.timezone.utc)
    rows = [
        ("T1", "P1", None, "2024-01-01", 2, 10.0, 0.0, "S1", t1),
        ("T1", "P1", None, "2024-01-01", 3, 10.0, 0.0, "S1", t2),
        ("T2", "P2", "C", "01/01/2024", 1, 5.0, None, "S2", t1),
    ]
    feed = spark.createDataFrame(rows, ", ".join(f"{c} {t}" for c, t in zip(staging.FEED_COLUMNS, [
        "string", "string", "string", "string", "long", "double", "double", "string", "timestamp"])))
    got = {r["transaction_id"]: r for r in merge.merge_sales_batch(None, feed).collect()}
    assert got["T1"]["quantity_sold"] == 3 and got["T1"]["net_sales_amount"] == 30.0
    assert got["T1"]["first_ingested_at"] < got["T1"]["last_ingested_at"]
    assert got["T2"]["sale_date"] is None and got["T2"]["net_sales_amount"] is None


def test_dimension_upsert_is_idempotent(spark, tmp_dir):
    raw = RetailTables.from_folder(spark, tables_dir("odd"))
    wh = Warehouse(spark, tmp_dir)
    first = _rows(merge.upsert_product_dimension(wh, raw.product_catalog, raw.supplier_list))
    second = _rows(merge.upsert_product_dimension(wh, raw.product_catalog, raw.supplier_list))
    assert first == second
    ids = [r[0] for r in first]
    assert len(ids) == len(set(ids))


def test_dimension_upsert_updates_and_inserts(spark, tmp_dir):
    sup = spark.createDataFrame([("S1", "One Suppliers", None, 4, 10)],
                                "supplier_id string, supplier_name string, contact_person string, "
                                "lead_time_days long, minimum_order_quantity long")
    schema = ("product_id string, product_name string, category string, brand string, cost_price double, "
              "weight_kg double, dimensions_cm string, supplier_id string")
    wh = Warehouse(spark, tmp_dir)
    merge.upsert_product_dimension(wh, spark.createDataFrame(
        [("A", "a", "Books", "b", 1.0, 1.0, "1x1x1", "S1"), ("B", "b", "Books", "b", 2.0, 1.0, "1x1x1", None)],
        schema), sup)
    out = merge.upsert_product_dimension(wh, spark.createDataFrame(
        [("A", "a2", "Books", "b", 5.0, 1.0, "1x1x1", "S1"), ("C", "c", "Apparel", "b", 3.0, 1.0, "1x1x1", "S9")],
        schema), sup)
    got = {r["product_id"]: r for r in out.collect()}
    assert set(got) == {"A", "B", "C"}
    assert got["A"]["product_name"] == "a2" and got["A"]["cost_price"] == 5.0
    assert got["A"]["lead_time_days"] == 4 and got["C"]["supplier_name"] is None
