"""Warehouse versions, CSV feed loading and exports."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from compare import tables_dir

from tillflow.plans import quality, star
from tillflow.plans.store import feed_warehouse
from tillflow.sources import fs
from tillflow.sources.warehouse import KEPT_VERSIONS, Warehouse

# Made up for the test: supplier rows with commas, quotes, outer spaces and non-ASCII text.
TRICKY = [
    ("SUP0001", 'Smith, Jones & Co "Quality" Suppliers', "  José Ueda ", 15, 69),
    ("SUP0002", "Łukasz & Trading Suppliers", "Zoë O'Neil", None, 10),
    ("SUP0003", "Plain Suppliers", None, 3, None),
]
SUPPLIER_SCHEMA = (
    "supplier_id string, supplier_name string, contact_person string, "
    "lead_time_days long, minimum_order_quantity long"
)


def test_replace_table_versions_and_keep_if_empty(spark, tmp_dir):
    wh = Warehouse(spark, tmp_dir)
    one = spark.createDataFrame([(1,), (2,)], "x long")
    assert wh.replace_table(one, "marts", "t")
    assert wh.read("marts", "t").count() == 2
    assert not wh.replace_table(one.where("x > 5"), "marts", "t", keep_if_empty=True)
    assert wh.read("marts", "t").count() == 2
    # A table rebuilt from its own current version.
    assert wh.replace_table(wh.read("marts", "t").where("x = 1"), "marts", "t")
    assert [r["x"] for r in wh.read("marts", "t").collect()] == [1]
    assert ("marts", "t") in wh.tables()


def test_uncommitted_version_is_ignored(spark, tmp_dir):
    wh = Warehouse(spark, tmp_dir)
    wh.replace_table(spark.createDataFrame([(1,)], "x long"), "marts", "t")
    # A version folder left behind by a write that never committed.
    broken = os.path.join(tmp_dir, "marts", "t", "v000002")
    spark.createDataFrame([(99,)], "x long").write.parquet(broken)
    os.remove(os.path.join(broken, "_SUCCESS"))
    assert [r["x"] for r in wh.read("marts", "t").collect()] == [1]
    wh.replace_table(spark.createDataFrame([(2,)], "x long"), "marts", "t")
    assert wh.current_path("marts", "t").endswith("v000003")
    assert [r["x"] for r in wh.read("marts", "t").collect()] == [2]


def test_jobs_may_replace_a_table_at_the_same_time(spark, tmp_dir, monkeypatch):
    one, two = Warehouse(spark, tmp_dir), Warehouse(spark, tmp_dir)
    # The second job looked for versions before the first one wrote its own.
    monkeypatch.setattr(two, "_versions", lambda layer, name: [])
    one.replace_table(spark.range(2), "marts", "t")
    two.replace_table(spark.range(2), "marts", "t")
    assert one.read("marts", "t").count() == 2
    one.replace_table(spark.range(3), "marts", "t")
    assert one.read("marts", "t").count() == 3


def test_stored_tables_answer_to_layer_and_name(spark, tmp_dir):
    wh = Warehouse(spark, os.path.join(tmp_dir, "wh"))
    for n in range(6):
        wh.replace_table(spark.range(n), "staging", "numbers")
        assert wh.query("SELECT count(*) AS n FROM staging.numbers").first().n == n
    assert len(os.listdir(wh.table_dir("staging", "numbers"))) == KEPT_VERSIONS
    wh.replace_table(spark.range(4), "marts", "numbers")
    joined = wh.query("SELECT s.id FROM staging.numbers s JOIN marts.numbers m ON m.id = s.id + 1")
    assert sorted(r.id for r in joined.collect()) == [0, 1, 2]


@pytest.mark.parametrize(
    "query,layer,name",
    [
        (star.stage_sales, "staging", "stg_sales"),
        (star.product_dimension, "marts", "dim_products"),
        (quality.validate_sales_feed, "staging", "sales_quarantine"),
    ],
)
def test_jobs_replace_their_table(spark, query, layer, name):
    folder = tables_dir("sf0.001")
    first = query(spark, folder).count()
    wh = feed_warehouse(spark, folder)
    before = wh.current_path(layer, name)
    assert wh.read(layer, name).count() == first == query(spark, folder).count()
    assert wh.current_path(layer, name) != before
