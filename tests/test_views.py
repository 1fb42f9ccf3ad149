"""Latest-date views, rule codes and ordering helpers on rows the tests build."""

from __future__ import annotations

import datetime as dt

from compare import tables_dir

from tillflow.operators import marts, staging
from tillflow.plans import quality as quality_plans

D = dt.date


def test_sorted_daily_sales_puts_nulls_last(spark):
    rows = [(D(2024, 1, 2), "A", "S1"), (None, "A", "S1"), (D(2024, 1, 1), None, "S2"), (D(2024, 1, 1), "B", None)]
    df = spark.createDataFrame(rows, "sale_date date, product_id string, store_id string")
    got = [tuple(r) for r in marts.sorted_daily_sales(df).collect()]
    assert got == [(D(2024, 1, 1), "B", None), (D(2024, 1, 1), None, "S2"), (D(2024, 1, 2), "A", "S1"), (None, "A", "S1")]


def test_feed_validation_splits_every_row(spark, tmp_dir):
    from tillflow.sources.tables import RetailTables
    from tillflow.sources.warehouse import Warehouse

    raw = RetailTables.from_folder(spark, tables_dir("odd"))
    wh = Warehouse(spark, tmp_dir)
    counts = quality_plans.run_feed_validation(raw.sale_txns, raw.product_catalog, wh)
    assert counts["sales_quarantine"] + counts["stg_sales"] == raw.sale_txns.count()
    quarantine = wh.read("staging", "sales_quarantine")
    assert quarantine.columns == raw.sale_txns.columns + ["reason"]
    assert quarantine.where("reason IS NULL").count() == 0
    assert wh.read("staging", "stg_sales").where("sale_date IS NULL OR product_id IS NULL").count() == 0
