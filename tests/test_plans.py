"""Physical plans: pruning and pushdown reach the scan, Python only where intended."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tillflow.plans import dashboard, forecasting, pricing, quality, sales, stock
from tillflow.plans.model import RetailModel

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


# Jobs that store their result return a scan of it, so these look at what is stored.
def sales_fact(spark, folder):
    return RetailModel.from_folder(spark, folder).fct_sales


def daily_product_store_sales(spark, folder):
    return RetailModel.from_folder(spark, folder).int_daily_product_sales


@pytest.mark.parametrize(
    "query",
    [
        sales_fact,
        daily_product_store_sales,
        forecasting.forecast_trailing_mean,
        pricing.price_recommendations,
        dashboard.top_demand_stock_rows,
        sales.abc_product_classification,
        stock.reorder_suggestions,
        quality.dedupe_sales_feed,
    ],
    ids=lambda q: q.__name__,
)
def test_no_python_in_native_queries(spark, folder, query):
    text = plan(query(spark, folder))
    assert not any(node in text for node in PYTHON_NODES), text


def test_model_forecasts_use_one_grouped_python_step(spark, folder):
    text = plan(RetailModel.from_folder(spark, folder).demand_forecasts())
    assert text.count("FlatMapGroupsInPandas") == 1


def test_scan_reads_only_needed_columns(spark, folder):
    df = RetailModel.from_folder(spark, folder).stg_sales.select("product_id", "quantity_sold").where(F.col("quantity_sold") > 10)
    text = plan(df)
    assert "ReadSchema: struct<product_id:string,quantity_sold:bigint>" in text
    assert "PushedFilters: [IsNotNull(quantity_sold), GreaterThan(quantity_sold,10)]" in text


def test_top_k_per_category_limits_before_shuffle(spark, folder):
    assert "WindowGroupLimit" in plan(sales.top_products_per_category(spark, folder))


def test_latest_snapshot_uses_scalar_subquery(spark, folder):
    text = plan(dashboard.latest_stock_levels(spark, folder))
    assert "Subquery" in text and "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_dedupe_is_an_aggregation_not_a_window(spark, folder):
    text = plan(quality.dedupe_sales_feed(spark, folder))
    assert "HashAggregate" in text or "ObjectHashAggregate" in text or "SortAggregate" in text
    assert "Window" not in text


def test_dominant_product_partition_is_split_in_the_fact_join(spark, data_root):
    from tillflow.operators import marts, staging
    from tillflow.sources.tables import RetailTables

    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4096",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4096",
        "spark.sql.shuffle.partitions": "32",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        raw = RetailTables.from_folder(spark, os.path.join(data_root, "sf0.01"))
        dim = marts.product_dimension(
            marts.product_details(staging.stage_products(raw.product_catalog), staging.stage_suppliers(raw.supplier_list))
        )
        fact = marts.sales_fact(staging.stage_sales(raw.sale_txns.repartition(8)), dim)
        rows = fact._jdf.collectAsList().size()
        text = fact._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert rows >= raw.sale_txns.count()
    assert "ShuffledHashJoin(skew=true)" in text
