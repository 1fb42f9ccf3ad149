"""Invariants over the test tables: conservation, partitioning and reruns."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from compare import tables_dir
from pyspark.sql import functions as F

from tillflow.operators import demand
from tillflow.plans import feeds, forecasting, pricing, quality, sales, star
from tillflow.plans.model import RetailModel


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def model(request, spark):
    return RetailModel.from_folder(spark, tables_dir(request.param))


def _total(df, col):
    return df.agg(F.sum(col)).first()[0] or 0


def test_joins_keep_rows_when_keys_are_unique(model):
    catalog_ids = model.raw.product_catalog.select("product_id")
    unique = catalog_ids.count() == catalog_ids.distinct().count()
    assert model.int_product_details.count() == model.raw.product_catalog.count()
    if unique:
        assert model.fct_sales.count() == model.raw.sale_txns.count()
        assert model.agg_daily_inventory_summary.count() == model.raw.stock_counts.count()
    else:
        assert model.fct_sales.count() >= model.raw.sale_txns.count()


def test_aggregations_keep_total_quantity(model):
    feed_units = _total(model.raw.sale_txns, "quantity_sold")
    assert _total(model.int_daily_product_sales, "daily_quantity_sold") == feed_units
    fact_dated = model.fct_sales.where("sale_date IS NOT NULL AND product_id IS NOT NULL")
    assert _total(model.daily_demand, "total_quantity_sold") == _total(fact_dated, "quantity_sold")
    filled = demand.fill_daily_gaps(model.daily_demand)
    assert _total(filled, "quantity") == _total(model.daily_demand, "total_quantity_sold")


def test_thirty_non_negative_forecasts_per_sold_product(model):
    fc = model.demand_forecasts()
    per = fc.groupBy("product_id").agg(F.count("*").alias("n"), F.min("predicted_quantity").alias("low"))
    assert per.count() == model.sold_products.count()
    assert per.where("n <> 30 OR low < 0").count() == 0


@pytest.mark.parametrize(
    "query",
    [
        star.daily_product_store_sales,
        sales.supplier_sales_summary,
        sales.abc_product_classification,
        pricing.price_recommendations,
        quality.net_sales_reconciliation,
        forecasting.product_demand_forecasts,
        feeds.approx_top_products_by_units,
    ],
    ids=lambda q: q.__name__,
)
def test_results_ignore_partitioning(spark, data_root, query):
    folder = tables_dir("odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(sorted((tuple(r) for r in query(spark, folder).collect()), key=repr))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
