"""Queries over the feed as it arrives: keyed merges, sketches and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillflow.operators import approx, merge
from tillflow.plans.model import RetailModel
from tillflow.plans.store import feed_warehouse


def incremental_sales_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the sales feed by ingestion day into a table keyed by transaction."""
    feed = RetailModel.from_folder(spark, tables_dir).raw.sale_txns
    warehouse = feed_warehouse(spark, tables_dir)
    return merge.merge_sales_feed(warehouse, feed)


def upsert_product_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the catalog feed into a keyed product dimension (twice: the second is a no-op)."""
    raw = RetailModel.from_folder(spark, tables_dir).raw
    warehouse = feed_warehouse(spark, tables_dir)
    merge.upsert_product_dimension(warehouse, raw.product_catalog, raw.supplier_list)
    return merge.upsert_product_dimension(warehouse, raw.product_catalog, raw.supplier_list)


def approx_distinct_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct known customers per store and month."""
    return approx.approx_distinct_customers(RetailModel.from_folder(spark, tables_dir).raw.sale_txns)


def approx_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile shelf price per category."""
    return approx.approx_price_quantiles(RetailModel.from_folder(spark, tables_dir).fct_sales)


def approx_top_products_by_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products with at least 1% of all units sold."""
    return approx.top_products_by_units(RetailModel.from_folder(spark, tables_dir).raw.sale_txns)


def stratified_sales_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A reproducible 1% sample of sales records drawn within each store."""
    return approx.stratified_sample(RetailModel.from_folder(spark, tables_dir).raw.sale_txns)


MERGED_SALES_SQL = """
WITH s AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) AS rn,
         min(ingested_at) OVER (PARTITION BY transaction_id) AS first_ingested_at,
         max(ingested_at) OVER (PARTITION BY transaction_id) AS last_ingested_at
  FROM sale_txns
)
SELECT transaction_id, product_id, customer_id,
       CASE WHEN regexp_full_match(sale_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN try_strptime(sale_date, '%Y-%m-%d')::DATE END AS sale_date,
       quantity_sold, price_per_unit, discount_applied, store_id,
       quantity_sold::DOUBLE * price_per_unit * (1 - discount_applied) AS net_sales_amount,
       first_ingested_at, last_ingested_at
FROM s WHERE rn = 1"""

UPSERTED_DIMENSION_SQL = """
SELECT DISTINCT p.product_id, p.product_name, p.category, p.brand, p.cost_price,
       s.supplier_name, s.lead_time_days
FROM product_catalog p LEFT JOIN supplier_list s ON p.supplier_id = s.supplier_id
WHERE p.product_id IS NOT NULL"""

HEAVY_HITTERS_SQL = """
WITH p AS (
  SELECT product_id, sum(quantity_sold)::BIGINT AS approx_units FROM sale_txns
  WHERE product_id IS NOT NULL AND quantity_sold > 0 GROUP BY product_id
)
SELECT * FROM p WHERE approx_units >= 0.01 * (SELECT sum(approx_units) FROM p)"""
