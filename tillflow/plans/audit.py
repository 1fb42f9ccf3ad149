"""Load report: row count and column list of each raw and staged table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.plans.model import RetailModel


def table_audit(tables: list[tuple[str, str, DataFrame]]) -> DataFrame:
    """One row per (layer, name, table): rows (repeats included) and column names.

    Each count is a global aggregate, so a Parquet scan answers it from file
    metadata where it can; the column list comes from the schema.
    """
    parts = [
        df.agg(
            F.lit(layer).alias("layer"),
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).alias("row_count"),
            F.lit(",".join(df.columns)).alias("column_names"),
        )
        for layer, name, df in tables
    ]
    return reduce(DataFrame.unionByName, parts)


def table_row_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts and column lists of the four raw feeds and their staged tables."""
    m = RetailModel.from_folder(spark, tables_dir)
    return table_audit(
        [
            ("main", "sale_txns", m.raw.sale_txns),
            ("main", "product_catalog", m.raw.product_catalog),
            ("main", "stock_counts", m.raw.stock_counts),
            ("main", "supplier_list", m.raw.supplier_list),
            ("staging", "stg_sales", m.stg_sales),
            ("staging", "stg_products", m.stg_products),
            ("staging", "stg_inventory", m.stg_inventory),
            ("staging", "stg_supplier", m.stg_supplier),
        ]
    )


TABLE_ROW_AUDIT_SQL = """
SELECT 'main' AS layer, 'sale_txns' AS table_name, count(*)::BIGINT AS row_count,
  'transaction_id,product_id,customer_id,sale_date,quantity_sold,price_per_unit,discount_applied,store_id,ingested_at'
  AS column_names FROM sale_txns
UNION ALL SELECT 'main', 'product_catalog', count(*),
  'product_id,product_name,category,brand,cost_price,weight_kg,dimensions_cm,supplier_id' FROM product_catalog
UNION ALL SELECT 'main', 'stock_counts', count(*),
  'product_id,store_id,current_stock_level,last_updated' FROM stock_counts
UNION ALL SELECT 'main', 'supplier_list', count(*),
  'supplier_id,supplier_name,contact_person,lead_time_days,minimum_order_quantity' FROM supplier_list
UNION ALL SELECT 'staging', 'stg_sales', count(*),
  'transaction_id,product_id,customer_id,sale_date,quantity_sold,price_per_unit,discount_applied,store_id,net_sales_amount'
  FROM sale_txns
UNION ALL SELECT 'staging', 'stg_products', count(*),
  'product_id,product_name,category,brand,cost_price,weight_kg,dimensions_cm,supplier_id' FROM product_catalog
UNION ALL SELECT 'staging', 'stg_inventory', count(*),
  'product_id,store_id,current_stock_level,inventory_date' FROM stock_counts
UNION ALL SELECT 'staging', 'stg_supplier', count(*),
  'supplier_id,supplier_name,contact_person,lead_time_days,minimum_order_quantity' FROM supplier_list"""
