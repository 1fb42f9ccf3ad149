"""Queries over the staged tables and the star schema.

Each function takes a session and the folder holding the raw feeds and
returns the query's DataFrame. The SQL constants state the same results in
DuckDB SQL over the raw tables and serve as independent checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillflow.plans.model import RetailModel
from tillflow.plans.store import stored
from tillflow.plans.sql_parts import (
    DIM_PRODUCTS,
    INVENTORY_SUMMARY,
    SALES_FACT_CTES,
    STG_INVENTORY,
    STG_SALES,
    exact_sum,
    with_ctes,
)


def stage_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feed row with its ISO sale date parsed and net sales amount added."""
    return stored(tables_dir, RetailModel.from_folder(spark, tables_dir).stg_sales, ("staging", "stg_sales"))


def stage_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight catalog columns with fixed names, order and types."""
    return stored(tables_dir, RetailModel.from_folder(spark, tables_dir).stg_products, ("staging", "stg_products"))


def stage_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock counts with the count date parsed."""
    return stored(tables_dir, RetailModel.from_folder(spark, tables_dir).stg_inventory, ("staging", "stg_inventory"))


def stage_suppliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The supplier master with fixed names, order and types."""
    return stored(tables_dir, RetailModel.from_folder(spark, tables_dir).stg_supplier, ("staging", "stg_supplier"))


def daily_product_store_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units and net sales per day, product and store."""
    daily = RetailModel.from_folder(spark, tables_dir).int_daily_product_sales
    return stored(tables_dir, daily, ("intermediate", "int_daily_product_sales"))


def product_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each catalog record with its supplier's name and lead time."""
    details = RetailModel.from_folder(spark, tables_dir).dim_products
    return stored(tables_dir, details, ("intermediate", "int_product_details"), ("marts", "dim_products"))


def sales_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every staged sale with its product's category, brand, cost and supplier."""
    return stored(tables_dir, RetailModel.from_folder(spark, tables_dir).fct_sales, ("marts", "fct_sales"))


def inventory_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every staged stock count with its product's attributes."""
    summary = RetailModel.from_folder(spark, tables_dir).agg_daily_inventory_summary
    return stored(tables_dir, summary, ("marts", "agg_daily_inventory_summary"))


STAGED_SALES_SQL = with_ctes(STG_SALES) + " SELECT * FROM stg_sales"

STAGED_PRODUCTS_SQL = """
SELECT product_id, product_name, category, brand, cost_price, weight_kg, dimensions_cm, supplier_id
FROM product_catalog"""

STAGED_INVENTORY_SQL = with_ctes(STG_INVENTORY) + " SELECT * FROM stg_inventory"

STAGED_SUPPLIERS_SQL = """
SELECT supplier_id, supplier_name, contact_person, lead_time_days, minimum_order_quantity
FROM supplier_list"""

DAILY_PRODUCT_STORE_SALES_SQL = with_ctes(STG_SALES) + f"""
SELECT sale_date, product_id, store_id,
       sum(quantity_sold)::BIGINT AS daily_quantity_sold,
       {exact_sum('net_sales_amount')} AS daily_net_sales
FROM stg_sales GROUP BY sale_date, product_id, store_id"""

PRODUCT_DIMENSION_SQL = with_ctes(DIM_PRODUCTS) + " SELECT * FROM dim_products"

SALES_FACT_SQL = SALES_FACT_CTES + " SELECT * FROM fct_sales"

INVENTORY_SUMMARY_SQL = (
    with_ctes(STG_INVENTORY, DIM_PRODUCTS, INVENTORY_SUMMARY) + " SELECT * FROM inventory_summary"
)
