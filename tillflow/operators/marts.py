"""Star schema: the daily sales table, the product dimension and the two facts.

Joins are left outer equi-joins written declaratively. No side is forced to
broadcast: the catalog grows with the business, so the optimizer decides from
the plan's size estimate (and adaptive execution from the real size). Only the
sales fact names its join: sales are looked up in a hash table of the dimension,
with skewed partitions split, so that they are never sorted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions import exact_sum

DIMENSION_COLUMNS = [
    "product_id",
    "product_name",
    "category",
    "brand",
    "cost_price",
    "supplier_name",
    "lead_time_days",
]

FACT_COLUMNS = [
    "sale_date",
    "transaction_id",
    "product_id",
    "customer_id",
    "store_id",
    "quantity_sold",
    "price_per_unit",
    "discount_applied",
    "net_sales_amount",
    "category",
    "brand",
    "cost_price",
    "supplier_name",
]

INVENTORY_SUMMARY_COLUMNS = [
    "inventory_date",
    "store_id",
    "product_id",
    "current_stock_level",
    "product_name",
    "category",
    "brand",
    "cost_price",
    "supplier_name",
    "lead_time_days",
]


def daily_product_store_sales(stg_sales: DataFrame) -> DataFrame:
    """Units and net sales per (sale date, product, store).

    NULL is a group of its own in every key. Net sales are summed exactly, so
    the result does not depend on how rows are partitioned.
    """
    return stg_sales.groupBy("sale_date", "product_id", "store_id").agg(
        F.sum("quantity_sold").cast("long").alias("daily_quantity_sold"),
        exact_sum("net_sales_amount").alias("daily_net_sales"),
    )


def sorted_daily_sales(daily: DataFrame) -> DataFrame:
    """The daily sales table in ascending key order (date first, NULLs last).

    A global sort range-partitions the rows, so it belongs at the point of
    reading or exporting an ordered listing, not inside a pipeline.
    """
    keys = [c for c in ("sale_date", "product_id", "store_id") if c in daily.columns]
    return daily.orderBy(*(F.col(c).asc_nulls_last() for c in keys))


def product_details(stg_products: DataFrame, stg_supplier: DataFrame) -> DataFrame:
    """Each catalog record with its supplier's name and lead time.

    One row per catalog row (repeats kept); supplier fields are NULL for a
    NULL or unknown supplier id. The supplier master has one row per id, so the
    join never multiplies catalog rows.
    """
    suppliers = stg_supplier.select(
        F.col("supplier_id").alias("_sup_id"), "supplier_name", "lead_time_days"
    )
    joined = stg_products.join(suppliers, stg_products["supplier_id"] == suppliers["_sup_id"], "left")
    return joined.select(*DIMENSION_COLUMNS)


def product_dimension(int_product_details: DataFrame) -> DataFrame:
    """The published dimension: the same seven columns, no surrogate key or history."""
    return int_product_details.select(*DIMENSION_COLUMNS)


def sales_fact(stg_sales: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Every staged sale with its product's category, brand, cost and supplier.

    A sale whose product is unknown (or NULL) is kept once with NULL
    attributes; a product listed k times in the dimension gives k rows.
    A task holds its part of the dimension in memory, and of the sales one row
    at a time, however many sales one product has.
    """
    dim = dim_products.select(
        F.col("product_id").alias("_dim_id"), "category", "brand", "cost_price", "supplier_name"
    ).hint("shuffle_hash")
    joined = stg_sales.join(dim, stg_sales["product_id"] == dim["_dim_id"], "left")
    return joined.select(*FACT_COLUMNS)


def inventory_summary(stg_inventory: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Every staged stock count with its product's attributes (nothing aggregated)."""
    dim = dim_products.select(
        F.col("product_id").alias("_dim_id"),
        "product_name",
        "category",
        "brand",
        "cost_price",
        "supplier_name",
        "lead_time_days",
    )
    joined = stg_inventory.join(dim, stg_inventory["product_id"] == dim["_dim_id"], "left")
    return joined.select(*INVENTORY_SUMMARY_COLUMNS)
