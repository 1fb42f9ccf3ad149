"""Staging: fixed names, order and types for the raw feeds, plus feed hygiene.

Staging keeps every feed row (repeats included) and only parses and derives
columns; cleaning lives in the separate validation and deduplication steps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions import iso_date, net_amount

STG_SALES_COLUMNS = [
    "transaction_id",
    "product_id",
    "customer_id",
    "sale_date",
    "quantity_sold",
    "price_per_unit",
    "discount_applied",
    "store_id",
    "net_sales_amount",
]

PRODUCT_COLUMNS = [
    ("product_id", "string"),
    ("product_name", "string"),
    ("category", "string"),
    ("brand", "string"),
    ("cost_price", "double"),
    ("weight_kg", "double"),
    ("dimensions_cm", "string"),
    ("supplier_id", "string"),
]

SUPPLIER_COLUMNS = [
    ("supplier_id", "string"),
    ("supplier_name", "string"),
    ("contact_person", "string"),
    ("lead_time_days", "long"),
    ("minimum_order_quantity", "long"),
]

FEED_COLUMNS = [
    "transaction_id",
    "product_id",
    "customer_id",
    "sale_date",
    "quantity_sold",
    "price_per_unit",
    "discount_applied",
    "store_id",
    "ingested_at",
]

# Sales-feed rules, in the order they are checked; a row's reason is the first
# one it breaks.
SALES_RULES = (
    "missing_product",
    "missing_store",
    "bad_sale_date",
    "bad_price",
    "bad_discount",
    "unknown_product",
)


def _require(df: DataFrame, columns: list[str]) -> None:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"feed lacks required columns: {', '.join(missing)}")


def _typed(df: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    _require(df, [c for c, _ in columns])
    return df.select(*(F.col(c).cast(t).alias(c) for c, t in columns))


def stage_sales(sale_txns: DataFrame, keep_ingested_at: bool = False) -> DataFrame:
    """Every feed row with its sale date parsed and its net sales amount.

    Nothing is filtered or deduplicated. The sale date is NULL unless the text
    is an ISO ``YYYY-MM-DD`` date; the net amount is unrounded.
    """
    _require(sale_txns, FEED_COLUMNS[:-1])
    cols = [
        F.col("transaction_id").cast("string").alias("transaction_id"),
        F.col("product_id").cast("string").alias("product_id"),
        F.col("customer_id").cast("string").alias("customer_id"),
        iso_date(F.col("sale_date").cast("string")).alias("sale_date"),
        F.col("quantity_sold").cast("long").alias("quantity_sold"),
        F.col("price_per_unit").cast("double").alias("price_per_unit"),
        F.col("discount_applied").cast("double").alias("discount_applied"),
        F.col("store_id").cast("string").alias("store_id"),
        net_amount("quantity_sold", "price_per_unit", "discount_applied").alias("net_sales_amount"),
    ]
    if keep_ingested_at:
        cols.append(F.col("ingested_at"))
    return sale_txns.select(*cols)


def stage_products(product_catalog: DataFrame) -> DataFrame:
    """The eight catalog columns, unchanged, with fixed names, order and types."""
    return _typed(product_catalog, PRODUCT_COLUMNS)


def stage_inventory(stock_counts: DataFrame) -> DataFrame:
    """Stock counts with ``last_updated`` parsed into ``inventory_date``."""
    _require(stock_counts, ["product_id", "store_id", "current_stock_level", "last_updated"])
    return stock_counts.select(
        F.col("product_id").cast("string").alias("product_id"),
        F.col("store_id").cast("string").alias("store_id"),
        F.col("current_stock_level").cast("long").alias("current_stock_level"),
        iso_date(F.col("last_updated").cast("string")).alias("inventory_date"),
    )


def stage_suppliers(supplier_list: DataFrame) -> DataFrame:
    """The five supplier columns, unchanged, with fixed names, order and types."""
    return _typed(supplier_list, SUPPLIER_COLUMNS)


def unknown_products(sale_txns: DataFrame, product_catalog: DataFrame) -> DataFrame:
    """Distinct non-NULL product ids of the feed that the catalog does not list."""
    known = product_catalog.select("product_id").where(F.col("product_id").isNotNull()).distinct()
    sold = sale_txns.select("product_id").where(F.col("product_id").isNotNull()).distinct()
    return sold.join(known, "product_id", "left_anti")


def classify_sales(sale_txns: DataFrame, product_catalog: DataFrame) -> DataFrame:
    """Feed rows with a ``reason`` column: the first rule each breaks, or NULL.

    The catalog check first reduces the feed to its distinct product ids and
    keeps those the catalog lacks; only that small set meets the feed, so
    adaptive execution can broadcast it and the feed is never shuffled for
    the lookup. A product listed twice never duplicates a sale.
    """
    unknown = unknown_products(sale_txns, product_catalog).select(
        F.col("product_id").alias("_unknown_id"), F.lit(True).alias("_unknown")
    )
    joined = sale_txns.join(unknown, sale_txns["product_id"] == unknown["_unknown_id"], "left")
    return joined.select(
        *(sale_txns[c] for c in sale_txns.columns),
        _first_broken_rule(~F.coalesce(F.col("_unknown"), F.lit(False))).alias("reason"),
    )


def _first_broken_rule(known: Column) -> Column:
    d = iso_date(F.col("sale_date").cast("string"))
    price = F.col("price_per_unit")
    disc = F.col("discount_applied")
    return (
        F.when(F.col("product_id").isNull(), F.lit("missing_product"))
        .when(F.col("store_id").isNull(), F.lit("missing_store"))
        .when(d.isNull(), F.lit("bad_sale_date"))
        .when(price.isNull() | (price <= 0), F.lit("bad_price"))
        .when(disc.isNull() | (disc < 0) | (disc >= 1), F.lit("bad_discount"))
        .when(~known, F.lit("unknown_product"))
    )


def quarantined_sales(classified: DataFrame) -> DataFrame:
    """Rows that break a rule: every feed column plus the reason."""
    return classified.where(F.col("reason").isNotNull())


def passing_sales(classified: DataFrame) -> DataFrame:
    """Rows that pass every rule, staged."""
    return stage_sales(classified.where(F.col("reason").isNull()).drop("reason"))


def dedupe_sales(sale_txns: DataFrame, columns: Sequence[str] = FEED_COLUMNS) -> DataFrame:
    """One row per transaction id: the record with the earliest ``ingested_at``, or some ``columns`` of it.

    Written as an aggregation rather than a ranking window: partial aggregation
    collapses copies on the map side, so an id repeated many times never lands
    whole in one task. Rows equal in id and ``ingested_at`` are full copies, so
    the pick is unique.
    """
    others = [c for c in columns if c != "transaction_id"]
    picked = sale_txns.groupBy("transaction_id").agg(
        F.min_by(F.struct(*others), F.col("ingested_at")).alias("_first")
    )
    return picked.select("transaction_id", *(F.col(f"_first.{c}").alias(c) for c in others))
