"""Keyed merges into stored tables: the sales table and the product dimension.

Each merge is an aggregation over (current table + new batch) grouped by the
key, written as a new table version. Aggregating instead of ranking keeps a
key with many records from landing whole in one task, and writing a new
version makes a merge atomic: a failed merge leaves the previous version
current, and re-running a merged batch gives the same table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions import utc_date
from tillflow.operators.marts import DIMENSION_COLUMNS, product_details
from tillflow.operators.staging import STG_SALES_COLUMNS, stage_products, stage_sales, stage_suppliers
from tillflow.session import scratch_dir
from tillflow.sources import fs
from tillflow.sources.warehouse import Warehouse

SALES_TABLE = ("merged", "sales_by_transaction")
DIMENSION_TABLE = ("merged", "dim_products")
_PROGRESS = "_LAST_MERGED_DAY"
_DAY = "ingest_day"

MERGED_SALES_COLUMNS = STG_SALES_COLUMNS + ["first_ingested_at", "last_ingested_at"]


def merge_sales_batch(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge raw feed rows into the keyed sales table.

    The newest record of an id (by ``ingested_at``) supplies its staged
    columns; the earliest and latest arrival times are kept alongside.
    """
    staged = stage_sales(batch, keep_ingested_at=True).select(
        *STG_SALES_COLUMNS,
        F.col("ingested_at").alias("first_ingested_at"),
        F.col("ingested_at").alias("last_ingested_at"),
    )
    rows = staged if current is None else current.select(*MERGED_SALES_COLUMNS).unionByName(staged)
    others = [c for c in STG_SALES_COLUMNS if c != "transaction_id"]
    merged = rows.groupBy("transaction_id").agg(
        F.max_by(F.struct(*others), F.col("last_ingested_at")).alias("_rec"),
        F.min("first_ingested_at").alias("first_ingested_at"),
        F.max("last_ingested_at").alias("last_ingested_at"),
    )
    return merged.select(
        "transaction_id",
        *(F.col(f"_rec.{c}").alias(c) for c in others),
        "first_ingested_at",
        "last_ingested_at",
    )


def merge_sales_feed(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Merge what is new in the feed into the keyed sales table.

    New records are written as one slice for each UTC day of arrival, all days
    in one job, and merged with the stored table in one more. Then the last
    day is recorded. A restart begins with that day again, because more of it
    may have arrived since; merging records twice changes nothing.
    """
    spark = feed.sparkSession
    layer, name = SALES_TABLE
    marker = f"{warehouse.table_dir(layer, name)}/{_PROGRESS}"
    done = fs.read_text(spark, marker)
    rows = feed.withColumn(_DAY, utc_date("ingested_at"))
    if done:
        # Also on the raw timestamp, so that the scan skips older files.
        start = dt.datetime.combine(dt.date.fromisoformat(done.strip()), dt.time(), dt.timezone.utc)
        rows = rows.where(F.col("ingested_at") >= F.lit(start))
    slices = scratch_dir(spark, "sales-by-day")
    rows.hint("rebalance", _DAY).write.partitionBy(_DAY).parquet(slices)
    batch = spark.read.schema(rows.schema).parquet(slices)
    last = batch.agg(F.max(_DAY)).first()[0]
    current = warehouse.read(layer, name) if warehouse.exists(layer, name) else None
    if last is not None or current is None:
        warehouse.replace_table(merge_sales_batch(current, batch.drop(_DAY)), layer, name)
    if last is not None:
        fs.write_text(spark, marker, last.isoformat())
    return warehouse.read(layer, name)


def merge_product_dimension(
    current: DataFrame | None, catalog: DataFrame, supplier_list: DataFrame
) -> DataFrame:
    """Upsert catalog records into a dimension with one row per product.

    Products in the feed replace their stored row; products not in the feed
    keep theirs. Repeated catalog records are copies, so one is kept.
    """
    incoming = product_details(
        stage_products(catalog).where(F.col("product_id").isNotNull()).dropDuplicates(["product_id"]),
        stage_suppliers(supplier_list),
    )
    if current is None:
        return incoming
    kept = current.select(*DIMENSION_COLUMNS).join(
        incoming.select("product_id"), "product_id", "left_anti"
    )
    return kept.unionByName(incoming)


def upsert_product_dimension(
    warehouse: Warehouse, catalog: DataFrame, supplier_list: DataFrame
) -> DataFrame:
    """Merge a catalog feed into the stored dimension and return the new version."""
    layer, name = DIMENSION_TABLE
    current = warehouse.read(layer, name) if warehouse.exists(layer, name) else None
    warehouse.replace_table(merge_product_dimension(current, catalog, supplier_list), layer, name)
    return warehouse.read(layer, name)
