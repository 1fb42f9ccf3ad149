"""The four raw retail feeds: names, schemas and readers.

Raw tables are read from a folder that holds one Parquet dataset per feed
(``<folder>/<name>.parquet``). Reads are lazy, so column pruning and filter
pushdown reach the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SALE_TXNS = "sale_txns"
PRODUCT_CATALOG = "product_catalog"
STOCK_COUNTS = "stock_counts"
SUPPLIER_LIST = "supplier_list"

RAW_TABLES = (SALE_TXNS, PRODUCT_CATALOG, STOCK_COUNTS, SUPPLIER_LIST)

RAW_SCHEMAS: dict[str, T.StructType] = {
    SALE_TXNS: T.StructType(
        [
            T.StructField("transaction_id", T.StringType()),
            T.StructField("product_id", T.StringType()),
            T.StructField("customer_id", T.StringType()),
            T.StructField("sale_date", T.StringType()),
            T.StructField("quantity_sold", T.LongType()),
            T.StructField("price_per_unit", T.DoubleType()),
            T.StructField("discount_applied", T.DoubleType()),
            T.StructField("store_id", T.StringType()),
            T.StructField("ingested_at", T.TimestampType()),
        ]
    ),
    PRODUCT_CATALOG: T.StructType(
        [
            T.StructField("product_id", T.StringType()),
            T.StructField("product_name", T.StringType()),
            T.StructField("category", T.StringType()),
            T.StructField("brand", T.StringType()),
            T.StructField("cost_price", T.DoubleType()),
            T.StructField("weight_kg", T.DoubleType()),
            T.StructField("dimensions_cm", T.StringType()),
            T.StructField("supplier_id", T.StringType()),
        ]
    ),
    STOCK_COUNTS: T.StructType(
        [
            T.StructField("product_id", T.StringType()),
            T.StructField("store_id", T.StringType()),
            T.StructField("current_stock_level", T.LongType()),
            T.StructField("last_updated", T.StringType()),
        ]
    ),
    SUPPLIER_LIST: T.StructType(
        [
            T.StructField("supplier_id", T.StringType()),
            T.StructField("supplier_name", T.StringType()),
            T.StructField("contact_person", T.StringType()),
            T.StructField("lead_time_days", T.LongType()),
            T.StructField("minimum_order_quantity", T.LongType()),
        ]
    ),
}


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw feed stored as Parquet under ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass
class RetailTables:
    """The four raw feeds as DataFrames."""

    sale_txns: DataFrame
    product_catalog: DataFrame
    stock_counts: DataFrame
    supplier_list: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "RetailTables":
        return cls(*(read_raw(spark, folder, name) for name in RAW_TABLES))

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in RAW_TABLES}
