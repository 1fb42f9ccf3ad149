"""The warehouse that the jobs over a folder of feeds share."""

from __future__ import annotations

import posixpath
import zlib

from pyspark.sql import DataFrame, SparkSession

from tillflow.sources.warehouse import Warehouse


def feed_warehouse(spark: SparkSession, tables_dir: str) -> Warehouse:
    """The warehouse for the feeds in ``tables_dir``, the same on every call.

    It lies in the folder that ``spark.sql.warehouse.dir`` names, under the feed
    folder's name and a checksum of its path.
    """
    path = tables_dir.rstrip("/")
    name = f"{posixpath.basename(path)}-{zlib.crc32(path.encode()):08x}"
    return Warehouse(spark, f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/tillflow/{name}")


def stored(tables_dir: str, df: DataFrame, *tables: tuple[str, str]) -> DataFrame:
    """Fully replace each (layer, name) table with ``df``, computed once, and read it back."""
    warehouse = feed_warehouse(df.sparkSession, tables_dir)
    for layer, name in tables:
        warehouse.replace_table(df, layer, name)
        df = warehouse.read(layer, name)
    return df
