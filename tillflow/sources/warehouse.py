"""A layered store of Parquet tables with atomic full replacement.

Each table lives at ``<root>/<layer>/<name>/`` as numbered version folders.
A write goes to a new version folder of its own, also when several jobs replace
a table at the same time; the current version is the newest one whose write
committed (Spark's output committer marks it with ``_SUCCESS``
as the job's last step). Readers never see a half-written table, a job that
dies mid-write leaves the previous version current, and a table can be
rebuilt from its own current contents (as merges do) without reading and
overwriting the same files. A process that writes a table again and again
removes its own older versions, but for the last few, which readers may still
have open.

Every table also answers to ``layer.table`` in SQL.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

from tillflow.session import shuffles_removed
from tillflow.sources import fs

LAYERS = ("main", "staging", "intermediate", "marts", "forecasts", "recommendations")

KEPT_VERSIONS = 3

_COMMITTED = "_SUCCESS"

_VERSION = re.compile(r"(?:[0-9a-f]+-)?v([0-9]+)")

# The versions of each table that this process wrote and that are still there, oldest first.
_written: dict[str, list[str]] = {}


class Warehouse:
    """Tables addressed as (layer, name) under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table_dir(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def _versions(self, layer: str, name: str) -> list[tuple[int, str]]:
        """Number and folder name of each version, oldest first."""
        folders = [n for n, is_dir in fs.list_dir(self.spark, self.table_dir(layer, name)) if is_dir]
        return sorted((int(found[1]), n) for n in folders if (found := _VERSION.fullmatch(n)))

    def current_path(self, layer: str, name: str) -> str | None:
        for _, version in reversed(self._versions(layer, name)):
            path = f"{self.table_dir(layer, name)}/{version}"
            if fs.exists(self.spark, f"{path}/{_COMMITTED}"):
                return path
        return None

    def exists(self, layer: str, name: str) -> bool:
        return self.current_path(layer, name) is not None

    def read(self, layer: str, name: str) -> DataFrame:
        path = self.current_path(layer, name)
        if path is None:
            raise FileNotFoundError(f"table {layer}.{name} has not been written")
        return self.spark.read.parquet(path)

    def _next_version(self, layer: str, name: str) -> str:
        newest = max(self._versions(layer, name), default=(0, ""))[0]
        # Another job may be about to write the same number.
        return f"{uuid.uuid4().hex[:12]}-v{newest + 1:06d}"

    def replace_table(
        self,
        df: DataFrame,
        layer: str,
        name: str,
        keep_if_empty: bool = False,
        partition_by: list[str] | None = None,
    ) -> bool:
        """Fully replace a table with ``df``.

        With ``keep_if_empty`` an empty result leaves the stored table alone.
        Returns whether a new version was written. Of the versions that this
        process wrote, the newest ``KEPT_VERSIONS`` stay.
        """
        if keep_if_empty and df.isEmpty():
            return False
        version = self._next_version(layer, name)
        if partition_by:
            # Small partitions come together in one task and large ones are
            # split, so the number of files follows the size of the data.
            df = df.hint("rebalance", *partition_by)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        table = self.table_dir(layer, name)
        with shuffles_removed(self.spark):
            writer.parquet(f"{table}/{version}")
        own = _written.setdefault(table, [])
        own.append(f"{table}/{version}")
        while len(own) > KEPT_VERSIONS:
            fs.delete(self.spark, own.pop(0))
        return True

    def tables(self) -> list[tuple[str, str]]:
        """(layer, name) of every table that has a current version."""
        found = []
        for layer, is_dir in fs.list_dir(self.spark, self.root):
            if not is_dir:
                continue
            for name, is_table in fs.list_dir(self.spark, f"{self.root}/{layer}"):
                if is_table and self.exists(layer, name):
                    found.append((layer, name))
        return sorted(found)

    def register(self) -> None:
        """Let every table answer to ``layer.table`` in this session's SQL, at its current version.

        Each layer is a database and each table a view in it. Views hold no
        data, so tables of another warehouse can take their names over.
        """
        for layer, name in self.tables():
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{layer}`")
            path = self.current_path(layer, name)
            self.spark.sql(f"CREATE OR REPLACE VIEW `{layer}`.`{name}` AS SELECT * FROM parquet.`{path}`")

    def query(self, statement: str) -> DataFrame:
        """The answer to an SQL statement that names stored tables as ``layer.table``."""
        self.register()
        return self.spark.sql(statement)
