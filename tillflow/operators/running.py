"""Running totals over a global order without pulling all rows into one task.

A window with an ORDER BY and no PARTITION BY runs in a single task. Instead
the rows are range-partitioned on the order, each range computes its own
running sum in parallel, and the totals of earlier ranges (one small row per
range) are added as an offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.session import materialize


def running_total(
    df: DataFrame,
    order: list[Column],
    value: str,
    out: str = "running_total",
    partitions: int | None = None,
    total: str | None = None,
) -> DataFrame:
    """Add ``out`` = sum of ``value`` over all rows up to and including each row.

    ``order`` must be a total order (break ties with a unique key) for the
    result to be deterministic. With ``total``, a column of that name holds
    the sum over all rows, taken from the per-range totals at no extra pass.
    """
    n = partitions or max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    # Written once: planned twice, the ranges could be cut at different places.
    ranged = materialize(
        df.repartitionByRange(n, *order).withColumn("_range", F.spark_partition_id()), "running-total"
    )
    within = Window.partitionBy("_range").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = ranged.withColumn("_local", F.sum(value).over(within))
    # One row per range: bounded by the number of partitions, so it is safe to
    # broadcast and to order in a single task.
    totals = ranged.groupBy("_range").agg(F.sum(value).alias("_range_total"))
    offset_cols = [
        "_range",
        F.coalesce(
            F.sum("_range_total").over(
                Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_offset"),
    ]
    if total:
        offset_cols.append(F.sum("_range_total").over(Window.partitionBy(F.lit(0))).alias(total))
    offsets = totals.select(*offset_cols)
    return (
        local.join(F.broadcast(offsets), "_range")
        .withColumn(out, F.col("_local") + F.col("_offset"))
        .drop("_range", "_local", "_offset")
    )
