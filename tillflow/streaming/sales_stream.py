"""Structured Streaming jobs over the sales feed as it lands.

The feed lands as Parquet files in a folder; ``read_sales_stream`` reads them
as a stream in landing order. Every job keeps its progress in a checkpoint,
so a restart resumes where it stopped:

- Staging appends to a Parquet sink, whose commit log makes each
  micro-batch land exactly once.
- Deduplication keeps one record per id in state and writes each id once,
  in the micro-batch that first saw it.
- Aggregating jobs emit the groups a micro-batch changed (update mode) into a
  changelog table keyed by batch id. A replayed batch overwrites its own
  slice, and readers take each group's value from its latest batch, so a
  restart neither loses nor double-counts rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillflow.functions import exact_sum, iso_date, net_amount, utc_date
from tillflow.operators.staging import stage_sales
from tillflow.sources.tables import RAW_SCHEMAS, SALE_TXNS

# State grows with the number of ids and groups, so it lives on disk, not on the
# heap, and a micro-batch saves only what it changed.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Every micro-batch commits each partition of the state, however few rows changed
# there, and a checkpoint keeps the number that it began with.
STATE_PARTITIONS_PER_CORE = 2

WATERMARK_ALLOWANCE_DAYS = 7
ARRIVAL_WINDOW = "1 hour"
ARRIVAL_WATERMARK = "2 hours"

FEED_SCHEMA = RAW_SCHEMAS[SALE_TXNS]


def read_sales_stream(
    spark: SparkSession, feed_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The landed sales feed as a stream, oldest files first."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(feed_dir)


def _triggered(writer, available_now: bool, every: str | None):
    """Run to the end of what has landed, or keep running on a fixed interval."""
    if every:
        return writer.trigger(processingTime=every)
    return writer.trigger(availableNow=True) if available_now else writer


def _started(spark: SparkSession, writer) -> StreamingQuery:
    """Start a query that keeps state; it copies the session's settings when it starts."""
    partitions = min(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        STATE_PARTITIONS_PER_CORE * spark.sparkContext.defaultParallelism,
    )
    settings = STATE_STORE | {"spark.sql.shuffle.partitions": str(partitions)}
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        return writer.start()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


# Row-level jobs -----------------------------------------------------------


def staged_sales_stream(feed: DataFrame) -> DataFrame:
    """Each arriving row staged (ISO date, net amount) with its ingestion time."""
    return stage_sales(feed, keep_ingested_at=True)


def first_arrivals_stream(feed: DataFrame) -> DataFrame:
    """Per transaction id: its earliest record and the micro-batches it was seen in.

    An update-mode aggregation keeps, per id, the record with the least
    ``ingested_at`` and the first and last micro-batch timestamps in which
    the id appeared. In a micro-batch's output, an id is new exactly when
    both timestamps are that batch's. Everything runs in the JVM; the state
    per id is one record. Hardly any rows share an id, so they are dealt out by
    id before they are aggregated, not after.
    """
    others = [c for c in FEED_SCHEMA.fieldNames() if c != "transaction_id"]
    stamped = feed.withColumn("_batch_ts", F.current_timestamp())
    return stamped.repartition("transaction_id").groupBy("transaction_id").agg(
        F.min_by(F.struct(*others), F.col("ingested_at")).alias("_first"),
        F.min("_batch_ts").alias("_first_batch"),
        F.max("_batch_ts").alias("_last_batch"),
    )


def _new_arrivals_writer(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        others = [c for c in FEED_SCHEMA.fieldNames() if c != "transaction_id"]
        new = batch.where(F.col("_first_batch") == F.col("_last_batch")).select(
            "transaction_id", *(F.col(f"_first.{c}").alias(c) for c in others)
        )
        new.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def start_first_arrivals(
    df: DataFrame, sink_dir: str, checkpoint_dir: str, available_now: bool = True, every: str | None = None
) -> StreamingQuery:
    """Write each transaction once, on its first arrival, from ``first_arrivals_stream``.

    Each micro-batch writes only the ids it saw for the first time, into a
    slice named by its batch id; a replayed batch rewrites the same slice.
    """
    writer = (
        df.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(_new_arrivals_writer(sink_dir))
    )
    return _started(df.sparkSession, _triggered(writer, available_now, every))


def read_first_arrivals(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The deduplicated feed written by ``start_first_arrivals``."""
    return spark.read.parquet(sink_dir).drop("batch_id")


def start_append(
    df: DataFrame, sink_dir: str, checkpoint_dir: str, available_now: bool = True, every: str | None = None
) -> StreamingQuery:
    """Append a row-level stream to a Parquet sink with a checkpoint."""
    writer = (
        df.writeStream.format("parquet")
        .option("path", sink_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    return _triggered(writer, available_now, every).start()


# Aggregating jobs ---------------------------------------------------------


def daily_totals_stream(feed: DataFrame) -> DataFrame:
    """Running units and net sales per business day, product and store (late rows included)."""
    staged = stage_sales(feed)
    return staged.groupBy("sale_date", "product_id", "store_id").agg(
        F.sum("quantity_sold").cast("long").alias("daily_quantity_sold"),
        exact_sum("net_sales_amount").alias("daily_net_sales"),
    )


def hourly_arrivals_stream(feed: DataFrame, watermark: str = ARRIVAL_WATERMARK) -> DataFrame:
    """Records, units and late records per store and hour of arrival.

    The watermark on arrival time lets state of closed hours be dropped; the
    feed arrives in ingestion order, so no row falls behind it.
    """
    late = F.datediff(utc_date("ingested_at"), iso_date("sale_date")) > 1
    return (
        feed.withWatermark("ingested_at", watermark)
        .groupBy(F.window("ingested_at", ARRIVAL_WINDOW).alias("w"), "store_id")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.sum("quantity_sold").cast("long").alias("units"),
            F.count(F.when(late, F.lit(1))).alias("late_records"),
        )
        .select(F.col("w.start").alias("window_start"), "store_id", "records", "units", "late_records")
    )


def watermarked_daily_sales_stream(
    feed: DataFrame, allowance_days: int = WATERMARK_ALLOWANCE_DAYS
) -> DataFrame:
    """Daily net sales per store counting only rows that arrived within the allowance.

    A row dated D counts when it arrived before midnight UTC starting day
    D + 1 + allowance; later rows and rows without an ISO date are dropped.
    The rule is applied per row, so it does not depend on batch boundaries.
    A day's totals stop changing once the feed has passed its cut-off. State
    holds one row per day and store.
    """
    d = iso_date("sale_date")
    cutoff_day = F.date_add(d, 1 + allowance_days)
    cutoff = F.timestamp_seconds(F.unix_date(cutoff_day).cast("long") * F.lit(86_400))
    counted = feed.where(d.isNotNull() & (F.col("ingested_at") < cutoff)).select(
        d.alias("sale_date"),
        "store_id",
        "quantity_sold",
        net_amount("quantity_sold", "price_per_unit", "discount_applied").alias("net_sales_amount"),
    )
    return counted.groupBy("sale_date", "store_id").agg(
        F.sum("quantity_sold").cast("long").alias("units"),
        exact_sum("net_sales_amount").alias("net_sales"),
    )


def _changelog_writer(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def start_changelog(
    df: DataFrame, changelog_dir: str, checkpoint_dir: str, available_now: bool = True, every: str | None = None
) -> StreamingQuery:
    """Write each micro-batch's changed groups to ``changelog_dir/batch_id=<n>``."""
    writer = (
        df.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(_changelog_writer(changelog_dir))
    )
    return _started(df.sparkSession, _triggered(writer, available_now, every))


def read_changelog(spark: SparkSession, changelog_dir: str, keys: list[str]) -> DataFrame:
    """Current value of every group: its row from the latest batch that changed it."""
    log = spark.read.parquet(changelog_dir)
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
    return latest.select(*keys, *(F.col(f"_v.{c}").alias(c) for c in values))
