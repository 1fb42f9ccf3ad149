"""Streaming jobs: results equal the batch queries, across restarts."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tillflow.operators import marts, staging
from tillflow.sources import fs
from tillflow.sources.tables import RAW_SCHEMAS
from tillflow.streaming import sales_stream as ss

UTC = dt.timezone.utc


def _ts(day, hour=1):
    return dt.datetime(2024, 1, day, hour, tzinfo=UTC)


# Made up for the test: a feed with exact copies, a re-sent record, a late row,
# a row with a non-ISO date and NULL keys, landed as four files in arrival order.
BATCHES = [
    [
        ("T1", "P1", "C1", "2024-01-01", 2, 10.0, 0.0, "S1", _ts(2)),
        ("T1", "P1", "C1", "2024-01-01", 2, 10.0, 0.0, "S1", _ts(2)),
        ("T2", "P2", None, "2024-01-01", 1, 5.5, 0.1, "S2", _ts(2, 3)),
    ],
    [
        ("T3", "P1", "C2", "2024-01-02", 4, 10.0, 0.0, "S1", _ts(3)),
        ("T2", "P2", None, "2024-01-01", 1, 5.5, 0.1, "S2", _ts(3, 5)),
        ("T4", None, "C3", "02/01/2024", 1, 3.0, 0.0, None, _ts(3, 6)),
    ],
    [
        ("T5", "P1", "C1", "2024-01-01", 7, 10.0, 0.2, "S1", _ts(12)),
        ("T6", "P3", "C4", "2024-01-04", -1, 8.0, 0.0, "S1", _ts(12, 2)),
        ("T6", "P3", "C4", "2024-01-04", -1, 8.0, 0.0, "S1", _ts(12, 1)),
    ],
    [
        ("T7", "P1", "C2", "2024-01-13", 3, 10.0, 0.0, "S2", _ts(14)),
        ("T5", "P1", "C1", "2024-01-01", 7, 10.0, 0.2, "S1", _ts(15)),
    ],
]


def _land(spark, feed_dir, upto, landed):
    for i in range(landed, upto):
        df = spark.createDataFrame(BATCHES[i], RAW_SCHEMAS["sale_txns"])
        tmp = f"{feed_dir}-tmp-{i}"
        df.coalesce(1).write.parquet(tmp)
        part = [n for n, d in fs.list_dir(spark, tmp) if n.endswith(".parquet")][0]
        target = f"{feed_dir}/{i:03d}.parquet"
        fs.rename(spark, f"{tmp}/{part}", target)
        fs.set_modified(spark, target, 1_700_000_000_000 + i * 1000)
    return upto


def _run_twice(spark, tmp_dir, start):
    feed_dir = os.path.join(tmp_dir, "feed")
    os.makedirs(feed_dir)
    checkpoint = os.path.join(tmp_dir, "checkpoint")
    landed = 0
    for upto in (2, 4):
        landed = _land(spark, feed_dir, upto, landed)
        start(ss.read_sales_stream(spark, feed_dir, 1), checkpoint).awaitTermination()


def _all_rows(spark):
    return spark.createDataFrame([r for b in BATCHES for r in b], RAW_SCHEMAS["sale_txns"])


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_stream_staging_keeps_every_row_once(spark, tmp_dir):
    sink = os.path.join(tmp_dir, "sink")
    _run_twice(spark, tmp_dir, lambda s, ck: ss.start_append(ss.staged_sales_stream(s), sink, ck))
    got = spark.read.parquet(sink)
    assert _sorted(got) == _sorted(staging.stage_sales(_all_rows(spark), keep_ingested_at=True))


def test_stream_dedupe_keeps_first_arrival(spark, tmp_dir):
    sink = os.path.join(tmp_dir, "sink")
    _run_twice(spark, tmp_dir, lambda s, ck: ss.start_first_arrivals(ss.first_arrivals_stream(s), sink, ck))
    got = ss.read_first_arrivals(spark, sink)
    assert _sorted(got) == _sorted(staging.dedupe_sales(_all_rows(spark)))
    t6 = got.where(F.col("transaction_id") == "T6")
    assert t6.count() == 1 and t6.where(F.col("ingested_at") == F.lit(_ts(12, 1))).count() == 1


def test_stream_daily_totals_equal_batch(spark, tmp_dir):
    log = os.path.join(tmp_dir, "log")
    _run_twice(spark, tmp_dir, lambda s, ck: ss.start_changelog(ss.daily_totals_stream(s), log, ck))
    got = ss.read_changelog(spark, log, ["sale_date", "product_id", "store_id"])
    want = marts.daily_product_store_sales(staging.stage_sales(_all_rows(spark)))
    assert _sorted(got.select(*want.columns)) == _sorted(want)


def test_stream_hourly_arrivals(spark, tmp_dir):
    log = os.path.join(tmp_dir, "log")
    _run_twice(spark, tmp_dir, lambda s, ck: ss.start_changelog(ss.hourly_arrivals_stream(s), log, ck))
    got = ss.read_changelog(spark, log, ["window_start", "store_id"])
    assert got.agg(F.sum("records")).first()[0] == sum(len(b) for b in BATCHES)
    s1 = got.where((F.col("window_start") == F.lit(_ts(12))) & (F.col("store_id") == "S1")).first()
    assert s1["records"] == 2 and s1["late_records"] == 2 and s1["units"] == 6


@pytest.mark.parametrize("allowance", [7, 1])
def test_stream_lateness_rule(spark, tmp_dir, allowance):
    log = os.path.join(tmp_dir, "log")
    _run_twice(
        spark, tmp_dir,
        lambda s, ck: ss.start_changelog(ss.watermarked_daily_sales_stream(s, allowance), log, ck),
    )
    got = {(r["sale_date"], r["store_id"]): r["units"] for r in ss.read_changelog(spark, log, ["sale_date", "store_id"]).collect()}
    expected = {}
    for b in BATCHES:
        for t, _p, _c, d, q, _pr, _di, store, ing in b:
            try:
                day = dt.date.fromisoformat(d) if len(d) == 10 and d[4] == "-" else None
            except ValueError:
                day = None
            if day is None:
                continue
            cutoff = dt.datetime.combine(day + dt.timedelta(days=1 + allowance), dt.time(), UTC)
            if ing < cutoff:
                expected[(day, store)] = expected.get((day, store), 0) + q
    assert got == expected


def test_stream_can_keep_running_on_an_interval(spark, tmp_dir):
    feed_dir = os.path.join(tmp_dir, "feed")
    os.makedirs(feed_dir)
    _land(spark, feed_dir, 2, 0)
    sink = os.path.join(tmp_dir, "sink")
    query = ss.start_append(
        ss.staged_sales_stream(ss.read_sales_stream(spark, feed_dir)),
        sink,
        os.path.join(tmp_dir, "checkpoint"),
        every="1 second",
    )
    try:
        query.processAllAvailable()
        _land(spark, feed_dir, 4, 2)
        query.processAllAvailable()
    finally:
        query.stop()
    assert spark.read.parquet(sink).count() == sum(len(b) for b in BATCHES)


@pytest.mark.parametrize(
    "stream,start",
    [(ss.first_arrivals_stream, ss.start_first_arrivals), (ss.daily_totals_stream, ss.start_changelog)],
)
def test_state_is_kept_on_disk_and_settings_stay(spark, tmp_dir, stream, start):
    before = {key: spark.conf.get(key, None) for key in ss.STATE_STORE}
    _run_twice(spark, tmp_dir, lambda s, ck: start(stream(s), os.path.join(tmp_dir, "sink"), ck))
    with open(os.path.join(tmp_dir, "checkpoint", "offsets", "0")) as f:
        assert "RocksDBStateStoreProvider" in f.read()
    assert before == {key: spark.conf.get(key, None) for key in ss.STATE_STORE}


def test_state_has_partitions_for_the_cores_only(spark, tmp_dir):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    cores = spark.sparkContext.defaultParallelism
    sink = os.path.join(tmp_dir, "sink")
    spark.conf.set("spark.sql.shuffle.partitions", str(10 * cores))
    try:
        _run_twice(spark, tmp_dir, lambda s, ck: ss.start_first_arrivals(ss.first_arrivals_stream(s), sink, ck))
        assert spark.conf.get("spark.sql.shuffle.partitions") == str(10 * cores)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    state = os.listdir(os.path.join(tmp_dir, "checkpoint", "state", "0"))
    assert sum(name.isdigit() for name in state) == ss.STATE_PARTITIONS_PER_CORE * cores
    assert _sorted(ss.read_first_arrivals(spark, sink)) == _sorted(staging.dedupe_sales(_all_rows(spark)))
