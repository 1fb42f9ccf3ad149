"""Column functions: date parsing, rounding rules and exact sums."""

from __future__ import annotations

import datetime as dt

from tillflow.functions import cents, exact_sum, iso_date, utc_date, whole_half_even


def test_iso_date_accepts_only_iso_text(spark):
    rows = [
        ("2024-01-05", dt.date(2024, 1, 5)),
        ("2024-02-29", dt.date(2024, 2, 29)),
        ("2023-02-29", None),
        ("05/01/2024", None),
        ("2024-1-5", None),
        (" 2024-01-05", None),
        ("2024-01-05 ", None),
        ("+12024-01-05", None),
        ("", None),
        (None, None),
    ]
    df = spark.createDataFrame([(r[0],) for r in rows], "s string")
    got = [r["d"] for r in df.select(iso_date("s").alias("d")).collect()]
    assert got == [r[1] for r in rows]


def test_cents_matches_python_round(spark):
    values = [1307.23 * 1.5, 2648.75 * 1.5, 2509.18, 2870.13 * 1.1, 787.18 * 1.5, 0.125, 0.135, -1.005, 12345678.125]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r["c"] for r in df.select(cents("x").alias("c")).collect()]
    assert got == [round(v, 2) for v in values]
    assert got[0] == 1960.85 and got[1] == 3973.12


def test_whole_half_even(spark):
    df = spark.createDataFrame([(v,) for v in [0.5, 1.5, 2.5, 3.5, -0.5, 2.4999, 7.0]], "x double")
    got = [r["r"] for r in df.select(whole_half_even("x").alias("r")).collect()]
    assert got == [0, 2, 2, 4, 0, 2, 7]


def test_exact_sum_ignores_partitioning(spark):
    # Made up for the test: many amounts with four decimals.
    vals = [((i * 7919) % 100003) / 10000.0 * (-1 if i % 3 == 0 else 1) for i in range(5000)]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    sums = {
        df.repartition(n).agg(exact_sum("x").alias("s")).first()["s"] for n in (1, 3, 8, 17)
    }
    assert len(sums) == 1
    exact = sum(round(v * 10000) for v in vals) / 10000.0
    assert sums.pop() == exact


def test_exact_sum_of_nothing_is_null(spark):
    df = spark.createDataFrame([(None,), (None,)], "x double")
    assert df.agg(exact_sum("x").alias("s")).first()["s"] is None


def test_utc_date_ignores_session_time_zone(spark):
    ts = dt.datetime(2024, 3, 1, 23, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for tz in ("UTC", "America/Los_Angeles", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            assert df.select(utc_date("t").alias("d")).first()["d"] == dt.date(2024, 3, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_sized_conf_scales_partitions():
    from tillflow.session import sized_conf

    small = sized_conf(10 * 1024**2, 8)
    big = sized_conf(100 * 1024**4, 4000)
    assert int(small["spark.sql.shuffle.partitions"]) == 24
    assert int(big["spark.sql.shuffle.partitions"]) == 409600
    assert big["spark.sql.files.maxPartitionBytes"] == str(256 * 1024**2)
