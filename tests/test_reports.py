"""Reports checked against brute force on rows the tests build."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tillflow.operators import approx, running, sales


def test_running_total_matches_brute_force(spark):
    rnd = random.Random(3)
    # Made up for the test: values with many ties, ordered by value then key.
    rows = [(f"k{i:05d}", rnd.randint(-5, 20)) for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, v long")
    out = running.running_total(df, [F.col("v").desc(), F.col("k").asc()], "v", "run", partitions=7)
    got = {r["k"]: r["run"] for r in out.collect()}
    acc = 0
    for k, v in sorted(rows, key=lambda r: (-r[1], r[0])):
        acc += v
        assert got[k] == acc


def test_abc_classes_brute_force(spark):
    rows = [(f"P{i}", 1, 1, float(v), None, None, 1, 1) for i, v in enumerate([50, 30, 10, 5, 3, 2, 0, -4])]
    summary = spark.createDataFrame(
        rows,
        "product_id string, rows long, units long, net_sales double, first_sale_date date, "
        "last_sale_date date, stores long, customers long",
    )
    got = {r["product_id"]: (r["abc_class"], r["cum_share"]) for r in sales.abc_classification(summary).collect()}
    assert set(got) == {"P0", "P1", "P2", "P3", "P4", "P5"}
    assert [got[f"P{i}"][0] for i in range(6)] == ["A", "A", "B", "B", "C", "C"]
    assert got["P5"][1] == pytest.approx(1.0)


def test_top_products_per_category_limit_and_order(spark):
    rows = [("Books", f"P{i:02d}", float(i % 13)) for i in range(40)] + [("Toys", "Q1", 1.0)]
    stg = spark.createDataFrame(
        [(p, 1, v) for _c, p, v in rows] + [("P03", 2, None), ("UNLISTED", 1, 99.0)],
        "product_id string, quantity_sold long, net_sales_amount double",
    )
    dim = spark.createDataFrame(
        [(p, c) for c, p, _v in rows], "product_id string, category string"
    )
    out = sales.top_products_per_category(stg, dim).collect()
    books = sorted((r["rank"], r["product_id"], r["net_sales"]) for r in out if r["category"] == "Books")
    want = sorted(((c, p, v) for c, p, v in rows if c == "Books"), key=lambda r: (-r[2], r[1]))[:10]
    assert [(p, v) for _, p, v in books] == [(p, v) for _, p, v in want]
    assert [r["rank"] for r in out if r["category"] == "Toys"] == [1]


def test_approx_distinct_within_bound(spark):
    rows = [(f"S{i % 3}", "2024-01-15", f"C{i % (50 + 400 * (i % 3))}") for i in range(20000)]
    rows += [("S9", "2024-02-01", "C1")]
    df = spark.createDataFrame(rows, "store_id string, sale_date string, customer_id string")
    got = {r["store_id"]: r["customers"] for r in approx.approx_distinct_customers(df).collect()}
    exact = {}
    for s, _d, c in rows:
        exact.setdefault(s, set()).add(c)
    for s, cs in exact.items():
        assert abs(got[s] - len(cs)) <= 0.05 * len(cs)
    assert got["S9"] == 1


def test_price_quantiles_rank_error(spark):
    prices = [float(p) for p in range(1, 1001)]
    fct = spark.createDataFrame([("Books", p) for p in prices], "category string, price_per_unit double")
    r = approx.approx_price_quantiles(fct).first()
    for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
        assert v in prices
        assert abs(prices.index(v) + 1 - q * len(prices)) <= 0.01 * len(prices) + 1


def test_sample_is_reproducible_and_stratified(spark):
    rows = [(f"T{i}", f"S{i % 4}", i % 7) for i in range(40000)]
    df = spark.createDataFrame(rows, "transaction_id string, store_id string, quantity_sold long")
    a = {r["transaction_id"] for r in approx.stratified_sample(df).collect()}
    b = {r["transaction_id"] for r in approx.stratified_sample(df.repartition(5)).collect()}
    assert a == b
    for s in range(4):
        n = 10000
        kept = sum(1 for t in a if int(t[1:]) % 4 == s)
        assert abs(kept - 0.01 * n) <= 4 * (0.01 * n) ** 0.5 + 1


def test_running_total_over_many_rows_with_other_columns(spark):
    rows = spark.range(2_000_000).select("id", F.lit(1).alias("v"), F.sha1(F.col("id").cast("string")).alias("other"))
    out = running.running_total(rows, [F.xxhash64("id"), F.col("id")], "v", "run", partitions=9)
    assert tuple(out.agg(F.max("run"), F.countDistinct("run")).first()) == (2_000_000, 2_000_000)
