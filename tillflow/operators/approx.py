"""Approximate and sampled views of the sales feed.

Sketch-based aggregates keep a fixed-size state per group (HyperLogLog++ for
distinct counts, a quantile summary for percentiles), so memory per group
does not grow with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions import iso_date, month_start

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000
HEAVY_HITTER_SHARE = 0.01
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 20_240_101

_HASH_RANGE = float(2**63)


def approx_distinct_customers(sale_txns: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate distinct known customers per store and month (HyperLogLog++)."""
    d = iso_date("sale_date")
    return (
        sale_txns.where(F.col("customer_id").isNotNull() & d.isNotNull())
        .groupBy("store_id", month_start(d).alias("month"))
        .agg(F.approx_count_distinct("customer_id", rsd).alias("customers"))
    )


def approx_price_quantiles(fct_sales: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile shelf price per category.

    Rank error is at most 1/accuracy of the group's rows, and every value is a
    price that occurs in the group.
    """
    q = F.percentile_approx("price_per_unit", [0.5, 0.9, 0.99], accuracy)
    return (
        fct_sales.where(F.col("price_per_unit").isNotNull())
        .groupBy("category")
        .agg(q.alias("_q"))
        .select(
            "category",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )


def top_products_by_units(sale_txns: DataFrame, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Products whose positive units are at least ``share`` of all positive units.

    Per-product totals are built with partial aggregation (a product with a
    large share of the rows is collapsed on the map side), then compared with
    the grand total, which enters as a scalar subquery. The counts are exact,
    which is within any error bound a heavy-hitter sketch would allow.
    """
    positive = sale_txns.where(F.col("product_id").isNotNull() & (F.col("quantity_sold") > 0))
    per_product = positive.groupBy("product_id").agg(
        F.sum("quantity_sold").cast("long").alias("approx_units")
    )
    total = positive.select(F.sum("quantity_sold")).scalar()
    return per_product.where(F.col("approx_units") >= F.lit(share) * total)


def sample_draw(columns: list[str], seed: int = SAMPLE_SEED):
    """A uniform draw in [0, 1) that depends only on the seed and the row's values."""
    h = F.xxhash64(F.lit(seed), *(F.col(c) for c in columns))
    return F.pmod(h, F.lit(2**63 - 1).cast("long")).cast("double") / F.lit(_HASH_RANGE)


def stratified_sample(
    sale_txns: DataFrame,
    fraction: float = SAMPLE_FRACTION,
    seed: int = SAMPLE_SEED,
    stratum: str = "store_id",
) -> DataFrame:
    """Keep each row with probability ``fraction``, drawn per row within each stratum.

    The draw hashes the seed, the stratum and all row values, so reruns and
    repartitioning give the same sample, and every stratum is sampled at the
    same rate on its own rows.
    """
    cols = [stratum] + [c for c in sale_txns.columns if c != stratum]
    return sale_txns.where(sample_draw(cols, seed) < F.lit(fraction))
