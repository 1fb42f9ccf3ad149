"""Products that customers buy together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions import iso_date

BASKET = ["customer_id", "store_id", "date"]
PART_PRODUCTS = 500


def products_bought_together(sale_txns: DataFrame, part_products: int = PART_PRODUCTS) -> DataFrame:
    """Pairs of products that share baskets, with how often, and how much more than by chance.

    A basket is what one known customer bought in one store on one day; each
    product counts once. ``lift`` compares the shared baskets with those that
    two independent products would share.

    A basket of more than ``part_products`` products is divided into parts. Each
    part meets the whole basket in a task of its own, and pairs are summed there
    before they are shuffled.
    """
    items = (
        sale_txns.where("quantity_sold > 0")
        .select("customer_id", "store_id", iso_date("sale_date").alias("date"), "product_id")
        .dropna()
        .distinct()
    )
    sized = items.withColumn("parts", F.ceil(F.count("*").over(Window.partitionBy(*BASKET)) / part_products).cast("int"))
    own_part = F.pmod(F.xxhash64("product_id"), F.col("parts")).cast("int")
    first = sized.select(*BASKET, own_part.alias("part"), F.col("product_id").alias("product_a"))
    second = sized.select(*BASKET, F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.col("product_id").alias("product_b"))
    pairs = (
        first.join(second, [*BASKET, "part"])
        .where("product_a < product_b")
        .groupBy("product_a", "product_b")
        .agg(F.count("*").alias("baskets_together"))
    )
    holding = items.groupBy("product_id").agg(F.count("*").alias("baskets"))
    everything = items.select(*BASKET).distinct().agg(F.count("*").alias("all_baskets"))
    return (
        pairs.join(holding.select(F.col("product_id").alias("product_a"), F.col("baskets").alias("baskets_a")), "product_a")
        .join(holding.select(F.col("product_id").alias("product_b"), F.col("baskets").alias("baskets_b")), "product_b")
        .select(
            "product_a",
            "product_b",
            "baskets_together",
            "baskets_a",
            "baskets_b",
            (
                F.col("baskets_together").cast("double")
                * everything.scalar()
                / (F.col("baskets_a").cast("double") * F.col("baskets_b"))
            ).alias("lift"),
        )
    )
