"""How sales respond to prices: tests between stores, and elasticity by product."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions import MONEY_SCALE, exact_sum, iso_date, money_units, net_amount
from tillflow.operators.staging import dedupe_sales

TEST_DAYS = 28
LEAST_PRICE_CHANGE = 1.005


def _priced_sales(sale_txns: DataFrame, *columns: str) -> DataFrame:
    """Each transaction once, with its date and net amount, where it has both."""
    prices = ["sale_date", "quantity_sold", "price_per_unit", "discount_applied"]
    return (
        dedupe_sales(sale_txns, [*columns, *prices])
        .select(*columns, "quantity_sold", iso_date("sale_date").alias("date"), net_amount(*prices[1:]).alias("net"))
        .where("date IS NOT NULL AND net IS NOT NULL")
    )


def pricing_test_readout(
    sale_txns: DataFrame, product_catalog: DataFrame, start: dt.date, treated: Column, days: int = TEST_DAYS
) -> DataFrame:
    """By category, how much more net sales changed in the stores of a pricing test than in the others.

    Compares the ``days`` days from ``start`` with those before, by store, and
    the ``treated`` stores' mean change with that of all other stores (difference
    in differences, with Welch's standard error). Every store counts in every
    category, with 0 where it sold nothing. Categories are compared without case
    and outer spaces; products without one are a group of their own.
    """
    stores = sale_txns.select("store_id").where("store_id IS NOT NULL").distinct().select("store_id", treated.alias("treated"))
    sizes = stores.agg(F.struct(F.count_if("treated").alias("treated"), F.count_if(~F.col("treated")).alias("control"))).scalar()
    categories = product_catalog.groupBy("product_id").agg(F.max(F.lower(F.trim("category"))).alias("category"))
    first, last = start - dt.timedelta(days), start + dt.timedelta(days - 1)
    signed = F.when(F.col("date") >= F.lit(start), money_units("net")).otherwise(-money_units("net"))
    by_product = (
        _priced_sales(sale_txns, "product_id", "store_id")
        .where(F.col("store_id").isNotNull() & F.col("date").between(F.lit(first), F.lit(last)))
        .groupBy("product_id", "store_id")
        .agg(F.sum(signed.cast("decimal(18,0)")).alias("change"))
    )
    changes = (
        by_product.join(categories, "product_id", "left")
        .groupBy("category", "store_id")
        .agg(F.sum("change").cast("decimal(18,0)").alias("change"))
        .join(stores, "store_id")
    )
    sums = []
    for name, own in (("treated", F.col("treated")), ("control", ~F.col("treated"))):
        change = F.when(own, F.col("change")).otherwise(F.lit(0).cast("decimal(18,0)"))
        sums += [F.sum(change).cast("decimal(18,0)").alias(f"{name}_sum"), F.sum(change * change).cast("decimal(38,0)").alias(f"{name}_squares")]
    unit = float(10**MONEY_SCALE)

    def mean(name: str) -> Column:
        return F.try_divide(F.col(f"{name}_sum").cast("double"), F.col(f"{name}_stores") * F.lit(unit))

    def error(name: str) -> Column:
        """Sample variance over the number of stores, by exact sums."""
        n = F.col(f"{name}_stores").cast("decimal(9,0)")
        total = F.col(f"{name}_sum")
        scatter = (F.col(f"{name}_squares").cast("decimal(28,0)") * n - (total * total).cast("decimal(36,0)")).cast("double")
        return F.when(n > 1, scatter / (n * n * (n - 1)).cast("double") / unit**2)

    return (
        changes.groupBy("category")
        .agg(*sums)
        .withColumns({"treated_stores": sizes["treated"], "control_stores": sizes["control"]})
        .select(
            "category",
            "treated_stores",
            "control_stores",
            mean("treated").alias("treated_change"),
            mean("control").alias("control_change"),
            (mean("treated") - mean("control")).alias("effect"),
            F.sqrt(error("treated") + error("control")).alias("std_error"),
        )
        .withColumn("t_value", F.when(F.col("std_error") > 0, F.try_divide("effect", "std_error")))
    )


def price_elasticity(sale_txns: DataFrame) -> DataFrame:
    """By product, the slope of the logarithm of a day's units on that of its mean price paid.

    Days without sales or with a price of 0 or less don't count. Without a real
    change of price there is no slope, and with fewer than three days it has no
    standard error. Spark's regression aggregates merge, so no product's days
    have to meet in one task before they are summed.
    """
    days = (
        _priced_sales(sale_txns, "product_id")
        .where("product_id IS NOT NULL AND quantity_sold > 0")
        .groupBy("product_id", "date")
        .agg(F.sum("quantity_sold").alias("units"), exact_sum("net").alias("net"))
        .withColumn("price", F.col("net") / F.col("units"))
        .where("price > 0")
    )
    x, y = F.log("price"), F.log("units")
    lines = days.groupBy("product_id").agg(
        F.count("*").alias("days"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.regr_sxx(y, x).alias("sxx"),
        F.regr_sxy(y, x).alias("sxy"),
        F.regr_syy(y, x).alias("syy"),
    )
    moved = F.col("max_price") >= LEAST_PRICE_CHANGE * F.col("min_price")
    slope = F.col("sxy") / F.col("sxx")
    rest = F.greatest(F.col("syy") - slope * F.col("sxy"), F.lit(0.0))
    return lines.select(
        "product_id",
        "days",
        "min_price",
        "max_price",
        F.when(moved, F.round(slope, 4)).alias("elasticity"),
        F.when(moved & (F.col("days") > 2), F.round(F.sqrt(rest / (F.col("days") - 2) / F.col("sxx")), 4)).alias("std_error"),
    )
