"""Rule-based pricing from stock, forecast demand and a margin floor.

The rules are one projection of native expressions (no per-row Python), and
nothing is rounded until the final cents.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions import cents, exact_mean

# Rule thresholds and multipliers.
HIGH_STOCK = 50
LOW_DEMAND = 10
LOW_STOCK = 10
HIGH_DEMAND = 30
HIGH_COST = 1000.0
DISCOUNT = 0.90
PREMIUM = 1.15
DEFAULT_MARKUP = 1.5
HIGH_COST_MARKUP = 1.8
MARGIN_FLOOR = 1.10

# Reason texts, in rule order; the last applies when no rule matches.
REASON_DISCOUNT = "High stock, low predicted demand (10% discount)"
REASON_PREMIUM = "Low stock, high predicted demand (15% premium)"
REASON_HIGH_COST = "High cost product, no historical sales (higher default markup)"
REASON_STANDARD = "Standard pricing based on cost/historical average"

PRICING_INPUT_COLUMNS = [
    "product_id",
    "product_name",
    "category",
    "cost_price",
    "current_stock_level",
    "predicted_demand_tomorrow",
    "historical_avg_price",
]

RECOMMENDATION_COLUMNS = [
    "product_id",
    "product_name",
    "current_price_reference",
    "recommended_price",
    "pricing_reason",
    "recommendation_date",
]


def historical_avg_price(sales: DataFrame) -> DataFrame:
    """All-time mean shelf price per product, before discount, one vote per row.

    The mean is the exact sum of the two-decimal prices divided by their
    count; NULL prices are ignored and a product with none gets NULL.
    """
    return (
        sales.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(exact_mean("price_per_unit").alias("historical_avg_price"))
    )


def avg_price_from_aggregate(by_day: DataFrame) -> DataFrame:
    """Mean shelf price per product from (day, product) price sums and counts.

    Equal to the mean over the sales fact: repeating a product's sales k
    times scales its price sum and count alike.
    """
    sums = (
        by_day.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.sum("price_cents").alias("_cents"), F.sum("priced_rows").alias("_n"))
    )
    return sums.select(
        "product_id",
        F.try_divide(F.col("_cents") / F.lit(100.0), F.col("_n")).alias("historical_avg_price"),
    )


def profile_signals(profile: DataFrame, as_of: dt.date, horizon: int = 30) -> DataFrame:
    """Per product: tomorrow's trailing-mean demand and the average price, from the profile.

    A product's flat forecast covers the ``horizon`` days after its last
    sale, so it has a value for ``as_of`` + 1 only when that day falls in
    that range.
    """
    ahead = F.datediff(F.date_add(F.lit(as_of), 1), F.col("last_sale_date"))
    return profile.select(
        "product_id",
        F.when(ahead.between(1, horizon), F.col("predicted_quantity")).alias("predicted_demand_tomorrow"),
        "historical_avg_price",
    )


def forecast_signals(forecasts: DataFrame, avg_price: DataFrame, as_of: dt.date) -> DataFrame:
    """Per product: the stored forecast for ``as_of`` + 1 and the average price.

    ``forecasts`` has one row per product and date, ``avg_price`` one row per
    product; a product missing from either gets NULL there.
    """
    tomorrow = forecasts.where(F.col("forecast_date") == F.date_add(F.lit(as_of), 1)).select(
        "product_id", F.col("predicted_quantity").alias("predicted_demand_tomorrow")
    )
    return tomorrow.join(avg_price.select("product_id", "historical_avg_price"), "product_id", "full")


def pricing_inputs(
    dim_products: DataFrame,
    inventory: DataFrame,
    signals: DataFrame,
    as_of: dt.date,
    with_store: bool = False,
) -> DataFrame:
    """Each dimension row with stock on ``as_of``, tomorrow's demand and average price.

    ``signals`` holds one row per product with ``predicted_demand_tomorrow``
    and ``historical_avg_price`` (see ``profile_signals`` and
    ``forecast_signals``). The stock date test filters the inventory before
    the left join, so no product is lost; a product stocked in n stores on
    ``as_of`` gives n rows. Missing stock and demand default to 0; the
    average stays NULL if never sold.
    """
    stock = inventory.where(F.col("inventory_date") == F.lit(as_of)).select(
        F.col("product_id").alias("_inv_id"),
        F.col("store_id"),
        F.col("current_stock_level").alias("_stock"),
    )
    sig = signals.select(
        F.col("product_id").alias("_sig_id"),
        F.col("predicted_demand_tomorrow").alias("_demand"),
        "historical_avg_price",
    )
    joined = dim_products.join(stock, dim_products["product_id"] == stock["_inv_id"], "left").join(
        sig, F.col("product_id") == sig["_sig_id"], "left"
    )
    cols = [
        F.col("product_id"),
        F.col("product_name"),
        F.col("category"),
        F.col("cost_price"),
        F.coalesce(F.col("_stock"), F.lit(0)).cast("long").alias("current_stock_level"),
        F.coalesce(F.col("_demand"), F.lit(0)).cast("long").alias("predicted_demand_tomorrow"),
        F.col("historical_avg_price"),
    ]
    if with_store:
        cols.append(F.col("store_id"))
    return joined.select(*cols)


def recommend_prices(inputs: DataFrame, as_of: dt.date, with_store: bool = False) -> DataFrame:
    """Apply the first matching rule, then the margin floor, then round to cents.

    The floor raises the price to at least cost x 1.10 without changing the
    reason; a NULL cost leaves the floor out.
    """
    stock = F.col("current_stock_level")
    demand = F.col("predicted_demand_tomorrow")
    cost = F.col("cost_price")
    avg = F.col("historical_avg_price")
    reference = F.coalesce(avg, cost * F.lit(DEFAULT_MARKUP))
    rule1 = (stock > HIGH_STOCK) & (demand < LOW_DEMAND)
    rule2 = (stock < LOW_STOCK) & (demand > HIGH_DEMAND)
    rule3 = avg.isNull() & (cost > F.lit(HIGH_COST))
    price = (
        F.when(rule1, reference * F.lit(DISCOUNT))
        .when(rule2, reference * F.lit(PREMIUM))
        .when(rule3, cost * F.lit(HIGH_COST_MARKUP))
        .otherwise(reference)
    )
    reason = (
        F.when(rule1, F.lit(REASON_DISCOUNT))
        .when(rule2, F.lit(REASON_PREMIUM))
        .when(rule3, F.lit(REASON_HIGH_COST))
        .otherwise(F.lit(REASON_STANDARD))
    )
    floored = F.greatest(price, cost * F.lit(MARGIN_FLOOR))
    cols = [
        F.col("product_id"),
        F.col("product_name"),
        cents(reference).alias("current_price_reference"),
        cents(floored).alias("recommended_price"),
        reason.alias("pricing_reason"),
        F.lit(as_of).cast("date").alias("recommendation_date"),
    ]
    if with_store:
        cols.append(F.col("store_id"))
    return inputs.select(*cols)


def pricing_reason_summary(recommendations: DataFrame) -> DataFrame:
    """Rows, distinct products and mean price change (%) per pricing reason."""
    ref = F.col("current_price_reference")
    rec = F.col("recommended_price")
    change = F.when(
        ref.isNotNull() & rec.isNotNull() & (ref != 0), F.lit(100.0) * (rec - ref) / ref
    )
    return recommendations.groupBy("pricing_reason").agg(
        F.count(F.lit(1)).alias("recommendations"),
        F.countDistinct("product_id").alias("products"),
        F.avg(change).alias("avg_change_pct"),
    )
