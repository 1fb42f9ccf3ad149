"""Stock-position reports over the store stock counts.

Positions are taken from distinct count rows (repeated rows count once).
Recent demand is aggregated per (product, store) before it meets the
positions, so the join carries one row per position on each side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions import exact_sum, iso_date
from tillflow.operators.staging import dedupe_sales

RECENT_DAYS = 28
DEAD_STOCK_DAYS = 90


def dated_counts(stock_counts: DataFrame) -> DataFrame:
    """Distinct count rows with an ISO count date, as (product, store, level, count_date)."""
    return (
        stock_counts.select(
            "product_id",
            "store_id",
            F.col("current_stock_level").cast("long").alias("level"),
            iso_date("last_updated").alias("count_date"),
        )
        .where(F.col("count_date").isNotNull())
        .distinct()
    )


def latest_count_date(stock_counts: DataFrame) -> Column:
    """Scalar subquery: the greatest ISO count date in the table."""
    return stock_counts.select(F.max(iso_date("last_updated"))).scalar()


def units_in_window(sales: DataFrame, end: Column, days: int) -> DataFrame:
    """Units per (product, store) over sales dated end-days+1 ... end (ISO dates only)."""
    d = iso_date("sale_date")
    return (
        sales.where(d.between(F.date_sub(end, days - 1), end))
        .groupBy("product_id", "store_id")
        .agg(F.sum("quantity_sold").cast("long").alias("units"))
    )


def catalog_attributes(product_catalog: DataFrame, *columns: str) -> DataFrame:
    """One row per product id; repeated catalog records are copies, so any one will do."""
    return product_catalog.groupBy("product_id").agg(
        *(F.max(c).alias(c) for c in columns)
    )


def stock_change_between_counts(stock_counts: DataFrame) -> DataFrame:
    """Level change per product and store from each count date to the next."""
    counts = dated_counts(stock_counts)
    w = Window.partitionBy("product_id", "store_id").orderBy("count_date")
    with_prev = counts.select(
        "product_id",
        "store_id",
        "count_date",
        F.lag("count_date").over(w).alias("previous_date"),
        "level",
        F.lag("level").over(w).alias("previous_level"),
    )
    return with_prev.where(F.col("previous_date").isNotNull()).withColumn(
        "change", (F.col("level") - F.col("previous_level")).cast("long")
    )


def stockout_alerts(stock_counts: DataFrame, sales: DataFrame) -> DataFrame:
    """Positions at or below zero on the latest count date that sold in the last 28 days."""
    as_of = latest_count_date(stock_counts)
    positions = dated_counts(stock_counts).where(
        (F.col("count_date") == as_of) & (F.col("level") <= 0)
    )
    recent = units_in_window(sales, as_of, RECENT_DAYS)
    return (
        positions.join(recent, ["product_id", "store_id"])
        .where(F.col("units") > 0)
        .select(
            "product_id",
            "store_id",
            F.col("level").alias("current_stock_level"),
            F.col("units").alias("units_28d"),
        )
    )


def dead_stock(stock_counts: DataFrame, sales: DataFrame, product_catalog: DataFrame) -> DataFrame:
    """Products on hand on the latest count date with no sale anywhere in 90 days."""
    as_of = latest_count_date(stock_counts)
    on_hand = (
        dated_counts(stock_counts)
        .where(F.col("count_date") == as_of)
        .groupBy("product_id")
        .agg(F.sum(F.when(F.col("level") > 0, F.col("level"))).cast("long").alias("units_on_hand"))
        .where(F.col("units_on_hand") > 0)
    )
    d = iso_date("sale_date")
    recent_start = F.date_sub(as_of, DEAD_STOCK_DAYS - 1)
    sold = sales.where(d.isNotNull()).groupBy("product_id").agg(
        F.max(d).alias("last_sale_date"),
        F.max(F.when(d.between(recent_start, as_of), F.lit(1))).alias("_recent"),
    )
    cost = catalog_attributes(product_catalog, "cost_price")
    return (
        on_hand.join(sold, "product_id", "left")
        .where(F.col("_recent").isNull())
        .join(cost, "product_id", "left")
        .select(
            "product_id",
            "units_on_hand",
            "last_sale_date",
            (F.col("units_on_hand") * F.col("cost_price")).alias("stock_value"),
        )
    )


def stores_missing_latest_count(stock_counts: DataFrame) -> DataFrame:
    """Stores whose most recent count is older than the chain's latest count date."""
    counts = dated_counts(stock_counts)
    chain_date = counts.select(F.max("count_date")).scalar()
    per_day = counts.groupBy("store_id", "count_date").agg(
        F.countDistinct("product_id").alias("products")
    )
    last = per_day.groupBy("store_id").agg(
        F.max_by("products", "count_date").alias("products_last_counted"),
        F.max("count_date").alias("last_count_date"),
    )
    return last.where(F.col("last_count_date") < chain_date).select(
        "store_id",
        "last_count_date",
        F.datediff(chain_date, F.col("last_count_date")).cast("int").alias("days_behind"),
        F.col("products_last_counted").cast("long"),
    )


def category_stock_position(stock_counts: DataFrame, product_catalog: DataFrame) -> DataFrame:
    """Units and cost value on hand per category and store on the latest count date."""
    as_of = latest_count_date(stock_counts)
    positions = dated_counts(stock_counts).where(F.col("count_date") == as_of)
    attrs = catalog_attributes(product_catalog, "category", "cost_price")
    joined = positions.join(attrs, "product_id", "left")
    value = F.col("level") * F.col("cost_price")
    return joined.groupBy("category", "store_id").agg(
        F.countDistinct("product_id").alias("products"),
        F.sum("level").cast("long").alias("units"),
        F.coalesce(exact_sum(value, 2), F.lit(0.0)).alias("stock_value"),
    )


def reorder_suggestions(
    stg_inventory: DataFrame,
    sales: DataFrame,
    dim_products: DataFrame,
    product_catalog: DataFrame,
    supplier_list: DataFrame,
    as_of: dt.date,
) -> DataFrame:
    """Positions whose stock will not cover demand over the supplier lead time.

    daily demand = units over the 28 days ending ``as_of`` / 28. The test and
    the order size are computed on whole numbers (units x lead time against
    28 x level) so no rounding error can flip a decision.
    """
    day = F.lit(as_of)
    positions = (
        stg_inventory.where((F.col("inventory_date") == day) & F.col("current_stock_level").isNotNull())
        .select("product_id", "store_id", "current_stock_level")
        .distinct()
    )
    recent = units_in_window(sales, day, RECENT_DAYS)
    lead = dim_products.groupBy("product_id").agg(F.max("lead_time_days").alias("lead_time_days"))
    moq = (
        catalog_attributes(product_catalog, "supplier_id")
        .join(supplier_list.select("supplier_id", "minimum_order_quantity"), "supplier_id")
        .select("product_id", "minimum_order_quantity")
    )
    joined = (
        positions.join(recent, ["product_id", "store_id"], "left")
        .join(lead, "product_id")
        .join(moq, "product_id", "left")
        .where(F.col("lead_time_days").isNotNull())
    )
    units = F.coalesce(F.col("units"), F.lit(0))
    shortfall = units * F.col("lead_time_days") - F.lit(RECENT_DAYS) * F.col("current_stock_level")
    need = F.ceil(shortfall / F.lit(float(RECENT_DAYS))).cast("long")
    return joined.where(shortfall > 0).select(
        "product_id",
        "store_id",
        "current_stock_level",
        (units / F.lit(float(RECENT_DAYS))).alias("daily_demand"),
        "lead_time_days",
        F.greatest(need, F.coalesce(F.col("minimum_order_quantity"), F.lit(0))).cast("long").alias(
            "order_quantity"
        ),
    )


def days_of_cover(stock_counts: DataFrame, sales: DataFrame) -> DataFrame:
    """Days the latest stock of each product and store lasts at its 28-day selling rate."""
    as_of = latest_count_date(stock_counts)
    positions = (
        dated_counts(stock_counts)
        .where(F.col("count_date") == as_of)
        .groupBy("product_id", "store_id")
        .agg(F.max("level").alias("current_stock_level"))
    )
    recent = units_in_window(sales, as_of, RECENT_DAYS)
    joined = positions.join(recent, ["product_id", "store_id"], "left")
    units = F.coalesce(F.col("units"), F.lit(0)).cast("long")
    rate = units / F.lit(float(RECENT_DAYS))
    return joined.select(
        "product_id",
        "store_id",
        "current_stock_level",
        units.alias("units_28d"),
        rate.alias("daily_rate"),
        F.when(F.col("current_stock_level").isNotNull() & (rate > 0), F.col("current_stock_level") / rate).alias(
            "days_of_cover"
        ),
    )


def positions_on_hand(stock_counts: DataFrame, sale_txns: DataFrame, as_of: dt.date) -> DataFrame:
    """Each counted position's last count up to ``as_of``, with the sales since and those of the last 28 days.

    A count includes its own day's sales. Each transaction counts once. Sales
    are summed by day before they meet the positions, and one pass over them
    gives both figures. Positions never counted have no row.
    """
    day = F.lit(as_of)
    counted = (
        dated_counts(stock_counts)
        .where(F.col("level").isNotNull() & (F.col("count_date") <= day))
        .groupBy("product_id", "store_id")
        .agg(F.max(F.struct("count_date", "level")).alias("last"))
    )
    sales = dedupe_sales(sale_txns, ["product_id", "store_id", "sale_date", "quantity_sold"])
    daily = (
        sales.withColumn("date", iso_date("sale_date"))
        .where(F.col("date") <= day)
        .groupBy("product_id", "store_id", "date")
        .agg(F.sum("quantity_sold").alias("units"))
    )
    units = lambda when: F.coalesce(F.sum(F.when(when, F.col("units"))), F.lit(0)).cast("long")
    return (
        counted.join(daily, ["product_id", "store_id"], "left")
        .groupBy("product_id", "store_id", "last")
        .agg(
            units(F.col("date") > F.col("last.count_date")).alias("units_since"),
            units(F.col("date") > F.date_sub(day, RECENT_DAYS)).alias("recent_units"),
        )
        .select(
            "product_id",
            "store_id",
            F.col("last.count_date").alias("last_count_date"),
            F.col("last.level").alias("counted_level"),
            "units_since",
            (F.col("last.level") - F.col("units_since")).alias("estimated_level"),
            "recent_units",
        )
    )


def transfer_plan(positions: DataFrame) -> DataFrame:
    """Move surplus stock between stores until each product's surplus or need is used up.

    A position's target is its ``recent_units``, at least 0. Per product the
    stores with a surplus queue by its size, those in need by theirs, ties by
    store, and the first of one queue supplies the first of the other. Running
    totals turn both queues into intervals on one line. Each stretch between two
    neighbouring ends lies in one interval of each queue: that is a transfer.
    """
    over = F.col("estimated_level") - F.greatest("recent_units", F.lit(0))
    sides = positions.select("product_id", "store_id", (over > 0).alias("gives"), F.abs(over).alias("size")).where("size > 0")
    queue = Window.partitionBy("product_id", "gives").orderBy(F.col("size").desc(), "store_id")
    ends = (
        sides.withColumn("end", F.sum("size").over(queue.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .groupBy("product_id", "end")
        .agg(F.max(F.when(F.col("gives"), F.col("store_id"))).alias("giver"), F.max(F.when(~F.col("gives"), F.col("store_id"))).alias("taker"))
    )
    line = Window.partitionBy("product_id").orderBy("end")
    onwards = line.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return ends.select(
        "product_id",
        F.first("giver", ignorenulls=True).over(onwards).alias("from_store_id"),
        F.first("taker", ignorenulls=True).over(onwards).alias("to_store_id"),
        (F.col("end") - F.lag("end", 1, 0).over(line)).cast("long").alias("units"),
    ).where("from_store_id IS NOT NULL AND to_store_id IS NOT NULL")
