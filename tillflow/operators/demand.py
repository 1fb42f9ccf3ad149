"""Daily demand series per product and the native (non-model) forecasts.

Every operator here works at daily grain: sales are first reduced to one row
per product and day (with partial aggregation on the map side), so any later
per-product window or group holds at most one row per calendar day, however
many sales a product has.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions import PRICE_SCALE, from_units, money_units, whole_half_even

HORIZON_DAYS = 30
TRAILING_DAYS = 7
MIN_MODEL_SPAN_DAYS = 60


def product_daily_demand(fct_sales: DataFrame) -> DataFrame:
    """Chain-wide units per (sale date, product) over the sales fact.

    NULL dates and products are left out.
    """
    return (
        fct_sales.where(F.col("sale_date").isNotNull() & F.col("product_id").isNotNull())
        .groupBy("sale_date", "product_id")
        .agg(F.sum("quantity_sold").cast("long").alias("total_quantity_sold"))
    )


def sales_by_day_and_product(stg_sales: DataFrame) -> DataFrame:
    """Staged sales reduced to one row per (sale date, product), NULLs kept as groups.

    Carries units, exact net sales (whole 10^-4 units) and the exact sum and
    count of shelf prices: all that daily demand, the average price and the
    daily trend need. The partial aggregation runs before any shuffle, so a
    dominant product is collapsed per task.
    """
    return stg_sales.groupBy("sale_date", "product_id").agg(
        F.sum("quantity_sold").alias("units"),
        F.sum(money_units("net_sales_amount")).alias("net_units"),
        F.sum(money_units("price_per_unit", PRICE_SCALE)).alias("price_cents"),
        F.count("price_per_unit").alias("priced_rows"),
    )


def listing_counts(dim_products: DataFrame) -> DataFrame:
    """How many dimension rows each product id has."""
    return dim_products.groupBy("product_id").agg(F.count(F.lit(1)).alias("listings"))


def daily_demand_from_aggregate(by_day: DataFrame, dim_products: DataFrame) -> DataFrame:
    """The fact table's daily demand, computed without joining every sale.

    In the sales fact a sale of a product listed k times appears k times (an
    unlisted product once), so each product's daily units are scaled by
    max(k, 1). Only the aggregated (day, product) rows meet the dimension.
    """
    counted = by_day.where(F.col("sale_date").isNotNull() & F.col("product_id").isNotNull())
    joined = counted.join(listing_counts(dim_products), "product_id", "left")
    return joined.select(
        "sale_date",
        "product_id",
        (F.col("units") * F.coalesce(F.col("listings"), F.lit(1))).cast("long").alias("total_quantity_sold"),
    )


def demand_profile(
    by_day: DataFrame,
    dim_products: DataFrame,
    window: int = TRAILING_DAYS,
    min_model_span: int = MIN_MODEL_SPAN_DAYS,
) -> DataFrame:
    """Everything per product that the native forecasts and pricing need, in one pass.

    From the (day, product) aggregate: first and last sale date, days with
    sales, span and route, units of the last ``window`` days, the rounded
    trailing mean, and the fact table's average shelf price. Units count as
    in the sales fact (each dimension listing once, an unlisted product
    once). The last sale date comes from a window over the product's days
    and the totals from a grouping on the same partitioning, so the sales
    are read and shuffled once. Products whose sales all lack a date have a
    price but no demand fields.
    """
    counted = by_day.where(F.col("product_id").isNotNull())
    scaled = counted.join(listing_counts(dim_products), "product_id", "left").withColumn(
        "_units", F.col("units") * F.coalesce(F.col("listings"), F.lit(1))
    )
    last_seen = F.max("sale_date").over(Window.partitionBy("product_id"))
    recent = F.when(F.col("sale_date") > F.date_sub(F.col("_last"), window), F.col("_units"))
    totals = scaled.withColumn("_last", last_seen).groupBy("product_id").agg(
        F.min("sale_date").alias("first_sale_date"),
        F.max("sale_date").alias("last_sale_date"),
        F.count("sale_date").alias("history_days"),
        F.sum(recent).alias("_recent"),
        F.sum("price_cents").alias("_cents"),
        F.sum("priced_rows").alias("_priced"),
    )
    span = (F.datediff("last_sale_date", "first_sale_date") + 1).cast("long")
    mean = F.coalesce(F.col("_recent"), F.lit(0)).cast("double") / F.least(F.lit(window), span).cast("double")
    dated = F.col("last_sale_date").isNotNull()
    return totals.select(
        "product_id",
        "first_sale_date",
        "last_sale_date",
        span.alias("span_days"),
        F.col("history_days").cast("long"),
        F.when(dated, F.when(span < min_model_span, F.lit("short")).otherwise(F.lit("model"))).alias("route"),
        F.when(dated, F.greatest(whole_half_even(mean), F.lit(0).cast("long"))).alias("predicted_quantity"),
        F.try_divide(F.col("_cents") / F.lit(100.0), F.col("_priced")).alias("historical_avg_price"),
    )


def sold_from_profile(profile: DataFrame) -> DataFrame:
    """The sold products (those with dated sales) and their spans, from the profile."""
    return profile.where(F.col("last_sale_date").isNotNull()).select(
        "product_id", "first_sale_date", "last_sale_date", "span_days", "history_days", "route"
    )


def trailing_forecasts_from_profile(
    profile: DataFrame, horizon: int = HORIZON_DAYS, route: str | None = None
) -> DataFrame:
    """Flat trailing-mean forecasts for the ``horizon`` days after each last sale."""
    sold = profile.where(F.col("last_sale_date").isNotNull())
    if route:
        sold = sold.where(F.col("route") == route)
    return sold.select(
        "product_id",
        F.explode(
            F.sequence(F.date_add("last_sale_date", 1), F.date_add("last_sale_date", horizon))
        ).alias("forecast_date"),
        "predicted_quantity",
    )


def sold_products(daily_demand: DataFrame, min_model_span: int = MIN_MODEL_SPAN_DAYS) -> DataFrame:
    """Products with demand history, their span and forecasting route.

    The route depends on calendar days from first to last sale, not on the
    number of days with sales.
    """
    spans = daily_demand.groupBy("product_id").agg(
        F.min("sale_date").alias("first_sale_date"),
        F.max("sale_date").alias("last_sale_date"),
        F.count(F.lit(1)).alias("history_days"),
    )
    span = (F.datediff("last_sale_date", "first_sale_date") + 1).cast("long")
    return spans.select(
        "product_id",
        "first_sale_date",
        "last_sale_date",
        span.alias("span_days"),
        "history_days",
        F.when(span < min_model_span, F.lit("short")).otherwise(F.lit("model")).alias("route"),
    )


def fill_daily_gaps(daily_demand: DataFrame) -> DataFrame:
    """One row per product and calendar day of its own span; days without sales are 0.

    Each day with sales also emits the empty days up to the product's next
    day with sales (found with ``lead`` over the product's days), so the
    series is completed in one pass, without a second read or a join. A
    product's window holds at most one row per calendar day.
    """
    w = Window.partitionBy("product_id").orderBy("sale_date")
    next_day = F.lead("sale_date").over(w)
    bounded = daily_demand.select(
        "product_id",
        F.col("sale_date").alias("_sold_on"),
        "total_quantity_sold",
        F.coalesce(F.date_sub(next_day, 1), F.col("sale_date")).alias("_until"),
    )
    spread = bounded.select(
        "product_id",
        "_sold_on",
        "total_quantity_sold",
        F.explode(F.sequence(F.col("_sold_on"), F.col("_until"))).alias("sale_date"),
    )
    return spread.select(
        "product_id",
        "sale_date",
        F.when(F.col("sale_date") == F.col("_sold_on"), F.col("total_quantity_sold"))
        .otherwise(F.lit(0))
        .cast("long")
        .alias("quantity"),
    )


def forecast_horizon(sold: DataFrame, days: int = HORIZON_DAYS) -> DataFrame:
    """The ``days`` dates after each product's own last sale."""
    return sold.select(
        "product_id",
        F.explode(
            F.sequence(F.date_add("last_sale_date", 1), F.date_add("last_sale_date", days))
        ).alias("forecast_date"),
    )


def trailing_mean_level(
    daily_demand: DataFrame, sold: DataFrame | None = None, window: int = TRAILING_DAYS
) -> DataFrame:
    """Per product: last sale date L, span S and the rounded trailing mean.

    mean = (units on days L-window < d <= L) / min(window, S); missing days
    count as 0, so no gap filling is needed. Rounded half to even and floored
    at 0.
    """
    sold = sold if sold is not None else sold_products(daily_demand)
    recent = (
        daily_demand.join(sold.select("product_id", "last_sale_date"), "product_id")
        .where(F.col("sale_date") > F.date_sub("last_sale_date", window))
        .groupBy("product_id")
        .agg(F.sum("total_quantity_sold").alias("recent_units"))
    )
    base = sold.join(recent, "product_id", "left")
    mean = F.coalesce(F.col("recent_units"), F.lit(0)).cast("double") / F.least(
        F.lit(window), F.col("span_days")
    ).cast("double")
    return base.select(
        "product_id",
        "last_sale_date",
        "span_days",
        "route",
        F.greatest(whole_half_even(mean), F.lit(0).cast("long")).alias("predicted_quantity"),
    )


def forecast_trailing_mean(
    daily_demand: DataFrame,
    sold: DataFrame | None = None,
    window: int = TRAILING_DAYS,
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Flat forecast for every sold product from the mean of its last ``window`` days."""
    level = trailing_mean_level(daily_demand, sold, window)
    return level.select(
        "product_id",
        F.explode(
            F.sequence(F.date_add("last_sale_date", 1), F.date_add("last_sale_date", horizon))
        ).alias("forecast_date"),
        "predicted_quantity",
    )


def forecast_short_series(
    daily_demand: DataFrame,
    sold: DataFrame | None = None,
    window: int = TRAILING_DAYS,
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """The trailing-mean forecasts of products routed ``short`` (span under 60 days)."""
    sold = sold if sold is not None else sold_products(daily_demand)
    return forecast_trailing_mean(
        daily_demand, sold.where(F.col("route") == "short"), window, horizon
    )


def rolling_demand(filled: DataFrame, days: int = TRAILING_DAYS) -> DataFrame:
    """Moving total and average over the ``days`` calendar days ending on each day.

    Works on the gap-filled series, so every day inside a product's span has a
    row and a range frame over the day number counts only in-span days.
    """
    day_no = F.unix_date("sale_date")
    w = (
        Window.partitionBy("product_id")
        .orderBy(day_no)
        .rangeBetween(-(days - 1), 0)
    )
    return filled.select(
        "product_id",
        "sale_date",
        F.sum("quantity").over(w).cast("long").alias("units_7d"),
        (F.sum("quantity").over(w) / F.count(F.lit(1)).over(w)).cast("double").alias("avg_7d"),
    )


def daily_sales_trend(by_day: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Chain-wide net sales per day as over the sales fact (NULL date a group).

    Works from the (day, product) aggregate: each product's net sales count
    once per dimension listing (once if unlisted), exactly as fact rows do.
    """
    joined = by_day.join(listing_counts(dim_products), "product_id", "left")
    scaled = F.col("net_units") * F.coalesce(F.col("listings"), F.lit(1))
    return joined.groupBy("sale_date").agg(from_units(F.sum(scaled)).alias("net_sales_amount"))


def weekday_demand_profile(by_day: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Share of each category's units per ISO weekday (1 = Monday ... 7 = Sunday).

    Counted as over the sales fact, from the (day, product) aggregate: each
    dimension listing of a product contributes its units once; an unlisted
    or NULL product counts once under a NULL category.
    """
    dim = dim_products.select(F.col("product_id").alias("_dim_id"), "category")
    dated = by_day.where(F.col("sale_date").isNotNull())
    joined = dated.join(dim, dated["product_id"] == dim["_dim_id"], "left")
    per_day = joined.groupBy("category", (F.weekday("sale_date") + 1).alias("weekday")).agg(
        F.sum("units").cast("long").alias("units")
    )
    total = F.sum("units").over(Window.partitionBy("category"))
    return per_day.select(
        "category",
        F.col("weekday").cast("int").alias("weekday"),
        "units",
        F.when(total != 0, F.col("units") / total).alias("share"),
    )


def demand_backtest(
    daily_demand: DataFrame,
    cutoff: dt.date,
    window: int = TRAILING_DAYS,
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Accuracy of the trailing-mean forecast made at ``cutoff`` over the next days.

    The forecast uses only history on or before the cutoff; actuals are the
    units on cutoff+1 ... cutoff+horizon, 0 for days without sales. One pass:
    a window over each product's days finds its last day of history, and one
    grouping collects the history totals and the at most ``horizon`` actual
    values that the error needs.
    """
    d = F.col("sale_date")
    q = F.col("total_quantity_sold")
    start, end = F.lit(cutoff), F.date_add(F.lit(cutoff), horizon)
    in_history = d <= start
    in_future = (d > start) & (d <= end)
    last_hist = F.max(F.when(in_history, d)).over(Window.partitionBy("product_id"))
    rows = daily_demand.withColumn("_last", last_hist).where(F.col("_last").isNotNull())
    per = rows.groupBy("product_id").agg(
        F.max("_last").alias("last_history_date"),
        F.min(F.when(in_history, d)).alias("_first"),
        F.sum(F.when(in_history & (d > F.date_sub(F.col("_last"), window)), q)).alias("_recent"),
        F.collect_list(F.when(in_future, q)).alias("_actuals"),
    )
    span = F.datediff("last_history_date", "_first") + 1
    mean = F.coalesce(F.col("_recent"), F.lit(0)).cast("double") / F.least(F.lit(window), span).cast("double")
    level = per.withColumn("forecast", F.greatest(whole_half_even(mean), F.lit(0).cast("long")))
    f = F.col("forecast").cast("double")
    actual_units = F.aggregate("_actuals", F.lit(0).cast("long"), lambda acc, x: acc + x)
    abs_err_sales_days = F.aggregate("_actuals", F.lit(0.0), lambda acc, x: acc + F.abs(f - x))
    empty_days = F.lit(horizon) - F.size("_actuals")
    return level.select(
        "product_id",
        "last_history_date",
        "forecast",
        actual_units.cast("long").alias("actual_units"),
        ((abs_err_sales_days + empty_days * F.abs(f)) / F.lit(float(horizon))).alias("mae"),
        ((F.lit(horizon) * f - actual_units) / F.lit(float(horizon))).alias("bias"),
    )
