"""Demand forecasting: native short-series branch plus grouped model fits.

Model fits run as one ``applyInPandas`` step over groups of a few products. The
input is the sparse daily demand (one row per product and day with sales); gaps
are filled inside the task, so the shuffle carries only days with sales, and each
group is bounded by the calendar, not by sales volume.
"""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions import whole_half_even
from tillflow.operators import models
from tillflow.operators.demand import (
    HORIZON_DAYS,
    MIN_MODEL_SPAN_DAYS,
    TRAILING_DAYS,
    sold_products,
    trailing_mean_level,
)

# A group for each product would cost more than its fit.
GROUP_PRODUCTS = 20

FORECAST_SCHEMA = "product_id string, forecast_date date, predicted_quantity long, model string"

# The model module needs only NumPy and pandas; shipping it by value lets
# Python workers run it without the package being installed on them.
cloudpickle.register_pickle_by_value(models)


def _fit_partitions(daily_demand: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    spark = daily_demand.sparkSession
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism * 4)


def model_forecasts(
    daily_demand: DataFrame,
    products: DataFrame | None = None,
    chain: tuple[str, ...] = ("seasonal", "arima", "zero"),
    horizon: int = HORIZON_DAYS,
    partitions: int | None = None,
    through: dt.date | None = None,
) -> DataFrame:
    """Fit the first working model of ``chain`` per product and forecast ``horizon`` days.

    ``products`` (a frame with ``product_id``) limits the fits to those
    products. With ``through``, the ``horizon`` days ending on that date are
    forecast instead of the days right after each product's last sale. The
    products are counted first, so ``daily_demand`` had better be a stored table.

    The explicit hash repartition fixes the number of fit tasks: the rows
    are few but the work per row is heavy, so letting adaptive execution
    coalesce them into one task would serialise every fit.
    """
    series = daily_demand.select("product_id", "sale_date", "total_quantity_sold")
    if products is not None:
        series = series.join(products.select("product_id"), "product_id", "left_semi")
    cascade = models.forecast_cascade
    through_day = None if through is None else (through - dt.date(1970, 1, 1)).days

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        return cascade(pdf, horizon=horizon, chain=chain, through_day=through_day)

    count = daily_demand.agg(F.approx_count_distinct("product_id")).first()[0]
    group = F.pmod(F.xxhash64("product_id"), F.lit(count // GROUP_PRODUCTS + 1)).alias("_group")
    return (
        series.select("*", group)
        .repartition(_fit_partitions(daily_demand, partitions), "_group")
        .groupBy("_group")
        .applyInPandas(fit, schema=FORECAST_SCHEMA)
    )


def _framed(daily_demand: DataFrame) -> DataFrame:
    """Daily rows with their product's first and last sale day and span.

    A window over each product's days (at most one row per calendar day), so
    both forecasting branches can start from the same rows.
    """
    w = Window.partitionBy("product_id")
    framed = daily_demand.select(
        "product_id",
        "sale_date",
        "total_quantity_sold",
        F.min("sale_date").over(w).alias("_first"),
        F.max("sale_date").over(w).alias("_last"),
    )
    return framed.withColumn("_span", F.datediff("_last", "_first") + 1)


def _long_history_rows(framed: DataFrame, min_model_span: int = MIN_MODEL_SPAN_DAYS) -> DataFrame:
    return framed.where(F.col("_span") >= min_model_span).select(
        "product_id", "sale_date", "total_quantity_sold"
    )


def forecast_seasonal(daily_demand: DataFrame, **kwargs) -> DataFrame:
    """Trend plus yearly and weekly seasonality for long-history products only."""
    return model_forecasts(_long_history_rows(_framed(daily_demand)), None, chain=("seasonal",), **kwargs)


def forecast_arima(daily_demand: DataFrame, **kwargs) -> DataFrame:
    """ARIMA(1,1,1) without constant for every sold product."""
    return model_forecasts(daily_demand, None, chain=("arima",), **kwargs)


def product_demand_forecasts(
    daily_demand: DataFrame,
    horizon: int = HORIZON_DAYS,
    with_model: bool = False,
    partitions: int | None = None,
    window: int = TRAILING_DAYS,
    min_model_span: int = MIN_MODEL_SPAN_DAYS,
) -> DataFrame:
    """The forecasting job: ``horizon`` daily forecasts per sold product.

    Products with under ``min_model_span`` days of history get the trailing
    mean (native Spark expressions); the rest get the seasonal model, then
    ARIMA if it fails, then zeros. Both branches come from one windowed
    frame of the daily demand, so sales are read once. ``with_model`` keeps
    a column naming the model used.
    """
    framed = _framed(daily_demand)
    short_rows = framed.where(F.col("_span") < min_model_span)
    recent = F.when(
        F.col("sale_date") > F.date_sub(F.col("_last"), window), F.col("total_quantity_sold")
    )
    levels = short_rows.groupBy("product_id").agg(
        F.max("_last").alias("last_sale_date"),
        F.max("_span").alias("_span"),
        F.sum(recent).alias("_recent"),
    )
    mean = F.coalesce(F.col("_recent"), F.lit(0)).cast("double") / F.least(
        F.lit(window), F.col("_span")
    ).cast("double")
    short = levels.select(
        "product_id",
        F.explode(
            F.sequence(F.date_add("last_sale_date", 1), F.date_add("last_sale_date", horizon))
        ).alias("forecast_date"),
        F.greatest(whole_half_even(mean), F.lit(0).cast("long")).alias("predicted_quantity"),
        F.lit("trailing_mean").alias("model"),
    )
    long = model_forecasts(
        _long_history_rows(framed, min_model_span), None, horizon=horizon, partitions=partitions
    )
    out = short.unionByName(long)
    return out if with_model else out.drop("model")


def model_mix(forecasts_with_model: DataFrame) -> DataFrame:
    """Products, forecast rows and predicted units per model used."""
    return forecasts_with_model.groupBy("model").agg(
        F.countDistinct("product_id").alias("products"),
        F.count(F.lit(1)).alias("forecast_rows"),
        F.sum("predicted_quantity").cast("long").alias("predicted_units"),
    )


def forecast_accuracy_by_model(
    daily_demand: DataFrame,
    cutoff: dt.date,
    horizon: int = HORIZON_DAYS,
    partitions: int | None = None,
) -> DataFrame:
    """Error of each model over the ``horizon`` days after ``cutoff``, per product.

    Every model sees only the history on or before the cutoff. The trailing
    mean covers every product with history; the seasonal model and ARIMA the
    products whose history spans 60 days or more (a product a model cannot
    fit has no row for it). Actual units are 0 on days without sales.
    """
    history = daily_demand.where(F.col("sale_date") <= F.lit(cutoff))
    end = cutoff + dt.timedelta(days=horizon)
    days = F.explode(F.sequence(F.date_add(F.lit(cutoff), 1), F.lit(end))).alias("forecast_date")
    flat = trailing_mean_level(history).select("product_id", days, "predicted_quantity")
    flat = flat.withColumn("model", F.lit("trailing_mean"))
    long = sold_products(history).where(F.col("route") == "model")
    fitted = [
        model_forecasts(history, long, chain=(name,), horizon=horizon, partitions=partitions, through=end)
        for name in ("seasonal", "arima")
    ]
    forecasts = flat.unionByName(fitted[0]).unionByName(fitted[1])
    actual = daily_demand.where(
        (F.col("sale_date") > F.lit(cutoff)) & (F.col("sale_date") <= F.lit(end))
    ).select("product_id", F.col("sale_date").alias("forecast_date"), "total_quantity_sold")
    joined = forecasts.join(actual, ["product_id", "forecast_date"], "left")
    units = F.coalesce(F.col("total_quantity_sold"), F.lit(0))
    err = (F.col("predicted_quantity") - units).cast("double")
    return joined.groupBy("product_id", "model").agg(
        F.sum("predicted_quantity").cast("long").alias("forecast_units"),
        F.sum(units).cast("long").alias("actual_units"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(err).alias("bias"),
    )
