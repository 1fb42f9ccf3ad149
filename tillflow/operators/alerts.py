"""Alerts on days when a store's sales are far from usual."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions import iso_date
from tillflow.operators.staging import dedupe_sales
from tillflow.session import materialize

BASELINE_WEEKS = 8
ALERT_SPREADS = 3


def sales_anomaly_alerts(sale_txns: DataFrame, weeks: int = BASELINE_WEEKS, spreads: int = ALERT_SPREADS) -> DataFrame:
    """Days on which a store sold more than ``spreads`` standard deviations above or below its usual units.

    Usual is the mean of the same weekday in the ``weeks`` weeks before. Every
    store has every day of the feed's span, with 0 units where it has no rows, so
    a missing feed shows. Days without a full baseline aren't judged. The test
    is done in whole numbers, so a day exactly on the limit is no alert.
    """
    sales = dedupe_sales(sale_txns, ["store_id", "sale_date", "quantity_sold"])
    daily = (
        sales.select("store_id", iso_date("sale_date").alias("sale_date"), "quantity_sold")
        .where("store_id IS NOT NULL AND sale_date IS NOT NULL")
        .groupBy("store_id", "sale_date")
        .agg(F.sum("quantity_sold").alias("units"))
    )
    daily = materialize(daily, "store-days")  # a row for each store and day, read three times
    span = F.sequence(daily.agg(F.min("sale_date")).scalar(), daily.agg(F.max("sale_date")).scalar())
    days = daily.select("store_id").distinct().select("store_id", F.explode(span).alias("sale_date"))
    whole = F.coalesce("units", F.lit(0)).cast("decimal(18,0)")
    filled = days.join(daily, ["store_id", "sale_date"], "left").withColumn("units", whole)
    before = Window.partitionBy("store_id", F.dayofweek("sale_date")).orderBy("sale_date").rowsBetween(-weeks, -1)
    judged = filled.select(
        "*",
        F.count("*").over(before).alias("n"),
        F.sum("units").over(before).cast("decimal(18,0)").alias("total"),
        F.sum((F.col("units") * F.col("units")).cast("decimal(28,0)")).over(before).cast("decimal(30,0)").alias("squares"),
    ).where(F.col("n") == weeks)
    off = (weeks * F.col("units") - F.col("total")).cast("decimal(18,0)")
    scatter = (weeks * F.col("squares") - F.col("total") * F.col("total")).cast("decimal(34,0)")
    # |units - mean| > spreads x deviation, squared and multiplied out.
    far = (weeks - 1) * (off * off).cast("decimal(36,0)") > spreads**2 * weeks * scatter
    return judged.where(far).select(
        "store_id",
        "sale_date",
        F.col("units").cast("long").alias("units"),
        (F.col("total").cast("double") / weeks).alias("expected"),
        F.sqrt(scatter.cast("double") / (weeks * (weeks - 1))).alias("spread"),
        F.when(off > 0, "high").otherwise("low").alias("kind"),
    )
