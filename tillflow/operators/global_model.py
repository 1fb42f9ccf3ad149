"""One demand model for all products.

What a product sells a day is explained by its mean sales over several spans up
to a day, scaled by the chain's weekday pattern. The weights of those means are
the same for all products. They are fitted to what every product sold in past
30-day windows, so that a product with little history is forecast by what its
first weeks meant for others.

The fit needs only the sums of products of its columns. Spark adds them up, and
only these few numbers reach the driver.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.operators.demand import HORIZON_DAYS

SPANS = (7, 28, 91, 364)
WINDOWS = 8
RIDGE = 1e-3


def _features(since: Column, by_span: list[Column], total: Column) -> list[Column]:
    """Mean units a day over the last days of each span and since the first sale, and a constant.

    ``since`` is the number of days since the first sale, that day included.
    """
    means = [units / F.least(F.lit(span), since) for units, span in zip(by_span, SPANS)]
    return [*means, total / since, F.lit(1.0)]


def _as_of(history: DataFrame, days: list[dt.date], horizon: int) -> DataFrame:
    """For each product and each of these days: its features and the units of the following days."""
    units, date = F.col("total_quantity_sold"), F.col("sale_date")
    aggregates = [F.min("sale_date").alias("first")]
    for i, day in enumerate(days):
        span = lambda after, to: F.coalesce(F.sum(F.when((date > F.lit(after)) & (date <= F.lit(to)), units)), F.lit(0))
        own = [span(day - dt.timedelta(n), day) for n in SPANS]
        before = F.coalesce(F.sum(F.when(date <= F.lit(day), units)), F.lit(0))
        aggregates.append(F.struct(F.array(*own).alias("spans"), before.alias("before"), span(day, day + dt.timedelta(horizon)).alias("next")).alias(f"at{i}"))
    rows = history.groupBy("product_id").agg(*aggregates)
    each = F.array(*[F.struct(F.lit(day).alias("day"), F.col(f"at{i}").alias("at")) for i, day in enumerate(days)])
    rows = rows.select("product_id", "first", F.explode(each).alias("w")).where("first <= w.day")
    since = (F.datediff("w.day", "first") + 1).cast("double")
    features = _features(since, [F.col("w.at.spans")[i] for i in range(len(SPANS))], F.col("w.at.before"))
    return rows.select("product_id", F.array(*features).alias("x"), (F.col("w.at.next") / horizon).alias("y"))


def fit_weights(rows: DataFrame) -> np.ndarray:
    """Least-squares weights of ``x`` for ``y`` by the normal equations, slightly shrunk."""
    size = len(SPANS) + 2
    x = [F.col("x")[i] for i in range(size)]
    cells = [(i, j) for i in range(size) for j in range(i, size)]
    sums = rows.agg(*[F.sum(x[i] * x[j]) for i, j in cells], *[F.sum(c * F.col("y")) for c in x], F.count("*")).first()
    if not sums[-1]:
        return np.eye(size)[-2]  # no past window: the mean since the first sale
    products = np.zeros((size, size))
    for (i, j), total in zip(cells, sums):
        products[i, j] = products[j, i] = total
    scale = np.sqrt(np.diag(products)) + 1e-9
    shrunk = products / np.outer(scale, scale) + RIDGE * np.eye(size)
    return np.linalg.solve(shrunk, np.array(sums[len(cells) : -1], float) / scale) / scale


def forecast_global_model(daily_demand: DataFrame, cutoff: dt.date, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Expected units of every product with history for each of the ``horizon`` days after ``cutoff``.

    Only demand up to ``cutoff`` is used; days without a row count as 0.
    """
    history = daily_demand.where(F.col("sale_date") <= F.lit(cutoff)).select("product_id", "sale_date", "total_quantity_sold")
    weights = fit_weights(_as_of(history, [cutoff - dt.timedelta(horizon * i) for i in range(1, WINDOWS + 1)], horizon))
    # The chain's weekday pattern over the last 52 weeks.
    year = history.where(F.col("sale_date") > F.lit(cutoff - dt.timedelta(364)))
    sold = {r[0]: float(r[1]) for r in year.groupBy(F.dayofweek("sale_date")).agg(F.sum("total_quantity_sold")).collect()}
    usual = sum(sold.values()) / 7
    days = [cutoff + dt.timedelta(i) for i in range(1, horizon + 1)]
    factors = [max(0.0, sold.get(day.isoweekday() % 7 + 1, 0.0)) / usual if usual > 0 else 1.0 for day in days]
    calendar = F.array(*[F.struct(F.lit(day).alias("date"), F.lit(factor).alias("factor")) for day, factor in zip(days, factors)])
    level = sum((F.col("x")[i] * float(w) for i, w in enumerate(weights)), F.lit(0.0))
    now = _as_of(history, [cutoff], horizon)
    return now.select("product_id", F.greatest(level, F.lit(0.0)).alias("level"), F.explode(calendar).alias("d")).select(
        "product_id", F.col("d.date").alias("forecast_date"), (F.col("level") * F.col("d.factor")).alias("predicted_quantity")
    )
