"""Stock estimates, transfers, baskets, alerts, price response and the shared demand model on small rows."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
import statistics
from collections import Counter, defaultdict

import numpy as np
import pytest
from compare import tables_dir

from pyspark.sql import functions as F

from tillflow.operators import alerts, baskets, price_response, stock
from tillflow.operators.forecast import forecast_seasonal
from tillflow.plans import forecasting

SALES = (
    "transaction_id string, product_id string, customer_id string, sale_date string, quantity_sold long, "
    "price_per_unit double, discount_applied double, store_id string, ingested_at timestamp"
)
COUNTS = "product_id string, store_id string, current_stock_level long, last_updated string"


def _sales(spark, rows):
    """Rows of (product, customer, date, units, price, store); each is a transaction of its own."""
    at = dt.datetime(2025, 1, 1)
    return spark.createDataFrame([(f"T{i}", p, c, d, q, x, 0.0, s, at) for i, (p, c, d, q, x, s) in enumerate(rows)], SALES)


def test_stock_is_the_last_count_less_later_sales(spark):
    counts = [("p", "s1", 10, "2024-12-29"), ("p", "s1", 8, "2024-12-30"), ("p", "s1", 8, "2024-12-30"), ("p", "s1", None, "2024-12-31")]
    counts += [("p", "s2", 1, "2024-12-29"), ("p", "s3", 5, "2025-01-01"), ("p", "s4", 5, "31/12/2024")]
    rows = [("p", None, "2024-12-30", 4, 1.0, "s1"), ("p", None, "2024-12-31", 3, 1.0, "s1"), ("p", None, "2024-12-31", -1, 1.0, "s1")]
    rows += [("p", None, "2024-12-30", 2, 1.0, "s2"), ("p", None, "2025-01-01", 9, 1.0, "s2"), ("p", None, "2024-12-31", 9, 1.0, "s9")]
    sales = _sales(spark, rows)
    again = sales.where("transaction_id = 'T1'").withColumn("ingested_at", F.lit(dt.datetime(2025, 1, 5)))
    found = stock.positions_on_hand(spark.createDataFrame(counts, COUNTS), sales.unionByName(again), dt.date(2024, 12, 31))
    assert sorted(tuple(r)[1:] for r in found.collect()) == [
        ("s1", dt.date(2024, 12, 30), 8, 2, 6, 6),
        ("s2", dt.date(2024, 12, 29), 1, 2, -1, 2),
    ]


def _queues(positions):
    """The transfers by emptying both queues one after the other."""
    moved = {}
    for product in {p for p, *_ in positions}:
        over = [(level - max(recent, 0), store) for p, store, level, recent in positions if p == product]
        givers = sorted([-d, s] for d, s in over if d > 0)
        takers = sorted([d, s] for d, s in over if d < 0)
        while givers and takers:
            units = min(-givers[0][0], -takers[0][0])
            moved[product, givers[0][1], takers[0][1]] = units
            for queue in (givers, takers):
                queue[0][0] += units
                if not queue[0][0]:
                    queue.pop(0)
    return moved


def test_transfers_equal_emptying_two_queues(spark):
    rng = random.Random(1)
    positions = [(f"p{i}", f"s{j:02d}", rng.randint(-5, 30), rng.randint(-3, 30)) for i in range(40) for j in range(rng.randint(1, 12))]
    table = spark.createDataFrame(positions, "product_id string, store_id string, estimated_level long, recent_units long")
    found = {(r[0], r[1], r[2]): r[3] for r in stock.transfer_plan(table).collect()}
    assert found == _queues(positions) and found


@pytest.mark.parametrize("part_products", [3, 500])
def test_pairs_of_products_in_baskets(spark, part_products):
    rng = random.Random(2)
    rows = [
        (rng.choice([None, *"abcdefghij"]), rng.choice([None, "c1", "c2"]), rng.choice(["2024-01-01", "2024-01-02", "02/01/2024"]), rng.choice([1, 2, -1]), 1.0, "s")
        for _ in range(120)
    ]
    held = defaultdict(set)
    for p, c, d, q, _, s in rows:
        if p and c and "/" not in d and q > 0:
            held[c, d].add(p)
    alone = Counter(p for products in held.values() for p in products)
    pairs = Counter(pair for products in held.values() for pair in itertools.combinations(sorted(products), 2))
    found = baskets.products_bought_together(_sales(spark, rows), part_products).collect()
    assert {(r[0], r[1]): (r[2], r[3], r[4]) for r in found} == {(a, b): (n, alone[a], alone[b]) for (a, b), n in pairs.items()}
    assert all(r.lift == pytest.approx(r[2] * len(held) / (r[3] * r[4])) for r in found)


def test_alerts_on_missing_and_extreme_days_but_not_on_the_limit(spark):
    start = dt.date(2024, 1, 1)
    # Mondays of 6 and 8 units have a mean of 7 and a sample deviation of sqrt(8 / 7).
    units = {start + dt.timedelta(i): 6 + 2 * (i // 7 % 2) for i in range(70)}
    units[start + dt.timedelta(56)] = 11  # 4 above, limit 3.2
    units[start + dt.timedelta(57)] = 10  # 3 above
    del units[start + dt.timedelta(60)]
    rows = [("p", None, str(d), q, 1.0, "s1") for d, q in units.items()]
    # 2, 2, 2, 2, 2, 2, 2 and 10: mean 3, sample deviation sqrt(8), so nothing below 0 is needed to stay within.
    rows += [("p", None, str(start + dt.timedelta(i * 7)), 10 if i == 7 else 2, 1.0, "s2") for i in range(9)]
    found = {(r.store_id, r.sale_date): (r.units, r.kind, r.expected, r.spread) for r in alerts.sales_anomaly_alerts(_sales(spark, rows)).collect()}
    expected = {("s1", start + dt.timedelta(56)): (11, "high"), ("s1", start + dt.timedelta(60)): (0, "low")}
    assert {k: v[:2] for k, v in found.items()} == expected
    assert all(v[2:] == pytest.approx((7.0, math.sqrt(8 / 7))) for v in found.values())
    flat = [("p", None, str(start + dt.timedelta(i)), 5, 1.0, "s") for i in range(80)]
    assert alerts.sales_anomaly_alerts(_sales(spark, flat)).count() == 0


def test_pricing_test_compares_changes_by_store(spark):
    catalog = spark.createDataFrame([("a", " Books "), ("a", " Books "), ("b", "BOOKS"), ("c", None)], "product_id string, category string")
    rows = [("a", None, "2024-11-01", 2, 10.0, "S2"), ("b", None, "2024-10-31", 1, 5.0, "S2"), ("a", None, "2024-11-28", 1, 7.0, "S4")]
    rows += [("b", None, "2024-11-02", 1, 4.0, "S1"), ("b", None, "2024-11-29", 1, 99.0, "S1"), ("c", None, "2024-10-04", 1, 3.0, "S3")]
    rows += [("x", None, "2023-01-01", 1, 1.0, "S6")]
    found = price_response.pricing_test_readout(_sales(spark, rows), catalog, dt.date(2024, 11, 1), F.col("store_id").rlike("[02468]$"))
    found = {r.category: r for r in found.collect()}
    treated, control = [15.0, 7.0, 0.0], [4.0, 0.0]
    error = math.sqrt(statistics.variance(treated) / 3 + statistics.variance(control) / 2)
    effect = statistics.mean(treated) - statistics.mean(control)
    assert tuple(found["books"]) == pytest.approx(("books", 3, 2, 22 / 3, 2.0, effect, error, effect / error))
    assert found[None].treated_change == 0 and found[None].control_change == -1.5 and set(found) == {"books", None}


def test_elasticity_recovers_a_planted_slope(spark):
    days = [str(dt.date(2024, 1, 1) + dt.timedelta(i)) for i in range(40)]
    rows = [("elastic", None, d, round(10000 * (1 + i % 5) ** -2.0), 1.0 + i % 5, "s") for i, d in enumerate(days)]
    rows += [("steady", None, d, 3, 9.0, "s") for d in days] + [("twice", None, days[0], 4, 1.0, "s"), ("twice", None, days[1], 1, 2.0, "s")]
    rows += [("free", None, days[0], 4, 0.0, "s"), ("returned", None, days[0], -4, 1.0, "s")]
    found = {r.product_id: r for r in price_response.price_elasticity(_sales(spark, rows)).collect()}
    assert found["elastic"].elasticity == pytest.approx(-2, abs=1e-3) and found["elastic"].std_error < 0.01
    assert (found["steady"].elasticity, found["steady"].std_error) == (None, None)
    assert (found["twice"].elasticity, found["twice"].std_error) == (-2.0, None)
    assert set(found) == {"elastic", "steady", "twice"}


def test_one_model_forecasts_all_products_well(spark):
    folder = tables_dir("sf0.01")
    cutoff = forecasting.BACKTEST_CUTOFF
    found = forecasting.forecast_global_model(spark, folder).toPandas()
    daily = forecasting.product_daily_demand(spark, folder).toPandas()
    past = daily[daily.sale_date <= cutoff]
    spans = past.groupby("product_id").agg(first=("sale_date", "min"), last=("sale_date", "max"), units=("total_quantity_sold", "sum"))
    assert len(found) == 30 * len(spans) and np.isfinite(found.predicted_quantity).all() and (found.predicted_quantity >= 0).all()
    actual = daily.rename(columns={"sale_date": "forecast_date"})
    both = found.merge(actual, how="left", on=["product_id", "forecast_date"]).fillna({"total_quantity_sold": 0})
    error = (both.predicted_quantity - both.total_quantity_sold) ** 2
    assert error.sum() < (both.total_quantity_sold**2).sum()
    spans["mean"] = [u / ((cutoff - f).days + 1) for u, f in zip(spans.units, spans["first"])]
    long = spans[[(b - a).days + 1 >= 60 for a, b in zip(spans["first"], spans["last"])]]
    own = both.merge(long["mean"], left_on="product_id", right_index=True)
    usual = (own["mean"] - own.total_quantity_sold) ** 2
    assert ((own.predicted_quantity - own.total_quantity_sold) ** 2).sum() <= 1.15 * usual.sum()


def test_every_long_history_has_a_seasonal_forecast(spark):
    folder = tables_dir("sf0.01")
    daily = forecasting.product_daily_demand(spark, folder)
    long = [r.product_id for r in forecasting.sold_products(spark, folder).collect() if r.span_days >= 60]
    assert Counter(r.product_id for r in forecast_seasonal(daily).collect()) == {p: 30 for p in long}
