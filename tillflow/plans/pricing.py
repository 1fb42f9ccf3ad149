"""Pricing queries: historical prices, pricing inputs and recommendations."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.operators import price_response, pricing
from tillflow.plans.model import DEFAULT_AS_OF, RetailModel
from tillflow.plans.store import stored
from tillflow.plans.sql_parts import (
    DAILY_DEMAND,
    DIM_PRODUCTS,
    FCT_SALES,
    INVENTORY_SUMMARY,
    SOLD_PRODUCTS,
    STG_INVENTORY,
    STG_SALES,
    TRAILING_MEAN,
    exact_sum,
    iso,
    with_ctes,
)

PRICING_TEST_START = dt.date(2024, 11, 1)


def historical_avg_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product's all-time mean shelf price over the raw sales feed."""
    return pricing.historical_avg_price(RetailModel.from_folder(spark, tables_dir).raw.sale_txns)


def pricing_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products with stock on 2024-12-31, tomorrow's trailing-mean demand and average price."""
    return RetailModel.from_folder(spark, tables_dir).pricing_inputs(None, DEFAULT_AS_OF)


def price_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule-based prices for 2024-12-31 with trailing-mean forecasts as demand."""
    return RetailModel.from_folder(spark, tables_dir).price_recommendations(None, DEFAULT_AS_OF)


def product_pricing_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule-based prices for 2024-12-31 over the full model forecasts."""
    m = RetailModel.from_folder(spark, tables_dir)
    prices = m.price_recommendations(m.demand_forecasts(), DEFAULT_AS_OF)
    return stored(tables_dir, prices, ("recommendations", "product_pricing_recommendations"))


def store_price_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price recommendations for 2024-12-31 with the store whose stock each row compared.

    Pricing compares each store's stock with chain-wide demand, so a product
    stocked in n stores gets n rows; the store id tells them apart (NULL for
    a product with no stock row on the date).
    """
    return RetailModel.from_folder(spark, tables_dir).price_recommendations(None, DEFAULT_AS_OF, with_store=True)


def pricing_reason_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recommendations, products and mean price change per pricing rule."""
    return pricing.pricing_reason_summary(price_recommendations(spark, tables_dir))


def pricing_test_readout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """By category, what a pricing test from 2024-11-01 in the stores with even numbers did to net sales."""
    raw = RetailModel.from_folder(spark, tables_dir).raw
    return price_response.pricing_test_readout(
        raw.sale_txns, raw.product_catalog, PRICING_TEST_START, F.col("store_id").rlike("[02468]$")
    )


def price_elasticity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """By product, how daily units respond to the price paid."""
    return price_response.price_elasticity(RetailModel.from_folder(spark, tables_dir).raw.sale_txns)


HISTORICAL_AVG_PRICE_SQL = f"""
SELECT product_id, {exact_sum('price_per_unit', 2)} / count(price_per_unit) AS historical_avg_price
FROM sale_txns WHERE product_id IS NOT NULL GROUP BY product_id"""

PRICING_CTES = with_ctes(
    STG_SALES,
    DIM_PRODUCTS,
    FCT_SALES,
    STG_INVENTORY,
    INVENTORY_SUMMARY,
    DAILY_DEMAND,
    SOLD_PRODUCTS,
    TRAILING_MEAN,
) + f""",
avg_price AS (
  SELECT product_id, {exact_sum('price_per_unit', 2)} / count(price_per_unit) AS historical_avg_price
  FROM fct_sales GROUP BY product_id
),
inputs AS (
  SELECT d.product_id, d.product_name, d.category, d.cost_price,
         coalesce(i.current_stock_level, 0)::BIGINT AS current_stock_level,
         coalesce(f.predicted_quantity, 0)::BIGINT AS predicted_demand_tomorrow,
         a.historical_avg_price
  FROM dim_products d
  LEFT JOIN inventory_summary i ON d.product_id = i.product_id AND i.inventory_date = DATE '2024-12-31'
  LEFT JOIN trailing_forecasts f ON d.product_id = f.product_id AND f.forecast_date = DATE '2025-01-01'
  LEFT JOIN avg_price a ON d.product_id = a.product_id
),
priced AS (
  SELECT *, coalesce(historical_avg_price, cost_price * 1.5::DOUBLE) AS ref,
    CASE
      WHEN current_stock_level > 50 AND predicted_demand_tomorrow < 10 THEN 1
      WHEN current_stock_level < 10 AND predicted_demand_tomorrow > 30 THEN 2
      WHEN historical_avg_price IS NULL AND cost_price > 1000 THEN 3
      ELSE 4 END AS rule
  FROM inputs
),
recs AS (
  SELECT product_id, product_name,
    printf('%.2f', ref)::DOUBLE AS current_price_reference,
    printf('%.2f', CASE WHEN cost_price IS NULL THEN p ELSE greatest(p, cost_price * 1.1::DOUBLE) END)::DOUBLE
      AS recommended_price,
    CASE rule
      WHEN 1 THEN '{pricing.REASON_DISCOUNT}'
      WHEN 2 THEN '{pricing.REASON_PREMIUM}'
      WHEN 3 THEN '{pricing.REASON_HIGH_COST}'
      ELSE '{pricing.REASON_STANDARD}' END AS pricing_reason,
    DATE '2024-12-31' AS recommendation_date
  FROM (SELECT *, CASE rule WHEN 1 THEN ref * 0.9::DOUBLE WHEN 2 THEN ref * 1.15::DOUBLE
                             WHEN 3 THEN cost_price * 1.8::DOUBLE ELSE ref END AS p FROM priced)
)"""

PRICING_INPUTS_SQL = PRICING_CTES + " SELECT * FROM inputs"

STORE_PRICE_RECOMMENDATIONS_SQL = (
    PRICING_CTES.replace(
        "         a.historical_avg_price\n  FROM dim_products d",
        "         a.historical_avg_price, i.store_id\n  FROM dim_products d",
    ).replace(
        "    DATE '2024-12-31' AS recommendation_date\n",
        "    DATE '2024-12-31' AS recommendation_date, store_id\n",
    )
    + " SELECT * FROM recs"
)

PRICE_RECOMMENDATIONS_SQL = PRICING_CTES + " SELECT * FROM recs"

PRICING_REASON_SUMMARY_SQL = PRICING_CTES + """
SELECT pricing_reason, count(*)::BIGINT AS recommendations,
       count(DISTINCT product_id)::BIGINT AS products,
       avg(CASE WHEN current_price_reference IS NOT NULL AND recommended_price IS NOT NULL
                 AND current_price_reference <> 0
            THEN 100.0 * (recommended_price - current_price_reference) / current_price_reference END)
         AS avg_change_pct
FROM recs GROUP BY pricing_reason"""

_PRICED_SALES = f"""
WITH priced AS (
  SELECT product_id, store_id, {iso('sale_date')} AS d, quantity_sold,
         quantity_sold::DOUBLE * price_per_unit * (1 - discount_applied) AS net
  FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at) AS rn FROM sale_txns) WHERE rn = 1
)"""

PRICING_TEST_SQL = _PRICED_SALES + f""",
categories AS (SELECT product_id, max(lower(trim(category))) AS category FROM product_catalog GROUP BY product_id),
sold AS (
  SELECT c.category, p.store_id, CASE WHEN d >= DATE '2024-11-01' THEN net ELSE -net END AS net
  FROM priced p LEFT JOIN categories c ON c.product_id = p.product_id
  WHERE net IS NOT NULL AND store_id IS NOT NULL AND d BETWEEN DATE '2024-10-04' AND DATE '2024-11-28'
), stores AS (
  SELECT DISTINCT store_id, right(store_id, 1) IN ('0', '2', '4', '6', '8') AS treated FROM sale_txns WHERE store_id IS NOT NULL
), changes AS (
  SELECT g.category, s.treated, coalesce({exact_sum('sold.net')}, 0) AS change
  FROM (SELECT DISTINCT category FROM sold) g CROSS JOIN stores s
  LEFT JOIN sold ON sold.category IS NOT DISTINCT FROM g.category AND sold.store_id = s.store_id
  GROUP BY g.category, s.store_id, s.treated
), result AS (
  SELECT category, count(*) FILTER (treated)::BIGINT AS treated_stores, count(*) FILTER (NOT treated)::BIGINT AS control_stores,
         avg(change) FILTER (treated) AS treated_change, avg(change) FILTER (NOT treated) AS control_change,
         sqrt(var_samp(change) FILTER (treated) / count(*) FILTER (treated)
              + var_samp(change) FILTER (NOT treated) / count(*) FILTER (NOT treated)) AS std_error
  FROM changes GROUP BY category
)
SELECT category, treated_stores, control_stores, treated_change, control_change, treated_change - control_change AS effect,
       std_error, (treated_change - control_change) / nullif(std_error, 0) AS t_value FROM result"""

PRICE_ELASTICITY_SQL = _PRICED_SALES + f""",
days AS (
  SELECT product_id, d, sum(quantity_sold) AS units, {exact_sum('net')} / sum(quantity_sold) AS price
  FROM priced WHERE product_id IS NOT NULL AND d IS NOT NULL AND quantity_sold > 0 AND net IS NOT NULL GROUP BY ALL
), lines AS (
  SELECT product_id, count(*)::BIGINT AS days, min(price) AS min_price, max(price) AS max_price,
         regr_sxx(ln(units), ln(price)) AS sxx, regr_sxy(ln(units), ln(price)) AS sxy, regr_syy(ln(units), ln(price)) AS syy
  FROM days WHERE price > 0 GROUP BY product_id
)
SELECT product_id, days, min_price, max_price,
       CASE WHEN max_price >= 1.005::DOUBLE * min_price THEN round(sxy / sxx, 4) END AS elasticity,
       CASE WHEN max_price >= 1.005::DOUBLE * min_price AND days > 2
            THEN round(sqrt(greatest(syy - sxy * sxy / sxx, 0) / (days - 2) / sxx), 4) END AS std_error
FROM lines"""
