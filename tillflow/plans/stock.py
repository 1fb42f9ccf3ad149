"""Stock-position queries: changes, alerts, dead stock, coverage and reorders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillflow.operators import stock
from tillflow.plans.model import DEFAULT_AS_OF, RetailModel
from tillflow.plans.sql_parts import DIM_PRODUCTS, iso, with_ctes


def stock_change_between_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock change per product and store from one count date to the next."""
    return stock.stock_change_between_counts(RetailModel.from_folder(spark, tables_dir).raw.stock_counts)


def stockout_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Empty or negative positions on the latest count date that sold recently."""
    raw = RetailModel.from_folder(spark, tables_dir).raw
    return stock.stockout_alerts(raw.stock_counts, raw.sale_txns)


def dead_stock_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products in stock on the latest count date without a sale in 90 days."""
    raw = RetailModel.from_folder(spark, tables_dir).raw
    return stock.dead_stock(raw.stock_counts, raw.sale_txns, raw.product_catalog)


def stores_missing_latest_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores whose last count is older than the chain's latest count date."""
    return stock.stores_missing_latest_count(RetailModel.from_folder(spark, tables_dir).raw.stock_counts)


def category_stock_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units and cost value on hand per category and store on the latest count date."""
    raw = RetailModel.from_folder(spark, tables_dir).raw
    return stock.category_stock_position(raw.stock_counts, raw.product_catalog)


def reorder_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positions on 2024-12-31 short of lead-time demand, with an order quantity."""
    m = RetailModel.from_folder(spark, tables_dir)
    return stock.reorder_suggestions(
        m.stg_inventory,
        m.raw.sale_txns,
        m.dim_products,
        m.raw.product_catalog,
        m.raw.supplier_list,
        DEFAULT_AS_OF,
    )


def days_of_cover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days the latest stock per product and store lasts at its 28-day rate."""
    raw = RetailModel.from_folder(spark, tables_dir).raw
    return stock.days_of_cover(raw.stock_counts, raw.sale_txns)


def estimated_stock_on_hand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each store's stock on 2024-12-31, from its last count and the sales since."""
    raw = RetailModel.from_folder(spark, tables_dir).raw
    return stock.positions_on_hand(raw.stock_counts, raw.sale_txns, DEFAULT_AS_OF).drop("recent_units")


def store_transfer_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units to move between stores so that surplus on 2024-12-31 covers four weeks' sales elsewhere."""
    raw = RetailModel.from_folder(spark, tables_dir).raw
    return stock.transfer_plan(stock.positions_on_hand(raw.stock_counts, raw.sale_txns, DEFAULT_AS_OF))


_COUNTS = f"""
counts AS (
  SELECT DISTINCT product_id, store_id, current_stock_level AS level, {iso('last_updated')} AS count_date
  FROM stock_counts WHERE {iso('last_updated')} IS NOT NULL
),
lastc AS (SELECT max(count_date) AS d FROM counts),
sales AS (
  SELECT product_id, store_id, quantity_sold, {iso('sale_date')} AS sale_date FROM sale_txns
),
recent AS (
  SELECT s.product_id, s.store_id, sum(s.quantity_sold)::BIGINT AS units
  FROM sales s, lastc WHERE s.sale_date BETWEEN lastc.d - 27 AND lastc.d
  GROUP BY s.product_id, s.store_id
)"""

STOCK_CHANGES_SQL = with_ctes(_COUNTS) + """
SELECT * FROM (
  SELECT product_id, store_id, count_date,
         lag(count_date) OVER w AS previous_date, level,
         lag(level) OVER w AS previous_level,
         (level - lag(level) OVER w)::BIGINT AS change
  FROM counts WINDOW w AS (PARTITION BY product_id, store_id ORDER BY count_date)
) WHERE previous_date IS NOT NULL"""

STOCKOUT_ALERTS_SQL = with_ctes(_COUNTS) + """
SELECT c.product_id, c.store_id, c.level AS current_stock_level, r.units AS units_28d
FROM counts c JOIN lastc ON c.count_date = lastc.d
JOIN recent r ON r.product_id = c.product_id AND r.store_id = c.store_id
WHERE c.level <= 0 AND r.units > 0"""

DEAD_STOCK_SQL = with_ctes(_COUNTS) + """,
on_hand AS (
  SELECT product_id, sum(CASE WHEN level > 0 THEN level END)::BIGINT AS units_on_hand
  FROM counts, lastc WHERE count_date = lastc.d GROUP BY product_id
),
sold AS (
  SELECT product_id, max(sale_date) AS last_sale_date,
         max(CASE WHEN sale_date BETWEEN (SELECT d FROM lastc) - 89 AND (SELECT d FROM lastc) THEN 1 END) AS recent
  FROM sales WHERE sale_date IS NOT NULL GROUP BY product_id
),
cost AS (SELECT product_id, max(cost_price) AS cost_price FROM product_catalog GROUP BY product_id)
SELECT o.product_id, o.units_on_hand, s.last_sale_date, o.units_on_hand * c.cost_price AS stock_value
FROM on_hand o LEFT JOIN sold s USING (product_id) LEFT JOIN cost c USING (product_id)
WHERE o.units_on_hand > 0 AND s.recent IS NULL"""

STORES_MISSING_LATEST_COUNT_SQL = with_ctes(_COUNTS) + """,
last AS (SELECT store_id, max(count_date) AS last_count_date FROM counts GROUP BY store_id)
SELECT l.store_id, l.last_count_date, (lastc.d - l.last_count_date)::INT AS days_behind,
       (SELECT count(DISTINCT product_id) FROM counts c
         WHERE c.store_id IS NOT DISTINCT FROM l.store_id AND c.count_date = l.last_count_date)::BIGINT
         AS products_last_counted
FROM last l, lastc WHERE l.last_count_date < lastc.d"""

CATEGORY_STOCK_POSITION_SQL = with_ctes(_COUNTS) + """,
attrs AS (
  SELECT product_id, max(category) AS category, max(cost_price) AS cost_price
  FROM product_catalog GROUP BY product_id
)
SELECT a.category, c.store_id, count(DISTINCT c.product_id)::BIGINT AS products,
       sum(c.level)::BIGINT AS units,
       coalesce(sum(round(c.level * a.cost_price * 100)::BIGINT)::DOUBLE / 100.0, 0.0) AS stock_value
FROM counts c JOIN lastc ON c.count_date = lastc.d LEFT JOIN attrs a USING (product_id)
GROUP BY a.category, c.store_id"""

REORDER_SUGGESTIONS_SQL = with_ctes(DIM_PRODUCTS) + f""",
pos AS (
  SELECT DISTINCT product_id, store_id, current_stock_level FROM stock_counts
  WHERE {iso('last_updated')} = DATE '2024-12-31' AND current_stock_level IS NOT NULL
),
recent AS (
  SELECT product_id, store_id, sum(quantity_sold) AS units FROM sale_txns
  WHERE {iso('sale_date')} BETWEEN DATE '2024-12-04' AND DATE '2024-12-31'
  GROUP BY product_id, store_id
),
lead AS (SELECT product_id, max(lead_time_days) AS lead_time_days FROM dim_products GROUP BY product_id),
moq AS (
  SELECT p.product_id, max(s.minimum_order_quantity) AS moq
  FROM (SELECT product_id, max(supplier_id) AS supplier_id FROM product_catalog GROUP BY product_id) p
  JOIN supplier_list s ON p.supplier_id = s.supplier_id GROUP BY p.product_id
),
j AS (
  SELECT p.product_id, p.store_id, p.current_stock_level, coalesce(r.units, 0) AS units,
         l.lead_time_days, m.moq
  FROM pos p LEFT JOIN recent r ON r.product_id = p.product_id AND r.store_id = p.store_id
  JOIN lead l ON l.product_id = p.product_id
  LEFT JOIN moq m ON m.product_id = p.product_id
  WHERE l.lead_time_days IS NOT NULL
)
SELECT product_id, store_id, current_stock_level, units / 28.0 AS daily_demand, lead_time_days,
       greatest(ceil((units * lead_time_days - 28 * current_stock_level) / 28.0), coalesce(moq, 0))::BIGINT
         AS order_quantity
FROM j WHERE units * lead_time_days - 28 * current_stock_level > 0"""

DAYS_OF_COVER_SQL = with_ctes(_COUNTS) + """,
pos AS (
  SELECT product_id, store_id, max(level) AS current_stock_level
  FROM counts, lastc WHERE count_date = lastc.d GROUP BY product_id, store_id
)
SELECT p.product_id, p.store_id, p.current_stock_level, coalesce(r.units, 0)::BIGINT AS units_28d,
       coalesce(r.units, 0) / 28.0 AS daily_rate,
       CASE WHEN p.current_stock_level IS NOT NULL AND coalesce(r.units, 0) > 0
            THEN p.current_stock_level / (coalesce(r.units, 0) / 28.0) END AS days_of_cover
FROM pos p LEFT JOIN recent r ON r.product_id = p.product_id AND r.store_id = p.store_id"""

ESTIMATED_STOCK_SQL = f"""
WITH counted AS (
  SELECT DISTINCT product_id, store_id, {iso('last_updated')} AS d, current_stock_level AS level
  FROM stock_counts WHERE current_stock_level IS NOT NULL AND {iso('last_updated')} <= DATE '2024-12-31'
), last AS (
  SELECT * FROM counted QUALIFY d = max(d) OVER (PARTITION BY product_id, store_id)
), sales AS (
  SELECT product_id, store_id, {iso('sale_date')} AS sale_date, quantity_sold
  FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at) AS rn FROM sale_txns) WHERE rn = 1
)
SELECT l.product_id, l.store_id, l.d AS last_count_date, l.level AS counted_level,
       coalesce(sum(s.quantity_sold), 0)::BIGINT AS units_since,
       l.level - coalesce(sum(s.quantity_sold), 0)::BIGINT AS estimated_level
FROM last l LEFT JOIN sales s ON s.product_id = l.product_id AND s.store_id = l.store_id
  AND s.sale_date > l.d AND s.sale_date <= DATE '2024-12-31'
GROUP BY l.product_id, l.store_id, l.d, l.level"""
