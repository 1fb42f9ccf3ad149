"""Sales reporting queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillflow.operators import alerts, baskets, demand, sales
from tillflow.plans.model import RetailModel
from tillflow.plans.sql_parts import SALES_FACT_CTES, STG_SALES, exact_sum, iso, with_ctes


def daily_sales_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chain-wide net sales per day over the whole sales fact."""
    m = RetailModel.from_folder(spark, tables_dir)
    return demand.daily_sales_trend(m.sales_by_day_and_product, m.dim_products)


def category_daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units, net sales and transactions per category and day."""
    return sales.category_daily_revenue(RetailModel.from_folder(spark, tables_dir).fct_sales)


def store_monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net sales per store and month with the store's share of the month."""
    return sales.store_monthly_revenue(RetailModel.from_folder(spark, tables_dir).stg_sales)


def product_sales_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lifetime sales profile of each product in the feed."""
    return sales.product_sales_summary(RetailModel.from_folder(spark, tables_dir).stg_sales)


def top_products_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best-selling products by net sales within each category."""
    m = RetailModel.from_folder(spark, tables_dir)
    return sales.top_products_per_category(m.stg_sales, m.dim_products)


def supplier_sales_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units, net sales, products and cost of goods per supplier."""
    m = RetailModel.from_folder(spark, tables_dir)
    return sales.supplier_sales_summary(m.stg_sales, m.dim_products)


def customer_purchase_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchase history per known customer."""
    return sales.customer_purchase_summary(RetailModel.from_folder(spark, tables_dir).stg_sales)


def monthly_customer_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer retention by month of first purchase."""
    return sales.monthly_customer_cohorts(RetailModel.from_folder(spark, tables_dir).stg_sales)


def product_margin_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gross margin per catalogued product."""
    m = RetailModel.from_folder(spark, tables_dir)
    return sales.product_margin_report(m.stg_sales, m.raw.product_catalog)


def abc_product_classification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ABC class of each product by cumulative share of chain net sales."""
    m = RetailModel.from_folder(spark, tables_dir)
    return sales.abc_classification(sales.product_sales_summary(m.stg_sales))


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of products that known customers buy together, with their lift."""
    return baskets.products_bought_together(RetailModel.from_folder(spark, tables_dir).raw.sale_txns)


def sales_anomaly_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which a store sold far more or less than is usual on that weekday."""
    return alerts.sales_anomaly_alerts(RetailModel.from_folder(spark, tables_dir).raw.sale_txns)


NET = exact_sum("net_sales_amount")

DAILY_SALES_TREND_SQL = SALES_FACT_CTES + f"""
SELECT sale_date, {NET} AS net_sales_amount FROM fct_sales GROUP BY sale_date"""

CATEGORY_DAILY_REVENUE_SQL = SALES_FACT_CTES + f"""
SELECT category, sale_date, sum(quantity_sold)::BIGINT AS units, {NET} AS net_sales,
       count(DISTINCT transaction_id)::BIGINT AS transactions
FROM fct_sales WHERE sale_date IS NOT NULL GROUP BY category, sale_date"""

STORE_MONTHLY_REVENUE_SQL = with_ctes(STG_SALES) + f""",
m AS (
  SELECT store_id, date_trunc('month', sale_date)::DATE AS month,
         coalesce({NET}, 0.0) AS net_sales, sum(quantity_sold)::BIGINT AS units
  FROM stg_sales WHERE sale_date IS NOT NULL GROUP BY store_id, date_trunc('month', sale_date)
)
SELECT store_id, month, net_sales, units,
       CASE WHEN sum(net_sales) OVER (PARTITION BY month) <> 0
            THEN net_sales / sum(net_sales) OVER (PARTITION BY month) END AS share
FROM m"""

_PRODUCT_SUMMARY = f"""
summary AS (
  SELECT product_id, count(*)::BIGINT AS rows, sum(quantity_sold)::BIGINT AS units,
         {NET} AS net_sales, min(sale_date) AS first_sale_date, max(sale_date) AS last_sale_date,
         count(DISTINCT store_id)::BIGINT AS stores, count(DISTINCT customer_id)::BIGINT AS customers
  FROM stg_sales WHERE product_id IS NOT NULL GROUP BY product_id
)"""

PRODUCT_SALES_SUMMARY_SQL = with_ctes(STG_SALES, _PRODUCT_SUMMARY) + " SELECT * FROM summary"

TOP_PRODUCTS_PER_CATEGORY_SQL = SALES_FACT_CTES + f""",
p AS (
  SELECT category, product_id, coalesce({NET}, 0.0) AS net_sales
  FROM fct_sales WHERE product_id IS NOT NULL AND category IS NOT NULL
  GROUP BY category, product_id
)
SELECT category, rank, product_id, net_sales FROM (
  SELECT category, (row_number() OVER (PARTITION BY category ORDER BY net_sales DESC, product_id))::INT AS rank,
         product_id, net_sales FROM p
) WHERE rank <= 10"""

SUPPLIER_SALES_SUMMARY_SQL = SALES_FACT_CTES + f"""
SELECT supplier_name, sum(quantity_sold)::BIGINT AS units, {NET} AS net_sales,
       count(DISTINCT product_id)::BIGINT AS products,
       {exact_sum('quantity_sold * cost_price', 2)} AS gross_cost
FROM fct_sales GROUP BY supplier_name"""

CUSTOMER_PURCHASE_SUMMARY_SQL = with_ctes(STG_SALES) + f"""
SELECT customer_id, count(DISTINCT transaction_id)::BIGINT AS transactions,
       sum(quantity_sold)::BIGINT AS units, {NET} AS net_sales,
       min(sale_date) AS first_purchase, max(sale_date) AS last_purchase,
       count(DISTINCT store_id)::BIGINT AS stores
FROM stg_sales WHERE customer_id IS NOT NULL GROUP BY customer_id"""

MONTHLY_CUSTOMER_COHORTS_SQL = with_ctes(STG_SALES) + """,
a AS (
  SELECT DISTINCT customer_id, date_trunc('month', sale_date)::DATE AS month
  FROM stg_sales WHERE customer_id IS NOT NULL AND sale_date IS NOT NULL
),
c AS (SELECT customer_id, min(month) AS cohort_month FROM a GROUP BY customer_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY cohort_month)
SELECT c.cohort_month, date_diff('month', c.cohort_month, a.month)::INT AS months_since,
       s.cohort_size::BIGINT AS cohort_size, count(*)::BIGINT AS active_customers,
       count(*)::DOUBLE / s.cohort_size AS retention
FROM a JOIN c USING (customer_id) JOIN sizes s ON s.cohort_month = c.cohort_month
GROUP BY c.cohort_month, date_diff('month', c.cohort_month, a.month), s.cohort_size"""

PRODUCT_MARGIN_REPORT_SQL = with_ctes(STG_SALES) + f""",
cost AS (SELECT product_id, max(cost_price) AS cost_price FROM product_catalog GROUP BY product_id),
p AS (
  SELECT s.product_id, sum(s.quantity_sold)::BIGINT AS units, coalesce({NET}, 0.0) AS net_sales,
         max(c.cost_price) AS cost_price
  FROM stg_sales s JOIN cost c ON s.product_id = c.product_id GROUP BY s.product_id
)
SELECT product_id, units, net_sales, units * cost_price AS cost_of_units,
       net_sales - units * cost_price AS margin,
       CASE WHEN net_sales <> 0 AND cost_price IS NOT NULL
            THEN 100.0 * (net_sales - units * cost_price) / net_sales END AS margin_pct
FROM p"""

ABC_CLASSIFICATION_SQL = with_ctes(STG_SALES, _PRODUCT_SUMMARY) + """,
pos AS (SELECT product_id, net_sales, round(net_sales * 10000)::BIGINT AS u FROM summary WHERE net_sales > 0),
r AS (
  SELECT product_id, net_sales, u,
         sum(u) OVER (ORDER BY net_sales DESC, product_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run,
         sum(u) OVER () AS total
  FROM pos
)
SELECT product_id, net_sales, run::DOUBLE / total AS cum_share,
       CASE WHEN run - u < 0.8 * total THEN 'A' WHEN run - u < 0.95 * total THEN 'B' ELSE 'C' END AS abc_class
FROM r"""

_ISO_DATE = iso("sale_date")

BOUGHT_TOGETHER_SQL = f"""
WITH items AS (
  SELECT DISTINCT customer_id, store_id, {_ISO_DATE} AS d, product_id FROM sale_txns
  WHERE quantity_sold > 0 AND customer_id IS NOT NULL AND store_id IS NOT NULL AND product_id IS NOT NULL
    AND {_ISO_DATE} IS NOT NULL
), holding AS (SELECT product_id, count(*) AS n FROM items GROUP BY product_id),
everything AS (SELECT count(*) AS n FROM (SELECT DISTINCT customer_id, store_id, d FROM items))
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*)::BIGINT AS baskets_together,
       ha.n::BIGINT AS baskets_a, hb.n::BIGINT AS baskets_b,
       count(*)::DOUBLE * (SELECT n FROM everything) / (ha.n::DOUBLE * hb.n) AS lift
FROM items a JOIN items b ON a.customer_id = b.customer_id AND a.store_id = b.store_id AND a.d = b.d AND a.product_id < b.product_id
JOIN holding ha ON ha.product_id = a.product_id JOIN holding hb ON hb.product_id = b.product_id
GROUP BY a.product_id, b.product_id, ha.n, hb.n"""

SALES_ANOMALIES_SQL = f"""
WITH daily AS (
  SELECT store_id, {_ISO_DATE} AS d, sum(quantity_sold) AS units
  FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at) AS rn FROM sale_txns)
  WHERE rn = 1 AND store_id IS NOT NULL AND {_ISO_DATE} IS NOT NULL GROUP BY ALL
), days AS (SELECT unnest(generate_series((SELECT min(d) FROM daily), (SELECT max(d) FROM daily), INTERVAL 1 DAY))::DATE AS d),
filled AS (
  SELECT s.store_id, days.d, coalesce(daily.units, 0)::HUGEINT AS u
  FROM (SELECT DISTINCT store_id FROM daily) s CROSS JOIN days LEFT JOIN daily ON daily.store_id = s.store_id AND daily.d = days.d
), judged AS (
  SELECT a.store_id, a.d, a.u, sum(b.u) AS s, sum(b.u * b.u) AS q
  FROM filled a JOIN filled b ON b.store_id = a.store_id AND a.d - b.d IN (7, 14, 21, 28, 35, 42, 49, 56)
  GROUP BY ALL HAVING count(*) = 8
)
SELECT store_id, d AS sale_date, u::BIGINT AS units, s::DOUBLE / 8 AS expected, sqrt((8 * q - s * s)::DOUBLE / 56) AS spread,
       CASE WHEN 8 * u > s THEN 'high' ELSE 'low' END AS kind
FROM judged WHERE 7 * (8 * u - s) * (8 * u - s) > 72 * (8 * q - s * s)"""
