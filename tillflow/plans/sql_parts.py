"""Shared DuckDB SQL fragments for the SQL statements of the query results.

Each query module carries SQL that states, independently of the Spark code,
what the query returns over the raw tables registered as views under their
own names. These fragments define the staged tables and the marts once, as
common table expressions, so every statement reads the same definitions.
"""

# ISO `YYYY-MM-DD` text to a date, NULL for anything else.
ISO_DATE = (
    "CASE WHEN regexp_full_match({0}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
    "THEN try_strptime({0}, '%Y-%m-%d')::DATE END"
)


def iso(col: str) -> str:
    return ISO_DATE.format(col)


def exact_sum(expr: str, scale: int = 4) -> str:
    """Order-independent sum of decimal-valued doubles (mirrors the Spark helper)."""
    f = 10**scale
    return f"(sum(round(({expr}) * {f})::BIGINT)::DOUBLE / {f}.0)"


UTC_DATE_OF_INGEST = "(timezone('UTC', ingested_at))::DATE"

STG_SALES = f"""
stg_sales AS (
  SELECT transaction_id, product_id, customer_id,
         {iso('sale_date')} AS sale_date,
         quantity_sold, price_per_unit, discount_applied, store_id,
         quantity_sold::DOUBLE * price_per_unit * (1 - discount_applied) AS net_sales_amount
  FROM sale_txns
)"""

STG_INVENTORY = f"""
stg_inventory AS (
  SELECT product_id, store_id, current_stock_level, {iso('last_updated')} AS inventory_date
  FROM stock_counts
)"""

DIM_PRODUCTS = """
dim_products AS (
  SELECT p.product_id, p.product_name, p.category, p.brand, p.cost_price,
         s.supplier_name, s.lead_time_days
  FROM product_catalog p LEFT JOIN supplier_list s ON p.supplier_id = s.supplier_id
)"""

FCT_SALES = """
fct_sales AS (
  SELECT s.sale_date, s.transaction_id, s.product_id, s.customer_id, s.store_id,
         s.quantity_sold, s.price_per_unit, s.discount_applied, s.net_sales_amount,
         d.category, d.brand, d.cost_price, d.supplier_name
  FROM stg_sales s LEFT JOIN dim_products d ON s.product_id = d.product_id
)"""

INVENTORY_SUMMARY = """
inventory_summary AS (
  SELECT i.inventory_date, i.store_id, i.product_id, i.current_stock_level,
         d.product_name, d.category, d.brand, d.cost_price, d.supplier_name, d.lead_time_days
  FROM stg_inventory i LEFT JOIN dim_products d ON i.product_id = d.product_id
)"""

DAILY_DEMAND = """
daily_demand AS (
  SELECT sale_date, product_id, sum(quantity_sold)::BIGINT AS total_quantity_sold
  FROM fct_sales WHERE sale_date IS NOT NULL AND product_id IS NOT NULL
  GROUP BY sale_date, product_id
)"""

SOLD_PRODUCTS = """
sold AS (
  SELECT product_id, min(sale_date) AS first_sale_date, max(sale_date) AS last_sale_date,
         (max(sale_date) - min(sale_date) + 1)::BIGINT AS span_days,
         count(*)::BIGINT AS history_days
  FROM daily_demand GROUP BY product_id
)"""

TRAILING_MEAN = """
trail_level AS (
  SELECT s.product_id, s.last_sale_date, s.span_days,
         greatest(round_even(coalesce(sum(d.total_quantity_sold), 0)::DOUBLE
                             / least(7, s.span_days), 0), 0)::BIGINT AS predicted_quantity
  FROM sold s LEFT JOIN daily_demand d
    ON d.product_id = s.product_id AND d.sale_date > s.last_sale_date - 7
  GROUP BY s.product_id, s.last_sale_date, s.span_days
),
trailing_forecasts AS (
  SELECT product_id, (last_sale_date + h::INTEGER)::DATE AS forecast_date, predicted_quantity
  FROM trail_level, range(1, 31) r(h)
)"""


def with_ctes(*parts: str) -> str:
    return "WITH " + ",".join(parts)


SALES_FACT_CTES = with_ctes(STG_SALES, DIM_PRODUCTS, FCT_SALES)
DEMAND_CTES = with_ctes(STG_SALES, DIM_PRODUCTS, FCT_SALES, DAILY_DEMAND, SOLD_PRODUCTS)
TRAILING_CTES = with_ctes(
    STG_SALES, DIM_PRODUCTS, FCT_SALES, DAILY_DEMAND, SOLD_PRODUCTS, TRAILING_MEAN
)
