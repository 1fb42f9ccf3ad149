"""Feed hygiene queries: validation, deduplication and quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillflow.operators import marts, quality, staging
from tillflow.plans.model import RetailModel
from tillflow.plans.store import feed_warehouse, stored
from tillflow.plans.sql_parts import (
    DIM_PRODUCTS,
    FCT_SALES,
    STG_SALES,
    UTC_DATE_OF_INGEST,
    exact_sum,
    iso,
    with_ctes,
)
from tillflow.session import materialize
from tillflow.sources.warehouse import Warehouse


def validate_sales_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows that break a sales rule, with the first rule each breaks."""
    raw = RetailModel.from_folder(spark, tables_dir).raw
    warehouse = feed_warehouse(spark, tables_dir)
    run_feed_validation(raw.sale_txns, raw.product_catalog, warehouse)
    return warehouse.read("staging", "sales_quarantine").select("transaction_id", "ingested_at", "reason")


def run_feed_validation(
    sale_txns: DataFrame, product_catalog: DataFrame, warehouse: Warehouse
) -> dict[str, int]:
    """Split the feed: breaking rows (with their reason) to quarantine, the rest to staging.

    Writes ``staging.sales_quarantine`` (every feed column plus ``reason``)
    and ``staging.stg_sales`` (passing rows, staged), each fully replaced, and
    returns their row counts.
    """
    classified = staging.classify_sales(sale_txns, product_catalog)
    warehouse.replace_table(staging.quarantined_sales(classified), "staging", "sales_quarantine")
    warehouse.replace_table(staging.passing_sales(classified), "staging", "stg_sales")
    return {
        "sales_quarantine": warehouse.read("staging", "sales_quarantine").count(),
        "stg_sales": warehouse.read("staging", "stg_sales").count(),
    }


def dedupe_sales_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per transaction: its earliest-arriving record."""
    return staging.dedupe_sales(RetailModel.from_folder(spark, tables_dir).raw.sale_txns)


def catalog_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog records that need attention, with every issue each has."""
    raw = RetailModel.from_folder(spark, tables_dir).raw
    return quality.catalog_quality_report(raw.product_catalog, raw.supplier_list)


def orphan_sales_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products sold but unknown to the catalog, with their volume."""
    raw = RetailModel.from_folder(spark, tables_dir).raw
    return quality.orphan_sales_report(raw.sale_txns, raw.product_catalog)


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each business day's sales arrived late, and how late."""
    return quality.late_arrival_report(RetailModel.from_folder(spark, tables_dir).raw.sale_txns)


def duplicate_feed_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions received more than once, exact copies or re-sent."""
    return quality.duplicate_feed_report(RetailModel.from_folder(spark, tables_dir).raw.sale_txns)


def net_sales_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units and net sales per stored layer; fails when staging or daily totals don't match the feed."""
    m = RetailModel.from_folder(spark, tables_dir)
    staged = stored(tables_dir, m.stg_sales, ("staging", "stg_sales"))
    daily = stored(tables_dir, marts.daily_product_store_sales(staged), ("intermediate", "int_daily_product_sales"))
    fact = stored(tables_dir, marts.sales_fact(staged, m.dim_products), ("marts", "fct_sales"))
    report = quality.net_sales_reconciliation(m.raw.sale_txns, staged, daily, fact)
    return quality.check_reconciliation(materialize(report, "reconciliation"))


_ISO_SALE = iso("sale_date")

VALIDATE_SALES_FEED_SQL = f"""
WITH known AS (SELECT DISTINCT product_id FROM product_catalog WHERE product_id IS NOT NULL)
SELECT transaction_id, ingested_at, reason FROM (
  SELECT s.transaction_id, s.ingested_at,
    CASE
      WHEN s.product_id IS NULL THEN 'missing_product'
      WHEN s.store_id IS NULL THEN 'missing_store'
      WHEN {_ISO_SALE.replace('sale_date', 's.sale_date')} IS NULL THEN 'bad_sale_date'
      WHEN s.price_per_unit IS NULL OR s.price_per_unit <= 0 THEN 'bad_price'
      WHEN s.discount_applied IS NULL OR s.discount_applied < 0 OR s.discount_applied >= 1 THEN 'bad_discount'
      WHEN k.product_id IS NULL THEN 'unknown_product'
    END AS reason
  FROM sale_txns s LEFT JOIN known k ON s.product_id = k.product_id
) WHERE reason IS NOT NULL"""

DEDUPE_SALES_FEED_SQL = """
SELECT transaction_id, product_id, customer_id, sale_date, quantity_sold, price_per_unit,
       discount_applied, store_id, ingested_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at) AS rn FROM sale_txns
) WHERE rn = 1"""

CATALOG_QUALITY_REPORT_SQL = """
WITH rec AS (
  SELECT product_id, product_name, category, brand, cost_price, weight_kg, dimensions_cm, supplier_id,
         count(*)::BIGINT AS rows
  FROM product_catalog
  GROUP BY ALL
),
ids AS (SELECT product_id, count(*) AS n FROM product_catalog GROUP BY product_id),
sup AS (SELECT DISTINCT supplier_id FROM supplier_list),
flagged AS (
  SELECT r.product_id, r.rows, concat_ws(';',
    CASE WHEN i.n > 1 THEN 'repeated_id' END,
    CASE WHEN r.cost_price IS NULL THEN 'missing_cost' END,
    CASE WHEN r.cost_price <= 0 THEN 'bad_cost' END,
    CASE WHEN r.category IS NULL THEN 'missing_category' END,
    CASE WHEN r.category IS NOT NULL AND r.category NOT IN
      ('Electronics', 'Home Goods', 'Apparel', 'Books', 'Groceries') THEN 'nonstandard_category' END,
    CASE WHEN r.supplier_id IS NULL THEN 'missing_supplier' END,
    CASE WHEN r.supplier_id IS NOT NULL AND s.supplier_id IS NULL THEN 'unknown_supplier' END,
    CASE WHEN r.dimensions_cm IS NOT NULL AND NOT regexp_full_match(r.dimensions_cm,
      '0*[1-9][0-9]*x0*[1-9][0-9]*x0*[1-9][0-9]*') THEN 'bad_dimensions' END
  ) AS issues
  FROM rec r LEFT JOIN ids i ON r.product_id IS NOT DISTINCT FROM i.product_id
  LEFT JOIN sup s ON r.supplier_id = s.supplier_id
)
SELECT product_id, issues, rows FROM flagged WHERE issues <> ''"""

ORPHAN_SALES_REPORT_SQL = """
SELECT s.product_id, count(*)::BIGINT AS rows, sum(s.quantity_sold)::BIGINT AS units,
       min(s.ingested_at) AS first_seen
FROM sale_txns s
WHERE s.product_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM product_catalog p WHERE p.product_id = s.product_id)
GROUP BY s.product_id"""

LATE_ARRIVAL_REPORT_SQL = f"""
WITH l AS (
  SELECT {_ISO_SALE} AS sale_date, quantity_sold,
         ({UTC_DATE_OF_INGEST} - {_ISO_SALE}) AS lag_days
  FROM sale_txns WHERE {_ISO_SALE} IS NOT NULL
)
SELECT sale_date, count(*)::BIGINT AS rows, count(*) FILTER (WHERE lag_days > 1)::BIGINT AS late_rows,
       max(lag_days)::INT AS max_lag_days,
       coalesce(sum(quantity_sold) FILTER (WHERE lag_days > 1), 0)::BIGINT AS late_units
FROM l GROUP BY sale_date"""

DUPLICATE_FEED_REPORT_SQL = """
SELECT transaction_id, count(*)::BIGINT AS copies, count(DISTINCT ingested_at)::BIGINT AS arrivals,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at,
       CASE WHEN count(DISTINCT ingested_at) = 1 THEN 'exact' ELSE 'resent' END AS kind
FROM sale_txns GROUP BY transaction_id HAVING count(*) >= 2"""

_NET = exact_sum("net_sales_amount")

NET_SALES_RECONCILIATION_SQL = with_ctes(STG_SALES, DIM_PRODUCTS, FCT_SALES) + f""",
daily AS (
  SELECT sum(quantity_sold) AS q, {_NET} AS n FROM stg_sales GROUP BY sale_date, product_id, store_id
),
layers AS (
  SELECT 'feed' AS layer, count(*)::BIGINT AS rows, sum(quantity_sold)::BIGINT AS units, {_NET} AS net_sales
  FROM stg_sales
  UNION ALL
  SELECT 'staging', count(*)::BIGINT, sum(quantity_sold)::BIGINT, {_NET} FROM stg_sales
  UNION ALL
  SELECT 'daily', count(*)::BIGINT, sum(q)::BIGINT, {exact_sum('n')} FROM daily
  UNION ALL
  SELECT 'fact', count(*)::BIGINT, sum(quantity_sold)::BIGINT, {_NET} FROM fct_sales
)
SELECT l.layer, l.rows, l.units, l.net_sales,
       coalesce(l.units IS NOT DISTINCT FROM f.units
                AND ((l.net_sales IS NULL AND f.net_sales IS NULL)
                     OR abs(l.net_sales - f.net_sales) <= 1e-9 * greatest(abs(f.net_sales), 1.0)), false)
         AS matches_feed
FROM layers l, (SELECT units, net_sales FROM layers WHERE layer = 'feed') f"""
