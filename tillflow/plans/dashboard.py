"""Dashboard views and the rows of the customer exports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.operators import dashboard
from tillflow.plans.model import RetailModel
from tillflow.plans.pricing import PRICING_CTES, price_recommendations
from tillflow.plans.sql_parts import (
    DIM_PRODUCTS,
    SALES_FACT_CTES,
    INVENTORY_SUMMARY,
    STG_INVENTORY,
    TRAILING_CTES,
    with_ctes,
)
from tillflow.plans.store import feed_warehouse
from tillflow.session import materialize
from tillflow.sources.exports import INVENTORY_EXPORT, PRICING_EXPORT, export_csv


def _exported(tables_dir: str, rows: DataFrame, name: str) -> DataFrame:
    """Write rows to a dated CSV export beside the warehouse's layers and return them; without rows none is written."""
    rows = materialize(rows, name)
    export_dir = f"{feed_warehouse(rows.sparkSession, tables_dir).root}-exports"
    export_csv(rows, export_dir, name, dt.datetime.now(dt.timezone.utc))
    return rows


def export_inventory_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the inventory export: the summary on the chain's latest count date."""
    m = RetailModel.from_folder(spark, tables_dir)
    return _exported(tables_dir, dashboard.latest_inventory_snapshot(m.agg_daily_inventory_summary), INVENTORY_EXPORT)


def export_pricing_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the pricing export: recommendations of the latest date."""
    return _exported(tables_dir, dashboard.latest_recommendations(price_recommendations(spark, tables_dir)), PRICING_EXPORT)


def latest_stock_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product and stock level of every row in the latest inventory snapshot."""
    m = RetailModel.from_folder(spark, tables_dir)
    return dashboard.latest_stock_levels(m.agg_daily_inventory_summary)


def next_day_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product's trailing-mean forecast for the day after the chain's last sale."""
    m = RetailModel.from_folder(spark, tables_dir)
    return dashboard.next_day_forecast(m.trailing_mean_forecasts, m.stg_sales)


def stock_vs_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each latest stock row beside its product's next-day forecast."""
    m = RetailModel.from_folder(spark, tables_dir)
    return dashboard.stock_vs_demand(
        dashboard.latest_stock_levels(m.agg_daily_inventory_summary),
        dashboard.next_day_forecast(m.trailing_mean_forecasts, m.stg_sales),
    )


def store_stock_vs_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each latest stock row with its store, beside its product's next-day forecast.

    The dashboard view keeps the store, so one product's rows in several
    stores (and listings) can be told apart.
    """
    m = RetailModel.from_folder(spark, tables_dir)
    latest = dashboard.latest_inventory_snapshot(m.agg_daily_inventory_summary).select(
        "store_id", "product_id", "current_stock_level"
    )
    return dashboard.stock_vs_demand(
        latest, dashboard.next_day_forecast(m.trailing_mean_forecasts, m.stg_sales)
    ).select("store_id", "product_id", "current_stock_level", "predicted_quantity")


def top_demand_stock_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 latest stock rows with the highest next-day forecast."""
    return dashboard.top_demand_rows(stock_vs_demand(spark, tables_dir))


SALES_PREVIEW_ROWS = 10


def sales_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dashboard's sales preview: the ten most recent sales fact rows.

    Rows are taken in a total order (latest date first, then every column),
    so the preview is the same on every run; the limit runs as a distributed
    top-k.
    """
    fct = RetailModel.from_folder(spark, tables_dir).fct_sales
    order = [F.col("sale_date").desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in fct.columns[1:]]
    return dashboard.table_preview(fct, order, SALES_PREVIEW_ROWS)


_SNAPSHOT = with_ctes(STG_INVENTORY, DIM_PRODUCTS, INVENTORY_SUMMARY) + """,
snapshot AS (
  SELECT * FROM inventory_summary
  WHERE inventory_date = (SELECT max(inventory_date) FROM inventory_summary)
)"""

INVENTORY_SNAPSHOT_SQL = _SNAPSHOT + " SELECT * FROM snapshot"

LATEST_STOCK_LEVELS_SQL = _SNAPSHOT + " SELECT product_id, current_stock_level FROM snapshot"

LATEST_RECOMMENDATIONS_SQL = PRICING_CTES + """
SELECT * FROM recs WHERE recommendation_date = (SELECT max(recommendation_date) FROM recs)"""

_NEXT_DAY = TRAILING_CTES + """,
next_day AS (
  SELECT product_id, predicted_quantity FROM trailing_forecasts
  WHERE forecast_date = (SELECT max(sale_date) FROM fct_sales) + 1
)"""

NEXT_DAY_FORECAST_SQL = _NEXT_DAY + " SELECT * FROM next_day"

_STOCK_VS_DEMAND = (
    _NEXT_DAY
    + ","
    + STG_INVENTORY
    + ","
    + INVENTORY_SUMMARY
    + """,
snapshot AS (
  SELECT * FROM inventory_summary
  WHERE inventory_date = (SELECT max(inventory_date) FROM inventory_summary)
),
svd AS (
  SELECT s.product_id, s.current_stock_level, coalesce(n.predicted_quantity, 0)::BIGINT AS predicted_quantity
  FROM snapshot s LEFT JOIN next_day n ON s.product_id = n.product_id
)"""
)

STOCK_VS_DEMAND_SQL = _STOCK_VS_DEMAND + " SELECT * FROM svd"

STORE_STOCK_VS_DEMAND_SQL = _STOCK_VS_DEMAND + """
SELECT s.store_id, s.product_id, s.current_stock_level, coalesce(n.predicted_quantity, 0)::BIGINT AS predicted_quantity
FROM snapshot s LEFT JOIN next_day n ON s.product_id = n.product_id"""

TOP_DEMAND_STOCK_ROWS_SQL = _STOCK_VS_DEMAND + """
SELECT (row_number() OVER (ORDER BY predicted_quantity DESC, product_id, current_stock_level NULLS LAST))::INT
         AS rank, product_id, current_stock_level, predicted_quantity
FROM svd ORDER BY rank LIMIT 20"""

SALES_PREVIEW_SQL = SALES_FACT_CTES + """
SELECT * FROM fct_sales
ORDER BY sale_date DESC NULLS LAST, transaction_id NULLS LAST, product_id NULLS LAST,
  customer_id NULLS LAST, store_id NULLS LAST, quantity_sold NULLS LAST, price_per_unit NULLS LAST,
  discount_applied NULLS LAST, net_sales_amount NULLS LAST, category NULLS LAST, brand NULLS LAST,
  cost_price NULLS LAST, supplier_name NULLS LAST
LIMIT 10"""
