"""Every query with a SQL statement of its result, checked against DuckDB.

Runs on the smallest scale and on the odd tables (NULLs, repeated rows and
repeated keys).
"""

from __future__ import annotations

import pytest
from compare import assert_same_rows, tables_dir

from tillflow.plans import audit, dashboard, feeds, forecasting, pricing, quality, sales, star, stock

CASES = [
    (star.stage_sales, star.STAGED_SALES_SQL),
    (star.stage_products, star.STAGED_PRODUCTS_SQL),
    (star.stage_inventory, star.STAGED_INVENTORY_SQL),
    (star.stage_suppliers, star.STAGED_SUPPLIERS_SQL),
    (star.daily_product_store_sales, star.DAILY_PRODUCT_STORE_SALES_SQL),
    (star.product_dimension, star.PRODUCT_DIMENSION_SQL),
    (star.sales_fact, star.SALES_FACT_SQL),
    (star.inventory_summary, star.INVENTORY_SUMMARY_SQL),
    (forecasting.product_daily_demand, forecasting.PRODUCT_DAILY_DEMAND_SQL),
    (forecasting.sold_products, forecasting.SOLD_PRODUCTS_SQL),
    (forecasting.fill_daily_demand_gaps, forecasting.FILLED_DAILY_DEMAND_SQL),
    (forecasting.forecast_horizon_dates, forecasting.FORECAST_HORIZON_DATES_SQL),
    (forecasting.forecast_trailing_mean, forecasting.TRAILING_MEAN_FORECASTS_SQL),
    (forecasting.forecast_short_series, forecasting.SHORT_SERIES_FORECASTS_SQL),
    (forecasting.demand_forecast_backtest, forecasting.BACKTEST_SQL),
    (forecasting.rolling_7day_product_demand, forecasting.ROLLING_7DAY_DEMAND_SQL),
    (forecasting.weekday_demand_profile, forecasting.WEEKDAY_PROFILE_SQL),
    (pricing.historical_avg_price, pricing.HISTORICAL_AVG_PRICE_SQL),
    (pricing.pricing_inputs, pricing.PRICING_INPUTS_SQL),
    (pricing.price_recommendations, pricing.PRICE_RECOMMENDATIONS_SQL),
    (pricing.pricing_reason_summary, pricing.PRICING_REASON_SUMMARY_SQL),
    (pricing.store_price_recommendations, pricing.STORE_PRICE_RECOMMENDATIONS_SQL),
    (dashboard.sales_preview, dashboard.SALES_PREVIEW_SQL),
    (dashboard.store_stock_vs_demand, dashboard.STORE_STOCK_VS_DEMAND_SQL),
    (dashboard.export_inventory_snapshot, dashboard.INVENTORY_SNAPSHOT_SQL),
    (dashboard.export_pricing_recommendations, dashboard.LATEST_RECOMMENDATIONS_SQL),
    (dashboard.latest_stock_levels, dashboard.LATEST_STOCK_LEVELS_SQL),
    (dashboard.next_day_forecast, dashboard.NEXT_DAY_FORECAST_SQL),
    (dashboard.stock_vs_demand, dashboard.STOCK_VS_DEMAND_SQL),
    (dashboard.top_demand_stock_rows, dashboard.TOP_DEMAND_STOCK_ROWS_SQL),
    (sales.daily_sales_trend, sales.DAILY_SALES_TREND_SQL),
    (sales.category_daily_revenue, sales.CATEGORY_DAILY_REVENUE_SQL),
    (sales.store_monthly_revenue, sales.STORE_MONTHLY_REVENUE_SQL),
    (sales.product_sales_summary, sales.PRODUCT_SALES_SUMMARY_SQL),
    (sales.top_products_per_category, sales.TOP_PRODUCTS_PER_CATEGORY_SQL),
    (sales.supplier_sales_summary, sales.SUPPLIER_SALES_SUMMARY_SQL),
    (sales.customer_purchase_summary, sales.CUSTOMER_PURCHASE_SUMMARY_SQL),
    (sales.monthly_customer_cohorts, sales.MONTHLY_CUSTOMER_COHORTS_SQL),
    (sales.product_margin_report, sales.PRODUCT_MARGIN_REPORT_SQL),
    (sales.abc_product_classification, sales.ABC_CLASSIFICATION_SQL),
    (stock.stock_change_between_counts, stock.STOCK_CHANGES_SQL),
    (stock.stockout_alerts, stock.STOCKOUT_ALERTS_SQL),
    (stock.dead_stock_report, stock.DEAD_STOCK_SQL),
    (stock.stores_missing_latest_count, stock.STORES_MISSING_LATEST_COUNT_SQL),
    (stock.category_stock_position, stock.CATEGORY_STOCK_POSITION_SQL),
    (stock.reorder_suggestions, stock.REORDER_SUGGESTIONS_SQL),
    (stock.days_of_cover, stock.DAYS_OF_COVER_SQL),
    (stock.estimated_stock_on_hand, stock.ESTIMATED_STOCK_SQL),
    (sales.products_bought_together, sales.BOUGHT_TOGETHER_SQL),
    (sales.sales_anomaly_alerts, sales.SALES_ANOMALIES_SQL),
    (pricing.pricing_test_readout, pricing.PRICING_TEST_SQL),
    (pricing.price_elasticity, pricing.PRICE_ELASTICITY_SQL),
    (quality.validate_sales_feed, quality.VALIDATE_SALES_FEED_SQL),
    (quality.dedupe_sales_feed, quality.DEDUPE_SALES_FEED_SQL),
    (quality.catalog_quality_report, quality.CATALOG_QUALITY_REPORT_SQL),
    (quality.orphan_sales_report, quality.ORPHAN_SALES_REPORT_SQL),
    (quality.late_arrival_report, quality.LATE_ARRIVAL_REPORT_SQL),
    (quality.duplicate_feed_report, quality.DUPLICATE_FEED_REPORT_SQL),
    (quality.net_sales_reconciliation, quality.NET_SALES_RECONCILIATION_SQL),
    (feeds.approx_top_products_by_units, feeds.HEAVY_HITTERS_SQL),
    (feeds.upsert_product_dimension, feeds.UPSERTED_DIMENSION_SQL),
    (audit.table_row_audit, audit.TABLE_ROW_AUDIT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_sql(spark, scale, query, sql):
    folder = tables_dir(scale)
    assert_same_rows(query(spark, folder), sql, folder)
