"""The end-to-end batch job: raw CSV feeds to every layer and both exports.

Each layer is written as a table and the next layer reads the stored table,
so lineage is cut at every layer: a lost executor recomputes at most one
layer, and the forecasts (the expensive step) are fitted exactly once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tillflow.operators import dashboard, demand, forecast, marts, pricing, quality, staging
from tillflow.plans.model import DEFAULT_AS_OF
from tillflow.session import materialize
from tillflow.sources.csv_feeds import ingest_feed_folder
from tillflow.sources.exports import INVENTORY_EXPORT, PRICING_EXPORT, export_csv
from tillflow.sources.tables import RAW_TABLES
from tillflow.sources.warehouse import Warehouse

# Every table the job writes, in the order it writes them.
REFRESH_TABLES = [
    ("main", "sale_txns"),
    ("main", "product_catalog"),
    ("main", "stock_counts"),
    ("main", "supplier_list"),
    ("staging", "stg_sales"),
    ("staging", "stg_products"),
    ("staging", "stg_inventory"),
    ("staging", "stg_supplier"),
    ("intermediate", "int_daily_product_sales"),
    ("intermediate", "int_product_details"),
    ("marts", "dim_products"),
    ("marts", "fct_sales"),
    ("marts", "agg_daily_inventory_summary"),
    ("forecasts", "product_demand_forecasts"),
    ("recommendations", "product_pricing_recommendations"),
]

REPORT_SCHEMA = "layer string, table_name string, row_count long"


class FeedLoadError(RuntimeError):
    """A required raw feed could not be loaded."""


def run_full_refresh(
    spark: SparkSession,
    raw_dir: str,
    warehouse_root: str,
    export_dir: str,
    as_of: dt.date = DEFAULT_AS_OF,
    run_ts: dt.datetime | None = None,
) -> DataFrame:
    """Run the whole batch job and return the row count of every written table."""
    run_ts = run_ts or dt.datetime.now(dt.timezone.utc)
    wh = Warehouse(spark, warehouse_root)

    loaded = ingest_feed_folder(spark, raw_dir, wh, "main")
    failed = {r["table_name"]: r["error"] for r in loaded.where("error IS NOT NULL").collect()}
    missing = [t for t in RAW_TABLES if t in failed or not wh.exists("main", t)]
    if missing:
        raise FeedLoadError(f"raw feeds not loaded: {', '.join(missing)}; errors: {failed}")

    wh.replace_table(staging.stage_sales(wh.read("main", "sale_txns")), "staging", "stg_sales")
    wh.replace_table(staging.stage_products(wh.read("main", "product_catalog")), "staging", "stg_products")
    wh.replace_table(staging.stage_inventory(wh.read("main", "stock_counts")), "staging", "stg_inventory")
    wh.replace_table(staging.stage_suppliers(wh.read("main", "supplier_list")), "staging", "stg_supplier")
    stg_sales = wh.read("staging", "stg_sales")

    wh.replace_table(marts.daily_product_store_sales(stg_sales), "intermediate", "int_daily_product_sales")
    wh.replace_table(
        marts.product_details(wh.read("staging", "stg_products"), wh.read("staging", "stg_supplier")),
        "intermediate",
        "int_product_details",
    )
    wh.replace_table(
        marts.product_dimension(wh.read("intermediate", "int_product_details")), "marts", "dim_products"
    )
    dim = wh.read("marts", "dim_products")
    # Date-partitioned marts: date filters (such as the latest snapshot) read
    # only the partitions they need.
    wh.replace_table(marts.sales_fact(stg_sales, dim), "marts", "fct_sales", partition_by=["sale_date"])
    wh.replace_table(
        marts.inventory_summary(wh.read("staging", "stg_inventory"), dim),
        "marts",
        "agg_daily_inventory_summary",
        partition_by=["inventory_date"],
    )
    fct = wh.read("marts", "fct_sales").select(*marts.FACT_COLUMNS)
    summary = wh.read("marts", "agg_daily_inventory_summary").select(*marts.INVENTORY_SUMMARY_COLUMNS)

    quality.check_reconciliation(
        quality.net_sales_reconciliation(
            wh.read("main", "sale_txns"), stg_sales, wh.read("intermediate", "int_daily_product_sales"), fct
        )
    )

    daily = materialize(demand.product_daily_demand(fct), "refresh-daily-demand")
    forecasts = forecast.product_demand_forecasts(daily)
    wh.replace_table(forecasts, "forecasts", "product_demand_forecasts", keep_if_empty=True)
    stored_forecasts = wh.read("forecasts", "product_demand_forecasts")

    signals = pricing.forecast_signals(stored_forecasts, pricing.historical_avg_price(fct), as_of)
    inputs = pricing.pricing_inputs(dim, summary, signals, as_of)
    wh.replace_table(
        pricing.recommend_prices(inputs, as_of),
        "recommendations",
        "product_pricing_recommendations",
        keep_if_empty=True,
    )
    recs = wh.read("recommendations", "product_pricing_recommendations")

    export_csv(dashboard.latest_inventory_snapshot(summary), export_dir, INVENTORY_EXPORT, run_ts)
    export_csv(dashboard.latest_recommendations(recs), export_dir, PRICING_EXPORT, run_ts)

    counts = [(layer, name, wh.read(layer, name).count()) for layer, name in REFRESH_TABLES]
    return spark.createDataFrame(counts, REPORT_SCHEMA)
