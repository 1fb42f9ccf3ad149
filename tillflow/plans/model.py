"""The retail data model built lazily from the four raw feeds.

``RetailModel`` wires the operators into the layered model (staging,
intermediate, marts, forecasts) without running anything: each property is a
lazy DataFrame, so a query built from it is one plan that Catalyst optimises
end to end (pruning the columns and pushing the filters it needs into the
scans).
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tillflow.operators import demand, forecast, marts, pricing, staging
from tillflow.session import materialize
from tillflow.sources.tables import RetailTables

DEFAULT_AS_OF = dt.date(2024, 12, 31)


class RetailModel:
    """Lazy star schema over a set of raw feeds."""

    def __init__(self, raw: RetailTables):
        self.raw = raw

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "RetailModel":
        return cls(RetailTables.from_folder(spark, folder))

    # staging
    @cached_property
    def stg_sales(self) -> DataFrame:
        return staging.stage_sales(self.raw.sale_txns)

    @cached_property
    def stg_products(self) -> DataFrame:
        return staging.stage_products(self.raw.product_catalog)

    @cached_property
    def stg_inventory(self) -> DataFrame:
        return staging.stage_inventory(self.raw.stock_counts)

    @cached_property
    def stg_supplier(self) -> DataFrame:
        return staging.stage_suppliers(self.raw.supplier_list)

    # intermediate and marts
    @cached_property
    def int_daily_product_sales(self) -> DataFrame:
        return marts.daily_product_store_sales(self.stg_sales)

    @cached_property
    def int_product_details(self) -> DataFrame:
        return marts.product_details(self.stg_products, self.stg_supplier)

    @cached_property
    def dim_products(self) -> DataFrame:
        return marts.product_dimension(self.int_product_details)

    @cached_property
    def fct_sales(self) -> DataFrame:
        return marts.sales_fact(self.stg_sales, self.dim_products)

    @cached_property
    def agg_daily_inventory_summary(self) -> DataFrame:
        return marts.inventory_summary(self.stg_inventory, self.dim_products)

    # demand
    @cached_property
    def sales_by_day_and_product(self) -> DataFrame:
        return demand.sales_by_day_and_product(self.stg_sales)

    @cached_property
    def daily_demand(self) -> DataFrame:
        """Daily demand as over the sales fact, aggregated before meeting the dimension."""
        return demand.daily_demand_from_aggregate(self.sales_by_day_and_product, self.dim_products)

    @cached_property
    def demand_profile(self) -> DataFrame:
        """Per-product demand and price figures, read from sales in one pass."""
        return demand.demand_profile(self.sales_by_day_and_product, self.dim_products)

    @cached_property
    def fact_avg_price(self) -> DataFrame:
        """Historical average price as over the sales fact, from the same aggregate."""
        return pricing.avg_price_from_aggregate(self.sales_by_day_and_product)

    @cached_property
    def sold_products(self) -> DataFrame:
        return demand.sold_from_profile(self.demand_profile)

    @cached_property
    def trailing_mean_forecasts(self) -> DataFrame:
        return demand.trailing_forecasts_from_profile(self.demand_profile)

    def stored_daily_demand(self) -> DataFrame:
        """The daily series, written once to the checkpoint folder.

        Jobs that read it several times scan the sales once, and model fits
        start from a written table.
        """
        return materialize(self.daily_demand, "daily-demand")

    def demand_forecasts(self, with_model: bool = False) -> DataFrame:
        """The forecasting job's output; its native and model branches read the stored daily series."""
        return forecast.product_demand_forecasts(self.stored_daily_demand(), with_model=with_model)

    # pricing
    def pricing_signals(self, forecasts: DataFrame | None = None, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
        """Tomorrow's demand and average price per product.

        Without ``forecasts`` the trailing mean is used and everything comes
        from the one-pass demand profile.
        """
        if forecasts is None:
            return pricing.profile_signals(self.demand_profile, as_of)
        return pricing.forecast_signals(forecasts, self.fact_avg_price, as_of)

    def pricing_inputs(
        self, forecasts: DataFrame | None = None, as_of: dt.date = DEFAULT_AS_OF, with_store: bool = False
    ) -> DataFrame:
        return pricing.pricing_inputs(
            self.dim_products,
            self.agg_daily_inventory_summary,
            self.pricing_signals(forecasts, as_of),
            as_of,
            with_store=with_store,
        )

    def price_recommendations(
        self, forecasts: DataFrame | None = None, as_of: dt.date = DEFAULT_AS_OF, with_store: bool = False
    ) -> DataFrame:
        return pricing.recommend_prices(self.pricing_inputs(forecasts, as_of, with_store), as_of, with_store)
