"""Demand-series and forecasting queries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.operators import demand, forecast, global_model
from tillflow.plans.model import RetailModel
from tillflow.plans.store import stored
from tillflow.plans.sql_parts import DEMAND_CTES, TRAILING_CTES
from tillflow.session import materialize

BACKTEST_CUTOFF = dt.date(2024, 12, 1)


def product_daily_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chain-wide units per product and day: the input series of forecasting."""
    return RetailModel.from_folder(spark, tables_dir).daily_demand


def sold_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products with demand history, their span and forecasting route."""
    return RetailModel.from_folder(spark, tables_dir).sold_products


def fill_daily_demand_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete daily series per product, zero on days without sales."""
    return demand.fill_daily_gaps(RetailModel.from_folder(spark, tables_dir).daily_demand)


def forecast_horizon_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 30 dates each sold product is forecast for, after its own last sale."""
    return demand.forecast_horizon(RetailModel.from_folder(spark, tables_dir).sold_products)


def forecast_trailing_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat 30-day forecast per sold product from the mean of its last seven days."""
    return RetailModel.from_folder(spark, tables_dir).trailing_mean_forecasts


def forecast_short_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing-mean forecasts of products with under 60 days of history."""
    profile = RetailModel.from_folder(spark, tables_dir).demand_profile
    return demand.trailing_forecasts_from_profile(profile, route="short")


def forecast_seasonal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trend plus yearly and weekly seasonal forecast per long-history product."""
    return forecast.forecast_seasonal(RetailModel.from_folder(spark, tables_dir).stored_daily_demand())


def forecast_arima(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ARIMA(1,1,1) forecast per sold product on its zero-filled daily demand."""
    return forecast.forecast_arima(RetailModel.from_folder(spark, tables_dir).stored_daily_demand())


def product_demand_forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The forecasting job's output: 30 forecasts per sold product, by route and fallback."""
    forecasts = RetailModel.from_folder(spark, tables_dir).demand_forecasts()
    return stored(tables_dir, forecasts, ("forecasts", "product_demand_forecasts"))


def forecast_global_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected daily units after 2024-12-01, by one model trained on all products' history up to that day."""
    daily = RetailModel.from_folder(spark, tables_dir).daily_demand
    history = materialize(daily.where(F.col("sale_date") <= F.lit(BACKTEST_CUTOFF)), "demand-history")
    return stored(tables_dir, global_model.forecast_global_model(history, BACKTEST_CUTOFF), ("forecasts", "global_demand_forecasts"))


def forecast_model_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many products each forecasting model served, with their forecast volume.

    Fallbacks from the seasonal model to ARIMA or zeros are counted here
    instead of being lost in executor logs.
    """
    forecasts = RetailModel.from_folder(spark, tables_dir).demand_forecasts(with_model=True)
    return forecast.model_mix(forecasts)


def demand_forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy of the trailing mean over the 30 days after 2024-12-01, per product."""
    return demand.demand_backtest(
        RetailModel.from_folder(spark, tables_dir).daily_demand, BACKTEST_CUTOFF
    )


def forecast_accuracy_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product and model, the error over the 30 days after 2024-12-01 of a forecast
    made from the history up to that day."""
    daily = RetailModel.from_folder(spark, tables_dir).stored_daily_demand()
    return forecast.forecast_accuracy_by_model(daily, BACKTEST_CUTOFF)


def rolling_7day_product_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven-day moving total and average per product and day of its span."""
    return demand.rolling_demand(demand.fill_daily_gaps(RetailModel.from_folder(spark, tables_dir).daily_demand))


def weekday_demand_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each category's units by day of the week."""
    m = RetailModel.from_folder(spark, tables_dir)
    return demand.weekday_demand_profile(m.sales_by_day_and_product, m.dim_products)


PRODUCT_DAILY_DEMAND_SQL = DEMAND_CTES + " SELECT * FROM daily_demand"

SOLD_PRODUCTS_SQL = DEMAND_CTES + """
SELECT product_id, first_sale_date, last_sale_date, span_days, history_days,
       CASE WHEN span_days < 60 THEN 'short' ELSE 'model' END AS route
FROM sold"""

FILLED_DAILY_DEMAND_SQL = DEMAND_CTES + """,
days AS (
  SELECT product_id, unnest(generate_series(first_sale_date, last_sale_date, INTERVAL 1 DAY))::DATE AS sale_date
  FROM sold
)
SELECT d.product_id, d.sale_date, coalesce(x.total_quantity_sold, 0)::BIGINT AS quantity
FROM days d LEFT JOIN daily_demand x ON x.product_id = d.product_id AND x.sale_date = d.sale_date"""

FORECAST_HORIZON_DATES_SQL = DEMAND_CTES + """
SELECT product_id, (last_sale_date + h::INTEGER)::DATE AS forecast_date FROM sold, range(1, 31) r(h)"""

TRAILING_MEAN_FORECASTS_SQL = TRAILING_CTES + " SELECT * FROM trailing_forecasts"

SHORT_SERIES_FORECASTS_SQL = TRAILING_CTES + """
SELECT f.* FROM trailing_forecasts f JOIN sold s USING (product_id) WHERE s.span_days < 60"""

BACKTEST_SQL = DEMAND_CTES + """,
hist AS (SELECT * FROM daily_demand WHERE sale_date <= DATE '2024-12-01'),
hs AS (
  SELECT product_id, max(sale_date) AS l, (max(sale_date) - min(sale_date) + 1) AS span
  FROM hist GROUP BY product_id
),
lvl AS (
  SELECT hs.product_id, hs.l,
         greatest(round_even(coalesce(sum(h.total_quantity_sold), 0)::DOUBLE / least(7, hs.span), 0), 0)::BIGINT AS f
  FROM hs LEFT JOIN hist h ON h.product_id = hs.product_id AND h.sale_date > hs.l - 7
  GROUP BY hs.product_id, hs.l, hs.span
),
days AS (SELECT product_id, l, f, (DATE '2024-12-01' + k::INTEGER)::DATE AS d FROM lvl, range(1, 31) r(k))
SELECT days.product_id, l AS last_history_date, f AS forecast,
       sum(coalesce(dd.total_quantity_sold, 0))::BIGINT AS actual_units,
       avg(abs(f - coalesce(dd.total_quantity_sold, 0)))::DOUBLE AS mae,
       avg(f - coalesce(dd.total_quantity_sold, 0))::DOUBLE AS bias
FROM days LEFT JOIN daily_demand dd ON dd.product_id = days.product_id AND dd.sale_date = days.d
GROUP BY days.product_id, l, f"""

ROLLING_7DAY_DEMAND_SQL = FILLED_DAILY_DEMAND_SQL.replace(
    "SELECT d.product_id, d.sale_date, coalesce(x.total_quantity_sold, 0)::BIGINT AS quantity\n"
    "FROM days d LEFT JOIN daily_demand x ON x.product_id = d.product_id AND x.sale_date = d.sale_date",
    """, filled AS (
  SELECT d.product_id, d.sale_date, coalesce(x.total_quantity_sold, 0)::BIGINT AS quantity
  FROM days d LEFT JOIN daily_demand x ON x.product_id = d.product_id AND x.sale_date = d.sale_date
)
SELECT a.product_id, a.sale_date, sum(b.quantity)::BIGINT AS units_7d,
       sum(b.quantity)::DOUBLE / count(*) AS avg_7d
FROM filled a JOIN filled b ON a.product_id = b.product_id
  AND b.sale_date BETWEEN a.sale_date - 6 AND a.sale_date
GROUP BY a.product_id, a.sale_date""",
)

WEEKDAY_PROFILE_SQL = DEMAND_CTES + """,
w AS (
  SELECT category, isodow(sale_date)::INT AS weekday, sum(quantity_sold)::BIGINT AS units
  FROM fct_sales WHERE sale_date IS NOT NULL GROUP BY category, isodow(sale_date)
)
SELECT category, weekday, units,
       CASE WHEN sum(units) OVER (PARTITION BY category) <> 0
            THEN units::DOUBLE / sum(units) OVER (PARTITION BY category) END AS share
FROM w"""
