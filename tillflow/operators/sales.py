"""Sales reports over the staged sales and the sales fact.

Aggregations use partial (map-side) aggregation, so a product or store with
a large share of the rows is collapsed before the shuffle. Money is summed
exactly (see ``exact_sum``) so reports do not change with partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions import MONEY_SCALE, exact_sum, from_units, money_units, month_start
from tillflow.operators.running import running_total

TOP_PER_CATEGORY = 10
ABC_A_SHARE = 0.80
ABC_B_SHARE = 0.95


def category_daily_revenue(fct_sales: DataFrame) -> DataFrame:
    """Units, net sales and distinct transactions per category (as stored) and day."""
    return (
        fct_sales.where(F.col("sale_date").isNotNull())
        .groupBy("category", "sale_date")
        .agg(
            F.sum("quantity_sold").cast("long").alias("units"),
            exact_sum("net_sales_amount").alias("net_sales"),
            F.countDistinct("transaction_id").alias("transactions"),
        )
    )


def store_monthly_revenue(stg_sales: DataFrame) -> DataFrame:
    """Net sales and units per store and month, with the store's share of the month."""
    per_store = (
        stg_sales.where(F.col("sale_date").isNotNull())
        .groupBy("store_id", month_start("sale_date").alias("month"))
        .agg(
            F.coalesce(exact_sum("net_sales_amount"), F.lit(0.0)).alias("net_sales"),
            F.sum("quantity_sold").cast("long").alias("units"),
        )
    )
    # One row per store and month: a month's group is as large as the number
    # of stores, never the number of sales.
    month_total = F.sum("net_sales").over(Window.partitionBy("month"))
    return per_store.select(
        "store_id",
        "month",
        "net_sales",
        "units",
        F.when(month_total != 0, F.col("net_sales") / month_total).alias("share"),
    )


def product_sales_summary(stg_sales: DataFrame) -> DataFrame:
    """Lifetime rows, units, net sales, dates, stores and customers per product."""
    return (
        stg_sales.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum("quantity_sold").cast("long").alias("units"),
            exact_sum("net_sales_amount").alias("net_sales"),
            F.min("sale_date").alias("first_sale_date"),
            F.max("sale_date").alias("last_sale_date"),
            F.countDistinct("store_id").alias("stores"),
            F.countDistinct("customer_id").alias("customers"),
        )
    )


def _net_by_product(stg_sales: DataFrame) -> DataFrame:
    """Units and exact net units per product (NULL product a group)."""
    return stg_sales.groupBy("product_id").agg(
        F.sum("quantity_sold").alias("units"),
        F.sum(money_units("net_sales_amount")).alias("net_units"),
    )


def top_products_per_category(
    stg_sales: DataFrame, dim_products: DataFrame, k: int = TOP_PER_CATEGORY
) -> DataFrame:
    """The ``k`` products with the highest net sales in each category.

    Net sales are as over the sales fact, but totalled per product before
    meeting the dimension. The rank filter lets Spark insert a per-partition
    group limit before the shuffle, so each category's shuffle carries at
    most ``k`` rows per map task however many products it has.
    """
    dim = dim_products.select("product_id", "category").where(
        F.col("product_id").isNotNull() & F.col("category").isNotNull()
    )
    per_product = (
        _net_by_product(stg_sales.where(F.col("product_id").isNotNull()))
        .join(dim, "product_id")
        .groupBy("category", "product_id")
        .agg(F.coalesce(from_units(F.sum("net_units")), F.lit(0.0)).alias("net_sales"))
    )
    w = Window.partitionBy("category").orderBy(F.col("net_sales").desc(), F.col("product_id").asc())
    ranked = per_product.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("category", "rank", "product_id", "net_sales")


def supplier_sales_summary(stg_sales: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Units, net sales, products and cost of goods per supplier name (NULL a group).

    Counted as over the sales fact (a product listed k times counts k times;
    unknown products fall in the NULL group), from per-product totals joined
    to the dimension. Cost of goods is exact: units x cost in whole cents.
    """
    dim = dim_products.select(F.col("product_id").alias("_dim_id"), "supplier_name", "cost_price")
    totals = _net_by_product(stg_sales)
    joined = totals.join(dim, totals["product_id"] == dim["_dim_id"], "left")
    cost_cents = F.col("units") * money_units("cost_price", 2)
    return joined.groupBy("supplier_name").agg(
        F.sum("units").cast("long").alias("units"),
        from_units(F.sum("net_units")).alias("net_sales"),
        F.countDistinct("product_id").alias("products"),
        from_units(F.sum(cost_cents), 2).alias("gross_cost"),
    )


def customer_purchase_summary(stg_sales: DataFrame) -> DataFrame:
    """Visits, units, spend, first and last purchase and stores per known customer."""
    return (
        stg_sales.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.countDistinct("transaction_id").alias("transactions"),
            F.sum("quantity_sold").cast("long").alias("units"),
            exact_sum("net_sales_amount").alias("net_sales"),
            F.min("sale_date").alias("first_purchase"),
            F.max("sale_date").alias("last_purchase"),
            F.countDistinct("store_id").alias("stores"),
        )
    )


def monthly_customer_cohorts(stg_sales: DataFrame) -> DataFrame:
    """Retention of known customers by the month of their first purchase.

    Sales are reduced to distinct (customer, month) pairs first, so the rest
    of the job works on at most one row per customer and month.
    """
    active = (
        stg_sales.where(F.col("customer_id").isNotNull() & F.col("sale_date").isNotNull())
        .select("customer_id", month_start("sale_date").alias("month"))
        .distinct()
    )
    cohort_of = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    tagged = active.join(cohort_of, "customer_id").withColumn(
        "months_since", F.months_between("month", "cohort_month").cast("int")
    )
    sizes = cohort_of.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    counts = tagged.groupBy("cohort_month", "months_since").agg(
        F.count(F.lit(1)).alias("active_customers")
    )
    return counts.join(sizes, "cohort_month").select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
    )


def product_margin_report(stg_sales: DataFrame, product_catalog: DataFrame) -> DataFrame:
    """Net sales against the cost of the units sold, per catalogued product.

    Sales are totalled per product before they meet the catalog.
    """
    cost = product_catalog.groupBy("product_id").agg(F.max("cost_price").alias("cost_price"))
    totals = stg_sales.groupBy("product_id").agg(
        F.sum("quantity_sold").cast("long").alias("units"),
        F.coalesce(exact_sum("net_sales_amount"), F.lit(0.0)).alias("net_sales"),
    )
    per_product = totals.join(cost, "product_id")
    cost_of_units = F.col("units") * F.col("cost_price")
    margin = F.col("net_sales") - cost_of_units
    return per_product.select(
        "product_id",
        "units",
        "net_sales",
        cost_of_units.alias("cost_of_units"),
        margin.alias("margin"),
        F.when((F.col("net_sales") != 0) & margin.isNotNull(), F.lit(100.0) * margin / F.col("net_sales")).alias(
            "margin_pct"
        ),
    )


def abc_classification(product_summary: DataFrame) -> DataFrame:
    """ABC class of each product with positive net sales by cumulative share.

    A product is A while the running sum before it is under 80% of the total,
    B under 95%, C after. The running sum is computed on exact whole units of
    money, range-partitioned, so no single task sees every product.
    """
    factor = float(10**MONEY_SCALE)
    positive = product_summary.where(F.col("net_sales") > 0).select(
        "product_id",
        "net_sales",
        F.round(F.col("net_sales") * factor).cast("long").alias("_units"),
    )
    order = [F.col("net_sales").desc(), F.col("product_id").asc()]
    ran = running_total(positive, order, "_units", "_running", total="_total")
    total = F.col("_total")
    before = F.col("_running") - F.col("_units")
    return ran.select(
        "product_id",
        "net_sales",
        (F.col("_running") / total).alias("cum_share"),
        F.when(before < F.lit(ABC_A_SHARE) * total, F.lit("A"))
        .when(before < F.lit(ABC_B_SHARE) * total, F.lit("B"))
        .otherwise(F.lit("C"))
        .alias("abc_class"),
    )
