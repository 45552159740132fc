"""Sales analysis views by time and geography. They cover all months, including the incomplete one.

Each view aggregates the fact table first, so its windows process only one row per month, day or country.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    lag,
    lit,
    rank,
    to_date,
    when,
)

from tallyhouse.functions.money import percent, quotient, round_to_pence
from tallyhouse.functions.totals import get_line_aggregates
from tallyhouse.operators.combine import merge_by_key, join_metrics
from tallyhouse.operators.presentation import view_dim_country
from tallyhouse.operators.star import sales_totals
from tallyhouse.warehouse import Warehouse


def return_rate_pct() -> Column:
    """Compute returned revenue as a percentage of gross revenue."""
    return percent(col("returned_revenue"), col("gross_revenue")).alias(
        "return_rate_pct"
    )


def _trailing_mean(amount: Column, window: WindowSpec, window_size: int) -> Column:
    frame = window.rowsBetween(1 - window_size, 0)
    return quotient(
        round_to_pence(F.sum(amount).over(frame)), count(amount).over(frame)
    )


def _sale_date_bounds() -> list[Column]:
    return [
        to_date(F.min("invoice_ts")).alias("first_sale_date"),
        to_date(F.max("invoice_ts")).alias("last_sale_date"),
    ]


def kpi_summary(warehouse: Warehouse) -> DataFrame:
    """Return the overall business KPIs as a single row."""
    count_cols = ["total_orders", "return_invoices", "active_customers"]
    totals = sales_totals(
        warehouse,
        [],
        ["net_revenue", "gross_revenue", "returned_revenue", "units_sold", *count_cols],
    )
    fact_stats = warehouse.fact_sales.agg(
        count_distinct("product_key").alias("products_sold"), *_sale_date_bounds()
    )
    return join_metrics(totals, fact_stats).select(
        round_to_pence("net_revenue").alias("net_revenue"),
        *count_cols,
        "products_sold",
        col("units_sold").alias("net_units"),
        quotient(col("net_revenue"), col("total_orders")).alias("avg_order_value"),
        return_rate_pct(),
        "first_sale_date",
        "last_sale_date",
    )


def monthly_sales(warehouse: Warehouse) -> DataFrame:
    """Return sales per trading month with growth rates, a three-month moving average and year-to-date revenue.

    Revenue is rounded first. Lags are row-based, so they match calendar months only if the quality
    check for missing months passes.
    """
    month_cols = ["year_month", "month_start", "year", "month"]
    monthly_totals = sales_totals(
        warehouse,
        month_cols,
        [
            "net_revenue",
            "total_orders",
            "active_customers",
            "new_customers",
            "units_sold",
        ],
    ).withColumn("net_revenue", round_to_pence("net_revenue"))
    revenue = col("net_revenue")
    prev_month = col("prev_month_revenue")
    prev_year = col("prev_year_revenue")
    window = Window.orderBy("month_start")
    return monthly_totals.withColumns(
        {
            "prev_month_revenue": lag(revenue).over(window),
            "prev_year_revenue": lag(revenue, 12).over(window),
        }
    ).select(
        *month_cols,
        revenue,
        col("total_orders").alias("orders"),
        "active_customers",
        "new_customers",
        expr("active_customers - new_customers").alias("returning_customers"),
        col("units_sold").alias("net_units"),
        quotient(revenue, col("total_orders")).alias("avg_order_value"),
        prev_month,
        percent(revenue - prev_month, F.abs(prev_month)).alias("mom_growth_pct"),
        prev_year,
        percent(revenue - prev_year, F.abs(prev_year)).alias("yoy_growth_pct"),
        _trailing_mean(revenue, window, 3).alias("revenue_3mo_moving_avg"),
        round_to_pence(F.sum(revenue).over(window.partitionBy("year"))).alias(
            "revenue_ytd"
        ),
    )


def daily_sales(warehouse: Warehouse) -> DataFrame:
    """Return daily sales and moving averages from the first sale to the last, zero-filling days without sales."""
    date_spine = join_metrics(
        warehouse.dim_date, warehouse.fact_sales.agg(*_sale_date_bounds())
    ).where("full_date BETWEEN first_sale_date AND last_sale_date")
    daily_totals = sales_totals(warehouse, ["date_key"], ["net_revenue", "invoices"])
    revenue = round_to_pence(coalesce("net_revenue", lit(0)))
    window = Window.orderBy("full_date")
    return date_spine.join(daily_totals, "date_key", "left").select(
        "full_date",
        "day_short",
        "is_weekend",
        revenue.alias("net_revenue"),
        coalesce("invoices", lit(0)).alias("orders"),
        _trailing_mean(revenue, window, 7).alias("revenue_7d_moving_avg"),
        _trailing_mean(revenue, window, 30).alias("revenue_30d_moving_avg"),
    )


def country_performance(warehouse: Warehouse) -> DataFrame:
    """Return revenue, orders, revenue share and rank by ship-to country, with one row per source spelling."""
    countries = view_dim_country(warehouse)
    totals = sales_totals(
        warehouse,
        ["country_key"],
        ["net_revenue", "invoices", "active_customers", "units_sold"],
    )
    revenue = col("net_revenue")
    window = Window.orderBy(revenue.desc())
    total_revenue = F.sum(revenue).over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return totals.join(countries, "country_key").select(
        *countries.columns,
        round_to_pence(revenue).alias("net_revenue"),
        col("invoices").alias("orders"),
        "active_customers",
        col("units_sold").alias("net_units"),
        quotient(revenue, col("invoices")).alias("avg_order_value"),
        percent(revenue, total_revenue).alias("revenue_share_pct"),
        rank().over(window).cast("bigint").alias("revenue_rank"),
    )


def returns_analysis(warehouse: Warehouse) -> DataFrame:
    """Compute gross, returned and net revenue and the return rate by month and product category."""
    group_cols = ["year_month", "month_start", "product_category"]
    revenue_cols = ["gross_revenue", "returned_revenue", "net_revenue"]
    # Filter to returns before counting to keep the far more numerous sale invoices out of the shuffle.
    return_counts = sales_totals(
        warehouse, group_cols, ["return_invoices"], {"is_return": True}
    )
    return merge_by_key(
        [sales_totals(warehouse, group_cols, revenue_cols), return_counts], group_cols
    ).select(
        *group_cols,
        *[round_to_pence(name).alias(name) for name in revenue_cols],
        coalesce("return_invoices", lit(0)).alias("return_invoices"),
        return_rate_pct(),
    )


def invoice_summary(warehouse: Warehouse) -> DataFrame:
    """Return one row per invoice with order value and basket size. A known customer key overrides the guest key."""
    invoice_type = (
        when(bool_and("is_return"), "return")
        .when(bool_or("is_return"), "mixed")
        .otherwise("sale")
    )
    return warehouse.fact_sales.groupBy("invoice_no").agg(
        F.min("invoice_ts").alias("first_ts"),
        F.max("invoice_ts").alias("last_ts"),
        F.max("customer_key").alias("customer_key"),
        count("*").alias("lines"),
        count_distinct("product_key").alias("products"),
        F.sum("quantity").alias("net_units"),
        *get_line_aggregates("net_revenue"),
        invoice_type.alias("kind"),
        bool_or("is_first_order").alias("is_first_order"),
    )
