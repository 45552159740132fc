"""Named measures evaluated over the most common groupings. They cover all months unless stated otherwise."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyhouse.measures.definitions import MEASURES
from tallyhouse.measures.evaluate import evaluate_measures
from tallyhouse.operators.facts import last_sale_date
from tallyhouse.queries.workspace import warehouse_for


def all_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every named measure by complete month, category and customer segment, for UK and European sales."""
    group_cols = ["year_month", "product_category", "rfm_segment"]
    filters = {"is_complete_month": True, "region": ["United Kingdom", "Europe"]}
    return evaluate_measures(
        warehouse_for(spark, data_dir), MEASURES, group_cols, filters
    )


def base_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the thirteen revenue, order and customer measures by year and ship-to region."""
    measures = [
        "net_revenue",
        "gross_revenue",
        "returned_revenue",
        "return_rate",
        "total_orders",
        "return_invoices",
        "units_sold",
        "active_customers",
        "avg_order_value",
        "avg_basket_size",
        "revenue_per_customer",
        "new_customers",
        "returning_customers",
    ]
    return evaluate_measures(
        warehouse_for(spark, data_dir), measures, ["year", "region"]
    )


def customer_snapshot_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the repeat rate, mean recency and lifetime value of scored customers, by home region and segment."""
    measures = [
        "scored_customers",
        "repeat_customers",
        "repeat_rate",
        "avg_recency_days",
        "customer_lifetime_value",
    ]
    segment_measures = evaluate_measures(
        warehouse_for(spark, data_dir), measures, ["home_region", "rfm_segment"]
    )
    return segment_measures.withColumnRenamed("home_region", "region")


def retention_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unweighted mean retention across cohorts, by months since first purchase."""
    return evaluate_measures(
        warehouse_for(spark, data_dir),
        ["cohorts", "avg_retention_pct"],
        ["months_since"],
    )


def yoy_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare revenue and orders year over year, by quarter and category."""
    revenue_measures = [
        "net_revenue",
        "net_revenue_ly",
        "revenue_yoy",
        "revenue_yoy_pct",
    ]
    order_measures = ["total_orders", "orders_ly", "orders_yoy_pct"]
    return evaluate_measures(
        warehouse_for(spark, data_dir),
        revenue_measures + order_measures,
        ["year_quarter", "product_category"],
    )


def like_for_like_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return YoY growth by month and region, against both the full prior-year month and its matching days."""
    warehouse = warehouse_for(spark, data_dir)
    cutoff = last_sale_date(warehouse.fact_sales)
    measures = [
        "net_revenue",
        "net_revenue_ly",
        "aligned_revenue_ly",
        "revenue_yoy_pct",
    ]
    monthly_measures = evaluate_measures(
        warehouse,
        [*measures, "revenue_yoy_like_for_like"],
        ["year_month", "month_end", "region"],
        {"month_start": lambda month_start: month_start <= cutoff},
    )
    return monthly_measures.select(
        "year_month",
        "region",
        (col("month_end") > cutoff).alias("is_partial"),
        *measures,
        col("revenue_yoy_like_for_like").alias("like_for_like_pct"),
    )


def revenue_ytd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return year-to-date revenue and its prior-year equivalent, by month and category."""
    measures = ["net_revenue", "revenue_ytd", "revenue_ytd_ly"]
    return evaluate_measures(
        warehouse_for(spark, data_dir), measures, ["year_month", "product_category"]
    )


def product_monthly_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's month-over-month revenue change and three-month moving average."""
    measures = [
        "net_revenue",
        "net_revenue_pm",
        "revenue_mom_pct",
        "revenue_3m_moving_avg",
    ]
    return evaluate_measures(
        warehouse_for(spark, data_dir), measures, ["stock_code", "year_month"]
    )


def daily_moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's 7-day and 30-day moving average revenue for every calendar day."""
    measures = ["net_revenue", "revenue_7d_moving_avg", "revenue_30d_moving_avg"]
    return evaluate_measures(
        warehouse_for(spark, data_dir), measures, ["country", "full_date"]
    )


def share_of_total_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of annual revenue by category and region, separately for guests and known customers."""
    measures = ["net_revenue", "total_revenue", "share_of_total_revenue"]
    group_cols = ["year", "is_known_customer", "product_category", "region"]
    shares = evaluate_measures(warehouse_for(spark, data_dir), measures, group_cols)
    return shares.withColumnRenamed("share_of_total_revenue", "share_of_total")


def product_revenue_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense-rank all product descriptions by revenue within each year and region."""
    measures = ["net_revenue", "product_revenue_rank"]
    return evaluate_measures(
        warehouse_for(spark, data_dir), measures, ["year", "region", "description"]
    )


def running_total_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's cumulative daily revenue over the complete months of the last two years."""
    warehouse = warehouse_for(spark, data_dir)
    max_year = warehouse.dim_date.select(F.max("year")).scalar()
    filters = {"is_complete_month": True, "year": lambda year: year >= max_year - 1}
    return evaluate_measures(
        warehouse,
        ["net_revenue", "running_total_revenue"],
        ["region", "full_date"],
        filters,
    )


def kpi_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return KPI card labels for revenue and its YoY trend, for each year and country with sales."""
    measures = ["net_revenue", "kpi_revenue_label", "yoy_indicator", "yoy_colour"]
    return evaluate_measures(
        warehouse_for(spark, data_dir), measures, ["year", "country"]
    ).dropna(subset="net_revenue")
