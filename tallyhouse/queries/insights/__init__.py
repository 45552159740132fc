"""Advanced analytics over a data directory: products, baskets, returns, segmentation, approximations and ML models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models import categories, clusters, forecast, recommend, repeat_purchase
from tallyhouse.operators import baskets, customers, returns
from tallyhouse.queries.workspace import warehouse_for
from tallyhouse.sources.tables import read_table


def match_returns_to_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each return line to the customer's most recent prior purchase of that product."""
    return returns.match_returns_to_sales(warehouse_for(spark, data_dir).fact_sales)


def rfm_segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report customer migration between RFM segments over the last year, with subsequent spend."""
    return customers.rfm_segment_migration(warehouse_for(spark, data_dir))


def basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of products that are bought together, with confidence and lift."""
    return baskets.basket_pairs(warehouse_for(spark, data_dir))


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sets of products that are frequently ordered together, as bundle candidates."""
    return baskets.frequent_itemsets(warehouse_for(spark, data_dir))


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM scores from approximate quintile thresholds. Equal values get the same score."""
    return customers.approx_rfm_scores(warehouse_for(spark, data_dir))


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into eight clusters by recency, frequency and monetary value."""
    return clusters.cluster_customers(warehouse_for(spark, data_dir))


def learn_product_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for every product with a description, training on keyword-labelled products."""
    return categories.predict_product_categories(warehouse_for(spark, data_dir))


def predict_repeat_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's probability of a repeat purchase within 90 days, backtested on the last 90 days."""
    return repeat_purchase.predict_repeat_purchase(
        warehouse_for(spark, data_dir).fact_sales
    )


def forecast_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily revenue per category four weeks ahead, backtested on the last four weeks."""
    return forecast.forecast_daily_revenue(warehouse_for(spark, data_dir))


def recommend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten products that each customer has not bought before, backtested on the last 90 days."""
    return recommend.recommend_products(warehouse_for(spark, data_dir))
