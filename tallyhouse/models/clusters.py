"""K-means customer clustering, as an alternative to the rule-based segments."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    expr,
    get,
    lit,
    log1p,
    row_number,
    stddev_pop,
    when,
)

from tallyhouse.operators.combine import join_metrics
from tallyhouse.operators.customers import RFM_INPUTS, customer_rfm
from tallyhouse.sources.scratch import materialise
from tallyhouse.warehouse import Warehouse


def _with_scaled_features(customers: DataFrame) -> DataFrame:
    """Add `point`: RFM features, log-transformed and standardised so outliers don't dominate the clustering."""
    stat_exprs, scaled_features = [], []
    for name in RFM_INPUTS:
        log_value = log1p(name)
        mean_col = f"{name}_mean"
        stddev_col = f"{name}_spread"
        has_variance = F.min(log_value) < F.max(log_value)
        stat_exprs += [
            avg(log_value).alias(mean_col),
            when(has_variance, stddev_pop(log_value)).alias(stddev_col),
        ]
        scaled_features.append(
            coalesce((log_value - col(mean_col)) / col(stddev_col), lit(0.0))
        )
    return join_metrics(customers, customers.agg(*stat_exprs)).select(
        *customers.columns, array(*scaled_features).alias("point")
    )


def cluster_customers(
    warehouse: Warehouse, num_clusters: int = 8, seed: int = 1
) -> DataFrame:
    """Return each scored customer's cluster, numbered by ascending mean revenue, and distance to its centroid."""
    customers = customer_rfm(warehouse).select(
        "customer_key", *RFM_INPUTS, "rfm_segment"
    )
    features_df = materialise(_with_scaled_features(customers), "customer-points")
    features_df = features_df.withColumn("features", array_to_vector(col("point")))
    # k-means needs two distinct points. If all customers are identical, every feature vector is zero.
    if features_df.where("exists(point, axis -> axis != 0)").isEmpty():
        assignments = features_df.withColumn("label", lit(0))
    else:
        assignments = (
            KMeans(predictionCol="label", k=num_clusters, seed=seed)
            .fit(features_df)
            .transform(features_df)
        )

    revenue_window = Window.orderBy(avg("monetary_revenue"), "label")
    centroids = assignments.groupBy("label").agg(
        row_number().over(revenue_window).alias("cluster"),
        array(*[avg(get("point", i)) for i in range(len(RFM_INPUTS))]).alias("centre"),
    )
    distance = expr(
        "sqrt(aggregate(zip_with(point, centre, (p, c) -> p - c), 0D, (sum, gap) -> sum + gap * gap))"
    )
    # There is one centroid per cluster, so the broadcast size is bounded by `num_clusters`.
    return assignments.join(broadcast(centroids), "label").select(
        *customers.columns, "cluster", distance.alias("distance")
    )
