"""Predict repeat purchase probability with logistic regression trained on historical customer snapshots."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    get,
    lit,
    log1p,
)

from tallyhouse.models.backtest import known_customer_sales
from tallyhouse.sources.scratch import materialise

FEATURES = (
    "recency_days",
    "frequency_orders",
    "days_known",
    "recent_orders",
    "orders_last_year",
)


def _build_customer_features(
    fact: DataFrame, horizon_days: int, training_horizons: int
) -> DataFrame:
    """Build point-in-time features and a repeat purchase label per customer, as of `days_back` before the cutoff."""
    invoices = (
        known_customer_sales(fact, horizon_days)
        .select("customer_key", "invoice_no", "age")
        .distinct()
        .withColumn(
            "opens_invoice",
            expr("age = max(age) OVER (PARTITION BY customer_key, invoice_no)"),
        )
    )
    snapshot_offsets = lit(
        [horizon_days * step for step in range(training_horizons + 1)]
    )
    return (
        invoices.withColumn("days_back", explode(snapshot_offsets))
        .withColumn("age", col("age") - col("days_back"))
        .groupBy("customer_key", "days_back")
        .agg(
            expr("min(age) FILTER (WHERE age >= 0) AS recency_days"),
            expr("count_if(opens_invoice AND age >= 0) AS frequency_orders"),
            expr("max(age) AS days_known"),
            expr(
                f"count_if(opens_invoice AND age BETWEEN 0 AND {horizon_days - 1}) AS recent_orders"
            ),
            expr(
                "count_if(opens_invoice AND age BETWEEN 0 AND 364) AS orders_last_year"
            ),
            expr(f"bool_or(age BETWEEN {-horizon_days} AND -1) AS bought_again"),
        )
        .where("frequency_orders > 0")
    )


def predict_repeat_purchase(
    fact: DataFrame, horizon_days: int = 90, training_horizons: int = 4
) -> DataFrame:
    """Predict each customer's probability of buying in the last `horizon_days`, training only on earlier data.

    Features use all history. Labelled examples are taken at the start of each of the last `training_horizons`
    horizons before the cutoff. The default spans a year to avoid seasonal bias in the base rate.
    """
    snapshots = materialise(
        _build_customer_features(fact, horizon_days, training_horizons),
        "customer-states",
    ).withColumns(
        {
            "features": array_to_vector(array(*map(log1p, FEATURES))),
            "label": col("bought_again").cast("double"),
        }
    )
    training_df = snapshots.where("days_back > 0")
    scoring_df = snapshots.where("days_back = 0")
    example_count, positive_count = training_df.select(
        count("*"), count_if("bought_again")
    ).first()
    if 0 < positive_count < example_count:
        model = LogisticRegression(
            regParam=0.01, maxIter=25, tol=1e-4, probabilityCol="chances"
        ).fit(training_df)
        scored = model.transform(scoring_df).withColumn(
            "probability", get(vector_to_array(col("chances")), 1)
        )
    else:
        scored = scoring_df.withColumn(
            "probability", lit((positive_count + 1) / (example_count + 2))
        )
    return scored.select(
        "customer_key",
        "recency_days",
        "frequency_orders",
        "bought_again",
        "probability",
    )
