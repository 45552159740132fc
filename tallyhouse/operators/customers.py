"""Score customers by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    date_sub,
    datediff,
    expr,
    lit,
    percentile_approx,
    struct,
    to_date,
    when,
)

from tallyhouse.functions.money import (
    percent_of_total,
    quotient,
    round_to_pence,
    total,
    total_or_zero,
)
from tallyhouse.functions.text import first_match
from tallyhouse.operators.combine import merge_by_key
from tallyhouse.operators.facts import is_known_customer, last_sale_date
from tallyhouse.operators.ordering import RunningTotal, add_running_totals
from tallyhouse.operators.presentation import view_dim_customer
from tallyhouse.rules import DEFAULT_RULES, FALLBACK_SEGMENT, Rules
from tallyhouse.schemas import ROUNDED_AMOUNT
from tallyhouse.sources.scratch import materialise
from tallyhouse.warehouse import Snapshot, Warehouse

QUINTILES = 5
UNSCORED = "Unscored"
RFM_INPUTS = ("recency_days", "frequency_orders", "monetary_revenue")

# The sort expression for each score. Higher values are better.
RFM_SORT_EXPRESSIONS = {
    "r_score": "-recency_days",
    "f_score": "frequency_orders",
    "m_score": "monetary_revenue",
}


def rfm_segment(rules: Rules = DEFAULT_RULES) -> Column:
    """Return the segment that matches a row's three RFM scores."""
    cases = [
        (expr(condition), name) for name, condition in rules.segment_conditions.items()
    ]
    return first_match(cases, FALLBACK_SEGMENT)


def compute_rfm_inputs(fact: DataFrame) -> DataFrame:
    """Compute RFM metrics for known customers with positive net revenue.

    Recency is measured from the latest transaction across all customers, and credit notes count as orders.
    Customer totals are materialised, so reusing the result does not rescan the fact table.
    """
    totals = fact.groupBy("customer_key").agg(
        to_date(F.min("invoice_ts")).alias("first_order_date"),
        to_date(F.max("invoice_ts")).alias("last_order_date"),
        count_distinct(when(is_known_customer(), col("invoice_no"))).alias(
            "frequency_orders"
        ),
        total("line_revenue").alias("revenue"),
    )
    customers = materialise(totals, "customer-totals")
    latest_order_date = customers.select(F.max("last_order_date")).scalar()
    return customers.where(is_known_customer() & (col("revenue") > 0)).select(
        "customer_key",
        "first_order_date",
        "last_order_date",
        datediff("last_order_date", "first_order_date").alias("tenure_days"),
        datediff(latest_order_date, "last_order_date").alias("recency_days"),
        "frequency_orders",
        round_to_pence("revenue").alias("monetary_revenue"),
        quotient(col("revenue"), col("frequency_orders")).alias("avg_order_value"),
    )


def score_customers(fact: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add exact quintile scores and the RFM segment to `compute_rfm_inputs`, breaking ties by customer key.

    A single distributed sort of all three metrics finds the quintile boundary rows (at most twelve).
    Customers are then scored against those boundaries, which avoids joining separate rankings.
    """
    customers = compute_rfm_inputs(fact)
    tile_size, remainder = divmod(customers.count(), QUINTILES)
    boundary_ranks = [
        tile * tile_size + min(tile, remainder) + 1 for tile in range(1, QUINTILES)
    ]

    metrics = [
        expr(metric).cast(ROUNDED_AMOUNT).alias(score)
        for score, metric in RFM_SORT_EXPRESSIONS.items()
    ]
    unpivoted = customers.unpivot("customer_key", metrics, "score", "merit")
    ranked = add_running_totals(
        unpivoted, ["score", "merit", "customer_key"], {"place": RunningTotal(within=1)}
    )

    scores = dict.fromkeys(RFM_SORT_EXPRESSIONS, lit(1))
    for boundary in ranked.where(col("place").isin(boundary_ranks)).collect():
        metric = expr(RFM_SORT_EXPRESSIONS[boundary.score])
        meets_boundary = (metric > boundary.merit) | (
            (metric == boundary.merit) & (col("customer_key") >= boundary.customer_key)
        )
        scores[boundary.score] += meets_boundary.cast("int")
    return customers.withColumns(scores).withColumns(
        {"rfm_cell": concat(*RFM_SORT_EXPRESSIONS), "rfm_segment": rfm_segment(rules)}
    )


@Snapshot
def customer_rfm(warehouse: Warehouse) -> DataFrame:
    """Return every scored customer with their label, home country, scores and segment."""
    customers = view_dim_customer(warehouse).drop("is_known_customer")
    return customers.join(
        score_customers(warehouse.fact_sales, warehouse.rules), "customer_key"
    )


def approx_rfm_scores(warehouse: Warehouse, accuracy: int = 1_000) -> DataFrame:
    """Score customers using approximate quintile thresholds, with a relative rank error of at most 1 / `accuracy`.

    No sort is needed and, unlike with exact quintiles, equal values always get equal scores.
    """
    customers = compute_rfm_inputs(warehouse.fact_sales).select(
        "customer_key", *RFM_INPUTS
    )
    quantiles = [tile / QUINTILES for tile in range(1, QUINTILES)]
    agg_exprs = [
        percentile_approx(expr(metric), quantiles, accuracy).alias(name)
        for name, metric in RFM_SORT_EXPRESSIONS.items()
    ]
    thresholds = customers.select(struct(*agg_exprs)).scalar()
    scores = {
        name: expr(
            f"1 + size(filter(thresholds.{name}, threshold -> threshold < {metric}))"
        )
        for name, metric in RFM_SORT_EXPRESSIONS.items()
    }
    scored = (
        customers.withColumn("thresholds", thresholds)
        .withColumns(scores)
        .drop("thresholds")
    )
    return scored.withColumn("rfm_segment", rfm_segment(warehouse.rules))


def rfm_segment_summary(warehouse: Warehouse) -> DataFrame:
    """Return customer count and revenue per segment, along with each as a percentage of the total."""
    segments = (
        customer_rfm(warehouse)
        .groupBy("rfm_segment")
        .agg(
            count("*").alias("customers"),
            round_to_pence(F.sum("monetary_revenue")).alias("revenue"),
        )
    )
    return segments.withColumns(
        {
            "customer_share_pct": percent_of_total("customers"),
            "revenue_share_pct": percent_of_total("revenue"),
        }
    )


def rfm_segment_migration(warehouse: Warehouse, days: int = 365) -> DataFrame:
    """Count customers per segment transition over the last `days` days, with their revenue in that period."""
    fact = warehouse.fact_sales
    is_recent = to_date("invoice_ts") > date_sub(last_sale_date(fact), days)
    previous_scores = score_customers(fact.where(~is_recent), warehouse.rules)
    customer_dfs = [
        previous_scores.selectExpr("customer_key", "rfm_segment AS segment_before"),
        customer_rfm(warehouse).selectExpr(
            "customer_key", "rfm_segment AS segment_now"
        ),
        fact.where(is_known_customer())
        .groupBy("customer_key")
        .agg(total(when(is_recent, col("line_revenue"))).alias("revenue_since")),
    ]
    return (
        merge_by_key(customer_dfs, ["customer_key"])
        .fillna(UNSCORED)
        .groupBy("segment_before", "segment_now")
        .agg(
            count("*").alias("customers"),
            total_or_zero("revenue_since").alias("revenue_since"),
        )
    )
