"""Build the sales fact table: one row per included invoice line, with surrogate and dimension keys."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    to_date,
)

from tallyhouse.operators.combine import (
    exceeds_broadcast_threshold,
    allow_skew_split,
    union_by_name,
)
from tallyhouse.operators.lines import derive_line_values, filter_included_lines
from tallyhouse.operators.ordering import (
    RANGE,
    RangePartitioning,
    RunningTotal,
    add_running_totals,
)
from tallyhouse.rules import DEFAULT_RULES, GUEST_KEY, Rules
from tallyhouse.sources.scratch import materialise

FACT_COLUMNS = (
    "sale_key",
    "invoice_no",
    "invoice_line",
    "date_key",
    "invoice_ts",
    "product_key",
    "stock_code",
    "customer_key",
    "country_key",
    "quantity",
    "unit_price",
    "line_revenue",
    "is_return",
    "is_first_order",
)
# Denormalised from the dimensions at a cost of a few bits per row. The month is the partition column, and the category
# saves most reports a join with the product dimension, which is too large to broadcast at scale.
DENORMALISED_COLUMNS = ("product_category", "year_month")


def is_known_customer() -> Column:
    """Return a predicate that is true for identified customers and false for the shared guest key."""
    return col("customer_key") != GUEST_KEY


def last_sale_date(fact: DataFrame) -> Column:
    """Return the latest invoice date in the fact table as a scalar subquery."""
    return fact.select(to_date(F.max("invoice_ts"))).scalar()


def number_invoice_lines(
    lines: DataFrame,
    measured_on: DataFrame | None = None,
    row_count: int | None = None,
    in_ranges: (
        Callable[[DataFrame, RangePartitioning, DataFrame], DataFrame] | None
    ) = None,
) -> DataFrame:
    """Add `invoice_line` (1..n per invoice) and `sale_key` (1..n globally) in a single sort.

    Very large invoices are split across tasks. See `add_running_totals` for the other arguments.
    """
    order = [
        "invoice_no",
        "invoice_ts",
        "stock_code",
        "quantity",
        "unit_price",
        isnull("customer_id"),
        "customer_id",
    ]
    totals = {"sale_key": RunningTotal(), "invoice_line": RunningTotal(within=1)}
    numbered_df = add_running_totals(
        lines, order, totals, measured_on, row_count, in_ranges
    )
    return numbered_df.withColumn("invoice_line", col("invoice_line").cast("int"))


def _first_order_times(lines: DataFrame) -> DataFrame:
    """Return the earliest invoice timestamp for each customer ID, including the null ID."""
    return materialise(
        lines.groupBy("customer_id").agg(F.min("invoice_ts").alias("invoice_ts")),
        "first-orders",
    )


def _first_order_times_by_range(
    partitioning: RangePartitioning, lines: DataFrame
) -> DataFrame:
    """Return each known customer's first order timestamp, co-partitioned with the lines.

    Each timestamp is replicated once to every range partition with a line for that customer and timestamp.
    Encoding the epoch second and partition ID as one number lets the same aggregation find the lowest and highest
    partition for the earliest second. Only customers with other partitions between the two are joined back to the lines.
    """
    assigned_df = partitioning.place(lines.where(col("customer_id") != GUEST_KEY))
    epoch_seconds = expr("bigint(invoice_ts - TIMESTAMP_NTZ '1970-01-01')")
    scaled_ts = col("moment")
    num_partitions = lit(partitioning.count)
    spans = (
        assigned_df.withColumn("moment", epoch_seconds * num_partitions)
        .groupBy("customer_id")
        .agg(
            F.min("invoice_ts").alias("invoice_ts"),
            pmod(F.min(scaled_ts + col(RANGE)), num_partitions)
            .cast("int")
            .alias("low"),
            pmod(-F.min(scaled_ts - col(RANGE)), num_partitions)
            .cast("int")
            .alias("high"),
        )
    )
    spans = materialise(spans, "first-orders")
    join_keys = ["customer_id", "invoice_ts"]
    dfs = [
        spans.where("high - low < 2").select(
            *join_keys, explode(sequence("low", "high")).alias(RANGE)
        )
    ]
    wide_spans = spans.where("high - low >= 2").select(join_keys)
    if partitioning.count > 2 and not wide_spans.isEmpty():
        matched_df = assigned_df.join(
            materialise(wide_spans, "spread-first-orders"), join_keys, "left_semi"
        )
        dfs.append(allow_skew_split(matched_df).select(*join_keys, RANGE).distinct())
    return partitioning.send(union_by_name(dfs)).hint("shuffle_hash")


def _products_by_range(
    partitioning: RangePartitioning, lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Replicate each product once to every range partition that contains a line for it."""
    stock_codes_by_partition = (
        partitioning.place(lines).select(RANGE, "stock_code").distinct()
    )
    return partitioning.send(
        stock_codes_by_partition.join(products, "stock_code")
    ).hint("shuffle_hash")


def flag_first_order(
    lines: DataFrame, first_orders: DataFrame | None = None
) -> DataFrame:
    """Add `is_first_order`, true for lines at their customer's earliest timestamp and always false for guests.

    The earliest timestamps are aggregated, materialised and joined back on customer and timestamp. Unlike a window
    partitioned by customer, this avoids skew from guests and very large accounts. If `first_orders` is co-partitioned
    with the lines by range, the lines are not shuffled.
    """
    known_df = (
        _first_order_times(lines) if first_orders is None else first_orders
    ).where(col("customer_id") != GUEST_KEY)
    keys = [
        name
        for name in (RANGE, "customer_id", "invoice_ts")
        if name in known_df.columns
    ]
    return lines.join(
        known_df.selectExpr(*keys, "true AS is_first_order"), keys, "left"
    ).fillna({"is_first_order": False})


def fact_sales(
    classified_df: DataFrame,
    products: DataFrame,
    countries: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Build the fact table from materialised classified lines and dimensions derived from the same staging rows.

    Included lines with a null country are dropped, and the reconciliation check reports the shortfall. The lines
    are shuffled only once; products and first orders are broadcast or co-partitioned with them.
    """
    lines = filter_included_lines(classified_df).where(isnotnull("country"))
    joined_df = lines.join(
        countries.select(col("country_name").alias("country"), "country_key"),
        "country",
        "left",
    )
    product_lookup = products.select("stock_code", "product_key", "product_category")

    def enrich_lines(
        partitioned_df: DataFrame, partitioning: RangePartitioning, base_df: DataFrame
    ) -> DataFrame:
        flagged_df = flag_first_order(
            partitioned_df, _first_order_times_by_range(partitioning, base_df)
        )
        if exceeds_broadcast_threshold(products):
            return flagged_df.join(
                _products_by_range(partitioning, base_df, product_lookup),
                [RANGE, "stock_code"],
                "left",
            )
        return flagged_df.join(product_lookup, "stock_code", "left")

    numbered_df = number_invoice_lines(joined_df, lines, in_ranges=enrich_lines)
    return derive_line_values(numbered_df, rules).select(
        *FACT_COLUMNS, *DENORMALISED_COLUMNS
    )
