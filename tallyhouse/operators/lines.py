"""Deduplicate staging rows into invoice lines and classify each as included or excluded with a single reason."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
)

from tallyhouse.functions.dates import date_key, year_month
from tallyhouse.functions.money import total_or_zero
from tallyhouse.functions.text import first_match, map_lookup, normalise_code
from tallyhouse.operators.combine import union_by_name
from tallyhouse.operators.ordering import RANGE, RangePartitioning
from tallyhouse.rules import DEFAULT_RULES, GUEST_KEY, Rules
from tallyhouse.schemas import LINE_AMOUNT, LINE_KEY

DUPLICATE_REASON = "duplicate_row"

EXCLUSION_NOTES = {
    "missing_key_field": "The line has no time, stock code or invoice number.",
    "service_line": "The code is not that of a product: carriage, fees, vouchers and the like.",
    "non_positive_price": "The price is missing, zero or negative, as on stock adjustments.",
    "zero_quantity": "The quantity is missing or zero, so nothing changed hands.",
    DUPLICATE_REASON: "A further copy of a line, from overlapping sheets or repeated within one.",
}


def normalise_codes(staging: DataFrame) -> DataFrame:
    """Trim and upper-case invoice numbers and stock codes."""
    return staging.withColumns(
        {name: normalise_code(name) for name in ("invoice_no", "stock_code")}
    )


def line_amount() -> Column:
    """Return the signed line amount: quantity times unit price."""
    return col("quantity") * col("unit_price")


def is_service_line(rules: Rules = DEFAULT_RULES) -> Column:
    """Return a predicate that is true when the normalised stock code is not a product code."""
    return ~col("stock_code").rlike(rules.product_code_pattern)


def dedup_priority() -> Column:
    """Return the deduplication sort key: source sheet, then country, nulls last. The lowest value is kept."""
    return expr(
        "struct(isnull(source_sheet) AS no_sheet, source_sheet, isnull(country) AS no_country, country)"
    )


def dedup_lines(staging: DataFrame, stored: bool = False) -> DataFrame:
    """Deduplicate by line key, keeping the preferred row's country and sheet and the row count in `copies`.

    Partial aggregation collapses any number of duplicates within each task before the shuffle.

    If `stored` is true, the input is materialised and cheap to count and sample, so it is range-partitioned by line key
    instead. Rows are then sorted only once, one partition per task, and each invoice stays contiguous, which compresses
    far better. Range partitioning is skipped if duplicates of a single line would skew a partition.
    """
    lines = normalise_codes(staging)
    keys = list(LINE_KEY)
    if stored:
        partitioning = RangePartitioning.sample(lines.select(keys), lines.count())
        if partitioning.cuts and partitioning.is_even:
            lines = partitioning.send(partitioning.place(lines))
            keys = [*keys, RANGE]
    return (
        lines.groupBy(keys)
        .agg(F.min(dedup_priority()).alias("winner"), count("*").alias("copies"))
        .select(*LINE_KEY, "winner.country", "winner.source_sheet", "copies")
    )


def classify_exclusions(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add `exclusion_reason` to normalised lines: the first matching reason, or null for an included line."""
    reasons = [
        (
            expr("invoice_ts IS NULL OR stock_code IS NULL OR invoice_no IS NULL"),
            "missing_key_field",
        ),
        (is_service_line(rules), "service_line"),
        (expr("coalesce(unit_price, 0) <= 0"), "non_positive_price"),
        (expr("coalesce(quantity, 0) = 0"), "zero_quantity"),
    ]
    return lines.withColumn("exclusion_reason", first_match(reasons))


def filter_included_lines(classified_df: DataFrame) -> DataFrame:
    """Return the classified lines that have no exclusion reason."""
    return classified_df.where(isnull("exclusion_reason")).drop("exclusion_reason")


def filter_excluded_lines(classified_df: DataFrame) -> DataFrame:
    """Return the classified lines that have an exclusion reason."""
    return classified_df.where(isnotnull("exclusion_reason"))


def derive_line_values(
    included_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add row-level derived columns to included lines: date keys, customer key, revenue and the return flag."""
    return included_df.withColumns(
        {
            "date_key": date_key("invoice_ts"),
            "year_month": year_month("invoice_ts"),
            "customer_key": coalesce("customer_id", lit(GUEST_KEY)),
            "line_revenue": line_amount().cast(LINE_AMOUNT),
            "is_return": col("invoice_no").startswith(rules.credit_note_prefix)
            | (col("quantity") < 0),
        }
    )


def exclusion_ledger(classified_df: DataFrame) -> DataFrame:
    """Aggregate excluded rows and revenue by reason. The duplicates entry is always present, with zero revenue."""
    is_excluded = isnotnull("exclusion_reason")
    totals = classified_df.groupBy("exclusion_reason").agg(
        count_if(is_excluded).alias("lines"),
        total_or_zero(when(is_excluded, line_amount())).alias("revenue"),
        F.sum(col("copies") - 1).alias("further_copies"),
    )
    unpivot_expr = f"stack(2, exclusion_reason, lines, revenue, '{DUPLICATE_REASON}', further_copies, NULL)"
    return _aggregate_ledger_entries(
        totals.selectExpr(
            f"{unpivot_expr} AS (exclusion_reason, rows_excluded, revenue_excluded)"
        )
    )


def update_exclusion_ledger(
    ledger: DataFrame, old_entries: DataFrame, new_entries: DataFrame
) -> DataFrame:
    """Update a ledger incrementally by subtracting the changed lines' `old_entries` and adding their `new_entries`."""
    reversed_entries = old_entries.withColumns(
        {name: -col(name) for name in ("rows_excluded", "revenue_excluded")}
    )
    return _aggregate_ledger_entries(
        union_by_name([ledger, reversed_entries, new_entries])
    )


def _aggregate_ledger_entries(entries: DataFrame) -> DataFrame:
    default_entry = entries.sparkSession.sql(
        f"SELECT '{DUPLICATE_REASON}' AS exclusion_reason, 0L AS rows_excluded"
    )
    return (
        union_by_name([entries, default_entry])
        .groupBy("exclusion_reason")
        .agg(
            F.sum("rows_excluded").alias("rows_excluded"),
            total_or_zero("revenue_excluded").alias("revenue_excluded"),
        )
        .where(f"rows_excluded > 0 OR exclusion_reason = '{DUPLICATE_REASON}'")
        .withColumn("note", map_lookup("exclusion_reason", EXCLUSION_NOTES))
    )
