"""Match returns to their most likely original sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, datediff, struct

from tallyhouse.operators.combine import allow_skew_split, union_by_name
from tallyhouse.operators.facts import is_known_customer
from tallyhouse.operators.ordering import RunningTotal, add_running_totals
from tallyhouse.sources.scratch import materialise

_PAIR = ["customer_key", "product_key"]


def match_returns_to_sales(fact: DataFrame) -> DataFrame:
    """Match each return line to the latest sale line for the same customer and product at or before the return.

    This is an as-of join. Lines for each customer-product pair with a return are ordered by time and given a running
    count of sales, which serves as the join key between a return and its sale. The count is computed over range
    partitions, so no task has to hold the full history, or even one day, of a high-volume pair.
    """
    lines = fact.select(
        *_PAIR,
        "stock_code",
        "invoice_ts",
        "is_return",
        "invoice_no",
        "invoice_line",
        "quantity",
    )
    customer_lines = lines.where(is_known_customer()).withColumn(
        "sales", (~col("is_return")).cast("int")
    )
    returned_pairs = allow_skew_split(
        customer_lines.where("is_return").select(*_PAIR).distinct()
    )
    events = materialise(
        customer_lines.join(returned_pairs, _PAIR, "left_semi"), "return-events"
    )
    order = [*_PAIR, "invoice_ts", "is_return", "invoice_no", "invoice_line"]
    numbered_df = materialise(
        add_running_totals(events, order, {"sale_no": RunningTotal("sales", within=2)}),
        "counted-events",
    )

    sale = struct("invoice_ts", "invoice_no", "invoice_line", "quantity").alias("sale")
    sales = numbered_df.where("NOT is_return").select(*_PAIR, "sale_no", sale)
    matched_df = numbered_df.where("is_return").join(sales, [*_PAIR, "sale_no"], "left")
    return union_by_name(
        [matched_df, lines.where(col("is_return") & ~is_known_customer())]
    ).select(
        "invoice_no",
        "invoice_line",
        "customer_key",
        "stock_code",
        "quantity",
        col("sale.invoice_no").alias("sale_invoice_no"),
        col("sale.invoice_line").alias("sale_invoice_line"),
        col("sale.quantity").alias("sale_quantity"),
        datediff("invoice_ts", "sale.invoice_ts").alias("days_to_return"),
    )
