"""Base aggregates (sums and distinct counts) over fact lines, shared by views and measures."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import expr

from tallyhouse.rules import GUEST_KEY
from tallyhouse.schemas import EXACT_AMOUNT


class LineAggregate(NamedTuple):
    """A SQL aggregate and the grain that pre-aggregation must preserve. Any distinct-count column comes first."""

    aggregate: str
    grain: tuple[str, ...] = ()


_AMOUNT_TYPE = EXACT_AMOUNT.simpleString()
_IS_KNOWN_CUSTOMER = f"customer_key != {GUEST_KEY}"

# Distinct counts use FILTER instead of CASE so that Spark expands each row once per counted column, not per count.
LINE_AGGREGATES = {
    "net_revenue": LineAggregate(f"sum(line_revenue)::{_AMOUNT_TYPE}"),
    "gross_revenue": LineAggregate(
        f"(sum(line_revenue) FILTER (WHERE NOT is_return))::{_AMOUNT_TYPE}",
        ("is_return",),
    ),
    "returned_revenue": LineAggregate(
        f"abs(sum(line_revenue) FILTER (WHERE is_return))::{_AMOUNT_TYPE}",
        ("is_return",),
    ),
    "units_sold": LineAggregate("sum(quantity)"),
    "invoices": LineAggregate("count(DISTINCT invoice_no)", ("invoice_no",)),
    "total_orders": LineAggregate(
        "count(DISTINCT invoice_no) FILTER (WHERE NOT is_return)",
        ("invoice_no", "is_return"),
    ),
    "return_invoices": LineAggregate(
        "count(DISTINCT invoice_no) FILTER (WHERE is_return)",
        ("invoice_no", "is_return"),
    ),
    "active_customers": LineAggregate(
        f"count(DISTINCT customer_key) FILTER (WHERE {_IS_KNOWN_CUSTOMER})",
        ("customer_key",),
    ),
    "new_customers": LineAggregate(
        f"count(DISTINCT customer_key) FILTER (WHERE is_first_order AND {_IS_KNOWN_CUSTOMER})",
        ("customer_key", "is_first_order"),
    ),
}
COUNT_AGGREGATES = frozenset(
    name
    for name, line_agg in LINE_AGGREGATES.items()
    if line_agg.aggregate.startswith("count")
)


def get_line_aggregates(*names: str) -> list[Column]:
    """Return the named aggregate expressions. On empty input, sums are null and counts are 0."""
    return [expr(f"{LINE_AGGREGATES[name].aggregate} AS {name}") for name in names]


def get_grain_columns(names: Iterable[str]) -> list[str]:
    """Return the fact table grain columns required by the named aggregates."""
    return [column for name in names for column in LINE_AGGREGATES[name].grain]


def group_by_counted_column(names: Iterable[str]) -> list[list[str]]:
    """Group aggregate names by their distinct-count column, with all sums in a separate group."""
    groups: dict[str | None, list[str]] = {}
    for name in names:
        groups.setdefault(
            LINE_AGGREGATES[name].grain[0] if name in COUNT_AGGREGATES else None, []
        ).append(name)
    return list(groups.values())
