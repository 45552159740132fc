"""Definitions of the named measures.

A base metric is computed directly from a table. Every other measure is a formula whose parameter names
identify the measures it depends on; any function following this convention can be used as a custom measure.
Measures are unrounded, ratios are fractions, and sums and counts over no rows are null.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit

from tallyhouse.functions.labels import (
    growth_colour,
    growth_text,
    format_compact_amount,
)
from tallyhouse.functions.money import change, growth_rate, ratio
from tallyhouse.functions.totals import LINE_AGGREGATES
from tallyhouse.measures.periods import TIME_METRICS
from tallyhouse.schemas import EXACT_AMOUNT

Formula = Callable[..., Column]
Measure = str | Formula

# Aggregated over RFM-scored customers. Grouped and filtered by customer attributes only.
CUSTOMER_METRICS = {
    "scored_customers": "nullif(count(*), 0)",
    "repeat_customers": "nullif(count_if(frequency_orders > 1), 0)",
    "avg_recency_days": "avg(recency_days)",
    "customer_lifetime_value": "sum(monetary_revenue)::decimal(22,2)",
}
# Aggregated over the cohort retention matrix (0 to 100 scale). Grouped and filtered by cohort attributes only.
COHORT_METRICS = {
    "cohorts": "nullif(count(DISTINCT cohort_month), 0)",
    "avg_retention_pct": "try_divide(double(sum(retention_pct)), count(*))",
}
# Net revenue over all products and ship-to countries, and the dense rank among product descriptions.
TOTAL_REVENUE = "total_revenue"
PRODUCT_RANK = "product_revenue_rank"

BASE_METRICS = (
    *LINE_AGGREGATES,
    *TIME_METRICS,
    TOTAL_REVENUE,
    PRODUCT_RANK,
    *CUSTOMER_METRICS,
    *COHORT_METRICS,
)
FORMULAS: dict[str, Formula] = {}


def _listed(formula: Formula) -> Formula:
    FORMULAS[formula.__name__] = formula
    return formula


@_listed
def return_rate(returned_revenue: Column, gross_revenue: Column) -> Column:
    """Returned revenue as a fraction of gross revenue."""
    return ratio(returned_revenue, gross_revenue)


@_listed
def avg_order_value(net_revenue: Column, total_orders: Column) -> Column:
    """Net revenue per order. Credit notes are not counted as orders."""
    return ratio(net_revenue, total_orders)


@_listed
def avg_basket_size(units_sold: Column, total_orders: Column) -> Column:
    """Net units per order."""
    return ratio(units_sold, total_orders)


@_listed
def revenue_per_customer(net_revenue: Column, active_customers: Column) -> Column:
    """Net revenue, including guest revenue, per known customer."""
    return ratio(net_revenue, active_customers)


@_listed
def returning_customers(active_customers: Column, new_customers: Column) -> Column:
    """The number of active customers whose first order falls outside the group."""
    return active_customers - coalesce(new_customers, lit(0))


@_listed
def repeat_rate(repeat_customers: Column, scored_customers: Column) -> Column:
    """The fraction of RFM-scored customers with more than one invoice."""
    return ratio(repeat_customers, scored_customers)


@_listed
def revenue_yoy(net_revenue: Column, net_revenue_ly: Column) -> Column:
    """Year-over-year change in revenue; null in the first year."""
    return change(net_revenue, net_revenue_ly).cast(EXACT_AMOUNT)


@_listed
def revenue_yoy_pct(net_revenue: Column, net_revenue_ly: Column) -> Column:
    """Year-over-year revenue growth rate."""
    return growth_rate(net_revenue, net_revenue_ly)


@_listed
def orders_yoy_pct(total_orders: Column, orders_ly: Column) -> Column:
    """Year-over-year growth rate of the order count."""
    return growth_rate(total_orders, orders_ly)


@_listed
def revenue_yoy_like_for_like(
    net_revenue: Column, aligned_revenue_ly: Column
) -> Column:
    """Year-over-year revenue growth rate, comparing a partial month with only the same days of last year."""
    return growth_rate(net_revenue, aligned_revenue_ly)


@_listed
def revenue_mom_pct(net_revenue: Column, net_revenue_pm: Column) -> Column:
    """Month-over-month revenue growth rate."""
    return growth_rate(net_revenue, net_revenue_pm)


@_listed
def share_of_total_revenue(net_revenue: Column, total_revenue: Column) -> Column:
    """The group's share of revenue across all products and countries, for the same dates and customers."""
    return ratio(net_revenue, total_revenue)


@_listed
def kpi_revenue_label(net_revenue: Column) -> Column:
    """Net revenue formatted for a KPI card."""
    return format_compact_amount(net_revenue)


@_listed
def yoy_indicator(net_revenue: Column, net_revenue_ly: Column) -> Column:
    """Year-over-year revenue growth formatted for a KPI card."""
    return growth_text(net_revenue, net_revenue_ly)


@_listed
def yoy_colour(net_revenue: Column, net_revenue_ly: Column) -> Column:
    """The colour of the growth indicator."""
    return growth_colour(net_revenue, net_revenue_ly)


MEASURES = (*BASE_METRICS, *FORMULAS)


def _resolve_formula(measure: Measure) -> Formula:
    if callable(measure):
        return measure
    if measure not in FORMULAS:
        raise ValueError(
            f"Unknown measure {measure!r}; choose from {', '.join(sorted(MEASURES))}"
        )
    return FORMULAS[measure]


def _get_dependencies(measure: Measure) -> list[str]:
    return list(inspect.signature(_resolve_formula(measure)).parameters)


def name_of(measure: Measure) -> str:
    """Return the output column name of a measure."""
    return measure.__name__ if callable(measure) else measure


def resolve_base_metrics(measures: Iterable[Measure]) -> set[str]:
    """Recursively resolve measures to the base metrics they depend on."""
    base_metrics = set()
    for measure in measures:
        base_metrics |= (
            {measure}
            if measure in BASE_METRICS
            else resolve_base_metrics(_get_dependencies(measure))
        )
    return base_metrics


def value_of(measure: Measure) -> Column:
    """Build a measure's expression from its base metric columns."""
    if measure in BASE_METRICS:
        return col(measure)
    return _resolve_formula(measure)(*map(value_of, _get_dependencies(measure)))
