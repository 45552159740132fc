"""Reconcile the analysis views against their equivalent measures.

The two sides are computed independently: the views round first and use row-based lookbacks, while the
measures are unrounded and use calendar-based lookbacks. They can diverge when, for example, a month is missing.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyhouse.functions.totals import COUNT_AGGREGATES
from tallyhouse.measures.evaluate import evaluate_measures
from tallyhouse.operators.combine import union_by_name
from tallyhouse.operators.sales import daily_sales, kpi_summary, monthly_sales
from tallyhouse.warehouse import Warehouse

# The views round twice, to a penny or to a hundredth of a percent.
TOLERANCE = 0.011

# Mappings from view column to equivalent measure, one for each of the three views.
OVERALL_METRICS = {
    "net_revenue": "net_revenue",
    "total_orders": "total_orders",
    "return_rate_pct": "return_rate",
}
MONTHLY_METRICS = {
    "yoy_growth_pct": "revenue_yoy_pct",
    "revenue_3mo_moving_avg": "revenue_3m_moving_avg",
    "new_customers": "new_customers",
}
DAILY_METRICS = {"revenue_7d_moving_avg": "revenue_7d_moving_avg"}


def _unpivot_metrics(
    df: DataFrame, by: Sequence[str], metric_exprs: Mapping[str, str], value_col: str
) -> DataFrame:
    period = col(by[0]).cast("string") if by else lit("all")
    columns = [
        F.expr(f"double({expr}) AS {metric}") for metric, expr in metric_exprs.items()
    ]
    return df.select(period.alias("period"), *columns).unpivot(
        "period", list(metric_exprs), "measure", value_col
    )


def _scale_to_view_units(view_col: str, measure: str) -> str:
    if measure in COUNT_AGGREGATES:
        return f"coalesce({measure}, 0)"
    return f"{measure} * 100" if view_col.endswith("_pct") else measure


def cross_check_measures(warehouse: Warehouse) -> DataFrame:
    """Return one row per metric and period, with the view value, the measure value and whether they agree."""
    # Skip the first six days, where the daily view averages over a shorter window than the measure does.
    full_window_df = daily_sales(warehouse).orderBy("full_date").offset(6)
    comparisons = [
        (kpi_summary(warehouse), [], OVERALL_METRICS),
        (monthly_sales(warehouse), ["year_month"], MONTHLY_METRICS),
        (full_window_df, ["full_date"], DAILY_METRICS),
    ]
    view_dfs, measure_dfs = [], []
    for view_df, by, metrics in comparisons:
        view_dfs.append(
            _unpivot_metrics(
                view_df, by, {view_col: view_col for view_col in metrics}, "view_value"
            )
        )
        measure_df = evaluate_measures(warehouse, list(metrics.values()), by)
        scaled_exprs = {
            view_col: _scale_to_view_units(view_col, measure)
            for view_col, measure in metrics.items()
        }
        measure_dfs.append(
            _unpivot_metrics(measure_df, by, scaled_exprs, "measure_value")
        )
    values_match = F.expr(
        f"coalesce(abs(view_value - measure_value) < {TOLERANCE}, view_value <=> measure_value)"
    )
    return (
        union_by_name(view_dfs)
        .join(union_by_name(measure_dfs), ["measure", "period"], "left")
        .withColumn("agrees", values_match)
    )
