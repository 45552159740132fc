"""Evaluate measures grouped and filtered by any star schema attributes, with optional subtotals."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, nullifzero

from tallyhouse.functions.totals import (
    COUNT_AGGREGATES,
    LINE_AGGREGATES,
    group_by_counted_column,
)
from tallyhouse.measures.definitions import (
    COHORT_METRICS,
    CUSTOMER_METRICS,
    PRODUCT_RANK,
    TOTAL_REVENUE,
    Measure,
    resolve_base_metrics,
    name_of,
    value_of,
)
from tallyhouse.measures.periods import ORDERS_LAST_YEAR, TIME_METRICS, Periods
from tallyhouse.operators.cohorts import cohort_retention
from tallyhouse.operators.combine import merge_by_key, join_metrics, union_by_name
from tallyhouse.operators.customers import customer_rfm
from tallyhouse.operators.ordering import dense_rank_descending
from tallyhouse.operators.star import (
    CUSTOMER_ATTRIBUTES,
    DATE_ATTRIBUTES,
    PRODUCT_ATTRIBUTES,
    SHIP_TO_ATTRIBUTES,
    STAR_ATTRIBUTES,
    Filters,
    select_filters,
    passes,
    sales_lines,
    sales_totals,
    with_customers_joined,
    rename_home_columns,
)
from tallyhouse.sources.scratch import materialise
from tallyhouse.warehouse import Warehouse

COHORT_ATTRIBUTES = frozenset(
    {"cohort_month", "cohort_month_start", "activity_month", "months_since"}
)

DATE_HIERARCHY = ("year", "year_quarter", "year_month", "full_date")
PRODUCT_HIERARCHY = ("product_category", "description")
GEOGRAPHY_HIERARCHY = ("region", "country")

# At this many fact table scans or more, it is cheaper to join customers once and materialise the result.
MANY_SCANS_THRESHOLD = 5

_TOTAL_REVENUE_ATTRIBUTES = STAR_ATTRIBUTES - PRODUCT_ATTRIBUTES - SHIP_TO_ATTRIBUTES


def evaluate_measures(
    warehouse: Warehouse,
    measures: Sequence[Measure],
    by: Sequence[str] = (),
    filters: Filters | None = None,
) -> DataFrame:
    """Evaluate the measures per group, dropping groups where all are null. Without `by`, return exactly one row.

    Filters propagate only from the dimensions to the fact table. Measures over RFM-scored customers therefore
    respond only to customer attributes, and retention only to cohort attributes. A measure that ignores some
    grouping keys, as these and `total_revenue` may, is repeated across the existing groups without adding rows.
    """
    filters = filters or {}
    metrics = resolve_base_metrics(measures)
    _validate_attributes(metrics, by, filters)

    aux_aggregates = []
    if metrics.intersection(CUSTOMER_METRICS):
        rfm_df = rename_home_columns(customer_rfm(warehouse)).withColumn(
            "is_known_customer", lit(True)
        )
        aux_aggregates.append(
            _filter_and_aggregate(
                rfm_df, CUSTOMER_ATTRIBUTES, CUSTOMER_METRICS, by, filters
            )
        )
    if metrics.intersection(COHORT_METRICS):
        aux_aggregates.append(
            _filter_and_aggregate(
                cohort_retention(warehouse),
                COHORT_ATTRIBUTES,
                COHORT_METRICS,
                by,
                filters,
            )
        )
    metric_dfs = [aux_df for aux_df, keys in aux_aggregates if len(keys) == len(by)]

    sales_metrics = metrics.difference(
        CUSTOMER_METRICS, COHORT_METRICS, [TOTAL_REVENUE, PRODUCT_RANK]
    )
    if metrics & {TOTAL_REVENUE, PRODUCT_RANK} or not (sales_metrics or metric_dfs):
        sales_metrics.add("net_revenue")
    if (
        PRODUCT_ATTRIBUTES.intersection(by)
        and _estimate_fact_scans(metrics) >= MANY_SCANS_THRESHOLD
    ):
        warehouse = with_customers_joined(warehouse, [*by, *filters])
    if sales_metrics:
        metric_dfs.append(_compute_sales_metrics(warehouse, sales_metrics, by, filters))
    df = merge_by_key(metric_dfs, by) if len(metric_dfs) > 1 else metric_dfs[0]

    if PRODUCT_RANK in metrics:
        df = _with_product_rank(warehouse, df, by, filters)
    if TOTAL_REVENUE in metrics:
        df = _with_total_revenue(warehouse, df, by, filters)
    for aux_df, keys in aux_aggregates:
        if len(keys) < len(by):
            df = join_metrics(df, aux_df, keys)
    result_df = df.select(*by, *measure_columns(measures))
    return (
        result_df.dropna("all", subset=[name_of(measure) for measure in measures])
        if by
        else result_df
    )


def drill(
    warehouse: Warehouse,
    measures: Sequence[Measure],
    hierarchy: Sequence[str],
    filters: Filters | None = None,
) -> DataFrame:
    """Evaluate the measures at every hierarchy level. `depth` is the number of grouping keys; 0 is the grand total.

    Each row is computed from its underlying sales lines, since distinct counts and ratios are non-additive. A single
    rollup is used if line aggregates cover all the measures; otherwise each level is evaluated separately.
    """
    filters = filters or {}
    metrics = resolve_base_metrics(measures)
    _validate_attributes(metrics, hierarchy, filters)
    has_single_total = _TOTAL_REVENUE_ATTRIBUTES.isdisjoint(hierarchy)
    if not metrics.issubset(
        [*LINE_AGGREGATES, TOTAL_REVENUE] if has_single_total else LINE_AGGREGATES
    ):
        levels_df = union_by_name(
            evaluate_measures(
                warehouse, measures, hierarchy[:depth], filters
            ).withColumn("depth", lit(depth))
            for depth in range(len(hierarchy) + 1)
        )
        return levels_df.select("depth", *hierarchy, *map(name_of, measures))

    rollup_metrics = sorted(metrics - {TOTAL_REVENUE} | {"net_revenue"})
    df = _nullify_zero_counts(
        sales_totals(warehouse, hierarchy, rollup_metrics, filters, rollup=True)
    )
    if TOTAL_REVENUE in metrics:
        df = _with_total_revenue(warehouse, df, hierarchy, filters)
    has_value = " OR ".join(f"`{name_of(measure)}` IS NOT NULL" for measure in measures)
    return df.select("depth", *hierarchy, *measure_columns(measures)).where(
        f"depth = 0 OR {has_value}"
    )


def measure_columns(measures: Sequence[Measure]) -> list[Column]:
    """Return an aliased column for each measure, to select from a DataFrame containing their base metrics."""
    return [value_of(measure).alias(name_of(measure)) for measure in measures]


def _estimate_fact_scans(metrics: set[str]) -> int:
    """Return a lower bound on the fact table scans needed to compute the metrics by product."""
    aggregate_groups = group_by_counted_column(metrics.intersection(LINE_AGGREGATES))
    separate_scan_metrics = metrics & {ORDERS_LAST_YEAR, TOTAL_REVENUE, PRODUCT_RANK}
    return (
        len(aggregate_groups)
        + len(separate_scan_metrics)
        + bool(metrics.intersection(TIME_METRICS) - separate_scan_metrics)
    )


def _nullify_zero_counts(totals: DataFrame) -> DataFrame:
    """Replace zero counts with null, since measures define a count over no rows as null."""
    return totals.withColumns(
        {name: nullifzero(name) for name in totals.columns if name in COUNT_AGGREGATES}
    )


def _validate_attributes(
    metrics: set[str], by: Sequence[str], filters: Filters
) -> None:
    unknown = {*by, *filters} - STAR_ATTRIBUTES - COHORT_ATTRIBUTES
    if unknown:
        raise ValueError(f"Unknown attributes: {', '.join(sorted(unknown))}")
    if COHORT_ATTRIBUTES.intersection(by) and not (
        COHORT_ATTRIBUTES.issuperset(by) and metrics <= set(COHORT_METRICS)
    ):
        raise ValueError(
            "Cohorts are unrelated to the star: group only cohort measures by cohort attributes alone"
        )


def _filter_and_aggregate(
    df: DataFrame,
    attributes: Collection[str],
    aggregates: Mapping[str, str],
    by: Sequence[str],
    filters: Filters,
) -> tuple[DataFrame, list[str]]:
    """Aggregate `df` using only the filters and grouping keys in `attributes`. Return the result and the keys used."""
    keys = [name for name in by if name in attributes]
    agg_exprs = [
        expr(f"{aggregate} AS {name}") for name, aggregate in aggregates.items()
    ]
    return (
        df.where(passes(select_filters(filters, attributes)))
        .groupBy(*keys)
        .agg(*agg_exprs),
        keys,
    )


def _compute_sales_metrics(
    warehouse: Warehouse, metrics: set[str], by: Sequence[str], filters: Filters
) -> DataFrame:
    """Compute the sales line aggregates and lookback metrics for each group."""
    line_metrics = [name for name in LINE_AGGREGATES if name in metrics]
    if metrics.isdisjoint(TIME_METRICS):
        return _nullify_zero_counts(sales_totals(warehouse, by, line_metrics, filters))

    # If net revenue is the only line aggregate needed, the lookback scan already provides it.
    metric_dfs = []
    if line_metrics not in ([], ["net_revenue"]):
        metric_dfs.append(
            _nullify_zero_counts(sales_totals(warehouse, by, line_metrics, filters))
        )
        metrics = metrics.difference(line_metrics)
    periods = Periods(warehouse, by, filters, metrics)
    period_keys = [*periods.groups, periods.step_attribute]
    scan_filters = {
        **select_filters(filters, STAR_ATTRIBUTES - DATE_ATTRIBUTES),
        **periods.look_back_filters(),
    }
    metric_dfs += periods.revenue_figures(
        sales_lines(warehouse, period_keys, scan_filters)
    )
    if ORDERS_LAST_YEAR in metrics:
        invoices = sales_lines(
            warehouse, [*period_keys, "invoice_no", "is_return"], scan_filters
        )
        metric_dfs.append(periods.orders_last_year(invoices.where("NOT is_return")))
    return merge_by_key(metric_dfs, by)


def _with_total_revenue(
    warehouse: Warehouse, df: DataFrame, by: Sequence[str], filters: Filters
) -> DataFrame:
    keys = [name for name in by if name in _TOTAL_REVENUE_ATTRIBUTES]
    totals = sales_totals(
        warehouse,
        keys,
        ["net_revenue"],
        select_filters(filters, _TOTAL_REVENUE_ATTRIBUTES),
    )
    return join_metrics(
        df, totals.withColumnRenamed("net_revenue", TOTAL_REVENUE), keys
    )


def _with_product_rank(
    warehouse: Warehouse, df: DataFrame, by: Sequence[str], filters: Filters
) -> DataFrame:
    """Add each row's dense revenue rank among the product descriptions that share its other grouping keys."""
    df = materialise(df, "measures")
    if "description" in by:
        return dense_rank_descending(
            df,
            "net_revenue",
            PRODUCT_RANK,
            [name for name in by if name != "description"],
        )
    product_totals = sales_totals(
        warehouse, [*by, "description"], ["net_revenue"], filters
    )
    joined_df = join_metrics(
        product_totals.withColumnRenamed("net_revenue", "rival"),
        df.select(*by, "net_revenue"),
        by,
    )
    rank = expr(
        "if(count(*) > 0, 1 + count(DISTINCT if(rival > net_revenue, rival, NULL)), NULL)"
    )
    return join_metrics(df, joined_df.groupBy(*by).agg(rank.alias(PRODUCT_RANK)), by)
