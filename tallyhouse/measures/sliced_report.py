"""Report datasets for all saved slicer selections; the number of scans is independent of the selection count."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    collect_list,
    explode,
    grouping_id,
    lit,
    nullif,
)

from tallyhouse.functions.money import total
from tallyhouse.functions.totals import get_line_aggregates
from tallyhouse.measures import reports
from tallyhouse.measures.definitions import TOTAL_REVENUE, value_of
from tallyhouse.measures.evaluate import (
    PRODUCT_HIERARCHY,
    evaluate_measures,
    measure_columns,
)
from tallyhouse.measures.slicers import (
    SLICERS,
    SELECTION_ID,
    expand_selections,
    count_distinct_per_selection,
    compute_headline_metrics,
    join_to_cells,
    sliced_monthly_trend,
)
from tallyhouse.operators.cohorts import cohort_matrix
from tallyhouse.operators.combine import merge_by_key
from tallyhouse.operators.customers import UNSCORED
from tallyhouse.operators.star import sales_totals
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import materialise
from tallyhouse.warehouse import Warehouse

_PAGE_FILTERS = reports.filter_complete_months()
_ADDITIVE_METRICS = ("net_revenue", "gross_revenue", "returned_revenue", "units_sold")


def build_sliced_datasets(
    warehouse: Warehouse, selections: DataFrame
) -> dict[str, DataFrame]:
    """Return the `reports` datasets keyed by name, each with `selection_id` as its first column."""
    cells = materialise(
        expand_selections(warehouse, selections, list(SLICERS)), "cells"
    )
    headline_metrics, monthly_trend, product_totals, country_segment_totals = (
        run_concurrently(
            warehouse.spark,
            lambda: materialise(
                compute_headline_metrics(warehouse, selections), "headline"
            ),
            lambda: materialise(sliced_monthly_trend(warehouse, selections), "months"),
            lambda: _sum_per_selection(
                warehouse, cells, [*PRODUCT_HIERARCHY, "is_return"]
            ),
            lambda: _sum_per_selection(warehouse, cells, ["country", "rfm_segment"]),
        )
    )
    country_segment_totals = country_segment_totals.withColumn(
        "rfm_segment", nullif("rfm_segment", lit(UNSCORED))
    )
    card_metrics = headline_metrics.join(
        country_segment_totals.groupBy(SELECTION_ID).agg(
            *get_line_aggregates("units_sold")
        ),
        SELECTION_ID,
        "left",
    )
    description_totals = product_totals.groupBy(SELECTION_ID, "description").agg(
        *get_line_aggregates("units_sold", "net_revenue")
    )

    def select_card_measures(measures: Sequence[str]) -> DataFrame:
        return card_metrics.select(SELECTION_ID, *measure_columns(measures))

    def select_monthly_measures(*measures: str) -> DataFrame:
        return monthly_trend.select(SELECTION_ID, "year_month", *measures).dropna(
            "all", subset=measures
        )

    def build_revenue_bars(totals: DataFrame, attribute: str) -> DataFrame:
        return reports.with_bar_sort_order(
            totals.groupBy(SELECTION_ID, attribute).agg(
                *get_line_aggregates("net_revenue")
            ),
            attribute,
            [SELECTION_ID],
        )

    def replicate_per_selection(df: DataFrame) -> DataFrame:
        with_selection_ids = df.withColumn(
            "states", selections.select(collect_list(SELECTION_ID)).scalar()
        )
        return with_selection_ids.select(
            explode("states").alias(SELECTION_ID), *df.columns
        )

    return {
        "overview_cards": select_card_measures(reports.HEADLINE_MEASURES),
        "monthly_revenue_trend": select_monthly_measures(
            "net_revenue", "revenue_3m_moving_avg"
        ),
        "revenue_by_country": build_revenue_bars(country_segment_totals, "country"),
        "yoy_by_month": select_monthly_measures(
            "net_revenue", "net_revenue_ly", "revenue_yoy_pct"
        ),
        "top_products": reports.top_by_revenue(
            description_totals.drop("units_sold"), reports.TOP_RANKS, [SELECTION_ID]
        ),
        "product_cards": select_card_measures(reports.PRODUCT_CARD_MEASURES),
        "product_matrix": _build_product_matrix(
            warehouse, cells, product_totals, headline_metrics
        ),
        "units_vs_revenue": reports.top_by_revenue(
            description_totals, reports.PLOTTED_RANKS, [SELECTION_ID]
        ),
        "customer_cards": select_card_measures(reports.CUSTOMER_CARD_MEASURES),
        "new_vs_returning": _build_new_vs_returning(warehouse, cells),
        "revenue_by_segment": build_revenue_bars(country_segment_totals, "rfm_segment"),
        "recency_vs_value": _build_recency_vs_value(warehouse, selections),
        "cohort_matrix": replicate_per_selection(cohort_matrix(warehouse)),
        "slicer_values": replicate_per_selection(reports.slicer_values(warehouse)),
        "revenue_by_category": build_revenue_bars(product_totals, "product_category"),
    }


def _sum_per_selection(
    warehouse: Warehouse, cells: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Sum revenue and quantity per selection and `by`, pre-aggregating per cell to limit join fan-out."""
    grain = list(dict.fromkeys([*SLICERS, *by]))
    cell_totals = sales_totals(
        warehouse, grain, ["net_revenue", "units_sold"], _PAGE_FILTERS
    )
    aggregates = [
        total("net_revenue").alias("line_revenue"),
        F.sum("units_sold").alias("quantity"),
    ]
    return materialise(
        join_to_cells(cell_totals, cells).groupBy(SELECTION_ID, *by).agg(*aggregates),
        "state-sums",
    )


def _build_product_matrix(
    warehouse: Warehouse,
    cells: DataFrame,
    product_totals: DataFrame,
    headline_metrics: DataFrame,
) -> DataFrame:
    grouping_sets = [[SELECTION_ID, *PRODUCT_HIERARCHY[:depth]] for depth in range(3)]
    depth = (len(PRODUCT_HIERARCHY) - bit_count(grouping_id())).alias("depth")
    metric_dfs = [
        product_totals.groupingSets(
            grouping_sets, SELECTION_ID, *PRODUCT_HIERARCHY
        ).agg(depth, *get_line_aggregates(*_ADDITIVE_METRICS)),
        headline_metrics.selectExpr(SELECTION_ID, "0 AS depth", "total_orders"),
    ]
    for _, *by in grouping_sets[1:]:
        order_counts = count_distinct_per_selection(
            warehouse,
            cells,
            "invoice_no",
            {**_PAGE_FILTERS, "is_return": False},
            "total_orders",
            by,
        )
        metric_dfs.append(order_counts.withColumn("depth", lit(len(by))))
    metrics = merge_by_key(
        metric_dfs, [SELECTION_ID, "depth", *PRODUCT_HIERARCHY]
    ).join(headline_metrics.select(SELECTION_ID, TOTAL_REVENUE), SELECTION_ID)
    return metrics.select(
        SELECTION_ID,
        reports.product_level(),
        *PRODUCT_HIERARCHY,
        *measure_columns(reports.MATRIX_MEASURES),
        value_of("share_of_total_revenue").alias("share_of_total"),
    )


def _build_new_vs_returning(warehouse: Warehouse, cells: DataFrame) -> DataFrame:
    known_customer_filters = {**_PAGE_FILTERS, "is_known_customer": True}
    count_dfs = [
        count_distinct_per_selection(
            warehouse, cells, "customer_key", filters, name, ["year_month"]
        )
        for name, filters in (
            ("active_customers", known_customer_filters),
            ("new_customers", {**known_customer_filters, "is_first_order": True}),
        )
    ]
    keys = [SELECTION_ID, "year_month"]
    return merge_by_key(count_dfs, keys).select(
        *keys, *measure_columns(["new_customers", "returning_customers"])
    )


def _build_recency_vs_value(warehouse: Warehouse, selections: DataFrame) -> DataFrame:
    measures = ["avg_recency_days", "customer_lifetime_value"]
    customers = evaluate_measures(
        warehouse, measures, ["rfm_segment", "customer_label"]
    )
    selected_customers = join_to_cells(
        customers, expand_selections(warehouse, selections, ["rfm_segment"])
    )
    return selected_customers.select(SELECTION_ID, "customer_label", *measures)
