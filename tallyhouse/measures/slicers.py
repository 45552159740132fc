"""Report metrics for many saved slicer selections at once, without a fact table scan per selection.

A selection has a `selection_id` and the arrays `sale_years`, `regions`, `categories` and `segments`; a null or
empty array applies no filter. The rules and the calendar define the possible values, so each selection is
expanded into its matching cells (combinations of slicer values), which are then equi-joined to sales.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_intersect,
    array_size,
    bit_or,
    col,
    collect_set,
    explode,
    expr,
    lit,
    when,
)

from tallyhouse.functions.money import total
from tallyhouse.functions.totals import get_line_aggregates
from tallyhouse.measures.definitions import (
    TOTAL_REVENUE,
    resolve_base_metrics,
    value_of,
)
from tallyhouse.measures.evaluate import evaluate_measures, measure_columns
from tallyhouse.measures.periods import Periods
from tallyhouse.measures.reports import (
    HEADLINE_MEASURES,
    top_by_revenue,
    filter_complete_months,
)
from tallyhouse.operators.combine import merge_by_key, allow_skew_split
from tallyhouse.operators.customers import UNSCORED
from tallyhouse.operators.star import Filters, sales_lines, sales_totals
from tallyhouse.rules import (
    FALLBACK_CATEGORY,
    FALLBACK_REGION,
    FALLBACK_SEGMENT,
    UNDESCRIBED_CATEGORY,
)
from tallyhouse.sources.scratch import materialise
from tallyhouse.warehouse import Warehouse

SELECTION_ID = "selection_id"
# Maps each slicer attribute to the array column that holds its selected values.
SLICERS = {
    "year": "sale_years",
    "region": "regions",
    "product_category": "categories",
    "rfm_segment": "segments",
}


def sliced_measures(warehouse: Warehouse, selections: DataFrame) -> DataFrame:
    """Return headline measures, share of total and repeat rate per selection, even if it matches no rows.

    The share's denominator ignores region and category filters; repeat rate is filtered only by segment.
    """
    return compute_headline_metrics(warehouse, selections).select(
        SELECTION_ID,
        *measure_columns(HEADLINE_MEASURES),
        value_of("share_of_total_revenue").alias("share_of_total"),
        *measure_columns(["repeat_rate"]),
    )


def compute_headline_metrics(warehouse: Warehouse, selections: DataFrame) -> DataFrame:
    """Return one row per selection with the base metrics for `sliced_measures`."""
    page_filters = filter_complete_months()
    revenue_metrics = ["net_revenue", "gross_revenue", "returned_revenue"]
    cells = expand_selections(warehouse, selections, list(SLICERS))
    revenue = materialise(
        _preaggregate_revenue(warehouse, [*SLICERS, "is_return"], page_filters),
        "cell-revenue",
    )
    denominator_revenue = join_to_cells(
        revenue, expand_selections(warehouse, selections, ["year", "rfm_segment"])
    )

    count_metrics = sorted(resolve_base_metrics(["repeat_rate"]))
    segment_counts = evaluate_measures(warehouse, count_metrics, ["rfm_segment"])
    selected_counts = segment_counts.join(
        expand_selections(warehouse, selections, ["rfm_segment"]), "rfm_segment"
    )

    metric_dfs = [
        selections.select(SELECTION_ID),
        join_to_cells(revenue, cells)
        .groupBy(SELECTION_ID)
        .agg(*get_line_aggregates(*revenue_metrics)),
        count_distinct_per_selection(
            warehouse,
            cells,
            "invoice_no",
            {**page_filters, "is_return": False},
            "total_orders",
        ),
        count_distinct_per_selection(
            warehouse,
            cells,
            "customer_key",
            {**page_filters, "is_known_customer": True},
            "active_customers",
        ),
        denominator_revenue.groupBy(SELECTION_ID).agg(
            total("line_revenue").alias(TOTAL_REVENUE)
        ),
        selected_counts.groupBy(SELECTION_ID).agg(
            *[F.sum(name).alias(name) for name in count_metrics]
        ),
    ]
    return merge_by_key(metric_dfs, [SELECTION_ID])


def sliced_monthly_trend(warehouse: Warehouse, selections: DataFrame) -> DataFrame:
    """Return monthly revenue, year-over-year growth and moving average per selection.

    A selection's years filter the output months but do not restrict their lookback windows.
    """
    measures = [
        "net_revenue",
        "net_revenue_ly",
        "revenue_yoy_pct",
        "revenue_3m_moving_avg",
    ]
    by = [SELECTION_ID, "year", "year_month"]
    periods = Periods(
        warehouse, by, filter_complete_months(), resolve_base_metrics(measures)
    )
    non_date_slicers = [attribute for attribute in SLICERS if attribute != "year"]
    revenue = _preaggregate_revenue(
        warehouse, [*non_date_slicers, periods.step_attribute], {}
    )
    (monthly_metrics,) = periods.revenue_figures(
        join_to_cells(
            revenue, expand_selections(warehouse, selections, non_date_slicers)
        )
    )
    selected_months = monthly_metrics.join(
        expand_selections(warehouse, selections, ["year"]),
        [SELECTION_ID, "year"],
        "left_semi",
    )
    return selected_months.select(
        SELECTION_ID, "year_month", *measure_columns(measures)
    )


def sliced_top_products(
    warehouse: Warehouse, selections: DataFrame, ranks: int = 10
) -> DataFrame:
    """Return the top product descriptions by revenue per selection, including ties."""
    cells = expand_selections(warehouse, selections, list(SLICERS))
    revenue = _preaggregate_revenue(
        warehouse, [*SLICERS, "description"], filter_complete_months()
    )
    description_totals = (
        join_to_cells(revenue, cells)
        .groupBy(SELECTION_ID, "description")
        .agg(*get_line_aggregates("net_revenue"))
    )
    return top_by_revenue(description_totals, ranks, [SELECTION_ID])


def _get_slicer_values(warehouse: Warehouse, attribute: str) -> Column:
    """Return an array of all selectable values for an attribute."""
    if attribute == "year":
        return warehouse.dim_date.select(collect_set("year")).scalar()
    rules = warehouse.rules
    values = {
        "region": {*rules.region_countries, FALLBACK_REGION},
        "product_category": {
            *rules.category_keywords,
            UNDESCRIBED_CATEGORY,
            FALLBACK_CATEGORY,
        },
        "rfm_segment": {*rules.segment_conditions, FALLBACK_SEGMENT},
    }
    return lit(sorted(values[attribute]))


def expand_selections(
    warehouse: Warehouse, selections: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Explode each selection into one row per matching combination of attribute values.

    Guests and unscored customers can't be selected explicitly, but are included when there is no segment filter.
    """
    for attribute in attributes:
        selected_values = col(SLICERS[attribute])
        selectable_values = col("choices")
        all_values = (
            array_append(selectable_values, UNSCORED)
            if attribute == "rfm_segment"
            else selectable_values
        )
        matching_values = when(
            array_size(selected_values) > 0,
            array_intersect(selected_values, selectable_values),
        ).otherwise(all_values)
        selections = selections.withColumn(
            "choices", _get_slicer_values(warehouse, attribute)
        )
        selections = selections.withColumn(attribute, explode(matching_values))
    return selections.select(SELECTION_ID, *attributes)


def join_to_cells(sales: DataFrame, cells: DataFrame) -> DataFrame:
    """Inner join `sales` to `cells` on the slicer attributes present in `cells`."""
    join_keys = [name for name in SLICERS if name in cells.columns]
    return allow_skew_split(sales.fillna({"rfm_segment": UNSCORED})).join(
        cells, join_keys
    )


def _preaggregate_revenue(
    warehouse: Warehouse, by: Sequence[str], filters: Filters
) -> DataFrame:
    """Pre-aggregate revenue to the grain in `by` to limit fan-out when joining to selections."""
    return sales_totals(warehouse, by, ["net_revenue"], filters).withColumnRenamed(
        "net_revenue", "line_revenue"
    )


def count_distinct_per_selection(
    warehouse: Warehouse,
    cells: DataFrame,
    column: str,
    filters: Filters,
    output_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Count distinct values of a fact column, grouped by selection and the attributes in `by`.

    Distinct counts are not additive across cells. To avoid replicating every line per selection, each cell stores
    its selections as a bitmask in 64-bit words. Masks are ORed per value, and only distinct masks are unpacked.
    """
    bitmasks = cells.groupBy(*SLICERS, expr("selection_id >> 6 AS word")).agg(
        expr("bit_or(1L << int(selection_id & 63)) AS states")
    )
    return (
        join_to_cells(
            sales_lines(warehouse, [*SLICERS, *by, column], filters),
            allow_skew_split(bitmasks),
        )
        .groupBy("word", *by, column)
        .agg(bit_or("states").alias("states"))
        .groupBy("word", *by, "states")
        .count()
        .withColumn(
            "bit",
            expr("explode(filter(sequence(0, 63), bit -> bit_get(states, bit) = 1))"),
        )
        .groupBy(expr("(word << 6) + bit AS selection_id"), *by)
        .agg(F.sum("count").alias(output_col))
    )
