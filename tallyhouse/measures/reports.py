"""Datasets for the three report pages.

Each takes the slicer selection as `filters`. The pages exclude the incomplete month, which would look like
a sharp drop in sales next to complete months.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    date_format,
    dense_rank,
    desc,
    get,
    lit,
    right,
    row_number,
    to_date,
)

from tallyhouse.measures.definitions import Measure, name_of
from tallyhouse.measures.evaluate import (
    DATE_HIERARCHY,
    GEOGRAPHY_HIERARCHY,
    PRODUCT_HIERARCHY,
    drill,
    evaluate_measures,
)
from tallyhouse.operators.combine import union_by_name
from tallyhouse.operators.customers import customer_rfm
from tallyhouse.operators.presentation import view_dim_product
from tallyhouse.operators.star import Filters, passes
from tallyhouse.warehouse import Warehouse

HEADLINE_MEASURES = (
    "net_revenue",
    "total_orders",
    "active_customers",
    "avg_order_value",
    "return_rate",
)
PRODUCT_CARD_MEASURES = ("units_sold", "avg_basket_size", "returned_revenue")
CUSTOMER_CARD_MEASURES = ("active_customers", "repeat_rate", "revenue_per_customer")
MATRIX_MEASURES = ("net_revenue", "units_sold", "total_orders", "return_rate")
TOP_RANKS = 10
PLOTTED_RANKS = 200


def filter_complete_months(filters: Filters | None = None) -> Filters:
    """Restrict `filters` to complete months, preserving any existing condition on `is_complete_month`."""
    filters, flag = filters or {}, "is_complete_month"
    if flag not in filters:
        return {**filters, flag: True}
    return {
        **filters,
        flag: lambda is_complete: is_complete & passes({flag: filters[flag]}),
    }


def top_by_revenue(
    df: DataFrame, ranks: int, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Add a dense `revenue_rank` and return the rows in the top `ranks` ranks, including ties.

    Spark applies the rank limit within each task first, so only candidate rows are shuffled.
    """
    rank_window = Window.partitionBy(*partition_by).orderBy(desc("net_revenue"))
    return df.withColumn("revenue_rank", dense_rank().over(rank_window)).where(
        col("revenue_rank") <= ranks
    )


def _evaluate_visual(
    warehouse: Warehouse,
    measures: Sequence[str],
    by: Sequence[str],
    filters: Filters | None,
) -> DataFrame:
    return evaluate_measures(warehouse, measures, by, filter_complete_months(filters))


def with_bar_sort_order(
    df: DataFrame, attribute: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Add a bar chart `sort_order`: by revenue descending, then by `attribute`."""
    sort_window = Window.partitionBy(*partition_by).orderBy(
        desc("net_revenue"), asc_nulls_last(attribute)
    )
    return df.withColumn("sort_order", row_number().over(sort_window))


def _build_revenue_bars(
    warehouse: Warehouse, attribute: str, filters: Filters | None
) -> DataFrame:
    return with_bar_sort_order(
        _evaluate_visual(warehouse, ["net_revenue"], [attribute], filters), attribute
    )


def _select_by_depth(*level_values: Column | str) -> Column:
    """Select the value at the row's drill `depth`, where 0 is the grand total; strings are treated as literals."""
    return get(array(*[lit(value).cast("string") for value in level_values]), "depth")


def product_level() -> Column:
    """Return the hierarchy level name for a product matrix row's `depth`."""
    return _select_by_depth("total", "category", "product").alias("level")


def slicer_values(warehouse: Warehouse) -> DataFrame:
    """Return the available values for the four slicers, including values with no sales."""
    sources = {
        "year": warehouse.dim_date.where("is_complete_month"),
        "region": warehouse.dim_country,
        "product_category": view_dim_product(warehouse),
        "rfm_segment": customer_rfm(warehouse),
    }
    slicer_dfs = [
        df.selectExpr(f"'{name}' AS slicer", f"string({name}) AS value")
        for name, df in sources.items()
    ]
    return union_by_name(slicer_dfs).distinct()


def overview_cards(warehouse: Warehouse, filters: Filters | None = None) -> DataFrame:
    """Return net revenue, orders, active customers, average order value and return rate."""
    return _evaluate_visual(warehouse, HEADLINE_MEASURES, [], filters)


def monthly_revenue_trend(
    warehouse: Warehouse, filters: Filters | None = None
) -> DataFrame:
    """Return net revenue by month, with its three-month moving average."""
    return _evaluate_visual(
        warehouse, ["net_revenue", "revenue_3m_moving_avg"], ["year_month"], filters
    )


def yoy_by_month(warehouse: Warehouse, filters: Filters | None = None) -> DataFrame:
    """Compare each month's revenue with the same month in the prior year."""
    return _evaluate_visual(
        warehouse,
        ["net_revenue", "net_revenue_ly", "revenue_yoy_pct"],
        ["year_month"],
        filters,
    )


def revenue_by_country(
    warehouse: Warehouse, filters: Filters | None = None
) -> DataFrame:
    """Return net revenue by ship-to country display name, ranked in descending order."""
    return _build_revenue_bars(warehouse, "country", filters)


def revenue_by_category(
    warehouse: Warehouse, filters: Filters | None = None
) -> DataFrame:
    """Return net revenue by product category, ranked in descending order."""
    return _build_revenue_bars(warehouse, "product_category", filters)


def revenue_by_segment(
    warehouse: Warehouse, filters: Filters | None = None
) -> DataFrame:
    """Return net revenue by segment, ranked in descending order; guests and unscored customers have a null segment."""
    return _build_revenue_bars(warehouse, "rfm_segment", filters)


def top_products(
    warehouse: Warehouse, filters: Filters | None = None, ranks: int = TOP_RANKS
) -> DataFrame:
    """Return the top products by revenue; stock codes that share a description are aggregated together."""
    return top_by_revenue(
        _evaluate_visual(warehouse, ["net_revenue"], ["description"], filters), ranks
    )


def units_vs_revenue(
    warehouse: Warehouse, filters: Filters | None = None, ranks: int = PLOTTED_RANKS
) -> DataFrame:
    """Return units sold and net revenue for the top product descriptions by revenue."""
    return top_by_revenue(
        _evaluate_visual(
            warehouse, ["units_sold", "net_revenue"], ["description"], filters
        ),
        ranks,
    )


def product_cards(warehouse: Warehouse, filters: Filters | None = None) -> DataFrame:
    """Return units sold, average basket size and returned revenue."""
    return _evaluate_visual(warehouse, PRODUCT_CARD_MEASURES, [], filters)


def product_matrix(warehouse: Warehouse, filters: Filters | None = None) -> DataFrame:
    """Return measures by category and product description, with subtotals and a grand total."""
    share_measure = "share_of_total_revenue"
    rollup_df = drill(
        warehouse,
        [*MATRIX_MEASURES, share_measure],
        PRODUCT_HIERARCHY,
        filter_complete_months(filters),
    )
    return rollup_df.select(
        product_level(),
        *PRODUCT_HIERARCHY,
        *MATRIX_MEASURES,
        col(share_measure).alias("share_of_total"),
    )


def customer_cards(warehouse: Warehouse, filters: Filters | None = None) -> DataFrame:
    """Return active customers, repeat rate and revenue per customer."""
    return _evaluate_visual(warehouse, CUSTOMER_CARD_MEASURES, [], filters)


def new_vs_returning(warehouse: Warehouse, filters: Filters | None = None) -> DataFrame:
    """Count new and returning customers by month."""
    return _evaluate_visual(
        warehouse, ["new_customers", "returning_customers"], ["year_month"], filters
    )


def recency_vs_value(warehouse: Warehouse, filters: Filters | None = None) -> DataFrame:
    """Return recency and lifetime value for every scored customer."""
    return _evaluate_visual(
        warehouse,
        ["avg_recency_days", "customer_lifetime_value"],
        ["customer_label"],
        filters,
    )


def date_drill(
    warehouse: Warehouse, measures: Sequence[Measure], filters: Filters | None = None
) -> DataFrame:
    """Return measures by year, quarter, month and day; `sort_order` puts each period before its subperiods."""
    year, quarter, month, day = map(col, DATE_HIERARCHY)
    month_label = date_format(to_date(month), "MMM")
    return drill(warehouse, measures, DATE_HIERARCHY, filters).select(
        _select_by_depth("total", "year", "quarter", "month", "date").alias("level"),
        _select_by_depth("all", year, quarter, month, day).alias("period"),
        _select_by_depth("All", year, right(quarter, lit(2)), month_label, day).alias(
            "label"
        ),
        row_number().over(Window.orderBy(*DATE_HIERARCHY)).alias("sort_order"),
        *map(name_of, measures),
    )


def geography_drill(
    warehouse: Warehouse, measures: Sequence[Measure], filters: Filters | None = None
) -> DataFrame:
    """Return measures by ship-to region and country, with subtotals and a grand total."""
    rollup_df = drill(warehouse, measures, GEOGRAPHY_HIERARCHY, filters)
    level = _select_by_depth("total", "region", "country").alias("level")
    return rollup_df.select(level, *GEOGRAPHY_HIERARCHY, *map(name_of, measures))
