"""Query the star schema: attribute definitions, dimension joins, filtering and aggregation."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import replace
from functools import reduce
from operator import and_
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, broadcast, col, grouping_id, lit

from tallyhouse.functions.money import total
from tallyhouse.functions.totals import (
    COUNT_AGGREGATES,
    group_by_counted_column,
    get_grain_columns,
    get_line_aggregates,
)
from tallyhouse.operators.combine import merge_by_key, allow_skew_split, union_by_name
from tallyhouse.operators.customers import customer_rfm
from tallyhouse.operators.facts import is_known_customer
from tallyhouse.operators.presentation import view_dim_country, view_dim_customer
from tallyhouse.sources.scratch import materialise
from tallyhouse.warehouse import Warehouse

# Maps an attribute name to a value, a collection of values, or a function that builds a predicate from the
# attribute's column. A value of None matches nulls, such as customers without a segment.
Filters = Mapping[str, Any]

MONTH_ATTRIBUTES = frozenset(
    {
        "year",
        "quarter",
        "quarter_name",
        "year_quarter",
        "month",
        "month_name",
        "month_short",
        "year_month",
    }
    | {"month_start", "month_end", "is_complete_month"}
)
DATE_ATTRIBUTES = MONTH_ATTRIBUTES | {
    "date_key",
    "full_date",
    "day_of_month",
    "day_of_week",
    "day_name",
    "day_short",
    "week_of_year",
    "day_of_year",
    "is_weekend",
}
ITEM_ATTRIBUTES = frozenset({"product_key", "stock_code", "description"})
PRODUCT_ATTRIBUTES = ITEM_ATTRIBUTES | {"product_category"}
SHIP_TO_ATTRIBUTES = frozenset(
    {"country_key", "country", "iso2", "region", "is_domestic"}
)
ACCOUNT_ATTRIBUTES = frozenset(
    {
        "customer_key",
        "customer_id",
        "customer_label",
        "is_known_customer",
        "home_country",
        "home_region",
    }
)
SCORE_ATTRIBUTES = frozenset(
    {
        "rfm_segment",
        "rfm_cell",
        "r_score",
        "f_score",
        "m_score",
        "first_order_date",
        "last_order_date",
    }
    | {"tenure_days", "recency_days", "frequency_orders", "monetary_revenue"}
)
CUSTOMER_ATTRIBUTES = ACCOUNT_ATTRIBUTES | SCORE_ATTRIBUTES
LINE_ATTRIBUTES = frozenset(
    {"invoice_no", "invoice_ts", "unit_price", "is_return", "is_first_order"}
)
STAR_ATTRIBUTES = (
    DATE_ATTRIBUTES
    | PRODUCT_ATTRIBUTES
    | SHIP_TO_ATTRIBUTES
    | CUSTOMER_ATTRIBUTES
    | LINE_ATTRIBUTES
)


def select_filters(filters: Filters, attributes: Collection[str]) -> Filters:
    """Return the filters that apply to the given attributes."""
    return {
        name: criterion for name, criterion in filters.items() if name in attributes
    }


def passes(filters: Filters) -> Column:
    """Return a predicate that is true for rows matching every filter."""
    return reduce(
        and_,
        (
            _filter_condition(col(name), criterion)
            for name, criterion in filters.items()
        ),
        lit(True),
    )


def _filter_condition(attribute: Column, criterion: Any) -> Column:
    if callable(criterion):
        return criterion(attribute)
    values = (
        list(criterion)
        if isinstance(criterion, Collection) and not isinstance(criterion, str)
        else [criterion]
    )
    predicate = attribute.isin([value for value in values if value is not None])
    return predicate | attribute.isNull() if None in values else predicate


def rename_home_columns(customers: DataFrame) -> DataFrame:
    """Prefix the customer's country and region with `home_` to distinguish them from the ship-to columns."""
    return customers.withColumnsRenamed(
        {"country": "home_country", "region": "home_region"}
    )


def join_customer_accounts(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Left join lines to customer accounts. Guest lines share one hot key, so a broadcast join avoids shuffling them."""
    is_guest = is_known_customer().eqNullSafe(False)
    known_df = lines.where(~is_guest).join(
        allow_skew_split(accounts), "customer_key", "left"
    )
    return union_by_name(
        [
            known_df,
            lines.where(is_guest).join(
                broadcast(accounts.where(is_guest)), "customer_key", "left"
            ),
        ]
    )


def with_customers_joined(
    warehouse: Warehouse, attributes: Collection[str]
) -> Warehouse:
    """Return a warehouse whose fact table is pre-joined to the requested customer attributes and materialised.

    This avoids repeating the joins across many `sales_lines` calls with these attributes.
    """
    fact = warehouse.fact_sales.drop(
        *{"sale_key", "invoice_line", "stock_code", "unit_price"}.difference(attributes)
    )
    required_cols = CUSTOMER_ATTRIBUTES.intersection(attributes) - {
        *fact.columns,
        "is_known_customer",
    }
    if not required_cols:
        return warehouse
    if cols := sorted(required_cols & ACCOUNT_ATTRIBUTES):
        fact = join_customer_accounts(
            fact,
            rename_home_columns(view_dim_customer(warehouse)).select(
                "customer_key", *cols
            ),
        )
    if cols := sorted(required_cols & SCORE_ATTRIBUTES):
        fact = join_customer_accounts(
            fact, customer_rfm(warehouse).select("customer_key", *cols)
        )
    return replace(warehouse, fact_sales=materialise(fact, "lines-with-customers"))


def sales_lines(
    warehouse: Warehouse,
    attributes: Iterable[str],
    filters: Filters | None = None,
    summed: bool = True,
) -> DataFrame:
    """Return the requested attributes, `line_revenue` and `quantity` for the lines matching `filters`.

    Only referenced dimensions are joined. The small date and country dimensions are joined first. Lines are then
    pre-aggregated to the coarsest usable grain, which greatly reduces the input to the larger product and customer
    joins. An output row may therefore represent many lines, and callers must aggregate again. Callers that do so
    immediately can pass `summed=False` to pre-aggregate only when those larger joins are needed.
    """
    attributes, filters = list(dict.fromkeys(attributes)), filters or {}
    lines = warehouse.fact_sales.withColumn("is_known_customer", is_known_customer())
    missing_cols = {*attributes, *filters} - set(lines.columns)
    lines = lines.where(passes(select_filters(filters, lines.columns)))

    def join_dimension(
        df: DataFrame, dimension: DataFrame, keys: list[str], dim_cols: frozenset[str]
    ) -> DataFrame:
        required_cols = missing_cols & dim_cols
        joined_df = df.join(
            dimension.select(*keys, *sorted(required_cols)), keys, "left"
        )
        return joined_df.where(passes(select_filters(filters, required_cols)))

    if missing_cols & DATE_ATTRIBUTES:
        # Including the month in the join keys lets a date filter prune partitions of a persisted fact table.
        keys = (
            ["date_key", "year_month"]
            if select_filters(filters, missing_cols & DATE_ATTRIBUTES)
            else ["date_key"]
        )
        lines = join_dimension(lines, warehouse.dim_date, keys, DATE_ATTRIBUTES)
    if missing_cols & SHIP_TO_ATTRIBUTES:
        lines = join_dimension(
            lines, view_dim_country(warehouse), ["country_key"], SHIP_TO_ATTRIBUTES
        )

    grain = set(attributes) & set(lines.columns)
    if missing_cols & PRODUCT_ATTRIBUTES:
        grain.add("product_key")
    if missing_cols & CUSTOMER_ATTRIBUTES:
        grain.add("customer_key")
    is_high_cardinality = grain & ITEM_ATTRIBUTES and grain & {
        "invoice_no",
        "customer_key",
    }
    joins_large_dimension = missing_cols & (PRODUCT_ATTRIBUTES | CUSTOMER_ATTRIBUTES)
    if (summed or joins_large_dimension) and not is_high_cardinality:
        lines = lines.groupBy(*sorted(grain)).agg(
            total("line_revenue").alias("line_revenue"),
            F.sum("quantity").alias("quantity"),
        )

    if missing_cols & PRODUCT_ATTRIBUTES:
        lines = join_dimension(
            lines, warehouse.dim_product, ["product_key"], PRODUCT_ATTRIBUTES
        )
    if missing_cols & ACCOUNT_ATTRIBUTES:
        lines = join_dimension(
            lines,
            rename_home_columns(view_dim_customer(warehouse)),
            ["customer_key"],
            ACCOUNT_ATTRIBUTES,
        )
    if missing_cols & SCORE_ATTRIBUTES:
        lines = join_dimension(
            lines, customer_rfm(warehouse), ["customer_key"], SCORE_ATTRIBUTES
        )
    lines = lines.select(*attributes, "line_revenue", "quantity")
    return allow_skew_split(lines) if joins_large_dimension else lines


def sales_totals(
    warehouse: Warehouse,
    by: Sequence[str],
    metrics: Sequence[str],
    filters: Filters | None = None,
    rollup: bool = False,
) -> DataFrame:
    """Aggregate `metrics` for each combination of the `by` attributes present in the sales lines.

    With `rollup`, also return subtotals for each prefix of `by` and a grand total row, which is always present.
    The `depth` column holds the prefix length.
    """
    by_product = not PRODUCT_ATTRIBUTES.isdisjoint([*by, *(filters or {})])

    def aggregate(metrics: Sequence[str], by: Sequence[str], rollup: bool) -> DataFrame:
        if (
            rollup
            and COUNT_AGGREGATES.intersection(metrics)
            and len(by) > 1
            and ITEM_ATTRIBUTES.intersection(by)
        ):
            # The product join spreads each invoice across partitions, so count the higher rollup levels without it.
            leaf_totals = aggregate(metrics, by, False).withColumn(
                "depth", lit(len(by))
            )
            return union_by_name([aggregate(metrics, by[:-1], True), leaf_totals])
        lines = sales_lines(
            warehouse,
            [*by, *get_grain_columns(metrics)],
            filters,
            summed=not by_product,
        )
        if not rollup:
            return lines.groupBy(*by).agg(*get_line_aggregates(*metrics))
        depth = len(by) - bit_count(grouping_id())
        return lines.rollup(*by).agg(
            depth.alias("depth"), *get_line_aggregates(*metrics)
        )

    # Aggregate separately where combining is costly. By product, a distinct count shuffles nearly every line along with
    # all the other metrics. A rollup would replicate each invoice once per level for sums, and again for customer counts.
    dfs = [
        aggregate(subset, by, rollup)
        for subset in (
            group_by_counted_column(metrics) if by_product or rollup else [metrics]
        )
    ]
    if rollup:
        return merge_by_key(
            [*dfs, warehouse.spark.sql("SELECT 0 AS depth")], ["depth", *by]
        )
    return merge_by_key(dfs, by) if len(dfs) > 1 else dfs[0]
