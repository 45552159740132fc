"""Publish a warehouse to consumers as temporary views, BI datasets and a denormalised export."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame

from tallyhouse.measures import reports
from tallyhouse.measures.sliced_report import build_sliced_datasets
from tallyhouse.measures.slicers import SELECTION_ID
from tallyhouse.operators import (
    cohorts,
    customers,
    presentation,
    products,
    quality,
    sales,
)
from tallyhouse.operators.combine import as_build_side
from tallyhouse.operators.star import Filters, join_customer_accounts
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import scratch_step
from tallyhouse.sources.store import TableStore, Version
from tallyhouse.warehouse import Warehouse

View = Callable[[Warehouse], DataFrame]

IMPORTED_VIEWS: dict[str, View] = {
    "vw_dim_date": presentation.view_dim_date,
    "vw_dim_product": presentation.view_dim_product,
    "vw_dim_customer": presentation.view_dim_customer,
    "vw_dim_country": presentation.view_dim_country,
    "vw_fact_sales": presentation.view_fact_sales,
    "vw_customer_rfm": customers.customer_rfm,
    "vw_cohort_retention": cohorts.cohort_retention,
}
VIEWS: dict[str, View] = {
    **IMPORTED_VIEWS,
    "vw_kpi_summary": sales.kpi_summary,
    "vw_monthly_sales": sales.monthly_sales,
    "vw_daily_sales": sales.daily_sales,
    "vw_product_performance": products.product_performance,
    "vw_country_performance": sales.country_performance,
    "vw_returns_analysis": sales.returns_analysis,
    "vw_data_quality": quality.data_quality_report,
}

REPORT_PAGES: dict[str, list[View]] = {
    "overview": [
        reports.overview_cards,
        reports.monthly_revenue_trend,
        reports.revenue_by_country,
        reports.yoy_by_month,
        reports.top_products,
    ],
    "products": [
        reports.product_cards,
        reports.product_matrix,
        reports.units_vs_revenue,
    ],
    "customers": [
        reports.customer_cards,
        reports.new_vs_returning,
        reports.revenue_by_segment,
        reports.recency_vs_value,
        cohorts.cohort_matrix,
    ],
    "shared": [reports.slicer_values, reports.revenue_by_category],
}
# Slicer filters do not apply to these views.
UNFILTERED_VIEWS = (cohorts.cohort_matrix, reports.slicer_values)

STAR_EXPORT_COLUMNS = (
    "invoice_no",
    "invoice_line",
    "invoice_ts",
    "year_month",
    "is_complete_month",
    "stock_code",
    "description",
    "product_category",
    "customer_label",
    "home_country",
    "rfm_segment",
    "ship_country",
    "ship_region",
    "quantity",
    "line_revenue",
    "is_return",
)


def register_views(warehouse: Warehouse) -> None:
    """Register the fourteen analytics views as temporary views in this session, replacing any existing ones."""
    view_dfs = run_concurrently(
        warehouse.spark, *[partial(view, warehouse) for view in VIEWS.values()]
    )
    for name, df in zip(VIEWS, view_dfs):
        df.createOrReplaceTempView(name)


def _overwrite_views(
    warehouse: Warehouse, views: Mapping[str, View], location: str
) -> Version:
    with TableStore(warehouse.spark, location).change() as draft:

        def write_view(name: str) -> None:
            draft.write(name, views[name](warehouse))

        run_concurrently(
            warehouse.spark, *[partial(write_view, name) for name in views]
        )
    return draft


def publish_analytics(warehouse: Warehouse, location: str) -> Version:
    """Register all views and overwrite the materialised copies of the seven that a BI tool imports."""
    register_views(warehouse)
    return _overwrite_views(warehouse, IMPORTED_VIEWS, location)


def refresh_report_datasets(
    warehouse: Warehouse, location: str, filters: Filters | None = None
) -> Version:
    """Atomically overwrite the datasets of all report pages, so that no page mixes two warehouse versions.

    `filters` holds the slicer selections and any cross-filter applied by clicking a visual.
    """
    datasets = {
        dataset.__name__: (
            dataset
            if dataset in UNFILTERED_VIEWS
            else partial(dataset, filters=filters)
        )
        for page in REPORT_PAGES.values()
        for dataset in page
    }
    return _overwrite_views(warehouse, datasets, location)


def refresh_sliced_report(
    warehouse: Warehouse, selections: DataFrame, location: str
) -> Version:
    """Atomically overwrite all report datasets for every saved slicer selection, partitioned by selection."""
    with scratch_step(warehouse.spark), TableStore(
        warehouse.spark, location
    ).change() as draft:
        draft.keep_only()
        datasets = build_sliced_datasets(warehouse, selections)
        writes = [
            partial(
                draft.write, name, df.hint("rebalance", SELECTION_ID), [SELECTION_ID]
            )
            for name, df in datasets.items()
        ]
        run_concurrently(warehouse.spark, *writes)
    return draft


def sales_star(warehouse: Warehouse) -> DataFrame:
    """Denormalise the fact table with date, product, customer, segment and country attributes.

    Only rows for known customers are sorted, and the sort runs before the text attributes are added.
    """
    dates = warehouse.dim_date.select("date_key", "is_complete_month")
    countries = warehouse.dim_country.selectExpr(
        "country_key", "country_clean AS ship_country", "region AS ship_region"
    )
    product_lookup = as_build_side(
        warehouse.dim_product.select("product_key", "description")
    )
    accounts = (
        presentation.view_dim_customer(warehouse)
        .selectExpr("customer_key", "customer_label", "country AS home_country")
        .join(
            customers.customer_rfm(warehouse).select("customer_key", "rfm_segment"),
            "customer_key",
            "left",
        )
    )
    return (
        join_customer_accounts(
            warehouse.fact_sales.join(dates, "date_key", "left"), accounts
        )
        .join(product_lookup, "product_key", "left")
        .join(countries, "country_key", "left")
        .select(*STAR_EXPORT_COLUMNS)
    )


def export_sales_star(warehouse: Warehouse, location: str) -> DataFrame:
    """Overwrite the denormalised drill-through table at `location`, and return the stored table."""
    return _overwrite_views(warehouse, {"sales_star": sales_star}, location).read(
        "sales_star"
    )
