"""Compare measures with a row-by-row Python reference implementation across groupings and filters."""

from collections import defaultdict
from datetime import timedelta
from functools import cache

import pytest
from dateutil.relativedelta import relativedelta

from tallyhouse import drill, evaluate_measures
from tallyhouse.functions.money import ratio
from tallyhouse.measures.definitions import (
    BASE_METRICS,
    COHORT_METRICS,
    CUSTOMER_METRICS,
    MEASURES,
)
from tallyhouse.measures.periods import TRAILING_DAYS
from tallyhouse.operators.star import (
    DATE_ATTRIBUTES,
    PRODUCT_ATTRIBUTES,
    SHIP_TO_ATTRIBUTES,
)
from tallyhouse.queries.measures import all_measures
from tallyhouse.queries.sql import statement
from tallyhouse.queries.workspace import warehouse_for
from tests.support import assert_same_rows, collect_rows, run_duckdb_query, values_by

ALL_METRICS = [
    name for name in BASE_METRICS if name not in (*CUSTOMER_METRICS, *COHORT_METRICS)
]
# When no metric needs daily grain, sales are pre-aggregated by month.
MONTHLY_METRICS = [
    name for name in ALL_METRICS if name not in (*TRAILING_DAYS, "aligned_revenue_ly")
]
DAY = timedelta(days=1)


@pytest.fixture
def warehouse(spark, awkward_dir, tiny_ranges):
    return warehouse_for(spark, awkward_dir)


@cache
def star_in_python(folder):
    """Return the denormalised fact rows and the date dimension rows, computed with DuckDB."""
    segments = {
        row["customer_key"]: row["rfm_segment"]
        for row in run_duckdb_query(folder, statement("customer_rfm"))
    }
    home_regions = {
        row["customer_key"]: row["region"]
        for row in run_duckdb_query(folder, statement("dim_customer"))
    }
    lines = [
        row
        | {
            "rfm_segment": segments.get(row["customer_key"]),
            "home_region": home_regions[row["customer_key"]],
        }
        for row in run_duckdb_query(folder, statement("described_sales"))
    ]
    return lines, run_duckdb_query(folder, statement("dim_date"))


def group_rows(rows, group_cols, filters):
    groups = defaultdict(list)
    for row in rows:
        if all(row[name] in values for name, values in filters.items()):
            groups[tuple((name, row[name]) for name in group_cols)].append(row)
    return groups


def sum_or_none(lines, column="line_revenue"):
    values = [row[column] for row in lines if row[column] is not None]
    return sum(values) if values else None


def count_distinct_or_none(lines, column):
    return len({row[column] for row in lines} - {None}) or None


def shift_back_months(days, months):
    """Shift a set of dates back by the given number of months.

    If the set contains the last two days of a month, the result extends to the end of the target month.
    """
    shifted_days = {day - relativedelta(months=months) for day in days}
    for day in days:
        if (day + DAY).day == 1 and day - DAY in days:
            shifted_days |= {
                day + relativedelta(months=-months, day=day_of_month)
                for day_of_month in range(day.day, 32)
            }
    return shifted_days


def reference_metrics(folder, group_cols, filters):
    lines, calendar = star_in_python(folder)
    first_day = min(row["full_date"] for row in calendar)
    cutoff = max(row["full_date"] for row in lines)

    def filter_and_group(rows, attributes):
        return group_rows(
            rows,
            [name for name in group_cols if name in attributes],
            {name: filters[name] for name in filters if name in attributes},
        )

    periods = {
        key: {row["full_date"] for row in rows}
        for key, rows in filter_and_group(calendar, DATE_ATTRIBUTES).items()
    }
    selected_days = set().union(*periods.values())
    total_attributes = (
        {*group_cols, *filters}
        - DATE_ATTRIBUTES
        - PRODUCT_ATTRIBUTES
        - SHIP_TO_ATTRIBUTES
    )
    total_groups = filter_and_group(lines, total_attributes)
    groups = filter_and_group(lines, {*group_cols, *filters} - DATE_ATTRIBUTES)

    def compute_metrics(
        group_key, days, prior_year_days, prior_month_days, three_months_ago
    ):
        def filter_by_date(predicate, rows=groups[group_key]):
            return [row for row in rows if predicate(row["full_date"])]

        def compute_ytd_revenue(as_of_date):
            return sum_or_none(
                filter_by_date(
                    lambda day: day.year == as_of_date.year and day <= as_of_date
                )
            )

        def compute_moving_avg(window_days):
            return float(
                sum_or_none(
                    filter_by_date(
                        lambda day: period_end - window_days * DAY < day <= period_end
                    )
                )
                or 0
            ) / min(window_days, (period_end - first_day).days + 1)

        period_end = max(days)
        period_rows = filter_by_date(days.__contains__)
        day_limit = cutoff.day if period_end + relativedelta(day=31) > cutoff else 31
        monthly_revenues = [
            sum_or_none(rows)
            for rows in group_rows(
                filter_by_date(lambda day: three_months_ago < day <= period_end),
                ["year_month"],
                {},
            ).values()
        ]
        product_revenues = {
            sum_or_none(rows)
            for rows in group_rows(period_rows, ["description"], {}).values()
        }
        return {
            "net_revenue": sum_or_none(period_rows),
            "gross_revenue": sum_or_none(period_rows, "sold"),
            "returned_revenue": sum_or_none(period_rows, "returned")
            and abs(sum_or_none(period_rows, "returned")),
            "units_sold": sum_or_none(period_rows, "quantity"),
            "invoices": count_distinct_or_none(period_rows, "invoice_no"),
            "total_orders": count_distinct_or_none(period_rows, "sale_invoice"),
            "return_invoices": count_distinct_or_none(period_rows, "return_invoice"),
            "active_customers": count_distinct_or_none(period_rows, "known_customer"),
            "new_customers": count_distinct_or_none(period_rows, "new_customer"),
            "net_revenue_pm": sum_or_none(
                filter_by_date(prior_month_days.__contains__)
            ),
            "net_revenue_ly": sum_or_none(filter_by_date(prior_year_days.__contains__)),
            "aligned_revenue_ly": sum_or_none(
                filter_by_date(
                    lambda day: day in prior_year_days and day.day <= day_limit
                )
            ),
            "orders_ly": count_distinct_or_none(
                filter_by_date(prior_year_days.__contains__), "sale_invoice"
            ),
            "revenue_3m_moving_avg": (
                float(sum(monthly_revenues)) / len(monthly_revenues)
                if monthly_revenues
                else None
            ),
            "revenue_7d_moving_avg": compute_moving_avg(7),
            "revenue_30d_moving_avg": compute_moving_avg(30),
            "revenue_ytd": compute_ytd_revenue(period_end),
            "revenue_ytd_ly": compute_ytd_revenue(max(prior_year_days)),
            "running_total_revenue": sum_or_none(
                filter_by_date(lambda day: day in selected_days and day <= period_end)
            ),
            "total_revenue": sum_or_none(
                filter_by_date(
                    days.__contains__,
                    total_groups[
                        tuple(item for item in group_key if item[0] in total_attributes)
                    ],
                )
            ),
            "product_revenue_rank": (
                1
                + sum(
                    revenue > sum_or_none(period_rows) for revenue in product_revenues
                )
                if period_rows
                else None
            ),
        }

    for period_key, days in periods.items():
        lookback_dates = (
            shift_back_months(days, 12),
            shift_back_months(days, 1),
            max(shift_back_months(days, 3)),
        )
        yield from (
            dict(period_key + group_key)
            | compute_metrics(group_key, days, *lookback_dates)
            for group_key in groups
        )


def test_all_measures_can_be_evaluated_together(spark, small_dir):
    rows = collect_rows(all_measures(spark, small_dir))
    assert all(any(row[name] is not None for row in rows) for name in MEASURES)


def test_customer_and_cohort_measures_ignore_unrelated_attributes(warehouse):
    measures = ["customer_lifetime_value", "avg_retention_pct"]
    lifetime_value, retention = evaluate_measures(warehouse, measures).first()
    by_region_df = evaluate_measures(
        warehouse,
        measures,
        ["region"],
        {"year": 2023, "product_category": "Kitchen & Dining"},
    )
    assert set(values_by(by_region_df, "region", *measures).values()) == {
        (lifetime_value, retention)
    }
    by_segment = values_by(
        evaluate_measures(warehouse, measures[:1], ["rfm_segment"]),
        "rfm_segment",
        measures[0],
    )
    assert sum(by_segment.values()) == lifetime_value
    filtered_df = evaluate_measures(
        warehouse, measures, filters={"rfm_segment": "Loyal", "months_since": 0}
    )
    assert tuple(filtered_df.first()) == (by_segment["Loyal"], 100)


def test_accepts_function_as_custom_measure(warehouse):
    def revenue_per_unit_and_order(avg_order_value, units_sold):
        return ratio(avg_order_value, units_sold)

    row = evaluate_measures(
        warehouse, [revenue_per_unit_and_order, "avg_order_value", "units_sold"]
    ).first()
    assert row.revenue_per_unit_and_order == pytest.approx(
        row.avg_order_value / row.units_sold
    )


def test_rollup_matches_per_level_evaluation(warehouse):
    measures = ["net_revenue", "total_orders", "active_customers"]
    hierarchy = ["rfm_segment", "product_category"]
    per_level_df = drill(warehouse, [*measures, "net_revenue_pm"], hierarchy).drop(
        "net_revenue_pm"
    )
    assert_same_rows(
        collect_rows(drill(warehouse, measures, hierarchy)), collect_rows(per_level_df)
    )


@pytest.mark.parametrize(
    ("measures", "by", "message"),
    [
        (["profit"], [], "Unknown measure"),
        (["net_revenue"], ["colour"], "colour"),
        (["net_revenue"], ["cohort_month"], "Cohorts"),
    ],
)
def test_invalid_measure_or_grouping_raises(warehouse, measures, by, message):
    with pytest.raises(ValueError, match=message):
        evaluate_measures(warehouse, measures, by)
