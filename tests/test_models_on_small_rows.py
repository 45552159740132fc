"""Tests for estimates and models on small synthetic datasets with exactly known results."""

from collections import Counter
from datetime import date, timedelta

import pytest

from tallyhouse.models import recommend
from tallyhouse.models.categories import predict_product_categories
from tallyhouse.models.clusters import cluster_customers
from tallyhouse.models.forecast import forecast_daily_revenue
from tallyhouse.queries import insights
from tallyhouse.queries.sql import statement
from tallyhouse.queries.workspace import warehouse_for
from tests.support import (
    assert_same_rows,
    make_line,
    collect_rows,
    run_duckdb_query,
    values_by,
    make_warehouse,
)


def over(data_dir, query_name, sql):
    """Run `sql` in DuckDB with one of the package's .sql files available as the CTE `rows`."""
    return run_duckdb_query(data_dir, f"WITH rows AS ({statement(query_name)}) {sql}")


@pytest.fixture(scope="module")
def purchases(awkward_dir):
    """Return sale lines for known customers, with `age` in days before the cutoff."""
    return over(
        awkward_dir,
        "described_sales",
        """SELECT *, (SELECT max(full_date) FROM rows) - full_date - 90 AS age
           FROM rows WHERE known_customer IS NOT NULL AND NOT is_return""",
    )


def test_repeat_purchase_features_use_only_pre_cutoff_data(
    spark, awkward_dir, purchases
):
    expected = {}
    for customer in {row["customer_key"] for row in purchases if row["age"] >= 0}:
        customer_rows = [row for row in purchases if row["customer_key"] == customer]
        pre_cutoff = [row for row in customer_rows if row["age"] >= 0]
        invoices = {row["invoice_no"] for row in pre_cutoff}
        expected[customer] = (
            min(row["age"] for row in pre_cutoff),
            len(invoices),
            len(pre_cutoff) < len(customer_rows),
        )
    actual_df = insights.predict_repeat_purchase(spark, awkward_dir).where(
        "probability BETWEEN 0 AND 1"
    )
    assert (
        values_by(
            actual_df,
            "customer_key",
            "recency_days",
            "frequency_orders",
            "bought_again",
        )
        == expected
    )


def test_recommendations_match_brute_force_top_k(
    spark, awkward_dir, purchases, tiny_ranges
):
    train_rows = sorted(
        (row for row in purchases if row["age"] >= 0), key=lambda row: -row["age"]
    )
    latest_age = {
        (row["customer_key"], row["stock_code"]): row["age"] for row in train_rows
    }
    category = {row["stock_code"]: row["product_category"] for row in train_rows}
    popularity = Counter()
    global_counts = Counter(category[code] for _, code in latest_age)
    for (_, code), age in latest_age.items():
        weight = recommend.HALF_WEIGHT_AGE_DAYS / (recommend.HALF_WEIGHT_AGE_DAYS + age)
        popularity.update({code: weight, category[code]: weight})

    def score_product(customer, code):
        customer_counts = Counter(
            category[bought_code]
            for buyer, bought_code in latest_age
            if buyer == customer
        )
        prior = (
            recommend.PRIOR_PRODUCTS
            * global_counts[category[code]]
            / global_counts.total()
        )
        affinity = (customer_counts[category[code]] + prior) / (
            customer_counts.total() + recommend.PRIOR_PRODUCTS
        )
        return affinity * popularity[code] / popularity[category[code]]

    warehouse = warehouse_for(spark, awkward_dir)
    for k in (2, 10):
        expected = []
        for customer in {customer for customer, _ in latest_age}:
            scores = [
                score_product(customer, code)
                for code in category
                if (customer, code) not in latest_age
            ]
            top_k = enumerate(sorted(scores, reverse=True)[:k], start=1)
            expected += [
                {"customer_key": customer, "product_rank": rank, "score": score}
                for rank, score in top_k
            ]
        actual_df = recommend.recommend_products(warehouse, k).drop(
            "stock_code", "bought_later"
        )
        assert_same_rows(collect_rows(actual_df), expected)


def test_forecast_captures_weekly_seasonality_despite_outlier(spark):
    def get_baseline_revenue(day):
        return [10, 10, 10, 30, 10, 0, 5][day.weekday()]

    days = [date(2024, 1, 1) + timedelta(days=offset) for offset in range(140)]
    rows = [
        make_line(str(day), quantity=get_baseline_revenue(day), at=str(day))
        for day in days
    ]
    warehouse = make_warehouse(
        spark,
        [
            *rows,
            make_line("bulk", quantity=100_000, at="2024-04-18"),
            make_line(at=None),
        ],
    )
    forecast = values_by(
        forecast_daily_revenue(warehouse), "full_date", "forecast_revenue"
    )
    assert forecast == pytest.approx(
        {day: get_baseline_revenue(day) for day in days[-28:]}
    )


def test_clustering_separates_three_customer_profiles(spark):
    rows = [make_line(str(i), quantity=100 ** (i % 3), customer=i) for i in range(12)]
    clusters_df = cluster_customers(
        make_warehouse(
            spark,
            [
                *rows,
                make_line(customer=None),
                make_line("C1", quantity=-1, customer=99),
            ],
        )
    )
    assert values_by(
        clusters_df.where("distance < 1e-9"), "customer_key", "cluster"
    ) == {key: key % 3 + 1 for key in range(12)}


def test_categories_are_learned_from_training_rows_only(spark):
    descriptions = {
        "10001": "OAK MUG",
        "10002": "oak jug",
        "10003": "OAK BOWL",
        "10004": "JUTE BAG",
        "10006": "JUTE WRAP",
        "10005": "SANTA",
        "10007": "Jute, 2m",
        "10008": "???",
        "10009": None,
    }
    warehouse = make_warehouse(
        spark,
        [make_line(code=code, description=text) for code, text in descriptions.items()],
    )
    predictions_df = predict_product_categories(warehouse).where("split != 'train'")
    assert values_by(predictions_df, "stock_code", "split", "predicted_category") == {
        "10005": ("test", "Kitchen & Dining"),
        "10007": ("unlabelled", "Bags & Wrap"),
        "10008": ("unlabelled", "Kitchen & Dining"),
    }
