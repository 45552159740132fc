"""Validate approximations against exact values and models against holdout data, using the largest sample."""

from dataclasses import replace
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from tallyhouse.queries import insights
from tallyhouse.queries.sql import statement
from tallyhouse.queries.workspace import warehouse_for
from tests.support import assert_same_rows, collect_rows, run_duckdb_query

RFM_INPUTS = ["recency_days", "frequency_orders", "monetary_revenue"]


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def sales(folder):
    attributes = "full_date, year, year_month, region, product_category, stock_code"
    columns = f"{attributes}, sale_invoice, known_customer, line_revenue"
    return pd.DataFrame(
        run_duckdb_query(
            folder, f"SELECT {columns} FROM ({statement('described_sales')})"
        )
    )


@pytest.fixture(scope="module")
def purchases(sales):
    """Return (train, holdout, cutoff) for known customers' sale lines, holding out the last 90 days."""
    cutoff = sales.full_date.max() - timedelta(days=90)
    customer_sales = sales.dropna(subset=["sale_invoice", "known_customer"]).astype(
        {"known_customer": int}
    )
    return (
        customer_sales[customer_sales.full_date <= cutoff],
        customer_sales[customer_sales.full_date > cutoff],
        cutoff,
    )


def query_to_pandas(query, spark, folder):
    return query(spark, str(folder)).toArrow().to_pandas()


def test_approx_rfm_scores_are_within_tolerance_and_preserve_ties(spark, folder):
    scores = query_to_pandas(insights.approx_rfm_scores, spark, folder).astype(
        {"monetary_revenue": float}
    )
    metrics_by_score = {
        "r_score": -scores.recency_days,
        "f_score": scores.frequency_orders,
        "m_score": scores.monetary_revenue,
    }
    for score_col, metric in metrics_by_score.items():
        percentile_rank = (metric.rank(method="min") - 1) / len(scores)
        lower_bound, upper_bound = (
            1 + np.floor(5 * (percentile_rank + tolerance)).clip(0, 4)
            for tolerance in (-0.005, 0.005)
        )
        assert scores[score_col].between(lower_bound, upper_bound).all()
        assert scores[score_col].groupby(metric).nunique().max() == 1
        assert scores[score_col].groupby(metric).first().is_monotonic_increasing


def test_clusters_have_lower_inertia_than_rfm_segments(spark, folder):
    customers = query_to_pandas(insights.customer_clusters, spark, folder).astype(
        {"monetary_revenue": float}
    )
    log_features = np.log1p(customers[RFM_INPUTS])
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)

    def compute_squared_distances(labels):
        return (
            (scaled_features - scaled_features.groupby(labels).transform("mean")) ** 2
        ).sum(axis=1)

    assert np.allclose(
        customers.distance, np.sqrt(compute_squared_distances(customers.cluster))
    )
    assert (
        compute_squared_distances(customers.cluster).sum()
        <= 0.75 * compute_squared_distances(customers.rfm_segment).sum()
    )
    assert list(
        customers.groupby("cluster").monetary_revenue.mean().sort_values().index
    ) == list(range(1, 9))


@pytest.mark.parametrize(("scale", "accuracy"), [("sf0.01", 0.75), ("sf0.1", 0.9)])
def test_category_predictions_meet_holdout_accuracy_threshold(
    spark, data_root, scale, accuracy
):
    predictions = query_to_pandas(
        insights.learn_product_categories, spark, data_root / scale
    )
    holdout = predictions[predictions.split == "test"]
    assert (holdout.predicted_category == holdout.product_category).mean() >= accuracy
    assert predictions.predicted_category.isin(
        predictions[predictions.split == "train"].product_category
    ).all()
    assert predictions.confidence.between(0, 1).all()
    assert (
        predictions.groupby(predictions.description.str.upper())
        .predicted_category.nunique()
        .max()
        == 1
    )


def test_repeat_purchase_model_meets_auc_and_calibration_thresholds(
    spark, folder, purchases
):
    train, holdout, cutoff = purchases
    predictions = (
        query_to_pandas(insights.predict_repeat_purchase, spark, folder)
        .set_index("customer_key")
        .sort_index()
    )
    history = train.groupby("known_customer")
    assert list(predictions.frequency_orders) == list(history.sale_invoice.nunique())
    assert list(predictions.recency_days) == [
        (cutoff - day).days for day in history.full_date.max()
    ]
    assert list(predictions.bought_again) == list(
        predictions.index.isin(holdout.known_customer)
    )
    n_pos = predictions.bought_again.sum()
    n_neg = (~predictions.bought_again).sum()
    assert (
        predictions.probability.rank()[predictions.bought_again].sum()
        - n_pos * (n_pos + 1) / 2
    ) / (n_pos * n_neg) >= 0.75
    assert abs(predictions.probability.mean() - predictions.bought_again.mean()) <= 0.2


def test_forecast_outperforms_constant_baseline(spark, folder, sales):
    forecast = query_to_pandas(insights.forecast_daily_revenue, spark, folder)
    age_days = (
        pd.to_datetime(sales.full_date.max()) - pd.to_datetime(sales.full_date)
    ).dt.days
    assert len(forecast) == 28 * sales.product_category.nunique()
    assert forecast.actual_revenue.sum() == sales.line_revenue[age_days < 28].sum()
    assert forecast.baseline_revenue.sum() == pytest.approx(
        float(sales.line_revenue[age_days.between(28, 55)].sum())
    )
    actual = forecast.actual_revenue.astype(float)
    assert (forecast.forecast_revenue - actual).abs().sum() <= 0.9 * (
        forecast.baseline_revenue - actual
    ).abs().sum()


def test_recommendations_exclude_past_purchases_and_outperform_popularity_baseline(
    spark, folder, purchases
):
    train, holdout, _ = purchases
    train_pairs, holdout_pairs = (
        {*zip(lines.known_customer, lines.stock_code)} for lines in (train, holdout)
    )
    recommendations = query_to_pandas(
        insights.recommend_products, spark, folder
    ).sort_values(["customer_key", "product_rank"])
    recommended_pairs = list(
        zip(recommendations.customer_key, recommendations.stock_code)
    )
    assert (
        list(recommendations.product_rank)
        == list(range(1, 11)) * train.known_customer.nunique()
    )
    assert len(set(recommended_pairs) - train_pairs) == len(recommended_pairs)
    assert list(recommendations.bought_later) == [
        pair in holdout_pairs for pair in recommended_pairs
    ]
    assert (recommendations.groupby("customer_key").score.diff().dropna() <= 0).all()

    codes_by_popularity = list(
        train.groupby("stock_code")
        .known_customer.nunique()
        .sort_values(ascending=False, kind="stable")
        .index
    )
    baseline_hits = 0
    for customer in train.known_customer.unique():
        unpurchased_codes = (
            code for code in codes_by_popularity if (customer, code) not in train_pairs
        )
        baseline_hits += sum(
            (customer, next(unpurchased_codes)) in holdout_pairs for _ in range(10)
        )
    assert recommendations.bought_later.sum() > baseline_hits


@pytest.mark.parametrize(
    ("query", "held_out_days", "truth"),
    [
        (insights.predict_repeat_purchase, 90, "bought_again"),
        (insights.recommend_products, 90, "bought_later"),
        (insights.forecast_daily_revenue, 28, "actual_revenue"),
    ],
)
def test_holdout_data_does_not_leak_into_predictions(
    spark, small_dir, monkeypatch, query, held_out_days, truth
):
    warehouse = warehouse_for(spark, small_dir)
    expected = collect_rows(query(spark, small_dir).drop(truth))
    max_date = warehouse.fact_sales.selectExpr("to_date(max(invoice_ts))").first()[0]
    filtered_sales_df = warehouse.fact_sales.where(
        f"datediff('{max_date}', invoice_ts) NOT BETWEEN 1 AND {held_out_days - 1}"
    )
    monkeypatch.setattr(
        insights,
        "warehouse_for",
        lambda *_: replace(warehouse, fact_sales=filtered_sales_df),
    )
    assert_same_rows(collect_rows(query(spark, small_dir).drop(truth)), expected)
