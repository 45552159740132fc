"""Tests that incremental batch upserts produce the same result as a full rebuild."""

import random

import pytest

from tallyhouse.plans import upsert
from tallyhouse.queries.sql import statement
from tests.support import make_line, make_staging_df, values_by


def test_upsert_accumulates_counts_idempotently_and_preserves_keys(spark, location):
    batches = {
        1: [make_line(code="50000")] * 3,
        2: [make_line(code="50000", description="XMAS", country="France")] * 2
        + [make_line(code="40000", customer=2)],
        3: [make_line(code="50000", description="XMAS", country="France")] * 2
        + [make_line(code="30000", customer=None)],
    }

    def upsert_batch(batch_id):
        batch_df = make_staging_df(spark, batches[batch_id])
        products = values_by(
            upsert.upsert_dim_product(batch_df, batch_id, location),
            "product_key",
            "stock_code",
            "product_category",
        )
        return products, values_by(
            upsert.upsert_dim_customer(batch_df, batch_id, location),
            "customer_key",
            "home_country",
        )

    kitchen, uk = "Kitchen & Dining", "United Kingdom"
    upsert_batch(1)
    assert (
        upsert_batch(2)
        == upsert_batch(2)
        == ({1: ("50000", kitchen), 2: ("40000", kitchen)}, {-1: None, 1: uk, 2: uk})
    )
    assert upsert_batch(3) == (
        {1: ("50000", "Christmas"), 2: ("40000", kitchen), 3: ("30000", kitchen)},
        {-1: None, 1: "France", 2: uk},
    )
