"""Tests that the tiled nearest-neighbour search matches brute force exactly."""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.neighbours import nearest_neighbours
from tests.llm.support import as_multiset, make_data_dir, make_df

VECTOR_SCHEMA = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})


def as_rows(pairs):
    return [{"vec_id": vec_id, "embedding": vector} for vec_id, vector in pairs]


def brute_force_neighbours(query_vectors, candidates, k):
    def dot_product(left, right):
        return reduce(lambda acc, pair: acc + pair[0] * pair[1], zip(left, right), 0.0)

    for query_id, query in query_vectors:
        scored = sorted(
            (-dot_product(query, vector), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scored[:k], 1)
        )


@pytest.mark.parametrize(
    "width, block_values", [(16, 1 << 20), (16, 200), (1100, 1 << 20)]
)
def test_matches_brute_force_with_varying_norms_and_duplicate_vectors(
    spark, width, block_values
):
    rng = np.random.default_rng(width)
    vectors = rng.normal(size=(300, width)) * rng.lognormal(size=(300, 1))
    vectors[::3] = vectors[0]
    vectors[1::30] = vectors[0] * (1 + rng.normal(size=(10, width)) * 1e-4)
    pairs = list(enumerate(vectors.astype(np.float32).tolist()))
    candidates = make_df(spark, as_rows(pairs), VECTOR_SCHEMA)
    actual = nearest_neighbours(
        candidates.where("vec_id % 10 = 0"), candidates, 7, block_values
    )
    assert as_multiset(actual.collect()) == as_multiset(
        brute_force_neighbours(pairs[::10], pairs, 7)
    )


def test_invalid_vectors_are_excluded(spark, tmp_path):
    valid = [
        (0, [1.0, 2.0]),
        (-20, [2.0**100, 1.0]),
        (1, [-1.0, 2.0**-100]),
        (2, [3.0, 1.0]),
        (2, [3.0, 1.0]),
    ]
    invalid = [
        (20, None),
        (40, []),
        (60, [0.0, -0.0]),
        (80, [1.0, None]),
        (100, [math.nan, 1.0]),
        (3, [math.inf, 1.0]),
    ]
    rows = as_rows([*valid, *invalid, (None, [9.0, 9.0]), (120, [1.0, 2.0, 3.0])])
    actual = queries.embedding_neighbours(
        spark, make_data_dir(tmp_path, rows, "embeddings", VECTOR_SCHEMA)
    )
    assert as_multiset(actual.collect()) == as_multiset(
        brute_force_neighbours(valid[:2], valid, 20)
    )
