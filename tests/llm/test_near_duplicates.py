"""Tests that MinHash signatures estimate weighted Jaccard without bias and that clusters match brute force."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.bag_minhash import Bags
from tallyhouse.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_duplicate_clusters,
)
from tests.llm.support import (
    as_multiset,
    make_document,
    make_data_dir,
    make_df,
    edge_case_documents,
    generate_text,
    make_df_with_clashing_columns,
    split_words,
)


def brute_force_clusters(rows):
    """Return (doc_id, minimum doc_id in its cluster) for each row by comparing all pairs."""

    def count_shingles(words):
        return Counter(
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        )

    bags, labels = [count_shingles(split_words(row["text"])) for row in rows], list(
        range(len(rows))
    )
    for i, j in combinations(range(len(rows)), 2):
        small, large = sorted((bags[i], bags[j]), key=len)
        overlap = (small & large).total()
        if overlap and 5 * overlap >= 4 * (small.total() + large.total() - overlap):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    members = [
        [row["doc_id"] for row, label in zip(rows, labels) if label == cluster]
        for cluster in labels
    ]
    return [
        (row["doc_id"], min(set(ids) - {None}, default=None))
        for row, ids in zip(rows, members)
    ]


def mutate_text(text, seed, num_edits):
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def near_duplicate_texts():
    """Return near-threshold copies, sliding windows, shared-prefix texts, repetitive texts and unrelated texts."""
    original = generate_text("original", 200)
    passage = generate_text("passage", 90)
    source_words = generate_text("walk", 400).split()
    return [
        *(mutate_text(original, n, 1 + n % 6) for n in range(60)),
        *(" ".join(source_words[start : start + 150]) for start in range(0, 250, 12)),
        *(f"{passage} {generate_text(n, 6 + n % 40, 'de')}" for n in range(80)),
        *("ho hum " * repeats for repeats in (20, 22, 50, 200, 230)),
        *(generate_text(n) for n in range(20)),
    ]


@pytest.mark.parametrize(
    "first, second",
    [
        ([1] * 40 + [0] * 10, [0] * 10 + [1] * 40),
        ([3], [7]),
        ([1000, 5, 1], [700, 6, 0]),
        ([2, 9, 30], [4, 9, 17]),
    ],
)
def test_signature_match_rate_estimates_weighted_jaccard_similarity(first, second):
    trials, weights = 60, np.array([first, second])
    elements = np.random.default_rng(0).integers(
        1 << 63, size=(trials, 1, len(first)), dtype=np.uint64
    )
    elements, all_weights = (
        array.reshape(2 * trials, -1)
        for array in np.broadcast_arrays(elements, weights)
    )
    present = all_weights > 0
    bags = Bags(
        np.nonzero(present)[0],
        elements[present],
        all_weights[present],
        all_weights.sum(axis=1),
    )
    signatures = bags.signatures(160)
    similarity = weights.min(axis=0).sum() / weights.max(axis=0).sum()
    assert (signatures[::2] == signatures[1::2]).mean() == pytest.approx(
        similarity, abs=0.016
    )


@pytest.mark.parametrize("slice_shingles", [500_000, 1500])
def test_clusters_match_brute_force(spark, slice_shingles):
    rows = [make_document(n, text) for n, text in enumerate(near_duplicate_texts())]
    actual = find_duplicate_clusters(
        make_df(spark, rows), SimilarityConfig(slice_shingles=slice_shingles)
    ).collect()
    assert as_multiset(row[:2] for row in actual) == as_multiset(
        brute_force_clusters(rows)
    )
    cluster_sizes = Counter(row.class_id for row in actual)
    assert all(row.class_size == cluster_sizes[row.class_id] for row in actual)


def test_clustering_handles_edge_cases_and_threshold_boundary(spark, tmp_path):
    words = generate_text("exact", 104, "es").split()
    rows = [
        *edge_case_documents(),
        make_document(1, " ".join(words)),
        make_document(2, "\n".join(words[:84])),
    ]
    rows += [
        make_document(3, " ".join(words[21:])),
        make_document(4, " one "),
        make_document(5, "One"),
    ]
    actual = queries.near_duplicate_classes(
        spark, make_data_dir(tmp_path, rows)
    ).collect()
    assert as_multiset(actual) == as_multiset(brute_force_clusters(rows))
    assert {(2, 1), (3, 3), (9004, 4), (5, 5), (9003, 9001)} <= set(map(tuple, actual))


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rows = [
        *edge_case_documents(),
        make_document(7, generate_text(1, 200)),
        make_document(3, mutate_text(generate_text(1, 200), 1, 1)),
    ]
    documents = make_df_with_clashing_columns(spark, rows)
    deduplicated = drop_near_duplicates(documents).collect()
    assert set(deduplicated) <= set(documents.collect())
    assert Counter(row.doc_id for row in deduplicated) == Counter(
        [3, 9001, 9004, 9005, None, 9006, 9006, 9007, 9008]
    )
