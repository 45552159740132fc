"""Compare basket analysis, product families and rule matching with brute-force results on edge-case inputs."""

import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest

from tallyhouse.operators import components
from tallyhouse.operators.baskets import basket_pairs, frequent_itemsets
from tests.support import make_line, values_by, make_warehouse

CODES = [str(10000 + i) for i in range(12)]


@pytest.fixture(scope="module")
def baskets():
    rng = random.Random(4)
    return [
        sorted(rng.sample(CODES, rng.choice([1, 2, 3, 3, 8, 11]))) for _ in range(30)
    ]


@pytest.fixture(scope="module")
def warehouse(spark, baskets):
    sales = [
        make_line(str(invoice_no), code, quantity)
        for invoice_no, codes in enumerate(baskets)
        for code in codes
        for quantity in (1, 2)
    ]
    return make_warehouse(spark, sales + [make_line("C1", code, -1) for code in CODES])


def reference_frequent_itemsets(baskets, sizes, min_baskets):
    counts = Counter(
        codes
        for basket in baskets
        for size in sizes
        for codes in combinations(basket, size)
    )
    return {
        "|".join(codes): count
        for codes, count in counts.items()
        if count >= min_baskets
    }


@pytest.mark.parametrize(("min_baskets", "block_products"), [(1, 2), (7, 3), (7, 256)])
def test_pair_counts_are_exact_when_large_baskets_are_split_or_deferred(
    warehouse, baskets, min_baskets, block_products
):
    pairs_df = basket_pairs(warehouse, min_baskets, block_products).selectExpr(
        "code_a || '|' || code_b AS pair", "baskets_both"
    )
    assert values_by(pairs_df, "pair", "baskets_both") == reference_frequent_itemsets(
        baskets, [2], min_baskets
    )


def test_finds_frequent_itemsets_of_all_sizes(warehouse, baskets):
    expected = reference_frequent_itemsets(baskets, range(2, len(CODES) + 1), 4)
    assert max(itemset.count("|") for itemset in expected) >= 5
    assert (
        values_by(frequent_itemsets(warehouse, min_baskets=4), "itemset", "baskets")
        == expected
    )


def test_connected_components_converges_quickly_on_chain_and_star_graphs(
    spark, monkeypatch
):
    nodes = list(range(1_500))
    random.Random(5).shuffle(nodes)
    expected_components = [nodes[:500], sorted(nodes[500:1_000]), nodes[1_000:]]
    edges = [
        edge for chain in expected_components[:2] for edge in zip(chain, chain[1:])
    ] + [(expected_components[2][0], node) for node in expected_components[2]]
    materialise_calls = []
    original_materialise = components.materialise
    monkeypatch.setattr(
        components,
        "materialise",
        lambda *args: materialise_calls.append(1) or original_materialise(*args),
    )
    actual_df = components.connected_components(
        spark.createDataFrame(pa.table(list(map(list, zip(*edges))), ["a", "b"]))
    )
    assert values_by(actual_df, "node", "root") == {
        node: min(component)
        for component in expected_components
        for node in component
        if node != min(component)
    }
    assert len(materialise_calls) <= 15
