"""Tests for source mixing: targets respect the weights and epoch cap, and the output matches the word budget."""

from collections import Counter
from fractions import Fraction

import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.mixing import cyclic_weights, mix, plan_mix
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


def skewed_documents():
    sources = ["big"] * 12 + ["Mid"] * 3 + ["small", "é"] + [None] * 2
    rows = [
        make_document(n, generate_text(n, 1 + n % 50), source=sources[n % len(sources)])
        for n in range(190)
    ]
    return [
        *rows,
        make_document(200, "rare words", source="tiny"),
        make_document(201, None, source="void"),
    ]


def words_by_source(rows):
    word_counts = Counter()
    for row in rows:
        word_counts[row["source"]] += len(split_words(row["text"]))
    return word_counts


def reference_targets(rows):
    word_counts = words_by_source(rows)
    sorted_sources = sorted(word_counts, key=lambda source: (source is None, source))
    weights = {source: index % 3 + 1 for index, source in enumerate(sorted_sources)}
    capped_targets = {}
    while True:
        words_per_weight = Fraction(
            word_counts.total() - sum(capped_targets.values()), sum(weights.values())
        )
        over_cap = [
            source
            for source, weight in weights.items()
            if weight * words_per_weight > 3 * word_counts[source]
        ]
        if not over_cap:
            return capped_targets | {
                source: weight * words_per_weight for source, weight in weights.items()
            }
        for source in over_cap:
            capped_targets[source] = 3 * word_counts[source]
            del weights[source]


@pytest.mark.parametrize(
    "rows",
    [skewed_documents(), [*skewed_documents(), *edge_case_documents()]],
    ids=["plain", "odd"],
)
def test_each_source_contributes_its_rounded_target(spark, tmp_path, tiny_ranges, rows):
    plan = queries.source_mix(spark, make_data_dir(tmp_path, rows)).collect()
    assert as_multiset(row[:2] for row in plan) == as_multiset(
        (row["doc_id"], len(split_words(row["text"]))) for row in rows
    )
    for source, target in reference_targets(rows).items():
        source_rows = [row for row in plan if row.source == source]
        assert [row.target for row in source_rows] == pytest.approx(
            [float(target)] * len(source_rows)
        )
        assert {row.source_size for row in source_rows} == {
            words_by_source(rows)[source]
        }
        assert abs(sum(row.taken for row in source_rows) - target) <= 0.5
        assert all(0 <= row.taken <= 3 * row.size for row in source_rows)
        assert sum(row.taken % row.size > 0 for row in source_rows if row.size) <= 1


def test_plan_depends_on_seed_but_not_partitioning(spark):
    documents = make_df(spark, skewed_documents())
    weights = spark.sql(
        "VALUES ('big', 0.7), (NULL, 0.3), ('Mid', 0), ('absent', 5) AS weights(source, weight)"
    )
    plan = plan_mix(documents, weights, share=0.5).collect()
    assert {row.source for row in plan if row.taken} == {"big", None}
    assert sum(row.taken for row in plan) == pytest.approx(
        sum(row.size for row in plan) / 2, abs=1
    )
    assert as_multiset(
        plan_mix(documents.repartition(7), weights, share=0.5).collect()
    ) == as_multiset(plan)
    assert as_multiset(
        plan_mix(documents, weights, share=0.5, seed=1).collect()
    ) != as_multiset(plan)


def test_mixed_output_matches_word_budgets(spark, tiny_ranges):
    rows = [*skewed_documents(), *edge_case_documents()]
    documents = make_df_with_clashing_columns(spark, rows)
    mixed = mix(documents, cyclic_weights(documents))
    assert mixed.dtypes == documents.dtypes
    samples = mixed.collect()
    word_counts = words_by_source(samples)
    assert all(
        abs(word_counts[source] - target) <= 0.5
        for source, target in reference_targets(rows).items()
    )
    for sample in samples:
        assert sample.n_chars == len(sample.text)
        assert any(
            row["doc_id"] == sample.doc_id
            and (row["text"] or "").startswith(sample.text)
            for row in rows
        )
