"""Tests that quality metrics match a pure-Python reference and that each threshold flags its target defect."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from tallyhouse.llm import queries
from tallyhouse.llm.quality_rules import Threshold, evaluate_quality, quality_report
from tallyhouse.queries.sql import statement
from tests.llm.support import (
    as_multiset,
    make_document,
    make_data_dir,
    make_df,
    edge_case_documents,
    generate_text,
    split_words,
)
from tests.support import (
    assert_same_rows,
    physical_plan,
    collect_rows,
    run_duckdb_query,
)


def counts_by_hand(row):
    text = row["text"] or ""
    words = split_words(row["text"])
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text)
    counts = (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
    return (
        row["doc_id"],
        *counts,
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def test_counts_match_reference_on_edge_cases(spark, tmp_path):
    rng, fragments = random.Random(2), [
        "a ",
        "a ",
        "b ",
        "😀# ",
        "\n",
        "\r\n",
        "\t",
        "c\u00a0d ",
        "a b c\n",
    ]
    random_rows = [
        make_document(n, "".join(rng.choices(fragments, k=n % 90))) for n in range(400)
    ]
    half_repeated = " ".join(["x"] * 30 + [f"w{n}" for n in range(30)])
    rows = [
        *edge_case_documents(),
        *random_rows,
        make_document(500, half_repeated),
        make_document(501, "x " + half_repeated),
    ]
    actual = queries.quality_verdicts(spark, make_data_dir(tmp_path, rows)).collect()
    assert as_multiset(row[:7] for row in actual) == as_multiset(
        map(counts_by_hand, rows)
    )
    assert not any(row.kept and row.base_failed for row in actual)


def test_sample_verdicts_match_reference_sql_and_labels(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    actual = collect_rows(queries.quality_verdicts(spark, data_dir))
    assert_same_rows(
        actual,
        run_duckdb_query(data_dir, statement("quality_verdicts", queries.SQL_FOLDER)),
    )
    label_by_id = {
        row["doc_id"]: row["quality"] == 1
        for row in run_duckdb_query(data_dir, "SELECT * FROM labels")
    }
    labelled = [
        row for row in actual if row["doc_id"] in label_by_id and not row["base_failed"]
    ]
    assert (
        sum(row["kept"] == label_by_id[row["doc_id"]] for row in labelled)
        >= 0.95 * len(labelled)
        > 0
    )


def test_each_rule_flags_its_target_defect(spark):
    lines = [f"the {generate_text(n, 12)}" for n in range(10)]
    # One clean synthetic text, followed by variants that each violate a single rule.
    texts = {
        (): "\n".join(lines),
        ("too_short",): lines[0],
        ("repeated_words",): " ".join(lines * 2),
        ("word_length",): "\n".join(f"{line}{'y' * 150}" for line in lines),
        ("symbols",): "\n".join(f"{line} ###" for line in lines),
        ("capitals",): "\n".join(lines).upper(),
        ("stop_words",): " ".join(f"item{n}" for n in range(80)),
        ("duplicate_lines",): "\nmenu\n".join(lines),
        ("bullet_lines",): "\n".join(f" • {line}" for line in lines),
        ("ellipsis_lines",): "\n".join(f"{line}... " for line in lines),
    }
    verdicts = evaluate_quality(
        make_df(
            spark, [make_document(n, text) for n, text in enumerate(texts.values())]
        )
    ).collect()
    assert [(tuple(row.failed_rules), row.kept) for row in verdicts] == [
        (rules, not rules) for rules in texts
    ]


def test_custom_thresholds_compute_only_referenced_metrics(spark):
    verdicts = evaluate_quality(
        make_df(spark, [make_document(1, "a\nb")]),
        [Threshold("one_line", "n_lines", at_most=1)],
    )
    assert verdicts.first().asDict() == {
        "doc_id": 1,
        "n_lines": 2,
        "failed_rules": ["one_line"],
        "kept": False,
    }
    with pytest.raises(ValueError):
        quality_report(col("text"), [Threshold("unknown", "n_vowels")])


def test_plan_is_projection_only_and_splits_text_once(spark, small_dir):
    plan = physical_plan(queries.quality_verdicts(spark, small_dir))
    assert not any(operator in plan for operator in ("Exchange", "Python", "Generate"))
    assert plan.count("split(") == 1
