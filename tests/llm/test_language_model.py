"""Tests for n-gram automaton scoring against a per-token reference implementation of the smoothing formula."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tallyhouse.llm import lookup, queries
from tallyhouse.llm.language_model import score_texts
from tests.llm.support import (
    make_document,
    make_data_dir,
    make_df,
    edge_case_documents,
    generate_text,
    split_words,
)


def tokenize(text):
    return [word.encode().lower() for word in split_words(text)] + [None]


def expected_scores(rows, is_training_row, order=3, strength=3.0):
    """Return (token count, known token count, training token count, unigram score, model score) for each row."""

    def extract_ngrams(text):
        padded = [None, *tokenize(text)]
        return [
            tuple(padded[max(0, end - order) : end])
            for end in range(2, len(padded) + 1)
        ]

    train_ngrams = [
        ngram
        for row in rows
        if is_training_row(row)
        for ngram in extract_ngrams(row["text"])
    ]
    counts = Counter(
        ngram[start:] for ngram in train_ngrams for start in range(len(ngram))
    )
    total = len(train_ngrams) + 0.1 * (sum(len(ngram) == 1 for ngram in counts) + 1)

    def probability(ngram):
        if len(ngram) == 1:
            return (counts[ngram] + 0.1) / total
        prior = strength * max(counts[ngram[:-1]], 1) ** 0.8
        return (counts[ngram] + prior * probability(ngram[1:])) / (
            counts[ngram[:-1]] + prior
        )

    return [
        (
            len(doc_ngrams),
            sum(counts[ngram[-1:]] > 0 for ngram in doc_ngrams),
            len(train_ngrams),
            sum(math.log10(probability(ngram[-1:])) for ngram in doc_ngrams),
            sum(math.log10(probability(ngram)) for ngram in doc_ngrams),
        )
        for doc_ngrams in (extract_ngrams(row["text"]) for row in rows)
    ]


def assert_scores(actual, rows, expected):
    def to_sorted_array(scores):
        return np.array(
            sorted((doc_id or 0, *np.round(rest, 6)) for doc_id, *rest in scores)
        )

    expected_rows = [(row["doc_id"], *scores) for row, scores in zip(rows, expected)]
    np.testing.assert_allclose(
        to_sorted_array(actual), to_sorted_array(expected_rows), atol=1e-5
    )


def test_scores_match_reference_on_edge_cases(spark, tmp_path):
    rows = [
        *edge_case_documents(),
        *(make_document(n, generate_text(n % 40, 150).title()) for n in range(60)),
    ]

    def is_training_row(row):
        return (
            row["doc_id"] is None or zlib.crc32(str(row["doc_id"]).encode()) % 10 != 0
        )

    actual = queries.language_model_scores(
        spark, make_data_dir(tmp_path, rows)
    ).collect()
    assert all(row.held_out != is_training_row(row) for row in actual)
    assert_scores(
        [(row[0], *row[2:]) for row in actual],
        rows,
        expected_scores(rows, is_training_row),
    )


@pytest.mark.parametrize("order", [1, 2, 4])
def test_scores_match_reference_with_small_blocks_and_low_fan_out(
    spark, monkeypatch, order
):
    monkeypatch.setattr(lookup, "FAN_OUT_BITS", 2)
    rows = [make_document(n, generate_text(n % 17, n % 9 * 5)) for n in range(36)]
    scored = score_texts(
        make_df(spark, rows),
        col("doc_id") % 3 > 0,
        order,
        strength=2.0,
        block_bytes=1200,
    )
    actual = scored.select(
        "doc_id", "n_tokens", "n_known", "train_tokens", "unigram_score", "score"
    ).collect()
    assert_scores(
        actual,
        rows,
        expected_scores(rows, lambda row: row["doc_id"] % 3 > 0, order, 2.0),
    )


def test_word_order_affects_held_out_scores(spark):
    phrase = "the quick brown fox jumps over a lazy dog"
    rows = [make_document(n, f"{generate_text(n, 5)} {phrase}") for n in range(200)]
    rows += [
        make_document(-1, phrase),
        make_document(-2, " ".join(reversed(phrase.split()))),
    ]
    scored = score_texts(make_df(spark, rows), col("doc_id") >= 0)
    reversed_row, fluent_row = scored.where("NOT learned").orderBy("doc_id").collect()
    assert fluent_row.unigram_score == pytest.approx(reversed_row.unigram_score)
    assert fluent_row.score > fluent_row.unigram_score > reversed_row.score
    assert fluent_row.perplexity == pytest.approx(10 ** (-fluent_row.score / 10))


def test_model_outperforms_unigram_baseline_on_held_out_samples(spark, small_dir):
    held_out = (
        queries.language_model_scores(spark, small_dir).where("held_out").collect()
    )
    assert sum(row.score for row in held_out) > sum(row.base_score for row in held_out)


def test_handles_empty_training_set(spark):
    scored = score_texts(
        make_df(spark, [make_document(1, "a b")]), lit(None).cast("boolean")
    ).first()
    assert (
        scored.learned,
        scored.n_tokens,
        scored.n_known,
        scored.train_tokens,
        scored.score,
    ) == (False, 3, 0, 0, 0)
