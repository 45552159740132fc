"""Tests for the forward algorithm over segmentations and for language identification on unseen text."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import language_id, queries
from tallyhouse.llm.lattice import Lattice, Vocabulary
from tests.llm.support import (
    SYLLABLES,
    make_document,
    make_data_dir,
    make_df,
    edge_case_documents,
    generate_text,
    make_df_with_clashing_columns,
)


def labelled_documents(count=90):
    languages = list(SYLLABLES)
    return [
        make_document(n, generate_text(n, 40, languages[n % 3]), languages[n % 3])
        for n in range(count)
    ]


def segmentations(word, pieces):
    if not word:
        return [[]]
    prefix_ids = [
        piece_id for piece_id, piece in enumerate(pieces) if word.startswith(piece)
    ]
    return [
        [piece_id, *rest]
        for piece_id in prefix_ids
        for rest in segmentations(word[len(pieces[piece_id]) :], pieces)
    ]


def test_likelihoods_and_expected_counts_match_brute_force():
    vocabulary = Vocabulary([" a", "ab", "aba", "ba", " abab", "é", "bé"])
    words = [" ababa", " b", " abé", "a", " zz"]
    weights = np.array([2, 1, 5, 1, 3])
    log_probabilities = np.log(
        np.random.default_rng(0).dirichlet(np.ones(len(vocabulary)), 2).T
    )
    lattice = Lattice(vocabulary, pa.array(words))
    expected_counts = np.zeros(len(vocabulary))
    for word, weight, log_likelihood in zip(
        words, weights, lattice.log_likelihoods(log_probabilities)
    ):
        paths = segmentations(word.encode(), vocabulary.pieces)
        path_probabilities = np.array(
            [np.exp(log_probabilities[path].sum(axis=0)) for path in paths]
        )
        assert log_likelihood == pytest.approx(np.log(path_probabilities.sum(axis=0)))
        for path, probability in zip(paths, path_probabilities[:, 0]):
            np.add.at(
                expected_counts,
                path,
                weight * probability / path_probabilities[:, 0].sum(),
            )
    assert lattice.expected_counts(log_probabilities[:, 0], weights) == pytest.approx(
        expected_counts
    )


def test_held_out_accuracy_on_sample_data(spark, small_dir):
    held_out_df = queries.predicted_languages(spark, small_dir).where("held_out")
    predictions = held_out_df.join(
        queries.read_corpus_table(spark, small_dir), "doc_id"
    ).collect()
    assert (
        sum(row.lang_pred == row.lang for row in predictions)
        >= 0.95 * len(predictions)
        > 0
    )


def test_edge_case_documents_get_valid_predictions(spark, tmp_path):
    rows = [
        *labelled_documents(),
        *edge_case_documents(),
        make_document(9100, "12 + 3 😀"),
    ]
    rows += [make_document(9101, generate_text("shout", 30, "de").upper(), None)]
    predictions = queries.predicted_languages(
        spark, make_data_dir(tmp_path, rows)
    ).collect()
    assert Counter(row.doc_id for row in predictions) == Counter(
        row["doc_id"] for row in rows
    )
    assert {row.doc_id for row in predictions if row.lang_pred == "und"} == {
        9001,
        9002,
        9003,
        None,
        9100,
    }
    assert all(
        row.score == 0 if row.lang_pred == "und" else 1 / 3 <= row.score <= 1
        for row in predictions
    )
    lang_by_doc_id = {row.doc_id: row.lang_pred for row in predictions}
    assert lang_by_doc_id[9101] == "de"
    assert all(
        lang_by_doc_id[row["doc_id"]] == row["lang"] for row in labelled_documents()
    )


def test_small_sample_model_is_normalised_and_filter_preserves_passing_rows(spark):
    documents_df = make_df_with_clashing_columns(
        spark,
        [*labelled_documents(), make_document(900, "123"), make_document(901, None)],
    )
    identifier = language_id.train_language_identifier(
        documents_df, texts_per_language=5, steps=2
    )
    assert identifier.languages == ["de", "en", "es"]
    assert all(
        math.isclose(total, 1)
        for total in np.exp(identifier.log_probabilities).sum(axis=0)
    )
    assert set(
        language_id.filter_by_language_score(documents_df, identifier).collect()
    ) == set(documents_df.take(90))


def test_punctuation_in_training_data_does_not_bias_predictions(spark):
    def add_punctuation(text):
        return text.replace(" ", "!!! ### 123 ")

    identifier = language_id.train_language_identifier(
        make_df(
            spark,
            [
                *labelled_documents(),
                make_document(0, add_punctuation(generate_text(0))),
            ],
        )
    )
    unseen_df = make_df(
        spark, [make_document(1, add_punctuation(generate_text("unseen", 30, "es")))]
    )
    assert (
        language_id.identify_languages(unseen_df, identifier).first().lang_pred == "es"
    )


def test_ties_break_alphabetically_and_unlabelled_corpus_is_undetermined(spark):
    def train_and_predict(*labels):
        documents_df = make_df(
            spark, [make_document(1, "same text", label) for label in labels]
        )
        return set(
            language_id.identify_languages(
                documents_df,
                language_id.train_language_identifier(documents_df, steps=1),
            ).collect()
        )

    assert train_and_predict("zz", "aa") == {(1, "aa", 0.5)}
    assert train_and_predict(None) == {(1, "und", 0.0)}
