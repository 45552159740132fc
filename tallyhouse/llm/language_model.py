"""Text scoring with a smoothed, corpus-wide n-gram language model.

The model is unpruned and fully distributed. Each block of documents emits its n-grams with their local training
counts, looks up their corpus-wide counts, then builds and traverses only the automaton states and arcs reachable from
its texts. N-grams are keyed by 64-bit fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit
from pyspark.sql.types import StructType

from tallyhouse.llm.arrays import fingerprints, run_sums, split_words
from tallyhouse.llm.automaton import END, Automaton, NGrams
from tallyhouse.llm.blocks import Block, store_blocks
from tallyhouse.llm.lookup import Lookup, run_lookup
from tallyhouse.llm.steps import store
from tallyhouse.llm.text import text_or_empty
from tallyhouse.operators.combine import union_by_name

BLOCK_BYTES = 6 << 20

_NGRAM_COUNT_SCHEMA = pa.schema({"gram": pa.uint64(), "count": pa.int64()})
_NGRAM_COUNT_LOOKUP = Lookup(
    _NGRAM_COUNT_SCHEMA,
    pa.schema({"count": pa.int64()}),
    lambda totals: totals.select(["count"]),
)
_SCORE_SCHEMA = "n_tokens bigint, n_known bigint, unigram_score double, score double"


def score_texts(
    documents: DataFrame,
    train_filter: Column,
    order: int = 3,
    strength: float = 3.0,
    growth: float = 0.8,
    added_count: float = 0.1,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Score every document with an n-gram model of the given `order`, trained on the rows matching `train_filter`.

    Tokens are ASCII-lower-cased words followed by an end token. Unigrams use additive smoothing with `added_count`,
    with one extra type for all out-of-vocabulary tokens. A context seen `c` times is interpolated with the lower-order
    model using a pseudocount of `strength * c ** growth`. This follows Witten-Bell smoothing, but estimates the number
    of distinct continuations with Heaps' law to avoid counting them.

    Returns `doc_id`, `learned`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens` (corpus total), the
    log10 probabilities `unigram_score` and `score`, and `perplexity`. A null or empty text has only the end token. A
    null `train_filter` is treated as false; with no training data, every token has probability 1. Each input row is
    counted and produces one output row, including duplicates and rows with null ids. Other columns are ignored.
    """
    if order < 1 or strength <= 0 or added_count <= 0:
        raise ValueError("order, strength and added_count must be positive")
    input_df = documents.select(
        "doc_id", coalesce(train_filter, lit(False)).alias("learned"), text_or_empty()
    )
    blocks = store_blocks(
        input_df, lambda texts: split_words(pc.ascii_lower(texts)), block_bytes
    )
    train_tokens, vocab_size = _count_training_tokens(blocks)
    unigram_total = train_tokens + added_count * (vocab_size + 1)

    def unigram_prob(counts: np.ndarray) -> np.ndarray:
        return (counts + added_count) / unigram_total

    def prior_weight(counts: np.ndarray) -> np.ndarray:
        return strength * np.maximum(counts, 1.0) ** growth

    def score_block(block_table: pa.Table, responses: pa.Table) -> pa.Table:
        block = Block(block_table)
        tokens, ngrams = _read_ngrams(block, order)
        counts = np.zeros_like(ngrams.counts)
        for length, level in enumerate(ngrams.levels, 1):
            results = _NGRAM_COUNT_LOOKUP.read(
                responses.filter(pc.equal(responses["length"], length))
            )
            counts[level][np.argsort(ngrams.fingerprints[level])] = results[
                "count"
            ].to_numpy()
        lengths = block.lengths() + 1
        token_counts = counts[ngrams.levels[0]]
        scores = {
            "n_tokens": lengths,
            "n_known": run_sums(np.sign(token_counts)[tokens], lengths),
            "unigram_score": run_sums(
                np.log10(unigram_prob(token_counts))[tokens], lengths
            ),
            "score": run_sums(
                Automaton.of(ngrams, counts, unigram_prob, prior_weight).traverse(
                    tokens
                ),
                lengths,
            ),
        }
        return pa.table(
            {
                "doc_id": block.rows()["doc_id"],
                "learned": block.rows()["learned"],
                **scores,
            }
        )

    corpus_counts = union_by_name(
        _count_corpus_ngrams(blocks, length) for length in range(order, 0, -1)
    )
    schema = StructType(
        [*input_df.drop("text").schema, *StructType.fromDDL(_SCORE_SCHEMA)]
    ).toNullable()
    scored_df = (
        blocks.groupBy("block")
        .cogroup(corpus_counts.groupBy("asker"))
        .applyInArrow(score_block, schema)
    )
    return scored_df.withColumns(
        {
            "train_tokens": lit(train_tokens).cast("bigint"),
            "perplexity": expr("power(10, -score / n_tokens)"),
        }
    )


def _read_ngrams(block: Block, order: int) -> tuple[np.ndarray, NGrams]:
    """Return a block's flattened token array and its n-grams. The empty string represents the end token."""
    lengths = block.lengths()
    tokens = np.insert(block.codes() + 1, np.cumsum(lengths), END)
    train_mask = np.repeat(block.rows()["learned"].to_numpy(), lengths + 1)
    return tokens, NGrams.of(
        tokens,
        train_mask,
        fingerprints(pa.concat_arrays([pa.array([""]), block.words()])),
        order,
    )


def _count_corpus_ngrams(blocks: DataFrame, length: int) -> DataFrame:
    """Look up corpus-wide counts for each block's n-grams of `length`. One length at a time reduces disk usage."""

    def build_queries(block: Block) -> pa.RecordBatch:
        _, ngrams = _read_ngrams(block, length)
        indices = (
            np.argsort(ngrams.fingerprints[ngrams.levels[-1]]) + ngrams.levels[-1].start
        )
        return pa.record_batch(
            [ngrams.fingerprints[indices], ngrams.counts[indices]],
            schema=_NGRAM_COUNT_SCHEMA,
        )

    return store(
        run_lookup(blocks, build_queries, _NGRAM_COUNT_LOOKUP), "gram-counts"
    ).withColumn("length", lit(length))


def _count_training_tokens(blocks: DataFrame) -> tuple[int, int]:
    """Return the total and distinct token counts of the training data."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in Block.each(batches):
            _, unigrams = _read_ngrams(block, 1)
            counts = pa.record_batch(
                {
                    "token": unigrams.fingerprints.view(np.int64),
                    "count": unigrams.counts,
                }
            )
            yield counts.filter(unigrams.counts > 0)

    block_counts = blocks.mapInArrow(count_tokens, "token bigint, count bigint")
    totals = block_counts.groupBy("token").agg(F.sum("count").alias("n"))
    return tuple(
        store(
            totals.selectExpr("coalesce(sum(n), 0) AS tokens", "count(*) AS types"),
            "model-size",
        ).first()
    )
