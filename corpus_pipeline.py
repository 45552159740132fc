"""Five-stage pipeline from raw documents to a tokenised training mix. Each stage reads the previous stage's output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from tallyhouse.llm import language_id, mixing, near_duplicates, personal_data, pieces
from tallyhouse.llm.queries import read_corpus_table
from tallyhouse.llm.steps import store


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on the labelled documents and keep those with a language probability above 0.5.

    Null texts and texts without letters are dropped. If no document is labelled, the result is empty.
    """
    return language_id.filter_by_language_score(
        docs, language_id.train_language_identifier(docs)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest id per group. Texts without words form a single group."""
    return near_duplicates.drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with its entity type. No rows are dropped; null texts and texts without PII are unchanged."""
    return personal_data.redact(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources, including null, to cyclic weights 1, 2, 3, 1, ... Texts without words are dropped."""
    return mixing.mix(docs, mixing.cyclic_weights(docs))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, SentencePiece `ids`, `decoded` text and `n_tokens` for each row. Null texts have no tokens."""
    return pieces.encode(docs, round_trip=True).withColumn(
        "n_tokens", size("ids").cast("bigint")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("pii", redact_personal_data),
    ("mix_sources", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materialising each result in the shared directory."""
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs
