"""Predefined corpus jobs that take a session and a directory with `documents`, `pages` and `embeddings` tables."""

from __future__ import annotations

from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    col,
    concat,
    concat_ws,
    crc32,
    isnotnull,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    size,
    transform,
    when,
)

from tallyhouse.llm import (
    language_id,
    language_model,
    mixing,
    pieces,
    quality_rules,
    sharding,
)
from tallyhouse.llm.mentions import DISCOVERED_KIND, SEED_KINDS
from tallyhouse.llm.near_duplicates import find_duplicate_clusters
from tallyhouse.llm.neighbours import nearest_neighbours
from tallyhouse.llm.personal_data import find_personal_data
from tallyhouse.llm.text import text_or_empty
from tallyhouse.llm.url_filter import ALLOW, BLOCK, UrlRule, filter_urls
from tallyhouse.sources.tables import table_path

SQL_FOLDER = Path(__file__).parent

URL_RULES = (
    UrlRule(BLOCK, "net"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)
# Quality rules that flag a page as junk regardless of length, and the base rules that every document must pass.
JUNK_RULES = ("symbols", "capitals")
BASE_RULES = ("too_short", "repeated_words")
SHARDS = 8
QUERY_SAMPLE_INTERVAL = 20


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(table_path(data_dir, name))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts by validated PII kind, a hash of those spans, and all spans as `kind:start:end`."""

    def filter_spans(kind: str) -> Column:
        return F.filter("spans", lambda span: span["kind"] == kind)

    def format_spans(kinds: Sequence[str]) -> Column:
        spans = concat(*map(filter_spans, kinds))
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_personal_data(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in SEED_KINDS
        ),
        sha2(format_spans(SEED_KINDS), 256).alias("base_sha256"),
        format_spans([*SEED_KINDS, DISCOVERED_KIND]).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a weighted source mix.

    Sources are weighted 1, 2, 3, 1, ... in name order and repeated at most three times.
    """
    documents = read_corpus_table(spark, data_dir)
    plan = mixing.plan_mix(documents, mixing.cyclic_weights(documents))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using `URL_RULES`, falling back to the junk rate of its path template.

    The input has no labels, so each page is labelled by whether its visible text fails any of the `JUNK_RULES`. Pages
    with null HTML stay unlabelled.
    """
    junk_rules = [rule for rule in quality_rules.THRESHOLDS if rule.name in JUNK_RULES]
    visible_text = regexp_replace(
        "html", r"(?is)<(script|style)\b.*?(?:</\1>|\z)|<[^<>]*+>|&#?\w++;", " "
    )
    is_junk = when(
        isnotnull("html"),
        ~quality_rules.quality_report(visible_text, junk_rules)["kept"],
    )
    return filter_urls(read_corpus_table(spark, data_dir, "pages"), is_junk, URL_RULES)


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with a quarter of the documents `held_out` from training."""
    documents = read_corpus_table(spark, data_dir)
    is_held_out = _is_in_fold(2, of=4)
    predictions = language_id.identify_languages(
        documents, language_id.train_language_identifier(documents.where(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each vector whose id is a multiple of `QUERY_SAMPLE_INTERVAL`."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        vectors.where(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0), vectors
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot, size including a separator, checksum, and shard if one more is added."""
    text_bytes = text_or_empty().cast("binary")
    manifest = read_corpus_table(spark, data_dir).select(
        "doc_id",
        (octet_length(text_bytes).cast("bigint") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("key").alias("law"),
    )
    return sharding.assign_shards(manifest, SHARDS).withColumn(
        "grown_shard", sharding.shard_for_key("doc_id", SHARDS + 1)
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, whether it fails any `BASE_RULES`, and whether it passes all rules."""
    base_failed = arrays_overlap("failed_rules", lit(list(BASE_RULES))).alias(
        "base_failed"
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    quality_df = quality_rules.evaluate_quality(read_corpus_table(spark, data_dir))
    return quality_df.select(
        "doc_id",
        *count_cols,
        base_failed,
        "kept",
        array_join("failed_rules", ",").alias("reasons"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under unigram and trigram models trained on the 90% not `held_out`."""
    scored_df = language_model.score_texts(
        read_corpus_table(spark, data_dir), ~_is_in_fold(0, of=10)
    )
    count_cols = ("n_tokens", "n_known", "train_tokens")
    return scored_df.selectExpr(
        "doc_id",
        "NOT learned AS held_out",
        *count_cols,
        "unigram_score AS base_score",
        "score",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the lowest id in its cluster of exact and near duplicates."""
    return find_duplicate_clusters(read_corpus_table(spark, data_dir)).select(
        "doc_id", "class_id"
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count, with hashes of the token ids and the decoded text."""
    return pieces.encode(read_corpus_table(spark, data_dir), round_trip=True).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def _is_in_fold(fold: int, of: int) -> Column:
    """Check fold membership using the CRC32 of `doc_id`. A document with a null id belongs to no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(fold)
