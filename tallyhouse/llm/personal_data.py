"""Detection and redaction of personal data (PII) by bootstrapping from validated entities.

E-mail addresses, IP addresses, card numbers and phone numbers are the seeds. The surrounding words become context
patterns, which form a bipartite graph with the identifiers they match. A pattern is trusted if most of its matches
are trusted; its other matches then become trusted too, and support further patterns in the next pass. Matches of
trusted patterns, such as a phone number without a country code, are reported along with the seeds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    lit,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm.mentions import (
    PREFILTER_PATTERN,
    DISCOVERED_KIND,
    extract_context_patterns,
    find_mentions,
)
from tallyhouse.llm.steps import store
from tallyhouse.llm.text import text_digest, text_or_empty, unpack_with_text
from tallyhouse.operators.combine import allow_skew_split

MENTIONS_PER_BATCH = 10_000

_MENTION_SCHEMA = "digest binary, kind string, start int, end int, value string, patterns array<string>"


@dataclass(frozen=True)
class BootstrapConfig:
    """Settings for pattern bootstrapping.

    A pattern's confidence is the total trust score of its distinct identifiers, divided by (their count + `doubt`).
    A pattern is trusted if it reaches `min_confidence` and matches at least `min_support` trusted identifiers. Trust
    propagates for at most `passes` passes and decays with each one: seeds score 1, and any other identifier scores
    the confidence of its best pattern.
    """

    min_confidence: float = 0.75
    min_support: int = 3
    doubt: float = 1.0
    passes: int = 3


def find_personal_data(
    documents: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return `doc_id` and `spans` (structs of `start`, `end` and `kind`, in text order) for each document.

    Offsets are in code points, and `end` is exclusive. Seeds of different kinds may overlap; discovered spans have the
    kind `identifier` and overlap no other span. A null or empty text has no spans. Duplicate texts add no evidence.
    Each input row produces one output row, including duplicates and rows with a null id. Other columns are ignored.
    """
    return _with_spans(documents.select("doc_id", text_digest()), documents, config)


def redact(
    documents: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Replace each span from `find_personal_data` with its kind, such as `[EMAIL]`, preserving all rows and columns.

    Overlapping spans get a single placeholder. Texts without spans, including nulls, are unchanged. Texts with
    no digit and no at sign also bypass the shuffle.
    """
    matches_prefilter = text_or_empty().rlike(PREFILTER_PATTERN)
    candidates = documents.where(matches_prefilter).select(
        struct("*").alias("row"), text_digest()
    )
    annotated = _with_spans(candidates, documents, config)

    @arrow_udf("string")
    def mask_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), spans)
        return pa.array(
            [
                text and _mask_spans(text, text_spans.as_py())
                for text, text_spans in pairs
            ],
            pa.string(),
        )

    masked = mask_spans(when(size("spans") > 0, col("row.text")), "spans")
    return unpack_with_text(annotated, coalesce(masked, "row.text")).union(
        documents.where(~matches_prefilter)
    )


def learn_trusted_patterns(
    documents: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return each `pattern` learned from the corpus, its `confidence` and its pass number (`learned_in`) for review."""
    return _bootstrap_patterns(_extract_mentions(documents), config)


def _extract_mentions(documents: DataFrame) -> DataFrame:
    """Extract all seeds and candidate identifiers, keyed by text digest. Only a hash of each value is stored."""
    schema = StructType.fromDDL(_MENTION_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = (
            (digest.as_py(), text.as_py())
            for batch in batches
            for digest, text in zip(*batch.columns)
        )
        mention_rows = (
            (
                digest,
                kind,
                start,
                end,
                text[start:end].lower(),
                extract_context_patterns(text, start, end),
            )
            for digest, text in texts
            for kind, start, end in find_mentions(text)
        )
        for rows in batched(mention_rows, MENTIONS_PER_BATCH):
            yield pa.record_batch(list(map(list, zip(*rows))), schema=arrow_schema)

    mentions = (
        documents.where(text_or_empty().rlike(PREFILTER_PATTERN))
        .select(text_digest(), text_or_empty())
        .mapInArrow(scan, schema)
    )
    return store(
        mentions.withColumn("instance", xxhash64("value")).drop("value"), "mentions"
    )


def _bootstrap_patterns(mentions: DataFrame, config: BootstrapConfig) -> DataFrame:
    matches = mentions.select(explode("patterns").alias("pattern"), "instance", "kind")
    is_seed = bool_or(col("kind") != DISCOVERED_KIND).alias("is_seed")
    edges = store(matches.groupBy("pattern", "instance").agg(is_seed), "pattern-graph")
    pattern_counts = edges.groupBy("pattern").agg(
        count("*").alias("instances"), count_if("is_seed").alias("seeds")
    )
    patterns = store(
        pattern_counts.where(col("instances") >= config.min_support), "patterns"
    )
    non_seed_edges = edges.where("NOT is_seed")

    def select_trusted(stats: DataFrame, iteration: int) -> DataFrame:
        confidence = expr("seeds + trust") / (col("instances") + config.doubt)
        is_trusted = (confidence >= config.min_confidence) & (
            expr("seeds + vouchers") >= config.min_support
        )
        return stats.where(is_trusted).select(
            "pattern",
            confidence.alias("confidence"),
            lit(iteration).alias("learned_in"),
        )

    trusted = select_trusted(
        patterns.withColumns({"trust": lit(0.0), "vouchers": lit(0)}), 1
    )
    for iteration in range(2, config.passes + 1):
        instances = (
            non_seed_edges.join(trusted, "pattern")
            .groupBy("instance")
            .agg(F.max("confidence").alias("trust"))
        )
        support = (
            non_seed_edges.join(allow_skew_split(instances), "instance")
            .groupBy("pattern")
            .agg(
                F.sum(col("trust").cast("decimal(10, 9)"))
                .cast("double")
                .alias("trust"),
                count("*").alias("vouchers"),
            )
        )
        pending = patterns.join(trusted, "pattern", "left_anti")
        newly_trusted = store(
            select_trusted(pending.join(support, "pattern"), iteration), "patterns"
        )
        if newly_trusted.isEmpty():
            break
        trusted = trusted.unionByName(newly_trusted)
    return trusted


def _with_spans(
    df: DataFrame, documents: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Replace the `digest` column with the `spans` detected in the corresponding text."""
    mentions = _extract_mentions(documents)
    span = struct("start", "end", "kind").alias("span")
    seeds = mentions.where(col("kind") != DISCOVERED_KIND).select("digest", span)
    candidates = mentions.where(col("kind") == DISCOVERED_KIND).select(
        "digest", span, explode("patterns").alias("pattern")
    )
    discovered = candidates.join(
        _bootstrap_patterns(mentions, config), "pattern", "left_semi"
    ).drop("pattern")
    spans = (
        seeds.unionByName(discovered)
        .distinct()
        .groupBy("digest")
        .agg(collect_list("span").alias("spans"))
    )
    joined = df.join(store(spans, "spans"), "digest", "left").drop("digest")
    return joined.withColumn("spans", sort_array(coalesce("spans", array())))


def _mask_spans(text: str, spans: list[dict]) -> str:
    parts, offset = [], 0
    for span in spans:
        if span["start"] >= offset:
            parts += [text[offset : span["start"]], f"[{span['kind'].upper()}]"]
        offset = max(offset, span["end"])
    return "".join([*parts, text[offset:]])
