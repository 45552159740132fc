"""Near-duplicate clustering with BagMinHash signatures, LSH banding and exact verification of the multiset overlap.

Exact duplicates are removed first, and the distinct texts become graph nodes, numbered by size. Nodes whose signatures
match in a band share a bucket. Buckets are never expanded into all their pairs:

1. Compare every member with a leader, the bucket's smallest node. This merges most duplicate groups in linear time.
2. In buckets that still span several clusters, prune members whose overlap with all other clusters combined is too
   small to reach the threshold. This removes large groups of texts that only have a passage in common.
3. While many candidates remain, repeat both steps with the member that has the highest overlap ratio as the leader.
4. Compare the rest exactly, in tiles of bounded size that only emit links between different clusters.

The resulting clusters are the same as those from an all-pairs comparison within every bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    isnull,
    least,
    min_by,
    struct,
    to_json,
    xxhash64,
)

from tallyhouse.llm.arrays import bounded_batches, list_array, lengths_to_offsets
from tallyhouse.llm.bag_minhash import Bags, band_keys
from tallyhouse.llm.steps import store, materialise_bucketed
from tallyhouse.llm.text import text_digest, text_or_empty
from tallyhouse.operators.combine import allow_skew_split
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.ordering import assign_surrogate_keys

BATCH_BYTES = 3 << 20


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity and LSH settings for near-duplicate detection.

    Texts are linked if the weighted Jaccard similarity of their `shingle_words`-word shingles is at least `threshold`.
    With the default `bands` and `band_rows`, the false negative rate is three in a million for a pair at the threshold,
    and less than one in 10^12 for a pair at 0.9. A tile holds two slices of about `slice_shingles` shingles.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 5
    slice_shingles: int = 500_000

    def is_reached(
        self, overlap: Column | np.ndarray, total_size: Column | np.ndarray
    ) -> Column | np.ndarray:
        return overlap / (total_size - overlap) >= self.threshold


def find_duplicate_clusters(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `class_id` (the lowest id in its connected component) and `class_size` for each document.

    Words are compared without normalisation. A text shorter than a shingle only matches the same words; null, empty and
    blank texts form one cluster. Each input row produces one output row, including duplicates and rows with a null id.
    `class_id` is null only if all ids in the cluster are null. Other columns are ignored.
    """
    sketches = _compute_sketches(documents, config)
    texts = store(_cluster_distinct_texts(documents, sketches, config), "classified")
    clusters = texts.groupBy("class").agg(
        F.min("doc_id").alias("class_id"), F.sum("copies").alias("class_size")
    )
    text_clusters = texts.select("digest", "class").join(
        allow_skew_split(clusters), "class"
    )
    return sketches.join(text_clusters, "digest").select(
        "doc_id", "class_id", "class_size"
    )


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row with the lowest id per cluster of `find_duplicate_clusters`, preserving all columns."""
    texts = _cluster_distinct_texts(
        documents, _compute_sketches(documents, config), config
    )
    canonical = texts.groupBy("class").agg(
        F.min(struct(isnull("doc_id"), "doc_id", "digest")).alias("lowest")
    )
    canonical_digests = canonical.select("lowest.digest").hint("shuffle_hash")
    packed = documents.select(text_digest(), "doc_id", struct("*").alias("row"))
    deduplicated = packed.groupBy("digest").agg(
        min_by("row", _dedup_sort_key()).alias("row")
    )
    return deduplicated.join(canonical_digests, "digest", "left_semi").select("row.*")


def _dedup_sort_key() -> Column:
    """Return the sort key for rows with the same text: id with nulls last, then a content hash as the tie-breaker."""
    return struct(
        isnull("doc_id"), "doc_id", xxhash64(to_json(col("row").dropFields("text")))
    )


def _compute_sketches(documents: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute each document's `digest`, shingle bag `size` and LSH `buckets`."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches, BATCH_BYTES):
            bags = Bags.of_shingles(batch["text"], config.shingle_words)
            keys = band_keys(
                bags.signatures(config.bands * config.band_rows), config.bands
            )
            buckets = list_array(keys.ravel(), np.full(len(keys), config.bands))
            with_size = batch.drop_columns("text").append_column(
                "size", pa.array(bags.sizes)
            )
            yield with_size.append_column("buckets", buckets)

    texts = documents.select("doc_id", text_digest(), text_or_empty())
    schema = f"{texts.drop('text').schema.toDDL()}, size bigint, buckets array<bigint>"
    return store(texts.mapInArrow(sketch_batches, schema), "sketches")


def _cluster_distinct_texts(
    documents: DataFrame, sketches: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the `digest`, lowest `doc_id`, number of `copies` and cluster label (`class`) of each distinct text."""
    distinct_texts = sketches.groupBy("digest", "size", "buckets").agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("copies")
    )
    texts = store(
        assign_surrogate_keys(
            store(distinct_texts, "copies"), ["size", "digest"], "node"
        ),
        "texts",
    )
    members = _get_bucket_members(texts)
    bags = _build_shingle_bags(
        documents, texts.join(members, "node", "left_semi"), config
    )

    links = _link_to_leaders(members, bags, config)
    candidates = _find_link_candidates(
        members, links.groupBy("node").agg(F.min("leader")), bags, config
    )
    previous_overhead = float("inf")
    while 0 < (overhead := _estimate_tile_overhead(candidates)) < previous_overhead / 2:
        previous_overhead = overhead
        members = _with_central_leaders(candidates)
        links = connected_components(
            links.union(_link_to_leaders(members, bags, config))
        )
        candidates = _find_link_candidates(members, links, bags, config)
    components = connected_components(
        links.union(_find_links_in_tiles(candidates, bags, config))
    )
    return _assign_clusters(texts, components).select(
        "digest", "doc_id", "copies", "class"
    )


def _get_bucket_members(texts: DataFrame) -> DataFrame:
    """Return the members of buckets with more than one node, with each bucket's `leader` and `smallest` size."""
    entries = texts.select("node", "size", explode("buckets").alias("bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.min("node").alias("leader"),
        F.min("size").alias("smallest"),
        count("*").alias("members"),
    )
    shared_buckets = buckets.where("members > 1").selectExpr(
        "bucket", "smallest", "leader", "smallest AS leader_size"
    )
    return store(entries.join(allow_skew_split(shared_buckets), "bucket"), "members")


def _build_shingle_bags(
    documents: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Build the bag of numbered shingles for each node in `texts`. Uses a hash join to avoid sorting the corpus."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches, BATCH_BYTES):
            bags = Bags.of_shingles(batch["text"], config.shingle_words)
            yield pa.record_batch({"node": batch["node"], "bag": bags.as_sets()})

    node_lookup = texts.select("digest", "node").hint("shuffle_hash")
    node_texts = (
        documents.select(text_digest(), text_or_empty())
        .join(node_lookup, "digest")
        .select("node", "text")
    )
    bags = node_texts.dropDuplicates(["node"]).mapInArrow(
        shingle_batches, "node bigint, bag array<bigint>"
    )
    return materialise_bucketed(bags, "bags", "node")


def _link_to_leaders(
    members: DataFrame, bags: DataFrame, config: SimilarityConfig
) -> DataFrame:
    total_size = expr("size + leader_size")
    candidates = members.where("node != leader").where(
        config.is_reached(least("size", "leader_size"), total_size)
    )
    # A node has at most one leader per band.
    node_leaders = candidates.groupBy("node").agg(
        collect_set("leader").alias("leaders")
    )
    pairs = node_leaders.join(bags, "node").withColumn("leader", explode("leaders"))
    overlaps = pairs.join(
        allow_skew_split(bags.toDF("leader", "other")), "leader"
    ).selectExpr(
        "node",
        "leader",
        "size(array_intersect(bag, other)) AS overlap",
        "size(bag) + size(other) AS both_sizes",
    )
    links = store(overlaps, "overlaps").where(
        config.is_reached(col("overlap"), col("both_sizes"))
    )
    return links.select("node", "leader")


def _assign_clusters(nodes: DataFrame, labels: DataFrame) -> DataFrame:
    """Set each node's `class` from `labels` (at most one row per node), defaulting to the node's own id."""
    joined = nodes.join(labels.toDF("node", "class"), "node", "left")
    return joined.withColumn("class", coalesce("class", "node"))


def _filter_cross_cluster_keys(
    df: DataFrame, key: str, *aggregates: Column
) -> DataFrame:
    """Keep rows whose `key` occurs in more than one cluster, adding any extra per-key `aggregates`."""
    key_stats = df.groupBy(key).agg(
        expr("min(class) != max(class) AS is_met"), *aggregates
    )
    return df.join(allow_skew_split(key_stats.where("is_met").drop("is_met")), key)


def _find_link_candidates(
    members: DataFrame, labels: DataFrame, bags: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the non-leader members that could still be linked to another cluster in their bucket.

    A text's overlap with a text in another cluster is at most the number of its shingles `shared` with any other
    cluster. The other text is at least as large as the overlap and as the bucket's smallest member, which gives an
    upper bound on their similarity. Each row also has the slice counts of the bucket's `main` cluster and of the rest.
    """
    labelled = store(
        _assign_clusters(
            members.where("node != leader").drop("leader", "leader_size"), labels
        ),
        "members",
    )
    unresolved = store(
        _filter_cross_cluster_keys(labelled, "bucket", F.min("class").alias("main")),
        "members",
    )
    texts = (
        unresolved.groupBy("node").agg(F.min("class").alias("class")).join(bags, "node")
    )
    shingles = texts.select("node", "class", explode("bag").alias("shingle"))
    shared_counts = (
        _filter_cross_cluster_keys(shingles, "shingle")
        .groupBy("node")
        .agg(count("*").alias("shared"))
    )
    can_match = config.is_reached(
        col("shared"), expr("size + greatest(shared, smallest)")
    )
    candidates = store(
        unresolved.join(shared_counts, "node").where(can_match), "members"
    )

    def count_slices(condition: str) -> Column:
        return ceil(expr(f"sum(if({condition}, size, 0))") / config.slice_shingles)

    slices = [
        count_slices("class = main").alias("main_slices"),
        count_slices("class != main").alias("other_slices"),
    ]
    return store(
        _filter_cross_cluster_keys(candidates, "bucket", *slices), "contenders"
    )


def _estimate_tile_overhead(candidates: DataFrame) -> int:
    """Return the number of extra tile rows compared with fitting each bucket's non-main clusters into one slice."""
    return candidates.selectExpr("coalesce(sum(other_slices - 1), 0)").first()[0]


def _with_central_leaders(candidates: DataFrame) -> DataFrame:
    central_nodes = candidates.groupBy("bucket").agg(
        expr("min(struct(size / shared, node, size)) AS best")
    )
    leaders = central_nodes.selectExpr(
        "bucket", "best.node AS leader", "best.size AS leader_size"
    )
    return store(
        candidates.select("bucket", "node", "size", "smallest").join(
            allow_skew_split(leaders), "bucket"
        ),
        "members",
    )


def _find_links_in_tiles(
    candidates: DataFrame, bags: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Compare each pair of a bucket's slices in a tile, skipping pairs where both belong to the main cluster."""
    own_slice = "if(class = main, other_slices + pmod(hash(node), main_slices), pmod(hash(node), other_slices))"
    paired_slices = "sequence(0L, other_slices + if(class = main, 0, main_slices) - 1)"
    exploded = candidates.join(bags, "node").selectExpr(
        "*", f"{own_slice} AS own", f"explode({paired_slices}) AS met"
    )
    tiles = exploded.selectExpr(
        "bucket", "least(own, met) AS low", "greatest(own, met) AS high", "class", "bag"
    )
    return tiles.groupBy("bucket", "low", "high").applyInArrow(
        lambda tile: _merge_tile_clusters(tile, config), "class bigint, lowest bigint"
    )


def _merge_tile_clusters(tile: pa.Table, config: SimilarityConfig) -> pa.Table:
    """Merge the linked clusters in a tile, and return each relabelled cluster with the lowest label it merged into.

    Every cross-cluster link has an endpoint outside the largest cluster, so only those texts are compared with the rest.
    """
    bags = tile["bag"].combine_chunks()
    initial_labels = tile["class"].to_numpy()
    sizes = bags.value_lengths().to_numpy()
    encoded = pc.dictionary_encode(bags.flatten())
    shingles = encoded.indices.to_numpy().astype(np.intp)
    offsets = lengths_to_offsets(sizes)
    cluster_ids, first_rows, counts = np.unique(
        initial_labels, return_index=True, return_counts=True
    )
    labels = initial_labels.copy()
    for i in np.flatnonzero(initial_labels != cluster_ids[counts.argmax()]):
        in_bag = np.zeros(len(encoded.dictionary), bool)
        in_bag[shingles[offsets[i] : offsets[i + 1]]] = True
        overlaps = np.add.reduceat(in_bag[shingles], offsets[:-1], dtype=np.int64)
        matched_labels = np.unique(
            labels[config.is_reached(overlaps, sizes + sizes[i])]
        )
        labels[np.isin(labels, matched_labels)] = matched_labels[0]
        if (labels == labels[0]).all():
            break
    return pa.table({"class": cluster_ids, "lowest": labels[first_rows]}).filter(
        cluster_ids != labels[first_rows]
    )
