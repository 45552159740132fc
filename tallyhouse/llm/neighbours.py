"""Exact nearest-neighbour search by inner product, implemented as a block join of queries and candidates.

In each tile the vectors are quantised to int8 and multiplied. The quantisation errors give lower and upper bounds on
each true product, so only pairs that could be in a query's top k are rescored in double precision. Per-tile results
are merged with one bounded heap per query. The bounds always hold, so the result equals that of a brute-force search.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    exists,
    expr,
    forall,
    greatest,
    isnotnull,
    lit,
    pmod,
    size,
    xxhash64,
)

from tallyhouse.llm.arrays import list_array, positions_in_runs
from tallyhouse.llm.steps import store

BLOCK_VALUES = 1 << 20
# Number of inner products, or vector components of unpruned pairs, that a task holds in memory at a time.
WORKING_VALUES = 1 << 20
QUANTISATION_LEVELS = 127
# Allows for floating-point rounding error in the bounds, relative to the vector norms.
ROUNDING_TOLERANCE = 1e-9


class _QuantisedVectors(NamedTuple):
    """Vectors approximated as int8 `codes` times `scales`, with the norms of the approximations and their errors."""

    codes: np.ndarray
    scales: np.ndarray
    lengths: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> _QuantisedVectors:
        max_abs = np.abs(vectors).max(axis=1)
        scaled = vectors / max_abs[:, None] * QUANTISATION_LEVELS
        scales = max_abs / QUANTISATION_LEVELS
        codes = np.rint(scaled).astype(np.int8)
        norms = np.linalg.norm(codes, axis=1) * scales
        return cls(
            codes,
            scales,
            norms,
            np.linalg.norm(scaled - codes, axis=1) * scales
            + ROUNDING_TOLERANCE * norms,
        )


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 20,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Find the top `k` candidates by inner product for each query. Both inputs need `vec_id` and `embedding`.

    Returns `query_id`, `rank` (1-based), `vec_id` and `score`; ties go to the smaller id. A block holds about
    `block_values` components. Rows are dropped if the id is null or the vector is null, empty, zero or has a null or
    non-finite component. A query is only compared with vectors of the same dimension and a different id. Candidates
    are not deduplicated; queries with the same id share one result list. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = _filter_valid_vectors(queries).distinct()
    candidates = _filter_valid_vectors(candidates)
    parallelism = candidates.sparkSession.sparkContext.defaultParallelism
    query_blocks = _block_counts(queries, block_values, 1, "query_blocks")
    grid = store(
        query_blocks.join(
            _block_counts(candidates, block_values, parallelism, "blocks"), "width"
        ),
        "grid",
    )

    query_rows = queries.join(grid, "width").select(
        "*", _assign_block("query_block"), _explode_blocks("block")
    )
    candidate_rows = candidates.join(grid, "width").select(
        "*", _explode_blocks("query_block"), _assign_block("block")
    )
    tile_keys = ["width", "query_block", "block"]
    tile_rows = query_rows.withColumn("asks", lit(True)).unionByName(
        candidate_rows.withColumn("asks", lit(False))
    )
    tile_results = (
        tile_rows.select(*tile_keys, "asks", "vec_id", "embedding")
        .groupBy(*tile_keys)
        .applyInArrow(
            lambda tile: _search_tile(tile, k),
            "query_id bigint, vec_ids array<bigint>, scores array<double>",
        )
    )
    # Each group holds the heaps for 1/64 of a query block; the per-tile results are streamed, not buffered.
    num_groups = 64 * (grid.agg(F.sum("query_blocks")).first()[0] or 1)

    def merge_results(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _merge_top_k(batches, k)

    grouped = tile_results.withColumn(
        "group", pmod(xxhash64("query_id"), lit(num_groups))
    ).groupBy("group")
    return grouped.applyInArrow(
        merge_results, "query_id bigint, rank int, vec_id bigint, score double"
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall(
        "embedding", lambda value: coalesce(F.abs(value) < float("inf"), lit(False))
    )
    valid = vectors.where(
        isnotnull("vec_id") & is_finite & exists("embedding", lambda value: value != 0)
    )
    return valid.select(
        col("vec_id").cast("bigint"), "embedding", size("embedding").alias("width")
    )


def _block_counts(
    vectors: DataFrame, block_values: int, min_blocks: int, output_col: str
) -> DataFrame:
    num_blocks = greatest(ceil(F.sum("width") / block_values), lit(min_blocks))
    return vectors.groupBy("width").agg(num_blocks.alias(output_col))


def _assign_block(block_col: str) -> Column:
    return expr(f"pmod(xxhash64(vec_id), {block_col}s) AS {block_col}")


def _explode_blocks(block_col: str) -> Column:
    return expr(f"explode(sequence(0L, {block_col}s - 1)) AS {block_col}")


def _search_tile(tile: pa.Table, k: int) -> pa.Table:
    """Return each query's top `k` candidates within one tile, by descending score."""
    ids, is_query = tile["vec_id"].to_numpy(), tile["asks"].to_numpy()
    vectors = (
        tile["embedding"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(ids), -1)
    )
    query_ids, queries, ids, candidates = (
        ids[is_query],
        vectors[is_query],
        ids[~is_query],
        vectors[~is_query],
    )
    schema = pa.schema(
        {
            "query_id": pa.int64(),
            "vec_ids": pa.list_(pa.int64()),
            "scores": pa.list_(pa.float64()),
        }
    )
    if not len(ids):
        return schema.empty_table()

    quantised = _QuantisedVectors.of(candidates)
    batch_size = max(1, WORKING_VALUES // len(ids))
    results = []
    for start in range(0, len(queries), batch_size):
        batch_ids = query_ids[start : start + batch_size]
        batch = queries[start : start + batch_size]
        query_idx, candidate_idx = _prune_candidates(
            _QuantisedVectors.of(batch), quantised, batch_ids[:, None] != ids, k
        )
        scores = _exact_inner_products(batch, candidates, query_idx, candidate_idx)
        counts = np.bincount(query_idx, minlength=len(batch))
        top_k = np.lexsort((ids[candidate_idx], -scores, query_idx))[
            positions_in_runs(counts) < k
        ]
        columns = (
            list_array(values[top_k], np.minimum(counts, k))
            for values in (ids[candidate_idx], scores)
        )
        results.append(pa.record_batch([batch_ids, *columns], schema=schema))
    return pa.Table.from_batches(results, schema)


def _prune_candidates(
    queries: _QuantisedVectors,
    candidates: _QuantisedVectors,
    allowed: np.ndarray,
    k: int,
) -> tuple[np.ndarray, ...]:
    """Return the indices of allowed pairs whose upper bound is at least the query's `k`-th largest lower bound."""
    # Sums of int8 products are exact in floating point as long as they fit the mantissa, so BLAS can compute them.
    dtype = (
        np.float32
        if queries.codes.shape[1] * QUANTISATION_LEVELS**2 < 1 << 24
        else np.float64
    )
    products = queries.codes.astype(dtype) @ candidates.codes.astype(dtype).T
    estimates = products * np.outer(queries.scales, candidates.scales)
    query_terms = np.stack([queries.lengths + queries.errors, queries.errors], axis=1)
    error_bounds = query_terms @ np.stack([candidates.errors, candidates.lengths])
    lower_bounds = np.where(allowed, estimates - error_bounds, -np.inf)
    kth = max(lower_bounds.shape[1] - k, 0)
    lower_bounds.partition(kth, axis=1)
    return np.nonzero(allowed & (estimates + error_bounds >= lower_bounds[:, [kth]]))


def _exact_inner_products(
    queries: np.ndarray,
    candidates: np.ndarray,
    query_idx: np.ndarray,
    candidate_idx: np.ndarray,
) -> np.ndarray:
    """Compute each pair's inner product, summing strictly in component order so that equal vectors tie exactly."""
    scores = np.empty(len(query_idx))
    batch_size = max(1, WORKING_VALUES // queries.shape[1])
    for start in range(0, len(query_idx), batch_size):
        pairs = slice(start, start + batch_size)
        scores[pairs] = np.cumsum(
            queries[query_idx[pairs]] * candidates[candidate_idx[pairs]], axis=1
        )[:, -1]
    return scores


def _merge_top_k(batches: Iterator[pa.RecordBatch], k: int) -> pa.RecordBatch:
    heaps: dict[int, list[tuple[float, int]]] = defaultdict(list)
    for result in (row for batch in batches for row in batch.to_pylist()):
        heap = heaps[result["query_id"]]
        for score, vec_id in zip(result["scores"], result["vec_ids"]):
            if len(heap) < k:
                heapq.heappush(heap, (score, -vec_id))
            elif (score, -vec_id) > heap[0]:
                heapq.heapreplace(heap, (score, -vec_id))
            else:
                break
    ranked = [
        {"query_id": query_id, "rank": rank, "vec_id": -negated_id, "score": score}
        for query_id, heap in heaps.items()
        for rank, (score, negated_id) in enumerate(sorted(heap, reverse=True), 1)
    ]
    schema = pa.schema(
        {
            "query_id": pa.int64(),
            "rank": pa.int32(),
            "vec_id": pa.int64(),
            "score": pa.float64(),
        }
    )
    return pa.RecordBatch.from_pylist(ranked, schema)
