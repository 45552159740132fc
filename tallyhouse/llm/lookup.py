"""Compute a result once per distinct key in the corpus, and join the results back to the blocks by position.

Each block lists its distinct keys sorted by fingerprint. The lists are range-partitioned by fingerprint and shuffled;
a task deduplicates one range, computes its results, and returns to each block the results for that block's slice.
Once concatenated, a block's results align with its key list, so responses need to carry neither keys nor positions.

A group receives one slice from each of at most about `2 ** FAN_OUT_BITS` senders. With more blocks than that, relays
first merge the slices of several blocks and forward them as a single sender, over narrower ranges. This keeps a group
about as large as one block's key list at any corpus size, pre-aggregates hot keys that appear in every block, and
avoids tiny slices.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from tallyhouse.llm.arrays import fingerprints, lengths_to_offsets
from tallyhouse.llm.blocks import Block
from tallyhouse.llm.packing import pack_batch, unpack_batch
from tallyhouse.llm.steps import store

FAN_OUT_BITS = 10

_MESSAGE_SCHEMA = "asker bigint, part bigint, payload array<binary>"
_ARROW_MESSAGE_SCHEMA = pa.schema(
    {"asker": pa.int64(), "part": pa.int64(), "payload": pa.list_(pa.binary())}
)


@dataclass(frozen=True)
class Lookup:
    """A per-key computation with its input and output schemas.

    `questions` is the input schema: a key column followed by any count columns, which are summed per key.
    `solve` returns one row per key, in input order, with the `answers` schema.
    """

    questions: pa.Schema
    answers: pa.Schema
    solve: Callable[[pa.RecordBatch], pa.RecordBatch]

    def read(self, responses: pa.Table) -> pa.RecordBatch:
        """Deserialize one sender's responses into a batch of results, in the order of its requested keys."""
        slices = [
            unpack_batch(payload.as_py(), self.answers)
            for payload in responses.sort_by("part")["payload"]
        ]
        return (
            pa.concat_batches(slices)
            if slices
            else pa.RecordBatch.from_pylist([], self.answers)
        )

    def reply(self, requests: pa.Table) -> pa.Table:
        """Compute the results for one fingerprint range and return one response per request."""
        distinct, request_indices = self._merge(requests)
        results = self.solve(distinct)
        payloads = [pack_batch(results.take(indices)) for indices in request_indices]
        return pa.table(
            [requests["asker"], requests["part"], payloads],
            schema=_ARROW_MESSAGE_SCHEMA,
        )

    def pass_on(self, requests: pa.Table, prefix_bits: int) -> pa.Table:
        """Merge one relay's requests and repartition them into narrower fingerprint ranges."""
        distinct, _ = self._merge(requests.sort_by("asker"))
        return _partition_requests(
            requests["relay"][0].as_py(),
            distinct.take(_argsort_by_fingerprint(distinct)),
            prefix_bits,
        )

    def hand_back(self, requests: pa.Table, responses: pa.Table) -> pa.Table:
        """Respond to one relay's original requests using the responses to the merged requests it forwarded."""

        def realign_results(distinct: pa.RecordBatch) -> pa.RecordBatch:
            return self.read(responses).take(
                np.argsort(_argsort_by_fingerprint(distinct))
            )

        return replace(self, solve=realign_results).reply(requests.sort_by("asker"))

    def _merge(self, requests: pa.Table) -> tuple[pa.RecordBatch, list[np.ndarray]]:
        """Return a batch of deduplicated keys with summed counts, and each request's row indices into that batch."""
        slices = [
            unpack_batch(payload.as_py(), self.questions)
            for payload in requests["payload"]
        ]
        keys, *counts = pa.concat_batches(slices).columns
        encoded = pc.dictionary_encode(keys)
        indices = encoded.indices.to_numpy()
        sums = [
            np.bincount(indices, column.to_numpy()).astype(np.int64)
            for column in counts
        ]
        distinct = pa.record_batch([encoded.dictionary, *sums], schema=self.questions)
        return distinct, np.split(
            indices, lengths_to_offsets([len(batch) for batch in slices])[1:-1]
        )


def run_lookup(
    blocks: DataFrame, extract_keys: Callable[[Block], pa.RecordBatch], lookup: Lookup
) -> DataFrame:
    """Look up the keys that `extract_keys` returns for each stored block.

    Group the returned responses by `asker` (the block number) before passing them to `lookup.read`.
    """

    def build_requests(prefix_bits: int) -> DataFrame:
        def emit_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in Block.each(batches):
                yield from _partition_requests(
                    block.number(), extract_keys(block), prefix_bits
                ).to_batches()

        return blocks.mapInArrow(emit_requests, _MESSAGE_SCHEMA)

    parallelism = blocks.sparkSession.sparkContext.defaultParallelism
    return _resolve_requests(
        lookup,
        build_requests,
        max(blocks.count(), min(parallelism, 1 << FAN_OUT_BITS), 2),
        0,
    )


def _resolve_requests(
    lookup: Lookup,
    build_requests: Callable[[int], DataFrame],
    num_senders: int,
    prefix_bits: int,
) -> DataFrame:
    """Resolve requests from `num_senders` senders per range, recursing through relays if there are too many.

    Ranges are defined by the leading `prefix_bits` bits of the fingerprint. `build_requests` partitions the senders'
    key lists by a longer prefix.
    """
    step_bits = min((num_senders - 1).bit_length(), FAN_OUT_BITS)
    requests = build_requests(prefix_bits + step_bits)
    relays_per_range = math.ceil(num_senders / (1 << step_bits))
    if relays_per_range == 1:
        return requests.groupBy("part").applyInArrow(
            lambda group: lookup.reply(group), _MESSAGE_SCHEMA
        )

    relay_id = col("part") * relays_per_range + pmod(
        xxhash64("asker"), lit(relays_per_range)
    )
    relays = store(requests.withColumn("relay", relay_id), "requests").groupBy("relay")

    def build_merged_requests(next_prefix_bits: int) -> DataFrame:
        return relays.applyInArrow(
            lambda group: lookup.pass_on(group, next_prefix_bits), _MESSAGE_SCHEMA
        )

    responses_by_relay = _resolve_requests(
        lookup, build_merged_requests, relays_per_range, prefix_bits + step_bits
    ).groupBy("asker")
    return relays.cogroup(responses_by_relay).applyInArrow(
        lambda group, responses: lookup.hand_back(group, responses), _MESSAGE_SCHEMA
    )


def _argsort_by_fingerprint(batch: pa.RecordBatch) -> np.ndarray:
    return np.argsort(fingerprints(batch.column(0)), kind="stable")


def _partition_requests(
    asker: int, batch: pa.RecordBatch, prefix_bits: int
) -> pa.Table:
    """Split a batch sorted by fingerprint into one request per non-empty range of `prefix_bits` leading bits."""
    range_ids = (fingerprints(batch.column(0)) >> np.uint64(64 - prefix_bits)).astype(
        np.int64
    )
    starts = np.flatnonzero(np.diff(range_ids, prepend=-1))
    payloads = [
        pack_batch(batch[start:stop])
        for start, stop in zip(starts, [*starts[1:], len(batch)])
    ]
    return pa.table(
        [[asker] * len(starts), range_ids[starts], payloads],
        schema=_ARROW_MESSAGE_SCHEMA,
    )
