"""Executor-side array helpers for batching, segmented arrays, tokenisation and hashing."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Per-row overhead added to the text size, so that batches of empty texts are also bounded.
ROW_BYTES = 256
# Number of keys converted to Python objects at a time for hashing.
HASHED_KEYS = 16_384
# The increment and the two multipliers of the SplitMix64 generator.
GAMMA = 0x9E3779B97F4A7C15
FIRST_MULTIPLIER = 0xBF58476D1CE4E5B9
SECOND_MULTIPLIER = 0x94D049BB133111EB


class EncodedTexts(NamedTuple):
    """Dictionary-encoded texts: distinct `words`, each token's index into them (`codes`) and word counts per text."""

    words: pa.Array
    codes: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, tokens: pa.Array, lengths: np.ndarray) -> EncodedTexts:
        encoded = pc.dictionary_encode(tokens)
        return cls(encoded.dictionary, encoded.indices.to_numpy(), lengths)

    @classmethod
    def joined(cls, parts: Sequence[EncodedTexts]) -> EncodedTexts:
        """Concatenate the parts and merge their dictionaries without decoding the tokens."""
        encoded = pc.dictionary_encode(pa.concat_arrays([part.words for part in parts]))
        indices = encoded.indices.to_numpy()
        offsets = lengths_to_offsets([len(part.words) for part in parts])
        codes = np.concatenate(
            [indices[offset:][part.codes] for offset, part in zip(offsets, parts)]
        )
        return cls(
            encoded.dictionary, codes, np.concatenate([part.lengths for part in parts])
        )


def bounded_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows by `text` size, ending each batch with the row that reaches `target_bytes`."""
    buffered, remaining_bytes = [], target_bytes
    for batch in batches:
        byte_offsets = lengths_to_offsets(
            pc.binary_length(batch["text"]).to_numpy() + ROW_BYTES
        )
        start = 0
        while start < len(batch):
            stop = min(
                int(
                    np.searchsorted(byte_offsets, byte_offsets[start] + remaining_bytes)
                ),
                len(batch),
            )
            buffered.append(batch.slice(start, stop - start))
            remaining_bytes -= byte_offsets[stop] - byte_offsets[start]
            start = stop
            if remaining_bytes <= 0:
                yield _drain_batches(buffered)
                remaining_bytes = target_bytes
                pa.default_memory_pool().release_unused()
    if buffered:
        yield _drain_batches(buffered)


def _drain_batches(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Concatenate the batches and clear the list, to avoid holding two copies in memory during processing."""
    combined = pa.concat_batches(batches)
    batches.clear()
    return combined


def split_words(texts: pa.Array) -> EncodedTexts:
    """Split texts on ASCII whitespace and dictionary-encode the words."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    return EncodedTexts.of(
        tokens.filter(is_word),
        run_sums(is_word.astype(np.int64), token_lists.value_lengths().to_numpy()),
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def slice_runs_by_size(lengths: np.ndarray, target_size: int) -> list[slice]:
    """Group consecutive runs into slices of about `target_size` values each."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(lengths)[:-1] // target_size, prepend=-1)
    )
    return [slice(start, stop) for start, stop in pairwise([*starts, len(lengths)])]


def run_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the run index of each element, given the run lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's position within its run, given the run lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def run_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each run of values. Empty runs sum to 0."""
    sums = np.zeros(len(lengths), values.dtype)
    sums[lengths > 0] = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][lengths > 0]
    )
    return sums


def list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per run of values."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def string_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and the byte length of each string."""
    strings = strings.cast(pa.string())
    lengths = pc.binary_length(strings).to_numpy().astype(np.int64)
    if not lengths.any():
        return np.empty(0, np.uint8), lengths
    _, offsets, data = strings.buffers()
    return (
        np.frombuffer(
            data,
            np.uint8,
            lengths.sum(),
            np.frombuffer(offsets, np.int32)[strings.offset],
        ),
        lengths,
    )


def string_array(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow string array from UTF-8 bytes and lengths. Inverse of `string_bytes`."""
    offsets = pa.array(lengths_to_offsets(lengths), pa.int32())
    return pa.StringArray.from_buffers(
        len(lengths), offsets.buffers()[1], pa.py_buffer(data)
    )


def fingerprints(keys: pa.Array) -> np.ndarray:
    """Return uniformly distributed 64-bit hashes of strings. Keys of type uint64 are treated as already hashed."""
    if keys.type == pa.uint64():
        return keys.to_numpy()
    chunks = (
        keys[start : start + HASHED_KEYS].cast(pa.large_binary())
        for start in range(0, len(keys), HASHED_KEYS)
    )
    encoded = chain.from_iterable(
        chunk.to_numpy(zero_copy_only=False) for chunk in chunks
    )
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(keys))


def combine_hashes(state: np.ndarray, value: np.ndarray) -> np.ndarray:
    """Mix `value` into the hash `state` and return the new hash."""
    mixed = state * np.uint64(GAMMA) + value.astype(np.uint64, copy=False)
    for shift, multiplier in ((30, FIRST_MULTIPLIER), (27, SECOND_MULTIPLIER)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    return mixed ^ (mixed >> np.uint64(31))
