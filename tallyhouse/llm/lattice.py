"""Subword segmentation lattices, with likelihoods and expected counts summed over all segmentations."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from tallyhouse.llm.arrays import (
    lengths_to_offsets,
    slice_runs_by_size,
    run_indices,
    positions_in_runs,
    string_bytes,
)

# Maximum number of (position, model) cells per lattice, unless a single word needs more.
LATTICE_CELLS = 1 << 18


class Vocabulary:
    """UTF-8 subword pieces in a reversed trie. Includes all single bytes as a fallback, so any word can be segmented."""

    def __init__(self, pieces: Iterable[str]) -> None:
        self.pieces = sorted(
            {piece.encode() for piece in pieces if piece}
            | {bytes([byte]) for byte in range(256)}
        )
        piece_ids = {piece: piece_id for piece_id, piece in enumerate(self.pieces)}
        suffixes = dict.fromkeys(
            piece[start:] for piece in self.pieces for start in range(len(piece))
        )
        node_ids = {suffix: node_id for node_id, suffix in enumerate(suffixes)} | {
            b"": -1
        }
        self._steps = pd.Index(
            [node_ids[suffix[1:]] * 256 + suffix[0] for suffix in suffixes]
        )
        self._piece_at = np.array([piece_ids.get(suffix, -1) for suffix in suffixes])

    def __len__(self) -> int:
        return len(self.pieces)

    def matches(
        self, data: np.ndarray, ends: np.ndarray, max_lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Find the pieces in `data` that end at `ends` and are no longer than the corresponding `max_lengths`.

        Yields the matching indices into `ends` and their piece ids for each piece length 1, 2, ...
        """
        active = np.arange(len(ends))
        nodes = np.full(len(ends), -1)
        length = 0
        while len(active):
            nodes = self._steps.get_indexer(nodes * 256 + data[ends[active] - length])
            length += 1
            piece_ids = np.where(nodes >= 0, self._piece_at[nodes], -1)
            matched = np.flatnonzero(piece_ids >= 0)
            yield active[matched], piece_ids[matched]
            extendable = np.flatnonzero((nodes >= 0) & (max_lengths[active] > length))
            active = active[extendable]
            nodes = nodes[extendable]


class Lattice:
    """Segmentation graph for non-empty words, with a node at each byte boundary and an edge for each matching piece.

    Edges are sorted by end offset within their word, so each vectorised step advances all words by one byte.
    """

    def __init__(self, vocabulary: Vocabulary, words: pa.Array) -> None:
        data, lengths = string_bytes(words)
        positions = positions_in_runs(lengths)
        ends = np.argsort(
            positions.astype(np.min_scalar_type(lengths.max())), kind="stable"
        )
        end_indices, piece_ids = zip(
            *vocabulary.matches(data, ends, positions[ends] + 1)
        )
        piece_lengths = run_indices([len(matches) for matches in end_indices]) + 1
        end_indices = np.concatenate(end_indices)
        edge_order = np.argsort(end_indices, kind="stable")

        self._last_nodes = np.cumsum(lengths + 1) - 1
        self._nodes = ends + run_indices(lengths)[ends] + 1
        self._targets = self._nodes[end_indices[edge_order]]
        self._sources = self._targets - piece_lengths[edge_order]
        self._pieces = np.concatenate(piece_ids)[edge_order]
        self._first_edges = lengths_to_offsets(np.bincount(end_indices))
        self._steps = lengths_to_offsets(np.bincount(positions))

    @classmethod
    def over(
        cls, vocabulary: Vocabulary, words: pa.Array, num_models: int = 1
    ) -> Iterator[tuple[slice, Lattice]]:
        """Yield consecutive slices of `words`, each with its size-bounded lattice."""
        for word_slice in slice_runs_by_size(
            string_bytes(words)[1] * num_models, LATTICE_CELLS
        ):
            yield word_slice, cls(vocabulary, words[word_slice])

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return the marginal log-likelihood of each word under each model (a column of `log_probabilities`)."""
        return self._forward(log_probabilities)[self._last_nodes]

    def expected_counts(
        self, log_probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece under a single model, weighted by `word_counts`."""
        forward = self._forward(log_probabilities)
        edge_counts = np.exp(
            forward[self._sources]
            + log_probabilities[self._pieces]
            - forward[self._targets]
        )
        node_counts = np.zeros(len(forward))
        node_counts[self._last_nodes] = word_counts
        for stop, start in pairwise(self._first_edges[self._steps[::-1]]):
            edge_counts[start:stop] *= node_counts[self._targets[start:stop]]
            node_counts[self._sources[start:stop]] += edge_counts[start:stop]
        return np.bincount(self._pieces, edge_counts, len(log_probabilities))

    def _forward(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Run the forward algorithm, returning for each node the log probability of all paths from its word's start."""
        forward = np.zeros((self._last_nodes[-1] + 1, *log_probabilities.shape[1:]))
        for start, stop in pairwise(self._steps):
            edges = slice(self._first_edges[start], self._first_edges[stop])
            scores = forward.take(
                self._sources[edges], axis=0
            ) + log_probabilities.take(self._pieces[edges], axis=0)
            forward[self._nodes[start:stop]] = np.logaddexp.reduceat(
                scores, self._first_edges[start:stop] - edges.start
            )
        return forward
