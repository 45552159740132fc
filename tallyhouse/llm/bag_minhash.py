"""BagMinHash signatures (Ertl, 2018) for texts represented as bags (multisets) of word shingles.

Each unit of an element's weight generates a Poisson process. Each point is assigned to a random signature component,
and each component keeps its minimum. The probability that two bags match in a component then equals their weighted
Jaccard similarity. To avoid iterating over every unit, a single process covers a range of weight levels and is split
in half only while its points can still lower the signature.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallyhouse.llm.arrays import (
    combine_hashes,
    fingerprints,
    list_array,
    lengths_to_offsets,
    run_indices,
    positions_in_runs,
    split_words,
)


class Bags(NamedTuple):
    """A batch of multisets: distinct `elements` with their bag indices (`owners`) and `weights`, plus bag `sizes`."""

    owners: np.ndarray
    elements: np.ndarray
    weights: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of_shingles(cls, texts: pa.Array, shingle_size: int) -> Bags:
        """Build bags of hashed shingles of `shingle_size` words. A shorter or empty text yields a single shingle."""
        words, codes, lengths = split_words(texts)
        padded_lengths = np.maximum(lengths, shingle_size)
        padded = np.zeros(padded_lengths.sum(), np.uint64)
        padded[
            np.repeat(lengths_to_offsets(padded_lengths)[:-1], lengths)
            + positions_in_runs(lengths)
        ] = fingerprints(words)[codes]
        window_hashes = np.ones(len(padded) - shingle_size + 1, np.uint64)
        for offset in range(shingle_size):
            window_hashes = combine_hashes(
                window_hashes, padded[offset : offset + len(window_hashes)]
            )

        sizes = padded_lengths - shingle_size + 1
        bag_ids = run_indices(sizes)
        shingles = window_hashes[np.arange(len(bag_ids)) + bag_ids * (shingle_size - 1)]
        for bag_shingles in np.split(shingles, lengths_to_offsets(sizes)[1:-1]):
            bag_shingles.sort()
        run_starts = np.flatnonzero(
            np.insert(
                (shingles[1:] != shingles[:-1]) | (bag_ids[1:] != bag_ids[:-1]), 0, True
            )
        )
        return cls(
            bag_ids[run_starts],
            shingles[run_starts],
            np.diff(run_starts, append=len(bag_ids)),
            sizes,
        )

    def as_sets(self) -> pa.ListArray:
        """Convert bags to sets by hashing each element with its occurrence index, preserving intersection sizes."""
        occurrence_hashes = combine_hashes(
            np.repeat(self.elements, self.weights), positions_in_runs(self.weights)
        )
        return list_array(occurrence_hashes.view(np.int64), self.sizes)

    def signatures(self, num_components: int) -> np.ndarray:
        """Return one signature row per bag, holding the minimum point of each component."""
        minima = np.full((len(self.sizes), num_components), np.inf)
        upper_bounds = np.full(len(self.sizes), np.inf)
        processes = _PoissonProcesses.start(self)
        while len(processes.point):
            flat_indices = processes.owner * num_components + (
                processes.random % np.uint64(num_components)
            ).astype(np.int64)
            is_within_weight = processes.low + processes.width <= processes.weight
            np.minimum.at(
                minima.reshape(-1),
                flat_indices,
                np.where(is_within_weight, processes.point, np.inf),
            )
            active_bags = np.flatnonzero(np.bincount(processes.owner))
            upper_bounds[active_bags] = minima[active_bags].max(axis=1)
            processes = processes.where(
                processes.point < upper_bounds[processes.owner]
            ).successors()
        return minima


def band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Split each signature into `num_bands` equal LSH bands and hash each band to a key."""
    bands = signatures.view(np.uint64).reshape(len(signatures), num_bands, -1)
    keys = np.tile(np.arange(num_bands, dtype=np.uint64), (len(signatures), 1))
    for row in range(bands.shape[2]):
        keys = combine_hashes(keys, bands[:, :, row])
    return keys.view(np.int64)


class _PoissonProcesses(NamedTuple):
    """A batch of Poisson processes, each covering `width` weight levels above `low` and tracking its current `point`.

    The random state is seeded by the element and never by its `weight`, so an element has the same points in all bags.
    """

    owner: np.ndarray
    weight: np.ndarray
    low: np.ndarray
    width: np.ndarray
    random: np.ndarray
    point: np.ndarray

    @classmethod
    def start(cls, bags: Bags) -> _PoissonProcesses:
        """Initialise one process per top-level range (1, 2, 3-4, 5-8, ...), so a weight of 1 needs no splitting."""
        range_counts = 1 + np.frexp(bags.weights - 1)[1]
        low = ((1 << positions_in_runs(range_counts)) >> 1).astype(np.int32)
        bag_ids, weights, elements = (
            np.repeat(values, range_counts)
            for values in (bags.owners, bags.weights, bags.elements)
        )
        return cls(
            bag_ids,
            weights.astype(np.int32),
            low,
            np.maximum(low, 1),
            elements,
            np.zeros(len(low)),
        ).advanced()

    def where(self, mask: np.ndarray) -> _PoissonProcesses:
        indices = np.flatnonzero(mask)
        return (
            self
            if len(indices) == len(mask)
            else _PoissonProcesses(*(values[indices] for values in self))
        )

    def advanced(self) -> _PoissonProcesses:
        """Return the processes at their next points, using exponential inter-arrival times with rate `width`."""
        rng_state = combine_hashes(self.random, self.low + 1)
        uniform = ((rng_state >> np.uint64(11)).view(np.int64) + 1) * 2.0**-53
        return self._replace(
            random=rng_state, point=self.point - np.log(uniform) / self.width
        )

    def successors(self) -> _PoissonProcesses:
        """Advance single-level processes and split the rest: a random half inherits the point, the other advances."""
        leaves = self.where(self.width == 1).advanced()
        splittable = self.where(self.width > 1)
        if not len(splittable.point):
            return leaves
        half_width = splittable.width // 2
        is_upper = combine_hashes(~splittable.random, half_width) >> np.uint64(63) == 1
        inheriting_half = splittable._replace(
            low=splittable.low + half_width * is_upper, width=half_width
        )
        advanced_half = splittable._replace(
            low=splittable.low + half_width * ~is_upper, width=half_width
        ).advanced()
        halves = (
            half.where(half.low < half.weight)
            for half in (inheriting_half, advanced_half)
        )
        return _PoissonProcesses(*map(np.concatenate, zip(leaves, *halves)))
