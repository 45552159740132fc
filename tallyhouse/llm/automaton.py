"""Weighted automaton with failure arcs for the subset of an n-gram model reachable from one block of texts.

A state is a history of fewer than `order` tokens. It has an arc for each token that follows it in the training data,
and a failure arc that backs off to the history one token shorter. The root (the empty history) accepts any token.
Each history is smoothed towards its backoff distribution with a `prior` pseudo-count, which the weights encode exactly:

    arc       P(w | h) = (c(hw) + prior(h) * P(w | backoff(h))) / (c(h) + prior(h))
    failure   prior(h) / (c(h) + prior(h))
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from tallyhouse.llm.arrays import combine_hashes

ROOT = 0
END = 0
# The token stream is split into lanes of this length, which are traversed in lockstep.
LANE_TOKENS = 128

CountTransform = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class NGrams:
    """The distinct n-grams of a token stream, with ids ordered by length, then history, then last token.

    Id 0 is the empty n-gram, and id `1 + t` is the unigram for token `t`. Each text ends with the END token, which is
    also the history of the next text's first token. No n-gram extends back past that boundary.
    """

    width: int
    levels: list[slice]
    keys: np.ndarray
    shorter: np.ndarray
    fingerprints: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(
        cls,
        tokens: np.ndarray,
        count_mask: np.ndarray,
        token_hashes: np.ndarray,
        order: int,
    ) -> NGrams:
        """Index n-grams by `history * width + token`, counting only occurrences that end where `count_mask` is set."""
        vocab_size = len(token_hashes)
        levels = [slice(1, 1 + vocab_size)]
        keys = [np.arange(-1, vocab_size)]
        backoff_ids = [np.zeros(1 + vocab_size, np.int32)]
        counts = [np.bincount(tokens[count_mask] + 1, minlength=1 + vocab_size)]
        hashes = np.insert(token_hashes, ROOT, 0)
        prev_tokens = np.roll(tokens, 1)
        ngram_ids = tokens + 1
        positions = np.arange(len(tokens))
        for _ in range(1, order):
            histories = ngram_ids[positions - 1].astype(np.int64)
            unique_keys, inverse = np.unique(
                histories * vocab_size + tokens[positions], return_inverse=True
            )
            levels.append(slice(len(hashes), len(hashes) + len(unique_keys)))
            keys.append(unique_keys)
            backoff_ids.append(np.empty(len(unique_keys), np.int32))
            backoff_ids[-1][inverse] = ngram_ids[positions]
            counts.append(
                np.bincount(inverse[count_mask[positions]], minlength=len(unique_keys))
            )
            hashes = np.concatenate(
                [
                    hashes,
                    combine_hashes(
                        hashes[unique_keys // vocab_size],
                        token_hashes[unique_keys % vocab_size],
                    ),
                ]
            )
            ngram_ids = np.zeros_like(tokens)
            ngram_ids[positions] = inverse + levels[-1].start
            positions = np.flatnonzero(
                (np.roll(ngram_ids, 1) != ROOT) & (prev_tokens != END)
            )
        return cls(
            vocab_size,
            levels,
            np.concatenate(keys),
            np.concatenate(backoff_ids),
            hashes,
            np.concatenate(counts),
        )


@dataclass(frozen=True)
class Automaton:
    """Arcs sorted by `state * width + token`, and one failure arc per state. Weights are log10 probabilities."""

    order: int
    width: int
    arc_keys: np.ndarray
    arc_weights: np.ndarray
    arc_targets: np.ndarray
    failure_weights: np.ndarray
    failure_targets: np.ndarray

    @classmethod
    def of(
        cls,
        ngrams: NGrams,
        counts: np.ndarray,
        unigram_prob: CountTransform,
        prior: CountTransform,
    ) -> Automaton:
        """Build the automaton from corpus-wide n-gram `counts`. `unigram_prob` maps token counts to probabilities."""
        num_states = ngrams.levels[-1].start
        priors = prior(counts[:num_states])
        totals = counts[:num_states] + priors
        probabilities = np.ones(len(counts))
        probabilities[ngrams.levels[0]] = unigram_prob(counts[ngrams.levels[0]])
        for level in ngrams.levels[1:]:
            histories = ngrams.keys[level] // ngrams.width
            backoff_mass = priors[histories] * probabilities[ngrams.shorter[level]]
            probabilities[level] = (counts[level] + backoff_mass) / totals[histories]

        targets = np.concatenate(
            [np.arange(num_states, dtype=np.int32), ngrams.shorter[num_states:]]
        )
        targets[ngrams.keys % ngrams.width == END] = targets[1 + END]
        is_arc = counts > 0
        is_arc[ngrams.levels[0]] = True
        return cls(
            len(ngrams.levels),
            ngrams.width,
            ngrams.keys[is_arc],
            np.log10(probabilities[is_arc]),
            targets[is_arc],
            np.log10(priors / totals),
            ngrams.shorter[:num_states],
        )

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token in a stream, scored from left to right.

        The state depends only on the last `order - 1` tokens. Warming up each lane on those tokens gives the same
        state as traversing from the start, so the number of steps is independent of text length.
        """
        warmup = self.order - 1
        num_lanes = -(-len(tokens) // LANE_TOKENS)
        padded = np.full(warmup + num_lanes * LANE_TOKENS, END, tokens.dtype)
        padded[warmup : warmup + len(tokens)] = tokens
        states = np.full(num_lanes, ROOT, np.int64)
        weights = [
            self._read(states, padded[step::LANE_TOKENS][:num_lanes])
            for step in range(warmup + LANE_TOKENS)
        ]
        return np.stack(weights[warmup:], axis=1).ravel()[: len(tokens)]

    def _read(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Advance each lane's state in place by one token, backing off until an arc matches, and return the weights."""
        weights = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            lookup_keys = states[pending] * self.width + tokens[pending]
            arcs = np.searchsorted(self.arc_keys, lookup_keys, side="right") - 1
            found = self.arc_keys[arcs] == lookup_keys
            matched = pending[found]
            arcs = arcs[found]
            pending = pending[~found]
            weights[matched] += self.arc_weights[arcs]
            states[matched] = self.arc_targets[arcs]
            weights[pending] += self.failure_weights[states[pending]]
            states[pending] = self.failure_targets[states[pending]]
        return weights
