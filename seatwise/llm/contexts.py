"""Probabilistic suffix tree computations over a single task's shard of the counts."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from seatwise.llm.batches import mix64
from seatwise.llm.keys import KeyIndex, multiplicative_hash
from seatwise.llm.token_cells import (
    Records,
    Tokens,
    add_counts,
    concatenated,
    hash_token_states,
)

ROOT = 0


def extend_context_hashes(
    seeds: np.ndarray, preceding_tokens: np.ndarray
) -> np.ndarray:
    """Hash each context with one token prepended, given its mixed hash as the seed. The empty context has hash 0."""
    extended_hashes = multiplicative_hash(preceding_tokens)
    extended_hashes += seeds
    return extended_hashes


@dataclass(frozen=True)
class ContextTree:
    """Suffix tree nodes indexed by state id. A node's parent is its context without the earliest token."""

    hashes: np.ndarray
    parents: np.ndarray
    depths: np.ndarray

    @cached_property
    def _index(self) -> KeyIndex:
        return KeyIndex(self.hashes)

    @cached_property
    def _seeds(self) -> np.ndarray:
        return mix64(self.hashes)

    def longest_suffixes(self, tokens: Tokens) -> np.ndarray:
        """Return, for each token, the state of the longest preceding context found in the tree."""
        index, seeds = self._index, self._seeds
        # For the first word of a block, index -1 wraps around to an end token, which also precedes other first words.
        matches = index.find(
            extend_context_hashes(seeds[ROOT], np.roll(tokens.hashes, 1))
        )
        states = np.maximum(matches, ROOT)
        active = np.flatnonzero(matches >= 0)
        for depth in range(2, self.depths.max() + 1):
            active = active.compress(tokens.places[active] >= depth - 1)
            matches = index.find(
                extend_context_hashes(
                    seeds[states[active]], tokens.hashes[active - depth]
                )
            )
            active = active.compress(matches >= 0)
            states[active] = matches.compress(matches >= 0)
        return states

    def with_ancestors(self, counts: Records) -> Records:
        """Roll up longest-context counts to all ancestor states, retaining the original states."""
        levels = [counts]
        while len(parent_counts := levels[-1].compress(levels[-1]["state"] != ROOT)):
            parent_counts["state"] = self.parents[parent_counts["state"]]
            levels.append(add_counts(parent_counts))
        return add_counts(concatenated(levels))

    def nearest_kept(self, is_selected: np.ndarray) -> np.ndarray:
        """Map each state to its longest suffix that is selected or has a selected descendant."""
        is_retained = is_selected.copy()
        nearest = np.arange(len(is_selected), dtype=np.int32)
        for depth in range(self.depths.max(), 0, -1):
            is_retained[self.parents[is_retained & (self.depths == depth)]] = True
        for depth in range(1, self.depths.max() + 1):
            is_pruned = ~is_retained & (self.depths == depth)
            nearest[is_pruned] = nearest[self.parents[is_pruned]]
        return nearest


@dataclass(frozen=True)
class Smoothing:
    """Smoothing parameters for P(token | state) = (count + strength * P(token | parent)) / (total + strength).

    The root backs off to a uniform distribution over the `vocabulary` plus one unknown token.
    """

    contexts: ContextTree
    totals: np.ndarray
    strengths: np.ndarray
    vocabulary: int


class CountShard:
    """Counts for a subset of tokens across all states."""

    def __init__(self, counts: Records, smoothing: Smoothing):
        self._index = KeyIndex(hash_token_states(counts["token"], counts["state"]))
        # A missing (token, state) pair has index -1, which resolves to the appended 0.
        self._counts = np.append(counts["count"], 0)
        self._smoothing = smoothing

    def count(self, tokens: np.ndarray, states: np.ndarray) -> np.ndarray:
        """Return the occurrence count of each (token, state) pair."""
        return self._counts[self._index.find(hash_token_states(tokens, states))]

    def probability(
        self, tokens: np.ndarray, states: np.ndarray, left_out: int = 0
    ) -> np.ndarray:
        """Return the smoothed P(token | state), holding out `left_out` occurrences of each pair."""
        smoothing = self._smoothing
        non_root = np.flatnonzero(states != ROOT)
        backoff_probs = np.full(len(tokens), 1 / (smoothing.vocabulary + 1))
        if len(non_root):
            backoff_probs[non_root] = self.probability(
                tokens[non_root], smoothing.contexts.parents[states[non_root]], left_out
            )
        strengths = smoothing.strengths[states]
        counts = self.count(tokens, states) - left_out
        totals = smoothing.totals[states] - left_out
        return (counts + strengths * backoff_probs) / (totals + strengths)

    def figures(self, tokens: np.ndarray, states: np.ndarray) -> np.ndarray:
        """Return three rows: in-vocabulary flag, log10 add-one unigram probability and log10 P(token | state)."""
        counts = self.count(tokens, np.full_like(states, ROOT))
        unigram_probs = (counts + 1) / (
            self._smoothing.totals[ROOT] + self._smoothing.vocabulary + 1
        )
        return np.array(
            [
                counts > 0,
                np.log10(unigram_probs),
                np.log10(self.probability(tokens, states)),
            ]
        )
