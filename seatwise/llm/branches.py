"""Build and query the low-frequency contexts of a suffix tree within one task's shard.

The frequent contexts form the trunk, which is replicated to every task. A branch is a subtree: a non-trunk context
whose parent is in the trunk, plus all longer contexts that have it as a suffix. Each branch is stored in a single
shard, and its low frequency keeps it from becoming a hot key.
"""

from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np

from seatwise.llm.batches import lengths_to_offsets
from seatwise.llm.contexts import ContextTree
from seatwise.llm.keys import KeyIndex, find_frequent_keys, multiplicative_hash
from seatwise.llm.token_cells import (
    COUNT_DTYPE,
    PIECE_RECORDS,
    Records,
    Tokens,
    add_counts,
    concatenated,
    count_pairs,
    hash_token_states,
    pack_records,
)

# Padding value for positions beyond the tree's depth or before the start of a text.
NO_TOKEN = 0
# A shard is built in buckets, and the high bits of a branch's key select its bucket.
_KEY_BITS, _LOT_BITS = 32, 5


def ngram_dtype(depth: int, with_row: bool = False) -> np.dtype:
    """Return the structured dtype of an n-gram record.

    The fields are the token, its longest trunk context, the tokens preceding that context (nearest first) and,
    optionally, its row id.
    """
    preceding_fields = [(f"earlier_{step}", "<u8") for step in range(max(depth, 1))]
    return np.dtype(
        [
            ("token", "<u8"),
            ("state", "<i8"),
            *preceding_fields,
            *([("row", "<i8")] if with_row else []),
        ]
    )


def extract_ngrams(
    tokens: Tokens, trunk: ContextTree, depth: int, row_ids: np.ndarray | None = None
) -> Records:
    """Return one `ngram_dtype` record per token. `row_ids`, if given, holds one id per text."""
    states = trunk.longest_suffixes(tokens)
    ngrams = Records.empty(ngram_dtype(depth, row_ids is not None), len(states))
    ngrams["token"], ngrams["state"] = tokens.hashes, states
    if row_ids is not None:
        ngrams["row"] = np.repeat(row_ids, tokens.lengths)
    matched_depths = trunk.depths[states]
    indices = np.arange(len(states))
    remaining = np.minimum(tokens.places + 1, depth)
    indices -= matched_depths
    remaining -= matched_depths
    for step, preceding in enumerate(_get_preceding_tokens(ngrams)):
        indices -= 1
        tokens.hashes.take(indices, mode="wrap", out=preceding)
        preceding *= remaining > step
    return ngrams


def extends_beyond_trunk(ngrams: Records) -> np.ndarray:
    """Return a mask of the n-grams whose context is longer than their trunk context."""
    return ngrams["earlier_0"] != NO_TOKEN


def branch_keys(ngrams: Records) -> np.ndarray:
    """Return each n-gram's partition key, a hash shared by all n-grams in the same branch."""
    return multiplicative_hash(
        hash_token_states(ngrams["earlier_0"], ngrams["state"])
    ) >> (64 - _KEY_BITS)


def build_branches(
    chunks: Iterable[Records], trunk_size: int, min_count: int
) -> Records:
    """Build `Branches` records for every context seen at least `min_count` times across one or more n-gram chunks."""
    n_states, nodes, counts = trunk_size, [], []
    for ngrams in _batch_by_branch(chunks):
        states = ngrams["state"]
        indices = np.arange(len(ngrams))
        for preceding in _get_preceding_tokens(ngrams):
            extendable = np.flatnonzero(preceding.take(indices) != NO_TOKEN)
            indices = indices.take(extendable)
            states = states.take(extendable)
            member_indices, first_indices, key_counts = find_frequent_keys(
                hash_token_states(preceding.take(indices), states), min_count
            )
            nodes.append(
                pack_records(
                    COUNT_DTYPE,
                    preceding[indices[first_indices]],
                    states[first_indices],
                    0,
                )
            )
            indices = indices.take(member_indices)
            states = np.arange(n_states, n_states + len(key_counts)).repeat(key_counts)
            n_states += len(key_counts)
            counts.append(count_pairs(ngrams["token"].take(indices), states))
    return concatenated(nodes + counts)


def _batch_by_branch(chunks: Iterable[Records]) -> Iterator[Records]:
    """Hash-partition n-grams into buckets of whole branches, small enough to be counted in the CPU cache."""
    buckets = [[] for _ in range(1 << _LOT_BITS)]
    for ngrams in chunks:
        bucket_ids = (branch_keys(ngrams) >> (_KEY_BITS - _LOT_BITS)).astype(np.uint8)
        ngrams = ngrams.take(bucket_ids.argsort(kind="stable"))
        offsets = lengths_to_offsets(np.bincount(bucket_ids)).tolist()
        for bucket, start, stop in zip(buckets, offsets, offsets[1:]):
            bucket.append(ngrams.part(start, stop))
    return map(concatenated, filter(None, buckets))


def _get_preceding_tokens(ngrams: Records) -> list[np.ndarray]:
    return [ngrams[name] for name in ngrams.layout.names if name.startswith("earlier_")]


class Branches:
    """Complete branches and their token counts, loaded from `COUNT_DTYPE` records.

    A record with a count of 0 defines a node: its state's context with its token prepended. Node records come first
    and are assigned consecutive state ids following those of the trunk.
    """

    def __init__(self, records: Records, trunk_size: int, smoothing_strength: float):
        n_nodes = len(records) - np.count_nonzero(records["count"])
        self._nodes = records.part(0, n_nodes)
        self._counts = records.part(n_nodes, len(records))
        self._trunk_size = trunk_size
        self._parents = np.concatenate([np.arange(trunk_size), self._nodes["state"]])
        self._totals = np.bincount(
            self._counts["state"], self._counts["count"], len(self._parents)
        )
        self._strengths = smoothing_strength * np.bincount(
            self._counts["state"], minlength=len(self._parents)
        )

    @cached_property
    def _node_index(self) -> KeyIndex:
        return KeyIndex(hash_token_states(self._nodes["token"], self._nodes["state"]))

    @cached_property
    def _count_index(self) -> KeyIndex:
        return KeyIndex(hash_token_states(self._counts["token"], self._counts["state"]))

    def longest_suffixes(self, ngrams: Records) -> np.ndarray:
        """Return the state of each n-gram's longest context in these branches, falling back to its trunk state."""
        states = ngrams["state"].copy()
        active_indices = np.arange(len(ngrams))
        for preceding in _get_preceding_tokens(ngrams):
            node_indices = self._node_index.find(
                hash_token_states(preceding[active_indices], states[active_indices])
            )
            active_indices = active_indices.compress(node_indices >= 0)
            states[active_indices] = self._trunk_size + node_indices.compress(
                node_indices >= 0
            )
        return states

    def mixture(
        self, tokens: np.ndarray, states: np.ndarray, left_out: int = 0
    ) -> tuple[np.ndarray, ...]:
        """Return the interpolation terms `(trunk_states, branch_probs, backoff_weights)`.

        They satisfy P(token | state) = branch_prob + backoff_weight * P(token | trunk_state).
        """
        trunk_states = states.copy()
        branch_probs = np.zeros(len(tokens))
        backoff_weights = np.ones(len(tokens))
        while len(indices := np.flatnonzero(trunk_states >= self._trunk_size)):
            branch_states = trunk_states[indices]
            count_indices = self._count_index.find(
                hash_token_states(tokens[indices], branch_states)
            )
            weights = backoff_weights[indices] / (
                self._totals[branch_states] - left_out + self._strengths[branch_states]
            )
            branch_probs[indices] += weights * (
                np.where(count_indices >= 0, self._counts["count"][count_indices], 0)
                - left_out
            )
            backoff_weights[indices], trunk_states[indices] = (
                weights * self._strengths[branch_states],
                self._parents[branch_states],
            )
        return trunk_states, branch_probs, backoff_weights

    def trunk_pairs(self) -> Records:
        """Return `COUNT_DTYPE` records for the (token, trunk state) pairs that these branches back off to."""
        root_counts = self._counts.compress(
            (self._parents < self._trunk_size)[self._counts["state"]]
        )
        root_counts["state"] = self._parents[root_counts["state"]]
        return add_counts(root_counts)

    def pruned(
        self, trunk_keys: np.ndarray, trunk_probs: np.ndarray, min_divergence: float
    ) -> Records:
        """Return the records of nodes that diverge from their suffix by at least `min_divergence`, and their ancestors.

        `trunk_keys` are the keys of `trunk_pairs`, and `trunk_probs` are their leave-one-out probabilities.
        """
        trunk_index = KeyIndex(trunk_keys)
        divergence_terms = np.empty(len(self._counts))
        for start in range(0, len(divergence_terms), PIECE_RECORDS):
            tokens, states, counts = (
                self._counts[name][start : start + PIECE_RECORDS]
                for name in COUNT_DTYPE.names
            )
            trunk_states, branch_probs, backoff_weights = self.mixture(
                tokens, self._parents[states], left_out=1
            )
            suffix_probs = (
                branch_probs
                + backoff_weights
                * trunk_probs[trunk_index.find(hash_token_states(tokens, trunk_states))]
            )
            strengths = self._strengths[states]
            ratios = ((counts - 1) / suffix_probs + strengths) / (
                self._totals[states] - 1 + strengths
            )
            divergence_terms[start : start + PIECE_RECORDS] = counts * np.log(ratios)
        states = self._counts["state"]
        keep_mask = (
            np.bincount(states, divergence_terms, len(self._parents)) >= min_divergence
        )
        keep_mask[: self._trunk_size] = True
        while not keep_mask[self._parents[keep_mask]].all():
            keep_mask[self._parents[keep_mask]] = True
        records = concatenated(
            [
                self._nodes.compress(keep_mask[self._trunk_size :]),
                self._counts.compress(keep_mask[states]),
            ]
        )
        records["state"] = (np.cumsum(keep_mask) - 1)[records["state"]]
        return records
