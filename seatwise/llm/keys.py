"""Vectorized lookup and grouping of unsigned 64-bit keys within a single task."""

import numpy as np
import pandas as pd

from seatwise.llm.batches import concat_ranges, find_run_starts

_HASH_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


def multiplicative_hash(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers bijectively so that nearby values differ in the high bits."""
    return values.view(np.uint64) * _HASH_MULTIPLIER


def sort_and_group_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the keys and the start offset of each run of equal keys.

    Sorting values is much faster than `argsort`, so each key's index is packed into its low bits. Keys that differ
    only in those bits are reordered in a second pass.
    """
    index_mask = np.uint64((1 << len(keys).bit_length()) - 1)
    order = keys & ~index_mask
    order |= np.arange(len(keys), dtype=np.uint64)
    order.sort()
    order &= index_mask
    order = order.view(np.int64)
    keys = keys.take(order)
    if (keys[1:] < keys[:-1]).any():
        exact_order = np.argsort(keys, kind="stable")
        order = order.take(exact_order)
        keys = keys.take(exact_order)
    return order, find_run_starts(keys)


def find_frequent_keys(
    keys: np.ndarray, min_count: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (all indices grouped by key, one index per key, counts) for keys occurring at least `min_count` times."""
    order, starts = sort_and_group_keys(keys)
    counts = np.diff(starts, append=len(keys))
    frequent = np.flatnonzero(counts >= min_count)
    starts = starts.take(frequent)
    counts = counts.take(frequent)
    return order.take(concat_ranges(starts, counts)), order.take(starts), counts


class KeyIndex:
    """Hash index from distinct keys to positions. Most keys get their own slot; collisions use a slower fallback."""

    def __init__(self, keys: np.ndarray):
        bits = (3 * len(keys) + 1).bit_length()
        self._shift = np.uint64(64 - bits)
        self._owners = np.full(1 << bits, -1, np.int32)
        slots = self._slots(keys)
        positions = np.arange(len(keys), dtype=np.int32)
        self._owners[slots[::-1]] = positions[::-1]
        slot_owners = self._owners.take(slots)
        collisions = np.flatnonzero(slot_owners != positions)
        self._others = pd.Index(keys.take(collisions))
        # Index -1 resolves to the sentinel entry at the end of each of these arrays.
        self._keys = np.append(keys, np.uint64(0))
        self._displaced = np.append(collisions, -1)
        self._is_shared = np.zeros(len(keys) + 1, bool)
        self._is_shared[slot_owners.take(collisions)] = True

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the position of each key, or -1 if it is missing."""
        positions = self._owners.take(self._slots(keys)).astype(np.int64)
        misses = np.flatnonzero(self._keys.take(positions) != keys)
        fallback_indices = misses.compress(self._is_shared.take(positions.take(misses)))
        positions[misses] = -1
        positions[fallback_indices] = self._displaced.take(
            self._others.get_indexer(keys.take(fallback_indices))
        )
        return positions

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        slots = multiplicative_hash(keys)
        slots >>= self._shift
        return slots.view(np.int64)
