"""Keeping rows that cannot match out of a join's shuffle, with a Bloom filter made of built-in functions."""

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

_KEYS_PER_CELL, _BITS_PER_KEY = 4, 4
_MAX_FILTER_WORDS = 1 << 22


class BloomFilter:
    """Tells rows whose key may be among `keys`, a stored table of one column, from those whose key is not.

    Each key sets a few bits in one 64-bit cell, and at most `most_cells` cells are broadcast. About 1 in 200 other
    keys passes too, and more once there are over four keys per cell. That costs time but never changes a result.
    """

    def __init__(self, keys: DataFrame, most_cells: int = _MAX_FILTER_WORDS):
        self._n_cells = min(keys.count() // _KEYS_PER_CELL + 1, most_cells)
        self._cell, self._bits = (
            f"_{name}_{uuid.uuid4().hex}" for name in ("cell", "bits")
        )
        cell, bits = self._place(keys[0])
        self._cells = keys.groupBy(cell.alias(self._cell)).agg(
            bit_or(bits).alias(self._bits)
        )

    def possible(self, rows: DataFrame, key: Column) -> DataFrame:
        """All rows with one of the keys, and a few more."""
        return self._join(rows, key, "left_semi")

    def impossible(self, rows: DataFrame, key: Column) -> DataFrame:
        """The other rows."""
        return self._join(rows, key, "left_anti")

    def _join(self, rows: DataFrame, key: Column, how: str) -> DataFrame:
        cell, bits = self._place(key)
        is_set = (col(self._cell) == cell) & (col(self._bits).bitwiseAND(bits) == bits)
        return rows.join(broadcast(self._cells), is_set, how)

    def _place(self, key: Column) -> tuple[Column, Column]:
        # A shift counts only its lowest six bits, so each of these takes another part of the hash.
        shifts = (
            shiftright(F.hash(key), 6 * number) for number in range(_BITS_PER_KEY)
        )
        bits = (
            call_function("shiftleft", lit(1).cast("long"), shift) for shift in shifts
        )
        return pmod(xxhash64(key), self._n_cells), reduce(
            lambda some, one: some.bitwiseOR(one), bits
        )


def build_bloom_filter_sql(keys: str, key: str, n_keys: int) -> tuple[str, str]:
    """A `Sieve` for views: a query for the cells of about `n_keys` keys, and the condition that a row may have one.

    `keys` is a query, and `key` names the column both in it and in the rows.
    """
    cell = (
        f"pmod(xxhash64({key}), {min(n_keys // _KEYS_PER_CELL + 1, _MAX_FILTER_WORDS)})"
    )
    bits = " | ".join(
        f"shiftleft(1L, shiftright(hash({key}), {6 * number}))"
        for number in range(_BITS_PER_KEY)
    )
    cells = f"SELECT _cell, bit_or({bits}) AS _bits FROM (SELECT {key}, {cell} AS _cell FROM ({keys})) GROUP BY _cell"
    return cells, f"_cell = {cell} AND (({bits}) & ~_bits) = 0"
