"""Tests for lossless cell serialization and exact key lookup and grouping."""

from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from seatwise.llm import token_cells
from seatwise.llm.keys import KeyIndex, sort_and_group_keys
from seatwise.llm.token_cells import (
    COUNT_DTYPE,
    CellBuffer,
    from_cells,
    pack_records,
    to_cells,
)

CELL_DTYPE = np.dtype([("token", "<u8"), ("row", "<i8"), ("weight", "<f8")])


def hashes(count: int, seed: int = 0) -> np.ndarray:
    return np.random.default_rng(seed).integers(0, 1 << 64, count, np.uint64)


def test_hashes_skip_compression_and_small_integers_encode_compactly():
    tokens = hashes(50_000)
    with mock.patch.object(pa, "compress", wraps=pa.compress) as compress_spy:
        cells = to_cells(
            pack_records(COUNT_DTYPE, tokens, 7, 1), np.zeros(len(tokens), int)
        )["cell"]
    assert sum(call.args[0].nbytes for call in compress_spy.call_args_list) <= 3 * len(
        tokens
    )
    assert cells.nbytes < 8.1 * len(tokens)
    assert from_cells(cells, COUNT_DTYPE)["token"].tolist() == tokens.tolist()


def test_round_trip_preserves_bits_and_order_for_all_bit_widths():
    boundary_values = [
        boundary + offset
        for boundary in (224, 31 << 16, *(1 << bit for bit in range(64)))
        for offset in (-1, 0, 1)
    ]
    bits = np.tile(np.array([*boundary_values, (1 << 64) - 1], np.uint64), 300)
    packed = pack_records(
        CELL_DTYPE, bits, bits[::-1].view(np.int64), bits.view(np.float64)
    )
    shards = hashes(len(bits)) % 3
    cells = to_cells(packed, shards * 200)
    assert cells["shard"].to_pylist() == [0, 200, 400]
    for shard in range(3):
        decoded = from_cells(cells["cell"][shard : shard + 1], CELL_DTYPE)
        assert np.array_equal(decoded.fields, packed.fields[:, shards == shard])


def test_cell_buffer_batches_records_and_emits_each_exactly_once(monkeypatch):
    monkeypatch.setattr(token_cells, "_OUTBOX_RECORDS", 100)
    buffer, batches = CellBuffer(CELL_DTYPE), []
    for row_ids in np.split(np.arange(400), [0, 40, 80, 100, 101, 350, 350, 370]):
        batches += buffer.add(
            pack_records(CELL_DTYPE, row_ids, row_ids, 0.5), row_ids % 3
        )
    cells = pa.Table.from_batches([*batches, *buffer.flush(), *buffer.flush()])
    assert len(cells) == 10
    for shard in range(3):
        shard_cells = cells["cell"].filter(cells["shard"].to_numpy() == shard)
        assert from_cells(shard_cells, CELL_DTYPE)["row"].tolist() == list(
            range(shard, 400, 3)
        )


@pytest.mark.parametrize("count", [0, 1, 2, 20_000])
def test_key_index_finds_exactly_the_indexed_keys(count):
    keys = np.concatenate([hashes(count), np.arange(count // 2, dtype=np.uint64)])
    query_keys = np.concatenate(
        [keys, hashes(1000, seed=1), np.arange(30_000, dtype=np.uint64)]
    )
    position_by_key = {key: position for position, key in enumerate(keys.tolist())}
    assert KeyIndex(keys).find(query_keys).tolist() == [
        position_by_key.get(key, -1) for key in query_keys.tolist()
    ]


@pytest.mark.parametrize("count", [0, 1, 4096])
def test_keys_differing_only_in_low_bits_are_grouped_separately(count):
    keys = hashes(50)[hashes(count, seed=1) % 50] ^ hashes(count, seed=2) % 4
    sort_order, group_starts = sort_and_group_keys(keys)
    assert sort_order.tolist() == np.argsort(keys, kind="stable").tolist()
    assert keys[sort_order[group_starts]].tolist() == np.unique(keys).tolist()
