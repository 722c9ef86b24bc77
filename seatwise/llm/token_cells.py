"""Vectorized tokenization and cell serialization. A cell is an array of records shuffled as a single row.

With one row per token, per-row overhead would dominate both runtime and shuffle size. Cells encode small integers
compactly and store hashes, which are incompressible, as is.
"""

import struct
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from seatwise.llm.batches import (
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
    mix64,
    slice_bounds,
)
from seatwise.llm.keys import KeyIndex, sort_and_group_keys

# End-of-text token. It also serves as the only context of a text's first word.
END_TOKEN = np.uint64(1)

CELL_SCHEMA = "shard int, cell binary"

_BLOCK_BYTES, _BLOCK_ROWS = 1 << 22, 1 << 15
# Chunk sizes, in text bytes and in records, that fit in the CPU cache during processing.
PIECE_BYTES, PIECE_RECORDS = 3 << 16, 1 << 14
# A `CellBuffer` is flushed before it exceeds this many records.
_OUTBOX_RECORDS = 1 << 19
# Minimum number of new records to accumulate before merging.
_MERGE_BATCH_RECORDS = 1 << 19
# Cells are decoded in batches of at least this many records.
_SLICE_RECORDS = 1 << 18
# A cell is a sequence of frames. Each frame header holds the record count and the tail and compressed head sizes.
_HEADER, _HEADER_BYTES = "<III", 12
# Variable-length encoding: values below `_MEDIUM` fit in a one-byte head. Larger values store their low 16 bits in a
# tail and the upper bits in the head. If those do not fit, the head is `_WIDE` and they are stored in the tails too.
_MEDIUM, _WIDE = 224, 255
# Consecutive values of this field are close together, so cells store their deltas.
_DELTA_ENCODED_FIELD = "row"
# 2**64 divided by the golden ratio, and a prime that shifts small token ids above the bits `sort_and_group_keys`
# reserves. Their multiples are far enough apart that pairs with small token ids never collide.
_STATE_STEP = np.uint64(0x9E3779B97F4A7C15)
_TOKEN_STEP = np.uint64((1 << 23) + 9)
# Words up to this length use vectorized hashing, 8 bytes at a time. Longer words are hashed individually.
_SHORT_WORD_BYTES = 64
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

COUNT_DTYPE = np.dtype([("token", "<u8"), ("state", "<i8"), ("count", "<i8")])


class Tokens(NamedTuple):
    """Token hashes for a batch of texts, each token's position in its text, and the token count per text."""

    hashes: np.ndarray
    places: np.ndarray
    lengths: np.ndarray


class _Frame(NamedTuple):
    length: int
    tails: bytes
    heads: memoryview


class Records:
    """Columnar records with 8-byte fields. Each row of `fields` holds the raw bits of one field."""

    def __init__(self, dtype: np.dtype, fields: np.ndarray):
        self.layout, self.fields = dtype, fields

    @classmethod
    def empty(cls, dtype: np.dtype, length: int = 0) -> "Records":
        """Allocate `length` uninitialized records."""
        return cls(dtype, np.empty((len(dtype), length), np.uint64))

    def __len__(self) -> int:
        return self.fields.shape[1]

    def __getitem__(self, name: str) -> np.ndarray:
        return self.fields[self.layout.names.index(name)].view(self.layout[name])

    def __setitem__(self, name: str, values: np.ndarray | int) -> None:
        self[name][:] = values

    def part(self, start: int, stop: int) -> "Records":
        """Return a view of the records in [start, stop)."""
        return Records(self.layout, self.fields[:, start:stop])

    def take(self, indices: np.ndarray) -> "Records":
        """Return a copy of the records at `indices`."""
        result = Records.empty(self.layout, len(indices))
        for field, target in zip(self.fields, result.fields):
            # NumPy's default mode would write to an intermediate buffer first.
            field.take(indices, out=target, mode="wrap")
        return result

    def compress(self, mask: np.ndarray) -> "Records":
        """Return a copy of the records where `mask` is true."""
        return self.take(np.flatnonzero(mask))


class CellBuffer:
    """A reusable buffer that combines small chunks of records into large cells."""

    def __init__(self, dtype: np.dtype):
        self._records = Records.empty(dtype, _OUTBOX_RECORDS)
        self._shards = []
        self._size = 0

    def add(self, records: Records, shard_ids: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Buffer records for their target shards, yielding cells if the buffer would overflow."""
        if self._size + len(records) > len(self._records):
            yield from self.flush()
        if len(records) > len(self._records):
            yield to_cells(records, shard_ids)
            return
        # Sort while the records are in the CPU cache, so each cell is later built from a few contiguous runs.
        order = _argsort_by_shard(shard_ids)
        self._records.fields[:, self._size : self._size + len(records)] = records.take(
            order
        ).fields
        self._shards.append(shard_ids.take(order))
        self._size += len(records)

    def flush(self) -> Iterator[pa.RecordBatch]:
        """Yield all buffered records as cells and reset the buffer."""
        if self._size:
            yield to_cells(
                self._records.part(0, self._size), np.concatenate(self._shards)
            )
        self._shards, self._size = [], 0


def iter_token_blocks(
    batches: Iterable[pa.RecordBatch],
    lexicon: Sequence[int] | np.ndarray = (),
    block_bytes: int = _BLOCK_BYTES,
) -> Iterator[tuple[pa.RecordBatch, Tokens]]:
    """Yield size-limited blocks of rows together with the tokens of their `text` column.

    Words whose hashes are in `lexicon` are dictionary-encoded as small ids based on their lexicon index.
    """
    index = KeyIndex(np.asarray(lexicon, np.uint64))

    def tokenize(texts: pa.Array) -> Tokens:
        word_hashes, counts = _hash_words(texts)
        lexicon_idx = index.find(word_hashes)
        unknown = np.flatnonzero(lexicon_idx < 0)
        token_ids = (lexicon_idx + 1).view(np.uint64) + END_TOKEN
        token_ids[unknown] = word_hashes.take(unknown)
        hashes = np.insert(token_ids, lengths_to_offsets(counts)[1:], END_TOKEN)
        return Tokens(
            hashes, concat_ranges(np.zeros_like(counts), counts + 1), counts + 1
        )

    for batch in batches:
        for start, stop in slice_bounds(batch["text"], block_bytes, _BLOCK_ROWS):
            texts = batch["text"][start:stop]
            chunks = (
                tokenize(texts[low:high])
                for low, high in slice_bounds(texts, PIECE_BYTES, _BLOCK_ROWS)
            )
            yield batch[start:stop], Tokens(*map(np.concatenate, zip(*chunks)))
    # Release Arrow's unused pool memory so that it is available to the worker's next task.
    pa.default_memory_pool().release_unused()


def hash_token_states(tokens: np.ndarray, states: np.ndarray) -> np.ndarray:
    """Return a hash of each (token, state) pair."""
    keys = tokens * _TOKEN_STEP
    keys += np.asarray(states, np.int64).view(np.uint64) * _STATE_STEP
    return keys


def assign_shards(hashes: np.ndarray, n_shards: int) -> np.ndarray:
    """Return the shard id of each hash (the hash modulo `n_shards`)."""
    # In NumPy, division by a scalar is several times faster than modulo.
    multiples = hashes // np.uint64(n_shards)
    multiples *= np.uint64(n_shards)
    return np.subtract(hashes, multiples, out=multiples).astype(
        np.min_scalar_type(n_shards)
    )


def pack_records(dtype: np.dtype, *columns: np.ndarray | int) -> Records:
    """Pack columns into records. The first column determines the length."""
    records = Records.empty(dtype, len(columns[0]))
    for name, column in zip(dtype.names, columns, strict=True):
        records[name] = column
    return records


def concatenated(chunks: Sequence[Records]) -> Records:
    """Concatenate one or more chunks of records with the same dtype."""
    return Records(
        chunks[0].layout, np.concatenate([chunk.fields for chunk in chunks], axis=1)
    )


def to_cells(records: Records, shard_ids: np.ndarray) -> pa.RecordBatch:
    """Serialize records into one cell per non-empty shard, preserving their order within each shard."""
    order = _argsort_by_shard(shard_ids)
    starts = find_run_starts(shard_ids.take(order))
    cells = [
        b"".join(
            _encode_frame(records.take(indices[i : i + PIECE_RECORDS]))
            for i in range(0, len(indices), PIECE_RECORDS)
        )
        for indices in np.split(order, starts)[1:]
    ]
    return pa.record_batch(
        {
            "shard": pa.array(shard_ids[order[starts]], pa.int32()),
            "cell": pa.array(cells, pa.binary()),
        }
    )


def from_cells(cells: pa.Array | pa.ChunkedArray, dtype: np.dtype) -> Records:
    """Deserialize cells into records."""
    return _decode_frames(
        [frame for cell in cells for frame in _iter_frames(cell)], dtype
    )


def iter_record_batches(
    cells: pa.Array, dtype: np.dtype, min_records: int = _SLICE_RECORDS
) -> Iterator[Records]:
    """Deserialize a few whole cells at a time, so that memory usage does not depend on the compression ratio."""
    pending_frames, n_pending = [], 0
    for cell in cells:
        for frame in _iter_frames(cell):
            pending_frames.append(frame)
            n_pending += frame.length
        if n_pending >= min_records:
            yield _decode_frames(pending_frames, dtype)
            pending_frames, n_pending = [], 0
    if pending_frames:
        yield _decode_frames(pending_frames, dtype)


def sum_records_by_key(
    records: Records, keys: np.ndarray, fields: Sequence[str]
) -> Records:
    """Group records by key and sum `fields`, returning one record per key."""
    order, starts = sort_and_group_keys(keys)
    totals = records.take(order.take(starts))
    for name in fields:
        totals[name] = np.add.reduceat(records[name].take(order), starts)
    return totals


def add_counts(counts: Records) -> Records:
    """Sum counts into one `COUNT_DTYPE` record per (token, state) pair."""
    return sum_records_by_key(
        counts, hash_token_states(counts["token"], counts["state"]), ["count"]
    )


def count_pairs(tokens: np.ndarray, states: np.ndarray) -> Records:
    """Count the occurrences of each (token, state) pair, returning one `COUNT_DTYPE` record per pair."""
    order, starts = sort_and_group_keys(hash_token_states(tokens, states))
    first_idx = order.take(starts)
    return pack_records(
        COUNT_DTYPE,
        tokens.take(first_idx),
        states.take(first_idx),
        np.diff(starts, append=len(order)),
    )


def merge_cells(
    batches: Iterable[pa.RecordBatch],
    dtype: np.dtype,
    combine: Callable[[Records], Records],
) -> Records:
    """Aggregate cells incrementally, so that memory usage scales with distinct keys rather than input size."""
    chunks, n_pending = [Records.empty(dtype)], 0
    for batch in batches:
        for chunk in iter_record_batches(batch["cell"], dtype):
            chunks.append(chunk)
            n_pending += len(chunk)
            if n_pending >= max(_MERGE_BATCH_RECORDS, len(chunks[0])):
                chunks = [combine(concatenated(chunks))]
                n_pending = 0
    return combine(concatenated(chunks))


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each word, computed directly from the raw bytes, and the word count of each text.

    Words are split on ASCII whitespace, and ASCII letters are lowercased.
    """
    encoded = texts.cast(pa.large_binary()).to_pylist()
    joined = b" ".join([b"", *encoded, b" " * 8]).lower()
    byte_values = np.frombuffer(joined, np.uint8)
    is_space = (byte_values == 0x20) | ((byte_values >= 0x09) & (byte_values <= 0x0D))
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1])
    starts = boundaries[::2] + 1
    lengths = boundaries[1::2] - boundaries[::2]
    # View the 8-byte windows as raw bytes, which NumPy gathers faster than unaligned integers.
    byte_windows = np.ndarray(len(joined) - 7, "V8", joined, strides=(1,))

    def update_hashes(
        hashes: np.ndarray, offsets: np.ndarray, remaining: np.ndarray
    ) -> np.ndarray:
        return mix64(
            hashes
            + (
                byte_windows[offsets].view("<u8")
                & _LOW_BYTE_MASKS.take(remaining, mode="clip")
            )
        )

    hashes, pending = update_hashes(_STATE_STEP, starts, lengths), np.flatnonzero(
        lengths > 8
    )
    for offset in range(8, _SHORT_WORD_BYTES, 8):
        if not len(pending):
            break
        hashes[pending] = update_hashes(
            hashes[pending], starts[pending] + offset, lengths[pending] - offset
        )
        pending = pending[lengths[pending] > offset + 8]
    long_words = (
        joined[start : start + length]
        for start, length in zip(starts[pending], lengths[pending])
    )
    hashes[pending] = np.fromiter(
        map(xxhash.xxh3_64_intdigest, long_words), np.uint64, len(pending)
    )
    word_offsets = np.searchsorted(
        starts, lengths_to_offsets([len(text) + 1 for text in encoded])
    )
    # Add the length to distinguish words that differ only by trailing null bytes.
    return hashes + lengths.view(np.uint64), np.diff(word_offsets)


def _argsort_by_shard(shard_ids: np.ndarray) -> np.ndarray:
    # NumPy sorts narrow integers in linear time.
    return np.argsort(
        shard_ids.astype(np.min_scalar_type(shard_ids.max(initial=0))), kind="stable"
    )


def _encode_frame(records: Records) -> bytes:
    """Encode records as one frame. `records` may be modified in place and must not be reused."""
    if _DELTA_ENCODED_FIELD in records.layout.names:
        records[_DELTA_ENCODED_FIELD][1:] = np.diff(records[_DELTA_ENCODED_FIELD])
    values = records.fields.ravel()
    heads = values.astype(np.uint8)
    large_idx = np.flatnonzero(values >= _MEDIUM)
    upper_bits = values.take(large_idx)
    low_bits = upper_bits.astype("<u2")
    upper_bits >>= 16
    heads[large_idx] = (
        np.minimum(upper_bits, _WIDE - _MEDIUM).astype(np.uint8) + _MEDIUM
    )
    upper_bits = upper_bits.compress(upper_bits >= _WIDE - _MEDIUM)
    heads = pa.compress(heads, "zstd", asbytes=True)
    tails = b"".join(
        [(upper_bits >> 16).astype("<u4"), upper_bits.astype("<u2"), low_bits]
    )
    return b"".join(
        [struct.pack(_HEADER, len(records), len(tails), len(heads)), tails, heads]
    )


def _iter_frames(cell: pa.BinaryScalar) -> Iterator[_Frame]:
    buffer, stop = memoryview(cell.as_buffer()), 0
    while stop < len(buffer):
        length, tail_bytes, head_bytes = struct.unpack_from(_HEADER, buffer, stop)
        start = stop + _HEADER_BYTES
        stop = start + tail_bytes + head_bytes
        yield _Frame(
            length,
            bytes(buffer[start : start + tail_bytes]),
            buffer[start + tail_bytes : stop],
        )


def _fields(frame: _Frame, n_fields: int) -> np.ndarray:
    heads = np.frombuffer(
        pa.decompress(frame.heads, n_fields * frame.length, "zstd", asbytes=True),
        np.uint8,
    )
    large_idx = np.flatnonzero(heads >= _MEDIUM)
    large_values = (heads.take(large_idx) - _MEDIUM).astype(np.uint64)
    wide_idx = np.flatnonzero(large_values == _WIDE - _MEDIUM)
    high_bits = np.frombuffer(frame.tails, "<u4", len(wide_idx)).astype(np.uint64)
    large_values[wide_idx] = high_bits << 16 | np.frombuffer(
        frame.tails, "<u2", len(wide_idx), 4 * len(wide_idx)
    )
    large_values <<= 16
    large_values |= np.frombuffer(frame.tails, "<u2", len(large_idx), 6 * len(wide_idx))
    values = heads.astype(np.uint64)
    values[large_idx] = large_values
    return values.reshape(n_fields, frame.length)


def _decode_frames(frames: Sequence[_Frame], dtype: np.dtype) -> Records:
    offsets = lengths_to_offsets([frame.length for frame in frames]).tolist()
    records = Records.empty(dtype, offsets[-1])
    for frame, start, stop in zip(frames, offsets, offsets[1:]):
        records.fields[:, start:stop] = _fields(frame, len(dtype))
        if _DELTA_ENCODED_FIELD in dtype.names:
            deltas = records[_DELTA_ENCODED_FIELD][start:stop]
            deltas.cumsum(out=deltas)
    return records
