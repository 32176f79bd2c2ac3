"""Whole columns of text as flat numpy arrays.

A batch of texts becomes one UTF-8 byte array. Words (or other segments) are
ranges of it, and every segment gets a 64-bit hash, so counting, comparing and
deduplicating words needs no Python loop. White space here is always the six
ASCII characters space, tab, line feed, vertical tab, form feed and carriage
return, which never occur inside a multi-byte character.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
SLICE_ROWS = 4096
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
LONG_RANGE = 1024

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def text_slices(batches: Iterator[pa.RecordBatch], text_col: str, max_bytes: int = SLICE_BYTES,
                max_rows: int = SLICE_ROWS) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that the texts of each piece hold at most
    ``max_bytes`` (a single longer text stays whole) and ``max_rows``. Bounds the
    memory that the flat arrays need, however long or many the texts are."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text_col)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            done = ends[at - 1] if at else 0
            stop = max(at + 1, int(np.searchsorted(ends, done + max_bytes, side="right")))
            stop = min(stop, at + max_rows)
            yield batch.slice(at, stop - at)
            at = stop
    pa.default_memory_pool().release_unused()  # a Python worker outlives its tasks


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the offset where each text starts
    (one more for the end). Null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, column.offset * 8)
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


@dataclass
class Segments:
    """Ranges of ``data``; ``rows[i]`` is the text that holds segment ``i``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    n_rows: int

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def row_offsets(self) -> np.ndarray:
        """Where each text's segments begin (one more for the end)."""
        return np.searchsorted(self.rows, np.arange(self.n_rows + 1))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each segment's bytes."""
        return hash_ranges(self.data, self.starts, self.ends)

    def strings(self, which: np.ndarray) -> list[str]:
        raw = self.data.tobytes()
        return [raw[a:b].decode("utf-8", "replace") for a, b in zip(self.starts[which].tolist(), self.ends[which].tolist())]


def words(data: np.ndarray, offsets: np.ndarray) -> Segments:
    """Runs without white space."""
    inside = ~SPACE[data]
    before = np.empty_like(inside)
    before[:1] = False
    before[1:] = inside[:-1]
    edge = offsets[:-1][offsets[:-1] < len(data)]
    before[edge] = False
    after = np.empty_like(inside)
    after[-1:] = False
    after[:-1] = inside[1:]
    last = offsets[1:][offsets[1:] > 0] - 1
    after[last] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    return Segments(data, starts, ends, np.searchsorted(offsets, starts, side="right") - 1, len(offsets) - 1)


def split_at(data: np.ndarray, offsets: np.ndarray, begins: np.ndarray) -> Segments:
    """Cut every text wherever ``begins`` is true, and at its own start."""
    begins = begins.copy()
    begins[offsets[:-1][offsets[:-1] < len(data)]] = True
    starts = np.flatnonzero(begins)
    ends = np.append(starts[1:], len(data)) if len(starts) else starts
    return Segments(data, starts, ends, np.searchsorted(offsets, starts, side="right") - 1, len(offsets) - 1)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread all bits of a 64-bit value (a bijection)."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every byte range, eight bytes of all ranges at a time.
    Ranges over ``LONG_RANGE`` bytes are hashed one by one."""
    sizes = ends - starts
    out = mix(sizes.astype(np.uint64) * _MULTIPLIER)
    padded = np.zeros(len(data) + 8, np.uint8)
    padded[:len(data)] = data
    eight = np.ndarray(len(data) + 1, np.dtype("<u8"), padded, strides=(1,))
    which = np.flatnonzero((sizes > 0) & (sizes <= LONG_RANGE))
    at, left = starts[which], sizes[which]
    while len(which):
        part = eight[at] & _FIRST_BYTES[np.minimum(left, 8)]
        out[which] = mix((out[which] ^ part) * _MULTIPLIER)
        more = np.flatnonzero(left > 8)
        which, at, left = which[more], at[more] + 8, left[more] - 8
    for i in np.flatnonzero(sizes > LONG_RANGE).tolist():
        digest = hashlib.blake2b(data[starts[i]:ends[i]].tobytes(), digest_size=8).digest()
        out[i] = np.frombuffer(digest, np.uint64)[0]
    return out


def window_hashes(hashes: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``width`` consecutive segments of one text, and the segment
    each window starts at. ``offsets``: where each text's segments begin."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    out = np.zeros(n, np.uint64)
    for k in range(width):
        out = out * _MULTIPLIER + hashes[k:k + n]
    sizes = np.diff(offsets)
    left = np.repeat(offsets[1:], sizes)[:n] - np.arange(n)
    at = np.flatnonzero(left >= width)
    return mix(out[at]), at


def repeated(keys: np.ndarray) -> np.ndarray:
    """Which values occur more than once."""
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(twice, keys), len(twice) - 1)
    return twice[at] == keys


def sum_by_row(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of ``values[offsets[i]:offsets[i + 1]]``."""
    total = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=total[1:])
    return np.diff(total[offsets])


def gather_ranges(pool: np.ndarray, begins: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate ``pool[begins[c]:begins[c + 1]]`` for each code; also the
    offset at which each code's range begins in the result (one more for the end)."""
    sizes = np.diff(begins)[codes]
    offsets = np.zeros(len(codes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    shift = np.repeat(begins[codes] - offsets[:-1], sizes)
    return pool[np.arange(offsets[-1]) + shift], offsets
