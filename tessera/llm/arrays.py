"""Numpy views of Arrow text columns, and hashes of byte ranges, words and word runs.

Everything works on one contiguous byte buffer per batch, so a text costs a few
vector operations per byte and no Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1_000_000

_BASE = 0x9E3779B97F4A7C15
_TABLE = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for ``i`` below ``n`` (kept between calls)."""
    have = _powers.get(base)
    if have is None:
        have = np.ones(1, dtype=np.uint64)
    while len(have) < n:
        have = np.concatenate([have, have * np.uint64(pow(base, len(have), 1 << 64))])
    _powers[base] = have
    return have[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (the finaliser of splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def slices(batches: Iterator[pa.RecordBatch], column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``most`` text bytes, or one longer text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(_lengths(batch.column(column)))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def _lengths(column: pa.Array) -> np.ndarray:
    _, offsets = utf8(column)
    return np.diff(offsets)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 (or binary) bytes of all values end to end, and where each value starts; null is empty."""
    if column.null_count:
        column = column.fill_null(b"" if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type) else "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if offsets is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    content = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return content[at[0]:at[-1]], at - at[0]


class RangeHash:
    """Hash of any byte range of a buffer in constant time, equal for equal bytes."""

    def __init__(self, data: np.ndarray, base: int = _BASE) -> None:
        self._inverse = powers(pow(base, -1, 1 << 64), len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_TABLE[data] * powers(base, len(data)), out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts])


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word (run of non-space bytes) and the index of each text's first word.

    The last array has one entry more than there are texts.  Spaces are the
    ASCII ones; words never cross texts.
    """
    if not len(data):
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(offsets), np.int64)
    space = _SPACE[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    starts = np.flatnonzero(~space & (np.concatenate([[True], space[:-1]]) | edge[:-1]))
    ends = np.flatnonzero(~space & (np.concatenate([space[1:], [True]]) | edge[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_runs(hashes: np.ndarray, first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``n`` words, and the index of each text's first run.

    A text of fewer than ``n`` words, but at least one, has one run: all its words.
    """
    counts = np.diff(first)
    runs = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    at = np.concatenate([[0], np.cumsum(runs)])
    text = np.repeat(np.arange(len(counts)), runs)
    start = first[:-1][text] + np.arange(at[-1]) - at[:-1][text]
    left = first[1:][text] - start
    total = np.zeros(at[-1], np.uint64)
    for i in range(n):
        inside = left > i
        total[inside] += hashes[start[inside] + i] * np.uint64(pow(_BASE, 2 * i + 1, 1 << 64))
    return mix(total), at


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, rows: int = 20_000,
                 most: int = 32_000_000) -> Iterator[pa.Table]:
    """Rows sorted by ``key`` in tables that never cut a group of equal keys.

    A table has about ``rows`` rows or ``most`` bytes, whichever is less, or one
    larger group.
    """
    held: list[pa.RecordBatch] = []
    n = size = 0
    need = 0  # rows that are known to be one group
    for batch in batches:
        held.append(batch)
        n, size = n + batch.num_rows, size + batch.nbytes
        if n < rows and size < most or n < 2 * need:
            continue
        table = pa.Table.from_batches(held).combine_chunks()
        keys = table.column(key).to_numpy()
        heads = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        yield from _in_parts(table.slice(0, heads[-1]), heads, rows, most)
        rest = table.slice(heads[-1])
        held, n, size, need = rest.to_batches(), rest.num_rows, rest.nbytes, rest.num_rows
    if n:
        table = pa.Table.from_batches(held).combine_chunks()
        keys = table.column(key).to_numpy()
        yield from _in_parts(table, np.append(np.flatnonzero(np.append(True, keys[1:] != keys[:-1])), n), rows, most)


def _in_parts(table: pa.Table, ends: np.ndarray, rows: int, most: int) -> Iterator[pa.Table]:
    """Cut a table at some of ``ends``, the rows where groups begin or end."""
    step = max(1, min(rows, most * table.num_rows // max(1, table.nbytes)))
    start = 0
    while start < table.num_rows:
        stop = ends[max(np.searchsorted(ends, start + step, side="right") - 1, np.searchsorted(ends, start, side="right"))]
        yield table.slice(start, stop - start)
        start = stop
