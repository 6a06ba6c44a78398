"""Removing long byte strings that occur more than once, with suffix arrays.

Sorting every suffix of a corpus together would move each byte hundreds of times.
Instead, each window of ``length`` bytes is assigned the smallest hash among its
shorter grams: equal windows have equal ones, so they meet under the same key.  Runs
of windows with one key travel as one segment, equal segments as one with a count, and
only segments that share a key with a different one are sorted, many keys to a suffix
array.  Windows whose neighbour in the array shares ``length`` bytes are repeated.
Keys with very many different segments are not sorted: their windows are counted by
hash, so no task has to hold such a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.arrays import RangeHash, slices, utf8, whole_groups
from tessera.session import checkpoint_root, ship_package

_SECOND_BASE = 0xD1342543DE82EF95


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Positions of all suffixes in order of their first ``depth`` bytes, by two-stage sorting.

    Only suffixes smaller than their successor are sorted by comparison.  The
    others follow from one scan over the buckets of equal first bytes, in which
    every sorted suffix places the one that starts a byte before it.
    """
    n = len(text)
    if not n:
        return np.zeros(0, np.int64)
    differs = np.append(np.flatnonzero(text[:-1] != text[1:]), n - 1)
    turn = differs[np.searchsorted(differs, np.arange(n))]
    smaller = (turn < n - 1) & (text[turn] < text[np.minimum(turn + 1, n - 1)])
    raw = text.tobytes()
    direct = np.array(sorted(np.flatnonzero(smaller).tolist(), key=lambda i: raw[i:i + depth]), dtype=np.int64)
    by_byte = direct[np.argsort(text[direct], kind="stable")]
    at = np.searchsorted(text[by_byte], np.arange(257))
    placed: list[list[np.ndarray]] = [[] for _ in range(256)]
    placed[text[-1]].append(np.array([n - 1]))
    out = []
    for c in range(256):
        fresh = np.concatenate(placed[c]) if placed[c] else np.zeros(0, np.int64)
        bucket = []
        while len(fresh):
            bucket.append(fresh)
            before = fresh[fresh > 0] - 1
            fresh = before[text[before] == c]
        bucket.append(by_byte[at[c]:at[c + 1]])
        whole = np.concatenate(bucket)
        out.append(whole)
        before = whole[whole > 0] - 1
        before = before[(text[before] > c) & ~smaller[before]]
        before = before[np.argsort(text[before], kind="stable")]
        for part in np.split(before, np.flatnonzero(text[before[1:]] != text[before[:-1]]) + 1):
            if len(part):
                placed[text[part[0]]].append(part)
    return np.concatenate(out)


def common_prefixes(ranges: RangeHash, array: np.ndarray, n: int, most: int) -> np.ndarray:
    """Length of the prefix, up to ``most`` bytes, that each suffix shares with the one before it in the array."""
    a, b = array[:-1], array[1:]
    low, room = np.zeros(len(a), np.int64), np.minimum(n - np.maximum(a, b), most)
    high = room.copy()
    while (low < high).any():
        half = (low + high + 1) // 2
        same = ranges(a, a + half) == ranges(b, b + half)
        low, high = np.where(same, half, low), np.where(same, high, half - 1)
    return np.concatenate([[0], low])


def window_runs(data: np.ndarray, offsets: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """Runs of consecutive windows with the same smallest gram: text, first start in it, number of starts, hash.

    Of equal grams in a window its first counts, so no two windows of a run are equal.
    """
    span = length - gram + 1
    starts = np.maximum(np.diff(offsets) - length + 1, 0)
    if len(data) < length or not starts.any():
        return tuple(np.zeros(0, np.int64) for _ in range(3)) + (np.zeros(0, np.uint64),)
    at = np.arange(len(data) - gram + 1)
    least, place, width = RangeHash(data)(at, at + gram), at.astype(np.int32), 1
    while width < span:
        step = min(width, span - width)
        later = least[step:] < least[:-step]
        least, place = np.where(later, least[step:], least[:-step]), np.where(later, place[step:], place[:-step])
        width += step
    text = np.repeat(np.arange(len(starts)), starts)
    within = np.arange(len(text)) - np.repeat(np.cumsum(starts) - starts, starts)
    window = offsets[:-1][text] + within
    place = place[window]
    head = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
    return text[head], within[head], np.diff(np.append(head, len(text))), least[window[head]]


SEGMENT = "key long, h1 long, h2 long"


def _segments(length: int, gram: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, offsets = utf8(batch.column("text"))
            text, start, n, key = window_runs(data, offsets, length, gram)
            a = offsets[text] + start
            digests = [RangeHash(data, *base)(a, a + n + length - 1) for base in ((), (_SECOND_BASE,))]
            ids = batch.column("id").to_numpy()[text] if len(text) else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c.view(np.int64)) for c in (key, *digests)]
                + [pa.array(ids, pa.int64()), pa.array(start, pa.int64()), pa.array(n, pa.int32())],
                names=["key", "h1", "h2", "id", "start", "n"])
    return cut


def _repeats(length: int):
    """Runs of repeated window starts in segments, by suffix array."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "key", rows=2_000, most=300_000):
            data, offsets = utf8(table.column("bytes").combine_chunks() if table.num_rows else pa.array([], pa.binary()))
            n = table.column("n").to_numpy().astype(np.int64)
            # one zero byte after each segment; UTF-8 has no byte above 0xF4, so the others move up by one
            text = np.insert(data + np.uint8(1), offsets[1:], np.uint8(0))
            heads = offsets[:-1] + np.arange(len(n))
            array = suffix_array(text, length)
            shared = common_prefixes(RangeHash(text), array, len(text), length) >= length
            again = np.zeros(len(text) + 1, dtype=bool)
            again[array[1:][shared[1:]]] = True
            again[array[:-1][shared[1:]]] = True
            window = np.zeros(len(text) + 1, dtype=np.int64)
            np.add.at(window, heads, 1)
            np.add.at(window, heads + n, -1)
            again &= np.cumsum(window) > 0
            edge = np.diff(again.astype(np.int8), prepend=0)
            first, last = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
            row = np.searchsorted(heads, first, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(table.column(c).to_numpy()[row], pa.int64()) for c in ("h1", "h2")]
                + [pa.array(first - heads[row], pa.int64()), pa.array(last - heads[row], pa.int64())],
                names=["h1", "h2", "first", "last"])
    return find


def _windows(length: int):
    """Two hashes of every window of the segments, with its segment and place there."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "bytes"):
            data, offsets = utf8(batch.column("bytes"))
            n = batch.column("n").to_numpy().astype(np.int64)
            row = np.repeat(np.arange(len(n)), n)
            first = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
            a = offsets[row] + first
            yield pa.RecordBatch.from_arrays(
                [pa.array(RangeHash(data, *base)(a, a + length).view(np.int64)) for base in ((), (_SECOND_BASE,))]
                + [pa.array(batch.column(c).to_numpy()[row], pa.int64()) for c in ("h1", "h2")] + [pa.array(first, pa.int64())],
                names=["w1", "w2", "h1", "h2", "first"])
    return cut


def repeats_by_count(segments: DataFrame, length: int) -> DataFrame:
    """``h1, h2, first, last``: runs of repeated window starts in segments, by counting equal windows."""
    windows = segments.mapInArrow(_windows(length), "w1 long, w2 long, h1 long, h2 long, first long").checkpoint()
    again = windows.groupBy("w1", "w2").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("w1", "w2").checkpoint()
    turn = F.row_number().over(Window.partitionBy("h1", "h2").orderBy("first"))
    return (windows.join(again, ["w1", "w2"]).select("h1", "h2", "first", (F.col("first") - turn).alias("run"))
            .groupBy("h1", "h2", "run").agg(F.min("first").alias("first"), (F.max("first") + 1).alias("last")).drop("run"))


CUT = "key long, h1 long, h2 long, n int, bytes binary, kinds long"


def repeated_windows(texts: DataFrame, length: int, gram: int, crowd: int) -> DataFrame:
    """``id, first, last``: ranges of starts (end exclusive) of windows that occur more than once in ``id, text``."""
    found = texts.mapInArrow(_segments(length, gram), f"{SEGMENT}, id long, start long, n int").checkpoint()
    kinds = found.groupBy("key", "h1", "h2").agg(
        F.count(F.lit(1)).alias("copies"), F.min_by("start", "id").alias("start"), F.min("id").alias("id"),
        F.first("n").alias("n"))
    several = kinds.groupBy("key").agg(F.count(F.lit(1)).alias("kinds"), F.sum("copies").alias("copies")).where("copies > 1")
    kinds = kinds.join(several.select("key", "kinds"), "key").checkpoint()
    asked = (kinds.where("kinds > 1")
             .groupBy("id").agg(F.collect_list(F.struct("key", "h1", "h2", "start", "n", "kinds")).alias("asked")))

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, offsets = utf8(batch.column("text"))
            lists = batch.column("asked")
            owner = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
            key, h1, h2, start, n, kinds = (c.to_numpy(zero_copy_only=False) for c in lists.flatten().flatten())
            a = (offsets[owner] + start).tolist()
            raw = data.tobytes()
            yield pa.RecordBatch.from_arrays(
                [pa.array(key), pa.array(h1), pa.array(h2), pa.array(n, pa.int32()),
                 pa.array([raw[i:i + m + length - 1] for i, m in zip(a, n.tolist())], pa.binary()), pa.array(kinds, pa.int64())],
                names=["key", "h1", "h2", "n", "bytes", "kinds"])

    cut = texts.join(asked, "id").mapInArrow(fetch, CUT).checkpoint()
    sorted_ = cut.where(F.col("kinds") <= crowd).drop("kinds").repartition("key").sortWithinPartitions("key")
    within = (sorted_.mapInArrow(_repeats(length), "h1 long, h2 long, first long, last long")
              .unionByName(repeats_by_count(cut.where(F.col("kinds") > crowd), length)))
    copied = kinds.where("copies > 1").select("h1", "h2", F.lit(0).cast("long").alias("first"), F.col("n").cast("long").alias("last"))
    ranges = within.unionByName(copied)
    return found.select("h1", "h2", "id", "start").join(ranges, ["h1", "h2"]).select(
        "id", (F.col("start") + F.col("first")).alias("first"), (F.col("start") + F.col("last")).alias("last"))


def remove_repeated_spans(docs: DataFrame, length: int = 400, gram: int = 128, crowd: int = 400,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts anywhere else.

    Strings may overlap, lie in the same document, and are judged on the input;
    they never cross documents.  Returns ``id, kept`` (binary, the remaining UTF-8
    bytes), ``n_bytes, n_removed, n_spans`` (maximal removed runs) per input row.
    Null and short texts stay whole.  Ids must be unique.  Where more than
    ``crowd`` different segments share a key, windows are counted instead of sorted.
    """
    spark = docs.sparkSession
    ship_package(spark)
    checkpoint_root(spark)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    spans = (repeated_windows(texts, length, gram, crowd).groupBy("id")
             .agg(F.collect_list(F.struct("first", "last")).alias("spans")))

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, offsets = utf8(batch.column("text"))
            rows = []
            for row in range(batch.num_rows):
                text, spans = data[offsets[row]:offsets[row + 1]], batch.column("spans")[row]
                cover = np.zeros(len(text) + 1, np.int64)
                if spans.is_valid:
                    first, last = (c.to_numpy() for c in spans.values.flatten())
                    np.add.at(cover, first, 1)
                    np.add.at(cover, last + length - 1, -1)
                gone = np.cumsum(cover) > 0
                rows.append((text[~gone[:-1]].tobytes(), len(text), int(gone.sum()), int(np.count_nonzero(gone[:-1] & ~gone[1:]))))
            kept = list(zip(*rows))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(kept[0], pa.binary())]
                                             + [pa.array(c, pa.int64()) for c in kept[1:]],
                                             names=["id", "kept", "n_bytes", "n_removed", "n_spans"])

    return texts.join(spans, "id", "left").mapInArrow(
        strip, "id long, kept binary, n_bytes long, n_removed long, n_spans long")
