"""Substring deduplication by content-defined chunks.

A gear rolling hash over the last 32 bytes places the chunk borders, so the same
passage is cut the same way wherever it stands and an insertion only changes the
chunks around it.  Chunks with equal 128-bit digests are copies: the one in the
document with the smallest id (then the earliest) stays, the others are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.arrays import slices, utf8
from tessera.session import ship_package

_GEAR = np.random.default_rng(11).integers(0, 1 << 32, 256, dtype=np.uint32)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """At each byte, the sum of the gear values of the last 32 bytes, each shifted by its distance."""
    h = _GEAR[data]
    for step in (1, 2, 4, 8, 16):
        shifted = h.copy()
        shifted[step:] += h[:-step] << np.uint32(step)
        h = shifted
    return h


def borders(data: np.ndarray, least: int, mean: int, most: int) -> list[int]:
    """Chunk ends of one text: candidates of the gear hash, ``least`` to ``most`` bytes apart (the last may be shorter)."""
    n = len(data)
    if not n:
        return []
    candidates = (np.flatnonzero(gear_hashes(data) < np.uint32((1 << 32) // mean)) + 1).tolist()
    out, start = [], 0
    for c in candidates:
        while c - start > most:
            start += most
            out.append(start)
        if c - start >= least:
            out.append(c)
            start = c
    while n - start > most:
        start += most
        out.append(start)
    if start < n:
        out.append(n)
    return out


def chunks(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = 40, mean: int = 32,
           most: int = 1024) -> DataFrame:
    """``id, start, length, digest`` of every chunk, in bytes of the UTF-8 text.

    The digest of a last chunk shorter than ``least`` also covers the chunk before
    it, so a short end only equals one that follows the same chunk.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, offsets = utf8(batch.column("text"))
            raw = data.tobytes()
            ids, starts, lengths, digests = [], [], [], []
            for row, doc in enumerate(batch.column("id").to_pylist()):
                a, b = int(offsets[row]), int(offsets[row + 1])
                start = before = 0
                for end in borders(data[a:b], least, mean, most):
                    ids.append(doc)
                    starts.append(start)
                    lengths.append(end - start)
                    short_end = start > 0 and end - start < least
                    digests.append(xxhash.xxh3_128_digest(raw[a + (before if short_end else start):a + end], seed=int(short_end)))
                    before, start = start, end
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(starts, pa.int64()), pa.array(lengths, pa.int32()),
                 pa.array(digests, pa.binary())], names=["id", "start", "length", "digest"])

    ship_package(docs.sparkSession)
    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(cut, "id long, start long, length int, digest binary"))


def remove_repeated_chunks(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = 40,
                           mean: int = 32, most: int = 1024) -> DataFrame:
    """Each document with its text less the chunks of which another copy stays.

    Adds ``kept`` (binary, the remaining UTF-8 bytes), ``n_bytes``, ``n_repeated``
    (bytes in chunks that occur more than once anywhere), ``n_removed`` and
    ``n_spans`` (maximal removed runs) to ``id`` and returns one row per input row.
    Null and empty texts have no chunks.  Ids should be unique; rows that share an
    id and text are treated alike.  Only the last chunk of a text may be shorter
    than ``least``; such a short end is a copy where the chunk before it is the
    same too, and a text that is one short chunk where the whole text is.
    """
    cut = chunks(docs, id_col, text_col, least, mean, most)
    copies = cut.groupBy("digest").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    spans = (cut.join(copies, "digest")
             .groupBy("id").agg(F.sort_array(F.collect_list(F.struct(
                 "start", "length", F.xxhash64("digest").alias("key"),
                 (F.col("id") != F.col("first")).alias("copy")))).alias("spans")))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, offsets = utf8(batch.column("text"))
            spans = batch.column("spans")
            rows = []
            for row in range(batch.num_rows):
                text = data[offsets[row]:offsets[row + 1]]
                again, gone = np.zeros(len(text), dtype=bool), np.zeros(len(text) + 1, dtype=bool)
                if spans[row].is_valid:
                    start, length, key, copy = (c.to_numpy(zero_copy_only=False) for c in spans[row].values.flatten())
                    later = np.ones(len(key), dtype=bool)
                    later[np.unique(key, return_index=True)[1]] = False
                    for a, n, drop in zip(start.tolist(), length.tolist(), (copy | later).tolist()):
                        again[a:a + n] = True
                        gone[a:a + n] = drop
                runs = int(np.count_nonzero(gone[:-1] & ~gone[1:]))
                rows.append((text[~gone[:-1]].tobytes(), len(text), int(again.sum()), int(gone.sum()), runs))
            kept = list(zip(*rows))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(kept[0], pa.binary())] + [pa.array(c, pa.int64()) for c in kept[1:]],
                names=["id", "kept", "n_bytes", "n_repeated", "n_removed", "n_spans"])

    return texts.join(spans, "id", "left").mapInArrow(
        strip, "id long, kept binary, n_bytes long, n_repeated long, n_removed long, n_spans long")
