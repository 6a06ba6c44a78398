"""Harmonic packing of tokenised documents into training sequences.

A document is cut into whole sequences, then into pieces of half, a quarter, an
eighth ... of the capacity, and a short end.  A piece of at most ``capacity / k``
tokens belongs to class ``k``, and every sequence of class ``k`` takes exactly ``k``
pieces.  Each task fills the sequences of its own documents, so nothing is shuffled.
"""

from __future__ import annotations

import functools
import json
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.arrays import slices
from tessera.session import ship_package

#: How the byte-level vocabulary splits a text before it merges bytes.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


def byte_vocabulary(path: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """Ids of byte strings, and of special tokens, in a byte-level vocabulary of a ``tokenizers`` JSON file.

    Such files write every byte as one character: printable Latin-1 bytes as
    themselves, the others as the characters from 256 on, in order.
    """
    with open(path, encoding="utf-8") as f:
        content = json.load(f)
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    special = {t["content"]: t["id"] for t in content["added_tokens"]}
    return {bytes(byte[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in special}, special


_ENCODINGS: dict[str, tiktoken.Encoding] = {}


def byte_encoder(path: str) -> Callable[[str], list[int]]:
    """Encode a text to the ids that ``tokenizers`` gives with the vocabulary in ``path``.

    The file is read here, once; tasks get the vocabulary with the function.
    The string of a special token in a text gives that token's id, as it does there.
    """
    return functools.partial(_encode, path, *byte_vocabulary(path))


def _encode(name: str, vocabulary: dict[bytes, int], special: dict[str, int], text: str) -> list[int]:
    if name not in _ENCODINGS:
        _ENCODINGS[name] = tiktoken.Encoding(name, pat_str=SPLIT, mergeable_ranks=vocabulary, special_tokens=special)
    return _ENCODINGS[name].encode(text, allowed_special="all")


def piece_lengths(n: int, capacity: int, least: int) -> list[int]:
    """Cut ``n`` tokens into whole sequences, halvings of the capacity down to ``least``, and the rest."""
    out = [capacity] * (n // capacity)
    n %= capacity
    size = capacity // 2
    while size >= least:
        if n >= size:
            out.append(size)
            n -= size
        size //= 2
    return out + [n] * (n > 0)


class Packer:
    """Open sequences of one task, by class; yields the pieces of each sequence once it is full."""

    def __init__(self, capacity: int, first_sequence: int) -> None:
        self.capacity, self.sequence, self.open = capacity, first_sequence, {}

    def add(self, piece: tuple) -> list[tuple]:
        """``piece``: document, start, ids, tokens of the document."""
        k = self.capacity // len(piece[2])
        held = self.open.setdefault(k, [])
        held.append(piece)
        return self._close(self.open.pop(k)) if len(held) == k else []

    def rest(self) -> Iterator[tuple]:
        """Lay the pieces of unfilled sequences end to end, cutting them where a sequence is full."""
        row, room = [], self.capacity
        for doc, start, ids, total in (p for k in sorted(self.open) for p in self.open[k]):
            while len(ids):
                row.append((doc, start, ids[:room], total))
                start, ids, room = start + len(row[-1][2]), ids[room:], room - len(row[-1][2])
                if not room:
                    yield from self._close(row)
                    row, room = [], self.capacity
        yield from self._close(row)
        self.open = {}

    def _close(self, pieces: list[tuple]) -> list[tuple]:
        out, offset = [], 0
        for doc, start, ids, total in pieces:
            out.append((doc, start, len(ids), ids.tobytes(), total, self.sequence, offset))
            offset += len(ids)
        self.sequence += 1
        return out


def pack(docs: DataFrame, encode: Callable[[str], list[int]], end_id: int = 1, capacity: int = 2048, least: int = 64,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens (a power of two).

    Every document ends with ``end_id``; null and empty texts are that token
    alone.  Returns one row per piece: ``id, start, length, ids`` (little-endian
    unsigned 32-bit), ``doc_tokens, sequence_id, offset``.  Pieces lie in a
    sequence without gaps, so only its end is padded.  Rows that share an id are
    packed each on its own.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(capacity, TaskContext.get().partitionId() << 36)
        for batch in slices(batches, "text"):
            out = []
            for doc, text in zip(batch.column("id").to_pylist(), batch.column("text").to_pylist()):
                ids = np.array([*encode(text or ""), end_id], dtype="<u4")
                start = 0
                for n in piece_lengths(len(ids), capacity, least):
                    out += packer.add((doc, start, ids[start:start + n], len(ids)))
                    start += n
            yield table(out)
        yield table([*packer.rest()])

    def table(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [()] * 7
        return pa.RecordBatch.from_arrays(
            [pa.array(c, pa.binary() if name == "ids" else pa.int64()) for name, c in zip(names, columns)], names=names)

    names = ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    ship_package(docs.sparkSession)
    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        work, ", ".join(f"{n} {'binary' if n == 'ids' else 'long'}" for n in names))
