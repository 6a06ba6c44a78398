"""Near-duplicate documents: a Jaccard join on word shingles with Bayesian candidate pruning.

Documents that share a band of MinHash values are candidates.  Their values are
compared a few at a time; a pair is dropped as soon as the posterior probability that
it reaches the threshold is below a tolerance.  What is left decides which documents
are compared exactly, on all their shingles.  Copies of one word sequence take part
once, with their number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.arrays import RangeHash, mix, powers, slices, utf8, whole_groups, word_runs, words
from tessera.operators.graph import connected_components
from tessera.session import checkpoint_root, ship_package

BANDS, ROWS = 26, 5
STEP = 26  # MinHash values compared at a time
_SEEDS = np.random.default_rng(29).integers(1, 1 << 63, (BANDS * ROWS, 2), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(column: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words and each text's first run; hashes of all words and each text's first word."""
    data, offsets = utf8(column)
    starts, ends, first = words(data, offsets)
    hashes = RangeHash(data)(starts, ends)
    return *word_runs(hashes, first, n), hashes, first


def per_text(values: np.ndarray, first: np.ndarray, reduce: np.ufunc) -> np.ndarray:
    """Reduce each text's values; 0 for texts without any."""
    out = np.zeros(len(first) - 1, values.dtype)
    full = np.flatnonzero(np.diff(first))
    if len(full):
        out[full] = reduce.reduceat(values, first[:-1][full])
    return out


def sketch(n: int):
    """``id, s1, s2`` (the word sequence), ``bands, values`` of texts with at least one word."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            runs, at, hashes, first = shingles(batch.column("text"), n)
            place = np.arange(len(hashes)) - np.repeat(first[:-1], np.diff(first))
            turned = hashes * powers(0x9E3779B97F4A7C15, int(place.max(initial=0)) + 1)[place]
            s1, s2 = per_text(mix(turned), first, np.add), per_text(mix(turned ^ np.uint64(0x5DEECE66D)), first, np.add)
            least = np.stack([per_text((runs * a + b) >> np.uint64(32), at, np.minimum) for a, b in _SEEDS], axis=1)
            band = np.zeros((len(s1), BANDS), np.uint64)
            for b in range(BANDS):
                for r in range(ROWS):
                    band[:, b] = mix(band[:, b] + least[:, b * ROWS + r] + np.uint64(b + 1))
            full = np.flatnonzero(np.diff(first))
            values = mix(least[full]).astype("<u2")
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(full)), pa.array(s1[full].view(np.int64)), pa.array(s2[full].view(np.int64)),
                 pa.ListArray.from_arrays(pa.array(np.arange(0, BANDS * len(full) + 1, BANDS, dtype=np.int32)),
                                          pa.array(band[full].view(np.int64).ravel())),
                 pa.array([v.tobytes() for v in values], pa.binary())], names=["id", "s1", "s2", "bands", "values"])
    return work


def least_matches(threshold: float, tolerance: float) -> list[tuple[int, int]]:
    """After so many compared values, the fewest equal ones with which a pair stays.

    With every similarity equally likely beforehand, the posterior after ``m``
    of ``n`` matches has the density ``s ** m * (1 - s) ** (n - m)``.
    """
    s = (np.arange(4000) + 0.5) / 4000
    out = []
    for n in range(STEP, BANDS * ROWS + 1, STEP):
        for m in range(n + 1):
            log = m * np.log(s) + (n - m) * np.log(1 - s)
            density = np.exp(log - log.max())
            if density[s >= threshold].sum() >= tolerance * density.sum():
                break
        out.append((n, m))
    return out


def in_tiles(rows: DataFrame, key: str, block: int) -> DataFrame:
    """Add ``tile, own, cross``: groups of up to ``block`` rows are one tile, larger ones a tile for each pair of blocks.

    Every two rows of a key meet in a tile; two of different blocks only in one with ``cross``.
    """
    large = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    spread = (rows.join(large, key).withColumn("_b", F.ceil(F.col("_n") / block))
              .withColumn("own", F.pmod(F.xxhash64("id"), "_b"))
              .withColumn("_o", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_b") - 1))))
    return spread.withColumn("cross", F.col("own") != F.col("_o")).withColumn(
        "tile", F.xxhash64(key, F.least("own", "_o"), F.greatest("own", "_o"))).drop("_n", "_b", "_o")


def joined(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels (each the index of a root) after joining the groups of ``a[i]`` and ``b[i]``."""
    for i, j in zip(a.tolist(), b.tolist()):
        while label[i] != i:
            i = label[i]
        while label[j] != j:
            j = label[j]
        label[max(i, j)] = min(i, j)
    while (label[label] != label).any():
        label = label[label]
    return label


def candidate_links(threshold: float, tolerance: float):
    """``a, b``: a spanning forest of the candidate pairs that survive the pruning, tile by tile."""
    steps = least_matches(threshold, tolerance)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "tile"):
            tile, ids = table.column("tile").to_numpy(), table.column("id").to_numpy()
            values = np.frombuffer(b"".join(table.column("values").to_pylist()), "<u2").reshape(len(ids), -1)
            label = np.arange(len(ids))
            for d in range(1, len(ids)):
                a = np.flatnonzero(tile[:-d] == tile[d:])
                if not len(a):
                    break
                a = a[label[a] != label[a + d]]
                equal = np.zeros(len(a), np.int64)
                for n, least in steps:
                    equal += (values[a, n - STEP:n] == values[a + d, n - STEP:n]).sum(axis=1)
                    a, equal = a[equal >= least], equal[equal >= least]
                if len(a):
                    label = joined(label, a, a + d)
            other = np.flatnonzero(label != np.arange(len(ids)))
            yield pa.RecordBatch.from_arrays([pa.array(ids[other]), pa.array(ids[label[other]])], names=["a", "b"])
    return work


def similar_rows(runs: np.ndarray, at: np.ndarray, threshold: float) -> np.ndarray:
    """Which of the texts reach the threshold with each other, by exact Jaccard similarity of their shingles."""
    m = len(at) - 1
    row = np.repeat(np.arange(m), np.diff(at))
    order = np.lexsort((row, runs))
    runs, row = runs[order], row[order]
    new = np.ones(len(runs), dtype=bool)
    new[1:] = (runs[1:] != runs[:-1]) | (row[1:] != row[:-1])
    runs, row = runs[new], row[new]
    size = np.bincount(row, minlength=m)
    head = np.flatnonzero(np.append(True, runs[1:] != runs[:-1]))
    # shingles of the same texts count together
    texts = np.add.reduceat(mix(row.astype(np.uint64) + np.uint64(1)), head)
    _, one, weight = np.unique(texts, return_index=True, return_counts=True)
    length = np.diff(np.append(head, len(runs)))
    both = np.zeros((m, m), np.float64)
    wide = max(1, 4_000_000 // m)
    for part in range(0, len(one), wide):
        pick = one[part:part + wide]
        column = np.repeat(np.arange(len(pick)), length[pick])
        within = np.arange(len(column)) - np.repeat(np.cumsum(length[pick]) - length[pick], length[pick])
        has = np.zeros((m, len(pick)), np.float32)
        has[row[head[pick][column] + within], column] = 1
        both += (has * weight[part:part + wide].astype(np.float32)) @ has.T
    either = size[:, None] + size[None, :] - both
    return both >= threshold * either - 1e-9


def exact_links(n: int, threshold: float):
    """``id, other, links``: per text of a tile, the first text it is connected with and how many documents it is similar to."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "tile", rows=2_000, most=4_000_000):
            runs, at, _, _ = shingles(table.column("text").combine_chunks(), n)
            tile, ids, own, copies = (table.column(c).to_numpy() for c in ("tile", "id", "own", "copies"))
            cross = table.column("cross").to_numpy(zero_copy_only=False)
            heads = np.append(np.flatnonzero(np.append(True, tile[1:] != tile[:-1])), len(tile))
            root, links = np.arange(len(ids)), np.zeros(len(ids), np.int64)
            for a, b in zip(heads[:-1].tolist(), heads[1:].tolist()):
                if b - a < 2:
                    continue
                near = similar_rows(runs[at[a]:at[b]], at[a:b + 1] - at[a], threshold)
                np.fill_diagonal(near, False)
                if cross[a]:
                    near &= own[a:b, None] != own[None, a:b]
                links[a:b] = near @ copies[a:b]
                label, before = np.arange(b - a), None
                while before is None or (label != before).any():
                    before = label
                    label = np.minimum(label, np.where(near, label[None, :], b - a).min(axis=1))
                root[a:b] = a + label
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(ids[root]), pa.array(links)], names=["id", "other", "links"])
    return work


def near_duplicates(docs: DataFrame, threshold: float = 0.8, n: int = 5, tolerance: float = 1e-5, block: int = 1_000,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, class_id, n_links`` of every document.

    Two documents are linked when the Jaccard similarity of their sets of
    ``n``-word shingles is at least ``threshold``; words are runs of bytes other
    than ASCII white space, and a shorter text is one shingle.  A class holds all
    documents connected by links and is named by its smallest id.  Texts without
    words (null and empty ones too) have no links.  Ids should be unique; rows
    that share an id count as copies if their texts are equal.

    A pair at the threshold shares a band with a probability above 0.9999.
    """
    spark = docs.sparkSession
    ship_package(spark)
    checkpoint_root(spark)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketches = texts.mapInArrow(sketch(n), "id long, s1 long, s2 long, bands array<long>, values binary").checkpoint()
    same = sketches.groupBy("s1", "s2").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"))
    members = sketches.select("id", "s1", "s2").join(same, ["s1", "s2"]).select("id", "first", "copies").checkpoint()
    firsts = members.where("id = first").select("id", "copies").dropDuplicates(["id"])

    bands = sketches.join(firsts, "id", "left_semi").select("id", F.explode("bands").alias("band"))
    tiles = in_tiles(bands, "band", 20 * block).join(sketches.select("id", "values"), "id")
    links = (tiles.select("tile", "id", "values").repartition("tile").sortWithinPartitions("tile")
             .mapInArrow(candidate_links(threshold, tolerance), "a long, b long").distinct().checkpoint())
    ends = links.select(F.col("a").alias("id")).union(links.select("b")).distinct()
    groups = connected_components(ends, links)

    compared = in_tiles(groups.join(firsts, "id"), "component", block).join(texts, "id")
    found = (compared.select("tile", "id", "own", "cross", "copies", "text").repartition("tile").sortWithinPartitions("tile")
             .mapInArrow(exact_links(n, threshold), "id long, other long, links long").checkpoint())
    classes = connected_components(found.select("id"), found.select(F.col("id").alias("a"), F.col("other").alias("b")))
    linked = found.groupBy("id").agg(F.sum("links").alias("links")).join(classes, "id").withColumnRenamed("id", "first")
    named = members.join(linked, "first", "left").select(
        "id", F.coalesce("component", "first").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return (texts.select("id").join(named.dropDuplicates(["id"]), "id", "left")
            .select("id", F.coalesce("class_id", "id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")))
