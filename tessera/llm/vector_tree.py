"""Approximate nearest neighbours with a hierarchical k-means tree.

The tree is fitted on a bounded sample; every vector is then stored under its leaf.
A query walks the tree best bin first: a priority queue holds the branches seen so
far and always opens the one whose centre is nearest.  How many leaves a query visits
is calibrated: it widens until a held-out set of queries finds the asked share of its
true neighbours.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import checkpoint_root, ship_package


class Tree:
    """Branch centres by node; leaves are numbered from 0.

    Vectors get one more component that lifts all to the same length, so the
    nearest vector by distance is the one with the largest inner product.
    """

    def __init__(self, sample: np.ndarray, leaves: int, branches: int = 16, seed: int = 5) -> None:
        self.norm = float(np.sqrt((sample.astype(np.float64) ** 2).sum(axis=1).max())) if len(sample) else 1.0
        self.nodes: list[tuple[np.ndarray, list[int]]] = []  # a child below 0 is leaf -child - 1
        self.leaves, self._random = 0, np.random.default_rng(seed)
        self.root = self._grow(self.lift(sample), leaves, branches)

    def lift(self, x: np.ndarray) -> np.ndarray:
        rest = self.norm ** 2 - (x.astype(np.float64) ** 2).sum(axis=1)
        return np.column_stack([x, np.sqrt(np.maximum(rest, 0))]).astype(np.float32)

    def _grow(self, x: np.ndarray, leaves: int, branches: int) -> int:
        k = min(branches, leaves, len(np.unique(x, axis=0)) if leaves > 1 else 1)
        if k < 2:
            self.leaves += 1
            return -self.leaves
        centres = x[self._random.choice(len(x), k, replace=False)]
        for _ in range(8):
            near = nearest(x, centres)
            centres = np.stack([x[near == i].mean(axis=0) if (near == i).any() else x[self._random.integers(len(x))]
                                for i in range(k)])
        near = nearest(x, centres)
        filled = [i for i in range(k) if (near == i).any()]
        if len(filled) < 2:
            self.leaves += 1
            return -self.leaves
        node = len(self.nodes)
        self.nodes.append((centres[filled], []))
        for i in filled:
            part = x[near == i]
            self.nodes[node][1].append(self._grow(part, max(1, round(leaves * len(part) / len(x))), branches))
        return node

    def leaf_of(self, x: np.ndarray) -> np.ndarray:
        """The leaf under which each vector is stored."""
        x, out = self.lift(x), np.zeros(len(x), np.int64)
        todo = [(self.root, np.arange(len(x)))]
        while todo:
            node, rows = todo.pop()
            if node < 0:
                out[rows] = -node - 1
            elif len(rows):
                centres, children = self.nodes[node]
                near = nearest(x[rows], centres)
                todo += [(child, rows[near == i]) for i, child in enumerate(children)]
        return out

    def visit(self, query: np.ndarray, most: int, rows: dict[int, int] | None = None, least: int = 0) -> list[int]:
        """The first ``most`` leaves, best bin first; more if these hold fewer than ``least`` of the leaves' ``rows``."""
        length = float(np.linalg.norm(query)) or 1.0
        q = np.append(query * (self.norm / length), 0).astype(np.float32)
        queue, out, held = [(0.0, self.root)], [], 0
        while queue and (len(out) < most or held < least):
            _, node = heapq.heappop(queue)
            if node < 0:
                out.append(-node - 1)
                held += rows.get(out[-1], 0) if rows else 0
            else:
                centres, children = self.nodes[node]
                for d, child in zip(((centres - q) ** 2).sum(axis=1).tolist(), children):
                    heapq.heappush(queue, (d, child))
        return out


def nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres ** 2).sum(axis=1) - 2 * (x @ centres.T), axis=1)


def matrix(column: pa.Array) -> np.ndarray:
    """A list column whose lists are equally long, as rows of a matrix."""
    return column.flatten().to_numpy().reshape(len(column), -1)


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id, v``: vectors with a non-zero component and neither null nor non-finite ones."""
    v = F.col(vector_col)
    fine = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.where(v.isNotNull() & fine & F.exists(v, lambda x: x != 0))
            .select(F.col(id_col).cast("long").alias("id"), v.cast("array<float>").alias("v")))


def best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


FOUND = "query long, found array<struct<down double, id long>>"


def _rows(found: list[tuple[int, np.ndarray, np.ndarray]]) -> pd.DataFrame:
    lists = [[{"down": -s, "id": i} for i, s in zip(ids.tolist(), scores.tolist())] for _, ids, scores in found]
    return pd.DataFrame({"query": pd.Series([q for q, _, _ in found], dtype="int64"), "found": pd.Series(lists, dtype="object")})


def _top(found: DataFrame, k: int) -> DataFrame:
    """``query, rank, id, score`` from partial lists."""
    merged = found.groupBy("query").agg(F.slice(F.array_sort(F.flatten(F.collect_list("found"))), 1, k).alias("f"))
    return merged.select("query", F.posexplode("f").alias("rank", "f")).select(
        "query", (F.col("rank") + 1).alias("rank"), F.col("f.id").alias("id"), (-F.col("f.down")).alias("score"))


def exact_neighbours(rows: DataFrame, queries: list[tuple[int, list[float]]], k: int) -> DataFrame:
    """True neighbours of a few queries: each task compares its rows, in blocks, with all of them."""
    ids, block = np.array([q for q, _ in queries]), np.array([v for _, v in queries], dtype=np.float64)

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                own, scores = frame["id"].to_numpy(), np.stack(frame["v"].to_numpy()).astype(np.float64) @ block.T
                yield _rows([(int(q), *best(own[own != q], scores[own != q, i], k)) for i, q in enumerate(ids)])

    return _top(rows.mapInPandas(compare, FOUND), k)


def search(vectors: DataFrame, queries: DataFrame, k: int = 20, recall: float = 0.97, id_col: str = "vec_id",
           vector_col: str = "embedding", sample: int = 50_000, leaf_rows: int = 256, trials: int = 200,
           block_rows: int = 100_000) -> DataFrame:
    """``query_id, rank, id, score``: the ``k`` rows with the largest inner product for each query.

    A query's own row (same id) is no candidate.  Scores are inner products in
    double precision; ties go to the smaller id.  Null, zero and non-finite
    vectors, and those shorter or longer than the longest usable one, take no
    part.  The tree is fitted on at most ``sample`` vectors and calibrated with
    ``trials`` of them; every vector is indexed.  Of equal vectors only the
    ``k + 1`` smallest ids can be among the nearest, so only those are stored.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    checkpoint_root(spark)
    rows, asked = usable(vectors, id_col, vector_col), usable(queries, id_col, vector_col)
    n, width = rows.agg(F.count(F.lit(1)), F.max(F.size("v"))).head()
    empty = spark.createDataFrame([], "query_id long, rank int, id long, score double")
    if not n:
        return empty
    rows, asked = (x.where(F.size("v") == width) for x in (rows, asked))
    drawn = rows.orderBy(F.xxhash64("id", F.lit(3)), "id").limit(sample).toArrow().to_pandas()
    tree = Tree(np.stack(drawn["v"].to_numpy()), int(np.clip(n // leaf_rows, 1, max(1, len(drawn) // 16))))
    same = Window.partitionBy("v").orderBy("id")
    kept = rows.withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= k + 1).select("id", "v")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if b.num_rows:
                yield pa.RecordBatch.from_arrays([pa.array(tree.leaf_of(matrix(b.column("v")))), b.column("id"),
                                                  b.column("v")], names=["leaf", "id", "v"])

    stored = kept.mapInArrow(place, "leaf long, id long, v array<float>").checkpoint()
    visits = _calibrate(stored, tree, drawn.head(trials), k, recall)
    sizes = {r["leaf"]: r["n"] for r in stored.groupBy("leaf").agg(F.count(F.lit(1)).alias("n")).collect()}
    shelves = shelve(sizes, int(np.clip(n // 100, leaf_rows, block_rows)))

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if b.num_rows:
                seen = [sorted({s for leaf in tree.visit(v, visits, sizes, k + 1) for s in shelves.get(leaf, ())})
                        for v in matrix(b.column("v"))]
                yield pa.RecordBatch.from_arrays([pa.array(seen, pa.list_(pa.int32())), b.column("id"), b.column("v")],
                                                 names=["shelves", "id", "v"])

    places = spark.createDataFrame([(leaf, s.start, len(s)) for leaf, s in shelves.items()], "leaf long, first int, parts int")
    held = stored.join(F.broadcast(places), "leaf").select(
        (F.col("first") + F.pmod(F.xxhash64("id"), "parts")).cast("int").alias("shelf"), F.lit(False).alias("asks"), "id", "v")
    visitors = asked.mapInArrow(walk, "shelves array<int>, id long, v array<float>").select(
        F.explode("shelves").alias("shelf"), F.lit(True).alias("asks"), "id", "v")
    met = (held.unionByName(visitors).repartition(max(s.stop for s in shelves.values()), "shelf")
           .sortWithinPartitions("shelf", "asks"))
    found = _top(met.mapInArrow(lambda batches: _compare(batches, k), FOUND), k)
    return found.select(F.col("query").alias("query_id"), F.col("rank").cast("int").alias("rank"), "id", "score")


def shelve(sizes: dict[int, int], most: int) -> dict[int, range]:
    """Put neighbouring leaves on shelves of about ``most`` rows; a larger leaf is spread over several of its own."""
    shelves, shelf, filled = {}, 0, 0
    for leaf, n in sorted(sizes.items()):
        if filled and filled + n > most:
            shelf, filled = shelf + 1, 0
        parts = -(-n // most)
        shelves[leaf] = range(shelf, shelf + parts)
        shelf, filled = (shelf + parts, 0) if parts > 1 else (shelf, filled + n)
    return shelves


def _compare(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """The nearest rows of each visitor on each shelf.

    A shelf's rows come before its visitors, so only the rows of one shelf are held
    while any number of visitors pass by.
    """
    shelf, held = None, []
    for b in batches:
        if not b.num_rows:
            continue
        shelves, asks = b.column("shelf").to_numpy(), b.column("asks").to_numpy(zero_copy_only=False)
        ids, v = b.column("id").to_numpy(), matrix(b.column("v")).astype(np.float64)
        cuts = np.flatnonzero((shelves[1:] != shelves[:-1]) | (asks[1:] != asks[:-1])) + 1
        for lo, hi in zip([0, *cuts], [*cuts, len(ids)]):
            if shelves[lo] != shelf:
                shelf, held = shelves[lo], []
            if not asks[lo]:
                held.append((ids[lo:hi], v[lo:hi]))
            elif held:
                held = [tuple(np.concatenate(part) for part in zip(*held))] if len(held) > 1 else held
                step = max(1, 2_000_000 // len(held[0][0]))
                for i in range(lo, hi, step):
                    yield _nearest_of(ids[i:min(i + step, hi)], v[i:min(i + step, hi)], *held[0], k)


def _nearest_of(queries: np.ndarray, q: np.ndarray, ids: np.ndarray, x: np.ndarray, k: int) -> pa.RecordBatch:
    """The ``k`` rows of ``x`` nearest to each query, as ``FOUND``.

    Products of whole matrices round differently from place to place.  They only
    choose the candidates, whose scores are then added up alike, so ties stay ties.
    """
    rough, m = q @ x.T, min(k + 1, len(x))
    least = np.partition(rough, -m, axis=1)[:, -m]
    slack = 1e-12 * np.linalg.norm(q, axis=1) * np.linalg.norm(x, axis=1).max()
    row, hit = np.nonzero(rough >= (least - slack)[:, None])
    other = ids[hit] != queries[row]
    row, hit = row[other], hit[other]
    scores = np.concatenate([(q[row[i:i + 50_000]] * x[hit[i:i + 50_000]]).sum(axis=1) for i in range(0, len(row) or 1, 50_000)])
    order = np.lexsort((ids[hit], -scores, row))
    row, hit, scores = row[order], hit[order], scores[order]
    first = np.arange(len(row)) - np.searchsorted(row, row) < k
    row, hit, scores = row[first], hit[first], scores[first]
    ends = np.searchsorted(row, np.arange(len(queries) + 1)).astype(np.int32)
    lists = pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays([pa.array(-scores), pa.array(ids[hit])], names=["down", "id"]))
    return pa.RecordBatch.from_arrays([pa.array(queries), lists], names=["query", "found"])


def _calibrate(stored: DataFrame, tree: Tree, trials: pd.DataFrame, k: int, recall: float) -> int:
    """Leaves to visit so that the trial queries find the share ``recall`` of their true neighbours."""
    queries = [(int(i), v.tolist()) for i, v in zip(trials["id"], trials["v"])]
    turn = {i: {leaf: t for t, leaf in enumerate(tree.visit(np.array(v), tree.leaves))} for i, v in queries}
    true = exact_neighbours(stored.select("id", "v"), queries, k).join(stored.select("id", "leaf"), "id")
    turns = sorted(turn[r["query"]][r["leaf"]] for r in true.select("query", "leaf").collect())
    return turns[min(len(turns) - 1, int(np.ceil(recall * len(turns))))] + 1 if turns else tree.leaves
