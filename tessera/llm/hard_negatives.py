"""Hard negatives by exact inner-product search in cover trees.

Candidates get one more component that lifts all of a tree to the same length, so that
near means a large inner product.  A node of the tree covers its rows within a radius,
which bounds their inner products with any anchor.  The descent opens the node with the
highest bound first, passes over nodes whose bounds lie outside every asked window of
scores, and compares the rows of the leaves it reaches exactly.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.vector_tree import matrix
from tessera.session import checkpoint_root, ship_package

EVERY_SCORE = (-2 ** 63, 2 ** 63 - 1)


class CoverTree:
    """Nodes over the rows of an integer matrix: a centre, a covering radius and either children or a range of rows.

    Each level takes rows that no centre covers yet as further centres, until all lie
    within half the node's radius or there are ``branches`` of them, fewer in small nodes.
    """

    def __init__(self, rows: np.ndarray, leaf: int = 256, branches: int = 16) -> None:
        lengths = (rows.astype(np.float64) ** 2).sum(axis=1)
        self.lifted = np.column_stack([rows, np.sqrt(lengths.max() - lengths)]).astype(np.float64)
        self.centres: list[int] = []
        self.radii: list[float] = []
        self.below: list[list[int] | slice] = []  # children, or the places of a leaf's rows in ``order``
        self.order = np.zeros(0, np.int64)
        leaves, placed = [], 0
        todo = [(np.arange(len(rows)), 0, None)]
        while todo:
            own, centre, siblings = todo.pop()
            if siblings is not None:
                siblings.append(len(self.radii))
            far = self._distances(own, own[centre])
            self.centres.append(own[centre])
            self.radii.append(far.max())
            if len(own) <= leaf or not far.max():
                self.below.append(slice(placed, placed + len(own)))
                leaves, placed = [*leaves, own], placed + len(own)
                continue
            picked, near = [centre], np.zeros(len(own), np.int64)
            while len(picked) < min(branches, 1 + 2 * len(own) // leaf) and far.max() > self.radii[-1] / 2:
                picked.append(int((far > self.radii[-1] / 2).argmax()))
                distance = self._distances(own, own[picked[-1]])
                near[distance < far] = len(picked) - 1
                far = np.minimum(far, distance)
            self.below.append([])
            for i, p in enumerate(picked):
                mine = np.flatnonzero(near == i)
                todo.append((own[mine], int(np.searchsorted(mine, p)), self.below[-1]))
        self.order = np.concatenate(leaves)

    def _distances(self, rows: np.ndarray, centre: int) -> np.ndarray:
        return np.sqrt(((self.lifted[rows] - self.lifted[centre]) ** 2).sum(axis=1))

    def bounds(self, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Lowest and highest inner product that each anchor can have with a row of each node."""
        middle = anchors @ self.lifted[self.centres, :-1].T
        reach = np.sqrt((anchors ** 2).sum(axis=1))[:, None] * np.array(self.radii)
        reach += 1 + 1e-9 * (np.abs(middle) + reach)  # rounding
        return middle - reach, middle + reach


def best_in_windows(tree: CoverTree, rows: np.ndarray, ids: np.ndarray, allowed: np.ndarray, anchor: np.ndarray, low: np.ndarray,
                    high: np.ndarray, windows: list[tuple[int, int]], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each window of scores, the ``k`` allowed rows with the highest scores in it (ties: smaller id), as ids and scores.

    ``rows``, ``ids`` and ``allowed`` are in the tree's order; ``low`` and ``high`` are
    the anchor's bounds for every node.
    """
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in windows]
    least, most = (np.array(x, np.int64) for x in zip(*windows))
    queue, floor = [(-high[0], 0)], min(least)
    while queue and -queue[0][0] >= floor:
        node = heapq.heappop(queue)[1]
        if not ((high[node] >= least) & (low[node] <= most)).any():
            continue
        if isinstance(tree.below[node], list):
            for child in tree.below[node]:
                heapq.heappush(queue, (-high[child], child))
            continue
        own = tree.below[node]
        scores = rows[own] @ anchor
        some = (scores >= floor) & allowed[own]
        if not some.any():
            continue
        own, scores = ids[own][some], scores[some]
        for w in range(len(windows)):
            inside = (scores >= least[w]) & (scores <= most[w])
            if inside.any():
                i, s = np.append(found[w][0], own[inside]), np.append(found[w][1], scores[inside].astype(np.int64))
                order = np.lexsort((i, -s))[:k]
                found[w] = i[order], s[order]
                if len(order) == k:
                    least[w] = s[order[-1]]
        floor = min(least)
    return found


PAIRS = "anchor_id long, positive_id long, positive_score long, id long, score long"


def search(rows: DataFrame, asked: DataFrame, k: int, blocks: int, chunks: int, lowest: int = 0) -> DataFrame:
    """The ``k`` best rows for every anchor, or for every positive of it: ``PAIRS``.

    ``rows`` has ``id, label, v``, and ``asked`` also ``positives`` (id and score):
    null to search the anchor's own label without bounds, else other labels from
    ``lowest`` percent of a positive's score up to that score.  Each block of rows
    gets a tree; every chunk of anchors goes to every block.
    """
    def work(held: pa.Table, anchors: pa.Table) -> pa.Table:
        out = []
        if held.num_rows and anchors.num_rows:
            v, q = (matrix(t.column("v").combine_chunks()) for t in (held, anchors))
            ids, labels = held.column("id").to_numpy(), held.column("label").to_numpy()
            tree = CoverTree(v)
            if (tree.lifted ** 2).sum(axis=1).max() < 2 ** 52 and (q.astype(np.float64) ** 2).sum(axis=1).max() < 2 ** 52:
                v, q = v.astype(np.float64), q.astype(np.float64)  # exact up to there, and faster
            low, high = tree.bounds(q.astype(np.float64))
            v, ids, labels = v[tree.order], ids[tree.order], labels[tree.order]
            for i, (own, label, positives) in enumerate(zip(*(anchors.column(c).to_pylist() for c in ("id", "label", "positives")))):
                if positives is None:
                    asks, windows, allowed = [(None, None)], [EVERY_SCORE], (labels == label) & (ids != own)
                else:
                    asks = [(p["id"], p["score"]) for p in positives if p["score"] >= 0]
                    windows, allowed = [(-(-lowest * s // 100), s) for _, s in asks], labels != label
                if windows:
                    for ask, (i_, s_) in zip(asks, best_in_windows(tree, v, ids, allowed, q[i], low[i], high[i], windows, k)):
                        out += [(own, *ask, a, b) for a, b in zip(i_.tolist(), s_.tolist())]
        names = [c.split()[0] for c in PAIRS.split(", ")]
        return pa.table([pa.array(c, pa.int64()) for c in (zip(*out) if out else [()] * len(names))], names=names)

    spread = lambda n, name: F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name)
    place = lambda n, name: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int").alias(name)
    held = rows.select("*", place(blocks, "block")).select("*", spread(chunks, "chunk"))
    asked = asked.toDF(*asked.columns)  # both sides may come from one table
    sent = asked.select("*", place(chunks, "chunk")).select("*", spread(blocks, "block"))
    found = held.groupBy("block", "chunk").cogroup(sent.groupBy("block", "chunk")).applyInArrow(work, PAIRS)
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, anchors: str, positives: int = 5, negatives: int = 5, lowest: int = 80,
                   least_blocks: int = 16, block_numbers: int = 4_000_000, chunk_anchors: int = 20_000) -> DataFrame:
    """Rows of other labels that score nearly as high with an anchor as its positives do.

    ``vectors`` has ``id long, label int, v array<long>``; a score is the inner product
    with the anchor.  ``anchors`` is the condition on ``vectors`` that picks the anchors.
    An anchor's positives are the ``positives`` other rows of its label with the highest
    scores.  For each, the ``negatives`` highest-scoring rows of other labels from
    ``lowest`` percent of the positive's score up to that score are returned:
    ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Ties go to the smaller id.  Rows with a null label, a null vector or a null component
    take no part, nor do vectors shorter than the longest.  Of rows that share an id, the
    one with the smallest label and vector counts.  An empty table gives no rows.  A task
    holds about ``block_numbers`` components and ``chunk_anchors`` anchors.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    checkpoint_root(spark)
    fine = vectors.where(F.col("label").isNotNull() & F.col("v").isNotNull() & F.forall("v", lambda x: x.isNotNull()))
    rows = (fine.groupBy("id").agg(F.min(F.struct("label", "v")).alias("r")).select("id", "r.label", "r.v")).checkpoint()
    width, asked = rows.agg(F.max(F.size("v")), F.count_if(F.expr(anchors))).head()
    rows = rows.where(F.size("v") == (width or 0))
    blocks = max(least_blocks, -(-rows.count() * (width or 0) // block_numbers))
    chunks = max(1, -(-asked // chunk_anchors))

    picked = rows.where(anchors)
    none = F.lit(None).cast("array<struct<id: long, score: long>>")
    own = search(rows, picked.withColumn("positives", none), positives, blocks, chunks)
    own = own.groupBy("anchor_id").agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    found = search(rows, picked.join(own, F.col("id") == F.col("anchor_id")).select("id", "label", "v", "positives"), negatives, blocks, chunks, lowest)
    return found.select("anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("negative_id"),
                        "positive_score", F.col("score").alias("negative_score"))
