"""Mixing sources to target weights by Sainte-Laguë apportionment.

Every source is a stream of its documents' words, split into shards and cut into
blocks of equal word counts.  Blocks are seats: each goes to the source, and then
to the shard, with the highest quotient ``votes / (2 * seats + 1)``.  A shard then
takes its quota of consecutive blocks, from a seeded start, round and round.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import checkpoint_root, ship_package

WORD = r"[^\x20\x09-\x0D]+"


def seats(votes: np.ndarray, total: int) -> np.ndarray:
    """Sainte-Laguë seats: ``total`` seats by highest quotients, ties to the earlier entry."""
    votes = np.asarray(votes, dtype=float)
    if total <= 0 or votes.sum() <= 0:
        return np.zeros(len(votes), dtype=np.int64)
    share = votes * (total / votes.sum())
    scale = max(0.0, 1 - np.count_nonzero(votes) / (2 * total))  # at most ``total`` seats after rounding
    got = np.floor(share * scale + 0.5).astype(np.int64) * (votes > 0)
    while got.sum() > total:  # only by float rounding of exact halves
        given = np.where(got > 0, votes / np.maximum(2 * got - 1, 1), np.inf)
        got[len(got) - 1 - int(np.argmin(given[::-1]))] -= 1
    heap = [(-v / (2 * g + 1), i) for i, (v, g) in enumerate(zip(votes.tolist(), got.tolist())) if v > 0]
    heapq.heapify(heap)
    for _ in range(total - int(got.sum())):
        _, i = heap[0]
        got[i] += 1
        heapq.heapreplace(heap, (-votes[i] / (2 * got[i] + 1), i))
    return got


def capped_shares(sizes: np.ndarray, weights: np.ndarray, repeats: float) -> np.ndarray:
    """Shares of ``sum(sizes)`` by weight, none above ``repeats`` times its size; the excess is shared anew by weight."""
    sizes, weights = np.asarray(sizes, dtype=float), np.asarray(weights, dtype=float)
    targets, full = np.zeros(len(sizes)), sizes <= 0
    while not full.all():
        rest = sizes.sum() - targets[full].sum()
        targets[~full] = rest * weights[~full] / weights[~full].sum()
        over = ~full & (targets > repeats * sizes)
        if not over.any():
            break
        targets[over] = repeats * sizes[over]
        full |= over
    return targets


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), repeats: int = 3, id_col: str = "doc_id",
                text_col: str = "text", source_col: str = "source", block_words: int = 16,
                shard_words: int = 2_000_000, seed: int = 17) -> DataFrame:
    """How many words a mix takes of every document.

    Sources in code point order (null last) weigh ``weights``, repeating, and
    share the total number of words; no source gets more than ``repeats`` times
    its size.  Returns one row per input row: ``id, source, size, source_size,
    target`` (of the source) and ``taken``, at most ``repeats * size``.  Texts
    without words (null, empty) take 0.  Rows that share an id share their
    place in the order by text size.  The same rows give the same mix.

    Only sizes are shuffled.  One row per source or per shard of a source (of
    about ``shard_words`` words) meets in one task.
    """
    spark = docs.sparkSession
    ship_package(spark)
    checkpoint_root(spark)
    rows = (docs.select(F.col(id_col).cast("long").alias("id"), F.col(source_col).cast("string").alias("source"),
                        F.regexp_count(F.col(text_col), F.lit(WORD)).cast("long").alias("size"))
            .fillna(0, ["size"]).withColumn("order", F.xxhash64("id", F.lit(seed))).checkpoint())
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"))

    def apportion(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.assign(key=[(s is None, "" if s is None else s) for s in frame["source"]]).sort_values("key")
        votes = [weights[i % len(weights)] for i in range(len(frame))]
        frame["target"] = capped_shares(frame["source_size"], votes, repeats)
        frame["blocks"] = seats(frame["target"], round(frame["target"].sum() / block_words))
        frame["shards"] = np.maximum(1, -(-frame["source_size"] // shard_words))
        return frame[["source", "source_size", "target", "blocks", "shards"]]

    plan = (sources.groupBy().applyInPandas(
        apportion, "source string, source_size long, target double, blocks long, shards long").checkpoint())
    same = F.col("r.source").eqNullSafe(F.col("p.source"))
    placed = (rows.alias("r").join(F.broadcast(plan.alias("p")) if plan.count() <= 10_000 else plan.alias("p"), same)
              .select("r.*", "source_size", "target", "blocks", "shards")
              .withColumn("shard", F.pmod("order", "shards")))
    shard_sizes = placed.groupBy("source", "shard").agg(F.sum("size").alias("shard_size"),
                                                        F.first("blocks").alias("blocks"))

    def split(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("shard")
        frame["quota"] = seats(frame["shard_size"], int(frame["blocks"].iloc[0]))
        return frame[["source", "shard", "shard_size", "quota"]]

    quotas = shard_sizes.groupBy("source").applyInPandas(
        split, "source string, shard long, shard_size long, quota long")
    stream = Window.partitionBy("source", "shard").orderBy("order", "id", "size")
    end = F.sum("size").over(stream.rowsBetween(Window.unboundedPreceding, 0))
    streams = placed.withColumn("end", end).withColumn("start", F.col("end") - F.col("size"))
    words = F.least(F.col("quota") * block_words, F.col("shard_size") * repeats)
    first = F.pmod(F.xxhash64("s.source", "s.shard", F.lit(seed)), F.ceil(F.col("shard_size") / block_words)) * block_words
    overlap = lambda a, b: F.greatest(F.lit(0), F.least("end", b) - F.greatest("start", a))
    taken = (streams.alias("s").join(quotas.alias("q"), F.col("s.source").eqNullSafe(F.col("q.source"))
                                     & (F.col("s.shard") == F.col("q.shard")))
             .select("s.*", "shard_size", words.alias("words"), F.when(F.col("shard_size") > 0, first).otherwise(0).alias("first"))
             .withColumn("rounds", F.when(F.col("shard_size") > 0, F.expr("words div shard_size")).otherwise(0))
             .withColumn("last", F.col("first") + F.col("words") - F.col("rounds") * F.col("shard_size"))
             .withColumn("taken", F.col("rounds") * F.col("size") + overlap(F.col("first"), F.col("last"))
                         + overlap(F.lit(0), F.col("last") - F.col("shard_size"))))
    return taken.select("id", "source", "size", "source_size", "target", F.col("taken").cast("long").alias("taken"))
