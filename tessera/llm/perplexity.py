"""Quality classifier: perplexity under an interpolated modified Kneser-Ney bigram model.

The model is trained on trusted documents.  Words are hashed to a vocabulary of fixed
size, so the arrays per word have a fixed size too and go to every task.  Counts of
word pairs grow with the trusted text: they are split into shards by a hash of the
pair, and the pairs of all documents are sent to the shards as packed arrays and
looked up there.  A document is accepted when its perplexity does not exceed a high
quantile of held-out trusted documents of its language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.arrays import RangeHash, slices, utf8, words
from tessera.session import checkpoint_root, ship_package

WORD_BITS = 18
VOCABULARY = 1 << WORD_BITS
_PAIRS = np.uint64((1 << 2 * WORD_BITS) - 1)
_ODD = 0x5851F42D4C957F2D & int(_PAIRS) | 1
_HALF = np.uint64(WORD_BITS)


def scatter(pair: np.ndarray) -> np.ndarray:
    """Permute pair codes so that their high bits are evenly filled."""
    pair = (pair * np.uint64(_ODD)) & _PAIRS
    return ((pair ^ (pair >> _HALF)) * np.uint64(_ODD)) & _PAIRS


def gather(code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two words of scattered pair codes."""
    back = np.uint64(pow(_ODD, -1, 1 << 2 * WORD_BITS))
    pair = (code * back) & _PAIRS
    pair = ((pair ^ (pair >> _HALF)) * back) & _PAIRS
    return (pair >> _HALF).astype(np.int64), (pair & np.uint64(VOCABULARY - 1)).astype(np.int64)


def word_pairs(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each word's predecessor and the word itself as vocabulary numbers, and each text's first word.

    Number 0 stands before the first word of a text.
    """
    data, offsets = utf8(column)
    starts, ends, first = words(data, offsets)
    # blocks of a few thousand words keep the tables of the hash small, whatever the length of the column
    cuts = range(0, len(starts), 1 << 16)
    blocks = [RangeHash(data[starts[i]:ends[i:i + (1 << 16)][-1]])(starts[i:i + (1 << 16)] - starts[i], ends[i:i + (1 << 16)] - starts[i]) for i in cuts]
    word = (np.concatenate([np.zeros(0, np.uint64), *blocks]) % np.uint64(VOCABULARY - 1)).astype(np.int64) + 1
    before = np.append(0, word[:-1]) if len(word) else word
    before[first[:-1][np.diff(first) > 0]] = 0
    return before, word, first


def encoded(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return scatter((before.astype(np.uint64) << _HALF) | word.astype(np.uint64))


def split_shards(code: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Shard (the high bits) and the rest, which fits 32 bits, of pair codes."""
    low = np.uint64(2 * WORD_BITS - (shards.bit_length() - 1))
    return (code >> low).astype(np.int64), (code & np.uint64((1 << int(low)) - 1)).astype("<u4")


def _count(shards: int):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        size = 0
        for batch in slices(batches, "text"):
            before, word, _ = word_pairs(batch.column("text"))
            held.append(encoded(before, word))
            size += len(word)
            if size > 4_000_000:
                yield counted(held)
                held, size = [], 0
        if size:
            yield counted(held)

    def counted(held: list[np.ndarray]) -> pa.RecordBatch:
        code, n = np.unique(np.concatenate(held), return_counts=True)
        shard, rest = split_shards(code, shards)
        cut = np.searchsorted(shard, np.arange(shards + 1))
        return pa.RecordBatch.from_arrays(
            [pa.array(np.arange(shards)), pa.array([rest[a:b].tobytes() for a, b in zip(cut[:-1], cut[1:])], pa.binary()),
             pa.array([n[a:b].astype("<u4").tobytes() for a, b in zip(cut[:-1], cut[1:])], pa.binary())],
            names=["shard", "pairs", "n"])
    return work


def _merge(table: pa.Table) -> pa.Table:
    pairs = np.frombuffer(b"".join(table.column("pairs").to_pylist()), "<u4")
    n = np.frombuffer(b"".join(table.column("n").to_pylist()), "<u4")
    order = np.argsort(pairs, kind="stable")
    pairs, n = pairs[order], n[order].astype(np.int64)
    head = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1])) if len(pairs) else []
    total = np.add.reduceat(n, head) if len(pairs) else n
    return pa.table({"shard": table.column("shard")[:1], "pairs": pa.array([pairs[head].tobytes()] if len(pairs) else [b""], pa.binary()),
                     "n": pa.array([total.astype("<u4").tobytes()], pa.binary())})


def discounts(n: np.ndarray) -> np.ndarray:
    """Kneser-Ney discounts for counts of 0, 1, 2 and more, from how often counts of 1 to 4 occur (``n[1:5]``)."""
    if not n[1:5].all():
        return np.array([0, 0.5, 1.0, 1.5])
    y = n[1] / (n[1] + 2 * n[2])
    d = [0] + [i - (i + 1) * y * n[i + 1] / n[i] for i in (1, 2, 3)]
    return np.clip(d, [0, 0.05, 0.05, 0.05], [0, 0.95, 1.95, 2.95])


class Model:
    """What every task knows: discounts, and per word its back-off weight, total and lower-order probability."""

    def __init__(self, counts: DataFrame, shards: int) -> None:
        self.low = np.uint64(2 * WORD_BITS - (shards.bit_length() - 1))
        self.discount = discounts(self._summed(counts, self._frequencies, (1, 8), 8)[0])
        total, held_back, follows = self._summed(counts, self._per_word, (3, VOCABULARY), VOCABULARY // 64)
        d = discounts(np.bincount(np.minimum(follows, 5).astype(np.int64), minlength=6)[:5])
        cut = d[np.minimum(follows, 3).astype(np.int64)]
        pairs = max(follows.sum(), 1)
        self.total = np.maximum(total, 1).astype(np.float32)
        self.backoff = np.where(total > 0, held_back / self.total, 1).astype(np.float32)
        self.word = ((follows - cut + max(cut.sum(), 1) / VOCABULARY) / pairs).astype(np.float32)

    def words_of(self, shard: int, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return gather((np.uint64(shard) << self.low) | pairs.astype(np.uint64))

    def _frequencies(self, shard: int, pairs: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.bincount(np.minimum(n, 7), minlength=8)[None, :]

    def _per_word(self, shard: int, pairs: np.ndarray, n: np.ndarray) -> np.ndarray:
        before, word = self.words_of(shard, pairs)
        count = lambda x, w=None: np.bincount(x, w, minlength=VOCABULARY)
        return np.stack([count(before, n), count(before, self.discount[np.minimum(n, 3)]), count(word)])

    @staticmethod
    def _summed(counts: DataFrame, measure, shape: tuple[int, int], width: int) -> np.ndarray:
        """Sum an array of ``shape`` that each shard gives, in parts of ``width`` columns."""
        def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for shard, pairs, n in zip(*(batch.column(c).to_pylist() for c in ("shard", "pairs", "n"))):
                    x = measure(shard, np.frombuffer(pairs, "<u4"), np.frombuffer(n, "<u4").astype(np.int64)).astype("<f8")
                    cut = [x[:, i:i + width].tobytes() for i in range(0, x.shape[1], width)]
                    yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(cut))), pa.array(cut, pa.binary())], names=["part", "x"])

        def add(table: pa.Table) -> pa.Table:
            total = sum(np.frombuffer(x, "<f8") for x in table.column("x").to_pylist())
            return pa.table({"part": table.column("part")[:1], "x": pa.array([total.tobytes()], pa.binary())})

        rows = counts.mapInArrow(parts, "part long, x binary").groupBy("part").applyInArrow(add, "part long, x binary").collect()
        out = np.zeros(shape)
        for r in rows:
            out[:, r["part"] * width:(r["part"] + 1) * width] = np.frombuffer(r["x"], "<f8").reshape(-1, width)
        return out

    def lift(self, shard: int, pairs: np.ndarray, n: np.ndarray) -> np.ndarray:
        """How much more likely, in logarithms, a counted pair is than its back-off."""
        before, word = self.words_of(shard, pairs)
        seen = (n - self.discount[np.minimum(n, 3)]) / self.total[before]
        lower = self.backoff[before] * self.word[word]
        return np.log((seen + lower) / lower).astype(np.float32)


def count_pairs(trusted: DataFrame, shards: int) -> DataFrame:
    """``shard, pairs, n``: counts of all word pairs of ``trusted`` (a column ``text``), one row per shard."""
    return (trusted.select("text").mapInArrow(_count(shards), "shard long, pairs binary, n binary")
            .groupBy("shard").applyInArrow(_merge, "shard long, pairs binary, n binary"))


def perplexities(texts: DataFrame, counts: DataFrame, shards: int) -> DataFrame:
    """``id, perplexity`` of every text in ``id, text`` with at least one word."""
    model = Model(counts, shards)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, batch in enumerate(slices(batches, "text", 8_000_000)):
            before, word, first = word_pairs(batch.column("text"))
            ids, n = batch.column("id").to_numpy(), np.diff(first)
            base = np.append(0, np.cumsum(np.log(model.backoff[before] * model.word[word].astype(np.float64))))
            doc = np.repeat(np.arange(len(ids)), n)
            known = model.backoff[before] < 1  # other words never begin a counted pair
            shard, rest = split_shards(encoded(before[known], word[known]), shards)
            doc = doc[known]
            order = np.argsort(shard, kind="stable")
            rest, doc = rest[order], doc[order]
            cut = np.searchsorted(shard[order], np.arange(shards + 1))
            key = (TaskContext.get().partitionId() << 32) + number
            asked = [(s, key, b"", np.bincount(doc[a:b], minlength=len(ids)).astype("<u4").tobytes(), rest[a:b].tobytes(), b"")
                     for s, (a, b) in enumerate(zip(cut[:-1], cut[1:])) if b > a]
            own = (-1 - key % shards, key, ids.astype("<i8").tobytes(), n.astype("<u4").tobytes(), b"", (base[first[1:]] - base[first[:-1]]).astype("<f8").tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*asked, own), (pa.int64(), pa.int64(), *[pa.binary()] * 4))],
                                             names=["shard", "batch", "ids", "n", "pairs", "scores"])

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row of scores, a number per document, for every question of a batch of documents."""
        held, keys, lifts = None, None, None
        for batch in batches:
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                ids, count, scores = row["ids"], row["n"], row["scores"]
                if row["batch"] is None:  # the counts of a shard come before the questions to it
                    pairs, n = np.frombuffer(row["pairs"], "<u4"), np.frombuffer(row["n"], "<u4").astype(np.int64)
                    held, keys, lifts = row["shard"], pairs, model.lift(row["shard"], pairs, n)
                    continue
                if row["shard"] >= 0:
                    if held != row["shard"] or not len(keys):
                        continue
                    pairs, n = np.frombuffer(row["pairs"], "<u4"), np.frombuffer(count, "<u4").astype(np.int64)
                    at = np.minimum(np.searchsorted(keys, pairs), len(keys) - 1)
                    found = np.where(keys[at] == pairs, lifts[at], 0)
                    scores, count = np.bincount(np.repeat(np.arange(len(n)), n), found, minlength=len(n)).astype("<f8").tobytes(), b""
                yield pa.RecordBatch.from_arrays([pa.array([row["batch"]]), *[pa.array([x], pa.binary()) for x in (ids, count, scores)]],
                                                 names=["batch", "ids", "n", "scores"])

    def add(table: pa.Table) -> pa.Table:
        """Sum the scores of a batch's documents."""
        ids, n = (b"".join(table.column(c).to_pylist()) for c in ("ids", "n"))  # only one row has them
        scores = sum(np.frombuffer(x, "<f8") for x in table.column("scores").to_pylist())
        return pa.table({"id": np.frombuffer(ids, "<i8"), "score": scores, "n": np.frombuffer(n, "<u4").astype(np.int64)})

    asked = texts.select("id", "text").mapInArrow(ask, "shard long, batch long, ids binary, n binary, pairs binary, scores binary")
    none = F.lit(None).cast("binary")
    both = counts.select("shard", F.lit(None).cast("long").alias("batch"), none.alias("ids"), "n", "pairs", none.alias("scores")).unionByName(asked)
    parts = (both.repartition(shards, "shard").sortWithinPartitions("shard", F.col("batch").isNotNull())
             .mapInArrow(answer, "batch long, ids binary, n binary, scores binary")
             .groupBy("batch").applyInArrow(add, "id long, score double, n long"))
    return (parts.groupBy("id").agg(F.sum("score").alias("score"), F.sum("n").alias("n")).where("n > 0")
            .select("id", F.exp(-F.col("score") / F.col("n")).alias("perplexity")))


def likely_rows(rows: DataFrame, chosen: DataFrame, bits: int = 22) -> DataFrame:
    """The rows of ``rows`` whose ``id`` is in ``chosen``, and some others.

    A bitmap of hashed ids, of ``2 ** bits`` bits whatever the input, drops most
    other rows where they lie, so that their texts are not shuffled.
    """
    place = F.pmod(F.xxhash64("id"), F.lit(1 << bits)) + 1
    bitmap = (chosen.groupBy(F.bitmap_bucket_number(place).alias("bucket"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bitmap")))
    bit = F.bitmap_bit_position(place).cast("int")
    byte = F.conv(F.hex(F.substr("bitmap", F.shiftright(bit, 3) + 1, F.lit(1))), 16, 10).cast("int")
    return (rows.withColumn("bucket", F.bitmap_bucket_number(place)).join(F.broadcast(bitmap), "bucket")
            .where(F.floor(byte / F.pow(F.lit(2), F.pmod(bit, F.lit(8)))) % 2 == 1).select(rows.columns))


def rows_of(rows: DataFrame, chosen: DataFrame, bits: int = 22) -> DataFrame:
    """The rows of ``rows`` whose ``id`` is in ``chosen``."""
    # an inner join, because Spark would move a semi join before the filter
    return likely_rows(rows, chosen, bits).join(chosen.select("id").distinct(), "id").select(rows.columns)


def classify(docs: DataFrame, trusted: DataFrame, quantile: float = 0.99, slack: float = 1.25, shard_docs: int = 100_000,
             id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``id, perplexity, threshold, accepted`` of every document.

    ``trusted`` has the ids of trusted documents, as ``id``.  Four fifths of them
    train the model; the rest give, for each language, the ``quantile`` of
    perplexity, and ``slack`` times that is the threshold.  A language without
    held-out documents takes the threshold of all.  Texts without words (null,
    empty) have no perplexity and are not accepted.  Without trusted documents
    every text with words is accepted.  Repeated rows of an id give one row.  There are
    64 shards, or more so that each stands for at most ``shard_docs`` documents: a
    batch of documents asks every shard once, so few large shards move the least.
    """
    spark = docs.sparkSession
    ship_package(spark)
    checkpoint_root(spark)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    chosen = trusted.select(F.col("id").cast("long").alias("id")).distinct().withColumn("held", F.pmod(F.xxhash64("id"), F.lit(5)) == 0)
    shards = 1 << max(6, (rows.count() // shard_docs).bit_length())
    counts = count_pairs(rows_of(rows, chosen.where("not held")), shards).checkpoint()
    scored = (rows.select("id", "lang").dropDuplicates(["id"])
              .join(perplexities(rows, counts, shards), "id", "left").checkpoint())
    held = scored.join(chosen.where("held"), "id", "left_semi").where("perplexity is not null")
    level = F.percentile_approx("perplexity", quantile, 10_000) * slack
    by_lang = held.groupBy("lang").agg(level.alias("own"))
    overall = held.agg(level).head()[0]
    threshold = F.coalesce("own", F.lit(overall).cast("double"), F.lit(float("inf")))
    return (scored.alias("s").join(by_lang.alias("l"), F.col("s.lang").eqNullSafe(F.col("l.lang")), "left")
            .select("id", "perplexity", threshold.alias("threshold"),
                    F.coalesce(F.col("perplexity") <= threshold, F.lit(False)).alias("accepted")))
