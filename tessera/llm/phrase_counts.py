"""Collocations from weighted acyclic automata of word paths.

Every word of a text starts a path of up to four words that ends with its piece of
text.  A task sorts the paths of its documents and turns them into an automaton, arc by
arc; an arc carries the number of paths that end there.  The automata are cut into
prefix ranges, and those of one range are united by summing equal paths.  A phrase then
occurs as often as the weights below its prefix add up to.  Whatever a candidate can be
cut into occurs at least as often as the candidate, so all parts are among the counted
phrases and are looked up there.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.arrays import slices, utf8, whole_groups
from tessera.session import checkpoint_root, ship_package

ENDS = np.isin(np.arange(256), [*b".,;:!?", *range(10, 14)])
GAPS = ENDS | np.isin(np.arange(256), [9, 32])
LENGTH = 4
AUTOMATON = "part int, lang string, first string, labels binary, depths binary, weights binary"
COUNTS = "lang string, words int, phrase string, n long"


def strings(data: np.ndarray, gaps: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """The words of ``data``, which lie between ``gaps``, as one column."""
    offsets = np.append(0, np.cumsum(lengths)).astype(np.int64)
    return pa.LargeStringArray.from_buffers(len(lengths), pa.py_buffer(offsets), pa.py_buffer(data[~gaps].tobytes()))


def ranked(words: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Each word's place, from 1, among the distinct words in byte order, and those words; place 0 is empty."""
    coded = words.dictionary_encode()
    order = pc.array_sort_indices(coded.dictionary).to_numpy()
    place = np.empty(len(order), np.int32)
    place[order] = np.arange(1, len(order) + 1)
    known = coded.dictionary.take(pa.array(order))
    return place[coded.indices.to_numpy()] if len(words) else np.zeros(0, np.int32), pa.concat_arrays([pa.array([""], known.type), known])


def text_paths(texts: pa.Array, langs: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """The language of a text and up to four words, from every word on, as places in the distinct words; and those words."""
    data, offsets = utf8(texts)
    data = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
    gap, edge = GAPS[data], np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(~gap & (np.append(True, gap)[:-1] | edge[:-1]))
    ends = np.flatnonzero(~gap & (np.append(gap, True)[1:] | edge[1:])) + 1
    place, known = ranked(pa.concat_arrays([strings(data, gap, ends - starts), langs.cast(pa.large_string())]))
    text = np.searchsorted(offsets, starts, side="right") - 1
    piece = np.searchsorted(np.flatnonzero(ENDS[data]), starts)
    paths = np.zeros((len(starts), LENGTH + 1), np.int32)
    paths[:, 0], paths[:, 1] = place[len(starts):][text], place[:len(starts)]
    for i in range(1, min(LENGTH, len(starts))):
        same = (piece[i:] == piece[:-i]) & (text[i:] == text[:-i])
        paths[:-i, i + 1] = np.where(same, paths[i:, 1], 0)
    return paths, known


def joined(known: pa.Array, places: np.ndarray, last: str = "") -> pa.Array:
    """The words in each row of ``places``, with spaces between them."""
    words = [known.take(pa.array(column)) for column in places.T]
    text = pc.binary_join_element_wise(*words, pa.scalar(" ", pa.large_string()))
    return text if not last else pc.binary_join_element_wise(text, pa.scalar("", pa.large_string()), pa.scalar(last, pa.large_string()))


def row_keys(paths: np.ndarray) -> np.ndarray:
    """A number for every row of ``paths``: equal for equal rows, and in the same order."""
    bits = int(paths.max(initial=1)).bit_length()
    keys, used = paths[:, 0].astype(np.int64), bits
    for column in paths.T[1:]:
        if used + bits > 63:  # numbers up to the count of rows take their place
            order = np.argsort(keys)
            rises = np.append(0, np.diff(keys[order]) > 0)
            keys[order] = np.cumsum(rises)
            used = len(keys).bit_length()
        keys, used = (keys << bits) | column, used + bits
    return keys


def united(paths: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct rows of ``paths`` in order, with the sums of their weights."""
    keys = row_keys(paths)
    order = np.argsort(keys)
    heads = np.flatnonzero(np.diff(keys[order], prepend=-1))
    return paths[order[heads]], np.add.reduceat(weights[order], heads) if len(heads) else weights


def changes(paths: np.ndarray) -> np.ndarray:
    """Where sorted paths leave the one before: entry ``i, k`` tells whether the first ``k + 1`` places differ."""
    new = np.ones(paths.shape, bool)
    if len(paths):
        new[1:] = np.logical_or.accumulate(paths[1:] != paths[:-1], axis=1)
    return new


def automata(paths: np.ndarray, weights: np.ndarray, known: pa.Array, parts: np.ndarray) -> pa.RecordBatch:
    """One automaton for every part, language and first word, from sorted ``paths`` (language, then words).

    Arcs come in depth-first order, each as its word, its depth and the weight of
    the path that ends with it.
    """
    new = changes(paths)
    heads = np.flatnonzero(new[:, 1] | np.append(True, parts[1:] != parts[:-1])) if len(paths) else np.zeros(0, np.int64)
    new[heads] = True
    new = new[:, 1:] & (paths[:, 1:] > 0)
    row, depth = np.nonzero(new)
    last = np.append(row[1:] != row[:-1], True) if len(row) else row.astype(bool)
    data, offsets = utf8(joined(known, paths[row, depth + 1][:, None], last=" "))
    cut = np.append(np.searchsorted(row, heads), len(row))
    packed = lambda x, width, at=cut: pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(heads), [None, pa.py_buffer((at * width).astype(np.int64)), pa.py_buffer(x.tobytes())]).cast(pa.binary())
    return pa.RecordBatch.from_arrays(
        [pa.array(parts[heads].astype(np.int32)), *[known.take(pa.array(paths[heads, i])).cast(pa.string()) for i in (0, 1)],
         packed(data, 1, offsets[cut]), packed(depth.astype(np.uint8), 1), packed(np.where(last, weights[row], 0).astype("<i8"), 8)],
        names=[c.split()[0] for c in AUTOMATON.split(", ")])


def part_of(paths: np.ndarray, known: pa.Array, cuts: list[tuple[str, ...]]) -> np.ndarray:
    """The prefix range of each of the sorted ``paths``: how many of the sorted ``cuts`` are not after it."""
    def place(word: str) -> int:
        at = bisect.bisect_left(range(len(known)), word, key=lambda i: known[i].as_py())
        return 2 * at - (at == len(known) or known[at].as_py() != word)  # odd: between two known words

    starts = [bisect.bisect_left(range(len(paths)), [place(w) for w in c], key=lambda i: (2 * paths[i]).tolist()) for c in cuts]
    return np.searchsorted(np.array(starts, np.int64), np.arange(len(paths)), side="right")


def arcs_to_paths(table: pa.Table) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """The weighted paths of all automata in ``table``, and the distinct words that they refer to."""
    column = lambda name: table.column(name).combine_chunks()
    (data, _), (depth, at), (weights, _) = (utf8(column(name)) for name in ("labels", "depths", "weights"))
    gap = data == 32
    lengths = np.diff(np.flatnonzero(gap), prepend=-1) - 1
    place, known = ranked(pa.concat_arrays([strings(data, gap, lengths), column("lang").cast(pa.large_string())]))
    arc = np.arange(len(depth))
    paths = np.zeros((len(depth), LENGTH + 1), np.int32)
    paths[:, 0] = np.repeat(place[len(depth):], np.diff(at))
    for k in range(LENGTH):
        latest = np.maximum.accumulate(np.where(depth == k, arc, 0))
        paths[:, k + 1] = np.where(depth >= k, place[latest], 0)
    weights = weights.view("<i8")
    return paths[weights > 0], weights[weights > 0], known


def prefix_sums(paths: np.ndarray, weights: np.ndarray, known: pa.Array, least: int, split: pa.Array) -> Iterator[pa.RecordBatch]:
    """Occurrences of all phrases with at least ``least`` of them, and of all words of a language as its empty phrase.

    Where a range ends inside the paths of a word (``split`` has language and
    word), the phrases at the border may go on in the next range, so they come
    however rare they are.
    """
    new = changes(paths)
    names = [c.split()[0] for c in COUNTS.split(", ")]
    word_heads = np.flatnonzero(new[:, 1])
    firsts = joined(known, paths[word_heads, :2]).cast(pa.string())
    border = word_heads[pc.is_in(firsts, value_set=split).to_numpy(zero_copy_only=False)]
    border = np.append(border, np.append(word_heads, len(paths))[np.searchsorted(word_heads, border, side="right")] - 1)
    for k in range(LENGTH + 1):
        heads = np.flatnonzero(new[:, k])
        n = np.add.reduceat(weights, heads)
        keep = n >= (least if k else 0)
        keep[np.searchsorted(heads, border, side="right") - 1] = True
        keep &= (paths[heads, k] > 0)
        rows = heads[keep]
        phrase = joined(known, paths[rows, 1:k + 1]).cast(pa.string()) if k else pa.array([""] * len(rows), pa.string())
        yield pa.RecordBatch.from_arrays([known.take(pa.array(paths[rows, 0])).cast(pa.string()), pa.array(np.full(len(rows), k, np.int32)),
                                          phrase, pa.array(n[keep])], names=names)


def choose_cuts(docs: DataFrame, parts: int, per_part: int = 200, per_text: int = 32) -> list[tuple[str, ...]]:
    """Paths that cut those of all documents into about equal ranges, from a sample of ``parts * per_part`` paths.

    The sample only balances the ranges; no count depends on it.
    """
    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        random = np.random.default_rng(7)
        for batch in slices(batches, "text"):
            paths, known = text_paths(batch.column("text"), batch.column("lang"))
            some = random.integers(0, len(paths), min(len(paths), per_text * batch.num_rows))
            share = np.full(len(some), len(paths) / max(len(some), 1))
            yield pa.RecordBatch.from_arrays([pa.array(share), *[known.take(pa.array(paths[some, i])).cast(pa.string()) for i in range(LENGTH + 1)]],
                                             names=["share", *"abcde"])

    wanted, n = parts * per_part / per_text, docs.count()
    some = docs.sample(fraction=min(1.0, wanted / max(n, 1)), seed=7)
    drawn = sorted(tuple(r) for r in some.mapInArrow(draw, "share double, a string, b string, c string, d string, e string")
                   .select(*"abcde", "share").collect())
    ends = np.cumsum([r[-1] for r in drawn])
    return sorted({drawn[np.searchsorted(ends, ends[-1] * i / parts)][:-1] for i in range(1, parts)}) if drawn else []


def count_phrases(docs: DataFrame, least: int, parts: int) -> DataFrame:
    """``lang, words, phrase, n`` of all phrases of one to four words with at least ``least`` occurrences.

    ``words = 0`` gives all word occurrences of a language.
    """
    cuts = choose_cuts(docs, parts)
    split = pa.array(sorted({f"{lang} {first}" for lang, first, *_ in cuts}), pa.string())

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 6_000_000):
            paths, known = text_paths(batch.column("text"), batch.column("lang"))
            if len(paths):
                paths, weights = united(paths, np.ones(len(paths), np.int64))
                yield automata(paths, weights, known, part_of(paths, known, cuts))

    def unite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "group", most=12_000_000):
            paths, weights, known = arcs_to_paths(table)
            yield from prefix_sums(*united(paths, weights), known, least, split)

    group = F.xxhash64("part", "lang", "first").alias("group")
    ranges = (docs.mapInArrow(build, AUTOMATON).select(group, "*").repartitionById(len(cuts) + 1, "part").sortWithinPartitions("group"))
    return (ranges.mapInArrow(unite, COUNTS).groupBy("lang", "words", "phrase").agg(F.sum("n").alias("n"))
            .where((F.col("n") >= least) | (F.col("words") == 0)))


def part_words(phrase: Column, start: int | Column, n: int | Column) -> Column:
    return F.array_join(F.slice(F.split(phrase, " "), start, n), " ")


def collocations(docs: DataFrame, least: int = 30, top: int = 2000, covered: int = 80, parts: int | None = None,
                 text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The ``top`` phrases of each language whose words occur together more often than apart.

    Texts are lower-cased (A-Z) and cut into pieces at ``.,;:!?`` and line ends; a
    phrase is two to four neighbouring words of a piece that occur together ``a >=
    least`` times.  Cut into two parts that occur ``l`` and ``r`` times, it scores
    ``floor(2000000 * a / (l + r))``; the cut with the lowest score counts.  A phrase
    inside a longer one with at least ``covered`` percent of its occurrences is left
    out.  Returns ``lang, rank, phrase, a, l, r, n, score``, where ``n`` counts all
    words of the language.

    A null text is empty and a null language is ``und``.  Repeated rows count as often
    as they come, ties go by ``a`` and then by the phrase's bytes, and an empty table
    gives no rows.  There are ``parts`` prefix ranges, as many as shuffle partitions
    unless given.  A task holds tables of about 100 bytes per word of its longest text.
    """
    spark = docs.sparkSession
    ship_package(spark)
    checkpoint_root(spark)
    rows = docs.select(F.coalesce(F.col(text_col), F.lit("")).alias("text"), F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"))
    counts = count_phrases(rows, least, parts or int(spark.conf.get("spark.sql.shuffle.partitions"))).checkpoint()
    phrases = counts.where("words > 1")
    part = counts.where("words > 0").select("lang", F.col("phrase").alias("part"), F.col("n").alias("part_n"))

    cuts = phrases.select("lang", "phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    halves = (cuts.withColumn("part", part_words(F.col("phrase"), 1, F.col("k"))).join(part, ["lang", "part"]).withColumnRenamed("part_n", "l")
              .withColumn("part", part_words(F.col("phrase"), F.col("k") + 1, F.lit(LENGTH))).join(part, ["lang", "part"]).withColumnRenamed("part_n", "r"))
    score = F.expr("cast(a as decimal(20, 0)) * 2000000 div (l + r)")
    lowest = (halves.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
              .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))

    spans = [(words, start, n) for words in range(3, LENGTH + 1) for n in range(2, words) for start in range(1, words - n + 2)]
    inner = F.filter(F.array(*[F.when(F.col("words") == words, part_words(F.col("phrase"), start, n)) for words, start, n in spans]),
                     lambda p: p.isNotNull())
    longer = (phrases.where("words > 2").select("lang", F.explode(inner).alias("phrase"), "n")
              .groupBy("lang", "phrase").agg(F.max("n").alias("longer")))
    kept = lowest.join(longer, ["lang", "phrase"], "left").where(F.expr(f"longer is null or 100 * longer < {covered} * a"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    totals = counts.where("words = 0").select("lang", "n")
    return (kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).join(totals, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
