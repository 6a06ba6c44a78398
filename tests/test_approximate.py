"""Approximate jobs stay within their stated error bounds of the exact answers."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tessera.functions.text import line_length
from tessera.operators import corpus as C
from tessera.plans import text_jobs
from tessera.sources.tables import read_table
from tessera.streaming.heavy_hitters import FrequentItems
from tests.oracle import data_root

SF = "sf0.01"


@pytest.fixture(scope="module")
def root():
    return data_root(SF)


def test_vocabulary_size(spark, root):
    got = text_jobs.approx_vocabulary_size(spark, root).first()
    exact = C.word_count(C.current_corpus(read_table(spark, root, "text_lines")))
    assert got.n_tokens == exact.agg(F.sum("n")).first()[0]
    assert abs(got.distinct_words - exact.count()) <= 0.02 * exact.count()


def test_heavy_hitters(spark, root):
    exact = {r.word: r.n for r in C.word_count(C.current_corpus(read_table(spark, root, "text_lines"))).collect()}
    total = sum(exact.values())
    got = {r.word: r.n for r in text_jobs.approx_top_words(spark, root).collect()}
    assert {w for w, n in exact.items() if n >= 0.001 * total} <= set(got)
    assert all(exact[w] >= 0.0009 * total and abs(n - exact[w]) <= 0.01 * exact[w] for w, n in got.items())


def _rank_ok(values, v, q, tol):
    values = sorted(values)
    n = len(values)
    ranks = [i for i, x in enumerate(values) if x == v]
    return any(abs(i + 1 - q * n) <= tol * n + 1 for i in ranks)


def test_line_length_quantiles(spark, root):
    lens = [r.n for r in C.current_corpus(read_table(spark, root, "text_lines"))
            .select(line_length("line").alias("n")).collect()]
    got = text_jobs.approx_line_length_quantiles(spark, root).first()
    assert got.n_lines == len(lens) and got.max_len == max(lens)
    for q, v in ((0.5, got.p50), (0.9, got.p90), (0.99, got.p99)):
        assert _rank_ok(lens, v, q, 0.005)


def test_frequent_items_stay_within_their_bounds(spark, scratch):
    draw, exact, items = random.Random(6), Counter(), FrequentItems(scratch, size=40)
    for batch in range(4):
        counts = Counter(f"i{min(int(draw.paretovariate(0.7)), 3000)}" for _ in range(5000))
        exact += counts
        rows = spark.createDataFrame(list(counts.items()), "item string, n long")
        items.add(rows, batch)
        items.add(rows, batch)  # a batch that comes again counts once
    total = sum(exact.values())
    kept = {r["item"]: r["n"] for r in items._latest(spark, items.counters, "item string, n long").collect()}
    state = items._latest(spark, items.totals, "total long, taken_off long").head()
    assert len(kept) <= 40 and state["total"] == total and state["taken_off"] <= total / 41
    assert all(exact[i] - state["taken_off"] <= kept.get(i, 0) <= exact[i] for i in exact)
    found = {r["item"] for r in items.frequent(spark, 0.05).collect()}
    assert {i for i, n in exact.items() if n >= 0.05 * total} <= found
