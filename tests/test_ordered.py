"""Skew-safe ordered operators agree with their plain window equivalents."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tessera.operators.ordered import lag_by_slices, positions, top_k_per_group


def _rows(n=400, seed=7):
    rnd = random.Random(seed)
    # one hot key holds most rows
    return [(("hot" if rnd.random() < 0.6 else f"k{rnd.randint(0, 9)}"), seq, f"v{rnd.randint(0, 3)}")
            for seq in rnd.sample(range(10_000), n)]


def test_lag_by_slices_matches_window(spark):
    df = spark.createDataFrame(_rows(), "k string, seq long, v string")
    want = df.withColumn("p", F.lag("v").over(Window.partitionBy("k").orderBy("seq")))
    got = lag_by_slices(df, ["k"], "seq", "v", "p", slice_width=37)
    assert sorted(map(tuple, got.select("k", "seq", "v", "p").collect())) == \
        sorted(map(tuple, want.select("k", "seq", "v", "p").collect()))


def test_positions_match_row_number(spark):
    df = spark.createDataFrame(_rows(), "k string, seq long, v string").repartition(5)
    want = df.withColumn("pos", F.row_number().over(Window.partitionBy("k").orderBy("seq")) - 1)
    got = positions(df, "k", ["seq"])
    assert sorted(map(tuple, got.select("k", "seq", "pos").collect())) == \
        sorted(map(tuple, want.select("k", "seq", "pos").collect()))
    whole = positions(df, None, ["seq"])
    assert sorted(r.pos for r in whole.collect()) == list(range(df.count()))


def test_salted_top_k_is_exact(spark):
    df = spark.createDataFrame(_rows(), "k string, seq long, v string")
    order = [F.desc("v"), F.asc("seq")]
    want = top_k_per_group(df, "k", order, 5)
    got = top_k_per_group(df, "k", order, 5, salt_col="seq", salt_buckets=7)
    cols = ["k", "rank", "seq", "v"]
    assert sorted(map(tuple, got.select(cols).collect())) == sorted(map(tuple, want.select(cols).collect()))


@pytest.mark.parametrize("partitions,adaptive", [(8, "true"), (64, "true"), (64, "false")])
def test_positions_of_many_wide_rows(spark, partitions, adaptive):
    keys = {"spark.sql.shuffle.partitions": str(partitions), "spark.sql.adaptive.enabled": adaptive}
    before = {k: spark.conf.get(k) for k in keys}
    try:
        for k, v in keys.items():
            spark.conf.set(k, v)
        rows = spark.range(300_000).selectExpr("id", "repeat(sha2(cast(id as string), 256), 2) as wide")
        got = positions(rows, None, "id").selectExpr("count(*)", "count_if(pos = id)").head()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert tuple(got) == (300_000, 300_000)
