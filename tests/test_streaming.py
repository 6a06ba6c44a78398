"""Stream jobs on replayed files: exact counts, and restarts that lose and repeat nothing."""

import datetime as dt
import os
import random

import pyspark.sql.functions as F
import pytest
from tessera.plans.stream_jobs import rolling_word_count_job
from tessera.streaming import files
from tessera.streaming.files import (batch_word_counts, expand_ranges, land_changed_versions, manifest_versions,
                                     poll_folder, rolling_ranges)
from tessera.streaming.message_log import run_available
from tessera.streaming.sinks import read_batches
from tessera.streaming.sources import FEED_SCHEMA, replay_in_order, text_stream
from tessera.functions.text import word_tokens

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def _feed_rows(seconds=60, start=T0, msg0=0):
    # a steady line once a second, as a socket feeder would send it (made up for this test)
    return [(msg0 + i, "feeder", start + dt.timedelta(seconds=i), start + dt.timedelta(seconds=i), "巴拉 巴拉 巴拉")
            for i in range(seconds)]


def _write(spark, rows, folder, name):
    spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, name))


def test_rolling_counts_count_changed_files_again(spark, scratch):
    t0, t1 = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2)
    store = spark.createDataFrame([("w.xml", t0, 0, "<a>A b</a>")],
                                  "file_path string, file_mtime timestamp, line_no long, line string")
    landing, manifest = os.path.join(scratch, "landing"), os.path.join(scratch, "manifest")
    land_changed_versions(spark, store, landing, manifest, poll_id=0)
    ck = os.path.join(scratch, "ck")
    counts_path = os.path.join(scratch, "counts")

    def run():
        toks = text_stream(spark, landing).select(F.explode(word_tokens("value")).alias("word"))
        run_available(batch_word_counts(toks, counts_path, ck + "_counts"))

    run()
    ranges = rolling_ranges(spark, counts_path)
    assert sorted(map(tuple, expand_ranges(ranges).collect())) == [("a", 1), ("a", 2), ("a", 3), ("b", 1)]
    rewritten = store.union(spark.createDataFrame([("w.xml", t1, 0, "<a>A b</a>")], store.schema))
    land_changed_versions(spark, rewritten, landing, manifest, poll_id=1)
    land_changed_versions(spark, rewritten, landing, manifest, poll_id=1)  # a replayed poll does nothing
    run()
    ranges = rolling_ranges(spark, counts_path)
    assert sorted(map(tuple, expand_ranges(ranges).collect())) == \
        [("a", n) for n in range(1, 7)] + [("b", 1), ("b", 2)]
    versions = {r.version: r.is_new for r in manifest_versions(spark, manifest).collect()}
    assert versions == {1: True, 2: False}


def test_versions_of_one_poll_share_their_files(spark, scratch, monkeypatch):
    """Landing many versions takes no folder for each, and a poll stopped before its manifest lands nothing twice."""
    schema = "file_path string, file_mtime timestamp, line_no long, line string"
    rows = [(f"f{i}.txt", dt.datetime(2026, 1, 1), n, f"{i}-{n}") for i in range(60) for n in range(2)]  # made-up files
    landing, manifest = os.path.join(scratch, "landing"), os.path.join(scratch, "manifest")

    def stop(spark, path, poll, commit=files.commit):
        if path == manifest:
            raise InterruptedError
        commit(spark, path, poll)

    with monkeypatch.context() as m:
        m.setattr(files, "commit", stop)
        with pytest.raises(InterruptedError):
            land_changed_versions(spark, spark.createDataFrame(rows[:100], schema), landing, manifest, 0)
    store = spark.createDataFrame(rows, schema)
    assert land_changed_versions(spark, store, landing, manifest, 0).count() == 50
    assert land_changed_versions(spark, store, landing, manifest, 1).count() == 10
    landed = spark.read.option("recursiveFileLookup", "true").text(landing)
    assert sorted(r.value for r in landed.collect()) == sorted(r[3] for r in rows)
    assert len(landed.inputFiles()) <= 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_rolling_counts_read_few_files(spark, scratch):
    root, out = os.path.join(scratch, "tables"), os.path.join(scratch, "out")
    rows = [(f"f{i}.txt", T0, 0, "a b") for i in range(100)]  # made-up files
    spark.createDataFrame(rows, "file_path string, file_mtime timestamp, line_no long, line string").write.parquet(f"{root}/text_lines.parquet")
    assert rolling_word_count_job(spark, root, out).groupBy("word").agg(F.count("n"), F.max("n")).orderBy("word").collect() == [("a", 100, 100), ("b", 100, 100)]
    landed = spark.read.option("recursiveFileLookup", "true").text(f"{out}/landing").inputFiles()
    assert len(landed) <= 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_poll_folder_lands_new_and_modified_files(spark, scratch):
    watched = os.path.join(scratch, "watched")
    os.makedirs(watched)
    path = os.path.join(watched, "w.xml")
    with open(path, "w", encoding="utf-8") as f:
        f.write("<a>A b</a>\n")
    landing, manifest = os.path.join(scratch, "landing"), os.path.join(scratch, "manifest")
    assert poll_folder(spark, watched, landing, manifest, poll_id=0).count() == 1
    assert poll_folder(spark, watched, landing, manifest, poll_id=1).count() == 0  # unchanged
    with open(path, "w", encoding="utf-8") as f:
        f.write("<a>A b</a>\n")
    os.utime(path, (os.path.getmtime(path) + 5, os.path.getmtime(path) + 5))
    assert poll_folder(spark, watched, landing, manifest, poll_id=2).count() == 1
    toks = text_stream(spark, landing).select(F.explode(word_tokens("value")).alias("word"))
    counts_path = os.path.join(scratch, "counts")
    run_available(batch_word_counts(toks, counts_path, os.path.join(scratch, "ck_counts")))
    ranges = rolling_ranges(spark, counts_path)
    assert sorted(map(tuple, expand_ranges(ranges).collect())) == \
        [("a", n) for n in range(1, 7)] + [("b", 1), ("b", 2)]


def test_replay_in_order_feeds_slices_oldest_first(spark, scratch):
    times = [T0 + dt.timedelta(minutes=m) for m in (125, 5, 65, 7, 130, 70)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(times)], "msg_id long, arrival_ts timestamp")
    glob = replay_in_order(df, "arrival_ts", os.path.join(scratch, "replay"), slice_seconds=3600)
    seen = []

    def record(batch, batch_id):
        seen.append(sorted(r.msg_id for r in batch.collect()))

    stream = spark.readStream.schema("msg_id long, arrival_ts timestamp").option("maxFilesPerTrigger", 1).parquet(glob)
    run_available(stream.writeStream.foreachBatch(record).option("checkpointLocation", os.path.join(scratch, "ck"))
                  .trigger(availableNow=True).start())
    assert seen == [[1, 3], [2, 5], [0, 4]]
