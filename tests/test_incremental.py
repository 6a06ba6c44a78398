"""Jobs that take their input in parts: order, repeats and stops in between do not change the result."""

import datetime as dt
import os

from pyspark.sql import functions as F

from tessera.operators import documents as D
from tessera.operators import keyed as K
from tessera.plans import event_jobs, keyed_jobs, text_jobs
from tessera.sources.cell_store import batch_report, put_batch, stored_cells
from tessera.streaming import polls
from tessera.streaming.message_log import MessageLog
from tests.oracle import data_root

PUTS = "seq bigint, row_key string, family string, qualifier string, value string"


def at(seconds, micros=0):
    return dt.datetime(2026, 3, 1, 12, 0, seconds, micros)


def test_put_batches_keep_newer_values_and_apply_once(spark, scratch):
    first = spark.createDataFrame([(5, "k", "cf1", "a", "new"), (2, "k", "cf1", "b", "old")], PUTS)
    second = spark.createDataFrame([(1, "k", "cf1", "a", "late"), (6, "k", "cf1", "b", "newer"),
                                    (7, "K", "cf1", "a", "other")], PUTS)
    for batch_id, puts in [(1, first), (2, second), (2, second), (1, first)]:
        put_batch(puts, scratch, batch_id)
    assert {(r.row_key, r.qualifier): r.value for r in stored_cells(spark, scratch).collect()} == {
        ("k", "a"): "new", ("k", "b"): "newer", ("K", "a"): "other"}
    assert [tuple(r) for r in batch_report(spark, scratch).orderBy("batch_id").collect()] == [
        (1, 2, 2, 0, 0, 2), (2, 3, 1, 1, 1, 3)]


def test_put_batches_end_in_the_compacted_store(spark, scratch):
    root = data_root("sf0.001")
    keyed_jobs.keyed_put_batches_job(spark, root, out=scratch)
    want = K.compact(spark.read.parquet(f"{root}/cell_puts.parquet")).drop("n_versions")
    got = stored_cells(spark, f"{scratch}/cells")
    assert got.count() == want.count() and got.exceptAll(want).isEmpty()


def test_ranges_meet_rows_without_nested_loop(spark):
    rows = spark.range(0, 3000).select(F.format_string("k%04d", "id").alias("row_key"), F.array(F.lit("cf1")).alias("families"),
                                       F.lit("v").alias("value"))
    ranges = spark.createDataFrame(
        [(1, None, None, None), (2, "k0010", "k0020", "cf1"), (3, "k0015", "k0018", None), (4, "k0020", "k0010", None),
         (5, "k0010", "k0010", None), (6, "k2990x", None, None), (7, None, "k0003", "cf2"), (8, "z", None, None)],
        "scan_id int, start_key string, stop_key string, family string")
    found = K.scan_ranges(rows, ranges, block=7)
    plan = found._jdf.queryExecution().toString()
    assert "NestedLoop" not in plan and "CartesianProduct" not in plan
    sizes = {r.scan_id: (r.n, r.lo, r.hi) for r in found.groupBy("scan_id").agg(
        F.count("*").alias("n"), F.min(F.struct("pos", "row_key")).alias("lo"), F.max(F.struct("pos", "row_key")).alias("hi")).collect()}
    assert sizes == {1: (3000, (0, "k0000"), (2999, "k2999")), 2: (10, (0, "k0010"), (9, "k0019")),
                     3: (3, (0, "k0015"), (2, "k0017")), 6: (9, (0, "k2991"), (8, "k2999"))}


def test_single_page_equals_its_place_in_the_scan(spark):
    rows = spark.range(0, 25).select(F.format_string("k%02d", "id").alias("row_key"), F.lit("v").alias("value"))
    pages = K.scan_pages(rows, 10).where("page = 1").orderBy("pos").collect()
    assert [r.row_key for r in pages] == [r.row_key for r in K.scan_page(rows, pages[0].row_key, 10).collect()]


def test_polls_count_changed_files_again_but_no_version_twice(spark, scratch):
    schema = "file_path string, file_mtime timestamp, line_no bigint, line string"
    early = [("a", at(1, 5), 0, "One two"), ("a", at(1, 9), 0, "one two"), ("a", at(1, 9), 1, "two"), ("b", at(2), 0, "ONE")]
    late = [("a", at(7), 0, "one"), ("c", at(7), 0, "...")]
    assert polls.poll_word_counts(spark.createDataFrame(early, schema), scratch)
    assert not polls.poll_word_counts(spark.createDataFrame(early, schema), scratch)
    assert polls.poll_word_counts(spark.createDataFrame(early + late, schema), scratch)
    got = [tuple(r) for r in polls.polled_totals(spark, scratch).orderBy("poll_ts", "word").collect()]
    assert got == [(at(2), "one", 2, 2), (at(2), "two", 2, 2), (at(7), "one", 1, 3)]


def test_interrupted_poll_is_finished_from_its_record(spark, scratch, monkeypatch):
    schema = "file_path string, file_mtime timestamp, line_no bigint, line string"
    lines = spark.createDataFrame([("a", at(1), 0, "one")], schema)
    with monkeypatch.context() as m:
        m.setattr(polls, "_count", lambda *args: None)  # stops after the versions were recorded
        polls.poll_word_counts(lines, scratch)
    polls.poll_word_counts(lines, scratch)
    assert [tuple(r) for r in polls.polled_totals(spark, scratch).collect()] == [(at(1), "one", 1, 1)]


def test_poll_takes_more_tasks_for_more_lines(spark, scratch, monkeypatch):
    counted, write = [], polls.write_batch
    monkeypatch.setattr(polls, "ROWS_PER_TASK", 2)
    monkeypatch.setattr(polls, "write_batch", lambda rows, *args: (counted.append(rows), write(rows, *args)))
    polls.poll_word_counts(spark.createDataFrame([("a", at(1), i, "one") for i in range(100)],
                                                 "file_path string, file_mtime timestamp, line_no bigint, line string"), scratch)
    assert "line_no#" in (plan := counted[-1]._jdf.queryExecution().optimizedPlan().toString()) and "], 50" in plan
    assert [tuple(r) for r in polls.polled_totals(spark, scratch).collect()] == [(at(1), "one", 100, 100)]


def test_stored_day_counts_once_however_often_it_is_added(spark, scratch):
    day = lambda n: spark.createDataFrame([(n, dt.datetime(2026, 3, n, 23, 59), 1, None), (n, dt.datetime(2026, 3, n, 23, 59), 1, None),
                                           (n, None, 1, "x")], "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string")
    for n in (1, 2, 2, 1):
        event_jobs.add_days(day(n), scratch)
    got = {r.day.isoformat(): r.n_events for r in event_jobs.activity(
        spark.read.schema(event_jobs.DAILY_SCHEMA).parquet(scratch)).collect()}
    assert len(got) == 31 and got["2026-03-01"] == 1 and got["2026-03-02"] == got["2026-03-30"] == 2 and got["2026-03-31"] == 1


def test_bulk_requests_replace_documents_that_are_stored_already(spark):
    subs = spark.createDataFrame([(1, "007", "x", "{}"), (2, "007", "x", "{}"), (3, "007", None, "{}"), (4, "007", "y", "{")],
                                 "seq bigint, index_name string, doc_id string, body string")
    parsed = D.parse_submissions(subs)
    none = parsed.select(*D.DOC_COLUMNS).limit(0)
    report = lambda before: [tuple(r) for r in D.bulk_report(parsed, before, 2).orderBy("request_no").collect()]
    assert report(none) == [("007", 0, 2, 0, 1, 1, True, 1), ("007", 1, 2, 1, 1, 0, False, 2)]
    stored = parsed.where("seq = 1").select(*D.DOC_COLUMNS)
    assert report(stored) == [("007", 0, 2, 0, 0, 2, True, 1), ("007", 1, 2, 1, 1, 0, False, 2)]


def test_earlier_copy_in_a_later_batch_moves_first_arrival_back(spark, scratch):
    log = MessageLog(scratch)
    schema = "msg_id bigint, source string, event_ts timestamp, value string, arrival_ts timestamp"
    log.process(spark.createDataFrame([(1, "s", None, "v", at(9))], schema), 0)
    log.process(spark.createDataFrame([(1, "s", None, "v", at(3))], schema), 1)
    assert [tuple(r) for r in log.table(spark).collect()] == [(1, "s", None, "v", at(3), 2)]


def test_mirrored_files_share_few_folders(spark, scratch, monkeypatch):
    monkeypatch.setattr(text_jobs, "MIRROR_FOLDERS", 2)
    at = lambda day: dt.datetime(2026, 3, day)
    rows = [(f"f{i}", at(1), 0, "a") for i in range(20)] + [("f0", at(2), 0, "a"), ("f0", at(2), 1, "a")]
    spark.createDataFrame(rows, "file_path string, file_mtime timestamp, line_no long, line string").write.parquet(f"{scratch}/text_lines.parquet")
    back = text_jobs.text_append_roundtrip_job(spark, scratch, out=f"{scratch}/out").collect()
    assert {r.file_path: r.n for r in back} == {f"f{i}": 1 for i in range(20)} | {"f0": 2}
    assert len([f for f in os.listdir(f"{scratch}/out/mirror") if not f.startswith((".", "_"))]) == 2
