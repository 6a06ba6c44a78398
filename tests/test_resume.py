"""Jobs that run twice into one output folder, with new input in between."""

import datetime as dt

from tessera.operators.graph import EDGE_SCHEMA, NODE_SCHEMA, Graph
from tessera.plans import document_jobs, stream_jobs

T0 = dt.datetime(2026, 3, 2, 10, tzinfo=dt.timezone.utc)
FEED = "msg_id long, source string, event_ts timestamp, arrival_ts timestamp, value string"


def _feed(spark, root, first, last):
    at = [T0 + dt.timedelta(seconds=i) for i in range(last)]
    rows = [(i, "s", at[i], at[i], f"w{i % 3} x") for i in range(first, last)]
    spark.createDataFrame(rows, FEED).coalesce(1).write.mode("append").parquet(f"{root}/feed_lines.parquet")


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_sliding_windows_continue(spark, scratch):
    _feed(spark, f"{scratch}/a", 0, 100)
    stream_jobs.sliding_window_count_job(spark, f"{scratch}/a", out=f"{scratch}/out").collect()
    _feed(spark, f"{scratch}/a", 100, 400)
    again = _rows(stream_jobs.sliding_window_count_job(spark, f"{scratch}/a", out=f"{scratch}/out"))
    _feed(spark, f"{scratch}/b", 0, 400)
    assert again == _rows(stream_jobs.sliding_window_count_job(spark, f"{scratch}/b", out=f"{scratch}/once"))


def test_late_files_and_late_redeliveries_count(spark, scratch):
    _feed(spark, scratch, 5000, 5010)
    stream_jobs.stream_batch_word_count_job(spark, scratch, out=f"{scratch}/out", show_rows=0).collect()
    _feed(spark, scratch, 0, 4)
    rows = [(5000, "s", T0, T0 + dt.timedelta(days=3), "w2 x")]
    spark.createDataFrame(rows, FEED).write.mode("append").parquet(f"{scratch}/feed_lines.parquet")
    counts = stream_jobs.stream_batch_word_count_job(spark, scratch, out=f"{scratch}/out", show_rows=0)
    assert sum(r["n"] for r in counts.collect()) == 2 * 14
    assert stream_jobs.stream_dedup_messages(spark, scratch, out=f"{scratch}/out").count() == 14


def test_changed_files_count_again(spark, scratch):
    write = lambda rows: spark.createDataFrame(rows, "file_path string, file_mtime timestamp, line_no long, line string").write.mode(
        "append").parquet(f"{scratch}/text_lines.parquet")
    write([("a.txt", T0, 0, "one two")])
    assert _rows(stream_jobs.rolling_word_count_job(spark, scratch, out=f"{scratch}/out")) == [("one", 1), ("two", 1)]
    later = T0 + dt.timedelta(hours=1)
    write([("a.txt", later, 0, "one two"), ("a.txt", later, 1, "one")])
    again = _rows(stream_jobs.rolling_word_count_job(spark, scratch, out=f"{scratch}/out"))
    assert again == [("one", 1), ("one", 2), ("one", 3), ("two", 1), ("two", 2)]


def test_collections_are_rebuilt(spark, scratch):
    rows = [(1, "007", None, '{"name": "a"}'), (2, "007", "x", '{"name": "b"}'), (3, "2024", "x", '{"name": "c"}')]
    spark.createDataFrame(rows, "seq long, index_name string, doc_id string, body string").write.parquet(f"{scratch}/doc_bodies.parquet")
    for _ in range(2):
        report = document_jobs.document_index_job(spark, scratch, out=f"{scratch}/out")
        assert {r["index_name"]: r["stored"] for r in report.collect()} == {"007": 2, "2024": 1}
    growth = document_jobs.doc_reload_growth(spark, scratch, out=f"{scratch}/growth").collect()
    assert {r["index_name"]: (r["stored_once"], r["stored_twice"]) for r in growth} == {"007": (2, 3), "2024": (1, 1)}


def test_counts_do_not_depend_on_when_lines_are_read(spark, scratch):
    """Late lines, and an earlier copy of a message that is already counted, come in later runs."""
    at = lambda seconds: T0 + dt.timedelta(seconds=seconds)
    row = lambda i, seconds, value, event=None: (i, "s", at(seconds if event is None else event), at(seconds), value)
    runs = [[row(1, 500, "a b"), row(2, 900, "a"), row(3, 901, " ")],
            [row(4, 20, "a a"), row(1, 3, "a b", 500), row(5, 100, "late", 2)],
            [row(1, 1, "a b", 500), row(2, 950, "a", 900), row(6, 70, "")]]
    jobs = [stream_jobs.stream_preview, stream_jobs.stream_window_archive, stream_jobs.stream_window_distinct_words_approx,
            stream_jobs.stream_window_corrections_job]
    write = lambda rows, folder: spark.createDataFrame(rows, FEED).coalesce(1).write.mode("append").parquet(f"{folder}/feed_lines.parquet")
    write([r for run in runs for r in run], f"{scratch}/once")
    parts = {}
    for run in runs:
        write(run, f"{scratch}/parts")
        for job in jobs:
            parts[job] = _rows(job(spark, f"{scratch}/parts", out=f"{scratch}/{job.__name__}"))
    for job in jobs:
        assert parts[job] == _rows(job(spark, f"{scratch}/once")), job.__name__


def test_appends_land_in_the_rebuilt_collections(spark, scratch):
    """Collection names may be empty, and differ in case only."""
    rows = [(1, "", None, '{"name": "a"}'), (2, "", "x", '{"name": "b"}'), (3, "A", "x", '{"name": "c"}'), (4, "a", "x", "{")]
    spark.createDataFrame(rows, "seq long, index_name string, doc_id string, body string").write.parquet(f"{scratch}/doc_bodies.parquet")
    report = document_jobs.document_index_job(spark, scratch, out=f"{scratch}/out").collect()
    assert {r["index_name"]: r["stored"] for r in report} == {"": 2, "A": 1, "a": 0}
    appended = document_jobs.document_bulk_append_job(spark, scratch, out=f"{scratch}/out").collect()
    assert {r["index_name"]: (r["n_created"], r["n_replaced"], r["n_stored"]) for r in appended} == {"": (1, 1, 3), "A": (0, 1, 1), "a": (0, 0, 0)}
    held = spark.table(document_jobs.collection_table("", f"{scratch}/out"))
    assert held.count() == 4 and {r["name"] for r in held.collect()} == {"a", "b"}
