"""Word counts of a watched folder that is polled every second.

Each poll first records which file versions it is going to read, then counts
their words.  A poll that was interrupted in between is finished from its record
before the next one starts, so no version is read twice and none is lost.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import word_tokens
from tessera.operators.ordered import running_total
from tessera.session import writers
from tessera.streaming.sinks import commit, committed_ids, read_batches, write_batch

READ_SCHEMA = "file_path string, file_mtime timestamp, poll_ts timestamp, is_read boolean, n_rows bigint"
COUNT_SCHEMA = "poll_ts timestamp, word string, n_read bigint"
ROWS_PER_TASK = 200_000


def poll_word_counts(file_lines: DataFrame, store: str) -> bool:
    """Read every file version that no earlier poll has seen; false when nothing has changed.

    ``file_lines`` lists the files as ``file_path, file_mtime, line_no, line``.
    A version belongs to the first whole second at or after its change; of
    several versions of a file in one second only the latest is read.
    """
    spark = file_lines.sparkSession
    for unfinished in sorted(set(committed_ids(spark, f"{store}/read")) - set(committed_ids(spark, f"{store}/counts"))):
        _count(file_lines, store, unfinished)
    seen = read_batches(spark, f"{store}/read", READ_SCHEMA).select("file_path", "file_mtime")
    second = F.timestamp_seconds(F.ceil(F.unix_micros("file_mtime") / 1_000_000))
    new = (file_lines.groupBy("file_path", "file_mtime").agg(F.count(F.lit(1)).alias("n_rows")).join(seen, ["file_path", "file_mtime"], "left_anti")
           .withColumn("poll_ts", second).checkpoint())
    if new.isEmpty():
        return False
    latest = new.groupBy("file_path", "poll_ts").agg(F.max("file_mtime").alias("latest"))
    poll = max(committed_ids(spark, f"{store}/read"), default=-1) + 1
    write_batch(new.join(latest, ["file_path", "poll_ts"]).select(
        "file_path", "file_mtime", "poll_ts", (F.col("file_mtime") == F.col("latest")).alias("is_read"), "n_rows"),
        f"{store}/read", poll)
    commit(spark, f"{store}/read", poll)
    _count(file_lines, store, poll)
    return True


def _count(file_lines: DataFrame, store: str, poll: int) -> None:
    """Count the words of the versions that a poll has recorded.

    Lines are dealt to tasks before repeated rows are removed, about ``ROWS_PER_TASK``
    to each, so a task needs no more memory when a poll finds more files.
    """
    spark = file_lines.sparkSession
    due = read_batches(spark, f"{store}/read", READ_SCHEMA).where((F.col("batch_id") == poll) & F.col("is_read"))
    tasks = max(writers(spark), -(-(due.agg(F.sum("n_rows")).first()[0] or 0) // ROWS_PER_TASK))
    lines = (file_lines.join(due, ["file_path", "file_mtime"]).select("poll_ts", "file_path", "file_mtime", "line_no", "line")
             .repartition(tasks, "file_path", "file_mtime", "line_no").distinct())
    words = (lines.select("poll_ts", F.explode(word_tokens("line")).alias("word"))
             .groupBy("poll_ts", "word").agg(F.count(F.lit(1)).alias("n_read")))
    write_batch(words, f"{store}/counts", poll)
    commit(spark, f"{store}/counts", poll)


def polled_totals(spark: SparkSession, store: str) -> DataFrame:
    """``poll_ts, word, n_read, n_total``: words per poll, and all of them up to that poll."""
    counts = (read_batches(spark, f"{store}/counts", COUNT_SCHEMA)
              .groupBy("poll_ts", "word").agg(F.sum("n_read").alias("n_read")))
    return running_total(counts, "word", "poll_ts", "n_read", "n_total").select("poll_ts", "word", "n_read", "n_total")


def keep_polling(list_files: Callable[[], DataFrame], store: str, stop: Callable[[], bool], seconds: float = 1.0) -> None:
    """Poll a live folder every ``seconds`` until ``stop()`` holds; ``list_files`` reads its lines anew."""
    while not stop():
        started = time.monotonic()
        poll_word_counts(list_files(), store)
        time.sleep(max(0.0, seconds - (time.monotonic() - started)))
