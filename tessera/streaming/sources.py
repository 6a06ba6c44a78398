"""Streaming sources with declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FEED_SCHEMA = "msg_id bigint, source string, event_ts timestamp, arrival_ts timestamp, value string"
LINES_SCHEMA = "value string"


def watch_path(path: str) -> str:
    """A file-stream path: folders are watched as they are; one file is matched by a glob."""
    if any(c in path for c in "*?[") or os.path.isdir(path) or "://" in path:
        return path
    head, last = path[:-1], path[-1]
    return f"{head}[{last}]"


def feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Delivered lines (``FEED_SCHEMA``) from new Parquet files in a folder."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(watch_path(path))


def text_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines (``value``) of new text files anywhere under ``folder``; only ``\\n`` ends a line."""
    reader = (spark.readStream.schema(LINES_SCHEMA).option("lineSep", "\n")
              .option("recursiveFileLookup", "true"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(folder)


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines of a TCP socket with their receive time: ``value string, timestamp timestamp``.

    The socket source keeps no replayable offsets; use a folder of files for
    restartable jobs.
    """
    return (spark.readStream.format("socket").option("host", host).option("port", port)
            .option("includeTimestamp", True).load())


def replay_in_order(df: DataFrame, time_col: str, folder: str, slice_seconds: int = 600) -> str:
    """Lay a table out as a folder of files a file stream reads in ``time_col`` order.

    Rows are cut into fixed slices of ``time_col`` and written one file per
    slice (``slice=<n>``); each file's modification time is set to its slice
    start, and the file source takes older files first.  Reading the returned
    glob with ``maxFilesPerTrigger=1`` replays the rows slice by slice, the
    way they arrived, so event-time watermarks see realistic batches.
    """
    spark = df.sparkSession
    sliced = df.withColumn("slice", F.floor(F.unix_seconds(F.col(time_col)) / slice_seconds).cast("long"))
    # small row groups, so that several tasks can read one slice
    sliced.where(F.col("slice").isNotNull()).repartition("slice").write.mode("errorifexists") \
        .option("parquet.block.size", 4 << 20).partitionBy("slice").parquet(folder)
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for part in fs.listStatus(root):
        name = part.getPath().getName()
        if not name.startswith("slice="):
            continue
        millis = int(name[len("slice="):]) * slice_seconds * 1000
        for f in fs.listStatus(part.getPath()):
            fs.setTimes(f.getPath(), millis, -1)
    return f"{folder}/slice=*"
