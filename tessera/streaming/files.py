"""Watched files: land every new or changed file version, and count words as they land.

``land_changed_versions`` compares a listing of file versions with a manifest
of versions already landed, writes all lines of the unseen versions as text
files into a landing folder that a line stream reads, and only then records
those versions in the manifest, so a restart re-lands nothing and loses
nothing.  Rolling counts emit one output per input token, as a per-record keyed sum
does: a word seen ``k`` more times after ``N`` emits ``N+1 .. N+k``.  Tokens are
counted per micro-batch (``batch_word_counts``), and the totals add up these counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.operators.ordered import running_total
from tessera.streaming.sinks import commit, committed, committed_ids, read_batches, write_batch

MANIFEST_SCHEMA = "file_path string, file_mtime timestamp, n_lines bigint"


def next_poll(spark: SparkSession, manifest: str) -> int:
    """The id of the poll after the last committed one."""
    return max(committed_ids(spark, manifest), default=-1) + 1


def land_changed_versions(spark: SparkSession, file_lines: DataFrame, landing: str, manifest: str,
                          poll_id: int) -> DataFrame:
    """Land all lines of every file version not yet in the manifest; return those versions.

    ``file_lines`` lists the watched store as ``file_path, file_mtime, line_no,
    line`` rows.  All unseen versions are written whole (repeated rows once) as
    text under ``landing/batch_id=<poll_id>``, then recorded in the manifest under
    ``poll_id``.  A poll's files hold the lines of many versions, so their number
    doesn't grow with that of versions.  The list of versions is staged before the
    lines are published: a poll that was stopped in between is finished from it, and
    re-running a committed poll does nothing.
    """
    if committed(spark, manifest, poll_id):
        return spark.createDataFrame([], MANIFEST_SCHEMA)
    if not committed(spark, landing, poll_id):
        lines = file_lines.select("file_path", "file_mtime", "line_no", "line").distinct()
        seen = read_batches(spark, manifest, MANIFEST_SCHEMA).select("file_path", "file_mtime")
        new_lines = lines.join(seen, ["file_path", "file_mtime"], "left_anti").persist()
        versions = new_lines.groupBy("file_path", "file_mtime").agg(F.count_distinct("line_no").alias("n_lines"))
        write_batch(versions, manifest, poll_id)
        write_batch(new_lines.select("line"), landing, poll_id, text=True)
        commit(spark, landing, poll_id)
        new_lines.unpersist()
    commit(spark, manifest, poll_id)
    return spark.read.parquet(f"{manifest}/batch_id={poll_id}")


def manifest_versions(spark: SparkSession, manifest: str) -> DataFrame:
    """Landed versions with ``is_new`` (first version of its path) and ``version`` (1, 2, ...)."""
    from pyspark.sql import Window
    m = read_batches(spark, manifest, MANIFEST_SCHEMA).drop("batch_id")
    w = Window.partitionBy("file_path").orderBy("file_mtime")
    return (m.withColumn("version", F.row_number().over(w).cast("int"))
            .withColumn("is_new", F.col("version") == 1)
            .select("file_path", "file_mtime", "is_new", "n_lines", "version"))


def batch_word_counts(tokens: DataFrame, path: str, checkpoint: str, available_now: bool = True,
                      interval: str = "1 second") -> StreamingQuery:
    """Per micro-batch ``word, k`` counts, written once per batch id.

    Counting inside each batch is an ordinary aggregation with a map-side
    step, so a very frequent word leaves one row per batch, not one per token.
    """
    def sink(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        if committed(spark, path, batch_id):
            return
        write_batch(df.groupBy("word").agg(F.count(F.lit(1)).alias("k")), path, batch_id)
        commit(spark, path, batch_id)

    w = tokens.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=interval)
    return w.start()


def rolling_ranges(spark: SparkSession, path: str) -> DataFrame:
    """``word, first, last``: the running totals that each batch of ``batch_word_counts`` gives a word.

    Totals are sums over the stored batches, so they go on across restarts without any state of their own.
    """
    counts = read_batches(spark, path, "word string, k bigint")
    totals = running_total(counts, "word", "batch_id", "k", "last")
    return totals.select("word", (F.col("last") - F.col("k") + 1).alias("first"), "last")


def expand_ranges(ranges: DataFrame, chunk: int = 100_000) -> DataFrame:
    """One row ``word, n`` per value in each ``[first, last]`` range.

    Long ranges (a very frequent word) are cut into chunks and shuffled
    round-robin before expansion, so no single task writes them all.
    """
    starts = ranges.select("word", "last", F.explode(F.sequence("first", "last", F.lit(chunk))).alias("s"))
    spread = starts.repartition(ranges.sparkSession.sparkContext.defaultParallelism)
    return spread.select("word", F.explode(F.sequence("s", F.least(F.col("s") + chunk - 1, F.col("last"))))
                         .alias("n"))


def list_versions(spark: SparkSession, folder: str, pattern: str | None = None) -> DataFrame:
    """``file_path, file_mtime`` of every file under ``folder`` (file contents are not read)."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    return reader.load(folder).select(F.col("path").alias("file_path"),
                                      F.col("modificationTime").alias("file_mtime"))


def poll_folder(spark: SparkSession, folder: str, landing: str, manifest: str, poll_id: int,
                pattern: str | None = None) -> DataFrame:
    """One poll of a watched folder: land every line of each new or modified file.

    The folder listing is compared with the manifest; only files whose
    (path, modification time) is unseen are read, each in full.  Returns the
    versions landed by this poll.
    """
    if committed(spark, manifest, poll_id):
        return spark.createDataFrame([], MANIFEST_SCHEMA)
    seen = read_batches(spark, manifest, MANIFEST_SCHEMA).select("file_path", "file_mtime")
    changed = list_versions(spark, folder, pattern).join(seen, ["file_path", "file_mtime"], "left_anti")
    paths = [r.file_path for r in changed.select("file_path").collect()]
    if not paths:
        write_batch(spark.createDataFrame([], MANIFEST_SCHEMA), manifest, poll_id)
        commit(spark, manifest, poll_id)
        return spark.createDataFrame([], MANIFEST_SCHEMA)
    text = (spark.read.option("lineSep", "\n").text(paths)
            .select(F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("line"),
                    F.monotonically_increasing_id().alias("line_no")))
    lines = text.join(changed, "file_path")
    return land_changed_versions(spark, lines, landing, manifest, poll_id)
