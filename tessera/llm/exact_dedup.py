"""Exact deduplication as a stream with disk-backed keyed state.

Documents land once in a Parquet table, each with a row number that locates its
content.  A Structured Streaming aggregation keeps one state row per text digest in
RocksDB, without a watermark, so nothing ever expires: the count, and the stable id
and locator of the copy that stays.  Every hit is then compared with that copy's
full text, so two texts are copies only if their bytes are equal.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.perplexity import likely_rows
from tessera.session import LARGE_STATE_CONF, job_dir

#: State on disk.  All partitions of an executor share its memory, files are not
#: preallocated, and state is unloaded soon after the stream ends.
STATE_CONF = LARGE_STATE_CONF | {
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "200",
    "spark.sql.streaming.stateStore.maintenanceInterval": "5s",
}

SPACES = r"[\x20\x09-\x0D]+"

def normalized(text: Column) -> Column:
    """The text without ASCII white space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACES, "")


def best() -> Column:
    """Of equal texts the one with the most characters stays, then the smallest id, then the first locator."""
    return F.min(F.struct((-F.col("n_chars")).alias("shorter"), "id", "row"))


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def land(docs: DataFrame, folder: str, id_col: str = "doc_id", text_col: str = "text",
         digest: Callable[[Column], Column] = sha256) -> None:
    """Append documents to the landing table in ``folder``: digest, id, length, locator and the whole row."""
    (docs.select(digest(normalized(F.col(text_col))).alias("digest"), F.col(id_col).cast("long").alias("id"),
                 F.coalesce(F.length(text_col), F.lit(0)).alias("n_chars"),
                 F.concat(F.lit(f"{uuid.uuid4().hex}-"), F.monotonically_increasing_id()).alias("row"),
                 F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
     .write.mode("append").parquet(f"{folder}/landed"))


def update_state(spark: SparkSession, folder: str) -> None:
    """Run the stream over what has landed since the last call; its state covers all that ever landed."""
    rows = spark.readStream.schema(
        "digest string, id long, n_chars int, row string").parquet(f"{folder}/landed")
    state = rows.groupBy("digest").agg(F.count(F.lit(1)).alias("n"), best().alias("keep"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{folder}/state/batch={batch_id}")

    before = {k: spark.conf.get(k, None) for k in STATE_CONF}
    try:
        for k, v in STATE_CONF.items():
            spark.conf.set(k, v)
        (state.writeStream.outputMode("update").option("checkpointLocation", f"{folder}/progress")
         .trigger(availableNow=True).foreachBatch(publish).start().awaitTermination())
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def landed(spark: SparkSession, folder: str, text_col: str = "text") -> DataFrame:
    """The landed rows, with their normalised text as ``text``."""
    return spark.read.parquet(f"{folder}/landed").withColumn("text", normalized(F.col(f"doc.`{text_col}`")))


def groups(spark: SparkSession, folder: str, text_col: str = "text") -> DataFrame:
    """``digest, other, n, keep`` of every group of equal texts that ever landed.

    ``other`` is null, unless different texts share a digest: then each of their
    groups carries its text there.  Texts with a digest of their own are not compared.
    """
    rows = landed(spark, folder, text_col)
    state = (spark.read.parquet(f"{folder}/state").groupBy("digest")
             .agg(F.max(F.struct("n", "keep")).alias("last"))
             .select("digest", F.lit(None).cast("string").alias("other"), "last.n", "last.keep"))
    hits = likely_rows(rows.withColumn("id", F.col("digest")), state.where("n > 1").select(F.col("digest").alias("id")))
    clashes = (hits.groupBy("digest").agg(F.min("text").alias("a"), F.max("text").alias("b"))
               .where("a <> b").select("digest").checkpoint())
    if clashes.isEmpty():
        return state
    apart = (rows.join(clashes, "digest").groupBy("digest", F.col("text").alias("other"))
             .agg(F.count(F.lit(1)).alias("n"), best().alias("keep")))
    return state.join(clashes, "digest", "left_anti").unionByName(apart)


def deduplicate(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                digest: Callable[[Column], Column] = sha256, folder: str | None = None) -> DataFrame:
    """Every row of ``docs`` with its group of equal texts.

    Texts are equal when they are the same without ASCII white space; null
    counts as empty.  Returns ``id, keep_id, group_size, kept, digest`` and the
    input row as struct ``doc``, so columns of any name pass through.  Of equal
    texts one row stays: that with the most characters, then the smallest id;
    of fully equal rows any one.  With ``folder`` the state of earlier calls
    counts too, and the result covers all rows landed there.
    """
    spark = docs.sparkSession
    folder = folder or job_dir(spark, "exact_dedup")
    land(docs, folder, id_col, text_col, digest)
    update_state(spark, folder)
    found = groups(spark, folder, text_col).select(F.col("digest").alias("d"), "other", "n", "keep")
    rows = landed(spark, folder, text_col)
    same = (F.col("digest") == F.col("d")) & (F.col("other").isNull() | (F.col("other") == F.col("text")))
    return rows.join(found, same).select(
        "id", F.col("keep.id").alias("keep_id"), F.col("n").alias("group_size"),
        (F.col("row") == F.col("keep.row")).alias("kept"), "digest", "doc")
