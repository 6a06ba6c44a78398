"""Batch-id keyed sinks for ``foreachBatch``: each batch is published exactly once.

A batch is written to ``<path>/_staging/batch_id=<k>`` and published by one
rename to ``<path>/batch_id=<k>``, then an empty marker ``<path>/_committed/<k>``
is created.  A replayed batch (after a restart) whose marker exists is
skipped; one that was published but not marked keeps its published files
(the replay computed the same rows) and only gains the marker.  So a file
stream reading ``<path>/batch_id=*`` sees every batch's files once, and batch
readers see committed batches only.  All of this goes through Hadoop's
``FileSystem`` API, so it works on the cluster's shared store and costs no
Spark job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def committed(spark: SparkSession, path: str, batch_id: int) -> bool:
    return exists(spark, f"{path}/_committed/{batch_id}")


def commit(spark: SparkSession, path: str, batch_id: int) -> None:
    """Publish a staged batch (unless an earlier attempt already did) and mark it committed."""
    fs, staged = _fs_path(spark, f"{path}/_staging/batch_id={batch_id}")
    _, final = _fs_path(spark, f"{path}/batch_id={batch_id}")
    if fs.exists(staged):
        if fs.exists(final):
            fs.delete(staged, True)
        else:
            fs.rename(staged, final)
    _, marker = _fs_path(spark, f"{path}/_committed/{batch_id}")
    fs.create(marker, True).close()


def committed_ids(spark: SparkSession, path: str) -> list[int]:
    fs, p = _fs_path(spark, f"{path}/_committed")
    if not fs.exists(p):
        return []
    return sorted(int(s.getPath().getName()) for s in fs.listStatus(p))


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: list[str] | None = None, text: bool = False) -> None:
    """Stage one batch's rows, as Parquet or as lines of text; ``commit`` publishes them."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    staged = f"{path}/_staging/batch_id={batch_id}"
    w.option("lineSep", "\n").text(staged) if text else w.parquet(staged)


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All committed batches of a batch-keyed sink, with their ``batch_id``."""
    ids = committed_ids(spark, path)
    if not ids:
        return spark.createDataFrame([], f"{schema}, batch_id long")
    paths = [f"{path}/batch_id={i}" for i in ids]
    return spark.read.schema(f"{schema}, batch_id long").option("basePath", path).parquet(*paths)


def sum_batches(spark: SparkSession, path: str, schema: str, keys: list[str]) -> DataFrame:
    """The sum of every column that isn't a key over all batches, each of which has one row per key.

    A single batch is its own sum, so its rows are not shuffled again.
    """
    rows, columns = read_batches(spark, path, schema), [c.split()[0] for c in schema.split(", ")]
    if len(committed_ids(spark, path)) == 1:
        return rows.select(*columns)
    return rows.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in columns if c not in keys])


class UpdateLog:
    """Sink for update-mode aggregations: keeps every batch's updated rows.

    ``latest`` gives the current value of every key: its row from the
    highest batch id.  Optionally shows up to ``show_rows`` rows per batch.
    """

    def __init__(self, path: str, schema: str, keys: list[str], show_rows: int = 0):
        self.path, self.schema, self.keys, self.show_rows = path, schema, keys, show_rows

    def __call__(self, df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        if committed(spark, self.path, batch_id):
            return
        write_batch(df, self.path, batch_id)
        commit(spark, self.path, batch_id)
        if self.show_rows:
            spark.read.parquet(f"{self.path}/batch_id={batch_id}").show(self.show_rows, truncate=False)

    def latest(self, spark: SparkSession) -> DataFrame:
        rows = read_batches(spark, self.path, self.schema)
        values = [c.split()[0] for c in self.schema.split(", ") if c.split()[0] not in self.keys]
        return (rows.groupBy(*self.keys)
                .agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
                .select(*self.keys, "_v.*"))


class ChangeLog:
    """Sink for signed differences: keeps every batch's, and a total is the sum of its differences.

    ``schema`` has the keys and then the summed columns; a batch has one row per key.
    Nothing is held between batches, and a difference may concern a key of any age.  Optionally shows up to
    ``show_rows`` rows per batch.
    """

    def __init__(self, path: str, schema: str, keys: list[str], show_rows: int = 0):
        self.path, self.schema, self.keys, self.show_rows = path, schema, keys, show_rows

    def __call__(self, df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        if committed(spark, self.path, batch_id):
            return
        write_batch(df.select(*[c.split()[0] for c in self.schema.split(", ")]), self.path, batch_id)
        commit(spark, self.path, batch_id)
        if self.show_rows:
            spark.read.parquet(f"{self.path}/batch_id={batch_id}").show(self.show_rows, truncate=False)

    def totals(self, spark: SparkSession) -> DataFrame:
        """The sums of all keys that have one other than zero."""
        values = [c.split()[0] for c in self.schema.split(", ") if c.split()[0] not in self.keys]
        return sum_batches(spark, self.path, self.schema, self.keys).where(" or ".join(f"{v} <> 0" for v in values))
