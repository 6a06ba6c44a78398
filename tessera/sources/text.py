"""Text datasets and the text-shaped sinks of the word-count jobs.

All readers split lines at ``\\n`` only, so a carriage return or other
separator inside a value survives a write and read-back unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LINE_SEP = "\n"


def read_lines(spark: SparkSession, path: str, with_file: bool = False) -> DataFrame:
    """One row per line (``value``); empty lines are kept."""
    df = spark.read.option("lineSep", LINE_SEP).text(path)
    if with_file:
        df = df.withColumn("source_file", F.input_file_name())
    return df


def write_lines(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Create or replace a UTF-8 text dataset from the single string column ``value``."""
    w = df.write.mode("overwrite").option("lineSep", LINE_SEP)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.text(path)


def append_lines(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Add lines to a text dataset as new part files; earlier files are untouched."""
    w = df.write.mode("append").option("lineSep", LINE_SEP)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.text(path)


def write_counts(counts: DataFrame, path: str, files: int = 1) -> None:
    """Write ``(word,n)`` tuple lines, unordered, into ``files`` output files.

    The aggregate stays parallel: the rows are shuffled into ``files``
    partitions only for the write.
    """
    lines = counts.select(F.format_string("(%s,%d)", "word", "n").alias("value"))
    lines.repartition(files).write.mode("errorifexists").option("lineSep", LINE_SEP).text(path)


def read_counts(spark: SparkSession, path: str) -> DataFrame:
    """Parse ``(word,n)`` lines back; words may hold commas, so n follows the last one."""
    raw = read_lines(spark, path)
    pattern = r"(?s)^\((.*),(-?\d+)\)$"
    return raw.select(F.regexp_extract("value", pattern, 1).alias("word"),
                      F.regexp_extract("value", pattern, 2).cast("long").alias("n"))


def write_routed(counts: DataFrame, path: str, bucket_col: str = "bucket") -> None:
    """One output folder per bucket; lines ``word<TAB>n`` sorted by word bytes in each.

    Rows are range-partitioned on (bucket, word) so every write task holds a
    sorted slice of one bucket; the part files of a bucket, taken in name
    order, are sorted by word.
    """
    lines = (counts.repartitionByRange(bucket_col, "word")
             .sortWithinPartitions(bucket_col, "word")
             .select(bucket_col, F.concat_ws("\t", "word", F.col("n").cast("string")).alias("value")))
    lines.write.mode("errorifexists").option("lineSep", LINE_SEP).partitionBy(bucket_col).text(path)


def read_routed(spark: SparkSession, path: str, bucket_col: str = "bucket") -> DataFrame:
    """Read routed ``word<TAB>n`` lines back with their bucket; words may hold tabs."""
    raw = (spark.read.schema(f"value string, {bucket_col} int")
           .option("lineSep", LINE_SEP).text(path))
    pattern = r"(?s)^(.*)\t(-?\d+)$"
    return raw.select(F.regexp_extract("value", pattern, 1).alias("word"),
                      F.regexp_extract("value", pattern, 2).cast("long").alias("n"),
                      F.col(bucket_col))


def write_json(df: DataFrame, path: str) -> None:
    """JSON Lines; fails if the target exists.  Null fields are omitted."""
    df.write.mode("errorifexists").json(path)


def read_json(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).json(path)
