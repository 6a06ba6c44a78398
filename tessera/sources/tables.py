"""Read the named Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of a data folder laid out as ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))


def folder_key(value: Column) -> Column:
    """A name for the partition folder of a text of any length; folders named by the text itself turn empty ones into nulls."""
    return F.sha1(value.cast("binary"))


def write_slices(rows: DataFrame, column: str, folder: str) -> list[int]:
    """Write ``rows`` split by an integer column, for jobs that take them one slice at a time; returns its values in order."""
    rows.write.partitionBy(column).parquet(folder)
    values = rows.sparkSession.read.parquet(folder).select(column).distinct().orderBy(column).collect()
    return [r[0] for r in values]


def read_slice(spark: SparkSession, column: str, value: int, folder: str) -> DataFrame:
    """One slice of what ``write_slices`` wrote, without ``column``; other slices are not read."""
    return spark.read.parquet(f"{folder}/{column}={value}")
