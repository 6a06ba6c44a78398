"""Runnable jobs: each takes a SparkSession and a folder of Parquet tables.

Every job function has the signature ``job(spark, root, ...) -> DataFrame``;
jobs with sinks write under a fresh folder of the session's checkpoint root
and return what they wrote, read back.  Module-level ``*_SQL`` constants are
DuckDB statements over the same tables that state each result independently;
the tests compare the jobs with them.
"""
