"""A wide-column keyed store kept as a put log.

A put writes one cell ``(row_key, family, qualifier)``; a larger ``seq`` is a
later write, and the last write to a cell wins.  Keys compare as UTF-8 bytes,
which is Spark's default string ordering, so key-range filters push down to
Parquet row-group statistics of a key-sorted table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.text import escape_bytes
from tessera.operators.ordered import lag_by_slices, positions, running_total

CELL = ["row_key", "family", "qualifier"]


def compact(puts: DataFrame) -> DataFrame:
    """Current value of every cell: ``row_key, family, qualifier, value, seq, n_versions``.

    Partial aggregation combines a hot row's puts inside each task first, so
    a key holding many puts reaches the shuffle as one row per task.
    """
    return puts.groupBy(*CELL).agg(
        F.max_by("value", "seq").alias("value"),
        F.max("seq").alias("seq"),
        F.count(F.lit(1)).alias("n_versions"),
    )


def upsert(cells: DataFrame, puts: DataFrame) -> DataFrame:
    """Apply puts to a compacted cell table; other cells of a row stay as they were."""
    as_puts = cells.select(*CELL, "value", "seq")
    merged = as_puts.unionByName(puts.select(*CELL, "value", "seq"))
    return merged.groupBy(*CELL).agg(F.max_by("value", "seq").alias("value"),
                                     F.max("seq").alias("seq"))


def snapshot_as_of(puts: DataFrame, as_of_seq) -> DataFrame:
    """Cells as of a write sequence number: only puts with ``seq <= as_of_seq`` count."""
    return compact(puts.where(F.col("seq") <= as_of_seq)).drop("n_versions")


def column_values(cells: DataFrame, family: str = "cf1", qualifier: str = "a") -> DataFrame:
    """``row_key, value`` of one column over compacted cells (one row per key holding it)."""
    return (cells.where((F.col("family") == family) & (F.col("qualifier") == qualifier))
            .select("row_key", "value"))


def get(cells: DataFrame, key: str, family: str = "cf1", qualifier: str = "a") -> DataFrame:
    """Exactly one row ``row_key, value``; null value when the key or column is absent."""
    hit = cells.where((F.col("row_key") == key) & (F.col("family") == family)
                      & (F.col("qualifier") == qualifier))
    return hit.agg(F.max_by("value", "seq").alias("value")).select(
        F.lit(key).alias("row_key"), "value")


def multi_get(cells: DataFrame, requests: DataFrame, family: str = "cf1",
              qualifier: str = "a") -> DataFrame:
    """One row per request (repeats and misses included) with the column's current value."""
    return requests.join(column_values(cells, family, qualifier), "row_key", "left")


def row_families(cells: DataFrame, family: str = "cf1", qualifier: str = "a") -> DataFrame:
    """Per row key: its families and the current value of one column (null if absent)."""
    sel = (F.col("family") == family) & (F.col("qualifier") == qualifier)
    return cells.groupBy("row_key").agg(
        F.collect_set("family").alias("families"),
        F.max(F.when(sel, F.col("value"))).alias("value"),
    )


def scan_ranges(rows: DataFrame, ranges: DataFrame, use_family: bool = True, block: int = 10_000) -> DataFrame:
    """Match per-row summaries to key ranges: ``scan_id, pos, row_key, value``.

    A range holds the keys ``start_key <= row_key < stop_key`` in byte order; a
    null bound is open.  Keys and bounds are put into one order, which turns
    each range into an interval of row positions.  Rows and intervals then meet
    by equality on blocks of ``block`` positions, so the work follows the
    number of rows found, however many ranges there are.  ``pos`` counts the
    range's keys of all families from 0.
    """
    bounds = (ranges.select(F.col("start_key").alias("row_key"))
              .unionByName(ranges.select(F.col("stop_key").alias("row_key"))).where("row_key IS NOT NULL").distinct())
    marks = (rows.select("row_key", "families", "value", F.lit(1).alias("is_row"))
             .unionByName(bounds.withColumn("is_row", F.lit(0)), allowMissingColumns=True))
    placed = running_total(marks, None, ["row_key", "is_row"], "is_row", "n")  # a bound comes before its equal key
    total = placed.agg(F.coalesce(F.max("n"), F.lit(0))).first()[0]
    at = placed.where("is_row = 0").select("row_key", "n")
    spans = (ranges.select("scan_id", "start_key", "stop_key", "family")
             .join(at.toDF("start_key", "lo"), "start_key", "left").join(at.toDF("stop_key", "hi"), "stop_key", "left")
             .select("scan_id", "family", F.coalesce("lo", F.lit(0)).alias("lo"), F.coalesce("hi", F.lit(total)).alias("hi"))
             .where("lo < hi")
             .withColumn("block", F.explode(F.sequence(F.floor(F.col("lo") / block), F.floor((F.col("hi") - 1) / block)))))
    found = (placed.where("is_row = 1").withColumn("at", F.col("n") - 1)
             .withColumn("block", F.floor(F.col("at") / block)).join(spans, "block").where("at >= lo AND at < hi"))
    if use_family:
        found = found.where(F.col("family").isNull() | F.array_contains("families", F.col("family")))
    return found.select("scan_id", (F.col("at") - F.col("lo")).alias("pos"), "row_key", "value")


def export_ranges(rows: DataFrame, ranges: DataFrame) -> DataFrame:
    """Key-ordered export: ``scan_id, pos, row_key, value_text`` over all families."""
    return scan_ranges(rows, ranges, use_family=False).select(
        "scan_id", "pos", "row_key", escape_bytes("value").alias("value_text"))


def scan_pages(rows: DataFrame, page_size: int) -> DataFrame:
    """All rows in key order, cut into pages: ``page, pos, row_key, value``."""
    at = F.col("_at")
    return positions(rows, None, ["row_key"], "_at").select(
        F.floor(at / page_size).alias("page"), (at % page_size).cast("int").alias("pos"), "row_key", "value")


def scan_page(rows: DataFrame, start_key: str, page_size: int) -> DataFrame:
    """The single page that starts at ``start_key``: its first ``page_size`` rows in key order."""
    return rows.where(F.col("row_key") >= start_key).orderBy("row_key").limit(page_size).select("row_key", "value")


def row_summary(puts: DataFrame) -> DataFrame:
    """Per row key: puts, distinct cells, sorted families, last seq, first and last client time."""
    return puts.groupBy("row_key").agg(
        F.count(F.lit(1)).alias("n_puts"),
        F.count_distinct("family", "qualifier").alias("n_cells"),
        F.array_sort(F.collect_set("family")).alias("families"),
        F.max("seq").alias("last_seq"),
        F.min("put_ts").alias("first_put_ts"),
        F.max("put_ts").alias("last_put_ts"),
    )


def hot_rows(puts: DataFrame, k: int = 20) -> DataFrame:
    """``rank, row_key, n_puts`` of the ``k`` most written keys, ties by key bytes."""
    counts = puts.groupBy("row_key").agg(F.count(F.lit(1)).alias("n_puts"))
    top = counts.orderBy(F.desc("n_puts"), F.asc("row_key")).limit(k)
    return top.select(F.row_number().over(Window.orderBy(F.desc("n_puts"), F.asc("row_key")))
                      .cast("int").alias("rank"), "row_key", "n_puts")


def put_changes(puts: DataFrame, slice_width: int = 1_000_000) -> DataFrame:
    """Each put with the value it replaced and whether it changed the cell.

    Uses a slice-wise lag, so a cell overwritten very often is still spread
    over many tasks.
    """
    p = puts.select("seq", *CELL, "value")
    with_prev = lag_by_slices(p, CELL, "seq", "value", "prev_value", slice_width)
    return with_prev.withColumn(
        "changed", F.col("prev_value").isNull() | (F.col("prev_value") != F.col("value")))
