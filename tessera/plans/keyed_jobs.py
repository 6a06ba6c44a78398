"""Keyed-store jobs over the put log ``cell_puts`` (and ``key_requests``, ``scan_ranges``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import keyed as K
from tessera.session import job_dir
from tessera.sources.cell_store import batch_report, put_batch
from tessera.sources.tables import read_slice, read_table, write_slices

CURRENT_CELLS_SQL = """
WITH cur AS (SELECT row_key, family, qualifier, arg_max(value, seq) AS value, max(seq) AS seq,
                    count(*) AS n_versions
             FROM cell_puts GROUP BY row_key, family, qualifier)
"""

BULK_PUT_SCAN_SQL = CURRENT_CELLS_SQL + """
SELECT row_key, max(CASE WHEN qualifier = 'a' THEN value END) AS value
FROM cur WHERE family = 'cf1' AND row_key >= 'a' AND row_key < 'z' GROUP BY row_key
"""

COMPACTION_SQL = CURRENT_CELLS_SQL + "SELECT * FROM cur"

BATCH_GET_SQL = CURRENT_CELLS_SQL + """
SELECT r.req_id, r.batch_id, r.pos, r.row_key, c.value
FROM key_requests r LEFT JOIN (SELECT row_key, value FROM cur WHERE family = 'cf1' AND qualifier = 'a') c
USING (row_key)
"""

KV_GET_SQL = CURRENT_CELLS_SQL + """
SELECT 'user7' AS row_key,
       (SELECT value FROM cur WHERE row_key = 'user7' AND family = 'cf1' AND qualifier = 'a') AS value
"""

RANGE_ROWS_SQL = CURRENT_CELLS_SQL + """
, rows AS (SELECT row_key, list(DISTINCT family) AS families,
                  max(CASE WHEN family = 'cf1' AND qualifier = 'a' THEN value END) AS value
           FROM cur GROUP BY row_key)
"""

RANGE_SCAN_SQL = RANGE_ROWS_SQL + """
SELECT s.scan_id, r.row_key, r.value
FROM rows r JOIN scan_ranges s
  ON (s.start_key IS NULL OR r.row_key >= s.start_key) AND (s.stop_key IS NULL OR r.row_key < s.stop_key)
 AND (s.family IS NULL OR list_contains(r.families, s.family))
"""

RANGE_EXPORT_SQL = RANGE_ROWS_SQL + """
SELECT scan_id, row_number() OVER (PARTITION BY scan_id ORDER BY row_key) - 1 AS pos, row_key,
       coalesce(list_aggregate(list_transform(string_split(regexp_replace(upper(hex(value)), '(..)', '\\1,', 'g'), ','),
         lambda x: CASE WHEN x = '' THEN ''
                        WHEN x >= '20' AND x <= '7E' AND x <> '5C' THEN chr(('0x' || x)::INT)
                        ELSE '\\x' || x END), 'string_agg', ''), 'null') AS value_text
FROM (SELECT s.scan_id, r.row_key, r.value
      FROM rows r JOIN scan_ranges s
        ON (s.start_key IS NULL OR r.row_key >= s.start_key) AND (s.stop_key IS NULL OR r.row_key < s.stop_key))
"""

SNAPSHOT_AS_OF_SQL = """
SELECT row_key, family, qualifier, arg_max(value, seq) AS value, max(seq) AS seq
FROM cell_puts WHERE seq <= (SELECT (min(seq) + max(seq)) // 2 FROM cell_puts)
GROUP BY row_key, family, qualifier
"""

ROW_SUMMARY_SQL = """
SELECT row_key, count(*) AS n_puts, count(DISTINCT (family, qualifier)) AS n_cells,
       list_sort(list(DISTINCT family)) AS families, max(seq) AS last_seq,
       min(put_ts) AS first_put_ts, max(put_ts) AS last_put_ts
FROM cell_puts GROUP BY row_key
"""

HOT_ROWS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n_puts DESC, row_key) AS INT) AS rank, row_key, n_puts
FROM (SELECT row_key, count(*) AS n_puts FROM cell_puts GROUP BY row_key)
ORDER BY n_puts DESC, row_key LIMIT 20
"""

PUT_CHANGES_SQL = """
SELECT seq, row_key, family, qualifier, value, prev_value,
       prev_value IS NULL OR prev_value <> value AS changed
FROM (SELECT *, lag(value) OVER (PARTITION BY row_key, family, qualifier ORDER BY seq) AS prev_value
      FROM cell_puts)
"""
SCAN_PAGE_SQL = f"""
SELECT (row_number() OVER (ORDER BY row_key) - 1) // 100 AS page,
       CAST((row_number() OVER (ORDER BY row_key) - 1) % 100 AS INT) AS pos, row_key, value
FROM ({BULK_PUT_SCAN_SQL})
"""

PUT_BATCHES_SQL = """
WITH puts AS (SELECT *, date_trunc('hour', put_ts) AS h FROM cell_puts),
cells AS (SELECT h, row_key, family, qualifier, count(*) AS n, max(seq) AS seq FROM puts GROUP BY ALL),
met AS (SELECT *, max(seq) OVER (PARTITION BY row_key, family, qualifier ORDER BY h
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS met_seq FROM cells)
SELECT h AS batch_start, CAST(sum(n) AS BIGINT) AS n_puts, count(*) FILTER (met_seq IS NULL) AS n_created,
       count(*) FILTER (seq > met_seq) AS n_updated, count(*) FILTER (seq < met_seq) AS n_kept,
       CAST(sum(count(*) FILTER (met_seq IS NULL)) OVER (ORDER BY h) AS BIGINT) AS n_cells
FROM met GROUP BY h
"""


def _puts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "cell_puts")


def write_cells(cells: DataFrame, path: str) -> None:
    """Store compacted cells as a key-sorted Parquet table.

    Range partitioning on ``row_key`` plus a sort inside each file keeps the
    Parquet row-group min/max statistics tight, so key-range and point
    filters skip most of the table.
    """
    (cells.repartitionByRange("row_key").sortWithinPartitions("row_key", "family", "qualifier")
     .write.mode("overwrite").parquet(path))


def _within_ranges(puts: DataFrame, ranges: DataFrame) -> DataFrame:
    """Keep only puts whose key can fall in some range: the overall key bounds.

    The bounds are one aggregated row; as plain comparisons they reach the
    Parquet scan, so row groups outside every range are skipped.
    """
    b = ranges.agg(
        F.count_if(F.col("start_key").isNull()).alias("open_lo"), F.min("start_key").alias("lo"),
        F.count_if(F.col("stop_key").isNull()).alias("open_hi"), F.max("stop_key").alias("hi"),
    ).first()
    if b is None:
        return puts
    cond = F.lit(True)
    if b["open_lo"] == 0 and b["lo"] is not None:
        cond = cond & (F.col("row_key") >= b["lo"])
    if b["open_hi"] == 0 and b["hi"] is not None:
        cond = cond & (F.col("row_key") < b["hi"])
    return puts.where(cond)


def keyed_bulk_put_scan_job(spark: SparkSession, root: str, start: str = "a", stop: str = "z",
                            family: str = "cf1", qualifier: str = "a",
                            out: str | None = None) -> DataFrame:
    """Write all puts into the keyed table, then scan ``[start, stop)`` of one family.

    The scan reads the stored table with the key range and family pushed
    down to the Parquet reader.
    """
    out = out or job_dir(spark, "keyed_bulk_put_scan")
    write_cells(K.compact(_puts(spark, root)), f"{out}/cells")
    cells = spark.read.parquet(f"{out}/cells")
    hit = cells.where((F.col("row_key") >= start) & (F.col("row_key") < stop)
                      & (F.col("family") == family))
    return hit.groupBy("row_key").agg(
        F.max(F.when(F.col("qualifier") == qualifier, F.col("value"))).alias("value"))


def keyed_store_compaction_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Compact the put log into the current value of every cell and store it."""
    out = out or job_dir(spark, "keyed_store_compaction")
    write_cells(K.compact(_puts(spark, root)), f"{out}/cells")
    return spark.read.parquet(f"{out}/cells").select(
        "row_key", "family", "qualifier", "value", "seq", "n_versions")


def keyed_batch_get_job(spark: SparkSession, root: str) -> DataFrame:
    """Answer every batched point lookup of column cf1:a."""
    reqs = read_table(spark, root, "key_requests")
    got = K.multi_get(K.compact(_puts(spark, root)), reqs)
    return got.select("req_id", "batch_id", "pos", "row_key", "value")


def kv_get(spark: SparkSession, root: str, key: str = "user7") -> DataFrame:
    """Point lookup of one key's cf1:a value; the key filter reaches the Parquet scan."""
    puts = _puts(spark, root).where(F.col("row_key") == key)
    return K.get(puts, key)


def kv_range_scan(spark: SparkSession, root: str) -> DataFrame:
    """Rows of each requested key range that have a cell in its family, with cf1:a."""
    ranges = read_table(spark, root, "scan_ranges")
    rows = K.row_families(K.compact(_within_ranges(_puts(spark, root), ranges)))
    return K.scan_ranges(rows, ranges).select("scan_id", "row_key", "value")


def kv_range_export(spark: SparkSession, root: str) -> DataFrame:
    """Key-ordered export of each range over all families, values escaped to printable ASCII."""
    ranges = read_table(spark, root, "scan_ranges")
    rows = K.row_families(K.compact(_within_ranges(_puts(spark, root), ranges)))
    return K.export_ranges(rows, ranges)


def keyed_snapshot_as_of(spark: SparkSession, root: str, as_of_seq: int | None = None) -> DataFrame:
    """Cells as of a write sequence number (default: the middle of the logged seq range)."""
    puts = _puts(spark, root)
    if as_of_seq is None:
        as_of = puts.select(F.floor((F.min("seq") + F.max("seq")) / 2)).scalar()
    else:
        as_of = F.lit(as_of_seq)
    return K.snapshot_as_of(puts, as_of)


def keyed_row_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per row key: puts, cells, families, last seq and client-time span."""
    return K.row_summary(_puts(spark, root))


def keyed_hot_rows(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` row keys that received the most puts."""
    return K.hot_rows(_puts(spark, root), k)


def keyed_put_changes(spark: SparkSession, root: str) -> DataFrame:
    """Change log: every put with the value it replaced."""
    return K.put_changes(_puts(spark, root)).select(
        "seq", "row_key", "family", "qualifier", "value", "prev_value", "changed")


def keyed_scan_page(spark: SparkSession, root: str, start: str = "a", stop: str = "z", family: str = "cf1",
                    page_size: int = 100) -> DataFrame:
    """A key range of one family in key order, page by page."""
    puts = _puts(spark, root).where((F.col("row_key") >= start) & (F.col("row_key") < stop)
                                    & (F.col("family") == family))
    return K.scan_pages(K.row_families(K.compact(puts), family), page_size)


def keyed_put_batches_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Apply hourly batches of puts in time order to one store and report what each changed.

    Started again with the same ``out``, it goes on with the first hour not yet applied.
    """
    work = job_dir(spark, "keyed_put_batches")
    store = f"{out or work}/cells"
    puts = _puts(spark, root).withColumn("hour", F.floor(F.unix_seconds("put_ts") / 3600))
    for hour in write_slices(puts, "hour", f"{work}/hours"):
        put_batch(read_slice(spark, "hour", hour, f"{work}/hours"), store, hour)
    return batch_report(spark, store).select(
        F.timestamp_seconds(F.col("batch_id") * 3600).alias("batch_start"), "n_puts", "n_created", "n_updated",
        "n_kept", "n_cells")
