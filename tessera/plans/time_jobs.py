"""Date-time conversion jobs: strict parsing of ``time_texts`` and formatting stream times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.times import format_ts, parse_strict
from tessera.operators.stream_batch import first_deliveries
from tessera.session import job_dir
from tessera.sources.tables import read_table

# The patterns the converted texts are written in (Java pattern letters).
KNOWN_PATTERNS = ("yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss", "yyyyMMdd", "dd/MM/yyyy HH:mm")

_DUCK_SHAPE = ("'^' || replace(replace(replace(replace(replace(replace(pattern, 'yyyy', '[0-9]{4}'), "
               "'MM', '[0-9]{2}'), 'dd', '[0-9]{2}'), 'HH', '[0-9]{2}'), 'mm', '[0-9]{2}'), "
               "'ss', '[0-9]{2}') || '$'")
_DUCK_PARSE = ("CASE pattern WHEN 'yyyy-MM-dd' THEN try_strptime(raw, '%Y-%m-%d') "
               "WHEN 'yyyy-MM-dd HH:mm:ss' THEN try_strptime(raw, '%Y-%m-%d %H:%M:%S') "
               "WHEN 'yyyyMMdd' THEN try_strptime(raw, '%Y%m%d') "
               "WHEN 'dd/MM/yyyy HH:mm' THEN try_strptime(raw, '%d/%m/%Y %H:%M') END")

PARSED_SQL = f"""
WITH parsed AS (
  SELECT rec_id, pattern, raw,
         CASE WHEN regexp_matches(raw, {_DUCK_SHAPE}) THEN {_DUCK_PARSE} END AS ts
  FROM time_texts)
"""

PARSE_TIME_TEXTS_SQL = PARSED_SQL + """
SELECT rec_id, pattern, raw, ts, ts IS NOT NULL AS ok FROM parsed
"""

TIME_PARSE_SUMMARY_SQL = PARSED_SQL + """
SELECT pattern, count(*) AS n, count(ts) AS n_ok, count(*) - count(ts) AS n_rejected,
       min(ts) AS min_ts, max(ts) AS max_ts
FROM parsed GROUP BY pattern
"""

FORMAT_EVENT_TIMES_SQL = """
SELECT msg_id, strftime(arg_min_null(event_ts, arrival_ts) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%g') AS event_text,
       strftime(min(arrival_ts) AT TIME ZONE 'UTC', '%Y%m%d%H') AS arrival_hour
FROM feed_lines GROUP BY msg_id
"""


class RejectedRows(ValueError):
    """Raised by strict parsing when some text does not follow its pattern."""


def parse_timestamps(texts: DataFrame, raw: str = "raw", pattern: str = "pattern") -> DataFrame:
    """Add ``ts`` (strictly parsed, UTC) and ``ok`` to rows of text and pattern."""
    ts = parse_strict(raw, pattern, KNOWN_PATTERNS)
    return texts.withColumn("ts", ts).withColumn("ok", F.col("ts").isNotNull())


def parse_time_texts(spark: SparkSession, root: str, strict: bool = False,
                     out: str | None = None) -> DataFrame:
    """Convert date-time texts; rows that do not parse are written to a rejected output.

    With ``strict=True`` the job fails on the first rejected row instead.
    """
    parsed = parse_timestamps(read_table(spark, root, "time_texts")).select(
        "rec_id", "pattern", "raw", "ts", "ok")
    rejected = parsed.where(~F.col("ok"))
    if strict:
        bad = rejected.take(1)
        if bad:
            raise RejectedRows(f"rec_id {bad[0]['rec_id']}: {bad[0]['raw']!r} does not match "
                               f"{bad[0]['pattern']!r}")
    out = out or job_dir(spark, "parse_time_texts")
    rejected.write.mode("overwrite").parquet(f"{out}/rejected")
    return parsed


def time_parse_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per pattern: rows, parsed, rejected and the parsed range."""
    parsed = parse_timestamps(read_table(spark, root, "time_texts"))
    return parsed.groupBy("pattern").agg(
        F.count(F.lit(1)).alias("n"),
        F.count("ts").alias("n_ok"),
        (F.count(F.lit(1)) - F.count("ts")).alias("n_rejected"),
        F.min("ts").alias("min_ts"),
        F.max("ts").alias("max_ts"),
    )


def format_event_times(spark: SparkSession, root: str) -> DataFrame:
    """Event time as ``yyyy-MM-dd HH:mm:ss.SSS`` and first-arrival hour as ``yyyyMMddHH``."""
    msgs = first_deliveries(read_table(spark, root, "feed_lines"))
    return msgs.select("msg_id", format_ts("event_ts", "yyyy-MM-dd HH:mm:ss.SSS").alias("event_text"),
                       format_ts("arrival_ts", "yyyyMMddHH").alias("arrival_hour"))
