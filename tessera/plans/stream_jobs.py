"""Stream jobs over delivered lines (``feed_lines``) and watched files (``text_lines``).

Each job replays its table through a real Structured Streaming pipeline
(file source, checkpoints, ``availableNow`` trigger) into sinks under a fresh
job folder, and returns the sink contents read back.  Pointed at a folder
that keeps receiving files, the same pipelines run continuously.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.ordered import top_k_per_group
from tessera.operators.stream_batch import first_deliveries
from tessera.functions.text import word_tokens
from tessera.session import job_dir
from tessera.sources.tables import read_table, table_path
from tessera.streaming import counts as SC
from tessera.streaming.files import (batch_word_counts, expand_ranges, land_changed_versions, next_poll,
                                     manifest_versions, rolling_ranges)
from tessera.streaming.heavy_hitters import FrequentItems
from tessera.streaming.message_log import MESSAGE_SCHEMA, MessageLog, run_available
from tessera.streaming.polls import poll_word_counts, polled_totals
from tessera.streaming.sinks import ChangeLog, UpdateLog, read_batches
from tessera.streaming.sources import feed_stream, replay_in_order, text_stream

# DuckDB: the first delivery of every message, and its space / word tokens.
FIRSTS_SQL = """
WITH firsts AS (SELECT msg_id, arg_min_null(source, arrival_ts) AS source, arg_min_null(event_ts, arrival_ts) AS event_ts,
                       arg_min_null(value, arrival_ts) AS value, min(arrival_ts) AS arrival_ts, count(*) AS deliveries
                FROM feed_lines GROUP BY msg_id),
toks AS (SELECT arrival_ts, unnest(CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
                                        ELSE string_split(rtrim(value, ' '), ' ') END) AS word FROM firsts)
"""

BATCH_WORD_COUNT_SQL = FIRSTS_SQL + """
SELECT to_timestamp(floor(epoch(arrival_ts) / 2) * 2) AS batch_start, word, count(*) AS n
FROM toks GROUP BY 1, 2
"""
SLIDING_SQL = FIRSTS_SQL + """
, w AS (SELECT to_timestamp(floor(epoch(arrival_ts) / 6) * 6 - 6 * i) AS window_start, word
        FROM toks, range(0, 5) r(i))
SELECT window_start, window_start + INTERVAL 30 SECOND AS window_end, word, count(*) AS n FROM w GROUP BY 1, 3
"""
ARCHIVE_SQL = f"""
SELECT to_timestamp(ceil(epoch(window_end) / 60) * 60) AS minute, window_end, word, n
FROM ({SLIDING_SQL})
"""
WINDOW_CORRECTIONS_SQL = FIRSTS_SQL + """
, w AS (SELECT to_timestamp(floor(epoch(event_ts) / 6) * 6 - 6 * i) AS window_start, arrival_ts,
               unnest(CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
                           ELSE string_split(rtrim(value, ' '), ' ') END) AS word
        FROM firsts, range(0, 5) r(i) WHERE event_ts IS NOT NULL),
late AS (SELECT *, arrival_ts >= to_timestamp(ceil((epoch(window_start) + 30) / 60) * 60) AS is_late FROM w)
SELECT window_start, window_start + INTERVAL 30 SECOND AS window_end, word, count(*) FILTER (NOT is_late) AS n_archived,
       count(*) FILTER (is_late) AS n_late, count(*) AS n FROM late GROUP BY 1, 3
"""
PREVIEW_SQL = f"""
SELECT batch_start, rank, word, n FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY batch_start ORDER BY n DESC, word) AS INT) AS rank
  FROM ({BATCH_WORD_COUNT_SQL})) WHERE rank <= 10
"""
RUNNING_TOTALS_SQL = """
WITH firsts AS (SELECT msg_id, arg_min_null(value, arrival_ts) AS value FROM feed_lines GROUP BY msg_id)
SELECT word, count(*) AS n FROM (
  SELECT unnest(list_transform(list_filter(regexp_split_to_array(value, '[^A-Za-z0-9_]+'), lambda x: x <> ''),
                               lambda x: lower(x))) AS word FROM firsts) GROUP BY word
"""
DEDUP_SQL = """
SELECT msg_id, arg_min_null(source, arrival_ts) AS source, arg_min_null(event_ts, arrival_ts) AS event_ts, arg_min_null(value, arrival_ts) AS value,
       min(arrival_ts) AS first_arrival_ts, count(*) AS deliveries
FROM feed_lines GROUP BY msg_id
"""
LATE_SQL = FIRSTS_SQL + """
, fronts AS (SELECT arrival_ts, max(max_ev) OVER (ORDER BY arrival_ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS front
             FROM (SELECT arrival_ts, max(event_ts) AS max_ev FROM firsts GROUP BY arrival_ts))
SELECT f.msg_id, f.source, f.event_ts, f.arrival_ts,
       (epoch_us(x.front) - epoch_us(f.event_ts)) / 1e6 AS behind_s
FROM firsts f JOIN fronts x USING (arrival_ts)
WHERE f.event_ts IS NOT NULL AND f.event_ts < x.front - INTERVAL 10 MINUTE
"""
SOURCE_MINUTE_SQL = """
WITH firsts AS (SELECT msg_id, arg_min_null(source, arrival_ts) AS source, arg_min_null(event_ts, arrival_ts) AS event_ts,
                       arg_min_null(value, arrival_ts) AS value FROM feed_lines GROUP BY msg_id)
SELECT source, date_trunc('minute', event_ts) AS minute_start, count(*) AS n_messages,
       CAST(sum(len(CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
                         ELSE string_split(rtrim(value, ' '), ' ') END)) AS BIGINT) AS n_tokens
FROM firsts WHERE event_ts IS NOT NULL GROUP BY 1, 2
"""
TOP_WORDS_PER_MINUTE_SQL = FIRSTS_SQL + """
SELECT minute_start, rank, word, n FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY minute_start ORDER BY n DESC, word) AS INT) AS rank
  FROM (SELECT date_trunc('minute', arrival_ts) AS minute_start, word, count(*) AS n FROM toks GROUP BY 1, 2))
WHERE rank <= 10
"""
CHANGED_FILES_SQL = """
WITH v AS (SELECT file_path, file_mtime, count(DISTINCT line_no) AS n_lines FROM text_lines GROUP BY 1, 2)
SELECT file_path, file_mtime,
       row_number() OVER (PARTITION BY file_path ORDER BY file_mtime) = 1 AS is_new, n_lines,
       CAST(row_number() OVER (PARTITION BY file_path ORDER BY file_mtime) AS INT) AS version
FROM v
"""
ROLLING_SQL = """
WITH rows AS (SELECT DISTINCT file_path, file_mtime, line_no, line FROM text_lines),
toks AS (SELECT unnest(list_transform(list_filter(regexp_split_to_array(line, '[^A-Za-z0-9_]+'),
                                                  lambda x: x <> ''), lambda x: lower(x))) AS word FROM rows),
totals AS (SELECT word, count(*) AS total FROM toks GROUP BY word)
SELECT word, CAST(n AS BIGINT) AS n FROM totals, generate_series(1, total) g(n)
"""

LATE_REDELIVERIES_SQL = """
WITH rows AS (SELECT *, min(arrival_ts) OVER (PARTITION BY msg_id) AS first_ts FROM feed_lines)
SELECT source, date_trunc('hour', arrival_ts) AS hour_start, count(*) AS n_redeliveries,
       count(DISTINCT msg_id) AS n_messages, max(epoch_us(arrival_ts) - epoch_us(first_ts)) / 1e6 AS max_gap_s
FROM rows WHERE arrival_ts > first_ts GROUP BY ALL
"""

POLLED_WORD_COUNT_SQL = """
WITH due AS (SELECT DISTINCT file_path, file_mtime, to_timestamp(ceil(epoch_us(file_mtime) / 1e6)) AS poll_ts FROM text_lines),
read AS (SELECT file_path, poll_ts, max(file_mtime) AS file_mtime FROM due GROUP BY ALL),
rows AS (SELECT DISTINCT r.poll_ts, t.file_path, t.line_no, t.line FROM text_lines t JOIN read r USING (file_path, file_mtime)),
toks AS (SELECT poll_ts, unnest(list_transform(list_filter(regexp_split_to_array(line, '[^A-Za-z0-9_]+'),
                                                           lambda x: x <> ''), lambda x: lower(x))) AS word FROM rows)
SELECT poll_ts, word, count(*) AS n_read,
       CAST(sum(count(*)) OVER (PARTITION BY word ORDER BY poll_ts) AS BIGINT) AS n_total
FROM toks GROUP BY poll_ts, word
"""


def _feed(spark: SparkSession, root: str) -> DataFrame:
    return feed_stream(spark, table_path(root, "feed_lines"))


def _log(spark: SparkSession, root: str, out: str) -> MessageLog:
    """Run the dedup stage over the replayed feed and return its message log."""
    log = MessageLog(f"{out}/log")
    run_available(log.start(_feed(spark, root), f"{out}/checkpoints/log"))
    return log


def stream_dedup_messages(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One row per message: first arrival and number of deliveries (exactly-once log)."""
    out = out or job_dir(spark, "stream_dedup_messages")
    return _log(spark, root, out).table(spark).select(
        "msg_id", "source", "event_ts", "value", "first_arrival_ts", "deliveries")


def _batch_counts(spark: SparkSession, root: str, out: str, show_rows: int = 0) -> DataFrame:
    log = _log(spark, root, out)
    sink = ChangeLog(f"{out}/batch_counts", "batch_start timestamp, word string, n bigint", ["batch_start", "word"], show_rows)
    run_available(SC.start_batches(log.changes_stream(spark), lambda rows, i: sink(SC.slot_changes(rows, 2, "batch_start"), i),
                                   f"{out}/checkpoints/batch_counts"))
    return sink.totals(spark)


def stream_batch_word_count_job(spark: SparkSession, root: str, out: str | None = None,
                                show_rows: int = 10) -> DataFrame:
    """Word counts that restart with every 2-second arrival batch; shows each batch's rows."""
    out = out or job_dir(spark, "stream_batch_word_count")
    return _batch_counts(spark, root, out, show_rows).select("batch_start", "word", "n")


def stream_preview(spark: SparkSession, root: str, out: str | None = None, rows: int = 10) -> DataFrame:
    """The ``rows`` most frequent words of each 2-second batch (ties by word bytes)."""
    out = out or job_dir(spark, "stream_preview")
    counts = _batch_counts(spark, root, out)
    top = top_k_per_group(counts, "batch_start", [F.desc("n"), F.asc("word")], rows, salt_col="word")
    return top.select("batch_start", "rank", "word", "n")


def _sliding(spark: SparkSession, root: str, out: str, show_rows: int = 0) -> DataFrame:
    log = _log(spark, root, out)
    archive = SC.WindowArchive(f"{out}/archive", show_rows=show_rows)
    run_available(SC.start_batches(log.changes_stream(spark), lambda rows, i: archive(SC.window_changes(rows), i),
                                   f"{out}/checkpoints/sliding"))
    return archive.read(spark)


def sliding_window_count_job(spark: SparkSession, root: str, out: str | None = None,
                             show_rows: int = 10) -> DataFrame:
    """30-second windows every 6 seconds of word counts, archived per minute; late lines correct them."""
    out = out or job_dir(spark, "sliding_window_count")
    return _sliding(spark, root, out, show_rows).select("window_start", "window_end", "word", "n")


def stream_window_archive(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The per-minute archive of sliding-window counts, window ends kept apart."""
    out = out or job_dir(spark, "stream_window_archive")
    return _sliding(spark, root, out).select("minute", "window_end", "word", "n")


def stream_running_totals(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Case-insensitive word totals, updated after every batch; the final totals are returned."""
    out = out or job_dir(spark, "stream_running_totals")
    log = _log(spark, root, out)
    sink = UpdateLog(f"{out}/totals", "word string, n bigint", ["word"])
    run_available(SC.start_update(SC.running_totals(log.changes_stream(spark)), sink,
                                  f"{out}/checkpoints/totals"))
    return sink.latest(spark).select("word", "n")


def phrase_changes(changes: DataFrame) -> DataFrame:
    """``item, n``: two-word phrases that a batch of the message log adds."""
    words = F.col("words")
    pairs = F.transform(F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0))), lambda w, i: F.concat_ws(" ", words[i], w))
    return (changes.select("sign", word_tokens("value").alias("words")).select("sign", F.explode(pairs).alias("item"))
            .groupBy("item").agg(F.sum("sign").alias("n")).where("n <> 0"))


def stream_frequent_phrases(spark: SparkSession, root: str, out: str | None = None, share: float = 0.001) -> DataFrame:
    """Two-word phrases that make up a thousandth of all phrases of the line stream."""
    out = out or job_dir(spark, "stream_frequent_phrases")
    log, phrases = _log(spark, root, out), FrequentItems(f"{out}/phrases")
    run_available(SC.start_batches(log.changes_stream(spark), lambda rows, i: phrases.add(phrase_changes(rows), i),
                                   f"{out}/checkpoints/phrases"))
    return phrases.frequent(spark, share).withColumnRenamed("item", "phrase")


def stream_source_minute_counts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Messages and tokens per source and event-time minute."""
    out = out or job_dir(spark, "stream_source_minute_counts")
    log = _log(spark, root, out)
    sink = UpdateLog(f"{out}/source_minutes",
                     "source string, minute_start timestamp, n_messages bigint, n_tokens bigint",
                     ["source", "minute_start"])
    run_available(SC.start_update(SC.source_minute_counts(log.changes_stream(spark)), sink,
                                  f"{out}/checkpoints/source_minutes"))
    return sink.latest(spark).select("source", "minute_start", "n_messages", "n_tokens")


def stream_top_words_per_minute(spark: SparkSession, root: str, out: str | None = None,
                                k: int = 10) -> DataFrame:
    """Top ``k`` words of each arrival minute."""
    out = out or job_dir(spark, "stream_top_words_per_minute")
    log = _log(spark, root, out)
    sink = ChangeLog(f"{out}/minute_words", "minute_start timestamp, word string, n bigint", ["minute_start", "word"])
    run_available(SC.start_batches(log.changes_stream(spark), lambda rows, i: sink(SC.slot_changes(rows, 60, "minute_start"), i),
                                   f"{out}/checkpoints/minute_words"))
    top = top_k_per_group(sink.totals(spark), "minute_start", [F.desc("n"), F.asc("word")], k,
                          salt_col="word")
    return top.select("minute_start", "rank", "word", "n")


def stream_window_distinct_words_approx(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per arrival minute: exact tokens and an HLL-sketch estimate of distinct words."""
    out = out or job_dir(spark, "stream_window_distinct_words")
    log = _log(spark, root, out)
    schema = "minute_start timestamp, n_tokens bigint, sketch binary, reduced boolean"
    sink = ChangeLog(f"{out}/minute_sketches", schema, ["minute_start"])
    run_available(SC.start_batches(log.changes_stream(spark), lambda rows, i: sink(SC.minute_sketches(rows), i),
                                   f"{out}/checkpoints/minute_sketches"))
    return SC.distinct_words(read_batches(spark, sink.path, schema), log.messages(spark))


def stream_window_corrections_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Event-time windows as archived each minute, and what late lines corrected afterwards."""
    out = out or job_dir(spark, "stream_window_corrections")
    log = _log(spark, root, out)
    schema = "minute timestamp, window_start timestamp, window_end timestamp, word string, n_archived bigint, n_late bigint"
    archive = ChangeLog(f"{out}/archive", schema, ["minute", "window_start", "window_end", "word"])
    run_available(SC.start_batches(log.changes_stream(spark), lambda rows, i: archive(SC.late_window_changes(rows), i),
                                   f"{out}/checkpoints/archive"))
    return archive.totals(spark).select("window_start", "window_end", "word", "n_archived", "n_late",
                                        (F.col("n_archived") + F.col("n_late")).alias("n"))


def stream_delivery_latency(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Per source: messages, and approximate median and 99th percentile delivery delay (s)."""
    msgs = first_deliveries(read_table(spark, root, "feed_lines")).where(F.col("event_ts").isNotNull())
    delay = (F.unix_micros("arrival_ts") - F.unix_micros("event_ts")) / 1e6
    q = F.percentile_approx(delay, [0.5, 0.99], accuracy)
    return (msgs.groupBy("source").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("source", "n", F.col("q")[0].alias("p50_s"), F.col("q")[1].alias("p99_s")))


def late_messages(msgs: DataFrame, allowed_seconds: int = 600) -> DataFrame:
    """Messages whose event time trails the event-time front of earlier arrivals by too much.

    front(m) is the greatest event time among messages that first arrived
    strictly before m.  Per distinct arrival time the greatest event time is
    taken, a running maximum runs over those (sorted, range-partitioned, with
    per-partition carries), and the result is joined back on arrival time.
    """
    per_arrival = msgs.groupBy("arrival_ts").agg(F.max("event_ts").alias("max_ev"))
    fronts = _exclusive_running_max(per_arrival, "arrival_ts", "max_ev", "front")
    m = msgs.where(F.col("event_ts").isNotNull()).join(fronts, "arrival_ts")
    late = m.where(F.col("event_ts") < F.col("front") - F.expr(f"INTERVAL {allowed_seconds} SECONDS"))
    return late.select("msg_id", "source", "event_ts", "arrival_ts",
                       ((F.unix_micros("front") - F.unix_micros("event_ts")) / 1e6).alias("behind_s"))


def _exclusive_running_max(df: DataFrame, order_col: str, value_col: str, out_col: str) -> DataFrame:
    """Running maximum of ``value_col`` over rows strictly before each (unique) ``order_col``."""
    ranged = df.repartitionByRange(order_col).withColumn("_pid", F.spark_partition_id()).checkpoint()
    part_max = ranged.groupBy("_pid").agg(F.max(value_col).alias("_pmax"))
    carry = part_max.withColumn("_carry", F.max("_pmax").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).select("_pid", "_carry")
    local = F.max(value_col).over(Window.partitionBy("_pid").orderBy(order_col)
                                  .rowsBetween(Window.unboundedPreceding, -1))
    return (ranged.withColumn("_local", local).join(F.broadcast(carry), "_pid")
            .select(order_col, F.greatest("_local", "_carry").alias(out_col)))


def stream_late_messages(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Messages arriving more than ten minutes behind the event-time front of the stream."""
    out = out or job_dir(spark, "stream_late_messages")
    return late_messages(_log(spark, root, out).messages(spark))


def late_redeliveries(rows: DataFrame) -> DataFrame:
    """Per source and hour, the deliveries that came after their message's first arrival.

    ``rows`` has ``msg_id, source, arrival_ts`` of every delivery.  Equal
    deliveries are counted before anything is joined, so a message that is
    sent again and again stays a few rows.
    """
    copies = rows.groupBy("msg_id", "source", "arrival_ts").agg(F.count(F.lit(1)).alias("n"))
    firsts = rows.groupBy("msg_id").agg(F.min("arrival_ts").alias("first_ts"))
    gap = (F.unix_micros("arrival_ts") - F.unix_micros("first_ts")) / 1e6
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("arrival_ts") / 3600) * 3600)
    return (copies.join(firsts, "msg_id").where("arrival_ts > first_ts")
            .groupBy("source", hour.alias("hour_start"), "msg_id").agg(F.sum("n").alias("n"), F.max(gap).alias("gap"))
            .groupBy("source", "hour_start").agg(F.sum("n").alias("n_redeliveries"), F.count(F.lit(1)).alias("n_messages"),
                                                 F.max("gap").alias("max_gap_s")))


def stream_late_redeliveries(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Redeliveries of already logged messages per source and hour, as the feed lands in a table."""
    out = out or job_dir(spark, "stream_late_redeliveries")
    landing = (_feed(spark, root).select("msg_id", "source", "arrival_ts").writeStream.format("parquet")
               .option("checkpointLocation", f"{out}/checkpoints/arrivals").trigger(availableNow=True))
    run_available(landing.start(f"{out}/arrivals"))
    return late_redeliveries(spark.read.schema("msg_id bigint, source string, arrival_ts timestamp")
                             .parquet(f"{out}/arrivals"))


def event_time_window_counts(spark: SparkSession, root: str, out: str | None = None,
                             watermark: str = "10 minutes", slice_seconds: int = 3600) -> DataFrame:
    """Sliding word counts on event time; lines later than the watermark are dropped.

    The logged messages are replayed in arrival order, one arrival slice per
    micro-batch, so the event-time watermark (latest event time seen minus
    ``watermark``) advances as it would on the live stream, and lines whose
    event time is already behind it are dropped.  Windows are returned once the
    watermark has passed their end; the ones still open at the end of the input
    wait until later data arrives.
    """
    out = out or job_dir(spark, "event_time_window_counts")
    log = _log(spark, root, out)
    replay = replay_in_order(log.messages(spark), "arrival_ts", f"{out}/replay", slice_seconds)
    msgs = spark.readStream.schema(MESSAGE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(replay)
    windows = SC.EventWindows(f"{out}/event_windows", watermark)
    run_available(SC.start_batches(msgs, windows, f"{out}/checkpoints/event_windows"))
    return windows.closed(spark)


def stream_changed_files(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Detect new and modified file versions, land their lines, and list what was landed."""
    out = out or job_dir(spark, "stream_changed_files")
    land_changed_versions(spark, read_table(spark, root, "text_lines"), f"{out}/landing",
                          f"{out}/manifest", next_poll(spark, f"{out}/manifest"))
    return manifest_versions(spark, f"{out}/manifest")


def rolling_word_count_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Running per-word totals over watched files, one output per token; changed files count again."""
    out = out or job_dir(spark, "rolling_word_count")
    land_changed_versions(spark, read_table(spark, root, "text_lines"), f"{out}/landing",
                          f"{out}/manifest", next_poll(spark, f"{out}/manifest"))
    lines = text_stream(spark, f"{out}/landing")
    toks = lines.select(F.explode(word_tokens("value")).alias("word"))
    run_available(batch_word_counts(toks, f"{out}/counts", f"{out}/checkpoints/counts"))
    return expand_ranges(rolling_ranges(spark, f"{out}/counts"))


def polled_word_count_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Words read by each one-second poll of watched files, with their running totals.

    Polls until no file has changed; started again with the same ``out``, it
    reads only versions that came since.
    """
    store = out or job_dir(spark, "polled_word_count")
    while poll_word_counts(read_table(spark, root, "text_lines"), store):
        pass
    return polled_totals(spark, store)
