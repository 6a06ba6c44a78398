"""User events as streams: every row once, and summaries that merge in any order.

A stream of events is first copied to a log without exact repeats.  The jobs on the
log keep, per batch, small summaries per user and slot of time.  Summaries of one slot
merge by minimum, maximum and sum, so it makes no difference in which order or in how
many batches events are read, and a very active user costs no more than the slots they
are active in.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.streaming.counts import start_batches
from tessera.streaming.message_log import run_available
from tessera.streaming.sinks import commit, committed, read_batches, write_batch
from tessera.streaming.sources import watch_path

EVENT_SCHEMA = "event_id bigint, ts timestamp, user_id bigint, event_type string, value double, props string"
PAIR_SCHEMA = "user_id bigint, purchase_id bigint, purchase_ts timestamp, view_id bigint, view_ts timestamp"
SUMMARY_SCHEMA = "user_id bigint, slot bigint, first timestamp, last timestamp, n bigint"


def log_events(spark: SparkSession, path: str, out: str) -> str:
    """Copy what is new in the events at ``path`` to a log without exact repeats; returns the log's folder."""
    events = spark.readStream.schema(EVENT_SCHEMA).parquet(watch_path(path)).dropDuplicates()
    run_available(events.writeStream.format("parquet").option("checkpointLocation", f"{out}/checkpoints/events")
                  .trigger(availableNow=True).start(f"{out}/events"))
    return f"{out}/events"


def event_stream(spark: SparkSession, log: str, lateness: str | None = None) -> DataFrame:
    """Logged events; with ``lateness``, state is forgotten that much behind the latest event."""
    events = spark.readStream.schema(EVENT_SCHEMA).parquet(log)
    return events.withWatermark("ts", lateness) if lateness else events


def views_before_purchases(purchases: DataFrame, views: DataFrame, minutes: int = 30) -> DataFrame:
    """Pairs of a purchase and a view by the same user in the ``minutes`` before it, from two tables or two streams."""
    p = purchases.where("event_type = 'purchase'").select("user_id", F.col("event_id").alias("purchase_id"), F.col("ts").alias("purchase_ts"))
    v = views.where("event_type = 'view'").select(F.col("user_id").alias("viewer"), F.col("event_id").alias("view_id"), F.col("ts").alias("view_ts"))
    near = F.expr(f"user_id = viewer and view_ts <= purchase_ts and view_ts >= purchase_ts - interval {minutes} minutes")
    return p.join(v, near).drop("viewer")


def join_views(spark: SparkSession, log: str, out: str, lateness: str | None = None) -> DataFrame:
    """Run the stream join over new events and return all pairs found so far.

    Both sides wait in the state store for partners that are read later.  Without
    ``lateness`` they wait for ever, so every pair is found; with it, state stays
    bounded and events that come later than that are lost.
    """
    pairs = views_before_purchases(event_stream(spark, log, lateness), event_stream(spark, log, lateness))
    run_available(pairs.writeStream.format("parquet").option("checkpointLocation", f"{out}/checkpoints/pairs")
                  .trigger(availableNow=True).start(f"{out}/pairs"))
    return spark.read.schema(PAIR_SCHEMA).parquet(f"{out}/pairs")


def summarise(spark: SparkSession, log: str, out: str, name: str, slots: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Keep ``slots`` of every new batch of events and return the merged summaries (``SUMMARY_SCHEMA``) of all."""
    path = f"{out}/{name}"

    def keep(events: DataFrame, batch_id: int) -> None:
        if not committed(spark, path, batch_id):
            write_batch(slots(events.where("ts is not null and user_id is not null")), path, batch_id)
            commit(spark, path, batch_id)

    run_available(start_batches(event_stream(spark, log), keep, f"{out}/checkpoints/{name}"))
    return merged(read_batches(spark, path, SUMMARY_SCHEMA))


def merged(summaries: DataFrame) -> DataFrame:
    return summaries.groupBy("user_id", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("n"))


def slots(events: DataFrame, seconds: int) -> DataFrame:
    """First and last event and number of events per user and slot of ``seconds``, aligned to the epoch."""
    slot = F.floor(F.unix_micros("ts") / F.lit(seconds * 1_000_000)).alias("slot")
    return merged(events.select("user_id", slot, F.col("ts").alias("first"), F.col("ts").alias("last"), F.lit(1).alias("n")))


def sessions(summaries: DataFrame, idle_seconds: int = 1800) -> DataFrame:
    """Sessions that end after ``idle_seconds`` without an event, from slots of that length.

    Events in one slot are never that far apart, so a session is a chain of slots
    in which each begins soon enough after the one before.
    """
    by_time = Window.partitionBy("user_id").orderBy("slot")
    gap = F.unix_micros("first") - F.unix_micros(F.lag("last").over(by_time))
    starts = F.when(gap < idle_seconds * 1_000_000, 0).otherwise(1)
    return (summaries.withColumn("starts", starts).withColumn("session", F.sum("starts").over(by_time))
            .groupBy("user_id", "session").agg(F.min("first").alias("session_start"), F.max("last").alias("session_end"), F.sum("n").alias("n_events"))
            .drop("session"))


def without_purchase(signups: DataFrame, purchases: DataFrame, front, days: int = 7) -> DataFrame:
    """``user_id, signup_ts`` of users whose ``days`` after their first sign-up are over at ``front`` and hold no purchase.

    ``signups`` and ``purchases`` are summaries in slots of ``days``.  The days after
    a sign-up reach from its slot into the next: a purchase lies in them if the last
    one of the first slot is not earlier than the sign-up, or the first one of the
    next slot is not later than the end.
    """
    length = F.expr(f"interval {days * 24} hours")
    first = signups.groupBy("user_id").agg(F.min("first").alias("signup_ts"), F.min("slot").alias("from_slot"))
    over = first.where(F.col("signup_ts") + length <= F.lit(front)).withColumn("slot", F.explode(F.array("from_slot", F.col("from_slot") + 1)))
    inside = F.when(F.col("slot") == F.col("from_slot"), F.col("last") >= F.col("signup_ts")).otherwise(F.col("first") <= F.col("signup_ts") + length)
    return (over.join(purchases, ["user_id", "slot"], "left").groupBy("user_id", "signup_ts")
            .agg(F.max(F.coalesce(inside, F.lit(False))).alias("bought")).where("not bought").drop("bought"))


def last_clicks(events: DataFrame) -> DataFrame:
    """For every purchase, the same user's latest click before it.

    Each user's events are cut into days.  Within a day a running maximum finds the
    click; the latest click of earlier days is carried over, from one row per user and
    day, so even a user with most of the events is spread over many tasks.
    """
    known = events.distinct().where("event_type in ('purchase', 'click')")
    placed = known.where("ts is not null and user_id is not null").select(
        "event_id", "user_id", "ts", F.to_date("ts").alias("day"), (F.col("event_type") == "purchase").alias("bought"),
        F.when(F.col("event_type") == "click", F.struct("ts", "event_id")).alias("click"))
    earlier = Window.partitionBy("user_id", "day").orderBy(F.unix_micros("ts")).rangeBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = (placed.groupBy("user_id", "day").agg(F.max("click").alias("click"))
               .select("user_id", "day", F.max("click").over(before).alias("carried")))
    found = (placed.withColumn("same_day", F.max("click").over(earlier)).where("bought").join(carried, ["user_id", "day"])
             .withColumn("found", F.coalesce("same_day", "carried")))
    columns = [F.col("event_id").alias("purchase_id"), "user_id", F.col("ts").alias("purchase_ts")]
    lost = known.where("event_type = 'purchase' and (ts is null or user_id is null)")
    return (found.select(*columns, F.col("found.event_id").alias("click_id"), F.col("found.ts").alias("click_ts"))
            .unionByName(lost.select(*columns, F.lit(None).cast("long").alias("click_id"), F.lit(None).cast("timestamp").alias("click_ts"))))
