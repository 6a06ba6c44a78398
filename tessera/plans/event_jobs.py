"""User behaviour from the table ``events``: activity, sessions, and what led to a purchase or did not.

The stream jobs read the table as a stream; started again with the same ``out``, they
go on where they stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import job_dir
from tessera.sources.tables import read_table, table_path
from tessera.streaming import event_log

DAILY_SCHEMA = "user_id bigint, event_type string, n_events bigint, day date"

USER_ACTIVITY_SQL = """
WITH once AS (SELECT DISTINCT * FROM events WHERE ts IS NOT NULL AND user_id IS NOT NULL)
SELECT CAST(CAST(ts AS DATE) + CAST(i AS INTEGER) AS DATE) AS day, user_id, event_type, count(*) AS n_events
FROM once, range(30) r(i) GROUP BY ALL
"""

ONCE_SQL = "WITH once AS (SELECT DISTINCT * FROM events), placed AS (SELECT * FROM once WHERE ts IS NOT NULL AND user_id IS NOT NULL)\n"

SESSIONS_SQL = ONCE_SQL + """
, marked AS (SELECT *, coalesce(ts - lag(ts) OVER w >= INTERVAL 30 MINUTE, true) AS starts FROM placed WINDOW w AS (PARTITION BY user_id ORDER BY ts)),
numbered AS (SELECT *, sum(starts::INT) OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS session FROM marked)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS n_events FROM numbered GROUP BY user_id, session
"""

PURCHASE_VIEWS_SQL = ONCE_SQL + """
SELECT p.user_id, p.event_id AS purchase_id, p.ts AS purchase_ts, v.event_id AS view_id, v.ts AS view_ts
FROM placed p JOIN placed v ON p.user_id = v.user_id AND v.ts BETWEEN p.ts - INTERVAL 30 MINUTE AND p.ts
WHERE p.event_type = 'purchase' AND v.event_type = 'view'
"""

SIGNUP_FOLLOWUP_SQL = ONCE_SQL + """
, signups AS (SELECT user_id, min(ts) AS signup_ts FROM placed WHERE event_type = 'signup' GROUP BY user_id)
SELECT user_id, signup_ts FROM signups s
WHERE signup_ts + INTERVAL 168 HOUR <= (SELECT max(ts) FROM placed)
  AND NOT EXISTS (SELECT 1 FROM placed p WHERE p.user_id = s.user_id AND p.event_type = 'purchase'
                  AND p.ts BETWEEN s.signup_ts AND s.signup_ts + INTERVAL 168 HOUR)
"""

LAST_CLICK_SQL = ONCE_SQL + """
, clicks AS (SELECT user_id, ts, max(event_id) AS click_id FROM placed WHERE event_type = 'click' GROUP BY ALL)
SELECT p.event_id AS purchase_id, p.user_id, p.ts AS purchase_ts, c.click_id, c.ts AS click_ts
FROM (SELECT * FROM once WHERE event_type = 'purchase') p ASOF LEFT JOIN clicks c ON p.user_id = c.user_id AND p.ts > c.ts
"""


def add_days(events: DataFrame, store: str) -> None:
    """Store the event counts of each day in ``events``, replacing what the store had for those days.

    Hand over whole days: a day that is stored again, after a stop or with
    late events, then counts once.  Exactly repeated rows count once.
    """
    (events.where("ts IS NOT NULL AND user_id IS NOT NULL").distinct()
     .groupBy(F.to_date("ts").alias("day"), "user_id", "event_type").agg(F.count(F.lit(1)).alias("n_events"))
     .repartition("day", F.pmod(F.xxhash64("user_id"), F.lit(16)))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(store))


def activity(daily: DataFrame, days: int = 30) -> DataFrame:
    """``day, user_id, event_type, n_events``: events in the ``days`` days that end with each day.

    A day's events count from that day on and are taken off again ``days`` later.  The
    running sum only changes on such days, so it is computed there and repeated for the
    days in between at the very end.
    """
    changes = daily.select("user_id", "event_type", F.explode(F.array(
        F.struct("day", "n_events"), F.struct(F.date_add("day", days).alias("day"), (-F.col("n_events")).alias("n_events")))).alias("c"))
    in_order = Window.partitionBy("user_id", "event_type").orderBy("c.day")  # a running sum takes in all changes of its day
    spans = changes.select("user_id", "event_type", F.col("c.day").alias("since"), F.lead("c.day").over(in_order).alias("until"),
                           F.sum("c.n_events").over(in_order).alias("n_events")).where("until > since and n_events > 0")
    return spans.select(F.explode(F.sequence("since", F.date_sub("until", 1))).alias("day"), "user_id", "event_type", "n_events")


def user_activity_30_day_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Update the stored daily counts and return every user's behaviour per 30-day window."""
    store = f"{out or job_dir(spark, 'user_activity')}/daily"
    add_days(read_table(spark, root, "events"), store)
    return activity(spark.read.schema(DAILY_SCHEMA).parquet(store))


def user_session_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every user's sessions, which end after 30 minutes without an event."""
    out = out or job_dir(spark, "user_sessions")
    log = event_log.log_events(spark, table_path(root, "events"), out)
    return event_log.sessions(event_log.summarise(spark, log, out, "slots", lambda events: event_log.slots(events, 1800)))


def purchase_views_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """What each buyer viewed in the 30 minutes before a purchase, by a join of two streams."""
    out = out or job_dir(spark, "purchase_views")
    return event_log.join_views(spark, event_log.log_events(spark, table_path(root, "events"), out), out)


def signup_followup_job(spark: SparkSession, root: str, out: str | None = None, days: int = 7) -> DataFrame:
    """Users who did not purchase anything in the week after their sign-up, once that week is over."""
    out = out or job_dir(spark, "signup_followup")
    log = event_log.log_events(spark, table_path(root, "events"), out)
    weeks = lambda name, chosen: event_log.summarise(spark, log, out, name, lambda events: event_log.slots(events.where(chosen), days * 86_400))
    front = weeks("all", "true").agg(F.max("last")).head()[0]
    return event_log.without_purchase(weeks("signups", "event_type = 'signup'"), weeks("purchases", "event_type = 'purchase'"), front, days)


def purchase_last_click(spark: SparkSession, root: str) -> DataFrame:
    """Each purchase with the last thing its user clicked before it."""
    return event_log.last_clicks(spark.read.schema(event_log.EVENT_SCHEMA).parquet(table_path(root, "events")))
