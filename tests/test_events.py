"""Event jobs on rows that come in several runs, out of order and repeated."""

import datetime as dt
import random

import pytest

from tessera.plans import event_jobs
from tessera.streaming.event_log import EVENT_SCHEMA
from tests.oracle import assert_same, duck

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def events(seed=5, n=900):
    """Made-up events: one user has most of them, and many times are exactly on a limit."""
    draw = random.Random(seed)
    rows = []
    for i in range(n):
        minutes = draw.choice([0, 30, 60, 24 * 60, 7 * 24 * 60]) * draw.randint(0, 4) + draw.choice([0, 0, 1, 29, 400])
        at = None if draw.random() < 0.02 else T0 + dt.timedelta(minutes=minutes, microseconds=draw.choice([0, 0, 0, 1, -1]))
        user = draw.choice([1, 1, 1, None, *range(2, 60)])
        rows.append((i // 2, at, user, draw.choice(["view", "click", "purchase", "signup", "signup", None, "Purchase"]), draw.choice([None, 1.5]), "{}"))
    return rows + draw.sample(rows, n // 5)


@pytest.mark.parametrize("job,sql", [(event_jobs.user_session_job, event_jobs.SESSIONS_SQL), (event_jobs.purchase_views_job, event_jobs.PURCHASE_VIEWS_SQL),
                                     (event_jobs.signup_followup_job, event_jobs.SIGNUP_FOLLOWUP_SQL)], ids=lambda x: getattr(x, "__name__", ""))
def test_runs_add_up(spark, scratch, job, sql):
    rows = events()
    random.Random(1).shuffle(rows)
    for start in (0, 500):
        spark.createDataFrame(rows[start:start + 500] if not start else rows[start:], EVENT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/events.parquet")
        found = job(spark, scratch, out=f"{scratch}/out")
    con = duck(scratch)
    con.execute(f"CREATE OR REPLACE VIEW events AS SELECT * FROM read_parquet('{scratch}/events.parquet/*.parquet')")
    assert assert_same(found, con, sql) > 5
    assert assert_same(job(spark, scratch, out=f"{scratch}/out"), con, sql) > 5  # nothing new: nothing twice


def test_last_click(spark, scratch):
    spark.createDataFrame(events(), EVENT_SCHEMA).coalesce(1).write.parquet(f"{scratch}/events.parquet")
    con = duck(scratch)
    con.execute(f"CREATE OR REPLACE VIEW events AS SELECT * FROM read_parquet('{scratch}/events.parquet/*.parquet')")
    assert assert_same(event_jobs.purchase_last_click(spark, scratch), con, event_jobs.LAST_CLICK_SQL) > 50


def test_activity_repeats_running_sums_without_grouping_them_again(spark, capsys):
    day = lambda n: dt.date(2026, 3, 2) + dt.timedelta(days=n)
    rows = [(1, "view", 2, day(0)), (1, "view", 1, day(2)), (1, "view", 5, day(3)), (1, "view", 4, day(20)), (1, None, 1, day(0)), (2, "view", 3, day(0))]
    found = event_jobs.activity(spark.createDataFrame(rows, event_jobs.DAILY_SCHEMA), days=3)
    want = {}
    for user, kind, n, first in rows:
        for i in range(3):
            key = (first + dt.timedelta(days=i), user, kind)
            want[key] = want.get(key, 0) + n
    got = found.collect()
    assert {(r.day, r.user_id, r.event_type): r.n_events for r in got} == want and len(got) == len(want)
    found.explain()
    assert "Aggregate" not in capsys.readouterr().out
