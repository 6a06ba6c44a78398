"""Strict date-time parsing and formatting with Java-style patterns.

Parsing is strict: the text must match the pattern in full with exactly the
digits each field shows (``yyyy`` four, ``MM dd HH mm ss`` two), and the date
and time must exist (no 30 February, no hour 24).  Spark's own parser checks
the calendar; a regular expression derived from the pattern checks the
shape, which Spark's parser alone would let through (wider years).
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pattern letters and the digit runs they stand for.
FIELD_DIGITS = [("yyyy", 4), ("MM", 2), ("dd", 2), ("HH", 2), ("mm", 2), ("ss", 2)]


def _shape_regex(pattern: Column) -> Column:
    """Regex for the text shape of a pattern (other characters literal)."""
    rx = F.regexp_replace(pattern, r"([\\.\[\]{}()*+?^$|])", r"\\$1")
    for letters, digits in FIELD_DIGITS:
        rx = F.regexp_replace(rx, letters, "[0-9]{%d}" % digits)
    return F.concat(F.lit("^"), rx, F.lit(r"\z"))


def parse_strict(raw, pattern, known: tuple[str, ...] = ()) -> Column:
    """UTC timestamp parsed from ``raw`` by its per-row ``pattern``, or null.

    ``known`` patterns get a literal format so Spark builds their formatter
    once; any other pattern is formatted per row.
    """
    raw = F.col(raw) if isinstance(raw, str) else raw
    pattern = F.col(pattern) if isinstance(pattern, str) else pattern
    # the text gets an explicit zone, so that the session's time zone has no say
    utc, zone = F.concat(raw, F.lit(" Z")), F.lit(" X")
    parsed = F.try_to_timestamp(utc, F.concat(pattern, zone))
    if known:
        branch = None
        for p in known:
            cond = pattern == p
            val = F.try_to_timestamp(utc, F.lit(f"{p} X"))
            branch = F.when(cond, val) if branch is None else branch.when(cond, val)
        parsed = branch.otherwise(parsed)
    return F.when(_rlike(raw, _shape_regex(pattern)), parsed)


def _rlike(s: Column, rx: Column) -> Column:
    return F.regexp_like(s, rx)


def format_ts(ts, pattern: str) -> Column:
    """Render a timestamp in UTC, whatever the session's time zone.

    ``pattern`` may hold ``yyyy MM dd HH mm ss SSS``; other characters stay.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    micros = F.unix_micros(ts)
    days = F.floor(micros / 86_400_000_000).cast("int")
    date = F.date_add(F.lit("1970-01-01").cast("date"), days)
    ms = F.floor(F.pmod(micros, F.lit(86_400_000_000)) / 1000)
    part = lambda value, width: F.lpad(value.cast("string"), width, "0")
    fields = {"yyyy": part(F.year(date), 4), "MM": part(F.month(date), 2), "dd": part(F.day(date), 2),
              "HH": part(F.floor(ms / 3_600_000), 2), "mm": part(F.floor(ms / 60_000) % 60, 2),
              "ss": part(F.floor(ms / 1000) % 60, 2), "SSS": part(ms % 1000, 3)}
    pieces = re.split(f"({'|'.join(fields)})", pattern)
    return F.concat(*[fields.get(p, F.lit(p)) for p in pieces if p])
