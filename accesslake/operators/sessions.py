"""Visitor sessions: a visitor's requests split by more than 30 idle minutes.

A visitor is an (ip, useragent) pair. One visitor can hold a large share of all
requests, so sessions are built in two steps that never put all of one visitor's
records in one task:

1. Aggregate each (visitor, time bucket) to its first and last request. A bucket is
   no longer than the allowed gap, so its requests are in one session.
2. Order the buckets of each visitor and join neighbours whose gap is within the
   limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accesslake.functions.logtime import day_key
from accesslake.functions.request import path_of
from accesslake.operators.ingest import TRANSFORM_LOGS_SQL as _RECORDS_SQL

SESSION_GAP_SECONDS = 30 * 60
# One very busy visitor becomes at most one row per bucket and task before any shuffle.
BUCKET_SECONDS = 600

_VISITOR = ["ip", "useragent"]


def _gap_exceeds(later: F.Column, earlier: F.Column, gap_seconds: int) -> F.Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) > F.lit(gap_seconds * 1_000_000)


def _sessions(logs: DataFrame, gap_seconds: int, bucket_seconds: int, **merged: tuple) -> DataFrame:
    """Sessions, with a further column for each (aggregate, column) in `merged`: min and
    max give the same over the buckets of a session as over its records. Other aggregates
    need a third item, which merges the buckets' values of the named column."""
    if bucket_seconds > gap_seconds:
        raise ValueError("a bucket longer than the gap could hold more than one session")
    ts = F.col("timestamp")
    bucket = F.floor(F.unix_micros(ts) / F.lit(bucket_seconds * 1_000_000)).alias("_bucket")
    buckets = logs.where(ts.isNotNull()).groupBy(*_VISITOR, bucket).agg(
        F.min(ts).alias("session_start"), F.max(ts).alias("session_end"), F.count(F.lit(1)).alias("hits"),
        *[aggregate(column).alias(name) for name, (aggregate, column, *_) in merged.items()])
    per_visitor = Window.partitionBy(*_VISITOR).orderBy("session_start")
    prev_end = F.lag("session_end").over(per_visitor)
    joins = F.when(prev_end.isNull() | _gap_exceeds(F.col("session_start"), prev_end, gap_seconds), 1).otherwise(0)
    return (
        buckets.withColumn("_new", joins)
        .withColumn("_sid", F.sum("_new").over(per_visitor.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(*_VISITOR, "_sid")
        .agg(F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
             F.sum("hits").cast("long").alias("hits"),
             *[(merge[0] if merge else aggregate)(name).alias(name) for name, (aggregate, _, *merge) in merged.items()])
        .drop("_sid")
    )


def sessionize_visits(
    logs: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS, bucket_seconds: int = BUCKET_SECONDS
) -> DataFrame:
    """One row per session: ip, useragent, session_start, session_end, hits.
    A gap of exactly `gap_seconds` continues the session; records without
    timestamp are left out."""
    return _sessions(logs, gap_seconds, bucket_seconds)


def session_entry_exit_pages(logs: DataFrame) -> DataFrame:
    """How many sessions start and end at each path: (path, entries, exits). Records
    without an endpoint don't count; of several at the same instant, the smallest path
    is the first and the largest the last."""
    place = F.when(F.col("endpoint").isNotNull(), F.struct("timestamp", path_of(F.col("endpoint")).alias("path")))
    ends = _sessions(logs, SESSION_GAP_SECONDS, BUCKET_SECONDS, first=(F.min, place), last=(F.max, place))
    pages = F.array(F.struct(F.col("first.path").alias("path"), F.lit(1).alias("entry"), F.lit(0).alias("exit")),
                    F.struct(F.col("last.path").alias("path"), F.lit(0).alias("entry"), F.lit(1).alias("exit")))
    return (
        ends.where(F.col("first").isNotNull()).select(F.inline(pages))
        .groupBy("path").agg(F.sum("entry").alias("entries"), F.sum("exit").alias("exits"))
    )


PURCHASE_STEPS = ("/products/", "/api/v2/cart", "/checkout")


def purchase_funnel(logs: DataFrame, prefixes: tuple[str, ...] = PURCHASE_STEPS) -> DataFrame:
    """How many sessions reach each step: (step, prefix, sessions), one row per prefix.

    A session reaches a step if it requests paths with the prefixes up to it in this
    order, each at the instant of the one before or later. No prefix starts with another.

    The state of a stretch of time is a list: from each step reached before it, the step
    reached after it. Such lists are short and merge in order of time, so not even the
    session of a crawler has its requests gathered.
    """
    endpoint = F.col("endpoint")
    step = F.coalesce(*[F.when(endpoint.startswith(prefix), i) for i, prefix in enumerate(prefixes, 1)])
    event = F.when(step.isNotNull(), F.struct("timestamp", step.alias("step")))

    def reach(column: F.Column) -> F.Column:
        events = F.sort_array(F.collect_set(column))
        return F.array(*[
            F.aggregate(events, F.lit(i), lambda at, e: F.when(e["step"] == at + 1, at + 1).otherwise(at))
            for i in range(len(prefixes) + 1)])

    def merge(name: str) -> F.Column:
        stretches = F.sort_array(F.collect_list(F.struct("session_start", name)))
        return F.aggregate(stretches, F.lit(0), lambda at, s: F.get(s[name], at))

    reached = _sessions(logs, SESSION_GAP_SECONDS, BUCKET_SECONDS, reached=(reach, event, merge))
    counts = reached.agg(*[F.count_if(F.col("reached") >= i).alias(f"s{i}") for i in range(1, len(prefixes) + 1)])
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("step"), F.lit(prefix).alias("prefix"), F.col(f"s{i}").alias("sessions"))
        for i, prefix in enumerate(prefixes, 1)])))


def session_summary_daily(sessions: DataFrame) -> DataFrame:
    """Per UTC day of session start: sessions, mean hits, mean duration in
    seconds, and one-hit sessions."""
    seconds = (F.unix_micros("session_end") - F.unix_micros("session_start")) / F.lit(1_000_000)
    return sessions.groupBy(day_key(F.col("session_start")).alias("date")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.avg("hits").alias("avg_hits"),
        F.avg(seconds).alias("avg_seconds"),
        F.count_if(F.col("hits") == 1).alias("single_hit"),
    )


# --- Expected results as DuckDB SQL over `log_lines` ------------------------

SESSIONIZE_VISITS_SQL = f"""
WITH logs AS ({_RECORDS_SQL}),
marked AS (
  SELECT ip, useragent, "timestamp",
         CASE WHEN lag("timestamp") OVER w IS NULL
                OR epoch_us("timestamp") - epoch_us(lag("timestamp") OVER w) > {SESSION_GAP_SECONDS} * 1000000
              THEN 1 ELSE 0 END AS is_new
  FROM logs WHERE "timestamp" IS NOT NULL
  WINDOW w AS (PARTITION BY ip, useragent ORDER BY "timestamp")),
numbered AS (
  SELECT *, sum(is_new) OVER (PARTITION BY ip, useragent ORDER BY "timestamp"
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM marked)
SELECT ip, useragent, min("timestamp") AS session_start, max("timestamp") AS session_end,
       count(*) AS hits
FROM numbered GROUP BY ip, useragent, sid
"""

SESSION_SUMMARY_DAILY_SQL = f"""
SELECT strftime(timezone('UTC', session_start), '%Y%m%d') AS "date", count(*) AS sessions,
       avg(hits) AS avg_hits, avg((epoch_us(session_end) - epoch_us(session_start)) / 1e6) AS avg_seconds,
       count(*) FILTER (WHERE hits = 1) AS single_hit
FROM ({SESSIONIZE_VISITS_SQL}) AS s GROUP BY ALL
"""
