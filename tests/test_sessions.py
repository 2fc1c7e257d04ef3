"""Sessions against a brute-force loop, across bucket borders and gap edges."""

import datetime as dt
import random

from pyspark.sql import functions as F

from accesslake.operators.sessions import sessionize_visits
from accesslake.schema import LOG_TABLE_SCHEMA


def _brute_force(events, gap=1800):
    sessions = []
    by_visitor = {}
    for ip, ua, ts in events:
        if ts is not None:
            by_visitor.setdefault((ip, ua), []).append(ts)
    for (ip, ua), times in by_visitor.items():
        times.sort()
        start = prev = times[0]
        hits = 1
        for t in times[1:]:
            if (t - prev).total_seconds() > gap:
                sessions.append((ip, ua, start, prev, hits))
                start, hits = t, 0
            prev = t
            hits += 1
        sessions.append((ip, ua, start, prev, hits))
    return sorted(sessions)


def _frame(spark, events):
    rows = []
    for ip, ua, ts in events:
        rows.append((None, ts, "x", ip, "-", "GET / HTTP/1.1", "GET", "/", "HTTP/1.1", "1", "200", ua, "PC"))
    return spark.createDataFrame(rows, LOG_TABLE_SCHEMA)


def test_gap_edges_and_bucket_borders(spark):
    t0 = dt.datetime(2026, 2, 1, 9, 50, 0)
    events = [
        ("a", "u", t0), ("a", "u", t0 + dt.timedelta(minutes=30)),  # exactly 30: same session
        ("a", "u", t0 + dt.timedelta(minutes=60, seconds=1)),  # 30:01 later: new session
        ("b", "u", t0), ("b", "v", t0 + dt.timedelta(minutes=1)),  # other agent: other visitor
        ("c", "u", None),
    ]
    # A crawler polling every 20 minutes for a day: one session over many buckets.
    events += [("d", "u", t0 + dt.timedelta(minutes=20 * i)) for i in range(72)]
    got = sorted(tuple(r) for r in sessionize_visits(_frame(spark, events)).collect())
    assert got == _brute_force(events)
    assert [s for s in got if s[0] == "d"][0][4] == 72


def test_random_visitors_match_brute_force(spark):
    rng = random.Random(3)
    base = dt.datetime(2026, 2, 1)
    events = []
    for v in range(40):
        t = base + dt.timedelta(seconds=rng.randint(0, 86400))
        for _ in range(rng.randint(1, 60)):
            t += dt.timedelta(seconds=rng.choice([1, 60, 900, 1799, 1800, 1801, 3600, 7200]))
            events.append((f"10.0.0.{v % 7}", f"agent{v % 3}", t))
            if rng.random() < 0.1:
                events.append((f"10.0.0.{v % 7}", f"agent{v % 3}", t))
    got = sorted(tuple(r) for r in sessionize_visits(_frame(spark, events)).collect())
    assert got == _brute_force(events)
    assert sessionize_visits(_frame(spark, events)).agg(F.sum("hits")).first()[0] == len(events)
