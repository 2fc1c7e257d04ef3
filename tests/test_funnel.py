"""The purchase funnel and peak rates against loops over each visitor's requests."""

import datetime as dt
import random
from collections import Counter, defaultdict
from accesslake.operators.sessions import PURCHASE_STEPS, purchase_funnel
from accesslake.schema import LOG_TABLE_SCHEMA


def _logs(spark, events):
    return spark.createDataFrame(
        [(None, at, "x", ip, "-", "r", "GET", path, None, "1", "200", "agent", "PC") for ip, at, path in events], LOG_TABLE_SCHEMA)


def _visits(rng, visitors, requests, gaps):
    """Made-up requests for pages, carts and checkouts, some at the same instant."""
    paths = ["/products/1", "/products/2", "/api/v2/cart", "/checkout", "/checkout?x", "/", "/Products/1", None]
    events = []
    for visitor in range(visitors):
        at = dt.datetime(2026, 2, 1)
        for _ in range(rng.randint(1, requests)):
            at += dt.timedelta(seconds=rng.choice(gaps))
            events.append((f"10.0.0.{visitor}", at, rng.choice(paths)))
    return events + [("10.0.0.1", None, "/checkout")]


def _reached(session):
    """Furthest step: each as early as it can be after the one before."""
    at, step = dt.datetime.min, 0
    for prefix in PURCHASE_STEPS:
        later = [t for t, path in session if t >= at and path and path.startswith(prefix)]
        if not later:
            break
        at, step = min(later), step + 1
    return step


def test_funnel_equals_brute_force(spark):
    events = _visits(random.Random(5), 60, 25, [0, 0, 1, 300, 900, 1800, 1801])
    by_visitor = defaultdict(list)
    for ip, at, path in events:
        if at:
            by_visitor[ip].append((at, path))
    steps = Counter()
    for requests in by_visitor.values():
        requests.sort(key=lambda r: r[0])
        sessions = [[requests[0]]]
        for before, request in zip(requests, requests[1:]):
            if (request[0] - before[0]).total_seconds() > 1800:
                sessions.append([])
            sessions[-1].append(request)
        steps.update(map(_reached, sessions))
    expected = [(i, prefix, sum(n for step, n in steps.items() if step >= i)) for i, prefix in enumerate(PURCHASE_STEPS, 1)]
    assert expected[2][2] > 0
    assert sorted(map(tuple, purchase_funnel(_logs(spark, events)).collect())) == expected
    assert [r["sessions"] for r in purchase_funnel(_logs(spark, events[:0] or events[-1:])).collect()] == [0, 0, 0]
