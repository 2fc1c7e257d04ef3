"""Approximate aggregates against exact answers, within their stated bounds."""

import pytest
from pyspark.sql import functions as F

from accesslake.functions.logtime import week_start
from accesslake.operators import approx, traffic
from accesslake.operators.ingest import transform_logs
from accesslake.sources.lines import LogTables


@pytest.fixture(scope="module")
def records(spark, sf001):
    return transform_logs(LogTables(spark, sf001).log_lines()).persist()


def test_unique_ips_within_five_percent(records):
    exact = {r.date: r.distinct_ips for r in traffic.unique_ips_daily(records).collect()}
    approx_rows = approx.approx_unique_ips_daily(records).collect()
    assert {r.date for r in approx_rows} == set(exact)
    for r in approx_rows:
        assert abs(r.ips_estimate - exact[r.date]) <= 0.05 * exact[r.date]


def test_distinct_paths_within_five_percent(records):
    paths = traffic.with_path(records).where(F.col("path").isNotNull())
    exact = {r[0]: r[1] for r in paths.groupBy(week_start(F.col("timestamp"))).agg(
        F.count_distinct("path")).collect()}
    for r in approx.approx_distinct_paths_weekly(records).collect():
        assert abs(r.paths_estimate - exact[r.week_date]) <= 0.05 * exact[r.week_date]


def test_heavy_hitters(records):
    weekly = records.select(week_start(F.col("timestamp")).alias("w"), "ip")
    counts = weekly.groupBy("w", "ip").count().collect()
    totals = {}
    for r in counts:
        totals[r.w] = totals.get(r.w, 0) + r["count"]
    got = {(r.week_date, r.ip): r.hits_estimate for r in approx.approx_top_ips_weekly(records).collect()}
    for r in counts:
        n = totals[r.w]
        share = r["count"] / n
        if share >= 0.01:
            assert (r.w, r.ip) in got
        if share < 0.005:
            assert (r.w, r.ip) not in got
        if (r.w, r.ip) in got:
            assert abs(got[(r.w, r.ip)] - r["count"]) <= 0.001 * n


def test_size_percentiles_rank_error(records):
    sized = records.where(F.col("size").rlike("^[0-9]+$")).select(
        "date", F.col("size").cast("double").alias("s")).collect()
    by_day = {}
    for r in sized:
        by_day.setdefault(r.date, []).append(r.s)
    for r in approx.size_percentiles_daily(records).collect():
        values = sorted(by_day[r.date])
        n = len(values)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            lo = sum(1 for x in values if x < v) + 1
            hi = sum(1 for x in values if x <= v)
            assert lo <= q * n + 0.01 * n + 1 and hi >= q * n - 0.01 * n
