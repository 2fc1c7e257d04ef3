"""Top-n reports: ties, short periods, weeks from all rows, laws and plans."""

import datetime as dt

from pyspark.sql import functions as F

from accesslake.operators import reports
from accesslake.schema import LOG_TABLE_SCHEMA

BASE = dict(datetime="x", referrer="-", request="GET / HTTP/1.1", method="GET", endpoint="/",
            protocol="HTTP/1.1", size="1", status="200", useragent="a", device="PC")


def _logs(spark, rows):
    """rows: (date, timestamp, ip); the other columns are constant."""
    full = [{**BASE, "date": d, "timestamp": t, "ip": ip} for d, t, ip in rows]
    return spark.createDataFrame(
        [tuple(r[c] for c in LOG_TABLE_SCHEMA.fieldNames()) for r in full], LOG_TABLE_SCHEMA)


def _day(d: str) -> dt.datetime:
    return dt.datetime.strptime(d, "%Y%m%d").replace(hour=12)


def test_top5_ties_go_to_the_smaller_key(spark):
    hits = dict(a=9, b=8, c=7, d=6, e=5, f=5, g=5)
    rows = [("20240101", _day("20240101"), k) for k, n in hits.items() for _ in range(n)]
    got = reports.top5_ips_daily(_logs(spark, rows)).orderBy(*reports.report_order("date", "ip"))
    assert [(r.ip, r.hits) for r in got.collect()] == [("a", 9), ("b", 8), ("c", 7), ("d", 6), ("e", 5)]


def test_short_period_and_null_period(spark):
    rows = [("20240101", _day("20240101"), "a"), ("20240101", _day("20240101"), "b"),
            (None, None, "z"), (None, None, "z")]
    got = {(r.date, r.ip, r.hits) for r in reports.top5_ips_daily(_logs(spark, rows)).collect()}
    assert got == {("20240101", "a", 1), ("20240101", "b", 1), (None, "z", 2)}
    weekly = {(r.week_date, r.ip) for r in reports.top5_ips_weekly(_logs(spark, rows)).collect()}
    assert (None, "z") in weekly


def test_weekly_counts_all_rows_not_daily_top5s(spark):
    rows = []
    days = [f"202401{d:02d}" for d in range(7, 14)]  # Sunday 7 Jan to Saturday 13 Jan
    for i, day in enumerate(days):
        for k in range(5):
            rows += [(day, _day(day), f"top{i}_{k}")] * 3
        rows += [(day, _day(day), "steady")] * 2
    logs = _logs(spark, rows)
    daily = {r.ip for r in reports.top5_ips_daily(logs).collect()}
    assert "steady" not in daily
    weekly = reports.top5_ips_weekly(logs).orderBy(F.desc("hits")).first()
    assert (weekly.ip, weekly.hits, weekly.week_date) == ("steady", 14, dt.date(2024, 1, 7))


def test_hits_by_period_sums_to_rows(spark, odd):
    from accesslake.sources.lines import LogTables

    logs = LogTables(spark, odd).loaded_logs()
    total = logs.count()
    sums = reports.hits_by_period(logs).groupBy("grain", "dimension").agg(F.sum("hits")).collect()
    assert len(sums) == 4 and all(r[2] == total for r in sums)


def test_rank_is_gapless_and_ordered(spark, odd):
    from accesslake.sources.lines import LogTables

    counts = reports.count_hits(LogTables(spark, odd).loaded_logs(), "date", "ip")
    ranked = reports.rank_within_period(counts, "date", "ip").collect()
    by_day = {}
    for r in ranked:
        by_day.setdefault(r.date, []).append((r.rn, r.hits))
    for rows in by_day.values():
        rows.sort()
        assert [rn for rn, _ in rows] == list(range(1, len(rows) + 1))
        assert all(a[1] >= b[1] for a, b in zip(rows, rows[1:]))


def test_plan_limits_each_period_before_the_shuffle_and_prunes_columns(spark, odd):
    from accesslake.sources.lines import LogTables

    plan = reports.top5_ips_daily(LogTables(spark, odd).loaded_logs())._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    text = reports.top5_ips_daily(LogTables(spark, odd).loaded_logs())._jdf.queryExecution().toString()
    assert "ReadSchema: struct<date:string,ip:string>" in text or "struct<date:string,ip:string>" in text


def test_rank_spreads_a_huge_period_over_partitions(spark):
    import random

    from pyspark.sql import Window

    rng = random.Random(7)
    rows = [("20240101", f"k{i:05d}", rng.randint(1, 50)) for i in range(6000)]
    rows += [(None, f"n{i}", rng.randint(1, 3)) for i in range(40)]
    rows += [("20240102", f"k{i}", 1) for i in range(3)]
    counts = spark.createDataFrame(rows, "date string, ip string, hits long")
    window = Window.partitionBy("date").orderBy(F.desc("hits"), F.asc("ip"))
    expected = {tuple(r) for r in counts.withColumn("rn", F.row_number().over(window)).collect()}
    # Keep all range partitions, so the big day really spans several of them.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = reports.rank_within_period(counts, "date", "ip")
        assert {tuple(r) for r in got.collect()} == expected
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    spans = reports.rank_within_period(counts.repartition(1), "date", "ip")
    assert spans.count() == len(rows)
