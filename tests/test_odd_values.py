"""Unusual values and layouts with answers worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from accesslake.operators import approx, delivery, links, sessions, traffic
from accesslake.schema import LOG_LINES_SCHEMA
from accesslake.session import scratch_path
from accesslake.sources.csv import read_report_csv, write_report_csv, write_single_csv
from accesslake.sources.lines import LogTables
from accesslake.streaming.jobs import read_stream_rejects
from tests.support import tables_dir


def at(minute, second=0):
    return dt.datetime(2026, 2, 3, 10, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=minute, seconds=second)


def test_bytes_are_exact_or_null(spark):
    sizes = [("a", "10"), ("a", "0005"), ("a", "-"), ("b", "9" * 40), ("b", "1"), ("c", "9" * 19), ("c", "9" * 19), ("d", "-")]
    logs = spark.createDataFrame([(d, "ip", s) for d, s in sizes], "date string, ip string, size string")
    expected = {"a": (3, 15, 1), "b": (2, None, 0), "c": (2, None, 0), "d": (1, 0, 1)}
    for report in (traffic.bytes_served_daily, traffic.bytes_by_client_daily):
        assert {r.date: (r.requests, r.bytes, r.unknown_size) for r in report(logs).collect()} == expected
    assert {r.date: r.p99 for r in approx.size_percentiles_daily(logs).collect()} == {"a": 10.0, "b": 1e40, "c": 1e19}


def test_sample_does_not_depend_on_how_files_are_split(spark):
    def drawn(split):
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
        try:
            return sorted(map(str, delivery.sample_log_lines(LogTables(spark, tables_dir("sf0.01")).log_lines()).collect()))
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")

    whole = drawn("128m")
    assert whole and whole == drawn("100k")


def test_csv_keeps_spaces_and_order(spark):
    rows = [(" GET /a ", "1"), ("b;c", "2"), ("  ", "3")]
    df = spark.createDataFrame(rows, "k string, v string").repartition(3)
    out = scratch_path(spark, "csv")
    write_report_csv(df, out, [F.desc("v")])
    assert [tuple(r) for r in read_report_csv(spark, out, ["k", "v"]).collect()] == rows[::-1]
    write_single_csv(df, out)
    assert sorted(tuple(r) for r in read_report_csv(spark, out, ["k", "v"]).collect()) == sorted(rows)


def test_stream_without_rejects_reads_as_no_rows(spark):
    out = scratch_path(spark, "rejects")
    spark.createDataFrame([], LOG_LINES_SCHEMA).repartition(1).write.partitionBy("file_id").parquet(out)
    assert read_stream_rejects(spark, out).count() == 0


def test_sessions_refuse_long_buckets(spark):
    logs = spark.createDataFrame([], "ip string, useragent string, timestamp timestamp")
    with pytest.raises(ValueError):
        sessions.sessionize_visits(logs, gap_seconds=60, bucket_seconds=61)


def test_entry_and_exit_pages(spark):
    rows = [("u", at(0), "/in?x=1"), ("u", at(5), None), ("u", at(20), "/b"), ("u", at(20), "/a"),  # one session
            ("u", at(51), "/a"),  # 31 minutes later: another
            ("v", at(0), None),  # no page at all
            ("w", None, "/lost")]
    logs = spark.createDataFrame([("1.1.1.1", *r) for r in rows], "ip string, useragent string, timestamp timestamp, endpoint string")
    got = {r.path: (r.entries, r.exits) for r in sessions.session_entry_exit_pages(logs).collect()}
    assert got == {"/in": (1, 0), "/b": (0, 1), "/a": (1, 1)}


def test_traffic_of_retired_hosts(spark):
    files = spark.createDataFrame([(1, "web1"), (2, "web2")], "file_id long, host string")
    retired = spark.createDataFrame(
        [("web1", at(10), at(20)), ("web1", at(15), at(25)), ("web1", at(40), None)], "host string, retired_at timestamp, returned_at timestamp")
    arrivals = [(1, at(9)), (1, at(10)), (1, at(17)), (1, at(17)), (1, at(25)), (1, at(50)), (2, at(12)), (3, at(12)), (1, None)]
    lines = spark.createDataFrame(arrivals, "file_id long, received_at timestamp")
    assert [tuple(r) for r in delivery.retired_host_traffic(lines, files, retired).collect()] == [("20260203", "web1", 4)]


def test_duplicate_deliveries_compare_values_without_sorting(spark):
    rows = [(1, "a"), (1, "a"), (2, "a"), (2, "b"), (3, None), (3, None), (4, None), (4, "a"), (5, "a")]
    lines = spark.createDataFrame([(i, at(n), v) for n, (i, v) in enumerate(rows)], "line_id long, received_at timestamp, value string")
    found = delivery.duplicate_deliveries(lines)
    assert {r.line_id: r.same_value for r in found.collect()} == {1: True, 2: False, 3: True, 4: False}
    assert "SortAggregate" not in found._jdf.queryExecution().toString()


def test_heavy_hitters_among_more_addresses_than_are_tracked(spark):
    rare = spark.range(60_000).select(F.concat(F.lit("r"), F.col("id") % 20_000).alias("ip"))
    heavy = spark.range(3_000).select(F.when(F.col("id") % 3 == 0, "h1").otherwise("h2").alias("ip"))
    logs = rare.union(heavy).withColumn("timestamp", F.lit(at(0)))
    got = {r.ip: r.hits_estimate for r in approx.approx_top_ips_weekly(logs, capacity=4_000).collect()}
    assert set(got) == {"h1", "h2"} and abs(got["h1"] - 1000) <= 63 and abs(got["h2"] - 2000) <= 63


def test_rank_steps_follow_from_the_number_of_nodes():
    assert links.steps_needed(14_000, 0.85, 1e-4) == 146
    assert links.steps_needed(10**9, 0.85, 1e-4) == 215
