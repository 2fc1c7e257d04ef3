"""Streaming jobs over lines arriving as files, with a restart in the middle."""

import datetime as dt
import tempfile
import uuid

import pandas as pd
import pytest
from pyspark.sql import functions as F

from accesslake.operators.ingest import rejected_lines, transform_logs
from accesslake.operators.reports import top5_ips_daily
from accesslake.operators.sessions import sessionize_visits
from accesslake.schema import LOG_LINES_SCHEMA
from accesslake.sources.logtable import scan_log_table
from accesslake.streaming import jobs
from tests.support import rows_of

T0 = dt.datetime(2026, 2, 3, 10, 0, 0)


def _line(ip, when, path, agent="Mozilla/5.0 (X11; Linux)"):
    stamp = when.strftime("%d/%b/%Y:%H:%M:%S +0000")
    return f'{ip} - - [{stamp}] "GET {path} HTTP/1.1" 200 10 "-" "{agent}"'


def _waves():
    """Made-up deliveries: the second wave repeats a line of the first (a late
    copy under a new id), carries lines days late, a junk line and a NULL."""
    first = [
        (1, 1, 1, T0, _line("10.0.0.1", T0, "/a")),
        (2, 1, 2, T0 + dt.timedelta(minutes=1), _line("10.0.0.1", T0 + dt.timedelta(minutes=1), "/b")),
        (3, 1, 3, T0 + dt.timedelta(minutes=2), _line("10.0.0.2", T0, "/a", "ExampleBot/1.0")),
        (4, 1, 4, T0 + dt.timedelta(minutes=3), "garbage"),
    ]
    late = T0 + dt.timedelta(days=3)
    second = [
        (9, 1, 9, late, _line("10.0.0.1", T0, "/a")),
        (5, 2, 1, late, _line("10.0.0.1", T0 + dt.timedelta(minutes=40), "/c")),
        (6, 2, 2, late, _line("10.0.0.3", T0 - dt.timedelta(days=2), "/d")),
        (7, 2, 3, late, None),
        (2, 1, 2, late, _line("10.0.0.1", T0 + dt.timedelta(minutes=1), "/b")),
    ]
    return first, second


@pytest.fixture
def run(spark):
    def go(start):
        folder = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
        source, checkpoint = f"{folder}/src", f"{folder}/ck"
        first, second = _waves()
        for wave in (first, second):
            spark.createDataFrame(wave, LOG_LINES_SCHEMA).write.mode("append").parquet(source)
            start(jobs.read_line_stream(spark, source), checkpoint).awaitTermination()
        everything = spark.createDataFrame(first + second, LOG_LINES_SCHEMA)
        return folder, everything

    return go


def test_ingest_dedups_across_batches_and_restarts(spark, run):
    table = f"logs_{uuid.uuid4().hex[:8]}"
    holder = {}

    def start(stream, checkpoint):
        folder = holder.setdefault("folder", tempfile.mkdtemp(dir="/tmp"))
        return jobs.start_log_ingest(spark, stream, table, f"{folder}/table", f"{folder}/rejects", checkpoint)

    _, everything = run(start)
    assert rows_of(scan_log_table(spark, table)) == rows_of(transform_logs(everything))
    rejects = jobs.read_stream_rejects(spark, f"{holder['folder']}/rejects")
    assert rows_of(rejects) == rows_of(rejected_lines(everything))


def test_daily_counts_and_top5(spark, run):
    out = tempfile.mkdtemp(dir="/tmp")
    _, everything = run(lambda stream, ck: jobs.start_daily_ip_counts(
        spark, stream, f"{out}/counts", ck, top5_path=f"{out}/top5"))
    records = transform_logs(everything)
    expected = records.groupBy("date", "ip").agg(F.count(F.lit(1)).alias("hits"))
    assert rows_of(jobs.read_day_counts(spark, f"{out}/counts")) == rows_of(expected)
    assert rows_of(jobs.read_day_counts(spark, f"{out}/top5")) == rows_of(top5_ips_daily(records))


def test_ingest_reads_each_delivered_line_once(spark, run):
    table, queries = f"logs_{uuid.uuid4().hex[:8]}", []

    def start(stream, checkpoint):
        queries.append(jobs.start_log_ingest(spark, stream, table, f"{checkpoint}-table", f"{checkpoint}-rejects", checkpoint))
        return queries[-1]

    _, everything = run(start)
    assert sum(p["numInputRows"] for q in queries for p in q.recentProgress) == everything.count()


def test_record_digests_are_kept_on_disk(spark, run):
    name, queries = "spark.sql.streaming.stateStore.providerClass", []
    before = spark.conf.get(name)

    def start(stream, checkpoint):
        queries.append(jobs.start_daily_ip_counts(spark, stream, f"{checkpoint}-counts", checkpoint))
        return queries[-1]

    run(start)
    for state in queries[-1].lastProgress["stateOperators"]:
        assert "rocksdbPutCount" in state["customMetrics"]
    assert spark.conf.get(name) == before


def test_late_lines(spark, run):
    out = tempfile.mkdtemp(dir="/tmp") + "/late"
    _, everything = run(lambda stream, ck: jobs.start_late_lines(stream, out, ck))
    got = {(r.line_id, r.lateness_seconds) for r in spark.read.parquet(out).collect()}
    assert got == {(9, 3 * 86400), (5, 3 * 86400 - 2400), (6, 5 * 86400), (2, 3 * 86400 - 60)}


def test_device_counts_and_sessions(spark, run):
    out = tempfile.mkdtemp(dir="/tmp")
    _, everything = run(lambda stream, ck: jobs.start_device_counts_hourly(stream, f"{out}/d", ck))
    records = transform_logs(everything)
    expected = (records.where(F.col("timestamp").isNotNull())
                .groupBy(F.date_trunc("hour", "timestamp").alias("window_start"), "device").count())
    assert rows_of(spark.read.parquet(f"{out}/d")) == rows_of(expected)
    _, everything = run(lambda stream, ck: jobs.start_sessions(spark, stream, f"{out}/s", ck))
    assert rows_of(jobs.read_sessions(spark, f"{out}/s")) == rows_of(sessionize_visits(transform_logs(everything)))


def test_ingest_from_text_files(spark):
    folder = tempfile.mkdtemp(prefix="text-stream-", dir="/tmp")
    source = tempfile.mkdtemp(prefix="text-source-", dir="/tmp")
    table = f"logs_{uuid.uuid4().hex[:8]}"
    values = []
    for i, wave in enumerate(_waves()):
        lines = [v for *_, v in wave if v is not None]
        values += lines
        with open(f"{source}/part-{i}.log", "w", encoding="utf-8") as f:
            f.write("\n".join(lines) + "\n")
        jobs.start_log_ingest(spark, jobs.read_text_stream(spark, source), table,
                              f"{folder}/table", f"{folder}/rejects", f"{folder}/ck").awaitTermination()
    expected = transform_logs(spark.createDataFrame([(v,) for v in values], "value string"))
    assert rows_of(scan_log_table(spark, table)) == rows_of(expected)


def test_session_merge_sweep():
    gap = 1800
    old = [(0, 100, 3), (5000, 5000, 1)]
    # A piece bridging both sessions joins them; exactly `gap` apart still joins.
    assert jobs._merge_sessions(old, [(1900, 3500, 2)], gap) == [(0, 5000, 6)]
    assert jobs._merge_sessions(old, [(7000, 7000, 1)], gap) == [(0, 100, 3), (5000, 5000, 1), (7000, 7000, 1)]
    assert jobs._merge_sessions([], [(10, 10, 2), (1811, 1811, 1)], gap) == [(10, 10, 2), (1811, 1811, 1)]


def test_session_pieces_collapse_requests_before_the_shuffle():
    times = pd.DataFrame({"ip": ["b", "a", "a", "a", "b"], "useragent": ["x", "x", "x", "y", "x"], "t": [5, 1800, 0, 900, 1806]})
    pieces = pd.concat(jobs._session_pieces(1800)(iter([times, times[:0], times[:1]])))
    assert [tuple(p) for p in pieces.itertuples(index=False)] == [
        ("a", "x", 0, 1800, 2), ("a", "y", 900, 900, 1), ("b", "x", 5, 5, 1), ("b", "x", 1806, 1806, 1), ("b", "x", 5, 5, 1)]


def test_replayed_batch_changes_no_session(spark):
    folder = tempfile.mkdtemp(prefix="sessions-", dir="/tmp")
    update = jobs._update_sessions(spark, f"{folder}/sessions", f"{folder}/changes")
    minute = 60_000_000

    def pieces(*rows):
        return spark.createDataFrame([("10.0.0.1", "x", a * minute, b * minute, n) for a, b, n in rows], jobs._SESSION_PIECES)

    update(pieces((0, 10, 3), (100, 110, 2)), 0)
    for _ in range(2):
        # Joins both sessions of the first batch.
        update(pieces((40, 70, 4)), 1)
        assert [(r.session_end - r.session_start, r.hits) for r in jobs.read_sessions(spark, f"{folder}/sessions").collect()] == [
            (dt.timedelta(minutes=110), 9)]
