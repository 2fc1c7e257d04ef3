"""Request split, log time, day key, week start and device classes."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from accesslake.functions.device import (
    DEVICE_LABELS,
    classify_device,
    register_device_function,
)
from accesslake.functions.logtime import day_key, parse_log_time, utc_hour, week_start
from accesslake.functions.request import path_of, referrer_host, request_tokens

SPLITS = [
    ("GET /a?x=1 HTTP/1.1", "GET", "/a?x=1", "HTTP/1.1"),
    ("GET /a", "GET", "/a", None),
    ("-", "-", None, None),
    ("", "", None, None),
    ("GET /a b HTTP/1.1", "GET", "/a", "b"),
    ("GET  /a HTTP/1.1", "GET", "", "/a"),
    ("GET /a ", "GET", "/a", ""),
]


def test_request_split(spark):
    df = spark.createDataFrame([(s[0],) for s in SPLITS], "request string")
    got = {tuple(r) for r in df.select("request", *request_tokens(F.col("request"))).collect()}
    assert got == set(SPLITS)


TIMES = [
    ("06/Jan/2024:23:59:59 +0000", dt.datetime(2024, 1, 6, 23, 59, 59), "20240106", dt.date(2023, 12, 31)),
    ("07/Jan/2024:00:00:00 +0000", dt.datetime(2024, 1, 7, 0, 0, 0), "20240107", dt.date(2024, 1, 7)),
    ("06/Jan/2024:23:30:00 -0800", dt.datetime(2024, 1, 7, 7, 30, 0), "20240107", dt.date(2024, 1, 7)),
    ("07/Jan/2024:01:00:00 +0530", dt.datetime(2024, 1, 6, 19, 30, 0), "20240106", dt.date(2023, 12, 31)),
    ("29/Feb/2024:12:00:00 +0000", dt.datetime(2024, 2, 29, 12, 0, 0), "20240229", dt.date(2024, 2, 25)),
    ("31/Jan/2026:19:30:00 -0500", dt.datetime(2026, 2, 1, 0, 30, 0), "20260201", dt.date(2026, 2, 1)),
    ("31/Feb/2024:10:00:00 +0000", None, None, None),
    ("06/Jan/2024:10:00:00", None, None, None),
    ("6/Jan/2024:10:00:00 +0000", None, None, None),
    ("06/jan/2024:10:00:00 +0000", None, None, None),
    ("06/Jan/2024:24:00:00 +0000", None, None, None),
    ("2024-01-06T10:00:00Z", None, None, None),
    ("bad-time", None, None, None),
    ("", None, None, None),
    ("-", None, None, None),
]


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Kolkata"])
def test_time_day_and_week_are_utc_whatever_the_session_zone(spark, zone):
    df = spark.createDataFrame([(t[0],) for t in TIMES], "datetime string")
    ts = parse_log_time(F.col("datetime"))
    derived = df.select("datetime", F.unix_micros(ts).alias("micros"),
                        day_key(ts).alias("date"), week_start(ts).alias("week"))
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = {r.datetime: (r.micros, r.date, r.week) for r in derived.collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    for text, instant, date, week in TIMES:
        micros = None if instant is None else int(
            instant.replace(tzinfo=dt.timezone.utc).timestamp() * 1_000_000)
        assert got[text] == (micros, date, week), text


def test_week_start_is_a_sunday_up_to_six_days_back(spark):
    df = spark.range(0, 800).select(
        F.timestamp_seconds(F.lit(1_700_000_000) + F.col("id") * 86_399).alias("ts"))
    rows = df.select(F.to_date(F.col("ts")).alias("day"), week_start(F.col("ts")).alias("week")).collect()
    for r in rows:
        assert r.week.weekday() == 6
        assert 0 <= (r.day - r.week).days <= 6


def test_utc_hour(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 10, 59, 59),)], "ts timestamp")
    assert df.select(utc_hour(F.col("ts"))).first()[0] == dt.datetime(2024, 1, 1, 10, 0, 0)


def test_path_and_referrer_host(spark):
    df = spark.createDataFrame(
        [("/a?b?c", "HTTPS://Shop.Example/x?q"), (None, "-"), ("/p", "android-app://x.y")],
        "endpoint string, referrer string")
    got = df.select(path_of(F.col("endpoint")), referrer_host(F.col("referrer"))).collect()
    assert [tuple(r) for r in got] == [("/a", "shop.example"), (None, None), ("/p", "x.y")]


# Made-up agents, each written to meet one rule (or two, to test precedence).
AGENTS = [
    ("Mozilla/5.0 (Windows NT 10.0; Win64; x64) Chrome/120.0 Safari/537.36", "PC"),
    ("Mozilla/5.0 (Macintosh; Intel Mac OS X 10_15_7) Version/17.1 Safari/605.1.15", "PC"),
    ("Mozilla/5.0 (X11; Linux x86_64; rv:121.0) Gecko/20100101 Firefox/121.0", "PC"),
    ("Mozilla/5.0 (iPhone; CPU iPhone OS 17_1 like Mac OS X) Mobile/15E148 Safari/604.1", "Mobile"),
    ("Mozilla/5.0 (Linux; Android 14; Pixel 8) Chrome/120.0 Mobile Safari/537.36", "Mobile"),
    ("Mozilla/5.0 (iPad; CPU OS 17_1 like Mac OS X) Mobile/15E148 Safari/604.1", "Tablet"),
    ("Mozilla/5.0 (Linux; Android 13; SM-X700) Chrome/120.0 Safari/537.36", "Tablet"),
    ("Mozilla/5.0 (compatible; ExampleBot/2.1; +http://example.com/bot.html)", "Bot"),
    ("Thunderbird/115.6.0", "EmailClient"),
    ("curl/8.5.0", "NA"),
    ("-", "NA"),
    ("", "NA"),
    ("Mozilla/5.0 (Windows NT 10.0; rv:115.0) Gecko/20100101 Thunderbird/115.6.0", "PC"),
    ("Mozilla/5.0 (Linux; Android 14) Chrome/120.0 Mobile Safari/537.36 (compatible; ExampleBot/2.1)", "Mobile"),
    ("SomeSPIDER/1.0", "Bot"),
    ("WebCrawler", "Bot"),
    ("Microsoft Outlook 16.0", "EmailClient"),
    ("Mozilla/5.0 (X11; CrOS x86_64 14541.0.0)", "PC"),
    ("Mozilla/5.0 (iPod touch; CPU iPhone OS 12_0)", "Mobile"),
    (None, "NA"),
]


def test_device_rules(spark):
    df = spark.createDataFrame(AGENTS, "useragent string, expected string")
    rows = df.select("useragent", "expected", classify_device("useragent").alias("device")).collect()
    for r in rows:
        assert r.device == r.expected, r.useragent


def test_sql_function_agrees_with_column(spark, odd):
    from accesslake.operators.ingest import dedup_records
    from accesslake.sources.lines import LogTables

    name = register_device_function(spark, "device_of_agent")
    agents = dedup_records(LogTables(spark, odd).log_lines()).select("useragent").distinct()
    agents = agents.unionByName(spark.createDataFrame(AGENTS, "useragent string, expected string")
                                .select("useragent"))
    both = agents.select(classify_device("useragent").alias("a"),
                         F.expr(f"{name}(useragent)").alias("b"))
    assert both.where(~F.col("a").eqNullSafe(F.col("b"))).count() == 0
    assert {r.a for r in both.collect()} <= set(DEVICE_LABELS)
    assert spark.sql(f"SELECT {name}(NULL)").first()[0] == "NA"


def test_response_times_match_brute_force(spark, sf001):
    import re

    import pandas as pd

    from accesslake.operators.traffic import response_times_daily
    from accesslake.sources.lines import LogTables

    grammar = re.compile(r'^(\S+) \S+ \S+ \[(.*?)\] "(.*?)" (\d{3}) (\S+) "([^"]*)" "([^"]*)"'
                         r' ([0-9]+(?:\.[0-9]+)?)(?:\s|$)')
    shape = re.compile(r"[0-9]{2}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}"
                       r":[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}")
    records = {}
    for v in pd.read_parquet(f"{sf001}/log_lines.parquet", columns=["value"])["value"]:
        m = grammar.match(v) if v is not None else None
        if m and m.group(4).isascii():
            key, seconds = m.groups()[:7], float(m.group(8))
            records[key] = max(records.get(key, seconds), seconds)
    groups = {}
    for key, seconds in records.items():
        date = None
        if shape.fullmatch(key[1]):
            try:
                when = dt.datetime.strptime(key[1], "%d/%b/%Y:%H:%M:%S %z")
                date = when.astimezone(dt.timezone.utc).strftime("%Y%m%d")
            except ValueError:
                date = None
        tokens = key[2].split(" ")
        path = tokens[1].split("?")[0] if len(tokens) > 1 else None
        groups.setdefault((date, path), []).append(seconds * 1000.0)
    got = response_times_daily(LogTables(spark, sf001).log_lines()).collect()
    assert {(r.date, r.path): r.timed_records for r in got} == {k: len(v) for k, v in groups.items()}
    for r in got:
        values = sorted(groups[(r.date, r.path)])
        n = len(values)
        for q, v in ((0.5, r.p50_ms), (0.95, r.p95_ms)):
            assert v in values
            lo = sum(1 for x in values if x < v - 1e-9) + 1
            hi = sum(1 for x in values if x <= v + 1e-9)
            assert lo <= q * n + 0.01 * n + 1 and hi >= q * n - 0.01 * n
