"""Rejected lines read anew, and search terms, on lines made up here."""

import re

from accesslake.operators.ingest import recover_rejected_lines, transform_logs
from accesslake.operators.traffic import site_search_terms
from accesslake.schema import LOG_TABLE_SCHEMA, PARSED_FIELDS
from accesslake.session import scratch_path

_TIME = "[01/Feb/2026:10:00:00 +0000]"
_LOOSE = re.compile(r'^\s*(?:\S+:\d+ )??(\S+) \S+ \S+ \[(.*?)\] "(.*?)" (\d{3}) (\S+) "((?:\\"|[^"])*)" "((?:\\"|[^"])*)"', re.ASCII)


def test_recovered_records_add_no_duplicates(spark):
    plain = f'10.0.0.1 - - {_TIME} "GET /a HTTP/1.1" 200 5 "-" "agent"'
    values = [
        plain, f"shop.example:443 {plain}", f" {plain}", f'host:80 {plain.replace("/a", "/b")}', f'\t {plain.replace("/a", "/c")}',
        plain.replace('"-"', r'"say \"hi\" twice"'), plain.replace("agent", r'a\"gent'), plain.replace("agent", '\\"' * 50_000),
        plain.replace("agent", "x" * 100_000).replace("10.0.0.1", " 10.0.0.1"), None, "", "junk", f'host:80 {plain[:60]}', "{}"]
    lines = spark.createDataFrame([(i, v) for i, v in enumerate(values * 2)], "line_id long, value string")
    rejects = scratch_path(spark, "rejects-test")
    got = recover_rejected_lines(lines, rejects)
    records = transform_logs(lines)
    known = {tuple(r[f] for f in PARSED_FIELDS) for r in records.collect()}
    strict = re.compile(r'^(\S+) \S+ \S+ \[(.*?)\] "(.*?)" (\d{3}) (\S+) "([^"]*)" "([^"]*)"', re.ASCII)
    anew = {m.groups() for v in values if v and not strict.match(v) and (m := _LOOSE.match(v))} - known
    found = [tuple(r[f] for f in PARSED_FIELDS) for r in got.collect()]
    assert len(found) == len(set(found)) and set(found) == anew and len(anew) >= 4
    assert got.columns == records.columns
    kept = [r["value"] for r in spark.read.parquet(rejects).collect()]
    assert sorted(map(str, kept)) == sorted(map(str, [v for v in values if not v or not _LOOSE.match(v)] * 2))


def test_spellings_of_a_search_term(spark):
    queries = ["q=Caf%C3%A9", "q=caf%c3%a9", "x=1&q=café&q=tea", "q=+caf%C3%A9%20", "q=%FF+A", "q=100%", "q=50%2", "q=a%2Bb", "q=", "q=+", "Q=x", "", "q=%E4%BD%A0", "q=a?b"]
    rows = [(f"/search?{q}", f"ip{i % 3}") for i, q in enumerate(queries)] + [("/search", "a"), ("/searches?q=no", "a"), (None, "a")]
    logs = spark.createDataFrame([(None, None, "x", ip, "-", "r", "GET", e, None, "1", "200", "u", "PC") for e, ip in rows], LOG_TABLE_SCHEMA)
    got = {r["term"]: (r["hits"], r["distinct_ips"]) for r in site_search_terms(logs).collect()}
    assert got == {"café": (4, 3), "%ff+a": (1, 1), "100%": (1, 1), "50%2": (1, 1), "a+b": (1, 1), "你": (1, 1), "a?b": (1, 1)}
