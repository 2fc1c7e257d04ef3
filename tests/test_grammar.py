"""The line grammar: hand-written edge cases, a brute-force check with Python's
`re` over whole tables, and the white-space class over every code point."""

import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from accesslake.functions.grammar import WHITESPACE_CLASS
from accesslake.operators import ingest
from accesslake.schema import TEXT_LINES_SCHEMA

# The grammar written for Python's `re`, whose \s, \d and . the library matches.
PYTHON_PATTERN = re.compile(
    r'^(\S+) \S+ \S+ \[(.*?)\] "(.*?)" (\d{3}) (\S+) "([^"]*)" "([^"]*)"')

OK = 'h - - [t] "GET / HTTP/1.1" 200 5 "-" "a"'

CASES = [
    ('2001:db8::1 - - [t] "GET / HTTP/1.1" 200 5 "-" "a"', {"ip": "2001:db8::1"}),
    ('h - - [t] "GET / HTTP/1.1" 304 - "-" "a"', {"size": "-"}),
    ('h - - [t] "GET / HTTP/1.1" 999 5 "-" "a"', {"status": "999"}),
    ('h - - [t] "GET / HTTP/1.1" 200 5 "-" "a" 0.013 "x"', {"useragent": "a"}),
    ('h - - [t] "GET / HTTP/1.1" 200 5 "" ""', {"useragent": "", "referrer": ""}),
    ('h - - [t] "GET /a"b HTTP/1.1" 200 5 "-" "a"', {"request": 'GET /a"b HTTP/1.1'}),
    ('h - - [t] "GET / HTTP/1.1" 200 5 "-" "a \\"b\\" c"', {"useragent": "a \\"}),
    ('h - - [] "" 200 5 "-" "a"', {"datetime": "", "request": ""}),
    ('h - - [t] "GET / HTTP/1.1" 200 5 "-" "a\u0000b"', {"useragent": "a\u0000b"}),
    ('h\u0000x - - [t] "GET / HTTP/1.1" 200 5 "-" "a"', {"ip": "h\u0000x"}),
    ('h - - [t] "GET / HTTP/1.1" 200 5 "r\nr" "a"', {"referrer": "r\nr"}),
]

REJECTED = [
    'h - - [t] "GET / HTTP/1.1" 200 5 "x\\"y" "a"',
    'h - - [t] "GET / HTTP/1.1" 200 5',
    'h - - [t] "GET / HTTP/1.1" 20 5 "-" "a"',
    'site:80 h - - [t] "GET / HTTP/1.1" 200 5 "-" "a"',
    'h - - [t] "GET / HTTP/1.1" 200 5 "-" "a',
    "",
    " " + OK,
    'h - - [t] "GET / HTTP/1.1" ٢٠٠ 5 "-" "a"',
    'h x - - [t] "GET / HTTP/1.1" 200 5 "-" "a"',
    'h - - [t\nu] "GET / HTTP/1.1" 200 5 "-" "a"',
]


def _lines(spark, values):
    return spark.createDataFrame([(v,) for v in values], TEXT_LINES_SCHEMA)


@pytest.mark.parametrize("line,expected", CASES)
def test_parsed_parts(spark, line, expected):
    rows = ingest.parse_log_lines(_lines(spark, [line]), keep=()).collect()
    assert len(rows) == 1
    for field, value in expected.items():
        assert rows[0][field] == value
    assert tuple(rows[0]) == PYTHON_PATTERN.match(line).groups()


@pytest.mark.parametrize("line", REJECTED)
def test_rejected(spark, line):
    df = _lines(spark, [line])
    assert ingest.parse_log_lines(df, keep=()).count() == 0
    assert ingest.rejected_lines(df).count() == 1
    assert ingest.drop_malformed_lines(df).count() == 0


def test_null_line_is_rejected(spark):
    df = spark.createDataFrame([(None,), (OK,)], TEXT_LINES_SCHEMA)
    assert ingest.rejected_lines(df).where(F.col("value").isNull()).count() == 1
    assert ingest.drop_malformed_lines(df).count() == 1


def _python_parse(values):
    out = []
    for v in values:
        if v is None:
            continue
        m = PYTHON_PATTERN.match(v)
        if m and m.group(4).isascii():
            out.append(m.groups())
    return sorted(out)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_matches_python_parser_on_whole_table(spark, folder):
    from tests.support import tables_dir
    from accesslake.sources.lines import LogTables

    path = tables_dir(folder)
    values = pd.read_parquet(f"{path}/log_lines.parquet", columns=["value"])["value"].tolist()
    lines = LogTables(spark, path).log_lines()
    got = sorted(tuple(r) for r in ingest.parse_log_lines(lines, keep=()).collect())
    assert got == _python_parse(values)
    assert ingest.rejected_lines(lines).count() + len(got) == len(values)


def test_whitespace_class_is_pythons(spark):
    chars = [chr(c) for c in range(0x110000) if not 0xD800 <= c <= 0xDFFF]
    df = spark.createDataFrame([(c,) for c in chars], "c string")
    java = {r.c for r in df.where(F.col("c").rlike("^[" + WHITESPACE_CLASS + "]\\z")).collect()}
    python = {c for c in chars if re.match(r"\s", c)}
    assert java == python


# Made-up damaged lines, one per reason a line can fail the grammar.
REASONS = [
    (None, "null"),
    ("", "blank"),
    ("   ", "blank"),
    ('{"ip": "10.0.0.1", "path": "/"}', "json"),
    (" " + OK, "leading_space"),
    ("site:443 " + OK, "vhost_prefix"),
    ('h - - [t] "GET / HTTP/1.1" 200 5', "no_referrer_agent"),
    ('h - - [t] "GET / HTTP/1.1" 20 5 "-" "a"', "bad_status"),
    ('h - - [t] "GET / HTTP/1.1" 200 5 "-" "a', "cut_off"),
    ("\x00\x01\x02binary", "other"),
]


def test_reject_reasons(spark):
    from accesslake.operators.delivery import reject_reason

    df = spark.createDataFrame(REASONS, "value string, expected string")
    got = df.select("expected", reject_reason(F.col("value")).alias("reason")).collect()
    assert [r.reason for r in got] == [r.expected for r in got]
