"""Properties over generated input: the grammar against Python's `re`,
de-duplication, and results that do not depend on partitioning."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from accesslake.operators import ingest, reports, sessions
from accesslake.schema import TEXT_LINES_SCHEMA
from accesslake.sources.lines import LogTables
from tests.support import rows_of

PYTHON_PATTERN = re.compile(
    r'^(\S+) \S+ \S+ \[(.*?)\] "(.*?)" (\d{3}) (\S+) "([^"]*)" "([^"]*)"')

# Characters that stress the grammar: its own punctuation, ASCII and Unicode
# white space, NUL, backslash, non-ASCII digits and letters.
ALPHABET = list(' "[]-:/\\\t\n\r\x0b\x0c\x1c\x85\xa0\u2007\u202f\u3000\u2028\x00') + list("aZ09.\u0663\u00e9")
FRAGMENT = st.text(alphabet=ALPHABET, max_size=6)


@st.composite
def lines(draw):
    """Made-up lines: mostly near the grammar, with random fragments in each field."""
    ip, ident, user, when, request = (draw(FRAGMENT) for _ in range(5))
    status = draw(st.sampled_from(["200", "404", "20", "2000", "٢٠٠", draw(FRAGMENT)]))
    size, referrer, agent, tail = (draw(FRAGMENT) for _ in range(4))
    line = f'{ip or "h"} {ident or "-"} {user or "-"} [{when}] "{request}" {status} {size or "0"} "{referrer}" "{agent}"{tail}'
    if draw(st.booleans()):
        cut = draw(st.integers(min_value=0, max_value=len(line)))
        line = line[:cut] if draw(st.booleans()) else line[cut:]
    return line


def _expected(values):
    out = []
    for v in values:
        m = PYTHON_PATTERN.match(v)
        if m and m.group(4).isascii():
            out.append(m.groups())
    return sorted(out)


@settings(max_examples=40, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(lines(), min_size=1, max_size=25))
def test_grammar_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], TEXT_LINES_SCHEMA)
    got = sorted(tuple(r) for r in ingest.parse_log_lines(df, keep=()).collect())
    assert got == _expected(values)
    assert ingest.rejected_lines(df).count() + len(got) == len(values)


def test_dedup_is_idempotent_and_partitioning_free(spark, odd):
    lines_df = LogTables(spark, odd).log_lines()
    once = ingest.dedup_records(lines_df)
    twice = once.dropDuplicates()
    assert rows_of(once) == rows_of(twice)
    spread = ingest.dedup_records(lines_df.repartition(7, "line_no"))
    assert rows_of(spread) == rows_of(once)


def test_reports_and_sessions_do_not_depend_on_partitioning(spark, odd):
    logs = LogTables(spark, odd).loaded_logs()
    for parts in (1, 5):
        shuffled = logs.repartition(parts, F.xxhash64("ip", "datetime"))
        assert rows_of(reports.top5_ips_weekly(shuffled)) == rows_of(reports.top5_ips_weekly(logs))
        assert rows_of(sessions.sessionize_visits(shuffled)) == rows_of(sessions.sessionize_visits(logs))
