"""From delivered lines to de-duplicated, enriched log records.

    lines -> drop_malformed_lines -> parse_log_lines -> dedup_records -> enrich
                     \\-> rejected_lines (kept for inspection)

Everything but the second reading of rejects is built-in Spark expressions: the grammar is one regex filter plus one
rewrite-and-split, and de-duplication is one hash aggregate on the seven parts
(partially aggregated before the shuffle, so repeated deliveries collapse early).
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accesslake.functions.device import classify_device, device_case_sql
from accesslake.functions.grammar import LINE_PATTERN_RE2, line_matches, parse_lines
from accesslake.functions.logtime import day_key, day_key_sql, log_time_sql, parse_log_time
from accesslake.functions.record import record_digest
from accesslake.functions.request import request_tokens
from accesslake.schema import LOG_TABLE_COLUMNS, PARSED_FIELDS, RECORD_KEY
from accesslake.session import ensure_checkpoint_dir


def drop_malformed_lines(lines: DataFrame) -> DataFrame:
    """Only the lines whose value fits the grammar, all columns unchanged; a NULL
    value never fits. Nothing fails on the rest."""
    return lines.where(line_matches(F.col("value")))


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Every line whose value is NULL or does not fit the grammar, all columns
    unchanged. With drop_malformed_lines it holds every input row exactly once."""
    return lines.where(~F.coalesce(line_matches(F.col("value")), F.lit(False)))


def parse_log_lines(lines: DataFrame, keep: tuple[str, ...] = ("line_id",),
                    with_rest: bool = False) -> DataFrame:
    """The seven text parts of every matching line, repeats kept, preceded by the
    input columns named in `keep` (those present); with_rest adds `rest`, the
    text after the agent."""
    kept = [c for c in keep if c in lines.columns]
    return parse_lines(lines.select(*kept, "value"), kept, with_rest)


def dedup_records(lines: DataFrame) -> DataFrame:
    """One row per distinct combination of the seven parsed parts, compared byte
    for byte: lines differing only in ident, user, trailing text, line id, file
    or arrival collapse."""
    return parse_log_lines(lines, keep=()).select(*PARSED_FIELDS).dropDuplicates(RECORD_KEY)


def record_count(lines: DataFrame) -> DataFrame:
    """One row, `records`: how many distinct records a load of `lines` produces."""
    return dedup_records(lines).agg(F.count(F.lit(1)).alias("records"))


def enrich(records: DataFrame) -> DataFrame:
    """Derive the log-table columns from parsed records, in table order: date,
    timestamp, request tokens and device class. Rows whose time does not parse
    keep NULL timestamp and date."""
    ts = parse_log_time(F.col("datetime"))
    return (
        records.select(*PARSED_FIELDS, ts.alias("timestamp"), *request_tokens(F.col("request")))
        .withColumn("date", day_key(F.col("timestamp")))
        .withColumn("device", classify_device("useragent"))
        .select(*LOG_TABLE_COLUMNS)
    )


def transform_logs(lines: DataFrame) -> DataFrame:
    """Delivered lines to log records: one row per distinct seven-part record,
    with the thirteen log-table columns."""
    return enrich(dedup_records(lines))


# The grammar of lines after white space and a name:port token, with escaped quotes in the
# last two parts; read by Python's `re`, because Java's matcher calls itself for every escaped
# quote and would run out of stack on a long line.
_LOOSE_LINE = re.compile(
    r'''\s*(?:\S+:\d+ )??(\S+) \S+ \S+ \[(.*?)\] "(.*?)" ([0-9]{3}) (\S+) "((?:\\"|[^"])*)" "((?:\\"|[^"])*)"''')


def recover_rejected_lines(lines: DataFrame, rejects_path: str) -> DataFrame:
    """Log records of rejected lines that fail only for a virtual-host prefix, white space
    in front, or escaped quotes, as transform_logs gives them; records that it already
    yields for `lines` are left out, so the two can be appended.

    Lines that still don't fit are written to `rejects_path`, all columns unchanged."""
    ensure_checkpoint_dir(lines.sparkSession)
    kind = pa.struct([(name, pa.string()) for name in PARSED_FIELDS])

    @F.arrow_udf(", ".join(f"{name} string" for name in PARSED_FIELDS))
    def parts_of(values: pa.Array) -> pa.Array:
        found = (_LOOSE_LINE.match(value or "") for value in values.to_pylist())
        return pa.array([match and dict(zip(PARSED_FIELDS, match.groups())) for match in found], kind)

    # Few lines are rejected, so those read anew are kept for the two uses.
    read = rejected_lines(lines).select(F.struct("*").alias("line"), parts_of("value").alias("parts")).checkpoint()
    read.where(F.col("parts").isNull()).select("line.*").write.parquet(rejects_path)
    recovered = read.where(F.col("parts").isNotNull()).select("parts.*").dropDuplicates(RECORD_KEY)
    known = parse_log_lines(lines, keep=()).select(record_digest().alias("_key"))
    return enrich(recovered.withColumn("_key", record_digest()).join(known, "_key", "left_anti"))


def data_quality_summary(lines: DataFrame) -> DataFrame:
    """Line and record counts at each stage of a load, in one row.

    One scan and one regex pass: lines are counted per record before the totals are
    taken. Rejected lines have no parts and form one group of their own.
    """
    per_record = (
        parse_lines(lines.select(F.col("value").isNull().alias("_null"), "value"), ["_null"], with_rejected=True)
        .groupBy(*RECORD_KEY).agg(F.count(F.lit(1)).alias("_lines"), F.count_if("_null").alias("_nulls"))
    )
    parsed = F.col("ip").isNotNull()

    def total(count: Column) -> Column:
        return F.coalesce(F.sum(count), F.lit(0)).cast("long")

    return per_record.agg(
        total(F.col("_lines")).alias("lines"),
        total(F.col("_nulls")).alias("null_values"),
        total(F.when(~parsed, F.col("_lines"))).alias("rejected"),
        total(F.when(parsed, F.col("_lines"))).alias("parsed"),
        F.count_if(parsed).alias("records"),
        F.count_if(parsed & parse_log_time(F.col("datetime")).isNull()).alias("null_timestamp"),
        F.count_if(F.col("request") == "-").alias("dash_request"),
        F.count_if(F.col("size") == "-").alias("dash_size"),
    )


# --- Expected results as DuckDB SQL over the table `log_lines` -------------

MATCH_SQL = f"regexp_matches(value, '{LINE_PATTERN_RE2}')"
_FIELDS_SQL = ", ".join(f"'{f}'" for f in PARSED_FIELDS)

# Every matching line with its five columns and seven parsed parts.
PARSED_LINES_SQL = f"""
SELECT line_id, file_id, line_no, received_at, value,
       m.ip AS ip, m.datetime AS datetime, m.request AS request, m.status AS status,
       m.size AS size, m.referrer AS referrer, m.useragent AS useragent
FROM (SELECT *, regexp_extract(value, '{LINE_PATTERN_RE2}', [{_FIELDS_SQL}]) AS m
      FROM log_lines WHERE {MATCH_SQL}) AS matched
"""

PARSE_LOG_LINES_SQL = f"""
SELECT line_id, ip, datetime, request, status, size, referrer, useragent
FROM ({PARSED_LINES_SQL}) AS p
"""

DROP_MALFORMED_LINES_SQL = f"""
SELECT line_id, file_id, line_no, received_at, value FROM log_lines WHERE {MATCH_SQL}
"""

REJECTED_LINES_SQL = f"""
SELECT line_id, file_id, line_no, received_at, value FROM log_lines
WHERE value IS NULL OR NOT {MATCH_SQL}
"""

DEDUP_RECORDS_SQL = f"""
SELECT DISTINCT ip, datetime, request, status, size, referrer, useragent
FROM ({PARSED_LINES_SQL}) AS p
"""

RECORD_COUNT_SQL = f"SELECT count(*) AS records FROM ({DEDUP_RECORDS_SQL}) AS r"

# The log records: one row per distinct record, thirteen log-table columns.
TRANSFORM_LOGS_SQL = f"""
SELECT {day_key_sql('ts')} AS "date", ts AS "timestamp", datetime, ip, referrer, request,
       string_split(request, ' ')[1] AS method,
       string_split(request, ' ')[2] AS endpoint,
       string_split(request, ' ')[3] AS protocol,
       size, status, useragent, {device_case_sql('useragent')} AS device
FROM (SELECT *, {log_time_sql('datetime')} AS ts FROM ({DEDUP_RECORDS_SQL}) AS r) AS t
"""

DATA_QUALITY_SUMMARY_SQL = f"""
SELECT l.lines, l.null_values, l.rejected, l.parsed, r.records, r.null_timestamp,
       r.dash_request, r.dash_size
FROM (SELECT count(*) AS lines,
             count(*) FILTER (WHERE value IS NULL) AS null_values,
             count(*) FILTER (WHERE value IS NULL OR NOT {MATCH_SQL}) AS rejected,
             count(*) FILTER (WHERE {MATCH_SQL}) AS parsed
      FROM log_lines) AS l,
     (SELECT count(*) AS records,
             count(*) FILTER (WHERE "timestamp" IS NULL) AS null_timestamp,
             count(*) FILTER (WHERE request = '-') AS dash_request,
             count(*) FILTER (WHERE size = '-') AS dash_size
      FROM ({TRANSFORM_LOGS_SQL}) AS t) AS r
"""

SPLIT_REQUEST_SQL = f"""
SELECT DISTINCT request, string_split(request, ' ')[1] AS method,
       string_split(request, ' ')[2] AS endpoint, string_split(request, ' ')[3] AS protocol
FROM ({DEDUP_RECORDS_SQL}) AS r
"""

PARSE_LOG_TIME_SQL = f"""
SELECT DISTINCT datetime, {log_time_sql('datetime')} AS "timestamp" FROM ({DEDUP_RECORDS_SQL}) AS r
"""

CLASSIFY_DEVICE_SQL = f"""
SELECT DISTINCT useragent, {device_case_sql('useragent')} AS device FROM ({DEDUP_RECORDS_SQL}) AS r
"""
