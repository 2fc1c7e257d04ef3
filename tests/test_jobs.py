"""The ETL and report jobs end to end, over text files and the CSV exports."""

import glob
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from accesslake.operators import reports
from accesslake.operators.ingest import transform_logs
from accesslake.plans import jobs
from accesslake.sources import csv, logtable
from accesslake.sources.lines import LogTables, read_log_text
from tests.support import rows_of

# Made-up log lines for the test, including a copy, a copy with another user,
# a copy with a trailing field, one instant written with two offsets, and junk.
LINES = [
    '10.0.0.1 - - [06/Jan/2024:23:30:00 -0800] "GET /a HTTP/1.1" 200 5 "-" "curl/8"',
    '10.0.0.1 - - [06/Jan/2024:23:30:00 -0800] "GET /a HTTP/1.1" 200 5 "-" "curl/8"',
    '10.0.0.1 - bob [06/Jan/2024:23:30:00 -0800] "GET /a HTTP/1.1" 200 5 "-" "curl/8"',
    '10.0.0.1 - - [06/Jan/2024:23:30:00 -0800] "GET /a HTTP/1.1" 200 5 "-" "curl/8" 0.2',
    '10.0.0.1 - - [07/Jan/2024:07:30:00 +0000] "GET /a HTTP/1.1" 200 5 "-" "curl/8"',
    '10.0.0.2 - - [bad-time] "-" 400 - "-" "-"',
    "garbage",
    "",
]


def _text_input(spark):
    folder = tempfile.mkdtemp(prefix="lines-", dir="/tmp")
    with open(f"{folder}/access.log", "w", encoding="utf-8") as f:
        f.write("\n".join(LINES) + "\n")
    return read_log_text(spark, folder)


def test_etl_from_text_files(spark):
    lines = _text_input(spark)
    table, location = f"logs_{uuid.uuid4().hex[:8]}", tempfile.mkdtemp(dir="/tmp") + "/t"
    rejects = tempfile.mkdtemp(dir="/tmp") + "/r"
    result = jobs.etl_job(spark, lines, table, location, rejects)
    stored = logtable.scan_log_table(spark, table)
    assert result.records == 3
    assert rows_of(stored) == rows_of(transform_logs(lines))
    assert {r.date for r in stored.collect()} == {"20240107", None}
    assert spark.read.parquet(rejects).count() == 2


def test_etl_refuses_input_without_records(spark, odd):
    table, location = f"logs_{uuid.uuid4().hex[:8]}", tempfile.mkdtemp(dir="/tmp") + "/t"
    jobs.etl_job(spark, _text_input(spark), table, location)
    before = rows_of(logtable.scan_log_table(spark, table))
    junk = spark.createDataFrame([("garbage",), (None,)], "value string")
    rejects = tempfile.mkdtemp(dir="/tmp") + "/r"
    with pytest.raises(logtable.EmptyBatchError):
        jobs.etl_job(spark, junk, table, location, rejects)
    assert rows_of(logtable.scan_log_table(spark, table)) == before
    assert not glob.glob(rejects + "*")


def test_etl_twice_gives_same_rows(spark, odd):
    lines = LogTables(spark, odd).log_lines()
    table, location = f"logs_{uuid.uuid4().hex[:8]}", tempfile.mkdtemp(dir="/tmp") + "/t"
    jobs.etl_job(spark, lines, table, location)
    first = rows_of(logtable.scan_log_table(spark, table))
    jobs.etl_job(spark, lines, table, location)
    assert rows_of(logtable.scan_log_table(spark, table)) == first


def test_report_job_exports(spark, odd):
    logs = LogTables(spark, odd).loaded_logs()
    out = tempfile.mkdtemp(prefix="reports-", dir="/tmp")
    result = jobs.report_job(spark, logs, out)
    for name, (period, key, _) in reports.STANDARD_REPORTS.items():
        files = glob.glob(f"{out}/{name}/part-*.csv")
        assert len(files) == 1
        with open(files[0], encoding="utf-8") as f:
            text = f.read().splitlines()
        assert text[0] == f"{period};{key};hits"
        periods = [line.split(";")[0] for line in text[1:]]
        named = [p for p in periods if p]
        assert named == sorted(named, reverse=True)
        assert periods.index("") == len(periods) - periods.count("")
    daily = result.where(F.col("report") == "top5_ips_daily")
    expected = reports.top5_ips_daily(logs).select(
        F.lit("top5_ips_daily").alias("report"), "date", "ip", "hits")
    assert rows_of(daily) == rows_of(expected)
    first = rows_of(result)
    again = jobs.report_job(spark, logs, out)
    assert rows_of(again) == first


def test_csv_quotes_separators_and_keeps_na(spark):
    out = tempfile.mkdtemp(prefix="csv-", dir="/tmp") + "/x"
    df = spark.createDataFrame([("a;b", "NA", 1), (None, 'q"q', 2)],
                               "date string, ip string, hits long")
    csv.write_report_csv(df, out)
    back = {tuple(r) for r in csv.read_report_csv(spark, out, ["date", "ip", "hits"]).collect()}
    assert back == {("a;b", "NA", "1"), (None, 'q"q', "2")}
