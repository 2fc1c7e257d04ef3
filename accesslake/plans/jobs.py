"""The batch jobs: load lines into the log table, export the reports, or both.

    etl_job:       lines -> rejects folder
                         -> transform_logs -> log table (whole table replaced)
    report_job:    log table -> hits per (grain, dimension, period, key)
                             -> four top-5 reports -> four CSV folders
    daily_refresh: etl_job, then report_job over the table it wrote
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from accesslake.functions.grammar import line_matches
from accesslake.operators.ingest import rejected_lines, transform_logs
from accesslake.operators.reports import STANDARD_REPORTS, hits_by_period, report_order, top_n_per_period
from accesslake.sources.csv import read_report_csv, write_report_csv
from accesslake.sources.logtable import (
    EmptyBatchError,
    create_log_table,
    overwrite_log_table,
    scan_log_table,
)

REPORT_SIZE = 5


@dataclass
class LoadResult:
    """What a load wrote: the table, its record count and where rejects went."""

    table: str
    records: int | None
    rejects_path: str | None


def etl_job(
    spark: SparkSession,
    lines: DataFrame,
    table: str,
    location: str,
    rejects_path: str | None = None,
    fmt: str = "parquet",
) -> LoadResult:
    """Load delivered lines into the day-partitioned log table, replacing its
    whole content.

    `lines` needs a `value` column (raw text, e.g. from read_log_text). Lines
    that do not fit the grammar are written to `rejects_path` when given. If no
    line fits, nothing is written and EmptyBatchError is raised. The number of
    records loaded is observed during the write itself, with no extra pass.
    """
    # Any matching line proves the batch non-empty; the scan stops at the first.
    # Nothing at all is written before that is known.
    probe = lines.where(line_matches(F.col("value")))
    if probe.isEmpty():
        raise EmptyBatchError(f"no line fits the grammar; {table} is left unchanged")
    if rejects_path is not None:
        # Rejects are a small share spread over every task: rebalance them into
        # a few files rather than one small file per task.
        rejected_lines(lines).hint("rebalance").write.mode("overwrite").parquet(rejects_path)
    observed = Observation("load")
    records = transform_logs(lines).observe(observed, F.count(F.lit(1)).alias("records"))
    create_log_table(spark, table, location, fmt)
    overwrite_log_table(spark, records, table, location, fmt, probe=probe)
    return LoadResult(table, observed.get.get("records"), rejects_path)


def _period_text(period_column: str) -> F.Column:
    col = F.col(period_column)
    return col if period_column == "date" else F.date_format(col, "yyyy-MM-dd")


def report_job(spark: SparkSession, logs: DataFrame, output_dir: str, n: int = REPORT_SIZE) -> DataFrame:
    """Compute the four top-n reports from log-table rows and export each to
    `<output_dir>/<report name>` as one ';' CSV, newest period first, NULL period
    last, then most hits. Returns all report rows as (report, period, key, hits),
    read back from the exports.

    Hits for all four reports come from one scan and one aggregation; that small
    result is kept while the four exports are written.
    """
    counts = hits_by_period(logs).persist()
    try:
        for name, (period, key, grain) in STANDARD_REPORTS.items():
            dimension = "ip" if key == "ip" else "device"
            cells = counts.where((F.col("grain") == grain) & (F.col("dimension") == dimension))
            period_col = F.col("period") if grain == "day" else F.to_date("period")
            report = cells.select(period_col.alias(period), F.col("key").alias(key), "hits")
            write_report_csv(top_n_per_period(report, period, key, n),
                             f"{output_dir}/{name}", report_order(period, key))
    finally:
        counts.unpersist()
    parts = []
    for name, (period, key, _) in STANDARD_REPORTS.items():
        exported = read_report_csv(spark, f"{output_dir}/{name}", [period, key, "hits"])
        parts.append(exported.select(
            F.lit(name).alias("report"), F.col(period).alias("period"),
            F.col(key).alias("key"), F.col("hits").cast("long").alias("hits")))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def daily_refresh(
    spark: SparkSession,
    lines: DataFrame,
    table: str,
    location: str,
    output_dir: str,
    rejects_path: str | None = None,
) -> DataFrame:
    """Load all lines (as etl_job), then export the four reports from the table
    just written (as report_job). Returns the report rows."""
    etl_job(spark, lines, table, location, rejects_path)
    return report_job(spark, scan_log_table(spark, table), output_dir)
