"""Exports as single semicolon-separated CSV files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "sep": ";",
    # Quote by doubling, as RFC 4180 does, instead of Spark's default backslash.
    "quote": '"',
    "escape": '"',
    # NULL is written as an empty field, and an empty field reads back as NULL.
    "nullValue": "",
    # Spaces around a value belong to it.
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_report_csv(df: DataFrame, path: str, order_by: Sequence[Column] | None = None) -> None:
    """Write `df` as exactly one CSV part file with a header row and ';' separator,
    replacing anything at `path`.

    A report is small (a few rows per period). Its rows are shuffled to one task and
    sorted there, which fixes the order of the file; what computes them stays parallel.
    """
    single = df.repartition(1)
    if order_by:
        single = single.sortWithinPartitions(*order_by)
    single.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_report_csv(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read an export back with every column as text, so that no value (such as
    the label NA) is reinterpreted; only empty fields become NULL."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)


def write_single_csv(df: DataFrame, path: str) -> None:
    """Write any DataFrame as exactly one CSV part file (header, ';'), replacing
    anything at `path`. Rows are shuffled to one writer so that the scan and
    filters upstream still run in parallel; only the file itself is serial."""
    df.repartition(1).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
