"""Helpers shared by the tests: a local Spark session, DuckDB over the same
tables, and comparison of results as multisets of normalized rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile
import time
from collections import Counter

import duckdb
from pyspark.sql import DataFrame, SparkSession

TABLES = ("log_lines", "log_files", "hosts", "loaded_logs", "ip_reviews")


def data_root() -> str:
    """The folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"].rstrip("/")


def tables_dir(name: str) -> str:
    return f"{data_root()}/{name}"


def make_spark() -> SparkSession:
    os.environ["TZ"] = "UTC"
    time.tzset()
    spark = (
        SparkSession.builder.master("local[4]")
        .appName("accesslake-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", tempfile.mkdtemp(prefix="warehouse-", dir="/tmp"))
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    sc = spark.sparkContext
    if not spark.conf.get("spark.checkpoint.dir", None) and not sc.getCheckpointDir():
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="checkpoints-", dir="/tmp"))
    return spark


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v)
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", float(f"{v:.9g}"))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", float(f"{v:.9g}")) if abs(v) > 2**53 else ("num", float(v))
    return ("v", v)


def rows_of(df: DataFrame) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in df.collect())


def sql_rows(con: duckdb.DuckDBPyConnection, sql: str) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in con.sql(sql).fetchall())


def diff(got: Counter, expected: Counter, limit: int = 3) -> str:
    extra = list((got - expected).elements())[:limit]
    missing = list((expected - got).elements())[:limit]
    return f"extra {len(list((got - expected).elements()))}: {extra}; missing {len(list((expected - got).elements()))}: {missing}"


def assert_same(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str) -> None:
    got, expected = rows_of(df), sql_rows(con, sql)
    assert got == expected, diff(got, expected)
