"""Reading delivered access-log lines and the other collector tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from accesslake.schema import (
    HOST_RETIREMENTS_SCHEMA,
    HOSTS_SCHEMA,
    IP_REVIEWS_SCHEMA,
    LOG_FILES_SCHEMA,
    LOG_LINES_SCHEMA,
    LOG_TABLE_SCHEMA,
    TEXT_LINES_SCHEMA,
)


def read_log_lines(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Delivered lines (line_id, file_id, line_no, received_at, value) with the
    fixed schema: no inference, nothing dropped, trimmed or de-duplicated."""
    return spark.read.format(fmt).schema(LOG_LINES_SCHEMA).load(path)


def read_log_text(spark: SparkSession, path: str) -> DataFrame:
    """Raw log files as one `value` row per line, from any Hadoop URI."""
    return spark.read.schema(TEXT_LINES_SCHEMA).text(path)


def read_log_files(spark: SparkSession, path: str) -> DataFrame:
    """The collector's register of received log files."""
    return spark.read.schema(LOG_FILES_SCHEMA).parquet(path)


def read_hosts(spark: SparkSession, path: str) -> DataFrame:
    """One row per web server: site, log format, offset, software."""
    return spark.read.schema(HOSTS_SCHEMA).parquet(path)


def read_ip_reviews(spark: SparkSession, path: str) -> DataFrame:
    """Analyst verdicts on client addresses."""
    return spark.read.schema(IP_REVIEWS_SCHEMA).parquet(path)


class LogTables:
    """A folder holding the collector's tables as `<name>.parquet`.

    Each accessor reads one table with its fixed schema.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def log_lines(self) -> DataFrame:
        return read_log_lines(self.spark, self.path("log_lines"))

    def log_files(self) -> DataFrame:
        return read_log_files(self.spark, self.path("log_files"))

    def hosts(self) -> DataFrame:
        return read_hosts(self.spark, self.path("hosts"))

    def host_retirements(self) -> DataFrame:
        """One row per time a server was taken out of service."""
        return self.spark.read.schema(HOST_RETIREMENTS_SCHEMA).parquet(self.path("host_retirements"))

    def ip_reviews(self) -> DataFrame:
        return read_ip_reviews(self.spark, self.path("ip_reviews"))

    def loaded_logs(self) -> DataFrame:
        """The log table an earlier load left behind, in table column order."""
        return self.spark.read.schema(LOG_TABLE_SCHEMA).parquet(self.path("loaded_logs"))
