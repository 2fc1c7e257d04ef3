"""Published versions of the log table: readers see a whole load or none of it.

Below the root folder, `loads/<load>/` holds the rows of one load, partitioned by date,
and `history/` holds one empty file for each change of the current version, named
`<change>.<version>.<load>`. A load writes its rows first; creating that one file, which
every file system does in one step, publishes them. So a load that breaks off publishes
nothing, and readers of an earlier version are never disturbed. No file is ever rewritten
or removed. Loads into one root run one after the other.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from accesslake.schema import LOG_TABLE_COLUMNS, PARTITION_COLUMN
from accesslake.sources.logtable import EmptyBatchError, scan_log_location


def _history(spark: SparkSession, root: str) -> list[tuple[int, int, str]]:
    """(change, version, load), oldest change first."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/history")
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(folder):
        return []
    names = (status.getPath().getName().split(".") for status in fs.listStatus(folder))
    return sorted((int(change), int(version), load) for change, version, load in names)


def _set_current(spark: SparkSession, root: str, change: int, version: int, load: str) -> None:
    file = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/history/{change:08d}.{version}.{load}")
    fs = file.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.createNewFile(file):
        raise FileExistsError(f"{file} was written by another load")


def log_versions(spark: SparkSession, root: str) -> dict[int, str]:
    """The folder of each published version's rows, by version number."""
    return {version: f"{root}/loads/{load}" for _, version, load in _history(spark, root)}


def current_log_version(spark: SparkSession, root: str) -> int | None:
    """The version that readers get who name none; None before the first load."""
    history = _history(spark, root)
    return history[-1][1] if history else None


def publish_log_version(spark: SparkSession, records: DataFrame, root: str) -> int:
    """Publish `records` as the table's next version and make it current; returns its
    number. An empty load is refused with EmptyBatchError, and nothing changes."""
    load = uuid.uuid4().hex
    rows = records.select(*LOG_TABLE_COLUMNS).hint("rebalance", PARTITION_COLUMN)
    rows.write.partitionBy(PARTITION_COLUMN).parquet(f"{root}/loads/{load}")
    if scan_log_location(spark, f"{root}/loads/{load}").isEmpty():
        raise EmptyBatchError(f"refusing to publish an empty version in {root}")
    history = _history(spark, root)
    version = max((v for _, v, _ in history), default=0) + 1
    _set_current(spark, root, len(history) + 1, version, load)
    return version


def restore_log_version(spark: SparkSession, root: str, version: int) -> None:
    """Make an earlier version current again; no version's rows change."""
    history = _history(spark, root)
    loads = {v: load for _, v, load in history}
    if version not in loads:
        raise ValueError(f"{root} has no version {version}")
    _set_current(spark, root, len(history) + 1, version, loads[version])


def scan_log_version(spark: SparkSession, root: str, version: int | None = None) -> DataFrame:
    """The rows of one version, the current one if none is named. The version is chosen
    now, so the DataFrame keeps its rows whatever is published later."""
    chosen = current_log_version(spark, root) if version is None else version
    folders = log_versions(spark, root)
    if chosen not in folders:
        raise ValueError(f"{root} has no version {chosen}")
    return scan_log_location(spark, folders[chosen])
