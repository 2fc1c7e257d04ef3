"""Versions of the log table: whole loads, refused ones, and undoing a load."""

import tempfile

import pytest
from pyspark.sql import functions as F

from accesslake.operators.ingest import transform_logs
from accesslake.sources import versions
from accesslake.sources.lines import LogTables
from accesslake.sources.logtable import EmptyBatchError
from tests.support import rows_of


def test_each_version_keeps_its_rows(spark, odd):
    root = tempfile.mkdtemp(prefix="versions-", dir="/tmp")
    assert versions.current_log_version(spark, root) is None
    with pytest.raises(ValueError):
        versions.scan_log_version(spark, root)
    stored = LogTables(spark, odd).loaded_logs()
    records = transform_logs(LogTables(spark, odd).log_lines())
    assert versions.publish_log_version(spark, stored, root) == 1
    reader = versions.scan_log_version(spark, root)
    assert versions.publish_log_version(spark, records, root) == 2

    assert rows_of(reader) == rows_of(versions.scan_log_version(spark, root, 1)) == rows_of(stored)
    assert rows_of(versions.scan_log_version(spark, root)) == rows_of(records)
    plan = versions.scan_log_version(spark, root).where("date = '20260203'")._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(date" in plan

    versions.restore_log_version(spark, root, 1)
    assert versions.current_log_version(spark, root) == 1
    assert rows_of(versions.scan_log_version(spark, root, 2)) == rows_of(records)
    assert versions.publish_log_version(spark, stored.limit(3), root) == 3
    with pytest.raises(ValueError):
        versions.restore_log_version(spark, root, 4)


def test_failed_and_empty_loads_publish_nothing(spark, odd):
    root = tempfile.mkdtemp(prefix="versions-", dir="/tmp")
    stored = LogTables(spark, odd).loaded_logs()
    versions.publish_log_version(spark, stored, root)
    broken = stored.withColumn("size", F.when(F.col("date") > "20260203", F.raise_error(F.lit("broken row"))).otherwise(F.col("size")))
    with pytest.raises(Exception, match="broken row"):
        versions.publish_log_version(spark, broken, root)
    with pytest.raises(EmptyBatchError):
        versions.publish_log_version(spark, stored.where("false"), root)
    assert list(versions.log_versions(spark, root)) == [1]
    assert rows_of(versions.scan_log_version(spark, root)) == rows_of(stored)
    assert versions.publish_log_version(spark, stored, root) == 2
