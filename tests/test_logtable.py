"""The partitioned log table: create, replace, upsert, backfill, compact, extract."""

import glob
import re
import os
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from accesslake.operators.ingest import transform_logs
from accesslake.schema import LOG_TABLE_COLUMNS, LOG_TABLE_SCHEMA
from accesslake.sources import logtable
from accesslake.sources.lines import LogTables
from tests.support import rows_of


@pytest.fixture
def staged(spark, odd):
    """A table over a folder that already holds loaded_logs, partitioned by date."""
    location = tempfile.mkdtemp(prefix="logtable-", dir="/tmp") + "/t"
    LogTables(spark, odd).loaded_logs().write.partitionBy("date").parquet(location)
    table = f"logs_{uuid.uuid4().hex[:8]}"
    logtable.create_log_table(spark, table, location)
    return table, location


def _day_folders(location):
    return sorted(os.path.basename(p) for p in glob.glob(f"{location}/date=*"))


def test_create_keeps_existing_rows_and_is_idempotent(spark, odd, staged):
    table, location = staged
    expected = rows_of(LogTables(spark, odd).loaded_logs())
    assert rows_of(logtable.scan_log_table(spark, table)) == expected
    logtable.create_log_table(spark, table, location)
    assert rows_of(logtable.scan_log_table(spark, table)) == expected
    assert logtable.scan_log_table(spark, table).columns == LOG_TABLE_COLUMNS


def test_create_on_empty_location(spark):
    location = tempfile.mkdtemp(prefix="empty-", dir="/tmp") + "/t"
    table = f"logs_{uuid.uuid4().hex[:8]}"
    logtable.create_log_table(spark, table, location)
    assert logtable.scan_log_table(spark, table).count() == 0


def test_overwrite_replaces_every_day_and_keeps_partitioning(spark, odd, staged):
    table, location = staged
    batch = transform_logs(LogTables(spark, odd).log_lines())
    logtable.overwrite_log_table(spark, batch, table, location)
    assert rows_of(logtable.scan_log_table(spark, table)) == rows_of(batch)
    folders = _day_folders(location)
    assert "date=20260201" in folders and "date=20260118" not in folders


def test_empty_batch_is_refused_and_table_unchanged(spark, staged):
    table, location = staged
    before = rows_of(logtable.scan_log_table(spark, table))
    empty = logtable.scan_log_table(spark, table).limit(0)
    with pytest.raises(logtable.EmptyBatchError):
        logtable.overwrite_log_table(spark, empty, table, location)
    assert rows_of(logtable.scan_log_table(spark, table)) == before


def test_replace_days_keeps_other_days(spark, odd, staged):
    table, _ = staged
    stored = LogTables(spark, odd).loaded_logs()
    batch = transform_logs(LogTables(spark, odd).log_lines()).where(F.col("date") == "20260205")
    logtable.replace_days(spark, batch, table)
    expected = stored.where(~F.col("date").eqNullSafe(F.lit("20260205"))).unionByName(batch)
    assert rows_of(logtable.scan_log_table(spark, table)) == rows_of(expected)


def test_merge_upserts_and_is_idempotent(spark, odd, staged):
    table, _ = staged
    batch = transform_logs(LogTables(spark, odd).log_lines())
    logtable.merge_into_log_table(spark, batch, table)
    once = rows_of(logtable.scan_log_table(spark, table))
    logtable.merge_into_log_table(spark, batch, table)
    assert rows_of(logtable.scan_log_table(spark, table)) == once
    keys = logtable.scan_log_table(spark, table).groupBy(
        "ip", "datetime", "request", "status", "size", "referrer", "useragent").count()
    assert keys.where("count > 1").count() == 0


def test_merge_replaces_equal_keys_and_keeps_the_rest(spark):
    def row(day, ip, request, device, agent="agent"):
        return (day, None, f"{day} time", ip, "-", request, "GET", "/", None, "1", "200", agent, device)

    stored = [row("20260201", "a", "GET /1", "old"), row("20260201", "b", "GET /1", "old"), row("20260202", "a", "GET /1", "old"), row(None, "a", "-", "old")]
    new = [row("20260201", "a", "GET /1", "new"), row("20260201", "a", "GET /1", "new", "other"), row("20260203", "c", "GET /1", "new"), row(None, "a", "-", "new")]
    table, location = f"logs_{uuid.uuid4().hex[:8]}", tempfile.mkdtemp(prefix="merge-", dir="/tmp") + "/t"
    logtable.create_log_table(spark, table, location)
    logtable.overwrite_log_table(spark, spark.createDataFrame(stored, LOG_TABLE_SCHEMA), table, location)
    logtable.merge_into_log_table(spark, spark.createDataFrame(new, LOG_TABLE_SCHEMA), table)
    assert rows_of(logtable.scan_log_table(spark, table)) == rows_of(spark.createDataFrame(stored[1:3] + new, LOG_TABLE_SCHEMA))


def test_backfill_relabels_only_device(spark, odd, staged):
    from accesslake.functions.device import classify_device

    table, _ = staged
    days = logtable.device_backfill(spark, table)
    assert days
    after = logtable.scan_log_table(spark, table)
    expected = LogTables(spark, odd).loaded_logs().withColumn("device", classify_device("useragent"))
    assert rows_of(after) == rows_of(expected.select(*LOG_TABLE_COLUMNS))
    assert logtable.device_backfill(spark, table) == []


def test_compact_keeps_rows_and_reduces_files(spark, odd):
    location = tempfile.mkdtemp(prefix="compact-", dir="/tmp") + "/t"
    rows = LogTables(spark, odd).loaded_logs()
    rows.repartition(6, F.xxhash64("ip", "datetime")).write.partitionBy("date").parquet(location)
    table = f"logs_{uuid.uuid4().hex[:8]}"
    logtable.create_log_table(spark, table, location)
    before = len(glob.glob(f"{location}/date=20260201/*.parquet"))
    logtable.compact_log_table(spark, table, location)
    assert rows_of(logtable.scan_log_table(spark, table)) == rows_of(rows)
    assert before > 1
    for folder in glob.glob(f"{location}/date=*"):
        assert len(glob.glob(f"{folder}/*.parquet")) == 1
    compact = set(glob.glob(f"{location}/date=*/*.parquet"))
    extra = rows.where("date = '20260201'").limit(1)
    extra.select(*spark.table(table).columns).write.insertInto(table)
    logtable.compact_log_table(spark, table, location)
    changed = compact ^ set(glob.glob(f"{location}/date=*/*.parquet"))
    assert {re.search("date=([^/]*)", f)[1] for f in changed} == {"20260201"} and len(changed) == 2
    assert logtable.scan_log_table(spark, table).count() == rows.count() + 1


def test_day_range_reads_only_its_days(spark, odd, staged):
    table, _ = staged
    out = tempfile.mkdtemp(prefix="extract-", dir="/tmp") + "/csv"
    rows = logtable.day_range_extract(spark, table, "20260201", "20260203", out)
    expected = LogTables(spark, odd).loaded_logs().where(F.col("date").between("20260201", "20260203"))
    assert rows_of(rows) == rows_of(expected)
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*20260201", plan)
    assert len(glob.glob(f"{out}/part-*.csv")) == 1


def test_compact_sizes_files_by_the_target(spark, odd):
    import math

    location = tempfile.mkdtemp(prefix="compact-small-", dir="/tmp") + "/t"
    rows = LogTables(spark, odd).loaded_logs()
    rows.repartition(4, F.xxhash64("ip", "datetime")).write.partitionBy("date").parquet(location)
    table = f"logs_{uuid.uuid4().hex[:8]}"
    logtable.create_log_table(spark, table, location)
    before = {os.path.basename(f): sum(os.path.getsize(p) for p in glob.glob(f"{f}/*.parquet"))
              for f in glob.glob(f"{location}/date=*")}
    target = 6000
    # Small test days: keep Spark from merging their buckets back into one task.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        logtable.compact_log_table(spark, table, location, target_bytes=target)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert rows_of(logtable.scan_log_table(spark, table)) == rows_of(rows)
    split = 0
    for folder, size in before.items():
        files = glob.glob(f"{location}/{folder}/*.parquet")
        assert 1 <= len(files) <= math.ceil(size / target)
        split += len(files) > 1
    assert split > 0
