"""The day-partitioned log table: create, scan, replace, upsert and maintain it.

The table is a catalog table over an explicit storage location, partitioned by
`date` (yyyyMMdd text; NULL rows go to the default partition). Writes rebalance
rows by day so that each day gets a few large files. A full replacement refuses
an empty batch before anything is deleted. Rewrites that read the table they
replace (merge, backfill, compaction) first materialize their new rows in a
reliable checkpoint below `spark.checkpoint.dir`, then overwrite only the
affected day partitions.
"""

from __future__ import annotations

import contextlib
import threading
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslake.functions.address import shortened_address
from accesslake.functions.device import classify_device
from accesslake.functions.record import record_digest
from accesslake.schema import (
    LOG_TABLE_COLUMNS,
    LOG_TABLE_SCHEMA,
    PARTITION_COLUMN,
    ddl,
)
from accesslake.session import ensure_checkpoint_dir, path_exists
from accesslake.sources.csv import write_single_csv

TARGET_FILE_BYTES = 128 * 1024 * 1024

# Formats whose partitions the catalog tracks from folders; transactional
# formats keep their own partition metadata and need no recovery.
FILE_FORMATS = ("parquet", "orc", "csv", "json", "text", "avro")

# Spark takes the overwrite mode of a table insert from the session, so one insert at a
# time sets it: a day replacement must never run in the mode of a full overwrite.
_OVERWRITES = threading.Lock()


class EmptyBatchError(RuntimeError):
    """Raised instead of replacing a table with an empty batch."""


@contextlib.contextmanager
def _conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    previous = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


def create_log_table(spark: SparkSession, table: str, location: str, fmt: str = "parquet") -> None:
    """Create the log table at `location` if `table` is absent; an existing table
    and its rows are left untouched. Day folders already at the location become
    readable: their partitions are registered with the catalog."""
    if spark.catalog.tableExists(table):
        return
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({ddl(LOG_TABLE_SCHEMA)}) "
        f"USING {fmt} PARTITIONED BY ({PARTITION_COLUMN}) LOCATION '{location}'"
    )
    if fmt.lower() in FILE_FORMATS and path_exists(spark, location):
        spark.catalog.recoverPartitions(table)


def scan_log_table(spark: SparkSession, table: str) -> DataFrame:
    """The stored table's rows with the thirteen columns in table order."""
    return spark.table(table).select(*LOG_TABLE_COLUMNS)


def scan_log_location(spark: SparkSession, location: str, fmt: str = "parquet") -> DataFrame:
    """Rows stored at a location, read with the fixed schema; `date` stays text
    even when it is a folder name, and rows of the NULL day are included."""
    return spark.read.format(fmt).schema(LOG_TABLE_SCHEMA).load(location).select(*LOG_TABLE_COLUMNS)


def _table_order(spark: SparkSession, df: DataFrame, table: str) -> DataFrame:
    # insertInto matches by position, and a file-format table keeps its partition
    # column last, so select by name in the table's own order.
    return df.select(*spark.table(table).columns)


def _insert(spark: SparkSession, df: DataFrame, table: str, dynamic: bool,
            rebalance: bool = True) -> None:
    """Overwrite the table (static) or the days present in `df` (dynamic).

    Rows are first rebalanced by day: each writer task then holds one day (a
    large day split over several tasks), so a day gets a few large files instead
    of one small file from every upstream task. Callers that already laid rows
    out per file pass rebalance=False."""
    mode = "dynamic" if dynamic else "static"
    balanced = df.hint("rebalance", PARTITION_COLUMN) if rebalance else df
    with _OVERWRITES, _conf(spark, "spark.sql.sources.partitionOverwriteMode", mode):
        _table_order(spark, balanced, table).write.insertInto(table, overwrite=True)
    spark.catalog.refreshTable(table)


def overwrite_log_table(
    spark: SparkSession,
    records: DataFrame,
    table: str,
    location: str,
    fmt: str = "parquet",
    probe: DataFrame | None = None,
) -> None:
    """Replace the table's whole content with `records`, partitioned by date at
    `location`; days absent from the batch are gone afterwards.

    An empty batch is refused with EmptyBatchError and the table keeps its rows.
    `probe` is any DataFrame that is empty exactly when `records` is, and cheaper
    to test (for a load, the matching lines before de-duplication): the check
    stops at its first row.
    """
    if (probe if probe is not None else records).isEmpty():
        raise EmptyBatchError(f"refusing to replace {table} with an empty batch")
    create_log_table(spark, table, location, fmt)
    _insert(spark, records.select(*LOG_TABLE_COLUMNS), table, dynamic=False)


def _days_filter(days: Sequence[str | None]) -> Column:
    date = F.col(PARTITION_COLUMN)
    named = [d for d in days if d is not None]
    cond = date.isin(named) if named else F.lit(False)
    if any(d is None for d in days):
        cond = cond | date.isNull()
    return cond


def _distinct_days(df: DataFrame) -> list[str | None]:
    # The distinct day keys of a batch: bounded by the calendar, not by the data.
    return [r[0] for r in df.select(PARTITION_COLUMN).distinct().collect()]


def replace_days(spark: SparkSession, records: DataFrame, table: str) -> None:
    """Replace only the day partitions present in `records` (the NULL day counts
    as one), keeping every other day exactly as stored. A dynamic partition
    overwrite does this in one pass: the days replaced are the days written."""
    _insert(spark, records.select(*LOG_TABLE_COLUMNS), table, dynamic=True)


def merge_into_log_table(spark: SparkSession, records: DataFrame, table: str) -> list[str | None]:
    """Upsert `records` keyed on the seven parsed parts: each record replaces a
    stored row with the same key, others are inserted, every other stored row
    stays. `records` hold one row per key, as a load produces them.

    A key fixes the request time and so the day, so only the batch's days are
    read and rewritten. Returns those days.
    """
    ensure_checkpoint_dir(spark)
    batch = records.select(*LOG_TABLE_COLUMNS).checkpoint(eager=True)
    days = _distinct_days(batch)
    if not days:
        return days
    stored = scan_log_table(spark, table).where(_days_filter(days))
    # Keys are compared through their 32-byte digest, so the shuffle moves that
    # instead of seven strings per row.
    batch_keys = batch.select(record_digest().alias("_key"))
    kept = (stored.withColumn("_key", record_digest())
            .join(batch_keys, "_key", "left_anti").drop("_key"))
    merged = kept.unionByName(batch).checkpoint(eager=True)
    _insert(spark, merged, table, dynamic=True)
    return days


def device_backfill(spark: SparkSession, table: str) -> list[str | None]:
    """Relabel every stored row's device with the current rules, rewriting only
    the day partitions where some label changes. Returns those days."""
    ensure_checkpoint_dir(spark)
    stored = scan_log_table(spark, table)
    relabeled = stored.withColumn("device", classify_device("useragent"))
    changed = stored.where(~F.col("device").eqNullSafe(classify_device("useragent")))
    days = _distinct_days(changed)
    if not days:
        return days
    rewritten = relabeled.where(_days_filter(days)).checkpoint(eager=True)
    _insert(spark, rewritten, table, dynamic=True)
    return days


def mask_old_addresses(spark: SparkSession, table: str, first_full_day: str) -> list[str | None]:
    """Shorten the client addresses of all days before `first_full_day` (yyyyMMdd) and of
    the NULL day, rewriting only the day partitions that still hold a full one. Returns
    those days, so a second run returns none. No row is merged or dropped."""
    ensure_checkpoint_dir(spark)
    old = scan_log_table(spark, table).where(F.col(PARTITION_COLUMN).isNull() | (F.col(PARTITION_COLUMN) < first_full_day))
    days = _distinct_days(old.where(~F.col("ip").eqNullSafe(shortened_address(F.col("ip")))))
    if days:
        masked = old.where(_days_filter(days)).withColumn("ip", shortened_address(F.col("ip"))).checkpoint(eager=True)
        _insert(spark, masked, table, dynamic=True)
    return days


def _partition_files(spark: SparkSession, location: str) -> DataFrame:
    """Number and bytes of data files per day partition, from the file listing alone (the
    binary-file source reads no content when only path and length are selected)."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet")
        .load(location)
        .select("path", "length")
    )
    folder = F.regexp_extract("path", f"/{PARTITION_COLUMN}=([^/]*)/[^/]*$", 1)
    day = F.when(folder == "__HIVE_DEFAULT_PARTITION__", F.lit(None)).otherwise(folder)
    return files.groupBy(day.alias(PARTITION_COLUMN)).agg(
        F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes"))


def compact_log_table(
    spark: SparkSession, table: str, location: str, target_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Rewrite the day partitions that have more than one file per `target_bytes` of
    their data, rows unchanged; days that are compact keep their files. Each day's rows are hashed into ceil(bytes / target)
    buckets and each (day, bucket) goes to one writer task."""
    ensure_checkpoint_dir(spark)
    needed = F.greatest(F.lit(1), F.ceil(F.col("bytes") / F.lit(target_bytes))).cast("int")
    sizes = _partition_files(spark, location).where(F.col("files") > needed).select(
        F.col(PARTITION_COLUMN).alias("_day"), needed.alias("_files")).checkpoint()
    # One row a day: bounded by the calendar, not by the data.
    days = [r["_day"] for r in sizes.collect()]
    if not days:
        return
    stored = scan_log_table(spark, table).where(_days_filter(days))
    with_target = stored.join(sizes, stored[PARTITION_COLUMN].eqNullSafe(sizes["_day"]), "left")
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in LOG_TABLE_COLUMNS]),
                    F.coalesce(F.col("_files"), F.lit(1)))
    packed = (
        with_target.withColumn("_bucket", bucket)
        .repartition(PARTITION_COLUMN, "_bucket")
        .select(*LOG_TABLE_COLUMNS)
        .checkpoint(eager=True)
    )
    _insert(spark, packed, table, dynamic=True, rebalance=False)


def day_range(spark: SparkSession, table: str, first_day: str, last_day: str) -> DataFrame:
    """Rows whose date lies between the two yyyyMMdd keys inclusive, compared as
    text; only those day partitions are read. The NULL day is excluded."""
    date = F.col(PARTITION_COLUMN)
    return scan_log_table(spark, table).where((date >= F.lit(first_day)) & (date <= F.lit(last_day)))


def day_range_extract(
    spark: SparkSession, table: str, first_day: str, last_day: str, output_path: str
) -> DataFrame:
    """Export the rows of days first_day..last_day (yyyyMMdd, inclusive) as one
    ';' CSV file with header at `output_path`, reading only those day partitions.
    Returns the extracted rows."""
    rows = day_range(spark, table, first_day, last_day)
    write_single_csv(rows, output_path)
    return rows
