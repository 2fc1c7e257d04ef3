"""Streaming jobs over delivered lines: ingest into the log table, running counts,
late-line routing, hourly device counts and sessions.

Every job reads lines as they arrive (files in a folder, oldest first), keeps its
progress in a checkpoint folder, and can be stopped and restarted at any point:

* Writes into tables go through foreachBatch and are idempotent per batch, so a
  batch replayed after a failure changes nothing twice.
* De-duplication across batches, however late a copy arrives, either looks the
  record up in the table already written (ingest) or keeps a 32-byte digest per
  record in the state store (running aggregates), which lies on the executors'
  disks. No watermark drops late data.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import batched, chain, groupby
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from accesslake.functions.grammar import parse_lines
from accesslake.functions.logtime import day_key, parse_log_time
from accesslake.functions.record import record_digest
from accesslake.operators.ingest import enrich, parse_log_lines
from accesslake.operators.reports import top_n_per_period
from accesslake.schema import LOG_LINES_SCHEMA, PARSED_FIELDS
from accesslake.session import ensure_checkpoint_dir, path_exists
from accesslake.sources.logtable import create_log_table, scan_log_table

LATE_AFTER_SECONDS = 24 * 3600


def read_line_stream(spark: SparkSession, path: str, files_per_trigger: int = 1,
                     fmt: str = "parquet") -> DataFrame:
    """Delivered lines as a stream: files appearing in `path`, oldest first,
    with the fixed line schema."""
    return (
        spark.readStream.format(fmt).schema(LOG_LINES_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("latestFirst", "false")
        .load(path)
    )


def read_text_stream(spark: SparkSession, path: str, files_per_trigger: int = 1) -> DataFrame:
    """Raw log files appearing in `path` as a stream of `value` lines, oldest
    file first; every job here needs only that column."""
    return (
        spark.readStream.schema("value string")
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("latestFirst", "false")
        .text(path)
    )


def _days_filter(days: list) -> F.Column:
    named = [d for d in days if d is not None]
    cond = F.col("date").isin(named) if named else F.lit(False)
    if any(d is None for d in days):
        cond = cond | F.col("date").isNull()
    return cond


def _run(writer, available_now: bool) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


_STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def _run_with_state(spark: SparkSession, writer, available_now: bool) -> StreamingQuery:
    """Start a query that keeps a digest of every record, with its state on disk: the
    default store holds all of it in memory. A query takes its settings when it starts."""
    before = {name: spark.conf.get(name, None) for name in _STATE_ON_DISK}
    try:
        for name, value in _STATE_ON_DISK.items():
            spark.conf.set(name, value)
        return _run(writer, available_now)
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


# --- Ingest into the log table ------------------------------------------------

def _ingest_batch(spark: SparkSession, table: str, rejects_path: str):
    def ingest(batch: DataFrame, batch_id: int) -> None:
        # The source is read and parsed once, for records and rejects alike.
        parsed = parse_lines(batch, batch.columns, with_rejected=True)
        rejected = F.col("ip").isNull()
        parsed = parsed.withColumn("value", F.when(rejected, F.col("value"))).checkpoint(eager=True)
        # Rejects of this batch replace any earlier attempt at the same batch.
        (parsed.where(rejected).select(*batch.columns, F.lit(batch_id).alias("batch_id")).hint("rebalance")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(rejects_path))
        records = parsed.where(~rejected).select(*PARSED_FIELDS)
        days = [r[0] for r in records.select(day_key(parse_log_time(F.col("datetime")))).distinct().collect()]
        if not days:
            return
        in_days = _days_filter(days)
        # Compared through the 32-byte record digest: the shuffle moves that,
        # not seven strings per stored row of the touched days.
        stored = scan_log_table(spark, table).where(in_days).select(record_digest().alias("_key"))
        # Dealt out by the digest once, for both de-duplication and lookup.
        different = records.withColumn("_key", record_digest()).repartition("_key").distinct()
        fresh = enrich(different.join(stored, "_key", "left_anti"))
        fresh.hint("rebalance", "date").select(*spark.table(table).columns).write.insertInto(table)
        spark.catalog.refreshTable(table)

    return ingest


def start_log_ingest(
    spark: SparkSession,
    lines: DataFrame,
    table: str,
    location: str,
    rejects_path: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Append each batch's new records to the day-partitioned log table and its
    non-matching lines to `rejects_path` (partitioned by batch id).

    A record is new when no row with the same seven parts is stored yet; the
    lookup reads only the days the batch touches (a record's key fixes its day).
    Replaying a batch finds its records already stored and its rejects replaced.
    """
    ensure_checkpoint_dir(spark)
    create_log_table(spark, table, location)
    writer = (lines.writeStream.foreachBatch(_ingest_batch(spark, table, rejects_path))
              .option("checkpointLocation", checkpoint))
    return _run(writer, available_now)


def read_stream_rejects(spark: SparkSession, rejects_path: str) -> DataFrame:
    """The rejects written by start_log_ingest from delivered lines; no rows if the
    stream had no rejects."""
    return spark.read.schema(LOG_LINES_SCHEMA).parquet(rejects_path).drop("batch_id")


# --- Running counts per day and client address --------------------------------

def distinct_records(lines: DataFrame) -> DataFrame:
    """Parsed records of a line stream, each record once across the whole stream
    (a digest of its seven parts is kept in the state store, no watermark)."""
    parsed = parse_log_lines(lines, keep=()).select(*PARSED_FIELDS)
    return parsed.withColumn("_digest", record_digest()).dropDuplicates(["_digest"])


def _merge_day_counts(spark: SparkSession, counts_path: str, top5_path: str):
    def merge(changed: DataFrame, batch_id: int) -> None:
        changed = changed.checkpoint(eager=True)
        days = [r[0] for r in changed.select("date").distinct().collect()]
        if not days:
            return
        in_days = _days_filter(days)
        if path_exists(spark, counts_path):
            stored = read_day_counts(spark, counts_path).where(in_days)
        else:
            stored = changed.limit(0)
        keys = changed.select(F.col("date").alias("_date"), F.col("ip").alias("_ip"))
        same_key = stored["date"].eqNullSafe(keys["_date"]) & (stored["ip"] == keys["_ip"])
        merged = (stored.join(keys, same_key, "left_anti")
                  .unionByName(changed).checkpoint(eager=True))
        (merged.hint("rebalance", "date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("date").parquet(counts_path))
        if top5_path is not None:
            top = top_n_per_period(merged, "date", "ip", 5)
            (top.hint("rebalance", "date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("date").parquet(top5_path))

    return merge


def start_daily_ip_counts(
    spark: SparkSession,
    lines: DataFrame,
    counts_path: str,
    checkpoint: str,
    top5_path: str | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep hits per (date, ip) over distinct records as lines stream in, late
    lines included, in a table partitioned by date; optionally keep the daily
    top five addresses next to it.

    The running counts live in the state store; each batch emits only the
    (date, ip) counts it changed, and only their days are rewritten.
    """
    ensure_checkpoint_dir(spark)
    records = distinct_records(lines)
    counts = (records.withColumn("date", day_key(parse_log_time(F.col("datetime"))))
              .groupBy("date", "ip").agg(F.count(F.lit(1)).alias("hits")))
    writer = (counts.writeStream.outputMode("update")
              .foreachBatch(_merge_day_counts(spark, counts_path, top5_path))
              .option("checkpointLocation", checkpoint))
    return _run_with_state(spark, writer, available_now)


def read_day_counts(spark: SparkSession, path: str) -> DataFrame:
    """Counts or top-five rows written by start_daily_ip_counts."""
    return spark.read.schema("ip string, hits long, date string").parquet(path).select("date", "ip", "hits")


# --- Late lines -----------------------------------------------------------------

def late_lines(lines: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Matching lines (repeats kept) received more than `late_after_seconds`
    after the request time they record: line_id, received_at, timestamp and
    lateness in whole seconds, rounded down."""
    parsed = parse_log_lines(lines, keep=("line_id", "received_at"))
    ts = parse_log_time(F.col("datetime"))
    micros = F.unix_micros("received_at") - F.unix_micros(ts)
    return (
        parsed.select("line_id", "received_at", ts.alias("timestamp"), micros.alias("_micros"))
        .where(F.col("_micros") > F.lit(late_after_seconds * 1_000_000))
        .select("line_id", "received_at", "timestamp",
                F.floor(F.col("_micros") / F.lit(1_000_000)).cast("long").alias("lateness_seconds"))
    )


def start_late_lines(lines: DataFrame, output_path: str, checkpoint: str,
                     available_now: bool = True) -> StreamingQuery:
    """Route late lines to their own table as they arrive (file sink: each batch
    is committed exactly once)."""
    writer = (late_lines(lines).writeStream.format("parquet").outputMode("append")
              .option("path", output_path).option("checkpointLocation", checkpoint))
    return _run(writer, available_now)


# --- Hourly device counts and sessions (no watermark: late lines count) ----------

def _replace_all(path: str):
    def write(result: DataFrame, batch_id: int) -> None:
        result.write.mode("overwrite").parquet(path)

    return write


def start_device_counts_hourly(lines: DataFrame, output_path: str, checkpoint: str,
                               available_now: bool = True) -> StreamingQuery:
    """Hits per (UTC hour window, device class) over distinct records; late
    records still count in their own window. The result is small (hours times
    six labels) and is rewritten whole after each batch."""
    records = enrich(distinct_records(lines).drop("_digest"))
    counts = (records.where(F.col("timestamp").isNotNull())
              .groupBy(F.window("timestamp", "1 hour"), "device")
              .agg(F.count(F.lit(1)).alias("hits"))
              .select(F.col("window.start").alias("window_start"), "device", "hits"))
    writer = (counts.writeStream.outputMode("complete").foreachBatch(_replace_all(output_path))
              .option("checkpointLocation", checkpoint))
    return _run_with_state(lines.sparkSession, writer, available_now)


_SESSION_CHANGES = ("ip string, useragent string, start long, end long, hits long, "
                    "replaced array<long>")
_SESSION_ITEMS = ["ip", "useragent", "start", "end", "hits", "stored"]
_SESSION_PIECES = "ip string, useragent string, start long, end long, hits long"
_GAP_MICROS = 30 * 60 * 1_000_000


def _session_pieces(gap: int):
    """Reduce the request times of each Arrow batch to stretches without a longer gap, so
    that a busy visitor's requests collapse in every task before they are shuffled."""
    import pandas as pd

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            times = batch.sort_values(["ip", "useragent", "t"], ignore_index=True)
            before = times.shift()
            same = (times["ip"] == before["ip"]) & (times["useragent"] == before["useragent"])
            piece = (~same | (times["t"] - before["t"] > gap)).cumsum()
            yield times.groupby(piece).agg(
                ip=("ip", "first"), useragent=("useragent", "first"), start=("t", "min"), end=("t", "max"), hits=("t", "size"))

    return pieces


def _merge_sessions(sessions: list, pieces: Iterable, gap: int) -> list:
    """Sessions and new pieces, both (start, end, hits), with neighbours no more than
    `gap` apart joined."""
    items = sorted([*sessions, *pieces])
    merged = [list(items[0])]
    for start, end, hits in items[1:]:
        current = merged[-1]
        if start - current[1] <= gap:
            current[1] = max(current[1], end)
            current[2] += hits
        else:
            merged.append([start, end, hits])
    return [tuple(m) for m in merged]


def _session_updates(gap: int):
    """Merge each visitor's stored sessions with its new pieces, from rows sorted by visitor:
    the sessions that changed, with the starts of those they replace."""
    import pandas as pd

    def update(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = chain.from_iterable(zip(*(batch[c].tolist() for c in _SESSION_ITEMS)) for batch in batches)

        def changes() -> Iterator[tuple]:
            for visitor, items in groupby(rows, itemgetter(0, 1)):
                old, pieces = [], []
                for _, _, *item, stored in items:
                    (old if stored else pieces).append(tuple(item))
                unchanged = set(old)
                for session in _merge_sessions(old, pieces, gap):
                    if session not in unchanged:
                        start, end, _ = session
                        yield *visitor, *session, [s for s, _, _ in old if start <= s <= end] + [start]

        for some in batched(changes(), 10_000):
            yield pd.DataFrame(some, columns=["ip", "useragent", "start", "end", "hits", "replaced"])

    return update


def _stored_sessions(spark: SparkSession, path: str) -> DataFrame:
    schema = "ip string, useragent string, session_start timestamp, session_end timestamp, hits long, day string"
    return spark.read.schema(schema).parquet(path)


def read_sessions(spark: SparkSession, path: str) -> DataFrame:
    """Sessions kept by start_sessions: ip, useragent, session_start, session_end, hits."""
    return _stored_sessions(spark, path).select("ip", "useragent", "session_start", "session_end", "hits")


def _session_changes(spark: SparkSession, pieces: DataFrame, path: str) -> DataFrame:
    """What the pieces of a batch change in the sessions stored at `path`."""
    items = pieces.withColumn("stored", F.lit(False))
    if path_exists(spark, path):
        first, last = pieces.agg(F.min("start"), F.max("end")).first()
        near = _stored_sessions(spark, path).where(
            (F.col("session_end") >= F.timestamp_micros(F.lit((first or 0) - _GAP_MICROS)))
            & (F.col("session_start") <= F.timestamp_micros(F.lit((last or 0) + _GAP_MICROS))))
        items = items.unionByName(near.join(pieces, ["ip", "useragent"], "left_semi").select(
            "ip", "useragent", F.unix_micros("session_start").alias("start"), F.unix_micros("session_end").alias("end"),
            "hits", F.lit(True).alias("stored")))
    return (items.select(*_SESSION_ITEMS).repartition("ip", "useragent").sortWithinPartitions("ip", "useragent")
            .mapInPandas(_session_updates(_GAP_MICROS), _SESSION_CHANGES))


def _apply_session_changes(spark: SparkSession, path: str, changes: DataFrame) -> None:
    removed = changes.select("ip", "useragent", F.explode("replaced").alias("_start"))
    days = [r[0] for r in removed.select(day_key(F.timestamp_micros("_start"))).distinct().collect()]
    if not days:
        return
    result = changes.select(
        "ip", "useragent", F.timestamp_micros("start").alias("session_start"),
        F.timestamp_micros("end").alias("session_end"), "hits")
    if path_exists(spark, path):
        stored = _stored_sessions(spark, path).where(F.col("day").isin(days)).drop("day")
        gone = removed.select("ip", "useragent", F.timestamp_micros("_start").alias("session_start"))
        result = stored.join(gone, ["ip", "useragent", "session_start"], "left_anti").unionByName(result)
    result = result.withColumn("day", day_key(F.col("session_start"))).checkpoint(eager=True)
    (result.hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(path))


def _update_sessions(spark: SparkSession, path: str, changes_path: str):
    def update(pieces: DataFrame, batch_id: int) -> None:
        # A replayed batch may find its changes in the sessions already, in some days or in
        # all; so they are written down first, and the same ones are applied again.
        written = f"{changes_path}/{batch_id}"
        if not path_exists(spark, f"{written}/_SUCCESS"):
            _session_changes(spark, pieces.checkpoint(eager=True), path).write.mode("overwrite").parquet(written)
        _apply_session_changes(spark, path, spark.read.schema(_SESSION_CHANGES).parquet(written))

    return update


def start_sessions(spark: SparkSession, lines: DataFrame, output_path: str, checkpoint: str,
                   available_now: bool = True) -> StreamingQuery:
    """Visitor sessions (ip, useragent; split after more than 30 idle minutes)
    over distinct records, merged as out-of-order lines arrive.

    Request times are reduced to stretches (start, end, hits) before they are shuffled,
    so a busy visitor costs a handful of intervals, never a list of its requests. Each
    batch merges them with its visitors' sessions stored at `output_path`, and rewrites
    just the start days of the sessions that changed. The changes of each batch stay below
    `checkpoint`, and a replayed batch applies the same ones again.
    """
    ensure_checkpoint_dir(spark)
    records = enrich(distinct_records(lines).drop("_digest"))
    times = (records.where(F.col("timestamp").isNotNull())
             .select("ip", "useragent", F.unix_micros("timestamp").alias("t")))
    pieces = times.mapInPandas(_session_pieces(_GAP_MICROS), _SESSION_PIECES)
    writer = (pieces.writeStream.outputMode("append")
              .foreachBatch(_update_sessions(spark, output_path, f"{checkpoint}/changes"))
              .option("checkpointLocation", checkpoint))
    return _run_with_state(spark, writer, available_now)
