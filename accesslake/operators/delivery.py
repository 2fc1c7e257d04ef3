"""Collector-side checks: per-server rejects, per-file completeness, redeliveries.

Lines are aggregated per file first; only those small per-file rows meet the file
register and the host list, so the large line table is never joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accesslake.functions.device import classify_device, device_case_sql
from accesslake.functions.grammar import WHITESPACE_CLASS, line_matches
from accesslake.functions.logtime import day_key, day_key_sql, log_time_sql, parse_log_time
from accesslake.operators.ingest import MATCH_SQL, PARSED_LINES_SQL
from accesslake.operators.ingest import parse_log_lines as _parse
from accesslake.operators.ingest import rejected_lines
from accesslake.session import ensure_checkpoint_dir


def rejects_by_host(lines: DataFrame, files: DataFrame, hosts: DataFrame) -> DataFrame:
    """One row per host: its lines, the rejected ones, and their share (NULL
    when the host has no lines)."""
    rejected = ~F.coalesce(line_matches(F.col("value")), F.lit(False))
    per_file = lines.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(rejected).alias("rejected")
    )
    per_host = (
        per_file.join(files.select("file_id", "host"), "file_id")
        .groupBy("host")
        .agg(F.sum("lines").alias("lines"), F.sum("rejected").alias("rejected"))
    )
    return (
        hosts.select("host", "site", "log_format")
        .join(per_host, "host", "left")
        .select(
            "host", "site", "log_format",
            F.coalesce(F.col("lines"), F.lit(0)).cast("long").alias("lines"),
            F.coalesce(F.col("rejected"), F.lit(0)).cast("long").alias("rejected"),
        )
        .withColumn("reject_share",
                    F.when(F.col("lines") > 0, F.col("rejected") / F.col("lines")))
    )


GAP_MINUTES = 60
_ARRIVAL_SLICE_SECONDS = 600


def log_delivery_gaps(lines: DataFrame, files: DataFrame, hosts: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Periods of more than `gap_minutes` in which no line arrived from a server: (host,
    gap_start, gap_end), within the time between the first and last arrival of all lines.

    Arrivals are reduced to the first and last of each file in ten minutes, so windows see
    a few rows per server and hour. A server without any line has one gap, the whole time.
    """
    if gap_minutes * 60 < _ARRIVAL_SLICE_SECONDS:
        raise ValueError("a shorter gap could lie between two arrivals of one slice")
    arrivals = lines.groupBy("file_id", F.floor(F.unix_seconds("received_at") / _ARRIVAL_SLICE_SECONDS).alias("slice")).agg(
        F.min("received_at").alias("first"), F.max("received_at").alias("last"))
    ends = arrivals.agg(F.min("first").alias("start"), F.max("last").alias("end")).first()
    start, end = (F.lit(t).cast("timestamp") for t in ends)
    edges = hosts.select("host", F.explode(F.array(start, end)).alias("first")).select("host", "first", F.col("first").alias("last"))
    of_host = (arrivals.join(files.select("file_id", "host"), "file_id").groupBy("host", "slice")
               .agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("slice").join(hosts.select("host"), "host", "left_semi"))
    before = F.lag("last").over(Window.partitionBy("host").orderBy("first", "last"))
    return (of_host.union(edges).select("host", before.alias("gap_start"), F.col("first").alias("gap_end"))
            .where(F.unix_micros("gap_end") - F.unix_micros("gap_start") > gap_minutes * 60_000_000).distinct())


# Why a line fails the grammar, checked in this order. Each pattern describes
# the line start that identifies the reason; the first that applies is given.
_T = "[^" + WHITESPACE_CLASS + "]++"
_HEAD = "^" + _T + " " + _T + " " + _T + r" \[[^\n]*?\] \"[^\n]*?\" "
REJECT_REASONS = (
    ("blank", "^[" + WHITESPACE_CLASS + "]*$"),
    ("json", r"^\{"),
    ("leading_space", "^[" + WHITESPACE_CLASS + "]"),
    ("vhost_prefix", "^[^:" + WHITESPACE_CLASS + "]++:[0-9]+ " + _T + " " + _T + " " + _T + r" \["),
    ("no_referrer_agent", _HEAD + "[0-9]{3} " + _T + "[" + WHITESPACE_CLASS + "]*$"),
    ("bad_status", _HEAD + "(?![0-9]{3} )" + _T + " " + _T + ' "'),
    ("cut_off", "^" + _T + " " + _T + " " + _T + r" \["),
)


def reject_reason(value: F.Column) -> F.Column:
    """Why a rejected line fails the grammar: null, one of REJECT_REASONS, or other."""
    reason = F.when(value.isNull(), F.lit("null"))
    for name, pattern in REJECT_REASONS:
        reason = reason.when(value.rlike(pattern), F.lit(name))
    return reason.otherwise(F.lit("other"))


def reject_reasons(lines: DataFrame, files: DataFrame, hosts: DataFrame) -> DataFrame:
    """Rejected lines per (host, site, reason), to tell a misconfigured server
    (say, every line with a virtual-host prefix) from damaged lines. Rejects are
    counted per file first; only those small rows meet the file register."""
    per_file = (
        rejected_lines(lines)
        .groupBy("file_id", reject_reason(F.col("value")).alias("reason"))
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    return (
        per_file.join(files.select("file_id", "host"), "file_id")
        .join(hosts.select("host", "site"), "host")
        .groupBy("host", "site", "reason")
        .agg(F.sum("lines").cast("long").alias("lines"))
    )


def _site_records(lines: DataFrame, files: DataFrame, hosts: DataFrame) -> DataFrame:
    """(site and the seven parsed parts) of each record, de-duplicated within each site.
    Each line takes the site of its file's host; lines of unknown files are left out."""
    site_of_file = files.select("file_id", "host").join(hosts.select("host", "site"), "host")
    parsed = _parse(lines.join(site_of_file.select("file_id", "site"), "file_id"), keep=("site",))
    return parsed.dropDuplicates(["site", "ip", "datetime", "request", "status", "size", "referrer", "useragent"])


def site_daily_hits(lines: DataFrame, files: DataFrame, hosts: DataFrame) -> DataFrame:
    """Records and distinct clients per (site, date), de-duplicating within each
    site. Each line takes the site of its file's host."""
    return (
        _site_records(lines, files, hosts).withColumn("date", day_key(parse_log_time(F.col("datetime"))))
        .groupBy("site", "date")
        .agg(F.count(F.lit(1)).alias("records"), F.count_distinct("ip").alias("distinct_ips"))
    )


def traffic_cube(lines: DataFrame, files: DataFrame, hosts: DataFrame) -> DataFrame:
    """Records and distinct clients for every combination of day, site and device, with
    all subtotals: (summed_over, date, site, device, hits, distinct_ips).

    summed_over tells a subtotal from a value that is NULL: 4 if the row covers all days,
    plus 2 for all sites, plus 1 for all devices. Records are counted per client first, so
    the eight groupings multiply those few rows and not the records.
    """
    per_client = (
        _site_records(lines, files, hosts)
        .groupBy(day_key(parse_log_time(F.col("datetime"))).alias("date"), "site", classify_device("useragent").alias("device"), "ip")
        .agg(F.count(F.lit(1)).alias("hits"))
    )
    return per_client.cube("date", "site", "device").agg(
        F.grouping_id().cast("int").alias("summed_over"), F.sum("hits").alias("hits"), F.count_distinct("ip").alias("distinct_ips"),
    ).select("summed_over", "date", "site", "device", "hits", "distinct_ips")


INCIDENT_SLOT_SECONDS = 600
INCIDENT_ERROR_PERCENT = 5
INCIDENT_ERRORS = 2


def error_incidents(lines: DataFrame, files: DataFrame, hosts: DataFrame) -> DataFrame:
    """Periods of raised server errors: (site, started, ended, hits, errors, affected_ips).

    A site's time is cut into slots of ten minutes. A slot fails if at least 5% of its
    records have a 5xx status; successive failing slots are one incident, listed from two
    errors on. Records are counted per slot and client first. Windows see one row for each
    failing slot, whose number is bounded by the calendar.
    """
    ensure_checkpoint_dir(lines.sparkSession)
    at = F.unix_seconds(parse_log_time(F.col("datetime")))
    cells = (
        _site_records(lines, files, hosts).where(at.isNotNull())
        .groupBy("site", F.floor(at / INCIDENT_SLOT_SECONDS).alias("slot"), "ip")
        .agg(F.count(F.lit(1)).alias("hits"), F.count_if(F.col("status").startswith("5")).alias("errors"))
        .checkpoint()
    )
    failing = cells.groupBy("site", "slot").agg(F.sum("hits").alias("hits"), F.sum("errors").alias("errors")).where(
        F.col("errors") * 100 >= F.col("hits") * INCIDENT_ERROR_PERCENT)
    # The slot less its place among the failing ones stays the same while slots are successive.
    place = F.row_number().over(Window.partitionBy("site").orderBy("slot"))
    incidents = failing.select("site", "slot", (F.col("slot") - place).alias("incident"))
    return (
        cells.join(incidents, ["site", "slot"]).groupBy("site", "incident")
        .agg(F.timestamp_seconds(F.min("slot") * INCIDENT_SLOT_SECONDS).alias("started"),
             F.timestamp_seconds((F.max("slot") + 1) * INCIDENT_SLOT_SECONDS).alias("ended"),
             F.sum("hits").alias("hits"), F.sum("errors").alias("errors"),
             F.count_distinct(F.when(F.col("errors") > 0, F.col("ip"))).alias("affected_ips"))
        .where(F.col("errors") >= INCIDENT_ERRORS).drop("incident")
    )


def status_by_host_daily(lines: DataFrame, files: DataFrame, hosts: DataFrame) -> DataFrame:
    """Per server and day: records (de-duplicated within the server), server
    errors (5xx) and their share, to spot one failing server behind healthy
    totals."""
    parsed = _parse(lines.join(files.select("file_id", "host"), "file_id"), keep=("host",))
    records = parsed.dropDuplicates(["host", "ip", "datetime", "request", "status", "size",
                                     "referrer", "useragent"])
    return (
        records.withColumn("date", day_key(parse_log_time(F.col("datetime"))))
        .groupBy("host", "date")
        .agg(F.count(F.lit(1)).alias("hits"),
             F.count_if(F.col("status").startswith("5")).alias("server_errors"))
        .withColumn("error_share", F.col("server_errors") / F.col("hits"))
    )


def validate_file_counts(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Per registered file: delivered rows, distinct line numbers, and whether
    they agree with the declared count ('ok', 'missing', 'extra', 'unknown')."""
    per_file = lines.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("delivered"), F.count_distinct("line_no").alias("distinct_lines")
    )
    joined = files.select("file_id", "host", "path", "declared_lines").join(per_file, "file_id", "left")
    delivered = F.coalesce(F.col("delivered"), F.lit(0)).cast("long")
    distinct = F.coalesce(F.col("distinct_lines"), F.lit(0)).cast("long")
    status = (
        F.when(F.col("declared_lines").isNull(), "unknown")
        .when(distinct == F.col("declared_lines"), "ok")
        .when(distinct < F.col("declared_lines"), "missing")
        .otherwise("extra")
    )
    return joined.select(
        "file_id", "host", "path", "declared_lines",
        delivered.alias("delivered"), distinct.alias("distinct_lines"), status.alias("status"),
    )


def duplicate_deliveries(lines: DataFrame) -> DataFrame:
    """Line ids delivered more than once: copies, first and last arrival, and
    whether every copy holds the same value (two NULLs count as equal).

    Values are compared by two hashes, 96 bits together, so that the copies are
    counted in a hash aggregate that carries no text."""
    nulls = F.count_if(F.col("value").isNull())
    copies = F.count(F.lit(1))
    equal = F.lit(True)
    for digest in (F.xxhash64("value"), F.hash("value")):
        equal = equal & (F.min(digest) == F.max(digest))
    same = (nulls == copies) | ((nulls == 0) & equal)
    return (
        lines.groupBy("line_id")
        .agg(copies.alias("copies"), F.min("received_at").alias("first_received"),
             F.max("received_at").alias("last_received"), same.alias("same_value"))
        .where(F.col("copies") > 1)
    )


def sample_log_lines(lines: DataFrame, fraction: float = 0.01, seed: int = 20260201) -> DataFrame:
    """Keep each line independently with probability `fraction`. `lines` is read
    from files: a hash of the seed, the file and the row's place in it decides, so
    the same seed gives the same rows however the files are split into tasks."""
    drawn = F.xxhash64(F.lit(seed), F.col("_metadata.file_path"), F.col("_metadata.row_index"))
    return lines.where(F.pmod(drawn, F.lit(1_000_000)) < F.lit(fraction * 1_000_000))


def retired_host_traffic(lines: DataFrame, files: DataFrame, retirements: DataFrame) -> DataFrame:
    """Lines per day of arrival and server that came in while the server was retired,
    to catch forgotten log shipping: (date, host, lines). A line counts once however
    many retirements overlap."""
    sent = lines.select("file_id", "received_at").join(files.select("file_id", "host"), "file_id")
    during = (
        (sent["host"] == retirements["host"]) & (retirements["retired_at"] <= sent["received_at"])
        & (retirements["returned_at"].isNull() | (retirements["returned_at"] > sent["received_at"]))
    )
    return (
        sent.join(retirements, during, "left_semi")
        .groupBy(day_key(F.col("received_at")).alias("date"), "host")
        .agg(F.count(F.lit(1)).alias("lines"))
    )



# --- Expected results as DuckDB SQL over the collector tables ----------------

REJECTS_BY_HOST_SQL = f"""
SELECT h.host, h.site, h.log_format, coalesce(c.lines, 0) AS lines,
       coalesce(c.rejected, 0) AS rejected,
       CASE WHEN coalesce(c.lines, 0) > 0 THEN c.rejected / c.lines END AS reject_share
FROM hosts AS h LEFT JOIN (
  SELECT f.host, CAST(count(*) AS BIGINT) AS lines,
         CAST(count(*) FILTER (WHERE l.value IS NULL OR NOT {MATCH_SQL}) AS BIGINT) AS rejected
  FROM log_lines AS l JOIN log_files AS f ON l.file_id = f.file_id GROUP BY ALL) AS c
ON h.host = c.host
"""

_SITE_RECORDS_SQL = f"""
SELECT *, {log_time_sql('datetime')} AS ts
FROM (SELECT DISTINCT h.site, p.ip, p.datetime, p.request, p.status, p.size, p.referrer, p.useragent
      FROM ({PARSED_LINES_SQL}) AS p JOIN log_files AS f ON p.file_id = f.file_id
      JOIN hosts AS h ON f.host = h.host) AS r
"""

SITE_DAILY_HITS_SQL = f"""
SELECT site, {day_key_sql('ts')} AS "date", count(*) AS records, count(DISTINCT ip) AS distinct_ips
FROM ({_SITE_RECORDS_SQL}) AS r GROUP BY ALL
"""

TRAFFIC_CUBE_SQL = f"""
SELECT CAST(4 * grouping("date") + 2 * grouping(site) + grouping(device) AS INTEGER) AS summed_over,
       "date", site, device, count(*) AS hits, count(DISTINCT ip) AS distinct_ips
FROM (SELECT {day_key_sql('ts')} AS "date", site, {device_case_sql('useragent')} AS device, ip
      FROM ({_SITE_RECORDS_SQL}) AS r) AS t
GROUP BY CUBE ("date", site, device)
"""

ERROR_INCIDENTS_SQL = f"""
WITH records AS (
  SELECT site, ip, status LIKE '5%' AS error, CAST(floor(epoch(ts) / {INCIDENT_SLOT_SECONDS}) AS BIGINT) AS slot
  FROM ({_SITE_RECORDS_SQL}) AS r WHERE ts IS NOT NULL),
failing AS (
  SELECT site, slot FROM records GROUP BY ALL
  HAVING 100 * count(*) FILTER (WHERE error) >= {INCIDENT_ERROR_PERCENT} * count(*)),
incidents AS (
  SELECT site, slot, slot - row_number() OVER (PARTITION BY site ORDER BY slot) AS incident FROM failing)
SELECT site, to_timestamp(min(slot) * {INCIDENT_SLOT_SECONDS}) AS started,
       to_timestamp((max(slot) + 1) * {INCIDENT_SLOT_SECONDS}) AS ended, count(*) AS hits,
       count(*) FILTER (WHERE error) AS errors, count(DISTINCT ip) FILTER (WHERE error) AS affected_ips
FROM records JOIN incidents USING (site, slot) GROUP BY site, incident
HAVING count(*) FILTER (WHERE error) >= {INCIDENT_ERRORS}
"""

VALIDATE_FILE_COUNTS_SQL = """
SELECT f.file_id, f.host, f.path, f.declared_lines,
       coalesce(c.delivered, 0) AS delivered, coalesce(c.distinct_lines, 0) AS distinct_lines,
       CASE WHEN f.declared_lines IS NULL THEN 'unknown'
            WHEN coalesce(c.distinct_lines, 0) = f.declared_lines THEN 'ok'
            WHEN coalesce(c.distinct_lines, 0) < f.declared_lines THEN 'missing'
            ELSE 'extra' END AS status
FROM log_files AS f LEFT JOIN (
  SELECT file_id, count(*) AS delivered, count(DISTINCT line_no) AS distinct_lines
  FROM log_lines GROUP BY ALL) AS c ON f.file_id = c.file_id
"""

DUPLICATE_DELIVERIES_SQL = """
SELECT line_id, count(*) AS copies, min(received_at) AS first_received,
       max(received_at) AS last_received,
       (count(DISTINCT value) = 0) OR (count(DISTINCT value) = 1 AND count(value) = count(*)) AS same_value
FROM log_lines GROUP BY line_id HAVING count(*) > 1
"""

STATUS_BY_HOST_DAILY_SQL = f"""
SELECT host, {day_key_sql(log_time_sql('datetime'))} AS "date", count(*) AS hits,
       count(*) FILTER (WHERE status LIKE '5%') AS server_errors,
       count(*) FILTER (WHERE status LIKE '5%') / count(*) AS error_share
FROM (SELECT DISTINCT f.host, p.ip, p.datetime, p.request, p.status, p.size, p.referrer, p.useragent
      FROM ({PARSED_LINES_SQL}) AS p JOIN log_files AS f ON p.file_id = f.file_id) AS r
GROUP BY ALL
"""

LOG_DELIVERY_GAPS_SQL = f"""
WITH span AS (SELECT unnest([min(received_at), max(received_at)]) AS received_at FROM log_lines),
arrivals AS (
  SELECT host, l.received_at FROM log_lines AS l JOIN log_files USING (file_id)
  UNION ALL SELECT host, received_at FROM hosts CROSS JOIN span),
neighbours AS (
  SELECT host, lag(received_at) OVER (PARTITION BY host ORDER BY received_at) AS gap_start, received_at AS gap_end
  FROM arrivals WHERE host IN (SELECT host FROM hosts))
SELECT DISTINCT host, gap_start, gap_end FROM neighbours
WHERE epoch_us(gap_end) - epoch_us(gap_start) > {GAP_MINUTES * 60_000_000}
"""
