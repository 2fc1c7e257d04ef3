"""Traffic reports over log records (the thirteen log-table columns).

Each is one or two hash aggregates. Skewed keys (one client may send a large share
of all requests) are absorbed by partial aggregation before any shuffle, and
per-key windows only ever see already-aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accesslake.functions.logtime import (
    day_key,
    log_time_sql,
    parse_log_time,
    utc_hour,
    utc_hour_sql,
    week_start,
    week_start_sql,
)
from accesslake.functions.grammar import response_seconds
from accesslake.functions.request import path_of, referrer_host, request_tokens
from accesslake.operators.ingest import PARSED_LINES_SQL, TRANSFORM_LOGS_SQL, parse_log_lines
from accesslake.operators.reports import top_n_per_period, top_n_sql
from accesslake.schema import PARSED_FIELDS



def _hits() -> F.Column:
    return F.count(F.lit(1)).alias("hits")


def status_class_daily(logs: DataFrame) -> DataFrame:
    """Hits per (date, status class), the class being e.g. '2xx' or '4xx'."""
    status_class = F.concat(F.substring("status", 1, 1), F.lit("xx"))
    return logs.groupBy("date", status_class.alias("status_class")).agg(_hits())


def with_path(logs: DataFrame) -> DataFrame:
    """Add `path`, the endpoint without its query string."""
    return logs.withColumn("path", path_of(F.col("endpoint")))


def top_endpoints_daily(logs: DataFrame, n: int = 10) -> DataFrame:
    """The n most requested paths of each day; records without endpoint are left out."""
    counts = with_path(logs).where(F.col("path").isNotNull()).groupBy("date", "path").agg(_hits())
    return top_n_per_period(counts, "date", "path", n)


def _served() -> list[F.Column]:
    """requests, bytes (sum of all-digit sizes) and unknown_size (the rest). A sum that
    no long can hold, or with a size beyond 38 digits, is NULL."""
    numeric = F.col("size").rlike("^[0-9]+$")
    size = F.when(numeric, F.col("size").try_cast("decimal(38,0)"))
    too_long = F.count_if(numeric & size.isNull()) > 0
    total = F.when(F.count_if(numeric) == 0, F.lit(0)).otherwise(F.try_sum(size))
    return [
        F.count(F.lit(1)).alias("requests"),
        F.when(~too_long, total.try_cast("long")).alias("bytes"),
        F.count_if(~numeric).alias("unknown_size"),
    ]


def bytes_served_daily(logs: DataFrame) -> DataFrame:
    """Requests, bytes served and responses of unknown size per day."""
    return logs.groupBy("date").agg(*_served())


def bytes_by_client_daily(logs: DataFrame) -> DataFrame:
    """The same per client address and day, to find the clients that pull the most data."""
    return logs.groupBy("date", "ip").agg(*_served())


def hourly_hits(logs: DataFrame) -> DataFrame:
    """Hits and distinct client addresses per UTC hour that has records."""
    return (
        logs.where(F.col("timestamp").isNotNull())
        .groupBy(utc_hour(F.col("timestamp")).alias("hour"))
        .agg(_hits(), F.count_distinct("ip").alias("distinct_ips"))
    )


def unique_ips_daily(logs: DataFrame) -> DataFrame:
    """Exact distinct client addresses and hits per day, NULL day included."""
    return logs.groupBy("date").agg(F.count_distinct("ip").alias("distinct_ips"), _hits())


def error_rate_by_endpoint(logs: DataFrame) -> DataFrame:
    """Per path over the whole period: hits, server errors (5xx) and their share."""
    return (
        with_path(logs).where(F.col("path").isNotNull())
        .groupBy("path")
        .agg(_hits(), F.count_if(F.col("status").startswith("5")).alias("errors"))
        .withColumn("error_rate", F.col("errors") / F.col("hits"))
    )


def referrer_hosts_weekly(logs: DataFrame) -> DataFrame:
    """Hits per referring host per Sunday-started week, for referrers with '://'."""
    return (
        logs.where(F.col("referrer").contains("://"))
        .groupBy(week_start(F.col("timestamp")).alias("week_date"),
                 referrer_host(F.col("referrer")).alias("ref_host"))
        .agg(_hits())
    )


def unknown_agent_report(logs: DataFrame) -> DataFrame:
    """Agents the device rules label NA, with their hits and distinct clients."""
    return (
        logs.where(F.col("device") == "NA")
        .groupBy("useragent")
        .agg(_hits(), F.count_distinct("ip").alias("distinct_ips"))
    )


def not_found_paths(logs: DataFrame, n: int = 20) -> DataFrame:
    """The n paths answering 404 most often, with how many clients asked."""
    counts = (
        with_path(logs).where(F.col("status") == "404")
        .groupBy("path")
        .agg(_hits(), F.count_distinct("ip").alias("distinct_ips"))
    )
    return counts.orderBy(F.desc("hits"), F.asc_nulls_last("path")).limit(n)


def top_referrers_daily(logs: DataFrame, n: int = 10) -> DataFrame:
    """The n referring pages (referrer without its query string; '-' and empty
    left out) with most hits on each day, internal and external, with the
    distinct clients they sent. Ties go to the smaller page as text."""
    page = F.substring_index(F.col("referrer"), "?", 1)
    counts = (
        logs.where((F.col("referrer") != "-") & (F.col("referrer") != ""))
        .groupBy("date", page.alias("referrer_page"))
        .agg(_hits(), F.count_distinct("ip").alias("distinct_ips"))
    )
    return top_n_per_period(counts, "date", "referrer_page", n, extra=("distinct_ips",))


def crawler_budget_daily(logs: DataFrame) -> DataFrame:
    """Per day and crawler agent (device Bot): hits, distinct paths and clients,
    and the share of 4xx/5xx answers, to see what crawling costs the servers."""
    failed = F.col("status").startswith("4") | F.col("status").startswith("5")
    return (
        with_path(logs).where(F.col("device") == "Bot")
        .groupBy("date", "useragent")
        .agg(_hits(), F.count_distinct("path").alias("distinct_paths"),
             F.count_distinct("ip").alias("distinct_ips"), F.count_if(failed).alias("_failed"))
        .select("date", "useragent", "hits", "distinct_paths", "distinct_ips",
                (F.col("_failed") / F.col("hits")).alias("error_share"))
    )


def response_times_daily(lines: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per day and path, over records whose line carries a response time after
    the agent: timed records, and approximate median and 95th percentile in
    milliseconds (rank error at most n / accuracy). Copies of a record count once
    and keep the largest time written."""
    parsed = parse_log_lines(lines, keep=(), with_rest=True)
    timed = parsed.withColumn("_seconds", response_seconds(F.col("rest"))).where(
        F.col("_seconds").isNotNull())
    records = timed.groupBy(*PARSED_FIELDS).agg(F.max("_seconds").alias("_seconds"))
    endpoint = request_tokens(F.col("request"))[1]
    q = F.percentile_approx(F.col("_seconds") * 1000.0, [0.5, 0.95], accuracy)
    return (
        records.select(day_key(parse_log_time(F.col("datetime"))).alias("date"),
                       path_of(endpoint).alias("path"), "_seconds")
        .groupBy("date", "path")
        .agg(F.count(F.lit(1)).alias("timed_records"), q.alias("_q"))
        .select("date", "path", "timed_records",
                F.col("_q")[0].alias("p50_ms"), F.col("_q")[1].alias("p95_ms"))
    )


def bot_share_daily(logs: DataFrame) -> DataFrame:
    """Per day: hits, hits labelled Bot, and their share."""
    return (
        logs.groupBy("date")
        .agg(_hits(), F.count_if(F.col("device") == "Bot").alias("bot_hits"))
        .withColumn("bot_share", F.col("bot_hits") / F.col("hits"))
    )


def hot_key_share(logs: DataFrame) -> DataFrame:
    """Per day: the busiest client address, its hits and its share of the day.

    Counts per (date, ip) first (the hot address collapses to one row per task
    before the shuffle), then keeps the largest count per date; among equal
    counts the larger address text is taken.
    """
    per_ip = logs.groupBy("date", "ip").agg(_hits())
    top = F.max(F.struct("hits", "ip"))
    return (
        per_ip.groupBy("date")
        .agg(F.sum("hits").cast("long").alias("hits"), top.alias("_top"))
        .select(
            "date",
            "hits",
            F.col("_top.ip").alias("top_ip"),
            F.col("_top.hits").alias("top_hits"),
            (F.col("_top.hits") / F.col("hits")).alias("top_share"),
        )
    )


def new_vs_returning_daily(logs: DataFrame) -> DataFrame:
    """Per day: distinct addresses, those seen for the first time, and returning ones.

    Works on distinct (date, ip) pairs, so the per-address window holds at most
    one row per active day of that address.
    """
    pairs = logs.where(F.col("date").isNotNull()).select("date", "ip").distinct()
    first = F.min("date").over(Window.partitionBy("ip"))
    return (
        pairs.withColumn("_first", first)
        .groupBy("date")
        .agg(F.count(F.lit(1)).alias("ips"), F.count_if(F.col("date") == F.col("_first")).alias("new_ips"))
        .withColumn("returning_ips", F.col("ips") - F.col("new_ips"))
    )


def client_retention_weekly(logs: DataFrame) -> DataFrame:
    """How many of the clients first seen in each week come back in later weeks:
    (cohort_week, weeks_later, clients, share). The cohort's own week is 0 weeks later, with
    a share of 1. Windows see one row per week of a client, then one per result row."""
    weeks = logs.where(F.col("timestamp").isNotNull()).select("ip", week_start(F.col("timestamp")).alias("week")).distinct()
    counts = (
        weeks.withColumn("cohort_week", F.min("week").over(Window.partitionBy("ip")))
        .groupBy("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later"))
        .agg(F.count(F.lit(1)).alias("clients"))
    )
    # No later week has more clients of a cohort than its first.
    return counts.withColumn("share", F.col("clients") / F.max("clients").over(Window.partitionBy("cohort_week")))


def week_over_week_ip_change(logs: DataFrame) -> DataFrame:
    """Each address's hits per week against its hits in the week before."""
    weekly = (
        logs.where(F.col("timestamp").isNotNull())
        .groupBy(week_start(F.col("timestamp")).alias("week_date"), "ip")
        .agg(_hits())
    )
    w = Window.partitionBy("ip").orderBy("week_date")
    prev_week = F.lag("week_date").over(w)
    prev_hits = F.when(prev_week == F.date_sub("week_date", 7), F.lag("hits").over(w)).otherwise(0)
    return (
        weekly.withColumn("prev_hits", prev_hits.cast("long"))
        .withColumn("change", F.col("hits") - F.col("prev_hits"))
        .select("week_date", "ip", "hits", "prev_hits", "change")
    )


# Lateness buckets: (name, lower bound in seconds, inclusive); checked from the top.
LATENESS_BUCKETS = (
    ("over_1d", 86_400),
    ("1h_1d", 3_600),
    ("1m_1h", 60),
    ("under_1m", 0),
)


def late_arrival_summary(lines: DataFrame) -> DataFrame:
    """Matching lines (repeats kept) per lateness bucket: received_at minus the
    request time the line records."""
    parsed = parse_log_lines(lines, keep=("received_at",))
    ts = parse_log_time(F.col("datetime"))
    lateness = (F.unix_micros("received_at") - F.unix_micros(ts)) / F.lit(1_000_000)
    bucket = F.when(ts.isNull(), F.lit("no_time"))
    for name, lower in LATENESS_BUCKETS:
        bucket = bucket.when(lateness >= F.lit(lower), F.lit(name))
    bucket = bucket.otherwise(F.lit("negative"))
    return parsed.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("lines"))


def log_table_day_counts(logs: DataFrame) -> DataFrame:
    """Per day partition: rows, distinct addresses, first and last timestamp."""
    return logs.groupBy("date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("ip").alias("distinct_ips"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )


def site_search_terms(logs: DataFrame, path: str = "/search", parameter: str = "q") -> DataFrame:
    """Search terms with their hits and distinct clients: (term, hits, distinct_ips).

    The term is the first `parameter` of a request for `path`, with '+' and percent-encoded
    bytes decoded, spaces around it removed, in lower case. If the bytes aren't UTF-8, the
    term counts as written. Requests without a term, or with an empty one, are left out.
    """
    query = F.substring(F.col("endpoint"), len(path) + 2, 1 << 30)
    given = F.get(F.filter(F.split(query, "&", -1), lambda part: part.startswith(f"{parameter}=")), 0)
    raw = F.substring(given, len(parameter) + 2, 1 << 30)
    # Encoded bytes as their two digits, and the text between them as the digits of its own.
    pieces = F.regexp_extract_all(raw, F.lit("%[0-9A-Fa-f]{2}|[^%]+|%"), F.lit(0))
    digits = F.transform(pieces, lambda piece: F.when(
        piece.rlike("^%.."), F.substring(piece, 2, 2)).otherwise(F.hex(F.encode(F.translate(piece, "+", " "), "UTF-8"))))
    decoded = F.try_validate_utf8(F.unhex(F.array_join(digits, "")).cast("string"))
    term = F.lower(F.trim(F.coalesce(decoded, raw)))
    return (
        logs.where(F.col("endpoint").startswith(f"{path}?")).select("ip", term.alias("term")).where(F.col("term") != "")
        .groupBy("term").agg(F.count(F.lit(1)).alias("hits"), F.count_distinct("ip").alias("distinct_ips"))
    )


# --- Expected results as DuckDB SQL over `log_lines` ------------------------

_LOGS = f"WITH logs AS ({TRANSFORM_LOGS_SQL})"
_PATH = "split_part(endpoint, '?', 1)"

STATUS_CLASS_DAILY_SQL = f"""{_LOGS}
SELECT "date", substr(status, 1, 1) || 'xx' AS status_class, count(*) AS hits FROM logs GROUP BY ALL
"""

TOP_ENDPOINTS_DAILY_SQL = f"""{_LOGS}
{top_n_sql(f"(SELECT *, {_PATH} AS path FROM logs WHERE endpoint IS NOT NULL)", '"date"', '"date"', "path", 10)}
"""

BYTES_SERVED_DAILY_SQL = f"""{_LOGS}
SELECT "date", count(*) AS requests,
       CAST(coalesce(sum(TRY_CAST(size AS HUGEINT)) FILTER (WHERE regexp_full_match(size, '[0-9]+')), 0) AS BIGINT) AS bytes,
       count(*) FILTER (WHERE NOT regexp_full_match(size, '[0-9]+')) AS unknown_size
FROM logs GROUP BY ALL
"""

HOURLY_HITS_SQL = f"""{_LOGS}
SELECT {utc_hour_sql('"timestamp"')} AS hour, count(*) AS hits, count(DISTINCT ip) AS distinct_ips
FROM logs WHERE "timestamp" IS NOT NULL GROUP BY ALL
"""

UNIQUE_IPS_DAILY_SQL = f"""{_LOGS}
SELECT "date", count(DISTINCT ip) AS distinct_ips, count(*) AS hits FROM logs GROUP BY ALL
"""

ERROR_RATE_BY_ENDPOINT_SQL = f"""{_LOGS}
SELECT path, hits, errors, errors / hits AS error_rate FROM (
  SELECT {_PATH} AS path, count(*) AS hits, count(*) FILTER (WHERE status LIKE '5%') AS errors
  FROM logs WHERE endpoint IS NOT NULL GROUP BY ALL) AS c
"""

REFERRER_HOSTS_WEEKLY_SQL = f"""{_LOGS}
SELECT {week_start_sql('"timestamp"')} AS week_date,
       lower(regexp_extract(referrer, '://([^/?]*)', 1)) AS ref_host, count(*) AS hits
FROM logs WHERE contains(referrer, '://') GROUP BY ALL
"""

UNKNOWN_AGENT_REPORT_SQL = f"""{_LOGS}
SELECT useragent, count(*) AS hits, count(DISTINCT ip) AS distinct_ips
FROM logs WHERE device = 'NA' GROUP BY ALL
"""

NOT_FOUND_PATHS_SQL = f"""{_LOGS}
SELECT {_PATH} AS path, count(*) AS hits, count(DISTINCT ip) AS distinct_ips
FROM logs WHERE status = '404' GROUP BY ALL
ORDER BY hits DESC, path NULLS LAST LIMIT 20
"""

BOT_SHARE_DAILY_SQL = f"""{_LOGS}
SELECT "date", count(*) AS hits, count(*) FILTER (WHERE device = 'Bot') AS bot_hits,
       count(*) FILTER (WHERE device = 'Bot') / count(*) AS bot_share
FROM logs GROUP BY ALL
"""

HOT_KEY_SHARE_SQL = f"""{_LOGS}
SELECT "date", CAST(sum(hits) AS BIGINT) AS hits, max({{'hits': hits, 'ip': ip}}).ip AS top_ip,
       max(hits) AS top_hits, max(hits) / sum(hits) AS top_share
FROM (SELECT "date", ip, count(*) AS hits FROM logs GROUP BY ALL) AS c GROUP BY ALL
"""

NEW_VS_RETURNING_DAILY_SQL = f"""{_LOGS}
SELECT "date", count(*) AS ips, count(*) FILTER (WHERE "date" = first_date) AS new_ips,
       count(*) FILTER (WHERE "date" <> first_date) AS returning_ips
FROM (SELECT DISTINCT "date", ip, min("date") OVER (PARTITION BY ip) AS first_date
      FROM logs WHERE "date" IS NOT NULL) AS p GROUP BY ALL
"""

WEEK_OVER_WEEK_IP_CHANGE_SQL = f"""{_LOGS}, weekly AS (
  SELECT {week_start_sql('"timestamp"')} AS week_date, ip, count(*) AS hits
  FROM logs WHERE "timestamp" IS NOT NULL GROUP BY ALL)
SELECT w.week_date, w.ip, w.hits, coalesce(p.hits, 0) AS prev_hits, w.hits - coalesce(p.hits, 0) AS change
FROM weekly AS w LEFT JOIN weekly AS p ON p.ip = w.ip AND p.week_date = w.week_date - 7
"""

LATE_ARRIVAL_SUMMARY_SQL = f"""
SELECT bucket, count(*) AS lines FROM (
  SELECT CASE WHEN ts IS NULL THEN 'no_time'
              WHEN lateness >= 86400 THEN 'over_1d'
              WHEN lateness >= 3600 THEN '1h_1d'
              WHEN lateness >= 60 THEN '1m_1h'
              WHEN lateness >= 0 THEN 'under_1m'
              ELSE 'negative' END AS bucket
  FROM (SELECT ts, (epoch_us(received_at) - epoch_us(ts)) / 1e6 AS lateness
        FROM (SELECT received_at, {log_time_sql('datetime')} AS ts FROM ({PARSED_LINES_SQL}) AS p) AS q) AS r) AS b
GROUP BY ALL
"""

LOG_TABLE_DAY_COUNTS_SQL = """
SELECT "date", count(*) AS "rows", count(DISTINCT ip) AS distinct_ips,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM loaded_logs GROUP BY ALL
"""

TOP_REFERRERS_DAILY_SQL = f"""{_LOGS}
SELECT "date", referrer_page, hits, distinct_ips FROM (
  SELECT *, row_number() OVER (PARTITION BY "date" ORDER BY hits DESC, referrer_page) AS rn
  FROM (SELECT "date", split_part(referrer, '?', 1) AS referrer_page, count(*) AS hits,
               count(DISTINCT ip) AS distinct_ips
        FROM logs WHERE referrer <> '-' AND referrer <> '' GROUP BY ALL) AS c) AS r
WHERE rn <= 10
"""

CRAWLER_BUDGET_DAILY_SQL = f"""{_LOGS}
SELECT "date", useragent, count(*) AS hits, count(DISTINCT {_PATH}) AS distinct_paths,
       count(DISTINCT ip) AS distinct_ips,
       count(*) FILTER (WHERE status LIKE '4%' OR status LIKE '5%') / count(*) AS error_share
FROM logs WHERE device = 'Bot' GROUP BY ALL
"""

BYTES_BY_CLIENT_DAILY_SQL = f"""{_LOGS}
SELECT "date", ip, count(*) AS requests,
       CAST(coalesce(sum(TRY_CAST(size AS HUGEINT)) FILTER (WHERE regexp_full_match(size, '[0-9]+')), 0) AS BIGINT) AS bytes,
       count(*) FILTER (WHERE NOT regexp_full_match(size, '[0-9]+')) AS unknown_size
FROM logs GROUP BY ALL
"""

CLIENT_RETENTION_WEEKLY_SQL = f"""
WITH weeks AS (
  SELECT DISTINCT ip, {week_start_sql('"timestamp"')} AS week
  FROM ({TRANSFORM_LOGS_SQL}) AS logs WHERE "timestamp" IS NOT NULL),
cohorts AS (SELECT ip, min(week) AS cohort_week FROM weeks GROUP BY ip),
sizes AS (SELECT cohort_week, count(*) AS size FROM cohorts GROUP BY ALL)
SELECT cohort_week, CAST(date_diff('day', cohort_week, week) / 7 AS INTEGER) AS weeks_later,
       count(*) AS clients, count(*) / any_value(size) AS share
FROM weeks JOIN cohorts USING (ip) JOIN sizes USING (cohort_week) GROUP BY ALL
"""
