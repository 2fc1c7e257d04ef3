"""Entry points over a folder of collector tables (`<folder>/<table>.parquet`).

Each function takes (spark, tables_dir), reads the tables it needs with their
fixed schemas, and returns a DataFrame. Jobs that write (tables, rejects, CSV
exports) put their output in a fresh folder below `spark.checkpoint.dir`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslake.functions.device import classify_device as device_column
from accesslake.functions.device import register_device_function
from accesslake.functions.logtime import day_key as day_key_column
from accesslake.functions.logtime import day_key_sql, log_time_sql, week_start_sql
from accesslake.functions.logtime import parse_log_time as parse_time_column
from accesslake.functions.logtime import week_start as week_start_column
from accesslake.functions.request import request_tokens
from accesslake.operators import approx, clients, delivery, ingest, links, models, reports, sessions, traffic
from accesslake.plans import jobs
from accesslake.schema import LOG_LINES_COLUMNS
from accesslake.session import scratch_path, unique_table_name
from accesslake.sources import csv, logtable
from accesslake.sources.lines import LogTables


def _tables(spark: SparkSession, tables_dir: str) -> LogTables:
    return LogTables(spark, tables_dir)


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log records of all delivered lines."""
    return ingest.transform_logs(_tables(spark, tables_dir).log_lines())


def _text_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered lines as the load reads raw log text: one `value` column."""
    return _tables(spark, tables_dir).log_lines().select("value")


def _stored(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored log table an earlier load left."""
    return logtable.scan_log_location(spark, _tables(spark, tables_dir).path("loaded_logs"))


# Ingest -------------------------------------------------------------------

def read_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered line as stored, with the fixed line schema."""
    return _tables(spark, tables_dir).log_lines().select(*LOG_LINES_COLUMNS)


def parse_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """line_id and the seven parsed parts of every matching line, repeats kept."""
    return ingest.parse_log_lines(_tables(spark, tables_dir).log_lines())


def drop_malformed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The delivered lines that fit the grammar, unchanged."""
    return ingest.drop_malformed_lines(_tables(spark, tables_dir).log_lines())


def rejected_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejects written to their own folder and read back from it."""
    path = scratch_path(spark, "rejects")
    ingest.rejected_lines(_tables(spark, tables_dir).log_lines()).write.parquet(path)
    return spark.read.parquet(path).select(*LOG_LINES_COLUMNS)


def dedup_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct seven-part record."""
    return ingest.dedup_records(_tables(spark, tables_dir).log_lines())


def record_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many distinct records a load of all lines produces."""
    return ingest.record_count(_tables(spark, tables_dir).log_lines())


def _distinct_parts(spark: SparkSession, tables_dir: str, column: str) -> DataFrame:
    return ingest.dedup_records(_tables(spark, tables_dir).log_lines()).select(column).distinct()


def split_request(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct request with its method, endpoint and protocol."""
    requests = _distinct_parts(spark, tables_dir, "request")
    return requests.select("request", *request_tokens(F.col("request")))


def parse_log_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct written time with the instant it names."""
    times = _distinct_parts(spark, tables_dir, "datetime")
    return times.select("datetime", parse_time_column(F.col("datetime")).alias("timestamp"))


def day_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct written time with its instant and UTC day key."""
    return parse_log_time(spark, tables_dir).withColumn("date", day_key_column(F.col("timestamp")))


def week_start(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct written time with its instant and the Sunday starting its week."""
    return parse_log_time(spark, tables_dir).withColumn(
        "week_date", week_start_column(F.col("timestamp")))


def classify_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct agent with its device class."""
    agents = _distinct_parts(spark, tables_dir, "useragent")
    return agents.select("useragent", device_column("useragent").alias("device"))


def classify_device_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct agent labelled by the session SQL function built from the device rules."""
    name = register_device_function(spark)
    agents = _distinct_parts(spark, tables_dir, "useragent")
    return agents.selectExpr("useragent", f"{name}(useragent) AS device")


def transform_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log records of all delivered lines, thirteen log-table columns."""
    return _records(spark, tables_dir)


def data_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line and record counts at each stage of a load."""
    return ingest.data_quality_summary(_tables(spark, tables_dir).log_lines())


# Table and jobs -----------------------------------------------------------

def scan_log_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored log table with its fixed schema and column order."""
    return _stored(spark, tables_dir)


# The question asked of the table by default: which sections of the sites (the first part of
# the path) answer with server errors most.
DEFAULT_LOGS_SQL = """
SELECT split_part(split_part(endpoint, '?', 1), '/', 2) AS section,
       count(*) AS hits,
       avg(CASE WHEN status LIKE '5%' THEN 1e0 ELSE 0e0 END) AS error_share
FROM logs WHERE endpoint IS NOT NULL GROUP BY 1
"""


def sql_over_logs_query(spark: SparkSession, logs: DataFrame, query: str, view: str = "logs") -> DataFrame:
    """Run caller-supplied SQL with the log table visible as the temporary view `view`."""
    logs.createOrReplaceTempView(view)
    return spark.sql(query)


def sql_over_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The default question asked of the stored table through SQL."""
    return sql_over_logs_query(spark, _stored(spark, tables_dir), DEFAULT_LOGS_SQL)


def write_report_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily top-address report exported to CSV and read back as text."""
    path = scratch_path(spark, "top5_ips_daily")
    report = reports.top5_ips_daily(_stored(spark, tables_dir))
    csv.write_report_csv(report, path, reports.report_order("date", "ip"))
    return csv.read_report_csv(spark, path, ["date", "ip", "hits"])


def etl_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all lines into a fresh day-partitioned table; return its rows."""
    table = unique_table_name("logs")
    result = jobs.etl_job(spark, _text_lines(spark, tables_dir), table,
                          scratch_path(spark, "log_table"), scratch_path(spark, "rejects"))
    return logtable.scan_log_table(spark, result.table)


def report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the four reports of the stored table as CSV; return their rows."""
    return jobs.report_job(spark, _stored(spark, tables_dir), scratch_path(spark, "reports"))


def daily_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all lines, then export the four reports of the new table."""
    return jobs.daily_refresh(
        spark, _text_lines(spark, tables_dir), unique_table_name("logs"),
        scratch_path(spark, "log_table"), scratch_path(spark, "reports"),
        scratch_path(spark, "rejects"))


def log_table_day_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, addresses and time range per day partition of the stored table."""
    return traffic.log_table_day_counts(_stored(spark, tables_dir))


# Reports over the stored table -------------------------------------------

def top5_ips_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five client addresses with most hits per day of the stored table."""
    return reports.top5_ips_daily(_stored(spark, tables_dir))


def top5_devices_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five device classes with most hits per day of the stored table."""
    return reports.top5_devices_daily(_stored(spark, tables_dir))


def top5_ips_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five client addresses with most hits per Sunday-started week."""
    return reports.top5_ips_weekly(_stored(spark, tables_dir))


def top5_devices_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five device classes with most hits per Sunday-started week."""
    return reports.top5_devices_weekly(_stored(spark, tables_dir))


def hits_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits per (grain, dimension, period, key) of the stored table."""
    return reports.hits_by_period(_stored(spark, tables_dir))


def rank_within_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's client addresses numbered by descending hits."""
    counts = reports.count_hits(_stored(spark, tables_dir), "date", "ip")
    return reports.rank_within_period(counts, "date", "ip")


def top_n_per_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 3 referrers per day: the generic top-n with another key and n."""
    counts = reports.count_hits(_stored(spark, tables_dir), "date", "referrer")
    return reports.top_n_per_period(counts, "date", "referrer", 3)


def report_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first twenty rows of the ordered daily top-address report."""
    return reports.report_preview(_stored(spark, tables_dir), 20)


# Traffic over freshly loaded records --------------------------------------

def status_class_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits per day and status class."""
    return traffic.status_class_daily(_records(spark, tables_dir))


def top_endpoints_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most requested paths per day."""
    return traffic.top_endpoints_daily(_records(spark, tables_dir))


def bytes_served_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, bytes served and responses of unknown size per day."""
    return traffic.bytes_served_daily(_records(spark, tables_dir))


def hourly_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits and distinct addresses per UTC hour."""
    return traffic.hourly_hits(_records(spark, tables_dir))


def unique_ips_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct addresses and hits per day."""
    return traffic.unique_ips_daily(_records(spark, tables_dir))


def error_rate_by_endpoint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits, server errors and their share per path."""
    return traffic.error_rate_by_endpoint(_records(spark, tables_dir))


def referrer_hosts_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits per referring host per week."""
    return traffic.referrer_hosts_weekly(_records(spark, tables_dir))


def unknown_agent_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Agents the device rules label NA, by traffic."""
    return traffic.unknown_agent_report(_records(spark, tables_dir))


def not_found_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty paths answering 404 most often."""
    return traffic.not_found_paths(_records(spark, tables_dir))


def top_referrers_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten referring pages with most hits per day."""
    return traffic.top_referrers_daily(_records(spark, tables_dir))


def crawler_budget_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and crawler agent: hits, breadth and error share."""
    return traffic.crawler_budget_daily(_records(spark, tables_dir))


def response_times_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Timed records and response-time percentiles per day and path."""
    return traffic.response_times_daily(_tables(spark, tables_dir).log_lines())


def bot_share_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily share of hits from agents labelled Bot."""
    return traffic.bot_share_daily(_records(spark, tables_dir))


def hot_key_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, the busiest address and its share of hits."""
    return traffic.hot_key_share(_records(spark, tables_dir))


def new_vs_returning_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, new and returning client addresses."""
    return traffic.new_vs_returning_daily(_records(spark, tables_dir))


def week_over_week_ip_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each address's weekly hits against the week before."""
    return traffic.week_over_week_ip_change(_records(spark, tables_dir))


def late_arrival_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matching lines per lateness bucket."""
    return traffic.late_arrival_summary(_tables(spark, tables_dir).log_lines())


# Collector checks ---------------------------------------------------------

def rejects_by_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and rejected lines per server."""
    t = _tables(spark, tables_dir)
    return delivery.rejects_by_host(t.log_lines(), t.log_files(), t.hosts())


def reject_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected lines per server and reason."""
    t = _tables(spark, tables_dir)
    return delivery.reject_reasons(t.log_lines(), t.log_files(), t.hosts())


def status_by_host_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records, server errors and their share per server and day."""
    t = _tables(spark, tables_dir)
    return delivery.status_by_host_daily(t.log_lines(), t.log_files(), t.hosts())


def bytes_by_client_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, bytes served and responses of unknown size per address and day."""
    return traffic.bytes_by_client_daily(_records(spark, tables_dir))


def site_daily_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and distinct clients per site and day."""
    t = _tables(spark, tables_dir)
    return delivery.site_daily_hits(t.log_lines(), t.log_files(), t.hosts())


def log_delivery_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods of over an hour without any line from a server."""
    t = _tables(spark, tables_dir)
    return delivery.log_delivery_gaps(t.log_lines(), t.log_files(), t.hosts())


def recover_rejected_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records recovered from rejected lines; what still doesn't fit goes to a new folder."""
    return ingest.recover_rejected_lines(_tables(spark, tables_dir).log_lines(), scratch_path(spark, "rejects"))


def client_peak_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most hits of each client within any 60 seconds."""
    return clients.client_peak_rate(_records(spark, tables_dir))


def purchase_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions that get from a product page to the cart and to checkout."""
    return sessions.purchase_funnel(_records(spark, tables_dir))


def site_search_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What visitors search for on the sites."""
    return traffic.site_search_terms(_records(spark, tables_dir))


def validate_file_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered lines of each file against its declared count."""
    t = _tables(spark, tables_dir)
    return delivery.validate_file_counts(t.log_lines(), t.log_files())


def retired_host_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that arrived from servers while they were retired, per day."""
    t = _tables(spark, tables_dir)
    return delivery.retired_host_traffic(t.log_lines(), t.log_files(), t.host_retirements())


def traffic_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits and clients by day, site and device, with all subtotals."""
    t = _tables(spark, tables_dir)
    return delivery.traffic_cube(t.log_lines(), t.log_files(), t.hosts())


def error_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each site's periods of raised server errors."""
    t = _tables(spark, tables_dir)
    return delivery.error_incidents(t.log_lines(), t.log_files(), t.hosts())


def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line ids delivered more than once, with arrival times."""
    return delivery.duplicate_deliveries(_tables(spark, tables_dir).log_lines())


def sample_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A reproducible one-percent sample of delivered lines."""
    return delivery.sample_log_lines(_tables(spark, tables_dir).log_lines())


# Approximate aggregates ---------------------------------------------------

def approx_unique_ips_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct addresses per day."""
    return approx.approx_unique_ips_daily(_records(spark, tables_dir))


def approx_distinct_paths_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct paths per week."""
    return approx.approx_distinct_paths_weekly(_records(spark, tables_dir))


def approx_top_ips_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heavy-hitter addresses per week with estimated hits."""
    return approx.approx_top_ips_weekly(_records(spark, tables_dir))


def size_percentiles_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 95th and 99th percentile of response size per day."""
    return approx.size_percentiles_daily(_records(spark, tables_dir))


# Clients, sessions, links, models -----------------------------------------

def ip_feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Behaviour features per client address."""
    return clients.ip_feature_table(_records(spark, tables_dir))


def ip_activity_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity profile per client address."""
    return clients.ip_activity_profile(_records(spark, tables_dir))


def latest_ip_verdict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current analyst verdict per normalized address."""
    return clients.latest_ip_verdict(_tables(spark, tables_dir).ip_reviews())


def hits_by_verdict_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits per day by the analyst verdict in force when they were made."""
    return clients.hits_by_verdict_daily(_records(spark, tables_dir), _tables(spark, tables_dir).ip_reviews())


def heavy_networks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The smallest networks that send at least one percent of all hits."""
    return clients.heavy_networks(_records(spark, tables_dir))


def client_retention_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many clients first seen in a week come back in later ones."""
    return traffic.client_retention_weekly(_records(spark, tables_dir))


def sessionize_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visitor sessions split by more than 30 idle minutes."""
    return sessions.sessionize_visits(_records(spark, tables_dir))


def session_entry_exit_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many sessions start and end at each path."""
    return sessions.session_entry_exit_pages(_records(spark, tables_dir))


def session_summary_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions, mean length and duration, and one-hit sessions per day."""
    return sessions.session_summary_daily(sessions.sessionize_visits(_records(spark, tables_dir)))


def internal_link_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Followed internal links with counts."""
    return links.internal_link_graph(_records(spark, tables_dir))


def path_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page rank of site paths over followed internal links."""
    return links.path_rank(spark, links.internal_link_graph(_records(spark, tables_dir)))


def hourly_traffic_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UTC hours whose hits stray far from the median."""
    return models.hourly_traffic_anomalies(traffic.hourly_hits(_records(spark, tables_dir)))


def bot_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A learned score per address: how likely a crawler or abuser."""
    features = clients.ip_feature_table(_records(spark, tables_dir))
    return models.bot_classifier(features, _tables(spark, tables_dir).ip_reviews())


def client_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Behaviour clusters of client addresses."""
    return models.client_clusters(clients.ip_feature_table(_records(spark, tables_dir)))


def daily_hits_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast daily hits for the week after the last observed day."""
    return models.daily_hits_forecast(_records(spark, tables_dir))


# --- Expected results as DuckDB SQL (tables as views named after them) -------

READ_LOG_LINES_SQL = "SELECT line_id, file_id, line_no, received_at, value FROM log_lines"

DAY_KEY_SQL = f"""
SELECT datetime, ts AS "timestamp", {day_key_sql('ts')} AS "date"
FROM (SELECT DISTINCT datetime, {log_time_sql('datetime')} AS ts
      FROM ({ingest.DEDUP_RECORDS_SQL}) AS r) AS t
"""

WEEK_START_SQL = f"""
SELECT datetime, ts AS "timestamp", {week_start_sql('ts')} AS week_date
FROM (SELECT DISTINCT datetime, {log_time_sql('datetime')} AS ts
      FROM ({ingest.DEDUP_RECORDS_SQL}) AS r) AS t
"""

SCAN_LOG_TABLE_SQL = "SELECT * FROM loaded_logs"
SQL_OVER_LOGS_SQL = DEFAULT_LOGS_SQL.replace("FROM logs", "FROM loaded_logs")
WRITE_REPORT_CSV_SQL = f"""
SELECT "date", ip, CAST(hits AS VARCHAR) AS hits FROM ({reports.TOP5_IPS_DAILY_SQL}) AS t
"""
ETL_JOB_SQL = ingest.TRANSFORM_LOGS_SQL
DAILY_REFRESH_SQL = reports.report_job_sql(f"({ingest.TRANSFORM_LOGS_SQL})")
