"""Hit counts per period and key, ranking, and the top-n reports.

A report counts rows of the log table per (period, key), numbers the keys of each
period by descending hits and keeps the first n. Ties go to the smaller key as
text, so the result is stable. Spark plans the rank-and-cut as a partial
WindowGroupLimit before the shuffle on the period, so each period moves at most n
rows per task whatever the number of keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from accesslake.functions.logtime import week_start, week_start_sql
from accesslake.session import ensure_checkpoint_dir

DAILY = "date"
WEEKLY = "week_date"


def with_week(logs: DataFrame) -> DataFrame:
    """Add week_date, the Sunday starting the UTC week of the record's timestamp."""
    return logs.withColumn(WEEKLY, week_start(F.col("timestamp")))


def count_hits(logs: DataFrame, period: str, key: str) -> DataFrame:
    """Rows per (period, key): `hits`. A NULL period is one more period."""
    return logs.groupBy(period, key).agg(F.count(F.lit(1)).alias("hits"))


def _rank_window(period: str, key: str) -> Window:
    return Window.partitionBy(period).orderBy(F.desc("hits"), F.asc(key))


def rank_within_period(counts: DataFrame, period: str, key: str) -> DataFrame:
    """Number the keys of each period 1..n by descending hits (`rn`, an int),
    ties to the smaller key.

    A period can hold a large share of all keys, so no period is gathered into
    one task: rows are range-partitioned and sorted by (period, hits desc, key),
    numbered within each partition, and shifted by the number of the period's
    rows in earlier partitions, taken from a small per-(partition, period)
    table. The numbered rows are checkpointed so both reads of them agree.
    """
    ensure_checkpoint_dir(counts.sparkSession)
    order = [F.asc_nulls_first(period), F.desc("hits"), F.asc(key)]
    numbered = (
        counts.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    firsts = numbered.groupBy("_part", F.col(period).alias("_period")).agg(
        F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy("_period").orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = firsts.withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
    same = (numbered["_part"] == offsets["_part"]) & numbered[period].eqNullSafe(offsets["_period"])
    rn = (F.col("_before") + (F.col("_pos") - F.col("_first")) + 1).cast("int")
    return numbered.join(offsets, same).select(*[numbered[c] for c in counts.columns], rn.alias("rn"))


def top_n_per_period(counts: DataFrame, period: str, key: str, n: int = 5,
                     extra: tuple[str, ...] = ()) -> DataFrame:
    """The n keys with most hits in each period, columns (period, key, hits) and
    any `extra` columns of `counts`.

    Ranked with a window that Spark plans as a partial limit per task before the
    shuffle on the period, so each period moves at most n rows per task."""
    ranked = counts.withColumn("rn", F.row_number().over(_rank_window(period, key)))
    return ranked.where(F.col("rn") <= F.lit(n)).select(period, key, "hits", *extra)


def report_order(period: str, key: str) -> list[Column]:
    """Newest period first, the NULL period last, then most hits, then key."""
    return [F.desc_nulls_last(period), F.desc("hits"), F.asc(key)]


def top5_ips_daily(logs: DataFrame) -> DataFrame:
    """Five client addresses with most hits on each day: (date, ip, hits)."""
    return top_n_per_period(count_hits(logs, DAILY, "ip"), DAILY, "ip", 5)


def top5_devices_daily(logs: DataFrame) -> DataFrame:
    """Five device classes with most hits on each day: (date, device, hits)."""
    return top_n_per_period(count_hits(logs, DAILY, "device"), DAILY, "device", 5)


def top5_ips_weekly(logs: DataFrame) -> DataFrame:
    """Five client addresses with most hits in each Sunday-started week."""
    return top_n_per_period(count_hits(with_week(logs), WEEKLY, "ip"), WEEKLY, "ip", 5)


def top5_devices_weekly(logs: DataFrame) -> DataFrame:
    """Five device classes with most hits in each Sunday-started week."""
    return top_n_per_period(count_hits(with_week(logs), WEEKLY, "device"), WEEKLY, "device", 5)


# name -> (period column, key column, grain) of the four standard reports.
STANDARD_REPORTS = {
    "top5_ips_daily": (DAILY, "ip", "day"),
    "top5_devices_daily": (DAILY, "device", "day"),
    "top5_ips_weekly": (WEEKLY, "ip", "week"),
    "top5_devices_weekly": (WEEKLY, "device", "week"),
}


def hits_by_period(logs: DataFrame) -> DataFrame:
    """Hits for every (grain, dimension, period, key): day or week, ip or device.

    Each record is expanded into its four (grain, dimension) cells and counted in
    one aggregate, so the table is scanned once and shuffled once. Week periods
    are written yyyy-MM-dd; NULL timestamps give a NULL period.
    """
    week = F.date_format(week_start(F.col("timestamp")), "yyyy-MM-dd")
    def cell(grain: str, dimension: str, period: Column, key: str) -> Column:
        return F.struct(F.lit(grain).alias("grain"), F.lit(dimension).alias("dimension"),
                        period.alias("period"), F.col(key).alias("key"))

    cells = F.array(
        cell("day", "ip", F.col("date"), "ip"),
        cell("day", "device", F.col("date"), "device"),
        cell("week", "ip", week, "ip"),
        cell("week", "device", week, "device"),
    )
    return (
        logs.select(F.inline(cells))
        .groupBy("grain", "dimension", "period", "key")
        .agg(F.count(F.lit(1)).alias("hits"))
    )


def report_preview(logs: DataFrame, n: int = 20) -> DataFrame:
    """The first n rows of the ordered daily top-address report."""
    return top5_ips_daily(logs).orderBy(*report_order(DAILY, "ip")).limit(n)


# --- Expected results as DuckDB SQL over the stored table `loaded_logs` -----

def top_n_sql(source: str, period_sql: str, period: str, key: str, n: int) -> str:
    """Top-n keys per period of `source` (a table or subquery), ties to the
    smaller key, as DuckDB SQL."""
    return f"""
SELECT {period}, {key}, hits FROM (
  SELECT {period}, {key}, hits,
         row_number() OVER (PARTITION BY {period} ORDER BY hits DESC, {key}) AS rn
  FROM (SELECT {period_sql} AS {period}, {key}, count(*) AS hits
        FROM {source} AS src GROUP BY ALL) AS c) AS r
WHERE rn <= {n}
"""


_WEEK = week_start_sql('"timestamp"')
TOP5_IPS_DAILY_SQL = top_n_sql("loaded_logs", '"date"', '"date"', "ip", 5)
TOP5_DEVICES_DAILY_SQL = top_n_sql("loaded_logs", '"date"', '"date"', "device", 5)
TOP5_IPS_WEEKLY_SQL = top_n_sql("loaded_logs", _WEEK, "week_date", "ip", 5)
TOP5_DEVICES_WEEKLY_SQL = top_n_sql("loaded_logs", _WEEK, "week_date", "device", 5)
TOP_N_PER_PERIOD_SQL = top_n_sql("loaded_logs", '"date"', '"date"', "referrer", 3)


def hits_by_period_sql(source: str) -> str:
    week = f"strftime({week_start_sql('"timestamp"')}, '%Y-%m-%d')"
    parts = [
        f"SELECT 'day' AS grain, 'ip' AS dimension, \"date\" AS period, ip AS key FROM {source}",
        f"SELECT 'day', 'device', \"date\", device FROM {source}",
        f"SELECT 'week', 'ip', {week}, ip FROM {source}",
        f"SELECT 'week', 'device', {week}, device FROM {source}",
    ]
    union = " UNION ALL ".join(parts)
    return f"SELECT grain, dimension, period, key, count(*) AS hits FROM ({union}) AS u GROUP BY ALL"


HITS_BY_PERIOD_SQL = hits_by_period_sql("loaded_logs")

RANK_WITHIN_PERIOD_SQL = """
SELECT "date", ip, hits,
       CAST(row_number() OVER (PARTITION BY "date" ORDER BY hits DESC, ip) AS INTEGER) AS rn
FROM (SELECT "date", ip, count(*) AS hits FROM loaded_logs GROUP BY ALL) AS c
"""

REPORT_PREVIEW_SQL = f"""
SELECT "date", ip, hits FROM ({TOP5_IPS_DAILY_SQL}) AS t
ORDER BY "date" DESC NULLS LAST, hits DESC, ip LIMIT 20
"""


def report_job_sql(source: str) -> str:
    """The four top-5 reports of `source` as (report, period, key, hits)."""
    week = week_start_sql('"timestamp"')
    parts = [
        f"SELECT 'top5_ips_daily' AS report, \"date\" AS period, ip AS key, hits "
        f"FROM ({top_n_sql(source, '"date"', '"date"', 'ip', 5)}) AS a",
        f"SELECT 'top5_devices_daily', \"date\", device, hits "
        f"FROM ({top_n_sql(source, '"date"', '"date"', 'device', 5)}) AS b",
        f"SELECT 'top5_ips_weekly', strftime(week_date, '%Y-%m-%d'), ip, hits "
        f"FROM ({top_n_sql(source, week, 'week_date', 'ip', 5)}) AS c",
        f"SELECT 'top5_devices_weekly', strftime(week_date, '%Y-%m-%d'), device, hits "
        f"FROM ({top_n_sql(source, week, 'week_date', 'device', 5)}) AS d",
    ]
    return " UNION ALL ".join(parts)


REPORT_JOB_SQL = report_job_sql("loaded_logs")
