"""Approximate aggregates for very large tables: distinct counts, quantiles and
heavy hitters, each with a stated error bound and bounded memory per task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslake.functions.logtime import week_start
from accesslake.operators.traffic import with_path

# HyperLogLog++ relative standard deviation: 1%, so a 5% bound is five deviations.
DISTINCT_RSD = 0.01

# percentile_approx accuracy: the rank error is at most n / accuracy.
PERCENTILE_ACCURACY = 10_000


def approx_unique_ips_daily(logs: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct client addresses per day (HyperLogLog++)."""
    return logs.groupBy("date").agg(
        F.approx_count_distinct("ip", rsd).cast("double").alias("ips_estimate")
    )


def approx_distinct_paths_weekly(logs: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct paths per Sunday-started week (HyperLogLog++)."""
    return (
        with_path(logs).where(F.col("path").isNotNull())
        .groupBy(week_start(F.col("timestamp")).alias("week_date"))
        .agg(F.approx_count_distinct("path", rsd).cast("double").alias("paths_estimate"))
    )


def size_percentiles_daily(logs: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Per day, over all-digit sizes: n and approximate p50, p95, p99, each an
    actual size whose rank is within n / accuracy of the exact one."""
    sized = logs.where(F.col("size").rlike("^[0-9]+$")).withColumn(
        "_bytes", F.col("size").cast("double")
    )
    q = F.percentile_approx("_bytes", [0.5, 0.95, 0.99], accuracy)
    return (
        sized.groupBy("date")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("date", "n",
                F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"), F.col("_q")[2].alias("p99"))
    )


# Addresses each sketch tracks: a count is off by about 3.5 / this share of the week.
HEAVY_HITTER_CAPACITY = 10_000
# Keys reported: estimated share of the week at or above this. With the error
# above, every key with at least 1% is reported and none under 0.5%.
HEAVY_HITTER_REPORT_SHARE = 0.0075


def approx_top_ips_weekly(
    logs: DataFrame,
    capacity: int = HEAVY_HITTER_CAPACITY,
    report_share: float = HEAVY_HITTER_REPORT_SHARE,
) -> DataFrame:
    """Client addresses that send at least `report_share` of a week's records, with
    estimated hits. Spark's frequent-items sketch bounds the memory of each task."""
    most = int(1 / report_share) + 1
    top = F.expr(f"approx_top_k(ip, {most}, {capacity})")
    return (
        logs.groupBy(week_start(F.col("timestamp")).alias("week_date"))
        .agg(top.alias("_top"), F.count(F.lit(1)).alias("_records"))
        .select("week_date", "_records", F.inline("_top"))
        .where(F.col("count") >= F.lit(report_share) * F.col("_records"))
        .select("week_date", F.col("item").alias("ip"), F.col("count").cast("double").alias("hits_estimate"))
    )
