"""Internal links visitors followed, and page importance ranked over them."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslake.functions.request import path_of
from accesslake.operators.ingest import TRANSFORM_LOGS_SQL as _RECORDS_SQL
from accesslake.session import ensure_checkpoint_dir

# The referrer is a page of one of our sites when its host ends with this suffix.
INTERNAL_HOST_SUFFIX = ".example"

DAMPING = 0.85
# Target relative error of every rank.
RELATIVE_ERROR = 1e-4
# Lineage is cut (reliable checkpoint) every this many iterations.
CHECKPOINT_EVERY = 10


def internal_link_graph(logs: DataFrame) -> DataFrame:
    """(from_path, to_path, hits) for requests referred by an internal https page:
    from_path is the referrer's path without query ('/' if it has none), to_path
    the endpoint's path."""
    host = F.regexp_extract("referrer", r"^https://([^/?]*)", 1)
    ref_path = F.regexp_extract("referrer", r"^https://[^/?]*(/[^?]*)", 1)
    internal = (
        F.col("referrer").startswith("https://")
        & host.endswith(INTERNAL_HOST_SUFFIX)
        & F.col("endpoint").isNotNull()
    )
    return (
        logs.where(internal)
        .select(F.when(ref_path == "", "/").otherwise(ref_path).alias("from_path"),
                path_of(F.col("endpoint")).alias("to_path"))
        .groupBy("from_path", "to_path")
        .agg(F.count(F.lit(1)).alias("hits"))
    )


def steps_needed(n: int, damping: float, relative_error: float) -> int:
    """Iterations after which the error of every rank is certain to be small enough.

    Before normalizing, the smallest of n values is at least (1-d)/n, and after k steps
    all values together are off by at most 2 * d^k; that has to be a tenth of the target
    for the smallest."""
    allowed = 0.1 * relative_error * (1.0 - damping) / n
    return math.ceil(math.log(2.0 / allowed) / math.log(1.0 / damping))


def path_rank(
    spark: SparkSession,
    links: DataFrame,
    damping: float = DAMPING,
    relative_error: float = RELATIVE_ERROR,
) -> DataFrame:
    """PageRank over weighted links (from_path, to_path, hits): each node passes
    its rank to its targets in proportion to hits; rank of nodes without outgoing
    links is spread over all N nodes; rank = (1-d)/N + d * inflow. Returns
    (path, rank), summing to 1, each rank within `relative_error` of the fixed
    point.

    Spreading dangling rank evenly, like the teleport term, only rescales the
    solution of x = (1-d)/N + d * A x (A: link weights, no dangling term), so
    the loop iterates that system, which needs no global sum per step, and
    normalizes once at the end. Steps are chained lazily in blocks of
    CHECKPOINT_EVERY, each block one job ending in a reliable checkpoint. They end
    after the number that is enough for any links between so many nodes, or once no
    rank changes by more than a small part of (1-d)/N in a block: if none changes by
    more than c * (1-d)/N, each is within c times itself of its fixed point. Only
    numbers reach the driver.
    """
    ensure_checkpoint_dir(spark)
    out_hits = links.groupBy("from_path").agg(F.sum("hits").alias("_out"))
    edges = (
        links.join(out_hits, "from_path")
        .select(F.col("from_path").alias("src"), F.col("to_path").alias("dst"),
                (F.col("hits") / F.col("_out")).alias("w"))
        .repartition("src").checkpoint(eager=True)
    )
    nodes = (
        links.select(F.col("from_path").alias("path"))
        .union(links.select(F.col("to_path").alias("path")))
        .distinct()
        .checkpoint(eager=True)
    )
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "path string, rank double")
    teleport = F.lit((1.0 - damping) / n)

    def step(ranks: DataFrame) -> DataFrame:
        inflow = (
            ranks.join(edges, ranks["path"] == edges["src"])
            .groupBy("dst")
            .agg(F.sum(F.col("rank") * F.col("w")).alias("_in"))
        )
        return nodes.join(inflow, nodes["path"] == inflow["dst"], "left").select(
            "path", (teleport + F.lit(damping) * F.coalesce(F.col("_in"), F.lit(0.0))).alias("rank"))

    settled = 0.1 * relative_error * (1.0 - damping) / n
    ranks = before = nodes.select("path", F.lit(1.0 / n).alias("rank"))
    for done in range(1, steps_needed(n, damping, relative_error) + 1):
        ranks = step(ranks)
        if done % CHECKPOINT_EVERY == 0:
            ranks = ranks.checkpoint(eager=True)
            change = ranks.join(before.select("path", F.col("rank").alias("_before")), "path").agg(
                F.max(F.abs(F.col("rank") - F.col("_before")))).first()[0]
            if change <= settled:
                break
            before = ranks
    else:
        ranks = ranks.checkpoint(eager=True)
    total = ranks.agg(F.sum("rank")).first()[0]
    return ranks.select("path", (F.col("rank") / F.lit(total)).alias("rank"))


# --- Expected results as DuckDB SQL over `log_lines` ------------------------

INTERNAL_LINK_GRAPH_SQL = f"""
SELECT CASE WHEN regexp_extract(referrer, '^https://[^/?]*(/[^?]*)', 1) = '' THEN '/'
            ELSE regexp_extract(referrer, '^https://[^/?]*(/[^?]*)', 1) END AS from_path,
       split_part(endpoint, '?', 1) AS to_path, count(*) AS hits
FROM ({_RECORDS_SQL}) AS logs
WHERE starts_with(referrer, 'https://')
  AND ends_with(regexp_extract(referrer, '^https://([^/?]*)', 1), '{INTERNAL_HOST_SUFFIX}')
  AND endpoint IS NOT NULL
GROUP BY ALL
"""
