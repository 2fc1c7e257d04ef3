"""Importance resampling: draw the documents that look most like a target text set.

Hashed word features give each document a weight: how much likelier its features are
in the target than in the corpus. Adding Gumbel noise to the weights and keeping the
highest scores draws without replacement in proportion to them. The lowest score still
drawn is found by a distributed quickselect, so that only drawn documents are sorted.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from accesslake.session import ensure_checkpoint_dir

BUCKETS = 10_000
LONGEST_RUN = 1
MIN_WORDS = 20
PERCENT = 10
SEED = 2024
# Pivots tried in one pass over the scores: each pass leaves about 1 / (PIVOTS + 1) of them.
PIVOTS = 15

# Letters in lower case; what is neither an ASCII digit or letter nor part of another
# character separates words.
_WORD_BYTES = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()


def feature_buckets(text: bytes | None, buckets: int = BUCKETS, longest_run: int = LONGEST_RUN) -> tuple[int, np.ndarray]:
    """(words, bucket of each run of 1 to `longest_run` words) of a text in UTF-8."""
    words = (text or b"").translate(_WORD_BYTES).split()
    runs = list(words)
    for length in range(2, longest_run + 1):
        runs += [b" ".join(words[i : i + length]) for i in range(len(words) - length + 1)]
    return len(words), np.fromiter(map(zlib.crc32, runs), np.int64, len(runs)) % buckets


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS, longest_run: int = LONGEST_RUN) -> np.ndarray:
    """Features of all rows of (text) by bucket; only these sums reach the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                totals += np.bincount(feature_buckets(text.as_py(), buckets, longest_run)[1], minlength=buckets)
        seen = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(totals[seen])], ["bucket", "n"])

    counted = (texts.select(F.col("text").cast("binary")).mapInArrow(count, "bucket long, n long")
               .groupBy("bucket").agg(F.sum("n").alias("n")).toArrow())
    totals = np.zeros(buckets, np.int64)
    totals[counted["bucket"].to_numpy()] = counted["n"].to_numpy()
    return totals


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log-ratio of each bucket's share in the target to that in the
    corpus, one more feature counted everywhere."""
    in_corpus, in_target = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    return np.array([math.floor(1000 * math.log((t + 1) * in_corpus / ((s + 1) * in_target)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def weighted(docs: DataFrame, gains: np.ndarray, longest_run: int = LONGEST_RUN) -> DataFrame:
    """(doc_id, n_words, n_features, weight) for each row: the gains of its features, added."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    @F.arrow_udf("struct<n_words:long,n_features:long,weight:long>")
    def weigh(texts: pa.Array) -> pa.Array:
        rows = np.zeros((len(texts), 3), np.int64)
        for i, text in enumerate(texts):
            words, at = feature_buckets(text.as_py(), len(shared.value), longest_run)
            rows[i] = words, len(at), shared.value[at].sum()
        return pa.StructArray.from_arrays([pa.array(c) for c in rows.T.copy()], ["n_words", "n_features", "weight"])

    return docs.select("doc_id", weigh(F.col("text").cast("binary")).alias("w")).select("doc_id", "w.*")


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """Thousandths of a Gumbel variable that depends only on the seed and the id."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform))).cast("long")


def kth_row(rows: DataFrame, order: list[str], k: int, pivots: int = PIVOTS) -> Row | None:
    """The k-th row (from 1) by the columns `order`, ascending and distinct as a whole.

    Random rows serve as pivots. One pass counts the rows up to each, and the search goes
    on between the two pivots around the k-th. Only pivots and counts reach the driver."""
    types = dict(rows.dtypes)
    key = F.struct(*order)

    def value(row: Row) -> Column:
        return F.struct(*[F.lit(row[c]).cast(types[c]).alias(c) for c in order])

    before, passes = 0, 0
    while True:
        tried = sorted(
            rows.select(*order).orderBy(F.xxhash64(F.lit(passes), *order)).limit(pivots).collect(),
            key=lambda row: [(x is not None, x) for x in row])
        if not tried:
            return None
        counts = rows.agg(*[F.count_if(key <= value(p)) for p in tried]).first()
        beyond = next((i for i, n in enumerate(counts) if before + n >= k), len(tried))
        if beyond < len(tried) and before + counts[beyond] == k:
            return tried[beyond]
        if beyond < len(tried):
            rows = rows.where(key < value(tried[beyond]))
        if beyond:
            rows = rows.where(key > value(tried[beyond - 1]))
            before += counts[beyond - 1]
        passes += 1


def numbered(rows: DataFrame, order: list[str], name: str) -> DataFrame:
    """`rows` with their place (from 1) in the ascending order as a column `name`: sorted
    across partitions, then counted on from the partitions before. One count for each
    partition reaches the driver."""
    placed = (rows.repartitionByRange(*order).sortWithinPartitions(*order)
              .select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_at")).checkpoint())
    sizes = placed.groupBy("_part").count().orderBy("_part").collect()
    starts = np.cumsum([0, *(r["count"] for r in sizes)]).tolist()
    before = rows.sparkSession.createDataFrame([(r["_part"], n) for r, n in zip(sizes, starts)], "_part int, _before long")
    place = F.col("_before") + F.col("_at").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return placed.join(F.broadcast(before), "_part").select(*rows.columns, place.alias(name))


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS, seed: int = SEED,
             buckets: int = BUCKETS, longest_run: int = LONGEST_RUN) -> DataFrame:
    """(doc_id, n_features, weight, score, rank) for each row of (doc_id, text).

    Of the documents with `min_words` words or more, `percent` percent (rounded down) are
    drawn: those with the highest scores, ties to the smaller doc_id. They are ranked from
    1; all others have no rank. `target` has a column text.

    NULL and empty texts have no features and weight 0. Repeated rows are drawn each on
    their own. NULL ids share one noise value and come first in ties. An empty target
    counts as one where all buckets are equally likely. Other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    gains = bucket_gains(bucket_counts(docs, buckets, longest_run), bucket_counts(target, buckets, longest_run))
    score = F.col("weight") + gumbel_noise(F.col("doc_id"), seed)
    # The row number tells repeated rows apart; it holds for good once written.
    scored = weighted(docs, gains, longest_run).select(
        "*", score.alias("score"), (-score).alias("_low"), F.monotonically_increasing_id().alias("_row")).checkpoint()
    order = ["_low", "doc_id", "_row"]
    eligible = scored.where(F.col("n_words") >= min_words)
    drawn = percent * eligible.count() // 100
    last = kth_row(eligible, order, drawn) if drawn else None
    columns = ["doc_id", "n_features", "weight", "score"]
    if last is None:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    types = dict(scored.dtypes)
    wins = (F.col("n_words") >= min_words) & (
        F.struct(*order) <= F.struct(*[F.lit(last[c]).cast(types[c]).alias(c) for c in order]))
    ranked = numbered(scored.where(wins).select(*columns, "_low", "_row"), order, "rank")
    return ranked.select(*columns, "rank").union(scored.where(~wins).select(*columns, F.lit(None).cast("long")))
