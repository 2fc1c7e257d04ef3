"""Prepare a text corpus for training: filter, de-duplicate, decontaminate and pack.

    from corpus_pipeline import run
    packed = run(spark, "/data/tables")

Each stage reads what the one before it wrote below spark.checkpoint.dir, so a failed
run loses one stage at most and no stage is computed twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from accesslake.llm import decontamination, linededup, packing, quality, simhash
from accesslake.session import scratch_path

SEQUENCE_TOKENS = 2048
END_ID = 0


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{name}.parquet")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    return quality.accepted(docs, _table(spark, sf_dir, "labels"))


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines repeated from an earlier place."""
    return linededup.remove_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.without_benchmark(docs, _table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of the remaining documents goes in the training sequences."""
    return packing.pack_documents(docs, END_ID, SEQUENCE_TOKENS)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", cut_repeated_lines),
    ("simhash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    """Apply all stages to `<sf_dir>/documents.parquet`; returns the places of the pieces.

    Every stage's result stays below `out`, by default a new folder below
    spark.checkpoint.dir. The texts that the pieces were cut from are in
    `<out>/4-benchmark-decontamination`: a piece is `length` of its text's token ids from
    `start` on, and goes to `offset` in its sequence."""
    out = out or scratch_path(spark, "corpus")
    docs = _table(spark, sf_dir, "documents")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{out}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
