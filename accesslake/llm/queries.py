"""The operators applied to a folder of tables, each over its whole table.

Every function takes (spark, folder), reads tables such as `<folder>/documents.parquet`, and
returns one row per document, page, piece or pair."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslake.llm import (decontamination, hardnegatives, language, linededup, packing, perplexity,
                            quality, resampling, secrets, simhash, tokenfiles, urls)
from accesslake.session import ensure_checkpoint_dir, scratch_path

_FILE_END_ID = 2
_PACKING_END_ID = 0

URL_RULES = [
    urls.Rule("com", "/", "allow"),
    urls.Rule("example.com", "/en/", "block"),
    urls.Rule("www.example.com", "/en/", "allow"),
    urls.Rule("net", "/es/", "block"),
    urls.Rule("net", "/fr/", "block"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _id_remainder(divisor: int) -> Column:
    """Splits documents into parts that do not change as documents are added."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def perplexity_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Word statistics, perplexity and verdict of every document."""
    return perplexity.judge(_table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a fifth of the labels is held out."""
    ensure_checkpoint_dir(spark)
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    measured = docs.select("doc_id", quality.statistics_of(F.col("text")).alias("x")).checkpoint()
    model = quality.fit(measured, labels.where(_id_remainder(5) != 0))
    scored = measured.select("doc_id", F.coalesce(_id_remainder(5) == 0, F.lit(False)).alias("held_out"),
                             quality.score_of(F.col("x"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= quality.THRESHOLD).cast("int"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicates(_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the stretches of lines that an earlier place has."""
    return linededup.remove_repeated_lines(_table(spark, folder, "documents")).select("doc_id", "text")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Each benchmark item found in a document."""
    return decontamination.benchmark_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts by kind, all spans, and a digest of those that
    have a fixed shape."""
    found = secrets.find_secrets(_table(spark, folder, "documents"))

    def of(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def spans(these: Column) -> Column:
        return F.array_join(F.transform(these, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    shaped = F.filter("secrets", lambda s: s["kind"] != "random")
    return found.select("doc_id", of("assign"), of("access"), of("hex"), F.sha2(spans(shaped), 256).alias("base_sha256"),
                        spans(F.col("secrets")).alias("spans"), of("random"))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as bit-packed token files and list what they hold."""
    out = scratch_path(spark, "tokens")
    tokenfiles.write_token_files(_table(spark, folder, "documents"), out, _FILE_END_ID)
    return tokenfiles.read_token_files(spark, out)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document goes in sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), _PACKING_END_ID)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a quarter of them is held out from learning."""
    docs = _table(spark, folder, "documents")
    model = language.train(docs.where(_id_remainder(4) != 2), language.vocabulary_file())
    held_out = F.coalesce(_id_remainder(4) == 2, F.lit(False)).alias("held_out")
    return language.identify(docs, model).select("doc_id", held_out, "lang_pred", "score")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by URL_RULES."""
    return urls.judge_urls(_table(spark, folder, "pages"), URL_RULES)


def target_draw(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn by their likeness to the benchmark texts."""
    return resampling.resample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def mined_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every fiftieth vector and its five best positives.

    Components count in steps of 1/256; vectors with one that is NULL or not finite take no
    part. Every seventh vector gets the next label, so that some labels are wrong, as they
    are where negatives are mined in practice."""
    rows = _table(spark, folder, "embeddings")
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    steps = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hardnegatives.hard_negatives(
        rows.where(finite).select("vec_id", steps.alias("vector"), label.alias("label")), F.col("vec_id") % 50 == 0)
