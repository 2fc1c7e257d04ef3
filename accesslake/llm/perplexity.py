"""Quality rules: word statistics and an n-gram perplexity band per language.

The language model is a modified Kneser-Ney model over n-grams of bytes. Each has its
own exact count, so the model grows with the corpus: it is a table that Spark counts
and turns into probabilities. An n-gram counts once in a text, so that a text full of
its own pattern doesn't teach the model to expect it. Tasks hold the most frequent n-grams in memory; the
rest of a text's n-grams are looked up by a join. A document whose perplexity lies
far outside the usual range of its language, on either side, is rejected: too high
is noise, too low is mechanical repetition.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from accesslake.session import ensure_checkpoint_dir

ORDER = 4
# About as many of the most frequent n-grams, at most, are held in memory by each worker.
COMMON_GRAMS = 1_000_000

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# Width of the band: so many interquartile ranges beyond the quartiles of the
# language, where a range under MIN_SPREAD (nats per byte) counts as that.
BAND_RANGES = 3.0
MIN_SPREAD = 0.02

_SYMBOL_CHARACTERS = b"#*$%&|<>"
_WHITE = b" \t\n\v\f\r"
# Text counted before its n-grams are added up, so that a task holds little of it.
_CHUNK_BYTES = 8_000_000

STATISTICS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def gram_codes(text: bytes) -> np.ndarray:
    """The ORDER-grams of a text, one ending at each byte, as numbers in base 256. A to Z
    count in lower case and white space as one space; the text starts after spaces."""
    text = b" ".join(text.lower().split())
    padded = np.frombuffer(b" " * (ORDER - 1) + text, np.uint8).astype(np.int64)
    codes = np.zeros(len(text), np.int64)
    for i in range(ORDER):
        codes = codes << 8 | padded[i : i + len(text)]
    return codes


def word_statistics(text: bytes) -> tuple[int, int, int, int, int]:
    """(words, characters in words, symbols, lines equal to an earlier one, words
    inside a three-word window that occurs more than once)."""
    words = text.split()
    continuation_bytes = len(text) - len(text.decode())
    white = len(text) - len(text.translate(None, _WHITE))
    symbols = len(text) - len(text.translate(None, _SYMBOL_CHARACTERS))
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    windows = list(zip(words, words[1:], words[2:]))
    repeated: set[int] = set()
    if len(set(windows)) < len(windows):
        times = Counter(windows)
        for i, window in enumerate(windows):
            if times[window] > 1:
                repeated.update((i, i + 1, i + 2))
    return (len(words), len(text) - continuation_bytes - white, symbols,
            len(lines) - len(set(lines)), len(repeated))


def count_grams(docs: DataFrame) -> DataFrame:
    """(gram, number of texts that hold it): counted in chunks within each task, then summed."""

    def counted(codes: list[np.ndarray]) -> pa.RecordBatch:
        grams, n = np.unique(np.concatenate(codes), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(grams), pa.array(n)], ["gram", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            for text in batch.column(0).to_pylist():
                waiting.append(np.unique(gram_codes(text)))
                size += len(text)
                if size > _CHUNK_BYTES:
                    yield counted(waiting)
                    waiting, size = [], 0
        if waiting:
            yield counted(waiting)

    texts = docs.where(F.col("text").isNotNull()).select(F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def _discount(counted: DataFrame) -> Column:
    """Modified Kneser-Ney discount of a count n, by whether it is 1, 2 or more."""
    n1, n2, n3, n4 = (max(x, 1) for x in counted.agg(*(F.count_if(F.col("n") == i) for i in (1, 2, 3, 4))).first())
    y = n1 / (n1 + 2 * n2)
    one, two, more = (min(max(i - (i + 1) * y * after / times, 0.1), i - 0.1)
                      for i, times, after in ((1, n1, n2), (2, n2, n3), (3, n3, n4)))
    return F.when(F.col("n") == 1, one).when(F.col("n") == 2, two).otherwise(more)


def probabilities(counted: DataFrame, order: int = ORDER) -> DataFrame:
    """(gram, n, backoff, prob) for each row of (gram, n): the probability of an n-gram's last
    byte after the others, and the share that its context leaves to the next lower order.
    Lower orders count the different bytes seen before an n-gram."""
    counted = counted.checkpoint()
    context = Window.partitionBy(F.shiftright("gram", 8))
    total, discount = F.sum("n").over(context), _discount(counted)
    shares = counted.select("gram", "n", F.col("gram").bitwiseAND((1 << 8 * (order - 1)) - 1).alias("suffix"),
                            ((F.col("n") - discount) / total).alias("own"), (F.sum(discount).over(context) / total).alias("backoff"))
    if order == 1:
        return shares.select("gram", "n", "backoff", (F.col("own") + F.col("backoff") / 256).alias("prob"))
    shorter = counted.groupBy(F.col("gram").bitwiseAND((1 << 8 * (order - 1)) - 1).alias("gram")).agg(F.count(F.lit(1)).alias("n"))
    lower = probabilities(shorter, order - 1).select(F.col("gram").alias("suffix"), F.col("prob").alias("lower"))
    return shares.join(lower, "suffix").select(
        "gram", "n", "backoff", (F.col("own") + F.col("backoff") * F.col("lower")).alias("prob"))


def train(docs: DataFrame) -> DataFrame:
    """(gram, n, log_prob) for every n-gram of the texts."""
    return probabilities(count_grams(docs)).select("gram", "n", F.log("prob").alias("log_prob")).checkpoint()


def _common_grams(model: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent n-grams, sorted, and their log-probabilities: all from the lowest
    count on, by steps of a quarter of a doubling, that leaves no more than `most`."""
    step = F.floor(F.log2("n") * 4)
    held, least = 0, None
    for row in model.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect():
        held += row["count"]
        if held > most:
            break
        least = row["step"]
    common = model.where(step >= F.lit(least)).select("gram", "log_prob").toArrow().sort_by("gram")
    return common["gram"].to_numpy(), common["log_prob"].to_numpy()


def score(docs: DataFrame, model: DataFrame, common_grams: int = COMMON_GRAMS) -> DataFrame:
    """(doc_id, lang, word statistics, surprise) for every row of `docs`, whose texts the model
    was trained on. Surprise is the mean negative log-probability per byte; NULL for an empty text."""
    shared = docs.sparkSession.sparkContext.broadcast(_common_grams(model, common_grams))

    def look_up(text: bytes) -> tuple[int, float, np.ndarray]:
        grams, log_prob = shared.value
        codes = gram_codes(text)
        if not len(grams):
            return len(codes), 0.0, codes
        place = np.minimum(np.searchsorted(grams, codes), len(grams) - 1)
        found = grams[place] == codes
        return len(codes), float(log_prob[place[found]].sum()), codes[~found]

    @F.arrow_udf(f"struct<{STATISTICS.replace(' long', ':long')},n_grams:long,common:double,rare:array<long>>")
    def measure(texts: pa.Array) -> pa.Array:
        rows = [(*word_statistics(t), *look_up(t)) for t in (x or b"" for x in texts.to_pylist())]
        names = [*(c.split()[0] for c in STATISTICS.split(", ")), "n_grams", "common", "rare"]
        kinds = [pa.int64()] * 6 + [pa.float64(), pa.list_(pa.int64())]
        columns = zip(*rows) if rows else [[]] * len(names)
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    measured = (docs.select("doc_id", "lang", measure(F.col("text").cast("binary")).alias("m"))
                .select(F.monotonically_increasing_id().alias("row"), "doc_id", "lang", "m.*").checkpoint())
    rest = (measured.select("row", F.explode("rare").alias("gram")).join(model, "gram")
            .groupBy("row").agg(F.sum("log_prob").alias("rest")))
    # Rounded, so that copies of a text are equal in whatever order their n-grams were added up.
    surprise = F.round(-(F.col("common") + F.coalesce("rest", F.lit(0.0))) / F.nullif("n_grams", F.lit(0)), 9)
    return measured.join(rest, "row", "left").select(
        "doc_id", "lang", *(c.split()[0] for c in STATISTICS.split(", ")), surprise.alias("surprise"))


def language_bands(scored: DataFrame, ranges: float = BAND_RANGES, min_spread: float = MIN_SPREAD) -> DataFrame:
    """(band_lang, low, high): the surprise accepted in each language. Equal scores
    count once, so a text copied many times does not narrow its language's band."""
    quartiles = (
        scored.groupBy("lang", "surprise").agg(F.count(F.lit(1)).alias("copies"))
        .groupBy(F.col("lang").alias("band_lang"))
        .agg(F.percentile_approx("surprise", [0.25, 0.75], F.lit(2000)).alias("q"))
    )
    spread = F.greatest(F.col("q")[1] - F.col("q")[0], F.lit(min_spread)) * ranges
    return quartiles.select("band_lang", (F.col("q")[0] - spread).alias("low"), (F.col("q")[1] + spread).alias("high"))


def judge(docs: DataFrame) -> DataFrame:
    """Word statistics, perplexity and verdict for each row of (doc_id, text, lang).

    base_failed: fewer than MIN_WORDS words, or more than MAX_REPEATED_PERCENT of
    them inside repeated three-word windows. kept: the base rules pass and the
    perplexity lies within the band of the row's language.

    A NULL text counts as empty, and has no perplexity; NULL is a language of its
    own. Repeated rows each get their own equal result. Other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    scored = score(docs, train(docs)).withColumn("base_failed", failed).checkpoint()
    bands = language_bands(scored.where(~F.col("base_failed")))
    kept = ~F.col("base_failed") & F.coalesce(F.col("surprise").between(F.col("low"), F.col("high")), F.lit(False))
    return (
        scored.join(bands, scored["lang"].eqNullSafe(bands["band_lang"]), "left")
        .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                kept.alias("kept"), F.exp("surprise").alias("perplexity"))
    )
