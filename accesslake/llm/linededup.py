"""Line de-duplication by overlapping windows of three lines, in built-in functions only.

Every window of three consecutive lines is hashed; where a window occurs again
anywhere in the corpus, all its occurrences but the first are removed, overlapping
ones as one stretch. Single lines that recur (a heading, a licence) stay, and so
does the first place of every line: a line only goes where an earlier one equals it.

A line ends at a newline, at the end of a phrase, and where the words say so by their first
letters or last digit. So a passage inside a longer line has windows too, and nearly always
the same ones wherever it stands: a few words put the lines of both places in step, with or
without punctuation. Only where no word ends a line does the number of words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accesslake.session import ensure_checkpoint_dir, scratch_path

WINDOW = 3
MIN_LINE_WORDS = 3
# Words before a line ends within a phrase.
MIN_PART_WORDS = 4
MAX_LINE_WORDS = 20

# About half of the first characters of words: digits, then Latin, Greek, Cyrillic, Hebrew,
# Arabic and Devanagari letters.
_HALF_ASCII = "0-4a-mA-M"
_HALF_OTHER = (r"\u03b1-\u03bc\u0391-\u039c\u0430-\u043e\u0410-\u041e"
               r"\u05d0-\u05db\u0627-\u0633\u0905-\u0928")
# What is in the other half, ASCII spelled out because Java tests such a class much faster.
_NOT_HALF = rf"(?:[\x00-\x08\x0e-\x1f!-/5-@N-`n-\x7f]|[^\x00-\x7f{_HALF_OTHER}])"
_BLANKS = r"[ \t\x0B\f\r]++"
# A word of the one half before one of the other begins a line.
_BEGINS = rf"[{_HALF_ASCII}{_HALF_OTHER}]\S*+{_BLANKS}{_NOT_HALF}"
# A mark ends a phrase right after a letter or digit only: where every word ends in "!!", that
# says nothing about phrases.
_IN_PHRASE = r"(?<![.,;:!?](?<=[\p{L}\p{N}].))"
# MIN_LINE_WORDS words, then further ones as long as no phrase ends, and from MIN_PART_WORDS on as
# long as no word ends the line.
_WORDS = (rf"\S++(?:{_BLANKS}\S++){{0,{MIN_LINE_WORDS - 1}}}+"
          rf"(?:{_IN_PHRASE}{_BLANKS}\S++){{0,{MIN_PART_WORDS - MIN_LINE_WORDS}}}+"
          rf"(?:{_IN_PHRASE}(?<![05]){_BLANKS}(?!{_BEGINS})\S++){{0,{MAX_LINE_WORDS - MIN_PART_WORDS}}}+")
# A line with the white space after it; white space before the first word belongs to the first
# line, so the lines of a text joined together are the text. The group is the line without both.
_LINE = rf"\s*+({_WORDS})\s*+"


def lines_of(text: Column) -> Column:
    """The lines of a text, each with its trailing white space."""
    return F.regexp_extract_all(text, F.lit(_LINE), F.lit(0))


def _windows(docs: DataFrame) -> DataFrame:
    """(w1, w2, doc_id, version, line): each window's hash in parts of 64 and 16 bits, and
    where it starts; version is a hash of the text.

    Only the outer explode splits each text once: conditions on the array, also those that
    Spark adds to a plain explode, would be moved below it and split every text again.
    """
    hashes = F.transform(F.regexp_extract_all("text", F.lit(_LINE), F.lit(1)), lambda line: F.xxhash64(line))
    hashed = docs.select("doc_id", F.hash("text").alias("version"), hashes.alias("h"))
    starts = hashed.select("doc_id", "version", "h", F.posexplode_outer("h").alias("line", "_")).where(
        F.col("line") <= F.size("h") - WINDOW)
    window = [F.get("h", F.col("line") + k) for k in range(WINDOW)]
    return starts.select(F.xxhash64(*window).alias("w1"), F.shiftright(F.hash(*window), 16).cast("short").alias("w2"),
                         "doc_id", "version", "line")


def _without(lines: Column, starts: Column) -> Column:
    """The lines outside the windows that begin at `starts` (ascending), joined."""
    kept_from = F.concat(F.array(F.lit(0)), F.transform(starts, lambda s: s + WINDOW))
    kept_to = F.concat(starts, F.array(F.size(lines)))
    kept = F.zip_with(kept_from, kept_to, lambda a, b: F.slice(lines, a + 1, F.greatest(b - a, F.lit(0))))
    return F.array_join(F.flatten(kept), "")


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """`docs` with repeated stretches cut from `text`; all rows and columns stay.

    The first occurrence is the one with the smallest doc_id, then the smallest hash
    of the text, then the earliest in the text. Whole rows that are repeated are the
    same occurrence and end up equal. NULL, empty and shorter texts are unchanged; a
    text that is repeated throughout becomes empty. The table of repeated windows
    stays in the shared scratch folder, since the result is computed from it.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    windows = _windows(docs)
    # Most windows occur once, and half of the hash is enough to leave nearly all of those
    # out. Written tables between the joins let Spark split windows that are very frequent.
    counted = windows.groupBy("w1").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("w1").checkpoint()
    path = scratch_path(docs.sparkSession, "windows")
    windows.join(counted, "w1").write.parquet(path, compression="zstd")
    repeated = docs.sparkSession.read.parquet(path).select(
        "w1", "w2", F.struct("doc_id", "version", "line").alias("place"))
    firsts = repeated.groupBy("w1", "w2").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n")).where(
        "n > 1").drop("n").checkpoint()
    cuts = (repeated.join(firsts, ["w1", "w2"]).where(F.col("place") != F.col("first"))
            .groupBy(F.col("place.doc_id").alias("cut_id"), F.col("place.version").alias("cut_version"))
            .agg(F.sort_array(F.collect_set("place.line")).alias("starts")))
    rows = docs.select(F.struct("*").alias("row"), F.hash("text").alias("version"))
    same = F.col("row.doc_id").eqNullSafe(F.col("cut_id")) & (F.col("version") == F.col("cut_version"))
    joined = rows.join(cuts, same, "left").select("row", "starts", F.when(
        F.col("starts").isNotNull(), lines_of(F.col("row.text"))).alias("lines"))
    text = F.when(F.col("starts").isNull(), F.col("row.text")).otherwise(_without(F.col("lines"), F.col("starts")))
    return joined.select(*[text.alias(c) if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns])
