"""Near-duplicate documents by SimHash, candidates found by the pigeonring principle.

A fingerprint is cut into 2 * distance + 1 segments arranged in a ring. If two
fingerprints differ in at most `distance` bits, some segment starts a chain whose
every prefix of l segments differs in at most l * distance / segments bits. That is
less than one bit for the first two segments, so fingerprints that share no such pair
of segments with another are left out. The others meet on the chain of all segments but
the last: one side lists every difference that the budgets allow. Such a key leaves only
one segment open, so it is never shared by more fingerprints than that segment has values.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accesslake.llm.components import connected_components
from accesslake.session import ensure_checkpoint_dir

SHINGLE_WORDS = 3
DISTANCE = 2

_SEED = 42
_PLACES = np.arange(8) * 256
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """64 bits, each set if over half the shingle hashes have it; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    if len(words) <= shingle_words:
        hashes = [xxhash.xxh64_intdigest(line, _SEED)]
    else:
        starts = list(accumulate(map(len, words), lambda at, size: at + size + 1, initial=0))
        digest = xxhash.xxh64_intdigest
        hashes = [digest(line[a : b - 1], _SEED) for a, b in zip(starts, starts[shingle_words:])]
    # How often each byte value comes up at each of the eight places, then its bits.
    octets = np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8) + _PLACES
    votes = np.bincount(octets.ravel(), minlength=8 * 256).reshape(8, 256) @ _BITS
    return int(np.packbits(votes.ravel() * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint_of(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Fingerprints of a text column as signed longs; NULL counts as empty."""

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py() or b"", shingle_words) for t in texts], pa.int64())

    return fingerprints(text.cast("binary"))


def _segments(distance: int) -> list[tuple[int, int]]:
    """(first bit, width) of each segment of the ring."""
    n = 2 * distance + 1
    edges = [64 * i // n for i in range(n + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _mask(segments: list[tuple[int, int]]) -> Column:
    return F.lit(_signed(sum(((1 << width) - 1) << first for first, width in segments)))


def _allowed_differences(chain: list[tuple[int, int]], distance: int) -> list[int]:
    """Every bit pattern in which two fingerprints may differ along `chain`, each of its
    prefixes within its share of the distance."""
    segments = 2 * distance + 1
    patterns = [0]
    for length, (first, width) in enumerate(chain, 1):
        budget = length * distance // segments
        flips = [0]
        for bit in range(first, first + width):
            flips += [f | 1 << bit for f in flips if f.bit_count() < budget]
        patterns = [p | f for p in patterns for f in flips if p.bit_count() + f.bit_count() <= budget]
    return patterns


def near_links(fingerprints: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Edges (a, b), a < b, between all pairs of the different fingerprints (column fp)
    at most `distance` bits apart; a pair can come up more than once."""
    ring = _segments(distance)
    n = len(ring)
    if distance == 0:
        return fingerprints.select(F.col("fp").alias("a"), F.col("fp").alias("b")).where("a <> b")

    def keys(length: int) -> list[Column]:
        return [F.col("fp").bitwiseAND(_mask([ring[(i + j) % n] for j in range(length)])) for i in range(n)]

    starts = fingerprints.select("fp", F.posexplode(F.array(*keys(2))).alias("start", "pair"))
    shared = starts.groupBy("start", "pair").agg(F.count(F.lit(1)).alias("size")).where("size > 1").drop("size")
    chained = starts.join(shared, ["start", "pair"]).select(
        "fp", "start", F.get(F.array(*keys(n - 1)), F.col("start")).alias("chain")).checkpoint()

    differences = F.array(*[
        F.array(*[F.lit(_signed(p)) for p in _allowed_differences([ring[(i + j) % n] for j in range(n - 1)], distance)])
        for i in range(n)])
    listed = chained.select(F.col("fp").alias("a"), "start", "chain", F.explode(F.get(differences, F.col("start"))).alias("differ"))
    probes = listed.select("a", "start", F.col("chain").bitwiseXOR(F.col("differ")).alias("chain"))
    return probes.join(chained.withColumnRenamed("fp", "b"), ["start", "chain"]).where(
        (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)).select("a", "b")


def _grouped(docs: DataFrame, shingle_words: int, distance: int) -> DataFrame:
    """(doc_id, version, fp, component, component_id) for each row of `docs`: version is
    the text's hash, component the smallest fingerprint of the group."""
    ensure_checkpoint_dir(docs.sparkSession)
    prints = docs.select("doc_id", F.xxhash64("text").alias("version"),
                         fingerprint_of(F.col("text"), shingle_words).alias("fp")).checkpoint()
    nodes = prints.groupBy("fp").agg(F.min("doc_id").alias("least_id")).checkpoint()
    groups = connected_components(near_links(nodes.select("fp"), distance))
    grouped = nodes.join(groups, nodes["fp"] == groups["node"], "left").select(
        nodes["fp"].alias("node"), "least_id", F.coalesce("component", "fp").alias("component"))
    ids = grouped.groupBy("component").agg(F.min("least_id").alias("component_id"))
    classes = grouped.join(ids, "component").select("node", "component", "component_id").checkpoint()
    return prints.join(classes, prints["fp"] == classes["node"]).drop("node")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = DISTANCE) -> DataFrame:
    """(doc_id, fp, component_id) for each row of (doc_id, text): component_id is the
    smallest doc_id reachable through fingerprints `distance` bits apart or fewer.

    Rows with the same fingerprint are one node of the graph, so copies cost nothing
    more. Texts without words all have fingerprint 0. A group whose ids are all NULL
    has a NULL component_id. Other columns are ignored.
    """
    return _grouped(docs, shingle_words, distance).select("doc_id", "fp", "component_id")


def one_of_each_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = DISTANCE) -> DataFrame:
    """The rows of `docs` without near-duplicates, all columns unchanged: of each group,
    one row with the smallest doc_id stays (NULL ids only if there are no others)."""
    def key(doc_id: str) -> Column:
        return F.coalesce(F.col(doc_id).cast("long"), F.lit(-1)).alias("k")

    first = F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "version")).alias("first")
    kept = _grouped(docs, shingle_words, distance).groupBy("component").agg(first).select(
        key("first.doc_id"), F.col("first.version").alias("v"))
    rows = docs.select(F.struct("*").alias("row"), key("doc_id"), F.xxhash64("text").alias("v"))
    # Repeated rows share a key, which the join has already brought together.
    return rows.join(kept, ["k", "v"], "left_semi").dropDuplicates(["k", "v"]).select("row.*")
