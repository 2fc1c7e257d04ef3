"""Benchmark decontamination: find benchmark passages in documents, allowing edits.

By the q-gram lemma, a passage of m characters with at most k edits still shares
m - Q + 1 - k * Q of its q-grams with the item it came from, all on diagonals (place
in the text minus place in the item) at most k apart. Shared q-grams are counted in
overlapping diagonal bands; bands that reach the bound are verified by an alignment
confined to the band.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslake.session import ensure_checkpoint_dir

# Longer q-grams seldom occur by chance but allow for fewer edits: MAX_EDITS, edits per
# character, has to stay below 1 / Q.
Q = 8
MAX_EDITS = 0.1
# Shorter items (after folding) are phrases that clean texts contain by chance.
MIN_ITEM_CHARACTERS = 40
# Items of twice this length or more are also searched for in parts of this length, each
# half over the next, so a quote of one and a half parts is found wherever it starts.
PART_CHARACTERS = 100
# Benchmark text searched for in one pass; a larger benchmark takes more passes.
BLOCK_CHARACTERS = 5_000_000

_SPACED = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))
_SKETCH_BITS = 20
_SPREAD, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def fold(text: str) -> bytes:
    """Lower case, with ASCII punctuation and white space as single spaces."""
    return b" ".join(text.lower().encode().translate(_SPACED).split())


def q_grams(folded: bytes) -> np.ndarray:
    """A hash of the Q bytes from each place of a text, made of the eight bytes at its
    start and the eight at its end, each read as one integer."""
    eight = np.ndarray(max(len(folded) - 7, 0), "<u8", folded.ljust(8), strides=1)
    return eight[: max(len(folded) - Q + 1, 0)] * _MIX ^ eight[Q - 8 :]


def _sketch(grams: np.ndarray) -> np.ndarray:
    return (grams * _SPREAD) >> np.uint64(64 - _SKETCH_BITS)


@dataclass(frozen=True)
class BenchmarkIndex:
    """Places of every q-gram in the items, in arrays sorted by q-gram."""

    ids: list
    texts: list[bytes]
    budgets: np.ndarray
    bounds: np.ndarray
    sketch: np.ndarray
    grams: np.ndarray
    first: np.ndarray
    times: np.ndarray
    items: np.ndarray
    places: np.ndarray


def _with_parts(folded: bytes) -> list[bytes]:
    """A folded item, then its parts if it is long."""
    last = len(folded) - PART_CHARACTERS
    starts = [*range(0, last, PART_CHARACTERS // 2), last] if last >= PART_CHARACTERS else []
    return [folded, *(folded[a : a + PART_CHARACTERS] for a in starts)]


def build_index(items: list[tuple[int, str]], max_edits: float = MAX_EDITS) -> BenchmarkIndex | None:
    """Index (item_id, text) pairs; None when no item is long enough to search for."""
    folded = [(i, part) for i, text in items if len(f := fold(text or "")) >= MIN_ITEM_CHARACTERS for part in _with_parts(f)]
    if not folded:
        return None
    lengths = np.array([len(f) for _, f in folded])
    # No more edits than leave one shared q-gram.
    budgets = np.minimum((lengths * max_edits).astype(np.int64), (lengths - Q) // Q)
    grams = np.concatenate([q_grams(f) for _, f in folded])
    owner = np.repeat(np.arange(len(folded)), lengths - Q + 1)
    place = np.concatenate([np.arange(n - Q + 1) for n in lengths])
    order = np.argsort(grams, kind="stable")
    distinct, first, times = np.unique(grams[order], return_index=True, return_counts=True)
    sketch = np.zeros(1 << _SKETCH_BITS, bool)
    sketch[_sketch(distinct)] = True
    return BenchmarkIndex([i for i, _ in folded], [f for _, f in folded], budgets,
                          lengths - Q + 1 - budgets * Q, sketch, distinct, first, times, owner[order], place[order])


def banded_edits(item: bytes, text: bytes, diagonal: int, width: int) -> tuple[int, int]:
    """(edits, end): the fewest edits between the item and any stretch of the text
    whose alignment stays on `width` diagonals from `diagonal`, and its end."""
    exact = text.find(item, max(diagonal, 0), max(diagonal + width - 1 + len(item), 0))
    if exact >= 0:
        return 0, exact + len(item)
    far = len(item) + width
    padded = np.zeros(len(item) + width, np.int16)  # text from `diagonal` on; 0 outside it
    low, high = max(diagonal, 0), min(diagonal + len(padded), len(text))
    if low < high:
        padded[low - diagonal : high - diagonal] = np.frombuffer(text, np.uint8)[low:high]
    ramp = np.arange(width)
    # One more diagonal on the right that no alignment comes from.
    cost = np.full(width + 1, far)
    cost[:-1][(diagonal + ramp >= 0) & (diagonal + ramp <= len(text))] = 0
    for i, character in enumerate(item):
        here = np.minimum(cost[:-1] + (padded[i : i + width] != character), cost[1:] + 1)
        cost[:-1] = np.minimum.accumulate(here - ramp) + ramp
    best = int(cost[:-1].argmin())
    return int(cost[best]), diagonal + best + len(item)


def find_passages(text: str, index: BenchmarkIndex) -> list[tuple[int, int, int, int, int]]:
    """(item, edits, first word, last word, characters) of each item found in a text, whole
    or else by the part that took the fewest edits."""
    folded = fold(text)
    grams = q_grams(folded)
    at = np.flatnonzero(index.sketch[_sketch(grams)])
    slot = np.minimum(np.searchsorted(index.grams, grams[at]), len(index.grams) - 1)
    real = index.grams[slot] == grams[at]
    at, slot = at[real], slot[real]
    if len(at) < index.bounds.min():
        return []
    times = index.times[slot]
    nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    posting = np.repeat(index.first[slot], times) + nth
    item = index.items[posting]
    # An item that shares too few q-grams with the whole text has no band with enough.
    likely = (np.bincount(item, minlength=len(index.bounds)) >= index.bounds)[item]
    if not likely.any():
        return []
    posting, item, at = posting[likely], item[likely], np.repeat(at, times)[likely]
    band = (at - index.places[posting]) // (index.budgets[item] + 1)
    # Each band spans two steps, so diagonals one step apart always share a band. A place
    # of an item counts once in a band, however often its q-gram comes up there.
    longest = max(map(len, index.texts)) + 1
    span = len(folded) + 2 * longest
    key = (item * span + band + longest) * longest + index.places[posting]
    keys = np.sort(np.concatenate([key, key - longest]))
    keys, counts = np.unique(keys[np.diff(keys, prepend=keys[0] - 1) > 0] // longest, return_counts=True)
    item, band = np.divmod(keys, span)
    best: dict[int, tuple[int, int, int]] = {}
    reached = counts >= index.bounds[item]
    for i, j in zip(item[reached], band[reached] - longest):  # a whole item comes before its parts
        missing, known = -len(index.texts[i]), best.get(index.ids[i])
        if known and known[0] < missing:
            continue
        step = index.budgets[i] + 1
        edits, end = banded_edits(index.texts[i], folded, int(j * step), int(2 * step))
        if edits <= index.budgets[i]:
            best[index.ids[i]] = min((missing, edits, end), known or (0,))
    return [(i, edits, folded.count(b" ", 0, max(end + missing, 0)), folded.count(b" ", 0, end), -missing)
            for i, (missing, edits, end) in best.items()]


def _indexes(benchmark: DataFrame, max_edits: float, block_characters: int) -> Iterator[BenchmarkIndex]:
    """The benchmark (item_id, text) in blocks of about `block_characters`."""
    items = benchmark.where(F.col("text").isNotNull()).select(F.col("item_id").cast("long"), "text").distinct()
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-size // block_characters)
    for i in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == i)
        if index := build_index([tuple(row) for row in block.collect()], max_edits):
            yield index


def _passages_udf(docs: DataFrame, index: BenchmarkIndex):
    shared = docs.sparkSession.sparkContext.broadcast(index)
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("edits", pa.int32()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("characters", pa.int64())]))

    @F.arrow_udf("array<struct<item_id:long,edits:int,first_word:long,last_word:long,characters:long>>")
    def passages(texts: pa.Array) -> pa.Array:
        names = ("item_id", "edits", "first_word", "last_word", "characters")
        return pa.array([[dict(zip(names, p)) for p in find_passages(t.as_py() or "", shared.value)] for t in texts], kind)

    return passages


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, max_edits: float = MAX_EDITS,
                       block_characters: int = BLOCK_CHARACTERS) -> DataFrame:
    """(doc_id, item_id, edits, first_word, last_word, characters): each benchmark item
    found in a document, whole or in part, with at most `max_edits` edits per character.
    `characters` is the length of what was found.

    Words count from 0 in the folded text, and the first is exact to the edits made.
    An item found several times gives its best match. Items under MIN_ITEM_CHARACTERS are
    not searched for. NULL and empty texts have no
    matches; repeated rows each have theirs. Other columns are ignored.
    """
    found = docs.sparkSession.createDataFrame([], docs.select("doc_id").schema).selectExpr(
        "doc_id", "0L item_id", "0 edits", "0L first_word", "0L last_word", "0L characters")
    for index in _indexes(benchmark, max_edits, block_characters):
        passages = _passages_udf(docs, index)
        found = found.union(docs.select("doc_id", F.explode(passages("text")).alias("p")).select("doc_id", "p.*"))
    return found


def without_benchmark(docs: DataFrame, benchmark: DataFrame, max_edits: float = MAX_EDITS,
                      block_characters: int = BLOCK_CHARACTERS) -> DataFrame:
    """The rows of `docs` that hold no benchmark item or part of one, all columns unchanged.

    NULL and empty texts stay, and repeated rows stay or go together. Where the benchmark
    takes several blocks, the remaining rows are written between them, so that workers hold
    one block at a time."""
    for i, index in enumerate(_indexes(benchmark, max_edits, block_characters)):
        if i:
            ensure_checkpoint_dir(docs.sparkSession)
            docs = docs.checkpoint()
        docs = docs.where(F.size(_passages_udf(docs, index)(docs["text"])) == 0)
    return docs
