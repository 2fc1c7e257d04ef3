"""Best-fit packing of token sequences by exact complements.

Only lengths matter for where a piece goes, and there are at most `capacity` of them,
so the plan is made from the number of pieces of each length: lengths whose gap to the
capacity is exactly one, two or three other lengths are combined as often as they
last, and the rest is placed best-fit. Spark counts the pieces, ranks them by length
and looks each up in the plan; the plan's size doesn't depend on the number of pieces.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslake.llm.tokens import encoder, tokenizer_file
from accesslake.session import ensure_checkpoint_dir

CAPACITY = 2048


def exact_complement(left: np.ndarray, gap: int) -> tuple[int, ...] | None:
    """One, two or three lengths still left that add up to `gap`, fewest and longest
    first. left[n]: pieces of length n still left."""
    if left[gap]:
        return (gap,)
    there = np.flatnonzero(left[: gap + 1])[::-1]

    def pair(total: int) -> tuple[int, int] | None:
        longer = there[(there < total) & (2 * there >= total)]
        fits = longer[(left[longer] > 0) & (left[total - longer] > 0) & ((2 * longer != total) | (left[longer] > 1))]
        return (int(fits[0]), total - int(fits[0])) if len(fits) else None

    if found := pair(gap):
        return found
    for longest in there[(there < gap - 1) & (3 * there >= gap)]:
        left[longest] -= 1
        found = pair(gap - int(longest))
        left[longest] += 1
        if found:
            return (int(longest), *found)
    return None


def plan_sequences(counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """(lengths in a sequence, number of such sequences) that use up all pieces.

    counts[n]: pieces of length n; the last index is the capacity."""
    capacity, left = len(counts) - 1, counts.copy()
    left[0] = 0
    plan: list[tuple[tuple[int, ...], int]] = []

    def take(lengths: tuple[int, ...]) -> int:
        """As many sequences of these lengths as the pieces left allow."""
        kinds, times = np.unique(lengths, return_counts=True)
        number = int((left[kinds] // times).min())
        left[kinds] -= number * times
        return number

    if left[capacity]:
        plan.append(((capacity,), take((capacity,))))
    for longest in range(capacity - 1, 0, -1):
        while left[longest]:
            left[longest] -= 1
            rest = exact_complement(left, capacity - longest)
            left[longest] += 1
            if rest is None:
                break
            plan.append(((longest, *rest), take((longest, *rest))))

    # Best fit for the rest, longest first; open[gap] lists sequences with that gap.
    open_: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    for length in range(capacity - 1, 0, -1):
        while left[length]:
            fitting = [gap for gap in open_ if gap >= length]
            if not fitting:
                each = capacity // length
                number, over = divmod(int(left[length]), each)
                for lengths, times in (((length,) * each, number), ((length,) * over, min(over, 1))):
                    if times:
                        open_.setdefault(capacity - sum(lengths), []).append((lengths, times))
                left[length] = 0
                break
            gap = min(fitting)
            lengths, number = open_[gap].pop()
            used = min(number, int(left[length]))
            if number > used:
                open_[gap].append((lengths, number - used))
            if not open_[gap]:
                del open_[gap]
            open_.setdefault(gap - length, []).append(((*lengths, length), used))
            left[length] -= used
    return plan + [one for same in open_.values() for one in same]


@dataclass(frozen=True)
class Slots:
    """For pieces in order of length: from which rank on which slot of the plan holds."""

    first_rank: np.ndarray
    first_sequence: np.ndarray
    offset: np.ndarray

    def find(self, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(sequence id, offset in it) of each rank."""
        at = np.searchsorted(self.first_rank, ranks, "right") - 1
        return self.first_sequence[at] + ranks - self.first_rank[at], self.offset[at]


def lay_out(counts: np.ndarray, plan: list[tuple[tuple[int, ...], int]]) -> Slots:
    """Deal the ranks of each length out to the slots that the plan has for it."""
    next_rank = np.cumsum(counts) - counts
    rows, sequence = [], 0
    for lengths, number in plan:
        offset = 0
        for length in lengths:
            rows.append((int(next_rank[length]), sequence, offset))
            next_rank[length] += number
            offset += length
        sequence += number
    ranks, sequences, offsets = np.array(sorted(rows) or [(0, 0, 0)], np.int64).T
    return Slots(ranks, sequences, offsets)


def token_pieces(docs: DataFrame, end_id: int, capacity: int = CAPACITY, tokenizer: str | None = None) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32): each document's ids, ended by
    `end_id`, cut only where they are longer than `capacity`."""
    path = tokenizer or tokenizer_file()
    kind = pa.struct([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())])

    @F.arrow_udf("array<struct<piece:int,start:long,length:long,ids_crc32:long>>")
    def cut(texts: pa.Array) -> pa.Array:
        rows, ends = [], [0]
        for ids in encoder(path).documents(texts):
            one = np.append(ids, np.uint32(end_id))
            for piece, start in enumerate(range(0, len(one), capacity)):
                part = one[start : start + capacity]
                rows.append((piece, start, len(part), zlib.crc32(part.astype("<u4").tobytes())))
            ends.append(len(rows))
        columns = [pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [()] * 4, kind)]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(columns, [f.name for f in kind]))

    return docs.select("doc_id", F.explode(cut("text")).alias("p")).select("doc_id", "p.*")


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """`pieces` with sequence_id and offset (longs): where each piece goes. Pieces have
    a `length` of 1 to `capacity`; sequences are filled without gaps from 0.

    Rows are ranked by length over all partitions. The ranked rows are checkpointed, so
    that a lost executor can't deal one slot out twice. Only the counts by partition and
    by length reach the driver.
    """
    ensure_checkpoint_dir(pieces.sparkSession)
    order = ["length", "doc_id", "piece"]
    ordered = (
        pieces.repartitionByRange(*order).sortWithinPartitions(*order)
        .select(F.struct("*").alias("row"), F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at"))
        .checkpoint()
    )
    tallies = ordered.groupBy("part", F.col("row.length").alias("length")).agg(F.count(F.lit(1)).alias("n"), F.min("at").alias("first"))
    parts = tallies.groupBy("part").agg(F.sum("n").alias("n"), F.min("first").alias("first")).orderBy("part").collect()
    counts = np.zeros(capacity + 1, np.int64)
    for row in tallies.groupBy("length").agg(F.sum("n").alias("n")).collect():
        counts[row["length"]] = row["n"]
    before = np.cumsum([0, *(row["n"] for row in parts)])
    shift = {row["part"]: int(n) - row["first"] for row, n in zip(parts, before)}
    slots = lay_out(counts, plan_sequences(counts))
    shared = pieces.sparkSession.sparkContext.broadcast((shift, slots))

    @F.arrow_udf("struct<sequence_id:long,offset:long>")
    def place(part: pa.Array, at: pa.Array) -> pa.Array:
        shift, slots = shared.value
        ranks = at.to_numpy() + np.array([shift[p] for p in part.to_numpy()], np.int64)
        return pa.StructArray.from_arrays([pa.array(c) for c in slots.find(ranks)], ["sequence_id", "offset"])

    return ordered.select("row.*", place("part", "at").alias("slot")).select(*pieces.columns, "slot.*")


def pack_documents(docs: DataFrame, end_id: int, capacity: int = CAPACITY, tokenizer: str | None = None) -> DataFrame:
    """Pack all of (doc_id, text) into as few sequences of `capacity` tokens as the
    plan finds; see token_pieces and pack_pieces for the columns.

    NULL and empty texts are one piece with only the end id. Repeated rows are packed
    each on their own. Other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    # Ranking reads its input twice, so the texts are encoded before it.
    return pack_pieces(token_pieces(docs, end_id, capacity, tokenizer).checkpoint(), capacity)
