"""Hard negatives: rows of other labels that score nearly as high as an anchor's positives.

Rows are dealt into blocks of bounded size, and each block becomes a cover tree: the
rows below a node lie within the node's covering radius, which halves from level to
level. One more coordinate gives all rows of a block the same length, so that the inner
product with an anchor depends on the angle only, and centre and radius bound the
products of a whole node. Anchors are searched for in every tree, best bound first;
nodes outside the wanted window of scores are skipped, and what is left is scored exactly.
"""

from __future__ import annotations

import heapq
import io
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from accesslake.session import ensure_checkpoint_dir, scratch_path

TREE_ROWS = 2048
ANCHOR_ROWS = 4096
POSITIVES = 5
NEGATIVES = 3
# Share of the positive's score that a negative's has to reach and must not exceed.
LOW_PERCENT, HIGH_PERCENT = 50, 95

_LEAF_ROWS = 8
# Bounds are widened by this share of the largest product, more than rounding can take.
_SLACK = 1e-6


def _angles(vectors: np.ndarray, centre: int) -> np.ndarray:
    """Angles between unit vectors and one of them."""
    return np.arccos(np.clip(vectors @ vectors[centre], -1.0, 1.0))


@dataclass(frozen=True)
class CoverTree:
    """Rows in the order of the tree, so that each node holds rows[first:last]. A node's
    children are nodes[child:child_end], one of them with the node's own centre."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    centre: np.ndarray
    radius: np.ndarray
    first: np.ndarray
    last: np.ndarray
    child: np.ndarray
    child_end: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> CoverTree:
        lengths = np.sqrt((vectors.astype(float) ** 2).sum(axis=1))
        longest = lengths.max(initial=0.0) or 1.0
        missing = np.sqrt(np.maximum(longest**2 - lengths**2, 0.0))
        unit = np.column_stack([vectors, missing]) / longest
        order = np.arange(len(ids))
        nodes = [(0, 0.0, 0, len(ids), 0, 0)]
        at = 0
        while at < len(nodes):
            centre, _, first, last, *_ = nodes[at]
            rows = order[first:last].copy()
            away = _angles(unit[rows], int(np.flatnonzero(rows == centre)[0]))
            radius, child = float(away.max()), len(nodes)
            if len(rows) > _LEAF_ROWS and radius > _SLACK:
                start, chosen = first, centre
                while True:
                    near = away <= radius / 2
                    order[start : start + near.sum()] = rows[near]
                    nodes.append((chosen, 0.0, start, start + int(near.sum()), 0, 0))
                    start, rows = start + int(near.sum()), rows[~near]
                    if not len(rows):
                        break
                    chosen, away = rows[0], _angles(unit[rows], 0)
            nodes[at] = (centre, radius, first, last, child, len(nodes))
            at += 1
        centre, radius, first, last, child, child_end = map(np.array, zip(*nodes))
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        return cls(ids[order], labels[order], vectors[order], place[centre], radius, first, last, child, child_end)

    def to_bytes(self) -> bytes:
        stream = io.BytesIO()
        np.savez(stream, **vars(self))
        return stream.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> CoverTree:
        with np.load(io.BytesIO(data)) as arrays:
            return cls(**arrays)


class Search:
    """Looks for rows by their inner product with one anchor."""

    def __init__(self, tree: CoverTree, vectors: np.ndarray, longest: float, anchor: np.ndarray):
        self.tree, self.vectors, self.anchor = tree, vectors, anchor
        self.most = longest * float(np.sqrt((anchor.astype(float) ** 2).sum()))

    def best(self, allowed: np.ndarray, k: int, low: float = -np.inf, high: float = np.inf) -> list[tuple[int, int]]:
        """(score, id) of the k `allowed` rows with the highest scores between low and
        high, equal scores by id."""
        tree, found = self.tree, []
        waiting = [(-np.inf, 0)]
        while waiting:
            bound, node = heapq.heappop(waiting)
            if len(found) == k and -bound < found[-1][0]:
                break
            a, b = tree.child[node], tree.child_end[node]
            if a == b:
                self._verify(slice(tree.first[node], tree.last[node]), allowed, k, low, high, found)
                continue
            centre, radius = tree.centre[a:b], tree.radius[a:b]
            single = tree.last[a:b] - tree.first[a:b] == 1
            if single.any():
                self._verify(centre[single], allowed, k, low, high, found)
            products = self.vectors[centre[~single]] @ self.anchor
            angle = np.arccos(np.clip(products / max(self.most, 1.0), -1.0, 1.0))
            slack = _SLACK * self.most
            upper = self.most * np.cos(np.maximum(angle - radius[~single], 0.0)) + slack
            lower = self.most * np.cos(np.minimum(angle + radius[~single], np.pi)) - slack
            least = max(low, found[-1][0]) if len(found) == k else low
            for i in np.flatnonzero((upper >= least) & (lower <= high)):
                heapq.heappush(waiting, (-min(float(upper[i]), high), int(np.flatnonzero(~single)[i] + a)))
        return found

    def _verify(self, rows: slice | np.ndarray, allowed: np.ndarray, k: int, low: float, high: float, found: list[tuple[int, int]]) -> None:
        scores = self.vectors[rows] @ self.anchor
        least = max(low, found[-1][0]) if len(found) == k else low
        good = np.flatnonzero(allowed[rows] & (scores >= least) & (scores <= high))
        if len(good):
            ids, scores = self.tree.ids[rows][good], scores[good]
            for i in np.lexsort((ids, -scores))[:k]:
                found.append((int(scores[i]), int(ids[i])))
            found.sort(key=lambda one: (-one[0], one[1]))
            del found[k:]


def _matrix(vectors: pa.ChunkedArray | pa.Array, width: int = 0) -> np.ndarray:
    """Vectors as rows, shorter ones filled up with zeros."""
    rows = vectors.to_pylist()
    matrix = np.zeros((len(rows), max([width, *map(len, rows)])), np.int64)
    for row, vector in zip(matrix, rows):
        row[: len(vector)] = vector
    return matrix


def _build(block: pa.Table) -> pa.Table:
    rows = block.sort_by([("vec_id", "ascending"), ("label", "ascending")])
    ids, first = np.unique(rows["vec_id"].to_numpy(), return_index=True)
    tree = CoverTree.build(ids, rows["label"].to_numpy()[first], _matrix(rows["vector"])[first])
    return pa.table({"tree": [block["tree"][0].as_py()], "data": [tree.to_bytes()]})


def _searches(anchors: pa.Table, trees: pa.Table):
    """(anchor's row, search, same label, other rows) for each anchor in a tree."""
    tree = CoverTree.from_bytes(trees["data"][0].as_py())
    vectors = _matrix(anchors["vector"], tree.vectors.shape[1])
    known = np.zeros((len(tree.ids), vectors.shape[1]), np.int64)
    known[:, : tree.vectors.shape[1]] = tree.vectors
    longest = float(np.sqrt((known.astype(float) ** 2).sum(axis=1)).max())
    # Doubles are exact up to 2^53, and multiply much faster than integers.
    if longest * np.sqrt((vectors.astype(float) ** 2).sum(axis=1)).max() < 2**53:
        known, vectors = known.astype(float), vectors.astype(float)
    rows = anchors.select([c for c in anchors.column_names if c != "vector"]).to_pylist()
    for row, vector in zip(rows, vectors):
        yield row, Search(tree, known, longest, vector), tree.labels == row["label"], tree.ids != row["vec_id"]


def _numbers(n: int) -> Column:
    """A row for each number from 0 to n - 1."""
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))


def _every_tree(anchors: DataFrame, trees: DataFrame, blocks: int, find, schema: str) -> DataFrame:
    """`find` applied to each block of anchors with each tree."""
    parts = -(-anchors.count() // ANCHOR_ROWS) or 1
    left = anchors.select("*", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).alias("part"),
                          _numbers(blocks).alias("tree"))
    right = trees.select("*", _numbers(parts).alias("part"))

    def search(anchors: pa.Table, trees: pa.Table) -> pa.Table:
        found = find(anchors, trees) if len(anchors) and len(trees) else []
        return pa.table([pa.array(c, pa.int64()) for c in zip(*found)] or [pa.array([], pa.int64())] * len(names), names)

    names = [c.split()[0] for c in schema.split(", ")]
    return left.groupBy("part", "tree").cogroup(right.groupBy("part", "tree")).applyInArrow(search, schema)


def _first(rows: DataFrame, keys: list[str], score: str, row_id: str, n: int) -> DataFrame:
    best = Window.partitionBy(*keys).orderBy(F.desc(score), F.asc(row_id))
    return rows.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   low_percent: int = LOW_PERCENT, high_percent: int = HIGH_PERCENT, tree_rows: int = TREE_ROWS) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    `rows` are (vec_id long, vector array<long>, label), and a row's score is its inner
    product with the anchor. An anchor's positives are its `positives` best other rows of
    the same label. For each, the `negatives` best rows of other labels follow whose score
    is between `low_percent` and `high_percent` percent of the positive's. Equal scores go
    by vec_id.

    Rows with a NULL id, vector or label take no part. Of rows with the same id the one
    with the smallest label counts. Shorter vectors are filled up with zeros. Other
    columns are ignored.
    """
    spark = rows.sparkSession
    ensure_checkpoint_dir(spark)
    rows = rows.withColumn("is_anchor", is_anchor).select("vec_id", F.col("label").cast("long").alias("label"), "vector", "is_anchor").where(
        "vec_id is not null and label is not null and vector is not null")
    blocks = -(-rows.count() // tree_rows) or 1
    path = scratch_path(spark, "trees")
    (rows.select("vec_id", "label", "vector", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("tree"))
     .groupBy("tree").applyInArrow(_build, "tree long, data binary").write.parquet(path))
    trees = spark.read.parquet(path)
    anchors = rows.where("is_anchor").groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("r")).select(
        "vec_id", "r.*").checkpoint()

    def find_positives(anchors: pa.Table, trees: pa.Table) -> list[tuple]:
        return [(row["vec_id"], one, score) for row, search, same, other in _searches(anchors, trees)
                for score, one in search.best(same & other, positives)]

    near = _every_tree(anchors, trees, blocks, find_positives, "anchor_id long, positive_id long, positive_score long")
    chosen = _first(near, ["anchor_id"], "positive_score", "positive_id", positives).drop("rank").checkpoint()

    def find_negatives(anchors: pa.Table, trees: pa.Table) -> list[tuple]:
        return [(row["vec_id"], positive, score, one, product)
                for row, search, same, _ in _searches(anchors, trees)
                for score in sorted(set(p["positive_score"] for p in row["positives"]))
                for found in [search.best(~same, negatives, -(-low_percent * score // 100), high_percent * score // 100)]
                for positive in [p["positive_id"] for p in row["positives"] if p["positive_score"] == score]
                for product, one in found]

    windows = chosen.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    far = _every_tree(anchors.join(windows, "vec_id"), trees, blocks, find_negatives,
                      "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return _first(far, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
