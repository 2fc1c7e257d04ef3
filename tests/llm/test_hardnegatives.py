"""Hard negatives against scoring every pair."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from accesslake.llm import hardnegatives

SCHEMA = "vec_id long, vector array<long>, label int, rank string"


def _expected(rows, positives, negatives):
    kept = {}
    for vec_id, vector, label, _ in rows:
        if None not in (vec_id, vector, label) and label < kept.get(vec_id, (9e9,))[0]:
            kept[vec_id] = (label, vector)
    out = set()
    for anchor, (label, vector) in kept.items():
        if anchor % 5:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, m) for i, (m, v) in kept.items() if i != anchor)
        for best, positive, _ in [s for s in scored if s[2] == label][:positives]:
            fit = [s for s in scored if s[2] != label and -50 * best <= -100 * s[0] <= -95 * best][:negatives]
            out.update((anchor, positive, rank, i, -best, -score) for rank, (score, i, _) in enumerate(fit, 1))
    return out


@pytest.mark.parametrize("kind", ["clusters", "copies", "large"])
def test_negatives_equal_all_pairs(spark, kind):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 8)) * 200
    vectors = (centres[rng.integers(0, 6, 300)] + rng.normal(size=(300, 8)) * 40).astype(int)
    if kind == "copies":
        vectors[:150] = vectors[0]
        vectors[150:160] = 0
    if kind == "large":
        vectors = vectors * 1_000_000
    rows = [(i, v.tolist(), int(rng.integers(0, 3)), "x") for i, v in enumerate(vectors)]
    rows += [rows[10], (10, [1, 2], 9, "x"), (None, [1], 1, "x"), (400, None, 1, "x"), (405, [5, 5], None, "x"), (410, [300, 7], 1, "x"), (415, [], 2, "x")]
    got = hardnegatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0, 4, 3, tree_rows=64).collect()
    assert len(got) == len(set(map(tuple, got)))
    assert set(map(tuple, got)) == _expected(rows, 4, 3)


def test_no_rows(spark):
    assert hardnegatives.hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0


def test_search_skips_nodes_outside_the_window():
    rng = np.random.default_rng(6)
    vectors = (np.repeat(rng.normal(size=(20, 6)), 50, axis=0) * 1000 + rng.normal(size=(1000, 6)) * 5).astype(np.int64)
    tree = hardnegatives.CoverTree.build(np.arange(1000), np.zeros(1000), vectors)
    assert sorted(tree.ids) == list(range(1000)) and len(tree.ids) == 1000
    longest = np.sqrt((tree.vectors.astype(float) ** 2).sum(axis=1)).max()
    seen = []
    search = hardnegatives.Search(tree, tree.vectors, longest, vectors[3])
    verify, search._verify = search._verify, lambda rows, *rest: (seen.append(len(tree.ids[rows])), verify(rows, *rest))
    products = vectors @ vectors[3]
    high = int(np.sort(products)[-200])
    found = search.best(np.ones(1000, bool), 5, high / 2, high)
    best = sorted((-p, i) for i, p in enumerate(products) if high / 2 <= p <= high)[:5]
    assert found == [(-p, i) for p, i in best] and sum(seen) < 300
