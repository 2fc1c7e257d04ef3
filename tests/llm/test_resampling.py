"""Importance resampling against the same formulas applied row by row."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from accesslake.llm import resampling


def _features(text, longest_run):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + n]) for n in range(1, longest_run + 1) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % 50 for r in runs]


def _expected(docs, target, longest_run, percent, min_words):
    s, t = Counter(), Counter()
    for _, text in docs:
        s.update(_features(text, longest_run)[1])
    for text in target:
        t.update(_features(text, longest_run)[1])
    gains = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 50) / ((s[b] + 1) * (t.total() + 50)))) for b in range(50)]
    rows = []
    for doc_id, text in docs:
        words, buckets = _features(text, longest_run)
        h = int(hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gains[b] for b in buckets)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append((doc_id, len(buckets), weight, score, words >= min_words))
    able = sorted((r for r in rows if r[4]), key=lambda r: (-r[3], r[0] is not None, r[0]))
    drawn = able[: percent * len(able) // 100]
    ranks = Counter((*r[:4], i) for i, r in enumerate(drawn, 1))
    return ranks + Counter((*r[:4], None) for r in (Counter(rows) - Counter(drawn)).elements())


@pytest.mark.parametrize("longest_run", [1, 3])
def test_draw_equals_brute_force(spark, odd_docs, longest_run):
    rng = random.Random(3)
    words = ["Alpha", "beta", "GAMMA", "délta", "É", "x9", "the", "of", "_", "-", "a.b", "\x00"]
    docs = [(r["doc_id"], r["text"]) for r in odd_docs.collect()]
    docs += [(i, " ".join(rng.choices(words, k=rng.randint(0, 30)))) for i in range(100, 500)] + [(600, "same words " * 9)] * 40
    target = ["beta délta beta", None, "", "x9 a.b"]
    got = resampling.resample(
        spark.createDataFrame(docs, "doc_id long, text string").repartition(5), spark.createDataFrame([(t,) for t in target], "text string"),
        percent=30, min_words=10, seed=7, buckets=50, longest_run=longest_run)
    assert Counter(map(tuple, got.collect())) == _expected(docs, target, longest_run, 30, 10)


def test_nothing_to_draw(spark, odd_docs, no_docs):
    assert resampling.resample(no_docs, odd_docs).count() == 0
    few = resampling.resample(odd_docs.where("doc_id = 3"), no_docs).collect()
    assert [tuple(r)[:3] + (r["rank"],) for r in few] == [(3, 0, 0, None)]


def test_any_kth_row_is_found(spark):
    rows = spark.range(200).selectExpr("id % 7 as a", "if(id % 5 = 0, null, id) as b", "id as c")
    ordered = sorted((tuple(r) for r in rows.collect()), key=lambda r: [(x is not None, x) for x in r])
    for k in (1, 2, 57, 199, 200):
        assert tuple(resampling.kth_row(rows, ["a", "b", "c"], k, pivots=3)) == ordered[k - 1]
    assert resampling.kth_row(rows, ["a", "b", "c"], 201) is None
