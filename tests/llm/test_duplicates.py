"""SimHash groups, repeated lines and benchmark passages against brute force."""

import random

import numpy as np
import pytest

from accesslake.llm import decontamination, linededup, simhash
from accesslake.llm.components import connected_components


def groups_of(edges, nodes):
    least = {n: n for n in nodes}
    while True:
        before = dict(least)
        for a, b in edges:
            least[a] = least[b] = min(least[a], least[b])
        if least == before:
            return least


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7000), (-5, 3)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r["node"]: r["component"] for r in found} == groups_of(edges, {n for e in edges for n in e})
    assert len(found) == len({r["node"] for r in found})


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_links_are_all_near_pairs(spark, distance):
    rng = random.Random(distance)
    crowded = rng.getrandbits(64)
    values = {crowded} | {crowded ^ 1 << i ^ 1 << j for i in range(64) for j in range(0, 64, 9)}
    for _ in range(30):
        value = rng.getrandbits(64)
        for _ in range(8):
            values.add(value)
            for bit in rng.sample(range(64), rng.randint(1, 4)):
                value ^= 1 << bit
    prints = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    near = {(a, b) for i, b in enumerate(prints) for a in prints[:i] if ((a ^ b) & (2**64 - 1)).bit_count() <= distance}
    links = simhash.near_links(spark.createDataFrame([(p,) for p in prints], "fp long"), distance).collect()
    assert {tuple(link) for link in links} == near


def test_one_row_of_each_group_stays(spark, odd_docs, no_docs):
    kept = simhash.one_of_each_group(odd_docs)
    assert kept.columns == odd_docs.columns
    # The shared text keeps id 1, its other text stays too; texts without words are one group.
    assert sorted((r["doc_id"], (r["text"] or "")[:5]) for r in kept.collect()) == [
        (1, "The f"), (1, "anoth"), (2, ""), (5, "word "), (6, "ééééé")]
    assert simhash.near_duplicates(odd_docs).count() == 11
    assert simhash.one_of_each_group(no_docs).count() == 0


def deduplicate(texts):
    """The rule of the operator, one window at a time, for texts in order of id."""
    split = [[w + "\n" for w in t.split("\n")[:-1]] for t in texts]
    first, cut = {}, set()
    for d, lines in enumerate(split):
        for i in range(len(lines) - 2):
            if first.setdefault(tuple(lines[i : i + 3]), (d, i)) != (d, i):
                cut |= {(d, i), (d, i + 1), (d, i + 2)}
    return ["".join(x for i, x in enumerate(lines) if (d, i) not in cut) for d, lines in enumerate(split)]


def test_repeated_windows_against_brute_force(spark):
    rng = random.Random(5)
    texts = ["".join(rng.choice("abcd") + "\n" for _ in range(rng.randint(0, 12))) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    got = dict(map(tuple, linededup.remove_repeated_lines(docs).collect()))
    assert [got[i] for i in range(60)] == deduplicate(texts)


def test_long_passage_on_one_line_is_cut(spark):
    passage = " ".join(f"word{i}" for i in range(60))
    docs = spark.createDataFrame([(1, f"One.\n{passage}\nTwo."), (2, f"  Three.\n\n{passage}\nFour.")], "doc_id long, text string")
    assert sorted(map(tuple, linededup.remove_repeated_lines(docs).collect())) == [(1, f"One.\n{passage}\nTwo."), (2, "  Three.\n\nFour.")]


def test_passage_inside_longer_lines_is_cut_at_any_place(spark):
    phrases = [" ".join(f"p{i}w{j}" for j in range(4 + i % 5)) + ".,;!"[i % 4] for i in range(10)]
    texts = [" ".join([*(f"before{d}x{j}" for j in range(d)), *phrases, f"after{d}"]) for d in range(1, 20)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = dict(map(tuple, linededup.remove_repeated_lines(docs).collect()))
    assert got[0] == texts[0]
    for i in range(1, 19):
        assert not any(p in got[i] for p in phrases[2:]) and f"before{i + 1}x0" in got[i] and f"after{i + 1}" in got[i]


@pytest.mark.parametrize("ending", ["", "***", "!!"])
def test_passage_without_phrase_ends_is_cut_at_any_place(spark, ending):
    rng = random.Random(8)

    def words(n):
        return " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(2, 9))) + ending for _ in range(n))

    passages = [words(52) for _ in range(40)]
    texts = [f"{words(rng.randint(1, 90))} {p} {words(rng.randint(1, 90))}" for p in passages * 2]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = dict(map(tuple, linededup.remove_repeated_lines(docs).collect()))
    assert [got[i] for i in range(40)] == texts[:40]
    removed = [len(texts[i].split()) - len(got[i].split()) for i in range(40, 80)]
    assert min(removed) >= 12 and sum(removed) > 0.75 * 52 * 40 and max(removed) <= 52


def test_line_dedup_keeps_odd_rows(odd_docs, no_docs):
    got = linededup.remove_repeated_lines(odd_docs)
    assert got.columns == odd_docs.columns and got.count() == 11
    texts = {(r["doc_id"], r["text"]) for r in got.collect() if r["doc_id"] in (2, 3, 4, 7)}
    assert texts == {(2, None), (3, ""), (4, " \n\t "), (7, "")}
    assert linededup.remove_repeated_lines(no_docs).count() == 0
    assert "Python" not in got._jdf.queryExecution().toString()


def test_texts_are_split_once_to_find_windows(odd_docs):
    plan = linededup._windows(odd_docs)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all") == 1


def edits(item, text):
    """Fewest edits between the item and any stretch of the text."""
    row = [0] * (len(text) + 1)
    for i, c in enumerate(item, 1):
        new = [i]
        for j, d in enumerate(text, 1):
            new.append(min(row[j - 1] + (c != d), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def test_passages_within_the_edit_budget_are_found():
    rng = random.Random(6)
    letters = "abcdefghijklmnopqrstuvwxyz "
    items = [(i, "".join(rng.choices(letters, k=rng.randint(60, 160)))) for i in range(8)]
    index = decontamination.build_index(items)
    found = 0
    for i, item in items:
        for _ in range(12):
            changed = list(decontamination.fold(item).decode())
            for _ in range(rng.randint(0, 14)):
                at = rng.randrange(len(changed))
                changed[at : at + 1] = rng.choice([[], [rng.choice("xyz")], [changed[at], "q"]])
            text = "".join(rng.choices(letters, k=rng.randint(0, 80))) + "".join(changed) + "".join(rng.choices(letters, k=30))
            fewest = edits(decontamination.fold(item), decontamination.fold(text))
            got = {m[0]: m[1] for m in decontamination.find_passages(text, index)}
            budget = index.budgets[index.ids.index(i)]
            assert got == ({i: fewest} if fewest <= budget else {})
            found += bool(got)
    assert 20 < found < 96


def test_part_of_a_long_item_is_found_wherever_it_starts():
    rng = random.Random(9)

    def letters(n):
        return "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=n))

    item, quote = letters(330), 3 * decontamination.PART_CHARACTERS // 2
    index = decontamination.build_index([(1, letters(60)), (5, item)])
    for start in range(0, len(item) - quote + 1, 7):
        changed = item[start : start + 20] + "-" + item[start + 20 : start + quote]
        text = f"{letters(40)} one {letters(90)} {changed} {letters(30)}"
        [(found, edits, first, last, characters)] = decontamination.find_passages(text, index)
        assert (found, characters) == (5, decontamination.PART_CHARACTERS) and edits <= 1 and 2 <= first <= last <= 5
    assert decontamination.find_passages(letters(50) + item[:70] + letters(50), index) == []
    assert decontamination.find_passages(f"{item[:200]} {item}", index) == [(5, 0, 1, 1, 330)]


def test_benchmark_in_blocks_and_odd_rows(spark, odd_docs, no_docs):
    items = [(1, "The first line here.\nThe SECOND line here!"), (2, "completely different words that nobody wrote anywhere"), (3, None), (4, "short")]
    benchmark = spark.createDataFrame(items * 2, "item_id long, text string")
    for size in (10**6, 20):
        found = decontamination.benchmark_passages(odd_docs, benchmark, block_characters=size).collect()
        assert sorted((r["doc_id"] or 0, r["item_id"], r["edits"]) for r in found) == [(0, 1, 0), (1, 1, 0), (1, 1, 0), (7, 1, 0)]
        clean = decontamination.without_benchmark(odd_docs, benchmark, block_characters=size)
        assert clean.columns == odd_docs.columns and clean.count() == 7
    assert decontamination.benchmark_passages(odd_docs, benchmark.limit(0)).count() == 0
    assert decontamination.benchmark_passages(no_docs, benchmark).count() == 0


def test_fingerprint_without_words_is_zero():
    assert simhash.fingerprint(b" \n") == 0
    assert simhash.fingerprint(b"A b") == simhash.fingerprint(b"a  B\n") != np.int64(0)
