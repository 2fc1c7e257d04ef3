"""Token files and packing: exact round trips."""

import io
import os
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from accesslake.llm import batches, packing, tokenfiles, tokens
from accesslake.session import scratch_path


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoding_by_word_equals_whole_texts(name):
    encoder = tokens.encoder(os.path.join(os.environ["TOKENIZER_DIR"], name))
    texts = ["", " ", "It's THE end,\n  of\tit.", "É É́ ß İ ΣΑΣ ½a² x_y \x1ca\x85b 中文 😀!", "a" * 500, None, "(The) 'Tis... don't"]
    ids, starts = encoder.encode(pa.array(texts))
    for text, a, b in zip(texts, starts, starts[1:]):
        assert ids[a:b].tolist() == encoder.tokenizer.encode(text or "", add_special_tokens=False).ids


@given(st.integers(1, 32), st.lists(st.integers(0, 2**32 - 1), max_size=50))
@settings(deadline=None)
def test_pack_round_trip(bits, values):
    ids = np.array([v % 2**bits for v in values], np.uint32)
    packed = tokenfiles.pack(ids, bits)
    assert len(packed) == -(-len(ids) * bits // 8)
    assert tokenfiles.unpack(packed, bits, len(ids)).tolist() == ids.tolist()


def test_any_range_of_a_token_file(monkeypatch):
    monkeypatch.setattr(tokenfiles, "BLOCK", 16)
    rng = np.random.default_rng(0)
    docs = [(None if i == 3 else i, rng.integers(0, 1000, rng.integers(0, 60)).astype(np.uint32)) for i in range(20)]
    stream = io.BytesIO()
    stream.close, close = lambda: None, stream.close
    writer = tokenfiles.TokenFileWriter(stream, 1000)
    for doc_id, ids in docs:
        writer.add(doc_id, ids)
    writer.close()
    every = np.concatenate([ids for _, ids in docs])
    file = tokenfiles.TokenFile(pa.PythonFile(io.BytesIO(stream.getvalue()), "r"))
    assert file.bits == 10
    for a, b in rng.integers(0, len(every), (40, 2)):
        assert file.ids(a, b).tolist() == every[a:b].tolist()
    assert [(i, ids.tolist()) for i, ids in file.documents(50)] == [(i, ids.tolist()) for i, ids in docs]
    close()


def test_written_files_hold_every_document_in_order(spark, odd_docs, no_docs):
    out = scratch_path(spark, "tokens-test")
    tokenfiles.write_token_files(odd_docs, out, 2)
    got = sorted(tokenfiles.read_token_files(spark, out).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in got] == [None, None, 1, 1, 1, 2, 3, 4, 5, 6, 7]
    assert [r["start"] for r in got] == np.cumsum([0] + [r["n_tokens"] for r in got])[:-1].tolist()
    assert got[5]["ids_crc32"] == zlib.crc32(np.array([2], "<u4").tobytes())
    empty = scratch_path(spark, "tokens-test")
    tokenfiles.write_token_files(no_docs, empty, 2)
    assert tokenfiles.read_token_files(spark, empty).count() == 0


@given(st.lists(st.integers(1, 30), min_size=1, max_size=80))
@settings(deadline=None)
def test_plan_uses_every_piece_once(lengths):
    counts = np.bincount(lengths, minlength=31)
    plan = packing.plan_sequences(counts)
    used = np.zeros(31, int)
    for kinds, number in plan:
        assert number > 0 and sum(kinds) <= 30
        np.add.at(used, list(kinds), number)
    assert used.tolist() == counts.tolist()


def test_plan_is_close_to_the_lower_bound():
    lengths = np.minimum(np.random.default_rng(1).lognormal(6, 1, 20_000).astype(int) + 1, 2048)
    counts = np.bincount(lengths, minlength=2049)
    assert sum(n for _, n in packing.plan_sequences(counts)) <= 1.002 * lengths.sum() / 2048 + 1


def test_exact_complement_of_one_two_and_three():
    left = np.zeros(31, int)
    left[[4, 7, 9]] = 1
    assert packing.exact_complement(left, 9) == (9,)
    assert packing.exact_complement(left, 11) == (7, 4)
    assert packing.exact_complement(left, 20) == (9, 7, 4)
    assert packing.exact_complement(left, 8) is None


def test_packed_documents_fill_sequences_without_gaps(spark, odd_docs, no_docs):
    rows = packing.pack_documents(odd_docs, 0, capacity=64).collect()
    sequences = defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in sequences.values():
        ends = [0] + [o + n for o, n in sorted(places)]
        assert [o for o, _ in sorted(places)] == ends[:-1] and ends[-1] <= 64
    assert len({r["doc_id"] for r in rows}) == 8 and sum(r["piece"] == 0 for r in rows) == 11
    assert packing.pack_documents(no_docs, 0).count() == 0


def test_documents_encoded_in_parts_equal_whole_batches(monkeypatch):
    encoder = tokens.encoder(tokens.tokenizer_file())
    texts = pa.array(["x", "two words", None, "", "long " * 100, "the end"] * 20)[1:-1]
    ids, starts = encoder.encode(texts)
    sizes = [len(part) for part in batches.text_parts(texts, 600)]
    assert sum(sizes) == len(texts) and len(sizes) > 10
    monkeypatch.setattr(tokens, "text_parts", lambda texts: batches.text_parts(texts, 600))
    assert [one.tolist() for one in encoder.documents(texts)] == [ids[a:b].tolist() for a, b in zip(starts, starts[1:])]
