"""Secret scans: credentials by their shape, and random strings by token efficiency.

A vocabulary learned from ordinary text cuts words into few long tokens, but has to
spell a random string almost letter by letter. A long unbroken string with few
characters per token is therefore a likely secret, unless it is a known kind of
digest or identifier.
"""

from __future__ import annotations

import base64
import functools
import os
import re
from bisect import bisect_left
from itertools import accumulate

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VOCABULARY = "byte_bpe_50k.tiktoken"
# Characters per token; ordinary words have three or more.
MIN_EFFICIENCY = 2.0
MIN_RANDOM_CHARACTERS = 20

_SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

_ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_UNBROKEN = re.compile(rf"[A-Za-z0-9+/_=-]{{{MIN_RANDOM_CHARACTERS},}}")
# Digests (MD5 to SHA-512, in hexadecimal) and UUIDs name things and open none.
_KNOWN = re.compile(r"(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|[0-9a-fA-F]{128}"
                    r"|[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12})")
# Paths and names are made of words, with a number here or there, between these separators.
_SEPARATORS = re.compile(r"[/_=+-]+")
_WORD = re.compile(r"[A-Z]?[a-z]*|[A-Z]+|[0-9]{1,8}")
# The alphabet written out, once or in both cases, is no key.
_ALPHABET = 2 * "abcdefghijklmnopqrstuvwxyz"

KINDS = ("assign", "access", "hex", "random")


def vocabulary_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


@functools.cache
def _encoding(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})


def _is_name(string: str) -> bool:
    return all(map(_WORD.fullmatch, _SEPARATORS.split(string)))


def is_random(string: str, encoding: tiktoken.Encoding, min_efficiency: float = MIN_EFFICIENCY) -> bool:
    """Whether a string with letters has few characters per token and is no known
    identifier. Of letters alone, only the tokens tell a word from a key."""
    if not re.search("[A-Za-z]", string) or _KNOWN.fullmatch(string):
        return False
    if string.lower() in _ALPHABET or not string.isalpha() and _is_name(string):
        return False
    return len(string) < min_efficiency * len(encoding.encode_ordinary(string))


def secret_spans(text: str, encoding: tiktoken.Encoding, min_efficiency: float = MIN_EFFICIENCY) -> list[tuple[int, int, int]]:
    """(start, kind, end) of each secret in order; kind indexes KINDS. A random
    string that lies within a span of another kind is not listed again."""
    spans = [(m.start(), 0, m.end()) for m in _ASSIGNED.finditer(text) if len(m[2]) >= 6]
    spans += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    starts = sorted(a for a, _, _ in spans)
    # The furthest end of the spans up to each start: a string overlaps one of them if the
    # spans that start before its end reach beyond its start.
    reach = [0, *accumulate((b for _, _, b in sorted(spans)), max)]
    for m in _UNBROKEN.finditer(text):
        if reach[bisect_left(starts, m.end())] <= m.start() and is_random(m[0], encoding, min_efficiency):
            spans.append((m.start(), 3, m.end()))
    return sorted(spans)


def secrets_of(text: Column, path: str, min_efficiency: float = MIN_EFFICIENCY) -> Column:
    """array<struct<kind, start, end>> of the secrets in a text column, positions in
    code points, end exclusive; NULL counts as empty. `path`: a file of tiktoken ranks
    that every executor has."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    @F.arrow_udf("array<struct<kind:string,start:long,end:long>>")
    def scan(texts: pa.Array) -> pa.Array:
        encoding = _encoding(path)
        return pa.array([[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in secret_spans(t or "", encoding, min_efficiency)]
                         for t in texts.to_pylist()], kind)

    return scan(text)


def find_secrets(docs: DataFrame, path: str | None = None, min_efficiency: float = MIN_EFFICIENCY) -> DataFrame:
    """(doc_id, secrets) for every row of (doc_id, text).

    NULL and empty texts have an empty list; repeated rows each have their own. A string of
    any length is one candidate, judged as a whole. Other columns are ignored.
    """
    return docs.select("doc_id", secrets_of(F.col("text"), path or vocabulary_file(), min_efficiency).alias("secrets"))
