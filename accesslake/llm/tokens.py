"""Token ids of whole texts, by tokenizers files that every executor has."""

from __future__ import annotations

import functools
import os
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from accesslake.llm.batches import text_parts

TOKENIZER = "word_bpe_49k.json"
# Words remembered by a worker; it starts anew beyond them.
REMEMBERED = 100_000

_PUNCTUATION = string.punctuation.replace("'", "")
_PROBE = "The cat's  Mat,\n(a) b-c d.. Été! x1y\t'Tis"


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def _packed(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


class _Words(dict):
    """Token ids (four bytes each) by word, found out when a word first comes up.

    A word in other case or with punctuation after it is put together from its parts,
    so that each stem is tokenized once. Stems of Latin-1 letters go straight to the
    tokenizer's model, in the letters that its pre-tokenizer would hand on."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer
        self.model = tokenizer.model
        letters = [c for c in map(chr, range(256)) if c.isalpha() and c.lower() == c]
        self.letters = str.maketrans(
            {c: "".join(piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(c)) for c in letters})

    def __missing__(self, word: str) -> bytes:
        stem = word.rstrip(_PUNCTUATION)
        lower = stem.lower()
        if not stem.isalpha() or max(stem) > "\xff":
            ids = _packed(self.tokenizer.encode(word, add_special_tokens=False).ids)
        elif lower == word:
            ids = _packed([token.id for token in self.model.tokenize(word.translate(self.letters))])
        else:
            ids = self[lower] + (self[word[len(stem) :]] if stem != word else b"")
        self[word] = ids
        return ids


class TextEncoder:
    """Encodes texts without special tokens.

    A tokenizer that drops white space and case gives the same ids word by word; most
    words of a corpus recur, so remembering them saves most of the work. A probe text
    tells whether the tokenizer is of that kind; others encode whole texts.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.size = self.tokenizer.get_vocab_size()
        self.words = _Words(self.tokenizer)
        probe = pa.array([_PROBE])
        self.by_word = np.array_equal(self._by_word(probe)[0], self._whole(probe)[0])

    def _whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)]
        return np.array([i for one in ids for i in one], np.uint32), np.cumsum([0, *map(len, ids)])

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        coded = words.flatten().dictionary_encode()
        ids = [self.words[word] for word in coded.dictionary.to_numpy(zero_copy_only=False)]
        ends = np.cumsum([0, *map(len, ids)]) // 4
        table = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<u4")))
        taken = table.take(coded.indices)
        word_ends = np.asarray(words.offsets) - words.offsets[0].as_py()
        return np.asarray(taken.flatten()), np.asarray(taken.offsets)[word_ends].astype(np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts in a row, where each text starts and the last one ends);
        NULL counts as empty."""
        texts = pc.fill_null(texts, "")
        if not len(texts) or not self.by_word:
            return self._whole(texts)
        if len(self.words) > REMEMBERED:
            self.words.clear()
        return self._by_word(texts)

    def documents(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text in order, encoding a bounded part of the texts at a time."""
        for part in text_parts(texts):
            ids, starts = self.encode(part)
            yield from (ids[a:b] for a, b in zip(starts, starts[1:]))


@functools.cache
def encoder(path: str) -> TextEncoder:
    """The encoder of this process for a file."""
    return TextEncoder(path)
