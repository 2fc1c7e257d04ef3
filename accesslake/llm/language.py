"""Language identification with unigram pieces, summed over all segmentations.

The pieces are those of a public SentencePiece vocabulary; each language has its own
probabilities for them. The probability of a word in a language is the sum over every
way to cut it into pieces, which the forward algorithm gives in one pass over its
letters. Words are independent, so a text's score adds up those of its words.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOCABULARY = "piece_bpe_32k.model"
# Documents of each language that the probabilities are learned from, about.
TRAINING_DOCUMENTS = 3000
UNDETERMINED = "und"

_WORD_START = "▁"
# Longer runs of letters are cut, so that the product of probabilities stays above 0.
_LETTERS = regex.compile(r"\p{L}{1,32}")
_UNKNOWN_LETTER = 1e-7
_SMOOTHING = 0.5
_BASE = np.uint64(0x100000001B3)
# Words remembered by a worker; it starts anew beyond them.
_REMEMBERED = 600_000


def vocabulary_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def _letters(words: list[str]) -> np.ndarray:
    """Code points of words of one length, a row each."""
    return np.array(words).view(np.uint32).reshape(len(words), -1).astype(np.uint64)


@dataclass
class PieceModel:
    """hashes: of the pieces, sorted; probabilities[i, j]: of piece i in languages[j];
    longest: letters of the longest piece."""

    languages: list[str]
    hashes: np.ndarray
    probabilities: np.ndarray
    longest: int
    known: dict[str, int] = field(default_factory=dict)
    scores: list[np.ndarray] = field(default_factory=list)

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Log-probability of each word (all of one length) in each language."""
        letters = _letters(words)
        n, length = letters.shape
        forward = np.zeros((length + 1, n, len(self.languages)))
        forward[0] = 1.0
        for start in range(length):
            code = np.zeros(n, np.uint64)
            for end in range(start + 1, min(start + self.longest, length) + 1):
                code = code * _BASE + letters[:, end - 1]
                at = np.minimum(np.searchsorted(self.hashes, code), len(self.hashes) - 1)
                piece = self.hashes[at] == code
                forward[end][piece] += forward[start][piece] * self.probabilities[at[piece]]
                if end == start + 1:
                    forward[end][~piece] += forward[start][~piece] * _UNKNOWN_LETTER
        return np.log(forward[length])

    def _learn(self, words: set[str]) -> None:
        """Score the words not met before, by length."""
        by_length: dict[int, list[str]] = {}
        for word in words.difference(self.known):
            by_length.setdefault(len(word), []).append(word)
        for same in by_length.values():
            first = sum(map(len, self.scores))
            self.known.update(zip(same, range(first, first + len(same))))
            self.scores.append(self.word_scores(same))

    def text_scores(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(log-probability of each text in each language, whether it has a letter)."""
        if len(self.known) > _REMEMBERED:
            self.known, self.scores = {}, []
        words = pc.ascii_split_whitespace(pc.utf8_lower(pc.fill_null(texts, "")))
        coded = words.flatten().dictionary_encode()
        runs = [[_WORD_START + run for run in _LETTERS.findall(word)] for word in coded.dictionary.to_numpy(zero_copy_only=False)]
        self._learn({run for one in runs for run in one})
        # A last row of zeros keeps sums over no words at 0.
        distinct = np.zeros((len(runs) + 1, len(self.languages)))
        owner = np.repeat(np.arange(len(runs)), [len(one) for one in runs])
        if len(owner):
            self.scores = [np.concatenate(self.scores)]
            np.add.at(distinct, owner, self.scores[0][[self.known[run] for one in runs for run in one]])
        at = np.append(coded.indices.to_numpy(), len(runs))
        starts = np.asarray(words.offsets)[:-1] - words.offsets[0].as_py()
        empty = np.diff(np.asarray(words.offsets)) == 0
        sums = np.column_stack([np.add.reduceat(distinct[:, i][at], starts) for i in range(len(self.languages))])
        sums[empty] = 0.0
        return sums, sums[:, 0] < 0


def train(docs: DataFrame, path: str, documents: int = TRAINING_DOCUMENTS) -> PieceModel:
    """Learn from (doc_id, text, lang), rows without a language or text left out, on
    about `documents` of each language, picked by a hash of their id."""
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    shares = known.groupBy("lang").agg((documents / F.count(F.lit(1))).alias("share"))
    picked = known.select("doc_id", "text", "lang").join(F.broadcast(shares), "lang").where(
        F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.col("share") * 1_000_000)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = sentencepiece.SentencePieceProcessor(model_file=path)
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = " ".join(_LETTERS.findall(text.lower()))
                counts = np.bincount(np.array(pieces.encode(words), np.int64), minlength=pieces.get_piece_size())
                totals[lang] = totals.get(lang, 0) + counts
        for lang, counts in totals.items():
            seen = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(seen), pa.string()), pa.array(seen), pa.array(counts[seen])], ["lang", "piece", "n"])

    counted = (picked.select("lang", "text").mapInArrow(count, "lang string, piece long, n long")
               .groupBy("lang", "piece").agg(F.sum("n").alias("n")).toArrow())
    languages = sorted(set(counted["lang"].to_pylist()))
    processor = sentencepiece.SentencePieceProcessor(model_file=path)
    totals = np.zeros((processor.get_piece_size(), len(languages)))
    column = np.array([languages.index(lang) for lang in counted["lang"].to_pylist()], np.int64)
    totals[counted["piece"].to_numpy(), column] = counted["n"].to_numpy()

    pieces = {processor.id_to_piece(i): i for i in range(len(totals))}
    usable = {p: i for p, i in pieces.items() if regex.fullmatch(rf"{_WORD_START}?\p{{L}}*", p) and p}
    kept = totals[list(usable.values())] + _SMOOTHING
    hashes = np.array([_hash(p) for p in usable], np.uint64)
    order = np.argsort(hashes)
    return PieceModel(languages, hashes[order], (kept / kept.sum(axis=0))[order], max(map(len, usable)))


def _hash(piece: str) -> int:
    code = 0
    for letter in piece:
        code = (code * int(_BASE) + ord(letter)) % 2**64
    return code


def identify(docs: DataFrame, model: PieceModel) -> DataFrame:
    """(doc_id, lang_pred, score) for every row of (doc_id, text): the likeliest
    language and its posterior probability, all languages being equally likely before.

    A text that is NULL or has no letter, or a model without languages, gives
    UNDETERMINED and 0. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang_pred:string,score:double>")
    def predict(texts: pa.Array) -> pa.Array:
        model = shared.value
        langs, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
        if model.languages and len(texts):
            sums, has_letter = model.text_scores(texts)
            best = sums.argmax(axis=1)
            posterior = 1 / np.exp(sums - sums.max(axis=1, keepdims=True)).sum(axis=1)
            langs = [model.languages[i] if known else UNDETERMINED for i, known in zip(best, has_letter)]
            scores = np.where(has_letter, posterior, 0.0)
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores)], ["lang_pred", "score"])

    return docs.select("doc_id", predict("text").alias("p")).select("doc_id", "p.*")
