"""Quality classifier: regularised quadratic discriminant over text statistics.

Each class (label 0 or 1) is a Gaussian over transformed statistics of a text, its
covariance shrunk towards the pooled one. The score is the posterior of label 1
from the difference of the two log-densities, computed with Cholesky factors kept
from the fit. Spark sums the moments of the labelled rows, so all of them count
and only two small matrices reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHRINKAGE = 0.3
# Variance every statistic keeps, so that one that never varies in a class (a clean
# text has no table bars) does not decide alone.
FLOOR_VARIANCE = 0.002
THRESHOLD = 0.3
# Log-density differences are divided by this: the statistics are not independent
# Gaussians, and undivided scores would all be 0 or 1.
TEMPERATURE = 4.0

_LETTERS_UP = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_DIGITS = b"0123456789"
_MARKS = b"#*$%&<>{}\\^~=_@"


def _share(part: int, whole: int) -> float:
    """Square root of a share, which spreads small shares out."""
    return (part / whole) ** 0.5 if whole else 0.0


def text_statistics(text: bytes) -> list[float]:
    """Transformed statistics of one text; an empty text gives zeros."""
    words = text.split()
    n, size = len(words), len(text)

    def of(characters: bytes) -> float:
        return _share(size - len(text.translate(None, characters)), size)

    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    windows = set(zip(words, words[1:], words[2:]))
    twice = sum(map(bytes.__eq__, words, words[1:]))
    return [
        np.log1p(n) / 4,
        np.log1p(size / n) if n else 0.0,
        of(_LETTERS_UP),
        of(_DIGITS),
        of(_MARKS),
        of(b"|"),
        of(b"!"),
        _share(len(lines) - len(set(lines)), len(lines)),
        _share(max(n - 2, 0) - len(windows), n),
        _share(twice, n),
    ]


DIMENSIONS = len(text_statistics(b""))


def statistics_of(text: Column) -> Column:
    """Statistics of a text column, as an array; NULL counts as empty."""

    @F.arrow_udf("array<double>")
    def statistics(texts: pa.Array) -> pa.Array:
        return pa.array([text_statistics(t or b"") for t in texts.to_pylist()], pa.list_(pa.float64()))

    return statistics(text.cast("binary"))


@dataclass(frozen=True)
class QuadraticDiscriminant:
    """Mean, inverse Cholesky factor and log-weight of class 0 and of class 1."""

    means: np.ndarray
    factors: np.ndarray
    log_weights: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Posterior of label 1 for each row of x."""
        density = [w - 0.5 * (((x - m) @ f.T) ** 2).sum(axis=1)
                   for m, f, w in zip(self.means, self.factors, self.log_weights)]
        return 1 / (1 + np.exp(np.clip((density[0] - density[1]) / TEMPERATURE, -500, 500)))


def moments(labelled: DataFrame) -> dict[int, np.ndarray]:
    """By label, the sum of (1, x)(1, x)' over rows (label, x)."""
    side = DIMENSIONS + 1

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, side, side))
        for batch in batches:
            if batch.num_rows:
                x = np.column_stack([np.ones(batch.num_rows), np.array(batch.column(1).to_pylist())])
                y = batch.column(0).to_numpy()
                for label in (0, 1):
                    sums[label] += x[y == label].T @ x[y == label]
        label, cell = np.divmod(np.arange(sums.size), side * side)
        yield pa.RecordBatch.from_arrays([pa.array(label), pa.array(cell), pa.array(sums.ravel())],
                                         ["label", "cell", "value"])

    summed = (labelled.mapInArrow(add, "label long, cell long, value double")
              .groupBy("label", "cell").agg(F.sum("value").alias("value")).collect())
    found = {0: np.zeros(side * side), 1: np.zeros(side * side)}
    for row in summed:
        found[row["label"]][row["cell"]] = row["value"]
    return {label: flat.reshape(side, side) for label, flat in found.items()}


def fit(statistics_by_id: DataFrame, labels: DataFrame, shrinkage: float = SHRINKAGE) -> QuadraticDiscriminant | None:
    """Fit on the rows of (doc_id, x) that `labels` (doc_id, quality) marks 0 or 1.

    None when a class has fewer than two rows: there is nothing to compare then."""
    known = labels.where(F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").cast("long").alias("label"))
    sums = moments(statistics_by_id.join(known, "doc_id").select("label", "x"))
    counts = np.array([sums[k][0, 0] for k in (0, 1)])
    if counts.min() < 2:
        return None
    means = np.array([sums[k][0, 1:] / sums[k][0, 0] for k in (0, 1)])
    spread = np.array([sums[k][1:, 1:] / sums[k][0, 0] - np.outer(m, m) for k, m in enumerate(means)])
    pooled = np.tensordot(counts / counts.sum(), spread, axes=1)
    factors, weights = [], []
    for k in (0, 1):
        covariance = (1 - shrinkage) * spread[k] + shrinkage * pooled + FLOOR_VARIANCE * np.eye(DIMENSIONS)
        cholesky = np.linalg.cholesky(covariance)
        factors.append(np.linalg.inv(cholesky))
        weights.append(np.log(counts[k] / counts.sum()) - np.log(np.diag(cholesky)).sum())
    return QuadraticDiscriminant(means, np.array(factors), np.array(weights))


def score_of(x: Column, model: QuadraticDiscriminant | None) -> Column:
    """Score (0 to 1) from a column of statistics; 0.5 without a model."""
    if model is None:
        return F.lit(0.5)

    @F.arrow_udf("double")
    def posterior(batch: pa.Array) -> pa.Array:
        rows = batch.to_pylist()
        return pa.array(model.score(np.array(rows)) if rows else [], pa.float64())

    return posterior(x)


def accepted(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of `docs` that the classifier does not reject, all columns unchanged.

    Labels of any of these documents are learned from. Repeated rows share their
    fate; a NULL or empty text is judged by its statistics like any other."""
    model = fit(docs.select("doc_id", statistics_of(F.col("text")).alias("x")), labels)
    return docs.where(score_of(statistics_of(docs["text"]), model) >= threshold)
