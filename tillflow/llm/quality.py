"""Quality classifier: a regularised quadratic discriminant over text statistics.

Each text becomes a short vector of statistics (shares of character classes,
word repetition, word length, size), each passed through a transform that
makes it roughly normal. Each quality class is one normal density whose
covariance is shrunk towards the pooled one, so that it can always be
inverted. A text's score is the posterior probability of the good class, from
the difference of the two log densities. The inverse Cholesky factors are
computed once, when the model is fitted.

Fitting reads every labelled text. Only sums leave the executors, so what
reaches Spark's driver has the same size for any corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillflow.llm.words import pieces

# The statistics, in the order of a vector's components.
STATISTICS = (
    "lower_case",
    "upper_case",
    "digits",
    "spaces",
    "line_breaks",
    "sentence_marks",
    "symbols",
    "beyond_ascii",
    "repeated_words",
    "distinct_words",
    "word_length",
    "words",
)

_CLASS = np.full(256, 6)
_CLASS[ord("a") : ord("z") + 1] = 0
_CLASS[ord("A") : ord("Z") + 1] = 1
_CLASS[ord("0") : ord("9") + 1] = 2
_CLASS[[0x20, 0x09]] = 3
_CLASS[[0x0A, 0x0B, 0x0C, 0x0D]] = 4
_CLASS[[ord(c) for c in ".,;:?'\"()-"]] = 5
_CLASS[0x80:] = 7

# What a text is taken to hold besides its own: this much plain prose. Shares of
# a few words would otherwise lie far from those of any longer text.
_PROSE_BYTES = 200 * np.array([0.79, 0.02, 0.0, 0.16, 0.005, 0.025, 0.0, 0.0])
_PROSE_WORDS, _PROSE_DISTINCT = 35, 30


def text_statistics(texts: pa.Array) -> np.ndarray:
    """A row of transformed statistics for each text. A null counts as empty."""
    out = [np.zeros((0, len(STATISTICS)))]
    for piece in pieces(texts):
        rows = piece.rows()
        sizes = np.diff(piece.offsets)
        of_byte = np.repeat(np.arange(rows) * 8, sizes)
        counts = np.bincount(of_byte + _CLASS[piece.data], minlength=8 * rows).reshape(rows, 8)
        words = np.diff(piece.first)
        of_word = np.repeat(np.arange(rows), words)
        again = (piece.hashes[1:] == piece.hashes[:-1]) & (of_word[1:] == of_word[:-1])
        repeated = np.bincount(of_word[1:][again], minlength=rows)
        in_row = piece.hashes ^ (of_word.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        distinct = np.bincount(of_word[np.unique(in_row, return_index=True)[1]], minlength=rows)
        counts = counts + _PROSE_BYTES
        sizes = counts.sum(1)
        words = words + _PROSE_WORDS
        shares = np.column_stack([counts / sizes[:, None], repeated / words, (distinct + _PROSE_DISTINCT) / words])
        length = np.log((sizes - counts[:, 3] - counts[:, 4]) / words)
        out.append(np.column_stack([np.arcsin(np.sqrt(shares)), length, np.log(words)]))
    return np.concatenate(out)


@dataclass
class QualityModel:
    """Two normal densities and the log odds of their classes.

    ``whiten`` holds each class's inverse Cholesky factor. Without enough
    labelled texts of both classes it is None, and every score is the share
    of good labels.
    """

    log_odds: float
    means: np.ndarray | None = None
    whiten: np.ndarray | None = None
    log_dets: np.ndarray | None = None

    @classmethod
    def from_sums(cls, counts: np.ndarray, sums: np.ndarray, products: np.ndarray, shrink: float) -> "QualityModel":
        """Fit from each class's number of texts, sum of vectors and sum of their outer products."""
        log_odds = float(np.log((counts[1] + 1) / (counts[0] + 1)))
        if counts.min() < 2:
            return cls(log_odds)
        means = sums / counts[:, None]
        scatter = products - counts[:, None, None] * means[:, :, None] * means[:, None, :]
        pooled = scatter.sum(0) / counts.sum()
        floor = 1e-6 * np.eye(pooled.shape[0])
        spread = (1 - shrink) * scatter / counts[:, None, None] + shrink * np.diag(np.diag(pooled)) + floor
        factors = np.linalg.cholesky(spread)
        return cls(log_odds, means, np.linalg.inv(factors), 2 * np.log(np.diagonal(factors, axis1=1, axis2=2)).sum(1))

    def score(self, vectors: np.ndarray) -> np.ndarray:
        """Probability of the good class for each row of statistics."""
        log_odds = np.full(len(vectors), self.log_odds)
        if self.whiten is not None:
            distances = [(((vectors - m) @ w.T) ** 2).sum(1) for m, w in zip(self.means, self.whiten)]
            log_odds += 0.5 * (distances[0] + self.log_dets[0] - distances[1] - self.log_dets[1])
        return 1 / (1 + np.exp(-np.clip(log_odds, -500, 500)))


@F.arrow_udf(T.ArrayType(T.DoubleType()))
def _statistics(texts: pa.Array) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(text_statistics(texts).ravel(), len(STATISTICS)).cast(pa.list_(pa.float64()))


def _class_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each class's count, sums and sums of products over one partition, a row for each number."""
    size = 1 + len(STATISTICS)
    totals = np.zeros((2, size, size))
    for batch in batches:
        good = batch.column(0).to_numpy(zero_copy_only=False)
        vectors = batch.column(1).flatten().to_numpy().reshape(len(good), len(STATISTICS))
        vectors = np.column_stack([np.ones(len(good)), vectors])
        for label in (0, 1):
            own = vectors[good == label]
            totals[label] += own.T @ own
    if totals.any():
        yield pa.RecordBatch.from_pydict({"position": np.arange(totals.size, dtype=np.int32), "total": totals.ravel()})


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", label: str = "quality", shrink: float = 0.02
) -> QualityModel:
    """Fit the classifier on every text of ``docs`` that ``labels`` marks 0 or 1.

    ``shrink`` is the weight of the pooled variances in each class's
    covariance. Rows with a null key or label aren't used. Statistics are
    computed before the join, so no text is shuffled.
    """
    marked = labels.where(F.col(label).isin(0, 1)).select(F.col(key).alias("_key"), F.col(label).cast("int").alias("_label"))
    vectors = docs.select(F.col(key).alias("_key"), _statistics(F.col(text)).alias("_vector")).where("_key IS NOT NULL")
    # Joined after a shuffle, so that no task needs two Python workers at once.
    sums = (
        vectors.hint("merge")
        .join(marked, "_key")
        .select("_label", "_vector")
        .mapInArrow(_class_sums, "position int, total double")
        .groupBy("position")
        .agg(F.sum("total"))
        .collect()
    )
    size = 1 + len(STATISTICS)
    totals = np.zeros(2 * size * size)
    for position, total in sums:
        totals[position] = total
    totals = totals.reshape(2, size, size)
    return QualityModel.from_sums(totals[:, 0, 0], totals[:, 0, 1:], totals[:, 1:, 1:], shrink)


def quality_score(model: QualityModel, text: Column) -> Column:
    """The probability that a text is of the good class; defined for empty and null texts too."""

    @F.arrow_udf(T.DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(text_statistics(texts)))

    return score(text)
