"""Document quality by regularised quadratic discriminant analysis of text statistics.

Each text is reduced to a few statistics that junk and prose spread over differently, on a scale where
they are roughly normal. Each class gets a mean and a covariance that is shrunk towards its diagonal;
the score is the posterior probability from the two Mahalanobis log densities, which use Cholesky
factors computed once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicspark.llm.labels import held_out, learnable, sample
from civicspark.llm.textblocks import byte_blocks, lower_ascii, word_hashes, words
from civicspark.sources.raw import read_raw

# Labelled documents that the model is fitted to, at most.
TRAINING_ROWS = 20_000
SHRINKAGE = 0.1
THRESHOLD = 0.3


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of transformed statistics for each text.

    Length, word length, shares of capitals, digits and symbols, distinct words, immediate repeats and
    words per line.
    """
    rows = []
    for data, offsets in byte_blocks(texts):

        def count(mask: np.ndarray) -> np.ndarray:
            return np.diff(np.concatenate(([0], np.cumsum(mask)))[offsets]).astype(float)

        starts, ends, text = words(data, offsets)
        n = len(offsets) - 1
        hashes = word_hashes(lower_ascii(data), starts, ends)
        order = np.lexsort((hashes, text))
        again = (hashes[order][1:] == hashes[order][:-1]) & (text[order][1:] == text[order][:-1])
        repeated = np.bincount(text[order][1:][again], minlength=n)
        next_to = np.bincount(text[1:][(hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])], minlength=n)
        total, size = np.bincount(text, minlength=n).astype(float), np.diff(offsets).astype(float)
        capitals, digits = count((data >= 65) & (data <= 90)), count((data >= 48) & (data <= 57))
        letters = count(((data | 32) >= 97) & ((data | 32) <= 122) | (data >= 128))
        ordinary = count(np.isin(data, np.frombuffer(b" \t\n\r.,'", np.uint8)))
        symbols = size - letters - digits - ordinary

        def share(part: np.ndarray, of: np.ndarray) -> np.ndarray:
            return np.log((part + 0.5) / (of + 1))

        rows.append(
            np.column_stack(
                [
                    np.log1p(total),
                    np.log1p(letters / np.maximum(total, 1)),
                    share(capitals, total),
                    share(digits, size),
                    share(symbols, total),
                    np.sqrt((total - repeated + 1) / (total + 1)),
                    share(next_to, total),
                    share(count(data == 10), total),
                ]
            )
        )
    return np.concatenate(rows) if rows else np.zeros((0, 8))


@dataclass(frozen=True)
class QuadraticDiscriminant:
    """Class means, inverse Cholesky factors, and log determinants with log priors."""

    means: tuple[np.ndarray, np.ndarray]
    factors: tuple[np.ndarray, np.ndarray]
    offsets: tuple[float, float]

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, shrinkage: float = SHRINKAGE) -> QuadraticDiscriminant:
        """A class without rows is given the statistics of all rows, so that only its prior counts."""
        if not len(x):
            return cls((np.zeros(0),) * 2, (np.zeros((0, 0)),) * 2, (0.0, 0.0))
        spread = np.maximum(x.var(0), 1e-6)
        means, factors, offsets = [], [], []
        for k in (0, 1):
            own = x[y == k] if (y == k).any() else x
            weight = shrinkage + (1 - shrinkage) / (1 + len(own) / x.shape[1])
            centred = own - own.mean(0)
            covariance = centred.T @ centred / len(own)
            target = np.diag(0.5 * np.diag(covariance) + 0.5 * spread)
            lower = np.linalg.cholesky((1 - weight) * covariance + weight * target)
            means.append(own.mean(0))
            factors.append(np.linalg.inv(lower))
            offsets.append(float(np.log(((y == k).sum() + 1) / (len(y) + 2)) - np.log(np.diag(lower)).sum()))
        return cls(tuple(means), tuple(factors), tuple(offsets))

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1."""
        if not len(self.means[0]):
            return np.full(len(x), 0.5)
        bad, good = (o - 0.5 * (((x - m) @ f.T) ** 2).sum(1) for m, f, o in zip(self.means, self.factors, self.offsets))
        return 1 / (1 + np.exp(np.clip(bad - good, -500, 500)))


def _statistics_column(text: Column) -> Column:
    @F.arrow_udf("array<double>")
    def column(texts: pa.Array) -> pa.Array:
        return pa.array(list(statistics(texts)), pa.list_(pa.float64()))

    return column(text)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label: str = "quality",
    training_rows: int = TRAINING_ROWS,
) -> QuadraticDiscriminant:
    """A model of the labelled documents that are not held out, at most ``training_rows`` of them."""
    known = sample(learnable(labels.select(F.col(id_col).alias("id"), label), label, "id"), training_rows, "id")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(known), "id")
    rows = texts.select(_statistics_column(F.col("text")).alias("x"), label).collect()
    return QuadraticDiscriminant.fit(np.array([r[0] for r in rows]), np.array([r[1] for r in rows]))


def score_column(text: Column, model: QuadraticDiscriminant) -> Column:
    """Probability that a text is good; null counts as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(statistics(texts)))

    return score(text)


def quality_scores(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label: str = "quality") -> DataFrame:
    """(id, held_out, score, predicted) for every row of ``docs``; only the text decides the score.

    ``predicted`` is 1 from a score of 0.3. Null counts as empty. Without usable labels every score is
    one half. Repeated rows get equal scores. Other columns are ignored.
    """
    model = fit_quality(docs, labels, id_col, text_col, label)
    scored = docs.select(id_col, held_out(id_col).alias("held_out"), score_column(F.col(text_col), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of the documents under ``root``, learned from their labels."""
    return quality_scores(read_raw(spark, root, "documents").select("doc_id", "text"), read_raw(spark, root, "labels"))
