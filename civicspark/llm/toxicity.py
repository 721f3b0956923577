"""Toxicity by non-negative positive-unlabelled learning.

The model learns from confirmed toxic texts and from texts of unknown kind. With the share of toxic
texts known, the risk on clean texts is the risk on unknown ones less what the toxic among them add;
where that estimate falls below zero the model has begun to learn the toxic examples by heart, and the
step goes the other way. Features are the first bytes of a text's words; their counts are weighed
against the text's length, since a long clean text may hold a doubtful word by chance.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicspark.llm.labels import held_out, learnable, sample
from civicspark.llm.textblocks import byte_blocks, lower_ascii, word_hashes, words
from civicspark.operators.relational import materialize
from civicspark.sources.raw import read_raw

# Texts that the model is fitted to, at most: confirmed toxic ones, and others.
TOXIC_ROWS = 2_000
OTHER_ROWS = 6_000
PREFIX_BYTES = (4, 5)
DEFAULT_PRIOR = 0.1
STEPS = 300
DECAY = 1e-4
WORDS_UNIT = 100
SURE = 0.8  # standard errors by which a feature's frequencies must differ enough
THRESHOLD = 0.5


def word_features(texts: pa.Array):
    """Per block: feature hashes, the text that each belongs to, and the number of words of each text."""
    for data, offsets in byte_blocks(texts):
        data = lower_ascii(data)
        starts, ends, text = words(data, offsets, ((data >= 97) & (data <= 122)) | (data >= 128))
        found = [word_hashes(data, starts, np.minimum(starts + k, ends)) ^ np.uint64(k) for k in PREFIX_BYTES]
        yield np.concatenate(found), np.tile(text, len(found)), np.bincount(text, minlength=len(offsets) - 1)


@dataclass(frozen=True)
class _Counts:
    """How often each text holds each feature, and how many words it has."""

    feature: np.ndarray
    text: np.ndarray
    count: np.ndarray
    words: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _Counts:
        parts, sizes, n = [], [np.zeros(0, int)], 0
        for found, text, size in word_features(texts):
            order = np.lexsort((found, text))
            found, text = found[order], text[order]
            new = np.flatnonzero(np.append(True, (found[1:] != found[:-1]) | (text[1:] != text[:-1]))) if len(found) else []
            parts.append((found[new], text[new] + n, np.diff(np.append(new, len(found)))))
            sizes.append(size)
            n += len(size)
        if not parts:
            return cls(np.zeros(0, np.uint64), np.zeros(0, int), np.zeros(0, int), sizes[0])
        return cls(*map(np.concatenate, zip(*parts)), np.concatenate(sizes))

    @classmethod
    def joined(cls, rows: list) -> _Counts:
        """From one row (features, counts, words) for each text, as :func:`_counts_column` gives them."""
        features = [np.frombuffer(r.features, np.uint64) for r in rows]
        counts = np.frombuffer(b"".join(r.counts for r in rows), np.uint32)
        text = np.repeat(np.arange(len(rows)), [len(f) for f in features])
        return cls(np.concatenate([np.zeros(0, np.uint64), *features]), text, counts, np.array([r.words for r in rows], np.int64))

    def among(self, names: np.ndarray) -> _Counts:
        """Only the features in sorted ``names``, as positions there."""
        at = np.minimum(np.searchsorted(names, self.feature), len(names) - 1)
        hit = names[at] == self.feature
        return _Counts(at[hit], self.text[hit], self.count[hit], self.words)


def _counts_column(text: Column) -> Column:
    """struct(features, counts, words) of each text, all that a model is fitted to; numbers as bytes."""

    @F.arrow_udf("struct<features: binary, counts: binary, words: bigint>")
    def column(texts: pa.Array) -> pa.Array:
        found = _Counts.of(texts)
        ends = np.cumsum(np.bincount(found.text, minlength=len(texts)))[:-1]
        parts = [[p.tobytes() for p in np.split(v, ends)][: len(texts)] for v in (found.feature, found.count.astype(np.uint32))]
        return pa.StructArray.from_arrays([*[pa.array(p, pa.binary()) for p in parts], pa.array(found.words.astype(np.int64))], ["features", "counts", "words"])

    return column(text)


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic model of feature counts and text length."""

    features: np.ndarray  # sorted hashes
    weights: np.ndarray
    length_weight: float
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability that a text is toxic."""
        scores = [np.zeros(0)]
        for found, text, size in word_features(texts):
            total = self.bias + self.length_weight * size / WORDS_UNIT
            if len(self.features):
                at = np.minimum(np.searchsorted(self.features, found), len(self.features) - 1)
                hit = self.features[at] == found
                total = total + np.bincount(text[hit], self.weights[at[hit]], len(size))
            scores.append(1 / (1 + np.exp(-np.clip(total, -500, 500))))
        return np.concatenate(scores)


def _telling_features(toxic: _Counts, other: _Counts, prior: float) -> np.ndarray:
    """Features about ``1 / prior`` times as frequent in toxic texts as in those of unknown kind.

    That is the ratio of what only toxic texts hold. Chance is allowed for by the number of texts.
    """
    names = np.unique(toxic.feature)
    if not len(names):
        return names
    a, b = toxic.among(names), other.among(names)
    texts_a, texts_b = np.bincount(a.feature, minlength=len(names)), np.bincount(b.feature, minlength=len(names))
    rate_a = np.bincount(a.feature, a.count, len(names)) / toxic.words.sum()
    rate_b = (np.bincount(b.feature, b.count, len(names)) + 0.5) / max(1, other.words.sum())
    certain = np.log(rate_a / rate_b) - SURE * np.sqrt(1 / texts_a + 1 / (texts_b + 0.5))
    return names[(texts_a >= 3) & (certain > np.log(0.5 / prior))]


def fit(toxic: _Counts, other: _Counts, prior: float, steps: int = STEPS) -> ToxicityModel:
    """Minimise the non-negative risk over toxic texts and texts of unknown kind.

    Without toxic texts, or anything that tells them from others, every text gets the prior.
    """
    bias = float(np.log(prior / (1 - prior)))
    nothing = ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), 0.0, bias)
    if not len(toxic.words) or not len(other.words):
        return nothing
    sides = [toxic, other]
    chosen = _telling_features(*sides, prior)
    if not len(chosen):
        return nothing
    sides = [s.among(chosen) for s in sides]
    k = len(chosen)
    weights = np.concatenate((np.zeros(k + 1), [bias]))
    mean, square = np.zeros_like(weights), np.zeros_like(weights)

    def risk(side: _Counts, label: int) -> tuple[float, np.ndarray]:
        """Mean sigmoid loss of one side taken as ``label``, and its gradient."""
        length = side.words / WORDS_UNIT
        margin = np.bincount(side.text, side.count * weights[side.feature], len(length)) + weights[k] * length + weights[-1]
        toxic = 1 / (1 + np.exp(-np.clip(margin, -500, 500)))
        slope = (1 - 2 * label) * toxic * (1 - toxic) / len(length)
        by_feature = np.bincount(side.feature, side.count * slope[side.text], k)
        return float(np.abs(toxic - label).mean()), np.concatenate((by_feature, [slope @ length, slope.sum()]))

    for step in range(1, steps + 1):
        _, toxic_as_toxic = risk(sides[0], 1)
        toxic_loss, toxic_as_clean = risk(sides[0], 0)
        other_loss, other_as_clean = risk(sides[1], 0)
        clean = other_as_clean - prior * toxic_as_clean
        g = prior * toxic_as_toxic + clean if other_loss - prior * toxic_loss >= 0 else -clean
        g[:k] += DECAY * weights[:k]
        mean, square = 0.9 * mean + 0.1 * g, 0.999 * square + 0.001 * g * g
        weights -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-9)
        weights[:k], weights[k] = np.maximum(weights[:k], 0), min(weights[k], 0)
    return ToxicityModel(chosen, weights[:k], float(weights[k]), float(weights[-1]))


def toxicity_scores(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label: str = "toxic",
    toxic_rows: int = TOXIC_ROWS,
    other_rows: int = OTHER_ROWS,
) -> DataFrame:
    """(id, held_out, score, predicted) for every row of ``docs``; only the text decides the score.

    The share of toxic texts is that of the labelled rows. Null counts as empty. Without toxic examples
    every score is that share. Repeated rows get equal scores. Other columns are ignored.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    known = learnable(labels.select(F.col(id_col).alias("id"), label), label, "id")
    share = known.agg(F.avg(label)).first()[0]
    prior = min(max(share or DEFAULT_PRIOR, 0.001), 0.5)
    toxic = sample(known.where(F.col(label) == 1).select("id"), toxic_rows, "id").withColumn("toxic", F.lit(True))
    unknown = docs.select("id").where(F.col("id").isNotNull() & ~held_out("id"))
    other = sample(unknown.distinct(), other_rows, "id").withColumn("toxic", F.lit(False))
    picked = materialize(toxic.union(other))  # at most toxic_rows + other_rows ids
    rows = docs.join(F.broadcast(picked), "id").where("text is not null").select("toxic", "text").distinct()
    rows = rows.select("toxic", _counts_column(F.col("text")).alias("c")).collect()
    model = fit(*[_Counts.joined([r.c for r in rows if r.toxic == side]) for side in (True, False)], prior)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(texts))

    scored = docs.select(F.col("id").alias(id_col), held_out("id").alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of the documents under ``root``, learned from their labels."""
    return toxicity_scores(read_raw(spark, root, "documents").select("doc_id", "text"), read_raw(spark, root, "labels"))
