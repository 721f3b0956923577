"""Secrets in texts: known shapes, and random strings found by character Markov models.

Known shapes are key assignments, access keys and long hexadecimal strings. Beyond them, every long run
of key characters is scored by two first-order character models, one of random strings and one of
ordinary identifiers and words; the mean log-likelihood ratio decides. Both models count the character
pairs of labelled samples taken from the texts themselves: the values found by shape, and the words of
the texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicspark.llm.textblocks import byte_blocks
from civicspark.sources.raw import read_raw

KINDS = ("assign", "access", "hex", "random")
ASSIGNMENT = re.compile(
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
ASSIGNED_CHARACTERS = 6
# Both runs are as long as they can be, so a run that is too short holds no longer one.
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX_STRING = re.compile(r"[0-9a-f]{24,}")
KEY_RUN = re.compile(r"[A-Za-z0-9+/_=-]{20,}")

# Mean log-likelihood ratio per character pair from which a run counts as random, and the weight of the
# uniform distribution in the model of random strings, which need not look like those seen.
RATIO = 0.7
UNIFORM_SHARE = 0.5

# The models see letters without case, and digits; other characters separate the parts of identifiers.
MODEL_CHARACTERS = b"abcdefghijklmnopqrstuvwxyz0123456789"
N = len(MODEL_CHARACTERS)
LEAST_PAIRS = 12
_CODES = np.full(256, -1, np.int64)
for _letters in (MODEL_CHARACTERS, MODEL_CHARACTERS.upper()):
    _CODES[np.frombuffer(_letters, np.uint8)] = np.arange(N)


def known_secrets(text: str) -> Iterator[tuple[int, int, int, int]]:
    """(start, kind, end, start of the secret value) of every secret with a known shape."""
    for m in ASSIGNMENT.finditer(text):
        if m.end(1) - m.start(1) >= ASSIGNED_CHARACTERS:
            yield m.start(), 0, m.end(), m.start(1)
    for kind, pattern in ((1, ACCESS_KEY), (2, HEX_STRING)):
        for m in pattern.finditer(text):
            yield m.start(), kind, m.end(), m.start()


def _pairs(data: np.ndarray) -> np.ndarray:
    """Codes of neighbouring letters and digits."""
    codes = _CODES[data]
    both = (codes[1:] >= 0) & (codes[:-1] >= 0)
    return (codes[:-1] * N + codes[1:])[both]


def _pair_counts(text: Column) -> Column:
    """array of (pair, in secrets, in all text), summed over a batch and given with its first row."""

    @F.arrow_udf("array<struct<pair: int, secret: bigint, all: bigint>>")
    def column(texts: pa.Array) -> pa.Array:
        secret, every = np.zeros(N * N, np.int64), np.zeros(N * N, np.int64)
        for data, _ in byte_blocks(texts):
            every += np.bincount(_pairs(data), minlength=N * N)
        for text in (t.as_py() or "" for t in texts):
            for _, _, end, start in known_secrets(text):
                value = text[start:end].encode("utf-8")
                secret += np.bincount(_pairs(np.frombuffer(value, np.uint8)), minlength=N * N)
        rows = [{"pair": int(k), "secret": int(secret[k]), "all": int(every[k])} for k in np.flatnonzero(every)]
        return pa.array([rows, *[[]] * (len(texts) - 1)][: len(texts)], pa.list_(pa.struct([("pair", pa.int32()), ("secret", pa.int64()), ("all", pa.int64())])))

    return column(text)


def log_ratios(secret: np.ndarray, ordinary: np.ndarray) -> np.ndarray:
    """Log-likelihood ratio of each character pair: random strings against ordinary words."""

    def following(counts: np.ndarray) -> np.ndarray:
        """Share of each next character; for rare characters it nears that in the whole sample."""
        counts = counts.reshape(N, N)
        overall = (counts.sum(0) + 0.5) / (counts.sum() + 0.5 * N)
        return (counts + overall) / (counts.sum(1, keepdims=True) + 1)

    random = (1 - UNIFORM_SHARE) * following(secret) + UNIFORM_SHARE / N
    return np.log(random / following(ordinary)).ravel()


def fit(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Pair ratios from the labelled strings of all texts. Only pair counts reach the driver."""
    counts = docs.select(F.explode(_pair_counts(F.col(text_col))).alias("c")).groupBy("c.pair")
    secret, every = np.zeros(N * N), np.zeros(N * N)
    for row in counts.agg(F.sum("c.secret").alias("secret"), F.sum("c.all").alias("every")).collect():
        secret[row.pair], every[row.pair] = row.secret, row.every
    return log_ratios(secret, np.maximum(every - secret, 0))


def secret_spans(text: str, ratios: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, kind, end) of every secret, in order.

    Random runs are sought between the known secrets, so one that is joined to a known secret by a key
    character is found too; it then includes that character.
    """
    known = sorted(s[:3] for s in known_secrets(text))
    spans, at = list(known), 0
    for start, _, end in [*known, (len(text), 0, len(text))]:
        for m in KEY_RUN.finditer(text, at, max(at, start)):
            pairs = _pairs(np.frombuffer(m.group().encode("ascii"), np.uint8))
            if len(pairs) >= LEAST_PAIRS and ratios[pairs].mean() > RATIO:
                spans.append((m.start(), 3, m.end()))
        at = max(at, end)
    return sorted(spans)


def find_secrets(docs: DataFrame, text_col: str = "text", ratios: np.ndarray | None = None) -> DataFrame:
    """``docs`` with a column ``secrets``: an array of (start, kind, end) in code points, end exclusive.

    Kinds are numbered as in ``KINDS``. Null and empty texts hold none. An existing column of that name
    is replaced. ``ratios`` are learned from ``docs`` where not given.
    """
    ratios = fit(docs, text_col) if ratios is None else ratios

    @F.arrow_udf("array<struct<start: bigint, kind: int, end: bigint>>")
    def spans(texts: pa.Array) -> pa.Array:
        rows = [[dict(zip(("start", "kind", "end"), s)) for s in secret_spans(t.as_py() or "", ratios)] for t in texts]
        return pa.array(rows, pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64())])))

    return docs.withColumn("secrets", spans(text_col))


def masked(text: str, spans: list[tuple[int, int, int]], mask: str) -> str:
    """``text`` with its spans (start, kind, end) replaced by ``mask``; overlapping ones are replaced as one."""
    parts, at = [], 0
    for start, _, end in spans:
        if start >= at:
            parts += [text[at:start], mask]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def redact(text: Column, ratios: np.ndarray, mask: str = "[secret]") -> Column:
    """``text`` with every secret replaced by ``mask``. Null stays null."""

    @F.arrow_udf("string")
    def column(texts: pa.Array) -> pa.Array:
        known = (t.as_py() for t in texts)
        return pa.array([None if t is None else masked(t, secret_spans(t, ratios), mask) for t in known], pa.string())

    return column(text)


def _joined(spans: str) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))))


def _count(kind: int) -> Column:
    """How many of the spans in ``base`` are of a kind."""
    return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document under ``root``: counts by shape, and all spans as kind:start:end."""
    found = find_secrets(read_raw(spark, root, "documents").select("doc_id", "text"))
    found = found.withColumn("base", F.filter("secrets", lambda s: s["kind"] < 3))
    return found.select("doc_id", *map(_count, range(3)), F.sha2(_joined("base"), 256).alias("base_sha256"), _joined("secrets").alias("spans"))
