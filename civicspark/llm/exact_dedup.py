"""Exact duplicates by composable polynomial fingerprints, confirmed by comparing the texts.

A text is read as a polynomial over its bytes at a fixed point, modulo two primes. Chunks are hashed
independently, and the hash of two neighbours is ``left + point ** len(left) * right``, so texts of
any length are hashed in pieces of bounded size. Rows whose fingerprint and length agree are then
compared with the group's first document chunk by chunk; a row that differs from it is grouped by its
SHA-256 instead, so a collision never removes a document.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicspark.llm.textblocks import byte_blocks, is_space
from civicspark.operators.relational import materialize
from civicspark.sources.raw import read_raw

CHUNK_BYTES = 1 << 16
PRIMES = (2_147_483_647, 2_147_483_629)  # below 2**31, so products fit in 64 bits
POINTS = (1_099_087_573, 1_442_695_041)


def _point_powers(point: int, prime: int) -> np.ndarray:
    powers = np.ones(CHUNK_BYTES, np.uint64)
    for done in (1 << k for k in range(16)):
        powers[done : 2 * done] = powers[:done] * np.uint64(pow(point, done, prime)) % np.uint64(prime)
    return powers


POWERS = [_point_powers(a, p) for a, p in zip(POINTS, PRIMES)]


def combine(left: tuple[int, int], left_bytes: int, right: tuple[int, int]) -> tuple[int, int]:
    """Fingerprint of two neighbouring pieces of text from theirs."""
    return tuple((a + pow(x, left_bytes, p) * b) % p for a, b, x, p in zip(left, right, POINTS, PRIMES))


def chunk_fingerprint(chunk: np.ndarray) -> tuple[int, int]:
    """Fingerprint of at most ``CHUNK_BYTES`` bytes. Each byte counts one more than its value."""
    values = chunk.astype(np.uint64) + np.uint64(1)
    return tuple(int((values * w[: len(chunk)]).sum() % np.uint64(p)) for w, p in zip(POWERS, PRIMES))


def fingerprint(text: np.ndarray) -> int:
    total = (0, 0)
    for at in range(0, len(text), CHUNK_BYTES):
        total = combine(total, at, chunk_fingerprint(text[at : at + CHUNK_BYTES]))
    return total[0] << 31 | total[1]


def normalized_texts(texts: pa.Array):
    """The bytes of each text with every run of white space replaced by one space."""
    for data, offsets in byte_blocks(texts):
        space = is_space(data)
        repeated = np.zeros(len(data), bool)
        repeated[1:] = space[1:] & space[:-1]
        repeated[offsets[:-1][offsets[:-1] < len(data)]] = False
        kept = ~repeated
        ends = np.concatenate(([0], np.cumsum(kept)))[offsets]
        data = np.where(space, np.uint8(32), data)[kept]
        for start, end in zip(ends[:-1], ends[1:]):
            yield data[start:end]


def _marks(text: Column) -> Column:
    @F.arrow_udf("struct<fingerprint: bigint, bytes: bigint, sha256: string>")
    def column(texts: pa.Array) -> pa.Array:
        rows = [(fingerprint(t), len(t), hashlib.sha256(t).hexdigest()) for t in normalized_texts(texts)]
        kinds = {"fingerprint": pa.int64(), "bytes": pa.int64(), "sha256": pa.string()}
        return pa.StructArray.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(kinds.values())], list(kinds))

    return column(text)


def _chunks(text: Column) -> Column:
    """A text's SHA-256 and its chunks, from one worker."""

    @F.arrow_udf("struct<sha256: string, parts: array<binary>>")
    def column(texts: pa.Array) -> pa.Array:
        digests, parts = [], []
        for t in normalized_texts(texts):
            digests.append(hashlib.sha256(t).hexdigest())
            parts.append([t[a : a + CHUNK_BYTES].tobytes() for a in range(0, len(t), CHUNK_BYTES)])
        return pa.StructArray.from_arrays([pa.array(digests, pa.string()), pa.array(parts, pa.list_(pa.binary()))], ["sha256", "parts"])

    return column(text)


def _differing(docs: DataFrame, marks: DataFrame) -> DataFrame:
    """(id, sha256) of rows whose text is not that of the first document with their fingerprint."""
    groups = materialize(marks.groupBy("fingerprint", "bytes").agg(F.min("id").alias("first"), F.count("*").alias("rows")).where("rows > 1 and first is not null"))
    members = marks.join(groups.drop("rows"), ["fingerprint", "bytes"]).where("id is not null").select("id", "first").distinct()
    parts = docs.join(members, "id").select("id", "first", _chunks(F.col("text")).alias("c"))
    parts = parts.select("id", "first", "c.sha256", F.posexplode("c.parts").alias("k", "part"))
    model = parts.where("id = first").select("first", "k", F.col("part").alias("model")).dropDuplicates(["first", "k"])
    compared = parts.where("id <> first").join(model, ["first", "k"], "left")
    return compared.where(~F.col("part").eqNullSafe(F.col("model"))).select("id", "sha256").distinct()


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, keep_id, group_size, kept, text_sha256) for every row of ``docs``, dropped ones too.

    Texts are equal when they are identical after replacing each run of white space by one space;
    null counts as empty. The row with the smallest id stays. Rows that repeat that id are all kept,
    and a row without an id stays only where its whole group has none. Other columns are ignored.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    marks = materialize(docs.select("id", _marks(F.col("text")).alias("m")).select("id", "m.*"))
    other = materialize(_differing(docs, marks)).select("id", "sha256", F.col("sha256").alias("apart"))
    marks = marks.join(other, ["id", "sha256"], "left").withColumn("apart", F.coalesce("apart", F.lit("")))
    key = ["fingerprint", "bytes", "apart"]
    # Only groups of several rows are joined back. They come from files, so Spark can split one that holds many rows.
    groups = materialize(marks.groupBy(*key).agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size")).where("group_size > 1"))
    keep_id = F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id"))
    return marks.join(groups, key, "left").select(
        F.col("id").alias(id_col),
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("id").eqNullSafe(keep_id).alias("kept"),
        F.col("sha256").alias("text_sha256"),
    )


def exact_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Which documents under ``root`` repeat another one."""
    return exact_duplicates(read_raw(spark, root, "documents").select("doc_id", "text"))
