"""From raw documents to training sequences: filter, remove duplicates, redact secrets, pack.

Each stage takes the documents that the one before it kept and returns documents with the same columns;
the last returns packed pieces. Between stages the documents are written as Parquet and read again.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicspark.llm import bpe, exact_dedup, ngram_join, packing, quality, secrets
from civicspark.sources.lake import scratch_root
from civicspark.sources.raw import read_raw


def _without(docs: DataFrame, copies: DataFrame, stays: str) -> DataFrame:
    """``docs`` without the ids of which no row of ``copies`` stays; rows without an id stay."""
    dropped = copies.groupBy("doc_id").agg(F.max(F.expr(stays)).alias("stays")).where("not stays").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model, learned from the labels, does not reject."""
    model = quality.fit_quality(docs, read_raw(spark, sf_dir, "labels"))
    return docs.where(quality.score_column(F.col("text"), model) >= quality.THRESHOLD)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first of every group of documents with the same text."""
    return _without(docs, exact_dedup.exact_duplicates(docs), "kept")


def dissimilar_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of every group of near duplicates."""
    return _without(docs, ngram_join.near_duplicate_components(docs), "component_id = doc_id")


def documents_without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets in their texts replaced by a mark."""
    both = docs.select(F.struct(*docs.columns).alias("doc"), secrets.redact(F.col("text"), secrets.fit(docs)).alias("text"))
    length = F.when(F.col("text").eqNullSafe(F.col("doc.text")), F.col("doc.n_chars")).otherwise(F.char_length("text"))
    changed = {"text": F.col("text"), "n_chars": length.cast("bigint")}
    return both.select(*[changed.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns])


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Which part of which document lies where in which training sequence."""
    return packing.pack_documents(docs, bpe.default_vocabulary())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality classifier", good_documents),
    ("exact dedup", distinct_documents),
    ("n-gram Jaccard join", dissimilar_documents),
    ("secret scans", documents_without_secrets),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents under ``sf_dir``; the result of each is kept in the shared folder."""
    folder = f"{scratch_root(spark).rstrip('/')}/corpus-{uuid.uuid4().hex[:12]}"
    docs = read_raw(spark, sf_dir, "documents")
    for k, (_, stage) in enumerate(STAGES):
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{folder}/{k}")
        docs = spark.read.schema(result.schema).parquet(f"{folder}/{k}")
    return docs
