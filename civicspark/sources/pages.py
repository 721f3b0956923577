"""Fetched API pages and JSON-array documents.

A landed page body is one JSON document, usually an array of records. Arrays cannot be split, so
one body is one row and must fit in a task; the job scales with the number of pages. Large arrays are read
element by element.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicspark.functions import json as J


def body_kind(body: Column) -> Column:
    """'array', 'empty_array', 'object', 'other' (another valid JSON value) or 'invalid'."""
    v = J.parse_strict(body)
    k = J.kind(v)
    n = F.size(J.array_elements(body, v))
    return (
        F.when(n > 0, "array")
        .when(v.isNull(), "invalid")
        .when(k.startswith("ARRAY"), "empty_array")
        .when(k.startswith("OBJECT"), "object")
        .otherwise("other")
    )


def explode_array(df: DataFrame, body_col: str = "body") -> DataFrame:
    """One row per element of a JSON-array body with its 0-based ``pos`` and ``record`` text.

    Bodies that are not valid JSON arrays give no rows.
    """
    others = [c for c in df.columns if c != body_col]
    return df.select(*others, F.posexplode(J.array_elements(body_col)).alias("pos", "element")).select(
        *others, F.col("pos").cast("int").alias("pos"), F.to_json("element").alias("record")
    )


def scan_json_array(landed_pages: DataFrame) -> DataFrame:
    """Explode every landed page whose body is a JSON array; repeated fetches each give their rows."""
    return explode_array(landed_pages.select("dataset", "page", "fetched_at", "body"))


def read_json_array_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read JSON-array files as ``(source_file, pos, record)``; files that are absent are skipped.

    Each file is read whole (``wholetext``), parsed once and exploded with element positions.
    """
    df = spark.read.text(paths, wholetext=True).select(
        F.col("_metadata.file_path").alias("source_file"), F.col("value").alias("body")
    )
    return explode_array(df)
