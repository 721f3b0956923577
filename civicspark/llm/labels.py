"""Which labelled rows a classifier may learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HELD_OUT_OF = 5


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a row is kept for measuring: one id in five, by the CRC-32 of its decimal text."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % HELD_OUT_OF == 0, F.lit(False))


def learnable(labels: DataFrame, label: str, id_col: str = "doc_id") -> DataFrame:
    """(id, label) of the labelled rows that are not held out; one row for each id."""
    rows = labels.where(F.col(label).isNotNull() & F.col(id_col).isNotNull() & ~held_out(id_col))
    return rows.groupBy(id_col).agg(F.max(label).alias(label))


def sample(rows: DataFrame, limit: int, id_col: str = "doc_id") -> DataFrame:
    """At most ``limit`` rows, always the same ones, spread evenly over the ids."""
    return rows.orderBy(F.xxhash64(id_col), id_col).limit(limit)
