"""Relational building blocks: keep-first dedupe, zero-filled joins and materialized intermediates."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicspark.sources.lake import scratch_root

# The folder that holds each materialized DataFrame still in use here.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def keep_first(df: DataFrame, key: Sequence[str], order: Sequence[str], where: Column | None = None) -> DataFrame:
    """Keep the first row per ``key`` by ascending ``order`` (for example source file, then position).

    Implemented as ``min`` of a struct that leads with the order columns. This is an aggregation,
    so each task pre-aggregates its rows before the shuffle: a key holding a large share of the rows
    costs one row per task in the exchange, instead of one sorted window partition.

    ``where`` restricts the rows that may be kept. It is applied inside the aggregate rather than as
    a filter, so a condition on an expensive derived column is evaluated once per row instead of
    being pushed down and recomputed next to the scan.
    """
    key = list(key)
    order = list(order)
    rest = [c for c in df.columns if c not in key and c not in order]
    packed = F.struct(*[F.col(c) for c in order + rest])
    if where is not None:
        packed = F.when(where, packed)
    out = df.groupBy(*key).agg(F.min(packed).alias("_first"))
    if where is not None:
        out = out.where(F.col("_first").isNotNull())
    return out.select(*key, *[F.col(f"_first.{c}").alias(c) for c in order + rest])


def join_zero_fill(left: DataFrame, right: DataFrame, on: str | list[str], counts: Sequence[str]) -> DataFrame:
    """Left join aggregates onto a spine; missing counts become 0, other missing measures stay NULL."""
    return left.join(right, on, "left").fillna(0, subset=list(counts))


def materialize(df: DataFrame) -> DataFrame:
    """``df`` computed once into Parquet files under the shared checkpoint folder.

    For an intermediate result that several jobs or plan branches read (per-state rows,
    per-municipality counts, narrow rows parsed from raw JSON): each one then reads the written
    rows instead of recomputing them from the raw inputs, and a lost executor does not send the
    work back to the scans. Spark knows the size of what it reads back in bytes, so it broadcasts
    the side of a join only below ``spark.sql.autoBroadcastJoinThreshold``.
    """
    path = f"{scratch_root(df.sparkSession).rstrip('/')}/stage-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    # The files of the finished job's shuffles go only when the driver collects the plans that made them.
    df.sparkSession.sparkContext._jvm.System.gc()
    written = df.sparkSession.read.schema(df.schema).parquet(path)
    _folders[written] = path
    return written


def release(written: DataFrame) -> None:
    """Delete the files of a DataFrame that :func:`materialize` returned, once nothing will read it again."""
    context = written.sparkSession.sparkContext
    path = context._jvm.org.apache.hadoop.fs.Path(_folders.pop(written))
    path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
