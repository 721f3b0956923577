"""Reading the raw input tables of the lake.

Each raw table is stored as ``<root>/<name>.parquet``. Reads are lazy; Catalyst pushes column
pruning and filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civicspark.operators.geography import Geography


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A raw table. Its JSON records may repeat a key, of which the last value then counts."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def geography(spark: SparkSession, root: str) -> Geography:
    return Geography(read_raw(spark, root, "geo_states"))
