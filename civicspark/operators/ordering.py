"""Tables in one order across all their files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window


def in_order(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``df`` sorted by ``columns``, ascending with nulls last, over all partitions.

    Rows are dealt out by ranges of the columns. A hash of the whole row comes last in the order, so
    rows that share all sort columns, however many, are spread over several partitions.
    """
    tie = F.xxhash64(*[F.col(f"`{c}`") for c in df.columns])
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in columns], tie)


def read_in_order(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A table written by :func:`in_order`, with each row's ``position`` in it.

    Positions count the rows of the files in the order of their names. Only one count for each file is
    gathered to find where each file begins.
    """
    rows = spark.read.schema(schema).parquet(path).select("*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    files = rows.groupBy("_file").agg(F.count("*").alias("_rows"))
    earlier = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("_file", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    return rows.join(files, "_file").select((F.col("_before") + F.col("_row")).alias("position"), *schema.fieldNames())
