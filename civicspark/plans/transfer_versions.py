"""Dated versions of the transfers fact table: what was known at the end of each year.

Late records can add transfers, and can also change known ones: of the records that share a key the first
by file and position counts, and it may land after others. Each version is built from the one before
and the records that landed since, so raw records are parsed once for all versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicspark.config import TRANSFER_KEY
from civicspark.operators.geography import Geography
from civicspark.operators.relational import keep_first, materialize
from civicspark.plans.transfers import resolve_fields
from civicspark.schemas import SILVER
from civicspark.sources.transfers import monthly_records
from civicspark.sources.versions import VersionedTable

VALUES = ["municipality_code", "source_agency"]
# The fact table, where each row was found, and what the version did to it: 'added', 'changed' or null.
SCHEMA = T.StructType(
    [
        *SILVER["fact_federal_transfers"].fields,
        T.StructField("file_name", T.StringType()),
        T.StructField("pos", T.LongType()),
        T.StructField("change", T.StringType()),
    ]
)


def next_version(known: DataFrame, landed: DataFrame, key: tuple[str, ...] = TRANSFER_KEY) -> DataFrame:
    """The table ``known`` with newly ``landed`` records, the first of each key."""
    both = known.withColumn("_known", F.lit(True)).unionByName(landed.withColumn("_known", F.lit(False)), allowMissingColumns=True)
    found = both.groupBy(*key).agg(
        F.min(F.struct("file_name", "pos", *VALUES)).alias("now"), F.min(F.when(F.col("_known"), F.struct(*VALUES))).alias("before")
    )
    same = F.struct(*[F.col(f"now.{c}") for c in VALUES]).eqNullSafe(F.col("before"))
    change = F.when(F.col("before").isNull(), "added").when(~same, "changed")
    return found.select(*key, "now.*", change.alias("change")).select(*SCHEMA.fieldNames())


def publish_versions(records: DataFrame, geo: Geography, table: VersionedTable) -> None:
    """Write one complete version for every year in which monthly ``records`` landed, numbered by the year.

    A version takes over in one step once it is written; if a build fails, the last complete one stays
    current. Records without a landing time are in no version.
    """
    landed = F.year("landed_at").alias("landed_year")
    years = monthly_records(records.where("landed_at is not null")).select(landed).distinct().collect()
    resolved = resolve_fields(records.where("landed_at is not null"), geo, keep=["landed_at"]).withColumn("landed_year", landed)
    firsts = keep_first(resolved.drop("landed_at"), ["landed_year", *TRANSFER_KEY], ["file_name", "pos"], F.col("transfer_amount").isNotNull())
    firsts = materialize(firsts)
    known = table.spark.createDataFrame([], SCHEMA)
    for year in sorted(r.landed_year for r in years):
        written = table.write(next_version(known, firsts.where(F.col("landed_year") == year).drop("landed_year")))
        table.switch(written, version=year)
        known = table.written([written]).select(*SCHEMA.fieldNames())


def version_report(table: VersionedTable) -> DataFrame:
    """For each version its rows and total amount, and how many rows it added and changed."""
    versions = table.log().select(F.col("version").cast("int").alias("version_year"), "written")
    folders = [r.written for r in versions.collect()]
    counts = ["records", "added", "changed"]
    if not folders:
        return versions.select("version_year", F.lit(0).cast("bigint").alias("records"), F.lit(0.0).alias("total_amount"), *[F.lit(0).cast("bigint").alias(c) for c in counts[1:]])
    found = table.written(folders).groupBy("written").agg(
        F.count("*").alias("records"),
        F.sum("transfer_amount").alias("total_amount"),
        *[F.count_if(F.col("change") == c).alias(c) for c in counts[1:]],
    )
    return versions.join(found, "written", "left").fillna(0).select("version_year", "records", "total_amount", "added", "changed")
