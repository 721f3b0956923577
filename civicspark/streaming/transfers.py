"""Streaming jobs over landed transfer elements.

Transfer elements land as files; a file of one month may arrive over several batches, weeks late.

* :func:`start_fact_stream` maintains the transfers fact table. Each micro-batch picks the first
  element per key among its own rows, merges them with the stored winners of the (year, month)
  slices it touches, and replaces only those slices: they are written to a folder of their own and take
  over together when all are complete. The merge is a ``min`` per key, so a lower position that arrives
  late still wins. A batch that was stopped midway has changed nothing, and one that was completed is skipped
  when it is repeated.
* :func:`start_totals_stream` keeps monthly totals with Structured Streaming state: a
  de-duplication on the fact key followed by an aggregation, so late elements still count in their
  file's month and nothing is dropped for lateness.

Progress lives in the checkpoint location, so a restart resumes without loss or duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from civicspark.config import TRANSFER_KEY
from civicspark.operators.geography import Geography
from civicspark.operators.relational import keep_first, materialize
from civicspark.plans.transfers import first_per_key, resolve_fields
from civicspark.schemas import SILVER
from civicspark.sources.versions import VersionedTable

RECORD_SCHEMA = "file_name string, pos bigint, record string, landed_at timestamp_ntz"
FACT_COLUMNS = SILVER["fact_federal_transfers"].fieldNames()
STATE_SCHEMA = T.StructType(
    [*SILVER["fact_federal_transfers"].fields, T.StructField("file_name", T.StringType()), T.StructField("pos", T.LongType())]
)
TOTALS_SCHEMA = "year bigint, month bigint, transfers bigint, total_amount double"


def read_landed(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Transfer elements as a stream of Parquet files landing under ``source`` (a folder or glob)."""
    reader = spark.readStream.schema(RECORD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def fact_slices(spark: SparkSession, output: str) -> VersionedTable:
    """The stored winners by month, each with the file and position that it came from."""
    return VersionedTable(spark, f"{output}/table", STATE_SCHEMA)


class SliceMerger:
    """Merges a batch into the stored winners of the (year, month) slices it touches."""

    def __init__(self, spark: SparkSession, output: str, geo: Geography, key=TRANSFER_KEY):
        self.table = fact_slices(spark, output)
        self.geo = geo
        self.key = key

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self.table.version() >= batch_id:
            return
        winners = materialize(first_per_key(resolve_fields(batch, self.geo), self.key).withColumn("part", F.concat_ws("-", "year", "month")))
        months = [r.part for r in winners.select("part").distinct().collect()]
        stored = self.table.read(months)
        if stored is not None:
            winners = keep_first(stored.unionByName(winners), [*self.key, "part"], ["file_name", "pos"])
        self.table.replace(winners.select(*STATE_SCHEMA.fieldNames(), "part"), months, version=batch_id)


def start_fact_stream(
    spark: SparkSession,
    source: str,
    output: str,
    geo: Geography,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the fact-table stream; ``output`` holds the table, its merge state and the checkpoint."""
    stream = read_landed(spark, source, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(SliceMerger(spark, output, geo)).option(
        "checkpointLocation", f"{output}/_checkpoint"
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_fact_table(spark: SparkSession, output: str) -> DataFrame:
    stored = fact_slices(spark, output).read()
    return stored.select(*FACT_COLUMNS) if stored is not None else spark.createDataFrame([], SILVER["fact_federal_transfers"])


class TotalsWriter:
    """Replaces the totals table with the complete result of each micro-batch (idempotent)."""

    def __init__(self, path: str):
        self.path = path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.select("year", "month", "transfers", "total_amount").write.mode("overwrite").parquet(self.path)


def monthly_totals(stream: DataFrame, geo: Geography, key=TRANSFER_KEY) -> DataFrame:
    """Streaming monthly totals over the fact key: one row per (year, month) with the number of keys
    that have an amount and the sum of their amounts."""
    resolved = resolve_fields(stream, geo).select(*key)
    distinct_keys = resolved.dropDuplicates(list(key))
    return distinct_keys.groupBy("year", "month").agg(
        F.count("transfer_amount").alias("transfers"), F.sum("transfer_amount").alias("total_amount")
    )


def start_totals_stream(
    spark: SparkSession,
    source: str,
    output: str,
    geo: Geography,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    totals = monthly_totals(read_landed(spark, source, max_files_per_trigger), geo)
    writer = (
        totals.writeStream.outputMode("complete")
        .foreachBatch(TotalsWriter(f"{output}/totals"))
        .option("checkpointLocation", f"{output}/_checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_totals(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.schema(TOTALS_SCHEMA).parquet(f"{output}/totals").where(F.col("transfers") > 0)
