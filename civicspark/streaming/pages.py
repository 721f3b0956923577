"""Streaming jobs over fetched API pages, which arrive in the order in which they were fetched.

* :func:`start_download_stream` keeps each dataset's downloaded records current. Fetches are appended as they
  come: narrow rows that say what each body is, and its records. Which pages a download has taken follows
  from the latest fetch of each page by the rules of :func:`civicspark.plans.landing.take_pages`, so a page fetched
  again replaces its earlier records, and one that became unusable withdraws them and those after it.
* :func:`start_payload_stream` keeps the store of raw payloads current: per page, a fetch lands when its body
  differs from the one that landed last.

Both write rows first and let them count with one entry in a table's log, numbered by batch. A batch that is
repeated after a failure replaces its own rows or is skipped, so progress is never lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from civicspark.config import MAX_PAGES
from civicspark.operators.relational import materialize
from civicspark.plans import landing
from civicspark.sources.versions import VersionedTable

PAGES = "dataset string, page int, fetched_at timestamp_ntz, content_type string, requires_pagination boolean, body string"
FETCHES = "dataset string, page int, fetched_at timestamp_ntz, requires_pagination boolean, kind string, n_records bigint, md5 string"
RECORDS = "dataset string, page int, fetched_at timestamp_ntz, md5 string, pos int, record string"
CHECKPOINTS = (
    "dataset string, start_page bigint, prior_total bigint, cp_last_page bigint, cp_total bigint, cp_completed boolean, "
    "new_records bigint, last_page bigint, total_records bigint, completed boolean"
)
PAYLOADS = "dataset string, page int, md5 string, landed_at timestamp_ntz, versions bigint, body string"
STARTS = ["dataset", "start_page", "prior_total", "cp_last_page", "cp_total", "cp_completed"]


def read_pages(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Fetched pages as a stream of Parquet files landing under ``source`` (a folder or glob)."""
    reader = spark.readStream.schema(PAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _started(stream: DataFrame, store, output: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(store).option("checkpointLocation", f"{output}/_checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


class DownloadStore:
    """Fetches, their records, and one checkpoint for each dataset, under ``output``.

    ``checkpoints`` (dataset, last_page, total_records, completed) say where downloads stood before the
    stream's first run; later runs go on from the stored ones.
    """

    def __init__(self, spark: SparkSession, output: str, checkpoints: DataFrame, max_pages: int = MAX_PAGES):
        self.fetches = VersionedTable(spark, f"{output}/fetches", FETCHES)
        self.rows = VersionedTable(spark, f"{output}/records", RECORDS)
        self.kept = VersionedTable(spark, f"{output}/checkpoints", CHECKPOINTS)
        self.first = checkpoints
        self.max_pages = max_pages

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self.kept.version() >= batch_id:
            return
        part = F.lit(str(batch_id)).alias("part")
        index = materialize(landing.page_index(batch))
        usable = landing.bodies_of(index.where("n_records > 0").drop("requires_pagination", "n_records").dropDuplicates(landing.FETCH), batch)
        self.rows.replace(landing.page_records(usable).select("dataset", "page", "fetched_at", "md5", "pos", "record", part), [str(batch_id)], version=batch_id)
        self.fetches.replace(index.select("*", part), [str(batch_id)], version=batch_id)

        touched = index.select("dataset").distinct()
        stored = self.kept.read()
        if stored is None:
            every = touched.union(self.first.select("dataset")).distinct()
            starts = materialize(landing.starting_points(every, self.first))
            unchanged = None
        else:
            fresh = landing.starting_points(touched.join(stored, "dataset", "left_anti"), self.first)
            starts = materialize(stored.join(touched, "dataset", "left_semi").select(STARTS).unionByName(fresh))
            unchanged = stored.drop("part").join(touched, "dataset", "left_anti")
        latest = materialize(landing.latest_pages(self.fetches.read().drop("part").join(touched, "dataset", "left_semi")))
        _, summary = landing.take_pages(latest, starts.select("dataset", "start_page"), self.max_pages)
        advanced = landing.advanced_checkpoints(starts, summary).join(starts.drop("start_page"), "dataset").select(*CHECKPOINT_COLUMNS)
        self.kept.replace(advanced if unchanged is None else advanced.unionByName(unchanged), version=batch_id)

    def checkpoints(self) -> DataFrame:
        return self.kept.read().select("dataset", "start_page", "new_records", "last_page", "total_records", "completed")

    def records(self) -> DataFrame:
        """(dataset, page, pos, record) of all pages that the downloads have taken since the first run."""
        taken = self.checkpoints().where("new_records > 0").select("dataset", "start_page", "last_page")
        latest = landing.latest_pages(self.fetches.read().drop("part")).select("dataset", "page", "fetched_at", "md5")
        pages = latest.join(taken, "dataset").where("page between start_page and last_page").drop("start_page", "last_page")
        # A fetch that was landed twice, in different batches, has its records twice.
        rows = self.rows.read().join(pages, ["dataset", "page", "fetched_at", "md5"])
        return rows.groupBy("dataset", "page", "pos").agg(F.min("record").alias("record"))


CHECKPOINT_COLUMNS = [c.split()[0] for c in CHECKPOINTS.split(", ")]


def start_download_stream(
    spark: SparkSession, source: str, output: str, checkpoints: DataFrame, max_files_per_trigger: int | None = None, available_now: bool = True
) -> StreamingQuery:
    """Start the stream of downloaded records; ``output`` holds its :class:`DownloadStore` and progress."""
    return _started(read_pages(spark, source, max_files_per_trigger), DownloadStore(spark, output, checkpoints), output, available_now)


class PayloadStore:
    """The payload that landed last for each page, with its MD5, landing time and number of versions."""

    def __init__(self, spark: SparkSession, output: str):
        self.table = VersionedTable(spark, f"{output}/payloads", PAYLOADS)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self.table.version() >= batch_id:
            return
        key = ["dataset", "page"]
        usable = landing.validate_pages(batch).where("landable").select(*landing.FETCH).distinct()
        fetches = batch.select(*landing.FETCH, F.md5("body").alias("md5")).join(usable, landing.FETCH).distinct()
        stored = self.table.read()
        if stored is not None:
            known = stored.select(*key, F.col("landed_at").alias("fetched_at"), "md5", F.col("versions").alias("before"))
            fetches = fetches.withColumn("before", F.lit(None).cast("bigint")).unionByName(known.join(fetches.select(key).distinct(), key, "left_semi"))
        else:
            fetches = fetches.withColumn("before", F.lit(None).cast("bigint"))
        # In the order of fetching, after the stored payload: a fetch lands when its body is another one.
        order = Window.partitionBy(*key).orderBy(F.col("before").isNull(), "fetched_at", "md5")
        lands = F.col("before").isNull() & ~F.col("md5").eqNullSafe(F.lag("md5").over(order))
        landed = fetches.withColumn("lands", lands).groupBy(*key).agg(
            F.max(F.when(F.col("lands"), F.struct("fetched_at", "md5"))).alias("last"),
            (F.coalesce(F.max("before"), F.lit(0)) + F.count_if("lands")).alias("versions"),
        )
        landed = materialize(landed.where("last is not null").select(*key, "last.*", "versions"))
        new = landing.bodies_of(landed, batch).select(*key, "md5", F.col("fetched_at").alias("landed_at"), "versions", "body", landing.payload_part().alias("part"))
        new = materialize(new)
        parts = [r.part for r in new.select("part").distinct().collect()]
        if stored is not None:
            new = new.unionByName(self.table.read(parts).join(landed, key, "left_anti"))
        self.table.replace(new, parts, version=batch_id)

    def payloads(self) -> DataFrame:
        stored = self.table.read()
        return stored.drop("part") if stored is not None else self.table.spark.createDataFrame([], PAYLOADS)


def start_payload_stream(
    spark: SparkSession, source: str, output: str, max_files_per_trigger: int | None = None, available_now: bool = True
) -> StreamingQuery:
    """Start the stream of raw payloads; ``output`` holds its :class:`PayloadStore` and progress."""
    return _started(read_pages(spark, source, max_files_per_trigger), PayloadStore(spark, output), output, available_now)
