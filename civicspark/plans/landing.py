"""Landing jobs over fetched API pages: validation, consolidation, resumption and upserts.

Pages are keyed by ``(dataset, page)``; a page fetched more than once uses its latest fetch. Paged
downloads are taken from a start page upward and stop before the first page that is missing,
empty or unusable, after the page cap, or after the start page when the dataset is not paginated.
Stop pages are found with aggregations and one anti join per dataset, not by ranking all pages in
one partition; record offsets are running sums over the taken pages, which the cap bounds.

Page bodies are classified where they are read. Which fetch of a page counts, and which pages are taken, is
decided on narrow rows; bodies are then fetched for the chosen pages only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicspark.config import MAX_PAGES
from civicspark.functions import json as J
from civicspark.operators.relational import materialize
from civicspark.sources.lake import Lake, new_lake_root
from civicspark.sources.pages import body_kind
from civicspark.sources.raw import read_raw


def validate_pages(landed_pages: DataFrame) -> DataFrame:
    """Label every fetched page and decide whether it may land (``ok`` and ``header_only``)."""
    body = F.col("body")
    v = J.parse_strict(body)
    elements = J.array_elements(body, v)
    status = (
        F.when(body == "", "empty")
        .when(~F.lower(F.col("content_type")).contains("application/json"), "non_json")
        .when(v.isNull() & elements.isNull(), "invalid_json")
        .when(F.col("dataset").startswith("census") & (F.size(elements) < 2), "header_only")
        .otherwise("ok")
    )
    return landed_pages.select("dataset", "page", "fetched_at", status.alias("status")).withColumn(
        "landable", F.col("status").isin("ok", "header_only")
    )


FETCH = ["dataset", "page", "fetched_at"]


def page_index(landed_pages: DataFrame) -> DataFrame:
    """Every fetch with its body's kind, record count and MD5, without the body."""
    kind = body_kind(F.col("body"))
    n = F.when(F.col("kind") == "object", F.lit(1)).otherwise(F.coalesce(F.size(J.array_elements("body")), F.lit(0)))
    return landed_pages.withColumn("kind", kind).select(
        *FETCH, "requires_pagination", "kind", n.cast("bigint").alias("n_records"), F.md5("body").alias("md5")
    )


def latest_pages(index: DataFrame) -> DataFrame:
    """The latest fetch of each ``(dataset, page)``."""
    rest = [c for c in index.columns if c not in FETCH]
    latest = index.groupBy("dataset", "page").agg(F.max(F.struct("fetched_at", *rest)).alias("l"))
    return latest.select("dataset", "page", "l.*")


def take_pages(pages: DataFrame, starts: DataFrame, max_pages: int = MAX_PAGES) -> tuple[DataFrame, DataFrame]:
    """Apply the stop rules from each dataset's start page.

    ``pages`` comes from :func:`latest_pages`; ``starts`` has ``(dataset, start_page)``.
    Returns the taken pages (with ``offset``, the number of records before the page) and one row per
    dataset of ``starts`` with ``new_records``, ``last_taken`` and ``completed``.
    """
    p = pages.join(starts, "dataset").where(F.col("page") >= F.col("start_page"))
    keys = p.select("dataset", "page")
    nxt = keys.select("dataset", (F.col("page") + 1).alias("page"))
    gaps = nxt.join(keys, ["dataset", "page"], "left_anti").groupBy("dataset").agg(F.min("page").alias("gap"))
    per_ds = p.groupBy("dataset").agg(
        F.min(F.when(~F.col("kind").isin("array", "object"), F.col("page"))).alias("bad"),
        F.max(F.col("page") == F.col("start_page")).alias("has_start"),
        F.max("requires_pagination").alias("paginated"),
    )
    bounds = (
        starts.join(per_ds, "dataset", "left")
        .join(gaps, "dataset", "left")
        .withColumn(
            "stop",
            F.when(~F.coalesce(F.col("has_start"), F.lit(False)), F.col("start_page")).otherwise(
                F.least(F.col("gap"), F.coalesce(F.col("bad"), F.col("gap")))
            ),
        )
        .withColumn(
            "limit_page",
            F.when(F.coalesce(F.col("paginated"), F.lit(True)), F.col("start_page") + max_pages - 1).otherwise(F.col("start_page")),
        )
        .withColumn("last_allowed", F.least(F.col("stop") - 1, F.col("limit_page")))
    )
    taken = p.join(bounds.select("dataset", "last_allowed"), "dataset").where(F.col("page") <= F.col("last_allowed"))
    # Record offsets are a running sum over each dataset's pages. The window runs on the narrow
    # (dataset, page, n_records) rows, at most ``max_pages`` per dataset, and the offsets are joined
    # back on (dataset, page), so page bodies are spread by page rather than gathered per dataset.
    w = Window.partitionBy("dataset").orderBy("page").rowsBetween(Window.unboundedPreceding, -1)
    offsets = taken.select("dataset", "page", F.coalesce(F.sum("n_records").over(w), F.lit(0)).alias("offset"))
    taken = taken.join(offsets, ["dataset", "page"])
    totals = taken.groupBy("dataset").agg(F.sum("n_records").alias("new_records"), F.max("page").alias("last_taken"))
    stop_kind = pages.select("dataset", F.col("page").alias("stop"), F.col("kind").alias("stop_kind"))
    summary = (
        bounds.join(totals, "dataset", "left")
        .join(stop_kind, ["dataset", "stop"], "left")
        .select(
            "dataset",
            "start_page",
            F.coalesce(F.col("new_records"), F.lit(0)).cast("bigint").alias("new_records"),
            "last_taken",
            (
                (F.col("last_taken") == F.col("limit_page"))
                | (F.coalesce(F.col("stop_kind"), F.lit("missing")) == "empty_array")
            ).alias("completed"),
        )
    )
    return taken, summary


def bodies_of(fetches: DataFrame, landed_pages: DataFrame) -> DataFrame:
    """``fetches`` with the body of each; a fetch that was landed twice gives one row.

    The fetches are few and narrow, so where they are small Spark sends them to the bodies.
    """
    keyed = landed_pages.select(*FETCH, "body", F.md5("body").alias("md5"))
    return keyed.join(fetches, [*FETCH, "md5"]).dropDuplicates(FETCH)


def page_records(pages: DataFrame) -> DataFrame:
    """Records of pages with their body: array elements in order, or the lone object, as JSON text."""
    v = J.parse_strict("body")
    elements = F.when(F.col("kind") == "object", F.array(v)).otherwise(J.array_elements("body", v))
    others = [c for c in pages.columns if c not in ("body", "kind")]
    exploded = pages.select(*others, F.posexplode(elements).alias("pos", "element"))
    return exploded.withColumns({"page": F.col("page").cast("int"), "pos": F.col("pos").cast("int"), "record": F.to_json("element")}).drop("element")


def sequenced_records(taken: DataFrame, landed_pages: DataFrame) -> DataFrame:
    """Records of the pages that :func:`take_pages` took, each with its place ``seq`` in its dataset."""
    pages = bodies_of(taken.select(*FETCH, "md5", "offset", "kind"), landed_pages)
    return page_records(pages).select("dataset", (F.col("offset") + F.col("pos")).cast("bigint").alias("seq"), "page", "pos", "record")


def consolidate(landed_pages: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """Each dataset's pages from page 1, in order, as one record sequence."""
    index = materialize(latest_pages(page_index(landed_pages.where(F.col("page") >= 1))))
    starts = index.select("dataset").distinct().withColumn("start_page", F.lit(1).cast("bigint"))
    taken, _ = take_pages(index, starts, max_pages)
    return sequenced_records(materialize(taken), landed_pages)


def starting_points(datasets: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Where each dataset's download goes on, with its prior total and its checkpoint's values."""
    cp = datasets.join(checkpoints.select("dataset", "last_page", "total_records", "completed"), "dataset", "left")
    done = F.coalesce(F.col("completed"), F.lit(False))
    return cp.select(
        "dataset",
        F.when(done, F.col("last_page") + 1).otherwise(F.lit(1)).cast("bigint").alias("start_page"),
        F.when(done, F.col("total_records")).otherwise(F.lit(0)).alias("prior_total"),
        F.coalesce(F.col("last_page"), F.lit(0)).alias("cp_last_page"),
        F.coalesce(F.col("total_records"), F.lit(0)).alias("cp_total"),
        done.alias("cp_completed"),
    )


def advanced_checkpoints(starts: DataFrame, summary: DataFrame) -> DataFrame:
    """Checkpoints after taking pages; where nothing was taken they stay as they were."""
    any_taken = F.col("new_records") > 0
    return starts.join(summary.drop("start_page"), "dataset", "left").select(
        "dataset",
        "start_page",
        F.coalesce(F.col("new_records"), F.lit(0)).cast("bigint").alias("new_records"),
        F.when(any_taken, F.col("last_taken")).otherwise(F.col("cp_last_page")).cast("bigint").alias("last_page"),
        F.when(any_taken, F.col("prior_total") + F.col("new_records")).otherwise(F.col("cp_total")).cast("bigint").alias("total_records"),
        F.when(any_taken, F.col("completed")).otherwise(F.col("cp_completed")).alias("completed"),
    )


def resume_from_checkpoints(landed_pages: DataFrame, checkpoints: DataFrame, max_pages: int = MAX_PAGES) -> tuple[DataFrame, DataFrame]:
    """New records and advanced checkpoints for every dataset with pages or a checkpoint.

    A completed checkpoint resumes after its last page; otherwise the download restarts at page 1
    and the prior totals are reset. If nothing is taken the checkpoint stays as it was. The new
    records continue the dataset's sequence after its prior total.
    """
    index = materialize(latest_pages(page_index(landed_pages)))
    datasets = landed_pages.select("dataset").unionByName(checkpoints.select("dataset")).distinct()
    starts = starting_points(datasets, checkpoints)
    taken, summary = take_pages(index, starts.select("dataset", "start_page"), max_pages)
    taken = taken.join(starts.select("dataset", "prior_total"), "dataset").withColumn("offset", F.col("offset") + F.col("prior_total"))
    return sequenced_records(materialize(taken), landed_pages), advanced_checkpoints(starts, summary)


def content_hash_decisions(landed_pages: DataFrame, fast: bool = False) -> DataFrame:
    """Per page: MD5 of the latest fetch and whether it must land against the earliest (stored) fetch."""
    fetches = landed_pages.select(*FETCH, F.md5("body").alias("md5"))
    per_page = fetches.groupBy("dataset", "page").agg(
        F.max(F.struct("fetched_at", "md5")).alias("latest"),
        F.min(F.struct("fetched_at", "md5")).alias("stored"),
        F.count(F.lit(1)).alias("fetches"),
    )
    skip = (F.col("fetches") > 1) & (F.lit(fast) | (F.col("stored.md5") == F.col("latest.md5")))
    return per_page.select(
        "dataset", "page", "latest.md5", F.when(skip, "skip").otherwise("land").alias("action"), "latest.fetched_at"
    )


def expand_ranges(month_ranges: DataFrame, transfer_records: DataFrame) -> DataFrame:
    """One request per month of each configured range, named ``<stem>_YYYY_MM``, flagged when no
    transfer element with that file name has landed. Reversed ranges give no months."""
    start = F.try_to_date(F.concat(F.lit("01/"), F.col("start_month")), "dd/MM/yyyy")
    end = F.try_to_date(F.concat(F.lit("01/"), F.col("end_month")), "dd/MM/yyyy")
    ranges = month_ranges.where(F.col("start_month").isNotNull() & F.col("end_month").isNotNull()).select(
        "name",
        "filename",
        F.when(start <= end, F.sequence(start, end, F.expr("INTERVAL 1 MONTH"))).otherwise(F.array()).alias("months"),
    )
    has_ext = F.col("filename").rlike(r"\.[^./]*$")
    base = F.when(has_ext, F.regexp_extract("filename", r"^(.*)\.[^./]*$", 1)).otherwise(F.col("filename"))
    ext = F.when(has_ext, F.regexp_extract("filename", r"\.([^./]*)$", 1)).otherwise(F.lit(""))
    stem = F.regexp_replace(base, r"_[0-9]{4}$", "")
    months = ranges.select("name", stem.alias("stem"), ext.alias("ext"), F.explode("months").alias("m"))
    out = months.select(
        F.col("name").alias("source_name"),
        F.concat(F.col("stem"), F.lit("_"), F.date_format("m", "yyyy_MM")).alias("month_name"),
        "ext",
        F.date_format("m", "MM/yyyy").alias("mes_ano"),
    ).withColumn("file_name", F.concat(F.col("month_name"), F.lit("."), F.col("ext")))
    landed = transfer_records.select("file_name").distinct().withColumn("landed", F.lit(True))
    return out.join(landed, "file_name", "left").select(
        "source_name", "month_name", "file_name", "mes_ano", F.coalesce(F.col("landed"), F.lit(False)).alias("landed")
    )


# ---------------------------------------------------------------------------------------------
# Entry points over a raw root


def validate_payloads(spark: SparkSession, root: str) -> DataFrame:
    return validate_pages(read_raw(spark, root, "landed_pages"))


def consolidate_pages(spark: SparkSession, root: str) -> DataFrame:
    return consolidate(read_raw(spark, root, "landed_pages"))


PAGE_RECORDS = "dataset string, seq bigint, page int, pos int, record string"
PAYLOADS = "dataset string, page int, md5 string, fetched_at timestamp_ntz, body string"
# Payloads are stored in this many parts, by a hash of their page.
PAYLOAD_PARTS = 64


def append_new_pages(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    """Resume downloads from their checkpoints: add the new records to the lake's page records, then
    write the advanced checkpoints (records first, so a failure never advances a checkpoint).

    The checkpoints that the last run left in the lake take precedence over the raw ones. Records are
    stored by dataset and start page. A run that repeats one replaces that part, and a download that
    restarted at page 1 replaces all of its dataset's parts, so no record is stored twice.
    """
    lake = Lake(spark, lake_root or new_lake_root(spark))
    columns = ["dataset", "last_page", "total_records", "completed"]
    checkpoints = read_raw(spark, root, "page_checkpoints").select(columns)
    kept = lake.versioned("bronze", "page_checkpoints")
    if (stored := kept.read()) is not None:
        checkpoints = materialize(stored.select(columns).unionByName(checkpoints.join(stored, "dataset", "left_anti")))
    records, advanced = resume_from_checkpoints(read_raw(spark, root, "landed_pages"), checkpoints)
    advanced = materialize(advanced)

    table = lake.versioned("bronze", "page_records", PAGE_RECORDS)
    part = F.concat_ws(":", "start_page", "dataset")
    written = table.write(records.join(advanced.select("dataset", part.alias("part")), "dataset"))
    new = {r.dataset: r.start_page for r in advanced.where("new_records > 0").select("dataset", "start_page").collect()}  # one row for each dataset
    restarted = {dataset for dataset, start in new.items() if start == 1}
    old = [p for p in table.live() if p.split(":", 1)[1] in restarted and not p.startswith("1:")]
    table.switch(written, [f"{start}:{dataset}" for dataset, start in new.items()], removed=old)
    kept.replace(advanced.withColumn("last_updated", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss")))
    return advanced


def payload_part() -> Column:
    return F.pmod(F.xxhash64("dataset", "page"), F.lit(PAYLOAD_PARTS)).cast("string")


def upsert_by_content_hash(spark: SparkSession, root: str, fast: bool = False, lake_root: str | None = None) -> DataFrame:
    """Decide per page whether its latest payload must land, and store those payloads with their MD5.

    A payload replaces the one stored for its page; where the lake already holds the same MD5, nothing
    is written. Only the parts of the store that hold a changed page are rewritten.
    """
    lake = Lake(spark, lake_root or new_lake_root(spark))
    pages = read_raw(spark, root, "landed_pages")
    decisions = materialize(content_hash_decisions(pages, fast))
    landing = decisions.where("action = 'land'").drop("action")
    table = lake.versioned("bronze", "payloads", PAYLOADS)
    if (stored := table.read()) is not None:
        landing = landing.join(stored.select("dataset", "page", "md5"), ["dataset", "page", "md5"], "left_anti")
    changed = materialize(bodies_of(landing, pages).withColumn("part", payload_part()))
    parts = [r.part for r in changed.select("part").distinct().collect()]
    if parts:
        rows = changed.select("dataset", "page", "md5", "fetched_at", "body", "part")
        if stored is not None:
            rows = rows.unionByName(table.read(parts).join(changed, ["dataset", "page"], "left_anti"))
        table.replace(rows, parts)
    return decisions.select("dataset", "page", "md5", "action")


def expand_month_ranges(spark: SparkSession, root: str) -> DataFrame:
    return expand_ranges(read_raw(spark, root, "month_ranges"), read_raw(spark, root, "transfer_records"))


def scan_json_array(spark: SparkSession, root: str) -> DataFrame:
    from civicspark.sources.pages import scan_json_array as scan

    return scan(read_raw(spark, root, "landed_pages"))
