"""Landing jobs run twice into one lake, and the judging of malformed and repeated JSON."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from civicspark.functions import json as J
from civicspark.plans import landing
from civicspark.sources.lake import Lake, new_lake_root
from civicspark.sources.raw import read_raw

PAGES = "dataset string, page int, fetched_at timestamp, content_type string, requires_pagination boolean, body string"
CHECKPOINTS = "dataset string, last_page bigint, total_records bigint, last_updated string, completed boolean"


def raw_root(spark, pages, checkpoints=()):
    """A raw folder with made-up pages (dataset, page, hour fetched, body) and checkpoints."""
    root = new_lake_root(spark, "raw")
    rows = [(d, p, dt.datetime(2024, 1, 1, h), "application/json", True, b) for d, p, h, b in pages]
    spark.createDataFrame(rows, PAGES).write.parquet(f"{root}/landed_pages.parquet")
    spark.createDataFrame(list(checkpoints), CHECKPOINTS).write.parquet(f"{root}/page_checkpoints.parquet")
    return root


def stored(spark, lake, name, *columns):
    return sorted(tuple(r) for r in Lake(spark, lake).read("bronze", name).select(*columns).collect())


def test_second_append_adds_nothing(spark):
    root = raw_root(spark, [("a", 1, 0, '[{"k":1},{"k":2}]'), ("a", 2, 0, '[{"k":3}]'), ("a", 3, 0, "[]"), ("b", 1, 0, '[{"k":9}]')])
    lake = new_lake_root(spark)
    landing.append_new_pages(spark, root, lake).collect()
    first = stored(spark, lake, "page_records", "dataset", "seq", "record")
    assert [r[:2] for r in first] == [("a", 0), ("a", 1), ("a", 2), ("b", 0)]
    again = {r.dataset: r for r in landing.append_new_pages(spark, root, lake).collect()}
    assert stored(spark, lake, "page_records", "dataset", "seq", "record") == first
    assert (again["a"].start_page, again["a"].new_records, again["a"].total_records) == (3, 0, 3)


def test_resumes_beyond_the_page_cap(spark):
    root = raw_root(spark, [("a", 1001, 0, '[{"k":1}]'), ("a", 1002, 0, "[]")], [("a", 1000, 5000, "", True)])
    row = landing.append_new_pages(spark, root).first()
    assert (row.start_page, row.new_records, row.last_page, row.total_records) == (1001, 1, 1001, 5001)


def test_upsert_replaces_changed_payloads_only(spark):
    lake = new_lake_root(spark)
    old = raw_root(spark, [("a", 1, 0, "[1]"), ("a", 2, 0, "[2]"), ("b", 1, 0, "[3]")])
    for _ in range(2):
        landing.upsert_by_content_hash(spark, old, lake_root=lake).collect()
        assert stored(spark, lake, "payloads", "dataset", "page", "body") == [("a", 1, "[1]"), ("a", 2, "[2]"), ("b", 1, "[3]")]
    new = raw_root(spark, [("a", 1, 1, "[10]"), ("a", 2, 1, "[2]")])
    landing.upsert_by_content_hash(spark, new, lake_root=lake).collect()
    assert stored(spark, lake, "payloads", "dataset", "page", "body") == [("a", 1, "[10]"), ("a", 2, "[2]"), ("b", 1, "[3]")]


@pytest.mark.parametrize("text", ['[{"a":1}]]', '{"a":1}]', "1],[2", "[1] [2]", "1,2", "", "[1,", '[1],"end of document"'])
def test_malformed_json_is_rejected(spark, text):
    assert spark.range(1).select(J.parse_strict(F.lit(text)).isNull()).first()[0]


def test_last_value_of_a_repeated_key_counts(spark, sf001):
    read_raw(spark, sf001, "geo_states")
    value = spark.range(1).select(F.to_json(J.parse_strict(F.lit(' {"a":1,"a":2} ')))).first()[0]
    assert json.loads(value) == {"a": 2}


@pytest.mark.parametrize("opening, closing, valid", [("[", "7] ", True), ("<html>", "", False), ("[", "7][", False), ("[", "7", False)])
def test_large_pages_are_read_or_labelled(spark, opening, closing, valid):
    element = '{"k":"' + "x" * 990 + '"},'
    text = F.concat(F.lit(opening), F.repeat(F.lit(element), (F.col("id") + 17_000).cast("int")), F.lit(closing))
    page = spark.range(1).select(
        F.lit("a").alias("dataset"), F.lit(1).alias("page"), F.current_timestamp().alias("fetched_at"), F.lit("application/json").alias("content_type"), text.alias("body")
    )
    assert landing.validate_pages(page).first().status == ("ok" if valid else "invalid_json")
    # The last element, read from the whole page at once, and element by element as for pages beyond any VARIANT.
    for parsed in (None, F.lit(None).cast("variant")):
        last = F.try_element_at(J.array_elements("body", parsed), F.lit(-1))
        assert page.select(F.try_variant_get(last, "$", "int")).first()[0] == (7 if valid else None)


def test_restarted_download_replaces_what_later_runs_added(spark):
    lake = new_lake_root(spark)
    first = [("a", 1, 0, '[{"k":1}]'), ("a", 2, 0, '[{"k":2}]'), ("a", 3, 0, "[]"), ("b", 1, 0, '[{"k":9}]'), ("b", 2, 0, "[]")]
    second = [*first, ("a", 3, 1, '[{"k":3}]')]
    starts = []
    for pages in (first, second, second):
        rows = {r.dataset: r for r in landing.append_new_pages(spark, raw_root(spark, pages), lake).collect()}
        starts.append(rows["a"].start_page)
    assert starts == [1, 3, 1] and rows["a"].total_records == 3
    assert stored(spark, lake, "page_records", "dataset", "seq", "record") == [("a", k, f'{{"k":{k + 1}}}') for k in range(3)] + [("b", 0, '{"k":9}')]
