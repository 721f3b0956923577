"""Page streams against one batch run, for any cut into batches, repeated batches and failures between steps."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from civicspark.plans import landing
from civicspark.sources.lake import new_lake_root
from civicspark.sources.versions import VersionedTable
from civicspark.streaming.pages import PAGES, DownloadStore, PayloadStore

CHECKPOINTS = "dataset string, last_page bigint, total_records bigint, completed boolean"
BODIES = ['[{"k":1}]', '[{"k":1},{"k":2}]', '{"k":3}', "[]", "<html>", "", '[{"k":4}]']


def fetched(count):
    """Made-up fetches in order: few datasets and pages, so that pages are fetched again with other bodies."""
    rng = random.Random(8)
    weights = [5, 5, 3, 2, 1, 1, 5]
    for hour in range(count):
        body = rng.choices(BODIES, weights)[0]
        yield rng.choice("abc"), rng.randint(1, 4), dt.datetime(2024, 1, 1) + dt.timedelta(hours=hour), "application/json", True, body


def in_batches(spark, store, rows, cuts):
    for batch_id, (start, end) in enumerate(zip([0, *cuts], [*cuts, len(rows)])):
        batch = spark.createDataFrame(rows[start:end], PAGES)
        store(batch, batch_id)
        if batch_id == 1:
            store(batch, batch_id)  # repeated after it was completed


def test_downloads_equal_one_batch_run(spark):
    rows = list(fetched(45))
    checkpoints = spark.createDataFrame([("b", 1, 7, True), ("c", 2, 5, False), ("d", 3, 9, True)], CHECKPOINTS)
    records, expected = landing.resume_from_checkpoints(spark.createDataFrame(rows, PAGES), checkpoints)
    want = sorted(tuple(r) for r in records.select("dataset", "page", "pos", "record").collect())
    for cuts in ([20, 21], [44]):
        store = DownloadStore(spark, new_lake_root(spark), checkpoints)
        in_batches(spark, store, rows, cuts)
        assert sorted(tuple(r) for r in store.records().collect()) == want and want
        columns = ["dataset", "last_page", "total_records", "completed"]
        assert sorted(tuple(r) for r in store.checkpoints().select(columns).collect()) == sorted(tuple(r) for r in expected.select(columns).collect())


def test_interrupted_batch_is_repeated_without_repeats(spark, monkeypatch):
    rows = list(fetched(30))
    checkpoints = spark.createDataFrame([], CHECKPOINTS)
    whole, broken = (DownloadStore(spark, new_lake_root(spark), checkpoints) for _ in range(2))
    whole(spark.createDataFrame(rows, PAGES), 0)
    switch = VersionedTable.switch

    def fail(table, *args, **kwargs):
        if table is broken.kept:
            raise OSError("connection lost")
        switch(table, *args, **kwargs)

    with monkeypatch.context() as m, pytest.raises(OSError):
        m.setattr(VersionedTable, "switch", fail)
        broken(spark.createDataFrame(rows, PAGES), 0)
    broken(spark.createDataFrame(rows, PAGES), 0)
    assert sorted(map(tuple, broken.records().collect())) == sorted(map(tuple, whole.records().collect()))


def test_payload_versions_count_changes(spark):
    start = dt.datetime(2024, 1, 1)
    bodies = ["[1]", "[2]", "[2]", "<html>", "[2]", "[1]", "[1]"]
    rows = [("a", 1, start + dt.timedelta(hours=k), "application/json", True, b) for k, b in enumerate(bodies)]
    rows.append(("b", 2, start, "text/html", True, "[1]"))
    rows.sort(key=lambda r: r[2])
    for cuts in ([1, 2, 5], [7], [3, 6]):
        store = PayloadStore(spark, new_lake_root(spark))
        in_batches(spark, store, rows, cuts)
        assert [(r.dataset, r.page, r.body, r.landed_at, r.versions) for r in store.payloads().collect()] == [("a", 1, "[1]", start + dt.timedelta(hours=5), 3)]
