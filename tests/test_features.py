"""Yearly features, dated versions of the transfers and regional patterns, against plain restatements."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from civicspark.plans import features, impact, transfer_versions
from civicspark.plans.transfers import fact_federal_transfers
from civicspark.schemas import SILVER
from civicspark.sources.lake import new_lake_root
from civicspark.sources.raw import geography, read_raw
from civicspark.sources.versions import VersionedTable


def test_features_count_nothing_later_than_their_year(spark):
    rng = random.Random(6)
    towns = [("1", "35", 10, 5.0, 1.5), ("2", "35", None, None, None), ("3", "41", 7, 1.0, 0.0)]
    paid = [(rng.choice(["1", "2", None, "9"]), rng.choice([2013, 2015, 2016]), rng.randint(1, 3), float(rng.randint(1, 99)), "", rng.choice(["a", "A", "b", None])) for _ in range(60)]
    barred = [(f"s{k % 25}", "35" if k % 3 else None, dt.date(2012 + k % 5, 1 + k % 12, 31 if k % 12 == 11 else 5), None if k % 4 else dt.date(2014 + k % 3, 12, 30 + k % 2)) for k in range(50)]
    got = features.municipality_features(
        spark.createDataFrame(towns, "municipality_code string, state_code string, population_2010 bigint, avg_income_2010 double, income_change_pct double"),
        spark.createDataFrame(paid, "municipality_code string, year bigint, month bigint, transfer_amount double, transfer_type string, source_agency string"),
        spark.createDataFrame(barred, "sanction_id string, state_code string, sanction_start_date date, sanction_end_date date"),
    )
    want = []
    for code, state, *outcomes in towns:
        for year in sorted({p[1] for p in paid}):
            own = [p for p in paid if p[0] == code and p[1] <= year]
            end = dt.date(year, 12, 31)
            active = {s for s, place, a, b in barred if place == state and a <= end and (b is None or b >= end)}
            agencies = {p[5] for p in own} - {None}
            want.append((code, year, state, len(own), sum(p[3] for p in own), len({p[1:3] for p in own}), len(agencies), len(active), *outcomes))
    assert sorted(map(tuple, got.collect()), key=lambda r: r[:2]) == want


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_each_version_is_the_fact_table_of_its_day(spark, request, which):
    root = request.getfixturevalue(which)
    records, geo = read_raw(spark, root, "transfer_records"), geography(spark, root)
    # Landing times are spread over more years, so that versions differ.
    records = records.withColumn("landed_at", F.col("landed_at") + F.make_ym_interval(F.pmod(F.hash("pos", "file_name"), F.lit(3))))
    table = VersionedTable(spark, new_lake_root(spark), transfer_versions.SCHEMA)
    transfer_versions.publish_versions(records, geo, table)
    report = sorted(transfer_versions.version_report(table).collect())
    assert len(report) >= 3 and report[0].added == report[0].records and report[0].changed == 0
    columns, key = SILVER["fact_federal_transfers"].fieldNames(), ["year", "month", "transfer_type", "transfer_amount"]
    before = {}
    for row in report[:2] + report[-1:]:
        stored = table.read(version=row.version_year).select(*columns)
        fact = fact_federal_transfers(records.where(F.year("landed_at") <= row.version_year), geo).select(*columns)
        now = {tuple(r[c] for c in key): tuple(r) for r in fact.collect()}
        assert sorted(map(str, now.values())) == sorted(str(tuple(r)) for r in stored.collect())
        assert row.records == len(now) and row.total_amount == pytest.approx(sum(k[3] for k in now))
        if row in report[:2]:
            assert row.added == len(now.keys() - before.keys())
            assert row.changed == sum(now[k] != before[k] for k in now.keys() & before.keys())
        before = now
    assert any(r.changed for r in report)


def test_patterns_equal_sums_over_pairs(spark):
    rng = random.Random(1)
    towns = [(str(k), f"{k % 7}", rng.gauss(k % 7, 2), k % 5 == 0) for k in range(40)]
    scored = spark.createDataFrame(towns, "municipality_code string, state_code string, residual double, anomaly boolean")
    dim = scored.select("municipality_code", (F.col("state_code") % 2).cast("int").cast("string").alias("region_code"))
    got = {(r.level, r.area_code): r for r in impact.area_patterns(scored, dim).collect()}
    for level, area in (("state", lambda t: t[1]), ("region", lambda t: str(int(t[1]) % 2))):
        pairs = [(a[2], b[2]) for a in towns for b in towns if a is not b and area(a) == area(b)]
        clustering = len(towns) / len(pairs) * sum(a * b for a, b in pairs) / sum(t[2] ** 2 for t in towns)
        for name in {area(t) for t in towns}:
            own, r = [t for t in towns if area(t) == name], got.pop((level, name))
            assert (r.municipalities, r.anomalies) == (len(own), sum(t[3] for t in own))
            assert (r.mean_residual, r.clustering) == pytest.approx((sum(t[2] for t in own) / len(own), clustering))
    assert not got and impact.area_patterns(scored.limit(0), dim).count() == 0
    alone = impact.area_patterns(scored.limit(1), dim).collect()
    assert [r.clustering for r in alone] == [None, None]
