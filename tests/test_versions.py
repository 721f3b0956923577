"""Versioned tables, what survives a failure between their steps, and tables in one order."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from civicspark.operators.ordering import in_order, read_in_order
from civicspark.plans.integrity import lake_integrity
from civicspark.plans.publish import publish
from civicspark.schemas import SILVER
from civicspark.sources.lake import Lake, new_lake_root
from civicspark.sources.versions import VersionedTable


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_parts_are_replaced_and_removed_together(spark):
    table = VersionedTable(spark, new_lake_root(spark), "k int, v string")
    assert table.read() is None and table.version() == -1
    rows = spark.createDataFrame([(1, "a", "x"), (2, "b", "y"), (3, "c", "z")], "k int, v string, part string")
    table.replace(rows, ["x", "y", "z"])
    written = table.write(spark.createDataFrame([(9, "new", "y")], rows.schema))
    assert rows_of(table.read()) == rows_of(rows)  # written, but not switched
    table.switch(written, ["y"], removed=["z"], version=7)
    assert rows_of(table.read()) == [(1, "a", "x"), (9, "new", "y")] and table.version() == 7
    assert rows_of(table.read(["y", "other"])) == [(9, "new", "y")] and table.read(["other"]).count() == 0


@pytest.mark.parametrize("step", ["write", "switch"])
def test_failed_build_leaves_the_published_table(spark, monkeypatch, step):
    lake = Lake(spark, new_lake_root(spark))
    old = spark.createDataFrame([(1, "a")], "k int, v string")
    publish(lake, old, "t", "silver")

    def fail(*args, **kwargs):
        raise OSError("no space left")

    with monkeypatch.context() as broken:
        broken.setattr(Lake, "write_json_twin", fail) if step == "write" else broken.setattr(VersionedTable, "switch", fail)
        with pytest.raises(OSError):
            publish(lake, old.withColumn("k", F.lit(5)), "t", "silver")
    assert rows_of(lake.read("silver", "t")) == [(1, "a")]
    publish(lake, old.withColumn("k", F.lit(5)), "t", "silver")
    assert rows_of(lake.read("silver", "t")) == [(5, "a")]


def test_sorted_files_follow_one_another(spark):
    rows = [(None if k % 5 == 0 else f"{k % 7}", k % 3, "x") for k in range(500)] + [("3", 1, "x")] * 300
    table = spark.createDataFrame(rows, "code string, year int, v string").repartition(6)
    path = f"{new_lake_root(spark)}/sorted"
    in_order(table, ["code", "year"]).write.parquet(path)
    read = read_in_order(spark, path, table.schema).orderBy("position").collect()
    assert [r.position for r in read] == list(range(800))
    assert [(r.code, r.year) for r in read] == sorted(((c, y) for c, y, _ in rows), key=lambda r: (r[0] is None, r[0] or "", r[1]))


def test_broken_rules_are_counted_and_listed(spark):
    def table(name, rows):
        return spark.createDataFrame(rows, SILVER[name])

    lake = Lake(spark, new_lake_root(spark))
    people = [("11", 2010, 5, None, None), ("11", 2010, 6, None, None), ("11", 2010, 7, None, None), ("99", 2022, None, 1, None), (None, 2022, 1, None, None)]
    tables = {
        "dim_municipalities": table("dim_municipalities", [("11", "A", "1", "S", "1", "R"), ("12", None, "1", "S", "1", "R")]),
        "fact_population": table("fact_population", people),
        "fact_income": table("fact_income", []),
    }
    report = {(r.table_name, r.rule, r.column_name): (r.row_count, r.violations) for r in lake_integrity(tables, lake).collect()}
    assert {k: v for k, v in report.items() if v[1]} == {
        ("dim_municipalities", "required", "municipality_name"): (2, 1),
        ("fact_population", "unique", "municipality_code,year"): (5, 2),
        ("fact_population", "required", "total_population"): (5, 1),
        ("fact_population", "required", "municipality_code"): (5, 1),
        ("fact_population", "known_municipality", "municipality_code"): (5, 1),
    }
    assert report["fact_income", "unique", "municipality_code,year"] == (0, 0) and ("fact_population", "required", "urban_population") not in report
    assert lake.read("quarantine", "broken_rules").count() == 6
