"""Checking the silver tables against their declared schema.

Every rule of a table is evaluated in one pass over its rows. Each broken rule gives a row in a side
table with the failing row's values; the report counts those.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicspark.operators.relational import materialize
from civicspark.plans.lake import SILVER_TABLES, RawInputs, silver_frame
from civicspark.schemas import KEYS, NULLABLE
from civicspark.sources.lake import Lake, new_lake_root


def rules(table: str, columns: list[str]) -> list[tuple[str, str]]:
    """(rule, column) of everything that is declared for a table."""
    found = [("required", c) for c in columns if c not in NULLABLE.get(table, ())]
    found.append(("unique", ",".join(KEYS[table])))
    return found + ([("known_municipality", "municipality_code")] if table.startswith("fact_") else [])


def broken_rules(table: str, rows: DataFrame, municipalities: DataFrame) -> DataFrame:
    """(table_name, rule, column_name, record): one row for every rule that a row of ``rows`` breaks.

    ``rows`` must come from files. Of rows that share a key, all but the first are listed. Only repeated
    keys are joined back, so a key that many rows share is never gathered.
    """
    columns, key = rows.columns, KEYS[table]
    placed = rows.select("*", F.struct("_metadata.file_name", "_metadata.row_index").alias("_place"))
    repeated = placed.groupBy(*[F.col(c).alias(f"_{c}") for c in key]).agg(F.min("_place").alias("_first"), F.count("*").alias("_rows"))
    same_key = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in key])
    placed = placed.join(repeated.where("_rows > 1"), same_key, "left")
    tests = {("unique", ",".join(key)): F.col("_place") != F.col("_first")}
    if "municipality_code" in columns and table.startswith("fact_"):
        known = municipalities.select(F.col("municipality_code").alias("_code"), F.lit(True).alias("_known")).dropDuplicates(["_code"])
        placed = placed.join(known, F.col("municipality_code") == F.col("_code"), "left")
        tests["known_municipality", "municipality_code"] = F.col("municipality_code").isNotNull() & F.col("_known").isNull()
    tests |= {(rule, c): F.col(c).isNull() for rule, c in rules(table, columns) if rule == "required"}
    broken = [F.when(test, F.struct(F.lit(rule).alias("rule"), F.lit(c).alias("column_name"))) for (rule, c), test in tests.items()]
    failing = placed.select(F.explode(F.array_compact(F.array(*broken))).alias("b"), F.to_json(F.struct(*columns)).alias("record"))
    return failing.select(F.lit(table).alias("table_name"), "b.*", "record")


def lake_integrity(tables: dict[str, DataFrame], lake: Lake) -> DataFrame:
    """Every declared rule of every table with the table's rows and the number of rows that break it.

    The failing rows are written to the lake's ``quarantine/broken_rules``.
    """
    spark = lake.spark
    stored = {name: materialize(rows) for name, rows in tables.items()}
    failing = [broken_rules(name, rows, stored["dim_municipalities"]) for name, rows in stored.items()]
    lake.write(reduce(DataFrame.unionByName, failing), "quarantine", "broken_rules")
    violations = lake.read("quarantine", "broken_rules").groupBy("table_name", "rule", "column_name").agg(F.count("*").alias("violations"))
    sizes = reduce(DataFrame.unionByName, [rows.agg(F.count("*").alias("row_count")).withColumn("table_name", F.lit(name)) for name, rows in stored.items()])
    declared = spark.createDataFrame(
        [(name, *rule) for name, rows in stored.items() for rule in rules(name, rows.columns)], "table_name string, rule string, column_name string"
    )
    report = declared.join(sizes, "table_name").join(violations, ["table_name", "rule", "column_name"], "left").fillna(0, ["violations"])
    return report.select("table_name", "rule", "column_name", "row_count", "violations")


def check_lake_integrity(spark: SparkSession, root: str) -> DataFrame:
    """The seven silver tables built from the raw inputs, checked against their declared schema."""
    raw = RawInputs(spark, root)
    return lake_integrity({name: silver_frame(raw, name) for name in SILVER_TABLES}, Lake(spark, new_lake_root(spark)))
