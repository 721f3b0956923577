"""Features of municipalities as they stood at the end of each year, for models of income growth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicspark.operators.relational import materialize
from civicspark.plans.analysis import socioeconomic_table
from civicspark.plans.lake import RawInputs, silver_frame
from civicspark.sources.lake import Lake, new_lake_root

TOTALS = {"transfers": "bigint", "total_amount": "double", "active_months": "bigint", "agencies": "bigint"}
OUTCOMES = ["population_2010", "avg_income_2010", "income_change_pct"]


def municipality_features(municipalities: DataFrame, transfers: DataFrame, sanctions: DataFrame) -> DataFrame:
    """One row for each municipality and each year with transfers; nothing later than the year counts.

    Totals up to a year are running sums of what each year brought. For the number of agencies, an agency
    counts in the first year in which it paid the municipality.
    """
    paid = materialize(transfers.select("municipality_code", "year", "month", "transfer_amount", "source_agency"))
    years = F.array(*[F.lit(r.year) for r in paid.select("year").distinct().sort("year").collect()]).cast("array<bigint>")
    place = ["municipality_code", "year"]
    monthly = paid.groupBy(*place, "month").agg(F.count("*").alias("transfers"), F.sum("transfer_amount").alias("total_amount"))
    yearly = monthly.groupBy(*place).agg(F.sum("transfers").alias("transfers"), F.sum("total_amount").alias("total_amount"), F.count("*").alias("active_months"))
    first_paid = paid.where("source_agency is not null").groupBy("municipality_code", "source_agency").agg(F.min("year").alias("year"))
    agencies = first_paid.groupBy(*place).agg(F.count("*").alias("agencies"))

    year_end = F.make_date("year", F.lit(12), F.lit(31))
    in_force = (F.col("sanction_start_date") <= year_end) & (F.coalesce("sanction_end_date", year_end) >= year_end)
    barred = sanctions.where("state_code is not null").select("*", F.explode(years).alias("year")).where(in_force)
    barred = barred.groupBy("state_code", "year").agg(F.count_distinct("sanction_id").alias("state_active_sanctions"))

    rows = municipalities.select("municipality_code", "state_code", *OUTCOMES, F.explode(years).alias("year"))
    rows = rows.join(yearly, place, "left").join(agencies, place, "left").join(barred, ["state_code", "year"], "left")
    so_far = Window.partitionBy("municipality_code").orderBy("year").rowsBetween(Window.unboundedPreceding, 0)
    totals = [F.coalesce(F.sum(c).over(so_far), F.lit(0)).cast(t).alias(c) for c, t in TOTALS.items()]
    return rows.select(*place, "state_code", *totals, F.coalesce("state_active_sanctions", F.lit(0)).alias("state_active_sanctions"), *OUTCOMES)


def build_municipality_features(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    """Write the feature table, replacing the previous one in one step, and read it back."""
    raw = RawInputs(spark, root)
    rows = municipality_features(socioeconomic_table(raw), silver_frame(raw, "fact_federal_transfers"), silver_frame(raw, "fact_sanctions"))
    lake = Lake(spark, lake_root or new_lake_root(spark))
    lake.versioned("gold", "municipality_features").replace(rows)
    return lake.read("gold", "municipality_features")
