"""Monthly transfers of each state for the year ahead, with last year's forecast beside what came.

Two estimates compete: the state's usual month, the median of its last two years, and the same month a
year earlier. The one that was closer over the latest known year, for all states together, is taken. Medians
resist the few very large transfers that dominate single months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicspark.operators.relational import materialize
from civicspark.plans.analysis import by_state_month
from civicspark.plans.lake import RawInputs, silver_frame

YEAR = 12
COLUMNS = "state_code string, year bigint, month bigint, kind string, actual double, predicted double"


def _estimates(series: DataFrame, start: int) -> DataFrame:
    """(state_code, period, usual, year_ago) for the twelve months from ``start``, from earlier months only."""
    past = series.where(F.col("period").between(start - 2 * YEAR, start - 1))
    usual = past.groupBy("state_code").agg(F.median("amount").alias("usual"))
    last_year = past.where(F.col("period") >= start - YEAR)
    return last_year.select("state_code", (F.col("period") + YEAR).alias("period"), F.col("amount").alias("year_ago")).join(usual, "state_code")


def _forecast(series: DataFrame, first: int, start: int) -> DataFrame:
    """(state_code, period, predicted) for the twelve months from ``start``."""
    chosen = "usual"
    if start - first >= 2 * YEAR:
        known = _estimates(series, start - YEAR).join(series, ["state_code", "period"])
        missed = known.agg(*[F.sum(F.abs(F.col("amount") - F.col(c))).alias(c) for c in ("usual", "year_ago")]).first()
        chosen = "usual" if missed.usual <= missed.year_ago else "year_ago"
    return _estimates(series, start).select("state_code", "period", F.col(chosen).alias("predicted"))


def forecast(per_month: DataFrame) -> DataFrame:
    """The last twelve months ('backtest') and the next twelve ('forecast') of every state.

    ``per_month`` holds ``total_amount`` by state, year and month. A month without transfers counts as 0. With
    less than two years from the first to the last month there are no rows.
    """
    period = (F.col("year") * YEAR + F.col("month") - 1).alias("period")
    totals = materialize(per_month.select("state_code", period, F.col("total_amount").alias("amount")))
    ends = totals.agg(F.min("period").alias("first"), F.max("period").alias("last")).first()
    if ends["first"] is None or ends["last"] - ends["first"] + 1 < 2 * YEAR:
        return per_month.sparkSession.createDataFrame([], COLUMNS)
    months = F.explode(F.sequence(F.lit(ends["first"]), F.lit(ends["last"]))).alias("period")
    series = totals.select("state_code").distinct().select("state_code", months).join(totals, ["state_code", "period"], "left")
    series = materialize(series.fillna(0.0, ["amount"]))
    known = _forecast(series, ends["first"], ends["last"] + 1 - YEAR).join(series, ["state_code", "period"])
    known = known.withColumn("kind", F.lit("backtest"))
    ahead = _forecast(series, ends["first"], ends["last"] + 1).withColumns({"amount": F.lit(None).cast("double"), "kind": F.lit("forecast")})
    year, month = F.floor(F.col("period") / YEAR).alias("year"), (F.col("period") % YEAR + 1).alias("month")
    return known.unionByName(ahead).select("state_code", year, month, "kind", F.col("amount").alias("actual"), "predicted")


def forecast_state_transfers(spark: SparkSession, root: str) -> DataFrame:
    """Each state's monthly federal transfers for the next twelve months, with a test on the last twelve."""
    raw = RawInputs(spark, root)
    return forecast(by_state_month(silver_frame(raw, "fact_federal_transfers"), silver_frame(raw, "dim_municipalities")))
