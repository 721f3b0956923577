"""Analyses and reports over the silver and gold tables.

Correlations use the regression aggregates (``regr_sxx``, ``regr_sxy``, ...), which skip rows where
either variable is NULL, in a single aggregation. The regression uses Spark ML's normal-equation
solver, whose sufficient statistics are aggregated on the executors. Top-k reports use
``orderBy().limit()``, which Spark runs as a per-partition top-k followed by one small merge.
"""

from __future__ import annotations

import itertools

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicspark.config import BASELINE_REGION_CODE, CENSUS_YEARS
from civicspark.functions.metrics import round_half_even
from civicspark.operators.geography import Geography, region_flag_name
from civicspark.operators.relational import materialize
from civicspark.plans import gold
from civicspark.plans.lake import RawInputs, silver_frame
from civicspark.plans.transfers import resolve_fields

CORRELATION_VARIABLES = ("sanctions_per_100k", "avg_literacy_rate", "avg_income", "log_population")


def correlations(df: DataFrame, variables=CORRELATION_VARIABLES) -> DataFrame:
    """Pearson correlation of every ordered pair of ``variables`` in long form, over the rows where
    both are non-NULL; NULL with fewer than two such rows or a constant variable."""
    aggs = []
    pairs = list(itertools.combinations_with_replacement(range(len(variables)), 2))
    for i, j in pairs:
        x, y = F.col(variables[i]).cast("double"), F.col(variables[j]).cast("double")
        aggs += [
            F.regr_count(y, x).alias(f"n_{i}_{j}"),
            F.regr_sxx(y, x).alias(f"sxx_{i}_{j}"),
            F.regr_syy(y, x).alias(f"syy_{i}_{j}"),
            F.regr_sxy(y, x).alias(f"sxy_{i}_{j}"),
        ]
    stats = df.agg(*aggs)
    entries = []
    for i, j in pairs:
        n, sxx, syy, sxy = (F.col(f"{s}_{i}_{j}") for s in ("n", "sxx", "syy", "sxy"))
        defined = (n >= 2) & (sxx > 0) & (syy > 0)
        r = F.when(defined, F.lit(1.0) if i == j else sxy / F.sqrt(sxx * syy))
        entries.append(F.struct(F.lit(variables[i]).alias("var_x"), F.lit(variables[j]).alias("var_y"), r.alias("correlation")))
        if i != j:
            entries.append(F.struct(F.lit(variables[j]).alias("var_x"), F.lit(variables[i]).alias("var_y"), r.alias("correlation")))
    return stats.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def regression_terms(geo: Geography, baseline_region: str = BASELINE_REGION_CODE) -> list[str]:
    return ["log_income", "avg_literacy_rate", "log_population"] + [
        region_flag_name(name) for code, name in geo.regions if code != baseline_region
    ]


def ols(df: DataFrame, geo: Geography, response: str = "sanctions_per_100k", baseline_region: str = BASELINE_REGION_CODE) -> DataFrame:
    """Least squares of ``response`` on an intercept, income, literacy, population and region flags.

    Rows with a NULL in any variable are dropped. Returns one row per term with its estimate,
    standard error, t value and two-sided p value, plus R-squared and the number of rows; empty when
    the terms are linearly dependent or there are no more rows than terms. A response that never varies
    has no R-squared, t or p values.
    """
    spark = df.sparkSession
    terms = regression_terms(geo, baseline_region)
    schema = "term string, coefficient double, std_error double, t_value double, p_value double, r_squared double, n_obs bigint"
    data = materialize(df.select(*[F.col(c).cast("double").alias(c) for c in [response, *terms]]).dropna())
    k = len(terms) + 1
    # Gram matrix of [1, terms]: k x k sums, aggregated on the executors.
    cols = [F.lit(1.0)] + [F.col(t) for t in terms]
    gram_row = data.agg(*[F.sum(cols[a] * cols[b]).alias(f"g{a}_{b}") for a in range(k) for b in range(a, k)]).collect()[0]
    least, most = data.agg(F.min(response), F.max(response)).first()
    n = int(gram_row["g0_0"] or 0)
    if n <= k:
        return spark.createDataFrame([], schema)
    gram = np.zeros((k, k))
    for a in range(k):
        for b in range(a, k):
            gram[a, b] = gram[b, a] = gram_row[f"g{a}_{b}"]
    if np.linalg.matrix_rank(gram) < k:
        return spark.createDataFrame([], schema)
    if least == most:  # an exact fit by the intercept alone, which explains no variance
        rows = [(name, least if name == "intercept" else 0.0, 0.0, None, None, None, n) for name in ["intercept", *terms]]
        return spark.createDataFrame(rows, schema)
    features = VectorAssembler(inputCols=terms, outputCol="features").transform(data)
    model = LinearRegression(
        featuresCol="features", labelCol=response, solver="normal", regParam=0.0, fitIntercept=True, standardization=False
    ).fit(features)
    s = model.summary
    coef = [model.intercept, *model.coefficients.toArray().tolist()]
    se = [s.coefficientStandardErrors[-1], *s.coefficientStandardErrors[:-1]]
    tv = [s.tValues[-1], *s.tValues[:-1]]
    pv = [s.pValues[-1], *s.pValues[:-1]]
    rows = [
        (name, float(coef[i]), float(se[i]), float(tv[i]), float(pv[i]), float(s.r2), int(s.numInstances))
        for i, name in enumerate(["intercept", *terms])
    ]
    return spark.createDataFrame(rows, schema)


def regional(df: DataFrame) -> DataFrame:
    """Per region: total sanctions, total population and the unweighted mean of the state rates."""
    return df.groupBy("region_name").agg(
        F.sum("n_sanctions").cast("bigint").alias("total_sanctions"),
        F.sum("population").cast("bigint").alias("total_population"),
        round_half_even(F.avg("sanctions_per_100k"), 2).alias("mean_sanctions_per_100k"),
    )


def risk_classes(df: DataFrame) -> DataFrame:
    """Compliance risk class of each state from its sanctions rate against all states.

    States are ranked by sanctions per 100,000 (the per-state table has one row per state, so the
    window holds as many rows as there are states). The top quarter is 'high', the next half
    'medium', the rest 'low'; states without a rate are 'unrated'. The percentile rank and the
    state's ratio to the median rate are reported with the class.
    """
    df = materialize(df)
    rated = df.where(F.col("sanctions_per_100k").isNotNull())
    w = Window.orderBy("sanctions_per_100k")
    median = rated.select(F.percentile("sanctions_per_100k", 0.5)).scalar()
    ranked = rated.withColumns({"rate_percentile": F.percent_rank().over(w), "median_rate": median})
    risk = (
        F.when(F.col("rate_percentile") >= 0.75, "high").when(F.col("rate_percentile") >= 0.25, "medium").otherwise("low")
    )
    classified = ranked.select(
        "state_code",
        "state_name",
        "region_name",
        "sanctions_per_100k",
        F.round("rate_percentile", 4).alias("rate_percentile"),
        round_half_even(F.try_divide(F.col("sanctions_per_100k"), F.col("median_rate")), 4).alias("ratio_to_median"),
        risk.alias("risk_class"),
    )
    unrated = df.where(F.col("sanctions_per_100k").isNull()).select(
        "state_code",
        "state_name",
        "region_name",
        "sanctions_per_100k",
        F.lit(None).cast("double").alias("rate_percentile"),
        F.lit(None).cast("double").alias("ratio_to_median"),
        F.lit("unrated").alias("risk_class"),
    )
    return classified.unionByName(unrated)


# ---------------------------------------------------------------------------------------------
# Transfer reports


def by_state_month(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Transfers per state and month through the dimension; unknown or NULL codes are left out.

    The fact is first reduced to (municipality, year, month), which takes the weight off a
    municipality holding a large share of the rows before the join.
    """
    per_code = fact.where(F.col("municipality_code").isNotNull()).groupBy("municipality_code", "year", "month").agg(
        F.count(F.lit(1)).alias("n"), F.sum("transfer_amount").alias("amount")
    )
    joined = per_code.join(dim.select("municipality_code", "state_code"), "municipality_code")
    return joined.groupBy("state_code", "year", "month").agg(
        F.sum("n").cast("bigint").alias("transfers"), F.sum("amount").alias("total_amount")
    )


def per_capita(fact: DataFrame, population: DataFrame, year: int = CENSUS_YEARS[1]) -> DataFrame:
    """Yearly transfers per municipality divided by its population in the later census."""
    totals = fact.where(F.col("municipality_code").isNotNull()).groupBy("municipality_code", "year").agg(
        F.sum("transfer_amount").alias("total_amount")
    )
    pop = population.where(F.col("year") == year).select("municipality_code", F.col("total_population").alias("population_2022"))
    out = totals.join(pop, "municipality_code", "left")
    return out.select(
        "municipality_code",
        "year",
        "total_amount",
        F.col("population_2022").cast("bigint"),
        F.when(F.col("population_2022") > 0, F.col("total_amount") / F.col("population_2022")).alias("amount_per_capita"),
    )


def top_agencies(fact: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` agencies with the largest transfer totals in each year (ties by name, binary order)."""
    totals = fact.where(F.col("source_agency").isNotNull()).groupBy("year", "source_agency").agg(
        F.sum("transfer_amount").alias("total_amount")
    )
    w = Window.partitionBy("year").orderBy(F.col("total_amount").desc(), F.col("source_agency").asc())
    ranked = totals.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("year", "rank", "source_agency", "total_amount")


def top_municipalities(resolved: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` municipalities named by the most raw monthly records, with their share of them."""
    counts = resolved.groupBy("municipality_code").agg(F.count(F.lit(1)).alias("records"))
    named = materialize(counts.where(F.col("municipality_code").isNotNull()))
    total = named.select(F.sum("records")).scalar()
    top = named.orderBy(F.col("records").desc(), F.col("municipality_code").asc()).limit(k)
    w = Window.orderBy(F.col("records").desc(), F.col("municipality_code").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "municipality_code",
        "records",
        (F.col("records") / total).alias("share"),
    )


def amount_quantiles(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of the amounts of each transfer type.

    ``percentile_approx`` returns values present in the data with a rank error of at most
    ``1 / accuracy`` of the row count.
    """
    return fact.groupBy("transfer_type").agg(
        F.count(F.lit(1)).alias("transfers"),
        F.percentile_approx("transfer_amount", [0.5, 0.9], accuracy).alias("q"),
    ).select("transfer_type", "transfers", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def top_growth(socio: DataFrame, k: int = 10) -> DataFrame:
    rows = socio.where(F.col("population_change_pct").isNotNull())
    top = rows.orderBy(F.col("population_change_pct").desc(), F.col("municipality_code").asc()).limit(k)
    w = Window.orderBy(F.col("population_change_pct").desc(), F.col("municipality_code").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "municipality_code", "municipality_name", "state_code", "population_change_pct"
    )


def anomalies(fact: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Transfers far from their municipality's usual amount.

    Per municipality, the mean and standard deviation of log amounts are aggregated and joined back
    to its transfers; a transfer is flagged when its log amount lies more than ``threshold``
    standard deviations from the mean. Log amounts tame the heavy right tail of transfer values. The
    transfers are computed once and the statistics written out with one row per municipality, so
    Spark broadcasts them when they are small and one large city does not weigh on a single task.
    """
    rows = materialize(
        fact.where(F.col("municipality_code").isNotNull() & (F.col("transfer_amount") > 0)).withColumn("log_amount", F.ln("transfer_amount"))
    )
    stats = rows.groupBy("municipality_code").agg(
        F.count(F.lit(1)).alias("municipality_transfers"),
        F.avg("log_amount").alias("mean_log"),
        F.stddev_samp("log_amount").alias("sd_log"),
    )
    scored = rows.join(materialize(stats), "municipality_code").where("sd_log > 0")
    z = (F.col("log_amount") - F.col("mean_log")) / F.col("sd_log")
    return scored.select(
        "municipality_code",
        "year",
        "month",
        "transfer_type",
        "transfer_amount",
        "source_agency",
        "municipality_transfers",
        F.round(z, 4).alias("z_score"),
    ).where(F.abs(F.col("z_score")) > threshold)


def efficiency(fact: DataFrame, socio: DataFrame) -> DataFrame:
    """Transfers received per municipality next to its socioeconomic change between censuses:
    total and per-capita amounts, the amount per point of income change, and where it stood in 2010."""
    totals = fact.where(F.col("municipality_code").isNotNull()).groupBy("municipality_code").agg(
        F.count(F.lit(1)).alias("transfers"), F.sum("transfer_amount").alias("total_amount")
    )
    out = socio.join(totals, "municipality_code", "left").fillna(0, subset=["transfers"])
    pop = F.col("population_2022")
    return out.select(
        "municipality_code",
        "municipality_name",
        "state_code",
        "transfers",
        F.coalesce(F.col("total_amount"), F.lit(0.0)).alias("total_amount"),
        pop.alias("population_2022"),
        F.when(pop > 0, round_half_even(F.coalesce(F.col("total_amount"), F.lit(0.0)) / pop, 4)).alias("amount_per_capita"),
        "population_change_pct",
        "income_change_pct",
        "literacy_rate_2022",
        F.when(
            (pop > 0) & (F.col("income_change_pct") != 0),
            round_half_even(F.col("total_amount") / pop / F.col("income_change_pct"), 4),
        ).alias("per_capita_per_income_point"),
        "population_2010",
        "avg_income_2010",
        "households_2010",
    )


def monthly_series(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Monthly transfer series per state: totals, a 3-month moving average, month-over-month and
    year-over-year changes. Each state's window holds one row per month."""
    per_month = by_state_month(fact, dim)
    w = Window.partitionBy("state_code").orderBy("period")
    p = per_month.withColumn("period", F.col("year") * 12 + F.col("month") - 1)
    ma = F.avg("total_amount").over(w.rangeBetween(-2, 0))
    prev = F.lag("total_amount", 1).over(w)
    prev_period = F.lag("period", 1).over(w)
    year_ago = F.first("total_amount").over(w.rangeBetween(-12, -12))
    return p.select(
        "state_code",
        "year",
        "month",
        "transfers",
        "total_amount",
        round_half_even(ma, 2).alias("moving_avg_3m"),
        F.when(prev_period == F.col("period") - 1, round_half_even(F.try_divide(F.col("total_amount") - prev, prev) * 100, 2)).alias(
            "mom_change_pct"
        ),
        round_half_even(F.try_divide(F.col("total_amount") - year_ago, year_ago) * 100, 2).alias("yoy_change_pct"),
    )


# ---------------------------------------------------------------------------------------------
# Entry points over a raw root (tables built lazily from the raw inputs)


def compliance_table(raw: RawInputs) -> DataFrame:
    s = {n: silver_frame(raw, n) for n in ["dim_municipalities", "fact_population", "fact_literacy", "fact_income", "fact_sanctions"]}
    return gold.analysis_compliance(
        s["dim_municipalities"], s["fact_population"], s["fact_literacy"], s["fact_income"], s["fact_sanctions"], raw.geo
    )


def socioeconomic_table(raw: RawInputs) -> DataFrame:
    s = {n: silver_frame(raw, n) for n in ["dim_municipalities", "fact_population", "fact_literacy", "fact_income", "fact_sanitation"]}
    return gold.municipality_socioeconomic(
        s["dim_municipalities"], s["fact_population"], s["fact_literacy"], s["fact_income"], s["fact_sanitation"]
    )


def analysis_compliance(spark: SparkSession, root: str) -> DataFrame:
    """The per-state analysis table computed directly from the raw inputs, without writing it."""
    return compliance_table(RawInputs(spark, root))


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    return correlations(compliance_table(RawInputs(spark, root)))


def ols_regression(spark: SparkSession, root: str) -> DataFrame:
    raw = RawInputs(spark, root)
    return ols(compliance_table(raw), raw.geo)


def regional_comparison(spark: SparkSession, root: str) -> DataFrame:
    return regional(compliance_table(RawInputs(spark, root)))


def municipality_risk_classification(spark: SparkSession, root: str) -> DataFrame:
    return risk_classes(compliance_table(RawInputs(spark, root)))


def transfers_by_state_month(spark: SparkSession, root: str) -> DataFrame:
    raw = RawInputs(spark, root)
    return by_state_month(silver_frame(raw, "fact_federal_transfers"), silver_frame(raw, "dim_municipalities"))


def transfers_per_capita(spark: SparkSession, root: str) -> DataFrame:
    raw = RawInputs(spark, root)
    return per_capita(silver_frame(raw, "fact_federal_transfers"), silver_frame(raw, "fact_population"))


def top_transfer_agencies(spark: SparkSession, root: str) -> DataFrame:
    return top_agencies(silver_frame(RawInputs(spark, root), "fact_federal_transfers"))


def top_municipalities_by_transfers(spark: SparkSession, root: str) -> DataFrame:
    raw = RawInputs(spark, root)
    return top_municipalities(resolve_fields(raw.table("transfer_records"), raw.geo))


def transfer_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return amount_quantiles(silver_frame(RawInputs(spark, root), "fact_federal_transfers"))


def top_population_growth(spark: SparkSession, root: str) -> DataFrame:
    return top_growth(socioeconomic_table(RawInputs(spark, root)))


def transfer_anomaly_detection(spark: SparkSession, root: str) -> DataFrame:
    return anomalies(silver_frame(RawInputs(spark, root), "fact_federal_transfers"))


def transfer_efficiency_metrics(spark: SparkSession, root: str) -> DataFrame:
    raw = RawInputs(spark, root)
    return efficiency(silver_frame(raw, "fact_federal_transfers"), socioeconomic_table(raw))


def transfer_time_series_analysis(spark: SparkSession, root: str) -> DataFrame:
    raw = RawInputs(spark, root)
    return monthly_series(silver_frame(raw, "fact_federal_transfers"), silver_frame(raw, "dim_municipalities"))
