"""How federal transfers relate to income growth between the censuses, and who departs from that.

The least-squares fit needs only sums over the municipalities: means first, then products of centred values,
which keep their digits where raw sums of squares would lose them. A small system is solved from these
sums, and residuals are then taken where the rows are.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicspark.operators.relational import materialize
from civicspark.plans.analysis import efficiency, socioeconomic_table
from civicspark.plans.lake import RawInputs, silver_frame

RESPONSE = "income_change_pct"
# Terms of the regression: natural logs of these columns.
TERMS = {"log_amount_per_capita": "amount_per_capita", "log_income_2010": "avg_income_2010", "log_population_2010": "population_2010"}
# Terms count as dependent when a combination of them varies less than this share of its parts.
DEPENDENCE = 1e-10
FIT_SCHEMA = "term string, coefficient double, std_error double, t_value double, p_value double, r_squared double, n_obs bigint"


@dataclass
class Fit:
    """A least-squares fit: an intercept and one coefficient for each term."""

    terms: list[str]
    coefficients: np.ndarray
    errors: np.ndarray
    residual_squares: float
    total_squares: float
    rows: int

    @property
    def freedom(self) -> int:
        return self.rows - len(self.coefficients)

    def expected(self) -> Column:
        value = F.lit(float(self.coefficients[0]))
        for term, coefficient in zip(self.terms, self.coefficients[1:]):
            value = value + F.col(term) * float(coefficient)
        return value


def two_sided_p(t: float, freedom: int) -> float:
    """Probability that Student's t with ``freedom`` degrees of freedom is at least ``abs(t)`` from 0.

    With t = sqrt(freedom) * tan(a), the density becomes a power of the cosine, which is smooth.
    """
    end = min(math.atan2(abs(t), math.sqrt(freedom)), 40 / math.sqrt(freedom))
    nodes, weights = np.polynomial.legendre.leggauss(256)
    inside = weights @ np.cos((nodes + 1) * end / 2) ** (freedom - 1) * end / 2
    log_scale = math.lgamma((freedom + 1) / 2) - math.lgamma(freedom / 2) - math.log(math.pi) / 2
    return min(1.0, max(0.0, 1 - 2 * math.exp(log_scale) * float(inside)))


def least_squares(data: DataFrame, response: str, terms: list[str]) -> Fit | None:
    """Fit ``response`` on an intercept and ``terms`` over rows without nulls.

    None if the terms are linearly dependent, the response never varies, or there are no more rows
    than coefficients.
    """
    names = [*terms, response]
    seen = data.agg(F.count("*").alias("n"), *[f(c).alias(f"{f.__name__}_{c}") for c in names for f in (F.avg, F.min, F.max)]).first()
    if seen.n <= len(names) or any(seen[f"min_{c}"] == seen[f"max_{c}"] for c in names):
        return None
    means = np.array([seen[f"avg_{c}"] for c in names])
    centred = [F.col(c) - float(m) for c, m in zip(names, means)]
    size = range(len(names))
    sums = data.agg(*[F.sum(centred[a] * centred[b]).alias(f"s{a}_{b}") for a in size for b in size if a <= b]).first()
    products = np.array([[sums[f"s{min(a, b)}_{max(a, b)}"] for b in size] for a in size])
    spread = np.sqrt(np.diag(products))
    related = products / np.outer(spread, spread)
    if np.linalg.eigvalsh(related[:-1, :-1])[0] < DEPENDENCE:
        return None
    inverse = np.linalg.inv(related[:-1, :-1]) / np.outer(spread[:-1], spread[:-1])
    slopes = inverse @ products[:-1, -1]
    coefficients = np.append(means[-1] - slopes @ means[:-1], slopes)
    fit = Fit(terms, coefficients, np.zeros(len(names)), 0.0, float(products[-1, -1]), seen.n)
    fit.residual_squares = data.agg(F.sum((F.col(response) - fit.expected()) ** 2)).first()[0]
    variances = np.append(1 / seen.n + means[:-1] @ inverse @ means[:-1], np.diag(inverse))
    fit.errors = np.sqrt(fit.residual_squares / fit.freedom * variances)
    return fit


def fit_table(spark: SparkSession, fit: Fit | None) -> DataFrame:
    """One row for each coefficient with its standard error, t and p value; no rows without a fit."""
    rows = []
    for name, value, error in zip(["intercept", *fit.terms], fit.coefficients.tolist(), fit.errors.tolist()) if fit else ():
        t = value / error if error else math.copysign(math.inf, value)
        rows.append((name, value, error, t, two_sided_p(t, fit.freedom), 1 - fit.residual_squares / fit.total_squares, fit.rows))
    return spark.createDataFrame(rows, FIT_SCHEMA)


def growth_rows(municipalities: DataFrame) -> DataFrame:
    """The response and terms of every municipality that has them all. A log needs a value above 0."""
    logs = [F.when(F.col(c) > 0, F.ln(c)).alias(term) for term, c in TERMS.items()]
    return municipalities.select("municipality_code", "state_code", RESPONSE, *logs).dropna(subset=[RESPONSE, *TERMS])


def scored_municipalities(rows: DataFrame, fit: Fit | None, threshold: float = 3.0) -> DataFrame:
    """Actual and expected income growth of each municipality.

    ``score`` is the residual in residual standard deviations; beyond ``threshold`` it is an anomaly.
    Without a fit, or where it leaves no residuals, there are no rows.
    """
    exact = fit is None or fit.residual_squares <= 1e-24 * fit.total_squares
    deviation = 1.0 if exact else math.sqrt(fit.residual_squares / fit.freedom)
    expected = F.lit(0.0) if fit is None else fit.expected()
    out = rows.select("municipality_code", "state_code", RESPONSE, expected.alias("expected_change_pct"))
    out = out.withColumn("residual", F.col(RESPONSE) - F.col("expected_change_pct")).withColumn("score", F.col("residual") / deviation)
    return out.withColumn("anomaly", F.abs("score") > threshold).where(F.lit(not exact))


def area_patterns(scored: DataFrame, dim: DataFrame) -> DataFrame:
    """Residuals by state and by region, and whether like residuals lie in the same areas.

    ``clustering`` is Moran's I with all municipalities of an area as equally weighted neighbours. The
    products over an area's pairs follow from its sum and sum of squares, so no pairs are formed.
    It is null where no area holds two municipalities.
    """
    placed = scored.join(dim.select("municipality_code", "region_code"), "municipality_code")
    levels = [F.struct(F.lit(level).alias("level"), F.col(f"{level}_code").alias("area_code")) for level in ("state", "region")]
    areas = placed.select(F.inline(F.array(*levels)), "residual", "anomaly").groupBy("level", "area_code")
    areas = areas.agg(
        F.count("*").alias("municipalities"),
        F.count_if("anomaly").alias("anomalies"),
        F.avg("residual").alias("mean_residual"),
        F.sum("residual").alias("_sum"),
        F.sum(F.col("residual") ** 2).alias("_squares"),
    )
    level, n = Window.partitionBy("level"), F.col("municipalities")
    pairs, products = F.sum(n * (n - 1)).over(level), F.sum(F.col("_sum") ** 2 - F.col("_squares")).over(level)
    clustering = F.try_divide(F.sum(n).over(level) * products, pairs * F.sum("_squares").over(level))
    return areas.withColumn("clustering", clustering).drop("_sum", "_squares")


def _growth(spark: SparkSession, root: str) -> DataFrame:
    raw = RawInputs(spark, root)
    return materialize(growth_rows(efficiency(silver_frame(raw, "fact_federal_transfers"), socioeconomic_table(raw))))


def transfer_impact_regression(spark: SparkSession, root: str) -> DataFrame:
    """Least squares of income growth on transfers per inhabitant, holding income and population of 2010 constant."""
    return fit_table(spark, least_squares(_growth(spark, root), RESPONSE, list(TERMS)))


def spending_efficiency_anomalies(spark: SparkSession, root: str, threshold: float = 3.0) -> DataFrame:
    """Municipalities with the income growth that their transfers and 2010 baseline predict, and how far they are from it."""
    rows = _growth(spark, root)
    return scored_municipalities(rows, least_squares(rows, RESPONSE, list(TERMS)), threshold)


def regional_efficiency_patterns(spark: SparkSession, root: str) -> DataFrame:
    """Where income growth departs from what transfers predict, by state and region."""
    return area_patterns(spending_efficiency_anomalies(spark, root), silver_frame(RawInputs(spark, root), "dim_municipalities"))
