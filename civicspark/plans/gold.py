"""Gold tables: municipal and state indicators, the registry summary and the analysis table.

Facts are reduced to the grain of the output before they are joined, which both avoids fan-out
and keeps the joins small: the measures of all facts are projected into one long table, aggregated
once by municipality (or state), and only then joined to the dimension. Missing facts are allowed;
their measures stay NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicspark.config import CENSUS_YEARS, REGISTRY_FIELDS
from civicspark.functions.metrics import log_feature, mean_half_even, percent_change, point_change, rate_per_100k, share_percent
from civicspark.operators.geography import Geography, one_hot_regions
from civicspark.operators.relational import join_zero_fill

STATE_COLS = ["state_code", "state_name", "region_code", "region_name"]


def _measures(facts: dict[str, tuple[DataFrame | None, str]], years: tuple[int, ...]) -> DataFrame | None:
    """One long table ``(municipality_code, <measure>_<year>...)`` from several yearly facts."""
    parts = []
    for prefix, (df, value_col) in facts.items():
        if df is None:
            continue
        parts.append(
            df.select(
                "municipality_code",
                *[F.when(F.col("year") == y, F.col(value_col)).alias(f"{prefix}_{y}") for y in years],
            )
        )
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def municipality_socioeconomic(
    dim: DataFrame,
    population: DataFrame | None,
    literacy: DataFrame | None,
    income: DataFrame | None,
    sanitation: DataFrame | None,
    years: tuple[int, int] = CENSUS_YEARS,
) -> DataFrame:
    """Per municipality: both censuses side by side with percent changes (points for literacy)."""
    y0, y1 = years
    specs = {
        "population": (population, "total_population", "bigint"),
        "literacy_rate": (literacy, "literacy_rate", "double"),
        "avg_income": (income, "avg_income", "double"),
        "households": (sanitation, "total_households", "bigint"),
    }
    long = _measures({k: (df, col) for k, (df, col, _) in specs.items()}, years)
    out = dim
    if long is not None:
        present = [c for c in long.columns if c != "municipality_code"]
        per_code = long.groupBy("municipality_code").agg(*[F.max(c).alias(c) for c in present])
        out = dim.join(per_code, "municipality_code", "left")
    for prefix, (_, _, dtype) in specs.items():
        for y in years:
            name = f"{prefix}_{y}"
            if name not in out.columns:
                out = out.withColumn(name, F.lit(None).cast(dtype))

    def c(name):
        return F.col(name)

    return out.select(
        "municipality_code",
        "municipality_name",
        *STATE_COLS,
        c(f"population_{y0}").cast("bigint"),
        c(f"population_{y1}").cast("bigint"),
        percent_change(c(f"population_{y1}"), c(f"population_{y0}")).alias("population_change_pct"),
        c(f"literacy_rate_{y0}").cast("double"),
        c(f"literacy_rate_{y1}").cast("double"),
        point_change(c(f"literacy_rate_{y1}"), c(f"literacy_rate_{y0}")).alias("literacy_change_pp"),
        c(f"avg_income_{y0}").cast("double"),
        c(f"avg_income_{y1}").cast("double"),
        percent_change(c(f"avg_income_{y1}"), c(f"avg_income_{y0}")).alias("income_change_pct"),
        c(f"households_{y0}").cast("bigint"),
        c(f"households_{y1}").cast("bigint"),
        percent_change(c(f"households_{y1}"), c(f"households_{y0}")).alias("households_change_pct"),
    )


def _state_rollup(
    dim: DataFrame,
    population: DataFrame | None,
    literacy: DataFrame | None,
    income: DataFrame | None,
    years: tuple[int, int],
) -> DataFrame:
    """Per state of the dimension: municipality count, population sums and unweighted means
    (rounded to 2 places, half to even).

    Orphan facts (codes not in the dimension) drop out through the inner join to the dimension.
    """
    y0, y1 = years
    states = dim.groupBy(*STATE_COLS).agg(F.count(F.lit(1)).alias("municipality_count"))
    long = _measures(
        {"pop": (population, "total_population"), "lit": (literacy, "literacy_rate"), "inc": (income, "avg_income")},
        years,
    )
    cols = {"pop_sum_0": f"pop_{y0}", "pop_sum_1": f"pop_{y1}", "lit_mean_1": f"lit_{y1}", "inc_mean_1": f"inc_{y1}"}
    if long is None:
        per_state = None
    else:
        joined = long.join(dim.select("municipality_code", "state_code"), "municipality_code")
        aggs = []
        for out_name, src in cols.items():
            if src in joined.columns:
                agg = F.sum(src) if out_name.startswith("pop") else mean_half_even(F.col(src), 2)
                aggs.append(agg.alias(out_name))
        per_state = joined.groupBy("state_code").agg(*aggs) if aggs else None
    out = states if per_state is None else states.join(per_state, "state_code", "left")
    for out_name in cols:
        if out_name not in out.columns:
            out = out.withColumn(out_name, F.lit(None).cast("bigint" if out_name.startswith("pop") else "double"))
    return out


def _sanctions_by_state(sanctions: DataFrame | None, registries: tuple[str, ...]) -> DataFrame | None:
    if sanctions is None:
        return None
    rows = sanctions.where(F.col("state_code").isNotNull())
    return rows.groupBy("state_code").agg(
        F.count_distinct("sanction_id").alias("total_sanctions"),
        F.count_if(F.col("entity_type") == "PF").alias("sanctions_pf"),
        F.count_if(F.col("entity_type") == "PJ").alias("sanctions_pj"),
        *[F.count_if(F.col("registry_type") == r).alias(f"n_sanctions_{r.lower()}") for r in registries],
    )


def state_summary(
    dim: DataFrame,
    population: DataFrame | None,
    income: DataFrame | None,
    sanctions: DataFrame | None,
    years: tuple[int, int] = CENSUS_YEARS,
    registries: tuple[str, ...] = tuple(REGISTRY_FIELDS),
) -> DataFrame:
    """Per state: municipalities, population in both censuses and its change, mean income of the later
    census, sanctions by entity type and the rate per 100,000 (NULL when the state has no sanctions)."""
    y0, y1 = years
    base = _state_rollup(dim, population, None, income, years)
    counts = ["total_sanctions", "sanctions_pf", "sanctions_pj"]
    per_state = _sanctions_by_state(sanctions, registries)
    if per_state is None:
        out = base.withColumns({c: F.lit(None).cast("bigint") for c in counts})
    else:
        out = base.join(per_state.select("state_code", *counts), "state_code", "left")
    rate = F.when(F.col("total_sanctions") > 0, rate_per_100k(F.col("total_sanctions"), F.col("pop_sum_1"), 2))
    out = out.withColumn("sanctions_per_100k", rate).fillna(0, subset=counts)
    return out.select(
        *STATE_COLS,
        F.col("municipality_count").cast("bigint"),
        F.col("pop_sum_0").cast("bigint").alias(f"total_population_{y0}"),
        F.col("pop_sum_1").cast("bigint").alias(f"total_population_{y1}"),
        percent_change(F.col("pop_sum_1"), F.col("pop_sum_0")).alias("population_change_pct"),
        F.col("inc_mean_1").alias(f"avg_income_{y1}"),
        *[F.col(c).cast("bigint") for c in counts],
        "sanctions_per_100k",
    )


def sanctions_summary(sanctions: DataFrame) -> DataFrame:
    """Per registry: distinct sanctions, person and company rows, company share, distinct agencies
    and the range of start dates. Rows without a state count here."""
    agg = sanctions.groupBy("registry_type").agg(
        F.count_distinct("sanction_id").alias("total_sanctions"),
        F.count_if(F.col("entity_type") == "PF").alias("sanctions_pf"),
        F.count_if(F.col("entity_type") == "PJ").alias("sanctions_pj"),
        F.count_distinct("sanctioning_agency").alias("unique_agencies"),
        F.min("sanction_start_date").alias("earliest_sanction"),
        F.max("sanction_start_date").alias("latest_sanction"),
    )
    return agg.select(
        "registry_type",
        "total_sanctions",
        "sanctions_pf",
        "sanctions_pj",
        share_percent(F.col("sanctions_pj"), F.col("total_sanctions")).alias("pj_ratio_pct"),
        "unique_agencies",
        "earliest_sanction",
        "latest_sanction",
    )


def analysis_compliance(
    dim: DataFrame,
    population: DataFrame | None,
    literacy: DataFrame | None,
    income: DataFrame | None,
    sanctions: DataFrame | None,
    geo: Geography,
    years: tuple[int, int] = CENSUS_YEARS,
    registries: tuple[str, ...] = tuple(REGISTRY_FIELDS),
) -> DataFrame:
    """Per state, the later census's population, mean literacy and income, sanctions by registry, the
    rate per 100,000 (0 when a populated state has none), log features and one flag per region."""
    base = _state_rollup(dim, population, literacy, income, years)
    reg_cols = [f"n_sanctions_{r.lower()}" for r in registries]
    counts = ["n_sanctions", *reg_cols]
    per_state = _sanctions_by_state(sanctions, registries)
    if per_state is None:
        out = base.withColumns({c: F.lit(0).cast("bigint") for c in counts})
    else:
        per_state = per_state.withColumnRenamed("total_sanctions", "n_sanctions").select("state_code", *counts)
        out = join_zero_fill(base, per_state, "state_code", counts)
    avg_income = F.col("inc_mean_1")
    out = out.select(
        *STATE_COLS,
        F.col("municipality_count").cast("bigint").alias("n_municipalities"),
        F.col("pop_sum_1").cast("bigint").alias("population"),
        F.col("lit_mean_1").alias("avg_literacy_rate"),
        avg_income.alias("avg_income"),
        *[F.col(c).cast("bigint") for c in counts],
    )
    out = out.withColumns(
        {
            "sanctions_per_100k": rate_per_100k(F.col("n_sanctions"), F.col("population"), 4),
            "log_population": log_feature(F.col("population")),
            "log_income": log_feature(F.col("avg_income")),
        }
    )
    return out.withColumns(one_hot_regions(geo, F.col("region_code")))

