"""Analyses checked against brute-force computations on the collected per-state table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from civicspark.plans import analysis, sanctions
from civicspark.sources.raw import geography


def test_ols_matches_numpy(spark, sf001):
    geo = geography(spark, sf001)
    table = analysis.analysis_compliance(spark, sf001)
    terms = analysis.regression_terms(geo)
    rows = [r for r in table.select("sanctions_per_100k", *terms).collect() if all(v is not None for v in r)]
    y = np.array([r[0] for r in rows], dtype=float)
    x = np.column_stack([np.ones(len(rows))] + [np.array([r[i + 1] for r in rows], dtype=float) for i in range(len(terms))])
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    resid = y - x @ beta
    dof = len(rows) - x.shape[1]
    se = np.sqrt(np.diag(resid @ resid / dof * np.linalg.inv(x.T @ x)))
    r2 = 1 - resid @ resid / ((y - y.mean()) @ (y - y.mean()))
    got = {r.term: r for r in analysis.ols(table, geo).collect()}
    assert list(got) == ["intercept", *terms]
    for i, term in enumerate(["intercept", *terms]):
        assert np.isclose(got[term].coefficient, beta[i], rtol=1e-6, atol=1e-6)
        assert np.isclose(got[term].std_error, se[i], rtol=1e-6, atol=1e-6)
        assert np.isclose(got[term].t_value, beta[i] / se[i], rtol=1e-6, atol=1e-6)
        assert 0.0 <= got[term].p_value <= 1.0
        assert np.isclose(got[term].r_squared, r2) and got[term].n_obs == len(rows)


def test_ols_empty_when_too_few_rows(spark, sf001):
    geo = geography(spark, sf001)
    table = analysis.analysis_compliance(spark, sf001).limit(5)
    assert analysis.ols(table, geo).count() == 0


def test_approx_distinct_within_five_percent(spark, sf001):
    fact = sanctions.sanctions_fact(spark, sf001)
    exact = {r.state_code: r.n for r in fact.where(F.col("state_code").isNotNull()).groupBy("state_code")
             .agg(F.count_distinct("cpf_cnpj").alias("n")).collect()}
    for r in sanctions.approx_distinct_ids(fact).collect():
        assert abs(r.distinct_ids - exact[r.state_code]) <= 0.05 * max(exact[r.state_code], 1)


def test_quantiles_are_within_rank_error(spark, sf001):
    from civicspark.plans.lake import RawInputs, silver_frame

    fact = silver_frame(RawInputs(spark, sf001), "fact_federal_transfers")
    by_type = {}
    for r in fact.select("transfer_type", "transfer_amount").collect():
        by_type.setdefault(r.transfer_type, []).append(r.transfer_amount)
    for r in analysis.amount_quantiles(fact).collect():
        values = sorted(by_type[r.transfer_type])
        n = len(values)
        assert r.transfers == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            ranks = [i for i, x in enumerate(values, start=1) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def brute_force_anomalies(rows, threshold=3.0, min_transfers=5):
    by_code = {}
    for r in rows:
        if r.municipality_code is not None and r.transfer_amount is not None and r.transfer_amount > 0:
            by_code.setdefault(r.municipality_code, []).append(r)
    out = set()
    for code, group in by_code.items():
        logs = np.log([r.transfer_amount for r in group])
        if len(group) < min_transfers or len(group) < 2:
            continue
        sd = logs.std(ddof=1)
        if not sd > 0:
            continue
        for r, x in zip(group, logs):
            z = round(float((x - logs.mean()) / sd), 4)
            if abs(z) > threshold:
                out.add((code, r.year, r.month, r.transfer_type, r.transfer_amount, z))
    return out


def test_anomalies_match_brute_force(spark, sf001):
    from civicspark.plans.lake import RawInputs, silver_frame

    fact = silver_frame(RawInputs(spark, sf001), "fact_federal_transfers")
    rows = fact.select("municipality_code", "year", "month", "transfer_type", "transfer_amount").collect()
    got = analysis.anomalies(fact, threshold=2.0).collect()
    got = {(r.municipality_code, r.year, r.month, r.transfer_type, r.transfer_amount, r.z_score) for r in got}
    want = brute_force_anomalies(rows, threshold=2.0)
    assert want and got == want


def test_regression_of_a_constant_response(spark, sf001):
    from civicspark.sources.raw import geography

    geo = geography(spark, sf001)
    terms = analysis.regression_terms(geo)
    rng = np.random.default_rng(3)
    rows = [(2.0, *(rng.normal(size=3).tolist()), *(float(k % len(terms) == t) for t in range(3, len(terms)))) for k in range(40)]
    got = analysis.ols(spark.createDataFrame(rows, ["sanctions_per_100k", *terms]), geo).collect()
    assert [r.term for r in got] == ["intercept", *terms]
    assert [r.coefficient for r in got] == [2.0] + [0.0] * len(terms) and {r.r_squared for r in got} == {None}
