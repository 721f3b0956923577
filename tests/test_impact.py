"""The regression of income growth and the scores taken from it, against a direct solution."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from civicspark.plans import impact

COLUMNS = "municipality_code string, state_code string, income_change_pct double, amount_per_capita double, avg_income_2010 double, population_2010 bigint"


def towns(count, noise=5.0):
    rng = random.Random(4)
    for k in range(count):
        amount, income, people = rng.uniform(1, 900), rng.uniform(200, 2000), rng.randint(1000, 10**6)
        growth = 40 + 3 * math.log(amount) - 5 * math.log(income) + 0.5 * math.log(people) + rng.gauss(0, 1) * noise
        yield f"{k:07d}", "35", growth, amount, income, people


def fitted(spark, rows):
    data = impact.growth_rows(spark.createDataFrame(rows, COLUMNS))
    return data, impact.least_squares(data, impact.RESPONSE, list(impact.TERMS))


def test_fit_and_scores_equal_a_direct_solution(spark):
    good = [*towns(60), ("outlier", "35", 500.0, 10.0, 900.0, 5000)]
    left_out = [("a", "35", 1.0, 0.0, 900.0, 5000), ("b", "35", None, 1.0, 900.0, 5000), ("c", "35", 1.0, 1.0, None, 5000)]
    data, fit = fitted(spark, good + left_out)
    x = np.array([[1, math.log(a), math.log(i), math.log(p)] for *_, a, i, p in good])
    y = np.array([r[2] for r in good])
    solution, squares, *_ = np.linalg.lstsq(x, y, rcond=None)
    errors = np.sqrt(squares[0] / (len(y) - 4) * np.diag(np.linalg.inv(x.T @ x)))
    rows = impact.fit_table(spark, fit).collect()
    assert [r.term for r in rows] == ["intercept", *impact.TERMS] and {r.n_obs for r in rows} == {61}
    assert [r.coefficient for r in rows] == pytest.approx(solution, rel=1e-8)
    assert [r.std_error for r in rows] == pytest.approx(errors, rel=1e-8)
    assert rows[0].r_squared == pytest.approx(1 - squares[0] / ((y - y.mean()) ** 2).sum())

    scored = impact.scored_municipalities(data, fit).collect()
    assert sum(r.residual for r in scored) == pytest.approx(0, abs=1e-9)
    assert [r.municipality_code for r in scored if r.anomaly] == ["outlier"]
    assert sum(r.score**2 for r in scored) == pytest.approx(57)


@pytest.mark.parametrize("freedom, exact", [(1, lambda t: 1 - 2 * math.atan(t) / math.pi), (2, lambda t: 1 - t / math.sqrt(2 + t * t))])
def test_p_values(freedom, exact):
    for t in (0.0, 0.01, 0.7, 2.5, 40.0, 1e6):
        assert impact.two_sided_p(-t, freedom) == pytest.approx(exact(t), abs=1e-12)
    # With many degrees of freedom, Student's t is nearly normal.
    assert impact.two_sided_p(1.5, 10**7) == pytest.approx(math.erfc(1.5 / math.sqrt(2)), abs=1e-7)


def test_tables_that_allow_no_fit(spark):
    rows = list(towns(30))
    dependent = [(*r[:4], r[3] * 2, r[5]) for r in rows]
    constant = [(*r[:2], 0.1, *r[3:]) for r in rows]
    for table in (dependent, constant, rows[:4], []):
        data, fit = fitted(spark, table)
        assert fit is None and impact.fit_table(spark, fit).count() == 0
        assert impact.scored_municipalities(data, fit).count() == 0
    data, exact = fitted(spark, list(towns(30, noise=0)))
    assert exact is not None and impact.scored_municipalities(data, exact).count() == 0
