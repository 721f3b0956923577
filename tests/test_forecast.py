"""Forecasts of made-up series and of the test tables."""

from __future__ import annotations

import pytest

from civicspark.plans import analysis, forecast

SERIES = "state_code string, year bigint, month bigint, total_amount double"


def rows_of(spark, series):
    return {(r.state_code, r.year, r.month): r for r in forecast.forecast(spark.createDataFrame(series, SERIES)).collect()}


def test_seasons_are_followed_where_they_repeat(spark):
    series = [(s, 2013 + k // 12, k % 12 + 1, 100.0 * s_weight * (k % 12)) for s, s_weight in (("11", 1), ("35", 3)) for k in range(48) if k % 12]
    got = rows_of(spark, series)
    assert len(got) == 48 and {r.kind for k, r in got.items() if k[1] == 2017} == {"forecast"}
    for (state, year, month), r in got.items():
        assert r.predicted == 100.0 * (1 if state == "11" else 3) * (month - 1)
        assert r.actual == (r.predicted if year == 2016 else None)


def test_the_last_year_changes_no_backtest(spark):
    series = [("11", 2014 + k // 12, k % 12 + 1, float((k * 37) % 101)) for k in range(30)]
    changed = [(*r[:3], r[3] * 9 if k >= 18 else r[3]) for k, r in enumerate(series)]
    a, b = rows_of(spark, series), rows_of(spark, changed)
    assert a.keys() == b.keys() and [r.predicted == b[k].predicted for k, r in a.items() if r.kind == "backtest"] == [True] * 12
    assert not rows_of(spark, series[:23]) and not rows_of(spark, []) and len(rows_of(spark, series[:24])) == 24


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_closer_than_the_same_month_a_year_earlier(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    rows = forecast.forecast_state_transfers(spark, root).collect()
    known = {(r.state_code, r.year, r.month): r.total_amount for r in analysis.transfers_by_state_month(spark, root).collect()}
    tested = [r for r in rows if r.kind == "backtest"]
    assert len(rows) == 2 * len(tested) == 24 * len({k[0] for k in known})
    assert all(r.actual == pytest.approx(known.get((r.state_code, r.year, r.month), 0.0)) for r in tested)
    year_ago = [known.get((r.state_code, r.year - 1, r.month), 0.0) for r in tested]
    assert sum(abs(r.actual - r.predicted) for r in tested) <= sum(abs(r.actual - y) for r, y in zip(tested, year_ago))
