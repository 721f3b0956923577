"""Comparing Spark results with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb

from civicspark.plans.reference_sql import reference_sql


def duck_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in glob.glob(f"{root}/*.parquet"):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_matches_sql(df, root: str, sql_name: str) -> None:
    cols, expected = duck_rows(root, reference_sql(sql_name))
    keep = [i for i, c in enumerate(cols) if c in df.columns]
    cols = [cols[i] for i in keep]
    expected = [tuple(r[i] for i in keep) for r in expected]
    got = df.select(*cols).collect()
    exp_n, got_n = normalized(expected), normalized([tuple(r) for r in got])
    assert len(got_n) == len(exp_n), f"{sql_name}: {len(got_n)} rows, expected {len(exp_n)}"
    bad = [(g, e) for g, e in zip(got_n, exp_n) if g != e]
    assert not bad, f"{sql_name}: {len(bad)} rows differ, first: {bad[:3]}"
