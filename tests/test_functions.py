"""Value-level rules of the cleaning functions and metrics, on small DataFrames built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from civicspark.functions import cleaning as C
from civicspark.functions import json as J
from civicspark.functions import metrics as M

STATES = ["11", "33", "35"]


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def values(df):
    return [r[0] for r in df.collect()]


def test_geo_codes(spark):
    raw = ["3550308", "1100015", "3550308.0", " 3550308 ", "123", "12345678", "9900001", "", None, "35503O8", "33 04557"]
    got = values(one_col(spark, raw).select(C.clean_geo_code(F.col("v"), STATES)))
    assert got == ["3550308", "1100015", "3550308", "3550308", None, None, None, None, None, None, None]


def test_geo_code_from_number(spark):
    got = values(one_col(spark, [3304557], "bigint").select(C.clean_geo_code(F.col("v"), STATES)))
    assert got == ["3304557"]


def test_integers(spark):
    raw = ["123", "1,234", "12,5", "1.234,56", "-1.9", "1 234", "1e3", "1d", "", "-", "abc", None, "...", "nan", "inf",
           "1_000", "99999999999999999999", "0x1p3", "9007199254740993", "9223372036854775807", "-9223372036854775808.5", ".9", "+7."]
    got = values(one_col(spark, raw).select(C.clean_integer(F.col("v"))))
    assert got == [123, 1234, 125, 1, -1, 1234, 1000, None, None, None, None, None, None, None, None, None, None, None,
                   2**53 + 1, 2**63 - 1, -(2**63), 0, 7]


def test_decimals(spark):
    raw = ["123.45", "123,45", "1,234", "1.234,56", "1 234,5", "", "-", None, "NA", "X", "1e400", "1f"]
    got = values(one_col(spark, raw).select(C.clean_decimal(F.col("v"))))
    assert got == [123.45, 123.45, 1.234, None, 1234.5, None, None, None, None, None, None, None]


def test_dates(spark):
    raw = ["2022-01-15", "15/01/2022", "5/1/2022", " 2022-1-5 ", "2022-01-15T10:11:12", "2022-01-15T10:11:12.123456",
           "15/01/2022 10:11:12", "31/02/2022", "15/01/22", "2022-01-15 10:11:12", "2022-01-15T01:02:03Z", "9999-12-31",
           "", "invalid", None, "2022-01-15T25:00:00"]
    got = values(one_col(spark, raw).select(C.clean_date(F.col("v"))))
    d = dt.date
    assert got == [d(2022, 1, 15), d(2022, 1, 15), d(2022, 1, 5), d(2022, 1, 5), d(2022, 1, 15), d(2022, 1, 15),
                   d(2022, 1, 15), None, None, None, None, d(9999, 12, 31), None, None, None, None]


def test_leading_month(spark):
    got = values(one_col(spark, ["03/2014", "13/2014", "201403", "3/2014x", None]).select(C.leading_month(F.col("v"))))
    assert got == [3, 13, None, 3, None]


def test_entity_types_and_masks(spark):
    # Tax ids below are made up for the test.
    raw = ["12345678901", "123.456.789-01", "12345678000199", "***.456.789-**", "123", "abc", "", None, "1234567"]
    df = one_col(spark, raw).select(C.entity_type(F.col("v")), C.mask_tax_id(F.col("v")))
    assert [tuple(r) for r in df.collect()] == [
        ("PF", "***.***789-01"),
        ("PF", "***.***789-01"),
        ("PJ", "**.***.***/0001-99"),
        ("UNKNOWN", "**6789"),
        ("UNKNOWN", "123"),
        ("UNKNOWN", ""),
        ("UNKNOWN", None),
        ("UNKNOWN", None),
        ("UNKNOWN", "***4567"),
    ]


def test_states(spark):
    lookup = {"SP": "35", "RJ": "33", "RO": "11"}
    got = values(one_col(spark, ["SP", "sp", " rj ", "XX", "35", "São Paulo", "", None]).select(C.state_code_from_text(F.col("v"), lookup)))
    assert got == ["35", "35", "33", None, "35", None, None, None]


def test_surrogate_ids(spark):
    df = spark.createDataFrame([("CEAF", None, False, 7), ("CEIS", "***.***789-01", True, 123456)], "r string, m string, h boolean, p bigint")
    got = values(df.select(C.surrogate_id(F.col("r"), F.col("m"), F.col("h"), F.col("p"))))
    assert got[0] == "CEAF_00000007"
    assert got[1].startswith("CEIS_") and got[1].endswith("_123456") and len(got[1].split("_")[1]) == 7


def test_truthiness(spark):
    # Field values of made-up records.
    recs = ['{"a": 0}', '{"a": 0.0}', '{"a": "0"}', '{"a": ""}', '{"a": {}}', '{"a": []}', '{"a": [null]}',
            '{"a": null}', '{}', '{"a": false}', '{"a": true}', '{"a": " "}', '{"a": {"b": 1}}']
    got = values(one_col(spark, recs).select(J.truthy(J.field(J.parse(F.col("v")), "a"))))
    assert got == [False, False, True, False, False, False, True, False, False, False, True, True, True]


def test_changes_and_shares(spark):
    # A fall of a third, a rise from a negative value, a halfway case, and denominators that allow no result.
    pairs = [(2, 3), (1, -4), (80_001, 80_000), (5, 0), (0, 0), (None, 9), (9, None)]
    df = spark.createDataFrame(pairs, "now bigint, before bigint")
    now, before = F.col("now"), F.col("before")
    assert values(df.select(M.percent_change(now, before))) == [-33.33, -125.0, 0.0, None, None, None, None]
    assert values(df.select(M.point_change(now, before))) == [-1.0, 5.0, 1.0, 5.0, 0.0, None, None]
    assert values(df.select(M.rate_per_100k(now, before))) == [66666.67, None, 100001.25, None, None, None, None]
    assert values(df.select(M.share_percent(now, before)))[:5] == [66.67, 0.0, 100.0, 0.0, 0.0]


def test_rounding_and_logs(spark):
    halves = one_col(spark, [0.5, 1.5, 2.5, -0.5, -1.5, None], "double")
    assert values(halves.select(M.round_half_even(F.col("v"), 0))) == [0.0, 2.0, 2.0, 0.0, -2.0, None]
    logs = values(one_col(spark, [1.0, 0.0, -3.0, None, 20.0], "double").select(M.log_feature(F.col("v"))))
    assert logs == [0.0, None, None, None, pytest.approx(2.9957)]


def test_mean_half_even_is_exact(spark):
    df = spark.createDataFrame([(948.74,), (948.75,)], "x double")
    assert df.agg(M.mean_half_even(F.col("x"), 2)).first()[0] == 948.74
