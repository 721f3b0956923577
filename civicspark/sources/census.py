"""Census file elements: one row per element of a census JSON array.

Element 0 of each file is a header. The other elements carry coded keys: municipality code
(``d1c``) and name (``d1n``), variable code and name (``d2c``, ``d2n``), year (``d3c``, ``d3n``),
value (``v``) and unit (``mn``). The census year and topic of a row come from its file name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicspark.functions.cleaning import clean_geo_code
from civicspark.operators.geography import Geography

CENSUS_FILE_PATTERN = r"census_([0-9]{4})_([a-z]+)\.json$"


def base_name(path: Column) -> Column:
    """Last segment of a path."""
    return F.regexp_extract(path, r"([^/]+)$", 1)


def census_file_name(year: int, topic: str) -> str:
    return f"census_{year}_{topic}.json"


def scan_census_table(census_rows: DataFrame, geo: Geography) -> DataFrame:
    """Typed census records: headers and elements without a valid municipality code are dropped.

    Text fields are kept verbatim; ``year`` is ``d3n`` when non-empty, else ``d3c``.
    """
    code = clean_geo_code(F.col("d1c"), geo.state_codes)
    return (
        census_rows.where(F.col("pos") > 0)
        .select(
            "file_name",
            "pos",
            code.alias("municipality_code"),
            F.col("d1n").alias("municipality_name"),
            F.col("v").alias("value"),
            F.col("d2c").alias("variable_code"),
            F.col("d2n").alias("variable_name"),
            F.coalesce(F.when(F.col("d3n") != "", F.col("d3n")), F.col("d3c")).alias("year"),
            F.col("mn").alias("unit"),
        )
        .where(F.col("municipality_code").isNotNull())
    )


def topic_rows(census_rows: DataFrame, topic: str, years: tuple[int, ...]) -> DataFrame:
    """Data elements (header excluded) of one topic's files, with ``year`` taken from the file name."""
    names = [census_file_name(y, topic) for y in years]
    return (
        census_rows.where(file_named(F.col("file_name"), names) & (F.col("pos") > 0))
        .withColumn("year", F.regexp_extract(base_name(F.col("file_name")), CENSUS_FILE_PATTERN, 1).cast("bigint"))
    )


def file_named(path: Column, names: list[str]) -> Column:
    """The path's last segment is one of ``names``. Written as ``IN`` and suffix tests, which the
    Parquet reader can use to skip row groups, rather than as a regular expression."""
    cond = path.isin(names)
    for n in names:
        cond = cond | path.endswith("/" + n)
    return cond
