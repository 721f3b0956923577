"""Census jobs: value cleaning over raw census rows, the municipality dimension and four fact tables.

Each census fact keeps, per municipality and year, the row with the lowest position in its file
among the rows whose code and value parse. The year is taken from the file name only.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicspark.config import CENSUS_TOPICS, CENSUS_YEARS
from civicspark.functions.cleaning import clean_decimal, clean_geo_code, clean_integer
from civicspark.operators.geography import Geography
from civicspark.operators.relational import keep_first
from civicspark.schemas import SILVER, enforce_schema
from civicspark.sources import census as census_source
from civicspark.sources.raw import geography, read_raw

# ---------------------------------------------------------------------------------------------
# Cleaning jobs over every raw census row


def clean_geo_codes_table(census_rows: DataFrame, geo: Geography) -> DataFrame:
    """Seven-digit municipality code with a known state prefix for every row, header rows included."""
    return census_rows.select("file_name", "pos", clean_geo_code(F.col("d1c"), geo.state_codes).alias("municipality_code"))


def clean_integers_table(census_rows: DataFrame) -> DataFrame:
    return census_rows.select("file_name", "pos", clean_integer(F.col("v")).alias("value_int"))


def clean_decimals_table(census_rows: DataFrame) -> DataFrame:
    return census_rows.select("file_name", "pos", clean_decimal(F.col("v")).alias("value_dec"))


def enrich_geo_hierarchy_table(census_rows: DataFrame, geo: Geography) -> DataFrame:
    """Every distinct seven-digit code in the census rows with its state and region; states that are
    not configured are marked 'Unknown' with region '0'."""
    code = clean_geo_code(F.col("d1c"), None)
    codes = census_rows.select(code.alias("municipality_code")).where(F.col("municipality_code").isNotNull()).distinct()
    out = geo.enrich(codes.withColumn("state_code", F.substring("municipality_code", 1, 2)))
    return out.select("municipality_code", "state_code", "state_name", "region_code", "region_name")


# ---------------------------------------------------------------------------------------------
# Dimension and facts


def dim_municipalities(census_rows: DataFrame, geo: Geography, years: tuple[int, int] = CENSUS_YEARS) -> DataFrame:
    """One row per valid code in the population files, even when its value is unusable.

    The name comes from the first row of the code (earlier census first, then lower position),
    verbatim; a blank name becomes ``Municipality <code>``.
    """
    rows = census_source.topic_rows(census_rows.select("file_name", "pos", "d1c", "d1n"), CENSUS_TOPICS["fact_population"], years)
    rows = rows.select(
        clean_geo_code(F.col("d1c"), geo.state_codes).alias("municipality_code"), "year", "pos", "d1n"
    ).where(F.col("municipality_code").isNotNull())
    first = keep_first(rows, ["municipality_code"], ["year", "pos"])
    named = first.select(
        "municipality_code",
        F.when(F.col("d1n").isNull() | (F.col("d1n") == ""), F.concat(F.lit("Municipality "), F.col("municipality_code")))
        .otherwise(F.col("d1n"))
        .alias("municipality_name"),
        F.substring("municipality_code", 1, 2).alias("state_code"),
    )
    return enforce_schema(named.join(geo.lookup(), "state_code", "left"), SILVER["dim_municipalities"])


def _topic_values(census_rows: DataFrame, geo: Geography, topic: str, years, parser) -> DataFrame:
    rows = census_source.topic_rows(census_rows.select("file_name", "pos", "d1c", "v"), topic, years)
    parsed = rows.select(
        clean_geo_code(F.col("d1c"), geo.state_codes).alias("municipality_code"),
        "year",
        "pos",
        parser(F.col("v")).alias("value"),
    ).where(F.col("municipality_code").isNotNull() & F.col("value").isNotNull())
    return keep_first(parsed, ["municipality_code", "year"], ["pos"])


def fact_population(census_rows: DataFrame, geo: Geography, years=CENSUS_YEARS) -> DataFrame:
    kept = _topic_values(census_rows, geo, CENSUS_TOPICS["fact_population"], years, clean_integer)
    return enforce_schema(kept.withColumnRenamed("value", "total_population"), SILVER["fact_population"])


def fact_sanitation(census_rows: DataFrame, geo: Geography, years=CENSUS_YEARS) -> DataFrame:
    kept = _topic_values(census_rows, geo, CENSUS_TOPICS["fact_sanitation"], years, clean_integer)
    return enforce_schema(kept.withColumnRenamed("value", "total_households"), SILVER["fact_sanitation"])


def fact_literacy(census_rows: DataFrame, geo: Geography, years=CENSUS_YEARS) -> DataFrame:
    """The later census reports a literacy rate; the earlier one, the population aged 15 and over
    (truncated toward zero). The other measures are not published by the source."""
    kept = _topic_values(census_rows, geo, CENSUS_TOPICS["fact_literacy"], years, clean_decimal)
    later = F.col("year") == max(years)
    out = kept.withColumns(
        {
            "literacy_rate": F.when(later, F.col("value")),
            "population_15_plus": F.when(~later, F.col("value").try_cast("bigint")),
        }
    )
    return enforce_schema(out, SILVER["fact_literacy"])


def fact_income(census_rows: DataFrame, geo: Geography, years=CENSUS_YEARS) -> DataFrame:
    kept = _topic_values(census_rows, geo, CENSUS_TOPICS["fact_income"], years, clean_decimal)
    return enforce_schema(kept.withColumnRenamed("value", "avg_income"), SILVER["fact_income"])


# How the values of each fact's files are read.
VALUE_PARSERS = {
    "fact_population": clean_integer,
    "fact_sanitation": clean_integer,
    "fact_literacy": clean_decimal,
    "fact_income": clean_decimal,
}


def quarantined_census_rows(census_rows: DataFrame, geo: Geography, years=CENSUS_YEARS) -> DataFrame:
    """Census rows that the four fact tables leave out, with the reason and their raw values.

    'bad_code' or 'bad_value' when that does not parse, else 'duplicate_key' when an earlier usable row of the
    file has the same municipality. The first usable row of each key is found by an aggregation that
    combines before the shuffle, and joined back.
    """
    topics = []
    for table, parser in VALUE_PARSERS.items():
        rows = census_source.topic_rows(census_rows, CENSUS_TOPICS[table], years).drop("year")
        topics.append(rows.withColumns({"_code": clean_geo_code(F.col("d1c"), geo.state_codes), "_usable": parser(F.col("v")).isNotNull()}))
    rows = reduce(DataFrame.unionByName, topics)
    usable = rows.where(F.col("_code").isNotNull() & F.col("_usable"))
    first = usable.groupBy("file_name", "_code").agg(F.min("pos").alias("_first"))
    reason = (
        F.when(F.col("_code").isNull(), "bad_code").when(~F.col("_usable"), "bad_value").when(F.col("pos") > F.col("_first"), "duplicate_key")
    )
    marked = rows.join(first, ["file_name", "_code"], "left").withColumn("reason", reason).where(F.col("reason").isNotNull())
    return marked.select(*census_rows.columns, "reason")


CENSUS_BUILDERS = {
    "dim_municipalities": dim_municipalities,
    "fact_population": fact_population,
    "fact_sanitation": fact_sanitation,
    "fact_literacy": fact_literacy,
    "fact_income": fact_income,
}


def census_input_rows(census_rows: DataFrame, table_name: str, years=CENSUS_YEARS) -> DataFrame:
    """The raw rows a census table is built from (for input counts)."""
    return census_source.topic_rows(census_rows.select("file_name", "pos"), CENSUS_TOPICS[table_name], years)


# ---------------------------------------------------------------------------------------------
# Entry points over a raw root


def scan_census_table(spark: SparkSession, root: str) -> DataFrame:
    """Typed census records from raw census rows (headers and invalid codes dropped)."""
    return census_source.scan_census_table(read_raw(spark, root, "census_rows"), geography(spark, root))


def clean_geo_codes(spark: SparkSession, root: str) -> DataFrame:
    """Normalized municipality code of every raw census row."""
    return clean_geo_codes_table(read_raw(spark, root, "census_rows"), geography(spark, root))


def clean_integers(spark: SparkSession, root: str) -> DataFrame:
    """Integer parse of every raw census value."""
    return clean_integers_table(read_raw(spark, root, "census_rows"))


def clean_decimals(spark: SparkSession, root: str) -> DataFrame:
    """Decimal parse (comma as decimal mark) of every raw census value."""
    return clean_decimals_table(read_raw(spark, root, "census_rows"))


def enrich_geo_hierarchy(spark: SparkSession, root: str) -> DataFrame:
    """State and region of every seven-digit code found in the census rows."""
    return enrich_geo_hierarchy_table(read_raw(spark, root, "census_rows"), geography(spark, root))

