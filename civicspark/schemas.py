"""Schemas of the silver and gold tables, and schema enforcement.

Every field may hold nulls when it is read; which ones should not is declared apart, and checked apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


_TYPES = {
    "string": T.StringType(),
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
    "boolean": T.BooleanType(),
}


def _schema(spec: str) -> T.StructType:
    """A schema from ``"name type, name type, ..."`` with simple types (no session needed)."""
    fields = []
    for part in spec.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _TYPES[type_name]))
    return T.StructType(fields)


SILVER = {
    "dim_municipalities": _schema(
        "municipality_code string, municipality_name string, state_code string, state_name string, "
        "region_code string, region_name string"
    ),
    "fact_population": _schema(
        "municipality_code string, year bigint, total_population bigint, urban_population bigint, rural_population bigint"
    ),
    "fact_sanitation": _schema(
        "municipality_code string, year bigint, total_households bigint, households_with_water bigint, "
        "households_with_sewage bigint, households_with_garbage_collection bigint, water_coverage_pct double, "
        "sewage_coverage_pct double"
    ),
    "fact_literacy": _schema(
        "municipality_code string, year bigint, population_15_plus bigint, literate_population bigint, literacy_rate double"
    ),
    "fact_income": _schema(
        "municipality_code string, year bigint, avg_income double, median_income double, population_with_income bigint"
    ),
    "fact_federal_transfers": _schema(
        "municipality_code string, year bigint, month bigint, transfer_amount double, transfer_type string, source_agency string"
    ),
    "fact_sanctions": _schema(
        "sanction_id string, registry_type string, sanctioned_entity string, entity_type string, cpf_cnpj string, "
        "sanction_type string, sanction_start_date date, sanction_end_date date, sanctioning_agency string, "
        "state_code string, municipality_code string"
    ),
}

GOLD = {
    "agg_municipality_socioeconomic": _schema(
        "municipality_code string, municipality_name string, state_code string, state_name string, region_code string, "
        "region_name string, population_2010 bigint, population_2022 bigint, population_change_pct double, "
        "literacy_rate_2010 double, literacy_rate_2022 double, literacy_change_pp double, avg_income_2010 double, "
        "avg_income_2022 double, income_change_pct double, households_2010 bigint, households_2022 bigint, "
        "households_change_pct double"
    ),
    "agg_state_summary": _schema(
        "state_code string, state_name string, region_code string, region_name string, municipality_count bigint, "
        "total_population_2010 bigint, total_population_2022 bigint, population_change_pct double, "
        "avg_income_2022 double, total_sanctions bigint, sanctions_pf bigint, sanctions_pj bigint, "
        "sanctions_per_100k double"
    ),
    "agg_sanctions_summary": _schema(
        "registry_type string, total_sanctions bigint, sanctions_pf bigint, sanctions_pj bigint, pj_ratio_pct double, "
        "unique_agencies bigint, earliest_sanction date, latest_sanction date"
    ),
}

# Columns that identify a row of each silver table.
KEYS = {
    "dim_municipalities": ["municipality_code"],
    "fact_population": ["municipality_code", "year"],
    "fact_sanitation": ["municipality_code", "year"],
    "fact_literacy": ["municipality_code", "year"],
    "fact_income": ["municipality_code", "year"],
    "fact_federal_transfers": ["year", "month", "transfer_type", "transfer_amount"],
    "fact_sanctions": ["sanction_id", "registry_type"],
}

# Columns that may be null: measures that the sources do not always publish, and places that a record need not name.
NULLABLE = {
    "fact_population": ["urban_population", "rural_population"],
    "fact_sanitation": [
        "households_with_water",
        "households_with_sewage",
        "households_with_garbage_collection",
        "water_coverage_pct",
        "sewage_coverage_pct",
    ],
    "fact_literacy": ["literate_population", "literacy_rate"],
    "fact_income": ["median_income", "population_with_income"],
    "fact_federal_transfers": ["municipality_code"],
    "fact_sanctions": ["sanction_end_date", "state_code", "municipality_code"],
}

# Sort keys of each table, applied before writing.
SORT_KEYS = {
    "dim_municipalities": ["municipality_code"],
    "fact_population": ["municipality_code", "year"],
    "fact_sanitation": ["municipality_code", "year"],
    "fact_literacy": ["municipality_code", "year"],
    "fact_income": ["municipality_code", "year"],
    "fact_federal_transfers": ["municipality_code", "year", "month"],
    "fact_sanctions": ["registry_type", "sanction_id"],
    "agg_municipality_socioeconomic": ["municipality_code"],
    "agg_state_summary": ["state_code"],
    "agg_sanctions_summary": ["registry_type"],
    "analysis_compliance": ["state_code"],
}


def enforce_schema(df: DataFrame, schema: T.StructType, strict: bool = False) -> DataFrame:
    """Return exactly ``schema``'s columns in order: missing ones as typed NULLs, extra ones dropped,
    and values cast with failures as NULL. With ``strict``, a missing column raises instead."""
    present = set(df.columns)
    cols = []
    for f in schema.fields:
        if f.name in present:
            c = F.col(f.name)
            if df.schema[f.name].dataType != f.dataType:
                c = c.try_cast(f.dataType) if isinstance(f.dataType, T.AtomicType) else c.cast(f.dataType)
            cols.append(c.alias(f.name))
        elif strict:
            raise ValueError(f"missing column {f.name}")
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)
