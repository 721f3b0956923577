"""Sanctions jobs: harmonizing four registries into one fact table, and reports over it.

Each registry names its fields differently (see ``config.REGISTRY_FIELDS``). The field of a row is
chosen by its registry with one CASE expression, so all registries go through a single projection
with no union and no shuffle. No row is dropped or merged: the id includes the row position.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicspark.config import AGENCY_LABEL, ENTITY_LABEL, REGISTRY_FIELDS, SANCTION_TYPE_LABEL, STATE_FIELDS, Label, RegistryFields
from civicspark.functions import json as J
from civicspark.functions.cleaning import clean_date, entity_type, mask_tax_id, state_code_from_text, surrogate_id
from civicspark.operators.geography import Geography
from civicspark.schemas import SILVER, enforce_schema
from civicspark.sources.raw import geography, read_raw


def _by_registry(registry: Column, pick, fields: dict[str, RegistryFields]) -> Column:
    """CASE over the registry: the expression ``pick(field_name)`` of that registry's field."""
    expr = None
    for name, spec in fields.items():
        fname = pick(spec)
        if fname is None:
            continue
        expr = (F.when if expr is None else expr.when)(registry == name, fname)
    return expr if expr is not None else F.lit(None)


def registry_field(v: Column, registry: Column, attr: str, fields=REGISTRY_FIELDS) -> Column:
    """The VARIANT value of the registry's field for ``attr`` (entity, tax_id, ...)."""
    return _by_registry(registry, lambda spec: _field_or_none(v, getattr(spec, attr)), fields)


def registry_field_json(record: Column, registry: Column, attr: str, fields=REGISTRY_FIELDS) -> Column:
    """The registry's field for ``attr`` as JSON text in its original key order."""
    return _by_registry(
        registry,
        lambda spec: None if getattr(spec, attr) is None else F.get_json_object(record, f"$.{getattr(spec, attr)}"),
        fields,
    )


def _field_or_none(v: Column, name: str | None):
    return None if name is None else J.field(v, name)


def label(value: Column, value_kind: Column, value_json: Column, spec: Label) -> Column:
    """Text as it is; an object as its first non-empty preferred key, else its JSON text; cut to
    ``spec.max_length`` characters. Absent, null or empty labels are NULL."""
    preferred = F.coalesce(*[J.non_empty_text(J.field(value, k)) for k in spec.keys])
    text = F.when(J.is_object(value, value_kind), F.coalesce(preferred, value_json)).otherwise(J.as_text(value))
    return F.when(text != "", F.substring(text, 1, spec.max_length))


def tax_id_text(v: Column, registry: Column) -> Column:
    return J.as_text(registry_field(v, registry, "tax_id"))


def state_text(v: Column) -> Column:
    """First state field that is present, non-null and non-empty (as is, untrimmed)."""
    return F.coalesce(*[J.non_empty_text(J.field(v, f)) for f in STATE_FIELDS])


_LABELS = {"entity": ENTITY_LABEL, "sanction_type": SANCTION_TYPE_LABEL, "agency": AGENCY_LABEL}


def sanction_columns(records: DataFrame, geo: Geography, fields=REGISTRY_FIELDS) -> DataFrame:
    """All harmonized columns of every sanction record, keyed by ``(registry, pos)``.

    The record is parsed once, each registry's fields are picked in one projection and their texts
    and kinds in the next, so the final rules refer to columns instead of repeating lookups.
    """
    reg = F.col("registry")
    parsed = records.select(
        "registry", "pos", "record", J.parse(F.col("record")).alias("_v")
    )
    v = F.col("_v")
    picked = parsed.select(
        "registry",
        "pos",
        "record",
        *[registry_field(v, reg, attr, fields).alias(f"_{attr}") for attr in _LABELS],
        tax_id_text(v, reg).alias("_tax"),
        J.as_text(registry_field(v, reg, "start_date", fields)).alias("_start"),
        J.as_text(registry_field(v, reg, "end_date", fields)).alias("_end"),
        state_text(v).alias("_state"),
    )
    staged = picked.withColumns(
        {
            **{f"_{attr}_kind": J.kind(F.col(f"_{attr}")) for attr in _LABELS},
            "_masked": mask_tax_id(F.col("_tax")),
        }
    )
    tax = F.col("_tax")
    has_tax = tax.isNotNull() & (tax != "")

    def lbl(attr: str) -> Column:
        value_json = registry_field_json(F.col("record"), reg, attr, fields)
        return label(F.col(f"_{attr}"), F.col(f"_{attr}_kind"), value_json, _LABELS[attr])

    return J.emit(staged, F.struct(
        "registry",
        "pos",
        surrogate_id(reg, F.col("_masked"), has_tax, F.col("pos")).alias("sanction_id"),
        lbl("entity").alias("sanctioned_entity"),
        entity_type(tax).alias("entity_type"),
        F.col("_masked").alias("cpf_cnpj"),
        lbl("sanction_type").alias("sanction_type"),
        clean_date(F.col("_start")).alias("sanction_start_date"),
        clean_date(F.col("_end")).alias("sanction_end_date"),
        lbl("agency").alias("sanctioning_agency"),
        state_code_from_text(F.col("_state"), geo.uf_to_code).alias("state_code"),
    ))


def fact_sanctions(records: DataFrame, geo: Geography, fields=REGISTRY_FIELDS) -> DataFrame:
    """One row per sanction record with masked tax id, parsed dates and state code."""
    cols = sanction_columns(records, geo, fields).withColumn("registry_type", F.col("registry"))
    return enforce_schema(cols, SILVER["fact_sanctions"])


# ---------------------------------------------------------------------------------------------
# Reports over the fact table


def active_on(fact: DataFrame, as_of: dt.date) -> DataFrame:
    """Distinct sanctions in force on ``as_of`` (both ends inclusive) per state and registry."""
    d = F.lit(as_of).cast("date")
    active = (
        F.col("state_code").isNotNull()
        & (F.col("sanction_start_date") <= d)
        & (F.col("sanction_end_date").isNull() | (F.col("sanction_end_date") >= d))
    )
    return fact.where(active).groupBy("state_code", "registry_type").agg(F.count_distinct("sanction_id").alias("active"))


def by_start_year(fact: DataFrame) -> DataFrame:
    return (
        fact.where(F.col("sanction_start_date").isNotNull())
        .groupBy("registry_type", F.year("sanction_start_date").cast("int").alias("start_year"))
        .agg(
            F.count(F.lit(1)).alias("sanctions"),
            F.count_if(F.col("entity_type") == "PF").alias("pf"),
            F.count_if(F.col("entity_type") == "PJ").alias("pj"),
        )
    )


def cross_registry(fact: DataFrame) -> DataFrame:
    """Masked ids of persons or companies found in two or more registries."""
    return (
        fact.where(F.col("entity_type").isin("PF", "PJ"))
        .groupBy("cpf_cnpj")
        .agg(F.sort_array(F.collect_set("registry_type")).alias("registries"), F.count(F.lit(1)).alias("sanctions"))
        .where(F.size("registries") >= 2)
    )


def approx_distinct_ids(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per state: exact sanction rows and a HyperLogLog++ estimate of distinct masked ids."""
    return (
        fact.where(F.col("state_code").isNotNull())
        .groupBy("state_code")
        .agg(F.count(F.lit(1)).alias("sanctions"), F.approx_count_distinct("cpf_cnpj", rsd).alias("distinct_ids"))
    )


def registry_state_pivot(fact: DataFrame, geo: Geography) -> DataFrame:
    """Registry x state matrix of distinct sanctions, one zero-filled column per configured state."""
    codes = geo.state_codes
    distinct = fact.where(F.col("state_code").isNotNull()).select("registry_type", "state_code", "sanction_id").distinct()
    return distinct.groupBy("registry_type").pivot("state_code", codes).count().fillna(0, subset=codes)


# ---------------------------------------------------------------------------------------------
# Entry points over a raw root


def _records(spark, root):
    return read_raw(spark, root, "sanction_records")


def sanctions_fact(spark: SparkSession, root: str) -> DataFrame:
    return fact_sanctions(_records(spark, root), geography(spark, root))


def clean_dates(spark: SparkSession, root: str) -> DataFrame:
    """Start date of every sanction record."""
    v = J.parse(F.col("record"))
    return _records(spark, root).select(
        "registry", "pos", clean_date(J.as_text(registry_field(v, F.col("registry"), "start_date"))).alias("start_date")
    )


def classify_entities(spark: SparkSession, root: str) -> DataFrame:
    v = J.parse(F.col("record"))
    return _records(spark, root).select("registry", "pos", entity_type(tax_id_text(v, F.col("registry"))).alias("entity_type"))


def mask_tax_ids(spark: SparkSession, root: str) -> DataFrame:
    v = J.parse(F.col("record"))
    return _records(spark, root).select("registry", "pos", mask_tax_id(tax_id_text(v, F.col("registry"))).alias("cpf_cnpj"))


def normalize_states(spark: SparkSession, root: str) -> DataFrame:
    geo = geography(spark, root)
    v = J.parse(F.col("record"))
    return _records(spark, root).select("registry", "pos", state_code_from_text(state_text(v), geo.uf_to_code).alias("state_code"))


def flatten_nested_fields(spark: SparkSession, root: str) -> DataFrame:
    cols = sanction_columns(_records(spark, root), geography(spark, root))
    return cols.select("registry", "pos", "sanctioned_entity", "sanction_type", "sanctioning_agency")


def assign_surrogate_ids(spark: SparkSession, root: str) -> DataFrame:
    v = J.parse(F.col("record"))
    reg = F.col("registry")
    tax = tax_id_text(v, reg)
    has_tax = tax.isNotNull() & (tax != "")
    return _records(spark, root).select("registry", "pos", surrogate_id(reg, mask_tax_id(tax), has_tax, F.col("pos")).alias("sanction_id"))


def active_sanctions_on_date(spark: SparkSession, root: str, as_of: dt.date = dt.date(2015, 12, 31)) -> DataFrame:
    return active_on(sanctions_fact(spark, root), as_of)


def sanctions_by_start_year(spark: SparkSession, root: str) -> DataFrame:
    return by_start_year(sanctions_fact(spark, root))


def cross_registry_entities(spark: SparkSession, root: str) -> DataFrame:
    return cross_registry(sanctions_fact(spark, root))


def approx_distinct_sanctioned_entities(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_ids(sanctions_fact(spark, root))


def sanctions_registry_state_pivot(spark: SparkSession, root: str) -> DataFrame:
    return registry_state_pivot(sanctions_fact(spark, root), geography(spark, root))
