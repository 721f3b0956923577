"""Who was sanctioned: records of the same person or company, and the periods in which it was barred.

Some records hold a whole tax id, others only its middle digits. Records that share a whole id belong
together; one with a masked id joins those of the same name whose id has the same middle digits. Ids and
names are compared by digest, so no unmasked tax id is written to intermediate files.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicspark.config import ENTITY_LABEL
from civicspark.functions import json as J
from civicspark.functions.cleaning import ascii_digits, clean_date, mask_tax_id, strip, surrogate_id
from civicspark.operators.components import connected_components
from civicspark.operators.relational import materialize
from civicspark.plans.sanctions import label, registry_field, registry_field_json, tax_id_text
from civicspark.sources.raw import read_raw

MASKED_ID = r"^\*{3}([0-9]{6})\*{2}$"
# The end of a sanction without an end date, in days since 1970: after every date.
FOREVER = 2**40


@cache
def _accents() -> tuple[str, str]:
    """Every letter that is written as another one with marks, and that other letter."""
    pairs = {}
    for c in map(chr, range(0xC0, sys.maxunicode + 1)):
        base, *marks = unicodedata.normalize("NFD", c)
        if marks and all(unicodedata.category(m) == "Mn" for m in marks) and ord(c) < 0x10000:
            pairs[c] = base
    return "".join(pairs), "".join(pairs.values())


def comparable_name(name: Column) -> Column:
    """``name`` without case, accents, outer white space and the length of inner white space."""
    plain = F.regexp_replace(F.translate(F.lower(name), *_accents()), r"\p{Mn}+", "")
    return strip(F.regexp_replace(plain, r"(?U)\s+", " "))


def sanctioned_records(records: DataFrame) -> DataFrame:
    """Every sanction record with its id, dates, and the digests by which it can be linked.

    ``by_id`` stands for a whole tax id. ``by_name`` stands for a name with the middle digits of a
    person's id, and ``masked`` tells that the record shows no more than these.
    """
    registry, v, tax = F.col("registry"), F.col("_v"), F.col("_tax")
    parsed = records.select("registry", "pos", "record", J.parse(F.col("record")).alias("_v"))
    picked = parsed.select(
        "registry",
        "pos",
        "record",
        registry_field(v, registry, "entity").alias("_entity"),
        tax_id_text(v, registry).alias("_tax"),
        *[clean_date(J.as_text(registry_field(v, registry, f"{end}_date"))).alias(end) for end in ("start", "end")],
    ).withColumns({"_kind": J.kind(F.col("_entity")), "_digits": ascii_digits(tax)})
    name = comparable_name(label(F.col("_entity"), F.col("_kind"), registry_field_json(F.col("record"), registry, "entity"), ENTITY_LABEL))
    shown = F.regexp_extract(F.regexp_replace(tax, r"(?U)[.\-\s]+", ""), MASKED_ID, 1)
    size = F.length("_digits")
    middle = F.when(size == 11, F.substring("_digits", 4, 6)).when(shown != "", shown)
    row = F.struct(
        "registry",
        "pos",
        surrogate_id(registry, mask_tax_id(tax), tax.isNotNull() & (tax != ""), F.col("pos")).alias("sanction_id"),
        "start",
        "end",
        F.when(size.isin(11, 14), F.sha2(F.concat(F.lit("id "), "_digits"), 256)).alias("by_id"),
        F.sha2(F.concat(F.lit("name "), middle, name), 256).alias("by_name"),
        F.coalesce(shown != "", F.lit(False)).alias("masked"),
    )
    return J.emit(picked, row)


def with_parties(sanctioned: DataFrame) -> DataFrame:
    """``sanctioned`` with ``party_id``, the id of its party's first record, and ``party_records``.

    Links lead from whole ids to names with middle digits, one for each distinct pair, so an id or name
    that very many records share adds one node. Only names that a masked record bears can link.
    """
    rows = materialize(sanctioned)
    masked_names = rows.where("masked and by_name is not null").select("by_name").distinct()
    pairs = rows.where("by_id is not null and by_name is not null").select("by_id", "by_name").distinct()
    links = pairs.join(masked_names, "by_name").select(F.col("by_id").alias("a"), F.col("by_name").alias("b"))
    groups = connected_components(links).select(F.col("node").alias("_node"), "component")
    node = F.coalesce("by_id", F.when(F.col("masked"), F.col("by_name")))
    placed = rows.withColumn("_node", node).join(materialize(groups), "_node", "left")
    placed = materialize(placed.withColumn("_party", F.coalesce("component", "_node")).drop("_node", "component"))
    first = F.min(F.struct("registry", "pos", "sanction_id"))["sanction_id"]
    parties = placed.where("_party is not null").groupBy("_party").agg(first.alias("party_id"), F.count("*").alias("party_records"))
    return placed.join(materialize(parties), "_party", "left").select(
        *sanctioned.columns, F.coalesce("party_id", "sanction_id").alias("party_id"), F.coalesce("party_records", F.lit(1)).alias("party_records")
    )


def barred_periods(sanctions: DataFrame) -> DataFrame:
    """The unbroken periods of each ``party_id`` in rows with ``registry``, ``start`` and ``end``.

    Sanctions that overlap or follow each other without a free day form one period. Rows are first
    reduced to one for each party and start date, which bounds what is sorted for a party.
    """
    last = F.coalesce(F.unix_date("end").cast("bigint"), F.lit(FOREVER))
    held = sanctions.where("start is not null and (end is null or end >= start)")
    starts = held.groupBy("party_id", "start").agg(
        F.max(last).alias("last"), F.count("*").alias("sanctions"), F.collect_set("registry").alias("registries")
    )
    in_time = Window.partitionBy("party_id").orderBy("start")
    before = F.max("last").over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.unix_date("start") > before + 1, F.lit(True)).cast("int")
    numbered = starts.withColumn("_begins", begins).withColumn("_period", F.sum("_begins").over(in_time))
    return (
        numbered.groupBy("party_id", "_period")
        .agg(
            F.min("start").alias("period_start"),
            F.max("last").alias("last"),
            F.sum("sanctions").alias("sanctions"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("registries")))).alias("registries"),
        )
        .select(
            "party_id",
            "period_start",
            F.when(F.col("last") < FOREVER, F.date_from_unix_date(F.col("last").cast("int"))).alias("period_end"),
            "sanctions",
            "registries",
        )
    )


def resolve_sanctioned_parties(spark: SparkSession, root: str) -> DataFrame:
    """Which sanction records under ``root`` concern the same person or company."""
    return with_parties(sanctioned_records(read_raw(spark, root, "sanction_records"))).select("registry", "pos", "party_id", "party_records")


def debarment_periods(spark: SparkSession, root: str) -> DataFrame:
    """When each sanctioned party was barred, over all registries."""
    return barred_periods(with_parties(sanctioned_records(read_raw(spark, root, "sanction_records"))))
