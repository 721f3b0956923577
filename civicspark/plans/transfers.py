"""Federal transfer jobs: field resolution, the transfers fact table and its quality reports.

Raw elements of monthly files carry alternative fields for the same value (``valor``,
``valorRecebido``, ``valorTotal`` ...). They are resolved with the truthiness rules of the source,
then repeats collapse on (year, month, transfer_type, transfer_amount), keeping the first element
by file name and position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicspark.config import DEFAULT_TRANSFER_TYPE, TRANSFER_KEY
from civicspark.functions import json as J
from civicspark.functions.cleaning import clean_date, clean_decimal, clean_geo_code, leading_month
from civicspark.operators.geography import Geography
from civicspark.operators.relational import keep_first, materialize
from civicspark.schemas import SILVER, enforce_schema
from civicspark.sources.raw import geography, read_raw
from civicspark.sources.transfers import monthly_records, scan_monthly_files as scan_monthly_files_table

DATE_FIELDS = ("dataRecebimento", "data", "mesReferencia", "mesAno")


# JSON paths read from each transfer record.
TRANSFER_PATHS = {
    "valor": "$.valor",
    "valorRecebido": "$.valorRecebido",
    "valorTotal": "$.valorTotal",
    "tipoTransferencia": "$.tipoTransferencia",
    "tipo": "$.tipo",
    "descricao": "$.descricao",
    "orgaoSuperior": "$.orgaoSuperior",
    "orgaoSuperior_nome": "$.orgaoSuperior.nome",
    "unidadeGestora": "$.unidadeGestora",
    "unidadeGestora_nome": "$.unidadeGestora.nome",
    "municipio": "$.municipio",
    "municipio_codigoIBGE": "$.municipio.codigoIBGE",
    "municipio_codigo": "$.municipio.codigo",
}


def _f(name: str) -> tuple[Column, Column]:
    return F.col(name), F.col(f"{name}_kind")


def transfer_amount() -> Column:
    """First truthy of ``valor``, ``valorRecebido``, else ``valorTotal`` as it is; numbers keep their
    value and text is parsed with ',' as decimal mark. A junk ``valor`` does not fall back."""
    chosen = J.first_truthy(_f("valor"), _f("valorRecebido"))
    chosen_kind = J.kind(chosen)
    chosen = F.coalesce(chosen, F.col("valorTotal"))
    chosen_kind = F.coalesce(chosen_kind, F.col("valorTotal_kind"))
    return F.when(J.is_number(chosen, chosen_kind), J.as_double(chosen)).when(
        J.is_string(chosen, chosen_kind), clean_decimal(J.as_text(chosen))
    )


def transfer_type() -> Column:
    chosen = J.first_truthy(_f("tipoTransferencia"), _f("tipo"), _f("descricao"))
    return F.coalesce(J.as_text(chosen), F.lit(DEFAULT_TRANSFER_TYPE))


def source_agency() -> Column:
    """An object ``orgaoSuperior`` gives its ``nome`` (even NULL); else an object ``unidadeGestora``
    gives a truthy ``orgaoSuperior`` or its own ``nome``; else a truthy ``unidadeGestora`` or 'UNKNOWN'."""
    superior, superior_kind = _f("orgaoSuperior")
    unit, unit_kind = _f("unidadeGestora")
    return (
        F.when(J.is_object(superior, superior_kind), J.as_text(F.col("orgaoSuperior_nome")))
        .when(
            J.is_object(unit, unit_kind),
            F.when(J.truthy(superior, superior_kind), J.as_text(superior)).otherwise(J.as_text(F.col("unidadeGestora_nome"))),
        )
        .when(J.truthy(unit, unit_kind), J.as_text(unit))
        .otherwise(F.lit("UNKNOWN"))
    )


def transfer_municipality(state_codes: list[str]) -> Column:
    """For an object ``municipio``, the code of its first truthy ``codigoIBGE`` or ``codigo``."""
    code = J.as_text(J.first_truthy(_f("municipio_codigoIBGE"), _f("municipio_codigo")))
    return F.when(J.is_object(*_f("municipio")), clean_geo_code(code, state_codes))


def resolve_fields(records: DataFrame, geo: Geography, keep: Sequence[str] = ()) -> DataFrame:
    """Monthly records with their resolved amount, type, agency and municipality code, and the columns ``keep``.

    The record is parsed once; its fields and their JSON kinds are computed in their own
    projections before the resolution rules refer to them.
    """
    monthly = monthly_records(records.select("file_name", "pos", "record", *keep)).select(
        "file_name", "pos", "year", "month", *keep, J.parse(F.col("record")).alias("_v")
    )
    staged = J.with_fields(monthly, F.col("_v"), TRANSFER_PATHS)
    resolved = F.struct(
        "file_name",
        "pos",
        "year",
        "month",
        transfer_amount().alias("transfer_amount"),
        transfer_type().alias("transfer_type"),
        source_agency().alias("source_agency"),
        transfer_municipality(geo.state_codes).alias("municipality_code"),
        *keep,
    )
    return J.emit(staged, resolved)


def first_per_key(resolved: DataFrame, key: tuple[str, ...] = TRANSFER_KEY) -> DataFrame:
    """Resolved records with an amount, one per ``key``: the first by file name, then position.
    The winner keeps its ``file_name`` and ``pos`` so that later records can be merged in."""
    return keep_first(resolved, list(key), ["file_name", "pos"], where=F.col("transfer_amount").isNotNull())


def fact_federal_transfers(records: DataFrame, geo: Geography, key: tuple[str, ...] = TRANSFER_KEY) -> DataFrame:
    """Resolved monthly records with an amount, one per ``key``: the first by file name, then position."""
    return enforce_schema(first_per_key(resolve_fields(records, geo), key), SILVER["fact_federal_transfers"])


def quarantined_records(records: DataFrame, geo: Geography, key: tuple[str, ...] = TRANSFER_KEY) -> DataFrame:
    """Monthly records left out of the fact table, with the reason and their raw text.

    'no_amount' when no amount resolves, else 'duplicate_key' when an earlier record has the same key.
    The kept records are found by the same keep-first aggregation and removed with an anti join on
    ``(file_name, pos)``, which spreads evenly whatever the skew of the key. The left-out
    ``(file_name, pos, reason)`` rows are written out, so Spark knows their size in bytes when it joins
    them to the raw scan for the record text: a small side is broadcast and the text stays in place.
    The narrow resolved rows feed both the aggregation and the anti join, so they are computed
    once into the checkpoint folder instead of parsing every record twice.
    """
    resolved = materialize(resolve_fields(records, geo).select(*key, "file_name", "pos"))
    kept = keep_first(resolved, list(key), ["file_name", "pos"], where=F.col("transfer_amount").isNotNull())
    left_out = resolved.join(kept.select("file_name", "pos"), ["file_name", "pos"], "left_anti")
    reasons = left_out.select(
        "file_name",
        "pos",
        F.when(F.col("transfer_amount").isNull(), "no_amount").otherwise("duplicate_key").alias("reason"),
    )
    raw = monthly_records(records.select("file_name", "pos", "record")).select("file_name", "pos", "record")
    return raw.join(materialize(reasons), ["file_name", "pos"]).select("file_name", "pos", "reason", "record")


def derive_month_column(v: Column) -> Column:
    """Month from the first usable date-like field: a parsed date's month, else a leading ``M/YYYY``."""
    months = []
    for name in DATE_FIELDS:
        text = J.non_empty_text(J.field(v, name))
        months.append(F.coalesce(F.month(clean_date(text)).cast("bigint"), leading_month(text)))
    return F.coalesce(*months)


def derive_month_table(records: DataFrame) -> DataFrame:
    v = J.parse(F.col("record"))
    return records.select("file_name", "pos", derive_month_column(v).alias("month"))


def late_transfer_table(records: DataFrame) -> DataFrame:
    """Per monthly file: records, records received in an earlier month than the file's, and the
    earliest such receipt date."""
    v = J.parse(F.col("record"))
    rows = monthly_records(records.select("file_name", "pos", "record")).select(
        "file_name", "year", "month", clean_date(J.as_text(J.field(v, "dataRecebimento"))).alias("receipt")
    )
    receipt_period = F.year("receipt") * 12 + F.month("receipt")
    late = F.coalesce(receipt_period < F.col("year") * 12 + F.col("month"), F.lit(False))
    return rows.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(late).alias("late"),
        F.min(F.when(late, F.col("receipt"))).alias("earliest_receipt"),
    )


def late_landed_table(records: DataFrame, days: int = 7) -> DataFrame:
    """Per file: first and last landing time and the records landed more than ``days`` after the first.

    Rows are first counted per (file, landing time), with map-side combining, so a file holding a
    large share of the records costs one row per distinct landing time. The per-file first landing
    is joined back to those counts; that side has one row per file, so adaptive execution
    broadcasts it when small and sort-merges (skew-split) otherwise.
    """
    per_time = records.groupBy("file_name", "landed_at").agg(F.count(F.lit(1)).alias("n"))
    first = per_time.groupBy("file_name").agg(F.min("landed_at").alias("first_landed"))
    late = F.col("landed_at") > F.col("first_landed") + F.make_dt_interval(secs=F.lit(days * 86400))
    return (
        per_time.join(first, "file_name")
        .groupBy("file_name")
        .agg(
            F.min("first_landed").alias("first_landed"),
            F.max("landed_at").alias("last_landed"),
            F.coalesce(F.sum(F.when(late, F.col("n"))), F.lit(0)).cast("bigint").alias("late_records"),
        )
    )


def file_duplicates_table(records: DataFrame) -> DataFrame:
    """Per file: records, distinct record texts (compared exactly) and repeats.

    Nearly every record is distinct, so grouping by the text itself would move the whole text
    column through the shuffle. Records are grouped by their SHA-256 digest and length instead
    (a 32-byte key next to texts of a few hundred bytes); two different texts would have to share
    both to be merged. Null records count toward records but not toward distinct texts.
    """
    keyed = records.select(
        "file_name",
        F.unhex(F.sha2("record", 256)).alias("digest"),
        F.length("record").alias("size"),
    )
    per_text = keyed.groupBy("file_name", "digest", "size").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_text.groupBy("file_name")
        .agg(F.sum("n").alias("records"), F.count("digest").alias("distinct_records"))
        .withColumn("repeats", F.col("records") - F.col("distinct_records"))
    )


# ---------------------------------------------------------------------------------------------
# Entry points over a raw root


def scan_monthly_files(spark: SparkSession, root: str) -> DataFrame:
    """Monthly transfer files with their period and element count."""
    return scan_monthly_files_table(read_raw(spark, root, "transfer_records"))


def coalesce_field_aliases(spark: SparkSession, root: str) -> DataFrame:
    """Resolved amount, type, agency and municipality of every monthly transfer record."""
    out = resolve_fields(read_raw(spark, root, "transfer_records"), geography(spark, root))
    return out.select("file_name", "pos", "transfer_amount", "transfer_type", "source_agency", "municipality_code")


def derive_month(spark: SparkSession, root: str) -> DataFrame:
    """Month of every transfer record from its own date-like fields."""
    return derive_month_table(read_raw(spark, root, "transfer_records"))


def late_transfer_records(spark: SparkSession, root: str) -> DataFrame:
    return late_transfer_table(read_raw(spark, root, "transfer_records"))


def late_landed_records(spark: SparkSession, root: str) -> DataFrame:
    return late_landed_table(read_raw(spark, root, "transfer_records"))


def transfer_file_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return file_duplicates_table(read_raw(spark, root, "transfer_records"))
