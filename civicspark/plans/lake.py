"""Building the lake: seven silver tables from raw inputs, then four gold tables from the silver ones.

Each table is built by a pure DataFrame function and published with :func:`publish.publish`
(Parquet, JSON Lines twin, manifest rows, audit record). A table without usable input fails
without stopping the others. Change detection compares the current source listing with the
manifest of the last build, so only tables whose sources changed are rebuilt; gold tables compare
the versions (content fingerprints) of their silver inputs with those recorded when they were built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from civicspark.config import CENSUS_TOPICS, CENSUS_YEARS, MONTHLY_FILE_PATTERN, REGISTRY_FIELDS
from civicspark.operators.geography import Geography
from civicspark.operators.ordering import in_order, read_in_order
from civicspark.plans import census, gold, sanctions, transfer_versions, transfers
from civicspark.plans.publish import BuildResult, fingerprint, publish, record_failure
from civicspark.schemas import GOLD, SILVER, SORT_KEYS
from civicspark.sources.census import base_name, census_file_name
from civicspark.sources.lake import Lake, new_lake_root
from civicspark.sources.raw import read_raw

SILVER_TABLES = [
    "dim_municipalities",
    "fact_population",
    "fact_sanitation",
    "fact_literacy",
    "fact_income",
    "fact_federal_transfers",
    "fact_sanctions",
]
GOLD_TABLES = ["agg_municipality_socioeconomic", "agg_state_summary", "agg_sanctions_summary", "analysis_compliance"]
FAMILIES = {
    "census": SILVER_TABLES[:5],
    "transparency": SILVER_TABLES[5:],
    "gold": GOLD_TABLES,
}
# Silver inputs of each gold table.
GOLD_INPUTS = {
    "agg_municipality_socioeconomic": ["dim_municipalities", "fact_population", "fact_literacy", "fact_income", "fact_sanitation"],
    "agg_state_summary": ["dim_municipalities", "fact_population", "fact_income", "fact_sanctions"],
    "agg_sanctions_summary": ["fact_sanctions"],
    "analysis_compliance": ["dim_municipalities", "fact_population", "fact_literacy", "fact_income", "fact_sanctions"],
}
# Raw input table of each silver table.
RAW_INPUT = {name: "census_rows" for name in SILVER_TABLES[:5]} | {
    "fact_federal_transfers": "transfer_records",
    "fact_sanctions": "sanction_records",
}


class RawInputs:
    """The raw tables under one root, with the geography loaded once."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._geo: Geography | None = None

    def table(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.root, name)

    def has(self, name: str) -> bool:
        try:
            self.table(name).schema
            return True
        except AnalysisException:
            return False

    @property
    def geo(self) -> Geography:
        if self._geo is None:
            self._geo = Geography(self.table("geo_states"))
        return self._geo


# ---------------------------------------------------------------------------------------------
# Sources of the silver tables


def table_sources(source_files: DataFrame, years=CENSUS_YEARS, registries=tuple(REGISTRY_FIELDS)) -> DataFrame:
    """``(table_name, source_file, md5)`` for every listed file that feeds a silver table, matched on
    the file's last path segment."""
    name = base_name(F.col("file_name"))
    tags = []
    for table, topic in CENSUS_TOPICS.items():
        tags.append(F.when(name.isin([census_file_name(y, topic) for y in years]), F.lit(table)))
    tags.append(F.when(name.rlike("^" + MONTHLY_FILE_PATTERN), F.lit("fact_federal_transfers")))
    tags.append(F.when(name.isin([f"{r.lower()}_compliance.json" for r in registries]), F.lit("fact_sanctions")))
    return source_files.select(
        F.explode(F.array_compact(F.array(*tags))).alias("table_name"),
        F.col("file_name").alias("source_file"),
        "md5",
    )


def compare_sources(current: DataFrame, recorded: DataFrame) -> DataFrame:
    """Each table's current sources against those recorded at its last build:
    'new', 'modified' (MD5 compared exactly), 'unchanged' or 'removed'."""
    rec = recorded.select("table_name", "source_file", F.col("md5").alias("recorded_md5")).distinct()
    cur = current.select("table_name", "source_file", F.col("md5").alias("current_md5"))
    both = cur.join(rec, ["table_name", "source_file"], "full_outer")
    change = (
        F.when(F.col("recorded_md5").isNull(), "new")
        .when(F.col("current_md5").isNull(), "removed")
        .when(F.col("current_md5") == F.col("recorded_md5"), "unchanged")
        .otherwise("modified")
    )
    return both.select("table_name", "source_file", "current_md5", "recorded_md5", change.alias("change"))


def refresh_decisions(current: DataFrame, recorded: DataFrame, tables=SILVER_TABLES) -> DataFrame:
    """One row per silver table: rebuild when never built or when a source is new or modified.
    Removed sources alone do not trigger a rebuild."""
    spark = current.sparkSession
    spine = spark.createDataFrame([(t,) for t in tables], "table_name string")
    built = recorded.select("table_name").distinct().withColumn("built", F.lit(True))
    changes = (
        compare_sources(current, recorded)
        .groupBy("table_name")
        .agg(F.count_if(F.col("change").isin("new", "modified")).alias("changed_sources"))
    )
    out = spine.join(built, "table_name", "left").join(changes, "table_name", "left")
    changed = F.coalesce(F.col("changed_sources"), F.lit(0)).cast("bigint")
    reason = (
        F.when(F.col("built").isNull(), "no_output").when(changed > 0, "sources_changed").otherwise("up_to_date")
    )
    return out.select("table_name", (reason != "up_to_date").alias("rebuild"), reason.alias("reason"), changed.alias("changed_sources"))


# ---------------------------------------------------------------------------------------------
# Building tables


def silver_frame(raw: RawInputs, name: str) -> DataFrame:
    """The silver table ``name`` built from raw inputs (lazy)."""
    if name in census.CENSUS_BUILDERS:
        return census.CENSUS_BUILDERS[name](raw.table("census_rows"), raw.geo)
    if name == "fact_federal_transfers":
        return transfers.fact_federal_transfers(raw.table("transfer_records"), raw.geo)
    if name == "fact_sanctions":
        return sanctions.fact_sanctions(raw.table("sanction_records"), raw.geo)
    raise KeyError(name)


def _records_in(raw: RawInputs, name: str) -> int:
    if name in census.CENSUS_BUILDERS:
        return census.census_input_rows(raw.table("census_rows"), name).count()
    if name == "fact_federal_transfers":
        return raw.table("transfer_records").where(F.col("file_name").rlike(MONTHLY_FILE_PATTERN)).count()
    return raw.table(RAW_INPUT[name]).count()


def build_silver(raw: RawInputs, lake: Lake, name: str) -> BuildResult:
    sources = None
    if raw.has("source_files"):
        sources = table_sources(raw.table("source_files")).where(F.col("table_name") == name).select("source_file", "md5")
    return publish(lake, silver_frame(raw, name), name, "silver", sources, _records_in(raw, name))


def gold_frame(lake: Lake, name: str, geo: Geography) -> tuple[DataFrame | None, str | None, dict[str, DataFrame]]:
    """The gold table ``name`` from the lake's silver tables, or the reason it cannot be built."""
    inputs = {t: lake.read("silver", t, SILVER[t]) for t in GOLD_INPUTS[name]}
    present = {t: df for t, df in inputs.items() if df is not None}
    if name == "agg_sanctions_summary":
        if inputs["fact_sanctions"] is None:
            return None, "sanctions table missing", present
        return gold.sanctions_summary(inputs["fact_sanctions"]), None, present
    dim = inputs["dim_municipalities"]
    if dim is None:
        return None, "dimension table missing", present
    get = inputs.get
    if name == "agg_municipality_socioeconomic":
        df = gold.municipality_socioeconomic(dim, get("fact_population"), get("fact_literacy"), get("fact_income"), get("fact_sanitation"))
    elif name == "agg_state_summary":
        df = gold.state_summary(dim, get("fact_population"), get("fact_income"), get("fact_sanctions"))
    else:
        df = gold.analysis_compliance(dim, get("fact_population"), get("fact_literacy"), get("fact_income"), get("fact_sanctions"), geo)
    return df, None, present


def input_versions(lake: Lake, inputs: dict[str, DataFrame]) -> dict[str, tuple[str, int]]:
    """``(md5, record_count)`` of each silver input: the version recorded when it was published, or,
    for a table published without one, its fingerprint computed now."""
    recorded = {
        r.table_name: (r.md5, r.record_count)
        for r in lake.versions().where(F.col("table_name").isin(list(inputs))).collect()
    }
    out = {}
    for t, df in inputs.items():
        if t not in recorded:
            recorded[t] = fingerprint(df)
        out[t] = recorded[t]
    return out


def build_gold(lake: Lake, name: str, geo: Geography) -> BuildResult:
    df, reason, inputs = gold_frame(lake, name, geo)
    if df is None:
        return record_failure(lake, name, "gold", reason)
    versions = input_versions(lake, inputs)
    sources = lake.spark.createDataFrame(
        [(f"silver/{t}", md5) for t, (md5, _) in versions.items()], "source_file string, md5 string"
    )
    records_in = sum(n for _, n in versions.values())
    return publish(lake, df, name, "gold", sources, records_in)


def run_build(spark: SparkSession, root: str, lake: Lake, family: str | None = None) -> list[BuildResult]:
    """Build the silver tables, then the gold tables, in a fixed order; failures do not stop the run."""
    raw = RawInputs(spark, root)
    tables = FAMILIES[family] if family else SILVER_TABLES + GOLD_TABLES
    results = []
    for name in tables:
        try:
            if name in SILVER_TABLES:
                results.append(build_silver(raw, lake, name))
            else:
                results.append(build_gold(lake, name, raw.geo))
        except AnalysisException as e:
            layer = "silver" if name in SILVER_TABLES else "gold"
            results.append(record_failure(lake, name, layer, str(e)))
    return results


def results_frame(spark: SparkSession, results: list[BuildResult]) -> DataFrame:
    return spark.createDataFrame(
        [(r.table_name, r.status, int(r.records_out)) for r in results],
        "table_name string, status string, records_out bigint",
    )


def table_or_empty(lake: Lake, layer: str, name: str, schema) -> DataFrame:
    df = lake.read(layer, name, schema)
    return df if df is not None else lake.spark.createDataFrame([], schema)


# ---------------------------------------------------------------------------------------------
# Entry points over a raw root; each builds into a new lake under the session's shared folder


def build_lake(spark: SparkSession, root: str, family: str | None = None, lake_root: str | None = None) -> DataFrame:
    """Build all eleven tables (or one family: 'census', 'transparency' or 'gold') and report each
    table's status and written row count."""
    lake = Lake(spark, lake_root or new_lake_root(spark))
    return results_frame(spark, run_build(spark, root, lake, family))


def _build_one(spark: SparkSession, root: str, name: str) -> DataFrame:
    lake = Lake(spark, new_lake_root(spark))
    raw = RawInputs(spark, root)
    if name in SILVER_TABLES:
        build_silver(raw, lake, name)
        return table_or_empty(lake, "silver", name, SILVER[name])
    for t in GOLD_INPUTS[name]:
        build_silver(raw, lake, t)
    build_gold(lake, name, raw.geo)
    df = lake.read("gold", name)
    return df if df is not None else spark.createDataFrame([], GOLD.get(name, SILVER["dim_municipalities"]))


def build_dim_municipalities(spark: SparkSession, root: str) -> DataFrame:
    return _build_one(spark, root, "dim_municipalities")


def build_fact_population(spark: SparkSession, root: str) -> DataFrame:
    return _build_one(spark, root, "fact_population")


def build_fact_sanitation(spark: SparkSession, root: str) -> DataFrame:
    return _build_one(spark, root, "fact_sanitation")


def build_fact_literacy(spark: SparkSession, root: str) -> DataFrame:
    return _build_one(spark, root, "fact_literacy")


def build_fact_income(spark: SparkSession, root: str) -> DataFrame:
    return _build_one(spark, root, "fact_income")


def build_fact_federal_transfers(spark: SparkSession, root: str) -> DataFrame:
    return _build_one(spark, root, "fact_federal_transfers")


def build_fact_sanctions(spark: SparkSession, root: str) -> DataFrame:
    return _build_one(spark, root, "fact_sanctions")


def build_agg_municipality_socioeconomic(spark: SparkSession, root: str) -> DataFrame:
    return _build_one(spark, root, "agg_municipality_socioeconomic")


def build_agg_state_summary(spark: SparkSession, root: str) -> DataFrame:
    return _build_one(spark, root, "agg_state_summary")


def build_agg_sanctions_summary(spark: SparkSession, root: str) -> DataFrame:
    return _build_one(spark, root, "agg_sanctions_summary")


def build_analysis_compliance(spark: SparkSession, root: str) -> DataFrame:
    return _build_one(spark, root, "analysis_compliance")


def source_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Build the seven silver tables and return the manifest written after them: each table's current
    source files with their MD5 and the table's row count."""
    lake = Lake(spark, new_lake_root(spark))
    raw = RawInputs(spark, root)
    for name in SILVER_TABLES:
        build_silver(raw, lake, name)
    return lake.manifest().select("table_name", "source_file", "md5", "record_count", "built_at")


def detect_source_changes(spark: SparkSession, root: str) -> DataFrame:
    """Current sources of each silver table against the build manifest."""
    current = table_sources(read_raw(spark, root, "source_files"))
    return compare_sources(current, read_raw(spark, root, "build_manifest"))


def refresh_tables(spark: SparkSession, root: str, lake: Lake) -> DataFrame:
    """Rebuild exactly the silver tables whose output is missing or whose sources changed.

    The decisions compare the current listing with the lake's manifest; each rebuilt table then
    replaces its own manifest rows, so a rerun with nothing changed rebuilds nothing.
    """
    raw = RawInputs(spark, root)
    current = table_sources(raw.table("source_files"))
    decisions = refresh_decisions(current, lake.manifest())
    decided = decisions.collect()
    for row in decided:
        if row.rebuild:
            build_silver(raw, lake, row.table_name)
    return spark.createDataFrame(decided, decisions.schema)


def gold_sources(lake: Lake) -> DataFrame:
    """``(table_name, source_file, md5)``: the current version of every silver input of each gold table."""
    pairs = lake.spark.createDataFrame(
        [(g, t) for g, inputs in GOLD_INPUTS.items() for t in inputs], "table_name string, input string"
    )
    versions = lake.versions().select(F.col("table_name").alias("input"), "md5")
    return pairs.join(versions, "input").select(
        "table_name", F.concat(F.lit("silver/"), F.col("input")).alias("source_file"), "md5"
    )


def gold_refresh_decisions(lake: Lake) -> DataFrame:
    """One row per gold table: rebuild when its output is missing or a silver input has a version other
    than the one recorded at its last build. Only control tables are read, never the silver data."""
    present = [t for t in GOLD_TABLES if lake.read("gold", t) is not None]
    recorded = lake.manifest().where(F.col("table_name").isin(present))
    return refresh_decisions(gold_sources(lake), recorded, GOLD_TABLES)


def refresh_lake(spark: SparkSession, root: str, lake: Lake) -> DataFrame:
    """Refresh the silver tables whose sources changed, then the gold tables whose inputs changed.

    Returns the decision of every table with its layer. A silver table rebuilt with the same rows
    keeps its version, so the gold tables built from it are left alone.
    """
    silver = refresh_tables(spark, root, lake)
    decisions = gold_refresh_decisions(lake)
    decided = decisions.collect()
    geo = RawInputs(spark, root).geo
    for row in decided:
        if row.rebuild:
            build_gold(lake, row.table_name, geo)
    gold_rows = spark.createDataFrame(decided, decisions.schema)
    return silver.withColumn("layer", F.lit("silver")).unionByName(gold_rows.withColumn("layer", F.lit("gold")))


def refresh_changed_tables(spark: SparkSession, root: str) -> DataFrame:
    """Seed a new lake with the recorded build manifest, then rebuild only the tables it marks."""
    lake = Lake(spark, new_lake_root(spark))
    recorded = read_raw(spark, root, "build_manifest")
    for row in recorded.select("table_name").distinct().collect():
        lake.replace_manifest(row.table_name, recorded.where(F.col("table_name") == row.table_name))
    return refresh_tables(spark, root, lake)


def audit_runs(spark: SparkSession, root: str) -> DataFrame:
    """Past job runs totalled by status (trimmed, upper-cased)."""
    log = read_raw(spark, root, "run_log")
    return audit_summary(log)


def audit_summary(log: DataFrame) -> DataFrame:
    status = F.upper(F.trim(F.col("status")))
    return log.groupBy(status.alias("status")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_distinct("dataset_name").alias("datasets"),
        F.coalesce(F.sum("records_in"), F.lit(0)).cast("bigint").alias("records_in"),
        F.sum("records_out").cast("bigint").alias("records_out"),
    )


def quarantine_transfer_records(spark: SparkSession, root: str) -> DataFrame:
    """Monthly transfer records the fact table leaves out, written with their raw text to a side table."""
    lake = Lake(spark, new_lake_root(spark))
    raw = RawInputs(spark, root)
    lake.write(transfers.quarantined_records(raw.table("transfer_records"), raw.geo), "quarantine", "transfer_records")
    return lake.read("quarantine", "transfer_records").select("file_name", "pos", "reason")


def quarantine_census_rows(spark: SparkSession, root: str) -> DataFrame:
    """Census rows that the fact tables leave out, written with their raw values to a side table."""
    lake = Lake(spark, new_lake_root(spark))
    raw = RawInputs(spark, root)
    lake.write(census.quarantined_census_rows(raw.table("census_rows"), raw.geo), "quarantine", "census_rows")
    return lake.read("quarantine", "census_rows").select("file_name", "pos", "reason")


def sort_table(spark: SparkSession, root: str, table: str = "fact_federal_transfers", columns: list[str] | None = None) -> DataFrame:
    """Write a silver table in one order across all its files, nulls last, and read it back with each
    row's position. The default order is that in which the table is published."""
    rows = silver_frame(RawInputs(spark, root), table)
    path = f"{new_lake_root(spark)}/{table}"
    in_order(rows, columns or SORT_KEYS[table]).write.parquet(path)
    return read_in_order(spark, path, SILVER[table])


def publish_transfer_versions(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    """Store the transfers fact table as it stood at the end of every year in which records landed, and
    report what each version added and changed. Versions are numbered by year and all stay readable."""
    raw = RawInputs(spark, root)
    table = Lake(spark, lake_root or new_lake_root(spark)).versioned("silver", "fact_federal_transfers_by_landing", transfer_versions.SCHEMA)
    transfer_versions.publish_versions(raw.table("transfer_records"), raw.geo, table)
    return transfer_versions.version_report(table)


def write_partitioned_transfers(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    """Write the transfers fact table partitioned by year and month, replacing only the partitions
    written, with a JSON Lines twin; return the rows read back with their declared types."""
    lake = Lake(spark, lake_root or new_lake_root(spark))
    raw = RawInputs(spark, root)
    fact = transfers.fact_federal_transfers(raw.table("transfer_records"), raw.geo)
    schema = SILVER["fact_federal_transfers"]
    lake.write(fact, "silver", "fact_federal_transfers_by_month", partition_by=["year", "month"])
    written = lake.read("silver", "fact_federal_transfers_by_month", schema)
    lake.write_json_twin(written, "silver", "fact_federal_transfers_by_month", partition_by=["year", "month"])
    return written.select(*schema.fieldNames())
