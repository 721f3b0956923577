"""Where built tables live: Parquet tables, their JSON Lines twins, the manifest, table versions
and the audit log.

A lake is a root folder on any Hadoop filesystem with ``silver/``, ``gold/`` and ``_control/``
underneath. Published tables are versioned: a new version is written beside the old one and takes over
in one step (:mod:`civicspark.sources.versions`). Other tables are replaced whole or by partition.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from civicspark.sources.versions import VersionedTable

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("md5", T.StringType()),
        T.StructField("record_count", T.LongType()),
        T.StructField("built_at", T.TimestampType()),
        T.StructField("table_name", T.StringType()),
    ]
)

# One row per published table: its content fingerprint, so that dependents can tell whether it
# changed without scanning it.
VERSION_SCHEMA = T.StructType(
    [
        T.StructField("md5", T.StringType()),
        T.StructField("record_count", T.LongType()),
        T.StructField("built_at", T.TimestampType()),
        T.StructField("table_name", T.StringType()),
    ]
)

AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("dataset_name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("records_in", T.LongType()),
        T.StructField("records_out", T.LongType()),
        T.StructField("source_keys", T.ArrayType(T.StringType())),
        T.StructField("output_key", T.StringType()),
        T.StructField("error_msg", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
    ]
)


def scratch_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a local session without one, a fresh folder under /tmp is created and set; a cluster must
    name a shared folder itself.
    """
    jsc = spark.sparkContext._jsc
    current = jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        import tempfile

        configured = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.sparkContext.setCheckpointDir(configured)
    return jsc.sc().getCheckpointDir().get()


def new_lake_root(spark: SparkSession, prefix: str = "lake") -> str:
    """A new, empty lake folder under the shared scratch folder."""
    return f"{scratch_root(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex[:12]}"


class Lake:
    """Paths and sinks of one lake root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def json_path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}_json"

    def versioned(self, layer: str, name: str, schema: T.StructType | str | None = None) -> VersionedTable:
        return VersionedTable(self.spark, self.path(layer, name), schema)

    @property
    def manifest_path(self) -> str:
        return f"{self.root}/_control/build_manifest"

    @property
    def versions_path(self) -> str:
        return f"{self.root}/_control/table_versions"

    @property
    def audit_path(self) -> str:
        return f"{self.root}/_control/audit_log"

    def read(self, layer: str, name: str, schema: T.StructType | None = None) -> DataFrame | None:
        """Read a table; an absent table is reported as ``None`` instead of raising."""
        published = self.versioned(layer, name, schema).read()
        if published is not None:
            return published.drop("part")
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        try:
            df = reader.parquet(self.path(layer, name))
            df.schema  # resolves the path
            return df
        except AnalysisException as e:
            if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
                return None
            raise

    def write(self, df: DataFrame, layer: str, name: str, partition_by: list[str] | None = None) -> None:
        """Write Parquet, replacing the table, or only the partitions written when partitioned.

        A partitioned write first rebalances rows on the partition columns, so each task writes
        few table partitions instead of one small file for every partition it happens to hold;
        adaptive execution splits a partition value that holds a large share of the rows over
        several tasks and merges small ones.
        """
        if partition_by:
            df = df.hint("rebalance", *partition_by)
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.path(layer, name))

    def write_json_twin(
        self, df: DataFrame, layer: str, name: str, partition_by: list[str] | None = None, version: str | None = None
    ) -> None:
        """JSON Lines copy of a table, with nulls written out and ISO dates.

        The copy of a published table has a folder for each ``version``.
        """
        writer = df.write.mode("overwrite").option("ignoreNullFields", False)
        if partition_by:
            writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
        writer.json(self.json_path(layer, name) + (f"/written={version}" if version else ""))

    def replace_manifest(self, table_name: str, rows: DataFrame) -> None:
        """Replace the manifest rows of one table; other tables' rows are left as they are."""
        (
            rows.select(*MANIFEST_SCHEMA.fieldNames())
            .write.mode("overwrite")
            .partitionBy("table_name")
            .option("partitionOverwriteMode", "dynamic")
            .parquet(self.manifest_path)
        )

    def manifest(self) -> DataFrame:
        try:
            return self.spark.read.schema(MANIFEST_SCHEMA).parquet(self.manifest_path)
        except AnalysisException:
            return self.spark.createDataFrame([], MANIFEST_SCHEMA)

    def replace_version(self, table_name: str, md5: str, record_count: int, built_at) -> None:
        """Record the fingerprint of a table just published, replacing its previous one."""
        row = self.spark.createDataFrame([(md5, record_count, built_at, table_name)], VERSION_SCHEMA)
        (
            row.write.mode("overwrite")
            .partitionBy("table_name")
            .option("partitionOverwriteMode", "dynamic")
            .parquet(self.versions_path)
        )

    def versions(self) -> DataFrame:
        try:
            return self.spark.read.schema(VERSION_SCHEMA).parquet(self.versions_path)
        except AnalysisException:
            return self.spark.createDataFrame([], VERSION_SCHEMA)

    def append_audit(self, record: dict) -> None:
        self.spark.createDataFrame([record], AUDIT_SCHEMA).write.mode("append").parquet(self.audit_path)

    def audit_log(self) -> DataFrame:
        try:
            return self.spark.read.schema(AUDIT_SCHEMA).parquet(self.audit_path)
        except AnalysisException:
            return self.spark.createDataFrame([], AUDIT_SCHEMA)
