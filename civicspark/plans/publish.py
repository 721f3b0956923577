"""Publishing a built table: Parquet, JSON Lines twin, manifest rows, version and an audit record.

The table is written once, in its sort order, as a new version beside the previous one; its row count
and content hash are observed on the way. The new version takes over in one step after its JSON Lines
twin is complete, and only if it has rows. A build that fails or gives nothing leaves the previous table as
it was. The manifest rows and the fingerprint of the table are written after its data.
"""

from __future__ import annotations

import hashlib
import time
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from civicspark.operators.ordering import in_order
from civicspark.schemas import SORT_KEYS
from civicspark.sources.lake import Lake


@dataclass
class BuildResult:
    table_name: str
    status: str
    records_out: int
    error: str | None = None


def _hash_sum(df: DataFrame) -> Column:
    """An exact decimal sum of per-row 64-bit hashes."""
    row_hash = F.xxhash64(F.to_json(F.struct(*[F.col(c) for c in df.columns])))
    return F.sum(row_hash.cast("decimal(38,0)"))


def _digest(rows: int, hash_sum) -> str:
    return hashlib.md5(f"{rows}:{hash_sum}".encode() if rows else b"0").hexdigest()


def fingerprint(df: DataFrame) -> tuple[str, int]:
    """A digest that identifies a table's rows independently of its file layout, and their number."""
    rows, hash_sum = df.agg(F.count(F.lit(1)), _hash_sum(df)).first()
    return _digest(rows, hash_sum), rows


def publish(
    lake: Lake,
    df: DataFrame,
    table_name: str,
    layer: str,
    sources: DataFrame | None = None,
    records_in: int | None = None,
) -> BuildResult:
    """Write ``df`` as ``layer/table_name`` with its JSON twin, manifest rows, version and audit record.

    ``sources`` holds ``(source_file, md5)`` rows of the inputs recorded in the manifest. The version
    is the fingerprint of the rows written; tables built from this one compare it with the version
    they recorded to decide whether they are out of date.
    """
    started = datetime.now()
    output_key = f"{layer}/{table_name}"
    sort_cols = SORT_KEYS.get(table_name, [])
    source_keys: list[str] = []
    seen = Observation()
    rows = in_order(df, sort_cols) if sort_cols else df
    table = lake.versioned(layer, table_name, df.schema)
    written = table.write(rows.observe(seen, F.count(F.lit(1)).alias("rows"), _hash_sum(df).alias("hash")))
    n = seen.get["rows"]
    if n == 0:
        lake.append_audit(_audit(table_name, "FAILED", records_in, 0, source_keys, output_key, "no rows resulted", started))
        return BuildResult(table_name, "FAILED", 0, "no rows resulted")
    lake.write_json_twin(table.written([written]).drop("written", "part"), layer, table_name, version=written)
    table.switch(written)
    src = sources if sources is not None else lake.spark.createDataFrame([], "source_file string, md5 string")
    rows = src.select(
        "source_file",
        "md5",
        F.lit(n).cast("bigint").alias("record_count"),
        F.lit(started).cast("timestamp").alias("built_at"),
        F.lit(table_name).alias("table_name"),
    )
    source_keys = sorted(r.source_file for r in rows.select("source_file").distinct().collect())
    lake.replace_manifest(table_name, rows)
    lake.replace_version(table_name, _digest(n, seen.get["hash"]), n, started)
    lake.append_audit(_audit(table_name, "SUCCESS", records_in, n, source_keys, output_key, None, started))
    return BuildResult(table_name, "SUCCESS", n)


def record_failure(lake: Lake, table_name: str, layer: str, reason: str) -> BuildResult:
    lake.append_audit(_audit(table_name, "FAILED", None, 0, [], f"{layer}/{table_name}", reason, datetime.now()))
    return BuildResult(table_name, "FAILED", 0, reason)


def _audit(name, status, records_in, records_out, source_keys, output_key, error, started) -> dict:
    return {
        "run_id": time.time_ns() // 1000,
        "dataset_name": name,
        "status": status,
        "records_in": records_in,
        "records_out": records_out,
        "source_keys": list(source_keys),
        "output_key": output_key,
        "error_msg": error,
        "started_at": started,
    }
