"""Monthly transfer files: which raw transfer elements belong to monthly data, and their period."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicspark.config import MONTHLY_FILE_PATTERN


def monthly_records(transfer_records: DataFrame) -> DataFrame:
    """Elements of monthly files only, with ``year`` and ``month`` taken from the file name."""
    name = F.col("file_name")
    # The contains/suffix tests can be pushed to the Parquet reader; the pattern makes it exact.
    monthly = name.contains("federal_transfers_") & name.endswith(".json") & name.rlike(MONTHLY_FILE_PATTERN)
    return transfer_records.where(monthly).withColumns(
        {
            "year": F.regexp_extract(name, MONTHLY_FILE_PATTERN, 1).cast("bigint"),
            "month": F.regexp_extract(name, MONTHLY_FILE_PATTERN, 2).cast("bigint"),
        }
    )


def scan_monthly_files(transfer_records: DataFrame) -> DataFrame:
    """One row per monthly file with its year, month and number of elements (repeats included).

    Elements are counted per file name first, so the file-name pattern is matched once per file
    rather than once per element.
    """
    name = F.col("file_name")
    per_file = (
        transfer_records.where(name.contains("federal_transfers_") & name.endswith(".json"))
        .groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("records"))
    )
    return monthly_records(per_file).select("file_name", "year", "month", "records")
