"""Tables whose parts are replaced all at once, by one small append to a log.

Rows are written to a new folder first. Nothing reads them until the table's log says that the folder now
holds a part of the table; that is one append of one file. A job that fails before it leaves the table as it
was, and one that fails after it has changed the table completely. Replaced folders stay on disk for readers
that still use them; those that :meth:`VersionedTable.live` no longer names may be deleted at any time.

A table has one writer at a time.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

LOG = "version bigint, part string, written string"
WHOLE = "whole"


class VersionedTable:
    """A table under ``root``. Its rows may be stored by a column ``part``, which ``schema`` leaves out.

    Without a schema, the files tell what the columns are.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType | str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        if isinstance(schema, T.StructType):
            schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
        self.schema = schema

    def log(self) -> DataFrame:
        """Which folder took over which part in which version; no folder: the part was removed."""
        try:
            return self.spark.read.schema(LOG).parquet(f"{self.root}/log")
        except AnalysisException:
            return self.spark.createDataFrame([], LOG)

    def live(self, version: int | None = None) -> dict[str, str]:
        """The folder that holds each part, now or as of a ``version``."""
        known = self.log() if version is None else self.log().where(F.col("version") <= version)
        latest = known.groupBy("part").agg(F.max(F.struct("version", "written")).alias("l"))
        return {r.part: r.written for r in latest.select("part", "l.written").where("written is not null").collect()}

    def version(self) -> int:
        """The number of the last change, or -1."""
        return self.log().agg(F.coalesce(F.max("version"), F.lit(-1))).first()[0]

    def write(self, rows: DataFrame) -> str:
        """Write ``rows`` to a new folder, by ``part`` if they have it, and return the folder's name."""
        name = f"v{uuid.uuid4().hex}"
        if "part" in rows.columns:
            rows.hint("rebalance", "part").write.partitionBy("part").parquet(f"{self.root}/rows/written={name}")
        else:
            rows.write.parquet(f"{self.root}/rows/written={name}/part={WHOLE}")
        return name

    def written(self, names: Iterable[str]) -> DataFrame:
        """The rows of some folders, with ``written`` and ``part``."""
        reader = self.spark.read.option("basePath", f"{self.root}/rows")
        if self.schema:
            reader = reader.schema(f"{self.schema}, written string, part string")
        return reader.parquet(*[f"{self.root}/rows/written={n}" for n in names])

    def switch(self, written: str, parts: Iterable[str] = (WHOLE,), removed: Iterable[str] = (), version: int | None = None) -> None:
        """Let ``parts`` be what the folder ``written`` holds of them, and drop the parts ``removed``."""
        number = self.version() + 1 if version is None else version
        rows = [(number, p, written) for p in parts] + [(number, p, None) for p in removed]
        self.spark.createDataFrame(rows or [(number, WHOLE, None)], LOG).coalesce(1).write.mode("append").parquet(f"{self.root}/log")

    def replace(self, rows: DataFrame, parts: Iterable[str] = (WHOLE,), removed: Iterable[str] = (), version: int | None = None) -> None:
        self.switch(self.write(rows), parts, removed, version)

    def read(self, parts: Iterable[str] | None = None, version: int | None = None) -> DataFrame | None:
        """The table, or some parts of it, with the column ``part``; None if it was never written.

        An earlier ``version`` can be read as long as its folders are kept.

        Only folders that hold live parts are listed, and only live parts are read.
        """
        live = self.live(version)
        if not live:
            return None
        by_folder = defaultdict(list)
        for part in live if parts is None else set(parts) & live.keys():
            by_folder[live[part]].append(part)
        chosen = F.lit(False)
        for folder, own in by_folder.items():
            chosen = chosen | ((F.col("written") == folder) & F.col("part").isin(own))
        return self.written(by_folder or [next(iter(live.values()))]).where(chosen).drop("written")
