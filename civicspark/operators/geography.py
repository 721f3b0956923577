"""The geographic hierarchy: municipality -> state -> region.

The state table has one row per state. It is collected once and used as literals (known codes,
abbreviation lookup, one column per state or region); joins with it are left to Spark, which broadcasts
it by its size.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class State:
    state_code: str
    uf: str
    state_name: str
    region_code: str
    region_name: str


class Geography:
    """States and regions loaded from a ``geo_states`` table."""

    def __init__(self, states_df: DataFrame):
        cols = ["state_code", "uf", "state_name", "region_code", "region_name"]
        rows = states_df.select(*cols).collect()
        self.df = states_df.select(*cols)
        self.states = sorted((State(*r) for r in rows), key=lambda s: s.state_code)

    @property
    def state_codes(self) -> list[str]:
        return [s.state_code for s in self.states]

    @property
    def uf_to_code(self) -> dict[str, str]:
        return {s.uf.strip().upper(): s.state_code for s in self.states}

    @property
    def regions(self) -> list[tuple[str, str]]:
        """Distinct ``(region_code, region_name)`` pairs ordered by code."""
        return sorted({(s.region_code, s.region_name) for s in self.states})

    def lookup(self) -> DataFrame:
        """The state table as a join side."""
        return self.df.select("state_code", "state_name", "region_code", "region_name")

    def enrich(self, df: DataFrame, state_col: str = "state_code", unknown: bool = True) -> DataFrame:
        """Add state and region names for ``state_col``; unknown states get 'Unknown' and region '0'."""
        out = df.join(self.lookup().withColumnRenamed("state_code", state_col), state_col, "left")
        if unknown:
            out = out.withColumns(
                {
                    "state_name": F.coalesce("state_name", F.lit("Unknown")),
                    "region_code": F.coalesce("region_code", F.lit("0")),
                    "region_name": F.coalesce("region_name", F.lit("Unknown")),
                }
            )
        return out


def region_flag_name(region_name: str) -> str:
    """Column name of a region's 0/1 flag: ``is_`` plus the lower-cased name, spaces and hyphens as '_'."""
    return "is_" + region_name.lower().replace(" ", "_").replace("-", "_")


def one_hot_regions(geo: Geography, region_code: Column) -> dict[str, Column]:
    """One 0/1 bigint column per configured region, none dropped."""
    return {region_flag_name(name): region_code.eqNullSafe(code).cast("bigint") for code, name in geo.regions}
