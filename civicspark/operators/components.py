"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicspark.operators.relational import materialize


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long"))).first())


def _hook(edges: DataFrame, larger: bool) -> DataFrame:
    """Point neighbours of each node at the smallest node next to it: the larger ones, or the rest."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    around = both if larger else edges
    least = around.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    moved = around.join(least, "a")
    if larger:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", F.col("m").alias("b")))
    return moved.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); the component is its smallest node.

    Alternates two steps until nothing changes: every node hands its larger neighbours to the
    smallest node it knows, then its smaller ones. Trees of links flatten into stars around the
    smallest node in a logarithmic number of rounds. A node with very many neighbours is never
    gathered: minima are aggregated before the shuffle and the join back can be split by Spark.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = materialize(edges)
    state = _state(edges)
    while state[0]:
        edges = materialize(_hook(_hook(edges, True), False))
        before, state = state, _state(edges)
        if state == before:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b"), F.col("b")).distinct()
    )
