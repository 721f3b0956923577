"""Near-duplicate documents: an exact Jaccard join on sets of word shingles, by grouped prefixes.

Two documents link when their shingle sets have a Jaccard similarity of at least 80 percent. The
answer is exact and is given as connected components. The join narrows its input step by step:

1. Documents with equal shingle sets form a class; one of each class goes on.
2. A document that has a partner shares some of the first shingles of its set, in any order common
   to all documents. Those first shingles in hash order are counted, and documents with too few
   shared ones have no partner. This leaves aside most documents, also those that merely contain a
   line or passage known from elsewhere.
3. The rest are put in order of rarity, and their prefixes decide. Documents with identical prefixes
   and size are a group and are compared with one member. Documents that share a prefix shingle are
   compared with one document of that shingle's list. Each comparison is exact, on whole sets.
4. Pairs that share a prefix shingle, pass the size and position filters and are still in different
   components are compared one by one, so no link is lost. Members of the list's main component are
   never paired with each other, so many near copies of one text cost a pair each, not all pairs.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicspark.llm.textblocks import shingle_sets
from civicspark.operators.components import connected_components
from civicspark.operators.relational import materialize
from civicspark.sources.raw import read_raw

SIMILARITY_PERCENT = 80
PIVOT_ROUNDS = 1


def _least_common(n, percent: int):
    """How many shingles a set of ``n`` has at least in common with any partner."""
    return (n * percent + 99) // 100


def _list_array(parts: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate(([0], np.cumsum([len(p) for p in parts]))).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate([*parts, np.zeros(0, np.int64)]))


def _shingle_column(text: Column, percent: int, whole: bool = False) -> Column:
    """struct(n, digest, hashes) of a text's shingle set, with its first hashes or the ``whole`` set.

    The first hashes are so many that a partner shares at least ``1 + n / 20`` of them.
    """

    @F.arrow_udf("struct<n: int, digest: binary, hashes: array<bigint>>")
    def column(texts: pa.Array) -> pa.Array:
        sizes, digests, parts = [], [], []
        for found, offsets in shingle_sets(texts):
            for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                n = end - start
                keep = n if whole else min(n, n - _least_common(n, percent) + 1 + n // 20)
                sizes.append(n)
                digests.append(hashlib.blake2b(found[start:end].tobytes(), digest_size=16).digest())
                parts.append(found[start : start + keep])
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int32()), pa.array(digests, pa.binary()), _list_array(parts)], ["n", "digest", "hashes"]
        )

    return column(text)


def _with_likely_partner(classes: DataFrame, percent: int) -> DataFrame:
    """Ids of the classes that share enough of their first shingles with others."""
    first = classes.select("id", F.explode("hashes").alias("h"))
    shared = first.groupBy("h").agg(F.count("*").alias("sets")).where("sets > 1").select("h")
    partner = F.expr(f"1 + ((n * {percent} + 99) div 100) div 20")
    common = first.join(shared, "h").groupBy("id").count()
    return common.join(classes.select("id", "n"), "id").where(F.col("count") >= partner).select("id").distinct()


def _rare_first_prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """(id, n, alone, prefix): how many shingles occur in no other set, and the prefix after those.

    The order is by the number of sets that hold a shingle, then by hash.
    """
    each = sets.select("id", "n", F.explode("hashes").alias("h"))
    shared = each.groupBy("h").agg(F.count("*").alias("sets")).where("sets > 1")
    return (
        each.join(shared, "h")
        .groupBy("id", "n")
        .agg(F.sort_array(F.collect_list(F.struct("sets", "h"))).alias("known"))
        .withColumn("alone", F.col("n") - F.size("known"))
        .withColumn("length", F.expr(f"n - (n * {percent} + 99) div 100 + 1 - alone"))
        .where("length > 0")
        .select("id", "n", "alone", F.slice(F.col("known.h"), F.lit(1), F.col("length")).alias("prefix"))
    )


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole sets are similar enough."""
    a = sets.select(F.col("id").alias("a"), F.col("hashes").alias("set_a"))
    b = sets.select(F.col("id").alias("b"), F.col("hashes").alias("set_b"))
    both = pairs.join(a, "a").join(b, "b")
    common = F.size(F.array_intersect("set_a", "set_b"))
    return both.where(common * (100 + percent) >= (F.size("set_a") + F.size("set_b")) * percent).select("a", "b")


def _merged(parts: DataFrame, links: DataFrame) -> DataFrame:
    """``parts`` (id, part, ...) after joining the components that ``links`` connect."""
    of = parts.select("id", "part")
    edges = links.join(of.toDF("a", "pa"), "a").join(of.toDF("b", "pb"), "b").select(F.col("pa").alias("a"), F.col("pb").alias("b"))
    joined = connected_components(edges).toDF("part", "whole")
    rest = [c for c in parts.columns if c != "part"]
    return materialize(parts.join(joined, "part", "left").select(*rest, F.coalesce("whole", "part").alias("part")))


def _pivot_pairs(keyed: DataFrame, seed: int, percent: int) -> DataFrame:
    """Pair every row of ``keyed`` (key, id, n, alone, part) with one row of its key, where parts differ.

    That row has the fewest shingles of its own: the text that others of its key were made from.
    """
    pivot = keyed.groupBy("key").agg(F.min(F.struct("alone", F.xxhash64("id", F.lit(seed)), "id", "n", "part")).alias("p"))
    fits = F.least("n", "p.n") * 100 >= F.greatest("n", "p.n") * percent
    pairs = keyed.join(pivot, "key").where((F.col("part") != F.col("p.part")) & fits)
    return pairs.select(F.col("id").alias("a"), F.col("p.id").alias("b")).distinct()


def _remaining_pairs(listed: DataFrame, percent: int) -> DataFrame:
    """Every pair of ``listed`` (key, id, n, at, part) in different parts that may still be similar."""
    sizes = listed.groupBy("key", "part").count()
    main = sizes.groupBy("key").agg(F.max(F.struct("count", "part")).alias("m"), F.count("*").alias("parts"))
    few = listed.join(main.where("parts > 1").select("key", F.col("m.part").alias("main")), "key").where("part <> main").drop("main")
    a, b = few.alias("a"), listed.alias("b")
    need = F.expr(f"((a.n + b.n) * {percent} + {99 + percent}) div {100 + percent}")
    return (
        a.join(
            b,
            (F.col("a.key") == F.col("b.key"))
            & (F.col("a.part") != F.col("b.part"))
            & (F.least(F.col("a.n") - F.col("a.at"), F.col("b.n") - F.col("b.at")) >= need),
        )
        .select(F.least("a.id", "b.id").alias("a"), F.greatest("a.id", "b.id").alias("b"))
        .distinct()
    )


def near_duplicate_components(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = SIMILARITY_PERCENT
) -> DataFrame:
    """(id, n_shingles, component_id) for every row of ``docs``.

    Words are runs of characters other than white space, compared with A-Z in lower case; the set is
    the distinct five-word shingles, or the whole word sequence of a shorter text. ``component_id``
    is the smallest id reachable by links, the row's own included. A null, empty or blank text has no
    shingles and is a component of its own. Rows that repeat an id give a row each, and the links of the
    smallest of their texts count. A row without an id belongs to no component. Other columns are ignored.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    own = materialize(docs.select("id", _shingle_column(F.col("text"), percent).alias("s")).select("id", "s.n", "s.digest", "s.hashes"))
    known = own.where("id is not null and n > 0")
    classes = materialize(known.groupBy("digest").agg(F.min("id").alias("id"), F.first("n").alias("n")))
    likely = materialize(_with_likely_partner(known.join(classes.select("id", "digest"), ["id", "digest"], "left_semi"), percent))
    sets = materialize(
        docs.join(likely, "id", "left_semi")
        .groupBy("id")
        .agg(F.min("text").alias("text"))
        .select("id", _shingle_column(F.col("text"), percent, whole=True).alias("s"))
        .select("id", "s.n", "s.hashes")
    )
    parts = materialize(_rare_first_prefixes(sets, percent).withColumn("part", F.col("id")))
    group = parts.select(F.xxhash64("n", "prefix").alias("key"), "id", "n", "alone", "part")
    parts = _merged(parts, _linked(_pivot_pairs(group, 0, percent), sets, percent))

    def listed() -> DataFrame:
        return parts.select("id", "n", "alone", "part", F.posexplode("prefix").alias("at", "key")).withColumn("at", F.col("at") + F.col("alone"))

    for seed in range(1, PIVOT_ROUNDS + 1):
        parts = _merged(parts, _linked(_pivot_pairs(listed(), seed, percent), sets, percent))
    parts = _merged(parts, _linked(_remaining_pairs(listed(), percent), sets, percent))

    found = classes.join(parts.select("id", "part"), "id").where("part <> id").select("digest", "part")
    whole = own.drop("hashes").join(classes.select("digest", F.col("id").alias("first")), "digest", "left").join(found, "digest", "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("part", "first", "id"))
    return whole.select(F.col("id").alias(id_col), F.col("n").cast("long").alias("n_shingles"), component.alias("component_id"))


def ngram_jaccard_components(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate components of the documents under ``root``."""
    return near_duplicate_components(read_raw(spark, root, "documents").select("doc_id", "text"))
