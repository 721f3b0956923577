"""Packing tokenised documents into training sequences of a fixed window, without padding.

A document's full windows are sequences of their own. What is left of each document has one of
``window - 1`` lengths, so a histogram describes the whole corpus. Combinations of two to four
lengths that fill a window exactly are enumerated; non-negative least squares says how often to use
each so that together they use up the histogram. The counts are rounded, used as far as the lengths
last, and used again greedily. Only what then remains is laid end to end and cut at the windows'
borders, and the last, partly filled window is cut into sequences whose lengths are powers of two,
which need no padding either.

Only the histogram reaches the driver. Each rest finds its sequence from its rank among the rests of
its length, and ranks are counted in cells of a few rows, however many rests share a length.
"""

from __future__ import annotations

import zlib
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from civicspark.llm.bpe import WORD_PATTERN, BytePairCodec, default_vocabulary
from civicspark.operators.relational import materialize
from civicspark.sources.raw import read_raw

WINDOW_TOKENS = 2048
END_OF_DOCUMENT = 1
CELLS = 256
FIT_ROUNDS = 400


class _MergingCodec(BytePairCodec):
    """The same ids, with new words encoded by a compiled merge loop: packing needs them only once."""

    remembered = 250_000

    def _read_merges(self, model: dict) -> None:
        ranks = {t: i for i, t in enumerate(self.token_bytes) if t and t not in self.special}
        self.merger = tiktoken.Encoding("words", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def _forget(self) -> None:
        self.known.clear()

    def _encode_piece(self, piece: str) -> bytes:
        return array("I", self.merger.encode_ordinary(piece)).tobytes()


@lru_cache(maxsize=2)
def merging_codec(path: str) -> BytePairCodec:
    return _MergingCodec(path)


def _checksums(text: str | None, bounds: list[int] | range, vocabulary: str, end_id: int) -> tuple[int, list[int]]:
    """A document's number of tokens, and the CRC-32 of its ids between consecutive ``bounds``."""
    ids = memoryview(merging_codec(vocabulary).encode(text or "").tobytes() + array("I", [end_id]).tobytes())
    n = len(ids) // 4
    if isinstance(bounds, range):
        bounds = [*range(0, n, bounds.step), n]
    return n, [zlib.crc32(ids[4 * a : 4 * b]) for a, b in zip(bounds, bounds[1:])]


def _measured(text: Column, vocabulary: str, window: int, end_id: int) -> Column:
    """struct(n, crcs): the token count and the checksum of each window and of the rest."""

    @F.arrow_udf("struct<n: bigint, crcs: array<bigint>>")
    def measure(texts: pa.Array) -> pa.Array:
        rows = [_checksums(t.as_py(), range(0, 1, window), vocabulary, end_id) for t in texts]
        fields = [pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.list_(pa.int64()))]
        return pa.StructArray.from_arrays(fields, ["n", "crcs"])

    return measure(text)


def _cut_checksums(text: Column, bounds: Column, vocabulary: str, end_id: int) -> Column:
    @F.arrow_udf("array<bigint>")
    def measure(texts: pa.Array, cuts: pa.Array) -> pa.Array:
        rows = [_checksums(t.as_py(), c.as_py(), vocabulary, end_id)[1] for t, c in zip(texts, cuts)]
        return pa.array(rows, pa.list_(pa.int64()))

    return measure(text, bounds)


def combinations(window: int) -> np.ndarray:
    """Lengths that fill a window exactly: every pair, and each length with two or three even parts."""
    found = {tuple(sorted((a, window - a))) for a in range(1, window)}
    for a in range(1, window):
        for parts in (2, 3):
            size, more = divmod(window - a, parts)
            if size:
                found.add(tuple(sorted([a] + [size + 1] * more + [size] * (parts - more))))
    return np.array([[0] * (4 - len(c)) + list(c) for c in sorted(found)]).reshape(-1, 4)


def repeat_counts(histogram: np.ndarray, combos: np.ndarray) -> np.ndarray:
    """Non-negative least squares: how often to use each combination to use up the histogram.

    Multiplicative updates keep the counts non-negative and never raise the squared error.
    """
    target = histogram.astype(float)
    target[0] = 0
    used = combos > 0
    counts = np.full(len(combos), max(1.0, target.sum() / max(1, len(combos))))
    wanted = (target[combos] * used).sum(1)
    for _ in range(FIT_ROUNDS):
        filled = np.bincount(combos.ravel(), (counts[:, None] * used).ravel(), len(target))
        counts *= wanted / np.maximum((filled[combos] * used).sum(1), 1e-12)
    return counts


def plan_slots(histogram: np.ndarray, window: int) -> tuple[list[tuple], int, int]:
    """Where the rests of each length go, by their rank: (length, first, last, sequence, offset, stream).

    Also returns the number of planned sequences and the length of the stream of what remains.
    ``stream`` is the place of rank ``first`` in that stream, or null.
    """
    left = histogram.astype(int).copy()
    taken = np.zeros(len(left), int)
    combos = combinations(window)
    counts = repeat_counts(histogram, combos)
    slots, sequences = [], 0
    order = np.argsort(-counts, kind="stable")
    for limit in (np.rint(counts).astype(int), np.full(len(combos), left.sum())):
        for k in order:
            lengths = [int(x) for x in combos[k] if x]
            times = min(int(limit[k]), *(left[x] // lengths.count(x) for x in lengths))
            if times <= 0:
                continue
            offset = 0
            for x in lengths:
                slots.append((x, int(taken[x]), int(taken[x] + times), sequences, offset, None))
                taken[x] += times
                left[x] -= times
                offset += x
            sequences += int(times)
    place = 0
    for x in np.flatnonzero(left[1:]) + 1:
        slots.append((int(x), int(taken[x]), int(taken[x] + left[x]), None, None, place))
        place += int(x * left[x])
    return slots, sequences, place


def _tail_borders(length: int, window: int) -> list[int]:
    """Borders that cut the stream's last, partly filled window into powers of two."""
    at = length - length % window
    borders = [at]
    for bit in reversed(range(window.bit_length())):
        if (length - at) >> bit & 1:
            borders.append(borders[-1] + (1 << bit))
    return borders


def pack_documents(
    docs: DataFrame,
    vocabulary: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = WINDOW_TOKENS,
    end_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """One row for each piece of a document: which of its tokens lie where in which sequence.

    Columns: the id, ``start`` and ``length`` (in the document's ids, ``end_id`` included as the
    last), ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and ``offset`` (in the sequence). Null and
    empty texts hold just ``end_id``. Rows that repeat an id, or have none, are packed like others.
    ``window`` must be a power of two. An empty table gives no rows.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    row = F.xxhash64("id", "text")
    sizes = materialize(
        docs.select("id", row.alias("row"), _measured(F.col("text"), vocabulary, window, end_id).alias("m"))
        .select("id", "row", "m.n", "m.crcs")
        .select("*", F.expr(f"n div {window}").alias("full"), (F.col("n") % window).alias("rest"), F.pmod("row", F.lit(CELLS)).alias("cell"))
    )
    cells = sizes.groupBy("rest", "cell").agg(F.count("*").alias("rests"), F.sum("full").alias("fulls"))
    before = Window.partitionBy("rest").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = materialize(
        cells.select("*", F.coalesce(F.sum("rests").over(before), F.lit(0)).alias("rests_before"), F.coalesce(F.sum("fulls").over(before), F.lit(0)).alias("fulls_before"))
    )
    totals = cells.groupBy("rest").agg(F.sum("rests"), F.sum("fulls")).orderBy("rest").collect()  # one row for each length
    histogram = np.zeros(window, int)
    for rest, count, _ in totals:
        histogram[rest] = count
    slots, planned, stream = plan_slots(histogram, window)
    tail = _tail_borders(stream, window)
    first_full = planned + stream // window + len(tail)
    slots.append((0, 0, int(histogram[0]), None, None, None))
    starts, at = {}, first_full
    for rest, _, fulls in totals:
        starts[rest], at = at, at + fulls
    spark = docs.sparkSession
    plan = F.broadcast(  # a few rows for each length
        spark.createDataFrame(
            [(*s, starts.get(s[0], 0)) for s in slots],
            "rest bigint, first bigint, last bigint, sequence bigint, place bigint, stream bigint, full_base bigint",
        )
    )

    inside = Window.partitionBy("rest", "cell").orderBy("row", "id")
    ranked = sizes.withColumn("rank", F.row_number().over(inside) - 1).withColumn(
        "earlier", F.coalesce(F.sum("full").over(inside.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    )
    ranked = ranked.join(cells.select("rest", "cell", "rests_before", "fulls_before"), ["rest", "cell"])
    ranked = ranked.withColumn("rank", F.col("rank") + F.col("rests_before"))
    placed = materialize(
        ranked.join(plan, (ranked.rest == plan.rest) & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("last")))
        .drop(plan.rest)
        .withColumn("full_base", F.col("full_base") + F.col("fulls_before") + F.col("earlier"))
        .withColumn("stream", F.expr("stream + (rank - first) * rest"))
        .withColumn("sequence", F.expr("sequence + rank - first"))
        .select("id", "row", "n", "crcs", "full", "rest", "full_base", "sequence", "place", "stream")
    )

    def pieces(rows: DataFrame, start, length, crc, sequence, offset) -> DataFrame:
        columns = {"start": start, "length": length, "ids_crc32": crc, "doc_tokens": "n", "sequence_id": sequence, "offset": offset}
        return rows.select(F.col("id").alias(id_col), *[F.expr(v).cast("long").alias(k) for k, v in columns.items()])

    whole = placed.select("id", "n", "full_base", F.posexplode(F.expr("slice(crcs, 1, int(full))")).alias("k", "crc"))
    whole = pieces(whole, f"k * {window}L", str(window), "crc", "full_base + k", "0")
    fitted = placed.where("sequence is not null").withColumn("crc", F.element_at("crcs", -1))
    fitted = pieces(fitted, f"full * {window}", "rest", "crc", "sequence", "place")

    borders = F.array(*[F.lit(b).cast("long") for b in tail])
    cut = placed.where("stream is not null").withColumn("tail", borders)
    next_border = f"(stream div {window} + 1) * {window}"
    cut = cut.withColumn(
        "bounds",
        F.expr(
            f"array_sort(array_distinct(concat(array(stream, stream + rest), filter(concat(array({next_border}), tail), x -> x > stream and x < stream + rest))))"
        ),
    )
    once = cut.where("size(bounds) = 2").withColumn("sums", F.array(F.element_at("crcs", -1)))
    more = cut.where("size(bounds) > 2")
    texts = docs.select(row.alias("row"), "text").join(more.drop("crcs"), "row")
    in_document = F.transform("bounds", lambda b: (b - F.col("stream") + F.col("full") * window).cast("int"))
    more = texts.withColumn("sums", _cut_checksums(F.col("text"), in_document, vocabulary, end_id)).dropDuplicates(["stream"])
    columns = ["id", "n", "full", "stream", "tail", "bounds", "sums"]
    each = once.select(columns).union(more.select(columns)).select("*", F.posexplode("sums").alias("k", "crc"))
    each = each.withColumn("a", F.expr("bounds[k]")).withColumn("b", F.expr("bounds[k + 1]"))
    each = each.withColumn("t", F.expr("size(filter(tail, x -> x <= a))"))
    laid = pieces(
        each,
        f"full * {window} + a - stream",
        "b - a",
        "crc",
        f"{planned} + if(t = 0, a div {window}, {stream // window} + t - 1)",
        f"if(t = 0, a % {window}, a - element_at(tail, greatest(t, 1)))",
    )
    return whole.union(fitted).union(laid)


def packed_documents(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """The documents under ``root`` packed into training sequences."""
    return pack_documents(read_raw(spark, root, "documents").select("doc_id", "text"), vocabulary or default_vocabulary())
