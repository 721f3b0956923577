"""Removing passages that repeat across documents, by sliding spans of sentences.

Every run of consecutive sentences that just reaches a minimum number of words is hashed, and equal
runs are found with one join over all documents. Commas, semicolons and colons end a sentence here too.
Single stock phrases are too short to count. Passages with few marks are found by runs of words: of any
``CHOICE`` neighbouring ones the run with the smallest hash is taken, so two copies of a passage of
``SPAN_WORDS + CHOICE - 1`` words always share one.

The first occurrence of a run stays. Every later one is extended word by word in both directions as long
as it equals the text around the first, and removed. A passage pasted into the middle of a sentence thus
goes whole, up to the words that differ.
"""

from __future__ import annotations

import re
from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from civicspark.llm.textblocks import byte_blocks, lower_ascii, mix, word_hashes, words
from civicspark.operators.relational import materialize, release
from civicspark.sources.raw import read_raw

SPAN_WORDS = 20
SENTENCE_MARKS = b".!?,;:"
SPAN_SENTENCES = 2
CHOICE = 30
# Words compared on each side of a run: more than can lie between the border of a passage and its next run.
REACH = SPAN_WORDS + CHOICE
# Size of the filter of repeated runs: 16 MB.
FILTER_BITS = 27
WORD = re.compile(rb"[^\x20\t-\r]+")


def sentences(data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Index of each sentence's first word in a block.

    A sentence ends with a word that ends in a mark of ``SENTENCE_MARKS``, or with its line or text.
    """
    if not len(starts):
        return np.zeros(0, int)
    lines = np.concatenate(([0], np.cumsum(data == 10)))[starts]
    closed = np.isin(data[ends - 1], np.frombuffer(SENTENCE_MARKS, np.uint8))
    new = np.ones(len(starts), bool)
    new[1:] = closed[:-1] | (lines[1:] != lines[:-1]) | (text[1:] != text[:-1])
    return np.flatnonzero(new)


def chosen_runs(values: np.ndarray, text: np.ndarray, firsts: np.ndarray, least_words: int) -> np.ndarray:
    """First word of the run with the smallest hash among any ``CHOICE`` neighbouring runs of one text.

    ``values`` are the hashes of the runs of ``least_words`` words from each word, and ``firsts`` the first
    word of each word's text. Where a text repeats itself at once, one run for each ``least_words`` words is enough.
    """
    n = len(text) - least_words - CHOICE + 2
    if n <= 0:
        return np.zeros(0, int)
    whole = np.flatnonzero(text[:n] == text[-n:])
    windows = np.lib.stride_tricks.sliding_window_view(values, CHOICE)
    at = np.unique(whole + windows[whole].argmin(1))
    new = np.ones(len(at), bool)
    part = (at - firsts[at]) // least_words
    new[1:] = (values[at[1:]] != values[at[:-1]]) | (text[at[1:]] != text[at[:-1]]) | (part[1:] != part[:-1])
    return at[new]


def sentence_runs(texts: pa.Array, least_words: int = SPAN_WORDS, least_sentences: int = SPAN_SENTENCES) -> list[list[tuple]]:
    """For each text, (hash, first byte, end byte) of the shortest long enough run from each sentence.

    A sentence that alone has twice the words is a run too, and so are the chosen runs of words.
    """
    found = []
    for data, offsets in byte_blocks(texts):
        starts, ends, text = words(data, offsets)
        rows = [[] for _ in range(len(offsets) - 1)]
        first = sentences(data, offsets, starts, ends, text)
        if len(first):
            border = np.append(first, len(starts))
            hashes = word_hashes(lower_ascii(data), starts, ends)
            steps = np.full(len(hashes) + 1, 0x9E3779B97F4A7C15, np.uint64)
            steps[0] = 1
            power = np.multiply.accumulate(steps)
            sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashes * power[:-1])))
            long = np.searchsorted(border, first + least_words)
            last = np.maximum(long, np.arange(len(first)) + least_sentences)
            alone = np.diff(border) >= 2 * least_words
            last = np.where(alone, np.arange(len(first)) + 1, last)
            owner = text[first]
            fits = last < len(border)
            fits[fits] = text[border[last[fits]] - 1] == owner[fits]
            a, b = first[fits], border[last[fits]]
            # Moving every run to the same power makes equal runs equal wherever they lie.
            inverse = np.full(len(hashes) + 1, pow(0x9E3779B97F4A7C15, -1, 1 << 64), np.uint64)
            inverse[0] = 1
            inverse = np.multiply.accumulate(inverse)

            def run_hashes(a: np.ndarray, b: np.ndarray) -> np.ndarray:
                return mix((sums[b] - sums[a]) * inverse[a] + (b - a).astype(np.uint64)).view(np.int64)

            every = np.arange(max(0, len(starts) - least_words + 1))
            chosen = chosen_runs(run_hashes(every, every + least_words), text, np.searchsorted(text, text), least_words)
            a, b = np.unique(np.stack((np.append(a, chosen), np.append(b, chosen + least_words))), axis=1)
            values = run_hashes(a, b)
            base = offsets[text[a]]
            for who, *run in zip(text[a].tolist(), values.tolist(), (starts[a] - base).tolist(), (ends[b - 1] - base).tolist()):
                rows[who].append(tuple(run))
        found += rows
    return found


def _runs(text: Column, least_words: int) -> Column:
    @F.arrow_udf("array<struct<run: bigint, start: int, end: int>>")
    def column(texts: pa.Array) -> pa.Array:
        rows = [[dict(zip(("run", "start", "end"), r)) for r in runs] for runs in sentence_runs(texts, least_words)]
        return pa.array(rows, pa.list_(pa.struct([("run", pa.int64()), ("start", pa.int32()), ("end", pa.int32())])))

    return column(text)


def _surroundings(text: Column, spans: Column) -> Column:
    """For each byte span (start, end) of a text, the ``REACH`` words before and after it."""
    around = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("before", pa.string()), ("after", pa.string())])

    @F.arrow_udf("array<struct<start: int, end: int, before: string, after: string>>")
    def column(texts: pa.Array, wanted: pa.Array) -> pa.Array:
        rows = []
        for text, spans in zip((t.as_py() for t in texts), wanted.to_pylist()):
            data = text.encode("utf-8")
            borders = [m.span() for m in WORD.finditer(data)]
            starts, row = [a for a, _ in borders], []
            for s in spans:
                left, right = bisect_left(starts, s["start"]), bisect_left(starts, s["end"])
                before = data[starts[max(0, left - REACH)] : s["start"]]
                after = data[s["end"] : borders[min(len(borders), right + REACH) - 1][1]]
                row.append(s | {"before": before.decode("utf-8"), "after": after.decode("utf-8")})
            rows.append(row)
        return pa.array(rows, pa.list_(around))

    return column(text, spans)


def extended(data: bytes, spans: list[dict]) -> list[tuple[int, int]]:
    """Byte ranges of ``spans``, each extended over the words that equal those around its first occurrence.

    ``least`` is where the first occurrence ends, if it lies in the same text: that one stays whole.
    Ranges that overlap or touch are joined.
    """
    lower = data.lower()
    borders = [m.span() for m in WORD.finditer(lower)]
    starts, found = [a for a, _ in borders], []
    for s in spans:
        left, right = bisect_left(starts, s["start"]), bisect_left(starts, s["end"])
        for word in reversed((s["before"] or "").encode("utf-8").lower().split()):
            if not left or lower[slice(*borders[left - 1])] != word:
                break
            left -= 1
        for word in (s["after"] or "").encode("utf-8").lower().split():
            if right == len(borders) or lower[slice(*borders[right])] != word:
                break
            right += 1
        left = max(left, bisect_left(starts, s["least"]))
        if left < right:
            found.append((left, right))
    joined: list[list[int]] = []
    for left, right in sorted(found):
        if joined and left <= joined[-1][1]:
            joined[-1][1] = max(right, joined[-1][1])
        else:
            joined.append([left, right])
    return [(starts[left], borders[right - 1][1]) for left, right in joined]


def _without(text: Column, spans: Column) -> Column:
    """struct(text, removed words, removed spans): the text without the extended spans."""
    span = pa.struct([("start", pa.int32()), ("end", pa.int32())])

    @F.arrow_udf("struct<text: string, words: bigint, spans: array<struct<start: int, end: int>>>")
    def column(texts: pa.Array, repeated: pa.Array) -> pa.Array:
        kept, counts, removed = [], [], []
        for text, spans in zip((t.as_py() for t in texts), (s.as_py() for s in repeated)):
            data = text.encode("utf-8") if spans else b""
            ranges, parts, at = extended(data, spans) if spans else [], [], 0
            for start, end in ranges:
                parts.append(data[at:start])
                at = end
            kept.append(b"".join([*parts, data[at:]]).decode("utf-8") if spans else text)
            counts.append(sum(len(data[a:b].split()) for a, b in ranges))
            removed.append([{"start": a, "end": b} for a, b in ranges])
        return pa.StructArray.from_arrays([pa.array(kept, pa.string()), pa.array(counts, pa.int64()), pa.array(removed, pa.list_(span))], ["text", "words", "spans"])

    return column(text, spans)


def _likely_repeated(runs: DataFrame) -> DataFrame:
    """``runs`` without most of those whose hash occurs only once.

    Only hashes are counted. The repeated ones reach the tasks as a filter of fixed size, so the places of
    runs that occur once are never shuffled.
    """
    repeated = runs.groupBy("run").count().where("count > 1")
    place = repeated.select(F.expr(f"shiftrightunsigned(run, {64 - FILTER_BITS}) + 1").alias("place"))
    blocks = place.groupBy(F.bitmap_bucket_number("place").alias("block")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")))
    bits = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
    for block, part in blocks.toLocalIterator():
        bits[(block - 1) * len(part) : block * len(part)] = np.frombuffer(part, np.uint8)
    known = runs.sparkSession.sparkContext.broadcast(bits)

    @F.arrow_udf("boolean")
    def likely(hashes: pa.Array) -> pa.Array:
        place = hashes.to_numpy(zero_copy_only=False).view(np.uint64) >> np.uint64(64 - FILTER_BITS)
        return pa.array((known.value[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool))

    return runs.where(likely("run"))


def remove_repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_words: int = SPAN_WORDS) -> DataFrame:
    """(id, text, removed_words, removed_spans) for every row of ``docs``.

    ``removed_spans`` are byte ranges of the original text. The first occurrence is the one in the row
    with the smallest id, and there the earliest. White space around removed passages stays. Null and
    empty texts stay as they are. Rows without an id, or that repeat one with another text, keep their
    text whole and only the smallest such text is compared. Other columns are ignored.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    row = F.xxhash64("text")
    runs = materialize(docs.where("id is not null").select("id", row.alias("row"), F.explode(_runs(F.col("text"), least_words)).alias("r")).select("id", "row", "r.*"))
    every, runs = runs, materialize(_likely_repeated(runs))
    release(every)
    place = F.struct("id", "row", "start", "end")
    first = materialize(runs.groupBy("run").agg(F.min(place).alias("first"), F.count("*").alias("times")).where("times > 1").drop("times"))
    later = runs.join(first, "run").where(place != F.col("first")).select("id", "row", "start", "end", "first")
    # Only the outermost of the runs that together repeat one passage need to be extended.
    passage = Window.partitionBy("id", "row", "first.id", "first.row", F.expr("start - first.start")).orderBy("start", "end")
    covered = F.max("end").over(passage.rowsBetween(Window.unboundedPreceding, -1))
    later = later.withColumn("opens", F.coalesce(covered < F.col("start"), F.lit(True)))
    later = materialize(later.withColumn("closes", F.coalesce(F.lead("start").over(passage) > F.col("end"), F.lit(True))))
    release(runs)
    release(first)
    wanted = later.where("opens or closes").select("first.*").groupBy("id", "row").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    around = docs.withColumn("row", row).join(wanted, ["id", "row"]).select("id", "row", F.explode(_surroundings(F.col("text"), F.col("spans"))).alias("s"))
    around = around.select(F.struct("id", "row", "s.start", "s.end").alias("first"), "s.before", "s.after")
    around = materialize(around.dropDuplicates(["first"]))
    same = (F.col("first.id") == F.col("id")) & (F.col("first.row") == F.col("row"))
    span = F.struct("start", "end", F.when(same, F.col("first.end")).otherwise(0).alias("least"), F.expr("if(opens, before, null)").alias("before"), F.expr("if(closes, after, null)").alias("after"))
    repeated = materialize(later.join(around, "first", "left").groupBy("id", "row").agg(F.collect_set(span).alias("repeated")))
    release(later)
    release(around)
    joined = docs.withColumn("row", row).join(repeated, ["id", "row"], "left").withColumn("kept", _without(F.col("text"), F.col("repeated")))
    return joined.select(F.col("id").alias(id_col), F.col("kept.text").alias(text_col), F.col("kept.words").alias("removed_words"), F.col("kept.spans").alias("removed_spans"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """The documents under ``root`` without passages that an earlier document holds."""
    return remove_repeated_spans(read_raw(spark, root, "documents").select("doc_id", "text"))
