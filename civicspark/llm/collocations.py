"""Phrases whose words stand together more often than chance, by shards mined on their own.

A phrase that occurs often enough in all texts occurs at least a proportional number of times in one of a
few shards of them. So each shard is mined first, and the phrases that reach the lowered count in some shard
are candidates. Only these are counted over all shards. Everything that scores need comes from these counts:
every part of a frequent phrase is frequent too.

Phrases are told apart by 64-bit hashes, which are mined in cells of the hash space; the more text there is, the
more cells. A second look at the texts finds the parts of the frequent phrases, a third one spells out the best.
For both, the phrases in question reach the tasks as a filter of fixed size. Where it lets others pass, they
find no partner in the joins that follow, so the result is the same.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from civicspark.llm.textblocks import byte_blocks, lower_ascii, mix, word_hashes, words
from civicspark.operators.relational import materialize, release
from civicspark.sources.raw import read_raw

LEAST_COUNT = 10
MOST_WORDS = 3
TOP = 2000
# A phrase inside a longer one goes when the longer one has at least this share of its occurrences.
COVERED_PERCENT = 50
SCORE_UNIT = 1_000_000
UNKNOWN_LANGUAGE = "und"

SHARDS = 4
FILTER_BITS = 28
FILTER_PART_BITS = 8
HASHES_AT_ONCE = 1 << 21
CELL_BYTES = 1 << 23  # text bytes for each cell; they give about twice as many bytes of hashes
MOST_CELL_BITS = 25

PIECE_ENDS = np.isin(np.arange(256), np.frombuffer(b".,;:!?\n\x0b\x0c\r", np.uint8))
BETWEEN_WORDS = PIECE_ENDS | np.isin(np.arange(256), [9, 32])
_STEP = np.uint64(0xD1342543DE82EF95)


def _language_seeds(languages: pa.Array) -> np.ndarray:
    """For each row a number that sets the phrases of its language apart; mixed, it is the hash of the empty phrase."""
    names = languages.dictionary_encode()
    seeds = [int.from_bytes(hashlib.blake2b(v.encode(), digest_size=8).digest()) for v in names.dictionary.to_pylist()]
    return np.array(seeds, np.uint64)[names.indices.to_numpy()]


def _phrase_hashes(word_columns: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """The hash of the phrase in each column, from the hashes of its words."""
    run = word_columns[0]
    for column in word_columns[1:]:
        run = run * _STEP + column
    return mix(run + seeds)


def _phrases(batch: pa.RecordBatch, most_words: int) -> Iterator[tuple]:
    """Per block of texts: its bytes; start, end, hash and text number of each word; and for each length from 1 the hashes and first words of its phrases."""
    seeds, row = _language_seeds(batch["lang"]), 0
    for data, offsets in byte_blocks(batch["text"]):
        data = lower_ascii(data)
        starts, ends, text = words(data, offsets, ~BETWEEN_WORDS[data])
        hashes, piece = word_hashes(data, starts, ends), np.cumsum(PIECE_ENDS[data])[starts] + text
        text += row
        row += len(offsets) - 1
        seed, run, found = seeds[text], hashes, []
        for n in range(1, min(most_words, len(starts)) + 1):
            if n > 1:
                run = run[:-1] * _STEP + hashes[n - 1 :]
            first = np.flatnonzero(piece[n - 1 :] == piece[: len(piece) - n + 1])
            found.append((mix(run[first] + seed[first]), first))
        yield data, (starts, ends, hashes, text), found


def _cells(hashes: np.ndarray, cell_bits: int) -> np.ndarray:
    return (hashes >> np.uint64(63 - cell_bits) >> np.uint64(1)).astype(np.int64)


def _firsts(keys: np.ndarray) -> np.ndarray:
    """Where each run of equal neighbours begins; there is at least one key."""
    return np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))


def _distinct(hashes: np.ndarray) -> np.ndarray:
    """A place of each different hash, in the order of the hashes."""
    order = np.argsort(hashes)
    return order[_firsts(hashes[order])]


def _shard_counts(docs: DataFrame, most_words: int, cell_bits: int) -> DataFrame:
    """(cell, shard, hashes, counts): how often each phrase occurs in a part of a shard. The empty phrase counts all words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() % SHARDS

        def packed(found: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
            cells, counts = _cells(found, cell_bits), counts.astype(np.uint32)
            first = _firsts(cells)
            spans = list(zip(first.tolist(), [*first[1:].tolist(), len(cells)]))
            rows = {"cell": cells[first], "shard": [shard] * len(spans)}
            return pa.RecordBatch.from_pydict(rows | {"hashes": [found[a:b].tobytes() for a, b in spans], "counts": [counts[a:b].tobytes() for a, b in spans]})

        parts, size = [], 0
        for batch in batches:
            lengths = np.zeros(len(batch), np.int64)
            for _, (*_, text), found in _phrases(batch, most_words):
                lengths += np.bincount(text, minlength=len(batch))
                parts += [hashes for hashes, _ in found]
                size += sum(len(hashes) for hashes, _ in found)
                if size > HASHES_AT_ONCE:
                    yield packed(*np.unique(np.concatenate(parts), return_counts=True))
                    parts, size = [], 0
            empty, language = np.unique(mix(_language_seeds(batch["lang"])), return_inverse=True)
            if len(empty):
                yield packed(empty, np.bincount(language, lengths))
        if parts:
            yield packed(*np.unique(np.concatenate(parts), return_counts=True))

    return docs.mapInArrow(count, "cell bigint, shard bigint, hashes binary, counts binary")


def _frequent_phrases(docs: DataFrame, least_count: int, most_words: int, cell_bits: int) -> DataFrame:
    """(phrase, count) of all phrases that occur often enough, as hashes."""
    support = -(-least_count // SHARDS)

    def frequent(key: tuple, rows: pa.Table) -> pa.Table:
        shards = []
        for shard in rows["shard"].unique():
            own = rows.filter(pa.compute.equal(rows["shard"], shard))
            hashes = np.concatenate([np.frombuffer(x.as_buffer(), np.uint64) for x in own["hashes"]])
            counts = np.concatenate([np.frombuffer(x.as_buffer(), np.uint32) for x in own["counts"]])
            order = np.argsort(hashes)
            hashes = hashes[order]
            first = _firsts(hashes)
            shards.append((hashes[first], np.add.reduceat(counts[order].astype(np.int64), first)))
        candidates = np.unique(np.concatenate([hashes[counts >= support] for hashes, counts in shards]))
        total = np.zeros(len(candidates), np.int64)
        for hashes, counts in shards:
            place = np.minimum(np.searchsorted(hashes, candidates), len(hashes) - 1)
            total += np.where(hashes[place] == candidates, counts[place], 0)
        often = total >= least_count
        return pa.table({"phrase": candidates[often].view(np.int64), "count": total[often]})

    return _shard_counts(docs, most_words, cell_bits).groupBy("cell").applyInArrow(frequent, "phrase bigint, count bigint")


def _phrase_filter(phrases: DataFrame) -> np.ndarray:
    """Bits, by the first bits of a hash: whether one of ``phrases`` (phrase) begins with them."""

    def mark(key: tuple, rows: pa.Table) -> pa.Table:
        bits = np.zeros(1 << (FILTER_BITS - FILTER_PART_BITS), bool)
        bits[(rows["phrase"].to_numpy() >> (64 - FILTER_BITS)) & (len(bits) - 1)] = True
        return pa.table({"part": [key[0].as_py()], "bits": [np.packbits(bits).tobytes()]})

    known = np.zeros((1 << FILTER_PART_BITS, 1 << (FILTER_BITS - FILTER_PART_BITS - 3)), np.uint8)
    parts = phrases.select("phrase", F.shiftrightunsigned("phrase", 64 - FILTER_PART_BITS).alias("part")).groupBy("part")
    for part, bits in parts.applyInArrow(mark, "part bigint, bits binary").collect():
        known[part] = np.frombuffer(bits, np.uint8)
    return known.ravel()


def _passing(known: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = (hashes >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
    return np.flatnonzero(known[place >> 3] >> (7 - (place & 7)).astype(np.uint8) & 1)


def _cuts(docs: DataFrame, phrases: DataFrame, most_words: int, cell_bits: int) -> DataFrame:
    """(lang, all_words, phrase, size, k, left, right): each way to cut those of ``phrases`` with several words after ``k`` of them.

    ``all_words`` is the empty phrase of the language. Other phrases may be among them.
    """
    known = docs.sparkSession.sparkContext.broadcast(_phrase_filter(phrases))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed(parts: list[tuple], names: pa.Array) -> pa.RecordBatch:
            hashes, language, columns = (np.concatenate(x, axis=-1) for x in zip(*parts))
            at = _distinct(hashes)
            at = at[np.argsort(language[at], kind="stable")]
            cells, language, columns = _cells(hashes[at], cell_bits), language[at], columns[:, at]
            first = _firsts((language << cell_bits) + cells)
            spans = list(zip(first.tolist(), [*first[1:].tolist(), len(cells)]))
            rows = {"cell": cells[first], "lang": names.take(pa.array(language[first])), "size": [len(columns)] * len(spans)}
            return pa.RecordBatch.from_pydict(rows | {"words": [columns[:, a:b].tobytes() for a, b in spans]})

        for batch in batches:
            names = batch["lang"].dictionary_encode()
            languages = names.indices.to_numpy().astype(np.int64)
            parts, held = {n: [] for n in range(2, most_words + 1)}, dict.fromkeys(range(2, most_words + 1), 0)
            for _, (_, _, word, text), found in _phrases(batch, most_words):
                for n, (hashes, first) in enumerate(found[1:], 2):
                    passing = _passing(known.value, hashes)
                    first = first[passing]
                    parts[n].append((hashes[passing], languages[text[first]], np.stack([word[first + k] for k in range(n)])))
                    held[n] += len(first)
                    if held[n] > HASHES_AT_ONCE // 2:
                        yield packed(parts[n], names.dictionary)
                        parts[n], held[n] = [], 0
            yield from (packed(parts[n], names.dictionary) for n in parts if held[n])

    def cut(key: tuple, rows: pa.Table) -> pa.Table:
        cuts = []
        for size in rows["size"].unique().to_pylist():
            own = rows.filter(pa.compute.equal(rows["size"], size)).combine_chunks()
            columns = [np.frombuffer(x.as_buffer(), np.uint64).reshape(size, -1) for x in own["words"]]
            row = np.repeat(np.arange(len(columns)), [x.shape[1] for x in columns])
            columns, seeds = np.concatenate(columns, axis=1), _language_seeds(own["lang"].combine_chunks())[row]
            phrase = _phrase_hashes(columns, seeds)
            at = _distinct(phrase)
            phrase, columns, seeds = phrase[at], columns[:, at], seeds[at]
            same = {"lang": own["lang"].take(pa.array(row[at])), "all_words": mix(seeds).view(np.int64), "phrase": phrase.view(np.int64), "size": np.full(len(at), size)}
            for k in range(1, size):
                parts = {"left": _phrase_hashes(columns[:k], seeds).view(np.int64), "right": _phrase_hashes(columns[k:], seeds).view(np.int64)}
                cuts.append(pa.table(same | {"k": np.full(len(at), k)} | parts))
        return pa.concat_tables(cuts)

    found = docs.mapInArrow(find, "cell bigint, lang string, size bigint, words binary")
    return found.groupBy("cell").applyInArrow(cut, "lang string, all_words bigint, phrase bigint, size bigint, k bigint, left bigint, right bigint")


def _spelled(docs: DataFrame, phrases: DataFrame, most_words: int) -> DataFrame:
    """(phrase, spelling) of ``phrases`` (phrase) with several words, joined by one space. Other phrases may be among them."""
    known = docs.sparkSession.sparkContext.broadcast(_phrase_filter(phrases))

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spellings = {}
            for data, (starts, ends, *_), found in _phrases(batch, most_words):
                for n, (hashes, first) in enumerate(found[1:], 2):
                    passing = _passing(known.value, hashes)
                    first = first[passing]
                    for phrase, a, b in zip(hashes[passing].view(np.int64).tolist(), starts[first].tolist(), ends[first + n - 1].tolist()):
                        if phrase not in spellings:
                            spellings[phrase] = b" ".join(data[a:b].tobytes().split()).decode()
                if len(spellings) > HASHES_AT_ONCE // 16:
                    yield pa.RecordBatch.from_pydict({"phrase": list(spellings), "spelling": list(spellings.values())})
                    spellings = {}
            if spellings:
                yield pa.RecordBatch.from_pydict({"phrase": list(spellings), "spelling": list(spellings.values())})

    return docs.mapInArrow(spell, "phrase bigint, spelling string").groupBy("phrase").agg(F.min("spelling").alias("spelling"))


def collocations(
    docs: DataFrame,
    lang_col: str = "lang",
    text_col: str = "text",
    least_count: int = LEAST_COUNT,
    most_words: int = MOST_WORDS,
    top: int = TOP,
) -> DataFrame:
    """The best phrases of each language: (lang, rank, phrase, a, l, r, n, score).

    Words are compared with A-Z in lower case. They lie between spaces and tabs, and phrases do not reach
    over ``.,;:!?`` or line ends. A phrase of 2 to ``most_words`` words with ``a`` occurrences, cut where
    that gives the lowest score, has parts with ``l`` and ``r`` occurrences; the score is
    ``floor(1000000 * a * a / (l * r))``. Phrases that mostly occur inside one longer phrase are left out.
    ``n`` is the number of words of the language.

    A null language is ``und``, a null text is empty. Repeated rows count each time. Equal scores are in
    the order of falling ``a``, then of the phrase's bytes. Other columns are ignored.
    """
    docs = docs.select(F.coalesce(lang_col, F.lit(UNKNOWN_LANGUAGE)).alias("lang"), F.coalesce(text_col, F.lit("")).alias("text"))
    text_bytes = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    cell_bits = min((int(text_bytes) // CELL_BYTES).bit_length(), MOST_CELL_BITS)
    counts = materialize(_frequent_phrases(docs, least_count, most_words, cell_bits))
    cuts = materialize(_cuts(docs, counts, most_words, cell_bits).join(counts.withColumnRenamed("count", "a"), "phrase"))

    # Whatever covers a phrase holds a phrase one word longer that covers it as well.
    shorter = F.explode(F.expr("filter(array(if(k = 1, right, null), if(k = size - 1, left, null)), x -> x is not null)"))
    covering = cuts.where("size > 2").select(shorter.alias("phrase"), "a").groupBy("phrase").agg(F.max("a").alias("covered"))
    kept = cuts.join(covering, "phrase", "left").where(F.coalesce(F.col("covered") * 100 < F.col("a") * COVERED_PERCENT, F.lit(True)))
    scored = kept.join(counts.toDF("left", "l"), "left").join(counts.toDF("right", "r"), "right")
    exact = {c: F.col(c).cast("decimal(19,0)") for c in ("a", "l", "r")}
    # The parts occur at least as often as the phrase, so the quotient is at most SCORE_UNIT.
    score = F.call_function("div", F.lit(SCORE_UNIT).cast("decimal(7,0)") * (exact["a"] * exact["a"]).cast("decimal(31,0)"), exact["l"] * exact["r"])
    lowest = scored.withColumn("score", score).groupBy("lang", "all_words", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    ranked = lowest.select("lang", "all_words", "phrase", "a", "cut.l", "cut.r", "cut.score")
    by_score = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    best = materialize(ranked.withColumn("place", F.rank().over(by_score)).where(F.col("place") <= top).drop("place"))
    release(cuts)

    spelled = best.join(_spelled(docs, best, most_words), "phrase").drop("phrase").withColumnRenamed("spelling", "phrase")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    spelled = spelled.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return spelled.join(counts.toDF("all_words", "n"), "all_words").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The best phrases of each language among the documents under ``root``."""
    return collocations(read_raw(spark, root, "documents").select("lang", "text"))
