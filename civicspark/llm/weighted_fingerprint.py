"""Document fingerprints by consistent weighted sampling, in built-in Spark functions only.

The terms of a text are its runs of ``SHINGLE_WORDS`` words, weighted by how often they occur, so an edit
changes only the few terms around it. In scripts without spaces every character counts as a word.

Each sample lays, for every term, a random grid on the logarithm of its weight. The grid's step and the
term's rank are gamma variables and its offset is uniform, all from the term's hash. The term of the smallest
rank is kept with its grid cell. Texts that give a term different weights draw from the same grid, so two texts
keep the same pair with a probability equal to their generalised Jaccard similarity: the sum of the
smaller weights over that of the larger ones.

The variables are drawn in an order that makes most terms cheap: first the rank that the term has at weight
1, which is exponential and so follows the order of the hash itself, and then, only for terms that occur more
often, the grid from its distribution given that rank.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLES = 64
# Samples are drawn a few at a time, so that the generated code stays small enough to be compiled.
BLOCK = 4
SHINGLE_WORDS = 5
# Thai, Lao, Burmese, Khmer, kana, and Chinese characters.
UNSPACED = r"\x{0E00}-\x{0EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{30FF}\x{3400}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{3FFFF}"
# The first range holds most letters, and is quicker to test than the rest.
WORD = rf"(?:[!-\x{{0DFF}}]++|[^\s{UNSPACED}])++|[{UNSPACED}]"


def _words(text: Column) -> Column:
    """Hashes of the words of a text."""
    return F.transform(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0)), lambda w: F.xxhash64(w))


def _shingles(words: str) -> Column:
    """Hashes of all runs of words; a shorter text has one, and so has the empty text.

    Words are taken one by one, as cutting a part out of an array costs as much as the whole array.
    """
    run = ", ".join(f"get({words}, k + {i})" for i in range(SHINGLE_WORDS))
    return F.expr(f"transform(sequence(0, greatest(size({words}) - {SHINGLE_WORDS}, 0)), k -> xxhash64({run}))")


def _sample(k: int) -> Column:
    """Rank and identity of a term for sample ``k`` of its block in one number; the smallest is kept.

    The upper 39 bits hold the rank as its place in the distribution of ranks at weight 1, the lower 24 a
    hash of the term. At weight 1 the number is the term's hash. Each grid cell has a rank of its own.
    """
    bits, more = f"xxhash64(term, block, {k})", f"xxhash64({k}, block, term)"
    once = f"shiftrightunsigned({bits}, 1)"
    rank = f"(-log1p(-(shiftrightunsigned({bits}, 25) + 0.5D) / {2**39}D))"
    draw = [f"(-ln(({part} + 0.5D) / {2**31}D))" for part in (f"({more} & {2**31 - 1})", f"shiftrightunsigned({more}, 33)")]
    border = f"log1p({draw[0]} / {rank})"  # where the cell of weight 1 ends
    step = f"({border} + {draw[1]})"
    cell = f"(floor((log_weight - {border}) / {step}) + 1)"
    place = f"bigint(-expm1(-{rank} * exp(-{step} * {cell})) * {2**39}D)"
    return F.expr(f"min(if(log_weight = 0, {once}, shiftleft({place}, 24) | ({once} & 16777215)))")


def weighted_fingerprints(texts: DataFrame, id_col: str, text_cols: list[str], samples: int = SAMPLES) -> DataFrame:
    """One row for each id, with the fingerprint of each of ``text_cols`` in place of the text.

    A fingerprint is a string of four hexadecimal digits for each sample; ``samples`` is a multiple of ``BLOCK``. Equal texts have equal ones.
    Null, empty and blank texts are equal. Of rows that repeat an id, the terms are taken together.
    Other columns are ignored.

    Where the texts are already partitioned by id, all counting stays where they are.
    """
    texts = texts.select(F.col(id_col).alias("id"), *text_cols)
    each = texts.select("id", F.inline(F.array(*[F.struct(F.lit(k).alias("which"), _words(F.col(c)).alias("words")) for k, c in enumerate(text_cols)])))
    terms = each.select("id", "which", F.explode(_shingles("words")).alias("term"))
    weights = terms.groupBy("id", "which", "term").agg(F.count("*").alias("weight"))
    drawn = weights.select("id", "which", "term", F.ln("weight").alias("log_weight"))
    blocks = drawn.withColumn("block", F.explode(F.array(*[F.lit(b) for b in range(samples // BLOCK)])))
    kept = blocks.groupBy("id", "which", "block").agg(*[_sample(k).alias(f"s{k}") for k in range(BLOCK)])
    digits = F.concat(*[F.lpad(F.hex(F.xxhash64(f"s{k}").bitwiseAND(65535)), 4, "0") for k in range(BLOCK)])
    parts = kept.select("id", "which", "block", digits.alias("digits")).groupBy("id")

    def part(which: int, block: int) -> Column:
        return F.max(F.when((F.col("which") == which) & (F.col("block") == block), F.col("digits")))

    wide = parts.agg(*[F.concat(*[part(k, b) for b in range(samples // BLOCK)]).alias(c) for k, c in enumerate(text_cols)])
    return wide.withColumnRenamed("id", id_col)


def likeness(a: Column, b: Column, samples: int = SAMPLES) -> Column:
    """Share of equal samples of two fingerprints: an estimate of generalised Jaccard similarity."""
    same = [F.when(F.substring(a, 4 * k + 1, 4) == F.substring(b, 4 * k + 1, 4), 1).otherwise(0) for k in range(samples)]
    total = same[0]
    for s in same[1:]:
        total = total + s
    return total / F.lit(float(samples))
