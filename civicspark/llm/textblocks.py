"""Texts as blocks of UTF-8 bytes, for work on whole columns inside a task.

Arrow hands a task its texts as one byte buffer with offsets. Words, their hashes and word shingles
are found on that buffer with array operations, a block at a time, so memory does not depend
on how many texts a batch holds. White space is the space and the control characters 9 to 13; none
of these bytes occurs inside another character's UTF-8 form.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 18  # the arrays of a block then fit into a core's cache
SHINGLE_WORDS = 5

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_STEP = np.uint64(0xD1342543DE82EF95)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> list[np.ndarray]:
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, _BASE_INVERSE)):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers


def byte_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (bytes, offsets) for consecutive runs of texts; null counts as empty.

    ``offsets`` has one entry more than the run has texts and starts at 0. A run holds at least one
    text, and a text is never cut.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + block_bytes, "right")) - 1)
        end = min(end, len(texts))
        yield data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 32) | ((data >= 9) & (data <= 13))


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return data + (((data >= 65) & (data <= 90)) * np.uint8(32))


def words(
    data: np.ndarray, offsets: np.ndarray, inside: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of every word of a block: runs of bytes ``inside``, or of non-space."""
    inside = ~is_space(data) if inside is None else inside
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    before = np.concatenate(([False], inside[:-1])) if len(data) else inside
    after = np.concatenate((inside[1:], [False])) if len(data) else inside
    starts = np.flatnonzero(inside & (~before | first[:-1]))
    ends = np.flatnonzero(inside & (~after | first[1:])) + 1
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of a block: a polynomial over its bytes, independent of its place."""
    power, inverse = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * power[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def shingle_sets(texts: pa.Array, size: int = SHINGLE_WORDS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per block, the distinct word shingles of each text as (sorted signed hashes, offsets).

    Words are compared with A-Z in lower case. A text with fewer than ``size`` words has one shingle,
    its whole word sequence; a text without words has none.
    """
    for data, offsets in byte_blocks(texts):
        data = lower_ascii(data)
        starts, ends, text = words(data, offsets)
        hashes = word_hashes(data, starts, ends)
        n = len(offsets) - 1
        counts = np.bincount(text, minlength=n)
        firsts = np.concatenate(([0], np.cumsum(counts)))[:-1]
        found, owner = [], []
        full = np.flatnonzero(text[: len(text) - size + 1] == text[size - 1 :]) if len(text) >= size else np.zeros(0, int)
        short = np.flatnonzero((counts > 0) & (counts < size))
        for at, length, who in [(full, np.full(len(full), size), text[full]), (firsts[short], counts[short], short)]:
            total = length.astype(np.uint64)
            for k in range(size):
                inside = k < length
                total[inside] = total[inside] * _STEP + hashes[at[inside] + k]
            found.append(mix(total).view(np.int64))
            owner.append(who)
        found, owner = np.concatenate(found), np.concatenate(owner)
        order = np.lexsort((found, owner))
        found, owner = found[order], owner[order]
        new = np.ones(len(found), bool)
        new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
        found, owner = found[new], owner[new]
        yield found, np.concatenate(([0], np.cumsum(np.bincount(owner, minlength=n))))
