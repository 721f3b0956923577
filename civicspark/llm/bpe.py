"""Byte-pair encoding of whole texts and its inverse, by dynamic programming over prefixes.

For every prefix of a word there is exactly one token that can end its encoding. It is found among
the tokens that are a suffix of the prefix (an automaton over the vocabulary lists them) as the one
that starts where the encoding of a shorter prefix ends and that stays apart from that encoding's
last token: merging by rank would never have joined bytes across the border. Following the stored
tokens back from the word's end gives its ids, the same ones that merging pair by pair gives.

Reads the vocabulary, merges and special tokens of a byte-level ``tokenizer.json`` file without
normalisation. The file's path must be readable on every executor.
"""

from __future__ import annotations

import json
import os
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicspark.sources.raw import read_raw

VOCABULARY_FILE = "byte_bpe_50k.json"

# How the byte-level scheme cuts a text into words before encoding each of them.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_characters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary file."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class _Neighbours(dict):
    """By the last token of a prefix (-1: none), whether ``token`` stays apart from it when it follows."""

    __slots__ = ("codec", "token")

    def __init__(self, codec: BytePairCodec, token: int):
        self.codec, self.token = codec, token

    def __missing__(self, left: int) -> bool:
        self[left] = fits = left < 0 or self.codec._apart(left, self.token, 1 << 62)
        return fits


class _Suffixes(dict):
    """State of the suffix automaton, and the state that each next byte leads to, made when first needed.

    ``read`` is the longest end of the bytes read so far that begins a token; ``found`` are the tokens
    that these bytes end with, longest first.
    """

    __slots__ = ("read", "tokens", "states", "found")

    def __init__(self, read: bytes, tokens: dict[bytes, tuple[int, _Neighbours]], states: dict[bytes, _Suffixes | None]):
        self.read, self.tokens, self.states = read, tokens, states
        self.found = [tokens[read[k:]] for k in range(len(read)) if read[k:] in tokens]
        states[read] = self

    def __missing__(self, byte: int) -> _Suffixes:
        read = self.read + bytes([byte])
        while read not in self.states:
            read = read[1:]
        state = self.states[read]
        if state is None:
            state = _Suffixes(read, self.tokens, self.states)
        self[byte] = state
        return state


class BytePairCodec:
    """Encodes and decodes texts with the vocabulary in ``path``."""

    # Encoded pieces of text that a Python worker keeps; when full, it starts anew.
    remembered = 1_000_000

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        to_byte = {c: b for b, c in enumerate(_byte_characters())}
        vocabulary = spec["model"]["vocab"]
        special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.special = {t.encode(): np.array([i], "<u4").tobytes() for t, i in special.items()}
        self.special_pattern = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None
        self.token_bytes = [b""] * (1 + max([*vocabulary.values(), *special.values()]))
        for token, i in vocabulary.items():
            self.token_bytes[i] = bytes(to_byte[c] for c in token) if all(c in to_byte for c in token) else token.encode()
        for token, i in special.items():
            self.token_bytes[i] = token.encode()
        self.words = regex.compile(WORD_PATTERN)
        self.space_first = regex.compile(r"\s|$")
        self.cuts = regex.compile(r" (?=\S)")
        self.known: dict[str, bytes] = {}
        self.known_words: dict[str, bytes] = {}
        self._read_merges(spec["model"])

    def _read_merges(self, model: dict) -> None:
        """Prepare the encoding of single words."""
        vocabulary = model["vocab"]
        self.rank = dict.fromkeys(vocabulary.values(), -1)
        self.halves: dict[int, tuple[int, int]] = {}
        self.merged: dict[tuple[int, int], int] = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            halves, whole = (vocabulary[left], vocabulary[right]), vocabulary[left + right]
            self.merged[halves] = rank
            if whole not in self.halves:
                self.halves[whole], self.rank[whole] = halves, rank
        whole = [i for i in vocabulary.values() if i not in self.halves or self._apart(*self.halves[i], 2 * self.rank[i])]
        tokens = {self.token_bytes[i]: (len(self.token_bytes[i]), _Neighbours(self, i)) for i in whole}
        self.suffixes = _Suffixes(b"", tokens, {t[:k]: None for t in tokens for k in range(len(t) + 1)})

    def _apart(self, left: int, right: int, until: int) -> bool:
        """Whether no merge joins ``left`` and ``right`` before time ``until``.

        Goes back in time: undo the later of the two tokens' merges and look whether the tokens then
        next to the border would have merged earlier than that. A merge of rank r has time 2r, and
        2r + 1 on the right of the border, as equal pairs merge from the left.
        """
        while True:
            rank = self.merged.get((left, right))
            if rank is not None and 2 * rank < until:
                return False
            before, after = self.rank[left], self.rank[right]
            if before < 0 and after < 0:
                return True
            if after >= before:
                until, right = 2 * after + 1, self.halves[right][0]
            else:
                until, left = 2 * before, self.halves[left][1]

    def _word_ids(self, word: bytes) -> list[int]:
        """Ids of one word."""
        last, start_of, suffixes = [-1], [0], self.suffixes
        for end, byte in enumerate(word, 1):
            suffixes = suffixes[byte]
            for length, neighbours in suffixes.found:
                if neighbours[last[end - length]]:
                    last.append(neighbours.token)
                    start_of.append(end - length)
                    break
        ids, at = [], len(word)
        while at:
            ids.append(last[at])
            at = start_of[at]
        return ids[::-1]

    def _encode_piece(self, piece: str) -> bytes:
        """Ids of a run of text that begins where a word does, as little-endian 32-bit integers."""
        if piece in self.known_words:
            return self.known_words[piece]
        out = []
        for word in [piece] if piece[:1] == " " and piece[1:].isalpha() else self.words.findall(piece):
            ids = self.known_words.get(word)
            if ids is None:
                ids = array("I", self._word_ids(word.encode())).tobytes()
                if len(word) < 100:
                    self.known_words[word] = ids
            out.append(ids)
        return b"".join(out)

    def _forget(self) -> None:
        self.known.clear()
        self.known_words.clear()
        for _, neighbours in self.suffixes.tokens.values():
            neighbours.clear()

    def _encode_plain(self, text: str) -> bytes:
        # A space before a character other than white space always begins a word, so texts are cut
        # there and each distinct piece is encoded once.
        first, *pieces = text.split(" ")
        if len(self.known) > self.remembered:
            self._forget()
        known = self.known
        ids = list(map(known.get, pieces))
        if None in ids:
            if any(i is None and self.space_first.match(p) for i, p in zip(ids, pieces)):
                first, *pieces = self.cuts.split(text)
                ids = list(map(known.get, pieces))
            for k, piece in enumerate(pieces):
                if ids[k] is None:
                    ids[k] = known.get(piece) or self._encode_piece(" " + piece)
                    if len(piece) < 100:
                        known[piece] = ids[k]
        return self._encode_piece(first) + b"".join(ids)

    def encode(self, text: str) -> np.ndarray:
        """Ids of ``text``. The text of a special token becomes that token."""
        if self.special_pattern is None or not (found := list(self.special_pattern.finditer(text))):
            return np.frombuffer(self._encode_plain(text), "<u4")
        out, at = [], 0
        for match in found:
            out += [self._encode_plain(text[at : match.start()]), self.special[match.group().encode()]]
            at = match.end()
        return np.frombuffer(b"".join([*out, self._encode_plain(text[at:])]), "<u4")

    def decode(self, ids: list[int]) -> str:
        """Text of ``ids``; bytes that are no UTF-8 become the replacement character."""
        return b"".join(map(self.token_bytes.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def codec(path: str) -> BytePairCodec:
    """One codec for each Python worker and file."""
    return BytePairCodec(path)


def encode_column(text: Column, vocabulary: str) -> Column:
    """Token ids (array of int) of a text column; null and empty texts have none."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        parts = [codec(vocabulary).encode(t.as_py() or "") for t in texts]
        offsets = np.concatenate(([0], np.cumsum([len(p) for p in parts]))).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([*parts, np.zeros(0, "<u4")]).astype(np.int32)))

    return encode(text)


def decode_column(ids: Column, vocabulary: str) -> Column:
    """Text of a column of token ids; null gives the empty text, and null ids give nothing."""

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        ids = (x.values.drop_null().to_numpy().tolist() if x.is_valid else [] for x in lists)
        return pa.array([codec(vocabulary).decode(x) for x in ids], pa.string())

    return decode(ids)


def default_vocabulary() -> str:
    """The vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def encoded_documents(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    vocabulary = vocabulary or default_vocabulary()
    docs = read_raw(spark, root, "documents")
    ids = docs.select("doc_id", encode_column(F.col("text"), vocabulary).alias("ids"))
    both = ids.select("doc_id", "ids", decode_column(F.col("ids"), vocabulary).alias("decoded"))
    return both.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
