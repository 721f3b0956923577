"""Personal data replaced by surrogates of the same type and format, the same for every mention.

Each kind of identifier is rewritten by a keyed permutation: characters keep their class (digit, lower
or upper case letter), so length, punctuation and script stay, and two different originals of one
format never share a surrogate. Every surrogate is checked against the originals of its text; one that
equals another original there is permuted again. The same key gives the same surrogate in every
document, so mentions of one person stay together.

Names are found after a title, and then wherever a first or last name of theirs stands in the text, unless
it is meant as an ordinary word there ("Will it rain?"). A person who is nowhere named with a title is not
found. Each word is rewritten by a keyed one-to-one mapping of its own, vowels to vowels and consonants to
consonants of the same script. Different people thus stay different in all documents, and one person
stays the same. The last letter stays, as it often tells the gender.
"""

from __future__ import annotations

import hashlib
import hmac
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicspark.sources.raw import read_raw

ENTITIES = {
    "email": re.compile(r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9.-]{1,253}\.[A-Za-z]{2,24}"),
    "card": re.compile(r"(?<![\w.+-])\d{4}(?:[ -]?\d{4}){3}(?!\w)"),
    "ip": re.compile(r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\w]|\.\d)"),
    "phone": re.compile(r"(?<![\w.])(?:\+\d{1,3}[ -]?)?\(\d{2,4}\)[ -]?\d{3,4}[ -]?\d{3,4}(?!\w)|(?<![\w.])\+\d{1,3}(?:[ -]?\d{2,4}){2,4}(?!\w)"),
}
# Phone numbers as written within a country, with the separators that tell them from other numbers.
NATIONAL_PHONE = re.compile(
    r"(?<![\w.+-])(?<!\d )(?:"
    r"(?:1[ .-])?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"  # 555-123-4567
    r"|0\d(?:[ .-]?\d{2}){4}"  # 01 23 45 67 89
    r"|(?=0(?:[ /-]?\d){7,13}(?!\w))0\d{1,4}[ /-]?\d{3,8}(?:[ -]\d{2,5}){0,3}"  # 030 1234567
    r"|(?:\(\d{2}\)|\d{2}) ?9?\d{4}-\d{4}"  # 11 91234-5678
    r"|(?:8[ -]?)?(?:\(\d{3}\)|\d{3})[ -]?\d{3}[ -]\d{2}[ -]\d{2}"  # 8 (495) 123-45-67
    r"|[6-9]\d{2}(?:[ -]\d{3}[ -]\d{3}|(?:[ -]\d{2}){3})"  # 612 345 678
    r")(?!\w|[ -]\d)"
)
LONG_CARD = re.compile(r"(?<![\w.+-])(?:\d{13,19}|\d{4}([ -])\d{6}\1\d{4,5}|\d{4}(?:[ -]\d{4}){3}[ -]\d{1,3})(?!\w)")
IBAN = re.compile(r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)")
IDENTITY = re.compile(
    r"(?<![\w.+-])(?:"
    r"\d{3}-\d{2}-\d{4}"  # United States
    r"|\d{3}\.\d{3}\.\d{3}-\d{2}"  # Brazil
    r"|\d{3}-\d{3}-\d{3} \d{2}"  # Russia
    r"|(?:\d{8}|[XYZ]\d{7})-?[A-HJ-NP-TV-Z]"  # Spain
    r"|[12] ?\d{2} ?(?:0[1-9]|1[0-2]) ?\d[\dAB] ?\d{3} ?\d{3} ?\d{2}"  # France
    r"|[A-CEGHJ-PR-TW-Z][A-CEGHJ-NPR-TW-Z] ?\d{2} ?\d{2} ?\d{2} ?[A-D]"  # United Kingdom
    r")(?!\w)"
)
TITLES = (
    "Mr Mister Mrs Ms Miss Mx Dr Doctor Prof Professor Herr Herrn Frau Professorin Monsieur Madame Mme Mlle Docteur "
    "Señor Sr Señora Sra Señorita Srta Don Doña Dra Doctora Profesor Profesora Senhor Senhora Господин Госпожа Доктор Профессор"
).split()
_TITLE = rf"(?:{'|'.join(TITLES)})\b"
_NAME = r"(?:[A-ZÀ-ÞА-Я]\. ?)*[^\W\d_a-z][^\W\d_]*(?:['’-][^\W\d_a-zß-ÿа-я][^\W\d_]+)*"
_PARTICLES = r"(?:(?:von|van|der|den|zu|de|del|della|di|da|dos|la|le) )*"
TITLED_NAME = re.compile(rf"\b(?:{_TITLE}\.? +)+(?!{_TITLE})({_PARTICLES}{_NAME}(?: {_PARTICLES}(?!{_TITLE}){_NAME})?)")
LETTERS = re.compile(r"[^\W\d_]+")
# Names that are also written with a capital for other reasons, wherever they stand: months and days.
CALENDAR = frozenset("April August Domingo Freitag Friday Juin June Mai March Mars May Monday Montag Sonntag Sunday".split())
# Names that are also common first words of sentences.
OPENERS = frozenset("Bill Grant Long Major Mark Rich Will Young Wenn Kurz Lang Sage Grande".split())
ARTICLE = re.compile(r"\b(?:the|an?|der|die|das|dem|den|des|eine?[mnrs]?|el|los|las|une?|les|os|as|uma?) +$", re.I)
SENTENCE_START = re.compile(r"(?:^|[.!?:…\n][\"'”»)]*)[\s\"'“«¿¡(-]*$")
# Nine digits in threes are also how large numbers are written.
GROUPED_NUMBER = re.compile(r"\d{3} \d{3} \d{3}")
PHONE_WORD = re.compile(r"(?:phone|call|mobile?|cell|fax|text|ring|dial|tel[eé]?f?o?n?o?|m[oó]vil|ll[aá]m\w*|celular|ligue|anruf\w*|handy|тел\w*)\W{1,4}(?:\w+\W+)?$", re.I)
CLASSES = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
CLASS_OF = {c: own for own in CLASSES for c in own}
_LETTERS = ("aeiouy", "bcdfghjklmnpqrstvwxz", "áàâãäåæéèêëíìîïóòôõöøúùûüýÿ", "çñšžčćđłńśźżřťďňğş", "аеёиоуыэюя", "бвгджзйклмнпрстфхцчшщ", "αεηιουω", "βγδζθκλμνξπρστφχψ")
_RANGES = ((0x4E00, 0x9FFF), (0xAC00, 0xD7A3), (0x3042, 0x3093), (0x30A2, 0x30F3), (0x0627, 0x064A), (0x05D0, 0x05EA), (0x0905, 0x0939))
NAME_CLASSES = (*_LETTERS, *(c.upper() for c in _LETTERS if "ÿ" not in c), "ÁÀÂÃÄÅÆÉÈÊËÍÌÎÏÓÒÔÕÖØÚÙÛÜÝŸ", *("".join(map(chr, range(a, b + 1))) for a, b in _RANGES))
NAME_CLASS_OF = {c: own for own in NAME_CLASSES for c in own}
PASSES = 4
TRIES = 600


def _draw(key: bytes, *parts: object) -> int:
    message = "\x1f".join(map(str, parts)).encode("utf-8")
    return int.from_bytes(hmac.new(key, message, hashlib.sha256).digest()[:8], "big")


def permute(value: str, key: bytes, kind: str, class_of: dict[str, str] = CLASS_OF, back: bool = False) -> str:
    """A keyed one-to-one rewriting of ``value`` that keeps the class of every character; ``back`` undoes it.

    Each pass shifts one half of the characters by amounts that depend on the other half, so it can be
    undone, and different values of one format stay different.
    """
    places = [k for k, c in enumerate(value) if c in class_of]
    halves, out = (places[::2], places[1::2]), list(value)
    if len(places) == 1:
        halves = (places, [])
    for turn in reversed(range(PASSES)) if back else range(PASSES):
        moved, fixed = halves[turn % 2], "".join(out[k] for k in halves[1 - turn % 2])
        shift = _draw(key, kind, len(value), turn, fixed)
        for k in moved:
            own = class_of[out[k]]
            shift, step = divmod(shift, len(own))
            out[k] = own[(own.index(out[k]) + (-step if back else step)) % len(own)]
            shift = shift or _draw(key, kind, turn, k, fixed)
    return "".join(out)


def _parts_of(kind: str, value: str) -> tuple[str, str, str]:
    """What stays, what is rewritten, what stays: a phone's country code, an address's domain ending."""
    if kind == "email":
        end = value.rindex(".")
        return "", value[:end], value[end:]
    if kind == "account":
        return value[:2], value[2:], ""
    if kind == "phone" and value.startswith("+"):
        start = re.match(r"\+\d{1,3}", value).end() if not value[1:].isdigit() else 2
        return value[:start], value[start:], ""
    return "", value, ""


def _surrogate(kind: str, value: str, key: bytes) -> str:
    if kind == "ip":  # every byte stays one: the address is a 32-bit number, rewritten half by half
        number = int.from_bytes(bytes(map(int, value.split("."))), "big")
        left, right = number >> 16, number & 0xFFFF
        for turn in range(PASSES):
            left, right = right, left ^ (_draw(key, kind, turn, right) & 0xFFFF)
        return ".".join(map(str, (left << 16 | right).to_bytes(4, "big")))
    before, inner, after = _parts_of(kind, value)
    return before + permute(inner, key, kind) + after


def name_surrogate(name: str, key: bytes) -> str:
    """Another name for each word of ``name``: never the word itself, and never that of another word."""

    def word(m: re.Match) -> str:
        own = m.group()
        if own.islower():  # von, de la
            return own
        stem, last = (own[:-1], own[-1]) if any(c in NAME_CLASS_OF for c in own[:-1]) else (own, "")
        kind = f"name {last}"
        # Between a rewriting and its undoing every letter moves on by one, so no word can come back.
        moved = permute(stem, key, kind, NAME_CLASS_OF)
        moved = "".join(c if (k := NAME_CLASS_OF.get(c)) is None else k[(k.index(c) + 1) % len(k)] for c in moved)
        if not any(c in NAME_CLASS_OF for c in own):  # a script without listed letters
            return "X" + "".join(chr(97 + _draw(key, "name", own, k) % 26) for k in range(16))
        return permute(moved, key, kind, NAME_CLASS_OF, back=True) + last

    return LETTERS.sub(word, name)


def names(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of names after a title, and of every other mention of one of their words.

    A word that is also an ordinary one needs more than its capital: see :func:`_ordinary`.
    """
    spans = [m.span(1) for m in TITLED_NAME.finditer(text)]
    known = {w for a, b in spans for w in LETTERS.findall(text[a:b]) if len(w) > 1 and not w.islower()}
    if known:
        mentions = [m for m in LETTERS.finditer(text) if m.group() in known]
        lower = {w for w in known if w.lower() != w and re.search(rf"\b{w.lower()}\b", text)}
        starts, ends = {m.start() for m in mentions}, {m.end() for m in mentions}
        for m in mentions:
            beside_name = m.end() + 1 in starts and text[m.end()] in " -" or m.start() - 1 in ends and text[m.start() - 1] in " -"
            if beside_name or not _ordinary(m, lower):
                spans.append(m.span())
    return [(a, b, "name") for a, b in spans]


def _ordinary(m: re.Match, lower: set[str]) -> bool:
    """Whether a lone word that is part of a known name is rather meant as a word of the language.

    So it is for months and days, and for words that the text also writes in lower case (``lower``) or that
    often open sentences, where they open one or follow an article.
    """
    word, before = m.group(), m.string[max(0, m.start() - 12) : m.start()]
    possessive = m.string.startswith(("'s ", "’s "), m.end())
    if possessive or word not in CALENDAR | OPENERS | lower:
        return False
    return word in CALENDAR or bool(ARTICLE.search(before) or SENTENCE_START.search(before))


def _large_number(m: re.Match) -> bool:
    """Whether nine digits in threes count something: a word in lower case follows, and no word for phones precedes."""
    counts = GROUPED_NUMBER.fullmatch(m.group()) and re.match(r" [^\W\d_A-Z]", m.string[m.end() : m.end() + 2])
    return bool(counts) and not PHONE_WORD.search(m.string[max(0, m.start() - 30) : m.start()])


def card_checksum(value: str) -> bool:
    digits = [int(c) for c in reversed(value) if c.isdigit()]
    return sum(digits[::2] + [d * 2 - 9 * (d > 4) for d in digits[1::2]]) % 10 == 0


def _account_end(value: str) -> int:
    """Length of the longest beginning of ``value``, cut at spaces, with a valid account checksum; else 0."""
    while value:
        plain = value.replace(" ", "")
        if len(plain) >= 15 and int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1:
            return len(value)
        value = value.rpartition(" ")[0]
    return 0


def identifiers(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of everything but names, possibly overlapping."""
    spans = [(m.start(), m.end(), kind) for kind, pattern in ENTITIES.items() for m in pattern.finditer(text)]
    spans += [(m.start(), m.start() + _account_end(m.group()), "account") for m in IBAN.finditer(text)]
    spans += [(*m.span(), "card") for m in LONG_CARD.finditer(text) if card_checksum(m.group())]
    spans += [(*m.span(), kind) for kind, pattern in (("identity", IDENTITY), ("phone", NATIONAL_PHONE)) for m in pattern.finditer(text) if not _large_number(m)]
    return [s for s in spans if s[0] < s[1]]


def replace_entities(text: str, key: bytes) -> tuple[str, list[tuple[str, int, int, str]]]:
    """The text with surrogates, and (kind, start, end, surrogate) of each entity in the original."""
    spans = identifiers(text) + names(text)
    originals = {text[a:b] for a, b, _ in spans}
    given: dict[tuple[str, str], str] = {}
    used: set[str] = set()
    parts, found, at = [], [], 0
    for start, end, kind in sorted(spans, key=lambda s: (s[0], -s[1])):
        if start < at:
            continue
        value = text[start:end]
        new = given.get((kind, value))
        if new is None:
            new = name_surrogate(value, key) if kind == "name" else _surrogate(kind, value, key)
            for _ in range(TRIES if kind != "name" else 0):
                if new not in originals and new not in used:
                    break
                new = _surrogate(kind, new, key)
            given[kind, value] = new
            used.add(new)
        parts += [text[at:start], new]
        found.append((kind, start, end, new))
        at = end
    return "".join([*parts, text[at:]]), found


def with_surrogates(text: Column, key: str) -> Column:
    """struct(text, entities) of a text column; entities are (kind, start, end, surrogate)."""
    entity = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("surrogate", pa.string())])

    @F.arrow_udf("struct<text: string, entities: array<struct<kind: string, start: bigint, end: bigint, surrogate: string>>>")
    def column(texts: pa.Array) -> pa.Array:
        new, entities = [], []
        for t in texts.to_pylist():
            out, found = replace_entities(t or "", key.encode("utf-8"))
            new.append(None if t is None else out)
            entities.append([dict(zip(("kind", "start", "end", "surrogate"), e)) for e in found])
        return pa.StructArray.from_arrays([pa.array(new, pa.string()), pa.array(entities, pa.list_(entity))], ["text", "entities"])

    return column(text)


def pseudonymize(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``docs`` with surrogates in its text, and a column ``entities`` saying what was replaced.

    Null texts stay null and have no entities. Repeated rows get equal results. An existing column
    ``entities`` is replaced. Whoever holds ``key`` can link surrogates to guessed originals.
    """
    both = docs.withColumn("entities", with_surrogates(F.col(text_col), key))
    return both.withColumn(text_col, F.col("entities.text")).withColumn("entities", F.col("entities.entities"))


def pseudonymized_documents(spark: SparkSession, root: str, key: str = "example") -> DataFrame:
    """The documents under ``root`` with surrogates for personal data. Pass a secret ``key`` of your own."""
    return pseudonymize(read_raw(spark, root, "documents").select("doc_id", "text"), key)
