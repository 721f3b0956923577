"""Duplicate, passage and fingerprint operators against brute force on small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from civicspark.llm import exact_dedup
from civicspark.llm.exact_dedup import exact_duplicates
from civicspark.llm.ngram_join import near_duplicate_components
from civicspark.llm.sentence_spans import remove_repeated_spans
from civicspark.llm.weighted_fingerprint import likeness, weighted_fingerprints
from civicspark.operators.components import connected_components

SCHEMA = "doc_id bigint, text string, n bigint, fingerprint string"


def frame(spark, rows):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, 7, "x") for i, t in rows], SCHEMA)


def texts(seed=1):
    """Made-up texts: near copies of a few originals, texts that share a line, repeats and odd ones."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    line = " ".join(word() for _ in range(10))
    out = ["", None, " \t ", "one two", "One  TWO", "Éa b", "éa b", line, line + " x", "long " * 3000]
    for _ in range(6):
        base = [word() for _ in range(rng.choice([6, 40, 90]))]
        for edits in (0, 0, 1, 2, 3, 5):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = word()
            out.append(" ".join(copy))
    out += [line + "\n" + " ".join(word() for _ in range(rng.choice([1, 2, 4, 30]))) for _ in range(20)]
    return list(enumerate(out))


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


@pytest.mark.parametrize("seed", [1, 2])
def test_near_duplicates_match_all_pairs(spark, seed):
    rows = texts(seed)
    sets = {i: shingles(t) for i, t in rows}
    part = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0 and part[a] != part[b]:
                low, high = sorted((part[a], part[b]))
                part = {i: low if p == high else p for i, p in part.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_components(frame(spark, rows)).collect()}
    assert got == {i: (len(sets[i]), part[i]) for i in sets}


def test_exact_duplicates(spark):
    rows = texts()
    plain = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, t in rows}
    for r in exact_duplicates(frame(spark, rows)).collect():
        group = [i for i, t in plain.items() if t == plain[r.doc_id]]
        assert (r.keep_id, r.group_size, r.kept) == (min(group), len(group), r.doc_id == min(group))


def test_colliding_fingerprints_do_not_join_texts(spark, monkeypatch):
    marks = exact_dedup._marks
    monkeypatch.setattr(exact_dedup, "_marks", lambda text: marks(text).withField("fingerprint", F.lit(1).cast("bigint")))
    rows = [(1, "abc"), (2, "abd"), (3, "abd"), (4, "abc")]
    assert {r.doc_id: r.keep_id for r in exact_duplicates(frame(spark, rows)).collect()} == {1: 1, 2: 2, 3: 2, 4: 1}


def test_fingerprints_of_chunks_combine():
    data = np.random.default_rng(1).integers(0, 256, 150_000).astype(np.uint8)
    left, right = data[:50_000], data[50_000:100_000]
    whole = exact_dedup.chunk_fingerprint(data[:65_536])
    parts = exact_dedup.combine(exact_dedup.chunk_fingerprint(left), 50_000, exact_dedup.chunk_fingerprint(data[50_000:65_536]))
    assert whole == parts and exact_dedup.fingerprint(left) != exact_dedup.fingerprint(right)


def test_repeated_passages_go_and_the_rest_stays(spark):
    rng = random.Random(4)
    prose = lambda n: " ".join("".join(rng.choice("klmnop") for _ in range(6)) + ("." if k % 9 == 8 else "") for k in range(n))
    passage, own = prose(60), [prose(80) for _ in range(3)]
    rows = [(1, f"{own[0]} {passage} end"), (2, f"{own[1]} {passage}"), (3, own[2]), (4, None), (5, "")]
    got = {r.doc_id: r for r in remove_repeated_spans(frame(spark, rows)).collect()}
    assert [got[i].text for i in (1, 3, 4, 5)] == [rows[0][1], own[2], None, ""]
    assert got[2].removed_words >= 45 and own[1][:400] in got[2].text


def test_passages_inside_sentences_go_whole(spark):
    rng = random.Random(6)
    prose = lambda n, every: " ".join("".join(rng.choice("klmnop") for _ in range(6)) + ("," if k % every == every - 1 else "") for k in range(n))
    for every in (17, 1000):
        passage, own = prose(60, every), [prose(33, 1000) for _ in range(5)]
        rows = [(1, f"{own[0]} {passage} {own[1]}"), (2, f"{own[2]} {passage.upper()} {own[3]}"), (3, f"{own[4]} {passage}"), (4, "long " * 300)]
        got = {r.doc_id: r for r in remove_repeated_spans(frame(spark, rows)).collect()}
        assert [got[i].text for i in (1, 2, 3)] == [rows[0][1], f"{own[2]}  {own[3]}", f"{own[4]} "]
        assert [got[i].removed_words for i in (1, 2, 3, 4)] == [0, 60, 60, 280]


def test_collision_rate_is_generalised_jaccard(spark):
    rng = random.Random(2)
    rows = []
    for k in range(60):
        phrases = [("w%03d" % rng.randrange(999) + "s") for _ in range(40)]
        other = phrases[:25] + [("v%03d" % rng.randrange(999) + "s") for _ in range(15)]
        rows.append((k, " ".join(phrases), " ".join(other)))
    weigh = lambda t: Counter(zip(*(t.split()[k:] for k in range(5))))
    exact = []
    for _, a, b in rows:
        x, y = weigh(a), weigh(b)
        exact.append(sum(min(x.get(w, 0), y.get(w, 0)) for w in x) / sum(max(x.get(w, 0), y.get(w, 0)) for w in {*x, *y}))
    prints = weighted_fingerprints(spark.createDataFrame(rows, "id int, a string, b string"), "id", ["a", "b"])
    found = prints.agg(F.avg(likeness(F.col("a"), F.col("b")))).first()[0]
    assert abs(found - sum(exact) / len(exact)) < 0.04


def test_collision_rate_counts_how_often_terms_occur(spark):
    rng, rows, exact = random.Random(5), [], []
    for k in range(60):
        lines = [" ".join("%05d" % rng.randrange(99999) for _ in range(5)) for _ in range(12)]
        pair = [" ".join(line for line in lines for _ in range(rng.choice([0, 1, 1, 2, 7]))) for _ in "ab"]
        a, b = (Counter(tuple(t.split()[i : i + 5]) for i in range(len(t.split()) - 4)) for t in pair)
        exact.append(sum((a & b).values()) / sum((a | b).values()))
        rows.append((k, *pair))
    prints = weighted_fingerprints(spark.createDataFrame(rows, "id int, a string, b string"), "id", ["a", "b"])
    found = dict(prints.select("id", likeness(F.col("a"), F.col("b"))).collect())
    errors = np.array([found[k] - e for k, e in enumerate(exact)])
    assert abs(errors.mean()) < 0.03 and np.sqrt((errors**2).mean()) < 0.09


def test_near_copies_of_any_text_have_like_fingerprints(spark):
    rng, rows = random.Random(8), []
    for k, (letters, joint) in enumerate([("klmnop", " "), ("klmnop#", "# "), ("天地玄黄宇宙洪荒日月", "")] * 8):
        words = ["".join(rng.choice(letters) for _ in range(6)) for _ in range(150)]
        other = [*words[:75], letters[:3], *words[76:]]
        rows.append((k, joint.join(words), joint.join(other)))
    prints = weighted_fingerprints(spark.createDataFrame(rows, "id int, a string, b string"), "id", ["a", "b"])
    assert prints.agg(F.min(likeness(F.col("a"), F.col("b")))).first()[0] > 0.75


def test_components_of_chains_and_stars(spark):
    edges = [(k, k + 1) for k in range(1, 30)] + [(100, k) for k in range(101, 140)] + [(5, 5)]
    got = dict(connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect())
    assert got == {k: 1 for k in range(1, 31)} | {k: 100 for k in range(100, 140)}


def test_empty_tables(spark):
    none = frame(spark, [])
    for result in (exact_duplicates(none), near_duplicate_components(none), remove_repeated_spans(none), weighted_fingerprints(none, "doc_id", ["text"])):
        assert result.count() == 0
