"""Collocations against plain counting of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from civicspark.llm import collocations as steps
from civicspark.llm.collocations import collocations

SCHEMA = "lang string, text string, score int"


def counted(rows, least, top):
    phrases, total = {}, Counter()
    for lang, text, _ in rows:
        own = phrases.setdefault(lang or "und", Counter())
        lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            own.update(tuple(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1))
    out = []
    for lang, own in phrases.items():
        longer, found = [p for p in own if len(p) == 3 and own[p] >= least], []
        for p, a in own.items():
            covered = len(p) == 2 and any(100 * own[q] >= 50 * a for q in longer if p in (q[:2], q[1:]))
            if len(p) > 1 and a >= least and not covered:
                score, _, l, r = min((10**6 * a * a // (own[p[:k]] * own[p[k:]]), k, own[p[:k]], own[p[k:]]) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, p, l, r) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, p.decode(), -a, l, r, total[lang], -score))
    return sorted(out)


def test_phrases_equal_those_of_plain_counting(spark):
    rng = random.Random(3)
    words = ["new", "York", "NEW", "york", "a", "a", "b", "é", "É", "x y", "to", "be", "or", "not"]
    marks = [" ", " ", " ", " ", "  ", "\t", ", ", ". ", "\n", "!"]
    texts = ["".join(rng.choice(words) + rng.choice(marks) for _ in range(rng.randint(0, 40))) for _ in range(400)]
    rows = [(rng.choice(["en", "en", "fr", None]), t, 0) for t in [*texts, *["to be or not to be"] * 30, None, "", " . ", "word " * 5000]]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(7)
    for top in (2000, 5):
        got = sorted(tuple(r) for r in collocations(docs, top=top).collect())
        assert got == counted(rows, 10, top) and got


def test_empty_table_has_no_phrases(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_only_frequent_phrases_are_looked_up_again(spark):
    # Nine times in one shard is more than its share of the least count, but too rare in all.
    rows = [("en", f"rare{i} words{i}", 0) for i in range(300) for _ in range(9)] + [("en", "new york", 0)] * 10
    docs = spark.createDataFrame(rows, SCHEMA).coalesce(1)
    frequent = steps._frequent_phrases(docs, 10, 3, 2)
    assert sorted(r["count"] for r in frequent.collect()) == [10, 10, 10, 2 * len(rows)]
    assert int(np.unpackbits(steps._phrase_filter(frequent)).sum()) == 4


def test_jobs_do_not_grow_with_the_partitions(spark):
    docs = spark.createDataFrame([("en", f"new york {i}", 0) for i in range(400)], SCHEMA)
    settings = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    jobs = []
    try:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        for partitions in (3, 30):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            spark.sparkContext.setJobGroup(f"collocations-{partitions}", "")
            assert [r.phrase for r in collocations(docs).collect()] == ["new york"]
            jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"collocations-{partitions}")))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        for k, v in settings.items():
            spark.conf.set(k, v)
    assert jobs[0] == jobs[1]
