"""Repaired conversations against a plain recursion over all edits. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from functools import lru_cache

import pytest

from civicspark.llm.conversation_repair import repair_reports, repaired_turns

TURNS = "conv_id bigint, turn bigint, role string, text string, edit string"
FOLLOWING = {"": "su", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def faults(rows):
    seen, found = set(), []
    for _, role, text in rows:
        letters = (text or "").strip(" \t\n\v\f\r")
        key = role or "", text or ""
        found.append("blank" if not letters else "duplicate" if key in seen else "truncated" if letters[-1] not in ".!?" else "")
        seen.add(key)
    return found


def cheapest(rows):
    """(cost, audit, repaired turns) of the cheapest edits, by trying them all."""
    found = faults(rows)

    @lru_cache(None)
    def best(at, said, inserted):
        ways = []
        if at == len(rows):
            ways += [(0, "", ())] if said in ("", "a") else []
        else:
            _, role, text = rows[at]
            cost, audit, rest = best(at + 1, said, 0)
            ways.append((cost + 2, "D" + audit, rest))
            for to in FOLLOWING[said] if found[at] in ("", "truncated") else "":
                keep = (role or "")[:1] == to
                if keep or to != "s":
                    cost, audit, rest = best(at + 1, to, 0)
                    cost += (not keep) + 5 * (found[at] == "truncated")
                    ways.append((cost, "RK"[keep] + audit, ((role if keep else NAMES[to], text), *rest)))
        for to in FOLLOWING[said] if inserted < 2 else "":
            if to != "s":
                cost, audit, rest = best(at, to, inserted + 1)
                ways.append((cost + 5, "I" + audit, ((NAMES[to], ""), *rest)))
        return min(ways, default=(10**6, "", ()))

    return best(0, "", 0)


def conversations(count, turns):
    rng = random.Random(11)
    roles, texts = ["user", "assistant", "assistant", "user", "system", "tool", None], ["Yes.", "No!", "Why?", "Go on", " ", None, "A. \n"]
    for conv in range(count):
        for turn in range(rng.randint(1, turns)):
            number = None if rng.random() < 0.05 else turn + rng.randint(0, 1)
            text = rng.choice(texts) if rng.random() < 0.3 else f"Text {rng.randint(0, 99)}."
            yield conv, number, rng.choice(roles), text, "other"


def ordered(rows):
    by_conversation = {}
    for conv, *turn, _ in rows:
        by_conversation.setdefault(conv, []).append(tuple(turn))
    order = lambda t: (t[0] is not None, t[0] or 0, t[1] or "", t[2] or "")
    return {conv: sorted(turns, key=order) for conv, turns in by_conversation.items()}


@pytest.mark.parametrize("batch", [10_000, 3])
def test_repairs_equal_those_of_a_plain_search(spark, batch):
    rows = [*conversations(250, 9), *((1000, t, "user" if t % 3 else "assistant", f"Turn {t}.", "") for t in range(300))]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        turns = spark.createDataFrame(rows, TURNS)
        reports = {r.conv_id: r for r in repair_reports(turns).collect()}
        repaired = {}
        for r in sorted(repaired_turns(turns).collect(), key=lambda r: (r.conv_id, r.step)):
            repaired.setdefault(r.conv_id, []).append(r)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    expected = ordered(rows)
    assert reports.keys() == repaired.keys() == expected.keys()
    for conv, own in expected.items():
        cost, audit, kept = cheapest(tuple(own))
        kept = [(role, text or "") for role, text in kept]
        report, edits = reports[conv], repaired[conv]
        assert (report.cost, report.audit) == (cost, audit)
        assert [e.step for e in edits] == list(range(len(audit)))
        assert "".join(e.edit for e in edits) == audit
        assert [(e.role, e.text) for e in edits if e.edit != "D"] == kept
        assert report.repaired_sha256 == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in kept).encode()).hexdigest()
        found = faults(own)
        assert [report.blank, report.duplicate, report.truncated] == [found.count(f) for f in ("blank", "duplicate", "truncated")]
        initials = [(role or "")[:1] for _, role, _ in own]
        assert report.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        numbers = [n for n, *_ in own if n is not None]
        assert report.gaps == (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0)


def test_tables_without_turns_or_ids(spark):
    assert repair_reports(spark.createDataFrame([], TURNS)).count() == 0
    assert repaired_turns(spark.createDataFrame([], TURNS)).count() == 0
    rows = [(None, 0, "user", "Hello.", ""), (None, 1, "assistant", "Hello to you.", "")]
    assert [(r.conv_id, r.audit) for r in repair_reports(spark.createDataFrame(rows, TURNS)).collect()] == [(None, "KK")]
