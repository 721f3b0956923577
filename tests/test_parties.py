"""Sanctioned parties and their periods against plain searches over small made-up records."""

from __future__ import annotations

import datetime as dt
import json
import random
import re
from collections import defaultdict
from itertools import combinations

import pytest

from civicspark.plans import parties
from civicspark.sources.raw import read_raw

RECORDS = "registry string, file_name string, pos bigint, record string"


def groups(rows, linked):
    """Lists of rows connected by ``linked``, found by comparing all pairs."""
    group = {k: {k} for k in range(len(rows))}
    for a, b in combinations(range(len(rows)), 2):
        if linked(rows[a], rows[b]) and group[a] is not group[b]:
            group[a] |= group[b]
            for k in group[b]:
                group[k] = group[a]
    return {frozenset((rows[k][0], rows[k][1]) for k in g) for g in group.values()}


def linked(a, b):
    digits = [re.sub("[^0-9]", "", r[3] or "") for r in (a, b)]
    if digits[0] == digits[1] and len(digits[0]) in (11, 14):
        return True
    names = [r[2] and " ".join(r[2].lower().replace("é", "e").replace("ã", "a").split()) for r in (a, b)]
    masked = [re.fullmatch(r"\*\*\*(\d{6})\*\*", re.sub(r"[.\-\s]", "", r[3] or "")) for r in (a, b)]
    middle = [m[1] if m else d[3:9] if len(d) == 11 else None for m, d in zip(masked, digits)]
    return bool(names[0]) and names[0] == names[1] and any(masked) and middle[0] is not None and middle[0] == middle[1]


def test_parties_equal_a_search_over_all_pairs(spark):
    # Made-up people, companies and tax ids.
    rng = random.Random(8)
    names = ["José Leão", " JOSE  leao ", "Ana Lima", "ana lima", None, ""]
    ids = ["123.456.789-01", "99945678901", "999.456.789-02", "***.456.789-**", "*** 456789 **", "***.111.222-**", "12.345.678/0001-99", "12345678000199", "456789", "", None]
    rows = [("CEIS" if k % 2 else "CEAF", k, rng.choice(names), rng.choice(ids)) for k in range(150)]
    fields = {"CEIS": ("sancionado", "cpfCnpjSancionado"), "CEAF": ("nome", "cpf")}
    records = [(r, "f", k, json.dumps(dict(zip(fields[r], (name, tax))))) for r, k, name, tax in rows]
    got = defaultdict(set)
    for r in parties.with_parties(parties.sanctioned_records(spark.createDataFrame(records, RECORDS))).collect():
        got[r.party_id].add((r.registry, r.pos, r.party_records, r.sanction_id))
    assert {frozenset((a, b) for a, b, *_ in g) for g in got.values()} == groups(rows, linked)
    for party, members in got.items():
        assert party == min(members)[3] and {m[2] for m in members} == {len(members)}


def test_periods_have_free_days_between_them(spark):
    rng, day = random.Random(2), dt.date(2020, 1, 1)
    rows = [("forever", "CEIS", day, None), ("forever", "CNEP", dt.date(2030, 1, 1), dt.date(9999, 12, 31)), ("late", "CEIS", day, dt.date(9999, 12, 31))]
    rows += [("wrong", "CEIS", day, day - dt.timedelta(1)), ("wrong", "CEIS", None, day)]
    for k in range(300):
        start = day + dt.timedelta(rng.randrange(900))
        rows.append((f"p{k % 9}", rng.choice(["CEIS", "CEAF"]), start, start + dt.timedelta(rng.randrange(-2, 25))))
    want = []
    for party in sorted({r[0] for r in rows} - {"forever", "wrong", "late"}):
        own = [r for r in rows if r[0] == party and r[3] >= r[2]]
        barred = {a + dt.timedelta(n) for _, _, a, b in own for n in range((b - a).days + 1)}
        for start in sorted(d for d in barred if d - dt.timedelta(1) not in barred):
            end = next(e for e in (start + dt.timedelta(n) for n in range(9999)) if e + dt.timedelta(1) not in barred)
            inside = [r for r in own if start <= r[2] <= end]
            want.append((party, start, end, len(inside), sorted({r[1] for r in inside})))
    want += [("forever", day, None, 2, ["CEIS", "CNEP"]), ("late", day, dt.date(9999, 12, 31), 1, ["CEIS"])]
    table = spark.createDataFrame(rows, "party_id string, registry string, start date, end date")
    assert sorted(map(tuple, parties.barred_periods(table).collect()), key=lambda r: r[:2]) == sorted(want, key=lambda r: r[:2])


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_every_record_has_one_party(spark, request, which):
    root = request.getfixturevalue(which)
    records = read_raw(spark, root, "sanction_records")
    rows = parties.resolve_sanctioned_parties(spark, root).collect()
    assert len(rows) == records.count()
    members = defaultdict(list)
    for r in rows:
        members[r.party_id].append(r.party_records)
    assert all(set(n) == {len(n)} for n in members.values())
    assert parties.debarment_periods(spark, root).where("period_end < period_start").count() == 0
