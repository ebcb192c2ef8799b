"""Repaired conversations against a search of every edit."""

import hashlib
import itertools
import random
import re

from tributary.llm.conversations import cheapest_edits, repair_report, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, place string, fault string"
EDITS = {"D": 4, "K": 0, "user": 3, "assistant": 3}
SPACE = " \t\n\r\x0b\f"


def faults(turns):
    seen, out = set(), []
    for role, text in turns:
        bare = text.strip(SPACE)
        out.append("blank" if not bare else "duplicate" if (role, text) in seen else "" if bare[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return out


def slow(turns):
    """The best of all repairs with at most two insertions in a gap: cost, letters and result."""
    added = [[("user", "")] * n + [("assistant", "")] * m for n in (0, 1) for m in (0, 1)] + [[("assistant", ""), ("user", "")]]
    found = []
    for edits in itertools.product(EDITS, repeat=len(turns)):
        if any(e != "D" and f in ("blank", "duplicate") for e, f in zip(edits, faults(turns), strict=True)):
            continue
        cost = sum(EDITS[e] + 3 * (e != "D" and f == "truncated") for e, f in zip(edits, faults(turns), strict=True))
        for gaps in itertools.product(added, repeat=len(turns) + 1):
            rows, audit = list(gaps[0]), "I" * len(gaps[0])
            for (role, text), edit, gap in zip(turns, edits, gaps[1:], strict=True):
                rows += [(role if edit == "K" else edit, text)] * (edit != "D")
                rows += gap
                audit += (edit if edit in "DK" else "R") + "I" * len(gap)
            if re.fullmatch("(s?(ua)+)?", "".join(role[:1] or "-" for role, _ in rows)):
                found.append((cost + 3 * sum(map(len, gaps)), audit, rows))
    return min(found)


def random_turns(chance, n):
    return [(chance.choice(["user", "assistant", "system", "user", "assistant", " ", "", "unknown"]),
             chance.choice(["Yes.", "No!", "cut", " ", "", "Well?\n", "other."])) for _ in range(n)]


def test_same_as_a_search_of_every_edit(spark):
    chance = random.Random(4)  # turns made up for the test
    found = {i: random_turns(chance, i % 4) for i in range(80)}
    rows = [(i, k if k else None, role, text, "x", "y") for i, turns in found.items() for k, (role, text) in enumerate(turns)]
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    ids = spark.createDataFrame([(i,) for i in found], "conv_id long")
    texts = {}
    for r in repaired_turns(table).orderBy("conv_id", "turn").collect():
        texts.setdefault(r.conv_id, []).append((r.role, r.text))
    reports = {r.conv_id: r for r in repair_report(table, ids).collect()}
    assert reports.keys() == found.keys()
    for i, turns in found.items():
        cost, audit, wanted = slow(turns)
        r, named = reports[i], faults(turns)
        assert (r.cost, r.audit, texts.get(i, [])) == (cost, audit, wanted), turns
        assert r.repaired_sha256 == hashlib.sha256("\n".join(f"{a}:{b}" for a, b in wanted).encode()).hexdigest()
        assert (r.blank, r.duplicate, r.truncated) == tuple(named.count(f) for f in ("blank", "duplicate", "truncated"))
        pairs = [a[0][:1] + b[0][:1] for a, b in zip(turns, turns[1:], strict=False)]
        assert r.illegal == sum(p not in ("su", "ua", "au") for p in pairs)


def test_gaps_nulls_repeats_and_missing_conversations(spark):
    rows = [(1, 5, "user", "Hi."), (1, 9, "assistant", "Yes."), (1, 9, "assistant", "Yes."), (1, None, None, None),
            (2, None, "user", "Hi."), (None, 3, "user", "Hi.")]
    table = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)
    ids = spark.createDataFrame([(1,), (2,), (3,), (3,), (None,)], "conv_id long")
    got = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.illegal, r.cost, r.audit) for r in repair_report(table, ids).collect()}
    assert got == {1: (3, 1, 1, 2, 8, "DKKD"), 2: (0, 0, 0, 0, 3, "KI"), 3: (0, 0, 0, 0, 0, ""), None: (0, 0, 0, 0, 3, "KI")}
    assert repaired_turns(table.limit(0)).collect() == [] == repair_report(table, ids.limit(0)).collect()


def test_long_conversation():
    turns = [("u", ""), ("a", "")] * 3000
    assert cheapest_edits([("s", ""), *turns, ("u", "")]) == (3, "K" * 6002 + "I")
