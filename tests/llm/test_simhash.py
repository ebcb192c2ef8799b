"""Fingerprints and groups against a comparison of all pairs."""

import random
import re

import xxhash

from tests.llm.rows import documents
from tributary.llm.simhash import linked_fingerprints, near_duplicates
from tributary.streaming.checkpoints import staged


def slow_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(rows):
    prints = [(i, slow_fingerprint(t)) for i, t in rows]
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if (prints[a][1] ^ prints[b][1]).bit_count() <= 2 and group[a] != group[b]:
                group = [group[b] if g == group[a] else g for g in group]
    return sorted((i, f, min(x for (x, _), h in zip(rows, group, strict=True) if h == g))
                  for (i, f), g in zip(prints, group, strict=True))


def test_matches_all_pairs(spark):
    rng = random.Random(1)
    words = ["Übung", "the", "A", "x y", "zeta", "É", "of", "42"]
    base = [rng.choice(words) + str(rng.randrange(50)) for _ in range(400)]
    texts = [None, "", " \n\t", "one", "one two", "ONE Two", "one two three", "é\vb\fc d"]
    for k in range(25):
        copy = list(base)
        for _ in range(k % 5):
            copy[rng.randrange(400)] = "edited"
        texts.append(" ".join(copy))
    texts += [" ".join(rng.choices(words, k=rng.randrange(3, 12))) for _ in range(60)]
    rows = [(100 - i, t) for i, t in enumerate(texts)] + [(100, None), (55, texts[45])]
    got = near_duplicates(documents(spark, rows, extra=True)).collect()
    assert sorted((r.doc_id, r.fingerprint % (1 << 64), r.component_id) for r in got) == slow_groups(rows)


def test_empty_table_and_missing_id(spark):
    assert near_duplicates(documents(spark, [])).count() == 0
    rows = near_duplicates(documents(spark, [(None, "a b c d"), (3, "a b c d")])).collect()
    assert {(r.doc_id, r.component_id) for r in rows} == {(None, 3), (3, 3)}


def test_groups_are_not_broadcast(spark):
    rows = documents(spark, [(1, "a b c d"), (2, "a b c d"), (3, "e f g h")])
    plan = near_duplicates(rows)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_postings_are_not_broadcast(spark):
    prints = staged(spark.createDataFrame([(0,), (3,), (7,), (-1,)], "fingerprint long"))
    links = linked_fingerprints(prints)
    assert sorted(map(tuple, links.collect())) == [(0, 3), (3, 7)]
    assert "Broadcast" not in links._jdf.queryExecution().executedPlan().toString()
