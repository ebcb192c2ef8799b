"""Found leaks against the similarity of every window with every item."""

import random
import re
from collections import Counter

from tests.llm.rows import documents
from tributary.llm.decontaminate import contaminated
from tributary.streaming.checkpoints import staged


def shingles(text):
    words = [w for w in re.split(r"[\s!-/:-@\[-`{-~]+", (text or "").lower()) if w]
    return [tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))] if words else []


def slow(docs, items, least=0.8):
    split = {i: shingles(t) for i, t in items}
    held = Counter(s for g in split.values() for s in set(g))
    weight = lambda s: held[s] ** -0.5 if s in held else 1.0
    total = lambda c: sum(n * weight(s) for s, n in c.items())
    best = {}
    for d, text in docs:
        g = shingles(text)
        for i, item in split.items():
            for at in range(len(g) - len(item) + 1 if item else 0):
                a, b = Counter(g[at : at + len(item)]), Counter(item)
                similarity = total(a & b) / total(a | b)
                if similarity >= least - 1e-9:
                    best[d, i] = max(best.get((d, i), 0), round(similarity, 6))
    return best


def test_matches_every_window(spark):
    rng = random.Random(9)
    words = [f"w{i}" for i in range(400)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    items = [(i, text(rng.randrange(20, 70))) for i in range(12)]
    items += [(12, items[0][1] + " " + text(4)), (13, "a short one"), (14, ""), (15, None), (16, "of the " * 12)]
    docs = [(0, None), (1, ""), (2, "A short, ONE!"), (3, text(300)), (4, "of the " * 40)]
    for i in range(40):
        passage = items[i % 13][1].split()
        for _ in range(i // 13):  # edits near the end keep most shingles
            passage[-1 - rng.randrange(3)] = "edited"
        docs.append((10 + i, f"{text(rng.randrange(0, 60))} {' '.join(passage).upper()}, {text(rng.randrange(0, 60))}"))
    docs.append((99, docs[-1][1]))
    benchmark = spark.createDataFrame([(i, t, "x") for i, t in items], "item_id long, text string, start string")
    rows = contaminated(documents(spark, [*docs, docs[-1]], extra=True), benchmark).collect()
    got = {(r.doc_id, r.item_id): round(r.similarity, 6) for r in rows}
    want = slow(docs, items)
    assert len(rows) == len(got) and set(got) <= set(want)
    # The radius finds nearly all pairs; copies without edits never fail.
    assert len(got) >= 0.97 * len(want) and all(got.get(k) == v for k, v in want.items() if v == 1)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    assert contaminated(documents(spark, ["some text"]), none).count() == 0
    assert contaminated(documents(spark, []), spark.createDataFrame([(1, "a b c d e f")], none.schema)).count() == 0


def test_document_ids_are_not_broadcast(spark):
    docs = staged(documents(spark, [(1, "a b c d e f"), (2, "g h i j k l")]))
    found = contaminated(docs, spark.createDataFrame([(1, "a b c d e f")], "item_id long, text string"))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Join") == plan.index("SortMergeJoin") + len("SortMerge")
    assert [r.doc_id for r in found.collect()] == [1]
