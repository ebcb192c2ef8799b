"""Counts and verdicts against plain Python."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from tests.llm.rows import documents
from tributary.llm.line_rules import judged, without_boilerplate

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def slow(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    seen = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated), failed)


def test_counts(spark):
    rng = random.Random(4)
    words = ["é", "the", "#a|b", "x y", "**", "𝒳z", "of"]
    texts = [None, "", "\n \n", "one", "a\r\nb\na\r\n", "the " * 30, "a b c d e f g h " * 2, "a b c d e f g h\t" * 3 + "i"]
    for _ in range(60):
        parts = [rng.choices(words, k=rng.randrange(1, 14)) for _ in range(6)]
        texts.append("".join(" ".join(rng.choice(parts)) + rng.choice(" \n\t") for _ in range(rng.randrange(1, 12))))
    got = {r[0]: tuple(r[1:7]) for r in judged(documents(spark, texts, extra=True)).collect()}
    assert got == {i: slow(t) for i, t in enumerate(texts)}


def test_boilerplate_depletes(spark):
    own = lambda i, n: " ".join(f"w{i}x{k}" for k in range(n))
    footer = "All of this  text stands at the end of every page of this site as you can see here"
    rows = [(i, f"{own(i, 30)}\n{footer.upper() if i % 2 else footer}") for i in range(30)]
    rows += [(100, f"{footer}\n{own(100, 5)}"), (101, own(101, 30)), (102, None), (100, f"{footer}\n{own(100, 5)}")]
    rows += [(200 + i, own(7777, 40)) for i in range(40)]  # each copy is a document that holds the lines
    docs = documents(spark, rows)
    out = judged(docs, max_texts=5)
    kept = {r.doc_id: (r.kept, r.lost_words) for r in out.collect()}
    assert out.count() == len(rows)
    assert all(kept[i] == (True, 19) for i in range(30)) and all(kept[200 + i] == (False, 40) for i in range(40))
    assert kept[100] == (False, 19) and kept[101] == (True, 0) and kept[102] == (False, 0)
    text = docs.filter("doc_id = 1").join(out.select("doc_id", "boilerplate"), "doc_id").select(
        without_boilerplate("text", "boilerplate")).first()[0]
    assert text == own(1, 30)
    elsewhere = judged(docs.withColumn("source", F.col("doc_id")), max_texts=5)
    assert elsewhere.filter("lost_words > 0").count() == 0


def test_boilerplate_does_not_depend_on_the_size_of_the_host(spark):
    footer = " ".join(f"footer{k}" for k in range(30))
    rows = [(i, f"own{i}\n{footer}") for i in range(11)] + [(20, "one document in many rows " * 4)] * 15
    many = [(100 + i, " ".join(f"w{i}x{k}" for k in range(20))) for i in range(1_500)]
    for more in ([], many):
        out = judged(documents(spark, rows + more))
        assert {r.doc_id for r in out.filter("lost_words > 0").collect()} == set(range(11))


def test_empty_table_and_missing_host(spark):
    assert judged(documents(spark, [])).count() == 0
    assert judged(documents(spark, [(None, "a b")]).withColumn("source", F.lit(None))).count() == 1
