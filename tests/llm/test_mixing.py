"""Rates against the targets they must meet, on texts of two made-up tongues."""

import random

import pytest
from pyspark.sql import functions as F

from tests.llm.rows import documents
from tributary.llm.mixing import mixed

TONGUES = {"a": ["ka", "ko", "ku", "ki"], "b": ["ze", "zo", "zu", "zi"]}


def corpus(n=200):
    rng = random.Random(8)
    rows = []
    for i in range(n):
        words = TONGUES["b" if i % 4 == 0 else "a"]
        if i % 20 == 19:
            words = TONGUES["a"] + TONGUES["b"]
        rows.append((i, " ".join(rng.choices(words, k=rng.randrange(5, 80)))))
    return rows


def test_expected_tokens_meet_the_targets(spark):
    rows = corpus()
    docs = documents(spark, rows).withColumn("rate", F.lit("x"))
    known = spark.createDataFrame([(i, "b" if i % 4 == 0 else "a") for i in range(100) if i % 20 != 19],
                                  "doc_id long, domain string")
    out = mixed(docs, known, {"a": 0.4, "b": 0.6}).collect()
    assert len(out) == len(rows)
    tokens = {d: sum(len(r.text.split()) * r.rate * r.membership[d] for r in out) for d in "ab"}
    total = sum(len(t.split()) for _, t in rows)
    assert tokens["b"] / total == pytest.approx(0.6, abs=1e-3) and tokens["a"] / total == pytest.approx(0.4, abs=1e-3)
    assert all(r.rate >= 0 and abs(r.copies - r.rate) < 1 for r in out)
    assert all(r.membership["b" if r.doc_id % 4 == 0 else "a"] > 0.9 for r in out if r.doc_id % 20 != 19)


def test_a_domain_can_be_shut_out(spark):
    known = spark.createDataFrame([(i, "b" if i % 4 == 0 else "a") for i in range(100)], "doc_id long, domain string")
    out = mixed(documents(spark, [r for r in corpus() if r[0] % 20 != 19]), known, {"a": 1.0, "b": 0.0}).collect()
    assert all(r.rate < 1e-3 for r in out if r.doc_id % 4 == 0)


def test_odd_rows(spark):
    known = spark.createDataFrame([(1, "a"), (1, "b"), (2, None), (None, "a")], "doc_id long, domain string")
    rows = [(1, "ka ko"), (1, "ka ko"), (2, None), (3, ""), (None, "zu"), (4, "ka " * 200_000)]
    out = mixed(documents(spark, rows, extra=True), known, {"a": 1, "b": 1}).collect()
    assert len(out) == len(rows) and all(r.rate >= 0 for r in out)
    assert mixed(documents(spark, []), known.limit(0), {"a": 1}).count() == 0
    with pytest.raises(ValueError):
        mixed(documents(spark, []), known, {"a": 0})
