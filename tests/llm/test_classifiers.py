"""Quality and toxicity scores: held-out accuracy on made-up texts, exact
neighbours against a comparison with every example, and odd inputs."""

import random

import numpy as np
import pytest

from tests.llm.rows import documents
from tributary.llm.quality import score_quality
from tributary.llm.toxicity import BLOCK, ExampleIndex, score_toxicity

SCORERS = [score_quality, score_toxicity]


def made_up(seed, n=240):
    """Texts of which every third holds one of a few insults and marks."""
    rng = random.Random(seed)
    common = ["".join(rng.choices("abcdefgh", k=rng.randrange(2, 8))) for _ in range(300)]
    rows = []
    for i in range(n):
        words = rng.choices(common, k=rng.randrange(15, 60))
        if i % 3 == 0:
            for _ in range(4):
                words[rng.randrange(len(words))] = rng.choice(["numbskull", "nitwit,", "Dunce"]) + "!!"
        rows.append((i, " ".join(words)))
    return rows


@pytest.mark.parametrize("scorer", SCORERS)
def test_held_out_texts(spark, scorer):
    rows = made_up(1)
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i, _ in rows if i < 160], "doc_id long, label int")
    scores = {r.doc_id: r.score for r in scorer(documents(spark, rows, extra=True), labels).collect()}
    assert len(scores) == len(rows)
    right = [(scores[i] >= 0.5) == (i % 3 == 0) for i, _ in rows if i >= 160]
    assert np.mean(right) > 0.95


@pytest.mark.parametrize("scorer", SCORERS)
def test_partitions_change_no_score(spark, scorer):
    docs = documents(spark, made_up(3, 120))
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(90)], "doc_id long, label int")
    whole, split = ({r.doc_id: r.score for r in scorer(d, labels).collect()}
                    for d in (docs.coalesce(1), docs.repartition(7, "text")))
    assert whole == pytest.approx(split, abs=1e-9)


@pytest.mark.parametrize("scorer", SCORERS)
def test_odd_rows(spark, scorer):
    long = "word " * 300_000
    rows = [(1, None), (2, ""), (3, long), (3, long), (None, "some text"), (4, "!!!"), (5, "x")]
    labels = spark.createDataFrame([(1, 0), (2, 1), (3, 0), (4, 1), (5, None), (None, 1), (6, 1), (2, 1)],
                                   "doc_id long, label int")
    got = scorer(documents(spark, rows), labels).collect()
    assert sorted(r.doc_id or 0 for r in got) == [0, 1, 2, 3, 3, 4, 5]
    assert all(0 <= r.score <= 1 for r in got)
    assert len({r.score for r in got if r.doc_id in (1, 2)}) == 1


@pytest.mark.parametrize("scorer", SCORERS)
def test_empty_tables(spark, scorer):
    none = spark.createDataFrame([], "doc_id long, label int")
    assert scorer(documents(spark, []), none).count() == 0
    assert [r.score for r in scorer(documents(spark, ["a text"]), none).collect()] == [pytest.approx(0.5, abs=0.45)]


def test_block_maxima_lose_no_neighbour():
    rng = np.random.default_rng(2)
    terms, size = 40, 10 * BLOCK
    weights = np.where(rng.random((terms, size)) < 0.1, rng.random((terms, size)), 0).astype(np.float32)
    weights[:, 7] = weights[:, 300]  # a tie
    weights /= np.maximum(np.linalg.norm(weights, axis=0), 1e-9)
    index = ExampleIndex(np.ones(terms), np.arange(size), np.zeros(size), weights,
                         weights.reshape(terms, -1, BLOCK).max(axis=2))
    for _ in range(50):
        query = rng.choice(terms, 5, replace=False)
        w = index.vector(query, rng.integers(1, 5, 5))
        cosines = np.round(w @ weights[query], 6)
        want = sorted(np.flatnonzero(cosines > 0), key=lambda i: (-cosines[i], i))[:15]
        assert index.nearest(query, w, 15)[0].tolist() == [int(i) for i in want]
