"""Removed bytes against a search for every window in every text."""

import random
from collections import Counter

import pytest

from tests.llm.rows import documents
from tributary.llm.substrings import without_repeats


def slow(texts, n):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + n] for d in data for i in range(len(d) - n + 1))
    out = []
    for d in data:
        gone = [False] * len(d)
        for i in range(len(d) - n + 1):
            if seen[d[i : i + n]] > 1:
                gone[i : i + n] = [True] * n
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(d), sum(gone), spans, bytes(c for c, g in zip(d, gone, strict=True) if not g)))
    return out


def corpus(seed, n):
    rng = random.Random(seed)
    text = lambda k: "".join(rng.choice("abcdefgh é\n") for _ in range(k))
    passages = [text(rng.randrange(n - 2, 4 * n)) for _ in range(6)]
    texts = ["", None, "short", "a" * (3 * n), "ab" * n + "c", text(n), "x" * (n - 1)]
    for _ in range(40):
        parts = [text(rng.randrange(0, 2 * n))]
        for _ in range(rng.randrange(0, 3)):
            p = rng.choice(passages)
            cut = rng.randrange(0, n // 2)
            parts += [p[cut : len(p) - rng.randrange(0, n // 2)], text(rng.randrange(0, n))]
        texts.append("".join(parts))
    edited = list(texts[-1] + texts[-2])
    for at in range(n // 2, len(edited), n + n // 3):
        edited[at] = "#"
    return [*texts, "".join(edited), texts[12], texts[-1] + texts[-2]]


@pytest.mark.parametrize(("seed", "n"), [(1, 200), (2, 60), (3, 11)])
def test_matches_search_of_every_window(spark, seed, n):
    texts = corpus(seed, n)
    got = without_repeats(documents(spark, texts, extra=True), n).collect()
    by_id = {r.doc_id: (r.n_bytes, r.n_removed, len(r.spans), bytes(r.kept)) for r in got}
    assert len(got) == len(texts)
    want = slow(texts, n)
    assert [by_id[i] for i in range(len(texts))] == want


def test_repeated_rows_missing_ids_and_long_text(spark):
    unique = "".join(chr(97 + random.Random(5).randrange(26)) for _ in range(1))
    rng = random.Random(6)
    long = "".join(rng.choice("abcdefghijklmnop") for _ in range(600_000)) + unique
    rows = [(1, "z" * 10 + long[:300]), (1, "z" * 10 + long[:300]), (None, "q" * 5), (2, long)]
    got = sorted((r.doc_id or 0, r.n_bytes, r.n_removed) for r in without_repeats(documents(spark, rows)).collect())
    assert got == [(0, 5, 0), (1, 310, 310), (1, 310, 310), (2, 600_001, 300)]


def test_empty_table(spark):
    assert without_repeats(documents(spark, [])).count() == 0
