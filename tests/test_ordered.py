"""The two-level ordered operators give what a single ordered pass gives."""

from __future__ import annotations

from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tributary.operators import ordered

ROWS = st.lists(
    st.tuples(st.integers(0, 3), st.integers(-50, 500), st.one_of(st.none(), st.integers(-9, 9))),
    min_size=1, max_size=60, unique_by=lambda r: (r[0], r[1]),
)


@settings(max_examples=20, deadline=None)
@given(rows=ROWS, block=st.sampled_from([1, 3, 1024]))
def test_exclusive_prefix_matches_a_sorted_pass(spark, rows, block):
    df = spark.createDataFrame(rows, "g int, o int, v int")
    by_group = defaultdict(list)
    for g, o, v in rows:
        by_group[g].append((o, v))
    want_sum, want_max = {}, {}
    for g, items in by_group.items():
        total, best = 0, None
        for o, v in sorted(items):
            want_sum[(g, o)] = total
            want_max[(g, o)] = best
            if v is not None:
                total += v
                best = v if best is None else max(best, v)
    got_sum = {(r.g, r.o): r.before for r in ordered.exclusive_prefix(df, ["g"], "o", "v", block_size=block).collect()}
    got_max = {(r.g, r.o): r.before for r in ordered.exclusive_prefix(df, ["g"], "o", "v", block_size=block,
                                                                       how="max").collect()}
    assert got_sum == want_sum
    assert got_max == want_max


@settings(max_examples=20, deadline=None)
@given(rows=st.lists(st.tuples(st.integers(0, 2), st.text(alphabet="abcd", min_size=1, max_size=3),
                               st.integers(0, 5)), min_size=1, max_size=60, unique_by=lambda r: (r[0], r[1])),
       k=st.integers(1, 4))
def test_top_k_matches_sorting(spark, rows, k):
    df = spark.createDataFrame(rows, "g int, key string, n int")
    got = {(r.g, r["rank"], r.key) for r in ordered.top_k(
        df, ["g"], [F.col("n").desc(), F.col("key").asc()], k).collect()}
    want = set()
    by_group = defaultdict(list)
    for g, key, n in rows:
        by_group[g].append((-n, key.encode(), key))
    for g, items in by_group.items():
        for rank, (_, _, key) in enumerate(sorted(items)[:k], start=1):
            want.add((g, rank, key))
    assert got == want
