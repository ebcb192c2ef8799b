"""Connected components against a union-find in plain Python."""

import random

from tributary.operators.components import connected_components


def by_union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in parent}


def test_chain_star_loop_and_random_edges(spark):
    rng = random.Random(3)
    order = list(range(300))
    rng.shuffle(order)
    edges = list(zip(order, order[1:], strict=False))
    edges += [(1000, x) for x in range(1001, 1200)] + [(5000, 5000), (7, 7)]
    edges += [(rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(150)]
    edges += edges[:20]
    df = spark.createDataFrame([*edges, (None, 3), (4, None)], "a long, b long")
    rows = connected_components(df).collect()
    assert len(rows) == len({r.node for r in rows})
    assert {r.node: r.component for r in rows} == by_union_find(edges)


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_text_nodes(spark):
    df = spark.createDataFrame([("b", "a"), ("c", "b"), ("x", "y")], "a string, b string")
    assert {r.node: r.component for r in connected_components(df).collect()} == {
        "a": "a", "b": "a", "c": "a", "x": "x", "y": "x"}
