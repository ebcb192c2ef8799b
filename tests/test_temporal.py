"""Temporal operators against plain Python, with one key that has most rows,
and their stream forms against the batch form."""

from __future__ import annotations

import datetime as dt
import os
import random

from tests.compare import diff_rows, normalise
from tests.test_streaming import fresh, stage_log
from tributary.operators import temporal
from tributary.plans import customers
from tributary.sources import streams
from tributary.sources.tables import read_table
from tributary.streaming import customers as jobs

T0 = dt.datetime(2026, 3, 2, 9)


def at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def rows_of(spark, rows, schema="k int, at timestamp, v int"):
    return spark.createDataFrame(rows, schema).repartition(4)


def test_as_of_join_with_a_dominant_key(spark):
    chance = random.Random(1)
    key = lambda: chance.choice([1] * 12 + [2, 3, None])
    time = lambda: chance.choice([None, *range(0, 40_000, 977)])
    make = lambda n: [(key(), None if (t := time()) is None else at(t), i) for i in range(n)]
    left, right = make(300), make(60)
    got = temporal.as_of_join(rows_of(spark, left), rows_of(spark, right), "k", "at", "at", block_seconds=1800).collect()

    def valid(k, t):
        known = [(u, v) for j, u, v in right if None not in (k, t, u) and j == k and u <= t]
        return max(known)[1] if known else None

    assert sorted((r.v, r.valid and r.valid.v) for r in got) == sorted((v, valid(k, t)) for k, t, v in left)


def test_latest_reaching_with_a_dominant_key(spark):
    chance = random.Random(4)
    rows = [(chance.choice([1] * 9 + [2]), (i,), float(chance.choice([-9, -5, -2, 1, 2, 3, 5, 8])), i // 40) for i in range(600)]
    df = spark.createDataFrame(rows, "key long, place struct<at:long>, amount double, block int").repartition(5)
    got = {r.place.at: r.found and r.found.at for r in temporal.latest_reaching(df, "block").collect()}
    before = lambda k, i, a: max((j for q, (j,), b, _ in rows if q == k and j < i and b >= -a), default=None)
    assert got == {i: before(k, i, a) for k, (i,), a, _ in rows if a < 0}


def test_sessions_split_by_blocks_and_joined_by_a_late_row(spark):
    chance = random.Random(2)
    rows = [(chance.choice([1] * 9 + [2]), at(chance.randrange(50_000)), chance.choice([None, 1, 2])) for _ in range(400)]
    rows += [(3, at(0), 1), (3, at(300), 1), (3, at(601), 1), (None, at(0), 1), (3, None, 1)]

    def slow(events):
        out = []
        for k, t, v in sorted((e for e in events if None not in e[:2]), key=lambda e: e[:2]):
            if not out or out[-1][0] != k or (t - out[-1][2]).total_seconds() > 300:
                out.append([k, t, t, 0, None])
            out[-1][2], out[-1][3] = t, out[-1][3] + 1
            out[-1][4] = out[-1][4] if v is None else (out[-1][4] or 0) + v
        return sorted(map(tuple, out))

    found = lambda events: sorted(map(tuple, temporal.sessions(rows_of(spark, events), "k", "at", "v", 300, 700).collect()))
    assert found(rows) == slow(rows) and len([s for s in found(rows) if s[0] == 3]) == 2
    late = [*rows, (3, at(450), None)]
    assert found(late) == slow(late) and len([s for s in found(late) if s[0] == 3]) == 1


def test_range_join_compares_only_within_cells(spark):
    points = spark.createDataFrame([(k, p) for k in (1, 2) for p in range(-20, 60)], "k int, p long")
    ranges = spark.createDataFrame([(1, -5, 12), (1, 3, 3), (2, 9, 2), (2, 0, 50), (2, 7, 8), (3, 0, 9)], "k int, low long, high long")
    joined = temporal.range_join(points, ranges, ["k"], "p", "low", "high", width=7)
    assert sorted((r.k, r.p, r.low) for r in joined.collect()) == sorted(
        (k, p, low) for k, low, high in [(1, -5, 12), (2, 0, 50), (2, 7, 8)] for p in range(low, high))
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_silences_are_reported_once_across_a_restart(spark, root):
    whole, tables = stage_log(spark, "txn_topic", root, 4), os.path.join(root, "sf0.001")
    folder, checkpoint, store = fresh(), os.path.join(fresh(), "ckpt"), jobs.silence_store(fresh())
    reports = []
    for part in (slice(0, 2), slice(2, 4)):
        for name in sorted(os.listdir(whole))[part]:
            os.link(os.path.join(whole, name), os.path.join(folder, name))
        stream = streams.log_table_stream(spark, folder, max_files_per_trigger=1)
        jobs.silent_customers_job(stream, store, checkpoint, delay="0 seconds", available_now=True)
        reports.append(store.read(spark).filter("returned_at is null").count())
    wanted = customers.silent_customers(spark, tables)
    assert not diff_rows(normalise(store.read(spark).select(wanted.columns).collect()), normalise(wanted.collect()))
    assert min(reports) > 0
