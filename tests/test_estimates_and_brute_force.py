"""Jobs without an exact reference statement, checked against exact counts
or straightforward single-process versions over the same tables."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import permutations

import pyarrow.parquet as pq
import pytest

from tests.compare import diff_rows, duck, normalise
from tributary.functions.pyjson import member_types_of
from tributary.functions.unicode import normal_tokens_of
from tributary.plans import customers, landed, reference_sql, topics, transactions

FOLDERS = ("sf0.01", "odd")


def within(estimate: float, exact: int) -> bool:
    if exact <= 100:
        return estimate == exact
    return abs(estimate - exact) <= 0.05 * exact


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_token_estimates(spark, root, folder):
    tables = os.path.join(root, folder)
    exact = {r[0]: r[1] for r in duck(tables).execute(
        "SELECT batch_id, count(DISTINCT coursename) FROM (" + reference_sql.all_sql()["file_token_counts"] + ") GROUP BY 1"
    ).fetchall()}
    got = {r.batch_id: r.distinct_estimate for r in landed.approx_distinct_tokens_per_batch(spark, tables).collect()}
    assert set(got) == set(exact)
    assert all(within(got[b], exact[b]) for b in exact)


@pytest.mark.parametrize("folder", FOLDERS)
def test_amount_quantiles_are_acceptable_ranks(spark, root, folder):
    tables = os.path.join(root, folder)
    amounts = defaultdict(list)
    for r in transactions.messages(spark, tables).filter("transactamt is not null").select("city", "transactamt").collect():
        amounts[r.city].append(r.transactamt)
    for row in transactions.amount_quantiles_per_city(spark, tables).collect():
        values = sorted(amounts[row.city])
        n = len(values)
        assert row.n == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert v in values
            first = values.index(v) + 1
            last = n - values[::-1].index(v)
            assert first - 0.01 * n - 1 <= q * n <= last + 0.01 * n + 1, (row.city, q, v)


def table_rows(root, folder, name, columns):
    return pq.read_table(os.path.join(root, folder, f"{name}.parquet"), columns=columns).to_pylist()


@pytest.mark.parametrize("folder", FOLDERS)
def test_normalized_token_counts_match_python(spark, root, folder):
    want = Counter()
    for r in table_rows(root, folder, "landed_lines", ["value"]):
        want.update(normal_tokens_of(r["value"]) or [])
    got = {r.token: r["count"] for r in landed.normalized_token_counts(spark, os.path.join(root, folder)).collect()}
    assert got == dict(want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_association_rules_match_python(spark, root, folder):
    lines = [set(normal_tokens_of(r["value"]) or []) for r in table_rows(root, folder, "landed_lines", ["value"])]
    lines = [courses for courses in lines if courses]
    single = Counter(c for courses in lines for c in courses)
    frequent = {c for c, n in single.items() if n * 100 >= len(lines)}
    pairs = Counter(p for courses in lines for p in permutations(courses & frequent, 2))
    want = {(a, b): (n, n / single[a], n / single[a] / (single[b] / len(lines)))
            for (a, b), n in pairs.items() if n * 100 >= len(lines)}
    got = {(r.course, r.other_course): (r.lines, r.confidence, r.lift)
           for r in landed.course_association_rules(spark, os.path.join(root, folder)).collect()}
    assert want and got.keys() == want.keys()
    assert all(got[pair] == pytest.approx(want[pair]) for pair in want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_schema_drift_matches_python_reader(spark, root, folder):
    want = Counter()
    for r in table_rows(root, folder, "txn_topic", ["value"]):
        if r["value"] is None:
            continue
        pairs = member_types_of(r["value"].decode("utf-8"))
        if pairs is not None:
            want.update((p["field"], p["json_type"]) for p in pairs)
    got = {(r.field, r.json_type): r.records for r in transactions.message_schema_drift(spark, os.path.join(root, folder)).collect()}
    assert got == dict(want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_event_time_windows_match_simulated_watermark(spark, root, folder):
    tables = os.path.join(root, folder)
    msgs = transactions.messages(spark, tables).select("batch_id", "city", "transactamt", "updts").collect()
    by_batch = defaultdict(list)
    for m in msgs:
        try:
            t = dt.datetime.strptime(m.updts, "%Y-%m-%d %H:%M:%S.%f") if m.updts and "." in m.updts else (
                dt.datetime.strptime(m.updts, "%Y-%m-%d %H:%M:%S") if m.updts else None)
        except ValueError:
            t = None
        if t is not None:
            by_batch[m.batch_id].append((t, m.city, m.transactamt))
    # Late rows are judged against the watermark of the previous batch.
    seen, mark, want = None, None, defaultdict(lambda: [0.0, 0, False])
    for b in sorted(by_batch):
        for t, city, amount in by_batch[b]:
            start = t.replace(second=0, microsecond=0)
            if mark is None or start + dt.timedelta(minutes=1) > mark:
                slot = want[(start, city)]
                slot[1] += 1
                if amount is not None:
                    slot[0] += amount
                    slot[2] = True
        mark = seen - dt.timedelta(minutes=10) if seen else None
        top = max(t for t, _, _ in by_batch[b])
        seen = top if seen is None else max(seen, top)
    got = {(r.window_start, r.city): (r.transactsum, r.messages)
           for r in transactions.city_event_time_window_sums(spark, tables).collect()}
    assert set(got) == set(want)
    for k, (s, n, has) in want.items():
        assert got[k][1] == n
        assert (got[k][0] is None) == (not has)
        if has:
            assert got[k][0] == pytest.approx(s)


def widen(types: set[str]) -> str:
    rest = types - {"null"}
    if not rest:
        return "string"
    if rest == {"integer"}:
        return "bigint"
    if rest <= {"integer", "fraction"}:
        return "double"
    if rest == {"boolean"}:
        return "boolean"
    if rest == {"object"}:
        return "struct"
    if rest == {"array"}:
        return "array"
    return "string"


@pytest.mark.parametrize("folder", FOLDERS)
def test_inferred_schema_matches_python_inference(spark, root, folder):
    rows = table_rows(root, folder, "txn_topic", ["value", "timestamp"])
    fields, corrupt = defaultdict(lambda: defaultdict(set)), set()
    for r in rows:
        if r["value"] is None:
            continue
        batch = int(r["timestamp"].timestamp() // 1)
        text = r["value"].decode("utf-8")
        pairs = member_types_of(text)
        if pairs is None or not text.strip(" \t\r\n").startswith("{"):
            corrupt.add(batch)
            continue
        for p in pairs:
            fields[batch][p["field"]].add(p["json_type"])
        fields[batch]
    want = {}
    for batch in set(fields) | corrupt:
        cols = {f: widen(t) for f, t in fields[batch].items()}
        if batch in corrupt:
            cols["_corrupt_record"] = "string"
        if cols:
            want[batch] = ", ".join(f"`{f}` {t}" for f, t in sorted(cols.items(), key=lambda kv: kv[0].encode()))
    got = {r.batch_id: r.schema for r in transactions.inferred_transaction_schema(spark, os.path.join(root, folder)).collect()}
    assert got == want


def test_restart_offsets_cover_every_partition(spark, root):
    tables = os.path.join(root, "sf0.01")
    got = topics.restart_offsets(spark, tables).collect()
    assert {r.source for r in got} <= {"committed", "earliest", "latest"}
    assert len({(r.group_id, r.topic, r.partition) for r in got}) == len(got)


@pytest.mark.parametrize("folder", FOLDERS)
def test_trending_words_match_exact_shares(spark, root, folder):
    counts = defaultdict(Counter)
    for r in table_rows(root, folder, "word_topic", ["value", "timestamp"]):
        slot = int(r["timestamp"].replace(tzinfo=dt.timezone.utc).timestamp()) // 600
        counts[slot].update(normal_tokens_of(None if r["value"] is None else r["value"].decode()) or [])
    want = []
    for slot, now in counts.items():
        before = counts.get(slot - 1)
        if not before:
            continue
        share = lambda c, t: Fraction(c[t], c.total())
        rises = sorted((share(before, t) - share(now, t), t.encode(), t) for t in now if share(now, t) > share(before, t))
        start = dt.datetime.fromtimestamp(slot * 600, dt.timezone.utc).replace(tzinfo=None)
        want += [(start, i + 1, t, now[t], float(share(now, t)), float(share(before, t))) for i, (_, _, t) in enumerate(rises[:10])]
    got = topics.trending_words(spark, os.path.join(root, folder)).collect()
    assert not diff_rows(normalise(got), normalise(want))


@pytest.mark.parametrize("folder", FOLDERS)
def test_sales_forecast_is_as_good_as_the_mean(spark, root, folder):
    tables = os.path.join(root, folder)
    sales = Counter()
    for r in transactions.history_upsert(spark, tables).collect():
        if r.category is not None and r.txndate is not None:
            sales[r.category, r.txndate] += r.amount or 0
    first, last = min(d for _, d in sales), max(d for _, d in sales)
    rows = customers.category_sales_forecast(spark, tables).collect()
    day = dt.timedelta(days=1)
    assert {(r.category, r.day) for r in rows} == {(c, last + i * day) for c, _ in sales for i in range(-27, 29)}
    assert len(rows) == len({(r.category, r.day) for r in rows}) and all(r.forecast is not None for r in rows)
    assert all((r.actual is None) == (r.day > last) for r in rows)
    tested = [r for r in rows if r.day <= last]
    assert all(abs(r.actual - sales[r.category, r.day]) < 1e-6 for r in tested)
    known = (last - first).days - 27
    mean = {c: sum(v for (d, t), v in sales.items() if d == c and t <= last - 28 * day) / known for c, _ in sales}
    error = sum((r.forecast - r.actual) ** 2 for r in tested)
    assert error <= 1.05 * sum((mean[r.category] - r.actual) ** 2 for r in tested)
