"""Streams give the batch form's figures, and a restart neither loses nor
doubles a batch."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tests.compare import diff_rows, normalise
from tributary.plans import topics, transactions
from tributary.sinks.keyed import KeyedStore
from tributary.sources import streams


def fresh() -> str:
    return tempfile.mkdtemp(prefix="tributary-test-")


def stage_text_files(folder: str, groups: list[list[str]]) -> list[str]:
    """One text file per group of lines, with increasing modification times."""
    paths = []
    for i, lines in enumerate(groups):
        path = os.path.join(folder, f"part-{i:05d}.txt")
        with open(path, "w", encoding="utf-8", newline="\n") as fh:
            fh.write("\n".join(lines) + "\n")
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        paths.append(path)
    return paths


class FailOnce:
    """A sink that fails the first time it sees ``batch``, after the sinks
    before it have written."""

    def __init__(self, batch: int):
        self.batch = batch
        self.failed = False

    def __call__(self, df, batch_id):
        if batch_id == self.batch and not self.failed:
            self.failed = True
            raise RuntimeError("made-up failure for the test")


def stage_log(spark, table: str, root: str, pieces: int) -> str:
    """The rows of a message-log table as ``pieces`` Parquet files in record
    time order, the way a topic delivers them."""
    folder = fresh()
    rows = pq.read_table(os.path.join(root, "sf0.001", f"{table}.parquet")).sort_by("timestamp")
    step = (rows.num_rows + pieces - 1) // pieces
    for i in range(pieces):
        chunk = rows.slice(i * step, step)
        path = os.path.join(folder, f"part-{i:05d}.parquet")
        pq.write_table(chunk, path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    return folder


def test_keyed_store_upserts_are_idempotent(spark):
    store = KeyedStore(fresh(), "k", order=("o",))
    first = spark.createDataFrame([(1, 1, "a"), (1, 2, "b"), (2, 1, "c")], "k int, o int, v string")
    second = spark.createDataFrame([(1, 0, "d")], "k int, o int, v string")
    store.write_batch(first, 0)
    store.write_batch(second, 1)
    state = sorted((r.k, r.v) for r in store.read(spark).collect())
    store.write_batch(first, 0)
    store.write_batch(second, 1)
    assert sorted((r.k, r.v) for r in store.read(spark).collect()) == state == [(1, "d"), (2, "c")]


def test_compaction_keeps_the_state_and_later_batches(spark):
    store = KeyedStore(fresh(), "k", order=("o",))
    rows = lambda *r: spark.createDataFrame(list(r), "k int, o int, v string")
    store.write_batch(rows((1, 1, "a"), (2, 1, "b")), 0)
    store.compact(spark)
    store.compact(spark)
    store.write_batch(rows((1, 0, "c"), (3, 0, "d")), 1)
    store.write_batch(rows((1, 1, "a"), (2, 1, "b")), 0)  # a replay
    want = [(1, "c"), (2, "b"), (3, "d")]
    assert sorted((r.k, r.v) for r in store.read(spark).collect()) == want
    store.compact(spark)
    assert sorted((r.k, r.v) for r in store.read(spark).collect()) == want


def test_kafka_options_reject_consumer_group_settings():
    opts = streams.kafka_options(["b1:9092", "b2:9092"], ["t1", "t2"], "earliest", 1000)
    assert opts["kafka.bootstrap.servers"] == "b1:9092,b2:9092"
    assert opts["subscribe"] == "t1,t2"
    assert opts["startingOffsets"] == "earliest"
    assert opts["maxOffsetsPerTrigger"] == "1000"
    with pytest.raises(ValueError):
        streams.kafka_options("b:9092", "t", extra={"kafka.group.id": "g"})


def test_history_merge_is_order_independent(spark, root):
    tables = os.path.join(root, "sf0.01")
    loads = transactions.history(spark, tables, *transactions.HISTORY_COLUMNS)
    early = loads.filter(F.col("loaded_at") < "2026-03-02 09:30:00")
    late = loads.filter(~(F.col("loaded_at") < "2026-03-02 09:30:00") | F.col("loaded_at").isNull())
    store = transactions.history_store(fresh())
    transactions.write_history_loads(store, late, 0)
    transactions.write_history_loads(store, early, 1)
    merged = normalise(transactions.read_history(store, spark).collect())
    want = normalise(transactions.history_upsert(spark, tables).collect())
    assert not diff_rows(merged, want)
    transactions.write_history_loads(store, late, 0)
    assert not diff_rows(normalise(transactions.read_history(store, spark).collect()), want)


def test_starting_offsets_from_restart_positions(spark, root):
    positions = topics.restart_offsets(spark, os.path.join(root, "sf0.01")).filter("group_id = 'txn-enricher'")
    spec = json.loads(streams.starting_offsets(positions))
    assert list(spec) == ["txn-events"]
    assert {int(p): o for p, o in spec["txn-events"].items()} == {
        r.partition: r.start_offset for r in positions.collect()}


def test_starting_offsets_cover_partitions_without_a_position(spark):
    positions = spark.createDataFrame([("t", 1, 7)], "topic string, partition int, start_offset long")
    assert json.loads(streams.starting_offsets(positions, {"t": 3, "u": 1}, "earliest")) == {
        "t": {"0": -2, "1": 7, "2": -2}, "u": {"0": -2}}
    assert json.loads(streams.starting_offsets(positions, {"t": 2})) == {"t": {"0": -1, "1": 7}}


class FailingStore(KeyedStore):
    """A keyed store whose first write fails, after the relational sinks of
    the batch have written."""

    failed = False

    def write_batch(self, df, batch_id):
        if not FailingStore.failed:
            FailingStore.failed = True
            raise RuntimeError("made-up failure for the test")
        super().write_batch(df, batch_id)
