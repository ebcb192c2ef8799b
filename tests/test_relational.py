"""Joins, SQL over a batch, snapshots and keyed reductions on hand-made rows."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq

from pyspark.sql import functions as F

from tributary.operators import relational as rel
from tributary.sinks.keyed import latest_per_key
from tributary.sources.catalog import live_table, static_table

T0 = dt.datetime(2026, 3, 2, 9, 0, 0)


def history(spark):
    return spark.createDataFrame(
        [(1, 101, 10.0, T0), (2, 101, 20.0, T0), (3, 102, 5.0, T0), (4, 104, 1.0, T0)],
        "txnno long, custno long, amount double, loaded_at timestamp",
    )


def messages(spark):
    # Made-up transaction messages for the test; the last one is corrupt, so
    # all of its fields are null.
    return spark.createDataFrame(
        [(0, 0, 0, 101, "Ann", "Austin", 100.0), (0, 0, 1, 102, "Bo", "Austin", 7.0),
         (0, 0, 2, 101, "Ann", "Boston", 30.0), (0, 0, 3, 103, "Cy", "Boston", 9.0),
         (0, 0, 4, None, None, None, None)],
        "batch_id long, partition int, offset long, custid long, firstname string, city string, transactamt double",
    )


def test_enrichment_sums_count_each_joined_row(spark):
    joined = rel.enrich(messages(spark), history(spark))
    assert joined.count() == 5
    sums = {r.city: r.transactsum for r in rel.joined_sum_by(messages(spark), history(spark)).collect()}
    assert sums == {"Austin": 207.0, "Boston": 60.0}
    plain = {r.city: r.transactsum for r in rel.sum_by(joined, "city", "transactamt").collect()}
    assert plain == sums


def test_latest_joined_documents(spark):
    docs = {r.txnno: r.city for r in rel.latest_joined_documents(messages(spark), history(spark)).collect()}
    assert docs == {1: "Boston", 2: "Boston", 3: "Austin"}


def test_batch_sql_with_subquery(spark):
    df = messages(spark)
    out = rel.batch_sql(
        df,
        "SELECT city, sum(transactamt) AS total FROM (SELECT city, transactamt FROM {batch} WHERE custid IS NOT NULL) t "
        "GROUP BY city",
    )
    assert {r.city: r.total for r in out.collect()} == {"Austin": 107.0, "Boston": 39.0}


def test_snapshot_counts_expose_a_stale_cache(spark, tmp_path):
    path = str(tmp_path / "hist")
    history(spark).write.parquet(path)
    cached = rel.snapshot(spark.read.parquet(path))
    assert cached.count() == 4
    # Another process adds a file; this session's snapshot does not see it.
    extra = pq.read_table(next(p for p in (tmp_path / "hist").iterdir() if p.suffix == ".parquet")).slice(0, 1)
    pq.write_table(extra, str(tmp_path / "hist" / "part-external.parquet"))
    row = rel.snapshot_counts(cached, spark.read.parquet(path)).collect()[0]
    assert (row.cached_count, row.live_count) == (4, 5)


def test_catalog_table_and_refresh(spark, tmp_path):
    name = "history_catalog_test"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    history(spark).write.option("path", str(tmp_path / "t")).saveAsTable(name)
    assert static_table(spark, name, ["txnno", "custno"]).columns == ["txnno", "custno"]
    history(spark).write.mode("append").parquet(os.path.join(str(tmp_path / "t")))
    assert live_table(spark, name).count() == 8
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def test_latest_per_key_prefers_highest_order(spark):
    df = spark.createDataFrame([("a", 1, 1, "x"), ("a", 1, 2, "y"), ("b", 0, 0, "z"), (None, 9, 9, "n")],
                               "k string, b int, o int, v string")
    got = {r.k: r.v for r in latest_per_key(df, "k", ("b", "o")).collect()}
    assert got == {"a": "y", "b": "z"}
    assert latest_per_key(df, "k", ("b", "o")).columns == df.columns
    assert df.filter(F.col("k").isNull()).count() == 1
