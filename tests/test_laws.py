"""Relations that must hold between jobs, and results that must not depend on
how the work is partitioned."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tributary.plans import auction, landed, transactions

FOLDERS = ("sf0.01", "odd")


@pytest.mark.parametrize("folder", FOLDERS)
def test_item_counts_sum_to_record_totals(spark, root, folder):
    tables = os.path.join(root, folder)
    sums = auction.auction_item_counts(spark, tables).groupBy("batch_id").agg(F.sum("count").alias("s"))
    totals = auction.auction_record_totals(spark, tables)
    joined = totals.join(sums, "batch_id", "left").select("total", F.coalesce("s", F.lit(0)).alias("s")).collect()
    assert all(r.total == r.s for r in joined)
    feed = spark.read.parquet(os.path.join(tables, "auction_feed.parquet")).count()
    quarantined = auction.auction_record_quarantine(spark, tables).count()
    assert quarantined + totals.agg(F.sum("total")).collect()[0][0] == feed


@pytest.mark.parametrize("folder", FOLDERS)
def test_token_counts_sum_to_file_tokens(spark, root, folder):
    tables = os.path.join(root, folder)
    # A line is batched by its own modification time, a file by its latest
    # one, so only the overall totals must agree.
    tokens = landed.file_token_counts(spark, tables).agg(F.sum("count")).collect()[0][0]
    assert tokens == landed.file_ingest_audit(spark, tables).agg(F.sum("tokens")).collect()[0][0]
    running = {r.coursename: r["count"] for r in landed.running_token_totals(spark, tables).collect()}
    summed = landed.file_token_counts(spark, tables).groupBy("coursename").agg(F.sum("count").alias("n"))
    assert running == {r.coursename: r.n for r in summed.collect()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_usable_and_quarantined_messages_cover_the_topic(spark, root, folder):
    tables = os.path.join(root, folder)
    records = spark.read.parquet(os.path.join(tables, "txn_topic.parquet")).count()
    usable = transactions.messages(spark, tables).count()
    assert usable + transactions.transaction_message_quarantine(spark, tables).count() == records
    unmatched = transactions.unmatched_transactions(spark, tables).count()
    matched = transactions.transaction_history_join(spark, tables).select("partition", "offset").distinct().count()
    assert unmatched + matched == usable


@pytest.mark.parametrize("folder", FOLDERS)
def test_running_city_totals_equal_per_batch_sums(spark, root, folder):
    tables = os.path.join(root, folder)
    per_batch = transactions.transaction_enrichment(spark, tables).groupBy("city").agg(F.sum("transactsum").alias("s"))
    running = {r.city: r.transactsum for r in transactions.city_running_totals(spark, tables).collect()}
    for r in per_batch.collect():
        assert r.s == pytest.approx(running[r.city])
    live = transactions.transaction_enrichment_live_history(spark, tables)
    full = transactions.transaction_enrichment(spark, tables)
    full = full.withColumnRenamed("batch_id", "b").withColumnRenamed("city", "c")
    pairs = live.join(full, (live["batch_id"] == full["b"]) & live["city"].eqNullSafe(full["c"]), "left").collect()
    assert all(r.b is not None for r in pairs)
