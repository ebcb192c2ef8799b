"""Audits of the streaming jobs: whether batches keep up with their trigger
(``stream_progress``), and what each batch read and wrote (the topic tables)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.functions.text import batch_of
from tributary.operators import messages as msg
from tributary.operators import relational as rel
from tributary.plans import profiles, transactions
from tributary.sources.tables import read_table

REPORT_COLUMNS = ("query_name", "run_id", "batch_id", "started_at", "interval_ms", "input_rows", "duration_ms")


def batch_latencies(reports: DataFrame) -> DataFrame:
    """Rate and punctuality of every batch with data; repeated reports count once."""
    seconds = F.col("duration_ms") / 1000
    return reports.select(*REPORT_COLUMNS).filter("input_rows != 0").distinct().select(
        *REPORT_COLUMNS,
        F.when(F.col("duration_ms") > 0, F.col("input_rows") / seconds).alias("rows_per_second"),
        (F.col("duration_ms") <= F.col("interval_ms")).alias("fits"))


def batch_latency_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Input rows, rate and duration of every streaming batch, and whether it
    fitted its trigger interval."""
    return batch_latencies(read_table(spark, tables_dir, "stream_progress"))


BATCH = ("topic", "batch_id", "partition")


def transaction_writes(records: DataFrame, history: DataFrame) -> DataFrame:
    """Per batch and partition, records, usable ones, joined rows written and
    largest offset.  A busy customer's messages of a batch are one row before
    they meet the history counts."""
    decoded = msg.decode_transactions(records, keep=("topic", "partition", "offset", "timestamp"))
    per_customer = decoded.groupBy(
        "topic", batch_of(F.col("timestamp"), transactions.TXN_BATCH_SECONDS).alias("batch_id"), "partition", "custid"
    ).agg(F.count("*").alias("records"), F.count(F.when(~F.col("corrupt"), 1)).alias("usable"), F.max("offset").alias("last"))
    counts = rel.history_counts(history).withColumnRenamed("custno", "custid")
    return per_customer.join(counts, "custid", "left").groupBy(*BATCH).agg(
        F.sum("records").alias("records"), F.sum("usable").alias("usable"),
        F.sum(F.col("usable") * F.coalesce("history_rows", F.lit(0))).alias("written"), F.max("last").alias("last"))


def profile_writes(records: DataFrame) -> DataFrame:
    """As :func:`transaction_writes`, for profile responses: written are the
    users that become documents."""
    parsed = msg.parse_profiles(records, keep=("topic", "partition", "offset", "timestamp"))
    stored = F.filter("_msg.results", lambda u: (u["dob"]["age"] > profiles.MIN_AGE) & u["login"]["username"].isNotNull())
    written = F.when(F.col("_ok") & F.col("_msg.results").isNotNull(), F.size(stored)).otherwise(0)
    return parsed.select(
        "topic", batch_of(F.col("timestamp"), transactions.TXN_BATCH_SECONDS).alias("batch_id"), "partition", "offset",
        "_ok", written.cast("bigint").alias("written"),
    ).groupBy(*BATCH).agg(F.count("*").alias("records"), F.count(F.when(F.col("_ok"), 1)).alias("usable"),
                          F.sum("written").alias("written"), F.max("offset").alias("last"))


def stream_write_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch and partition of the enrichment and profile streams: records
    read, usable ones, rows written to the document store, and the position
    from which a restart reads on."""
    read = lambda table: read_table(spark, tables_dir, table, "topic", "value", "partition", "offset", "timestamp")
    both = transaction_writes(read("txn_topic"), transactions.history(spark, tables_dir, "custno")).unionByName(
        profile_writes(read("profile_topic")))
    return both.select(*BATCH, "records", "usable", "written", (F.col("last") + 1).alias("stored_offset"))
