"""Offset audits of a partitioned message log.

Everything is an aggregate over ``(topic, partition, offset)`` or an
equi-join on it; no operator orders a whole topic partition inside one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tributary.streaming.checkpoints import staged

# Largest number of rows a side may have to be broadcast after its size check.
BROADCAST_ROW_LIMIT = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df``, computed once into a staged table and marked for broadcast when
    that has at most ``max_rows`` rows; a larger one leaves the join to a
    shuffle."""
    table = staged(df)
    return F.broadcast(table) if table.count() <= max_rows else table


def offset_ranges(records: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Half-open offset range ``[from_offset, until_offset)`` and record count
    per ``by`` group and partition.  Idle partitions give no row."""
    return records.groupBy(*by, "partition").agg(
        F.min("offset").alias("from_offset"),
        (F.max("offset") + 1).alias("until_offset"),
        F.count("*").alias("records"),
    )


def gap_report(records: DataFrame, block_size: int = 1 << 16) -> DataFrame:
    """Per topic partition: first and last offset, records, missing offsets
    and gaps.  A gap lies before every offset that does not follow the one
    before it; neighbours are compared inside blocks of ``block_size``
    offsets, then the edges of neighbouring blocks."""
    part = ["topic", "partition"]
    in_block = Window.partitionBy(*part, "_block").orderBy("offset")
    opens = lambda offset, previous: F.coalesce((offset - previous > 1).cast("bigint"), F.lit(0))
    blocks = (
        records.select(*part, "offset", F.floor(F.col("offset") / block_size).alias("_block"))
        .withColumn("_gap", opens(F.col("offset"), F.lag("offset").over(in_block)))
        .groupBy(*part, "_block")
        .agg(F.min("offset").alias("first"), F.max("offset").alias("last"), F.count("*").alias("n"), F.sum("_gap").alias("_gaps"))
    )
    before = F.lag("last").over(Window.partitionBy(*part).orderBy("_block"))
    spans = blocks.withColumn("_gaps", F.col("_gaps") + opens(F.col("first"), before)).groupBy(*part).agg(
        F.min("first").alias("first_offset"), F.max("last").alias("last_offset"), F.sum("n").alias("records"),
        F.sum("_gaps").alias("gaps"),
    )
    missing = F.col("last_offset") - F.col("first_offset") + 1 - F.col("records")
    return spans.select(*part, "first_offset", "last_offset", "records", missing.alias("missing"), "gaps")


def latest_commits(commits: DataFrame) -> DataFrame:
    """Each group's latest commit per topic partition: largest
    ``committed_at``, then largest offset.  A reset to an earlier offset still
    counts."""
    return commits.groupBy("group_id", "topic", "partition").agg(
        F.max(F.struct("committed_at", "committed_offset")).alias("c")
    ).select("group_id", "topic", "partition", "c.committed_offset", "c.committed_at")


def partition_ends(records: DataFrame) -> DataFrame:
    """First offset and log end (largest offset + 1) per topic partition."""
    return records.groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"), (F.max("offset") + 1).alias("log_end"), F.count("*").alias("records")
    )


def consumer_lag(latest: DataFrame, records: DataFrame) -> DataFrame:
    """Per group and partition with a commit: log end, lag in offsets and the
    records at or after the committed position.  The log is read once: the
    commits are size-checked and broadcast to it."""
    commit = ["group_id", "topic", "partition", "committed_offset", "committed_at"]
    found = records.select("topic", "partition", "offset").join(
        bounded_broadcast(latest.select(*commit)), ["topic", "partition"]
    )
    return found.groupBy(*commit).agg(
        (F.max("offset") + 1).alias("log_end"),
        F.count_if(F.col("offset") >= F.col("committed_offset")).alias("records_behind"),
    ).select(
        "group_id",
        "topic",
        "partition",
        "committed_offset",
        "committed_at",
        "log_end",
        (F.col("log_end") - F.col("committed_offset")).alias("offset_lag"),
        "records_behind",
    )


def restart_positions(latest: DataFrame, records: DataFrame, consumers: DataFrame) -> DataFrame:
    """Start offset of each consuming group on every partition of its topic:
    the latest commit, or the policy's offset (``earliest``: first offset,
    ``latest``: log end).  Commits for partitions absent from the log are
    ignored."""
    ends = partition_ends(records)
    plan = consumers.join(ends, "topic")
    joined = plan.join(latest, ["group_id", "topic", "partition"], "left")
    policy_offset = F.when(F.col("policy") == "earliest", F.col("first_offset")).otherwise(F.col("log_end"))
    return joined.select(
        "group_id",
        "topic",
        "partition",
        F.coalesce(F.col("committed_offset"), policy_offset).alias("start_offset"),
        F.when(F.col("committed_offset").isNotNull(), F.lit("committed")).otherwise(F.col("policy")).alias("source"),
    )


def from_positions(records: DataFrame, positions: DataFrame) -> DataFrame:
    """Records at or after their partition's start offset (a resume)."""
    starts = positions.select("topic", "partition", "start_offset")
    return records.join(bounded_broadcast(starts), ["topic", "partition"]).filter(
        F.col("offset") >= F.col("start_offset")
    ).drop("start_offset")

