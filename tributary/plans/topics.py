"""Jobs over the message-log tables: word counts and log audits.

Records carry the Kafka source's columns.  ``(topic, partition, offset)``
identifies a record.  Batches are ``floor(epoch seconds / interval)`` of the
record timestamp, with the trigger interval of the topic's consuming job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.functions import unicode as uc
from tributary.functions.text import batch_of, utf8_text
from tributary.operators import offsets as off
from tributary.operators import ordered, temporal
from tributary.operators import text as ops
from tributary.sources.tables import TOPIC_INTERVALS, all_topics, read_table
from tributary.streaming.checkpoints import staged

WORD_BATCH_SECONDS = TOPIC_INTERVALS["word-lines"]

# Consuming jobs: group, topic and start policy when no position is stored.
CONSUMERS = (
    ("wordcount-app", "word-lines", "earliest"),
    ("txn-enricher", "txn-events", "latest"),
    ("txn-audit", "txn-events", "latest"),
    ("profile-indexer", "user-profiles", "latest"),
)


def word_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    records = read_table(spark, tables_dir, "word_topic", "value", "timestamp")
    return records.select(
        batch_of(F.col("timestamp"), WORD_BATCH_SECONDS).alias("batch_id"),
        F.col("timestamp"),
        utf8_text(F.col("value")).alias("value"),
    )


def kafka_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per 10-second batch of the word-lines topic, occurrences of each token;
    a tombstone gives no token."""
    lines = word_lines(spark, tables_dir).select("batch_id", "value")
    return ops.token_counts(lines, "value", by=("batch_id",)).select("batch_id", "token", "count")


def windowed_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts in 30-second windows sliding every 10 seconds on record
    time; a record counts in each of its three windows, late ones included."""
    lines = word_lines(spark, tables_dir).select("timestamp", "value")
    toks = ops.tokens(lines, "value", keep=["timestamp"])
    windowed = toks.select(F.window("timestamp", "30 seconds", "10 seconds").start.alias("window_start"), "token")
    return windowed.groupBy("window_start", "token").count()


def heavy_hitter_tokens(spark: SparkSession, tables_dir: str, support: float = 0.01) -> DataFrame:
    """Tokens making up at least ``support`` of all tokens on the word-lines
    topic.  Counts are exact (a map-side combined ``groupBy``), so the
    reported estimate has no error; the total is a scalar subquery."""
    lines = word_lines(spark, tables_dir).select("value")
    counts = ops.token_counts(lines, "value")
    total = ordered.scalar(counts.agg(F.sum("count")))
    return counts.filter(F.col("count") >= F.lit(support) * total).select(
        "token", F.col("count").cast("double").alias("count_estimate")
    )


def trending_words(spark: SparkSession, tables_dir: str, minutes: int = 10, k: int = 10) -> DataFrame:
    """For every ten minutes of the word-lines topic the ten words whose share
    of all words rose most since the ten minutes before.  Words are compared
    without case, Unicode composition and trailing punctuation."""
    lines = word_lines(spark, tables_dir).filter("value is not null")
    repeats = lines.groupBy(batch_of(F.col("timestamp"), 60 * minutes).alias("slot"), "value").agg(F.count("*").alias("n"))
    counts = staged(repeats.select("slot", "n", F.explode(uc.normal_tokens("value")).alias("token")).groupBy("slot", "token").agg(
        F.sum("n").alias("count")))
    totals = counts.groupBy("slot").agg(F.sum("count").alias("total"))
    later = lambda df, *names: df.select((F.col("slot") + 1).alias("slot"), *names)
    before = later(totals, F.col("total").alias("previous_total"))
    known = later(counts, "token", F.col("count").alias("previous"))
    both = counts.join(totals.join(before, "slot"), "slot").join(known, ["slot", "token"], "left").fillna(0, ["previous"])
    # Compared as whole numbers, so that equal rises tie exactly.
    exact = lambda a, b: F.col(a).cast("decimal(19,0)") * F.col(b).cast("decimal(19,0)")
    rising = both.withColumn("rise", exact("count", "previous_total") - exact("previous", "total")).filter("rise > 0")
    return ordered.top_k(rising, ["slot"], [F.desc("rise"), F.asc("token")], k).select(
        F.timestamp_seconds(F.col("slot") * 60 * minutes).alias("window_start"), F.col("rank").cast("int").alias("rank"), "token",
        "count", (F.col("count") / F.col("total")).alias("share"), (F.col("previous") / F.col("previous_total")).alias("previous_share"))


def _with_topic_batch(records: DataFrame) -> DataFrame:
    interval = F.lit(None).cast("int")
    for topic, seconds in TOPIC_INTERVALS.items():
        interval = F.when(F.col("topic") == topic, F.lit(seconds)).otherwise(interval)
    return records.withColumn(
        "batch_id", F.floor(F.unix_micros("timestamp") / (interval * F.lit(1_000_000))).cast("bigint")
    )


def topic_offset_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic, batch and partition read: the half-open offset range and
    its record count (tombstones included)."""
    records = _with_topic_batch(all_topics(spark, tables_dir, "topic", "partition", "offset", "timestamp"))
    return off.offset_ranges(records, by=("topic", "batch_id")).select(
        "topic", "batch_id", "partition", "from_offset", "until_offset", "records"
    )


def topic_batch_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic and batch: records, value bytes and partitions with data."""
    records = _with_topic_batch(all_topics(spark, tables_dir, "topic", "partition", "value", "timestamp"))
    return records.groupBy("topic", "batch_id").agg(
        F.count("*").alias("records"),
        F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("bigint").alias("value_bytes"),
        F.countDistinct("partition").alias("partitions"),
    )


def offset_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: offset span, records, missing offsets and the
    number of gaps (maximal runs of missing offsets)."""
    records = all_topics(spark, tables_dir, "topic", "partition", "offset")
    return off.gap_report(records)


def partition_skew_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: records, value bytes, null keys, tombstones and
    share of the topic's records."""
    records = all_topics(spark, tables_dir, "topic", "partition", "key", "value")
    per_part = records.groupBy("topic", "partition").agg(
        F.count("*").alias("records"),
        F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("bigint").alias("value_bytes"),
        F.sum(F.col("key").isNull().cast("bigint")).alias("null_keys"),
        F.sum(F.col("value").isNull().cast("bigint")).alias("tombstones"),
    )
    per_topic = per_part.groupBy("topic").agg(F.sum("records").alias("_topic_records"))
    return per_part.join(per_topic, "topic").select(
        "topic", "partition", "records", "value_bytes", "null_keys", "tombstones",
        (F.col("records") / F.col("_topic_records")).alias("share"),
    )


def hot_message_keys(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent non-null keys of each topic with their share of
    the topic's records (null keys included in the denominator).

    One aggregate per ``(topic, key)`` feeds both the ranking and the topic
    totals (so the topics are scanned once); the null key is ranked last and
    dropped after ranking.  The ranking keeps at most ``k`` keys per topic
    from each partition before its shuffle, so no task ranks all keys of a
    topic."""
    records = all_topics(spark, tables_dir, "topic", "key")
    per_key = records.groupBy("topic", "key").agg(F.count("*").alias("records"))
    per_topic = per_key.groupBy("topic").agg(F.sum("records").alias("_topic_records"))
    ranked = ordered.top_k(
        per_key,
        ["topic"],
        [F.col("key").isNull().asc(), F.col("records").desc(), F.col("key").asc()],
        k,
    ).filter(F.col("key").isNotNull())
    return ranked.join(per_topic, "topic").select(
        "topic",
        F.col("rank").cast("int").alias("rank"),
        utf8_text(F.col("key")).alias("key"),
        "records",
        (F.col("records") / F.col("_topic_records")).alias("share"),
    )


def latest_commits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return off.latest_commits(
        read_table(spark, tables_dir, "consumer_offsets", "group_id", "topic", "partition", "committed_offset",
                   "committed_at")
    )


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per group and partition: latest commit, log end, lag in offsets and in
    records."""
    records = all_topics(spark, tables_dir, "topic", "partition", "offset")
    return off.consumer_lag(latest_commits(spark, tables_dir), records)


def restart_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each consuming job resumes: the stored position, or the start
    policy's offset for a partition without one."""
    records = all_topics(spark, tables_dir, "topic", "partition", "offset")
    return restart_positions(spark, tables_dir, records)


def restart_positions(spark: SparkSession, tables_dir: str, records: DataFrame, group_id: str | None = None) -> DataFrame:
    """Restart positions in the topics that ``records`` hold, of one consuming
    job or of all."""
    chosen = [c for c in CONSUMERS if group_id in (None, c[0])]
    consumers = spark.createDataFrame(chosen, "group_id string, topic string, policy string")
    return off.restart_positions(latest_commits(spark, tables_dir), records, consumers)


COMMIT = ("group_id", "topic", "partition", "committed_at", "committed_offset")


def commit_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per commit, the records between the group's previous position and its
    own, and how long they had waited in the log.  A commit that goes back
    covers none, and what is read again counts again."""
    records = all_topics(spark, tables_dir, "topic", "partition", "offset", "timestamp")
    order = Window.partitionBy("group_id", "topic", "partition").orderBy("committed_at", "committed_offset")
    ends = off.partition_ends(records).select("topic", "partition", "first_offset", "log_end")
    commits = (
        read_table(spark, tables_dir, "consumer_offsets", *COMMIT).distinct()
        .withColumn("_before", F.lag("committed_offset").over(order)).join(ends, ["topic", "partition"])
        .withColumn("_low", F.greatest("_before", "first_offset")).withColumn("_high", F.least("committed_offset", "log_end"))
    )
    wait = temporal.seconds_between("committed_at", "timestamp")
    found = temporal.range_join(records, commits, ["topic", "partition"], "offset", "_low", "_high", width=4096)
    waits = found.groupBy(*COMMIT).agg(F.count("*").alias("records"), F.avg(wait).alias("mean_wait"), F.max(wait).alias("max_wait"))
    return commits.select(*COMMIT).join(waits, [*COMMIT], "left").select(
        *COMMIT, F.coalesce("records", F.lit(0)).cast("bigint").alias("records"), "mean_wait", "max_wait")


def keys_in_several_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-null message keys that occur in more than one partition of their
    topic (a producer that partitions by key never does this)."""
    records = all_topics(spark, tables_dir, "topic", "partition", "key").filter(F.col("key").isNotNull())
    per_key = records.groupBy("topic", "key").agg(
        F.countDistinct("partition").alias("partitions"), F.count("*").alias("records")
    )
    return per_key.filter(F.col("partitions") > 1).select(
        "topic", utf8_text(F.col("key")).alias("key"), "partitions", "records"
    )


def out_of_order_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose timestamp is earlier than that of some lower offset of the
    same topic partition, with how far they lag the latest earlier timestamp.
    The running maximum over offsets is computed in blocks of offsets, so no
    task orders a whole partition."""
    records = all_topics(spark, tables_dir, "topic", "partition", "offset", "timestamp").withColumn(
        "_t", F.unix_micros("timestamp")
    )
    prior = ordered.exclusive_prefix(records, ["topic", "partition"], "offset", "_t", out="_prior", how="max",
                                     block_size=1 << 20)
    return prior.filter(F.col("_t") < F.col("_prior")).select(
        "topic", "partition", "offset", "timestamp",
        ((F.col("_prior") - F.col("_t")).cast("double") / 1_000_000).alias("lag_seconds"),
    )


def consumer_commit_resets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commits that move a group's position on a partition back below its
    previous commit (a reset), with how many offsets the group will re-read.
    Commits are ordered by time, then offset, per group and partition; a
    commit log holds few rows per partition, so one window per partition is
    small."""
    commits = read_table(spark, tables_dir, "consumer_offsets", "group_id", "topic", "partition",
                         "committed_offset", "committed_at")
    w = Window.partitionBy("group_id", "topic", "partition").orderBy("committed_at", "committed_offset")
    with_prev = commits.withColumn("previous_offset", F.lag("committed_offset").over(w))
    return with_prev.filter(F.col("committed_offset") < F.col("previous_offset")).select(
        "group_id", "topic", "partition", "committed_at", "committed_offset", "previous_offset",
        (F.col("previous_offset") - F.col("committed_offset")).alias("rewound_offsets"),
    )
