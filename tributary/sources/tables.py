"""Table readers.

Every job reads Parquet tables from one folder, ``<tables_dir>/<name>.parquet``.
Callers select the columns they need right after the read so that Catalyst
prunes the scan (``ReadSchema``) and pushes filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TOPIC_COLUMNS = ("key", "value", "topic", "partition", "offset", "timestamp", "timestampType")

# Message-log tables and the topic each one holds.
TOPIC_TABLES = {
    "word_topic": "word-lines",
    "txn_topic": "txn-events",
    "profile_topic": "user-profiles",
}

# Trigger interval of each topic's consuming job, in seconds.
TOPIC_INTERVALS = {
    "word-lines": 10,
    "txn-events": 1,
    "user-profiles": 1,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, *columns: str) -> DataFrame:
    """Read one table; with ``columns`` the scan only reads those."""
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df


def all_topics(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """The three message-log tables as one DataFrame (same Kafka columns)."""
    cols = columns or TOPIC_COLUMNS
    frames = [read_table(spark, tables_dir, name, *cols) for name in TOPIC_TABLES]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out
