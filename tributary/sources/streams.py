"""Streaming sources.

* :func:`file_lines` -- one row per line of each file placed in a folder
  (files already there at start are read too, which makes runs repeatable).
* :func:`line_feed` -- a ``value: string`` stream from a TCP socket, or from a
  folder or message log when one socket can neither scale nor replay.
* :func:`kafka_stream` -- a Kafka subscription; offsets are tracked by the
  query checkpoint (Kafka's consumer-group settings are not accepted by the
  structured source, so none are passed).
* :func:`log_table_stream` -- a folder of Parquet files with the Kafka
  source's columns, read as a stream: the same records a Kafka topic gives.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

KAFKA_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# Consumer settings the structured Kafka source rejects; offsets live in the
# query checkpoint instead.
UNSUPPORTED_KAFKA_OPTIONS = (
    "group.id",
    "auto.offset.reset",
    "enable.auto.commit",
    "key.deserializer",
    "value.deserializer",
)


def file_lines(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
               glob: str | None = None) -> DataFrame:
    """Lines of the text files in ``path`` as a ``value`` column, with the
    source file's path."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(path).withColumn("file_path", F.col("_metadata.file_path")).withColumn(
        "file_modified", F.col("_metadata.file_modification_time")
    )


def line_feed(spark: SparkSession, fmt: str = "socket", options: Mapping[str, str] | None = None,
              path: str | None = None) -> DataFrame:
    """A stream of text lines as ``value``: ``socket`` (``host``, ``port``),
    ``text`` (a folder) or ``kafka`` (values cast to text)."""
    opts = dict(options or {})
    if fmt == "kafka":
        return spark.readStream.format("kafka").options(**opts).load().select(F.col("value").cast("string"))
    reader = spark.readStream.format(fmt).options(**opts)
    return reader.load(path) if path else reader.load()


def kafka_options(servers: str | list[str], topics: str | list[str], starting_offsets: str = "latest",
                  max_offsets_per_trigger: int | None = None, extra: Mapping[str, str] | None = None) -> dict:
    """Options of the structured Kafka source: brokers, topics, start policy
    and rate limit."""
    extra = dict(extra or {})
    bad = [k for k in extra if k.removeprefix("kafka.") in UNSUPPORTED_KAFKA_OPTIONS]
    if bad:
        raise ValueError(f"options not accepted by the structured Kafka source: {bad}")
    opts = {
        "kafka.bootstrap.servers": servers if isinstance(servers, str) else ",".join(servers),
        "subscribe": topics if isinstance(topics, str) else ",".join(topics),
        "startingOffsets": starting_offsets,
    }
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    opts.update(extra)
    return opts


def starting_offsets(positions: DataFrame, partitions: Mapping[str, int] | None = None, otherwise: str = "latest") -> str:
    """``startingOffsets`` for the Kafka source from stored restart positions
    (``topic, partition, start_offset``), so a restarted job resumes where its
    group stopped instead of at the earliest or latest offset.  One row per
    topic partition reaches the driver.

    The source wants every partition of a topic.  ``partitions`` tells how many
    each topic has; those without a position start ``otherwise``: at the
    ``earliest`` or the ``latest`` offset."""
    default = {"earliest": -2, "latest": -1}[otherwise]
    spec = {topic: {str(p): default for p in range(n)} for topic, n in (partitions or {}).items()}
    for row in positions.select("topic", "partition", "start_offset").collect():
        spec.setdefault(row.topic, {})[str(row.partition)] = int(row.start_offset)
    return json.dumps(spec, sort_keys=True)


def kafka_stream(spark: SparkSession, servers: str | list[str], topics: str | list[str],
                 starting_offsets: str = "latest", max_offsets_per_trigger: int | None = None,
                 extra: Mapping[str, str] | None = None) -> DataFrame:
    """A Kafka subscription with the source's columns (``key, value, topic,
    partition, offset, timestamp, timestampType``)."""
    opts = kafka_options(servers, topics, starting_offsets, max_offsets_per_trigger, extra)
    return spark.readStream.format("kafka").options(**opts).load()


def log_table_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files with the Kafka source's columns, read as a stream."""
    reader = spark.readStream.schema(KAFKA_SCHEMA).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)
