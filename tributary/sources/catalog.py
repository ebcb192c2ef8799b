"""Static tables from the session catalog (a Hive metastore when the session
has Hive support) or from a path."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def static_table(spark: SparkSession, name: str, columns: Sequence[str] = ()) -> DataFrame:
    """A catalog table, narrowed to ``columns`` so that only those are read."""
    df = spark.read.table(name)
    return df.select(*columns) if columns else df


def live_table(spark: SparkSession, name: str, columns: Sequence[str] = ()) -> DataFrame:
    """The table as it is now: its file listing is refreshed first, so files
    added since the session first read it are seen (a cached snapshot of the
    table is refreshed too)."""
    spark.catalog.refreshTable(name)
    return static_table(spark, name, columns)
