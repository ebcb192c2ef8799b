"""Ordered operators that stay distributed.

A window over a whole group (``Window.partitionBy(g).orderBy(o)``) sends the
group to one task.  When a group can be huge (one topic partition, one busy
key) the prefix operators below work in two levels: first over coarse
*blocks* of the ordering key, where each group has few rows, then inside each
block.  Top-k needs no such help: Spark limits each partition to ``k`` rows
per group before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def exclusive_prefix(df: DataFrame, group: Sequence[str], order: str, value: str, out: str = "before",
                     block_size: int = 1024, how: str = "sum") -> DataFrame:
    """Adds ``out`` = the ``how`` aggregate (``sum`` or ``max``) of ``value``
    over earlier rows (strictly smaller ``order``) of the same ``group``; null
    for the first row under ``max``, 0 under ``sum``.  ``order`` must be unique
    within a group and an integer (for example a batch id).  Rows are grouped
    into blocks of ``block_size`` consecutive order values so that no task
    holds a whole group: block totals are combined over blocks, then rows are
    combined inside their block.
    """
    agg = {"sum": F.sum, "max": F.max}[how]
    blocked = df.withColumn("_block", F.floor(F.col(order) / F.lit(block_size)))
    per_block = blocked.groupBy(*group, "_block").agg(agg(value).alias("_block_value"))
    w_blocks = Window.partitionBy(*group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    block_offsets = per_block.select(*group, "_block", agg("_block_value").over(w_blocks).alias("_block_before"))
    w_rows = Window.partitionBy(*group, "_block").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    inside = blocked.withColumn("_inside", agg(value).over(w_rows))
    if how == "sum":
        combined = F.coalesce(F.col("_block_before"), F.lit(0)) + F.coalesce(F.col("_inside"), F.lit(0))
    else:
        combined = F.greatest(F.col("_block_before"), F.col("_inside"))
    return (
        inside.join(block_offsets, [*group, "_block"])
        .withColumn(out, combined)
        .drop("_block", "_inside", "_block_before")
    )


def exclusive_prefix_sum(df: DataFrame, group: Sequence[str], order: str, value: str, out: str = "before",
                         block_size: int = 1024) -> DataFrame:
    """:func:`exclusive_prefix` with ``sum``."""
    return exclusive_prefix(df, group, order, value, out, block_size, "sum")


def top_k(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """First ``k`` rows of each group under ``order`` (a total order), with
    ``rank`` 1..k.  Spark plans ``row_number() <= k`` with a partial
    per-partition limit before the shuffle on ``group`` (``WindowGroupLimit``),
    so a group receives at most ``k`` rows from each input partition however
    many rows it has."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).filter(F.col(rank) <= k)


def count_smaller(df: DataFrame, value: str, out: str, width: float) -> DataFrame:
    """Adds ``out``: how many rows have a strictly smaller ``value``, a number
    that is never null.  Equal values are counted together, and running sums
    go over blocks of this ``width`` first, so no task orders all rows."""
    bound = float(1 << 62)
    block = F.floor(F.greatest(F.lit(-bound), F.least(F.lit(bound), F.col(value).cast("double") / width)))
    per_value = df.groupBy(value).agg(F.count("*").alias("_n")).withColumn("_block", block)
    earlier = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = per_value.groupBy("_block").agg(F.sum("_n").alias("_total")).select(
        "_block", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_blocks_before"))
    inside = Window.partitionBy("_block").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    smaller = per_value.withColumn("_inside", F.coalesce(F.sum("_n").over(inside), F.lit(0))).join(blocks, "_block")
    return df.join(smaller.select(value, (F.col("_blocks_before") + F.col("_inside")).alias(out)), value)


def scalar(df: DataFrame) -> Column:
    """A one-row, one-column aggregate as a scalar subquery."""
    return df.scalar()
