"""Operators that relate rows by time or position: what was valid when, what
came before, which rows belong to one session, which fall into which range.

A key may hold a large part of all rows, so none of them orders a whole key in
one task.  The axis is cut into blocks; inside a block rows are ordered, and
between blocks only one row per key and block, or session, is carried on.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tributary.streaming.checkpoints import staged

MICROS = 1_000_000
BLOCK_SECONDS = 3600


def seconds_between(later: str | Column, earlier: str | Column) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)).cast("double") / MICROS


def time_block(time: str, seconds: int) -> Column:
    return F.floor(F.unix_micros(time) / F.lit(seconds * MICROS))


def previous_value(df: DataFrame, group: Sequence[str], order: Sequence[str], value: str, out: str,
                   block: Column) -> DataFrame:
    """Adds ``out``: the last ``value`` that isn't null of the rows before, in
    the same ``group`` and by ``order``.  ``block`` must never fall along this
    order.  Rows with equal order see each other in any order."""
    blocked = df.withColumn("_block", block)
    ends = blocked.groupBy(*group, "_block").agg(
        F.max(F.when(F.col(value).isNotNull(), F.struct(F.struct(*order), F.col(value).alias("value"))))["value"].alias("_end"))
    earlier = Window.partitionBy(*group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(*[F.col(g).alias(f"_{g}") for g in group], F.col("_block").alias("_at"),
                          F.last("_end", ignorenulls=True).over(earlier).alias("_carried"))
    inside = Window.partitionBy(*group, "_block").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    same = F.col("_block") == F.col("_at")
    for g in group:
        same = same & F.col(g).eqNullSafe(F.col(f"_{g}"))
    near = blocked.withColumn("_near", F.last(value, ignorenulls=True).over(inside))
    return near.join(carried, same).select(*df.columns, F.coalesce("_near", "_carried").alias(out))


def as_of_join(left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str, out: str = "valid",
               block_seconds: int = BLOCK_SECONDS) -> DataFrame:
    """Every row of ``left`` with ``out``: the row of ``right`` with the same
    ``key`` that was the latest at its time, as a struct, or null.  A row of
    the same moment is valid already; of several the largest counts.  Null keys
    and times have no match."""
    no_left, no_right = (F.lit(None).cast(df.schema) for df in (left, right))
    axis = right.filter(F.col(key).isNotNull() & F.col(right_time).isNotNull()).select(
        F.col(key).alias("_key"), F.col(right_time).alias("_time"), F.lit(0).alias("_side"), no_left.alias("_left"),
        F.struct(*right.columns).alias("_right"))
    axis = axis.unionByName(left.select(
        F.col(key).alias("_key"), F.col(left_time).alias("_time"), F.lit(1).alias("_side"),
        F.struct(*left.columns).alias("_left"), no_right.alias("_right")))
    found = previous_value(axis, ["_key"], ["_time", "_side", "_right"], "_right", "_valid", time_block("_time", block_seconds))
    # Rows of the left without a time are in no block.
    timeless = left.filter(F.col(left_time).isNull()).select("*", no_right.alias(out))
    return found.filter("_side = 1").select("_left.*", F.col("_valid").alias(out)).unionByName(timeless)


def sessions(events: DataFrame, key: str, time: str, amount: str, gap_seconds: int,
             block_seconds: int = BLOCK_SECONDS) -> DataFrame:
    """Sessions of each ``key``: its events, ended by over ``gap_seconds``
    without one.  ``key``, ``started``, ``ended``, ``messages`` and ``total``
    (the sum of ``amount``).  The order in which events arrive makes no
    difference; those without key or time are left out."""
    def numbered(rows: DataFrame, by: Sequence[str]) -> DataFrame:
        """Rows with the number of their session; every row is a span of time."""
        order = Window.partitionBy(*by).orderBy("started")
        opens = F.coalesce(seconds_between("started", F.lag("ended").over(order)) > gap_seconds, F.lit(False)).cast("int")
        return rows.withColumn("_opens", opens).withColumn("_session", F.sum("_opens").over(order))

    def joined(rows: DataFrame, by: Sequence[str]) -> DataFrame:
        return numbered(rows, by).groupBy(*by, "_session").agg(
            F.min("started").alias("started"), F.max("ended").alias("ended"), F.sum("messages").alias("messages"),
            F.sum("total").alias("total")).drop("_session")

    moments = events.filter(F.col(key).isNotNull() & F.col(time).isNotNull()).groupBy(key, F.col(time).alias("started")).agg(
        F.count("*").alias("messages"), F.sum(amount).alias("total"))
    spans = moments.withColumn("ended", F.col("started")).withColumn("_block", time_block("started", block_seconds))
    return joined(joined(spans, [key, "_block"]).drop("_block"), [key])


def range_join(points: DataFrame, ranges: DataFrame, on: Sequence[str], point: str, low: str, high: str,
               width: int) -> DataFrame:
    """Pairs of rows that agree in ``on`` and have ``low <= point < high``, all
    whole numbers.  Both sides meet in cells of this ``width``, so a range
    costs a row per cell it touches and no pair outside them is made."""
    cell = lambda c: F.floor(c / F.lit(width))
    touched = ranges.filter(F.col(low) < F.col(high)).withColumn(
        "_cell", F.explode(F.sequence(cell(F.col(low)), cell(F.col(high) - 1))))
    return points.withColumn("_cell", cell(F.col(point))).join(touched, [*on, "_cell"]).filter(
        (F.col(low) <= F.col(point)) & (F.col(point) < F.col(high))).drop("_cell")


def latest_reaching(rows: DataFrame, block: str) -> DataFrame:
    """For every row of ``rows`` with a negative ``amount`` the latest row
    before it, of the same ``key``, whose amount is at least as large without
    the sign: ``key``, ``place`` and ``found``, the other's place or null.
    ``place`` is a struct that orders the rows of a key, and ``block`` a column
    that never falls along it.  Nothing is null.

    Only amounts that no later one reaches can still be found, so a block
    passes on these few and the rows that found nothing inside it."""
    place = rows.schema["place"].dataType.simpleString()
    schema = f"key bigint, place {place}, amount double, found {place}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, open_places, depths = None, [], []  # depths: the open amounts, negated, so they rise

        def left_open() -> list[dict]:
            return [{"key": group[0], "place": p, "amount": -d, "found": None}
                    for p, d in zip(open_places, depths, strict=True)]

        for batch in batches:
            out = []
            for key, part, here, amount in zip(*(batch.column(c).to_pylist() for c in ("key", "_part", "place", "amount")),
                                               strict=True):
                if group != (key, part):
                    out += left_open()
                    group, open_places, depths = (key, part), [], []
                if amount < 0:
                    n = bisect_right(depths, amount)
                    out.append({"key": key, "place": here, "amount": amount, "found": open_places[n - 1] if n else None})
                    continue
                while depths and -depths[-1] <= amount:
                    depths.pop()
                    open_places.pop()
                depths.append(-amount)
                open_places.append(here)
            kind = pa.schema([("key", pa.int64()), ("place", batch.schema.field("place").type), ("amount", pa.float64()),
                              ("found", batch.schema.field("place").type)])
            yield pa.RecordBatch.from_pylist(out, schema=kind)
        if group:
            yield pa.RecordBatch.from_pylist(left_open(), schema=kind)

    def searched(part: DataFrame) -> DataFrame:
        return part.repartition("key", "_part").sortWithinPartitions("key", "_part", "place").mapInArrow(run, schema)

    inside = staged(searched(rows.select("key", F.col(block).alias("_part"), "place", "amount")))
    across = searched(inside.filter("found is null").select("key", F.lit(0).alias("_part"), "place", "amount"))
    return inside.filter("found is not null").unionByName(across.filter("amount < 0")).select("key", "place", "found")
