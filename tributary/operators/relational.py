"""Joins and aggregates of the transaction jobs.

The enrichment job joins each message to *every* history row of its customer
and sums the message amount per city over the joined rows, so a message
counts once per history row.  Materialising that join multiplies the busiest
customer's messages by its history.  The sums here get the same figures
without the fan-out: history is first reduced to one row per customer with its
row count ``n``, messages are reduced per ``(group, customer)``, and the join is
one-to-one, contributing ``amount * n``.  Both reductions aggregate on the map
side before their shuffle, which also defuses a hot customer.

Join strategy is left to Catalyst and AQE: the per-customer history counts are
broadcast at runtime when their measured size is small, and sort-merge joined
(with skew splitting) when not.  Nothing forces a broadcast of history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tributary.operators.ordered import exclusive_prefix_sum
from tributary.streaming.checkpoints import cut_lineage

JOINED_COLUMNS = ("txnno", "custid", "city", "firstname", "amount", "transactamt")


def history_counts(history: DataFrame, key: str = "custno") -> DataFrame:
    """Rows per customer of the history table (repeated rows each count; a
    null customer never matches)."""
    return history.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("history_rows"))


def enrich(messages: DataFrame, history: DataFrame, left_key: str = "custid", right_key: str = "custno",
           keep: Sequence[str] = ("txnno", "custid", "city", "firstname", "amount", "transactamt")) -> DataFrame:
    """Stream-static inner equi-join: one row per pair of a message and a
    history row with ``custno = custid``.  Many-to-many; null and unmatched
    keys drop."""
    joined = messages.join(history, F.col(left_key) == F.col(right_key), "inner")
    return joined.select(*keep)


def joined_sum_by(messages: DataFrame, history: DataFrame, key: str = "city", measure: str = "transactamt",
                  by: Sequence[str] = (), out: str = "transactsum", rows_out: str | None = None) -> DataFrame:
    """``sum(measure)`` over the joined rows of :func:`enrich`, per ``by`` and
    ``key``, computed without materialising the join.  With ``rows_out`` the
    number of joined rows is reported too."""
    per_customer = (
        messages.filter(F.col("custid").isNotNull())
        .groupBy(*by, key, "custid")
        .agg(F.sum(measure).alias("_m"), F.count(measure).alias("_nm"), F.count("*").alias("_msgs"))
    )
    counts = history_counts(history)
    joined = per_customer.join(counts, per_customer["custid"] == counts["custno"], "inner")
    aggs = [
        F.when(F.sum("_nm") > 0, F.sum(F.col("_m") * F.col("history_rows"))).alias(out),
    ]
    if rows_out:
        aggs.append(F.sum(F.col("_msgs") * F.col("history_rows")).alias(rows_out))
    return joined.groupBy(*by, key).agg(*aggs)


def sum_by(df: DataFrame, key: str, measure: str, by: Sequence[str] = (), out: str = "transactsum") -> DataFrame:
    """``sum(measure)`` per ``by`` and ``key``; a null key is its own group."""
    return df.groupBy(*by, key).agg(F.sum(measure).alias(out))


def latest_joined_documents(messages: DataFrame, history: DataFrame, order: Sequence[str] = ("batch_id", "partition", "offset"),
                            version: str | None = None) -> DataFrame:
    """Final state of a store keyed by ``txnno`` that receives every joined row,
    a later message replacing an earlier one.

    For a history row the winning message is its customer's latest message, so
    the store is: latest message per customer (a map-side reduced aggregate),
    joined one-to-one to history, then the latest joined row per ``txnno``
    (ties inside one message: later ``loaded_at``, then larger amount).
    ``version`` names a column for that ranking, by which documents of several
    micro-batches can be ranked.
    """
    payload = ("city", "firstname", "transactamt")
    latest = (
        messages.filter(F.col("custid").isNotNull())
        .groupBy("custid")
        .agg(F.max(F.struct(*[F.col(c) for c in (*order, *payload)])).alias("m"))
    )
    hist = history.select("txnno", "custno", "amount", "loaded_at").filter(F.col("custno").isNotNull())
    joined = hist.join(latest, hist["custno"] == latest["custid"], "inner")
    ranked = joined.select(
        "txnno",
        F.struct(
            *[F.col("m").getField(c).alias(c) for c in order],
            F.col("loaded_at"),
            F.col("amount"),
            F.col("custid"),
            *[F.col("m").getField(c).alias(c) for c in payload],
        ).alias("r"),
    )
    best = ranked.groupBy("txnno").agg(F.max("r").alias("r"))
    return best.select(
        "txnno",
        F.col("r.custid").alias("custid"),
        F.col("r.city").alias("city"),
        F.col("r.firstname").alias("firstname"),
        F.col("r.amount").alias("amount"),
        F.col("r.transactamt").alias("transactamt"),
        *([F.struct(*[F.col(f"r.{c}").alias(c) for c in (*order, "loaded_at", "amount", "custid")]).alias(version)]
          if version else []),
    )


def present_at(history: DataFrame, moments: DataFrame, second: str, out: str) -> DataFrame:
    """For each distinct value of ``moments[second]`` (an epoch second ``b``),
    the number of history rows loaded before the end of that second
    (``loaded_at < b + 1 s``, i.e. whose whole loaded second is at most ``b``).

    History is reduced to row counts per loaded second; those seconds and the
    moments share one time axis, and a two-level prefix sum (day blocks, then
    seconds inside a day) gives the running count.  No task holds more than
    one day of seconds.
    """
    loaded = history.groupBy(
        F.floor(F.unix_micros("loaded_at") / F.lit(1_000_000)).cast("bigint").alias("s")
    ).agg(F.count("*").alias("n"))
    marks = moments.select(F.col(second).cast("bigint").alias("s")).distinct().withColumn("n", F.lit(0).cast("bigint"))
    axis = loaded.unionByName(marks).groupBy("s").agg(F.sum("n").alias("n")).withColumn("_g", F.lit(0))
    prefixed = exclusive_prefix_sum(axis, ["_g"], "s", "n", out="before", block_size=86_400)
    return prefixed.select(F.col("s").alias(second), (F.col("before") + F.col("n")).alias(out))


def snapshot(static: DataFrame) -> DataFrame:
    """The static side as read at start, held across batches and never
    refreshed.

    It is written once to the checkpoint folder: it survives lost executors,
    and a later read of the table by path neither matches it as a cached plan
    nor changes it."""
    return cut_lineage(static)


def snapshot_counts(cached: DataFrame, live: DataFrame) -> DataFrame:
    """One row: rows of the cached snapshot and of the live table, which
    exposes a stale snapshot."""
    return cached.agg(F.count("*").alias("cached_count")).withColumn(
        "live_count", live.agg(F.count("*")).scalar()
    )


def batch_sql(df: DataFrame, query: str, **views: DataFrame) -> DataFrame:
    """Run SQL over a batch: ``{batch}`` in ``query`` names ``df`` (and each
    keyword names another DataFrame), resolved in the batch's own session, so
    it also works inside ``foreachBatch``."""
    return df.sparkSession.sql(query, batch=df, **views)
