"""Streams that follow each customer over time, in keyed state that expires."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tributary.functions import json as js
from tributary.operators import messages as msg
from tributary.plans.customers import REFUND_SECONDS, SESSION_GAP_SECONDS, SILENCE_SECONDS, purchases_and_refunds
from tributary.plans.transactions import utc_time_of
from tributary.sinks.batch import Sink
from tributary.sinks.keyed import KeyedStore
from tributary.streaming.runner import run_batches

SILENCE = "custid bigint, silent_since timestamp, messages bigint, returned_at timestamp"


def silence_store(path: str) -> KeyedStore:
    """A store for silences, in which a customer's return completes the report."""
    return KeyedStore(path, "silence", compact_every=100)


def follow_silences(seconds: int = SILENCE_SECONDS):
    """State function: the time of a customer's latest message and how many
    there were since the last silence, with a timer that reports the next one
    while it lasts."""
    gap = seconds * 1_000_000

    def moment(micros: int | None) -> pd.Timestamp | None:
        return None if micros is None else pd.Timestamp(micros, unit="us")

    def run(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        last, count = state.get if state.exists else (None, 0)
        found = []
        if state.hasTimedOut:
            found.append((key[0], moment(last), count, None))
        else:
            for micros in sorted(x for frame in frames for x in frame["micros"]):
                if last is not None and micros - last > gap:
                    found.append((key[0], moment(last), count, moment(micros)))
                    count = 0
                last, count = max(micros, last or micros), count + 1
            due = (last + gap) // 1000
            if due > state.getCurrentWatermarkMs():
                state.setTimeoutTimestamp(due)
            else:
                found.append((key[0], moment(last), count, None))
        state.update((last, count))
        yield pd.DataFrame(found, columns=["custid", "silent_since", "messages", "returned_at"]).astype(
            {"silent_since": "datetime64[us]", "returned_at": "datetime64[us]"})

    return run


def silent_customers_job(stream: DataFrame, store: KeyedStore, checkpoint: str, seconds: int = SILENCE_SECONDS,
                         delay: str = "10 seconds", **run) -> StreamingQuery:
    """Reports customers that fall silent once ``seconds`` have passed, and
    completes the report when they return.  ``delay`` is how far the partitions
    of the log may run apart.

    The timers are part of the stream's state and reports are upserts, so a
    restart neither loses nor repeats one."""
    usable = msg.usable_transactions(stream, keep=("timestamp",)).filter("custid is not null")
    found = (
        usable.withWatermark("timestamp", delay).select("custid", "timestamp", F.unix_micros("timestamp").alias("micros"))
        .groupBy("custid").applyInPandasWithState(follow_silences(seconds), SILENCE, "last bigint, count bigint", "update",
                                                  GroupStateTimeout.EventTimeTimeout)
    )

    def write(df: DataFrame, batch_id: int) -> None:
        # A customer can fall silent and return within a batch; each silence is a document.
        store.write_batch(df.withColumn("silence", F.to_json(F.struct("custid", "silent_since"))), batch_id)

    return run_batches(found, write, checkpoint, run.pop("interval", "1 second"), query_name="silent_customers",
                       output_mode="update", **run)


def customer_sessions_job(stream: DataFrame, sink: Sink, checkpoint: str, delay: str = "10 minutes", **run) -> StreamingQuery:
    """Sessions of each customer by the messages' own update time, written once
    no message can change them: ``delay`` after their end.  A message that
    comes later than that is dropped, an earlier one can join two sessions."""
    usable = js.computed_once(msg.usable_transactions(stream, keep=("partition", "offset")), updated=utc_time_of(F.col("updts")))
    # Messages exactly one gap apart belong together, and a window's end is exclusive.
    window = F.session_window("updated", f"{SESSION_GAP_SECONDS} seconds 1 microseconds")
    found = (
        usable.filter("custid is not null and updated is not null").withWatermark("updated", delay).groupBy("custid", window.alias("w"))
        .agg(F.max("updated").alias("ended"), F.count("*").alias("messages"), F.sum("transactamt").alias("total"))
        .select("custid", F.col("w.start").alias("started"), "ended", "messages", "total")
    )
    return run_batches(found, sink, checkpoint, run.pop("interval", "1 second"), query_name="customer_sessions",
                       output_mode="append", **run)


def quick_refunds_job(stream: DataFrame, sink: Sink, checkpoint: str, seconds: int = REFUND_SECONDS,
                      delay: str = "10 seconds", **run) -> StreamingQuery:
    """Matches refunds with purchases of the same customer and amount in the
    ``seconds`` before, whichever the log delivers first.  State holds each side
    only as long as a partner can still come; ``delay`` is how far the
    partitions of the log may run apart."""
    purchases, refunds = purchases_and_refunds(msg.usable_transactions(stream, keep=("timestamp",)))
    bought, back = purchases.withWatermark("bought_at", delay).alias("p"), refunds.withWatermark("refund_at", delay).alias("r")
    near = F.expr(f"r.custid = p.custid and r.amount = p.amount and r.refund_at >= p.bought_at "
                  f"and r.refund_at <= p.bought_at + interval {seconds} seconds")
    found = bought.join(back, near).select("p.custid", "p.amount", "bought_at", "refund_at")
    return run_batches(found, sink, checkpoint, run.pop("interval", "1 second"), query_name="quick_refunds",
                       output_mode="append", **run)
