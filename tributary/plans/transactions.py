"""Jobs over transaction messages (``txn_topic``) and the static history
(``txn_history``).

A transaction batch is one second of record time.  A message is usable when
its value is one complete JSON object in which ``custid`` (if present and not
null) is an integer and ``transactamt`` a number; everything else is dropped
whole.  The enrichment job joins each usable message to every history row of
its customer and totals the message amounts per city over the joined rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.functions import json as js
from tributary.functions import pyjson
from tributary.functions import unicode as uc
from tributary.functions.text import batch_of, utf8_text
from tributary.operators import messages as msg
from tributary.operators import offsets as off
from tributary.operators import ordered
from tributary.operators import relational as rel
from tributary.plans import topics
from tributary.sinks.keyed import KeyedStore
from tributary.sources.tables import read_table
from tributary.streaming.checkpoints import staged

TXN_BATCH_SECONDS = 1
HISTORY_COLUMNS = ("txnno", "txndate", "custno", "amount", "category", "product", "spendby", "loaded_at")


def txn_records(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    cols = columns or ("key", "value", "topic", "partition", "offset", "timestamp")
    return read_table(spark, tables_dir, "txn_topic", *cols)


def history(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, tables_dir, "txn_history", *(columns or ("txnno", "custno", "amount", "loaded_at")))


def usable_messages(records: DataFrame) -> DataFrame:
    """Usable messages with ``batch_id``, ``partition``, ``offset`` and
    ``timestamp``."""
    decoded = msg.usable_transactions(records, keep=("partition", "offset", "timestamp"))
    return decoded.withColumn("batch_id", batch_of(F.col("timestamp"), TXN_BATCH_SECONDS))


def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return usable_messages(txn_records(spark, tables_dir, "value", "partition", "offset", "timestamp"))


# ------------------------------------------------------------ decoding

def decoded_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record decoded against the declared schema; a corrupt record has
    all fields null and ``corrupt`` set."""
    records = txn_records(spark, tables_dir, "value", "topic", "partition", "offset")
    return msg.decode_transactions(records, keep=("topic", "partition", "offset"))


def transaction_message_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unusable records with the first reason that rejects each."""
    records = txn_records(spark, tables_dir, "value", "topic", "partition", "offset")
    return msg.transaction_rejects(records, keep=("topic", "partition", "offset"))


# ------------------------------------------------------------ enrichment

def city_sums(messages_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Per batch and city, the sum of message amounts over joined rows."""
    return rel.joined_sum_by(messages_df, history_df, key="city", by=("batch_id",)).select(
        "batch_id", "city", "transactsum"
    )


def transaction_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per 1-second batch and city, message amounts totalled over the joined
    rows (a message counts once per history row of its customer)."""
    return city_sums(messages(spark, tables_dir), history(spark, tables_dir, "custno"))


def enriched_transaction_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final state of the store keyed by ``txnno`` that receives every joined
    row, the row of the latest message winning."""
    return rel.latest_joined_documents(messages(spark, tables_dir), history(spark, tables_dir))


def transaction_history_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every joined row of a usable message and a history row of its
    customer, before aggregation."""
    m = messages(spark, tables_dir).select("batch_id", "partition", "offset", "custid", "city", "firstname",
                                          "transactamt")
    h = history(spark, tables_dir, "txnno", "custno", "amount")
    return m.join(h, m["custid"] == h["custno"], "inner").select(
        "batch_id", "partition", "offset", "txnno", "custid", "city", "firstname", "amount", "transactamt"
    )


def city_running_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city over all batches: joined-row amount total and joined rows."""
    return rel.joined_sum_by(
        messages(spark, tables_dir), history(spark, tables_dir, "custno"), key="city", rows_out="joined_rows"
    ).select("city", "transactsum", "joined_rows")


def transaction_enrichment_live_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As the enrichment sums, but a message joins only history rows loaded at
    or before its arrival.  Loads and arrivals of a customer share one time
    axis, on which a running count tells each arrival how many rows it joins."""
    # Twice the time, so that an arrival comes right after a load of the same moment.
    arrival = (2 * F.unix_micros("timestamp") + 1).alias("_at")
    m = staged(messages(spark, tables_dir).filter(F.col("custid").isNotNull()).groupBy("custid", arrival, "batch_id", "city").agg(
        F.sum("transactamt").alias("transactamt")))
    loads = (
        history(spark, tables_dir, "custno", "loaded_at")
        .filter(F.col("custno").isNotNull() & F.col("loaded_at").isNotNull())
        .groupBy(F.col("custno").alias("custid"), (2 * F.unix_micros("loaded_at")).alias("_at"))
        .agg(F.count("*").alias("_rows"))
    )
    axis = loads.unionByName(m.select("custid", "_at").distinct().withColumn("_rows", F.lit(0).cast("bigint")))
    counts = ordered.exclusive_prefix_sum(axis, ["custid"], "_at", "_rows", out="n", block_size=120_000_000)
    joined = m.join(counts.filter("n > 0").select("custid", "_at", "n"), ["custid", "_at"])
    return joined.groupBy("batch_id", "city").agg(
        F.when(F.count("transactamt") > 0, F.sum(F.col("transactamt") * F.col("n"))).alias("transactsum")
    )


def resume_records(spark: SparkSession, tables_dir: str, group_id: str, topic: str, table: str,
                   columns: tuple[str, ...]) -> DataFrame:
    """Records of ``table``, which holds ``topic``, at or after the group's
    restart positions."""
    records = read_table(spark, tables_dir, table, "topic", *columns).filter(F.col("topic") == topic)
    return off.from_positions(records, topics.restart_positions(spark, tables_dir, records, group_id))


def transaction_enrichment_resume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The enrichment sums over what a restarted ``txn-enricher`` reads: each
    partition from its committed position (log end without one)."""
    records = resume_records(spark, tables_dir, "txn-enricher", "txn-events", "txn_topic",
                             ("value", "partition", "offset", "timestamp"))
    return city_sums(usable_messages(records), history(spark, tables_dir, "custno"))


def history_snapshot_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per transaction batch: history rows in the snapshot cached at the end of
    the first batch, and rows present at the end of this batch."""
    batches = staged(
        txn_records(spark, tables_dir, "timestamp")
        .select(batch_of(F.col("timestamp"), TXN_BATCH_SECONDS).alias("batch_id"))
        .distinct()
    )
    present = rel.present_at(history(spark, tables_dir, "loaded_at"), batches, "batch_id", "live_count")
    live = staged(batches.join(present, "batch_id"))
    first = ordered.scalar(batches.agg(F.min("batch_id")))
    cached = ordered.scalar(live.filter(F.col("batch_id") == first).select("live_count"))
    return live.select("batch_id", cached.alias("cached_count"), "live_count")


# ------------------------------------------------------------ message profiles

def city_message_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per exact city: usable messages, amount total and null amounts, each
    message counted once (no history join)."""
    return messages(spark, tables_dir).groupBy("city").agg(
        F.count("*").alias("messages"),
        F.sum("transactamt").alias("transactsum"),
        F.sum(F.col("transactamt").isNull().cast("bigint")).alias("null_amounts"),
    )


def unmatched_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable messages that the history join drops: null customer, or no
    history row for it."""
    m = messages(spark, tables_dir)
    customers = history(spark, tables_dir, "custno").filter(F.col("custno").isNotNull()).distinct()
    return m.join(customers, m["custid"] == customers["custno"], "left_anti").select(
        "partition", "offset", "custid", "city", "transactamt"
    )


def customer_message_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer id: messages, amount total and extremes, first and last
    arrival."""
    m = messages(spark, tables_dir).filter(F.col("custid").isNotNull())
    return m.groupBy("custid").agg(
        F.count("*").alias("messages"),
        F.sum("transactamt").alias("total"),
        F.min("transactamt").alias("min_amount"),
        F.max("transactamt").alias("max_amount"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )


def join_fanout_by_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer: messages, history rows and the joined rows they make,
    with each customer's share of all joined rows."""
    per_customer = (
        messages(spark, tables_dir).filter(F.col("custid").isNotNull()).groupBy("custid").agg(
            F.count("*").alias("messages")
        )
    )
    counts = rel.history_counts(history(spark, tables_dir, "custno"))
    fan = per_customer.join(counts, per_customer["custid"] == counts["custno"], "left").select(
        "custid",
        "messages",
        F.coalesce("history_rows", F.lit(0)).cast("bigint").alias("history_rows"),
    ).withColumn("joined_rows", F.col("messages") * F.col("history_rows"))
    total = ordered.scalar(fan.agg(F.sum("joined_rows")))
    return fan.withColumn("share", F.when(total > 0, F.col("joined_rows") / total))


def firstname_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer ids whose messages carry two or more distinct first names."""
    m = messages(spark, tables_dir).filter(F.col("custid").isNotNull() & F.col("firstname").isNotNull())
    return (
        m.groupBy("custid")
        .agg(F.countDistinct("firstname").alias("names"), F.count("*").alias("messages"))
        .filter(F.col("names") >= 2)
    )


def city_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Written city forms that share one normal form (NFC, trimmed, lower
    case) with another form.  The Python normaliser runs on distinct cities
    only."""
    per_city = messages(spark, tables_dir).filter(F.col("city").isNotNull()).groupBy("city").agg(
        F.count("*").alias("messages")
    )
    normal = per_city.withColumn("normal", uc.normal_name(F.col("city")))
    shared = normal.groupBy("normal").agg(F.count("*").alias("_forms")).filter(F.col("_forms") >= 2)
    return normal.join(shared, "normal").select("normal", "city", "messages")


_UPDTS_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:[0-5]\d(?:\.\d{1,6})?\z"


def utc_time_of(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss[.ffffff]`` read as UTC; null for anything else.
    Independent of the session time zone."""
    def part(start: int, length: int, kind: str = "int") -> Column:
        return F.substring(text, start, length).cast(kind)

    ts = F.try_make_timestamp(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2),
                              part(18, 9, "decimal(16,6)"), F.lit("UTC"))
    return F.when(text.rlike(_UPDTS_SHAPE), ts)


def late_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable messages whose own update time lags their arrival by more than
    an hour."""
    m = js.computed_once(messages(spark, tables_dir), updts_ts=utc_time_of(F.col("updts")))
    lag = (F.unix_micros("timestamp") - F.unix_micros("updts_ts")).cast("double") / 1_000_000
    return (
        m.withColumn("lag_seconds", lag)
        .filter(F.col("lag_seconds") > 3600)
        .select("partition", "offset", "custid", F.col("updts_ts").alias("updts"), "lag_seconds")
    )


def amount_quantiles_per_city(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of message amounts per
    city (rank error about 1/accuracy), with the exact count."""
    m = messages(spark, tables_dir).filter(F.col("transactamt").isNotNull())
    q = F.percentile_approx("transactamt", [0.5, 0.9, 0.99], accuracy)
    return m.groupBy("city").agg(F.count("*").alias("n"), q.alias("q")).select(
        "city", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def approx_distinct_customers_per_city(spark: SparkSession, tables_dir: str, lg_k: int = 14) -> DataFrame:
    """Estimated distinct customers per city with a mergeable HLL sketch."""
    m = messages(spark, tables_dir).filter(F.col("custid").isNotNull())
    return m.groupBy("city").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("custid", lg_k)).cast("double").alias("customers_estimate")
    )


# ------------------------------------------------------------ re-sent messages

def _content_keys(df: DataFrame) -> DataFrame:
    """Adds a digest that is equal for equal keys and values, nulls included,
    so that grouping and joining by content moves no messages."""
    part = lambda c: F.coalesce(F.sha2(c, 256), F.lit("-"))
    return df.withColumn("_content", F.sha2(F.concat(part("key"), part("value")), 256))


CONTENT = ["partition", "_content"]


def resent_transaction_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records repeating an earlier record of their partition byte for byte
    (key and value), with the first such record and the delay since it.  The
    first record per content is an aggregate, joined back on the content."""
    records = _content_keys(
        txn_records(spark, tables_dir, "key", "value", "partition", "offset", "timestamp").filter(
            F.col("value").isNotNull()
        )
    ).drop("key", "value")
    firsts = records.groupBy(*CONTENT).agg(F.min(F.struct("offset", "timestamp")).alias("first"))
    return (
        records.join(firsts, CONTENT)
        .filter(F.col("offset") > F.col("first.offset"))
        .select(
            "partition",
            "offset",
            F.col("first.offset").alias("original_offset"),
            ((F.unix_micros("timestamp") - F.unix_micros("first.timestamp")).cast("double") / 1_000_000).alias(
                "delay_seconds"
            ),
        )
    )


def without_resends(records: DataFrame, window_seconds: int = 60) -> DataFrame:
    """Records minus those repeating (same partition, key and value bytes) a
    record at an earlier offset at most ``window_seconds`` earlier.

    Relies on log-append time (timestamps never decrease with offset inside a
    partition).  Records fall into ``window_seconds`` buckets; inside a bucket
    every repeat after the first is within the window, and the first one is
    within it exactly when the previous bucket's latest copy is.  Only
    per-(content, bucket) aggregates are joined, never pairs of records.
    """
    micros = window_seconds * 1_000_000
    keyed = _content_keys(records).withColumn("_bucket", F.floor(F.unix_micros("timestamp") / F.lit(micros)))
    per_bucket = keyed.groupBy(*CONTENT, "_bucket").agg(
        F.min("offset").alias("_first_offset"), F.max("timestamp").alias("_last_ts")
    )
    prev = per_bucket.select(*CONTENT, (F.col("_bucket") + 1).alias("_bucket"), F.col("_last_ts").alias("_prev_ts"))
    flags = per_bucket.join(prev, [*CONTENT, "_bucket"], "left").drop("_last_ts")
    within = (F.unix_micros("timestamp") - F.unix_micros("_prev_ts")) <= F.lit(micros)
    dropped = (F.col("offset") != F.col("_first_offset")) | F.coalesce(within, F.lit(False))
    return (
        keyed.join(flags, [*CONTENT, "_bucket"])
        .filter(~dropped)
        .drop("_content", "_bucket", "_first_offset", "_prev_ts")
    )


def deduplicated_city_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrichment city sums after dropping messages re-sent within 60 s."""
    records = txn_records(spark, tables_dir, "key", "value", "partition", "offset", "timestamp")
    kept = without_resends(records)
    return city_sums(usable_messages(kept), history(spark, tables_dir, "custno"))


# ------------------------------------------------------------ schema

def json_type_name(t: Column, literal: Column) -> Column:
    """JSON value type of a top-level member from its variant schema string;
    numbers are told apart by their literal text (the variant parser stores
    ``133.00`` as a whole decimal)."""
    number = t.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL")
    return (
        F.when(t == "STRING", "string")
        .when(number & literal.rlike(r"^-?[0-9]+$"), "integer")
        .when(number, "fraction")
        .when(t == "BOOLEAN", "boolean")
        .when(t == "VOID", "null")
        .when(t.startswith("OBJECT"), "object")
        .when(t.startswith("ARRAY"), "array")
    )


def member_types(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per record that is one complete JSON object and per distinct
    ``(field, json_type)`` of its top-level members.  The variant parser gives
    exact JSON types; objects with a repeated member name, which it refuses,
    go through a small Python reader instead."""
    text = utf8_text(F.col("value"))
    objects = records.select(*keep, "partition", "offset", text.alias("_text")).filter(js.is_json_object(F.col("_text")))
    parsed = objects.withColumn("_v", F.try_parse_json("_text"))
    literals = F.from_json(F.col("_text"), "map<string,string>", {"mode": "PERMISSIVE"})
    members = (
        parsed.filter(F.col("_v").isNotNull())
        .select(*keep, "partition", "offset", literals.alias("_lits"),
                F.explode(F.col("_v").cast("map<string,variant>")).alias("field", "_m"))
        .select(*keep, "partition", "offset", "field",
                json_type_name(F.schema_of_variant("_m"), F.col("_lits")[F.col("field")]).alias("json_type"))
    )
    repeated = parsed.filter(F.col("_v").isNull()).select(
        *keep, "partition", "offset", F.explode(pyjson.member_types(F.col("_text"))).alias("m")
    ).select(*keep, "partition", "offset", "m.field", "m.json_type")
    return members.unionByName(repeated)


def message_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per top-level field name and JSON value type, the records carrying it."""
    records = txn_records(spark, tables_dir, "value", "partition", "offset")
    return member_types(records).groupBy("field", "json_type").agg(F.count("*").alias("records"))


# Spark type a JSON reader infers from the set of JSON types seen for a field.
def _inferred(types: Column) -> Column:
    def only(*names: str) -> Column:
        return F.size(F.array_except(types, F.array(*[F.lit(t) for t in names]))) == 0

    return (
        F.when(only("null"), "string")
        .when(only("integer", "null"), "bigint")
        .when(only("integer", "fraction", "null"), "double")
        .when(only("boolean", "null"), "boolean")
        .when(only("object", "null"), "struct")
        .when(only("array", "null"), "array")
        .otherwise("string")
    )


def inferred_transaction_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The schema a JSON reader infers for each 1-second batch of transaction
    messages, field by field: conflicting number types widen to double, other
    conflicts to string, and a batch with a non-object record gains a
    ``_corrupt_record`` string column.  Fields are listed in name order."""
    records = txn_records(spark, tables_dir, "value", "partition", "offset", "timestamp").withColumn(
        "batch_id", batch_of(F.col("timestamp"), TXN_BATCH_SECONDS)
    )
    typed = member_types(records.filter(F.col("value").isNotNull()), keep=("batch_id",))
    fields = typed.groupBy("batch_id", "field").agg(F.collect_set("json_type").alias("_types")).select(
        "batch_id", "field", _inferred(F.col("_types")).alias("data_type")
    )
    text = utf8_text(F.col("value"))
    corrupt = (
        records.filter(F.col("value").isNotNull() & ~js.is_json_object(text))
        .select("batch_id")
        .distinct()
        .select("batch_id", F.lit(js.CORRUPT).alias("field"), F.lit("string").alias("data_type"))
    )
    all_fields = fields.unionByName(corrupt)
    return all_fields.groupBy("batch_id").agg(
        F.array_join(
            F.transform(
                F.array_sort(F.collect_list(F.struct("field", "data_type"))),
                lambda s: F.concat(F.lit("`"), s["field"], F.lit("` "), s["data_type"]),
            ),
            ", ",
        ).alias("schema"),
        F.count("*").alias("fields"),
    )


# ------------------------------------------------------------ event time

def event_time_window_sums(messages_df: DataFrame, window_minutes: int = 1, watermark_minutes: int = 10) -> DataFrame:
    """Amounts per city in windows of the message update time, as Structured
    Streaming computes them when batches (``batch_id``) arrive in order.

    A batch's watermark is the largest update time seen in earlier batches
    minus ``watermark_minutes``; Spark drops a row as late when its window
    ended at or before the watermark in effect for the previous batch (the
    current one only evicts state).  Both marks come from distributed prefix
    maxima over the batches and an equi-join, not from one ordered pass.
    """
    m = js.computed_once(messages_df, event_time=utc_time_of(F.col("updts"))).filter(F.col("event_time").isNotNull())
    per_batch = staged(m.groupBy("batch_id").agg(F.max("event_time").alias("_max_event"))).withColumn("_g", F.lit(0))
    seen = ordered.exclusive_prefix(per_batch, ["_g"], "batch_id", "_max_event", out="_seen", block_size=86_400,
                                    how="max")
    seen = ordered.exclusive_prefix(seen.withColumn("_id", F.col("batch_id")), ["_g"], "batch_id", "_id",
                                    out="_prev", block_size=86_400, how="max")
    delay = F.expr(f"INTERVAL {watermark_minutes} MINUTES")
    marks = seen.select("batch_id", "_prev")
    earlier = seen.select(F.col("batch_id").alias("_prev"), (F.col("_seen") - delay).alias("_wm"))
    late_marks = marks.join(earlier, "_prev", "left").select("batch_id", "_wm")
    w = F.window("event_time", f"{window_minutes} minutes")
    windowed = m.join(late_marks, "batch_id").withColumn("_w", w)
    on_time = windowed.filter(F.col("_wm").isNull() | (F.col("_w.end") > F.col("_wm")))
    return on_time.groupBy(F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), "city").agg(
        F.sum("transactamt").alias("transactsum"), F.count("*").alias("messages")
    )


def city_event_time_window_sums(spark: SparkSession, tables_dir: str, window_minutes: int = 1,
                                watermark_minutes: int = 10) -> DataFrame:
    """Amounts per city in one-minute windows of the messages' own update
    time, dropping messages later than a ten-minute watermark, with the
    1-second record-time batches of the transaction stream."""
    return event_time_window_sums(messages(spark, tables_dir), window_minutes, watermark_minutes)


# ------------------------------------------------------------ history

def history_customer_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer of the history table: rows, distinct transactions, amount
    total and date range."""
    h = history(spark, tables_dir, "txnno", "custno", "amount", "txndate").filter(F.col("custno").isNotNull())
    return h.groupBy("custno").agg(
        F.count("*").alias("rows"),
        F.countDistinct("txnno").alias("transactions"),
        F.sum("amount").alias("total_amount"),
        F.min("txndate").alias("first_date"),
        F.max("txndate").alias("last_date"),
    )


def current_history(loads: DataFrame) -> DataFrame:
    """One current row per ``txnno``: the latest load wins, then the larger
    amount (nulls last), then the larger customer; identical rows collapse.
    Order-independent, so replaying loads gives the same table."""
    rank = F.struct(
        F.col("loaded_at"),
        F.col("amount").isNotNull().alias("_has_amount"),
        F.col("amount"),
        F.col("custno"),
        *[F.col(c) for c in HISTORY_COLUMNS if c not in ("txnno", "loaded_at", "amount", "custno")],
    )
    best = loads.groupBy("txnno").agg(F.max(rank).alias("r"))
    return best.select("txnno", *[F.col(f"r.{c}").alias(c) for c in HISTORY_COLUMNS if c != "txnno"]).select(
        *HISTORY_COLUMNS
    )


def history_store(path: str) -> KeyedStore:
    """A keyed store holding the merged history: rows replaced by ``txnno``,
    the latest load winning (then the larger amount, nulls last, then the
    larger customer), whatever order the loads are written in."""
    rest = [c for c in HISTORY_COLUMNS if c not in ("txnno", "loaded_at", "amount", "custno")]
    return KeyedStore(path, "txnno", order=("loaded_at", "_has_amount", "amount", "custno", *rest), batch_first=False)


def write_history_loads(store: KeyedStore, loads: DataFrame, batch_id: int) -> None:
    """Merge one batch of history loads into ``store``."""
    store.write_batch(loads.select(*HISTORY_COLUMNS).withColumn("_has_amount", F.col("amount").isNotNull()), batch_id)


def read_history(store: KeyedStore, spark: SparkSession) -> DataFrame:
    """The merged history table held by ``store``."""
    return store.read(spark).select(*HISTORY_COLUMNS)


def history_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history loads merged into one current row per transaction number."""
    return current_history(history(spark, tables_dir, *HISTORY_COLUMNS))


def history_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction numbers whose loads carry more than one distinct amount, a
    missing one included, with the first and the latest load's amount and time
    (of equal load times the larger amount counts)."""
    h = history(spark, tables_dir, "txnno", "amount", "loaded_at")
    per_txn = h.groupBy("txnno").agg(
        F.count("*").alias("loads"),
        (F.countDistinct("amount") + F.max(F.col("amount").isNull().cast("int"))).alias("amounts"),
        F.min(F.struct("loaded_at", F.col("amount").isNull().alias("_no"), (-F.col("amount")).alias("less"), "amount")).alias(
            "_first"),
        F.max(F.struct("loaded_at", F.col("amount").isNotNull().alias("_has"), "amount")).alias("_latest"),
    )
    return per_txn.filter(F.col("amounts") > 1).select(
        "txnno", "loads", "amounts",
        F.col("_first.amount").alias("first_amount"), F.col("_first.loaded_at").alias("first_loaded_at"),
        F.col("_latest.amount").alias("latest_amount"), F.col("_latest.loaded_at").alias("latest_loaded_at"),
    )


# ------------------------------------------------------------ customers' spending

def first_sent(records: DataFrame) -> DataFrame:
    """Usable messages of a known customer, each content once per partition at
    its first offset; ``copies`` counts records stored twice at that offset."""
    keyed = _content_keys(records)
    fields = ("timestamp", "custid", "firstname", "city", "transactamt", "updts")
    usable = msg.usable_transactions(keyed, keep=("partition", "offset", "timestamp", "_content"))
    at_offset = usable.filter(F.col("custid").isNotNull()).groupBy(*CONTENT, "offset").agg(
        F.count("*").alias("copies"), F.max(F.struct(*fields)).alias("m"))
    firsts = at_offset.groupBy(*CONTENT).agg(F.min(F.struct("offset", "copies", "m")).alias("first"))
    return firsts.select("partition", "first.offset", "first.copies", "first.m.*")


def customer_lifetime_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per customer of the history table or the messages: name and
    city from the latest message, numbers and totals of old and new
    transactions.  Repeated loads and re-sent messages count once."""
    old = history_upsert(spark, tables_dir).filter(F.col("custno").isNotNull()).groupBy(F.col("custno").alias("custid")).agg(
        F.count("*").alias("old_transactions"), F.sum("amount").alias("old_total"), F.min("txndate").alias("first_date"))
    records = txn_records(spark, tables_dir, "key", "value", "partition", "offset", "timestamp")
    new = first_sent(records).groupBy("custid").agg(
        F.sum("copies").alias("new_transactions"), F.sum(F.col("transactamt") * F.col("copies")).alias("new_total"),
        F.max(F.struct("timestamp", "partition", "offset", "firstname", "city")).alias("latest"))
    or_zero = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return old.join(new, "custid", "full").select(
        "custid", "latest.firstname", "latest.city", or_zero("old_transactions"), "old_total",
        or_zero("new_transactions"), "new_total",
        (F.coalesce("old_total", F.lit(0.0)) + F.coalesce("new_total", F.lit(0.0))).alias("lifetime_total"),
        "first_date", F.col("latest.timestamp").alias("last_seen"))


def transaction_outlier_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each message's amount lies from its customer's past amounts, in
    their standard deviations.  Customers with fewer than two different past
    amounts have no spread and get no score."""
    past = (
        history_upsert(spark, tables_dir).filter("custno is not null and amount is not null")
        .groupBy(F.col("custno").alias("custid")).agg(
            F.count("*").alias("past_amounts"), F.avg("amount").alias("usual"), F.stddev_samp("amount").alias("spread"),
            F.min("amount").alias("least"), F.max("amount").alias("most"))
        .filter("least < most")
    )
    new = messages(spark, tables_dir).filter("custid is not null and transactamt is not null")
    return new.join(past, "custid").select(
        "partition", "offset", "custid", "transactamt", "past_amounts", "usual", "spread",
        ((F.col("transactamt") - F.col("usual")) / F.col("spread")).alias("score"))
