"""What customers do over time: sessions, silences, impossible travel, and the
history known when a message came (``txn_topic``, ``txn_history``); sales and
totals for reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.functions import json as js
from tributary.functions import unicode as uc
from tributary.operators import ordered, temporal
from tributary.plans import transactions as txn
from tributary.streaming.checkpoints import staged

SESSION_GAP_SECONDS = 5 * 60
SILENCE_SECONDS = 30 * 60
TRAVEL_SECONDS = 10 * 60
REFUND_SECONDS = 3600


def timed_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages of known customers with a readable update time (``updated``),
    each content counted where it was first sent."""
    records = txn.txn_records(spark, tables_dir, "key", "value", "partition", "offset", "timestamp")
    firsts = txn.first_sent(records).withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    return js.computed_once(firsts.drop("copy", "copies"), updated=txn.utc_time_of(F.col("updts"))).filter("updated is not null")


def customer_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's messages grouped into sessions by their own update time;
    a session ends after five minutes without a message."""
    return temporal.sessions(timed_messages(spark, tables_dir), "custid", "updated", "transactamt", SESSION_GAP_SECONDS)


def silences(visits: DataFrame, log_end: DataFrame, seconds: int = SILENCE_SECONDS) -> DataFrame:
    """Times without messages between and after the sessions of customers, who
    may still be silent when the log ends."""
    order = Window.partitionBy("custid").orderBy("started")
    following = visits.withColumn("returned_at", F.lead("started").over(order))
    lasting = temporal.seconds_between(log_end.scalar(), "ended") > seconds
    return following.filter(F.col("returned_at").isNotNull() | lasting).select(
        "custid", F.col("ended").alias("silent_since"), "messages", "returned_at")


def silent_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers that sent nothing for over half an hour, how many messages they
    had sent before, and when they came back."""
    visits = temporal.sessions(txn.messages(spark, tables_dir), "custid", "timestamp", "transactamt", SILENCE_SECONDS)
    return silences(visits, txn.txn_records(spark, tables_dir, "timestamp").agg(F.max("timestamp")))


def impossible_travel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that name another city than the customer's message before, at
    most ten minutes earlier by update time."""
    found = timed_messages(spark, tables_dir).filter("city is not null").select("partition", "offset", "custid", "updated", "city")
    found = staged(found)
    cities = found.select("city").distinct().select("city", uc.normal_name("city").alias("normal")).filter("normal != ''")
    here = staged(found.join(cities, "city").select(
        "partition", "offset", "custid", "updated", "normal", F.struct("updated", "normal").alias("stay")))
    moves = temporal.previous_value(here, ["custid"], ["updated", "partition", "offset"], "stay", "before",
                                    temporal.time_block("updated", temporal.BLOCK_SECONDS))
    seconds = temporal.seconds_between("updated", "before.updated")
    return moves.filter((F.col("before.normal") != F.col("normal")) & (seconds <= TRAVEL_SECONDS)).select(
        "partition", "offset", "custid", F.col("updated").alias("updts"), F.col("before.normal").alias("from_city"),
        F.col("normal").alias("to_city"), seconds.alias("seconds"))


def history_known_at_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable message of a known customer with the history row of this
    customer that was loaded last when it arrived; null if there was none."""
    messages = txn.messages(spark, tables_dir).filter("custid is not null").select("partition", "offset", "custid", "timestamp")
    loads = txn.history(spark, tables_dir).select("loaded_at", "txnno", "amount", F.col("custno").alias("custid"))
    found = temporal.as_of_join(staged(messages), loads, "custid", "timestamp", "loaded_at", "known", block_seconds=24 * 3600)
    return found.select("partition", "offset", "custid", "known.txnno", "known.amount", "known.loaded_at")


def purchases_and_refunds(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Messages with a positive amount, and those with a negative one as
    ``refund_at`` and the ``amount`` given back."""
    known = messages.filter("custid is not null")
    purchases = known.filter("transactamt > 0").select("custid", F.col("transactamt").alias("amount"), F.col("timestamp").alias("bought_at"))
    refunds = known.filter("transactamt < 0").select("custid", (-F.col("transactamt")).alias("amount"), F.col("timestamp").alias("refund_at"))
    return purchases, refunds


def quick_refunds(spark: SparkSession, tables_dir: str, seconds: int = REFUND_SECONDS) -> DataFrame:
    """Refunds that give back exactly what the customer paid within the hour
    before, with the time of each such purchase."""
    purchases, refunds = purchases_and_refunds(txn.messages(spark, tables_dir))
    width = seconds * temporal.MICROS
    spans = refunds.withColumn("_high", F.unix_micros("refund_at") + 1).withColumn("_low", F.col("_high") - 1 - width)
    found = temporal.range_join(purchases.withColumn("_at", F.unix_micros("bought_at")), spans, ["custid", "amount"], "_at",
                                "_low", "_high", width)
    return found.select("custid", "amount", "bought_at", "refund_at")


def refund_purchase_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every refund with the purchase it may give back: the customer's latest
    message before it with at least that amount, else their latest transaction
    of the history that has it.  Refunds without one are suspicious, and have
    nulls.

    The history goes before all messages in each customer's order, so one
    search finds either."""
    records = txn.txn_records(spark, tables_dir, "key", "value", "partition", "offset", "timestamp")
    names = ("new", "time", "first", "second")
    place = lambda *parts: F.struct(*[F.lit(p).cast("bigint").alias(n) for p, n in zip(parts, names, strict=True)], "amount").alias("place")
    new = txn.first_sent(records).withColumnRenamed("transactamt", "amount").filter("amount != 0").select(
        F.col("custid").alias("key"), "amount", temporal.time_block("timestamp", 3600).alias("block"),
        place(1, F.unix_micros("timestamp"), F.col("partition"), F.col("offset")))
    day = F.coalesce(F.unix_date("txndate"), F.lit(-(1 << 31)))
    old = txn.history_upsert(spark, tables_dir).filter("custno is not null and amount > 0").select(
        F.col("custno").alias("key"), "amount", (F.floor(day / 30) - (1 << 40)).alias("block"), place(0, day, F.col("txnno"), 0))
    matches = temporal.latest_reaching(new.unionByName(old), "block")
    sent = F.col("found.new") == 1
    return matches.select(
        F.col("place.first").cast("int").alias("partition"), F.col("place.second").alias("offset"), F.col("key").alias("custid"),
        (-F.col("place.amount")).alias("refund"), F.col("found.amount").alias("purchase_amount"),
        F.when(sent, F.col("found.first")).cast("int").alias("purchase_partition"),
        F.when(sent, F.col("found.second")).alias("purchase_offset"), F.when(~sent, F.col("found.first")).alias("txnno"))


def customer_rfm_scores(spark: SparkSession, tables_dir: str, today: str = "2026-03-02") -> DataFrame:
    """Customers scored from 1 to 5 by how recently, how often and for how much
    they bought, old and new transactions together: a score of 5 is for the
    best fifth.  Equal figures get equal scores."""
    records = txn.txn_records(spark, tables_dir, "key", "value", "partition", "offset", "timestamp")
    new = txn.first_sent(records).select("custid", F.to_date("timestamp").alias("day"), "copies",
                                         (F.col("transactamt") * F.col("copies")).alias("amount"))
    old = txn.history_upsert(spark, tables_dir).filter("custno is not null").select(
        F.col("custno").alias("custid"), F.col("txndate").alias("day"), F.lit(1).cast("bigint").alias("copies"), "amount")
    figures = staged(new.unionByName(old).groupBy("custid").agg(
        F.date_diff(F.lit(today).cast("date"), F.max("day")).alias("recency_days"), F.sum("copies").alias("frequency"),
        F.round(F.coalesce(F.sum("amount"), F.lit(0.0)), 2).alias("monetary")).filter("recency_days is not null"))
    scored = figures.withColumn("_age", -F.col("recency_days"))
    for value, name, width in (("_age", "r", 64), ("frequency", "f", 64), ("monetary", "m", 100)):
        scored = ordered.count_smaller(scored, value, name, width)
    fifth = lambda c: (1 + F.floor(5 * F.col(c) / figures.agg(F.count("*")).scalar())).cast("int").alias(c)
    return scored.select("custid", "recency_days", "frequency", "monetary", fifth("r"), fifth("f"), fifth("m"))


FORECAST_DAYS = 28


def weekday_forecast(days: DataFrame, targets: DataFrame) -> DataFrame:
    """``targets`` (``category``, ``day``) with the ``forecast`` that ``days``
    (``category``, ``day``, ``sales``) give: the mean, moved towards that of
    the weekday as far as weekdays differ by more than chance."""
    weekday = F.weekday("day").alias("weekday")
    usual = days.groupBy("category").agg(F.avg("sales").alias("mean"), F.var_pop("sales").alias("spread"), F.count("*").alias("n"))
    per_weekday = days.groupBy("category", weekday).agg(F.avg("sales").alias("weekday_mean"))
    differ = per_weekday.join(usual, "category").groupBy("category").agg(
        F.avg((F.col("weekday_mean") - F.col("mean")) ** 2).alias("between"), F.first(7 * F.col("spread") / F.col("n")).alias("chance"))
    trust = F.when(F.col("between") > F.col("chance"), 1 - F.col("chance") / F.col("between")).otherwise(0.0)
    found = targets.withColumn("weekday", weekday).join(usual, "category", "left").join(differ, "category", "left").join(
        per_weekday, ["category", "weekday"], "left")
    moved = F.col("mean") + trust * (F.coalesce("weekday_mean", "mean") - F.col("mean"))
    return found.select(*targets.columns, F.coalesce(moved, F.lit(0.0)).alias("forecast"))


def category_sales_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each category's daily sales of the last four weeks, with what the days
    before would have forecast for them, and a forecast of the next four."""
    sales = txn.history_upsert(spark, tables_dir).filter("category is not null and txndate is not null")
    daily = staged(sales.groupBy("category", F.col("txndate").alias("day")).agg(F.coalesce(F.sum("amount"), F.lit(0.0)).alias("sales")))
    first, last = (daily.agg(f("day")).scalar() for f in (F.min, F.max))
    calendar = daily.select("category").distinct().select("category", F.explode(F.sequence(first, last)).alias("day"))
    days = staged(calendar.join(daily, ["category", "day"], "left").select("category", "day", F.coalesce("sales", F.lit(0.0)).alias("sales")))
    start = F.date_sub(last, FORECAST_DAYS - 1)
    offsets = F.explode(F.sequence(F.lit(0), F.lit(FORECAST_DAYS - 1)))
    span = lambda begin: days.select("category").distinct().select("category", offsets.alias("n")).select(
        "category", F.date_add(begin, F.col("n")).alias("day"))
    tested = weekday_forecast(days.filter(F.col("day") < start), span(start)).join(days, ["category", "day"], "left")
    coming = weekday_forecast(days, span(F.date_add(last, 1))).withColumn("sales", F.lit(None).cast("double"))
    return tested.unionByName(coming).select(
        "category", "day", F.when(F.col("day") <= last, F.coalesce("sales", F.lit(0.0))).alias("actual"), "forecast")


DIMENSIONS = ("month", "category", "product", "spendby")


def history_sales_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions, customers and amounts of the history by month, category,
    product and means of payment, with every combination of subtotals.
    ``totalled`` names what a row adds up, which tells it from null values.

    Each customer's sales are added up first, so the sixteen levels multiply
    these sums and not the transactions."""
    sales = txn.history_upsert(spark, tables_dir).withColumn("month", F.trunc("txndate", "month"))
    per_customer = sales.groupBy(*DIMENSIONS, "custno").agg(F.count("*").alias("n"), F.sum("amount").alias("amount"))
    totalled = F.concat_ws(",", *[F.when(F.grouping(d) == 1, d) for d in DIMENSIONS])
    return per_customer.cube(*DIMENSIONS).agg(
        totalled.alias("totalled"), F.sum("n").alias("transactions"), F.count_distinct("custno").alias("customers"),
        F.sum("amount").alias("total")).select("totalled", *DIMENSIONS, "transactions", "customers", "total")


def sink_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city, what the enrichment job appended to the relational table and
    what is left in the document store, where later rows replace earlier ones."""
    table = txn.city_running_totals(spark, tables_dir)
    store = txn.enriched_transaction_documents(spark, tables_dir).groupBy(F.col("city").alias("_city")).agg(
        F.count("*").alias("documents"), F.sum("transactamt").alias("store_total"))
    return table.join(store, F.col("city").eqNullSafe(F.col("_city")), "left").select(
        "city", F.col("transactsum").alias("table_total"), "joined_rows",
        F.coalesce("documents", F.lit(0)).cast("bigint").alias("documents"), "store_total")
