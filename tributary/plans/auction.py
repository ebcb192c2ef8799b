"""Jobs over the ``~``-delimited auction feed (``auction_feed``).

A line belongs to the 10-second batch of its receive time.  A record is valid
with at least eight fields after trailing ``~`` are dropped; field 7 is the
item and field 0 the auction, both exactly as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.functions.text import batch_of, decimal_number, field_at
from tributary.operators import text as ops
from tributary.sources.tables import read_table

FEED_BATCH_SECONDS = 10


def auction_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "auction_feed", "value", "received_at")


def parsed_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = auction_lines(spark, tables_dir)
    return ops.auction_records(lines.withColumn("batch_id", batch_of(F.col("received_at"), FEED_BATCH_SECONDS)))


def item_counts(records: DataFrame, by: tuple[str, ...] = ("batch_id",)) -> DataFrame:
    """Valid records per item within each ``by`` group (per batch only)."""
    return ops.count_by(ops.require_fields(records), "item", by=by)


def auction_item_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per 10-second batch, valid records per item."""
    return item_counts(parsed_feed(spark, tables_dir)).select("batch_id", "item", "count")


def auction_record_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch holding any line, the number of valid records (possibly 0);
    rows, not distinct auctions."""
    return ops.record_count(parsed_feed(spark, tables_dir), "valid", by=("batch_id",))


def auction_record_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines with fewer than eight fields, repeats kept, with their field
    count."""
    return parsed_feed(spark, tables_dir).filter(~F.col("valid")).select("received_at", "value", "fields")


def auction_distinct_per_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch and item, valid records and distinct auctions (the empty
    auction id counts as a value).  The distinct count is exact; Spark plans it
    as two aggregations, the first on ``(batch, item, auction)``, so a popular
    item is spread over many tasks."""
    valid = ops.require_fields(parsed_feed(spark, tables_dir))
    return valid.groupBy("batch_id", "item").agg(
        F.count("*").alias("records"), F.countDistinct("auction").alias("auctions")
    )


def auction_running_item_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per item over the whole feed: valid records and distinct auctions."""
    valid = ops.require_fields(parsed_feed(spark, tables_dir))
    return valid.groupBy("item").agg(F.count("*").alias("count"), F.countDistinct("auction").alias("auctions"))


def top_auction_item_per_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The item or items with the most valid records in each batch; ties all
    appear.  The per-batch maximum is an aggregate joined back on the batch."""
    counts = auction_item_counts(spark, tables_dir)
    best = counts.groupBy("batch_id").agg(F.max("count").alias("_max"))
    return (
        counts.join(best, "batch_id")
        .filter(F.col("count") == F.col("_max"))
        .select("batch_id", "item", "count")
    )


AUCTION_BID_FIELD = 1
AUCTION_BIDDER_FIELD = 3


def auction_item_bid_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per item over the whole feed: valid records, records with a numeric
    bid, lowest and highest bid, and distinct bidders (field 3 as written)."""
    valid = ops.require_fields(parsed_feed(spark, tables_dir))
    bid = field_at(F.col("value"), ops.AUCTION_DELIMITER, AUCTION_BID_FIELD).try_cast("double")
    bidder = field_at(F.col("value"), ops.AUCTION_DELIMITER, AUCTION_BIDDER_FIELD)
    return valid.select("item", bid.alias("bid"), bidder.alias("bidder")).groupBy("item").agg(
        F.count("*").alias("records"),
        F.count("bid").alias("bids"),
        F.min("bid").alias("min_bid"),
        F.max("bid").alias("max_bid"),
        F.countDistinct("bidder").alias("bidders"),
    )


AUCTION_BIDTIME_FIELD = 2


def auction_winners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each auction's highest bid and who made it, with its bids and bidders.
    Lines received again are one bid.  Of equal bids the earliest wins, then the
    smallest line; a bid time that is no number comes last."""
    lines = read_table(spark, tables_dir, "auction_feed", "value").distinct()
    field = lambda i: field_at(F.col("value"), ops.AUCTION_DELIMITER, i)
    bids = ops.require_fields(ops.auction_records(lines)).select(
        "auction", "item", "value", decimal_number(field(AUCTION_BID_FIELD)).alias("bid"),
        decimal_number(field(AUCTION_BIDTIME_FIELD)).alias("bidtime"), field(AUCTION_BIDDER_FIELD).alias("bidder"),
    ).filter(F.col("bid").isNotNull())
    best = F.min(F.struct((-F.col("bid")).alias("lowest_last"), F.col("bidtime").isNull().alias("untimed"), "bidtime", "value",
                          "bid", "bidder", "item"))
    return bids.groupBy("auction").agg(
        F.count("*").alias("bids"), F.countDistinct("bidder").alias("bidders"), best.alias("best")
    ).select("auction", "best.item", "bids", "bidders", F.col("best.bid").alias("winning_bid"),
             F.col("best.bidder").alias("winner"))
