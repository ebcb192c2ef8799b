"""Benchmark decontamination: passages of documents that repeat an item.

Documents are cut into windows as long as the items, and windows and items are
compared by SimHash.  An index over blocks of the fingerprints finds every item
within the radius, since fingerprints that differ in fewer bits than there are
blocks agree in at least one.  The exact similarity of the weighted word
shingles decides.

Windows are only cut where a shingle of some item occurs: any other window
shares nothing with any item.  So one look-up per shingle is all that most
documents cost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.rows import KEY, key_columns
from tributary.operators.offsets import bounded_broadcast
from tributary.sources.tables import read_table
from tributary.streaming.checkpoints import staged

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
# ASCII white space, punctuation and control characters.
SEPARATORS = r"[\x00-/:-@\[-`{-\x7F]+"
# Fingerprints are compared in this many blocks of 4 bits, which find all within
# 15 bits.  Similar texts of 0.8 differ in about 10.
BLOCKS = 16
# Shingles of all items that may be sent to every executor.
MAX_BROADCAST = 5_000_000


def with_shingles(df: DataFrame) -> DataFrame:
    """``df`` with ``shingles``, the hashes of the text's five-word shingles in
    order, instead of ``text``.  Case and punctuation don't count; fewer than
    five words are one shingle, and no words none."""
    words = F.array_remove(F.split(F.lower("text"), SEPARATORS), "")
    at = lambda name, i: F.get(F.col(name), i)
    steps = df.withColumn("_h", F.transform(words, lambda w: F.xxhash64(w))).drop("text")
    steps = steps.withColumn("_two", F.transform("_h", lambda h, i: F.xxhash64(h, at("_h", i + 1))))
    steps = steps.withColumn(
        "_five", F.transform("_two", lambda h, i: F.xxhash64(h, at("_two", i + 2), at("_h", i + SHINGLE_WORDS - 1))))
    shingles = F.slice("_five", 1, F.greatest(F.size("_five") - (SHINGLE_WORDS - 1), F.least(F.size("_five"), F.lit(1))))
    return steps.withColumn("shingles", F.coalesce(shingles, F.array().cast("array<bigint>"))).drop("_h", "_two", "_five")


def fingerprint(shingle: str, weight: str) -> Column:
    """Aggregate: the weighted SimHash of a group's shingles."""
    bits = [
        F.when(F.sum(F.when(F.shiftrightunsigned(shingle, b).bitwiseAND(F.lit(1)) == 1, F.col(weight)).otherwise(-F.col(weight))) > 0,
               F.lit(1 << b if b < 63 else -(1 << 63))).otherwise(F.lit(0)).cast("bigint")
        for b in range(64)
    ]
    total = bits[0]
    for bit in bits[1:]:
        total = total.bitwiseOR(bit)
    return total


def blocks(fingerprint: str) -> Column:
    """The fingerprint's 4-bit blocks."""
    return F.array(*[F.shiftrightunsigned(fingerprint, 4 * b).bitwiseAND(F.lit(15)) for b in range(BLOCKS)])


def counted(texts: DataFrame, keys: list[str], weights: DataFrame) -> DataFrame:
    """One row per ``keys`` and distinct shingle: ``n`` and ``weight`` of all
    its occurrences together."""
    return (
        texts.select(*keys, F.explode("shingles").alias("shingle")).groupBy(*keys, "shingle").agg(F.count("*").alias("n"))
        .join(weights, "shingle", "left")
        .withColumn("weight", F.coalesce("weight", F.lit(1.0)))
        .withColumn("total", F.col("n") * F.col("weight"))
    )


def item_windows(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Windows of ``docs`` (:data:`KEY`, ``text``) that are as long as an item
    and hold one of its shingles at the same place: :data:`KEY`, ``start`` (in
    words), ``size`` (in shingles) and ``shingles``."""
    places = staged(
        items.select(F.size("shingles").alias("size"), F.posexplode("shingles").alias("offset", "shingle"))
        .groupBy("shingle").agg(F.collect_set(F.struct("offset", "size")).alias("places"))
    )
    # Outer, or Spark would filter on the array's size first, and compute it anew for every element to do so.
    hits = (
        with_shingles(docs)
        .select(*KEY, F.size("shingles").alias("_all"), F.posexplode_outer("shingles").alias("at", "shingle"))
        .join(bounded_broadcast(places, MAX_BROADCAST), "shingle")
        .select(*KEY, "_all", "at", F.explode("places").alias("place"))
    )
    start = F.greatest(F.lit(0), F.least(F.col("at") - F.col("place.offset"), F.col("_all") - F.col("place.size")))
    wanted = staged(
        hits.select(*KEY, start.alias("start"), F.col("place.size").alias("size")).distinct()
        .groupBy(*KEY).agg(F.collect_list(F.struct("start", "size")).alias("windows"))
    )
    texts = with_shingles(docs.dropDuplicates(list(KEY)).join(wanted, list(KEY)))
    cut = texts.select(*KEY, "shingles", F.explode("windows").alias("w"))
    return cut.select(*KEY, "w.start", "w.size", F.slice("shingles", F.col("w.start") + 1, F.col("w.size")).alias("shingles"))


def contaminated(docs: DataFrame, benchmark: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """One row per document and benchmark item that it repeats: ``doc_id``,
    ``item_id``, the ``similarity`` of the closest window and its ``start`` in
    words.

    Similarity is the weighted Jaccard index of five-word shingles, repeats
    included; a shingle that many items share weighs less.  Null and empty
    texts repeat nothing, and neither do texts shorter than every item.
    Repeated documents are reported once.  Other columns are ignored.

    Tables with a row per document or window are merged, as a broadcast of them
    would grow with the corpus in the driver's memory.
    """
    items = staged(with_shingles(benchmark.select("item_id", "text").distinct())).filter("size(shingles) > 0")
    weights = staged(
        items.select("item_id", F.explode("shingles").alias("shingle")).distinct()
        .groupBy("shingle").agg((1 / F.sqrt(F.count("*"))).alias("weight"))
    )
    texts = docs.select("text", *key_columns())
    windows = staged(item_windows(texts, items))
    window, item = [*KEY, "start", "size"], ["item_id", "size"]
    parts = staged(counted(windows, window, weights))
    item_parts = staged(counted(items.withColumn("size", F.size("shingles")), item, weights))

    def indexed(counts: DataFrame, keys: list[str], name: str) -> DataFrame:
        prints = counts.groupBy(*keys).agg(fingerprint("shingle", "total").alias(name), F.sum("total").alias(f"{name}_sum"))
        return prints.select("*", F.posexplode(blocks(name)).alias("block", "bits"))

    near = (
        indexed(parts, window, "a").join(indexed(item_parts, item, "b"), ["size", "block", "bits"])
        .filter(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) < BLOCKS)
        .select(*window, "item_id", "a_sum", "b_sum").distinct()
    )
    other = item_parts.select("item_id", "size", "shingle", F.col("n").alias("m"))
    shared = (
        near.join(parts.hint("merge"), window).join(other, ["item_id", "size", "shingle"])
        .groupBy(*window, "item_id", "a_sum", "b_sum")
        .agg(F.sum(F.least("n", "m") * F.col("weight")).alias("shared"))
    )
    similarity = F.col("shared") / (F.col("a_sum") + F.col("b_sum") - F.col("shared"))
    found = (
        shared.withColumn("similarity", similarity).filter(F.col("similarity") >= min_similarity - 1e-9)
        .groupBy(*KEY, "item_id").agg(F.max(F.struct("similarity", (-F.col("start")).alias("s"))).alias("best"))
    )
    ids = docs.select("doc_id", *key_columns()).distinct()
    return found.join(ids.hint("merge"), list(KEY)).select("doc_id", "item_id", "best.similarity", (-F.col("best.s")).alias("start"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The benchmark items that documents repeat."""
    return contaminated(read_table(spark, tables_dir, "documents", "doc_id", "text"), read_table(spark, tables_dir, "benchmark"))
