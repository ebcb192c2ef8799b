"""Jobs over text files landing in a watched folder (``landed_lines``).

A line belongs to the 10-second batch of its file's modification time, which
is what a folder stream with a 10 s trigger sees when files are replayed in
modification order.  Counts are per batch and never accumulate, except in the
running totals, which are the final state of a stream that keeps them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.functions import unicode as uc
from tributary.functions.text import batch_of
from tributary.operators import ordered
from tributary.operators import text as ops
from tributary.sources.tables import read_table
from tributary.streaming.checkpoints import staged

FILE_BATCH_SECONDS = 10


def landed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landed_lines", "file_path", "file_modified", "value")


def with_file_batch(lines: DataFrame) -> DataFrame:
    return lines.withColumn("batch_id", batch_of(F.col("file_modified"), FILE_BATCH_SECONDS))


def batch_token_counts(lines: DataFrame, by: tuple[str, ...] = ("batch_id",)) -> DataFrame:
    """Per-batch occurrences of each space-separated token (exact strings)."""
    return ops.token_counts(lines, "value", by=by, name="coursename")


def file_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per 10-second batch of landed files, occurrences of each token."""
    lines = with_file_batch(landed_lines(spark, tables_dir).select("file_modified", "value"))
    return batch_token_counts(lines).select("batch_id", "coursename", "count")


def running_token_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each token over all landed files (the final state of a
    stream that adds every batch to running totals)."""
    lines = landed_lines(spark, tables_dir).select("value")
    return ops.token_counts(lines, "value", name="coursename").select("coursename", "count")


def top_tokens_per_batch(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` most frequent tokens of each batch; ties by token in UTF-8
    byte order (Spark's binary string order)."""
    counts = file_token_counts(spark, tables_dir)
    ranked = ordered.top_k(counts, ["batch_id"], [F.col("count").desc(), F.col("coursename").asc()], k)
    return ranked.select("batch_id", F.col("rank").cast("int").alias("rank"), "coursename", "count")


def approx_distinct_tokens_per_batch(spark: SparkSession, tables_dir: str, lg_k: int = 14) -> DataFrame:
    """Estimated distinct tokens per batch with a mergeable HLL sketch
    (``lg_k`` 14: about 0.8 % standard error; exact for small batches, where the
    sketch still lists its entries).  Tokens get a one-character prefix because
    the sketch ignores empty strings, and the empty token must count."""
    lines = with_file_batch(landed_lines(spark, tables_dir).select("file_modified", "value"))
    toks = ops.tokens(lines, "value", name="token", keep=["batch_id"])
    return toks.groupBy("batch_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("#"), F.col("token")), lg_k))
        .cast("double")
        .alias("distinct_estimate")
    )


def normalized_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Course names after NFKC, case folding, white-space splitting and
    trailing-punctuation stripping, counted over all lines.  Lines are reduced
    to distinct texts with their repeat counts before the Python normaliser
    runs, so repeated lines cost one call."""
    lines = landed_lines(spark, tables_dir).select("value")
    distinct_lines = lines.groupBy("value").agg(F.count("*").alias("n"))
    toks = distinct_lines.select(F.explode(uc.normal_tokens(F.col("value"))).alias("token"), "n")
    return toks.groupBy("token").agg(F.sum("n").alias("count"))


def course_association_rules(spark: SparkSession, tables_dir: str, min_share: float = 0.01) -> DataFrame:
    """Courses named together on at least ``min_share`` of the lines that name
    any, with the confidence and lift of each direction.

    Both courses of such a pair are themselves that frequent.  There are at most
    ``1 / min_share`` times as many frequent courses as a line names on average,
    so each line is cut down to them before pairs are made."""
    texts = landed_lines(spark, tables_dir).groupBy("value").agg(F.count("*").alias("n"))
    lines = staged(texts.select("n", F.array_distinct(uc.normal_tokens(F.col("value"))).alias("courses")).filter(
        F.size("courses") > 0))
    total = ordered.scalar(lines.agg(F.sum("n")))
    per_course = staged(
        lines.select("n", F.explode("courses").alias("course")).groupBy("course").agg(F.sum("n").alias("course_lines"))
        .filter(F.col("course_lines") / total >= min_share)
    )
    frequent = ordered.scalar(per_course.agg(F.collect_list("course")))
    common = lines.select("n", F.array_intersect("courses", frequent).alias("courses")).filter(F.size("courses") > 1)
    pairs = (
        common.select("n", "courses", F.explode("courses").alias("course"))
        .select("n", "course", F.explode("courses").alias("other_course"))
        .filter("course != other_course")
        .groupBy("course", "other_course").agg(F.sum("n").alias("lines"))
        .filter(F.col("lines") / total >= min_share)
    )
    other = per_course.select(F.col("course").alias("other_course"), F.col("course_lines").alias("other_lines"))
    confidence = F.col("lines") / F.col("course_lines")
    return pairs.join(per_course, "course").join(other, "other_course").select(
        "course", "other_course", "lines", confidence.alias("confidence"),
        (confidence / (F.col("other_lines") / total)).alias("lift"))


def file_ingest_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per landed file: batch, lines, blank lines, tokens and
    characters (Unicode code points)."""
    lines = landed_lines(spark, tables_dir)
    blank = F.regexp_like(F.col("value"), F.lit(r"^ *\z"))
    per_file = lines.groupBy("file_path").agg(
        F.max("file_modified").alias("file_modified"),
        F.count("*").alias("lines"),
        F.sum(blank.cast("bigint")).alias("blank_lines"),
        F.sum(ops.token_total("value").cast("bigint")).alias("tokens"),
        F.sum(F.length("value").cast("bigint")).alias("chars"),
    )
    return per_file.select(
        "file_path",
        "file_modified",
        batch_of(F.col("file_modified"), FILE_BATCH_SECONDS).alias("batch_id"),
        "lines",
        "blank_lines",
        "tokens",
        "chars",
    )


def landed_file_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which files form each 10-second batch, a late file placed by its own
    modification time."""
    per_file = (
        landed_lines(spark, tables_dir)
        .select("file_path", "file_modified")
        .groupBy("file_path")
        .agg(F.max("file_modified").alias("t"), F.count("*").alias("lines"))
    )
    return (
        per_file.withColumn("batch_id", batch_of(F.col("t"), FILE_BATCH_SECONDS))
        .groupBy("batch_id")
        .agg(
            F.count("*").alias("files"),
            F.sum("lines").alias("lines"),
            F.min("file_path").alias("first_path"),
            F.max("file_path").alias("last_path"),
        )
    )


def duplicate_landed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files whose content (the multiset of their lines) repeats another
    file's; the original is the earliest file, then the smallest path.

    Content is fingerprinted without ordering lines: each distinct line and
    its repeat count hash to two 64-bit values, which are summed per file as
    exact decimals.  Files are grouped by (fingerprint, line count, distinct
    lines); only files of one group are compared, never all pairs.
    """
    lines = landed_lines(spark, tables_dir)
    per_line = lines.groupBy("file_path", "value").agg(F.count("*").alias("n"), F.max("file_modified").alias("t"))
    h1 = F.xxhash64(F.col("value"), F.col("n")).cast("decimal(38,0)")
    h2 = F.xxhash64(F.lit("salt"), F.col("n"), F.col("value")).cast("decimal(38,0)")
    files = per_line.groupBy("file_path").agg(
        F.sum(h1).alias("h1"), F.sum(h2).alias("h2"), F.sum("n").alias("lines"), F.count("*").alias("distinct_lines"),
        F.max("t").alias("t"),
    )
    content = ["h1", "h2", "lines", "distinct_lines"]
    originals = files.groupBy(*content).agg(
        F.min(F.struct("t", "file_path")).alias("first"), F.count("*").alias("copies")
    ).filter(F.col("copies") > 1)
    return (
        files.join(originals, content)
        .filter(F.col("file_path") != F.col("first.file_path"))
        .select("file_path", F.col("first.file_path").alias("original_path"), "lines")
    )


__all__ = [
    "file_token_counts",
    "running_token_totals",
    "top_tokens_per_batch",
    "approx_distinct_tokens_per_batch",
    "normalized_token_counts",
    "course_association_rules",
    "file_ingest_audit",
    "landed_file_batches",
    "duplicate_landed_files",
]
