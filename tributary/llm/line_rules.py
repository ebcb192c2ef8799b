"""Quality rules on words and lines, with lines judged across documents.

Counts are column expressions inside a row.  Lines are compared across the
documents of a host by hash: what too many of them share is boilerplate, and a
document that consists mostly of boilerplate is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.rows import KEY, key_columns
from tributary.sources.tables import read_table
from tributary.streaming.checkpoints import staged

SPACE = r"[ \t-\r]"
WORD = r"[^ \t-\r]"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
# A line is boilerplate in a host if more of its documents than this hold it.
MAX_TEXTS = 10
# A document is depleted if boilerplate has more than this share of its words.
MAX_LOST = 0.5


def words(text: Column) -> Column:
    """Runs of anything but ASCII white space."""
    return F.array_remove(F.split(text, SPACE + "+"), "")


def lines(text: Column) -> Column:
    """The lines that hold a word."""
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))


def line_hash(line: Column) -> Column:
    """Equal for lines that differ only in case and white space."""
    return F.xxhash64(F.lower(F.translate(line, " \t\x0b\x0c\r", "")))


def with_repeated_words(df: DataFrame, hashes: str, out: str) -> DataFrame:
    """Adds the number of words, given by the array ``hashes``, inside 8-word
    windows that occur twice or more in it, the first occurrence included.

    Each step is a column of its own: a lambda that looks into an array must
    find it computed.  Texts without a repeated window drop out at the second.
    """
    at = lambda array, i: F.get(F.col(array), i)
    doubled = lambda step: F.transform("_w", lambda h, i: F.xxhash64(h, at("_w", i + step)))
    steps = df.withColumn("_w", F.col(hashes))
    for step in (1, 2, 4):  # hashes of 2, 4 and 8 words from those of half as many
        steps = steps.withColumn("_w", doubled(step))
    windows = F.slice("_w", 1, F.greatest(F.size("_w") - (WINDOW - 1), F.lit(0)))
    steps = steps.withColumn("_w", windows).withColumn(
        "_w", F.when(F.size(F.array_distinct("_w")) < F.size("_w"), F.col("_w")).otherwise(F.array().cast("array<bigint>"))
    )
    steps = steps.withColumn("_s", F.sort_array(F.transform("_w", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    again = lambda w, k: (w["h"] == at("_s", k + 1)["h"]) | (w["h"] == at("_s", k - 1)["h"])
    steps = steps.withColumn("_p", F.sort_array(F.transform(F.filter("_s", again), lambda w: w["i"])))
    steps = steps.withColumn(
        "_n", F.transform("_p", lambda p, k: F.least(F.lit(WINDOW), F.coalesce(at("_p", k + 1) - p, F.lit(WINDOW))))
    )
    total = F.aggregate("_n", F.lit(0).cast("bigint"), lambda a, n: a + n)
    return steps.withColumn(out, total).drop("_w", "_s", "_p", "_n")


def counted(docs: DataFrame) -> DataFrame:
    """The counts of every row of ``docs`` (``text``), instead of its text, and
    ``lines``: the hash and number of words of each line."""
    split = docs.withColumn("_words", words(F.col("text"))).withColumn("_lines", lines(F.col("text")))
    counts = split.select(
        *[c for c in docs.columns if c != "text"],
        F.size("_words").cast("bigint").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("bigint").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("bigint").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint").alias("n_dup_lines"),
        F.transform("_lines", lambda x: F.struct(line_hash(x).alias("hash"), F.size(words(x)).alias("words"))).alias("lines"),
        F.transform("_words", lambda w: F.xxhash64(w)).alias("_hashes"),
    )
    return with_repeated_words(counts, "_hashes", "n_repeat_words").drop("_hashes")


def boilerplate(rows: DataFrame, max_texts: int) -> DataFrame:
    """``host`` and ``hash`` of the lines that more than ``max_texts`` distinct
    documents of the host hold.  Repeated rows count as one."""
    documents = rows.select("host", *KEY, "lines.hash").dropDuplicates(["host", *KEY])
    found = documents.select("host", F.explode(F.array_distinct("hash")).alias("hash"))
    return found.groupBy("host", "hash").agg(F.count("*").alias("n")).filter(F.col("n") > max_texts).select("host", "hash")


def judged(docs: DataFrame, host: str = "source", max_texts: int = MAX_TEXTS, max_lost: float = MAX_LOST) -> DataFrame:
    """Every row's ``doc_id``, counts, ``base_failed``, ``lost_words`` (words in
    boilerplate lines), ``boilerplate`` (the hashes of those lines) and
    ``kept``.

    ``base_failed`` marks texts under 20 words and those with over 30 percent
    of their words in repeated windows; ``kept`` is false for them and for
    depleted documents.  Null texts count as empty.  Rows without a host
    share one.  Repeated rows get equal results.  Other columns are ignored.
    """
    rows = docs.select(
        F.col("doc_id"), F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"), *key_columns(),
    )
    rows = staged(counted(rows))
    key = [*KEY, "host"]
    common = staged(boilerplate(rows, max_texts))
    lost = (
        rows.select(*key, "lines").dropDuplicates(key).select(*key, F.explode("lines").alias("line"))
        .select(*key, F.col("line.hash").alias("hash"), F.col("line.words").alias("words"))
        .join(common, ["host", "hash"])
        .groupBy(*key)
        .agg(F.sum("words").alias("lost_words"), F.collect_set("hash").alias("boilerplate"))
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return (
        rows.drop("lines").join(lost, key, "left")
        .withColumn("lost_words", F.coalesce("lost_words", F.lit(0)))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("lost_words") <= max_lost * F.col("n_words")))
        .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
                "lost_words", F.coalesce("boilerplate", F.array().cast("array<bigint>")).alias("boilerplate"))
    )


def without_boilerplate(text: str, boilerplate: str) -> Column:
    """The text without the lines whose hashes are in ``boilerplate``."""
    kept = F.filter(F.split(F.col(text), "\n"), lambda x: ~F.array_contains(F.col(boilerplate), line_hash(x)))
    return F.array_join(kept, "\n")


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The counts and the verdict of every document, hosts being its sources."""
    docs = read_table(spark, tables_dir, "documents", "doc_id", "text", "source")
    return judged(docs).drop("boilerplate")
