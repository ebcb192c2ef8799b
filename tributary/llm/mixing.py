"""Mixing documents to target weights of domains.

No document belongs to one domain outright: a classifier learnt from labelled
documents gives each a probability per domain.  Every document then gets a
rate, how often it should be used, such that the expected tokens per domain
meet their targets.  The rates are a nonnegative least-squares fit found by
projected gradient steps; a step is one sum per domain over all documents,
which is all that the driver ever sees.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.rows import KEY, key_columns
from tributary.sources.tables import read_table
from tributary.streaming.checkpoints import staged

# Most labelled documents, and most words, that the classifier is fitted on.
MAX_EXAMPLES = 20_000
MAX_WORDS = 20_000
# Token shares of the mix.
LANGUAGE_WEIGHTS = {"en": 0.4, "de": 0.2, "fr": 0.2, "es": 0.2}


def word_hashes(text: str) -> Column:
    """Hashes of the words between ASCII white space and punctuation."""
    return F.transform(F.split(F.lower(text), r"[\s\p{Punct}]+"), lambda w: F.xxhash64(w))


def word_model(docs: DataFrame, labelled: DataFrame, domains: list[str], max_examples: int, max_words: int) -> DataFrame:
    """``word`` (a hash) and its log-probability in each domain as ``l0``,
    ``l1``, ...: a naive Bayes model of at most ``max_words`` frequent words,
    small enough to broadcast."""
    chosen = (
        labelled.filter(F.col("domain").isin(domains) & F.col("doc_id").isNotNull())
        .groupBy("doc_id").agg(F.min("domain").alias("domain"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    )
    words = docs.join(F.broadcast(chosen), "doc_id").select("domain", F.explode(word_hashes("text")).alias("word"))
    counts = [F.count_if(F.col("domain") == d).alias(f"n{i}") for i, d in enumerate(domains)]
    table = staged(words.groupBy("word").agg(*counts, F.count("*").alias("n")).orderBy(F.desc("n"), "word").limit(max_words))
    totals = table.agg(*[F.coalesce(F.sum(f"n{i}"), F.lit(0)) for i in range(len(domains))]).first()
    return table.select(
        "word", *[F.log((F.col(f"n{i}") + 0.1) / (total + 0.1 * max_words)).alias(f"l{i}") for i, total in enumerate(totals)]
    )


def memberships(docs: DataFrame, model: DataFrame, size: int) -> DataFrame:
    """Per distinct row of ``docs``: :data:`KEY`, ``tokens`` and ``p0``,
    ``p1``, ..., the probability of each domain.  A text without known words
    belongs to all domains alike."""
    keys = docs.select(*key_columns(), word_hashes("text").alias("words"))
    sizes = keys.select(*KEY, F.coalesce(F.size(F.array_remove("words", F.xxhash64(F.lit("")))), F.lit(0)).alias("tokens"))
    sums = keys.select(*KEY, F.explode("words").alias("word")).join(F.broadcast(model), "word").groupBy(*KEY).agg(
        *[F.sum(f"l{i}").alias(f"l{i}") for i in range(size)]
    )
    scores = [F.coalesce(F.col(f"l{i}"), F.lit(0.0)) for i in range(size)]
    best = F.greatest(*scores) if size > 1 else scores[0]
    rows = sizes.groupBy(*KEY).agg(F.max("tokens").alias("tokens"), F.count("*").alias("rows")).join(sums, list(KEY), "left")
    rows = rows.select(*KEY, "tokens", "rows", *[F.exp(s - best).alias(f"e{i}") for i, s in enumerate(scores)])
    total = sum((F.col(f"e{i}") for i in range(size)), F.lit(0.0))
    return rows.select(*KEY, "tokens", "rows", *[(F.col(f"e{i}") / total).alias(f"p{i}") for i in range(size)])


def fitted_rates(members: DataFrame, weights: list[float], steps: int = 40, tolerance: float = 1e-4) -> DataFrame:
    """``members`` with ``rate``: nonnegative, and such that the domains'
    expected tokens are as close as possible to ``weights`` of all tokens.

    A step moves every rate against the gradient, with misses measured against
    the domain's own size so that a step of one neither overshoots nor crawls,
    and cuts it off at zero.  A domain that no document belongs to is left out.
    """
    mass = lambda i, rate: F.coalesce(F.sum(F.col("rows") * F.col("tokens") * F.col(f"p{i}") * rate), F.lit(0.0))
    own = members.agg(*[mass(i, F.lit(1.0)) for i in range(len(weights))]).first()
    targets = [w * sum(own) / sum(weights) for w in weights]
    rated = members.withColumn("rate", F.lit(1.0))
    for step in range(1, steps + 1):
        now = own if step == 1 else rated.agg(*[mass(i, F.col("rate")) for i in range(len(weights))]).first()
        misses = [(t - n) / o if o > 0 else 0.0 for t, n, o in zip(targets, now, own, strict=True)]
        if max(map(abs, misses), default=0) <= tolerance:
            break
        move = sum((F.col(f"p{i}") * m for i, m in enumerate(misses)), F.lit(0.0))
        rated = rated.withColumn("rate", F.greatest(F.lit(0.0), F.col("rate") + move))
        if step % 8 == 0:  # keeps the expression short
            rated = staged(rated)
    return rated


def mixed(docs: DataFrame, labelled: DataFrame, weights: Mapping[str, float], seed: int = 0,
          max_examples: int = MAX_EXAMPLES, max_words: int = MAX_WORDS) -> DataFrame:
    """``docs`` with three more columns: ``membership`` (the probability of
    each domain), ``rate`` (how often the document is to be used on average)
    and ``copies`` (how often it is used in this mix: the rate, rounded up or
    down at random by ``seed`` so that it holds on average).

    ``labelled`` gives the ``domain`` of some ``doc_id``s; ``weights`` the
    token share of each domain.  No row is dropped.  Null and empty texts have
    no tokens; repeated rows get equal results.  Columns of ``docs`` with
    these names are replaced.
    """
    if not weights or min(weights.values()) < 0 or sum(weights.values()) <= 0:
        raise ValueError("weights must be nonnegative and not all zero")
    domains = sorted(weights)
    texts = docs.select("doc_id", "text")
    members = staged(memberships(texts, word_model(texts, labelled, domains, max_examples, max_words), len(domains)))
    rates = fitted_rates(members, [weights[d] for d in domains])
    share = F.pmod(F.xxhash64(*KEY, F.lit(seed)), F.lit(1 << 30)) / (1 << 30)
    found = rates.select(
        F.struct(*KEY).alias("_row"),
        F.map_from_arrays(F.array(*map(F.lit, domains)), F.array(*[f"p{i}" for i in range(len(domains))])).alias("membership"),
        "rate",
        (F.floor("rate") + (share < F.col("rate") - F.floor("rate")).cast("int")).cast("int").alias("copies"),
    )
    kept = [c for c in docs.columns if c not in ("membership", "rate", "copies", "_row")]
    return docs.select(*kept, F.struct(*key_columns()).alias("_row")).join(found, "_row").drop("_row")


def language_mix(spark: SparkSession, tables_dir: str, docs: DataFrame | None = None) -> DataFrame:
    """How often to use every document for the token shares of
    :data:`LANGUAGE_WEIGHTS`.  Languages are known for the documents that the
    labels table covers, and predicted for all."""
    documents = read_table(spark, tables_dir, "documents", "doc_id", "text", "lang")
    labels = read_table(spark, tables_dir, "labels", "doc_id")
    known = documents.select("doc_id", F.col("lang").alias("domain")).join(labels, "doc_id", "left_semi")
    return mixed(documents.select("doc_id", "text") if docs is None else docs, known, LANGUAGE_WEIGHTS)


def language_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`language_mix` without the texts."""
    return language_mix(spark, tables_dir).drop("text")
