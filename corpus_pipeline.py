"""Prepares a document corpus for training: toxic documents and near-duplicates
go, so do documents that leak benchmark items; personal data is replaced, and
the languages are mixed to their target weights.

Each stage takes ``(spark, docs, tables_dir)`` and returns what it keeps with
the columns of ``docs``; the last adds how often each document is to be used.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.decontaminate import contaminated
from tributary.llm.mixing import language_mix
from tributary.llm.simhash import near_duplicates
from tributary.llm.surrogates import with_surrogates
from tributary.llm.toxicity import score_toxicity
from tributary.sources.tables import read_table
from tributary.streaming.checkpoints import checkpoint_dir

MAX_TOXICITY = 0.3


def without_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without those whose doc_id is in ``ids``."""
    return docs.join(ids.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents below the toxicity limit, learnt from all labels."""
    labels = read_table(spark, tables_dir, "labels", "doc_id", "toxic").withColumnRenamed("toxic", "label")
    return without_ids(docs, score_toxicity(docs, labels).filter(F.col("score") >= MAX_TOXICITY))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near-duplicates the document with the smallest id.
    Documents without an id can't be told apart by it, and stay."""
    return without_ids(docs, near_duplicates(docs).filter("doc_id != component_id")).dropDuplicates(["doc_id", "text"])


def drop_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that repeat no benchmark item."""
    return without_ids(docs, contaminated(docs, read_table(spark, tables_dir, "benchmark")))


def replace_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str, key: str = "change me") -> DataFrame:
    """All documents, with surrogates for personal data."""
    return with_surrogates(docs, key).select(docs.columns)


def mix_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with the rate and the copies that meet the targets."""
    return language_mix(spark, tables_dir, docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_leaks),
    ("personal data", replace_personal_data),
    ("mixing to target weights", mix_languages),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table, each reading what the one before
    wrote."""
    docs = read_table(spark, tables_dir, "documents")
    folder = f"{checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
