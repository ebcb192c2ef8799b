"""Labelled examples for the classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: str, folds: int) -> Column:
    """A document's fold: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def examples(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` (0 or 1) of the documents that
    ``labels`` (``doc_id``, ``label``) marks; of at most ``limit`` labels,
    chosen by the hash of their id.  The bound makes them safe to broadcast,
    so texts are not shuffled."""
    chosen = (
        labels.filter(F.col("label").isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(limit)
    )
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
