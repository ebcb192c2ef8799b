"""Row handling that the corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Together these name a document row in joins: identical rows share a name,
# and rows that repeat an id with another text, or have none, stay apart.
KEY = ("_id", "_text_hash")


def key_columns(doc_id: str = "doc_id", text: str = "text") -> list[Column]:
    """The two :data:`KEY` columns, which are never null."""
    return [
        F.coalesce(F.col(doc_id).cast("bigint"), F.lit(-1)).alias(KEY[0]),
        F.xxhash64(F.col(doc_id).isNull(), F.col(text)).alias(KEY[1]),
    ]


def keyed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and the :data:`KEY` columns."""
    return docs.select("doc_id", "text", *key_columns())


def utf8(text: str) -> Column:
    """The text's UTF-8 bytes; null gives none."""
    return F.coalesce(F.col(text).cast("binary"), F.lit(b""))
