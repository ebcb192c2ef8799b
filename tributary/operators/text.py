"""Text operators: tokens, delimited records and their counts.

Counts are plain ``groupBy().count()``: Spark aggregates partially on the map
side before the shuffle, so a token that makes up a large share of the input
is combined inside each task and never reaches one reducer as raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.functions import text as tx

SPACE = " "
AUCTION_DELIMITER = "~"
AUCTION_MIN_FIELDS = 8
AUCTION_ITEM_FIELD = 7
AUCTION_ID_FIELD = 0


def tokens(df: DataFrame, column: str = "value", delimiter: str = SPACE, name: str = "token",
           keep: Sequence[str] = ()) -> DataFrame:
    """One row per token of ``column`` (split on one character, trailing
    delimiters dropped); a null text gives no token."""
    return df.select(*keep, F.explode(tx.split_fields(F.col(column), delimiter)).alias(name))


def token_counts(df: DataFrame, column: str = "value", by: Sequence[str] = (), name: str = "token",
                 delimiter: str = SPACE) -> DataFrame:
    """Occurrences of each token, per ``by`` group."""
    return tokens(df, column, delimiter, name, keep=by).groupBy(*by, name).count()


def token_total(text_col: str = "value", delimiter: str = SPACE):
    """Number of tokens of one line, computed without building the array."""
    return tx.field_count(F.col(text_col), delimiter)


def auction_records(df: DataFrame, column: str = "value") -> DataFrame:
    """Adds ``fields`` (field count), ``valid`` (at least eight fields),
    ``item`` (field 7) and ``auction`` (field 0); item and auction are null for
    invalid records."""
    text = F.col(column)
    fields = tx.field_count(text, AUCTION_DELIMITER)
    valid = fields >= AUCTION_MIN_FIELDS
    return (
        df.withColumn("fields", fields)
        .withColumn("valid", F.col("fields") >= AUCTION_MIN_FIELDS)
        .withColumn("item", F.when(valid, tx.field_at(text, AUCTION_DELIMITER, AUCTION_ITEM_FIELD)))
        .withColumn("auction", F.when(valid, tx.field_at(text, AUCTION_DELIMITER, AUCTION_ID_FIELD)))
    )


def require_fields(df: DataFrame, n: int = AUCTION_MIN_FIELDS) -> DataFrame:
    """Records with at least ``n`` fields; longer ones pass."""
    return df.filter(F.col("fields") >= n)


def count_by(df: DataFrame, key: str, by: Sequence[str] = ()) -> DataFrame:
    """Rows per ``key`` within each ``by`` group."""
    return df.groupBy(*by, key).count()


def record_count(df: DataFrame, flag: str = "valid", by: Sequence[str] = ()) -> DataFrame:
    """Number of rows with ``flag`` set per ``by`` group; groups that only hold
    rows without the flag report 0, and so does the whole of an empty table.  This counts rows, not distinct ids."""
    return df.groupBy(*by).agg(F.count_if(F.col(flag)).alias("total"))
