"""Unicode normalisation, which Spark has no built-in for.

These are Arrow-batched pandas UDFs.  Callers apply them to distinct values
(distinct lines, distinct city names) so the Python work is proportional to
the number of distinct texts, not to the number of rows.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Characters removed from the end of a normalised token.
TRAILING_PUNCTUATION = ",.;:"

BYTE_ORDER_MARK = "\ufeff"


def normal_tokens_of(text: str | None) -> list[str] | None:
    """Course-name tokens of one line: drop byte-order marks, NFKC, split at
    runs of white space, case-fold, strip trailing punctuation, drop empties."""
    if text is None:
        return None
    text = unicodedata.normalize("NFKC", text.replace(BYTE_ORDER_MARK, ""))
    out = []
    for piece in text.split():
        token = piece.casefold().rstrip(TRAILING_PUNCTUATION)
        if token:
            out.append(token)
    return out


def normal_name_of(text: str | None) -> str | None:
    """NFC, surrounding white space removed, full lower-casing."""
    if text is None:
        return None
    return unicodedata.normalize("NFC", text).strip().lower()


@F.pandas_udf(T.ArrayType(T.StringType()))
def normal_tokens(lines: pd.Series) -> pd.Series:
    return lines.map(normal_tokens_of)


@F.pandas_udf(T.StringType())
def normal_name(names: pd.Series) -> pd.Series:
    return names.map(normal_name_of)
