"""Splitting text the way the JVM's ``String.split`` does.

``String.split(d)`` keeps leading and interior empty fields but drops trailing
ones; Spark's ``split`` keeps them all.  The rule used throughout:

* an empty text gives one empty field ``[""]``;
* otherwise trailing delimiters are removed; if nothing is left there are no
  fields, else the rest is split at every delimiter.

| text              | fields                    |
| ----------------- | ------------------------- |
| ``"a  b"``        | ``a``, ``""``, ``b``      |
| ``"a b  "``       | ``a``, ``b``              |
| ``""``            | ``""``                    |
| ``" "``           | (none)                    |
| ``"1~2~3~4~5~6~7~"`` with ``~`` | 7 fields    |

All helpers are built-in column expressions, so they stay inside whole-stage
code generation.  The delimiter is one character.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _check(delimiter: str) -> str:
    if len(delimiter) != 1:
        raise ValueError("delimiter must be a single character")
    return delimiter


def _regex(delimiter: str) -> str:
    return re.escape(_check(delimiter))


def strip_trailing(text: Column, delimiter: str) -> Column:
    """``text`` without its trailing run of ``delimiter``."""
    return F.rtrim(text, F.lit(_check(delimiter)))


def split_fields(text: Column, delimiter: str) -> Column:
    """Array of fields under the rule above; null text gives null."""
    rest = strip_trailing(text, delimiter)
    return (
        F.when(text == "", F.array(F.lit("")))
        .when(rest == "", F.array().cast("array<string>"))
        .otherwise(F.split(rest, _regex(delimiter), -1))
    )


def field_count(text: Column, delimiter: str) -> Column:
    """Number of fields under the rule above, without building the array."""
    rest = strip_trailing(text, delimiter)
    separators = F.length(rest) - F.length(F.replace(rest, F.lit(delimiter), F.lit("")))
    return (
        F.when(text.isNull(), F.lit(0))
        .when(text == "", F.lit(1))
        .when(rest == "", F.lit(0))
        .otherwise(separators + 1)
        .cast("int")
    )


def field_at(text: Column, delimiter: str, index: int) -> Column:
    """Field ``index`` (0-based) of ``text``; only meaningful when the record
    has more than ``index`` fields."""
    rest = strip_trailing(text, delimiter)
    return F.substring_index(F.substring_index(rest, delimiter, index + 1), delimiter, -1)


def batch_of(ts: Column, interval_seconds: int) -> Column:
    """``floor(epoch seconds / interval)`` of a timestamp; independent of the
    session time zone."""
    return F.floor(F.unix_micros(ts) / F.lit(interval_seconds * 1_000_000)).cast("bigint")


def utf8_text(value: Column) -> Column:
    """A binary message value read as UTF-8 text."""
    return value.cast("string")


def decimal_number(text: Column) -> Column:
    """A plain decimal number (optional ``-``, digits, optional fraction) as a
    double; null for any other text."""
    return F.when(text.rlike(r"^-?[0-9]+(\.[0-9]+)?\z"), text.cast("double"))
