"""Top-level member types of JSON objects whose member names repeat.

Spark's variant parser refuses an object with a repeated member name, while
JSON allows it.  This Arrow-batched reader lists every ``(field, json_type)``
pair of such an object; callers route only those rare records here.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

MEMBER_TYPE = T.ArrayType(
    T.StructType([T.StructField("field", T.StringType()), T.StructField("json_type", T.StringType())])
)


class _Members(list):
    """The members of one decoded object, in order, repeats kept."""


def _reject_constant(name: str) -> None:
    raise ValueError(f"not JSON: {name}")


def json_type_of(value: object) -> str:
    if value is None:
        return "null"
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, int):
        return "integer"
    if isinstance(value, float):
        return "fraction"
    if isinstance(value, str):
        return "string"
    if isinstance(value, _Members):
        return "object"
    return "array"


def member_types_of(text: str | None) -> list[dict] | None:
    """Distinct ``(field, json_type)`` pairs of a JSON object's members, or
    None when the text is not one JSON object."""
    if text is None:
        return None
    try:
        pairs = json.loads(text, object_pairs_hook=_Members, parse_constant=_reject_constant)
    except ValueError:
        return None
    if not isinstance(pairs, _Members):
        return None
    seen = []
    for name, value in pairs:
        pair = {"field": name, "json_type": json_type_of(value)}
        if pair not in seen:
            seen.append(pair)
    return seen


@F.pandas_udf(MEMBER_TYPE)
def member_types(texts: pd.Series) -> pd.Series:
    return texts.map(member_types_of)
