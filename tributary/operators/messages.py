"""Decoding message-log records into rows.

Input DataFrames carry the Kafka source's columns (``key, value, topic,
partition, offset, timestamp, timestampType``).  Decoding is one ``from_json``
per record against a declared schema; nothing is inferred, nothing leaves the
JVM, and the plan has no shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.functions import json as js
from tributary.functions import profile as pf
from tributary.functions.text import batch_of, utf8_text

TXN_FIELDS = ("custid", "firstname", "city", "transactamt", "createdt", "updts")


def message_values(records: DataFrame, keep: Sequence[str] = ("topic", "partition", "offset", "timestamp")) -> DataFrame:
    """The value of each record as text, with the columns in ``keep``; the key
    is ignored."""
    return records.select(*keep, utf8_text(F.col("value")).alias("value"))


def parse_transactions(records: DataFrame, keep: Sequence[str] = ("topic", "partition", "offset", "timestamp"),
                       amount_type: T.DataType = T.DoubleType()) -> DataFrame:
    """Each record with its text (``_text``), decoded struct (``_msg``) and
    usability (``_ok``), parsed and judged once; :func:`decoded_from` and
    :func:`rejects_from` derive the decoded rows and the rejects from it."""
    return js.decode_once(records, keep, utf8_text(F.col("value")), js.transaction_schema(amount_type))


def decode_transactions(records: DataFrame, keep: Sequence[str] = ("topic", "partition", "offset", "timestamp"),
                        amount_type: T.DataType = T.DoubleType()) -> DataFrame:
    """One row per record: the six message fields and ``corrupt``.  A record is
    usable when its value is one complete JSON object in which ``custid``
    (if present and not null) is an integer and ``transactamt`` a number; for
    any other record every decoded field is null and ``corrupt`` is true."""
    return decoded_from(parse_transactions(records, keep, amount_type), keep)


def decoded_from(staged: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Decoded transaction rows of :func:`parse_transactions` output."""
    return staged.select(
        *keep,
        *[F.when(F.col("_ok"), F.col("_msg").getField(f)).alias(f) for f in TXN_FIELDS],
        (~F.col("_ok")).alias("corrupt"),
    )


def usable_transactions(records: DataFrame, keep: Sequence[str] = ("topic", "partition", "offset", "timestamp"),
                        amount_type: T.DataType = T.DoubleType()) -> DataFrame:
    """Decoded messages without the corrupt ones."""
    return decode_transactions(records, keep, amount_type).filter(~F.col("corrupt")).drop("corrupt")


def transaction_rejects(records: DataFrame, keep: Sequence[str] = ("topic", "partition", "offset")) -> DataFrame:
    """Unusable records with the first reason: ``null_value``, ``not_json``
    (empty, cut off, plain text) or ``bad_type``."""
    return rejects_from(parse_transactions(records, keep), keep)


def rejects_from(staged: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Rejected records of :func:`parse_transactions` or :func:`parse_profiles`
    output."""
    unusable = staged.filter(~F.col("_ok")).select(*keep, F.col("_text").alias("value"))
    return unusable.select(*keep, js.reject_reason(F.col("value")).alias("reason"), "value")


# ---------------------------------------------------------------- profiles

def parse_profiles(records: DataFrame, keep: Sequence[str] = ("partition", "offset", "timestamp")) -> DataFrame:
    """Each profile record with its text, decoded struct and usability
    (``_ok``), parsed once; the usable responses, rejects and flat rows are
    all derived from this."""
    staged = js.decode_once(records, keep, utf8_text(F.col("value")), js.profile_schema())
    ok = F.col("_complete") & ~js.profile_has_bad_text(F.col("_msg"), F.col("_text"))
    return js.computed_once(staged.withColumnRenamed("_ok", "_complete"), _ok=ok).drop("_complete")


def usable_profiles(records: DataFrame, keep: Sequence[str] = ("partition", "offset", "timestamp")) -> DataFrame:
    """Usable profile responses with their decoded struct ``msg``: complete
    JSON objects whose read fields have their JSON types (a string age or an
    object where text is expected rejects the whole response)."""
    return usable_from(parse_profiles(records, keep), keep)


def usable_from(staged: DataFrame, keep: Sequence[str] = ("partition", "offset", "timestamp")) -> DataFrame:
    """Usable responses of :func:`parse_profiles` output."""
    return staged.filter("_ok").select(*keep, F.col("_msg").alias("msg"))


def profile_rejects(records: DataFrame, keep: Sequence[str] = ("partition", "offset")) -> DataFrame:
    """Unusable profile responses with the first reason."""
    return rejects_from(parse_profiles(records, keep), keep)


def explode_records(df: DataFrame, array_col: Column | str, keep: Sequence[str], element: str = "res",
                    position: str | None = "position") -> DataFrame:
    """One row per array element, repeating ``keep``; a null or empty array
    gives no row.  With ``position`` the 0-based index is kept too."""
    arr = F.col(array_col) if isinstance(array_col, str) else array_col
    if position:
        return df.select(*keep, F.posexplode(arr).alias(position, element))
    return df.select(*keep, F.explode(arr).alias(element))


def flatten(df: DataFrame, paths: Mapping[str, str], keep: Sequence[str] = ()) -> DataFrame:
    """Lift nested fields to top-level columns: ``{alias: "res.location.city"}``.
    A missing or null parent gives null; a struct-valued path (such as a
    time-zone struct) stays a struct."""
    return df.select(*keep, *[F.col(path).alias(alias) for alias, path in paths.items()])


# Nested fields of one exploded profile user (``res``) and their flat names.
PROFILE_PATHS = {
    "username": "res.login.username",
    "first": "res.name.first",
    "age": "res.dob.age",
    "dob_text": "res.dob.date",
    "email": "res.email",
    "uscity": "res.location.city",
    "latitude": "res.location.coordinates.latitude",
    "longitude": "res.location.coordinates.longitude",
    "country": "res.location.country",
    "state": "res.location.state",
    "timezone": "res.location.timezone",
    "cell": "res.cell",
}


def profile_rows(records: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Every user element of every usable response as one flat row with the
    cleaned fields and the age flag, before any age filter or keyed write."""
    return rows_from(usable_profiles(records), as_of)


def rows_from(usable: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Flat rows of usable responses (``partition, offset, timestamp, msg``)."""
    exploded = explode_records(
        usable.withColumn("page", F.col("msg.info.page")),
        F.col("msg.results"),
        keep=["partition", "offset", "timestamp", "page"],
    )
    flat = flatten(exploded, PROFILE_PATHS, keep=["partition", "offset", "position", "timestamp", "page"])
    as_of_col = pf.as_of_date(as_of)
    dobdt = pf.iso_date(F.col("dob_text"))
    return flat.select(
        "partition",
        "offset",
        F.col("position").cast("int").alias("position"),
        batch_of(F.col("timestamp"), 1).alias("batch_id"),
        "timestamp",
        "username",
        "page",
        "first",
        "age",
        "email",
        "uscity",
        "latitude",
        "longitude",
        "country",
        "state",
        F.get_json_object("timezone", "$.offset").alias("timezone_offset"),
        F.get_json_object("timezone", "$.description").alias("timezone_description"),
        pf.coordinates(F.col("latitude"), F.col("longitude")).alias("coordinates"),
        "cell",
        pf.clean_phone(F.col("cell")).alias("cellnumber"),
        dobdt.alias("dobdt"),
        pf.age_flag(dobdt, F.col("age"), as_of_col).alias("ageflag"),
    )
