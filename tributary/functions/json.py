"""Decoding JSON message values against declared schemas.

A declared schema replaces per-batch inference: a missing field is null, and a
field of the wrong JSON type marks the whole record corrupt.  ``from_json`` runs
in the JVM; the parser options make it strict JSON (no single quotes, no bare
``NaN``), and a record counts only when its text is one complete object.

``from_json`` in PERMISSIVE mode keeps the fields it managed to parse, so a
corrupt record must have *every* field nulled before it reaches a join; the
helpers here do that.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt_record"

STRICT_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedControlChars": "false",
}

# JSON white space, trimmed before checking that a text is framed by braces.
_JSON_SPACE = " \t\r\n"


def with_corrupt(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(CORRUPT, T.StringType())])


def transaction_schema(amount_type: T.DataType = T.DoubleType()) -> T.StructType:
    """Fields of a transaction message.  ``custid`` must be a JSON integer and
    ``transactamt`` a JSON number (double by default so that fractional amounts
    are kept)."""
    return T.StructType(
        [
            T.StructField("custid", T.LongType()),
            T.StructField("firstname", T.StringType()),
            T.StructField("city", T.StringType()),
            T.StructField("transactamt", amount_type),
            T.StructField("createdt", T.StringType()),
            T.StructField("updts", T.StringType()),
        ]
    )


def _s(name: str) -> T.StructField:
    return T.StructField(name, T.StringType())


def profile_user_schema() -> T.StructType:
    """One element of ``results``: only the fields the profile jobs read.
    Text fields are strings (a JSON number keeps its literal text); ages are
    JSON integers."""
    return T.StructType(
        [
            T.StructField("name", T.StructType([_s("first")])),
            T.StructField(
                "location",
                T.StructType(
                    [
                        _s("city"),
                        _s("state"),
                        _s("country"),
                        T.StructField("coordinates", T.StructType([_s("latitude"), _s("longitude")])),
                        _s("timezone"),  # JSON text: whatever it holds, the response is usable
                    ]
                ),
            ),
            _s("email"),
            T.StructField("login", T.StructType([_s("username")])),
            T.StructField("dob", T.StructType([_s("date"), T.StructField("age", T.LongType())])),
            _s("cell"),
        ]
    )


def profile_schema() -> T.StructType:
    return T.StructType(
        [
            T.StructField("results", T.ArrayType(profile_user_schema())),
            T.StructField("info", T.StructType([T.StructField("page", T.LongType())])),
        ]
    )


# Text fields of a profile user; an object or array in any of them rejects
# the message.
PROFILE_TEXT_FIELDS = (
    "name.first",
    "location.city",
    "location.state",
    "location.country",
    "location.coordinates.latitude",
    "location.coordinates.longitude",
    "email",
    "login.username",
    "dob.date",
    "cell",
)


def computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """``df`` with ``columns``, each evaluated once per row.

    The row passes through a one-element ``inline`` generator.  Catalyst copies
    an expression into every filter and column that uses it, but not past a
    generator."""
    row = F.struct(*[F.col(c) for c in df.columns], *[column.alias(name) for name, column in columns.items()])
    return df.select(F.inline(F.array(row)))


def decode_once(df: DataFrame, keep: Sequence[str], text: Column, schema: T.StructType) -> DataFrame:
    """``keep``, ``_text``, the decoded ``_msg`` and ``_ok``, whether the text
    is one complete object of this schema."""
    parsed = computed_once(df.select(*keep, text.alias("_text")), _msg=parse(F.col("_text"), schema))
    return computed_once(parsed, _ok=parsed_ok(F.col("_text"), F.col("_msg")))


def parse(text: Column, schema: T.StructType) -> Column:
    """Permissive strict-JSON parse with a corrupt-record field."""
    return F.from_json(text, with_corrupt(schema), STRICT_OPTIONS)


def is_object_text(text: Column) -> Column:
    """The text is one JSON object and nothing else, white space aside.

    The parser stops after the first value, so what follows it is judged here:
    if the only ``}`` is the last character, nothing does.  Other texts must be
    a single value both inside an array and inside an object; a text that
    breaks out of one of them fails in the other."""
    space = F.lit(_JSON_SPACE)
    bare = F.rtrim(F.ltrim(text, space), space)
    ends = (F.substring(bare, 1, 1) == "{") & (F.substring(bare, -1, 1) == "}")
    alone = (F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1) & (
        F.json_object_keys(F.concat(F.lit('{"v":'), text, F.lit("}"))) == F.array(F.lit("v"))
    )
    return F.when(~F.coalesce(ends, F.lit(False)), False).when(F.instr(bare, "}") == F.length(bare), True).otherwise(
        F.coalesce(alone, F.lit(False))
    )


def parsed_ok(text: Column, parsed: Column) -> Column:
    """True when ``text`` is one complete JSON object that ``parsed`` decoded
    without a type error."""
    return F.coalesce(
        parsed.isNotNull() & parsed.getField(CORRUPT).isNull() & is_object_text(text),
        F.lit(False),
    )


def is_json_object(text: Column) -> Column:
    """Syntax only: one complete JSON object, whatever its field types."""
    loose = F.from_json(text, with_corrupt(T.StructType([_s("__probe")])), STRICT_OPTIONS)
    return parsed_ok(text, loose)


def _starts_structure(text: Column) -> Column:
    """A string field that may have come from a JSON object or array
    (``from_json`` renders those as their JSON text)."""
    head = F.substring(F.ltrim(text), 1, 1)
    return (head == "{") | (head == "[")


def _variant_user_schema() -> T.StructType:
    """The profile user schema with every text field read as a variant, so its
    JSON type is known exactly."""
    def relax(dt: T.DataType) -> T.DataType:
        if isinstance(dt, T.StructType):
            return T.StructType([T.StructField(f.name, relax(f.dataType)) for f in dt.fields
                                 if not isinstance(f.dataType, T.LongType)])
        return T.VariantType()

    return relax(profile_user_schema())


def _field(user: Column, path: str) -> Column:
    for part in path.split("."):
        user = user.getField(part)
    return user


def _any(checks: list[Column]) -> Column:
    out = checks[0]
    for check in checks[1:]:
        out = out | check
    return out


def profile_has_bad_text(parsed: Column, text: Column) -> Column:
    """Some user element holds an object or array in a text field.

    Text fields are read as strings, which keeps a number's literal text; a
    field whose string starts with ``{`` or ``[`` is only a candidate, and for
    those rare records the fields are read again as variants, whose JSON type
    decides.  ``CASE`` evaluates the second read only for candidates."""
    def candidate(user: Column) -> Column:
        return _any([F.coalesce(_starts_structure(_field(user, p)), F.lit(False)) for p in PROFILE_TEXT_FIELDS])

    def structured(user: Column) -> Column:
        def is_structure(v: Column) -> Column:
            t = F.schema_of_variant(v)
            return F.coalesce(t.startswith("OBJECT") | t.startswith("ARRAY"), F.lit(False))

        return _any([is_structure(_field(user, p)) for p in PROFILE_TEXT_FIELDS])

    exact = F.from_json(text, T.StructType([T.StructField("results", T.ArrayType(_variant_user_schema()))]),
                        {"mode": "PERMISSIVE"})
    has_candidate = F.coalesce(F.exists(parsed.getField("results"), candidate), F.lit(False))
    return F.when(has_candidate, F.coalesce(F.exists(exact.getField("results"), structured), F.lit(False))).otherwise(
        F.lit(False)
    )


def reject_reason(value_text: Column) -> Column:
    """First reason that makes an unusable message so: ``null_value``,
    ``not_json`` or ``bad_type``."""
    return (
        F.when(value_text.isNull(), F.lit("null_value"))
        .when(~is_json_object(value_text), F.lit("not_json"))
        .otherwise(F.lit("bad_type"))
    )
