"""Column functions: splitting like the JVM, JSON decoding, profile fields."""

from __future__ import annotations

import datetime as dt
import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tributary.functions import text as tx
from tributary.functions.pyjson import member_types_of
from tributary.functions.unicode import normal_name_of, normal_tokens_of
from tributary.operators import messages as msg
from tributary.operators import text as ops


def jvm_split(text: str, delimiter: str) -> list[str]:
    """What ``String.split(delimiter)`` returns: trailing empty fields dropped,
    and an empty input gives one empty field."""
    if text == "":
        return [""]
    parts = text.split(delimiter)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def test_split_edge_cases(spark):
    cases = ["a  b", "a b  ", "", " ", "1~2~3~4~5~6~7~", "~~", "~a", "a~~b~"]
    df = spark.createDataFrame([(c,) for c in cases], "v string")
    got = df.select(tx.split_fields(F.col("v"), " ").alias("s"), tx.split_fields(F.col("v"), "~").alias("t"),
                    tx.field_count(F.col("v"), "~").alias("n")).collect()
    for case, row in zip(cases, got):
        assert row.s == jvm_split(case, " "), case
        assert row.t == jvm_split(case, "~"), case
        assert row.n == len(jvm_split(case, "~")), case


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet="ab ~\t ", max_size=12), min_size=1, max_size=20))
def test_split_matches_jvm_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    rows = df.select("v", tx.split_fields(F.col("v"), " ").alias("s"), tx.field_count(F.col("v"), " ").alias("n"),
                     tx.field_at(F.col("v"), "~", 1).alias("f1")).collect()
    for r in rows:
        assert r.s == jvm_split(r.v, " ")
        assert r.n == len(jvm_split(r.v, " "))
        fields = jvm_split(r.v, "~")
        if len(fields) > 1:
            assert r.f1 == fields[1]


def test_token_counts_per_batch_do_not_accumulate(spark):
    lines = spark.createDataFrame(
        [(0, "spark kafka spark"), (0, "Spark  hive"), (0, " hive "), (0, ""), (0, " "), (1, "spark")],
        "batch_id long, value string",
    )
    got = {(r.batch_id, r.token, r["count"]) for r in ops.token_counts(lines, by=("batch_id",)).collect()}
    assert got == {(0, "spark", 2), (0, "kafka", 1), (0, "Spark", 1), (0, "hive", 2), (0, "", 3), (1, "spark", 1)}


def test_auction_records_validity_and_item(spark):
    # Made-up auction lines for the test.
    lines = ["a1~10~0.5~u1~3~5~20~lamp~7", "a1~12~0.9~u2~0~5~20~lamp", "a2~30~1.0~u1~3~9~40~desk~3",
             "a3~5~0.1~u3~1~1~6~~3", "a4~5~0.1~u3~1~1~6~", "a5~5"]
    df = ops.auction_records(spark.createDataFrame([(v,) for v in lines], "value string"))
    rows = df.collect()
    assert [r.valid for r in rows] == [True, True, True, True, False, False]
    assert [r.item for r in rows[:4]] == ["lamp", "lamp", "desk", ""]
    assert [r.auction for r in rows[:4]] == ["a1", "a1", "a2", "a3"]
    assert rows[4].fields == 7
    counts = {(r.item, r["count"]) for r in ops.count_by(ops.require_fields(df), "item").collect()}
    assert counts == {("lamp", 2), ("desk", 1), ("", 1)}
    assert ops.record_count(df).collect()[0].total == 4


def kafka_rows(spark, values):
    return spark.createDataFrame(
        [(None if v is None else v.encode("utf-8"), "t", 0, i, dt.datetime(2026, 3, 2, 9, 0, i))
         for i, v in enumerate(values)],
        "value binary, topic string, partition int, offset long, timestamp timestamp",
    )


def test_transaction_decoding_rejects_whole_messages(spark):
    # Made-up transaction messages for the test, some deliberately broken.
    values = [
        '{"custid": 101, "firstname": "Ann", "city": "Austin", "transactamt": 100}',
        '{"custid": "101", "city": "Austin", "transactamt": 1}',
        '{"custid": 101, "city": "Austin", "transactamt": "1"}',
        '{"custid": 101, "city": "Austin", "transactamt": 12.5',
        '{"CustId": 101, "city": "Boston", "transactamt": 3}',
        "keepalive",
        "",
        None,
        '{"custid": 101, "city": "Austin"} trailing',
        '{"custid": 101, "transactamt": 2.25, "channel": "app"}',
    ]
    decoded = msg.decode_transactions(kafka_rows(spark, values), keep=("offset",)).orderBy("offset").collect()
    assert [r.corrupt for r in decoded] == [False, True, True, True, False, True, True, True, True, False]
    assert decoded[0].custid == 101 and decoded[0].transactamt == 100.0
    assert decoded[4].custid is None and decoded[4].city == "Boston"
    assert decoded[9].transactamt == 2.25
    assert all(r.custid is None and r.city is None for r in decoded if r.corrupt)
    rejects = {r.offset: r.reason for r in msg.transaction_rejects(kafka_rows(spark, values), keep=("offset",)).collect()}
    assert rejects == {1: "bad_type", 2: "bad_type", 3: "not_json", 5: "not_json", 6: "not_json", 7: "null_value",
                       8: "not_json"}


def profile_message(users, page=1):
    return json.dumps({"results": users, "info": {"page": page}}, indent=2)


def user(name, date, age, cell, lat, lon):
    return {"name": {"first": name}, "login": {"username": name}, "dob": {"date": date, "age": age}, "cell": cell,
            "email": f"{name}@example.com",
            "location": {"city": "C", "state": "S", "country": "K", "coordinates": {"latitude": lat, "longitude": lon},
                         "timezone": {"offset": "0:00", "description": "UTC"}}}


def test_normalisers():
    assert normal_tokens_of("\ufeffSpark  Streaming,\tＫＡＦＫＡ hive.") == ["spark", "streaming", "kafka", "hive"]
    assert normal_tokens_of("   ") == []
    assert normal_name_of("  München ") == normal_name_of("münchen") == "münchen"


def test_member_types_keep_repeated_names():
    pairs = member_types_of('{"a": 1, "a": "x", "b": 1.0, "c": {"d": 1}, "e": [1], "f": null, "g": true}')
    assert pairs == [
        {"field": "a", "json_type": "integer"}, {"field": "a", "json_type": "string"},
        {"field": "b", "json_type": "fraction"}, {"field": "c", "json_type": "object"},
        {"field": "e", "json_type": "array"}, {"field": "f", "json_type": "null"},
        {"field": "g", "json_type": "boolean"},
    ]
    assert member_types_of("[1, 2]") is None
    assert member_types_of('{"a": NaN}') is None


def test_profile_text_fields_reject_objects_but_keep_json_looking_strings(spark):
    # Made-up profile responses for the test.
    values = [
        json.dumps({"results": [{"login": {"username": "a"}, "email": "{\"x\": 1}"}]}),
        json.dumps({"results": [{"login": {"username": "b"}, "email": {"x": 1}}]}),
        json.dumps({"results": [{"login": {"username": "c"}, "cell": ["1", "2"]}]}),
        json.dumps({"results": [{"login": {"username": "d"}, "cell": "[not json"}]}),
    ]
    rows = {r.username: r.email for r in msg.profile_rows(kafka_rows(spark, values), as_of="2026-03-02").collect()}
    assert rows == {"a": '{"x": 1}', "d": None}
    rejects = {r.offset: r.reason for r in msg.profile_rejects(kafka_rows(spark, values), keep=("offset",)).collect()}
    assert rejects == {1: "bad_type", 2: "bad_type"}
