"""Which messages are usable, on made-up values; counts over tables without rows."""

import pytest
from pyspark.sql import functions as F

from tributary.operators import messages as msg
from tributary.operators.text import record_count
from tributary.plans.transactions import utc_time_of

COMPLETE = {
    '{"a":1}': True,
    "{}": True,
    ' {"a": {"b": [1, {"c": "}"}]} }\n': True,
    '{"a":1}{"b":2}': False,
    '{"a":1}}': False,
    '{"a":1} junk }': False,
    '{"a":1},{"b":2}': False,
    '{"a":1}],"w":[{"b":1}': False,
    '{"a":1},"w":{"b":1}': False,
}


@pytest.mark.parametrize("usable, rejects", [
    (msg.usable_transactions, msg.transaction_rejects), (msg.usable_profiles, msg.profile_rejects)])
def test_only_one_complete_object_is_usable(spark, usable, rejects):
    rows = [(None, v.encode(), "t", 0, i) for i, v in enumerate(COMPLETE)]
    df = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long")
    df = df.withColumn("timestamp", F.lit("2026-03-02 09:00:00").cast("timestamp"))
    good = {r.offset for r in usable(df).collect()}
    assert good == {i for i, ok in enumerate(COMPLETE.values()) if ok}
    assert {r.offset for r in rejects(df).collect()} == set(range(len(COMPLETE))) - good


def test_a_time_zone_of_any_kind_leaves_a_profile_usable(spark):
    users = ['"timezone": "UTC"', '"timezone": {"offset": {"h": 1}}', '"timezone": {"offset": "+1:00", "description": "x"}']
    rows = [(f'{{"results": [{{"location": {{{u}}}}}]}}'.encode(), i) for i, u in enumerate(users)]
    df = spark.createDataFrame(rows, "value binary, offset long").selectExpr(
        "*", "0 as partition", "timestamp'2026-03-02 09:00:00' as timestamp")
    assert msg.usable_profiles(df).count() == 3
    assert {r.offset: r.timezone_offset for r in msg.profile_rows(df).collect()}[2] == "+1:00"


def test_second_sixty_is_no_time(spark):
    df = spark.createDataFrame([("2026-03-02 08:59:60",), ("2026-03-02 08:59:59.5",)], "t string")
    assert [r[0] is None for r in df.select(utc_time_of(F.col("t"))).collect()] == [True, False]


def test_record_count_of_nothing_is_zero(spark):
    assert record_count(spark.createDataFrame([], "valid boolean")).first().total == 0


class Tables:
    """Stands in for a database's metadata, with one table ``shop.SALES``."""

    def getTables(self, _catalog, _schema, name, _types):
        self.rows = [(None, "SHOP")] if name == "SALES" else []
        return self

    def next(self):
        self.row = self.rows.pop() if self.rows else None
        return self.row is not None

    def getString(self, i):
        return self.row[i - 1]

    def close(self):
        pass
