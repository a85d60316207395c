"""Keyed writes: inserts, updates, presence flags and idempotency."""

from tickerforge.operators.merge import delete_keys, insert_if_absent, replace_by_key, upsert
from conftest import rows_of

SCHEMA = "k string, a double, b double"


def test_upsert_inserts_and_overwrites_with_nulls(spark):
    t = spark.createDataFrame([("x", 1.0, 1.0), ("y", 2.0, 2.0)], SCHEMA)
    s = spark.createDataFrame([("y", None, 9.0), ("z", 3.0, 3.0)], SCHEMA)
    got = rows_of(upsert(t, s, ["k"]))
    assert got == [("x", 1.0, 1.0), ("y", None, 9.0), ("z", 3.0, 3.0)]


def test_upsert_update_list_keeps_other_columns(spark):
    t = spark.createDataFrame([("y", 2.0, 2.0)], SCHEMA)
    s = spark.createDataFrame([("y", 5.0, 9.0), ("z", 3.0, 4.0)], SCHEMA)
    got = rows_of(upsert(t, s, ["k"], update_cols=["b"]))
    assert got == [("y", 2.0, 9.0), ("z", 3.0, 4.0)]


def test_upsert_is_idempotent(spark):
    t = spark.createDataFrame([("x", 1.0, 1.0)], SCHEMA)
    s = spark.createDataFrame([("x", 2.0, None), ("w", 0.0, 0.0)], SCHEMA)
    once = upsert(t, s, ["k"])
    assert rows_of(upsert(once, s, ["k"])) == rows_of(once)


def test_insert_if_absent_keeps_stored(spark):
    t = spark.createDataFrame([("x", 1.0, 1.0)], SCHEMA)
    s = spark.createDataFrame([("x", 7.0, 7.0), ("y", 2.0, 2.0)], SCHEMA)
    assert rows_of(insert_if_absent(t, s, ["k"])) == [("x", 1.0, 1.0), ("y", 2.0, 2.0)]


def test_replace_by_key_drops_all_rows_of_the_key(spark):
    schema = "t string, y int, v double"
    t = spark.createDataFrame([("A", 2019, 1.0), ("A", 2020, 2.0), ("B", 2019, 3.0)], schema)
    s = spark.createDataFrame([("A", 2021, 9.0)], schema)
    assert rows_of(replace_by_key(t, s, ["t"])) == [("A", 2021, 9.0), ("B", 2019, 3.0)]


def test_replace_by_key_drops_loaded_keys_without_new_rows(spark):
    schema = "t string, v double"
    t = spark.createDataFrame([("A", 1.0), ("B", 2.0), ("C", 3.0)], schema)
    s = spark.createDataFrame([("A", 9.0)], schema)
    assert rows_of(replace_by_key(t, s, ["t"], t.where("t = 'B'"))) == [("A", 9.0), ("C", 3.0)]


def test_delete_keys(spark):
    t = spark.createDataFrame([("x", 1.0, 1.0), ("y", 2.0, 2.0)], SCHEMA)
    keys = spark.createDataFrame([("y",), ("y",)], "k string")
    assert rows_of(delete_keys(t, keys, ["k"])) == [("x", 1.0, 1.0)]
