"""Keyed edits and deletes, first values, JSON payloads and null profiles.

Rows and payloads here are made up for the tests.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from collabscope.operators import maintenance as mt

KEYS = ["inst", "country"]
SCHEMA = "inst string, country string, name string, n int"
ROWS = [("a", "CH", "A", 1), ("b", "CH", None, 2), ("c", "IN", "C", 3), (None, "IN", "N", 4)]


def test_patch_overwrites_only_edited_rows_and_columns(spark, scratch):
    df = spark.createDataFrame(ROWS, SCHEMA)
    edits = spark.createDataFrame([("b", "CH", "B2"), ("zz", "CH", "ignored"), (None, "IN", "N2")], "inst string, country string, name string")
    out = mt.patch_table(df, edits, KEYS, f"{scratch}/patched")
    got = sorted((tuple(r) for r in out.collect()), key=str)
    assert got == sorted([("a", "CH", "A", 1), ("b", "CH", "B2", 2), ("c", "IN", "C", 3), (None, "IN", "N2", 4)], key=str)


def test_patch_rejects_bad_edit_sets_before_writing(spark, scratch):
    df = spark.createDataFrame(ROWS, SCHEMA)
    repeated = spark.createDataFrame([("a", "CH", "x"), ("a", "CH", "y")], "inst string, country string, name string")
    missing = spark.createDataFrame([("a", "x")], "inst string, name string")
    for bad in (repeated, missing):
        with pytest.raises(mt.EditError):
            mt.patch_table(df, bad, KEYS, f"{scratch}/never")
    assert not os.path.exists(f"{scratch}/never")


def test_delete_rows_ignores_repeats_and_unknown_keys(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    keys = spark.createDataFrame([("a", "CH"), ("a", "CH"), ("q", "XX")], "inst string, country string")
    assert sorted(r["inst"] or "" for r in mt.delete_rows(df, keys, KEYS).collect()) == ["", "b", "c"]


def test_first_value_or_blank(spark):
    df = spark.createDataFrame([("g1", 2, "later"), ("g1", 1, None), ("g2", 5, "only")], "g string, o int, v string")
    got = sorted(tuple(r) for r in mt.first_value_or_blank(df, ["g"], "v", "o").collect())
    assert got == [("g1", ""), ("g2", "only")]


def test_parse_json_payloads(spark):
    schema = StructType([StructField("id", StringType()), StructField("title", StringType()), StructField("n", IntegerType())])
    df = spark.createDataFrame([("r1", '{"id": "w1", "title": "T", "n": 3}'), ("r2", '{"id": "w2"}'), ("r3", "not json")],
                               "key string, body string")
    plain = {r["key"]: tuple(r)[1:] for r in mt.parse_json_payloads(df, "body", schema).collect()}
    assert plain == {"r1": ("w1", "T", 3), "r2": ("w2", None, None), "r3": (None, None, None)}
    blank = {r["key"]: tuple(r)[1:] for r in mt.parse_json_payloads(df, "body", schema, blank_missing_strings=True).collect()}
    assert blank == {"r1": ("w1", "T", 3), "r2": ("w2", "", None), "r3": ("", "", None)}


def test_null_profile(spark):
    df = spark.createDataFrame(ROWS + [ROWS[0]], SCHEMA)
    got = {r["column_name"]: (r["nulls"], r["n_rows"]) for r in mt.null_profile(df, "t").collect()}
    assert got == {"inst": (1, 5), "country": (0, 5), "name": (1, 5), "n": (0, 5)}
