"""Sinks and sources (Arrow IPC, CSV, Parquet rewrite) and the work-snapshot operators.

Rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import glob
import os

import pyarrow.ipc as ipc
from collabscope.sources import feather, sinks

ROWS = [
    (1, "plain", None),
    (2, 'has "quotes", and commas', 3.5),
    (3, "line\nbreak", -1.0),
    (4, None, 0.0),
    (5, "Zürich ü", 2.25),
]
SCHEMA = "pub_num long, text string, value double"


def test_feather_round_trip(spark, scratch):
    df = spark.createDataFrame(ROWS, SCHEMA).repartition(3)
    manifest = feather.write_feather(df, f"{scratch}/arrow", "zstd", 5)
    files = manifest.collect()
    assert sum(r["n_rows"] for r in files) == len(ROWS)
    for r in files:
        with open(r["path"], "rb") as f:
            reader = ipc.open_file(f)
            assert reader.num_record_batches >= 1
    # a file of another name in the folder is not part of the table
    with open(f"{scratch}/arrow/notes.txt", "w") as f:
        f.write("not a table")
    back = feather.scan_feather(spark, feather.list_feather(spark, f"{scratch}/arrow"), df.schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(ROWS, key=str)


def test_csv_export_round_trip(spark, scratch):
    df = spark.createDataFrame(ROWS, SCHEMA)
    path = sinks.export_csv(df, f"{scratch}/csv", order_by=["pub_num"])
    back = sinks.read_csv_export(spark, path, SCHEMA).orderBy("pub_num").collect()
    assert [tuple(r) for r in back] == ROWS
    first_lines = [open(p).readline().strip() for p in sorted(glob.glob(f"{path}/part-*.csv")) if os.path.getsize(p)]
    assert all(line == "pub_num,text,value" for line in first_lines)


def test_numbered_csv_parts_are_in_order_and_computed_once(spark, scratch, monkeypatch):
    monkeypatch.setattr(sinks, "NUMBERS_PER_FILE", 10)
    computed = spark.sparkContext.accumulator(0)

    def seen(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    # Numbers 21 to 30 are missing.
    df = spark.range(45, 0, -1).where("id NOT BETWEEN 21 AND 30").mapInArrow(seen, "id long")
    path = sinks.export_csv(df, f"{scratch}/numbered", order_by=["id"], last_number=45)
    assert computed.value == 35
    parts = [[int(line) for line in open(p).read().split()[1:]] for p in sorted(glob.glob(f"{path}/part-*.csv"))]
    assert parts == [[*range(1, 11)], [*range(11, 21)], [*range(31, 41)], [*range(41, 46)]]
    late = sinks.export_csv(df.where("id > 30"), f"{scratch}/late", order_by=["id"], last_number=45)
    assert sorted(int(row.id) for row in sinks.read_csv_export(spark, late).collect()) == [*range(31, 46)]
    none = sinks.export_csv(df.limit(0), f"{scratch}/none", order_by=["id"], last_number=0)
    assert sinks.read_csv_export(spark, none).columns == ["id"]


def test_recompress_parquet(spark, scratch):
    df = spark.createDataFrame(ROWS, SCHEMA)
    df.write.parquet(f"{scratch}/src")
    cols = sinks.recompress_parquet(spark, f"{scratch}/src", f"{scratch}/dst", "zstd").collect()
    assert [(r["position"], r["column_name"], r["data_type"]) for r in cols] == [
        (1, "pub_num", "bigint"), (2, "text", "string"), (3, "value", "double")]
    assert sorted(map(tuple, spark.read.parquet(f"{scratch}/dst").collect()), key=str) == sorted(ROWS, key=str)
    assert all("zstd" in p for p in glob.glob(f"{scratch}/dst/part-*"))


def _work(wid, updated, year, cited, authorships=None, topics=None):
    return (wid, None, "t", "article", "en", year, dt.date(year, 1, 1), "src", True, "gold", cited, 1.0,
            authorships, topics, updated)


T0 = dt.datetime(2024, 1, 1)
T1 = dt.datetime(2024, 6, 1)
AUTHORS = [
    ("a1", "Ann", [("i1", "ETH", "CH"), ("i2", "IISc", "IN")]),
    ("a2", "Bo", [("i1", "ETH", "CH"), ("i3", None, "CH")]),
    ("a3", "Cy", [("i4", "IIT", "IN"), ("i5", "X", None)]),
    ("a4", "Di", None),
    (None, "Ed", [("i6", "Oxford", "GB")]),
]
TOPICS = [(1, 0.9, "https://works.example.org/T1", "Topic", "topic"), (1, 0.9, "S1", "Sub", "subfield"),
          (2, 0.5, "T2", "Topic 2", "topic"), (2, 0.5, "D2", "Dom", "domain")]


def test_csv_export_keeps_padding(spark, scratch):
    rows = [(1, "  padded "), (2, "\ttab")]
    path = sinks.export_csv(spark.createDataFrame(rows, "id long, text string"), f"{scratch}/padded")
    assert sorted(map(tuple, sinks.read_csv_export(spark, path, "id long, text string").collect())) == rows
