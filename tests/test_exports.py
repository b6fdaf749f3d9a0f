"""Reading delimited export files with different headers, stacked by column name.

The export rows here are made up for the tests.
"""

from __future__ import annotations

import os

from collabscope.sources.exports import parse_export, scan_exports


def _write(path: str, text: str) -> None:
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_exports_are_stacked_by_name_not_position(spark, scratch):
    folder = os.path.join(scratch, "exports")
    os.makedirs(folder)
    _write(os.path.join(folder, "savedrecs_1.csv"),
           'DOI,Article Title,Addresses\n10.1/a,"Title, with comma","[A] Lab, Bern, Switzerland"\n'
           '10.1/b,"Quote ""inside""","line one\nline two"\n')
    _write(os.path.join(folder, "SavedRecs_2.CSV"),
           '﻿Article Title,DOI\nSecond file,10.1/c\nSecond file,10.1/c\n')
    _write(os.path.join(folder, "notes.txt"), "not an export\n")
    df = scan_exports(spark, folder, r"^savedrecs.*\.csv$", ["addresses", "article_title", "doi"])
    assert df.columns == ["addresses", "article_title", "doi"]
    rows = sorted((r["doi"], r["article_title"], r["addresses"]) for r in df.collect())
    assert rows == [
        ("10.1/a", "Title, with comma", "[A] Lab, Bern, Switzerland"),
        ("10.1/b", 'Quote "inside"', "line one\nline two"),
        ("10.1/c", "Second file", None),
        ("10.1/c", "Second file", None),
    ]


def test_no_matching_file_gives_an_empty_table(spark, scratch):
    _write(os.path.join(scratch, "other.csv"), "DOI\n10.1/a\n")
    assert scan_exports(spark, scratch, r"^nothing$", ["doi"]).count() == 0


def test_scan_lookup_trims_and_types(spark, scratch):
    from collabscope.sources.tables import scan_lookup

    path = os.path.join(scratch, "taxonomy.csv")
    _write(path, "broad_category,research_area,n\nTechnology ,  Robotics,3\nPhysical Sciences,Optics,NA\n,Empty,\n")
    got = {r["research_area"]: (r["broad_category"], r["n"]) for r in
           scan_lookup(spark, path, "broad_category string, research_area string, n int").collect()}
    assert got == {"Robotics": ("Technology", 3), "Optics": ("Physical Sciences", None), "Empty": (None, None)}


def test_a_second_download_with_a_space_in_its_name(spark, scratch):
    folder = os.path.join(scratch, "downloads")
    os.makedirs(folder)
    _write(os.path.join(folder, "savedrecs (1).csv"), "DOI,Title\n10.1/a,One\n")
    rows = scan_exports(spark, folder, r"^savedrecs.*\.csv$", ["doi", "title"]).collect()
    assert [r.asDict() for r in rows] == [{"doi": "10.1/a", "title": "One"}]


def test_odd_files():
    columns = ["doi", "times_cited_all_databases", "title"]
    text = '\ufefftitle,"Times Cited, All Databases",Other\r\n" a\\\r\nb ""c"" ",NA,x\r\n\r\nshort\r\n'
    assert parse_export(text, columns) == [[None, None, 'a\\\r\nb "c"'], [None, None, "short"]]
    assert parse_export("doi,title\na\rb,\"c\rd\"\r\n", columns) == [["a\rb", None, "c\rd"]]
    assert parse_export("", columns) == parse_export("DOI,Title\n", columns) == []
    assert parse_export("DOI\n" + "x" * 200_000, columns) == [["x" * 200_000, None, None]]
