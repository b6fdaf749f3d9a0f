"""Address parsing, country resolution and per-author / per-paper statistics on hand-built rows.

All names, institutions and DOIs here are made up for the tests.
"""

from __future__ import annotations

import itertools

from pyspark.sql import functions as F

from collabscope.operators import authorships as au
from collabscope.operators.countries import resolve_country_expr, resolve_token_table

ALIASES = [
    ("Switzerland", "Switzerland", "CH"),
    ("Schweiz", "Switzerland", "CH"),
    ("India", "India", "IN"),
    ("USA", "United States", "US"),
    ("Iran", "Iran", "IR"),
    ("Iraq", "Iraq", "IQ"),
    ("Germany", "Germany", "DE"),
]


def _aliases(spark):
    return spark.createDataFrame(ALIASES, "alias string, country string, code string")


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_bracketed_addresses_pair_authors_with_every_naming_piece(spark):
    text = (
        "[Muster, Anna; Rao, Vijay] ETH Zurich, Dept Phys, Zurich, Switzerland; "
        "[Rao, Vijay] Indian Inst Sci, Bangalore, India; "
        "Unbracketed Lab, Pune, India; "
        "[Muster, Anna] Univ Bern, Bern, Switzerland (data truncated to fit)"
    )
    recs = spark.createDataFrame(
        [("10.1/a", "Muster, Anna; Rao, Vijay; Rao, Vijay; Nobody, X", text)],
        "doi string, author_full_names string, addresses_w string",
    )
    out = au.wos_authorships(recs, _aliases(spark), _aliases(spark).collect())
    assert _rows(out, "author", "institution", "country") == sorted([
        ("Muster, Anna", "ETH Zurich, Dept Phys, Zurich, Switzerland", "Switzerland"),
        ("Muster, Anna", "Univ Bern, Bern, Switzerland (data truncated to fit)", "Switzerland"),
        ("Rao, Vijay", "ETH Zurich, Dept Phys, Zurich, Switzerland", "Switzerland"),
        # the unbracketed address stays part of the piece before it
        ("Rao, Vijay", "Indian Inst Sci, Bangalore, India; Unbracketed Lab, Pune, India", "India"),
        ("Nobody, X", None, None),
    ])


def test_bracketed_null_text_keeps_authors_with_null_institution(spark):
    recs = spark.createDataFrame([("10.1/b", "A, B; C, D", None)], "doi string, author_full_names string, addresses_w string")
    out = au.explode_bracketed_addresses(recs)
    assert _rows(out, "author", "institution") == [("A, B", None), ("C, D", None)]


def test_inline_addresses_cut_after_country_followed_by_comma_or_end(spark):
    text = (
        "Muster A., Dept Chem, ETH Zurich, Zurich, Switzerland, Indian Institute of Science, Bangalore, India; "
        "Rao V., Indian Institute of Technology, Delhi, India;  Solo  Z.,   Lonely   Lab; Ghost Q."
    )
    recs = spark.createDataFrame(
        [("10.1/c", "Muster A.; Rao V.; Solo Z.; Ghost Q.; Absent P.", text)],
        "doi string, authors string, addresses_s string",
    )
    names = [r[0] for r in ALIASES]
    out = au.explode_inline_addresses(recs, names)
    assert _rows(out, "author", "institution") == sorted([
        ("Muster A.", "Dept Chem, ETH Zurich, Zurich, Switzerland"),
        ("Muster A.", "Indian Institute of Science, Bangalore, India"),
        ("Rao V.", "Indian Institute of Technology, Delhi, India"),
        ("Solo Z.", "Lonely Lab"),
        ("Ghost Q.", None),
        ("Absent P.", None),
    ])


def test_wos_country_token_rules(spark):
    df = spark.createDataFrame(
        [("Lab, Boston, MA 02115 USA",), ("Lab, Delhi, INDIA",), ("No comma",), (None,), ("Lab, Bern, Switzerland (data truncated to fit)",)],
        "inst string",
    )
    toks = [r[0] for r in df.select(au.wos_country_token(F.col("inst"))).collect()]
    assert toks == ["USA", "INDIA", None, None, "Switzerland"]


def test_country_resolution_exact_fuzzy_and_none(spark):
    rows = _aliases(spark).collect()
    tokens = ["INDIA", "india", "Swtzerland", "Irak", "Iran", "Germnay", "Atlantis", None, "Schweizz"]
    df = spark.createDataFrame([(t,) for t in tokens], "token string")
    expr = resolve_country_expr(F.col("token"), rows)
    got = {r["token"]: (r["country"], r["match"]) for r in df.select("token", expr["country"].alias("country"), expr["match"].alias("match")).collect()}
    assert got["INDIA"] == ("India", "exact")
    assert got["india"] == ("India", "exact")
    assert got["Swtzerland"] == ("Switzerland", "fuzzy")
    assert got["Schweizz"] == ("Switzerland", "fuzzy")
    # four letters are too few for a fuzzy match, so Iran never turns into Iraq
    assert got["Irak"] == (None, "none")
    assert got["Iran"] == ("Iran", "exact")
    assert got["Germnay"] == (None, "none")
    assert got["Atlantis"] == (None, "none")
    assert got[None] == (None, None)


def test_join_based_resolution_agrees_with_expression(spark):
    rows = _aliases(spark).collect()
    tokens = ["INDIA", "Swtzerland", "Irak", "Iran", "Germnay", "Atlantis", "Germanyy", "USA", "usa", "Schweizz"]
    df = spark.createDataFrame([(t,) for t in tokens], "token string")
    expr = resolve_country_expr(F.col("token"), rows)
    a = _rows(df.select("token", expr["country"].alias("country"), expr["code"].alias("code"), expr["match"].alias("match")),
              "token", "country", "code", "match")
    b = _rows(resolve_token_table(df, _aliases(spark)), "token", "country", "code", "match")
    assert a == b


def test_classify_authors_counts_null_country_as_a_value(spark):
    rows = [
        ("d1", "A", "i1", "Switzerland"),
        ("d1", "A", "i2", "India"),
        ("d1", "B", "i3", None),
        ("d1", "B", "i4", "India"),
        ("d1", "C", None, None),
        ("d2", "A", "i1", "Germany"),
    ]
    df = spark.createDataFrame(rows, "doi string, author string, institution string, country string")
    out = au.classify_authors(df)
    got = {(r["doi"], r["author"], r["institution"]): (r["n_auth_countries"], r["auth_cat"]) for r in out.collect()}
    assert got[("d1", "A", "i1")] == (2, "Both")
    assert got[("d1", "A", "i2")] == (2, "Both")
    assert got[("d1", "B", "i3")] == (2, "India")
    assert got[("d1", "C", None)] == (1, "None")
    assert got[("d2", "A", "i1")] == (1, "None")


def _brute_stats(rows):
    out = {}
    for doi, grp in itertools.groupby(sorted(rows, key=lambda r: (r[0], str(r))), key=lambda r: r[0]):
        grp = list(grp)
        ch = {r[1] for r in grp if r[3] == "Switzerland"}
        ind = {r[1] for r in grp if r[3] == "India"}
        out[doi] = (
            len({r[3] for r in grp}),
            len({r[1] for r in grp}),
            len({r[2] for r in grp}),
            len({r[2] for r in grp if r[3] == "Switzerland" and r[2] is not None}),
            len({r[2] for r in grp if r[3] == "India" and r[2] is not None}),
            len(ch),
            len(ind),
            len(ch & ind),
        )
    return out


def test_publication_stats_against_brute_force(spark):
    rows = [
        ("d1", "A", "i1", "Switzerland"),
        ("d1", "A", "i2", "India"),
        ("d1", "B", "i2", "India"),
        ("d1", "B", None, None),
        ("d1", "C", "i3", "Germany"),
        ("d2", "X", None, None),
        ("d3", "Y", "i9", "Switzerland"),
        ("d3", "Y", "i9", "Switzerland"),
    ]
    df = spark.createDataFrame(rows, "doi string, author string, institution string, country string")
    got = {r["doi"]: tuple(r[c] for c in au.STAT_COLUMNS) for r in au.publication_stats(df).collect()}
    assert got == _brute_stats(rows)


def test_nest_then_unnest_gives_back_the_rows(spark):
    rows = [
        ("d1", "B", "i2", "India", 1, "India"),
        ("d1", "A", None, None, 1, "None"),
        ("d1", "A", "i1", "Switzerland", 2, "Both"),
        ("d1", "A", "i1", "Switzerland", 2, "Both"),
        ("d2", "Z", "i3", "Switzerland", 1, "Swiss"),
    ]
    schema = "doi string, author string, institution string, country string, n_auth_countries bigint, auth_cat string"
    df = spark.createDataFrame(rows, schema)
    nested = au.nest_authorships(df)
    d1 = nested.filter("doi = 'd1'").first()
    assert d1["n_rows"] == 4
    assert [x["author"] for x in d1["author_details"]] == ["A", "A", "A", "B"]
    assert [x["institution"] for x in d1["author_details"]][:3] == ["i1", "i1", None]
    back = au.unnest_authorships(nested)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_author_ids_pair_by_position(spark):
    recs = spark.createDataFrame(
        [("d1", "Muster A.; Rao V.; Extra E.", "Muster, Anna (57000001); Rao, Vijay (x); ")],
        "doi string, authors string, author_full_names string",
    )
    got = _rows(au.extract_author_ids(recs), "position", "author", "author_id")
    assert got == [(1, "Muster A.", 57000001), (2, "Rao V.", None), (3, "Extra E.", None)]


def test_thousands_of_aliases_give_the_same_rows(spark):
    """The records are made up; the added aliases name no place in them."""
    small = _aliases(spark).unionAll(spark.createDataFrame([("Korea, Republic of", "South Korea", "KR")], _aliases(spark).schema))
    filler = spark.range(6000).selectExpr("concat('Territory number ', id) alias", "'Nowhere' country", "'XX' code")
    large = small.unionAll(filler)
    scopus = spark.createDataFrame([
        ("10.1/a", "Muster A.; Rao V.", "Muster A., ETH, Zurich, Switzerland, Indian Institute, Delhi, India; Rao V., Lab, INDIA"),
        ("10.1/b", "Kim S.; Solo Z.", "Kim S., Lab, Seoul, Korea, Republic of, Dept, Bern, Swtzerland; Solo Z., Lonely Lab"),
        ("10.1/c", "Ghost Q.", None),
    ], "doi string, authors string, addresses_s string")
    wos = spark.createDataFrame([
        ("10.1/a", "Muster, A; Rao, V", "[Muster, A] ETH, Zurich, Switzerland; [Rao, V] Lab, Delhi, INDIA"),
        ("10.1/b", "Rao, V", "[Rao, V] Lab, Bern, Swtzerland"),
    ], "doi string, author_full_names string, addresses_w string")
    for parse, records in ((au.scopus_authorships, scopus), (au.wos_authorships, wos)):
        want = _rows(parse(records, small), *au.AUTHORSHIP_COLUMNS)
        assert _rows(parse(records, large), *au.AUTHORSHIP_COLUMNS) == want
        assert {r[3] for r in want} >= {"India", "Switzerland"}


def test_aliases_that_differ_in_case_are_one(spark):
    aliases = spark.createDataFrame([("Germany", "Germany", "DE"), ("GERMANY", "Germany", "DE")], "alias string, country string, code string")
    df = spark.createDataFrame([("Germanyy",)], "token string")
    expr = resolve_country_expr(F.col("token"), aliases.collect())
    assert df.select(expr["match"]).first()[0] == "fuzzy"
    assert resolve_token_table(df, aliases).first()["match"] == "fuzzy"
