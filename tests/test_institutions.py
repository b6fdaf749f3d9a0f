"""Name standardization, restarts, resolver hook, standard-name joins and groups.

Institution names here are made up for the tests.
"""

from __future__ import annotations

import random

from collabscope.operators import institutions as inst

CANONICAL = [
    ("Switzerland", "ETH Zurich"),
    ("Switzerland", "University of Bern"),
    ("Switzerland", "Bern University Hospital"),
    ("India", "Indian Institute of Science"),
    ("India", "University of Delhi"),
]
WL_SCHEMA = "institution string, country string, datasource string, n_papers bigint, n_auth bigint"


def _canonical(spark):
    return spark.createDataFrame(CANONICAL, "country string, canonical_name string")


def test_standardize_matches_longest_contained_name_of_own_country(spark):
    wl = spark.createDataFrame(
        [
            ("Dept Phys, ETH Zurich, Zurich, Switzerland", "Switzerland", "WoS", 3, 4),
            ("Clinic, Bern University Hospital, University of Bern, Bern", "Switzerland", "WoS", 1, 1),
            ("ETH Zurich, Zurich", "India", "Scopus", 1, 1),
            ("Indian Inst Sci, Bangalore, India", "India", "WoS", 2, 2),
            ("Unknown Lab, Pune, India", "India", "WoS", 1, 1),
            (None, "India", "WoS", 1, 1),
            ("Somewhere", "Atlantis", "WoS", 1, 1),
        ],
        WL_SCHEMA,
    )
    out = {r["institution"]: (r["standardized_name"], r["status"], r["score"]) for r in
           inst.standardize_institutions(wl, _canonical(spark)).collect()}
    assert out["Dept Phys, ETH Zurich, Zurich, Switzerland"] == ("ETH Zurich", "matched", 1.0)
    assert out["Clinic, Bern University Hospital, University of Bern, Bern"][:2] == ("Bern University Hospital", "matched")
    # a name is never taken from another country's list
    assert out["ETH Zurich, Zurich"][0] in (None, "Indian Institute of Science", "University of Delhi")
    assert out["ETH Zurich, Zurich"][1] != "matched"
    assert out["Indian Inst Sci, Bangalore, India"][:2] == ("Indian Institute of Science", "guess")
    assert out["Unknown Lab, Pune, India"][:2] == (None, "none")
    assert out[None][:2] == (None, "none")
    assert out["Somewhere"][:2] == (None, "none")
    assert all(0.0 <= v[2] <= 1.0 for v in out.values())
    assert max(v[2] for v in out.values() if v[1] != "matched") < 1.0


def test_a_long_list_of_names_and_equally_long_ones(spark):
    filler = spark.range(100_001).selectExpr("'Switzerland' country", "concat('Academy number ', id) canonical_name")
    twins = spark.createDataFrame([("Switzerland", "Lab Ost"), ("Switzerland", "Lab Wes"), ("India", "X")], "country string, canonical_name string")
    names = _canonical(spark).unionAll(filler).unionAll(twins)
    texts = ["ETH Zurich, Zurich", "Academy Number 77, Bern", "Lab Ost and Lab Wes", "xyz"]
    wl = spark.createDataFrame([(t, "India" if t == "xyz" else "Switzerland", "WoS", 1, 1) for t in texts], WL_SCHEMA)
    got = {r["institution"]: (r["standardized_name"], r["status"]) for r in inst.standardize_institutions(wl, names).collect()}
    assert got == {
        texts[0]: ("ETH Zurich", "matched"), texts[1]: ("Academy number 77", "matched"),
        texts[2]: ("Lab Ost", "guess"), texts[3]: ("X", "matched"),
    }


def test_resolver_hook_runs_once_per_distinct_name(spark):
    wl = spark.createDataFrame(
        [("ETH Zurich, Zurich", "Switzerland", "WoS", 1, 1), ("ETH Zurich, Zurich", "Switzerland", "Scopus", 1, 1),
         ("Lab X", "India", "WoS", 1, 1)],
        WL_SCHEMA,
    )

    def resolver(name, candidates):
        hits = [c for c in candidates if c.lower() in name.lower()]
        return f"  {hits[0]}  " if hits else "---"

    out = sorted((r["datasource"], r["institution"], r["standardized_name"]) for r in
                 inst.resolve_names_with(wl, _canonical(spark), resolver).collect())
    assert out == [("Scopus", "ETH Zurich, Zurich", "ETH Zurich"), ("WoS", "ETH Zurich, Zurich", "ETH Zurich"),
                   ("WoS", "Lab X", "---")]


def test_names_made_of_words_that_many_share_can_be_guessed(spark):
    names = ["University of Delhi", "Delhi Hospital", "Delhi School", "University Hospital", "University School"]
    canonical = spark.createDataFrame([("India", n) for n in names], "country string, canonical_name string")
    wl = spark.createDataFrame([("Univ Delhi", "India", "WoS", 1, 1)], WL_SCHEMA)
    row = inst.standardize_institutions(wl, canonical).first()
    assert (row["standardized_name"], row["status"]) == ("University of Delhi", "guess")


def test_misspelt_names_are_guessed(spark):
    texts = {"Dept Phys, Univ Dehli, India": None, "Univ Delhy, India": "University of Delhi", "Indian Insttute of Scence": "Indian Institute of Science",
             "Univ, India": None, "Delhi": "University of Delhi"}
    wl = spark.createDataFrame([(t, "India", "WoS", 1, 1) for t in texts], WL_SCHEMA)
    canonical = _canonical(spark).unionAll(spark.createDataFrame([("India", f"University of Town{i}") for i in range(9)]))
    got = {r["institution"]: (r["standardized_name"], r["status"]) for r in inst.standardize_institutions(wl, canonical).collect()}
    assert got == {text: (name, "guess" if name else "none") for text, name in texts.items()}


def test_guesses_equal_those_among_all_names(spark):
    """The heaviest words find every name that is at least half covered."""
    rng = random.Random(7)
    pool = [f"{a}{b}" for a in ("north", "south", "lake", "hill") for b in ("field", "ton", "berg", "stad")] + ["university", "institute"] * 4
    names = sorted({" ".join(rng.sample(pool, rng.randrange(1, 5))) for _ in range(60)})
    texts = sorted({", ".join(rng.sample(pool, rng.randrange(1, 6))) for _ in range(80)})
    canonical = spark.createDataFrame([("India", n) for n in names], "country string, name string")
    wl = spark.createDataFrame([(t, "India") for t in texts], "institution string, country string")
    few = {r["institution"]: r["best"] for r in inst.covered_names(wl, canonical, 0.5).collect()}
    every = {r["institution"]: r["best"] for r in inst.covered_names(wl, canonical, 0.0).collect()}
    sure = {text: best for text, best in every.items() if best["cover"] <= -0.5}
    assert len(sure) > 40 and sure == {text: few.get(text) for text in sure}
    assert inst.filed_names(canonical, 0.5).count() < 0.8 * inst.filed_names(canonical, 0.0).count()


def test_resolver_groups_stay_small_in_a_large_country(spark):
    wl = spark.range(160_000).selectExpr(
        "concat('Lab ', id) institution", "'India' country", "'WoS' datasource", "1L n_papers", "1L n_auth"
    )

    def counting(name, candidates):
        candidates.append(name)  # the list is shared by the texts of one group
        return str(len(candidates))

    out = inst.resolve_names_with(wl, _canonical(spark), counting)
    assert out.count() == 160_000
    assert out.selectExpr("max(int(standardized_name))").first()[0] < 6_000


def test_apply_standard_names_keeps_one_row_per_input_row(spark):
    rows = spark.createDataFrame(
        [("d1", "WoS", "A", "ETH Zurich, Zurich", "Switzerland"), ("d2", "Scopus", "B", "Lab", "Switzerland")],
        "doi string, datasource string, author string, institution string, country string",
    )
    prior = spark.createDataFrame(
        [("ETH Zurich, Zurich", "Switzerland", "WoS", "ETH Zurich"), ("ETH Zurich, Zurich", "Switzerland", "WoS", "ETH Zurich")],
        "institution string, country string, datasource string, standardized_name string",
    )
    out = sorted((r["doi"], r["standardized_name"]) for r in inst.apply_standard_names(rows, prior).collect())
    assert out == [("d1", "ETH Zurich"), ("d2", None)]


def test_group_institutions_defaults_to_others(spark):
    df = spark.createDataFrame([("ETH Zurich",), ("University of Bern",), (None,)], "standardized_name string")
    groups = spark.createDataFrame([("ETH Zurich", "ETH"), ("University of Bern", "Cantonal")], "canonical_name string, inst_group string")
    got = sorted((r[0] or "", r[1]) for r in inst.group_institutions(df, groups).collect())
    assert got == [("", "Others"), ("ETH Zurich", "ETH"), ("University of Bern", "Cantonal")]


def test_name_variants(spark):
    prior = spark.createDataFrame(
        [("a", "Switzerland", "WoS", " ETH Zurich "), ("b", "Switzerland", "WoS", "ETH Zurich"),
         ("b", "Switzerland", "Scopus", "ETH Zurich"), ("c", "India", "WoS", "---"), ("d", "India", "WoS", "Guess!"),
         ("e", "India", "WoS", None), ("f", "India", "WoS", "  "), ("g", "India", "WoS", "Unlisted Name")],
        "institution string, country string, datasource string, standardized_name string",
    )
    got = sorted(tuple(r) for r in inst.name_variants(prior, _canonical(spark)).select(
        "standardized_name", "country", "n_variants", "n_rows", "listed").collect())
    assert got == [("ETH Zurich", "Switzerland", 2, 3, True), ("Unlisted Name", "India", 1, 1, False)]


def test_resume_standardization_rerun_adds_nothing(spark, small_dir, scratch):
    from collabscope.plans.institution_jobs import resume_standardization

    first = resume_standardization(spark, small_dir, out_dir=scratch)
    rows1 = sorted(map(tuple, first.collect()), key=str)
    keys = {r[:3] for r in rows1}
    assert len(keys) == len(rows1)
    assert any(r[4] for r in rows1)
    saved1 = spark.read.parquet(f"{scratch}/resolved").count()
    second = resume_standardization(spark, small_dir, out_dir=scratch)
    rows2 = sorted(map(tuple, second.collect()), key=str)
    assert rows1 == rows2
    assert spark.read.parquet(f"{scratch}/resolved").count() == saved1
