"""Institution names: standardization, standard-name joins, groups and active years.

``standardize_institutions`` picks, for each raw institution string, a
canonical name of the row's own country:

* ``matched`` (score 1.0) when the lower-cased text contains a canonical name and
  none of the others it contains is as long.
* ``guess`` when the text's words (after expanding common WoS abbreviations) cover
  at least half of a name, and of no other name more; the score is below 1. Words
  that few names share weigh more, and longer ones may have one letter wrong.
* ``none`` otherwise, with a null name.

Candidates are found by joins on words. Names that a text contains are found through
one of their words. Names to guess are filed under their heaviest words only: as many
as it takes that a text with none of them can't cover half of the name. The canonical
list may have any size.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from collabscope import config
from collabscope.operators.containment import file_terms, term_words, text_words
from collabscope.operators.skew import join_lookup
from collabscope.sources.tables import small_lookup

# Abbreviations used in WoS address text, expanded before words are compared.
ABBREVIATIONS = {
    "univ": "university",
    "inst": "institute",
    "technol": "technology",
    "natl": "national",
    "ctr": "centre",
    "cent": "centre",
    "sci": "sciences",
    "res": "research",
    "hosp": "hospital",
    "appl": "applied",
    "fed": "federal",
    "trop": "tropical",
    "med": "medical",
    "lab": "laboratories",
    "labs": "laboratories",
    "mat": "materials",
    "educ": "education",
    "engn": "engineering",
    "dept": "department",
    "sch": "school",
    "div": "division",
    "biol": "biological",
    "chem": "chemistry",
    "phys": "physics",
    "comp": "computer",
    "math": "mathematics",
    "environm": "environmental",
    "syst": "systems",
    "fundam": "fundamental",
    "stud": "studies",
    "coll": "college",
}
# Words that never decide a match on their own.
FILLER_WORDS = {"of", "the", "and", "for", "de", "in", "at", "&"}


def words(text: str) -> list[str]:
    """Lower-cased, accent-folded words with abbreviations expanded and filler words removed."""
    folded = unicodedata.normalize("NFKD", text.lower())
    folded = "".join(ch for ch in folded if not unicodedata.combining(ch))
    out = []
    for w in re.findall(r"[a-z0-9]+", folded):
        w = ABBREVIATIONS.get(w, w)
        if w not in FILLER_WORDS:
            out.append(w)
    return out


@F.arrow_udf(ArrayType(StringType()))
def distinct_words(texts: pa.Array) -> pa.Array:
    """The different ``words`` of each text."""
    return pa.array([None if t is None else sorted(set(words(t))) for t in texts.to_pylist()], pa.list_(pa.string()))


# Words of this many letters or more may have one letter wrong.
SLIP_LETTERS = 5


def contained_names(texts: DataFrame, names: DataFrame) -> DataFrame:
    """``held`` per (institution, country): the names its text contains as ``(length, name)``, longest first."""
    text, low = F.lower("institution"), F.lower("id.name")
    looked = texts.select("*", F.explode(text_words(text)).alias("word"))
    filed = file_terms(names.select(F.struct("country", "name").alias("id"), term_words(F.lower("name")).alias("words")), looked)
    found = looked.join(filed, "word").where(F.col("country") == F.col("id.country"))
    entry = F.struct((-F.length("id.name")).alias("size"), F.col("id.name").alias("name"))
    held = F.array_sort(F.collect_set(entry)).alias("held")
    return found.where(F.contains(text, low)).groupBy("institution", "country").agg(held)


def _spellings(word: str) -> Column:
    """A word and, if it is long, the word without each of its letters. Words with one letter wrong share one of these."""
    places = F.sequence(F.lit(1), F.length(word))
    shorter = F.transform(places, lambda i: F.concat(F.substring(word, F.lit(1), i - 1), F.substring(word, i + 1, F.length(word))))
    return F.array_distinct(F.when(F.length(word) >= SLIP_LETTERS, F.concat(F.array(word), shorter)).otherwise(F.array(word)))


def _alike(one: Column, other: Column) -> Column:
    """1 for equal words, 0.9 for long ones with one letter wrong, else 0."""
    slip = (F.length(one) >= SLIP_LETTERS) & (F.length(other) >= SLIP_LETTERS) & (F.levenshtein(one, other) == 1)
    return F.when(one == other, 1.0).when(slip, 0.9).otherwise(0.0)


def filed_names(names: DataFrame, threshold: float) -> DataFrame:
    """``country``, ``name``, ``weights`` (word, weight) and ``word``: the heaviest words of each name.

    The words left out weigh less than ``threshold`` of the name together.
    """
    words = names.select("country", "name", F.explode(distinct_words("name")).alias("word"))
    shares = words.groupBy("country", "word").agg(F.count(F.lit(1)).alias("n"))
    sizes = names.groupBy("country").agg(F.count(F.lit(1)).alias("size"))
    weighed = words.join(shares, ["country", "word"]).join(sizes, "country").withColumn("weight", F.log1p(F.col("size") / F.col("n")))
    name = Window.partitionBy("country", "name")
    lighter = F.sum("weight").over(name.orderBy("weight", "word").rowsBetween(Window.unboundedPreceding, 0))
    weights = F.collect_list(F.struct("word", "weight")).over(name)
    filed = weighed.select("country", "name", "word", weights.alias("weights"), lighter.alias("lighter"), F.sum("weight").over(name).alias("whole"))
    # A little is taken off, as sums in another order may differ in the last digit.
    return filed.where(F.col("lighter") >= threshold * F.col("whole") - 1e-9).drop("lighter", "whole")


def covered_names(texts: DataFrame, names: DataFrame, threshold: float = config.GUESS_THRESHOLD) -> DataFrame:
    """``best`` per (institution, country): the name that the text's words cover best, as ``(-cover, -matched, name)``.

    Names of which less than ``threshold`` is covered may be missing.
    """
    filed = filed_names(names, threshold)
    read = texts.select("*", distinct_words("institution").alias("words"))
    looked = read.select("*", F.explode("words").alias("seen"))
    # Spellings are compared once for each different word, not in every text.
    seen = looked.select("country", "seen").distinct().withColumn("spelling", F.explode(_spellings("seen")))
    known = filed.select("country", "word").distinct().withColumn("spelling", F.explode(_spellings("word")))
    meant = seen.join(known, ["country", "spelling"]).where(_alike(F.col("seen"), F.col("word")) > 0)
    meant = meant.select("country", "seen", "word").distinct()
    pairs = looked.drop("words").join(meant, ["country", "seen"]).join(filed.select("country", "word", "name"), ["country", "word"])
    pairs = pairs.select("institution", "country", "name").distinct()
    whole = pairs.join(read, ["institution", "country"]).join(
        filed.select("country", "name", "weights").dropDuplicates(["country", "name"]), ["country", "name"]
    )

    def total(weight) -> Column:
        return F.aggregate(F.transform("weights", weight), F.lit(0.0), lambda a, b: a + b)

    best = F.transform("weights", lambda w: F.array_max(F.transform("words", lambda seen: _alike(seen, w["word"]))))
    scored = whole.withColumn("alike", best)
    covered = F.aggregate(F.zip_with("weights", "alike", lambda w, a: w["weight"] * a), F.lit(0.0), lambda a, b: a + b)
    matched = F.size(F.filter("alike", lambda a: a > 0))
    entry = F.struct((-F.round(covered / total(lambda w: w["weight"]), 9)).alias("cover"), (-matched).alias("matched"), "name")
    return scored.groupBy("institution", "country").agg(F.min(entry).alias("best"))


def standardize_institutions(
    worklist: DataFrame, canonical: DataFrame, guess_threshold: float = config.GUESS_THRESHOLD
) -> DataFrame:
    """The worklist with ``standardized_name``, ``status`` and ``score`` from the row's own country.

    Each distinct (institution, country) is resolved once and joined back to the
    worklist rows. The worklist is read several times, so it should be a stored table.
    """
    texts = worklist.select("institution", "country").where("institution IS NOT NULL AND country IS NOT NULL").distinct()
    names = canonical.select("country", F.col("canonical_name").alias("name")).where("name != ''").distinct()
    keys = ["institution", "country"]
    rows = worklist.select("institution", "country", "datasource", "n_papers", "n_auth")
    rows = rows.join(contained_names(texts, names), keys, "left").join(covered_names(texts, names, guess_threshold), keys, "left")
    longest, second = F.get("held", 0), F.get("held", 1)
    matched = longest.isNotNull() & (second.isNull() | (longest["size"] < second["size"]))
    cover = F.when(longest.isNotNull(), 1.0).otherwise(F.coalesce(-F.col("best.cover"), F.lit(0.0)))
    status = F.when(matched, "matched").when(cover >= guess_threshold, "guess").otherwise("none")
    rows = rows.withColumn("status", F.coalesce(status, F.lit("none"))).withColumn(
        "score", F.when(F.col("status") == "matched", 1.0).otherwise(F.round(0.95 * cover, 6))
    )
    name = F.when(F.col("status") != "none", F.coalesce(longest["name"], F.col("best.name")))
    return rows.select(*keys, "datasource", "n_papers", "n_auth", name.alias("standardized_name"), "status", "score")


# Groups that each country's texts are dealt to at least, and texts of a group on average at most.
# Each group is held by one task and gets the country's candidates once.
RESOLVER_GROUPS = 16
RESOLVER_TEXTS = 5_000


def resolve_names_with(
    worklist: DataFrame, canonical: DataFrame, resolver: Callable[[str, list[str]], str | None]
) -> DataFrame:
    """Call ``resolver(name, candidates)`` once per distinct (institution, country); store the trimmed answer."""

    def run(texts: pd.DataFrame, names: pd.DataFrame) -> pd.DataFrame:
        candidates = sorted(names["canonical_name"])
        answers = [resolver(text, candidates) for text in texts["institution"]]
        answers = [a.strip() if isinstance(a, str) else None for a in answers]
        found = {"institution": list(texts["institution"]), "country": list(texts["country"]), "standardized_name": answers}
        return pd.DataFrame(found, dtype=object)

    texts = worklist.where("institution IS NOT NULL").select("institution", "country").distinct()
    groups = F.greatest(F.lit(RESOLVER_GROUPS), F.ceil(F.count(F.lit(1)) / RESOLVER_TEXTS)).alias("groups")
    countries = F.broadcast(texts.groupBy(F.col("country").alias("of")).agg(groups))
    own = F.col("country").eqNullSafe(F.col("of"))
    part = F.pmod(F.xxhash64("institution"), "groups").alias("part")
    texts = texts.join(countries, own).select("institution", "country", part)
    parts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("groups") - 1)).alias("part")
    names = canonical.select("country", "canonical_name").distinct().join(countries, own).select("country", "canonical_name", parts)
    resolved = texts.groupBy("country", "part").cogroup(names.groupBy("country", "part")).applyInPandas(
        run, "institution string, country string, standardized_name string"
    )
    same = [worklist[c].eqNullSafe(resolved[c]) for c in ("institution", "country")]
    return worklist.join(resolved, same, "left").select(worklist["*"], resolved["standardized_name"])


def longest_contained_resolver(name: str, candidates: list[str]) -> str:
    """A deterministic local resolver: the longest candidate contained in the name, else ``---``."""
    low = name.lower()
    hits = [c for c in candidates if c.lower() in low]
    if not hits:
        return "---"
    return sorted(hits, key=lambda c: (-len(c), c))[0]


def finished_prior(prior: DataFrame) -> DataFrame:
    """Rows of an earlier run that count as done: a name that is not null or blank (``---`` counts)."""
    return prior.filter(F.col("standardized_name").isNotNull() & (F.trim(F.col("standardized_name")) != ""))


def apply_standard_names(authorships: DataFrame, names: DataFrame) -> DataFrame:
    """Add the stored standard name by datasource, institution and country (exact match).

    The earlier run may list one key more than once; one of its rows is used,
    so every authorship row comes out exactly once. An institution may hold a large
    share of all rows.
    """
    keys = ["datasource", "institution", "country"]
    return join_lookup(authorships, names.select(*keys, "standardized_name").dropDuplicates(keys), keys)


def group_institutions(df: DataFrame, groups: DataFrame, name_col: str = "standardized_name") -> DataFrame:
    """Label each standard name with its group, or ``Others`` (null names included)."""
    g = small_lookup(groups.select(F.col("canonical_name").alias("_gname"), "inst_group").dropDuplicates(["_gname"]))
    j = df.join(g, df[name_col] == g["_gname"], "left").drop("_gname")
    return j.withColumn("inst_group", F.coalesce(F.col("inst_group"), F.lit("Others")))


def consecutive_ranges(df: DataFrame, keys: list[str], col: str) -> DataFrame:
    """Collapse each group's distinct integers into maximal runs ``(lo, hi)``.

    Within a group, ``value - row_number()`` is constant along a run of
    consecutive values. Repeated values must be removed first.
    """
    w = Window.partitionBy(*keys).orderBy(col)
    runs = df.withColumn("_run", F.col(col) - F.row_number().over(w))
    return runs.groupBy(*keys, "_run").agg(F.min(col).cast("int").alias("lo"), F.max(col).cast("int").alias("hi")).drop("_run")


def name_variants(prior: DataFrame, canonical: DataFrame) -> DataFrame:
    """Per stored standard name and country: distinct raw strings, rows, and whether the name is listed."""
    name = F.trim(F.col("standardized_name"))
    keep = prior.select("institution", "country", name.alias("standardized_name")).filter(
        F.col("standardized_name").isNotNull()
        & (F.col("standardized_name") != "")
        & (F.col("standardized_name") != "---")
        & ~F.col("standardized_name").endswith("!")
    )
    agg = keep.groupBy("standardized_name", "country").agg(
        F.count_distinct("institution").alias("n_variants"), F.count(F.lit(1)).alias("n_rows")
    )
    listed = small_lookup(canonical.select(F.col("canonical_name").alias("standardized_name"), "country").distinct()).withColumn(
        "listed", F.lit(True)
    )
    return agg.join(listed, ["standardized_name", "country"], "left").withColumn(
        "listed", F.coalesce(F.col("listed"), F.lit(False))
    )
