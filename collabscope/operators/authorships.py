"""Authorship rows parsed from address text, and per-author / per-paper statistics.

Both parsers turn each record into a list of entries in one pass over the
records: one per author of its author list, and one per (name, institution)
that a piece of its address text lists. Grouping the entries by
``(doi, name)`` pairs every author with the institutions of the pieces naming
them; an author no piece names keeps one row with a null institution. The
work per paper is linear in the size of its author list and address text (a
paper with thousands of authors costs thousands of entries, not millions of
comparisons), the groups are single authors, and the rows come out
partitioned by ``(doi, author)``, which is what the per-author statistics
need next.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from collabscope import config
from collabscope.config import CountryPair
from collabscope.functions import squish
from collabscope.operators.countries import alias_rows, attach_countries

AUTHORSHIP_COLUMNS = ("doi", "author", "institution", "country")


def _author_entries(authors: Column) -> Column:
    return F.transform(
        F.coalesce(authors, F.array().cast("array<string>")),
        lambda a: F.struct(a.alias("name"), F.lit(True).alias("is_author"), F.lit(None).cast("string").alias("institution")),
    )


def _piece_entries(names_and_institutions: Column) -> Column:
    """Entries from ``array<struct<names: array<string>, institution: string>>``."""
    per_piece = F.transform(
        F.coalesce(names_and_institutions, F.array().cast("array<struct<names:array<string>,institution:string>>")),
        lambda p: F.transform(
            F.coalesce(p["names"], F.array().cast("array<string>")),
            lambda n: F.struct(n.alias("name"), F.lit(False).alias("is_author"), p["institution"].alias("institution")),
        ),
    )
    return F.flatten(per_piece)


def pair_authors(records: DataFrame, authors: Column, named: Column) -> DataFrame:
    """``(doi, author, institution)``: each listed author with the institutions of the pieces naming them.

    ``authors`` is the record's author list; ``named`` lists the address
    pieces as ``struct<names, institution>``. Repeated authors of one paper
    count once and repeated (author, institution) pairs collapse. An author
    named only by pieces without an institution, or by no piece, gets one
    row with a null institution.
    """
    entries = records.select(
        "doi", F.explode(F.concat(_author_entries(authors), _piece_entries(named))).alias("_e")
    ).select("doi", "_e.*")
    grouped = entries.groupBy("doi", F.col("name").alias("author")).agg(
        F.bool_or("is_author").alias("_listed"),
        F.collect_set("institution").alias("_insts"),
        F.bool_or(~F.col("is_author") & F.col("institution").isNull()).alias("_null_piece"),
    )
    insts = F.when(
        F.col("_null_piece") | (F.size("_insts") == 0), F.concat("_insts", F.array(F.lit(None).cast("string")))
    ).otherwise(F.col("_insts"))
    return grouped.filter(F.col("_listed") & F.col("author").isNotNull()).select(
        "doi", "author", F.explode(insts).alias("institution")
    )


# ---------------------------------------------------------------- WoS, bracketed


def bracketed_pieces(text: Column) -> Column:
    """``[A; B] place; [C] place`` to ``array<struct<names, parts>>``.

    The text is split at each ``; [`` after one leading ``[`` is dropped. In a
    piece, the text before the last ``]`` split on ``; `` gives the names and
    the trimmed text after the first ``]`` is the institution. Pieces without
    ``]`` give nothing, so an unbracketed address after a bracketed one stays
    part of that one's institution text.
    """
    pieces = F.split(F.regexp_replace(text, r"^\[", ""), r"; \[")
    pieces = F.filter(pieces, lambda p: F.instr(p, "]") > 0)

    def one(p):
        names = F.split(F.regexp_extract(p, r"(?s)^(.*)\]", 1), "; ")
        inst = F.trim(F.regexp_extract(p, r"(?s)^[^\]]*\](.*)$", 1))
        inst = F.when(inst != "", inst)
        return F.struct(names.alias("names"), F.array(inst).alias("parts"))

    return F.transform(pieces, one)


def wos_country_token(institution: Column) -> Column:
    """Text after the institution's last comma, trimmed, without the truncation note; ``...USA`` reads ``USA``."""
    tok = F.when(F.instr(institution, ",") > 0, F.trim(F.substring_index(institution, ",", -1)))
    tok = F.trim(F.replace(tok, F.lit(config.TRUNCATION_MARKER), F.lit("")))
    return F.when(tok.endswith("USA"), F.lit("USA")).otherwise(tok)


def explode_bracketed_addresses(records: DataFrame, authors_col="author_full_names", text_col="addresses_w") -> DataFrame:
    """One row per paper, author and institution from WoS bracketed address text (no country)."""
    named = F.transform(
        bracketed_pieces(F.col(text_col)),
        lambda p: F.struct(F.array_distinct(p["names"]).alias("names"), p["parts"][0].alias("institution")),
    )
    return pair_authors(records, F.split(F.col(authors_col), "; "), named)


def wos_authorships(winners: DataFrame, aliases: DataFrame, alias_list: list | None = None) -> DataFrame:
    """WoS authorship rows ``(doi, author, institution, country)`` of the deduplicated records."""
    rows = explode_bracketed_addresses(winners).withColumn("_token", wos_country_token(F.col("institution")))
    return attach_countries(rows, "_token", aliases, alias_list).select(*AUTHORSHIP_COLUMNS)


# ---------------------------------------------------------------- Scopus, inline


def country_cut_pattern(country_names: list[str] | Column) -> Column:
    """Regex whose matches are the institution parts of inline address text.

    A part ends after ``, <country>`` when the country name is followed by a
    comma (consumed) or the end of the text; text after the last country is
    one more part. Longer names are tried first. The names are one list for all
    records, or a column with those of each record.
    """
    if isinstance(country_names, Column):
        ordered = F.array_sort(F.transform(country_names, lambda n: F.struct((-F.length(n)).alias("k"), n.alias("n"))))
        quoted = F.transform(ordered, lambda x: F.concat(F.lit(r"\Q"), x["n"], F.lit(r"\E")))
        alts = F.when(F.size(quoted) > 0, F.array_join(quoted, "|"))
    else:
        names = sorted({n for n in country_names if n}, key=lambda s: (-len(s), s))
        alts = F.lit("|".join(r"\Q" + n + r"\E" for n in names) or None)
    return F.coalesce(F.concat(F.lit("(.+?(?:, (?:"), alts, F.lit(")(?:,|$)|$))")), F.lit("(.+?$)"))


def named_countries(records: DataFrame, aliases: DataFrame, text_col: str) -> DataFrame:
    """``doi`` and ``_countries``: the aliases that stand between commas in a record's address text.

    Found by an equi-join, so the alias table may have any size.
    """
    longest = aliases.agg(F.max(F.size(F.split("alias", ",")))).first()[0] or 1
    pieces = records.select("doi", F.explode(F.split(text_col, ";")).alias("_p")).select("doi", F.split(squish("_p"), ",").alias("_p"))

    def runs(n: int) -> Column:
        # n pieces in a row, without the space after the comma before them
        return F.transform("_p", lambda _, i: F.substring(F.array_join(F.slice("_p", i + 1, n), ","), 2, 1 << 30))

    found = pieces.select("doi", F.explode(F.array_distinct(F.concat(*[runs(n) for n in range(1, longest + 1)]))).alias("alias"))
    return found.where("alias != ''").join(aliases.select("alias").distinct(), "alias").groupBy("doi").agg(
        F.collect_set("alias").alias("_countries")
    )


def inline_pieces(text: Column, pattern: Column) -> Column:
    """``A, place, Country, place, Country; B, ...`` to ``array<struct<name, parts>>``."""
    pieces = F.transform(F.split(text, ";"), lambda p: squish(p))

    def clean(part):
        part = F.regexp_replace(part, r"^\s*,", "")
        part = F.regexp_replace(part, r",\s*$", "")
        return F.trim(part)

    def one(p):
        has_comma = F.instr(p, ",") > 0
        rest = F.when(has_comma, F.substring(p, F.instr(p, ",") + 1, 1 << 30))
        parts = F.transform(F.regexp_extract_all(rest, pattern, 1), clean)
        parts = F.filter(parts, lambda x: x != "")
        parts = F.coalesce(parts, F.array().cast("array<string>"))
        return F.struct(F.array(F.substring_index(p, ",", 1)).alias("names"), parts.alias("parts"))

    return F.transform(pieces, one)


def scopus_country_token(institution: Column) -> Column:
    return F.when(F.instr(institution, ",") > 0, F.trim(F.substring_index(institution, ",", -1)))


def explode_inline_addresses(
    records: DataFrame, country_names: list[str] | Column, authors_col="authors", text_col="addresses_s"
) -> DataFrame:
    """One row per paper, author and institution from Scopus inline address text (no country)."""
    pieces = inline_pieces(F.col(text_col), country_cut_pattern(country_names))
    named = F.flatten(F.transform(
        pieces, lambda p: F.transform(p["parts"], lambda part: F.struct(p["names"].alias("names"), part.alias("institution")))
    ))
    return pair_authors(records, F.split(F.col(authors_col), "; "), named)


def scopus_authorships(winners: DataFrame, aliases: DataFrame, alias_list: list | None = None) -> DataFrame:
    """Scopus authorship rows ``(doi, author, institution, country)`` of the deduplicated records.

    The country names that end an institution part are built into the parse
    pattern: all of them if the alias table is small, else those that each record names.
    """
    if alias_list is None:
        alias_list = alias_rows(aliases)
    if alias_list is None:
        winners = winners.join(named_countries(winners, aliases, "addresses_s"), "doi", "left")
        names = F.coalesce("_countries", F.array().cast("array<string>"))
    else:
        names = [r["alias"] for r in alias_list]
    rows = explode_inline_addresses(winners, names).withColumn("_token", scopus_country_token(F.col("institution")))
    return attach_countries(rows, "_token", aliases, alias_list).select(*AUTHORSHIP_COLUMNS)


def extract_author_ids(winners: DataFrame) -> DataFrame:
    """Pair the i-th author with the number in the last parentheses of the i-th full name."""
    full = F.split(F.col("author_full_names"), "; ")
    df = winners.select("doi", F.posexplode(F.split(F.col("authors"), "; ")).alias("_i", "author"), full.alias("_full"))
    df = df.filter(F.col("_i") < F.size("_full"))
    inside = F.regexp_extract(F.get(F.col("_full"), F.col("_i")), r"(?s)^.*\(([^()]*)\)", 1)
    digits = F.regexp_replace(inside, r"[^0-9]", "")
    return df.select(
        "doi",
        (F.col("_i") + 1).cast("int").alias("position"),
        "author",
        F.when(digits != "", digits).try_cast("bigint").alias("author_id"),
    )


# ---------------------------------------------------------------- statistics


def classify_authors(authorships: DataFrame, pair: CountryPair = config.DEFAULT_PAIR) -> DataFrame:
    """Per paper and author: distinct countries (null counts) and a ``Both``/first/second/``None`` label."""
    w = Window.partitionBy("doi", "author")
    first = F.bool_or(F.col("country") == pair.first_country).over(w)
    second = F.bool_or(F.col("country") == pair.second_country).over(w)
    first = F.coalesce(first, F.lit(False))
    second = F.coalesce(second, F.lit(False))
    return authorships.select(
        *authorships.columns,
        F.size(F.collect_set(F.struct("country")).over(w)).cast("long").alias("n_auth_countries"),
        F.when(first & second, pair.both_label)
        .when(first, pair.first_label)
        .when(second, pair.second_label)
        .otherwise(pair.none_label)
        .alias("auth_cat"),
    )


STAT_COLUMNS = (
    "n_countries",
    "n_authors",
    "n_inst",
    "n_swiss_inst",
    "n_ind_inst",
    "n_swiss_auth",
    "n_ind_auth",
    "n_both_auth",
)


def publication_stats(authorships: DataFrame, pair: CountryPair = config.DEFAULT_PAIR) -> DataFrame:
    """Eight distinct counts per paper. Null countries and institutions count as one value each."""
    is1 = F.col("country") == pair.first_country
    is2 = F.col("country") == pair.second_country
    a1 = F.collect_set(F.when(is1, F.col("author")))
    a2 = F.collect_set(F.when(is2, F.col("author")))
    return authorships.groupBy("doi").agg(
        F.size(F.collect_set(F.struct("country"))).cast("long").alias("n_countries"),
        F.size(F.collect_set("author")).cast("long").alias("n_authors"),
        F.size(F.collect_set(F.struct("institution"))).cast("long").alias("n_inst"),
        F.size(F.collect_set(F.when(is1, F.col("institution")))).cast("long").alias("n_swiss_inst"),
        F.size(F.collect_set(F.when(is2, F.col("institution")))).cast("long").alias("n_ind_inst"),
        F.size(a1).cast("long").alias("n_swiss_auth"),
        F.size(a2).cast("long").alias("n_ind_auth"),
        F.size(F.array_intersect(a1, a2)).cast("long").alias("n_both_auth"),
    )


def zero_stats(df: DataFrame) -> DataFrame:
    """Missing statistics (papers without authorship rows) become zeros."""
    return df.select(*[F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c) if c in STAT_COLUMNS else F.col(c) for c in df.columns])


DETAIL_FIELDS = ("author", "institution", "country", "n_auth_countries", "auth_cat")


def nest_authorships(classified: DataFrame) -> DataFrame:
    """Pack each paper's classified rows into ``author_details``, sorted by author, institution, country (nulls last)."""
    key = F.struct(
        F.col("author").isNull().alias("k1"),
        F.col("author").alias("k2"),
        F.col("institution").isNull().alias("k3"),
        F.col("institution").alias("k4"),
        F.col("country").isNull().alias("k5"),
        F.col("country").alias("k6"),
        F.struct(*DETAIL_FIELDS).alias("v"),
    )
    nested = classified.groupBy("doi").agg(F.array_sort(F.collect_list(key)).alias("_k"))
    details = F.transform(F.col("_k"), lambda x: x["v"])
    return nested.select("doi", F.size(details).cast("long").alias("n_rows"), details.alias("author_details"))


def unnest_authorships(nested: DataFrame, key: str = "doi") -> DataFrame:
    """One row per element of ``author_details``; null or empty lists give no rows."""
    return nested.select(key, F.inline("author_details"))
