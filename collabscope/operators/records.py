"""Export records: harmonize, scope, deduplicate, merge, number and cut.

The import turns two citation-index exports into one table of merged
publications keyed by lower-cased DOI:

1. ``harmonize_columns`` renames or drops export columns by a mapping table.
2. ``tag_collaboration`` labels a record by the countries its address text names;
   the import keeps records that name both.
3. ``dedupe_wos_by_citations`` / ``dedupe_scopus_by_completeness`` keep one record
   per DOI by a source-specific ranking.
4. ``merge_sources`` full-outer-joins the two winners tables on DOI and
   reconciles the shared fields.
5. ``assign_ids`` numbers the merged rows in DOI order, and ``filter_years``
   applies the year cut.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from collabscope import config
from collabscope.config import CountryPair
from collabscope.functions import to_int
from collabscope.session import ensure_checkpoint_dir
from collabscope.sources.tables import collect_lookup

# Shared fields resolved as "Scopus value, else WoS value".
SCOPUS_FIRST = (
    "article_title",
    "document_type",
    "publisher",
    "isbn",
    "issn",
    "open_access",
    "issue",
    "volume",
    "pubmed_id",
    "language",
    "source_title",
)
# Shared fields taken from WoS whenever the paper is in WoS, even when null.
WOS_WHEN_PRESENT = ("author_keywords", "correspondence_address", "affiliations", "author_full_names", "authors")
# Shared fields kept from both sides under ``_w`` and ``_s`` suffixes.
KEPT_FROM_BOTH = ("abstract", "times_cited", "funding_details", "funding_text")
WOS_ONLY = (
    "keywords_plus_wos",
    "email_addresses",
    "researcher_id_wos",
    "orcids",
    "book_doi_wos",
    "wos_categories",
    "wos_research_areas",
    "highly_cited_status",
    "hot_paper_status",
    "addresses_w",
)
SCOPUS_ONLY = (
    "addresses_s",
    "author_scopus_id",
    "index_keywords_scopus",
    "scopus_link",
    "start_page",
    "end_page",
    "conference_name",
    "conference_date",
    "conference_location",
    "conference_code",
)

# Marks identical raw rows, see ``scoped_records``.
ROW_HASH = "row_hash"

WOS = "WoS"
SCOPUS = "Scopus"
BOTH = "Both"


# ---------------------------------------------------------------- harmonize


def column_mappings(mappings: DataFrame) -> dict[str, dict[str, str]]:
    """Every source's mapping as ``{source: {lower-case export column: harmonized name}}``, in one read.

    A harmonized name of ``IGNORE`` drops the column.
    """
    out: dict[str, dict[str, str]] = {}
    for r in collect_lookup(mappings.select("source", "source_name", "name_to")):
        out.setdefault(r["source"], {})[r["source_name"].lower()] = r["name_to"]
    return out


def column_mapping(mappings: DataFrame, source: str) -> dict[str, str]:
    """The mapping of one source as ``{lower-case export column: harmonized name}``."""
    return column_mappings(mappings.filter(F.col("source") == source)).get(source, {})


def harmonize_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Lower-case headers, drop columns mapped to ``IGNORE`` and rename the others.

    Columns the mapping does not name pass through under their lower-cased
    names. One ``select``, so Catalyst prunes dropped columns from the scan.
    """
    out = []
    for name in df.columns:
        target = mapping.get(name.lower(), name.lower())
        if target == "IGNORE":
            continue
        out.append(F.col(f"`{name}`").alias(target))
    return df.select(*out)


# ---------------------------------------------------------------- scope


def collaboration_label(text: Column, pair: CountryPair = config.DEFAULT_PAIR, whole_word: bool = False) -> Column:
    """``Both``, first label, second label or ``None`` by case-insensitive mention.

    By default a substring test, so ``Indiana`` counts as India; with
    ``whole_word=True`` the country pattern must stand as a whole word.
    """
    lowered = F.lower(text)
    if whole_word:
        first = lowered.rlike(rf"(?U)\b{pair.first_pattern}\b")
        second = lowered.rlike(rf"(?U)\b{pair.second_pattern}\b")
    else:
        first = F.contains(lowered, F.lit(pair.first_pattern))
        second = F.contains(lowered, F.lit(pair.second_pattern))
    first = F.coalesce(first, F.lit(False))
    second = F.coalesce(second, F.lit(False))
    return (
        F.when(first & second, pair.both_label)
        .when(first, pair.first_label)
        .when(second, pair.second_label)
        .otherwise(pair.none_label)
    )


def tag_collaboration(
    df: DataFrame, text_col: str, pair: CountryPair = config.DEFAULT_PAIR, out_col: str = "scope", whole_word=False
) -> DataFrame:
    """Add the collaboration label of ``text_col`` as ``out_col``."""
    return df.withColumn(out_col, collaboration_label(F.col(text_col), pair, whole_word))


def in_scope(df: DataFrame, text_col: str, pair: CountryPair = config.DEFAULT_PAIR) -> DataFrame:
    """Keep the records whose address text names both countries."""
    return df.filter(collaboration_label(F.col(text_col), pair) == pair.both_label)


def scoped_records(
    raw: DataFrame, mapping: dict[str, str], scope_text_col: str, pair: CountryPair = config.DEFAULT_PAIR, mark_copies: bool = False
) -> DataFrame:
    """Identical raw rows removed, harmonized, and only records naming both countries.

    Whole-row duplicates are removed **before** columns are dropped, so rows
    that differ only in a dropped column both stay. ``scope_text_col`` is a
    harmonized column name.

    Removing them shuffles whole records. With ``mark_copies`` they stay instead, with the
    same ``ROW_HASH``, by which the deduplication by DOI counts them once.
    """
    if not mark_copies:
        return in_scope(harmonize_columns(raw.distinct(), mapping), scope_text_col, pair)
    # A null leaves the hash as it was, so where the nulls are is hashed too.
    names = [F.col(f"`{name}`") for name in raw.columns]
    row_hash = F.xxhash64(*names, *[name.isNull() for name in names])
    return in_scope(harmonize_columns(raw.withColumn(ROW_HASH, row_hash), mapping), scope_text_col, pair)


# ---------------------------------------------------------------- dedupe


def pick_winner(df: DataFrame, key: str, ordering: Sequence[Column], count_col: str | None = "n_records") -> DataFrame:
    """One row per ``key``: the first by ``ordering``, plus how many rows held the key.

    ``row_number() == 1`` over a key window lets Spark run a partial group
    limit before the shuffle, so a key held by a huge share of the rows is cut
    to one row per map task. The count comes from a separate partially
    aggregated ``groupBy``; both sides end up partitioned by the key, so the
    join that puts them together needs no further shuffle. Rows of a key with the
    same ``ROW_HASH``, if there is one, are counted once.
    """
    w = Window.partitionBy(key).orderBy(*ordering)
    winners = df.drop(ROW_HASH).withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")
    if count_col is None:
        return winners
    counted = df.select(key, ROW_HASH).distinct() if ROW_HASH in df.columns else df
    counts = counted.groupBy(key).agg(F.count(F.lit(1)).alias(count_col))
    return winners.join(counts, key, "inner")


def _tiebreak(df: DataFrame, used: Sequence[str]) -> list[Column]:
    """Ascending, nulls-last order on the columns not used by the ranking, so ties are stable."""
    return [F.col(c).asc_nulls_last() for c in df.columns if c not in (*used, ROW_HASH)]


def doi_key(df: DataFrame) -> DataFrame:
    """Replace ``doi`` by its lower-cased form and drop records without one."""
    return df.withColumn("doi", F.lower("doi")).filter(F.col("doi").isNotNull())


def dedupe_wos_by_citations(scoped: DataFrame, count_col: str | None = "n_records") -> DataFrame:
    """One WoS record per DOI: most citations, then ORCID text descending.

    Further ties: greatest page count, then smallest author keywords (nulls
    last), then the remaining columns. ``times_cited`` becomes an integer;
    other values are as stored. Without ``count_col`` the records of a DOI
    aren't counted, and identical ones need not be removed before.
    """
    df = doi_key(scoped).withColumn("times_cited", to_int("times_cited"))
    order = [
        F.col("times_cited").desc_nulls_last(),
        F.col("orcids").desc_nulls_last(),
        to_int("page_count").desc_nulls_last(),
        F.col("author_keywords").asc_nulls_last(),
    ]
    order += _tiebreak(df, ["doi", "times_cited", "orcids", "page_count", "author_keywords"])
    return pick_winner(df, "doi", order, count_col)


def null_abstract_marker(df: DataFrame, col: str = "abstract") -> DataFrame:
    """Treat the ``[No abstract available]`` text as a missing abstract."""
    return df.withColumn(col, F.when(F.col(col) != config.NO_ABSTRACT_MARKER, F.col(col)))


def dedupe_scopus_by_completeness(scoped: DataFrame, count_col: str | None = "n_records") -> DataFrame:
    """One Scopus record per DOI: has an abstract, then most citations, then earliest year.

    Further ties: greatest page count, then smallest title, then the remaining
    columns. ``times_cited`` and ``year`` become integers. ``count_col`` is as
    for ``dedupe_wos_by_citations``.
    """
    df = (
        null_abstract_marker(doi_key(scoped))
        .withColumn("times_cited", to_int("times_cited"))
        .withColumn("year", to_int("year"))
    )
    order = [
        F.col("abstract").isNull().asc(),
        F.col("times_cited").desc_nulls_last(),
        F.col("year").asc_nulls_last(),
        to_int("page_count").desc_nulls_last(),
        F.col("article_title").asc_nulls_last(),
    ]
    order += _tiebreak(df, ["doi", "abstract", "times_cited", "year", "page_count", "article_title"])
    return pick_winner(df, "doi", order, count_col)


# ---------------------------------------------------------------- merge


def _side(winners: DataFrame, name: str, extra: Sequence[str] = ()) -> DataFrame:
    fields = [c for c in winners.columns if c != "doi" and c not in extra]
    return winners.select(
        "doi", F.struct(*fields).alias(name), F.lit(True).alias(f"_in_{name}"), *[F.col(c) for c in extra]
    )


def merge_sources(wos_winners: DataFrame, scopus_winners: DataFrame) -> DataFrame:
    """Full outer join of the two winners tables on DOI, with provenance and reconciled fields.

    Each side's record is kept whole as a struct, ``w`` or ``s``; the flat
    columns follow the reconciliation rules: the smaller year, the larger page
    count, Scopus-first fields, WoS-when-present fields and fields kept from
    both sides with ``_w`` / ``_s`` suffixes. A field one side lacks reads as
    null. Both inputs are partitioned by ``doi`` already, so the sort-merge
    join adds no shuffle.
    """
    w_fields = {c for c in wos_winners.columns if c != "doi"}
    s_fields = {c for c in scopus_winners.columns if c != "doi"}

    def w(c: str) -> Column:
        return F.col(f"w.{c}") if c in w_fields else F.lit(None).cast("string")

    def s(c: str) -> Column:
        return F.col(f"s.{c}") if c in s_fields else F.lit(None).cast("string")

    j = _side(wos_winners, "w").join(_side(scopus_winners, "s"), "doi", "full")
    in_w = F.coalesce(F.col("_in_w"), F.lit(False))
    in_s = F.coalesce(F.col("_in_s"), F.lit(False))
    cols = [
        "doi",
        F.when(in_w & in_s, BOTH).when(in_w, WOS).otherwise(SCOPUS).alias("datasource"),
        F.least(to_int(w("year")), to_int(s("year"))).alias("year"),
        F.greatest(to_int(w("page_count")), to_int(s("page_count"))).alias("page_count"),
    ]
    cols += [F.coalesce(s(c), w(c)).alias(c) for c in SCOPUS_FIRST]
    cols += [F.when(in_w, w(c)).otherwise(s(c)).alias(c) for c in WOS_WHEN_PRESENT]
    for c in KEPT_FROM_BOTH:
        cols += [w(c).alias(f"{c}_w"), s(c).alias(f"{c}_s")]
    cols += [w(c).alias(c) for c in WOS_ONLY]
    cols += [s(c).alias(c) for c in SCOPUS_ONLY]
    cols += ["w", "s"]
    return j.select(*cols)


def assign_ids(df: DataFrame, order_col: str | Sequence[str] = "doi", id_col: str = "pub_num") -> DataFrame:
    """Consecutive ids from 1 in ``order_col`` order, computed without a single-task window.

    The rows are range-partitioned and sorted on the key, numbered within
    each partition, and checkpointed to the session's checkpoint folder so
    the numbering is fixed and survives executor loss. A table with one row
    per partition (bounded by the partition count, so safe to broadcast)
    gives each partition its offset. Rows with equal keys get distinct ids
    in no particular order.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    keys = [order_col] if isinstance(order_col, str) else list(order_col)
    order = [F.col(k).asc_nulls_last() for k in keys]
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id().cast("long"))
        .withColumn("_mono", F.monotonically_increasing_id())
    )
    ranged = ranged.checkpoint(eager=True)
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local_index = F.col("_mono") - F.shiftleft(F.col("_part"), 33)
    numbered = ranged.join(F.broadcast(offsets), "_part").withColumn(
        id_col, (F.col("_offset") + local_index + 1).cast("long")
    )
    return numbered.select(id_col, *df.columns)


def filter_years(df: DataFrame, start: int | None, end: int | None, col: str = "year") -> DataFrame:
    """Keep ``start <= year <= end``; an absent bound is open; null years never pass."""
    cond = F.col(col).isNotNull()
    if start is not None:
        cond = cond & (F.col(col) >= start)
    if end is not None:
        cond = cond & (F.col(col) <= end)
    return df.filter(cond)


def document_type_kept(col: Column | str = "document_type") -> Column:
    """True for the document types the analysis keeps; null types are not kept."""
    c = F.col(col) if isinstance(col, str) else col
    keep = (F.contains(c, F.lit(config.ARTICLE_MARKER)) | c.isin(*config.KEPT_DOCUMENT_TYPES)) & ~F.contains(
        c, F.lit(config.RETRACTION_MARKER)
    )
    return F.coalesce(keep, F.lit(False))


def filter_document_types(df: DataFrame, col: str = "document_type") -> DataFrame:
    return df.filter(document_type_kept(col))


# ---------------------------------------------------------------- profiles


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Non-null keys seen on more than one row, with their counts."""
    return (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("n_records"))
        .filter(F.col("n_records") > 1)
    )


def split_duplicates(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Rows whose key repeats, and the others (null keys count as unique)."""
    dups = duplicate_keys(df, key).select(key)
    return df.join(dups, key, "left_semi"), df.join(dups, key, "left_anti")


def source_profile(raw: DataFrame, source: str, year_col: str) -> DataFrame:
    """Rows after whole-row deduplication, first and last year, and DOI coverage."""
    d = raw.distinct()
    year = to_int(year_col)
    n_with = F.count_if(F.col("doi").isNotNull())
    return d.agg(
        F.count(F.lit(1)).alias("n_records"),
        F.min(year).alias("first_year"),
        F.max(year).alias("last_year"),
        n_with.alias("n_with_doi"),
    ).select(
        F.lit(source).alias("source"),
        "n_records",
        "first_year",
        "last_year",
        "n_with_doi",
        F.bround(F.try_divide(F.col("n_with_doi") * 100.0, F.col("n_records")), 1).cast("double").alias("pct_with_doi"),
    )


def source_overlap(papers: DataFrame) -> DataFrame:
    """Papers and their rounded share per provenance label."""
    counts = papers.groupBy("datasource").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    return counts.select(
        "datasource", "n", F.bround(F.col("n") * 100.0 / total, 0).cast("double").alias("pct")
    )


def year_conflicts(wos_winners: DataFrame, scopus_winners: DataFrame) -> DataFrame:
    """Papers found in both exports whose years differ by more than one."""
    j = wos_winners.select("doi", to_int("year").alias("yw")).join(
        scopus_winners.select("doi", F.col("year").alias("ys")), "doi", "inner"
    )
    return j.agg(
        F.count(F.lit(1)).alias("n_both"),
        F.count_if(F.abs(F.col("yw") - F.col("ys")) > 1).alias("n_conflicts"),
        F.count_if(F.col("yw").isNull() | F.col("ys").isNull()).alias("n_unknown"),
    )
