"""Authorship jobs: parsed author/institution/country rows, statistics and the worklist."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from collabscope.operators import authorships as au
from collabscope.operators import records as rec
from collabscope.operators.countries import resolve_country_expr, resolve_token_table
from collabscope.plans.corpus import Corpus
from collabscope.session import new_work_dir
from collabscope.sources.sinks import export_csv, write_table

WORKLIST_COLUMNS = ("institution", "country", "datasource", "n_papers", "n_auth")


def wos_authorships(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Author, institution and country rows from WoS bracketed address text."""
    return Corpus(spark, tables_dir).wos_authorships


def scopus_authorships(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Author, institution and country rows from Scopus inline address text."""
    return Corpus(spark, tables_dir).scopus_authorships


def country_tokens(addresses: DataFrame, text_col: str = "addresses") -> DataFrame:
    """Text after the last comma of each ``;``-separated piece, trimmed; pieces without a comma give none."""
    pieces = addresses.select(F.explode(F.split(F.col(text_col), ";")).alias("p"))
    return pieces.filter(F.instr("p", ",") > 0).select(F.trim(F.substring_index("p", ",", -1)).alias("token"))


def resolve_country_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct country token of WoS addresses, resolved exactly or by a one-letter slip."""
    c = Corpus(spark, tables_dir)
    counts = country_tokens(c.table("wos_records").filter(F.col("addresses").isNotNull())).groupBy("token").agg(
        F.count(F.lit(1)).alias("n_pieces")
    )
    if c.alias_list is not None:
        r = resolve_country_expr(F.col("token"), c.alias_list)
        return counts.select("token", r["country"].alias("country"), r["code"].alias("code"), r["match"].alias("match"), "n_pieces")
    resolved = resolve_token_table(counts.select("token"), c.aliases)
    return counts.join(resolved, "token", "left").select("token", "country", "code", "match", "n_pieces")


def author_classification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """WoS authorship rows with each author's country count and collaboration label."""
    return Corpus(spark, tables_dir).wos_classified


def author_details_nested(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each paper's classified WoS authorship rows packed into one sorted list."""
    return au.nest_authorships(Corpus(spark, tables_dir).wos_classified)


def unnest_author_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nested authorship lists unpacked back into rows."""
    return au.unnest_authorships(au.nest_authorships(Corpus(spark, tables_dir).wos_classified))


def publication_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight distinct counts per merged paper, from WoS rows for papers in WoS, else Scopus rows."""
    m = Corpus(spark, tables_dir).merged(with_stats=True)
    return m.select("pub_num", *au.STAT_COLUMNS)


def paper_authorships(c: Corpus) -> DataFrame:
    """Authorship rows of each merged paper: WoS rows for papers in WoS, Scopus rows for the others."""
    w = c.wos_authorships.withColumn("_src", F.lit(rec.WOS))
    s = c.scopus_authorships.withColumn("_src", F.lit(rec.SCOPUS))
    return w.unionByName(s)


def partner_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Third countries of the joint papers: analysed papers with at least one author affiliated there.

    A paper's rows come from WoS when it is in WoS and from Scopus otherwise,
    as for the per-paper statistics. Countries of the pair and unresolved
    countries are left out. ``share`` is the percentage of all analysed papers.
    """
    c = Corpus(spark, tables_dir)
    papers = c.analysed(with_ids=False).select(
        "doi", F.when(F.col("datasource") == rec.SCOPUS, rec.SCOPUS).otherwise(rec.WOS).alias("_src")
    )
    rows = paper_authorships(c).filter(
        F.col("country").isNotNull() & ~F.col("country").isin(c.pair.first_country, c.pair.second_country)
    )
    per_country = (
        rows.select("doi", "_src", "country").distinct()
        .join(papers, ["doi", "_src"], "inner")
        .groupBy("country")
        .agg(F.count(F.lit(1)).alias("n_papers"))
    )
    # one row, joined on a constant key
    total = papers.agg(F.count(F.lit(1)).alias("_total")).withColumn("_k", F.lit(1))
    return per_country.withColumn("_k", F.lit(1)).join(F.broadcast(total), "_k").select(
        "country", "n_papers", F.try_divide(F.col("n_papers") * 100.0, F.col("_total")).cast("double").alias("share")
    )


def scopus_author_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each Scopus author paired by position with the id after their full name."""
    return au.extract_author_ids(Corpus(spark, tables_dir).scopus_winners)


def worklist(c: Corpus) -> DataFrame:
    """Distinct papers and author names per raw institution, country and source, for the pair."""
    rows = c.wos_authorships.select(*au.AUTHORSHIP_COLUMNS, F.lit(rec.WOS).alias("datasource")).unionByName(
        c.scopus_authorships.select(*au.AUTHORSHIP_COLUMNS, F.lit(rec.SCOPUS).alias("datasource"))
    )
    rows = rows.filter(F.col("country").isin(c.pair.first_country, c.pair.second_country))
    return rows.groupBy("institution", "country", "datasource").agg(
        F.count_distinct("doi").alias("n_papers"), F.count_distinct("author").alias("n_auth")
    )


def ordered_worklist(df: DataFrame) -> DataFrame:
    return df.orderBy(F.col("country").asc(), F.col("n_papers").desc(), F.col("institution").asc(), "datasource")


def institution_worklist(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The institution worklist, also written as CSV for name standardization."""
    c = Corpus(spark, tables_dir)
    out_dir = out_dir or new_work_dir(spark, "worklist")
    wl = ordered_worklist(worklist(c))
    export_csv(wl, f"{out_dir}/worklist_csv")
    return ordered_worklist(spark.read.parquet(write_table(wl, f"{out_dir}/worklist")))


def primary_institution_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Worklist rows rolled up by country and the lower-cased text before the first comma."""
    wl = worklist(Corpus(spark, tables_dir))
    primary = F.trim(F.lower(F.substring_index("institution", ",", 1)))
    return wl.groupBy("country", primary.alias("primary")).agg(
        F.sum("n_papers").alias("n_papers"),
        F.sum("n_auth").alias("n_auth"),
        F.count(F.lit(1)).alias("n_rows"),
        F.array_join(F.array_sort(F.collect_set("institution")), "; ").alias("names"),
    )


# ---------------------------------------------------------------- whole import

# Merged columns that the flat papers table leaves out.
UNPUBLISHED = {
    "w",
    "s",
    "email_addresses",
    "researcher_id_wos",
    "author_scopus_id",
    "orcids",
    "open_access",
    "addresses_w",
    "addresses_s",
}


def publish_papers(merged_with_stats: DataFrame) -> DataFrame:
    """The flat papers table: merged columns and statistics, sorted by name, without helper columns."""
    cols = sorted(c for c in merged_with_stats.columns if c not in UNPUBLISHED)
    return merged_with_stats.select(*cols)


def publish_authors(c: Corpus) -> DataFrame:
    """The nested authors table: one row per paper, authorships packed into ``author_details``.

    WoS authorships serve papers in WoS, Scopus authorships the others.
    """
    m = c.merged(with_stats=True)
    nested = au.nest_authorships(c.wos_classified).withColumn("_src", F.lit(rec.WOS)).unionByName(
        au.nest_authorships(c.scopus_classified).withColumn("_src", F.lit(rec.SCOPUS))
    )
    m = m.withColumn("_src", F.when(F.col("datasource") == rec.SCOPUS, rec.SCOPUS).otherwise(rec.WOS))
    m = m.select("pub_num", "doi", "datasource", "source_title", *au.STAT_COLUMNS,
                 F.col("w.email_addresses").alias("email_addresses"), "addresses_s", "addresses_w", "_src")
    out = m.join(nested.drop("n_rows"), ["doi", "_src"], "left").drop("_src")
    cols = ["pub_num", "datasource", "author_details"] + sorted(
        x for x in out.columns if x not in ("pub_num", "datasource", "author_details")
    )
    return out.select(*cols)


def import_publications(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole import to the flat papers table with statistics, written as Parquet and read back."""
    c = Corpus(spark, tables_dir)
    out_dir = out_dir or new_work_dir(spark, "import-papers")
    return spark.read.parquet(write_table(publish_papers(c.merged(with_stats=True)), f"{out_dir}/papers"))


def import_author_details(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole import to the per-paper table with nested authorships, written as Parquet and read back."""
    c = Corpus(spark, tables_dir)
    out_dir = out_dir or new_work_dir(spark, "import-authors")
    return spark.read.parquet(write_table(publish_authors(c), f"{out_dir}/authors"))


def import_institution_worklist(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole import ending in the institution worklist, written as CSV and Parquet."""
    return institution_worklist(spark, tables_dir, out_dir)


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of import defects, one row per check.

    * ``wos_records_not_both`` / ``scopus_records_not_both``: distinct records
      whose address text does not name both countries (set aside by scoping);
    * ``repeated_author_names``: names listed twice on one deduplicated record;
    * ``papers_without_author_details``: merged papers with no authorship rows;
    * ``papers_without_country``: merged papers none of whose rows has a country.
    """
    c = Corpus(spark, tables_dir)
    pair = c.pair

    def not_both(name, text, mapping_check):
        d = c.table(name).distinct()
        return d.agg(F.count_if(rec.collaboration_label(F.col(text), pair) != pair.both_label).alias("v")).select(
            F.lit(mapping_check).alias("check"), "v")

    def repeated(winners, col, label):
        names = winners.select("doi", F.explode(F.split(F.col(col), "; ")).alias("a"))
        dup = names.groupBy("doi", "a").agg(F.count(F.lit(1)).alias("k")).filter(F.col("k") > 1)
        return dup.agg(F.count(F.lit(1)).alias("v")).select(F.lit(label).alias("check"), "v")

    rows = c.wos_authorships.select("doi", "country", F.lit(rec.WOS).alias("_src")).unionByName(
        c.scopus_authorships.select("doi", "country", F.lit(rec.SCOPUS).alias("_src"))
    )
    per_paper = rows.groupBy("doi", "_src").agg(F.count_if(F.col("country").isNotNull()).alias("_nc"))
    m = c.merged(with_ids=False).select(
        "doi", F.when(F.col("datasource") == rec.SCOPUS, rec.SCOPUS).otherwise(rec.WOS).alias("_src")
    )
    j = m.join(per_paper, ["doi", "_src"], "left")
    paper_checks = j.agg(
        F.count_if(F.col("_nc").isNull()).alias("no_rows"),
        F.count_if(F.coalesce(F.col("_nc"), F.lit(0)) == 0).alias("no_country"),
    ).select(F.explode(F.array(
        F.struct(F.lit("papers_without_author_details").alias("check"), F.col("no_rows").alias("v")),
        F.struct(F.lit("papers_without_country").alias("check"), F.col("no_country").alias("v")),
    )).alias("x")).select("x.check", "x.v")
    out = (
        not_both("wos_records", "addresses", "wos_records_not_both")
        .unionByName(not_both("scopus_records", "affiliations", "scopus_records_not_both"))
        .unionByName(repeated(c.wos_winners, "author_full_names", "repeated_author_names_wos"))
        .unionByName(repeated(c.scopus_winners, "authors", "repeated_author_names_scopus"))
        .unionByName(paper_checks)
    )
    return out.select("check", F.col("v").cast("long").alias("violations"))
