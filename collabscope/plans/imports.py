"""Import jobs: exports to harmonized, scoped, deduplicated and merged publication tables.

Each function takes ``(spark, tables_dir)``; ``tables_dir`` holds the export
tables ``wos_records`` and ``scopus_records`` and the lookups
``column_mappings`` and ``country_aliases`` as Parquet.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from collabscope import config
from collabscope.operators import records as rec
from collabscope.plans.corpus import Corpus
from collabscope.session import new_work_dir
from collabscope.sources.tables import small_lookup

log = logging.getLogger(__name__)

MERGED_COLUMNS = (
    "pub_num",
    "doi",
    "datasource",
    "year",
    "page_count",
    "article_title",
    "document_type",
    "author_keywords",
    "times_cited_w",
    "times_cited_s",
    "abstract_s",
)

# Raw text column each export is scoped by.
SCOPE_TEXT = {"wos_records": "addresses", "scopus_records": "affiliations"}
# The column that identifies a record of each export.
RECORD_ID = {"wos_records": "ut_unique_wos_id", "scopus_records": "eid"}
SOURCE_LABEL = {"wos_records": rec.WOS, "scopus_records": rec.SCOPUS}


def harmonize_wos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """WoS export columns renamed or dropped by the mapping table; every row kept."""
    return Corpus(spark, tables_dir).wos_harmonized


def harmonize_scopus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scopus export columns renamed or dropped by the mapping table; every row kept."""
    return Corpus(spark, tables_dir).scopus_harmonized


def source_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export: distinct records, first and last year, and DOI coverage."""
    c = Corpus(spark, tables_dir)
    return rec.source_profile(c.table("wos_records"), rec.WOS, "publication_year").unionByName(
        rec.source_profile(c.table("scopus_records"), rec.SCOPUS, "year")
    )


def collaboration_scope_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per export and collaboration label (every row counts)."""
    c = Corpus(spark, tables_dir)
    parts = []
    for name, text in SCOPE_TEXT.items():
        labelled = c.table(name).select(rec.collaboration_label(F.col(text), c.pair).alias("label"))
        parts.append(labelled.groupBy("label").agg(F.count(F.lit(1)).alias("n")).select(
            F.lit(SOURCE_LABEL[name]).alias("source"), "label", "n"))
    return parts[0].unionByName(parts[1])


def scoped_raw(c: Corpus, name: str) -> DataFrame:
    """Distinct raw rows of an export whose address text names both countries."""
    return rec.in_scope(c.table(name).distinct(), SCOPE_TEXT[name], c.pair)


def duplicate_dois(spark: SparkSession, tables_dir: str) -> DataFrame:
    """DOIs held by more than one in-scope record of an export, most frequent first."""
    c = Corpus(spark, tables_dir)
    parts = []
    for name in SCOPE_TEXT:
        keyed = scoped_raw(c, name).select(F.lower("doi").alias("doi"))
        parts.append(rec.duplicate_keys(keyed, "doi").select(F.lit(SOURCE_LABEL[name]).alias("source"), "doi", "n_records"))
    return parts[0].unionByName(parts[1]).orderBy(F.col("n_records").desc(), F.col("doi").asc(), "source")


def split_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In-scope records with a DOI, each marked by whether its DOI repeats within its export."""
    c = Corpus(spark, tables_dir)
    sides = []
    for name, record_id in RECORD_ID.items():
        records = scoped_raw(c, name).filter("doi IS NOT NULL").select(
            F.lit(SOURCE_LABEL[name]).alias("source"), F.lower("doi").alias("doi"), F.col(record_id).alias("record_id")
        )
        repeated, single = rec.split_duplicates(records, "doi")
        sides += [repeated.withColumn("repeated", F.lit(True)), single.withColumn("repeated", F.lit(False))]
    return sides[0].unionAll(sides[1]).unionAll(sides[2]).unionAll(sides[3]).select("source", "doi", "record_id", "repeated")


def missing_doi_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For in-scope records without a DOI: how many share each ISBN and each ISSN."""
    c = Corpus(spark, tables_dir)
    parts = []
    for name in SCOPE_TEXT:
        missing = scoped_raw(c, name).filter(F.col("doi").isNull())
        kinds = missing.select(
            F.explode(F.array(
                F.struct(F.lit("isbn").alias("kind"), F.col("isbn").alias("value")),
                F.struct(F.lit("issn").alias("kind"), F.col("issn").alias("value")),
            )).alias("k")
        ).select("k.kind", "k.value").filter(F.col("value").isNotNull())
        parts.append(kinds.groupBy("kind", "value").agg(F.count(F.lit(1)).alias("n_records")).select(
            F.lit(SOURCE_LABEL[name]).alias("source"), "kind", "value", "n_records"))
    return parts[0].unionByName(parts[1])


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null count of every column of each export, with the table's row count."""
    c = Corpus(spark, tables_dir)
    parts = []
    for name in SCOPE_TEXT:
        df = c.table(name)
        agg = df.agg(
            F.count(F.lit(1)).alias("n_rows"),
            *[F.count_if(F.col(f"`{col}`").isNull()).alias(col) for col in df.columns],
        )
        long = agg.unpivot(["n_rows"], list(df.columns), "column_name", "nulls")
        parts.append(long.select(F.lit(name).alias("table_name"), "column_name", F.col("nulls").cast("long"), "n_rows"))
    return parts[0].unionByName(parts[1])


def any_match(spark: SparkSession, tables_dir: str, pattern: str = "indian? inst") -> DataFrame:
    """Whether any record's address text matches a pattern, ignoring case, and how many do."""
    c = Corpus(spark, tables_dir)
    texts = {"wos_records": "addresses", "scopus_records": "authors_with_affiliations"}
    parts = []
    for name, col in texts.items():
        hit = F.col(col).rlike(f"(?i){pattern}")
        parts.append(c.table(name).agg(
            F.coalesce(F.bool_or(hit), F.lit(False)).alias("matched"),
            F.count_if(hit).alias("n_matching"),
        ).select(F.lit(SOURCE_LABEL[name]).alias("source"), "matched", "n_matching"))
    return parts[0].unionByName(parts[1])


def dedupe_wos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One in-scope WoS record per DOI: most citations, then ORCID text descending."""
    w = rec.dedupe_wos_by_citations(Corpus(spark, tables_dir).wos_scoped)
    return w.select("doi", "times_cited", "orcids", "article_title", "year", "page_count", "author_keywords", "n_records")


def dedupe_scopus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One in-scope Scopus record per DOI: has an abstract, most citations, earliest year."""
    s = rec.dedupe_scopus_by_completeness(Corpus(spark, tables_dir).scopus_scoped)
    return s.select("doi", "abstract", "times_cited", "year", "article_title", "page_count", "n_records")


def write_merged_stage(c: Corpus, out_dir: str | None = None) -> tuple[str, DataFrame]:
    """Write the merged papers partitioned by year, and the scoped records that lack a DOI.

    Returns the stage path and the stage read back. The count of records set
    aside for lacking a DOI is logged and the records are written beside it.
    """
    out_dir = out_dir or new_work_dir(c.spark, "merged-stage")
    merged = c.merged()
    merged.write.mode("overwrite").partitionBy("year").parquet(f"{out_dir}/papers")
    wos_missing = c.wos_scoped.filter(F.col("doi").isNull()).distinct().drop(rec.ROW_HASH)
    missing = wos_missing.select(F.lit(rec.WOS).alias("source"), "*").unionByName(
        c.scopus_scoped.filter(F.col("doi").isNull()).select(F.lit(rec.SCOPUS).alias("source"), "*"),
        allowMissingColumns=True,
    )
    missing.write.mode("overwrite").parquet(f"{out_dir}/missing_doi")
    n_missing = c.spark.read.parquet(f"{out_dir}/missing_doi").groupBy("source").count().collect()
    log.info("records set aside for lacking a DOI: %s", {r["source"]: r["count"] for r in n_missing})
    stage = c.spark.read.parquet(f"{out_dir}/papers").withColumn("year", F.col("year").cast("int"))
    return out_dir, stage


def merged_records(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merged, numbered and year-cut papers, written as a year-partitioned stage and read back."""
    _, stage = write_merged_stage(Corpus(spark, tables_dir), out_dir)
    return stage.select(*MERGED_COLUMNS)


def year_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Papers in both exports whose years differ by more than one (before the year cut)."""
    c = Corpus(spark, tables_dir)
    return rec.year_conflicts(c.wos_winners, c.scopus_winners)


def document_type_scope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged document types, whether the analysis keeps each, and paper counts."""
    m = Corpus(spark, tables_dir).merged(with_ids=False)
    return m.groupBy("document_type").agg(F.count(F.lit(1)).alias("n_papers")).select(
        "document_type", rec.document_type_kept("document_type").alias("kept"), "n_papers"
    )


def source_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Analysed papers and their rounded share per provenance label."""
    return rec.source_overlap(Corpus(spark, tables_dir).analysed(with_ids=False))


def first_title_per_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title of the first paper by DOI of each document type, or '' when that title is null."""
    m = Corpus(spark, tables_dir).merged(with_ids=False)
    return m.groupBy("document_type").agg(
        F.coalesce(F.min_by("article_title", "doi"), F.lit("")).alias("first_title")
    )


def papers_in_year_range(spark: SparkSession, tables_dir: str, start: int | None = 2010, end: int | None = 2015) -> DataFrame:
    """Analysed papers with ``start <= year <= end``; either bound may be open."""
    a = Corpus(spark, tables_dir).analysed()
    return rec.filter_years(a, start, end).select("pub_num", "year")


def yearly_counts(papers: DataFrame, last_year: int = config.YEAR_END) -> DataFrame:
    """Papers per year up to ``last_year``, labelled ``All Fields``."""
    return (
        papers.filter(F.col("year") <= last_year)
        .groupBy("year")
        .agg(F.count(F.lit(1)).alias("n_papers"))
        .select("year", F.lit("All Fields").alias("field"), "n_papers")
    )


def join_baseline(yearly: DataFrame, baseline: DataFrame) -> DataFrame:
    """Worldwide article counts beside the yearly counts; uncovered years get null."""
    return yearly.join(small_lookup(baseline.select("year", "num_global_articles")), "year", "left")


def yearly_counts_with_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Analysed papers per year up to 2024 beside worldwide article counts."""
    c = Corpus(spark, tables_dir)
    return join_baseline(yearly_counts(c.analysed(with_ids=False)), c.table("global_output")).select(
        "year", "field", "n_papers", "num_global_articles"
    )


def yearly_counts_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Analysed papers per year up to 2024 and provenance label: which index covers the joint papers each year."""
    a = Corpus(spark, tables_dir).analysed(with_ids=False)
    return (
        a.filter(F.col("year") <= config.YEAR_END)
        .groupBy("year", "datasource")
        .agg(F.count(F.lit(1)).alias("n_papers"))
    )


def growth_ratio(spark: SparkSession, tables_dir: str, y0: int = 2000, y1: int = 2020) -> DataFrame:
    """Fold change of analysed papers and of worldwide articles between ``y0`` and ``y1``."""
    c = Corpus(spark, tables_dir)
    corpus = yearly_counts(c.analysed(with_ids=False)).select(F.lit("c").alias("k"), "year", F.col("n_papers").alias("v"))
    world = c.table("global_output").select(F.lit("g").alias("k"), "year", F.col("num_global_articles").alias("v"))
    both = corpus.unionByName(world).filter(F.col("year").isin(y0, y1))

    def pick(kind, year):
        return F.max(F.when((F.col("k") == kind) & (F.col("year") == year), F.col("v"))).cast("double")

    def ratio(num, den):
        return F.when(den != 0, F.try_divide(num, den))

    return both.agg(
        pick("c", y0).alias("c0"), pick("c", y1).alias("c1"), pick("g", y0).alias("g0"), pick("g", y1).alias("g1")
    ).select(
        F.lit(y0).cast("int").alias("y0"),
        F.lit(y1).cast("int").alias("y1"),
        ratio(F.col("c1"), F.col("c0")).alias("corpus_ratio"),
        ratio(F.col("g1"), F.col("g0")).alias("global_ratio"),
    )
