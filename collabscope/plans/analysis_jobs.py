"""Analysis jobs: disciplines, journals, keywords and Swiss institution groups over analysed papers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from collabscope.operators import disciplines
from collabscope.operators import institutions as inst
from collabscope.operators import records as rec
from collabscope.operators import trends as tr
from collabscope.plans.corpus import Corpus
from collabscope.session import new_work_dir
from collabscope.sources.sinks import write_stage


def classify_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each analysed WoS paper's research areas with their broad category (null when unlisted)."""
    c = Corpus(spark, tables_dir)
    return tr.classify_areas(c.analysed(), c.table("research_areas"))


def _flags(c: Corpus, papers: DataFrame) -> DataFrame:
    return tr.category_flags(papers, tr.classify_areas(papers, c.table("research_areas")))


def category_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per analysed WoS paper: its broad categories and five membership flags."""
    c = Corpus(spark, tables_dir)
    return _flags(c, c.analysed())


def category_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Papers per year and broad category, long form, before 2025."""
    c = Corpus(spark, tables_dir)
    return tr.category_trend(_flags(c, c.analysed_by_doi()))


def multi_category_papers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Analysed WoS papers in more than one broad category."""
    c = Corpus(spark, tables_dir)
    return tr.multi_category_papers(tr.classify_areas(c.analysed(), c.table("research_areas")))


def taxonomy_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Analysed papers in WoS and the size of the area taxonomy."""
    c = Corpus(spark, tables_dir)
    return tr.taxonomy_summary(c.analysed(with_ids=False), c.table("research_areas"))


def multidisciplinary_journals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Journals of Multidisciplinary Sciences papers and those papers' share of all analysed papers."""
    return tr.multidisciplinary_journals(Corpus(spark, tables_dir).analysed(with_ids=False))


def _predicted_categories(spark: SparkSession, tables_dir: str, out_dir: str | None) -> tuple[DataFrame, DataFrame]:
    """Categories of papers in multidisciplinary journals, and the accuracy report, both written as tables."""
    c = Corpus(spark, tables_dir)
    folder = out_dir or new_work_dir(spark, "categories")
    papers = write_stage(tr.in_wos(c.analysed()).select(
        "pub_num", "datasource", "wos_research_areas", (F.col("w.wos_categories") == tr.MULTIDISCIPLINARY).alias("asked"),
        disciplines.text_features("w.author_keywords", "w.abstract").alias("words"),
    ), f"{folder}/papers")
    others = disciplines.papers_of_one_category(papers.where("NOT coalesce(asked, false)"), tr.classify_areas(papers, c.table("research_areas")))
    both = others.select("pub_num", "words", "category").unionAll(papers.where("asked").select("pub_num", "words", F.lit(None)))
    predicted, accuracy = disciplines.predict_categories(both, folder)
    report = spark.createDataFrame(
        [(accuracy.n_papers, accuracy.share_right, accuracy.share_most_frequent)],
        "n_papers long, share_right double, share_most_frequent double",
    )
    return write_stage(predicted, f"{folder}/predicted"), write_stage(report, f"{folder}/accuracy")


def classify_multidisciplinary(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """A broad category for each paper of a multidisciplinary journal, learnt from the texts of other papers.

    ``out_dir`` also gets the table ``accuracy``: the share of right answers on papers
    held out of learning, beside that of always answering the most frequent category.
    """
    return _predicted_categories(spark, tables_dir, out_dir)[0]


def category_accuracy(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """How often categories learnt from texts are right on held-out papers, beside the most frequent category."""
    return _predicted_categories(spark, tables_dir, out_dir)[1]


def categorize_scopus_papers(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Broad categories for papers found only in Scopus, taken from their journal's papers in WoS."""
    c = Corpus(spark, tables_dir)
    papers = write_stage(c.analysed().select(
        "pub_num", "year", "datasource", "wos_research_areas", F.col("w.issn").alias("issn_w"), F.col("s.issn").alias("issn_s")
    ), f"{out_dir or new_work_dir(spark, 'journals')}/papers")
    return tr.journal_categories(papers, tr.classify_areas(papers, c.table("research_areas")))


def keyword_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned keyword occurrences of analysed papers in the early and late periods."""
    return tr.keyword_tokens(Corpus(spark, tables_dir).analysed())


def keyword_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyword occurrence counts per period."""
    return tr.keyword_frequencies(tr.keyword_tokens(Corpus(spark, tables_dir).analysed_by_doi()))


def top_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The word-cloud table: up to 100 frequent keywords per period."""
    freqs = tr.keyword_frequencies(tr.keyword_tokens(Corpus(spark, tables_dir).analysed_by_doi()))
    return tr.top_keywords(freqs.select("period", "keyword", "freq"))


def swiss_authorships(c: Corpus) -> DataFrame:
    """WoS and Scopus authorship rows in the first country of the pair, labelled by source."""
    first = c.pair.first_country
    return c.wos_authorships.filter(F.col("country") == first).select(
        "doi", F.lit(rec.WOS).alias("datasource"), "author", "institution", "country"
    ).unionByName(
        c.scopus_authorships.filter(F.col("country") == first).select(
            "doi", F.lit(rec.SCOPUS).alias("datasource"), "author", "institution", "country"
        )
    )


def apply_standard_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Swiss authorship rows with the standard institution name of an earlier resolution run."""
    c = Corpus(spark, tables_dir)
    named = inst.apply_standard_names(swiss_authorships(c), c.table("prior_resolutions"))
    return named.select("doi", "datasource", "author", "institution", "standardized_name")


def institution_group_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct analysed papers per year and Swiss institution group."""
    c = Corpus(spark, tables_dir)
    named = inst.apply_standard_names(swiss_authorships(c), c.table("prior_resolutions"))
    grouped = inst.group_institutions(named, c.table("institution_groups"))
    papers = c.analysed(with_ids=False).select("doi", "year")
    return grouped.join(papers, "doi", "inner").groupBy("year", "inst_group").agg(
        F.count_distinct("doi").alias("n_papers")
    )
