"""Trend tables: disciplines, keywords and journals of the analysed papers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from collabscope import config
from collabscope.config import KeywordPeriod
from collabscope.functions import squish
from collabscope.operators import records as rec
from collabscope.sources.tables import small_lookup


# The WoS category of journals that publish in all fields.
MULTIDISCIPLINARY = "Multidisciplinary Sciences"


def in_wos(papers: DataFrame) -> DataFrame:
    """Papers present in the WoS export (``WoS`` or ``Both``)."""
    return papers.filter(F.col("datasource").isin(rec.WOS, rec.BOTH))


def explode_delimited(df: DataFrame, col: str, sep: str, out: str, clean: bool = True, keep: Sequence[str] = ("pub_num",)) -> DataFrame:
    """One row per list item of ``col`` split on ``sep``; items squished and empty ones dropped."""
    item = F.explode(F.split(F.col(col), sep)).alias("_item")
    df = df.select(*keep, item)
    if clean:
        df = df.select(*keep, squish("_item").alias(out)).filter(F.col(out) != "")
    else:
        df = df.withColumnRenamed("_item", out)
    return df


def classify_areas(papers: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """``(pub_num, research_area, broad_category)`` for papers in WoS; unmatched areas get null."""
    areas = explode_delimited(in_wos(papers), "wos_research_areas", ";", "research_area").distinct()
    lookup = small_lookup(taxonomy.select("research_area", "broad_category").dropDuplicates(["research_area"]))
    return areas.join(lookup, "research_area", "left").select("pub_num", "research_area", "broad_category")


def category_flags(papers: DataFrame, areas: DataFrame) -> DataFrame:
    """Per paper in WoS: sorted distinct broad categories and one never-null flag per category."""
    cats = areas.filter(F.col("broad_category").isNotNull()).groupBy("pub_num").agg(
        F.array_sort(F.collect_set("broad_category")).alias("_cats")
    )
    base = in_wos(papers).select("pub_num", "year").join(cats, "pub_num", "left")
    flags = [
        F.coalesce(F.array_contains(F.transform("_cats", F.trim), name), F.lit(False)).alias(flag)
        for name, flag in config.CATEGORY_FLAGS
    ]
    return base.select(
        "pub_num",
        "year",
        F.when(F.size("_cats") > 0, F.array_join("_cats", "; ")).alias("categories"),
        *flags,
    )


def category_trend(flags: DataFrame, before: int = 2025) -> DataFrame:
    """Papers per year and broad category in long form, positive counts only."""
    names = [flag for _, flag in config.CATEGORY_FLAGS]
    per_year = flags.filter(F.col("year") < before).groupBy("year").agg(
        *[F.count_if(F.col(n)).alias(n) for n in names]
    )
    long = per_year.unpivot(["year"], names, "category", "n")
    return long.filter(F.col("n") > 0).select("year", "category", F.col("n").cast("long"))


def multi_category_papers(areas: DataFrame) -> DataFrame:
    """Papers whose areas fall into two or more distinct broad categories."""
    return (
        areas.filter(F.col("broad_category").isNotNull())
        .groupBy("pub_num")
        .agg(F.count_distinct("broad_category").alias("n_categories"))
        .filter(F.col("n_categories") >= 2)
    )


def issn_keys(issn: str) -> Column:
    """The sorted ISSNs of a text, in upper case without hyphens and white space; none for null."""
    cleaned = F.transform(F.split(issn, "[;,]"), lambda i: F.upper(F.regexp_replace(i, r"(?U)[\s-]+", "")))
    return F.array_sort(F.array_distinct(F.array_remove(F.coalesce(cleaned, F.array().cast("array<string>")), "")))


def journal_categories(papers: DataFrame, areas: DataFrame) -> DataFrame:
    """Papers found only in Scopus with the broad categories of their journal's papers in WoS.

    ``papers`` has ``pub_num``, ``year``, ``datasource``, ``issn_w`` and ``issn_s``;
    ``areas`` is what ``classify_areas`` gives. A journal's categories are those of the
    areas that more than half of its papers have. Papers are counted by their set of
    ISSNs first, so journals meet journals, not papers papers.
    """
    wos = in_wos(papers).select("pub_num", issn_keys("issn_w").alias("held"))
    sizes = wos.groupBy("held").agg(F.count(F.lit(1)).alias("n"))
    area_sizes = wos.join(areas, "pub_num").groupBy("held", "research_area", "broad_category").agg(F.count(F.lit(1)).alias("n"))
    asked = papers.where(F.col("datasource") == rec.SCOPUS).select("pub_num", "year", issn_keys("issn_s").alias("issns"))
    journals = asked.select("issns").distinct().withColumn("issn", F.explode("issns"))
    same = journals.join(sizes.select("held", F.explode("held").alias("issn")), "issn").select("issns", "held").distinct()
    totals = same.join(sizes, "held").groupBy("issns").agg(F.sum("n").alias("n_journal_papers"))
    usual = same.join(area_sizes, "held").groupBy("issns", "research_area", "broad_category").agg(F.sum("n").alias("n"))
    usual = usual.join(totals, "issns").where((2 * F.col("n") > F.col("n_journal_papers")) & F.col("broad_category").isNotNull())
    categories = usual.groupBy("issns").agg(F.array_join(F.array_sort(F.collect_set("broad_category")), "; ").alias("categories"))
    return asked.join(totals, "issns", "left").join(categories, "issns", "left").select(
        "pub_num", "year", F.coalesce("n_journal_papers", F.lit(0)).cast("long").alias("n_journal_papers"), "categories"
    )


def taxonomy_summary(papers: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Papers in WoS, and the taxonomy's distinct broad categories and research areas, in one pass."""
    paper_rows = in_wos(papers).select(
        F.lit(True).alias("_paper"), F.lit(None).cast("string").alias("broad_category"),
        F.lit(None).cast("string").alias("research_area"),
    )
    tax_rows = taxonomy.select(F.lit(False).alias("_paper"), "broad_category", "research_area")
    return paper_rows.unionByName(tax_rows).agg(
        F.count_if("_paper").alias("n_wos_papers"),
        F.count_distinct("broad_category").alias("n_broad_categories"),
        F.count_distinct("research_area").alias("n_research_areas"),
    )


def multidisciplinary_journals(papers: DataFrame, category: str = MULTIDISCIPLINARY) -> DataFrame:
    """Title-cased journals of papers whose WoS category is exactly ``category``, and their share.

    One aggregation counts the matching papers per journal and all other
    papers in one more group; the share is then a sum over that small
    result (one row per journal).
    """
    hit = (F.col("datasource") != rec.SCOPUS) & F.coalesce(F.col("w.wos_categories") == category, F.lit(False))
    per_journal = papers.groupBy(
        hit.alias("_hit"), F.when(hit, F.initcap(F.col("w.source_title"))).alias("journal")
    ).agg(F.count(F.lit(1)).alias("n_papers"))
    everything = Window.partitionBy()
    hits = F.sum(F.when(F.col("_hit"), F.col("n_papers")).otherwise(F.lit(0))).over(everything)
    pct = F.try_divide(hits * 100.0, F.sum("n_papers").over(everything)).cast("double")
    out = per_journal.select("_hit", "journal", "n_papers", pct.alias("pct_of_all"))
    return out.filter(F.col("_hit")).select("journal", "n_papers", "pct_of_all").orderBy("journal")


# ---------------------------------------------------------------- keywords


def keyword_tokens(papers: DataFrame, periods: Sequence[KeywordPeriod] = config.DEFAULT_PERIODS) -> DataFrame:
    """One row per keyword occurrence of papers in the periods, cleaned and rewritten per period."""
    period = None
    for p in periods:
        cond = (F.col("year") >= p.start) & (F.col("year") <= p.end)
        period = F.when(cond, p.label) if period is None else period.when(cond, p.label)
    text = F.coalesce(F.col("author_keywords"), F.col("w.keywords_plus_wos"), F.col("s.index_keywords_scopus"))
    df = papers.select("pub_num", period.alias("period"), text.alias("_text")).filter(F.col("period").isNotNull())
    df = df.select("pub_num", "period", F.explode(F.split("_text", ";")).alias("_t"))
    kw = F.lower(squish("_t"))
    for p in periods:
        if p.rewrite_humans:
            kw = F.when((F.col("period") == p.label) & kw.startswith("humans"),
                        F.concat(F.lit("human"), F.substring(kw, 7, 1 << 30))).otherwise(kw)
    df = df.select("pub_num", "period", kw.alias("keyword")).filter(F.col("keyword") != "")
    for p in periods:
        if p.drop_words:
            df = df.filter(~((F.col("period") == p.label) & F.col("keyword").isin(*p.drop_words)))
    return df


def keyword_frequencies(tokens: DataFrame) -> DataFrame:
    """Occurrences per period and keyword, with the period's number of papers that have keywords."""
    freqs = tokens.groupBy("period", "keyword").agg(F.count(F.lit(1)).alias("freq"))
    papers = tokens.groupBy("period").agg(F.count_distinct("pub_num").alias("n_papers_with_keywords"))
    # one row per configured period, so a broadcast is bounded
    return freqs.join(F.broadcast(papers), "period").orderBy("period", F.col("freq").desc(), "keyword")


def top_keywords(
    freqs: DataFrame, periods: Sequence[KeywordPeriod] = config.DEFAULT_PERIODS, k: int = 100, ratio: int = 20
) -> DataFrame:
    """Up to ``k`` keywords per period with at least ``1/ratio`` of the (capped) top frequency.

    In periods with ``cap_top`` the keywords holding the highest frequency are
    lowered to the second-highest distinct frequency first; a period with only
    one distinct frequency is left alone. The per-period ranking uses
    ``row_number() <= k``, which Spark limits per map task before the shuffle.
    """
    capped_labels = [p.label for p in periods if p.cap_top]
    top1 = freqs.groupBy("period").agg(F.max("freq").alias("_top"))
    second = freqs.join(F.broadcast(top1), "period").filter(F.col("freq") < F.col("_top")).groupBy("period").agg(
        F.max("freq").alias("_second")
    )
    tops = top1.join(second, "period", "left")
    capped = F.when(
        F.col("period").isin(*capped_labels) & F.col("_second").isNotNull() & (F.col("freq") == F.col("_top")),
        F.col("_second"),
    ).otherwise(F.col("freq")) if capped_labels else F.col("freq")
    new_top = F.when(F.col("period").isin(*capped_labels) & F.col("_second").isNotNull(), F.col("_second")).otherwise(
        F.col("_top")
    ) if capped_labels else F.col("_top")
    df = freqs.join(F.broadcast(tops), "period").select("period", "keyword", capped.alias("freq"), new_top.alias("_max"))
    df = df.filter(F.col("freq") * ratio >= F.col("_max"))
    w = Window.partitionBy("period").orderBy(F.col("freq").desc(), F.col("keyword").asc())
    ranked = df.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("period", F.col("rank").cast("int"), "keyword", F.col("freq").cast("long"))
