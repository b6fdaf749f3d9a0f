"""Broad research categories learnt from the keywords and abstracts of categorized papers.

The journal of a multidisciplinary paper says nothing about its field. A naive Bayes
model learns the fields of other papers from their words, in one pass over them.
Whether to trust it is settled on papers set aside for that: where words tell nothing,
every paper gets the most frequent category.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from collabscope.functions import squish
from collabscope.sources.sinks import write_stage
from collabscope.sources.tables import collect_lookup

FEATURES = 1 << 16
# Papers are dealt into this many parts by their words: one tests the answers, one settles whether to trust the model.
PARTS = 5
# Occurrences added to each feature of each label; one would outweigh the words of a few hundred papers.
SMOOTHING = 0.01


def text_features(keywords: str, abstract: str) -> Column:
    """The words of an abstract and the phrases of a keyword list, without case; null texts have none."""
    words = F.regexp_extract_all(F.lower(abstract), F.lit(r"(?U)(\w{3,})"), F.lit(1))
    phrases = F.transform(F.split(F.lower(keywords), ";"), lambda phrase: F.concat(F.lit("; "), squish(phrase)))
    both = F.concat(*[F.coalesce(part, F.array().cast("array<string>")) for part in (words, phrases)])
    return F.array_sort(F.array_distinct(F.array_remove(both, "; ")))


def papers_of_one_category(papers: DataFrame, areas: DataFrame) -> DataFrame:
    """``papers`` with the ``category`` of those whose ``areas`` have exactly one broad category.

    Both sides are shuffled: the words of papers take many times the memory of the file
    that holds them, so a broadcast chosen by file size can fill the driver.
    """
    named = areas.where("broad_category IS NOT NULL").groupBy("pub_num")
    single = named.agg(F.min("broad_category").alias("category"), F.max("broad_category").alias("last")).where("category = last")
    return papers.join(single.drop("last").hint("merge"), "pub_num")


@dataclass(frozen=True)
class CategoryAccuracy:
    """Shares of papers set aside from learning whose category is right."""

    n_papers: int
    share_right: float | None
    share_most_frequent: float | None


def _fitted(papers: DataFrame, labels: int) -> NaiveBayesModel:
    """The model of papers (label, features). A nearly weightless row of each label keeps all labels in it."""
    spark = papers.sparkSession
    every = spark.createDataFrame([(float(n), Vectors.sparse(FEATURES, {}), 1e-6) for n in range(labels)], ["label", "features", "weight"])
    rows = papers.select("label", "features", F.lit(1.0).alias("weight")).unionAll(every)
    return NaiveBayes(smoothing=SMOOTHING, weightCol="weight").fit(rows)


def _shares_right(model: NaiveBayesModel, papers: DataFrame, frequent: float) -> tuple[int, float | None, float | None]:
    """Papers, and the shares of them for which the model and the most frequent label are right."""
    shares = [F.avg((F.col("label") == answer).cast("int")) for answer in (F.col("prediction"), F.lit(frequent))]
    return tuple(model.transform(papers).agg(F.count("*"), *shares).first())


def predict_categories(papers: DataFrame, folder: str) -> tuple[DataFrame, CategoryAccuracy]:
    """Categories for papers without one, and how often such answers are right.

    ``papers`` has ``pub_num``, ``words`` (what ``text_features`` gives) and ``category``;
    papers with a category are learnt from. Returns ``pub_num``, ``predicted_category``
    and ``probability`` of the others; both are null if no paper has a category. Equal
    words give equal answers. The features are written under ``folder``, as learning
    reads them many times.
    """
    known = [r["category"] for r in collect_lookup(papers.where("category IS NOT NULL").select("category").distinct())]
    names = sorted(known)
    asked = papers.where("category IS NULL")
    if len(names) < 2:
        answer = F.lit(names[0] if names else None).cast("string")
        sure = F.lit(1.0 if names else None).cast("double")
        accuracy = CategoryAccuracy(0, None, None)
        return asked.select("pub_num", answer.alias("predicted_category"), sure.alias("probability")), accuracy

    label = F.array_position(F.array(*map(F.lit, names)), F.col("category")) - 1
    part = F.pmod(F.xxhash64("words", "pub_num"), F.lit(PARTS))
    counted = HashingTF(numFeatures=FEATURES, binary=True, inputCol="words", outputCol="features")
    features = counted.transform(papers.withColumns({"label": label.cast("double"), "part": part})).drop("words", "category")
    features = write_stage(features, f"{folder}/features")
    learnt = features.where("label IS NOT NULL")
    test, settle, rest = (learnt.where(p) for p in ("part = 0", "part = 1", "part > 1"))
    counts = {r["label"]: r["count"] for r in learnt.where("part > 0").groupBy("label").count().collect()}
    frequent = max(sorted(counts), key=counts.get, default=0.0)

    # The model must beat the most frequent category by more than the standard error.
    n, right, usual = _shares_right(_fitted(rest, len(names)), settle, frequent)
    trusted = n > 0 and right > usual + (right * (1 - right) / n) ** 0.5
    n, right, usual = _shares_right(_fitted(learnt.where("part > 0"), len(names)), test, frequent)
    accuracy = CategoryAccuracy(n, right if trusted else usual, usual)

    asked = features.where("label IS NULL")
    if not trusted:
        share = counts.get(frequent, 1) / max(1, sum(counts.values()))
        return asked.select("pub_num", F.lit(names[int(frequent)]).alias("predicted_category"), F.lit(share).alias("probability")), accuracy
    found = _fitted(learnt, len(names)).transform(asked)
    answer = F.element_at(F.array(*map(F.lit, names)), F.col("prediction").cast("int") + 1)
    return found.select("pub_num", answer.alias("predicted_category"), F.array_max(vector_to_array("probability")).alias("probability")), accuracy
