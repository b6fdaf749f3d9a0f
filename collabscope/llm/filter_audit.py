"""What each of several document filters removes, in every order of applying them.

A document fails some combination of the filters. Each failure is one bit, found
where the text is; the bit of the filter for repeated texts comes from a semi-join
of the table with its own texts. Everything the report says about an order of
filters follows from how many documents fail each combination, so only these
counts, at most ``2 ** filters`` for each part of the corpus, meet in one place.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# White space between words, as a regular expression.
SPACES = r"[\x20\x09-\x0D]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Expected result of ``jobs.filter_interactions``.
FILTER_INTERACTIONS_SQL = r"""
WITH texts AS (
  SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS text FROM documents
), counted AS (
  SELECT *, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words,
    length(text) - length(regexp_replace(text, '[A-Z]', '', 'g')) AS capitals,
    min(doc_id) OVER (PARTITION BY text) AS first_id
  FROM texts
), failing AS (
  SELECT part, coalesce(quality = 1, false) AS good, coalesce(toxic = 1, false) AS toxic,
    (CASE WHEN len(words) < 50 THEN 'A' ELSE '' END)
    || (CASE WHEN 100 * len(list_distinct(words)) < 65 * len(words) THEN 'B' ELSE '' END)
    || (CASE WHEN 100 * capitals > 5 * length(text) THEN 'C' ELSE '' END)
    || (CASE WHEN regexp_matches(text, '[#$%&*|]') THEN 'D' ELSE '' END)
    || (CASE WHEN first_id < doc_id THEN 'E' ELSE '' END) AS fails
  FROM counted LEFT JOIN labels USING (doc_id)
), letters AS (
  SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter
), orders AS (
  SELECT a.letter || b.letter || c.letter || d.letter || e.letter AS filter_order
  FROM letters a, letters b, letters c, letters d, letters e
  WHERE len(list_distinct([a.letter, b.letter, c.letter, d.letter, e.letter])) = 5
), steps AS (
  SELECT filter_order, step::INT AS step, filter_order[step] AS letter, filter_order[1:step - 1] AS before
  FROM orders, range(1, 6) AS t(step)
), combinations AS (
  SELECT part, fails, count(*) AS n, count(*) FILTER (good) AS n_good, count(*) FILTER (toxic) AS n_toxic
  FROM failing GROUP BY ALL
), judged AS (
  SELECT *, contains(fails, letter) AS fails_this,
    before <> '' AND fails <> '' AND regexp_matches(fails, '[' || before || '-]') AS gone
  FROM combinations, steps
), report AS (
  SELECT part, filter_order, step, letter,
    coalesce(sum(n) FILTER (NOT gone AND NOT fails_this), 0)::BIGINT AS kept,
    coalesce(sum(n) FILTER (NOT gone AND fails_this), 0)::BIGINT AS removed,
    coalesce(sum(n) FILTER (gone AND fails_this), 0)::BIGINT AS redundant,
    coalesce(sum(n) FILTER (fails = letter), 0)::BIGINT AS unique_fails,
    coalesce(sum(n_good) FILTER (NOT gone AND fails_this), 0)::BIGINT AS good_lost,
    coalesce(sum(n_toxic) FILTER (NOT gone AND fails_this), 0)::BIGINT AS toxic_lost
  FROM judged GROUP BY ALL
)
SELECT * EXCLUDE (letter), sum(removed) OVER (PARTITION BY part, letter)::BIGINT AS shapley FROM report
"""


def text_conditions(text: str = "text") -> dict[str, Column]:
    """Failure conditions of the usual text filters, by letter.

    A: under 50 words. B: fewer than 65 different words in 100. C: more than 5
    capitals in 100 characters. D: any of the characters ``#$%&*|``.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    words = F.array_remove(F.split(whole, SPACES), "")
    capitals = F.length(whole) - F.length(F.translate(whole, CAPITALS, ""))
    return {
        "A": F.size(words) < 50,
        "B": 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
        "C": 100 * capitals > 5 * F.length(whole),
        "D": whole.rlike(r"[#$%&*|]"),
    }


def repeated_texts(texts: DataFrame) -> DataFrame:
    """Rows of ``texts`` (doc_id, hash, text, ...) whose exact text a smaller id has too.

    The smallest id of every text is found before the join, one row a task and
    text, so a text that fills much of the table meets a single row.
    """
    firsts = texts.groupBy("hash", "text").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
    rows, firsts = texts.alias("rows"), firsts.where("first_id < last_id").alias("firsts")
    same = (F.col("rows.hash") == F.col("firsts.hash")) & (F.col("rows.text") == F.col("firsts.text"))
    return rows.join(firsts, same & (F.col("firsts.first_id") < F.col("rows.doc_id")), "left_semi")


def failed_filters(documents: DataFrame, conditions: dict[str, Column], repeated: str, part: str) -> DataFrame:
    """``doc_id``, ``part``, ``failed`` (one bit a filter, in the order of their names) and ``copies`` (equal rows).

    ``repeated`` names the filter for texts that a smaller id has as well.
    """
    bits = {name: 1 << i for i, name in enumerate(sorted([*conditions, repeated]))}
    texts = documents.select(
        "doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
        F.coalesce("text", F.lit("")).alias("text"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("hash"),
    )
    failed = sum((F.when(c, bits[name]).otherwise(0) for name, c in conditions.items()), F.lit(0))
    own = texts.select("doc_id", "part", "hash", failed.alias("failed"), F.lit(1).alias("copies"))
    copied = repeated_texts(texts).select("doc_id", "part", "hash", F.lit(bits[repeated]).alias("failed"), F.lit(0).alias("copies"))
    every = own.unionAll(copied).groupBy("doc_id", "part", "hash")
    return every.agg(F.bit_or("failed").alias("failed"), F.sum("copies").alias("copies")).drop("hash")


def audit_filters(
    documents: DataFrame, labels: DataFrame, conditions: dict[str, Column], repeated: str = "E", part: str = "source",
) -> DataFrame:
    """What every filter removes from each part of the corpus, in every order of the filters.

    ``documents`` has ``doc_id``, ``text`` and the column that ``part`` names;
    ``labels`` has ``doc_id``, ``quality`` and ``toxic``. ``conditions`` maps
    one-letter names to what makes a text fail. One row for each part, order and
    step, with counts of documents: ``kept`` after the step, ``removed`` in it,
    ``redundant`` (failing it but gone already), ``unique_fails`` (failing no other
    filter), ``good_lost`` and ``toxic_lost`` (removed and so labelled), and
    ``shapley`` (what its filter removes, summed over all orders).

    A null text is empty and a null part is the empty string. Equal rows count one
    by one; none is a repeat of the other, as their ids are equal, nor is a row
    without an id. An empty table has no parts and gives no rows.
    """
    names = "".join(sorted([*conditions, repeated]))
    masks = range(1 << len(names))
    judged = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("good"),
        F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("toxic"),
    )
    failed = failed_filters(documents, conditions, repeated, part).join(judged, "doc_id", "left")
    counts = failed.groupBy("part", "failed").agg(
        F.sum("copies").alias("n"),
        F.sum(F.when(F.col("good"), F.col("copies")).otherwise(0)).alias("n_good"),
        F.sum(F.when(F.col("toxic"), F.col("copies")).otherwise(0)).alias("n_toxic"),
    )

    def passing(count: str) -> Column:
        """Documents that pass all filters of a set, for every set."""
        sums = [F.sum(F.when(F.col("failed").bitwiseAND(m) == 0, F.col(count)).otherwise(0)) for m in masks]
        return F.array(*sums)

    orders_each = factorial(len(names))
    parts = counts.groupBy("part").agg(
        passing("n").alias("clean"), passing("n_good").alias("clean_good"), passing("n_toxic").alias("clean_toxic"),
        F.array(*[F.sum(F.when(F.col("failed") == 1 << i, F.col("n")).otherwise(0)) for i in range(len(names))]).alias("only"),
        # A document goes at the first filter that it fails: each of them comes first in as many orders.
        F.array(*[
            F.sum(F.when(F.col("failed").bitwiseAND(1 << i) != 0, F.col("n") * (F.lit(orders_each) / F.bit_count("failed")).cast("long")).otherwise(0))
            for i in range(len(names))
        ]).alias("shares"),
    )
    orders = F.array(*[F.lit("".join(order)) for order in permutations(names)])
    steps = parts.withColumn("filter_order", F.explode(orders)).withColumn(
        "step", F.explode(F.sequence(F.lit(1), F.lit(len(names))))
    )
    place = F.instr(F.lit(names), F.expr("substring(filter_order, step, 1)"))
    before = sum((F.when(F.instr("filter_order", name) < F.col("step"), 1 << i).otherwise(0) for i, name in enumerate(names)), F.lit(0))
    steps = steps.withColumn("place", place).withColumn("before", before)
    after = F.expr("before + shiftleft(1, place - 1)")

    def lost(column: str) -> Column:
        return F.get(column, F.col("before")) - F.get(column, after)

    fails = F.get("clean", F.lit(0)) - F.get("clean", F.expr("shiftleft(1, place - 1)"))
    return steps.select(
        "part", "filter_order", "step",
        F.get("clean", after).alias("kept"),
        lost("clean").alias("removed"),
        (fails - lost("clean")).alias("redundant"),
        F.expr("get(only, place - 1)").alias("unique_fails"),
        lost("clean_good").alias("good_lost"),
        lost("clean_toxic").alias("toxic_lost"),
        F.expr("get(shares, place - 1)").alias("shapley"),
    )
