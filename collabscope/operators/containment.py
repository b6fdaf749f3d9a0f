"""Finding which of many terms are contained in which of many texts, by joins on words.

A text that contains a term has, for every word of the term, a word that contains it.
So a term can be filed under the texts' words that contain one of its own, the one
that fewest texts have, and a text looks up its own words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words of a term that are looked up have this many letters at least.
LETTERS = 3
# The word that every text has, for terms without a longer one.
ANY_WORD = ""


def text_words(text: Column) -> Column:
    """The different words of a text, ``ANY_WORD`` among them."""
    return F.array_distinct(F.concat(F.array(F.lit(ANY_WORD)), F.split(text, " ")))


def term_words(text: Column) -> Column:
    """The different words of a term that are long enough to be looked up."""
    return F.array_distinct(F.filter(F.split(text, " "), lambda w: F.length(w) >= LETTERS))


def file_terms(terms: DataFrame, words: DataFrame) -> DataFrame:
    """``id`` and ``word``: the texts' words under which each term is filed.

    ``terms`` has ``id`` and ``words`` (what ``term_words`` gives); ``words`` has one row
    for each ``word`` of each text. A term without long words is filed under
    ``ANY_WORD``; one with a word that no text has is left out.
    """
    asked = terms.select("id", F.explode_outer("words").alias("asked"))
    vocabulary = words.groupBy("word").agg(F.count("*").alias("n"))
    # Words meet by the first letters of the one that is part of the other.
    letters = F.array_distinct(F.regexp_extract_all("word", F.lit(f"(?s)(?=(.{{{LETTERS}}}))"), F.lit(1)))
    parts = asked.where("asked IS NOT NULL").select("asked", F.substring("asked", 1, LETTERS).alias("letters")).distinct()
    holding = vocabulary.withColumn("letters", F.explode(letters)).join(parts, "letters").where(F.contains("word", "asked"))
    frequency = holding.groupBy("asked").agg(F.sum("n").alias("n"))
    order = F.struct(F.coalesce("n", F.lit(0)).alias("n"), "asked")
    rarest = asked.join(frequency, "asked", "left").groupBy("id").agg(F.min(order)["asked"].alias("asked"))
    filed = rarest.join(holding.select("asked", "word"), "asked").select("id", "word")
    return filed.unionAll(rarest.where("asked IS NULL").select("id", F.lit(ANY_WORD)))
