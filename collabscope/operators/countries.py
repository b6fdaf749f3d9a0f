"""Country tokens to canonical countries, by an alias table.

A token matches an alias exactly when the two are equal ignoring case. A
token with no exact match, six or more letters and exactly one alias at edit
distance 1 (ignoring case) is a ``fuzzy`` match; anything else is ``none``.

Aliases that are equal ignoring case are one alias, with the country of the first
of them. Two ways give the same answers; the size of the alias table only decides
which plan is used:

* ``resolve_country_expr`` builds the alias table into the expression itself
  (a literal map plus a literal array scanned with a bounded ``levenshtein``),
  so rows are resolved where they are, without any join or shuffle.
* ``resolve_token_table`` resolves a table of distinct tokens with joins: an
  equi-join on the lower-cased alias, and for edit distance 1 an equi-join on
  single-deletion variants (two strings within distance 1 always share one),
  verified with ``levenshtein``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_FUZZY_LETTERS = 6
# Largest alias table held in a plan as literals; larger tables are resolved by joins.
IN_PLAN_ALIAS_LIMIT = 5_000

_RESOLVED = "struct<country:string,code:string,match:string>"


def letter_count(c: Column) -> Column:
    return F.length(F.regexp_replace(c, r"[^\p{L}]", ""))


def alias_rows(aliases: DataFrame, limit: int = IN_PLAN_ALIAS_LIMIT) -> list | None:
    """The alias table as driver-side rows when it is small enough, else None."""
    rows = aliases.select("alias", "country", "code").limit(limit + 1).collect()
    if len(rows) > limit:
        return None
    return sorted(rows, key=lambda r: r["alias"])


def resolve_country_expr(token: Column, rows: list) -> Column:
    """``struct(country, code, match)`` of a token, from a small alias list held in the plan."""
    exact: dict[str, tuple[str, str]] = {}
    for r in rows:
        exact.setdefault(r["alias"].lower(), (r["country"], r["code"]))
    if not exact:
        return F.when(token.isNotNull(), F.struct(
            F.lit(None).cast("string").alias("country"),
            F.lit(None).cast("string").alias("code"),
            F.lit("none").alias("match"),
        ))
    lookup = F.create_map(
        *[x for k, (c, code) in exact.items() for x in (F.lit(k), F.struct(F.lit(c).alias("country"), F.lit(code).alias("code")))]
    )
    candidates = F.array(
        *[
            F.struct(F.lit(a).alias("a"), F.lit(country).alias("country"), F.lit(code).alias("code"))
            for a, (country, code) in exact.items()
        ]
    )
    low = F.lower(token)
    hit = F.try_element_at(lookup, low)
    near = F.filter(candidates, lambda x: F.levenshtein(low, x["a"], 1) == 1)
    one = F.get(near, 0)
    none = F.struct(
        F.lit(None).cast("string").alias("country"), F.lit(None).cast("string").alias("code"), F.lit("none").alias("match")
    )
    return (
        F.when(token.isNull(), F.lit(None).cast(_RESOLVED))
        .when(hit.isNotNull(), F.struct(hit["country"].alias("country"), hit["code"].alias("code"), F.lit("exact").alias("match")))
        .when(
            (letter_count(token) >= MIN_FUZZY_LETTERS) & (F.size(near) == 1),
            F.struct(one["country"].alias("country"), one["code"].alias("code"), F.lit("fuzzy").alias("match")),
        )
        .otherwise(none)
    )


def _deletion_variants(c: Column) -> Column:
    """The string itself and every string made by deleting one character."""
    n = F.length(c)
    idx = F.sequence(F.lit(1), F.greatest(n, F.lit(1)))
    dels = F.transform(idx, lambda i: F.concat(F.substring(c, 1, i - 1), F.substring(c, i + 1, 1 << 30)))
    return F.array_distinct(F.concat(F.array(c), dels))


def resolve_token_table(tokens: DataFrame, aliases: DataFrame, token_col: str = "token") -> DataFrame:
    """Resolve a table of distinct tokens with equi-joins only; works for any alias table size."""
    al_exact = aliases.groupBy(F.lower("alias").alias("_a")).agg(F.min_by(F.struct("country", "code"), "alias").alias("_e"))
    al = al_exact.select("_a", "_e.*")
    t = tokens.select(F.col(token_col).alias("token")).filter(F.col("token").isNotNull()).distinct()
    t = t.withColumn("_low", F.lower("token"))
    exact = t.join(al_exact, t["_low"] == al_exact["_a"], "left").select("token", "_low", "_e")
    todo = exact.filter(F.col("_e").isNull() & (letter_count(F.col("token")) >= MIN_FUZZY_LETTERS))
    tv = todo.select("token", "_low", F.explode(_deletion_variants(F.col("_low"))).alias("_v"))
    av = al.select("_a", "country", "code", F.explode(_deletion_variants(F.col("_a"))).alias("_v"))
    pairs = (
        tv.join(av, "_v")
        .filter(F.levenshtein(F.col("_low"), F.col("_a"), 1) == 1)
        .select("token", "_a", "country", "code")
        .distinct()
    )
    fuzzy = pairs.groupBy("token").agg(
        F.count(F.lit(1)).alias("_k"), F.min_by(F.struct("country", "code"), "_a").alias("_f")
    ).filter(F.col("_k") == 1)
    out = exact.join(fuzzy, "token", "left")
    return out.select(
        "token",
        F.coalesce(F.col("_e.country"), F.col("_f.country")).alias("country"),
        F.coalesce(F.col("_e.code"), F.col("_f.code")).alias("code"),
        F.when(F.col("_e").isNotNull(), "exact").when(F.col("_f").isNotNull(), "fuzzy").otherwise("none").alias("match"),
    )


def attach_countries(df: DataFrame, token_col: str, aliases: DataFrame, rows: list | None = None) -> DataFrame:
    """Add ``country``, ``code`` and ``match`` for ``token_col``.

    In-plan literal resolution when the alias table is small; otherwise the
    distinct tokens are resolved by joins and joined back (Spark's adaptive
    execution broadcasts that table at run time when it turns out small).
    """
    if rows is None:
        rows = alias_rows(aliases)
    if rows is not None:
        r = resolve_country_expr(F.col(token_col), rows)
        return df.withColumn("_r", r).select(
            *df.columns, F.col("_r.country").alias("country"), F.col("_r.code").alias("code"), F.col("_r.match").alias("match")
        )
    table = resolve_token_table(df.select(token_col), aliases, token_col).withColumnRenamed("token", "_tok")
    return df.join(table, df[token_col].eqNullSafe(table["_tok"]), "left").drop("_tok")
