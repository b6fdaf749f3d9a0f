"""Table maintenance: keyed edits and deletes, first values, JSON payloads and null profiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType


class EditError(ValueError):
    """An edit set that cannot be applied: a key column is missing or a key repeats."""


def check_edits(edits: DataFrame, keys: Sequence[str]) -> None:
    """Reject edits without every key column or with a key listed twice (null keys count as values)."""
    missing = [k for k in keys if k not in edits.columns]
    if missing:
        raise EditError(f"edits lack key columns {missing}")
    repeated = (
        edits.groupBy(*[F.col(k) for k in keys]).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1).limit(1).collect()
    )
    if repeated:
        raise EditError(f"edit key repeated: {repeated[0].asDict()}")


def patch_rows(df: DataFrame, edits: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Overwrite the edited columns of rows whose key appears in ``edits``; other rows stay as they are.

    The edits are validated first (a failed check writes nothing). Edit keys
    that match no row are ignored; the row count never changes, since the
    check guarantees at most one edit per key.
    """
    check_edits(edits, keys)
    cols = [c for c in edits.columns if c not in keys and c in df.columns]
    e = edits.select(
        *[F.col(k).alias(f"_key_{k}") for k in keys],
        *[F.col(c).alias(f"_new_{c}") for c in cols],
        F.lit(True).alias("_hit"),
    )
    cond = [F.col(k).eqNullSafe(F.col(f"_key_{k}")) for k in keys]
    j = df.join(e, cond, "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    out = [F.when(hit, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) if c in cols else F.col(c) for c in df.columns]
    return j.select(*out)


def patch_table(df: DataFrame, edits: DataFrame, keys: Sequence[str], path: str) -> DataFrame:
    """Apply ``edits`` and write the patched table to ``path`` as Parquet; return it read back.

    The edit set is checked before anything is written, so a rejected edit
    set leaves ``path`` untouched.
    """
    patched = patch_rows(df, edits, keys)
    patched.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def delete_rows(df: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Remove rows whose key is listed; repeated delete keys are harmless."""
    k = keys_df.select(*[F.col(c).alias(f"_key_{c}") for c in keys]).distinct()
    cond = [F.col(c).eqNullSafe(F.col(f"_key_{c}")) for c in keys]
    return df.join(k, cond, "left_anti")


def first_value_or_blank(df: DataFrame, keys: Sequence[str], col: str, order: str) -> DataFrame:
    """Per group, the value of ``col`` at the smallest ``order``, or ``''`` when that value is null."""
    return df.groupBy(*keys).agg(F.coalesce(F.min_by(col, order), F.lit("")).alias(col))


def parse_json_payloads(df: DataFrame, col: str, schema: StructType, blank_missing_strings: bool = False) -> DataFrame:
    """Decode JSON text in ``col`` into the fields of ``schema``.

    With ``blank_missing_strings`` top-level string fields that are missing or
    null become empty strings. The other columns of ``df`` stay beside the
    fields and must have other names.
    """
    clash = {c.lower() for c in df.columns if c != col} & {f.name.lower() for f in schema.fields}
    if clash:
        raise ValueError(f"columns have the names of decoded fields: {', '.join(sorted(clash))}")
    parsed = df.select("*", F.from_json(F.col(col), schema).alias("_p"))
    fields = []
    for f in schema.fields:
        v = F.col(f"_p.{f.name}")
        if blank_missing_strings and isinstance(f.dataType, StringType):
            v = F.coalesce(v, F.lit(""))
        fields.append(v.alias(f.name))
    return parsed.select(*[c for c in df.columns if c != col], *fields)


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Null count of every column in one pass, in long form with the row count."""
    agg = df.agg(F.count(F.lit(1)).alias("n_rows"), *[F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in df.columns])
    long = agg.unpivot(["n_rows"], list(df.columns), "column_name", "nulls")
    return long.select(F.lit(table_name).alias("table_name"), "column_name", F.col("nulls").cast("long"), "n_rows")
