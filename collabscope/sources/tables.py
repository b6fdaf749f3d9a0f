"""Reading the named Parquet tables of a corpus folder, and small-lookup handling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Fixed lookups above this many rows are joined normally instead of broadcast
# or turned into literals.
LOOKUP_ROW_LIMIT = 100_000


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def small_lookup(df: DataFrame, limit: int = LOOKUP_ROW_LIMIT) -> DataFrame:
    """Broadcast a lookup table when it is proven small, else leave it to a shuffle join."""
    n = df.count()
    return F.broadcast(df) if n <= limit else df


def collect_lookup(df: DataFrame, limit: int = LOOKUP_ROW_LIMIT) -> list:
    """Fetch a small configuration table to the driver, refusing unbounded ones.

    Used only for tables that configure a plan (column mappings, country
    names for a pattern), never for corpus rows.
    """
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"lookup table has more than {limit} rows; it cannot configure a plan")
    return rows


def scan_lookup(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a lookup kept as CSV (a mapping, taxonomy, baseline series or name list) with a fixed schema.

    Leading and trailing white space is removed from every field, so a
    category written with a trailing space matches its clean spelling, and
    ``NA`` or empty fields read as null.
    """
    df = (
        spark.read.schema(schema)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", True)
        .option("ignoreTrailingWhiteSpace", True)
        .option("nullValue", "NA")
        .csv(path)
    )
    clean = {
        f.name: F.regexp_replace(f"`{f.name}`", r"(?U)^\s+|\s+$", "") for f in df.schema.fields if f.dataType.simpleString() == "string"
    }
    return df.select(*[F.when(clean[c] != "", clean[c]).alias(c) if c in clean else F.col(f"`{c}`") for c in df.columns])
