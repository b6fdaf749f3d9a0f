"""Writing tables: Parquet stages, CSV exports and recompressed Parquet copies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

# Row numbers that one part of a numbered CSV export covers.
NUMBERS_PER_FILE = 10_000


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, codec: str = "zstd") -> str:
    """Write ``df`` as Parquet (zstd by default) and return the path."""
    w = df.write.mode("overwrite").option("compression", codec)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def write_stage(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Save a pipeline stage and read it back, cutting the lineage at that point."""
    write_table(df, path, partition_by)
    return df.sparkSession.read.parquet(path)


def csv_ready(df: DataFrame) -> DataFrame:
    """Nested columns as JSON text, since CSV holds only flat values."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (ArrayType, MapType, StructType)):
            cols.append(F.to_json(F.col(f"`{f.name}`")).alias(f.name))
        else:
            cols.append(F.col(f"`{f.name}`"))
    return df.select(*cols)


def export_csv(
    df: DataFrame, path: str, order_by: list[str] | None = None, single_file: bool = False, last_number: int | None = None
) -> str:
    """Write ``df`` as CSV with a header, RFC 4180 quoting and nulls as empty fields.

    With ``order_by`` the rows are globally sorted: the parts are range
    partitions written in order, so reading them in name order gives sorted
    rows. ``single_file=True`` writes one file through one task, which suits
    small exports only.

    To find the ranges, Spark runs the whole plan of ``df`` an extra time. It need not if the
    first column of ``order_by`` numbers the rows from 1, gaps allowed, and the caller knows
    the ``last_number``: each part then holds ``NUMBERS_PER_FILE`` numbers.
    """
    out = csv_ready(df)
    if order_by and last_number is not None:
        part = F.floor((F.col(order_by[0]) - 1) / NUMBERS_PER_FILE).cast("int")
        out = out.repartitionById(max(1, -(-last_number // NUMBERS_PER_FILE)), part).sortWithinPartitions(*order_by)
    elif order_by:
        out = out.orderBy(*order_by)
    if single_file:
        out = out.coalesce(1)
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return path


def read_csv_export(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a CSV export written by ``export_csv`` (multi-line fields, doubled quotes)."""
    r = spark.read.option("header", True).option("multiLine", True).option("escape", '"').option("quote", '"')
    if schema is not None:
        r = r.schema(schema)
    return r.csv(path)


def recompress_parquet(spark: SparkSession, src: str, dst: str, codec: str = "zstd") -> DataFrame:
    """Rewrite Parquet at ``src`` to ``dst`` with ``codec``; return position, name and type of each column."""
    if src.rstrip("/") == dst.rstrip("/"):
        raise ValueError("destination must differ from the source")
    df = spark.read.parquet(src)
    write_table(df, dst, codec=codec)
    written = spark.read.parquet(dst)
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(written.schema.fields)]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string")
