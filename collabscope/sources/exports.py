"""Citation-index exports as delimited text: every file's records, stacked by column name.

Export files come in batches of a few hundred records each, and exports taken at
different times order or name their columns differently. Each file is parsed as
a whole, under its own header, in the task that holds it: no header is read
ahead and nothing about the files passes through the driver.
"""

from __future__ import annotations

import csv
import io
import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


# Stands for a CR within a value while lines are told apart; no text may hold this code point.
CR_IN_VALUE = "\ufdd0"


def column_name(header: str) -> str:
    """A header as a column name: ``UT (Unique WOS ID)`` is ``ut_unique_wos_id``."""
    return re.sub(r"[^a-z0-9]+", "_", header.lower()).strip("_")


def parse_export(text: str, columns: Sequence[str], sep: str = ",") -> list[list[str | None]]:
    """The records of one file as lists of ``columns``.

    Quoted fields may hold separators, line breaks and doubled quotes. Columns the
    file lacks, empty values and ``NA`` are null; blank lines are no records. Lines end
    in LF or CRLF; a CR elsewhere belongs to its value.
    """
    csv.field_size_limit(1 << 30)
    text = re.sub("\r(?!\n)", CR_IN_VALUE, text.removeprefix("﻿"))
    rows = csv.reader(io.StringIO(text, newline=""), delimiter=sep)
    names = [column_name(h) for h in next(rows, [])]
    places = [names.index(c) if c in names else None for c in columns]
    records = []
    for row in rows:
        if row:
            values = [row[i].strip(" \t") if i is not None and i < len(row) else "" for i in places]
            records.append([None if v in ("", "NA") else v.replace(CR_IN_VALUE, "\r") for v in values])
    return records


def parse_exports(files: DataFrame, columns: Sequence[str], sep: str = ",") -> DataFrame:
    """``source`` and ``columns``, all text, of every record in ``files`` (``source``, ``content``); repeated records stay."""
    names = ["source", *columns]

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for source, content in zip(batch["source"], batch["content"]):
                records = parse_export(content.as_py() or "", columns, sep)
                values = [[source.as_py()] * len(records), *([r[i] for r in records] for i in range(len(columns)))]
                yield pa.RecordBatch.from_arrays([pa.array(v, pa.string()) for v in values], names=names)

    return files.select("source", "content").mapInArrow(parsed, ", ".join(f"`{n}` string" for n in names))


def scan_exports(spark: SparkSession, folder: str, name_pattern: str, columns: Sequence[str], sep: str = ",") -> DataFrame:
    """``columns`` of every export in ``folder`` whose file name matches ``name_pattern``, ignoring case."""
    # The metadata column writes a space in a name as %20.
    name = F.replace(F.col("_metadata.file_name"), F.lit("%20"), F.lit(" "))
    texts = spark.read.text(folder, wholetext=True).where(name.rlike(f"(?i){name_pattern}"))
    return parse_exports(texts.select(F.lit(None).cast("string").alias("source"), F.col("value").alias("content")), columns, sep).drop("source")
