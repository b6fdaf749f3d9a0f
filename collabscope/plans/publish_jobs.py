"""Publishing jobs: the flat papers table as compressed Arrow IPC files, and reading them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from collabscope.plans.corpus import Corpus
from collabscope.plans.imports import MERGED_COLUMNS
from collabscope.session import new_work_dir
from collabscope.sources.feather import scan_feather, write_feather


def published_papers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The merged papers with the columns of ``merged_records`` by name, in order of their ids."""
    return Corpus(spark, tables_dir).merged().select(*sorted(MERGED_COLUMNS)).orderBy("pub_num")


def publish_papers_feather(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the published papers as zstd (level 5) Arrow IPC files, one per partition; return the manifest."""
    out_dir = out_dir or new_work_dir(spark, "papers-feather")
    return write_feather(published_papers(spark, tables_dir), out_dir, "zstd", 5)


def scan_papers_feather(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the papers as Arrow IPC files and read every listed file back, one task per file."""
    papers = published_papers(spark, tables_dir)
    out_dir = out_dir or new_work_dir(spark, "papers-feather")
    manifest = write_feather(papers, out_dir, "zstd", 5)
    back = scan_feather(spark, manifest, papers.schema)
    return back.select("pub_num", "doi", "datasource", "year")
