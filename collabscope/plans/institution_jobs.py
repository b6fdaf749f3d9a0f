"""Institution jobs: name standardization (fresh, resumed or by a resolver), variants and active years."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from collabscope.operators import institutions as inst
from collabscope.operators import records as rec
from collabscope.operators.authorships import AUTHORSHIP_COLUMNS
from collabscope.plans.authorship_jobs import worklist
from collabscope.plans.corpus import Corpus
from collabscope.session import new_work_dir
from collabscope.sources.sinks import write_stage

KEYS = ["institution", "country", "datasource"]


def standardize_institutions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each worklist row with a canonical name of its own country, a status and a score."""
    c = Corpus(spark, tables_dir)
    names = write_stage(worklist(c), f"{new_work_dir(spark, 'worklist')}/names")
    return inst.standardize_institutions(names, c.table("canonical_institutions"))


def resume_standardization(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, n_batches: int = 4
) -> DataFrame:
    """Restartable standardization: keep finished rows of the earlier run, resolve the rest in saved batches.

    The rows still to do are written once as a stage and split into
    ``n_batches`` hash buckets of their key. Each bucket is anti-joined
    against what ``out_dir`` already holds, resolved and appended, so a stop
    loses at most the batch in flight and a rerun after completion writes
    nothing new.
    """
    c = Corpus(spark, tables_dir)
    out_dir = out_dir or new_work_dir(spark, "standardization")
    done_path = f"{out_dir}/resolved"
    wl = write_stage(worklist(c), f"{out_dir}/worklist")
    finished = inst.finished_prior(c.table("prior_resolutions")).select(*KEYS, "standardized_name").dropDuplicates(KEYS)
    kept = wl.select(*KEYS).join(finished, KEYS, "inner").select(*KEYS, "standardized_name", F.lit(True).alias("resumed"))
    todo = write_stage(wl.join(finished.select(*KEYS), KEYS, "left_anti"), f"{out_dir}/todo")
    canonical = c.table("canonical_institutions")
    bucket = F.pmod(F.xxhash64(*KEYS), F.lit(n_batches))
    for b in range(n_batches):
        part = todo.filter(bucket == b)
        saved = _read_saved(spark, done_path)
        if saved is not None:
            part = part.join(saved.select(*KEYS), KEYS, "left_anti")
        resolved = inst.standardize_institutions(part, canonical)
        resolved.select(*KEYS, "standardized_name").write.mode("append").parquet(done_path)
    fresh = spark.read.parquet(done_path).join(todo.select(*KEYS), KEYS, "inner").select(
        *KEYS, "standardized_name", F.lit(False).alias("resumed")
    )
    return kept.unionByName(fresh)


def _read_saved(spark: SparkSession, path: str) -> DataFrame | None:
    """Rows already resolved by earlier batches, or None before the first one is saved."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def resolve_names_with_resolver(
    spark: SparkSession,
    tables_dir: str,
    resolver: Callable[[str, list[str]], str | None] = inst.longest_contained_resolver,
) -> DataFrame:
    """Standardize worklist names by calling ``resolver(name, candidates)`` on the executors."""
    c = Corpus(spark, tables_dir)
    return inst.resolve_names_with(worklist(c), c.table("canonical_institutions"), resolver)


def institution_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per standard name of the earlier run: distinct raw strings, rows, and whether the name is listed."""
    c = Corpus(spark, tables_dir)
    return inst.name_variants(c.table("prior_resolutions"), c.table("canonical_institutions"))


def institution_active_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maximal runs of consecutive publication years per institution, country and source."""
    c = Corpus(spark, tables_dir)
    pair = (c.pair.first_country, c.pair.second_country)
    rows = c.wos_authorships.select(*AUTHORSHIP_COLUMNS, F.lit(rec.WOS).alias("datasource")).unionByName(
        c.scopus_authorships.select(*AUTHORSHIP_COLUMNS, F.lit(rec.SCOPUS).alias("datasource"))
    ).filter(F.col("country").isin(*pair))
    years = rows.join(c.analysed(with_ids=False).select("doi", "year"), "doi", "inner").select(*KEYS, "year").distinct()
    return inst.consecutive_ranges(years, KEYS, "year").select(*KEYS, "lo", "hi")
