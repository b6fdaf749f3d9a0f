"""Physical plans: work stays in the JVM, scans are pruned, filters reach the files, no cross products."""

from __future__ import annotations

from pyspark.sql import functions as F

from collabscope.plans import imports
from collabscope.plans.authorship_jobs import publish_papers
from collabscope.plans.corpus import Corpus

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonMapInArrow", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_import_plan_has_no_python_and_no_cross_product(spark, small_dir):
    plan = _plan(publish_papers(Corpus(spark, small_dir).merged(with_stats=True)))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_year_filter_prunes_the_merged_stage(spark, small_dir, scratch):
    stage = imports.merged_records(spark, small_dir, out_dir=scratch)
    plan = _plan(stage.filter(F.col("year") == 2010))
    assert "PartitionFilters: [isnotnull(year" in plan and "= 2010" in plan


def test_numbering_saves_only_the_dois(spark, small_dir):
    plan = _plan(imports.papers_in_year_range(spark, small_dir))
    saved = {line[line.index("ExistingRDD[") + 12:].split("]")[0] for line in plan.split("\n") if "ExistingRDD[" in line}
    assert {name.split("#")[0] for columns in saved for name in columns.split(",")} == {"doi", "_part", "_mono"}


def test_yearly_counts_shuffle_each_export_once_before_the_merge(spark, small_dir):
    plan = _plan(imports.yearly_counts_with_baseline(spark, small_dir))
    assert plan.count("hashpartitioning(doi") == 2
