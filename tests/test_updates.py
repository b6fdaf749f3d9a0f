"""New export files: only the DOIs they name are merged again, ids stay, and saved searches hear of new papers.

The export files of the first test are made up from stored records.
"""

from __future__ import annotations

import os

import pytest
from collabscope.plans.corpus import Corpus


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def test_a_mapping_table_may_be_long(spark, small_dir):
    old = Corpus(spark, small_dir)
    others = spark.range(100_001).selectExpr("'wos' source", "concat('unused ', id) source_name", "'x' name_to")
    mappings = old.table("column_mappings").unionByName(others)
    assert Corpus(spark, small_dir, tables={"column_mappings": mappings}).mappings == old.mappings
