"""Plan shape: record-level jobs stay in the JVM and shuffle only where they must."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

from galley.operators import contributors as contrib
from galley.operators.prepare import prepare_submissions
from galley.plans import documents

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def subs(spark, data_dir):
    return spark.read.parquet(os.path.join(data_dir, "sf0.001", "submissions.parquet"))


@pytest.mark.parametrize("build", [
    contrib.build_contributors, contrib.bylines, prepare_submissions,
    lambda s: documents.record_blocks(prepare_submissions(s)),
], ids=["contributors", "bylines", "prepared", "blocks"])
def test_no_python_evaluation(subs, build):
    plan = plan_of(build(subs))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_contributors_need_no_shuffle(subs):
    plan = plan_of(contrib.build_contributors(subs))
    exchanges = re.findall(r"Exchange (\w+)", plan)
    assert all(e == "RoundRobinPartitioning" for e in exchanges), exchanges
    assert "size(" not in plan.split("FileScan")[-1].split("ReadSchema")[0], "parse pushed into the scan"


def test_ordering_and_contents_never_read_abstracts(subs):
    unreadable = F.raise_error(F.lit("an abstract was read")).cast("string")
    records = prepare_submissions(subs.withColumn("abstract", unreadable))
    assert documents.publication_order(records).count() == subs.count()
    assert documents.table_of_contents(records).count() > 0
