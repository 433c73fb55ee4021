"""Results do not depend on how the input is partitioned."""

from __future__ import annotations

import os

import pytest

from galley.operators import analytics
from galley.operators import contributors as contrib
from galley.operators.prepare import prepare_submissions
from galley.plans import documents


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("build", [
    lambda s: contrib.build_contributors(s),
    lambda s: contrib.bylines(s),
    lambda s: prepare_submissions(s),
    lambda s: documents.publication_order(prepare_submissions(s)),
    lambda s: documents.document_body(prepare_submissions(s)),
    lambda s: analytics.author_productivity(contrib.build_contributors(s)),
], ids=["contributors", "bylines", "prepared", "order", "body", "productivity"])
def test_same_result_for_any_partitioning(spark, data_dir, build):
    subs = spark.read.parquet(os.path.join(data_dir, "odd", "submissions.parquet"))
    assert rows(build(subs.repartition(1))) == rows(build(subs.repartition(11)))
