"""Tests that each job's result matches its reference SQL query."""

import re

import pytest

from tests.support import assert_matches_sql, get_physical_plan
from tillwatch.plans import sql
from tillwatch.plans.catalog import discover_jobs

UNSCALABLE_OPERATORS = "CartesianProduct|BroadcastNestedLoopJoin|EvalPython"


@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", sql.names())
def test_job_matches_reference_sql(concurrently, data_dirs, name, data):
    def check(spark, name, data):
        result_df = discover_jobs()[name](spark, data_dirs[data])
        assert not re.search(UNSCALABLE_OPERATORS, get_physical_plan(result_df))
        assert_matches_sql(result_df, name, data_dirs[data])

    concurrently(check)
