"""Test that each job with a reference SQL statement returns the same rows and has a scalable physical plan."""

import pytest

from riskfusion.catalog import discover_jobs
from riskfusion.plans import statements
from tests.helpers import assert_same_rows, get_physical_plan, run_statement

JOBS_WITH_SQL = sorted(set(discover_jobs()) & set(statements.names()))


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, data_dir, name):
    result_df = discover_jobs()[name](spark, data_dir)
    assert_same_rows(result_df, run_statement(name, data_dir))
    plan = get_physical_plan(result_df)
    assert not any(
        operator in plan
        for operator in (
            "CartesianProduct",
            "BroadcastNestedLoopJoin",
            "BatchEvalPython",
        )
    )
