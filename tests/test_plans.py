"""Plan checks over every job: nothing runs row by row in Python, nothing pairs all rows."""

import pytest

from quarry import cli

# Plan nodes that mean Python per row or batch, a cross product, or a nested-loop join.
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin"]


@pytest.mark.parametrize("name", sorted(cli.JOBS))
def test_plan_has_no_python_and_no_cross_product(spark, sf0001, name):
    df = cli.JOBS[name](spark, sf0001)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    found = [node for node in FORBIDDEN if node in plan]
    assert not found, plan
