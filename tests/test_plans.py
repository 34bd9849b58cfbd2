"""Plan shape of every batch job: JVM-side expressions, no all-pairs joins, partitioned windows."""

import re

import pytest

from tests.test_odd_tables import JOBS

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
             "CartesianProduct", "BroadcastNestedLoopJoin"]


def _plan(df):
    qe = df._jdf.queryExecution()
    return qe.executedPlan().toString() + "\n" + qe.optimizedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_plan_shape(spark, odd, job):
    plan = _plan(job(spark, odd))
    for name in FORBIDDEN:
        assert name not in plan, name
    for spec in re.findall(r"Window \[.*?\], \[(.*?)\], \[", plan):
        assert spec.strip(), "window without partition keys"
