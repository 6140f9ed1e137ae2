"""Physical plans: the feature table broadcasts its small sides, scans the
summaries once, never forms a Cartesian product and runs no Python code."""

from __future__ import annotations

from precis.operators.spelling import correct_texts
from precis.plans.common import Inputs


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_spelling_correction_plan_has_no_pairwise_join(spark, root):
    inp = Inputs(spark, root)
    plan = physical_plan(correct_texts(inp.usable.select("student_id", "text"), inp.table("word_freq")))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "EvalPython" not in plan
