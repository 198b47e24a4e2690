"""Physical plans: batch jobs stay on the JVM, lists are broadcast only when proven small."""

import pytest

from rillet.operators import joins
from rillet.plans import salary
from rillet.plans.registry import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
SKETCH_JOBS = {"line_heavy_hitters_approx"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(set(jobs()) - SKETCH_JOBS))
def test_batch_jobs_have_no_python_operators(spark, sf_small, name):
    plan = _plan(jobs()[name](spark, sf_small))
    assert not any(node in plan for node in PYTHON_NODES), name


def test_exclusion_list_is_broadcast_when_small(spark, sf_small):
    assert "BroadcastHashJoin" in _plan(salary.salary_exclude_number_by_gender(spark, sf_small))


def test_exclusion_list_is_not_broadcast_past_the_limit(spark, sf_small, monkeypatch):
    monkeypatch.setattr(joins, "DEFAULT_MAX_BROADCAST_ROWS", 0)
    feed = salary.salary_arrivals(spark, sf_small)
    faults = spark.read.parquet(f"{sf_small}/salary_faults.parquet")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(joins.exclude(feed, faults, ["emp_id"], max_broadcast_rows=0))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" not in plan and "SortMergeJoin" in plan


def test_copies_are_removed_with_a_combined_aggregate(spark, sf_small):
    plan = _plan(salary.band_salary_final_avg(spark, sf_small))
    assert plan.count("HashAggregate") >= 2
