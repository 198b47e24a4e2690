"""Keys with few rows take one shuffle; only keys with very many rows are cut into blocks."""

import random

import pytest
from pyspark.sql import functions as F

import rillet.operators.scan as scan
from rillet.operators.sessions import Partial, gap_sessions, idle_reset_sum


@pytest.fixture()
def events(spark):
    rnd = random.Random(5)
    rows = [(i, rnd.choice([1, 1, 1, 1, None, None, None, 2, 3, 4]), rnd.randint(0, 3000), rnd.choice([None, *range(9)])) for i in range(400)]
    return spark.createDataFrame(rows, "o long, k long, t long, v long")


def _totals(df, **layout):
    return idle_reset_sum(df, ["k"], "o", F.col("t"), "v", 900, **layout)


def _sessions(df, **layout):
    return gap_sessions(df, ["k"], F.col("t"), F.col("t") + 10, 10, [Partial("n", "sum", F.lit(1).cast("bigint"))], **layout)


def _shuffles(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


@pytest.mark.parametrize("job", [_totals, _sessions])
@pytest.mark.parametrize("block_rows", [5, 60, 1000])  # all keys heavy, some, none
def test_heavy_and_usual_keys_agree_with_blocks_for_all(events, monkeypatch, job, block_rows):
    monkeypatch.setattr(scan, "TARGET_BLOCK_ROWS", block_rows)
    assert sorted(map(str, job(events).collect())) == sorted(map(str, job(events, width=7).collect()))


@pytest.mark.parametrize("job", [_totals, _sessions])
def test_usual_keys_are_shuffled_once_over_tasks_that_grow_with_the_rows(events, monkeypatch, job):
    monkeypatch.setattr(scan, "TASK_ROWS", 10, raising=False)
    assert _shuffles(job(events)) == 1
    assert job(events).rdd.getNumPartitions() >= 20
