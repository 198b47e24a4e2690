"""The blocked scan equals a plain window scan, whatever the block sizes."""

import random

import pytest
from pyspark.sql import functions as F

from rillet.operators.scan import Agg, row_number, running


def _rows(n, seed):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = 1 if rnd.random() < 0.6 else rnd.choice([2, 3, None])  # one hot key and a null key
        value = rnd.choice([None, rnd.randint(-5, 20), 10 ** 9])
        rows.append((i * 3 + rnd.randint(0, 2), key, value, rnd.choice(["a", "b", "c"])))
    return rows


def _aggs():
    return [Agg("s", "sum", F.col("v")), Agg("mn", "min", F.col("v")), Agg("mx", "max", F.col("v")),
            Agg("mb", "min", F.when(F.col("v").isNotNull(), F.struct("v", "o"))),
            Agg("xb", "max", F.when(F.col("v").isNotNull(), F.struct(F.col("v"), (-F.col("o")).alias("no")))),
            Agg("c", "sum", F.lit(1))]


@pytest.mark.parametrize("exclusive", [False, True])
@pytest.mark.parametrize("head", [[], ["h"]])
@pytest.mark.parametrize("width,fanout,levels", [(5, 2, 1), (7, 3, 2), (1, 2, 3), (1 << 20, 1024, 2)])
def test_blocked_equals_plain(spark, exclusive, head, width, fanout, levels):
    df = spark.createDataFrame(_rows(1200, width), "o long, k long, v long, h string")
    order = head + ["o"]
    blocked = running(df, ["k"], order, _aggs(), exclusive=exclusive, width=width, fanout=fanout, levels=levels)
    plain = running(df, ["k"], order, _aggs(), exclusive=exclusive, levels=0)
    assert blocked.count() == df.count()
    assert blocked.exceptAll(plain).count() == 0
    assert plain.exceptAll(blocked).count() == 0


def test_unkeyed_scan_and_row_number(spark):
    df = spark.createDataFrame([(i, (i * 7) % 11) for i in range(1, 200)], "o long, v long")
    out = row_number(running(df, [], ["o"], [Agg("m", "max", F.col("v"))], exclusive=True, width=4, fanout=2),
                     [], ["o"], "n", width=8, fanout=2)
    got = {r.o: (r.m, r.n) for r in out.collect()}
    best = None
    for i in range(1, 200):
        assert got[i] == (best, i)
        best = (i * 7) % 11 if best is None else max(best, (i * 7) % 11)


def test_blocked_plan_has_no_python_and_no_join(spark):
    df = spark.createDataFrame(_rows(50, 1), "o long, k long, v long, h string")
    plan = running(df, ["k"], ["o"], _aggs())._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Join" not in plan
