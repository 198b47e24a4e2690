"""Bucketed gap sessions equal a sort-and-walk sessionizer on random rows."""

import random

import pytest
from pyspark.sql import functions as F

from rillet.operators.sessions import Partial, gap_sessions, gaps_between


def _walk(rows, gap_of):
    """Brute force: per key, sort by (time, id) and extend the session while time <= reach."""
    sessions = {}
    by_key = {}
    for key, t, v, i in rows:
        by_key.setdefault(key, []).append((t, i, v))
    for key, items in by_key.items():
        items.sort()
        current = None
        for t, _, v in items:
            if current is None or t > current["reach"]:
                current = {"start": t, "reach": t + gap_of(v), "n": 0, "sum": None}
                sessions.setdefault(key, []).append(current)
            current["reach"] = max(current["reach"], t + gap_of(v))
            current["n"] += 1
            if v is not None:
                current["sum"] = v if current["sum"] is None else current["sum"] + v
    return {(k, s["start"], s["reach"], s["n"], s["sum"]) for k, ss in sessions.items() for s in ss}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_dynamic_gap_sessions_match_walk(spark, seed):
    rnd = random.Random(seed)
    rows = []
    for i in range(600):
        key = rnd.choice([1, 1, 1, 2, 3, None])  # a hot key and a null key
        t = rnd.choice([rnd.randint(0, 2000), rnd.randint(0, 40) * 25])  # clustered times with exact ties
        rows.append((key, t, rnd.choice([None, rnd.randint(0, 9)]), i))
    def gap_of(v):
        return 30 if v is not None and v >= 5 else 10

    df = spark.createDataFrame(rows, "k long, t long, v long, i long")
    reach = F.col("t") + F.when(F.col("v") >= 5, 30).otherwise(10)
    got = gap_sessions(df, ["k"], F.col("t"), reach, 10,
                       [Partial("n", "sum", F.lit(1).cast("bigint")), Partial("s", "sum", F.col("v"))],
                       width=7)
    got = {(r.k, r.session_start, r.session_reach, r.n, r.s) for r in got.collect()}
    assert got == _walk(rows, gap_of)


def test_gaps_match_sorted_distinct_times(spark):
    rnd = random.Random(9)
    times = [rnd.choice([rnd.randint(0, 10_000), 5000]) for _ in range(400)]
    df = spark.createDataFrame([(t,) for t in times], "t long")
    got = {(r.gap_start, r.gap_end) for r in gaps_between(df, [], F.col("t"), 60, width=5).collect()}
    distinct = sorted(set(times))
    assert got == {(a, b) for a, b in zip(distinct, distinct[1:]) if b - a > 60}
