"""Property checks with generated inputs: layout never changes answers; results add up."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rillet.operators.joins import equi_join, join_one_to_many
from rillet.operators.sessions import idle_reset_sum
from rillet.operators.scan import Agg, running

ROWS = st.lists(st.tuples(st.sampled_from([1, 1, 1, 2, None]), st.one_of(st.none(), st.integers(-50, 50))),
                min_size=1, max_size=60)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(rows=ROWS, width=st.integers(1, 9), exclusive=st.booleans())
def test_any_block_layout_gives_the_plain_window(spark, rows, width, exclusive):
    df = spark.createDataFrame([(i * 2, k, v) for i, (k, v) in enumerate(rows)], "o long, k long, v long")
    aggs = [Agg("s", "sum", F.col("v")), Agg("m", "max", F.struct("v", "o")), Agg("c", "sum", F.lit(1))]
    blocked = running(df, ["k"], ["o"], aggs, exclusive=exclusive, width=width, fanout=2, levels=2)
    plain = running(df, ["k"], ["o"], aggs, exclusive=exclusive, levels=0)
    assert blocked.exceptAll(plain).count() == 0 and plain.exceptAll(blocked).count() == 0


@SETTINGS
@given(rows=ROWS)
def test_last_running_row_equals_group_aggregate(spark, rows):
    df = spark.createDataFrame([(i, k, v) for i, (k, v) in enumerate(rows)], "o long, k long, v long")
    scanned = running(df, ["k"], ["o"], [Agg("s", "sum", F.col("v")), Agg("n", "sum", F.lit(1).cast("bigint"))],
                      width=3)
    last = {r.k: (r.s, r.n) for r in scanned.groupBy("k").agg(F.max(F.struct("o", "s", "n")).alias("x"))
            .select("k", "x.s", "x.n").collect()}
    total = {r.k: (r.s, r.n) for r in df.groupBy("k").agg(F.sum("v").alias("s"), F.count("*").alias("n")).collect()}
    assert last == total


@SETTINGS
@given(left=st.lists(st.integers(0, 6), max_size=15), right=st.lists(st.integers(0, 6), max_size=15))
def test_full_join_is_left_plus_right_minus_inner(spark, left, right):
    lt = spark.createDataFrame([(k, f"l{i}") for i, k in enumerate(left)], "id long, a string")
    rt = spark.createDataFrame([(k, f"r{i}") for i, k in enumerate(right)], "id long, b string")
    counts = {how: equi_join(lt, rt, ["id"], how).count() for how in ("inner", "left", "right", "full")}
    assert counts["full"] == counts["left"] + counts["right"] - counts["inner"]


@SETTINGS
@given(one=st.lists(st.one_of(st.none(), st.integers(0, 5)), max_size=12),
       many=st.lists(st.one_of(st.none(), st.sampled_from([0, 0, 0, 1, 2, 6])), max_size=30),
       how=st.sampled_from(["inner", "left", "right", "full"]))
def test_one_to_many_join_is_the_plain_join(spark, one, many, how):
    a = spark.createDataFrame([(k, f"a{i}") for i, k in enumerate(one)], "id long, x string")
    b = spark.createDataFrame([(k, f"b{i}") for i, k in enumerate(many)], "id long, y string")
    got = join_one_to_many(a, b, ["id"], how)
    want = equi_join(a, b, ["id"], how)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from([1, 1, 2]), st.integers(0, 30), st.one_of(st.none(), st.integers(-9, 9))),
                     min_size=1, max_size=40), idle=st.integers(1, 8))
def test_idle_reset_sum_matches_a_loop(spark, rows, idle):
    df = spark.createDataFrame([(i, k, t, v) for i, (k, t, v) in enumerate(rows)], "o long, k long, t long, v long")
    got = {r.o: (r.segment_no, r.running_sum)
           for r in idle_reset_sum(df, ["k"], "o", F.col("t"), "v", idle, width=4).collect()}
    want, state = {}, {}
    for i, (k, t, v) in enumerate(rows):
        prev = state.get(k)
        if prev is None or t > prev[0] + idle:
            seg, total = (prev[1] + 1 if prev else 1), 0
        else:
            seg, total = prev[1], prev[2]
        total += v or 0
        state[k] = (t, seg, total)
        want[i] = (seg, total)
    assert got == want
