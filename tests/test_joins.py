"""The skew-safe one-to-many join equals Spark's plain join for every join type."""

import pytest

from rillet.operators.joins import join_one_to_many


@pytest.mark.parametrize("how", ["inner", "left", "right", "full"])
def test_one_to_many_join_equals_plain_join(spark, how):
    # Key 1 is hot on the many side, key 2 repeats on the one side, nulls never match.
    one = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b2"), (3, "c"), (None, "n")], "k int, zone string")
    many = spark.createDataFrame([(1, f"x{i}") for i in range(50)] + [(2, "y"), (4, "z"), (None, "m"), (4, None)],
                                 "k int, code string")
    got = join_one_to_many(one, many, ["k"], how)
    want = one.join(many, ["k"], {"left": "left_outer", "right": "right_outer", "full": "full_outer"}.get(how, how))
    assert got.columns == want.columns == ["k", "zone", "code"]
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_broadcast_check_bounds_rows_and_bytes(spark):
    from rillet.operators.joins import fits

    ids = spark.createDataFrame([(f"id-{i:04d}",) for i in range(100)], "emp_id string")
    assert fits(ids, 100, 700)
    assert not fits(ids, 99, 10_000)
    assert not fits(ids, 100, 699)
    assert fits(ids.limit(0), 0, 0)
