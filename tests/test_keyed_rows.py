"""Keyed jobs on hand-made rows: count batches, idle resets and value-dependent sessions."""

from rillet.plans import keyed
from tests.tables import at, write_table


def _feed(folder, rows):
    write_table(folder, "keyed_values", rows)


def test_count_batches_emit_only_complete_batches(spark, scratch_dir):
    rows = [(i, 1, i, at(i)) for i in range(1, 8)] + [(100 + i, 2, None if i == 2 else i, at(i)) for i in range(1, 4)]
    _feed(scratch_dir, rows)
    import rillet.operators.batches as b
    from pyspark.sql import functions as F
    df = spark.read.parquet(f"{scratch_dir}/keyed_values.parquet")
    sums = b.count_batches(df, ["key_id"], ["reading_id"], 3, [F.sum("value").alias("s")])
    assert sorted((r.key_id, r.batch_no, r.s) for r in sums.collect()) == [(1, 1, 6), (1, 2, 15), (2, 1, 4)]
    tail = keyed.key_batch10_open_tail(spark, scratch_dir).collect()
    assert sorted((r.key_id, r.pending_count, r.pending_sum, r.first_pending_reading_id) for r in tail) == [
        (1, 7, 28, 1), (2, 3, 4, 101)]
    assert keyed.key_batch10_sum(spark, scratch_dir).count() == 0


def test_batch_lists_keep_nulls_in_place(spark, scratch_dir):
    rows = [(i, 7, None if i % 5 == 0 else i, at(i)) for i in range(1, 45)]
    _feed(scratch_dir, rows)
    got = sorted((r.batch_no, list(r.readings), r.sum_value)
                 for r in keyed.key_batch20_value_list(spark, scratch_dir).collect())
    first = [None if i % 5 == 0 else i for i in range(1, 21)]
    assert got[0] == (1, first, sum(v for v in first if v))
    assert len(got) == 2


def test_idle_reset_uses_arrival_order(spark, scratch_dir):
    rows = [(1, 1, 5, at(0)), (2, 1, 1, at(600)), (3, 1, 2, at(1201)), (4, 1, None, at(100)), (5, 1, 3, at(701)),
            (6, 2, None, at(0))]
    _feed(scratch_dir, rows)
    got = {r.reading_id: (r.segment_no, r.running_sum) for r in keyed.key_running_sum_idle_reset(spark, scratch_dir).collect()}
    assert got == {1: (1, 5), 2: (1, 6), 3: (2, 2), 4: (2, 2), 5: (3, 3), 6: (1, 0)}


def test_dynamic_gap_sessions(spark, scratch_dir):
    rows = [(1, 1, 5, at(0)), (2, 1, 1, at(10)), (3, 1, 1, at(12)), (4, 1, 1, at(14.5)), (5, 1, None, at(14.5))]
    _feed(scratch_dir, rows)
    got = sorted((r.row_count, r.sum_value) for r in keyed.key_session_dynamic_gap(spark, scratch_dir).collect())
    # 0 reaches 10, 10 reaches 12, 12 reaches 14; 14.5 starts anew and the null reading joins it.
    assert got == [(2, 1), (3, 7)]


def test_top_keys_break_ties_by_smaller_key(spark, scratch_dir):
    rows = [(i, k, 1, at(i)) for i, k in enumerate([5, 5, 3, 3, 9, 1, 1, 1], start=1)]
    _feed(scratch_dir, rows)
    got = [(r.rank_no, r.key_id, r.readings, r.share) for r in keyed.key_top10_by_readings(spark, scratch_dir).collect()]
    assert sorted(got) == [(1, 1, 3, 3 / 8), (2, 3, 2, 2 / 8), (3, 5, 2, 2 / 8), (4, 9, 1, 1 / 8)]
