"""Jobs over the logs of earlier runs, on hand-worked rows."""

from rillet.plans import relay, tick_batches
from tests.tables import at, write_table

# (tick_id, epoch_ms, value, kind); batches end at ticks 2, 3, 3 (an empty one up to 4) and 6, and tick 9 follows.
TICKS = [(1, 1000, 1, "data"), (2, 6000, 2, "data"), (2, 6000, 2, "data"), (3, 2000, 4, "data"), (5, 3000, 8, "data"),
         (6, 11_000, None, "heartbeat"), (9, 7000, 16, "data")]


def _recorded(folder):
    write_table(folder, "ticks", TICKS)
    write_table(folder, "tick_batches", [(3,), (2,), (4,), (6,)])


def test_windows_of_recorded_batches(spark, scratch_dir):
    _recorded(scratch_dir)
    got = sorted((int(r.window_start.timestamp()) % 60, r.row_count, r.sum_value, r.late_count, r.closed_in_batch)
                 for r in tick_batches.tick_sum_5s_recorded_batches(spark, scratch_dir).collect())
    # Batch 1 reads 6000, so batch 2 closes the first window after taking tick 3; tick 5 comes in batch 4.
    # Batch 4 reads 11000, so batch 5 closes the second window after taking tick 9.
    assert got == [(0, 2, 5, 1, 2), (5, 2, 18, 0, 5)]


def test_every_tick_is_in_one_output(spark, scratch_dir):
    _recorded(scratch_dir)
    tick_batches.write_recorded_windows(spark, scratch_dir, f"{scratch_dir}/windows", f"{scratch_dir}/late")
    late = spark.read.parquet(f"{scratch_dir}/late").collect()
    assert [(r.tick_id, r.value, r.batch_no, r.closed_in_batch) for r in late] == [(5, 8, 4, 2)]
    assert sum(r.row_count for r in spark.read.parquet(f"{scratch_dir}/windows").collect()) == 4


def test_no_ticks_or_no_batches(spark, scratch_dir):
    write_table(scratch_dir, "ticks", TICKS[:2])
    write_table(scratch_dir, "tick_batches", [])
    got = tick_batches.tick_sum_5s_recorded_batches(spark, scratch_dir).collect()
    assert sorted((r.row_count, r.sum_value, r.closed_in_batch) for r in got) == [(1, 1, None), (1, 2, None)]
    write_table(scratch_dir, "ticks", [])
    assert tick_batches.tick_sum_5s_recorded_batches(spark, scratch_dir).collect() == []


def test_messages_as_consumers_see_them(spark, scratch_dir):
    # Lines made up for the test; message 2 is too short to be relayed, 4 was never read.
    write_table(scratch_dir, "messages", [(1, at(0), "Rivers"), (2, at(1), "short"), (3, at(2), "straße"), (3, at(2), "straße"),
                                          (4, at(3), "unread"), (5, at(4), None)])
    write_table(scratch_dir, "relay_reads", [(1, 1, 0), (2, 2, 0), (3, 3, 0), (4, 1, 0), (5, 3, 1), (6, 5, 1)])
    got = sorted((r.partition_no, r.partition_offset, r.msg_id, r.value, r.delivery_no, r.is_out_of_order)
                 for r in relay.message_relay_topic_delivery(spark, scratch_dir).collect())
    assert got == [(0, 0, 1, "RIVERS", 1, False), (0, 1, 3, "STRASSE", 1, False), (0, 2, 1, "RIVERS", 2, True),
                   (1, 0, 3, "STRASSE", 2, False)]
