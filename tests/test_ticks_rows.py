"""Tick jobs on hand-made rows: window bounds, lateness, sessions, gaps and folds."""

import datetime as dt

from rillet.plans import ticks
from tests.tables import write_table


def _ms(ts):
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    return int(ts.timestamp() * 1000)


def _feed(folder, rows):
    write_table(folder, "ticks", [(i, t, v, k) for i, (t, v, k) in enumerate(rows, start=1)])


def test_tumbling_bounds_are_half_open(spark, scratch_dir):
    _feed(scratch_dir, [(5000, 1, "data"), (9999, 2, "data"), (10000, 4, "data")])
    got = {(_ms(r.window_start), _ms(r.window_end)): (r.sum_value, r.row_count)
           for r in ticks.tick_tumbling_sum_5s(spark, scratch_dir).collect()}
    assert got == {(5000, 10000): (3, 2), (10000, 15000): (4, 1)}


def test_sliding_rows_fall_in_two_windows(spark, scratch_dir):
    _feed(scratch_dir, [(4000, 1, "data"), (6000, 2, "data")])
    got = {_ms(r.window_start): r.sum_value for r in ticks.tick_sliding_sum_4s_2s(spark, scratch_dir).collect()}
    assert got == {2000: 1, 4000: 3, 6000: 2}


def test_late_rows_skip_closed_windows_only(spark, scratch_dir):
    # After 6000 has been seen, the window [0, 5000) is closed: 2000 and 3000 are late.
    _feed(scratch_dir, [(1000, 1, "data"), (6000, 1, "data"), (2000, 1, "data"), (3000, 1, "data"),
                        (20000, 1, "heartbeat"), (7000, 5, "data"), (26000, None, "data")])
    sums = {_ms(r.window_start): r.row_count for r in ticks.tick_tumbling_sum_5s(spark, scratch_dir).collect()}
    assert sums == {0: 1, 5000: 1}
    late = {r.tick_id: r.max_seen_ms for r in ticks.tick_tumbling_late_rows(spark, scratch_dir).collect()}
    assert late == {3: 6000, 4: 6000, 6: 20000}
    everything = {_ms(r.window_start): r.row_count
                  for r in ticks.tick_tumbling_sum_5s_all_rows(spark, scratch_dir).collect()}
    assert everything == {0: 3, 5000: 2}


def test_late_flags_and_heartbeat_watermark(spark, scratch_dir):
    _feed(scratch_dir, [(10000, 1, "data"), (7000, 1, "data"), (8500, 1, "data"), (9000, None, "heartbeat"),
                        (8999, 2, "data"), (9000, 3, "data")])
    flags = {r.tick_id: (r.watermark_ms, r.is_late) for r in ticks.tick_late_flags(spark, scratch_dir).collect()}
    assert flags == {1: (None, False), 2: (8000, True), 3: (8000, False), 4: (8000, False), 5: (8000, False),
                     6: (8000, False)}
    hb = {r.tick_id: (r.watermark_ms, r.is_late) for r in ticks.tick_late_by_heartbeat(spark, scratch_dir).collect()}
    assert hb == {1: (None, False), 2: (None, False), 3: (None, False), 5: (9000, True), 6: (9000, False)}


def test_sessions_join_at_exactly_the_gap(spark, scratch_dir):
    _feed(scratch_dir, [(0, 1, "data"), (1000, 1, "data"), (2001, 1, "data"), (1500, None, "heartbeat")])
    got = sorted((_ms(r.window_start), _ms(r.window_end), r.row_count, r.duration_ms)
                 for r in ticks.tick_session_profile(spark, scratch_dir).collect())
    assert got == [(0, 2000, 2, 1000), (2001, 3001, 1, 0)]


def test_session_sum_ignores_late_rows(spark, scratch_dir):
    # 4000 + 1000 is not beyond the 5000 already seen, so it is late; 4001 is not.
    _feed(scratch_dir, [(0, 1, "data"), (5000, 2, "data"), (4000, 4, "data"), (4001, 8, "data")])
    got = sorted((_ms(r.window_start), r.sum_value) for r in ticks.tick_session_sum_1s(spark, scratch_dir).collect())
    assert got == [(0, 1), (4001, 10)]


def test_feed_gaps_and_quality_report(spark, scratch_dir):
    rows = [(0, 1, "data"), (60000, 2, "data"), (120001, None, "heartbeat"), (120001, 3, "data"), (50, 120, "data")]
    write_table(scratch_dir, "ticks", [(i, t, v, k) for i, (t, v, k) in enumerate(rows, start=1)] + [(2, 60000, 2, "data")])
    gaps = [(_ms(r.gap_start), _ms(r.gap_end), r.gap_ms) for r in ticks.tick_feed_gaps(spark, scratch_dir).collect()]
    assert gaps == [(60000, 120001, 60001)]
    report = ticks.tick_feed_quality_report(spark, scratch_dir).collect()[0].asDict()
    assert report == {"total_rows": 6, "distinct_ticks": 5, "redelivered_copies": 1, "heartbeat_rows": 1,
                      "null_values": 0, "out_of_range": 1, "out_of_order": 1}
    assert ticks.tick_redelivery_dedupe(spark, scratch_dir).count() == 5


def test_window_folds(spark, scratch_dir):
    # 1 lies exactly ten away from the last value 11, so the near-last fold evicts it.
    values = [5, 50, 7, 9, 30, 2, 1, 11]
    _feed(scratch_dir, [(100 * i, v, "data") for i, v in enumerate(values)])
    purge = sorted((r.fire_no, r.sum_value, r.last_tick_id)
                   for r in ticks.tick_window_count_3_purge(spark, scratch_dir).collect())
    assert purge == [(1, 62, 3), (2, 41, 6)]
    last5 = ticks.tick_window_last_5_sum(spark, scratch_dir).collect()[0]
    assert (last5.kept_count, last5.sum_value) == (5, 9 + 30 + 2 + 1 + 11)
    near = ticks.tick_window_near_last_sum(spark, scratch_dir).collect()[0]
    assert (near.last_value, near.kept_count, near.sum_value) == (11, 5, 5 + 7 + 9 + 2 + 11)
    recent = ticks.tick_window_recent_sum(spark, scratch_dir).collect()[0]
    assert (recent.kept_count, recent.sum_value) == (len(values), sum(values))
    median = ticks.tick_window_median(spark, scratch_dir).collect()[0]
    assert (median.row_count, median.median_value) == (len(values), 8.0)
    assert ticks.tick_window_value_list(spark, scratch_dir).collect()[0].tick_values == values
    listed = [r.value for r in ticks.tick_window_value_rows(spark, scratch_dir).orderBy("position").collect()]
    assert listed == values
