"""Window, session and every-nth jobs over streams, and tables that batches are merged into."""

import os
import time

import pytest
from pyspark.sql import functions as F

from rillet import api
from rillet.plans import payroll, salary, ticks
from rillet.plans.outputs import merge_latest, text_line
from rillet.sinks.text import stream_lines_to
from rillet.sinks.versions import apply_batch, read_latest, stream_merges_to
from rillet.sources.tables import read_table, stream_table
from rillet.streaming.feeds import band_every_nth_avg_stream
from rillet.streaming.jobs import band_wallclock_sessions, watermarked_session_sums, watermarked_sliding_sums
from tests.streams import land_in_order
from tests.tables import at, write_table

# (tick_id, epoch_ms, value, kind), one micro-batch each; the last tick only moves the clock on.
TICKS = [[(1, 1000, 1, "data")], [(2, 2000, 2, "data"), (3, 5000, 4, "data")], [(2, 2000, 2, "data"), (4, 4500, 8, "data")],
         [(5, 60_000, 16, "data")]]


def _land(folder, table, batches):
    os.makedirs(folder)
    for i, rows in enumerate(batches):
        write_table(folder, table, rows, file_name=f"part-{i}.parquet")
        os.utime(f"{folder}/part-{i}.parquet", (1_700_000_000 + i, 1_700_000_000 + i))


def _emitted(spark, df, folder):
    (df.writeStream.format("parquet").option("path", f"{folder}/out").option("checkpointLocation", f"{folder}/ck")
     .trigger(availableNow=True).start().awaitTermination(300))
    rows = spark.read.parquet(f"{folder}/out")
    return {(r[0], r[1]): (r.sum_value, r.row_count) for r in rows.select(
        F.unix_millis("window_start"), F.unix_millis("window_end"), "sum_value", "row_count").collect()}


def test_sliding_windows_close_once_with_late_ticks_of_open_windows(spark, scratch_dir):
    _land(f"{scratch_dir}/src", "ticks", TICKS)
    stream = stream_table(spark, f"{scratch_dir}/src", "ticks", max_files_per_trigger=1)
    assert _emitted(spark, watermarked_sliding_sums(stream), scratch_dir) == {
        (-2000, 2000): (1, 1), (0, 4000): (3, 2), (2000, 6000): (14, 3), (4000, 8000): (12, 2)}


def test_session_joins_at_exactly_the_gap_and_takes_late_ticks(spark, scratch_dir):
    _land(f"{scratch_dir}/src", "ticks", TICKS)
    stream = stream_table(spark, f"{scratch_dir}/src", "ticks", max_files_per_trigger=1)
    assert _emitted(spark, watermarked_session_sums(stream), scratch_dir) == {(1000, 3000): (3, 2), (4500, 6000): (12, 2)}


def test_catalogue_session_of_a_stream_without_keys(spark, scratch_dir):
    _land(f"{scratch_dir}/src", "ticks", TICKS)
    timed = api.with_event_time(stream_table(spark, f"{scratch_dir}/src", "ticks", max_files_per_trigger=1), "epoch_ms")
    sessions = api.session_event(timed, "event_time", "10 seconds",
                                 [("sum_value", "sum", "value"), ("row_count", "count", "value")])
    assert _emitted(spark, sessions, scratch_dir) == {(1000, 15000): (17, 5)}


def test_sliding_stream_writes_a_line_per_closed_window_of_the_table(spark, sf_small, scratch_dir):
    land_in_order(read_table(spark, sf_small, "ticks"), "tick_id", f"{scratch_dir}/src", [])
    windows = watermarked_sliding_sums(stream_table(spark, f"{scratch_dir}/src", "ticks"))
    stream_lines_to(windows, text_line("tick_sliding_sum_4s_2s"), f"{scratch_dir}/out",
                    f"{scratch_dir}/ck").awaitTermination(300)
    lines = spark.read.text(f"{scratch_dir}/out")
    assert lines.count() == lines.distinct().count() > ticks.tick_sliding_sum_4s_2s(spark, sf_small).count() * 0.9


def test_every_nth_average_stream_equals_the_batch_job(spark, sf_small, scratch_dir):
    land_in_order(read_table(spark, sf_small, "salary_feed"), "seq", f"{scratch_dir}/src", [3, 900])
    stream = stream_table(spark, f"{scratch_dir}/src", "salary_feed", max_files_per_trigger=1)
    (band_every_nth_avg_stream(stream).writeStream.format("parquet").option("path", f"{scratch_dir}/out")
     .option("checkpointLocation", f"{scratch_dir}/ck").trigger(availableNow=True).start().awaitTermination(300))
    want = salary.band_every_5th_cumulative_avg(spark, sf_small)
    got = spark.read.parquet(f"{scratch_dir}/out").select(*want.columns)
    assert got.count() == want.count() > 0 and got.exceptAll(want).count() == 0


def test_wallclock_session_closes_without_further_records(spark, scratch_dir):
    _land(f"{scratch_dir}/src", "salary_feed", [[(1, "a", "F", 20, 10, at(0)), (2, "b", "F", 21, 30, at(1))]])
    query = (band_wallclock_sessions(stream_table(spark, f"{scratch_dir}/src", "salary_feed"), 500).writeStream
             .format("memory").queryName("wallclock_sessions").option("checkpointLocation", f"{scratch_dir}/ck")
             .trigger(processingTime="300 milliseconds").start())
    try:
        deadline = time.time() + 90
        while not (rows := spark.table("wallclock_sessions").collect()) and time.time() < deadline:
            time.sleep(0.5)
    finally:
        query.stop()
    assert [(r.band, r.avg_salary, r.row_count) for r in rows] == [("adult", 20.0, 2)]


@pytest.mark.parametrize("cuts", [[], [500], [1, 700, 1200]])
def test_salary_history_is_the_same_in_any_split(spark, sf_small, scratch_dir, cuts):
    land_in_order(read_table(spark, sf_small, "salary_feed"), "seq", f"{scratch_dir}/src", cuts)
    stream = stream_table(spark, f"{scratch_dir}/src", "salary_feed", max_files_per_trigger=1)
    stream_merges_to(stream, f"{scratch_dir}/table", f"{scratch_dir}/ck",
                     payroll.merge_salary_history, "emp_id").awaitTermination(600)
    want = payroll.emp_salary_history(spark, sf_small)
    got = read_latest(spark, f"{scratch_dir}/table", "emp_id").select(*want.columns)
    assert got.count() == want.count() and got.exceptAll(want).count() == 0


def test_applying_a_batch_again_changes_nothing(spark, scratch_dir):
    def merge(table, batch):
        return merge_latest(table, batch, "k", "o", ["v"], "n")

    batches = [[(1, 1, 5), (2, 2, 6)], [(1, 3, 7)]]
    for i in (0, 1, 0, 1):
        apply_batch(f"{scratch_dir}/t", i, spark.createDataFrame(batches[i], "k long, o long, v long"), merge, "k")
    assert sorted(tuple(r) for r in read_latest(spark, f"{scratch_dir}/t", "k").select("k", "o", "v", "n").collect()) == [
        (1, 3, 7, 2), (2, 2, 6, 1)]
    assert [r.k for r in spark.read.parquet(f"{scratch_dir}/t/batch_id=1").collect()] == [1]


def test_half_written_version_is_written_anew(spark, scratch_dir):
    def merge(table, batch):
        return merge_latest(table, batch, "k", "o", ["v"], "n")

    first = spark.createDataFrame([(k, k, 0) for k in range(10)], "k long, o long, v long")
    second = spark.createDataFrame([(k, 100 + k, 1) for k in range(5, 12)], "k long, o long, v long")
    apply_batch(f"{scratch_dir}/t", 0, first, merge, "k")
    # What a run leaves that is lost while it writes: some rows and no mark of success.
    merge(None, second.limit(2)).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        f"{scratch_dir}/t/batch_id=1")
    assert read_latest(spark, f"{scratch_dir}/t", "k").filter("v = 1").count() == 0
    apply_batch(f"{scratch_dir}/t", 1, second, merge, "k")
    got = {r.k: (r.v, r.n) for r in read_latest(spark, f"{scratch_dir}/t", "k").collect()}
    assert got == {**{k: (0, 1) for k in range(5)}, **{k: (1, 2) for k in range(5, 10)}, 10: (1, 1), 11: (1, 1)}


def test_history_versions_of_made_up_records(spark, scratch_dir):
    write_table(scratch_dir, "salary_feed", [
        (1, "a", "F", 30, 10, at(0)), (2, "a", "F", 30, 10, at(5)), (2, "a", "F", 30, 10, at(5)),
        (3, "a", None, 30, 10, at(4)), (4, "a", None, 30, 10, at(6)), (5, "a", "F", 30, 10, at(7)), (6, "b", "M", 1, 1, at(8))])
    got = sorted((r.emp_id, r.version_no, r.from_seq, r.gender, r.record_count, r.valid_to is None)
                 for r in payroll.emp_salary_history(spark, scratch_dir).collect())
    assert got == [("a", 1, 1, "F", 2, False), ("a", 2, 3, None, 2, False), ("a", 3, 5, "F", 1, True),
                   ("b", 1, 6, "M", 1, True)]
