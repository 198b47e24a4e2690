"""Values at the ends of their types, empty feeds, and late originals of a stream."""

import os

from rillet import api
from rillet.plans import landing, ticks
from rillet.sinks.text import print_rows
from rillet.streaming.feeds import band_running_avg_stream
from rillet.sources.tables import stream_table
from tests.tables import EPOCH, at, empty_tables, write_table

BIG = 2_000_000_000


def test_large_tick_values(spark, scratch_dir):
    base = int(EPOCH.timestamp() * 1000)
    write_table(scratch_dir, "ticks", [(1, base, BIG, "data"), (2, base + 1, BIG, "data"), (3, base + 2, -BIG, "data")])
    assert [r.median_value for r in ticks.tick_window_median(spark, scratch_dir).collect()] == [float(BIG)]
    near, = ticks.tick_window_near_last_sum(spark, scratch_dir).collect()
    assert (near.kept_count, near.sum_value) == (1, -BIG)
    rows = spark.createDataFrame([(at(0), 1, BIG), (at(1), 2, -BIG)], "t TIMESTAMP, n INT, v INT")
    kept, = api.window_keep_near(rows, "t", "5 seconds", "v", 10, "n").collect()
    assert kept.kept_count == 1


def test_quality_report_of_an_empty_feed(spark, scratch_dir):
    empty_tables(scratch_dir, ["ticks"])
    row, = ticks.tick_feed_quality_report(spark, scratch_dir).collect()
    assert all(v == 0 for v in row if isinstance(v, int)) and sum(v == 0 for v in row) >= 4


def test_event_time_that_does_not_fit(spark, scratch_dir):
    write_table(scratch_dir, "landing_lines", [(1, "landing/ticks/a.csv", 1, "9223372036854775807,5"),
                                               (2, "landing/ticks/a.csv", 2, "1000,5")])
    rows = landing.landing_ticks_parse(spark, scratch_dir).orderBy("line_no").collect()
    assert [(r.good, r.event_time is None) for r in rows] == [(True, True), (True, False)]


def test_stream_keeps_an_hour_old_original(spark, scratch_dir):
    feed, out = os.path.join(scratch_dir, "feed"), os.path.join(scratch_dir, "out")
    os.mkdir(feed)
    for n, seconds in enumerate([7200, 7201, 3600, 7202], start=1):
        write_table(feed, "salary_feed", [(n, str(n), "Male", 30, 1000 * n, at(seconds))] * 2, f"{n}.parquet")
    stream = band_running_avg_stream(stream_table(spark, feed, "salary_feed", 1))
    query = (stream.writeStream.format("parquet").option("checkpointLocation", out + "-state").trigger(availableNow=True)
             .outputMode("append").start(out))
    query.awaitTermination()
    assert sorted((r.seq, r.running_avg) for r in spark.read.parquet(out).collect()) == [
        (1, 1000.0), (2, 1500.0), (3, 2000.0), (4, 2500.0)]


def test_every_row_is_printed(capsys):
    class OneTask:
        def foreachPartition(self, function):
            function(iter([(n, "x") for n in range(30)]))

    print_rows(OneTask())
    assert capsys.readouterr().out.splitlines() == [f"{n}\tx" for n in range(30)]
