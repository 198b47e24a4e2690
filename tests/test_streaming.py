"""Streaming forms equal their batch jobs, survive restarts, and drop late rows as stated."""

import os

from pyspark.sql import functions as F

from rillet.plans import keyed, messages, salary, ticks
from rillet.sinks.upserts import compact_upserts, read_upserts, stream_upserts_to
from rillet.streaming.late import behind_watermark, read_late_split, start_late_split, window_closed
from rillet.sources.tables import SCHEMAS, read_table, stream_table
from rillet.streaming.jobs import (all_rows_window_sums, exclude_as_of_stream, relay_batch,
                                   run_count_batch_job, run_with_retries, watermarked_tumbling_sums)
from rillet.streaming.state import running_stats_stream
from tests.streams import land_in_order
from tests.tables import at, write_table


def _run_available(df, path, checkpoint, fmt="parquet"):
    q = (df.writeStream.format(fmt).option("path", path).option("checkpointLocation", checkpoint)
         .outputMode("append").trigger(availableNow=True).start())
    q.awaitTermination(600)
    return q


def test_running_stats_stream_equals_batch(spark, sf_small, scratch_dir):
    rows = salary._gender_rows(spark, sf_small)
    land_in_order(rows, "seq", f"{scratch_dir}/src", [1, 300, 301, 1500])
    stream = spark.readStream.schema(rows.schema).option("maxFilesPerTrigger", "1").parquet(f"{scratch_dir}/src")
    q = _run_available(running_stats_stream(stream, ["gender"], "seq", "salary", ["age"]),
                       f"{scratch_dir}/out", f"{scratch_dir}/ck")
    assert len(q.recentProgress) >= 5
    got = spark.read.parquet(f"{scratch_dir}/out").select(
        "seq", "gender", F.col("first_age").cast("int"), "running_sum", F.col("running_min").cast("int"),
        F.col("running_max").cast("int"), "min_by_seq", F.col("min_by_age").cast("int"),
        F.col("min_by_value").cast("int"), "max_by_seq", F.col("max_by_age").cast("int"),
        F.col("max_by_value").cast("int"))
    want = salary.gender_salary_running_stats(spark, sf_small)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_count_batch_job_survives_restart(spark, sf_small, scratch_dir):
    readings = keyed.readings(spark, sf_small)
    src, out, ck = f"{scratch_dir}/src", f"{scratch_dir}/out", f"{scratch_dir}/ck"
    land_in_order(readings, "reading_id", f"{scratch_dir}/all", [5, 1234, 1235, 3000])
    files = sorted(os.listdir(f"{scratch_dir}/all"))
    os.makedirs(src)
    for i, name in enumerate(files):
        os.link(f"{scratch_dir}/all/{name}", f"{src}/{name}")
        if i in (1, 3):  # stop after a batch that ends mid-way through key batches, then resume
            run_count_batch_job(spark, src, out, ck, interval=None, max_files_per_trigger=1, timeout_s=600)
    run_count_batch_job(spark, src, out, ck, interval=None, max_files_per_trigger=1, timeout_s=600)
    got = spark.read.parquet(out)
    want = keyed.key_batch10_sum_restartable(spark, sf_small)
    assert got.count() == want.count() == got.select("key_id", "batch_no").distinct().count()
    assert got.exceptAll(want).count() == 0


def test_zero_delay_watermark_drops_rows_a_batch_later(spark, scratch_dir):
    src = f"{scratch_dir}/ticks"
    os.makedirs(src)
    batches = [[1000, 6000], [2000], [3000], [20000]]
    tick = 0
    for i, times in enumerate(batches):
        rows = []
        for t in times:
            tick += 1
            rows.append((tick, t, 1, "data"))
        write_table(src, "ticks", rows, file_name=f"part-{i}.parquet")
        os.utime(f"{src}/part-{i}.parquet", (1_700_000_000 + i, 1_700_000_000 + i))
    stream = stream_table(spark, src, "ticks", max_files_per_trigger=1)
    _run_available(watermarked_tumbling_sums(stream), f"{scratch_dir}/out", f"{scratch_dir}/ck")
    got = {r.window_start.second if r.window_start.minute == 0 else None: r.row_count
           for r in spark.read.parquet(f"{scratch_dir}/out").collect()}
    assert got == {0: 2, 5: 1}


def test_as_of_exclusion_stream(spark, scratch_dir):
    feed_dir, list_dir = f"{scratch_dir}/feed", f"{scratch_dir}/listed"
    os.makedirs(feed_dir)
    os.makedirs(list_dir)
    # Made-up records: rows (seq, id) with arrival times; id "p" is listed at 3 s.
    write_table(feed_dir, "salary_feed", [(1, "p", "M", 30, 10, at(1)), (2, "q", "M", 30, 10, at(2)),
                                          (4, "p", "M", 30, 10, at(4)), (5, "r", "M", 30, 10, at(5)),
                                          (6, "p", "M", 30, 10, at(3))])
    write_table(list_dir, "salary_faults", [(1, "p", "M", 30, 10, at(3))])
    feed = spark.readStream.schema(SCHEMAS["salary_feed"]).parquet(feed_dir)
    listed = spark.readStream.schema(SCHEMAS["salary_faults"]).parquet(list_dir)
    _run_available(exclude_as_of_stream(feed, listed, "emp_id", "arrived_at", "listed_at"),
                   f"{scratch_dir}/out", f"{scratch_dir}/ck")
    assert sorted(r.seq for r in spark.read.parquet(f"{scratch_dir}/out").collect()) == [1, 2, 5]


def test_relay_transform_matches_batch_job(spark, sf_small):
    lines = messages.message_lines(spark, sf_small).select("msg_id", F.col("text").alias("value"))
    kept, upper = relay_batch(lines)
    want = messages.message_relay_upper(spark, sf_small)
    assert kept.count() == want.count() == upper.count()
    got = kept.select("msg_id", F.upper("value").alias("text_upper"))
    assert got.exceptAll(want).count() == 0


def test_wallclock_window_stream_in_update_mode(spark, sf_small, scratch_dir):
    from rillet.streaming.jobs import band_wallclock_windows
    feed = salary.salary_arrivals(spark, sf_small)
    land_in_order(feed, "seq", f"{scratch_dir}/src", [700])
    stream = spark.readStream.schema(SCHEMAS["salary_feed"]).option("maxFilesPerTrigger", "1").parquet(f"{scratch_dir}/src")
    query = (band_wallclock_windows(stream).writeStream.format("memory").queryName("wallclock")
             .outputMode("update").option("checkpointLocation", f"{scratch_dir}/ck").trigger(availableNow=True).start())
    query.awaitTermination(600)
    rows = spark.table("wallclock").collect()
    latest = {}
    for r in rows:
        latest[(r.band, r.window_start)] = max(latest.get((r.band, r.window_start), 0), r.row_count)
    total = sum(latest.values())
    assert total == salary.banded_salaries(spark, sf_small).count()


def test_all_rows_window_stream_upserts_late_windows(spark, sf_small, scratch_dir):
    feed = read_table(spark, sf_small, "ticks")
    land_in_order(feed, "tick_id", f"{scratch_dir}/src", [300, 301, 1200, 2000])
    out, ck = f"{scratch_dir}/out", f"{scratch_dir}/ck"
    stream = stream_table(spark, f"{scratch_dir}/src", "ticks", max_files_per_trigger=1)
    stream_upserts_to(all_rows_window_sums(stream), out, ck).awaitTermination(600)
    versions = spark.read.parquet(out)
    written = versions.count()
    # Late rows reach windows that an earlier micro-batch already wrote.
    assert written > versions.select("window_start").distinct().count()
    want = ticks.tick_tumbling_sum_5s_all_rows(spark, sf_small)
    got = read_upserts(spark, out, "window_start").select(*want.columns)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    # Starting again from the same checkpoint with no new files writes nothing more.
    stream_upserts_to(all_rows_window_sums(stream), out, ck).awaitTermination(600)
    assert spark.read.parquet(out).count() == written
    compact_upserts(spark, out, "window_start", f"{scratch_dir}/compact", want.columns)
    compacted = spark.read.parquet(f"{scratch_dir}/compact")
    assert compacted.columns == want.columns
    assert compacted.exceptAll(want).count() == 0 and want.exceptAll(compacted).count() == 0


def test_late_rows_go_to_a_side_table_as_the_batch_flags_them(spark, sf_small, scratch_dir):
    feed = read_table(spark, sf_small, "ticks")
    land_in_order(feed, "tick_id", f"{scratch_dir}/src", [250, 251, 900, 1700])

    def run(rule, name):
        stream = stream_table(spark, f"{scratch_dir}/src", "ticks", max_files_per_trigger=1)
        start_late_split(stream, f"{scratch_dir}/{name}", f"{scratch_dir}/{name}_carry", f"{scratch_dir}/{name}_ck",
                         order="tick_id", time_col="epoch_ms", rule=rule, key="tick_id").awaitTermination(600)
        return read_late_split(spark, f"{scratch_dir}/{name}")

    flagged = run(behind_watermark(ticks.LATE_DELAY_MS), "flags")
    assert flagged.select("batch_id").distinct().count() == 5
    want = ticks.tick_late_flags(spark, sf_small)
    got = flagged.select("tick_id", "epoch_ms", (F.col("max_seen") - 2000).alias("watermark_ms"), "is_late")
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0

    closed = run(window_closed(ticks.TUMBLE_MS), "closed")
    late_ids = {r.tick_id for r in closed.filter("is_late AND kind = 'data' AND value IS NOT NULL").collect()}
    assert late_ids == {r.tick_id for r in ticks.tick_tumbling_late_rows(spark, sf_small).collect()}
    assert late_ids


def test_watermark_windows_of_a_table_are_whole(spark, sf_small):
    """One micro-batch drops nothing, so every window closed by the last event time has its exact sum."""
    got = ticks.tick_tumbling_watermark_append(spark, sf_small)
    last = read_table(spark, sf_small, "ticks").select(F.max(F.timestamp_millis("epoch_ms"))).first()[0]
    want = (ticks.tick_tumbling_sum_5s_all_rows(spark, sf_small).select(*got.columns)
            .filter(F.col("window_end") <= F.lit(last)))
    assert got.count() == want.count() > 0
    assert got.exceptAll(want).count() == 0


def test_row_behind_the_watermark_counts_while_its_window_is_open(spark, scratch_dir):
    src = f"{scratch_dir}/ticks"
    os.makedirs(src)
    # Tick 2 comes twice and behind the largest time seen, but the first window is still open.
    for i, rows in enumerate([[(1, 4000, 1, "data")], [(2, 1000, 2, "data")], [(2, 1000, 2, "data"), (3, 3000, 4, "data")],
                              [(4, 20000, 8, "data")]]):
        write_table(src, "ticks", rows, file_name=f"part-{i}.parquet")
        os.utime(f"{src}/part-{i}.parquet", (1_700_000_000 + i, 1_700_000_000 + i))
    _run_available(watermarked_tumbling_sums(stream_table(spark, src, "ticks", max_files_per_trigger=1)),
                   f"{scratch_dir}/out", f"{scratch_dir}/ck")
    assert [(r.sum_value, r.row_count) for r in spark.read.parquet(f"{scratch_dir}/out").collect()] == [(7, 3)]


def test_failed_run_is_restarted_three_times_without_repeats(spark, scratch_dir):
    land_in_order(spark.range(10), "id", f"{scratch_dir}/src", [4])
    failures = []

    def write(batch, batch_id):
        if batch_id == 1 and len(failures) < 3:
            failures.append(batch_id)
            raise RuntimeError("made-up failure")
        batch.write.mode("overwrite").parquet(f"{scratch_dir}/out/batch={batch_id}")

    def start():
        stream = spark.readStream.schema("id BIGINT").option("maxFilesPerTrigger", "1").parquet(f"{scratch_dir}/src")
        return (stream.writeStream.foreachBatch(write).option("checkpointLocation", f"{scratch_dir}/ck")
                .trigger(availableNow=True).start())

    run_with_retries(start)
    assert len(failures) == 3
    assert sorted(r.id for r in spark.read.parquet(f"{scratch_dir}/out").collect()) == list(range(10))
