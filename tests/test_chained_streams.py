"""Streams that hand tables to each other, and window sums beside their late rows, over restarts."""

import os

from pyspark.sql import functions as F

from rillet.plans import salary, tick_batches
from rillet.sources.tables import SCHEMAS, read_table, stream_table
from rillet.streaming.handover import start_exclusion_job, start_numbering_job
from rillet.streaming.windows import start_window_sums
from tests.streams import land_in_order
from tests.tables import write_table


def _show(source, folder, parts):
    """Let the next files of ``source`` appear in ``folder``."""
    os.makedirs(folder, exist_ok=True)
    for part in parts:
        os.link(f"{source}/part-{part:05d}.parquet", f"{folder}/part-{part:05d}.parquet")


def test_numbers_stay_gapless_when_both_jobs_restart(spark, sf_small, scratch_dir):
    land_in_order(read_table(spark, sf_small, "salary_feed"), "seq", f"{scratch_dir}/all", [300, 301, 900, 1500])
    land_in_order(read_table(spark, sf_small, "salary_faults"), "fault_id", f"{scratch_dir}/faults", [])

    def exclude():
        feed = stream_table(spark, f"{scratch_dir}/feed", "salary_feed", max_files_per_trigger=1)
        listings = stream_table(spark, f"{scratch_dir}/faults", "salary_faults")
        start_exclusion_job(feed, listings, f"{scratch_dir}/kept", f"{scratch_dir}/ck1").awaitTermination(600)

    def number():
        start_numbering_job(spark, f"{scratch_dir}/kept", f"{scratch_dir}/out", f"{scratch_dir}/ck2").awaitTermination(600)

    number()  # before there is a table
    _show(f"{scratch_dir}/all", f"{scratch_dir}/feed", [0, 1])
    exclude()
    number()
    _show(f"{scratch_dir}/all", f"{scratch_dir}/feed", [2])
    exclude()
    _show(f"{scratch_dir}/all", f"{scratch_dir}/feed", [3, 4])
    exclude()
    number()
    want = salary.salary_exclude_as_of_number_by_gender(spark, sf_small)
    got = spark.read.parquet(f"{scratch_dir}/out/numbered").select(*want.columns)
    assert got.count() == want.count() > 0 and got.exceptAll(want).count() == 0
    assert spark.read.text(f"{scratch_dir}/out/lines").count() == want.count()


def test_each_tick_is_in_a_window_or_late(spark, sf_small, scratch_dir):
    ticks = read_table(spark, sf_small, "ticks").distinct().orderBy("tick_id")
    rows = ticks.collect()
    ids = [r.tick_id for r in rows]
    # Some batches end right before a tick whose window was over two batches earlier.
    late = next(i for i, r in enumerate(rows) if i > 100 and r.value is not None
                and r.epoch_ms // 5000 * 5000 + 5000 <= max(q.epoch_ms for q in rows[:i - 2]))
    cuts = sorted({5, late - 2, late - 1, late, len(rows) // 2, len(rows) - 9, len(rows) - 2})
    land_in_order(ticks, "tick_id", f"{scratch_dir}/all", cuts)
    write_table(scratch_dir, "tick_batches", [(ids[cut - 1],) for cut in cuts])
    ticks.write.parquet(f"{scratch_dir}/ticks.parquet")
    for parts in ([0, 1, 2], [3], [4, 5, 6, 7]):
        _show(f"{scratch_dir}/all", f"{scratch_dir}/src", parts)
        stream = spark.readStream.schema(SCHEMAS["ticks"]).option("maxFilesPerTrigger", "1").parquet(f"{scratch_dir}/src")
        start_window_sums(stream, f"{scratch_dir}/out", f"{scratch_dir}/ck", time_col="epoch_ms", value="value", size=5000,
                          key="tick_id").awaitTermination(600)

    def totals(df, closed):
        return {(int(r.window_start), r.sum_value, r.row_count, r.closed) for r in df.withColumn("closed", closed).collect()}

    got = totals(spark.read.parquet(f"{scratch_dir}/out/windows"), F.col("batch_id") + 1)
    got |= totals(spark.read.parquet(f"{scratch_dir}/out/open").filter(F.col("batch_id") == len(cuts)), F.lit(None))
    recorded = tick_batches.tick_sum_5s_recorded_batches(spark, scratch_dir)
    want = recorded.withColumn("window_start", F.unix_millis("window_start"))
    assert got == totals(want.filter("row_count > 0"), F.col("closed_in_batch"))
    late = spark.read.parquet(f"{scratch_dir}/out/late").count()
    assert late == want.agg(F.sum("late_count")).first()[0] > 0
