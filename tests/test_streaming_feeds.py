"""Streaming forms of the feed jobs equal the batch jobs over multi-file streams."""

from pyspark.sql import functions as F

from rillet.plans import marks, messages, salary
from rillet.plans.outputs import stream_gender_stat_folders, write_gender_stat_folders
from rillet.sources.tables import SCHEMAS, read_table
from rillet.streaming.feeds import (band_running_avg_stream, exclude_and_number_stream,
                                    gender_salary_stats_stream, prefix_line_counts_stream,
                                    routed_marks_stream)
from tests.streams import land_in_order


def _replay(spark, df, order, folder, splits, schema):
    land_in_order(df, order, f"{folder}/src", splits)
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(f"{folder}/src")


def _run(result, folder, partition_by=()):
    writer = (result.writeStream.format("parquet").option("path", f"{folder}/out")
              .option("checkpointLocation", f"{folder}/ck").outputMode("append").trigger(availableNow=True))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.start().awaitTermination(600)


def _same(spark, folder, want, cols):
    got = spark.read.parquet(f"{folder}/out").select(*cols)
    want = want.select(*cols)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_band_running_avg_stream(spark, sf_small, scratch_dir):
    feed = read_table(spark, sf_small, "salary_feed")
    _run(band_running_avg_stream(_replay(spark, feed, "seq", scratch_dir, [3, 700, 1500], SCHEMAS["salary_feed"])),
         scratch_dir)
    _same(spark, scratch_dir, salary.band_salary_running_avg(spark, sf_small), ["seq", "band", "running_avg"])


def test_gender_stats_stream(spark, sf_small, scratch_dir):
    feed = read_table(spark, sf_small, "salary_feed")
    _run(gender_salary_stats_stream(_replay(spark, feed, "seq", scratch_dir, [1000], SCHEMAS["salary_feed"])),
         scratch_dir)
    want = salary.gender_salary_running_stats(spark, sf_small)
    _same(spark, scratch_dir, want, want.columns)


def test_prefix_line_counts_stream(spark, sf_small, scratch_dir):
    lines = read_table(spark, sf_small, "messages")
    _run(prefix_line_counts_stream(_replay(spark, lines, "msg_id", scratch_dir, [50, 51, 200], SCHEMAS["messages"])),
         scratch_dir)
    _same(spark, scratch_dir, messages.line_count_r_prefix(spark, sf_small), ["msg_id", "text", "running_count"])


def test_routed_marks_stream_writes_route_folders(spark, sf_small, scratch_dir):
    entries = read_table(spark, sf_small, "marksheets")
    _run(routed_marks_stream(_replay(spark, entries, "entry_id", scratch_dir, [100], SCHEMAS["marksheets"])),
         scratch_dir, ["route"])
    _same(spark, scratch_dir, marks.marks_route_split(spark, sf_small),
          ["entry_id", "name", "roll_no", "marks", "route"])
    assert spark.read.parquet(f"{scratch_dir}/out/route=pass").count() > 0


def test_exclude_and_number_stream(spark, sf_small, scratch_dir):
    feed = read_table(spark, sf_small, "salary_feed")
    blocked = read_table(spark, sf_small, "salary_faults")
    _run(exclude_and_number_stream(_replay(spark, feed, "seq", scratch_dir, [500, 1200], SCHEMAS["salary_feed"]),
                                   blocked), scratch_dir)
    want = salary.salary_exclude_number_by_gender(spark, sf_small)
    _same(spark, scratch_dir, want, ["seq", "emp_id", "gender", "age", "salary", "n"])
    assert spark.read.parquet(f"{scratch_dir}/out").filter(F.col("gender").isNull()).count() > 0


def test_gender_stat_folders_from_a_stream(spark, sf_small, scratch_dir):
    feed = read_table(spark, sf_small, "salary_feed")
    stream = _replay(spark, feed, "seq", scratch_dir, [2, 600, 1400], SCHEMAS["salary_feed"])
    stream_gender_stat_folders(gender_salary_stats_stream(stream), f"{scratch_dir}/stream",
                               f"{scratch_dir}/ck").awaitTermination(600)
    write_gender_stat_folders(salary.gender_salary_running_stats(spark, sf_small), f"{scratch_dir}/batch")
    for stat in ("sum", "min", "max", "minby", "maxby"):
        got = spark.read.text(f"{scratch_dir}/stream/stat={stat}")
        want = spark.read.text(f"{scratch_dir}/batch/stat={stat}")
        assert got.count() == want.count() > 0
        assert got.exceptAll(want).count() == 0
