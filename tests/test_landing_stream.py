"""Landed files written back out and streamed in give the same lines and parses as the table."""

import os

from pyspark.sql import functions as F

from rillet.plans import landing
from rillet.sources.text import landed_file_lines
from rillet.streaming.landing import start_marks_route_stream, start_parse_stream, start_salary_average_stream


def _write_files(spark, sf_small, root):
    """Write each landed file of the table as a text file under ``root``, newline-terminated."""
    rows = landing.landed_lines(spark, sf_small).select("file_name", "line_no", "line").collect()
    files = {}
    for r in rows:
        files.setdefault(r.file_name, {})[r.line_no] = r.line
    for name, lines in files.items():
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as handle:
            handle.write("".join(lines[i] + "\n" for i in sorted(lines)))
    return files


def test_file_lines_round_trip(spark, sf_small, scratch_dir):
    _write_files(spark, sf_small, scratch_dir)
    got = landed_file_lines(spark, f"{scratch_dir}/landing/*/", relative_to=scratch_dir, stream=False)
    without_mark = F.regexp_replace("line", "^\ufeff", "")
    want = landing.landed_lines(spark, sf_small).select("file_name", "line_no", without_mark.alias("line"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_parse_stream_matches_table_parse(spark, sf_small, scratch_dir):
    _write_files(spark, sf_small, scratch_dir)
    lines = landed_file_lines(spark, f"{scratch_dir}/landing/salary/", relative_to=scratch_dir,
                              max_files_per_trigger=1)
    query = start_parse_stream(lines, "salary", f"{scratch_dir}/typed", f"{scratch_dir}/bad", f"{scratch_dir}/ck")
    query.awaitTermination(600)
    parsed = landing.landing_salary_parse(spark, sf_small)
    typed = spark.read.parquet(f"{scratch_dir}/typed").drop("batch")
    want = parsed.filter("good").drop("good")
    assert typed.exceptAll(want).count() == 0 and want.exceptAll(typed).count() == 0
    bad = spark.read.parquet(f"{scratch_dir}/bad").select("file_name", "line_no")
    assert bad.count() == parsed.filter("not good").count()


def test_marks_route_stream(spark, sf_small, scratch_dir):
    _write_files(spark, sf_small, scratch_dir)
    lines = landed_file_lines(spark, f"{scratch_dir}/landing/marks/", relative_to=scratch_dir)
    start_marks_route_stream(lines, f"{scratch_dir}/out", f"{scratch_dir}/ck").awaitTermination(600)
    got = spark.read.parquet(f"{scratch_dir}/out").select("file_name", "line_no", "name", "roll_no", "marks", "route")
    want = landing.landing_marks_route_split(spark, sf_small)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_numbers_of_a_file_in_many_splits(spark, scratch_dir):
    lines = [f"line {i}" + "x" * (i % 40) for i in range(3000)]
    lines[7] = lines[2999] = ""
    lines[8] = "ends in a return\r"
    for name, some in (("a", lines), ("b", lines[:3])):
        with open(f"{scratch_dir}/{name}.csv", "w", newline="") as handle:
            handle.write("\n".join(some) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1500")
    try:
        read = landed_file_lines(spark, f"{scratch_dir}/*.csv", relative_to=scratch_dir, stream=False)
        got = {(r.file_name, r.line_no): r.line for r in read.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == {(f"{name}.csv", i + 1): line for name, some in (("a", lines), ("b", lines[:3])) for i, line in enumerate(some)}


def test_salary_averages_as_files_land(spark, sf_small, scratch_dir):
    files = sorted(name for name in _write_files(spark, sf_small, scratch_dir) if "/salary/" in name)
    for i, name in enumerate(files):
        os.utime(f"{scratch_dir}/{name}", (1_700_000_000 + i, 1_700_000_000 + i))

    def run():
        lines = landed_file_lines(spark, f"{scratch_dir}/seen/", relative_to=scratch_dir, max_files_per_trigger=2)
        start_salary_average_stream(lines, f"{scratch_dir}/out", f"{scratch_dir}/ck").awaitTermination(600)

    os.makedirs(f"{scratch_dir}/seen")
    half = len(files) // 2
    for some in (files[:half], files[half:]):  # the second run continues from the first one's checkpoint
        for name in some:
            os.link(f"{scratch_dir}/{name}", f"{scratch_dir}/seen/{os.path.basename(name)}")
        run()
    got = {(os.path.basename(r.file_name), r.line_no): (r.band, r.running_avg) for r in spark.read.parquet(f"{scratch_dir}/out/averages").collect()}
    want = landing.landing_salary_band_running_avg(spark, sf_small).collect()
    assert got == {(os.path.basename(r.file_name), r.line_no): (r.band, r.running_avg) for r in want}
    assert spark.read.text(f"{scratch_dir}/out/lines").count() == len(want)
