"""Output writers: text forms, one-pass folders, quarantine tables, idempotent upserts, CLI."""

import glob
import os

from pyspark.sql import functions as F

from rillet.__main__ import main
from rillet.plans import keyed, landing, marks, salary, sites
from rillet.plans.outputs import (merge_latest, write_gender_stat_folders, write_job_lines, write_parsed,
                                  write_route_folders, write_salary_quarantine)
from tests.tables import at, write_table


def _lines(path):
    out = []
    for part in glob.glob(os.path.join(path, "**", "part-*"), recursive=True):
        with open(part, encoding="utf-8") as handle:
            out.extend(handle.read().splitlines())
    return sorted(out)


def test_site_join_lines_show_null(spark, scratch_dir):
    write_table(scratch_dir, "zone_sites", [(1, "UTC"), (2, None)])
    write_table(scratch_dir, "site_codes", [(2, "abc"), (3, None)])
    write_job_lines(sites.site_zone_code_full(spark, scratch_dir), "site_zone_code_full", f"{scratch_dir}/out")
    assert _lines(f"{scratch_dir}/out") == ["1 <==> UTC <==> NULL", "2 <==> NULL <==> abc", "3 <==> NULL <==> NULL"]


def test_gender_stat_folders_in_one_pass(spark, scratch_dir):
    write_table(scratch_dir, "salary_feed", [(1, "a", "M", 17, 100, at(0)), (2, "b", "M", 29, 50, at(1))])
    write_gender_stat_folders(salary.gender_salary_running_stats(spark, scratch_dir), f"{scratch_dir}/out")
    assert _lines(f"{scratch_dir}/out/stat=sum") == ["(M,17,100)", "(M,17,150)"]
    assert _lines(f"{scratch_dir}/out/stat=minby") == ["(M,17,100)", "(M,29,50)"]
    assert _lines(f"{scratch_dir}/out/stat=max") == ["(M,17,100)", "(M,17,100)"]
    folders = sorted(n for n in os.listdir(f"{scratch_dir}/out") if n.startswith("stat="))
    assert folders == ["stat=max", "stat=maxby", "stat=min", "stat=minby", "stat=sum"]


def test_route_folders(spark, scratch_dir):
    write_table(scratch_dir, "marksheets", [(1, "Ann", 7, 75), (2, "Bo ", 8, 33), (3, "Cy", 9, None), (3, "Cy", 9, None)])
    write_route_folders(marks.marks_route_split(spark, scratch_dir), f"{scratch_dir}/out")
    assert _lines(f"{scratch_dir}/out/route=distinction") == ["(1,Ann,7,75)"]
    assert _lines(f"{scratch_dir}/out/route=pass") == ["(2,Bo ,8,33)"]
    assert _lines(f"{scratch_dir}/out/route=fail") == ["(3,Cy,9,null)"]


def test_parsed_lines_and_quarantine(spark, scratch_dir):
    # Made-up landed lines, one of them malformed.
    write_table(scratch_dir, "landing_lines", [(1, "landing/codes/a.csv", 1, "5,xy"), (2, "landing/codes/a.csv", 2, "x,1"),
                                               (3, "landing/zones/b.csv", 1, "5,UTC")])
    lines = landing.landed_lines(spark, scratch_dir, "codes")
    write_parsed(lines, "codes", f"{scratch_dir}/typed", f"{scratch_dir}/bad")
    assert [tuple(r) for r in spark.read.parquet(f"{scratch_dir}/typed").collect()] == [("landing/codes/a.csv", 1, 5, "xy")]
    assert [tuple(r) for r in spark.read.parquet(f"{scratch_dir}/bad").collect()] == [("landing/codes/a.csv", 2, "x,1")]


def test_salary_quarantine_split(spark, scratch_dir):
    write_table(scratch_dir, "salary_feed", [(1, "a", "Male", 30, 100, at(0)), (2, "b", "male", 30, 100, at(1))])
    write_salary_quarantine(salary.salary_arrivals(spark, scratch_dir), f"{scratch_dir}/out")
    assert [r.seq for r in spark.read.parquet(f"{scratch_dir}/out/table=clean").collect()] == [1]
    assert [(r.seq, r.reason) for r in spark.read.parquet(f"{scratch_dir}/out/table=quarantine").collect()] == [
        (2, "bad_gender")]


def test_latest_upsert_is_idempotent(spark, scratch_dir):
    rows = [(i, k, i * 10, at(i)) for i, k in [(1, 1), (2, 2), (3, 1), (4, 1), (5, 2)]]
    write_table(scratch_dir, "keyed_values", rows)
    every = keyed.readings(spark, scratch_dir)
    first, second = every.filter("reading_id <= 3"), every.filter("reading_id > 3")
    payload = ["value", "sent_at"]
    table = merge_latest(None, first, "key_id", "reading_id", payload, "readings")
    table = merge_latest(table, second, "key_id", "reading_id", payload, "readings")
    again = merge_latest(table, second, "key_id", "reading_id", payload, "readings")
    want = keyed.key_latest_value(spark, scratch_dir)
    for got in (table, again):
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_batch_list_text(spark, scratch_dir):
    write_table(scratch_dir, "keyed_values", [(i, 1, None if i == 3 else i, at(i)) for i in range(1, 21)])
    write_job_lines(keyed.key_batch20_value_list(spark, scratch_dir), "key_batch20_value_list", f"{scratch_dir}/o")
    values = ",".join("null" if i == 3 else str(i) for i in range(1, 21))
    assert _lines(f"{scratch_dir}/o") == [f",{values} {sum(range(1, 21)) - 3}"]


def test_command_line(spark, scratch_dir):
    write_table(scratch_dir, "zone_sites", [(1, "UTC")])
    write_table(scratch_dir, "site_codes", [(1, "k")])
    assert main(["site_zone_code_inner", scratch_dir, f"{scratch_dir}/out", "--text"]) == 0
    assert _lines(f"{scratch_dir}/out/text") == ["1 <==> UTC <==> k"]
    assert spark.read.parquet(f"{scratch_dir}/out").filter(F.col("code") == "k").count() == 1
