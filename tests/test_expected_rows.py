"""Small made-up feeds with the rows that each job must return for them, worked out by hand."""

import datetime as dt

import pytest

from rillet.plans import feeds, keyed, landing, marks, messages, payroll, salary, sites
from tests.tables import EPOCH, at, write_table

TABLES = {
    # Record 3 comes twice; record 5 has no salary.
    "salary_feed": [(1, "a", "F", 17, 100, at(0)), (2, "b", "M", 20, 200, at(1)), (3, "a", "F", 25, 400, at(1.5)),
                    (3, "a", "F", 25, 400, at(1.5)), (4, "c", "F", 40, 50, at(4)), (5, "b", "M", 20, None, at(5))],
    "salary_faults": [(1, "a", "F", 25, 400, at(2)), (2, "a", "F", 17, 100, at(1.5)), (3, "zz", None, 1, 1, at(0)),
                      (4, "b", "M", 20, None, at(0.5))],
    # Key 1 sends thirteen readings, the third without a value; key 2 sends one.
    "keyed_values": [(i, 1, None if i == 3 else i, at(10 * i)) for i in range(1, 14)] + [(20, 2, None, at(7200))],
    "messages": [(1, at(0), "Red"), (2, at(1), "Red"), (2, at(1), "Red"), (3, at(2), "red"), (4, at(3), "Run Red  fast"),
                 (5, at(4), None), (6, at(3600), "Red"), (7, at(3601), "Straße")],
    "marksheets": [(1, "x", 10, 80), (2, "y", 11, 50), (3, "x", 10, 20), (3, "x", 10, 20), (4, "z", 12, 90)],
    "zone_sites": [(1, "UTC"), (2, "Etc/GMT+5"), (3, None)],
    "site_codes": [(1, "A"), (1, "B"), (4, "C")],
    "ticks": [(1, 1000, 1, "data"), (2, 500, None, "heartbeat"), (2, 500, None, "heartbeat"), (3, 10_800_000, 2, "data")],
    "landing_lines": [
        (1, "landing/codes/a.csv", 1, "1,A"), (2, "landing/codes/a.csv", 2, "9,Z"), (3, "landing/salary/a.csv", 1, "e,F,20,100"),
        (4, "landing/salary/a.csv", 2, "e,F,12a,100"), (5, "landing/salary/a.csv", 3, "e,F,21,200"),
        (6, "landing/salary/b.csv", 1, "e,F,22,600"), (7, "landing/salary/b.csv", 2, "e,F,60,5\r"),
        (8, "landing/zones/a.csv", 1, "1,UTC"), (9, "landing/zones/a.csv", 2, "2,UTC")],
}

EXPECTED = {
    salary.band_salary_final_avg: [("child", 1, 100.0), ("adult", 2, 300.0), ("middle", 1, 50.0)],
    salary.band_arrival_tumbling_2s: [("child", 0, 2, 100.0, 1), ("adult", 0, 2, 300.0, 2), ("middle", 4, 6, 50.0, 1)],
    salary.band_arrival_sliding_2s_1s: [
        ("child", -1, 1, 100.0, 1), ("child", 0, 2, 100.0, 1), ("adult", 0, 2, 300.0, 2), ("adult", 1, 3, 300.0, 2),
        ("middle", 3, 5, 50.0, 1), ("middle", 4, 6, 50.0, 1)],
    salary.emp_latest_record: [("a", 3, "F", 25, 400, 1.5, 2), ("b", 5, "M", 20, None, 5, 2), ("c", 4, "F", 40, 50, 4, 1)],
    salary.gender_band_running_counts: [
        (1, "F", "child", 1, {"child": 1}), (2, "M", "adult", 1, {"adult": 1}), (3, "F", "adult", 1, {"child": 1, "adult": 1}),
        (4, "F", "middle", 1, {"child": 1, "adult": 1, "middle": 1}), (5, "M", "adult", 2, {"adult": 2})],
    payroll.payroll_current_by_band: [],  # listed employees are left out, and "F" is no full gender
    payroll.band_hourly_salary_restatement: [("child", 0, 1, 100.0, 1, None)],
    payroll.salary_fault_trace: [
        (1, "a", 2, 3, 1.5, 400, True, 0), (2, "a", 1.5, 3, 1.5, 400, False, 0), (3, "zz", 0, None, None, None, None, 0),
        (4, "b", 0.5, None, None, None, None, 2)],
    keyed.key_running_sum: [(i, 1, i, i * (i + 1) // 2 - (3 if i >= 3 else 0)) for i in range(1, 14)] + [(20, 2, 1, 0)],
    keyed.key_batch10_sum: [(1, 1, 52, 1, 10)],
    keyed.key_batch10_reduce: [(1, 1, 52, 1, 10, 9)],
    keyed.key_latest_value: [(1, 13, 13, 130, 13), (2, 20, None, 7200, 1)],
    keyed.key_tumbling_stats_1m: [(1, 0, 60, 5, 12, 1, 5), (1, 60, 120, 6, 51, 6, 11), (1, 120, 180, 2, 25, 12, 13),
                                  (2, 7200, 7260, 1, None, None, None)],
    messages.line_count_r_prefix: [(1, "Red", 1), (2, "Red", 2), (4, "Run Red  fast", 1), (6, "Red", 3)],
    messages.line_count_r_prefix_totals: [("Red", 3, 1, 6), ("Run Red  fast", 1, 4, 4)],
    messages.message_relay_upper: [(4, "RUN RED  FAST"), (7, "STRASSE")],
    messages.word_trending_hourly: [(0, 1, "Red", 3, 0), (0, 2, "Run", 1, 0), (0, 3, "fast", 1, 0), (0, 4, "red", 1, 0),
                                    (3600, 1, "Red", 1, 3), (3600, 2, "Straße", 1, 0)],
    marks.marks_latest_per_roll: [(10, 3, "x", 20, "fail", 2), (11, 2, "y", 50, "pass", 1), (12, 4, "z", 90, "distinction", 1)],
    marks.marks_route_counts: [("distinction", 2, 2, 80, 90), ("pass", 1, 1, 50, 50), ("fail", 1, 1, 20, 20)],
    sites.site_zone_code_left: [(1, "UTC", "A"), (1, "UTC", "B"), (2, "Etc/GMT+5", None), (3, None, None)],
    sites.site_zone_code_right: [(1, "UTC", "A"), (1, "UTC", "B"), (4, None, "C")],
    sites.site_code_conflicts: [(1, 2, 2, True)],
    landing.landing_file_summary: [("landing/codes/a.csv", "codes", 2, 2, 0, 2), ("landing/salary/a.csv", "salary", 3, 2, 1, 3),
                                   ("landing/salary/b.csv", "salary", 2, 2, 0, 2), ("landing/zones/a.csv", "zones", 2, 2, 0, 2)],
    landing.landing_salary_band_running_avg: [
        ("landing/salary/a.csv", 1, "adult", 100.0), ("landing/salary/a.csv", 3, "adult", 150.0),
        ("landing/salary/b.csv", 1, "adult", 300.0), ("landing/salary/b.csv", 2, "old", 5.0)],
    landing.landing_site_join_full: [(1, "UTC", "A"), (2, "UTC", None), (9, None, "Z")],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    root = str(tmp_path_factory.mktemp("feeds"))
    for name, rows in TABLES.items():
        write_table(root, name, rows)
    return root


def _plain(value):
    """Times become seconds after the start of the feeds."""
    if isinstance(value, dt.datetime):
        return (value.replace(tzinfo=value.tzinfo or dt.timezone.utc) - EPOCH).total_seconds()
    return value


def _rows(df):
    return sorted((tuple(map(_plain, row)) for row in df.collect()), key=repr)


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_expected_rows(spark, folder, job):
    got, want = _rows(job(spark, folder)), EXPECTED[job]
    assert len(got) == len(want)
    assert all(row in got for row in want), got


def test_match_counts_of_sites(spark, folder):
    row = sites.site_join_match_counts(spark, folder).first()
    assert (row.zone_rows, row.code_rows, row.matched_pairs, row.zone_only, row.code_only, row.full_rows) == (3, 3, 2, 2, 1, 5)


def test_feed_volume_per_hour(spark, folder):
    got = {(r.feed, r.silent_hours): (r.record_count, r.copies, r.out_of_order)
           for r in feeds.feed_hourly_volume(spark, folder).collect()}
    assert got == {("ticks", None): (2, 1, 1), ("ticks", 2): (1, 0, 0), ("keyed_values", None): (13, 0, 0),
                   ("keyed_values", 1): (1, 0, 0), ("salary_feed", None): (5, 1, 0), ("messages", None): (5, 1, 0),
                   ("messages", 0): (2, 0, 0)}


def test_spikes_after_thirty_equal_values(spark, scratch_dir):
    """A small spread of large values is judged exactly; the thirtieth value is too early to judge."""
    base = 10 ** 9
    values = [base] * 29 + [base + 1] + [base] * 2 + [base + 1, base + 2]
    write_table(scratch_dir, "keyed_values", [(i, 1, v, at(i)) for i, v in enumerate(values, start=1)])
    got = [(r.reading_id, r.earlier_count, round(r.earlier_sd, 6)) for r in keyed.key_spike_alerts(spark, scratch_dir)
           .orderBy("reading_id").collect()]
    assert got == [(33, 32, round((31 / 32 ** 2) ** 0.5, 6)), (34, 33, round((2 * 31 / 33 ** 2) ** 0.5, 6))]


def test_one_stray_number_does_not_widen_the_blocks(spark):
    from rillet.operators.scan import scan_layout
    ids = spark.range(10_000).unionByName(spark.createDataFrame([(10 ** 15,)], "id long"))
    assert scan_layout(ids, "id", 100)["width"] <= 110
