"""Small made-up landed lines and payroll records with the rows that follow from them, worked out by hand."""

import pytest

from rillet.plans import landing, payroll
from tests.tables import at, write_table

# Per kind of file: its parser, and each line with the typed fields it must give (None where it does not parse).
LINES = {
    "marks": (landing.landing_marks_parse, [
        (" ann ,7,80", (" ann ", 7, 80)), ("﻿bob,-3,0\r", ("bob", -3, 0)), ("cy,9223372036854775807,1,more", ("cy", 2 ** 63 - 1, 1)),
        (",1,2", ("", 1, 2)), ("dee,1", None), ("dee,1,", None), ("dee,1,2147483648", None), ("dee,+1,2", None), ("", None)]),
    "zones": (landing.landing_zones_parse, [
        ("1,UTC", (1, "UTC")), ("2, \"Etc/GMT+5\" ", (2, " \"Etc/GMT+5\" ")), ("3,,x", (3, "")), ("4,", None), (" 5,UTC", None),
        ("9223372036854775808,UTC", None)]),
    "codes": (landing.landing_codes_parse, [
        ("1,aB", (1, "aB")), ("-2,'c',d,,", (-2, "'c'")), ("1.0,A", None), ("A,1", None), (",A", None)]),
    "keyed": (landing.landing_keyed_parse, [
        ("1,-9223372036854775808", (1, -2 ** 63)), ("007,5\r", (7, 5)), ("1, 5", None), ("1,5e3", None), ("1,NaN", None),
        ("1,٥", None), ("1,5\r\r", None), ("\"1\",5", None)]),
}


@pytest.mark.parametrize("kind", LINES)
def test_landed_lines(spark, scratch_dir, kind):
    parse, cases = LINES[kind]
    name = f"landing/{kind}/a.csv"
    rows = [(i, name, i, line) for i, (line, _) in enumerate(cases, start=1)]
    write_table(scratch_dir, "landing_lines", [*rows, (99, "landing/other/a.csv", 1, "1,2,3")])
    width = len(next(fields for _, fields in cases if fields))
    got = sorted(map(tuple, parse(spark, scratch_dir).collect()), key=lambda row: row[1])
    assert got == [(name, i, fields is not None, *(fields or (None,) * width)) for i, (_, fields) in enumerate(cases, start=1)]


def test_current_payroll(spark, scratch_dir):
    """The latest usable record of each employee counts; ann moved band, cy is listed, and dee's last record has no salary."""
    write_table(scratch_dir, "salary_feed", [
        (1, "ann", "Female", 17, 100, at(0)), (2, "bob", "Male", 20, 200, at(1)), (3, "ann", "Female", 18, 300, at(2)),
        (3, "ann", "Female", 18, 300, at(2)), (4, "cy", "Male", 20, 900, at(3)), (5, "dee", "Female", 29, 600, at(4)),
        (6, "dee", "Female", 30, None, at(5)), (7, "eve", "F", 20, 1, at(6))])
    write_table(scratch_dir, "salary_faults", [(1, "cy", "Male", 1, 1, at(0))])
    got = {tuple(row) for row in payroll.payroll_current_by_band(spark, scratch_dir).collect()}
    assert got == {("adult", "Female", 2, 900, 450.0, 450.0), ("adult", "Male", 1, 200, 200.0, 200.0)}
