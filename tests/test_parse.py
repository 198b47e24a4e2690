"""Strict parsing of landed text lines, including deliberately malformed lines."""

import pytest
from pyspark.sql import functions as F

from rillet.functions.labels import band, route
from rillet.functions.parse import parse_fields

LAYOUT = [("id", "bigint"), ("name", "string"), ("n", "int")]

# Made-up lines for the test, several of them deliberately malformed.
CASES = [
    ("1,a,7", (1, "a", 7)),
    ("2,b,8,extra", (2, "b", 8)),
    ("\ufeff3,c,9", (3, "c", 9)),
    ("4,d,10\r", (4, "d", 10)),
    ("5,e,11,,,", (5, "e", 11)),
    ("-6, f ,-0", (-6, " f ", 0)),
    ("007,g,12", (7, "g", 12)),
    ("x,c,1", None),
    ("3", None),
    ("", None),
    (",,,", None),
    ("8,h,", None),
    (" 9,i,1", None),
    ("10,j,1e3", None),
    ("11,k,NaN", None),
    ("12,l,-", None),
    ("13,m,١٢", None),
    ('"14",n,1', None),
    ("15,o,99999999999", None),
    ("99999999999999999999,p,1", None),
    ("16,q,1\r\r", None),
    ("\ufeff\ufeff17,r,1", None),
]


@pytest.fixture(scope="module")
def parsed(spark):
    df = spark.createDataFrame([(i, line) for i, (line, _) in enumerate(CASES)], "i int, line string")
    good, cols = parse_fields(F.col("line"), LAYOUT)
    return {r.i: r for r in df.select("i", good.alias("good"), *[c.alias(n) for n, c in cols.items()]).collect()}


@pytest.mark.parametrize("index", range(len(CASES)))
def test_line(parsed, index):
    row, expected = parsed[index], CASES[index][1]
    if expected is None:
        assert row.good is False and (row.id, row.name, row.n) == (None, None, None)
    else:
        assert row.good is True and (row.id, row.name, row.n) == expected


def test_bands_and_routes(spark):
    df = spark.createDataFrame([(v,) for v in [None, 0, 17, 18, 29, 30, 49, 50, 199, -1]], "v int")
    got = [(r.v, r.b, r.r) for r in df.select("v", band("v").alias("b"), route("v").alias("r")).collect()]
    assert got == [(None, None, "fail"), (0, "child", "fail"), (17, "child", "fail"), (18, "adult", "fail"),
                   (29, "adult", "fail"), (30, "middle", "fail"), (49, "middle", "pass"), (50, "old", "pass"),
                   (199, "old", "distinction"), (-1, "child", "fail")]
    marks = spark.createDataFrame([(v,) for v in [32, 33, 74, 75, 101, -5]], "v int")
    assert [r.r for r in marks.select(route("v").alias("r")).collect()] == [
        "fail", "pass", "pass", "distinction", "distinction", "fail"]
