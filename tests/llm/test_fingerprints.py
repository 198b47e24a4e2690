"""Fingerprints: estimates against full shingle sets for short and long texts, merging, and odd rows."""

import random

import pytest

from rillet.llm.fingerprints import compare_versions, containment, likeness, merged, sketch
from tests.llm.rows import prose

SCHEMA = "doc_id BIGINT, text STRING, edited STRING, following STRING"


def shingles(text):
    words = text.split()
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


@pytest.mark.parametrize("words, largest, mean", [(12, 0.45, 0.10), (30, 0.25, 0.07), (100, 0.15, 0.04), (3000, 0.03, 0.01)])
def test_estimates(spark, words, largest, mean):
    rng, rows = random.Random(words), []
    for i in range(200 if words < 1000 else 20):
        text = prose(rng, words)
        rows.append((i, " ".join(text), " ".join(text[:words * 2 // 3] + prose(rng, words // 3)), " ".join(text[:words // 2])))
    errors = []
    for r in compare_versions(spark.createDataFrame(rows, SCHEMA)).collect():
        a, b = shingles(rows[r.doc_id][1]), shingles(rows[r.doc_id][2])
        errors.append(abs(r.near_edited - len(a & b) / len(a | b)))
        assert words < 30 or r.near_edited > 0 and r.contains_next > 0.9
        assert len(r.fingerprint) <= 16 * len(a)
    assert max(errors) < largest and sum(errors) / len(errors) < mean


def test_merged_sketches_equal_the_sketch_of_the_union(spark):
    rng = random.Random(2)
    # One shingle each, so that some sketches hold only a hash above the threshold.
    rows = [(" ".join(prose(rng, 5)), " ".join(prose(rng, 5))) for _ in range(100)] + [("", "a b c"), ("", "")]
    table = spark.createDataFrame(rows, "a STRING, b STRING").select(sketch("a").alias("a"), sketch("b").alias("b"))
    for r in table.select("a", "b", merged("a", "b").alias("both"), merged("b", "a").alias("again")).collect():
        below = sorted({h for h in r.a + r.b if h < 1 << 62})
        assert r.both == r.again == (below or sorted({*r.a, *r.b})[:1])


def test_short_text_in_a_long_one(spark):
    words = prose(random.Random(5), 20_000)
    row = spark.createDataFrame([(" ".join(words), " ".join(words[500:800]))], "a STRING, b STRING")
    got = row.select(sketch("a").alias("a"), sketch("b").alias("b")).select(containment("a", "b"), likeness("a", "b")).first()
    assert got[0] == 1 and got[1] == pytest.approx(296 / 19996, abs=0.003)


def test_odd_rows(spark):
    rows = [(1, "a b", "a b", None), (1, "a b", "a b", None), (None, None, "", "x"), (2, "é", "e", "é")]
    table = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS fingerprint", "2 AS n_chars")
    got = sorted(((r.doc_id or 0, r.n_chars, r.near_edited, r.near_next) for r in compare_versions(table).collect()))
    assert got == [(0, 0, 1.0, 0.0), (1, 3, 1.0, 0.0), (1, 3, 1.0, 0.0), (2, 1, 0.0, 1.0)]
    assert compare_versions(table.limit(0)).collect() == []
