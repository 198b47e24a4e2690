"""Quality: marginals against all labellings, lines against a plain split, accuracy on held-out documents."""

import itertools
import os

import numpy as np
import pyarrow as pa
import pytest

from rillet.llm import quality
from rillet.llm.blocks import text_blocks
from rillet.sources.tables import read_table
from tests.llm.rows import documents


def test_marginals_equal_the_sum_over_all_labellings():
    rng = np.random.default_rng(1)
    counts, moves = np.array([1, 4, 3, 1]), rng.normal(size=(2, 2))
    good = rng.normal(size=counts.sum()) * 3
    got, pairs = quality.marginals(good, counts, moves)
    want, want_pairs, at = [], np.zeros((2, 2)), 0
    for n in counts:
        total, ones, both = 0.0, np.zeros(n), np.zeros((2, 2))
        for y in itertools.product([0, 1], repeat=int(n)):
            p = np.exp(good[at:at + n] @ np.array(y) + sum(moves[a, b] for a, b in zip(y, y[1:])))
            total, ones = total + p, ones + p * np.array(y)
            for a, b in zip(y, y[1:]):
                both[a, b] += p
        want += (ones / total).tolist()
        want_pairs += both / total
        at += n
    assert got == pytest.approx(want)
    assert pairs == pytest.approx(want_pairs)


def test_lines_are_those_of_a_plain_split():
    texts = ["", None, "a", "\n", "One two\n\nTHREE!! \n", "é\nx", "\n\n"]
    (data, offsets), = text_blocks(pa.array(texts))
    lines, lengths, counts = quality.line_table(data, offsets)
    want = [line for t in texts for line in (t or "").split("\n")]
    assert counts.tolist() == [len((t or "").split("\n")) for t in texts]
    assert lengths.tolist() == [len(line.encode()) for line in want]
    assert lines[want.index("THREE!! "), 0] == 1 and lines[want.index("One two"), 0] == pytest.approx(1 / 6)


def test_held_out_accuracy(spark, sf_mid):
    sf = os.path.join(os.path.dirname(sf_mid), "sf0.1")
    labels = read_table(spark, sf, "labels").withColumnRenamed("doc_id", "id")
    rows = quality.scored_documents(spark, sf).join(labels, quality.F.col("doc_id") == quality.F.col("id")).collect()
    tested = [(r.score, r.predicted, r.quality) for r in rows if r.held_out]
    assert len(tested) > 500
    assert np.mean([p == q for _, p, q in tested]) > 0.95
    good, bad = ([s for s, _, q in tested if q == v] for v in (1, 0))
    assert np.mean([g > b for g in good for b in bad]) > 0.95


def test_unusual_rows(spark):
    model = quality.fit_quality(["Plain words here.", "BUY!! NOW!!", None], [1, 0, 1])
    docs = documents(spark, [None, "", "x" * 300_000, "Plain words here.", "BUY!! NOW!!"]).withColumnRenamed("lang", "score")
    got = [r[0] for r in docs.select(quality.quality_score(model, "text")).collect()]
    assert got[0] == got[1] and all(0 <= s <= 1 for s in got) and got[3] > got[4]
    assert documents(spark, []).select(quality.quality_score(model, "text")).collect() == []
    assert quality.fit_quality([], []).score(pa.array(["a", None])).tolist() == [0.5, 0.5]
