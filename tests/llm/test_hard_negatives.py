"""Hard negatives: equal to a plain search over all rows; ties, odd and repeated rows."""

import math
import random

import pytest

from rillet.llm import hard_negatives as module
from rillet.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT"


def plain(rows, anchors):
    rows = sorted({r[0]: r for r in rows}.values())
    whole = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows]
    out = []
    for anchor, vector, label in whole:
        if anchor not in anchors:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, other) for i, v, other in whole if len(v) == len(vector))
        for below, positive, _ in [s for s in scored if s[2] == label and s[1] != anchor][:5]:
            fitting = [s for s in scored if s[2] != label and 80 * -below <= 100 * -s[0] <= 100 * -below][:5]
            out += [(anchor, positive, rank, i, -below, -score) for rank, (score, i, _) in enumerate(fitting, 1)]
    return sorted(out)


@pytest.mark.parametrize("block", [1 << 14, 40])
def test_equals_plain_search(spark, monkeypatch, block):
    monkeypatch.setattr(module, "BLOCK_ROWS", block)
    monkeypatch.setattr(module, "BLOCK_ANCHORS", block // 4)
    monkeypatch.setattr(module, "PRODUCT_ANCHORS", 7)
    rng = random.Random(2)
    # Few distinct components make many ties; a third of the rows is one vector, and one label is rare.
    rows = [(i, [0.5, 0.25, 0.5] if i % 3 == 0 else [rng.choice([-0.25, 0.0, 0.3, 0.5]) for _ in range(3)],
             min(int(rng.expovariate(0.7)), 5)) for i in range(300)]
    rows += [rows[8], rows[8], (300, [0.0, 0.0, 0.0], 0), (301, [1.0, 1.0], 0), (302, [1.0, 0.9], 1), (303, [0.9, 1.0], 0)]
    odd = [(400, None, 1), (401, [1.0, None, 1.0], 1), (402, [math.nan] * 3, 1), (403, [math.inf, 0.0, 0.0], 2),
           (404, [1.0, 1.0, 1.0], None), (None, [1.0, 1.0, 1.0], 1), (405, [1e30, 1.0, 1.0], 1)]
    anchors = {*range(0, 300, 9), 300, 301}
    table = spark.createDataFrame([(*r, "x") for r in rows + odd], SCHEMA + ", score STRING")
    asked = spark.createDataFrame([(a,) for a in [*anchors, 8, 8, 400, 999, None]], "vec_id BIGINT")
    got = hard_negatives(table, asked)
    assert sorted(map(tuple, got.collect())) == plain(rows, anchors | {8})


def test_empty_tables(spark):
    table = spark.createDataFrame([], SCHEMA)
    assert hard_negatives(table, table).collect() == []
    alone = spark.createDataFrame([(1, [1.0], 1)], SCHEMA)
    assert hard_negatives(alone, alone).collect() == []
