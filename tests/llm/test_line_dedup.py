"""Line removal against a plain loop over all lines."""

import hashlib
import random
from collections import defaultdict

from rillet.llm.line_dedup import drop_common_lines, line_dedup_digest
from tests.llm.rows import documents

BLANKS = " \t\n\v\f\r"


def by_hand(rows):
    def key(line):
        return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(BLANKS))

    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    out = {}
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if not (len(key(x)) >= 40 and len(holders[key(x)]) >= 5 and max(holders[key(x)]) != i)]
        out[i] = (len(lines) - len(kept), "\n".join(kept) if text is not None else None)
    return out


def test_lines_equal_a_plain_loop(spark, scratch_dir):
    rng = random.Random(4)
    pool = [("é" * n + "Line ") * 3 for n in range(8, 14)] + ["x" * 39, "x" * 40, "", "short", " " + "y" * 39]
    texts = [None, "", "\n\n"] + ["\n".join(rng.choice(["", " ", "\t"]) + rng.choice([str.upper, str])(rng.choice(pool))
                                            + rng.choice(["", "\r"]) for _ in range(rng.randrange(1, 9)))
                                  for _ in range(40)]
    rows = list(enumerate(texts))
    frame = documents(spark, rows).withColumnRenamed("lang", "key").withColumnRenamed("source", "n_dropped")
    got = {r.doc_id: (r.n_dropped, r.text) for r in drop_common_lines(frame, n_dropped="n_dropped").collect()}
    assert got == by_hand(rows)
    assert sum(n for n, _ in got.values()) > 20
    documents(spark, rows).write.parquet(f"{scratch_dir}/documents.parquet")
    digests = {tuple(r) for r in line_dedup_digest(spark, scratch_dir).collect()}
    assert digests == {(i, (text or "").count("\n") + 1, got[i][0], hashlib.sha256((got[i][1] or "").encode()).hexdigest())
                       for i, text in rows}


def test_repeated_rows_null_ids_and_empty_table(spark):
    line = "the same line, long enough to count as a passage"
    rows = [(i, line) for i in (1, 2, 3, 4)] + [(4, line), (None, line)]
    assert {r.text for r in drop_common_lines(documents(spark, rows)).collect()} == {line}
    got = drop_common_lines(documents(spark, rows + [(9, line + "\nown")])).collect()
    assert sorted((r.doc_id or 0, r.text) for r in got) == [(0, line), (1, ""), (2, ""), (3, ""), (4, ""), (4, ""),
                                                            (9, line + "\nown")]
    assert drop_common_lines(documents(spark, [])).collect() == []
