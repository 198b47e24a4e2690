"""Near-duplicate groups against a comparison of all pairs."""

import random

import pyarrow as pa
import pytest

from rillet.llm import near_duplicates as module
from rillet.llm import shingles
from rillet.llm.components import components
from rillet.llm.near_duplicates import near_duplicates
from tests.llm.rows import documents, prose


def brute_force(rows):
    blanks = " \t\n\v\f\r"
    sets = {}
    for i, text in rows:
        lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        words = "".join(" " if c in blanks else c for c in lowered).split(" ")
        words = [w for w in words if w]
        sets[i] = ({tuple(words[k:k + 5]) for k in range(len(words) - 4)} if len(words) >= 5
                   else {tuple(words)} if words else set())
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 85 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


@pytest.mark.parametrize("seed", [1, 2])
def test_groups_equal_all_pairs(spark, seed):
    rng = random.Random(seed)
    rows = [(0, None), (1, ""), (2, " \n\t"), (3, "Two words"), (4, "two\nWORDS"), (5, "É two"), (6, "é two"),
            (7, "a b c d e"), (8, "A B C D E")]
    for _ in range(12):
        base = prose(rng, rng.choice([12, 60, 400, 3000]))
        for _ in range(rng.choice([1, 3, 12])):
            copy = list(base)
            for _ in range(rng.randrange(0, max(2, len(copy) // 60))):
                copy[rng.randrange(len(copy))] = f"edit{rng.random()}"
            rows.append((len(rows), rng.choice([" ", "\n", "  "]).join(copy)))
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept)
           for r in near_duplicates(documents(spark, rows).withColumnRenamed("lang", "set_key")).collect()}
    assert got == brute_force(rows)


def test_short_texts_that_differ_in_the_last_word(spark):
    rng = random.Random(4)
    rows = []
    for words in [11, 17] * 60:
        text = prose(rng, words, 10**9)
        changed = text[:-1] if words == 11 else text[:-1] + ["other"]
        rows += [(len(rows), " ".join(text)), (len(rows) + 1, " ".join(changed))]
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(documents(spark, rows)).collect()}
    assert got == brute_force(rows)
    assert sum(kept for _, _, kept in got.values()) == 120


def test_repeated_and_null_ids_and_empty_table(spark):
    text = " ".join(prose(random.Random(3), 50))
    rows = near_duplicates(documents(spark, [(5, text), (5, text), (None, text), (9, text)])).collect()
    assert sorted((r.doc_id or -1, r.component_id, r.kept) for r in rows) == [
        (-1, None, None), (5, 5, True), (5, 5, True), (9, 5, False)]
    assert near_duplicates(documents(spark, [])).collect() == []


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "x BIGINT, y BIGINT"), "x", "y").collect()}
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 160)}}


def test_large_group_with_outsiders_in_small_blocks(spark, monkeypatch):
    """One bucket holds a large group and texts outside it, some linked only with each other."""
    monkeypatch.setattr(module, "BLOCK_MEMBERS", 4)
    rng = random.Random(11)
    base, rows = prose(rng, 200), []
    for edits in [0] + [1] * 25 + [9, 10, 10, 11, 12, 13]:
        copy = list(base)
        for k in range(edits):
            copy[rng.randrange(15 * k, 15 * k + 10)] = f"edit{rng.random()}"
        rows.append((len(rows), " ".join(copy)))
    rows += [(len(rows), rows[-1][1] + " more"), (len(rows) + 1, rows[-2][1] + " other words")]
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(documents(spark, rows)).collect()}
    assert got == brute_force(rows)


def test_text_longer_than_a_block(spark, monkeypatch):
    text = " ".join(prose(random.Random(12), 60_000))
    whole = module.shingle_sets(pa.array([text]), 5)
    monkeypatch.setattr(shingles, "BLOCK_BYTES", 5_000)
    parts = module.shingle_sets(pa.array([text]), 5)
    assert [s.tolist() for s in parts] == [s.tolist() for s in whole] and len(whole[0]) == 59_996
