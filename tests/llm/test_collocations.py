"""Phrases: counts, scores and order equal to a plain count of every phrase."""

import random
import re
from collections import Counter
from fractions import Fraction

import pytest

from rillet.llm import collocations as module
from rillet.llm.collocations import collocations
from tests.llm.rows import documents

COLUMNS = ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


def plain(rows, least, best, longest=5):
    counts, totals = {}, Counter()
    for lang, text in rows:
        lang, counted = lang or "und", counts.setdefault(lang or "und", Counter())
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, longest + 1):
                counted.update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, counted in counts.items():
        frequent = {p: a for p, a in counted.items() if len(p) > 1 and a >= least}
        within = {}
        for p, a in frequent.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    within[p[i:i + size]] = max(within.get(p[i:i + size], 0), a)
        scored = []
        for p, a in frequent.items():
            if within.get(p, 0) < a:
                cuts = [(int(Fraction(1000 * a * totals[lang], counted[p[:k]] * counted[p[k:]])), k) for k in range(1, len(p))]
                score, k = min(cuts)
                scored.append((-score, -a, " ".join(p).encode(), counted[p[:k]], counted[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:best], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


def corpus(rng, texts=300):
    """Made-up lines over few words, with set phrases, repeats and all kinds of separators."""
    words = [f"w{i}" for i in range(40)] + ["É", "Ab", "aB", "x\xa0y", "it's"]
    phrases = ["new york city hall", "so so so", "of the", "a b c d e f g", "the end. the end"]
    between = [" "] * 12 + ["\t", "  ", ", ", ".", "\n", "; ", "\r\n", "\x0b"]
    for _ in range(texts):
        parts = [rng.choice(phrases) if rng.random() < 0.2 else words[min(int(rng.expovariate(0.2)), 44)] for _ in range(rng.randrange(60))]
        yield rng.choice(["en", "en", "en", "de", None, "und"]), "".join(p + rng.choice(between) for p in parts)


def table(spark, rows):
    docs = documents(spark, [t for _, t in rows]).drop("lang")
    langs = spark.createDataFrame([(i, lang) for i, (lang, _) in enumerate(rows)], "doc_id BIGINT, lang STRING")
    # Columns that the operator names itself are no trouble.
    return docs.join(langs, "doc_id").withColumnsRenamed({"source": "word", "n_chars": "count"})


@pytest.mark.parametrize("slice_bytes, dense_pairs, max_ranked", [(1 << 22, 1 << 15, 1 << 20), (50, 3, 1 << 20), (700, 5, 7)])
def test_equals_plain_count(spark, monkeypatch, slice_bytes, dense_pairs, max_ranked):
    monkeypatch.setattr(module, "SLICE_BYTES", slice_bytes)
    monkeypatch.setattr(module, "DENSE_PAIRS", dense_pairs)
    rows = [*corpus(random.Random(5)), ("en", None), ("en", ""), ("en", " . \n"), ("fr", "mot")]
    got = collocations(table(spark, rows), least=8, best=30, max_ranked=max_ranked)
    assert got.columns == COLUMNS
    assert sorted(map(tuple, got.collect())) == plain(rows, 8, 30)


def test_slices_and_tiles():
    texts = [t for _, t in corpus(random.Random(6), 50)]
    whole = next(module.split_words(texts, "en", 5))
    assert module.count_cells(*(whole.ids[:0].astype(int),) * 2)[2].tolist() == []
    pairs = (whole.ids[:-1] % 3000).astype(int), (whole.ids[1:] % 3000).astype(int)
    first, second, counts = module.count_cells(*pairs)
    assert dict(zip(zip(first.tolist(), second.tolist()), counts.tolist())) == Counter(zip(*(p.tolist() for p in pairs)))


def test_no_frequent_phrases(spark):
    docs = documents(spark, ["one two three", None])
    assert collocations(docs).collect() == [] == collocations(docs.limit(0)).collect()


def test_large_counts_stay_exact(spark):
    """The products of a score pass 64 bits; the division keeps every digit."""
    a, n, left, right = 10**12 + 7, 3 * 10**14 + 1, 10**12 + 9, 5 * 10**12 + 3
    row = spark.createDataFrame([(a, n, [left, a], [right, a])], "count BIGINT, n BIGINT, heads ARRAY<BIGINT>, tails ARRAY<BIGINT>")
    assert row.select(module.lowest_cut().alias("c")).first().c.score == 1000 * a * n // (left * right)
