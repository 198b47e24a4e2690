"""Small corpora made up for the tests."""

from __future__ import annotations

import random

DOCUMENTS = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"


def documents(spark, texts, sources=None):
    """A documents table with one row per text; ids count up from 0 unless pairs (id, text) are given."""
    pairs = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
    rows = [(i, t, "en", sources[n] if sources else f"s{n % 3}", len(t or "")) for n, (i, t) in enumerate(pairs)]
    return spark.createDataFrame(rows, DOCUMENTS)


def prose(rng: random.Random, words: int, vocabulary: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(words)]
