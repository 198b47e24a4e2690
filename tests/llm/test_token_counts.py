"""Token counts against a unigram tokenizer over the same pieces and scores."""

import random

import pytest
from tokenizers import Tokenizer, models

from rillet.llm.token_counts import UnigramCounter, read_vocabulary, token_count
from rillet.llm.tokens import tokenizer_file
from tests.llm.rows import documents


def reference(pieces):
    extra = [("<unk>", 0.0)] + [(f"<0x{b:02X}>", 0.0) for b in range(256)]
    worst = min(s for _, s in pieces)
    return Tokenizer(models.Unigram(extra[:1] + [(p, worst) for p, _ in extra[1:]] + pieces, 0, True))


@pytest.mark.parametrize("small", [True, False])
def test_counts_equal_the_tokenizer(small):
    rng = random.Random(9)
    pieces = [(p, float(-rng.randrange(4))) for p in ["▁", "a", "b", "ab", "ba", "aab", "▁a", "▁ab", "abab", "▁▁", "bb"]] \
        if small else read_vocabulary(tokenizer_file("piece_bpe_32k.model"))
    tokenizer, counter = reference(pieces), UnigramCounter(pieces)
    letters = "aaabbb   c" if small else "etaoin  shr.,\néß日🙂▁THE"
    for _ in range(3000):
        text = "".join(rng.choice(letters) for _ in range(rng.randrange(1, 25)))
        assert counter.count(text) == len(tokenizer.encode("▁" + text.replace(" ", "▁")).ids), repr(text)


def test_unusual_rows(spark):
    docs = documents(spark, [None, "", "a" * 50_000]).withColumnRenamed("lang", "n_tokens")
    got = [r[0] for r in docs.select(token_count("text", tokenizer_file("piece_bpe_32k.model"))).collect()]
    assert got[:2] == [0, 0] and got[2] > 1000
