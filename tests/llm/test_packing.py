"""Packing: every piece placed once without gaps, in nearly as few sequences as the tokens need."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from rillet.llm.packing import pack, pack_lengths, token_pieces
from rillet.llm.tokens import TextEncoder, tokenizer_file
from tests.llm.rows import documents


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_chunked_ids_equal_the_tokenizer(name):
    rng = random.Random(5)
    parts = ["a", "B", "é", "'s", "'ll", " ", "  ", "\n", "\t", "\xa0", "!", "...", "12", "<|endoftext|>", "İ", "Σ",
             "日本", "\0", "\x1c", "́", "_", "'", "\r\n", "THE", "the", "²"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(12))) for _ in range(5000)]
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    tokenizer.encode_special_tokens = True
    encoder = TextEncoder(tokenizer_file(name))
    for text in texts:
        want = tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.ids(text), dtype="<u4").tolist() == want, repr(text)


def check_places(rows, capacity):
    held = defaultdict(list)
    for length, sequence, offset in rows:
        held[sequence].append((offset, length))
    for places in held.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= capacity
    return len(held)


@pytest.mark.parametrize("seed", range(4))
def test_sequences_are_few_and_gapless(seed):
    rng = np.random.default_rng(seed)
    lengths = np.minimum(rng.geometric(0.003, 3000), 1000)
    sequence, offset = pack_lengths(lengths, 1000)
    used = check_places(zip(lengths, sequence, offset), 1000)
    assert used <= -(-lengths.sum() // 1000) + max(1, used // 50)


def test_two_pieces_replace_the_smallest():
    sequence, _ = pack_lengths(np.array([6, 3, 2, 2]), 10)
    assert sequence[0] == sequence[2] == sequence[3] != sequence[1]


def test_pieces_and_places_of_documents(spark):
    texts = [None, "", "one two", "One  TWO", "word " * 5000]
    docs = documents(spark, texts).withColumnRenamed("lang", "piece")
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    rows = pack(token_pieces(docs, tokenizer_file("word_bpe_49k.json"))).collect()
    check_places([(r.length, r.sequence_id, r.offset) for r in rows], 2048)
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        mine = sorted((r.piece, r.start, r.length, r.ids_crc32) for r in rows if r.doc_id == i)
        cut = [ids[k:k + 2048] for k in range(0, len(ids), 2048)]
        assert mine == [(n, 2048 * n, len(c), zlib.crc32(np.array(c, dtype="<u4").tobytes())) for n, c in enumerate(cut)]


def test_odd_lengths_and_empty_table(spark):
    rows = pack(spark.createDataFrame([(1, None), (2, 0), (3, 5), (3, 5)], "id INT, length INT")).collect()
    assert sorted((r.id, r.offset) for r in rows if r.offset is not None) == [(3, 0), (3, 5)]
    assert len(rows) == 4
    assert pack(spark.createDataFrame([], "id INT, length INT")).collect() == []
