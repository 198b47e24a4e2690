"""Byte-pair coding: equal to the tokenizers library on odd texts, whole round trips, odd rows."""

import hashlib
import random
from array import array

import pytest
from tokenizers import Tokenizer

from rillet.llm.byte_pairs import PART_CHARS, TOKENIZER, BytePairs, coding_digest
from rillet.llm.tokens import tokenizer_file
from tests.llm.rows import documents

# Made up for the tests: letters with contractions, digits, marks, every kind of blank, and wide characters.
LETTERS = " \n\t\r'stremlvd ABCabc  019.,!?é ßñ　\x85\xa0\x1c\x1fあ漢😀"


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_file(TOKENIZER))


@pytest.fixture(scope="module")
def coder():
    return BytePairs(tokenizer_file(TOKENIZER))


def expected(library, text):
    return array("I", library.encode(text or "", add_special_tokens=False).ids).tobytes()


def check(library, coder, texts):
    coded = list(coder.encode(texts))
    assert coded == [expected(library, t) for t in texts]
    assert [coder.decode(ids) for ids in coded] == [t or "" for t in texts]


def test_random_texts(library, coder):
    rng = random.Random(3)
    check(library, coder, ["".join(rng.choices(LETTERS, k=rng.randrange(40))) for _ in range(5000)])


def test_every_kind_of_character(library, coder):
    check(library, coder, [f"a{chr(c)}b 1{chr(c)}{chr(c)} x" for c in range(0x3100)])


def test_long_words_and_added_tokens(library, coder):
    rng = random.Random(4)
    words = ["a" * 5000, "ab" * 3000, " " * 4000, "\n" * 500 + "a", "x <|endoftext|> a<|endoftext|>", None, ""]
    check(library, coder, words + ["".join(rng.choices("etaoin", k=3000)) for _ in range(10)])


def test_texts_longer_than_a_part(library, coder):
    rng = random.Random(5)
    text = " ".join("".join(rng.choices("etaoin\n", k=9)) for _ in range(PART_CHARS // 4))
    check(library, coder, ["before", text, "after"])


def test_broken_ids(coder, library):
    ids = array("I", [coder.bytes[0xC3], 10**6, 65])
    assert coder.decode(ids.tobytes()) == library.decode(list(ids), skip_special_tokens=False)


def test_digest_of_odd_rows(spark, library):
    docs = documents(spark, [(1, "One text."), (1, "One text."), (2, None), (None, ""), (3, "two\n\n lines ")])
    docs = docs.withColumnRenamed("source", "ids").withColumnRenamed("lang", "n_tokens")
    got = sorted((tuple(r) for r in coding_digest(docs, tokenizer_file(TOKENIZER)).collect()), key=repr)
    rows = [(1, "One text."), (1, "One text."), (2, ""), (None, ""), (3, "two\n\n lines ")]
    assert got == sorted(((i, len(expected(library, t)) // 4, hashlib.sha256(expected(library, t)).hexdigest(),
                           hashlib.sha256(t.encode()).hexdigest()) for i, t in rows), key=repr)
    assert coding_digest(docs.limit(0), tokenizer_file(TOKENIZER)).collect() == []


def test_texts_are_encoded_once(spark, capsys):
    coding_digest(documents(spark, ["One text."]), tokenizer_file(TOKENIZER)).explain()
    calls = [line for line in capsys.readouterr().out.splitlines() if "ArrowEvalPython" in line]
    assert len(calls) == 1 and calls[0].count("(text#") == 1
