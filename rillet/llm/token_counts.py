"""Token counts under a unigram vocabulary, without building the tokens.

An Aho-Corasick automaton lists every vocabulary piece that ends at each
character; a Viterbi pass keeps the best score and its number of tokens. Of equal
scores the longest last piece wins, as in tokenizers that visit start
positions from left to right. No piece goes past a word's end, so words are
counted once each and a text's count is a sum.
"""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.llm.tokens import MAX_CHUNKS, _Chunks, tokenizer_file
from rillet.sources.tables import read_table

VOCABULARY = "piece_bpe_32k.model"
# A character outside the vocabulary scores this much less than the worst piece.
UNKNOWN_PENALTY = 10.0
_SPACE = "▁"
_WORD = re.compile(f"{_SPACE}*[^{_SPACE}]+|{_SPACE}+")


class UnigramCounter:
    """Counts tokens for ``pieces``, pairs of a piece and its score; unknown characters count one token per byte."""

    def __init__(self, pieces: list[tuple[str, float]]):
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            if _SPACE in piece.lstrip(_SPACE):
                raise ValueError(f"piece {piece!r} goes past a word's end")
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(score for _, score in pieces) - UNKNOWN_PENALTY
        self.words = _Chunks(self._count)
        self.after_space = _Chunks(lambda word: self._count(_SPACE + word))

    def _count(self, word: str) -> int:
        best: list[float | None] = [0.0] + [None] * len(word)
        tokens, single = [0] * (len(word) + 1), bytearray(len(word) + 1)
        done = 0

        def close(end: int) -> None:
            """Settle positions up to ``end``, where a character without a piece of its own may stand alone."""
            nonlocal done
            while done < end:
                done += 1
                if not single[done]:
                    score = best[done - 1] + self.unknown
                    if best[done] is None or score > best[done]:
                        best[done], tokens[done] = score, tokens[done - 1] + len(word[done - 1].encode())

        for last, (length, score) in self.automaton.iter(word):
            end = last + 1
            close(end - 1)
            score += best[end - length]
            single[end] |= length == 1
            if best[end] is None or score > best[end]:
                best[end], tokens[end] = score, tokens[end - length] + 1
        close(len(word))
        return tokens[-1]

    def count(self, text: str | None) -> int:
        """Tokens of a text with a space put before it; 0 for null and empty ones."""
        if not text:
            return 0
        self.after_space.trim(MAX_CHUNKS)
        self.words.trim(MAX_CHUNKS)
        if "  " in text or text[0] == " " or text[-1] == " " or _SPACE in text:
            return sum(map(self.words.__getitem__, _WORD.findall(_SPACE + text.replace(" ", _SPACE))))
        return sum(map(self.after_space.__getitem__, text.split(" ")))


def read_vocabulary(path: str) -> list[tuple[str, float]]:
    """The ordinary pieces of a sentencepiece model and their scores."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())
            if not (model.is_unknown(i) or model.is_control(i) or model.is_byte(i) or model.is_unused(i))]


@lru_cache(maxsize=1)
def unigram_counter(path: str) -> UnigramCounter:
    """One counter per vocabulary file and Python worker."""
    return UnigramCounter(read_vocabulary(path))


def token_count(text: str, vocabulary: str) -> Column:
    """Number of tokens of a whole text column under the pieces and scores in the file ``vocabulary``."""
    @F.arrow_udf(T.LongType())
    def count(texts: pa.Array) -> pa.Array:
        counter = unigram_counter(vocabulary)
        return pa.array([counter.count(t.as_py()) for t in texts], pa.int64())

    return count(text)


def counted_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token count of every document of the corpus."""
    return read_table(spark, base_dir, "documents").select(
        "doc_id", token_count("text", tokenizer_file(VOCABULARY)).alias("n_tokens"))
