"""Byte-level BPE encoding and decoding with a contiguous array of ranks per word.

A text is split by the tokenizer's own word pattern. A word starts as single
bytes; beside its parts stands the rank of every adjacent pair. The smallest rank
is looked for again and again, the border there deleted and the two ranks beside it
renewed. Short words of equal length do this together, one row each of a matrix.
The scan is quadratic in a word's length, so long words keep their ranks in a heap.
"""

from __future__ import annotations

import heapq
import json
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.tokens import byte_alphabet, tokenizer_file
from rillet.sources.tables import read_table

TOKENIZER = "byte_bpe_50k.json"
# Words up to this many bytes are merged in the plain array.
SHORT_WORD = 64
# Texts are encoded in parts of about this many characters, which bounds the list of words.
PART_CHARS = 1 << 21
# Words whose ids a Python worker keeps, before those not used again go.
MAX_WORDS = 400_000

# The word pattern that byte-level vocabularies of this kind are trained with.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# The same for texts of Latin-1 characters alone, with its classes written out: the standard module is twice as fast.
_BLANK, _LETTER, _NUMBER = "\t-\r \x85\xa0", "A-Za-zªµºÀ-ÖØ-öø-ÿ", "0-9²³¹¼-¾"
LATIN_WORDS = re.compile(f"'(?:[stmd]|re|ve|ll)| ?[{_LETTER}]+| ?[{_NUMBER}]+| ?[^{_BLANK}{_LETTER}{_NUMBER}]+"
                         f"|[{_BLANK}]+(?![^{_BLANK}])|[{_BLANK}]+")
_WIDE = re.compile("[^\0-\xff]")
# A blank before a solid character always opens a word, so text can be cut there.
_CUT = re.compile(r" (?=\S)")
_NO_RANK = 1 << 40


class BytePairs:
    """Encoder and decoder of one tokenizer file, with the ids of words that came before."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        splitter = settings["pre_tokenizer"] or {}
        if settings["normalizer"] or splitter.get("type") != "ByteLevel" or splitter["add_prefix_space"] or not splitter["use_regex"]:
            raise ValueError(f"{path} is not a plain byte-level vocabulary")
        byte = {c: b for b, c in byte_alphabet().items()}

        def raw(token: str) -> bytes:
            return bytes(map(byte.__getitem__, token)) if all(c in byte for c in token) else token.encode()

        model = settings["model"]
        ids = {raw(token): number for token, number in model["vocab"].items()}
        merges = [[raw(part) for part in (m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
        self.added = {t["content"]: t["id"] for t in settings["added_tokens"]}
        self.added_pattern = re.compile("|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) or r"(?!)")
        tokens = {number: token for token, number in ids.items()} | {n: raw(t) for t, n in self.added.items()}
        # By id, with an empty one at the end for all ids beyond.
        self.tokens = pa.array([tokens.get(n, b"") for n in range(max(tokens) + 2)], pa.large_binary())
        self.bytes = np.array([ids[bytes([b])] for b in range(256)])
        self.width = max(ids.values()) + 1
        self.merged = np.array([ids[a + b] for a, b in merges])
        pairs = np.array([ids[a] * self.width + ids[b] for a, b in merges])
        self.rank_of = dict(zip(pairs.tolist(), range(len(pairs))))
        self.order = np.argsort(pairs)
        self.pairs = pairs[self.order]
        self.byte_ranks = self._ranks(self.bytes[:, None], self.bytes)
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair = left * self.width + right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.order[at], _NO_RANK)

    def _short_words(self, words: list[bytes]) -> list[bytes]:
        """Ids of words of one length. Every row that still merges loses one part per turn, so rows stay equally long."""
        raw = np.frombuffer(b"".join(words), dtype=np.uint8).reshape(len(words), -1)
        parts = self.bytes[raw]
        done: list = [None] * len(words)
        numbers, ranks = np.arange(len(words)), self.byte_ranks[raw[:, :-1], raw[:, 1:]]
        while True:
            at = ranks.argmin(axis=1) if ranks.shape[1] else np.zeros(len(numbers), dtype=np.int64)
            least = ranks[np.arange(len(numbers)), at] if ranks.shape[1] else np.full(len(numbers), _NO_RANK)
            ended = least == _NO_RANK
            size, packed = 4 * parts.shape[1], parts[ended].astype("<u4").tobytes()
            for row, number in enumerate(numbers[ended].tolist()):
                done[number] = packed[row * size:(row + 1) * size]
            numbers, parts, ranks, at, least = (x[~ended] for x in (numbers, parts, ranks, at, least))
            rows = np.arange(len(numbers))
            if not len(rows):
                return done
            parts[rows, at] = self.merged[least]
            border = np.ones(parts.shape, dtype=bool)
            border[rows, at + 1] = False
            parts = parts[border].reshape(len(rows), -1)
            border = np.ones(ranks.shape, dtype=bool)
            border[rows, at] = False
            ranks = ranks[border].reshape(len(rows), -1)
            for beside in (at - 1, at):
                inside = (beside >= 0) & (beside < ranks.shape[1])
                row, place = rows[inside], beside[inside]
                ranks[row, place] = self._ranks(parts[row, place], parts[row, place + 1])

    def _long_word(self, word: bytes) -> bytes:
        """Ids of one word; the heap holds ``rank, place`` of pairs, and entries of pairs that changed since are skipped."""
        size = len(word)
        parts = array("q", self.bytes[np.frombuffer(word, dtype=np.uint8)].tolist())
        after, before = array("q", range(1, size + 1)), array("q", range(-1, size - 1))
        ranks = array("q", [self.rank_of.get(a * self.width + b, _NO_RANK) for a, b in zip(parts, parts[1:])] + [_NO_RANK])
        heap = [rank * size + at for at, rank in enumerate(ranks) if rank != _NO_RANK]
        heapq.heapify(heap)
        while heap:
            rank, at = divmod(heapq.heappop(heap), size)
            if ranks[at] != rank:
                continue
            gone = after[at]
            parts[at], parts[gone], ranks[gone] = self.merged[rank], -1, _NO_RANK
            after[at] = after[gone]
            if after[at] < size:
                before[after[at]] = at
            for left in (before[at], at):
                if left >= 0:
                    right = after[left]
                    ranks[left] = self.rank_of.get(parts[left] * self.width + parts[right], _NO_RANK) if right < size else _NO_RANK
                    if ranks[left] != _NO_RANK:
                        heapq.heappush(heap, ranks[left] * size + left)
        return array("I", [part for part in parts if part >= 0]).tobytes()

    def _learn(self, words: set[str]) -> None:
        """Keep the ids of new ``words``."""
        again = words & self.older.keys()
        self.known.update(zip(again, map(self.older.__getitem__, again)))
        by_length: dict[int, list[str]] = {}
        for word in words - again:
            by_length.setdefault(len(word.encode()), []).append(word)
        for length, same in by_length.items():
            raw = [word.encode() for word in same]
            self.known.update(zip(same, self._short_words(raw) if length <= SHORT_WORD else map(self._long_word, raw)))

    def _plain(self, texts: list[str]) -> list[bytes]:
        """Ids of texts without added tokens."""
        split = [(WORDS if _WIDE.search(text) else LATIN_WORDS).findall(text) for text in texts]
        if len(self.known) > MAX_WORDS:
            self.older, self.known = self.known, {}
        self._learn(set().union(*split).difference(self.known))
        return [b"".join(map(self.known.__getitem__, words)) for words in split]

    def _pieces(self, text: str) -> Iterator[str | bytes]:
        """A text in parts of bounded length, cut where a word starts, and the ids of added tokens between them."""
        start = 0
        for added in [*self.added_pattern.finditer(text), None]:
            end = added.start() if added else len(text)
            while end - start > PART_CHARS and (cut := _CUT.search(text, start + PART_CHARS, end)):
                yield text[start:cut.start()]
                start = cut.start()
            yield text[start:end]
            if added:
                yield self.added[added.group()].to_bytes(4, "little")
                start = added.end()

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Ids of each whole text as little-endian unsigned 32-bit integers; nothing for null.

        Added tokens that stand in a text, such as an end mark, get their own id.
        """
        held, size = [], 0

        def flush() -> Iterator[bytes]:
            ids = iter(self._plain([part for parts in held for part in parts if isinstance(part, str)]))
            for parts in held:
                yield b"".join([next(ids) if isinstance(part, str) else part for part in parts])

        for text in texts:
            if len(text or "") > PART_CHARS:
                yield from flush()
                held, size = [], 0
                yield b"".join([self._plain([p])[0] if isinstance(p, str) else p for p in self._pieces(text)])
                continue
            held.append(list(self._pieces(text or "")))
            size += len(text or "")
            if size > PART_CHARS:
                yield from flush()
                held, size = [], 0
        yield from flush()

    def decode(self, ids: bytes | None) -> str:
        """The text of encoded ids; ids outside the vocabulary are skipped and broken characters replaced."""
        if not ids:
            return ""
        numbers = np.minimum(np.frombuffer(ids, dtype="<u4"), len(self.tokens) - 1)
        _, ends, data = self.tokens.take(pa.array(numbers)).buffers()
        size = np.frombuffer(ends, dtype=np.int64)[len(numbers)]
        return str(memoryview(data)[:size], "utf-8", "replace") if size else ""


@lru_cache(maxsize=2)
def byte_pairs(path: str) -> BytePairs:
    """One encoder per tokenizer file and Python worker."""
    return BytePairs(path)


def coded(text: str, tokenizer: str) -> Column:
    """The ``ids`` of a text column, as :meth:`BytePairs.encode` packs them, and the text ``decoded`` from them.

    One call does both: with a second one on the result of the first, Spark would encode every text twice.
    """
    @F.arrow_udf("ids binary, decoded string")
    def both(texts: pa.Array) -> pa.Array:
        coder = byte_pairs(tokenizer)
        ids = pa.array(coder.encode(t.as_py() for t in texts), pa.binary(), size=len(texts))
        decoded = pa.array((coder.decode(i.as_py()) for i in ids), pa.string(), size=len(texts))
        return pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])
    return both(text)


def coding_digest(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256``: every text encoded, and its ids decoded again.

    One row per row of ``docs``, repeated rows and null ids too; a null text is
    an empty one. Other columns of ``docs`` are ignored.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), coded(text, tokenizer).alias("coded"))
    return rows.select("doc_id", (F.octet_length("coded.ids") / 4).cast("bigint").alias("n_tokens"),
                       F.sha2("coded.ids", 256).alias("ids_sha256"), F.sha2("coded.decoded", 256).alias("decoded_sha256"))


def coded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents of the corpus, encoded and decoded again."""
    return coding_digest(read_table(spark, base_dir, "documents"), tokenizer_file(TOKENIZER))
