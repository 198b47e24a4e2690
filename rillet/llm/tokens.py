"""Token ids of whole texts from a ``tokenizers`` file, with repeated chunks encoded once.

A tokenizer that splits text at white space before merging gives a chunk of
text the same ids wherever it stands. Texts are therefore cut at places where
the tokenizer's own split rule always cuts; a chunk's ids are kept as
little-endian 32-bit bytes in a table of bounded size, and a text's ids are its
chunks' bytes joined.
"""

from __future__ import annotations

import os
import re
import string
from array import array
from functools import lru_cache

# Chunks kept per Python worker; the table starts anew when it is full.
MAX_CHUNKS = 200_000
_WHITE = "\t-\r \x85\xa0  -     　"
_CHUNK = re.compile(f"[{_WHITE}]*[^{_WHITE}]+|[{_WHITE}]+")
_WIDE_BLANKS = re.compile(f"[{_WHITE}] |[{_WHITE}]\n")
# Texts of ASCII characters with none of these have no wide blanks, which is found faster than by the pattern.
_WIDE_SIGNS = ("  ", " \n", "\n ", "\n\n", "\t", "\v", "\f", "\r")
_ENDING = re.compile(r"(.*[A-Za-zÀ-ÖØ-öø-ÿ])([!-/:-@\[-`{-~]+)", re.DOTALL)
# Latin-1 words are normalised already, so the merge step can take them directly.
_WORD = re.compile("( ?)([A-Za-zÀ-ÖØ-öø-ÿ]+)")


def byte_alphabet() -> dict[int, str]:
    """Byte-level vocabularies write printable Latin-1 bytes as they are and shift the others past 255."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


_ALPHABET = byte_alphabet()


class _Chunks(dict):
    """Ids of chunks, encoded when first asked for; full tables keep the chunks used since the last time."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode
        self.older: dict[str, bytes] = {}

    def __missing__(self, chunk: str) -> bytes:
        ids = self.older.get(chunk)
        self[chunk] = ids = self.encode(chunk) if ids is None else ids
        return ids

    def trim(self, most: int) -> None:
        if len(self) > most:
            self.older = dict(self)
            self.clear()


class TextEncoder:
    """Encodes texts as the tokenizer in ``path`` does, without added special tokens.

    ``drops_white_space`` says whether the tokenizer removes white space (word
    pieces with word ends) or attaches it to the next word (byte level).
    A larger table of ``max_chunks`` saves time and takes memory.
    """

    def __init__(self, path: str, max_chunks: int = MAX_CHUNKS):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.max_chunks = max_chunks
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        self.drops_white_space = not self._encode(" \n")
        self.parts = _Chunks(self._encode)
        self.chunks = _Chunks(self._encode_chunk)

    def _encode(self, text: str) -> bytes:
        word = _WORD.fullmatch(text)
        if word:
            blank, letters = word.groups()
            if self.drops_white_space:
                blank, letters = "", letters.lower()
            if not letters.isascii():
                letters = "".join(map(_ALPHABET.__getitem__, letters.encode()))
            ids = [token.id for token in self.model.tokenize(_ALPHABET[32] + letters if blank else letters)]
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return array("I", ids).tobytes()

    def _encode_chunk(self, chunk: str) -> bytes:
        """Ids of a chunk as split by :meth:`ids`; a closing run of punctuation is always a token border."""
        word = chunk.rstrip(string.punctuation)
        if not self.drops_white_space and word.isascii() and word.isalpha():  # most chunks, without a pattern
            known = self.chunks.get(word)
            if known is None:
                known = array("I", [token.id for token in self.model.tokenize(_ALPHABET[32] + word)]).tobytes()
            return known + self.parts[chunk[len(word):]] if len(word) < len(chunk) else known
        if self.drops_white_space:
            chunk = chunk.lower() if chunk.isascii() else chunk
        elif chunk[:1] != "\n":
            chunk = " " + chunk
        match = _ENDING.fullmatch(chunk)
        if not match:
            return self._encode(chunk)
        word, ending = match.groups()
        known = self.chunks.get(word if self.drops_white_space else word[1:])
        return (self._encode(word) if known is None or word[:1] == "\n" else known) + self.parts[ending]

    def ids(self, text: str | None) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers; nothing for null."""
        if not text:
            return b""
        self.chunks.trim(self.max_chunks)
        self.parts.trim(self.max_chunks // 8)
        if self.drops_white_space:
            return b"".join(map(self.chunks.__getitem__, text.replace("\n", " ").split(" ")))
        if (not text.isascii() or any(map(text.__contains__, _WIDE_SIGNS))) and _WIDE_BLANKS.search(text):
            return b"".join(map(self.parts.__getitem__, _CHUNK.findall(text)))
        first, *rest = text.replace("\n", " \n").split(" ")
        return self.parts[first] + b"".join(map(self.chunks.__getitem__, rest))


@lru_cache(maxsize=2)
def text_encoder(path: str, max_chunks: int = MAX_CHUNKS) -> TextEncoder:
    """One encoder per tokenizer file and Python worker."""
    return TextEncoder(path, max_chunks)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
