"""Sets of hashed word shingles, computed on blocks of UTF-8 bytes.

Words are runs of bytes outside space and tab to carriage return, with A-Z
lower-cased. A word's hash comes from prefix sums of ``code(byte) * BASE**position``
modulo 2**64, so every word of a block is hashed by a few numpy operations; a
shingle mixes the hashes of its words in order. A text with fewer words than a
shingle holds has one shingle, its whole word sequence; a text without words has
none.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

from rillet.llm.blocks import BLOCK_BYTES, text_blocks

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (a multiply and shift finaliser)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _byte_tables() -> tuple[np.ndarray, np.ndarray]:
    codes = np.arange(256)
    lower = np.where((codes >= 65) & (codes <= 90), codes + 32, codes)
    blank = (codes == 32) | ((codes >= 9) & (codes <= 13))
    return mix(lower.astype(np.uint64) + np.uint64(0x5851F42D4C957F2D)), blank


_CODE, _BLANK = _byte_tables()


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, _BASE, dtype=np.uint64), np.full(size, _BASE_INVERSE, dtype=np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the bytes of each span of ``data``, with A-Z lower-cased."""
    up, down = _powers(1 << max(20, int(len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_CODE[data] * up[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a block in order, and each text's first word's index (plus the end)."""
    solid = ~_BLANK[data]
    edge = np.empty(len(data) + 1, dtype=bool)
    edge[:-1] = solid
    edge[-1] = False
    first = solid.copy()
    first[1:] &= ~solid[:-1]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    first[cuts] = solid[cuts]
    starts = np.flatnonzero(first)
    last = solid & ~edge[1:]
    last[cuts - 1] = solid[cuts - 1]
    ends = np.flatnonzero(last) + 1
    return span_hashes(data, starts, ends), np.searchsorted(starts, offsets)


def _long_text_hashes(data: np.ndarray) -> np.ndarray:
    """Hashes of all words of one long text, read in parts that end at blanks."""
    parts, start = [], 0
    while start < len(data):
        stop = start + BLOCK_BYTES
        while stop < len(data) and not _BLANK[data[stop]]:
            stop += 1
        part = data[start:stop]
        parts.append(word_hashes(part, np.array([0, len(part)]))[0])
        start = stop
    return np.concatenate(parts)


def _long_text_set(data: np.ndarray, words: int) -> np.ndarray:
    """The shingle set of one long text, joined from parts that overlap by all but one word of a shingle."""
    hashes, found = _long_text_hashes(data), []
    for start in range(0, max(len(hashes) - words + 1, 1), BLOCK_BYTES):
        part = hashes[start:start + BLOCK_BYTES + words - 1]
        found += _sets(part, np.array([0, len(part)]), words)
    return np.unique(np.concatenate(found))


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes (uint64) of every text; null texts have none."""
    sets: list[np.ndarray] = []
    for data, offsets in text_blocks(texts):
        long = len(offsets) == 2 and len(data) > BLOCK_BYTES
        sets += [_long_text_set(data, words)] if long else _sets(*word_hashes(data, offsets), words)
    return sets


def _sets(hashes: np.ndarray, first: np.ndarray, words: int) -> list[np.ndarray]:
    """Shingle sets of texts whose words start at the places ``first`` of ``hashes``."""
    sets: list[np.ndarray] = []
    rolled = np.zeros(max(len(hashes) - words + 1, 0), dtype=np.uint64)
    for i in range(words):
        rolled = (rolled + hashes[i:i + len(rolled)]) * np.uint64(_BASE)
    rolled = mix(rolled)
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= words:
            sets.append(np.unique(rolled[a:b - words + 1]))
        elif b > a:
            whole = np.uint64(b - a)
            with np.errstate(over="ignore"):
                for h in hashes[a:b]:
                    whole = (whole + h) * np.uint64(_BASE)
            sets.append(mix(np.array([whole], dtype=np.uint64)))
        else:
            sets.append(np.zeros(0, dtype=np.uint64))
    return sets
