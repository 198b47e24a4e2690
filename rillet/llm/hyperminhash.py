"""HyperMinHash signatures: minimum hashes kept as leading zeros and mantissa bits.

A set's hashes are dealt into ``REGISTERS`` buckets by their top bits. Of each
bucket's smallest remaining hash a register keeps the number of leading zeros (6
bits) and the ``MANTISSA`` bits after the first one, 16 bits instead of 64. An
empty bucket borrows the register of a filled one, marked by the distance. Every
bucket asks the others in a random order of its own, so in a small set each hash
fills registers all over the signature, and one changed hash changes only its share.
Equal registers estimate the Jaccard similarity once the share that
would agree by accident is taken out.
"""

from __future__ import annotations

import numpy as np

from rillet.llm.shingles import mix

BANDS, ROWS = 42, 6
BUCKET_BITS, MANTISSA = 8, 10
REGISTERS = BANDS * ROWS
# Expected share of equal registers between unrelated sets: minima of similar
# sets fall into few leading-zero classes, within which the mantissa decides.
CHANCE = 1 / (3 << MANTISSA)
_SLOTS = np.arange(1 << BUCKET_BITS, dtype=np.uint64)


def _turns() -> np.ndarray:
    """Row by row for each bucket: its turn to be asked by every slot, above the bucket's number; a slot asks its own first."""
    chance = mix(np.arange(1, 1 + len(_SLOTS) ** 2, dtype=np.uint64)).reshape(len(_SLOTS), -1)
    np.fill_diagonal(chance, 0)
    turns = chance.argsort(axis=0).argsort(axis=0)
    return (turns << BUCKET_BITS | np.arange(len(_SLOTS))[:, None]).astype(np.uint16)


_TURNS = _turns()


def registers(hashes: np.ndarray) -> np.ndarray:
    """The ``REGISTERS`` 16-bit registers of a non-empty sorted set of 64-bit hashes, band by band."""
    buckets = (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
    first = np.ones(len(hashes), dtype=bool)
    first[1:] = buckets[1:] != buckets[:-1]
    filled, least = buckets[first], hashes[first] << np.uint64(BUCKET_BITS)
    # float64 holds the leading bits: its exponent gives the leading zeros, its fraction the mantissa.
    bits = np.maximum(least >> np.uint64(11), np.uint64(1)).astype(np.float64).view(np.uint64)
    zeros = np.uint64(1023 + 52) - (bits >> np.uint64(52))
    value = (zeros << np.uint64(MANTISSA)) | ((bits >> np.uint64(52 - MANTISSA)) & np.uint64((1 << MANTISSA) - 1))
    lender = _TURNS[filled].min(axis=0) & np.uint16(len(_SLOTS) - 1)
    distance = (lender - _SLOTS) % np.uint64(len(_SLOTS))
    borrowed = (value[np.searchsorted(filled, lender)] + distance * np.uint64(40503)).astype(np.uint16)
    return borrowed[:REGISTERS]


def similarity(equal_share: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity from the share of equal registers, less chance collisions."""
    return np.clip((equal_share - CHANCE) / (1 - CHANCE), 0, 1)
