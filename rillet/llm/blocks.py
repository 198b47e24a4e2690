"""Texts of an Arrow array as flat byte arrays, in blocks of bounded size.

Per-character work over a corpus is done on whole blocks of UTF-8 bytes with
numpy instead of one Python string at a time. A block holds about
``BLOCK_BYTES`` of text (one longer text makes a block of its own), so the
working arrays stay small whatever the Arrow batch size is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``(data, offsets)``: text ``i`` of a block is ``data[offsets[i]:offsets[i + 1]]``.

    Null texts count as empty ones.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1] \
        if len(texts) else np.zeros(1, dtype=np.int64)
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer is not None and data_buffer.size \
        else np.zeros(0, dtype=np.uint8)
    start = 0
    while start < len(texts):
        stop = int(np.searchsorted(offsets, offsets[start] + block_bytes, side="right")) - 1
        stop = min(max(stop, start + 1), len(texts))
        yield data[offsets[start]:offsets[stop]], offsets[start:stop + 1] - offsets[start]
        start = stop
