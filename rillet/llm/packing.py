"""Packing of tokenised documents into sequences of fixed capacity, by best-two-fit.

A sequence is filled greedily with the longest piece that still fits. Then its
shortest piece is given back whenever two unpacked pieces fill the place and
the gap more tightly. Pieces are dealt into groups of about ``GROUP_PIECES`` by
their row number, and each group is packed by one task from a table of counts
per length; a group leaves at most a few sequences partly filled.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.llm.tokens import text_encoder, tokenizer_file
from rillet.session import bound_text_batches, cut_lineage
from rillet.sources.tables import read_table

CAPACITY = 2048
END_ID = 0
GROUP_PIECES = 1 << 15
TOKENIZER = "word_bpe_49k.json"

_PIECES = T.ArrayType(T.StructType().add("piece", "integer").add("start", "long").add("length", "long")
                      .add("ids_crc32", "long"))


def pack_lengths(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence number and the offset of every piece; lengths lie between 1 and ``capacity``."""
    order = np.argsort(lengths, kind="stable")
    counts = np.bincount(lengths, minlength=capacity + 1)
    next_piece = np.cumsum(counts) - counts  # pieces of a length are handed out from here in ``order``
    sizes = np.arange(capacity + 1)
    sequence, offset = np.empty(len(lengths), dtype=np.int64), np.empty(len(lengths), dtype=np.int64)
    number, left = 0, len(lengths)
    while left:
        longest = np.maximum.accumulate(np.where(counts > 0, sizes, 0))  # longest piece of at most each size
        chosen, gap = [], capacity
        while size := int(longest[gap]):
            chosen.append(size)
            counts[size] -= 1
            gap -= size
            if not counts[size]:
                longest = np.maximum.accumulate(np.where(counts > 0, sizes, 0))
        while gap:
            room = gap + chosen[-1]
            first = np.flatnonzero(counts[:room // 2 + 1])
            second = longest[room - first]
            total = np.where((first == second) & (counts[first] < 2), 0, first + second)
            if not len(total) or total.max() <= chosen[-1]:
                break
            best = int(total.argmax())
            counts[chosen.pop()] += 1
            chosen += [int(first[best]), int(second[best])]
            counts[chosen[-1]] -= 1
            counts[chosen[-2]] -= 1
            gap = room - chosen[-1] - chosen[-2]
            chosen.sort(reverse=True)
            longest = np.maximum.accumulate(np.where(counts > 0, sizes, 0))
        at = 0
        for size in chosen:
            piece = order[next_piece[size]]
            next_piece[size] += 1
            sequence[piece], offset[piece] = number, at
            at += size
        left -= len(chosen)
        number += 1
    return sequence, offset


def pack(pieces: DataFrame, length: str = "length", capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with the added columns ``sequence_id`` and ``offset``.

    Every row is placed once, repeated rows too, and a sequence is filled without
    gaps from offset 0. Rows whose length is null or below 1 take no place and
    have null in both columns; a length above ``capacity`` is an error.
    """
    pieces = cut_lineage(pieces.drop("sequence_id", "offset"))
    groups = max(1, -(-pieces.count() // GROUP_PIECES))
    row = F.monotonically_increasing_id()
    dealt = cut_lineage(pieces.withColumn("_pack_group", F.pmod(F.xxhash64(row), F.lit(groups))))
    schema = T.StructType([*pieces.schema.fields, *T.StructType().add("sequence_id", "long").add("offset", "long")])

    def place(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches).drop_columns("_pack_group")
        sizes = table[length].cast(pa.int64()).fill_null(0).to_numpy()
        if len(sizes) and sizes.max() > capacity:
            raise ValueError(f"a piece of {sizes.max()} does not fit a sequence of {capacity}")
        placed = sizes > 0
        sequence, offset = np.zeros(len(sizes), dtype=np.int64), np.zeros(len(sizes), dtype=np.int64)
        sequence[placed], offset[placed] = pack_lengths(sizes[placed], capacity)
        table = table.append_column("sequence_id", pa.array(sequence + (key[0].as_py() << 32), mask=~placed))
        yield from table.append_column("offset", pa.array(offset, mask=~placed)).to_batches()

    return dealt.groupBy("_pack_group").applyInArrow(place, schema)


def token_pieces(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text",
                 capacity: int = CAPACITY) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32``: every document's ids and an end id, cut at ``capacity``.

    A null or empty text is the end id alone. Only documents longer than
    ``capacity`` are cut.
    """
    bound_text_batches(docs.sparkSession)

    @F.arrow_udf(_PIECES)
    def cut(texts: pa.Array) -> pa.Array:
        encoder, end = text_encoder(tokenizer), END_ID.to_bytes(4, "little")
        out = []
        for value in texts:
            ids = encoder.ids(value.as_py()) + end
            out.append([{"piece": i, "start": i * capacity, "length": len(part) // 4, "ids_crc32": zlib.crc32(part)}
                        for i, part in enumerate(ids[k:k + 4 * capacity] for k in range(0, len(ids), 4 * capacity))])
        return pa.array(out, pa.list_(pa.struct([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                                                 ("ids_crc32", pa.int64())])))

    return docs.select(F.col(doc_id).alias("doc_id"), F.explode(cut(text)).alias("p")).select("doc_id", "p.*")


def packed_documents(spark, base_dir: str) -> DataFrame:
    """Places of all documents of the corpus in training sequences of 2048 tokens."""
    return pack(token_pieces(read_table(spark, base_dir, "documents"), tokenizer_file(TOKENIZER)))
