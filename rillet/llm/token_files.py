"""Token ids on disk: independent zstandard frames with a seek table at the end.

A file is a valid zstandard stream. Each frame holds some documents (a header
with their ids and lengths, then their token ids) and can be decompressed alone.
A skippable frame lists the first document id of every frame, and the seek table
after it gives each frame's compressed and full size and a checksum (the low 32
bits of XXH64). Spark's text writer writes the frames, so its committer deals
with lost tasks on any file system; the separator that it puts after every row
is an empty skippable frame.
"""

from __future__ import annotations

import re
import struct
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.llm.tokens import text_encoder, tokenizer_file
from rillet.operators.joins import maybe_broadcast
from rillet.session import checkpoint_root, cut_lineage
from rillet.sources.tables import read_table

TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
FRAME_IDS = 1 << 18
# Chunks whose ids a worker keeps; encoding is most of the work and little else needs its memory.
ENCODED_CHUNKS = 400_000
# Magic numbers of the zstandard format: skippable frames, the seek table's frame, and its last four bytes.
_SKIPPABLE, _SEEK_FRAME, _SEEK_END = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
_SEPARATOR = struct.pack("<II", _SKIPPABLE, 0)


def _skippable(magic: int, content: bytes) -> bytes:
    return struct.pack("<II", magic, len(content)) + content


def encode_file(documents: Iterable[tuple[int | None, bytes]]) -> Iterator[bytes]:
    """The parts of a file of ``(doc_id, little-endian 32-bit ids)``, to be written with a separator after each."""
    seek, first_ids, held, size = [], [], [], 0
    compressor = zstandard.ZstdCompressor(level=3)

    def frame() -> bytes:
        ids = np.frombuffer(b"".join(i for _, i in held), dtype="<u4")
        width = 2 if not len(ids) or ids.max() < 1 << 16 else 4
        head = np.array([len(held), width], dtype="<i8").tobytes()
        keys = np.array([[d is None, d or 0, len(i) // 4] for d, i in held], dtype="<i8").tobytes()
        content = head + keys + ids.astype(f"<u{width}").tobytes()
        packed = compressor.compress(content)
        seek.append(struct.pack("<III", len(packed) + len(_SEPARATOR), len(content), xxhash.xxh64_intdigest(content) & 0xFFFFFFFF))
        first_ids.append(-1 << 63 if held[0][0] is None else held[0][0])
        return packed

    for doc_id, ids in documents:
        held.append((doc_id, ids))
        size += len(ids) // 4
        if size >= FRAME_IDS:
            yield frame()
            held, size = [], 0
    if held:
        yield frame()
    yield _skippable(_SKIPPABLE, np.array(first_ids, dtype="<i8").tobytes())
    yield _skippable(_SEEK_FRAME, b"".join(seek) + struct.pack("<IBI", len(seek), 0x80, _SEEK_END))


def open_shared(path: str) -> pa.NativeFile:
    """A file on any store that Arrow reaches, opened for reads at an offset."""
    system, inner = FileSystem.from_uri(re.sub("^file:/+", "/", path))
    return system.open_input_file(inner)


def decode_file(path: str, doc_ids: set[int] | None = None) -> Iterator[tuple[int | None, bytes, int]]:
    """``(doc_id, ids, ids before it in the file)``; only frames that may hold one of ``doc_ids`` are read.

    With ``doc_ids`` the last number counts from the start of the frame. A frame
    that does not match its checksum raises an error.
    """
    with open_shared(path) as file:
        end = file.size() - len(_SEPARATOR)
        frames, _, magic = struct.unpack("<IBI", file.read_at(9, end - 9))
        if magic != _SEEK_END:
            raise ValueError(f"{path} has no seek table")
        table = end - 9 - 12 * frames
        seek = np.frombuffer(file.read_at(12 * frames, table), dtype="<u4").reshape(frames, 3).astype(np.int64)
        firsts = np.frombuffer(file.read_at(8 * frames, table - 8 - len(_SEPARATOR) - 8 * frames), dtype="<i8")
        starts, before = np.cumsum(seek[:, 0]) - seek[:, 0], 0
        wanted = range(frames)
        if doc_ids is not None:
            asked = np.array(sorted(doc_ids), dtype=np.int64)
            lows, highs = np.searchsorted(asked, firsts), np.searchsorted(asked, [*firsts[1:], (1 << 63) - 1], side="right")
            wanted = np.flatnonzero(lows < highs).tolist()
        for n in wanted:
            raw = file.read_at(int(seek[n, 0]) - len(_SEPARATOR), int(starts[n]))
            content = zstandard.ZstdDecompressor().decompress(raw, max_output_size=int(seek[n, 1]))
            if xxhash.xxh64_intdigest(content) & 0xFFFFFFFF != seek[n, 2]:
                raise ValueError(f"frame {n} of {path} does not match its checksum")
            count, width = np.frombuffer(content, dtype="<i8", count=2).tolist()
            keys = np.frombuffer(content, dtype="<i8", count=3 * count, offset=16).reshape(count, 3)
            ids = np.frombuffer(content, dtype=f"<u{width}", offset=16 + 24 * count).astype("<u4").tobytes()
            at, before = 0, before if doc_ids is None else 0
            for missing, doc_id, length in keys.tolist():
                if doc_ids is None or not missing and doc_id in doc_ids:
                    yield None if missing else doc_id, ids[at:at + 4 * length], before
                at, before = at + 4 * length, before + length


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, doc_id: str = "doc_id", text: str = "text") -> None:
    """Encode every whole text, add the end id, and write files to ``folder`` in ascending order of ``doc_id``.

    A null text is encoded as an empty one. Rows without an id come first;
    repeated rows are all written. ``folder`` must not exist.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = text_encoder(tokenizer, ENCODED_CHUNKS), END_ID.to_bytes(4, "little")
        rows = ((i.as_py(), encoder.ids(t.as_py()) + end) for batch in batches for i, t in zip(*batch.columns))
        for part in encode_file(rows):
            yield pa.record_batch([pa.array([part], pa.binary())], ["part"])

    ordered = (docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
               .repartitionByRange(F.col("doc_id"), F.xxhash64("text")).sortWithinPartitions("doc_id"))
    (ordered.mapInArrow(encode, "part binary").select(F.col("part").cast("string"))
     .write.option("lineSep", _SEPARATOR.decode("ascii")).text(folder))


def read_token_files(spark: SparkSession, folder: str, doc_ids: set[int] | None = None) -> DataFrame:
    """``file, doc_id, before, ids`` of all documents in ``folder``, or of the few in ``doc_ids``."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                rows, size = [], 0
                for row in decode_file(path, doc_ids):
                    rows.append(row)
                    size += len(row[1])
                    if size > 8 << 20:
                        yield as_batch(path, rows)
                        rows, size = [], 0
                yield as_batch(path, rows)

    def as_batch(path: str, rows: list[tuple]) -> pa.RecordBatch:
        keys, ids, before = zip(*rows) if rows else ((), (), ())
        return pa.record_batch([pa.array([path] * len(rows), pa.string()), pa.array(keys, pa.int64()),
                                pa.array(before, pa.int64()), pa.array(ids, pa.binary())], ["file", "doc_id", "before", "ids"])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).select("path")
    return files.mapInArrow(decode, "file string, doc_id bigint, before bigint, ids binary")


def document_starts(rows: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` from rows that count only the ids ``before`` them in their ``file``.

    Files follow each other by their number, whose digits grow past five in large folders.
    """
    number = F.regexp_extract("file", r"part-(\d+)[^/]*$", 1).cast("bigint")
    sizes = rows.groupBy("file").agg(F.sum("n_tokens").alias("_size"))  # one row per file
    before = F.sum("_size").over(Window.orderBy(number, "file")) - F.col("_size")
    return rows.join(maybe_broadcast(sizes.select("file", before.alias("_offset"))), "file").select(
        "doc_id", (F.col("_offset") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


def token_file_digest(docs: DataFrame, folder: str, tokenizer: str) -> DataFrame:
    """Write ``docs`` to ``folder`` and return, from the files, each document's place, length and checksum."""
    write_token_files(docs, folder, tokenizer)
    return document_starts(cut_lineage(read_token_files(docs.sparkSession, folder).select(
        "file", "doc_id", "before", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))))


def tokenised_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token files of the whole corpus, read back."""
    return token_file_digest(read_table(spark, base_dir, "documents"),
                             f"{checkpoint_root(spark)}/tokens-{uuid.uuid4().hex}", tokenizer_file(TOKENIZER))
