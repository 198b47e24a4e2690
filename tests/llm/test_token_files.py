"""Token files: an exact round trip, access to single documents, and damage found by the checksums."""

import glob
import os
import zlib

import numpy as np
import pytest
import zstandard
from tokenizers import Tokenizer

from rillet.llm import token_files
from rillet.llm.tokens import tokenizer_file
from tests.llm.rows import documents


def test_round_trip(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(token_files, "FRAME_IDS", 50)
    name = tokenizer_file("byte_bpe_50k.json")
    texts = [None, "", "One two.\n\nThree  four ", "é" * 3000] + [f"text number {i}\n" * (i % 7) for i in range(200)]
    rows = [(7 * i % 211, t) for i, t in enumerate(texts)] + [(500, "twice"), (500, "twice"), (None, "no id")]
    folder = os.path.join(scratch_dir, "tokens")
    got = token_files.token_file_digest(documents(spark, rows), folder, name).collect()
    tokenizer, start, want = Tokenizer.from_file(name), 0, []
    for i, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        want.append((i, start, len(ids), zlib.crc32(np.array(ids, dtype="<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, got), key=lambda r: r[1]) == want
    some = {r.doc_id: r.ids for r in token_files.read_token_files(spark, folder, {14, 500, 9999}).collect()}
    assert set(some) == {14, 500} and zlib.crc32(some[14]) == next(w[3] for w in want if w[0] == 14)

    path = max(glob.glob(f"{folder}/part-*"), key=os.path.getsize)
    data = bytearray(open(path, "rb").read())
    assert zstandard.ZstdDecompressor().stream_reader(bytes(data), read_across_frames=True).read()
    data[40] ^= 1
    broken = os.path.join(scratch_dir, "broken")
    open(broken, "wb").write(data)
    with pytest.raises((ValueError, zstandard.ZstdError)):
        list(token_files.decode_file(broken))


def test_empty_table(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "none")
    assert token_files.token_file_digest(documents(spark, []), folder, tokenizer_file("byte_bpe_50k.json")).collect() == []


def test_files_follow_by_number_beyond_five_digits(spark):
    names = ["part-00002-a.txt", "part-99999-a.txt", "part-100000-a.txt", "part-100001-a.txt"]
    rows = [(f"file:/tokens/{name}", 10 * i + k, 5 * k, 5, 0) for i, name in enumerate(names) for k in range(2)]
    table = spark.createDataFrame(rows[::-1], "file STRING, doc_id BIGINT, before BIGINT, n_tokens BIGINT, ids_crc32 BIGINT")
    got = [r.start for r in token_files.document_starts(table).orderBy("doc_id").collect()]
    assert got == [5 * n for n in range(8)]
