"""WARC archives: an exact round trip, revisits, and reads of selected records."""

import hashlib
import os

from rillet.llm import warc


def test_round_trip(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(warc, "_WINDOW", 300)
    long, other = "é\r\n\r\nWARC/1.1\r\n" * 90, "x" * 1000
    rows = [(1, "http://a/\n1", long), (5, "http://a/5", long), (3, None, long), (2, "u", None), (4, "u", ""), (6, "u", "small"),
            (7, "u", "small"), (8, "u", other), (8, "u", other), (9, "u", other[1:]), (None, "u", other), (10, "u", other[1:])]
    pages = spark.createDataFrame([(*r, "extra") for r in rows], "page_id BIGINT, url STRING, html STRING, digest STRING")
    folder = os.path.join(scratch_dir, "archives")
    warc.write_archives(pages.repartition(3), folder)
    index = warc.index_archives(spark, folder)
    got = warc.read_records(index).collect()
    refers = {1: 5, 3: 5}
    want = sorted((i or 0, len((h or "").encode()), hashlib.sha1((h or "").encode()).hexdigest(),
                   "revisit" if i in refers else "response", refers.get(i)) for i, _, h in rows)
    assert sorted((r.page_id or 0, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in got) == want
    assert {r.page_id: r.payload and bytes(r.payload).decode() for r in got}[5] == long
    picked = warc.read_records(index.filter("url = 'http://a/5'")).collect()
    assert [r.page_id for r in picked] == [5]


def test_empty_table(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "none")
    warc.write_archives(spark.createDataFrame([], "page_id BIGINT, url STRING, html STRING"), folder)
    assert warc.read_records(warc.index_archives(spark, folder)).collect() == []
