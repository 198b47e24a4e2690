"""WARC archives of web pages: written by Spark, indexed, and read by byte range.

Records are text rows that Spark's text writer ends with the two line breaks
that the format asks for, so its committer deals with lost tasks. Reading starts
with an index of every record's file, offset, length, address and digest; the
selected records are then fetched in offset order, neighbouring ones in one read.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.token_files import open_shared
from rillet.operators.joins import maybe_broadcast
from rillet.session import checkpoint_root, cut_lineage
from rillet.sources.tables import read_table

# Smaller payloads are stored again rather than referred to.
MIN_REVISIT_BYTES = 1000
_SEPARATOR = "\r\n\r\n"
_WINDOW = 1 << 20
# One read covers records up to this far apart and up to this many bytes.
_GAP, _RANGE = 1 << 16, 8 << 20
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_archives(pages: DataFrame, folder: str, captured_at: dt.datetime | None = None) -> None:
    """Write one record per row of ``pages`` (page_id, url, html) to new archives in ``folder``.

    Payloads are UTF-8; a null one is empty. Of the records with equal payloads
    of at least 1000 bytes the one with the largest ``page_id`` is a response and
    the others are revisits that name it. Rows that repeat that largest id are
    all responses, as are rows without an id.
    """
    date = (captured_at or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col("page_id").cast("bigint").alias("id"), F.col("url").alias("url"),
                        F.coalesce("html", F.lit("")).alias("payload"))
    rows = rows.withColumn("bytes", F.octet_length("payload")).withColumn("digest", F.sha1("payload"))
    copies = cut_lineage(rows.filter((F.col("bytes") >= MIN_REVISIT_BYTES) & F.col("id").isNotNull()).groupBy("digest")
                         .agg(F.max("id").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n"))
    rows = rows.join(maybe_broadcast(copies), "digest", "left")
    revisit = F.coalesce((F.col("id") != F.col("first")) & (F.col("bytes") >= MIN_REVISIT_BYTES), F.lit(False))

    def line(name: str, value) -> F.Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))

    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("bytes"), F.lit("\r\n\r\n"))
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("payload")))
    record = F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.coalesce(F.col("id").cast("string"), F.lit("")), F.lit(">"))),
        line("WARC-Date", F.lit(date)), line("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]", "")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        line("WARC-Refers-To", F.when(revisit, F.concat(F.lit("<urn:page:"), "first", F.lit(">")))),
        line("WARC-Profile", F.when(revisit, F.lit(_PROFILE))),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        line("Content-Length", F.octet_length(block).cast("string")), F.lit("\r\n"), block)
    rows.select(record.alias("record")).write.option("lineSep", _SEPARATOR).text(folder)


def _headers(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:] if ": " in line)


def _index_file(path: str) -> Iterator[tuple[str, int, int, str | None, str]]:
    """``(file, offset, length, url, digest)`` of each record of one archive, skipping over long payloads."""
    with open_shared(path) as file:
        end, at, window, base = file.size(), 0, b"", 0
        while at < end:
            stop, size = window.find(_SEPARATOR.encode(), at - base) if base <= at < base + len(window) else -1, _WINDOW
            while stop < 0:
                window, base = file.read_at(min(size, end - at), at), at
                stop, size = window.find(_SEPARATOR.encode()), 2 * size
                if stop < 0 and size > 2 * (end - at):
                    raise ValueError(f"{path} holds no complete record at byte {at}")
            head = _headers(window[at - base:stop])
            length = stop - (at - base) + len(_SEPARATOR) + int(head["Content-Length"])
            yield path, at, length, head.get("WARC-Target-URI"), head["WARC-Payload-Digest"].removeprefix("sha1:")
            at += length + len(_SEPARATOR)


def index_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of the archives in ``folder``: ``file, offset, length, url, digest``."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("url", pa.string()),
                            ("digest", pa.string())])
        for batch in batches:
            for path in batch.column("path").to_pylist():
                rows = []
                for row in _index_file(path):
                    rows.append(row)
                    if len(rows) == 10_000:
                        yield pa.record_batch(list(zip(*rows)), schema=schema)
                        rows = []
                if rows:
                    yield pa.record_batch(list(zip(*rows)), schema=schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).select("path")
    return files.mapInArrow(scan, "file string, offset bigint, length bigint, url string, digest string")


def _fetch(path: str, records: list[tuple[int, int]]) -> Iterator[bytes]:
    """The records at sorted ``(offset, length)`` places of one file, near ones in one read."""
    with open_shared(path) as file:
        first = 0
        while first < len(records):
            start, last = records[first][0], first
            end = start + records[first][1]
            while last + 1 < len(records) and records[last + 1][0] - end <= _GAP and sum(records[last + 1]) - start <= _RANGE:
                last += 1
                end = sum(records[last])
            data = file.read_at(end - start, start)
            yield from (data[offset - start:offset - start + length] for offset, length in records[first:last + 1])
            first = last + 1


def read_records(index: DataFrame) -> DataFrame:
    """The records that the rows of ``index`` name.

    Columns: ``page_id, url, record_type, refers_to, payload_bytes,
    payload_digest, payload``. A revisit has no payload; its size and digest are
    those of the full one.
    """
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                        ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("payload", pa.binary())])

    def page(value: str | None) -> int | None:
        number = (value or "").removeprefix("<urn:page:").removesuffix(">")
        return int(number) if number else None

    def parse(record: bytes) -> tuple:
        head, http, payload = record.split(_SEPARATOR.encode(), 2)
        warc, answer = _headers(head), _headers(http)
        revisit = warc["WARC-Type"] == "revisit"
        return (page(warc["WARC-Record-ID"]), warc.get("WARC-Target-URI"), warc["WARC-Type"], page(warc.get("WARC-Refers-To")),
                int(answer["Content-Length"]), warc["WARC-Payload-Digest"].removeprefix("sha1:"), None if revisit else payload)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places: dict[str, list[tuple[int, int]]] = {}
            for path, offset, length in zip(*(c.to_pylist() for c in batch.columns)):
                places.setdefault(path, []).append((offset, length))
            for path, records in places.items():
                rows, size = [], 0
                for record in _fetch(path, records):
                    rows.append(parse(record))
                    size += len(record)
                    if size > _RANGE:
                        yield pa.record_batch(list(zip(*rows)), schema=schema)
                        rows, size = [], 0
                if rows:
                    yield pa.record_batch(list(zip(*rows)), schema=schema)

    part = F.floor(F.col("offset") / (64 << 20))
    return (index.select("file", "offset", "length").repartition("file", part).sortWithinPartitions("file", "offset")
            .mapInArrow(read, "page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, "
                              "payload_digest string, payload binary"))


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """All pages written to archives and read back, with the digest of every payload that was stored."""
    folder = f"{checkpoint_root(spark)}/warc-{uuid.uuid4().hex}"
    write_archives(read_table(spark, base_dir, "pages"), folder)
    return read_records(index_archives(spark, folder)).select(
        "page_id", F.coalesce(F.octet_length("payload").cast("bigint"), "payload_bytes").alias("payload_bytes"),
        F.coalesce(F.sha1("payload"), "payload_digest").alias("payload_digest"), "record_type", "refers_to")
