"""Web archives (WARC) as dictionary-compressed Zstandard files.

Each archive starts with a skippable frame that holds a Zstandard dictionary
built from the archive's own records. Every record is then a frame of its own,
so a reader can start at any record. Small, similar pages compress far better
with a dictionary than alone.

Spark's text writer writes the files, so they reach any storage that Spark
reaches, and a failed task leaves no half-written archive. Its separator is an
empty skippable frame, which readers pass over.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Magic number of the leading frame with the dictionary, and of the empty frames between records.
DICTIONARY_FRAME, EMPTY_FRAME = 0x184D2A5D, 0x184D2A50
DICTIONARY_BYTES = 32_768
#: A dictionary is built from the first records of its archive, up to this size.
TRAINING_BYTES = 4_000_000
ARCHIVE_BYTES = 24_000_000
_SEPARATOR = struct.pack("<II", EMPTY_FRAME, 0).decode("ascii")


def plan_records(pages: DataFrame, archives: int, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                 revisit_bytes: int = 1000) -> DataFrame:
    """Deal pages to ``archives`` partitions; decide for each whether its record holds the payload or refers to an equal one.

    Of equal payloads of ``revisit_bytes`` or more, the largest id keeps the
    payload (``response``); the others, those without an id included, are
    ``revisit`` records. NULL html is an empty payload. Rows that repeat the
    largest id are all responses, and so are equal payloads none of which has an id.

    Only ids and digests are looked up in other rows. Payloads move once, by id
    and digest, so copies of one payload don't meet in one archive.
    """
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"),
                        F.coalesce(F.col(html_col).cast("binary"), F.lit(b"")).alias("payload"))
    rows = rows.select("*", F.sha1("payload").alias("digest"), F.length("payload").cast("long").alias("n_bytes")).select(
        "*", F.concat_ws("|", F.col("page_id").cast("string"), "digest").alias("row_key"))
    large = rows.where(F.col("n_bytes") >= revisit_bytes).select("page_id", "digest", "row_key")
    latest = large.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = large.distinct().join(latest, "digest").where("page_id IS DISTINCT FROM refers_to").select("row_key", "refers_to")
    return rows.repartition(archives, "row_key").join(revisits.hint("shuffle_hash"), "row_key", "left").selectExpr(
        "page_id", "url", "IF(refers_to IS NOT NULL, NULL, payload) AS payload", "digest", "n_bytes", "refers_to")


def write_archives(records: DataFrame, path: str, archived_at: datetime) -> None:
    """Write each partition of planned records to an archive of its own in the new folder ``path``."""
    stamp = archived_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frames in _compressed(_record(row, stamp) for batch in batches for row in _rows(batch)):
            yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], ["frame"])

    records.mapInArrow(run, "frame binary").selectExpr(
        "cast(frame AS string) AS value").write.option("lineSep", _SEPARATOR).text(path)


def _rows(batch: pa.RecordBatch) -> Iterator[dict]:
    for at in range(0, len(batch), 256):
        yield from batch[at:at + 256].to_pylist()


def _record(row: dict, stamp: str) -> bytes:
    """One WARC record; a revisit keeps the HTTP header, with the length of the full payload, and no body."""
    kind = "response" if row["refers_to"] is None else "revisit"
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['n_bytes']}\r\n\r\n"
            ).encode() + (row["payload"] or b"")
    fields = {
        "WARC-Type": kind,
        "WARC-Record-ID": "<urn:page>" if row["page_id"] is None else f"<urn:page:{row['page_id']}>",
        "WARC-Date": stamp,
        "WARC-Target-URI": "%20".join((row["url"] or "").split()),
        "WARC-Payload-Digest": f"sha1:{row['digest']}",
        "WARC-Refers-To": f"<urn:page:{row['refers_to']}>" if kind == "revisit" else "",
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if kind == "revisit" else "",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(http)),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + http + b"\r\n\r\n"


def _compressed(records: Iterator[bytes]) -> Iterator[list[bytes]]:
    """The frame with the dictionary, then one frame per record."""
    first, size = [], 0
    for record in records:
        first.append(record)
        size += len(record)
        if size >= TRAINING_BYTES:
            break
    if not first:
        return
    try:
        trained = zstandard.train_dictionary(DICTIONARY_BYTES, first, k=200, d=8, f=18, accel=4).as_bytes()
    except zstandard.ZstdError:  # too few records to learn from: use them as they are
        trained = b"".join(first)[-DICTIONARY_BYTES:]
    yield [struct.pack("<II", DICTIONARY_FRAME, len(trained)) + trained]
    compressor = zstandard.ZstdCompressor(level=6, dict_data=zstandard.ZstdCompressionDict(trained))
    yield [compressor.compress(r) for r in first]
    del first
    for record in records:
        yield [compressor.compress(record)]


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives in a folder: ``page_id``, ``record_type``, ``url``, ``refers_to``,
    ``payload_digest``, ``payload_bytes`` (of the full payload) and ``payload`` (NULL for revisits)."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column(0):
                rows = []
                for record in _frames(archive.as_buffer()):
                    rows.append(_parsed(record))
                    if len(rows) == 500:
                        yield pa.RecordBatch.from_pylist(rows, _PARSED)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, _PARSED)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(
        run, "page_id string, record_type string, url string, refers_to string, payload_digest string, "
             "payload_bytes long, payload binary")


_PARSED = pa.schema({"page_id": pa.string(), "record_type": pa.string(), "url": pa.string(), "refers_to": pa.string(),
                     "payload_digest": pa.string(), "payload_bytes": pa.int64(), "payload": pa.binary()})


def _frames(archive: pa.Buffer) -> Iterator[bytes]:
    data = memoryview(archive)
    if len(data) < 8:
        return
    magic, size = struct.unpack("<II", data[:8])
    if magic != DICTIONARY_FRAME:
        raise ValueError("an archive starts with a frame that holds its dictionary")
    reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(bytes(data[8:8 + size])))
    at = 8 + size
    while at < len(data):
        if data[at:at + 4] == _SEPARATOR[:4].encode():
            at += 8
            continue
        frame, record = reader.decompressobj(), b""
        while not frame.eof:
            if at >= len(data):
                raise ValueError("an archive ends inside a record")
            part = data[at:at + 16384]
            record += frame.decompress(part)
            at += len(part)
        at -= len(frame.unused_data)
        yield record


def _parsed(record: bytes) -> dict:
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = block[:int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    kind = fields["WARC-Type"]

    def page(name: str) -> str | None:
        return fields[name][len("<urn:page:"):-1] if fields.get(name, "<urn:page>") != "<urn:page>" else None

    return {"page_id": page("WARC-Record-ID"), "record_type": kind, "url": fields.get("WARC-Target-URI"),
            "refers_to": page("WARC-Refers-To"), "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
            "payload_bytes": int(http.rpartition(b"Content-Length: ")[2]), "payload": None if kind == "revisit" else payload}


def archive_pages(pages: DataFrame, path: str, archived_at: datetime, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Archive a table of pages in the new folder ``path``, about ``archive_bytes`` of html each; return what the archives hold."""
    size = pages.agg(F.sum(F.coalesce(F.octet_length("html"), F.lit(0)) + 600)).first()[0] or 0
    write_archives(plan_records(pages, size // archive_bytes + 1), path, archived_at)
    return read_archives(pages.sparkSession, path)
