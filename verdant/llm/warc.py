"""Web archives (WARC 1.1) with one Zstandard frame per record and a dictionary in the leading skippable frame."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DICTIONARY_MAGIC = 0x184D2A5D
FRAME_MAGIC = b"\x28\xb5\x2f\xfd"
EMPTY_FRAME = "P*M\x18\0\0\0\0"  # a skippable frame without content; Spark's text writer ends each file with it
ARCHIVE_BYTES = 8 << 20
SAMPLES, SAMPLE_BYTES, DICTIONARY_BYTES = 200, 4096, 16384
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_FIELDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string, payload binary"


def skippable_frame(content: bytes) -> bytes:
    return DICTIONARY_MAGIC.to_bytes(4, "little") + len(content).to_bytes(4, "little") + content


def trained_dictionary(payloads: list[bytes]) -> bytes:
    """A dictionary from the beginnings of an archive's first pages, or nothing where they are too few."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [p[:SAMPLE_BYTES] for p in payloads if p]).as_bytes()
    except zstandard.ZstdError:
        return b""


def warc_record(page: dict, captured_at: str) -> bytes:
    """The record of a page. A revisit keeps the HTTP header of its payload, which is with the page it refers to."""
    header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(page['payload'])}\r\n\r\n".encode()
    revisit = page["response"] is not None
    block = header if revisit else header + page["payload"]
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{page['id']}>",
        "WARC-Date": captured_at,
        "WARC-Target-URI": re.sub(r"[\x00-\x20]", lambda m: f"%{ord(m[0]):02X}", page["url"] or ""),
        "WARC-Payload-Digest": f"sha1:{page['digest']}",
    }
    if revisit:
        fields |= {"WARC-Refers-To": f"<urn:page:{page['response']}>", "WARC-Profile": REVISIT_PROFILE}
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, captured_at: str, least_revisit: int = 1000, id: str = "page_id", url: str = "url", html: str = "html") -> None:
    """Write one record per page into archives of about ARCHIVE_BYTES in ``folder``.

    Of pages with equal payloads of at least ``least_revisit`` bytes, the one with the
    largest id is the response; the others are revisits of it. Rows that repeat this largest id are all responses.
    A null html is an empty payload, a null url an empty one. Other columns are not written.
    """
    payload = F.coalesce(F.col(html), F.lit("")).cast("binary")
    own = pages.select(F.col(id).alias("id"), F.col(url).alias("url"), payload.alias("payload"), F.sha1(payload).alias("digest"))
    newest = own.groupBy("digest").agg(F.max("id").alias("newest"))
    revisit = (F.octet_length("payload") >= least_revisit) & ~F.col("newest").eqNullSafe(F.col("id"))
    records = own.join(newest, "digest").select("id", "url", "payload", "digest", F.when(revisit, F.col("newest")).alias("response"))

    def archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            for row in range(batch.num_rows):
                waiting.append({name: batch.column(name)[row].as_py() for name in batch.schema.names})
                size += len(waiting[-1]["payload"])
                if size >= ARCHIVE_BYTES:
                    yield closed(waiting)
                    waiting, size = [], 0
        if waiting:
            yield closed(waiting)

    def closed(waiting: list[dict]) -> pa.RecordBatch:
        dictionary = trained_dictionary([p["payload"] for p in waiting[:SAMPLES]])
        options = {"dict_data": zstandard.ZstdCompressionDict(dictionary)} if dictionary else {}
        compressor = zstandard.ZstdCompressor(**options)
        frames = [skippable_frame(dictionary)] if dictionary else []
        frames += [compressor.compress(warc_record(page, captured_at)) for page in waiting]
        return pa.RecordBatch.from_arrays([pa.array([b"".join(frames)], pa.binary())], names=["value"])

    # Spark's text writer puts out the bytes as they are, on any file system, one archive to a file.
    archives = records.mapInArrow(archive, "value binary").select(F.col("value").cast("string"))
    archives.write.option("maxRecordsPerFile", 1).option("lineSep", EMPTY_FRAME).text(folder)


def frames(archive: bytes) -> Iterator[bytes]:
    """The content of each frame of an archive after its dictionary. Skippable frames elsewhere are passed over."""
    view, at, options = memoryview(archive), 0, {}
    while at < len(view):
        magic = int.from_bytes(view[at : at + 4], "little")
        if magic >> 4 == 0x184D2A5:
            end = at + 8 + int.from_bytes(view[at + 4 : at + 8], "little")
            if len(view) < at + 8 or end > len(view):
                raise ValueError("the archive ends inside a skippable frame")
            if not at and magic == DICTIONARY_MAGIC:
                content = bytes(view[8:end])
                if content.startswith(FRAME_MAGIC):
                    content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
                options = {"dict_data": zstandard.ZstdCompressionDict(content)}
            at = end
            continue
        decoder, parts = zstandard.ZstdDecompressor(**options).decompressobj(), []
        while not decoder.eof:
            chunk = view[at : at + 65536]
            if not len(chunk):
                raise ValueError("the archive ends inside a record")
            parts.append(decoder.decompress(chunk))
            at += len(chunk)
        at -= len(decoder.unused_data)
        yield b"".join(parts)


def _number(urn: str) -> int | None:
    found = re.fullmatch(r"<urn:page:(-?\d+|None)>", urn)
    if not found:
        raise ValueError(f"unknown record id {urn}")
    return None if found[1] == "None" else int(found[1])


def parsed_record(record: bytes) -> dict:
    """A record's page. Fails on a wrong version line, a missing header, or a length or digest that does not fit."""
    head, gap, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    fields = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length", "warc-payload-digest"} - set(fields)
    if version != "WARC/1.1" or not gap or missing:
        raise ValueError(f"not a WARC 1.1 record: {version!r}, without {sorted(missing)}")
    length = int(fields["content-length"])
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"{fields['warc-record-id']}: the block does not have its {length} bytes")
    http, _, payload = rest[:length].partition(b"\r\n\r\n")
    size = int(re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)[1])
    digest, kind = fields["warc-payload-digest"].removeprefix("sha1:"), fields["warc-type"]
    if kind == "response" and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
        raise ValueError(f"{fields['warc-record-id']}: the payload does not fit its length or digest")
    return {"page_id": _number(fields["warc-record-id"]), "payload_bytes": size, "payload_digest": digest, "record_type": kind,
            "refers_to": _number(fields["warc-refers-to"]) if "warc-refers-to" in fields else None,
            "url": fields.get("warc-target-uri", ""), "payload": payload if kind == "response" else None}


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """One row per record of the archives in ``folder``, each checked against its headers, lengths and digest.

    A revisit has the length and digest of its payload, but no payload of its own.
    Without ``payloads`` that column is null for all rows.
    """
    schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()),
                        ("refers_to", pa.int64()), ("url", pa.string()), ("payload", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column(0):
                rows, size = [], 0
                for record in frames(archive.as_py()):
                    rows.append(parsed_record(record))
                    if not payloads:
                        rows[-1]["payload"] = None
                    size += len(rows[-1]["payload"] or b"") + 200
                    if size >= ARCHIVE_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(run, PAGE_FIELDS)
