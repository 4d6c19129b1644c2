"""Web pages in Zstandard-compressed WARC archives, written and read back.

An archive begins with a skippable frame that holds the dictionary all its
records are compressed with. Every record is a frame of its own. Pages whose
payload appeared before become revisit records, which name the response and
carry no payload.
"""

from __future__ import annotations

import hashlib
import re
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.binary_files import read_files, write_frames
from tallyhouse.llm.tables import read_table
from tallyhouse.session import new_run_dir, written

DICTIONARY_MAGIC = 0x184D2A5D
SKIPPABLE = range(0x184D2A50, 0x184D2A60)
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
READ_STEP = 1 << 14


def train_dictionary(pages: DataFrame, samples: int = 400, sample_bytes: int = 8192, size: int = 16384) -> bytes:
    """A dictionary from the starts of up to ``samples`` pages; empty when there is too little text.

    It changes how small the records get, never what they hold.
    """
    rows = pages.select(F.encode(F.substring("html", 1, sample_bytes), "UTF-8").alias("html")).where("length(html) > 100").limit(samples).collect()
    if len(rows) < 50:
        return b""
    return zstandard.train_dictionary(size, [bytes(r["html"]) for r in rows], k=200, d=8).as_bytes()


def revisits(pages: DataFrame, least_bytes: int = 100) -> DataFrame:
    """(page_id, refers_to): pages whose payload of at least ``least_bytes`` also belongs to a smaller page_id."""
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    digests = pages.where(F.length(payload) >= least_bytes).select("page_id", F.sha2(payload, 256).alias("digest"))
    first = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last"))
    return digests.join(first.where("refers_to < last"), "digest").where("page_id > refers_to").select("page_id", "refers_to").distinct()


def _record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    target = re.sub(r"[^!-~]", lambda m: "".join(f"%{b:02X}" for b in m[0].encode("utf-8", "replace")), url or "about:blank")
    fields = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", f"<urn:page:{'none' if page_id is None else page_id}>"),
        ("WARC-Date", date),
        ("WARC-Target-URI", target),
        ("WARC-Payload-Digest", "sha256:" + hashlib.sha256(payload).hexdigest()),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    if refers_to is not None:
        fields += [("WARC-Profile", PROFILE), ("WARC-Refers-To", f"<urn:page:{refers_to}>")]
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def write_warc(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """One record for each row of ``pages`` (page_id, url, html), one archive for each partition.

    A null html is an empty payload and a null url is ``about:blank``. A row
    without a page_id gets a response record. Rows that repeat a page_id
    stay, as records of the same kind.
    """
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    dictionary = train_dictionary(pages)

    def archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frame = lambda data: pa.RecordBatch.from_arrays([pa.array([data], pa.binary())], ["frame"])
        known = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compressor = zstandard.ZstdCompressor(level=3, dict_data=known, write_checksum=True)
        begun = False
        for batch in batches:
            for row in batch.to_pylist():
                if not begun:
                    yield frame(struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary)
                    begun = True
                payload = (row["html"] or "").encode()
                yield frame(compressor.compress(_record(row["page_id"], row["url"], payload, row["refers_to"], date)))

    known = written(revisits(pages), "revisits")
    write_frames(pages.join(known, "page_id", "left").mapInArrow(archive, "frame binary"), path)


def frames_of(archive: memoryview) -> Iterator[bytes]:
    """Each record of an archive, decoded with the dictionary in its leading skippable frame."""
    magic, size = struct.unpack_from("<II", archive)
    if magic != DICTIONARY_MAGIC:
        raise ValueError("the archive does not begin with a dictionary")
    known = zstandard.ZstdCompressionDict(bytes(archive[8 : 8 + size])) if size else None
    reader = zstandard.ZstdDecompressor(dict_data=known)
    at = 8 + size
    while at < len(archive):
        magic, size = struct.unpack_from("<II", archive, at)
        if magic in SKIPPABLE:
            at += 8 + size
            continue
        frame, parts = reader.decompressobj(), []
        while not frame.eof:
            if at >= len(archive):
                raise ValueError("the archive ends within a record")
            part = archive[at : at + READ_STEP]
            parts.append(frame.decompress(part))
            at += len(part) - len(frame.unused_data)
        yield b"".join(parts)


def parse_record(record: bytes) -> dict:
    """A record's page_id, url, record_type, refers_to, payload and its size and digest, all checked."""
    head, found, rest = record.partition(b"\r\n\r\n")
    first, *lines = head.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    missing = {"WARC-Type", "WARC-Record-ID", "WARC-Date", "Content-Length"} - fields.keys()
    if first != "WARC/1.1" or not found or missing:
        raise ValueError(f"not a WARC record; it lacks {sorted(missing)}")
    length = int(fields["Content-Length"])
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"{fields['WARC-Record-ID']} is not as long as it says")
    http, _, payload = rest[:length].partition(b"\r\n\r\n")
    size = int(re.search(rb"\r\nContent-Length: (\d+)", http)[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    number = lambda name: int(n[1]) if (n := re.search(r"page:(\d+|-\d+)>", fields.get(name, ""))) else None
    if fields["WARC-Type"] == "response" and (len(payload) != size or hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError(f"{fields['WARC-Record-ID']} has another payload than it says")
    return {
        "page_id": number("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"), "payload_bytes": size, "payload_digest": digest,
        "record_type": fields["WARC-Type"], "refers_to": number("WARC-Refers-To"),
        "payload": payload if fields["WARC-Type"] == "response" else None,
    }


def read_warc(spark: SparkSession, path: str, with_payload: bool = False) -> DataFrame:
    """One row for each record of the archives under ``path``; a damaged record is an error."""
    fields = [("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())]
    schema = pa.schema(fields + [("payload", pa.binary())] * with_payload)

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for content in (c.as_buffer() for b in batches for c in b["content"]):
            rows = []
            for record in frames_of(memoryview(content)):
                rows.append({name: value for name, value in parse_record(record).items() if name in schema.names})
                if len(rows) == 256:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows = []
            yield pa.RecordBatch.from_pylist(rows, schema)

    columns = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"
    return read_files(spark, path).select("content").mapInArrow(records, columns + ", payload binary" * with_payload)


def warc_job(spark: SparkSession, source_dir: str, path: str | None = None) -> DataFrame:
    """Write all pages to archives under ``path``, by default in a new shared folder, and read them back."""
    path = path or new_run_dir(spark, "warc")
    write_warc(read_table(spark, source_dir, "pages"), path)
    return read_warc(spark, path)
