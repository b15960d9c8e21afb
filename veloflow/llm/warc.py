"""Web archives: writing pages as WARC files and reading them back record by record.

Each record is a gzip member of its own.  Pages with equal payloads are stored
once: the one with the largest id is a ``response``, the others are ``revisit``
records that refer to it.  The reader walks through a file sequentially,
decompresses piece by piece, frames records by their content length, and
verifies every digest.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package, work_dir
from ..storage import filesystem
from .shared import key_filter, marked, saved

# A new file is begun once one holds this many compressed bytes.
FILE_BYTES = 256 << 20
READ_BYTES = 1 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def digest(data: bytes) -> str:
    """SHA-1 in upper-case base32, as archives label payloads."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def encode_record(page_id, url: str | None, html: str | None, refers_to) -> bytes:
    """One compressed record; a revisit keeps the HTTP headers and leaves the payload out."""
    payload = (html or "").encode()
    block = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
             f"Content-Length: {len(payload)}\r\n\r\n").encode()
    fields = {"WARC-Type": "response" if refers_to is None else "revisit",
              "WARC-Record-ID": f"<urn:page:{page_id}>",
              "WARC-Target-URI": "".join((url or "").split()),
              "WARC-Date": "1970-01-01T00:00:00Z",
              "WARC-Payload-Digest": f"sha1:{digest(payload)}",
              "Content-Type": "application/http; msgtype=response"}
    if refers_to is None:
        block += payload
    else:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": PROFILE}
    fields |= {"WARC-Block-Digest": f"sha1:{digest(block)}", "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", 6, mtime=0)


def members(stream) -> Iterator[bytes]:
    """The decompressed gzip members of a stream, read piece by piece."""
    rest = b""
    while True:
        unpack, parts = zlib.decompressobj(wbits=31), []
        while not unpack.eof:
            piece = rest or stream.read(READ_BYTES)
            if not piece:
                if parts:
                    raise ValueError("archive ends inside a record")
                return
            rest = b""
            parts.append(unpack.decompress(piece))
        rest = unpack.unused_data
        yield b"".join(parts)


def fields_of(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def page_of(name: str | None) -> int | None:
    """The page id in a record's name, if it has one."""
    page = name and name.removeprefix("<urn:page:").removesuffix(">")
    return None if page in (None, "None") else int(page)


def decode_record(record: bytes) -> dict:
    """The parts of a record, after checking its framing and digests."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = fields_of(head)
    length = int(fields["Content-Length"])
    block, end = rest[:length], rest[length:]
    if len(block) != length or end != b"\r\n\r\n" or fields["WARC-Block-Digest"] != f"sha1:{digest(block)}":
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    http, _, payload = block.partition(b"\r\n\r\n")
    label = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "response" and digest(payload) != label:
        raise ValueError(f"damaged payload of {fields['WARC-Record-ID']}")
    return {"page_id": page_of(fields["WARC-Record-ID"]), "url": fields["WARC-Target-URI"],
            "payload_bytes": int(fields_of(http)["Content-Length"]), "payload_digest": label,
            "record_type": fields["WARC-Type"], "refers_to": page_of(fields.get("WARC-Refers-To")),
            "html": payload.decode() if fields["WARC-Type"] == "response" else None}


def _write(folder: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fsys, inner = filesystem(folder)
        out, files = None, []
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None:
                    # The name is new for each attempt: only files of finished tasks get listed.
                    files.append(f"{uuid.uuid4().hex}.warc.gz")
                    out = fsys.open_output_stream(f"{inner}/{files[-1]}", compression=None)
                out.write(encode_record(*row))
                if out.tell() >= FILE_BYTES:
                    out = out.close()
        if out:
            out.close()
        yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{f}" for f in files], pa.string())],
                                         names=["path"])
    return run


def write_archives(pages: DataFrame) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as archives in the shared work folder; return their paths.

    A NULL html is an empty payload.  A page without an id is always a response.
    """
    spark = pages.sparkSession
    ship_package(spark)
    folder = work_dir(spark, "archives")
    fsys, inner = filesystem(folder)
    fsys.create_dir(inner, recursive=True)
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
    payloads = saved(pages.where("page_id IS NOT NULL").select(
        "page_id", F.sha1(F.coalesce("html", F.lit(""))).alias("sha1")), "payloads")
    shared = saved(payloads.groupBy("sha1").agg(F.max("page_id").alias("refers_to"),
                                                F.count(F.lit(1)).alias("n")).where("n > 1"), "shared")
    revisits = saved(payloads.join(shared, "sha1").where("page_id <> refers_to")
                     .select("page_id", "refers_to").distinct(), "revisits")
    # Only pages that may be revisits are shuffled to learn what they refer to.
    rows = marked(pages, F.col("page_id"), key_filter(revisits, "page_id"), "again")
    records = (rows.where(~F.col("again")).select("page_id", "url", "html",
                                                  F.lit(None).cast("long").alias("refers_to"))
               .unionByName(rows.where("again").join(revisits, "page_id", "left")
                            .select("page_id", "url", "html", "refers_to")))
    return saved(records.mapInArrow(_write(folder), "path STRING"), "archive-list")


RECORD = ("page_id LONG, url STRING, payload_bytes LONG, payload_digest STRING, record_type STRING, "
          "refers_to LONG, html STRING")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([(n, pa.int64() if k == "LONG" else pa.string())
                        for n, k in (c.split() for c in RECORD.split(", "))])
    for path in (p for batch in batches for p in batch.column(0).to_pylist()):
        fsys, inner = filesystem(path)
        with fsys.open_input_stream(inner, compression=None) as stream:
            rows, size = [], 0
            for record in members(stream):
                rows.append(decode_record(record))
                size += len(record)
                if size > 16 << 20:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)


def read_archives(paths: DataFrame) -> DataFrame:
    """The records of the archives listed in column ``path``, one task per file where possible."""
    ship_package(paths.sparkSession)
    return paths.select("path").repartition(max(1, paths.count())).mapInArrow(_read, RECORD)
