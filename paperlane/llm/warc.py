"""Web pages to WARC archives and back.

Every record is a gzip member of its own, so a reader can start at any record.
Reading is sequential: the compressed stream is inflated bit by bit, record
headers are read up to the blank line, the block by its content length, and the
payload is checked against its digest.

Archives lie in the folder that all executors share.  Each writing task names
its own files, and only files of tasks that were completed are ever read, so a
task that is run again does no harm.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperlane.llm.storage import shared_folder, written

#: Payloads from this size on are stored once.
REVISIT_BYTES = 1000
#: A task starts a new archive after so many compressed bytes.
ARCHIVE_BYTES = 1 << 30
CHUNK = 1 << 18
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE = "urn:page:"


def _opened(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record as a gzip member: a response, or a revisit if it refers to another page."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    uri = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "about:blank")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}"]
    head += [f"WARC-Record-ID: <{PAGE}{page_id}>" if page_id is not None else f"WARC-Record-ID: <{uuid.uuid4().urn}>"]
    head += [f"WARC-Date: {date}", f"WARC-Target-URI: {uri}", f"WARC-Payload-Digest: sha1:{digest}"]
    head += [f"WARC-Refers-To: <{PAGE}{refers_to}>", f"WARC-Profile: {PROFILE}"] if refers_to is not None else []
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def _inflated(file: BinaryIO) -> Iterator[bytes]:
    """The content of consecutive gzip members, in chunks."""
    member, raw = zlib.decompressobj(31), b""
    while raw or (raw := file.read(CHUNK)):
        yield member.decompress(raw, CHUNK)
        raw = member.unconsumed_tail
        if member.eof:
            raw, member = member.unused_data, zlib.decompressobj(31)


class _Stream:
    """Reads a chunked stream up to a mark or for a number of bytes."""

    def __init__(self, chunks: Iterator[bytes]):
        self.chunks, self.held = chunks, bytearray()

    def _more(self) -> bool:
        chunk = next(self.chunks, None)
        self.held += chunk or b""
        return chunk is not None

    def until(self, mark: bytes) -> bytes | None:
        """What comes before the mark; None at the end of the stream."""
        seen = 0
        while (at := self.held.find(mark, seen)) < 0:
            seen = max(0, len(self.held) - len(mark))
            if not self._more():
                if self.held.strip():
                    raise ValueError("the archive ends within a record")
                return None
        out = bytes(self.held[:at])
        del self.held[: at + len(mark)]
        return out

    def take(self, size: int) -> bytes:
        while len(self.held) < size:
            if not self._more():
                raise ValueError("the archive ends within a record")
        out = bytes(self.held[:size])
        del self.held[:size]
        return out


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}


def read_records(file: BinaryIO) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """(WARC fields, HTTP fields, payload) of each record, with lower-case field names."""
    stream = _Stream(_inflated(file))
    while (head := stream.until(b"\r\n\r\n")) is not None:
        fields = _fields(head.lstrip())
        http, _, payload = stream.take(int(fields["content-length"])).partition(b"\r\n\r\n")
        stream.take(4)
        yield fields, _fields(http), payload


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as WARC archives under ``folder``; returns (path, records).

    Of pages with equal html of at least REVISIT_BYTES bytes, that with the
    largest page_id is a response and the others are revisits that refer to
    it.  A null html is empty and a null url is about:blank.  A page without a
    page_id is never referred to.
    """
    html = F.coalesce("html", F.lit(""))
    pages = pages.select(F.col("page_id").cast("long"), "url", html.alias("html"), F.when(F.octet_length(html) >= REVISIT_BYTES, F.sha2(html, 256)).alias("same"))
    last = pages.where("same is not null").groupBy("same").agg(F.max("page_id").alias("last"), F.count("*").alias("n")).where("n > 1").drop("n")

    def write(batches):
        date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        out, path, size, n = None, "", 0, 0
        for batch in batches:
            for page_id, url, text, refers_to in zip(*(batch[c].to_pylist() for c in ("page_id", "url", "html", "last"))):
                if out is None:
                    path, size, n = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0, 0
                    system, place = _opened(path)
                    system.create_dir(place.rpartition("/")[0], recursive=True)
                    out = system.open_output_stream(place, compression=None)
                member = record(page_id, url, text.encode(), None if refers_to == page_id else refers_to, date)
                out.write(member)
                size, n = size + len(member), n + 1
                if size >= ARCHIVE_BYTES:
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_pydict({"path": [path], "records": [n]})
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "records": [n]})

    return written(pages.join(last, "same", "left").select("page_id", "url", "html", "last").mapInArrow(write, "path string, records long"), "archives")


def read_archives(archives: DataFrame, with_payload: bool = False) -> DataFrame:
    """Read the archives listed in ``archives`` (path), one task for each.

    Returns page_id, url, payload_bytes and payload_digest (lower-case hex
    SHA-1) of the full payload, record_type, refers_to, intact (a response's
    payload has its stated digest) and, if wanted, the payload itself, null
    for a revisit.
    """

    def read(batches):
        for batch in batches:
            for path in batch["path"].to_pylist():
                system, place = _opened(path)
                rows, held = [], 0
                with system.open_input_stream(place, compression=None) as file:
                    for warc, http, payload in read_records(file):
                        digest = base64.b32decode(warc["warc-payload-digest"].removeprefix("sha1:"))
                        page = [m and int(m[1]) for m in (re.fullmatch(f"<{PAGE}(-?\\d+)>", warc.get(x, "")) for x in ("warc-record-id", "warc-refers-to"))]
                        whole = warc["warc-type"] == "response"
                        intact = not whole or hashlib.sha1(payload).digest() == digest
                        rows.append((page[0], warc["warc-target-uri"], int(http["content-length"]), digest.hex(), warc["warc-type"], page[1], intact, payload if whole and with_payload else None))
                        held += len(payload) if with_payload else 200
                        if held > CHUNK * 16:
                            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                            rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.bool_(), pa.binary()]
    names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "intact", "payload"]
    schema = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, intact boolean, payload binary"
    out = archives.select("path").repartition(max(1, archives.count())).mapInArrow(read, schema)
    return out if with_payload else out.drop("payload")


def archive_pages(pages: DataFrame) -> DataFrame:
    """Write pages to new archives in the shared folder and read all records back."""
    return read_archives(write_archives(pages, shared_folder(pages.sparkSession, "warc")))
