"""Web pages in WARC archives: writing without repeated payloads, and a sequential reader.

Every record is a gzip member of its own. Of pages with equal payloads one is stored whole, the others
as revisits that name it. The reader goes through an archive once, decompresses a piece at a time,
takes each record's length from its header and checks its digests, so its memory does not grow
with an archive or a record unless payloads are asked for.

Archives are files in a folder that all tasks reach, local to none: any address that pyarrow can open.
A task that runs again writes new files; only those of completed tasks are listed and read.

A null payload counts as an empty one. A null address is left out of its record, control characters and
spaces in addresses are percent-encoded. Pages without rows give no archives.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import posixpath
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from thermolake.llm.groups import opened, stage

ARCHIVE_BYTES = 1 << 30
_PIECE = 1 << 16
_GZIP = 31
_END = b"\r\n\r\n"
_LONGEST_HEADER = 1 << 20
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ARCHIVE = pa.schema([("path", pa.string()), ("n_records", pa.int64())])
_RECORD = pa.schema(
    [(c, pa.string()) for c in ("path", "record_id", "record_type", "url", "refers_to", "payload_digest", "problem")]
    + [("offset", pa.int64()), ("payload_bytes", pa.int64()), ("payload", pa.binary())]
)


def _digest(sha1: bytes) -> str:
    return base64.b32encode(sha1).decode()


def _safe(url: str) -> str:
    return re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url)


def _record(date: str, key: str | None, url: str | None, payload: bytes, digest: str, of: str | None, of_url: str | None) -> bytes:
    """One record; with `of` a revisit, whose block holds only the page's HTTP header."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    if of is None:
        block += payload
    fields = {
        "WARC-Type": "response" if of is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{key or ''}>",
        "WARC-Date": date,
        "WARC-Target-URI": url and _safe(url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Block-Digest": f"sha1:{_digest(hashlib.sha1(block).digest())}",
        "WARC-Profile": of and _SAME_PAYLOAD,
        "WARC-Refers-To": of and f"<urn:page:{of}>",
        "WARC-Refers-To-Target-URI": of and of_url and _safe(of_url),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    header = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return b"WARC/1.1\r\n" + header.encode() + b"\r\n" + block + _END


def write_archives(pages: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write pages (page_id, url, html) to archives under `folder`; returns the list of archives (path, n_records).

    Of pages with equal payloads that with the largest id is stored, or all that share this id.
    """
    date = dt.datetime.now(dt.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    given = pages.select(F.col("page_id"), F.col("url").cast("string").alias("url"), payload.alias("payload"), F.sha1(payload).alias("digest"))
    stored = given.groupBy("digest").agg(F.max(F.struct("page_id", "url")).alias("of"))
    again = ~F.col("page_id").eqNullSafe(F.col("of.page_id"))
    records = given.join(stored, "digest").select(
        F.col("page_id").cast("string").alias("key"), "url", "payload", "digest",
        F.when(again, F.col("of.page_id")).cast("string").alias("of"), F.when(again, F.col("of.url")).alias("of_url"),
    )

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = opened(folder)
        out, path, n = None, None, 0

        def finished() -> pa.RecordBatch:
            out.close()
            return pa.RecordBatch.from_pydict({"path": [path], "n_records": [n]}, _ARCHIVE)

        for batch in batches:
            for key, url, payload, digest, of, of_url in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None:
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    path, n = posixpath.join(folder, name), 0
                    system.create_dir(root, recursive=True)
                    out = system.open_output_stream(posixpath.join(root, name), compression=None)
                member = zlib.compressobj(wbits=_GZIP)
                out.write(member.compress(_record(date, key, url, payload, _digest(bytes.fromhex(digest)), of, of_url)) + member.flush())
                n += 1
                if out.tell() >= archive_bytes:
                    yield finished()
                    out = None
        if out is not None:
            yield finished()

    return stage(records.mapInArrow(write, from_arrow_schema(_ARCHIVE)), "archives")


class _Member:
    """The text of one gzip member, decompressed as it is read."""

    def __init__(self, source, held: bytes):
        self.source, self.held, self.unzip, self.read = source, held, zlib.decompressobj(_GZIP), len(held)

    def pieces(self) -> Iterator[bytes]:
        while not self.unzip.eof:
            if not self.held:
                self.held = self.source.read(_PIECE)
                self.read += len(self.held)
                if not self.held:
                    raise ValueError("ends within a record")
            piece = self.unzip.decompress(self.held, _PIECE)
            self.held = self.unzip.unused_data if self.unzip.eof else self.unzip.unconsumed_tail
            if piece:
                yield piece


def _header(pieces: Iterator[bytes], start: bytes = b"") -> tuple[dict[str, str], bytes]:
    """Fields up to the first empty line, by lower-case name, and what was read beyond it."""
    while _END not in start:
        piece = next(pieces, None)
        if piece is None or len(start) > _LONGEST_HEADER:
            raise ValueError("header without end")
        start += piece
    head, rest = start.split(_END, 1)
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}, rest


def _key(record_id: str | None) -> str | None:
    """The page's id from the id of a record written here; of any other record the whole id."""
    return re.sub("^<(urn:page:)?|>$", "", record_id) or None if record_id else None


def _read_record(pieces: Iterator[bytes], keep: bool) -> dict:
    fields, rest = _header(pieces)
    left = int(fields["content-length"])
    of_block, of_payload, size, kept, http = hashlib.sha1(), hashlib.sha1(), 0, [], None
    is_http = fields.get("content-type", "").startswith("application/http")

    def block() -> Iterator[bytes]:
        nonlocal left
        piece = rest
        while True:
            part = piece[:left]
            left -= len(part)
            of_block.update(part)
            yield part
            if not left:
                break
            piece = next(pieces, None)
            if piece is None:
                raise ValueError("shorter than its stated length")
        tail = piece[len(part):]
        while len(tail) <= len(_END) and (more := next(pieces, None)) is not None:
            tail += more
        if tail != _END:
            raise ValueError("longer than its stated length")

    parts = block()
    if is_http:
        http, first = _header(parts)
        parts = _chain(first, parts)
    for part in parts:
        of_payload.update(part)
        size += len(part)
        if keep:
            kept.append(part)
    revisit = fields.get("warc-type") == "revisit"
    stated = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    problem = None
    if fields.get("warc-block-digest", "").removeprefix("sha1:") not in ("", _digest(of_block.digest())):
        problem = "block differs from its digest"
    elif not revisit and stated not in (None, _digest(of_payload.digest())):
        problem = "payload differs from its digest"
    return {
        "record_id": _key(fields.get("warc-record-id")), "record_type": fields.get("warc-type"), "url": fields.get("warc-target-uri"),
        "refers_to": _key(fields.get("warc-refers-to")), "payload_digest": stated or _digest(of_payload.digest()), "problem": problem,
        # A revisit leaves the payload out, but its HTTP header states the size.
        "payload_bytes": int(http.get("content-length", 0)) if revisit and http else size,
        "payload": b"".join(kept) if keep and not revisit else None,
    }


def _chain(first: bytes, rest: Iterator[bytes]) -> Iterator[bytes]:
    yield first
    yield from rest


def read_records(source, keep: bool = False) -> Iterator[dict]:
    """Every record of an open archive in turn, with the offset of its gzip member.

    A record that breaks the format or a digest has a `problem`. Reading goes on behind it while the next
    member can be found, that is unless compression itself is broken or the archive ends early.
    """
    offset, held = 0, source.read(_PIECE)
    while held:
        member = _Member(source, held)
        try:
            found = _read_record(member.pieces(), keep)
        except (ValueError, KeyError, zlib.error) as broken:
            found = {"problem": "no stated length" if isinstance(broken, KeyError) else str(broken)}
        yield {**found, "offset": offset}
        try:
            for _ in member.pieces():
                pass
        except (ValueError, zlib.error):
            return
        offset += member.read - len(member.held)
        held = member.held or source.read(_PIECE)


def read_archives(archives: DataFrame, keep_payloads: bool = False) -> DataFrame:
    """All records of the listed archives (path): path, offset, record_id, record_type, url, refers_to,
    payload_digest (bare base32), payload_bytes, payload (null unless asked for), problem (null if sound).

    A task reads whole archives. A revisit has the size and digest of the payload it leaves out.
    """
    n = archives.count()

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                system, at = opened(path)
                with system.open_input_stream(at, compression=None) as source:
                    found, held = [], 0
                    for record in read_records(source, keep_payloads):
                        found.append({"path": path, **record})
                        held += len(record.get("payload") or b"")
                        if len(found) >= 10_000 or held >= 1 << 26:
                            yield pa.RecordBatch.from_pylist(found, _RECORD)
                            found, held = [], 0
                    yield pa.RecordBatch.from_pylist(found, _RECORD)

    return archives.select("path").repartitionByRange(max(n, 1), "path").mapInArrow(read, from_arrow_schema(_RECORD))


def lost_revisits(records: DataFrame) -> DataFrame:
    """(refers_to, payload_digest, n): revisits whose stored page is not among the records with that payload."""
    wanted = records.where("record_type = 'revisit'").groupBy("refers_to", "payload_digest").agg(F.count(F.lit(1)).alias("n"))
    stored = records.where("record_type = 'response' and problem is null").select(F.col("record_id").alias("refers_to"), "payload_digest")
    return wanted.join(stored, ["refers_to", "payload_digest"], "left_anti")
