"""WARC archives: an exact round trip, revisits, and archives that are damaged on purpose."""

import gzip
import hashlib
import io
import os

from thermolake.llm.warc import lost_revisits, read_archives, read_records, write_archives

SCHEMA = "page_id long, url string, html string, digest string"


def _pages(spark):
    long = "<p>é\r\n\r\nWARC/1.1\r\n" * 200_000
    rows = [(1, "http://a/", "same"), (2, "http://b/ x\r\ny", "same"), (9, None, "same"), (3, "http://c/", None), (4, "http://c/", ""), (5, "é", long)]
    rows += [(6, "http://d/", "twice")] * 2
    return spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA), rows


def test_round_trip(spark, scratch):
    pages, rows = _pages(spark)
    archives = write_archives(pages, scratch, archive_bytes=400)
    found = read_archives(archives, keep_payloads=True)
    got = found.collect()
    assert archives.count() > 1 and sum(r.n_records for r in archives.collect()) == len(rows) == len(got)
    assert not [r.problem for r in got if r.problem]
    payload = {r.record_id: bytes(r.payload).decode() for r in got if r.record_type == "response"}
    for page_id, _, html in rows:
        (r, *same) = [r for r in got if r.record_id == str(page_id)]
        assert payload[r.refers_to or r.record_id] == (html or "")
        assert r.payload_bytes == len((html or "").encode())
    assert {r.record_id: r.refers_to for r in got if r.record_type == "revisit"} == {"1": "9", "2": "9", "3": "4"}
    assert {r.url for r in got if r.record_id == "2"} == {"http://b/%20x%0D%0Ay"}
    assert lost_revisits(found).count() == 0
    assert [tuple(r)[::2] for r in lost_revisits(found.where("record_id <> '9'")).collect()] == [("9", 2)]


def test_no_pages(spark, scratch):
    assert read_archives(write_archives(spark.createDataFrame([], SCHEMA), scratch)).count() == 0


def _member(block, **changes):
    fields = {"WARC-Type": "resource", "WARC-Record-ID": "<urn:uuid:1>", "Content-Length": str(len(block)), **changes}
    return gzip.compress(b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()).encode() + b"\r\n" + block + b"\r\n\r\n")


def test_damaged_archives():
    good = _member(b"text")
    assert [r["problem"] for r in read_records(io.BytesIO(good * 3))] == [None] * 3
    assert [r["offset"] for r in read_records(io.BytesIO(good * 3))] == [0, len(good), 2 * len(good)]
    wrong = [
        (_member(b"text", **{"WARC-Block-Digest": "sha1:AAAA"}), "block differs"),
        (_member(b"text", **{"WARC-Payload-Digest": "sha1:AAAA"}), "payload differs"),
        (_member(b"text", **{"Content-Length": "3"}), "longer"),
        (_member(b"text", **{"Content-Length": "9"}), "shorter"),
        (gzip.compress(b"no header"), "header without end"),
    ]
    for bad, problem in wrong:
        first, second, third = read_records(io.BytesIO(good + bad + good))
        assert first["problem"] is third["problem"] is None and problem in second["problem"]
    assert [bool(r["problem"]) for r in read_records(io.BytesIO(good + good[:-9]))] == [False, True]
    assert [bool(r["problem"]) for r in read_records(io.BytesIO(good + b"junk"))] == [False, True]


def test_large_records_are_read_in_pieces():
    # Random bytes do not compress, so the archive is as large as its record.
    block = os.urandom(1 << 22)
    (record,) = read_records(io.BytesIO(_member(block)))
    assert record["problem"] is None and record["payload_bytes"] == len(block) and record["payload"] is None
    (record,) = read_records(io.BytesIO(_member(block)), keep=True)
    assert hashlib.sha1(record["payload"]).digest() == hashlib.sha1(block).digest()
