from __future__ import annotations

import hashlib
import io
import struct

import pytest
import zstandard

from callsift.llm.warc_archive import DICTIONARY_FRAME, BadArchive, archived_pages, decode_record, read_archive, read_archives, write_archive, write_archives

# Pages made up for the test.
BIG = "<p>" + "word é " * 200 + "</p>"
ROWS = [(1, "http://a/ b\n?é%41", BIG), (9, "u", BIG), (4, None, BIG), (5, "u", None), (6, "u", ""), (7, "u", "x"), (8, "u", "x"), (None, "u", "y"), (9, "u", BIG)]


def test_round_trip(spark, tmp_path):
    pages = spark.createDataFrame([(*r, 0) for r in ROWS], "page_id long, url string, html string, digest int")
    got = read_archives(write_archives(pages, str(tmp_path))).collect()
    seen = sorted(((r.page_id, r.url, r.kind, r.refers_to, r.payload and bytes(r.payload).decode()) for r in got), key=str)
    revisit = {1: 9, 4: 9}
    want = [(p, u, "revisit" if p in revisit else "response", revisit.get(p), None if p in revisit else (h or "").encode().decode()) for p, u, h in ROWS]
    assert seen == sorted(((*w[:4], w[4] or (b"" if w[4] == "" else None)) for w in want), key=str)
    assert all(r.payload_digest == hashlib.sha1((h or "").encode()).hexdigest() for r in got for p, _, h in ROWS if p == r.page_id)
    # The file itself is a row of frames, so that readers can start at any record.
    assert all(struct.unpack("<I", path.read_bytes()[:4])[0] in (DICTIONARY_FRAME, 0xFD2FB528) for path in tmp_path.glob("*.zst"))
    assert sum(len(list(read_archive(io.BytesIO(path.read_bytes())))) for path in tmp_path.glob("*.zst")) == len(ROWS)
    assert read_archives(write_archives(pages.limit(0), str(tmp_path))).count() == 0


def test_table(spark, tables):
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{tables}/pages.parquet").collect()}
    got = archived_pages(spark, tables).collect()
    assert {(r.page_id, r.payload_bytes, r.payload_digest) for r in got} == {(p, len(h), hashlib.sha1(h).hexdigest()) for p, h in pages.items()}


def test_damaged_archives():
    records = [f"record {i} ".encode() * 40 for i in range(400)]
    out = io.BytesIO()
    assert write_archive(out, iter(records)) == 400
    raw = out.getvalue()
    assert struct.unpack("<I", raw[:4])[0] == DICTIONARY_FRAME
    assert list(read_archive(io.BytesIO(raw))) == records
    with pytest.raises(BadArchive):
        list(read_archive(io.BytesIO(raw[:-3])))
    with pytest.raises(BadArchive):
        decode_record(b"WARC/1.1\r\nContent-Length: 3\r\nWARC-Type: response\r\n\r\nab\r\n\r\n")


def foreign(kind: str, record_id: str, block: bytes, *fields: str) -> bytes:
    head = ["WARC/1.0", f"WARC-Type: {kind}", f"WARC-Record-ID: {record_id}", f"Content-Length: {len(block)}", *fields]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def test_archive_from_elsewhere(spark, tmp_path):
    # Records made up for the test, as other tools write them.
    info, page, again = (f"<urn:uuid:00000000-0000-0000-0000-00000000000{i}>" for i in range(3))
    http, address = "Content-Type: application/http; msgtype=response", "WARC-Target-URI: http://a/%41?b=%C3%A9"
    records = [
        foreign("warcinfo", info, b"software: x\r\n", "Content-Type: application/warc-fields"),
        foreign("response", page, b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\nhello", http, address),
        foreign("response", page, b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n1\r\nx\r\n0\r\n\r\n", http, "WARC-Payload-Digest: sha1:" + "A" * 32),
        foreign("revisit", again, b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n", http, address, f"WARC-Refers-To: {page}"),
    ]
    dictionary = zstandard.train_dictionary(2000, [b"record %d of made up text" % i * 9 for i in range(500)])
    content = zstandard.compress(dictionary.as_bytes())
    compressor = zstandard.ZstdCompressor(dict_data=dictionary)
    path = tmp_path / "a.warc.zst"
    path.write_bytes(struct.pack("<II", DICTIONARY_FRAME, len(content)) + content + b"".join(map(compressor.compress, records)))
    got = read_archives(spark.createDataFrame([(f"file://{path}", None)], "path string, records long")).collect()
    assert [(r.page_id, r.kind, r.record_id, r.url, r.payload and bytes(r.payload)) for r in got] == [
        (None, "warcinfo", info, None, b"software: x\r\n"),
        (None, "response", page, "http://a/%41?b=%C3%A9", b"hello"),
        (None, "response", page, None, b"1\r\nx\r\n0\r\n\r\n"),
        (None, "revisit", again, "http://a/%41?b=%C3%A9", None),
    ]
    assert got[3].original_id == page and got[1].payload_digest == hashlib.sha1(b"hello").hexdigest()


def test_wrong_digest():
    with pytest.raises(BadArchive, match="digest"):
        decode_record(foreign("resource", "<urn:x:1>", b"ab", "WARC-Payload-Digest: sha1:" + "A" * 32))
