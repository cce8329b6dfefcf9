"""Zstandard-compressed WARC archives: one frame per record, a shared dictionary in front.

An archive starts with a skippable frame that holds the dictionary, trained on its first records.
Each record is a frame of its own, so readers can start at any record.  A page whose payload equals
that of another response is stored as a revisit, with the HTTP header but without the payload.

Tasks write archives under names of their own, and the returned manifest lists those of finished
tasks only.  A repeated or lost attempt therefore leaves no record twice.  The reader streams each file and
checks every record: version line, block length, end mark, HTTP length and payload digest.

Archives from elsewhere can be read too.  Their records have no page id, but an id text of their own;
information, request and metadata records come back with their whole block as payload.  Addresses are
kept as the archive spells them, and a dictionary may itself be compressed.

Defined cases: a null page counts as an empty payload; null ids and addresses come back as null;
rows that repeat an id give a record each; a partition without rows gives no archive.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from urllib.parse import quote, unquote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsift.llm import frames
from callsift.session import work_dir

DICTIONARY_FRAME = 0x184D2A5D
ARCHIVE_BYTES = 1_000_000_000
_SAMPLE_BYTES = 1_000_000
_DICTIONARY_BYTES = 64_000
_READ_BYTES = 1 << 20
_FEED_BYTES = 1 << 12
_DATE = "1970-01-01T00:00:00Z"


class BadArchive(ValueError):
    """An archive that breaks the format or fails a check."""


@dataclass
class Record:
    """What an archive says about one page; a revisit has no payload of its own.

    `record_id` and `original_id` are the archive's own names of the record and of the one it refers to."""

    page_id: int | None
    url: str | None
    kind: str
    refers_to: int | None
    payload_bytes: int
    payload_digest: str
    payload: bytes | None
    record_id: str | None = None
    original_id: str | None = None


_PAGE_URI = re.compile(r"<urn:page:(-?[0-9]+)>")


def _page_uri(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_of(uri: str | None) -> int | None:
    found = _PAGE_URI.fullmatch(uri or "")
    return int(found[1]) if found else None


def encode_record(record: Record) -> bytes:
    """The record as WARC/1.1 text with its HTTP response block."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {record.payload_bytes}\r\n\r\n"
    block = http.encode() + (record.payload or b"")
    digest = base64.b32encode(bytes.fromhex(record.payload_digest)).decode()
    headers = [
        "WARC/1.1",
        f"WARC-Type: {record.kind}",
        f"WARC-Record-ID: {_page_uri(record.page_id)}",
        f"WARC-Date: {_DATE}",
        "Content-Type: application/http; msgtype=response",
        f"WARC-Payload-Digest: sha1:{digest}",
        f"Content-Length: {len(block)}",
    ]
    if record.url is not None:
        address = quote(record.url, safe=_URI_MARKS)
        headers.append(f"WARC-Target-URI: {address}")
        if address != record.url:
            # An extension field, from which the page's address comes back exactly.
            headers.append(f"{_EXACT_URL}: {quote(record.url, safe='')}")
    if record.refers_to is not None:
        headers.append(f"WARC-Refers-To: {_page_uri(record.refers_to)}")
        headers.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


_URI_MARKS = ":/?#[]@!$&'()*+,;=-._~%"
_EXACT_URL = "Page-Address"


def _fields(head: bytes, first: bytes) -> dict[str, str]:
    lines = head.split(b"\r\n")
    if not lines[0].startswith(first):
        raise BadArchive(f"a record starts with {lines[0][:40]!r}")
    pairs = (line.decode().partition(":") for line in lines[1:])
    return {name.lower(): value.strip() for name, _, value in pairs}


def decode_record(raw: bytes) -> Record:
    """Parse one record and check its lengths and digest."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = _fields(head, b"WARC/1.")
    size = int(fields["content-length"])
    if len(rest) != size + 4 or rest[size:] != b"\r\n\r\n":
        raise BadArchive(f"{fields.get('warc-record-id')}: block of {len(rest) - 4} bytes, header says {size}")
    kind, payload = fields["warc-type"], rest[:size]
    declared, is_whole = None, True
    if kind == "revisit" or fields.get("content-type", "").startswith("application/http") and kind == "response":
        http, _, payload = payload.partition(b"\r\n\r\n")
        answer = _fields(http, b"HTTP/") if http else {}
        declared = answer.get("content-length")
        # The length and digest of a body sent in chunks tell of the body put together.
        is_whole = "transfer-encoding" not in answer
    digest = _hex_digest(fields.get("warc-payload-digest"))
    if kind != "revisit":
        actual = hashlib.sha1(payload).hexdigest()
        if is_whole and (int(declared or len(payload)) != len(payload) or (digest or actual) != actual):
            raise BadArchive(f"{fields.get('warc-record-id')}: payload differs from its length or digest")
        digest, declared = actual, len(payload)
    exact = fields.get(_EXACT_URL.lower())
    return Record(
        _page_of(fields.get("warc-record-id")),
        fields.get("warc-target-uri") if exact is None else unquote(exact),
        kind,
        _page_of(fields.get("warc-refers-to")),
        int(declared or 0),
        digest or "",
        None if kind == "revisit" else payload,
        fields.get("warc-record-id"),
        fields.get("warc-refers-to"),
    )


def _hex_digest(field: str | None) -> str | None:
    """A SHA-1 digest field as hex; None if there is none or it is of another kind."""
    algorithm, _, value = (field or "").partition(":")
    if algorithm.lower() != "sha1":
        return None
    return value.lower() if len(value) == 40 else base64.b32decode(value.upper()).hex()


def train_dictionary(samples: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """A dictionary from the samples, or None if they are too few to train one."""
    try:
        return zstandard.train_dictionary(_DICTIONARY_BYTES, samples, level=3)
    except zstandard.ZstdError:
        return None


def write_archive(out, records: Iterator[bytes]) -> int:
    """Write records to a binary file; stops after ARCHIVE_BYTES and returns how many it wrote."""
    samples, size = [], 0
    for record in records:
        samples.append(record)
        size += len(record)
        if size >= _SAMPLE_BYTES:
            break
    dictionary = train_dictionary(samples)
    if dictionary:
        content = dictionary.as_bytes()
        out.write(struct.pack("<II", DICTIONARY_FRAME, len(content)) + content)
    compressor = zstandard.ZstdCompressor(level=3, dict_data=dictionary)
    written = count = 0
    for source in (samples, records):
        for record in source:
            frame = compressor.compress(record)
            out.write(frame)
            written, count = written + len(frame), count + 1
            if source is records and written >= ARCHIVE_BYTES:
                return count
    return count


def read_archive(stream) -> Iterator[bytes]:
    """Decode an archive's records in order, one frame each, holding one record at a time."""
    head = stream.read(8)
    dictionary = None
    if len(head) == 8 and struct.unpack("<II", head)[0] == DICTIONARY_FRAME:
        size = struct.unpack("<II", head)[1]
        content = stream.read(size)
        if len(content) != size:
            raise BadArchive("the dictionary is cut off")
        if content.startswith(zstandard.FRAME_HEADER):
            content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
        dictionary, head = zstandard.ZstdCompressionDict(content), b""
    decompressor = zstandard.ZstdDecompressor(dict_data=dictionary)
    frame, parts = decompressor.decompressobj(), []
    started = False
    while chunk := head + stream.read(_READ_BYTES):
        head, view = b"", memoryview(chunk)
        for at in range(0, len(view), _FEED_BYTES):
            piece = bytes(view[at : at + _FEED_BYTES])
            while piece:
                started = True
                parts.append(frame.decompress(piece))
                piece = b""
                if frame.eof:
                    piece = frame.unused_data
                    yield b"".join(parts)
                    frame, parts, started = decompressor.decompressobj(), [], False
    if started:
        raise BadArchive("the last record is cut off")


def _file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of an address; Spark's names for S3 are read as that."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]://", "s3://", uri))


def _write(folder: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
        for batch in batches:
            for page_id, url, payload, digest, size, refers_to in zip(*(batch.column(i) for i in range(6)), strict=True):
                first = refers_to.as_py()
                kind = "response" if first is None else "revisit"
                body = payload.as_py() if first is None else None
                yield encode_record(Record(page_id.as_py(), url.as_py(), kind, first, size.as_py(), digest.as_py(), body))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = encoded(batches)
        store, path = _file_system(folder)
        while (first := next(records, None)) is not None:
            name = f"{uuid.uuid4().hex}.warc.zst"
            with store.open_output_stream(f"{path}/{name}", compression=None) as out:
                count = write_archive(out, _chain(first, records))
            yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"]), pa.array([count])], ["path", "records"])

    return run


def _chain(first: bytes, rest: Iterator[bytes]) -> Iterator[bytes]:
    yield first
    yield from rest


def _read(with_payloads: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri, expected in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                store, path = _file_system(uri)
                rows, held, count = [], 0, 0
                with store.open_input_stream(path, compression=None) as stream:
                    for raw in read_archive(stream):
                        record = decode_record(raw)
                        rows.append([getattr(record, f) for f in _FIELDS] + [record.payload if with_payloads else None])
                        held, count = held + len(raw), count + 1
                        if held > 8_000_000:
                            yield _batch(rows)
                            rows, held = [], 0
                if expected is not None and count != expected:
                    raise BadArchive(f"{uri} has {count} records, its manifest says {expected}")
                if rows:
                    yield _batch(rows)

    return run


_FIELDS = ("page_id", "url", "kind", "refers_to", "payload_bytes", "payload_digest", "record_id", "original_id")
_TYPES = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.binary())


def _batch(rows: list[list]) -> pa.RecordBatch:
    columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), _TYPES, strict=True)]
    return pa.RecordBatch.from_arrays(columns, [*_FIELDS, "payload"])


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 1000) -> DataFrame:
    """Archive pages (page_id, url, html) in `folder` and return the manifest (path, records).

    Of equal payloads of `least_bytes` or more, the page with the largest id is the response and the
    others refer to it."""
    html = F.coalesce("html", F.lit(""))
    digested = pages.select("page_id", "url", html.cast("binary").alias("payload"))
    digested = digested.withColumns({"digest": F.sha1("payload"), "size": F.octet_length("payload").cast("long")})
    repeats = digested.where(F.col("size") >= least_bytes).groupBy("digest").agg(F.max("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
    repeats = frames.staged(repeats.where("n > 1 and first is not null").select("digest", "first"), "repeats")
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    rows = digested.join(frames.small_side(repeats), "digest", "left").select(
        "page_id", "url", "payload", "digest", "size", refers_to.alias("refers_to")
    )
    store, path = _file_system(folder)
    store.create_dir(path, recursive=True)
    return frames.staged(rows.mapInArrow(_write(folder), "path string, records long"), "manifest")


def read_archives(manifest: DataFrame, with_payloads: bool = True) -> DataFrame:
    """The records of the archives in a manifest (path, records), checked one by one.

    The number of records may be null where it is not known."""
    spread = manifest.select("path", "records").repartition(max(1, manifest.count()))
    return spread.mapInArrow(
        _read(with_payloads),
        "page_id long, url string, kind string, refers_to long, payload_bytes long, payload_digest string, "
        "record_id string, original_id string, payload binary",
    )


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive every stored page, then report the records as read back from the archives."""
    manifest = write_archives(frames.read_table(spark, root, "pages"), work_dir(spark, "archives"))
    return read_archives(manifest, with_payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", F.col("kind").alias("record_type"), "refers_to"
    )
