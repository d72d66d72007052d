"""Web archives: writing pages as WARC records and reading archives by byte ranges.

Every record is a gzip member of its own.  A reading task owns the records that
start inside its range: it looks for the gzip magic, and takes a place as a
record only if a WARC header decodes there.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.llm.files import locate, write_new
from rowtide.llm.tables import keep

ARCHIVE_BYTES = 32 << 20
RANGE_BYTES = 8 << 20
MAGIC = b"\x1f\x8b\x08"
_STEP = 1 << 18
_RECORDS = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary, record_id string, refers_to_id string"


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool) -> bytes:
    """One gzip member.  A revisit keeps the HTTP header, with the payload's length, but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    name = lambda i: f"<urn:page:{'' if i is None else i}>"
    fields = [
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: {name(page_id)}",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Payload-Digest: sha1:{digest(payload)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        fields.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url))
    if revisit:
        fields += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: {name(refers_to)}"]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(["WARC/1.1", *fields, "", ""]).encode() + block + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, folder: str, least_revisit: int = 0) -> DataFrame:
    """Write a record for every row of ``page_id``, ``url``, ``html``; returns ``path`` and ``n_bytes`` of the archives.

    Of equal payloads of at least ``least_revisit`` bytes the row with the
    smallest page_id is a response and the others are revisits of it; rows that
    repeat that page_id are responses too.  A NULL html is an empty payload.
    """
    rows = pages.select(F.col("page_id").cast("long"), "url", F.coalesce(F.encode("html", "UTF-8"), F.lit(b"")).alias("payload"))
    rows = rows.withColumn("sha", F.sha1("payload"))
    first = rows.groupBy("sha").agg(F.min("page_id").alias("first"))
    again = (F.octet_length("payload") >= least_revisit) & F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    marked = rows.join(first, "sha").select("page_id", "url", "payload", "first", again.alias("revisit"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[bytes] = []
        size = 0

        def flush() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"path": [write_new(folder, ".warc.gz", waiting)], "n_bytes": [size]})

        for batch in batches:
            for page_id, url, payload, first_id, revisit in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                waiting.append(record(page_id, url, payload, first_id, revisit))
                size += len(waiting[-1])
                if size >= ARCHIVE_BYTES:
                    yield flush()
                    waiting.clear()
                    size = 0
        if waiting:
            yield flush()

    return keep(marked.mapInArrow(write, "path string, n_bytes long"), "archives")


class _Source:
    """Bytes of a file from ``start`` on, read as they are needed."""

    def __init__(self, source, start: int):
        self.source, self.start, self.data = source, start, bytearray()
        source.seek(start)
        self.ended = False

    def reach(self, end: int) -> None:
        while not self.ended and self.start + len(self.data) < end:
            more = self.source.read(max(_STEP, end - self.start - len(self.data)))
            self.ended = not more
            self.data += more

    def member(self, at: int) -> tuple[bytes, int] | None:
        """The WARC record whose gzip member starts at ``at``, and where the member ends."""
        unpack, out, place = zlib.decompressobj(31), bytearray(), at
        while not unpack.eof:
            self.reach(place + _STEP)
            chunk = bytes(self.data[place - self.start : place - self.start + _STEP])
            if not chunk:
                return None
            try:
                out += unpack.decompress(chunk)
            except zlib.error:
                return None
            if len(out) >= 7 and not out.startswith(b"WARC/1."):
                return None
            place += len(chunk) - len(unpack.unused_data)
        return (bytes(out), place) if out.startswith(b"WARC/1.") else None


def records_in(source, start: int, end: int) -> Iterator[bytes]:
    """Records of an open file that start in [``start``, ``end``); damaged members are passed over."""
    data, at = _Source(source, start), start
    data.reach(end + len(MAGIC) - 1)
    while at < end:
        found = data.data.find(MAGIC, at - start, end - start + len(MAGIC) - 1)
        if found < 0:
            return
        at = start + found
        member = data.member(at)
        if member:
            yield member[0]
            at = member[1]
        else:
            at += 1


def _page(record_id: str | None) -> int | None:
    """The page a record id of :func:`record` names; None for the ids of other writers."""
    named = re.fullmatch(r"urn:page:(-?\d+)", record_id or "")
    return int(named[1]) if named and -(1 << 63) <= int(named[1]) < 1 << 63 else None


def parse(raw: bytes) -> dict:
    """One record as a row.

    Names of fields may be in any case, and ids of any form: they are kept as text, and
    pages are read from those of this module.  The payload of an HTTP message is its
    body; that of any other record is all of its block.
    """
    head, _, rest = raw.partition(b"\r\n\r\n")
    pairs = [line.partition(":") for line in head.decode(errors="replace").split("\r\n")[1:]]
    fields = {name.strip().lower(): value.strip() for name, _, value in pairs}
    size = fields.get("content-length", "")
    block = rest[: int(size)] if size.isdecimal() else rest.removesuffix(b"\r\n\r\n")
    http, payload = b"", block
    if fields.get("content-type", "").lower().startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
    record_id, refers_to = (x and x.strip("<>") for x in (fields.get("warc-record-id"), fields.get("warc-refers-to")))
    revisit = fields.get("warc-type") == "revisit"
    length = re.search(rb"(?im)^Content-Length: *(\d+)", http)
    sent_digest = fields.get("warc-payload-digest")
    return {
        "page_id": _page(record_id),
        "url": fields.get("warc-target-uri"),
        "record_type": fields.get("warc-type"),
        "refers_to": _page(refers_to),
        "payload_bytes": int(length[1]) if revisit and length else len(payload),
        "payload_digest": (sent_digest and sent_digest.removeprefix("sha1:")) if revisit else digest(payload),
        "payload": None if revisit else payload,
        "record_id": record_id,
        "refers_to_id": refers_to,
    }


def read_archives(archives: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """All records of the files in ``archives`` (``path``, ``n_bytes``), each file read by many tasks.

    No files give no rows.  See :func:`parse` for archives of other writers, whose
    records must be gzip members of their own too.
    """
    starts = F.sequence(F.lit(0).cast("long"), F.greatest(F.col("n_bytes") - 1, F.lit(0)), F.lit(range_bytes).cast("long"))
    ranges = archives.select("path", F.explode(starts).alias("start"))
    kinds = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary()), ("record_id", pa.string()), ("refers_to_id", pa.string())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, path = locate(row["path"])
                rows: list[dict] = []
                with store.open_input_file(path) as source:
                    for raw in records_in(source, row["start"], row["start"] + range_bytes):
                        rows.append(parse(raw))
                        if len(rows) == 200:
                            yield pa.RecordBatch.from_pylist(rows, kinds)
                            rows = []
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, kinds)

    spread = max(1, min(ranges.count(), 100_000))
    return ranges.repartition(spread).mapInArrow(read, _RECORDS)
