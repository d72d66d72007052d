"""Archives: exact round trips, ranges and damaged bytes."""

import gzip
import io
import tempfile

from pyspark.sql import functions as F

from rowtide.llm import warc
from rowtide.llm.tables import prepare

PAGES = "page_id long, url string, html string"


def test_round_trip_with_revisits(spark):
    prepare(spark)
    html = [None, "", "<p>é</p>", "x" * 300_000, "<p>é</p>", "WARC/1.1 \x1f\x8b\x08", "<p>é</p>"]
    rows = [(i, None if i == 1 else f"http://a.example/{i}\r\nX: 1", h) for i, h in enumerate(html)] + [(None, "u", "<p>é</p>"), (2, "u", "<p>é</p>")]
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    archives = warc.write_archives(spark.createDataFrame(rows, PAGES).withColumn("first", F.lit(1)), folder)
    got = warc.read_archives(archives, range_bytes=300).collect()
    assert len(got) == len(rows)
    kinds = {(r.page_id, r.record_type, r.refers_to) for r in got}
    assert kinds == {(0, "response", None), (1, "revisit", 0), (2, "response", None), (3, "response", None), (4, "revisit", 2), (5, "response", None), (6, "revisit", 2), (None, "revisit", 2)}
    for r in got:
        body = (html[r.page_id] if r.page_id is not None else "<p>é</p>") or ""
        assert (r.payload_bytes, r.payload_digest) == (len(body.encode()), warc.digest(body.encode()))
        assert r.payload == (None if r.record_type == "revisit" else body.encode())
    assert {r.record_type for r in warc.read_archives(warc.write_archives(spark.createDataFrame(rows[:3], PAGES), folder, least_revisit=1)).collect()} == {"response"}
    empty = warc.write_archives(spark.createDataFrame([], PAGES), folder)
    assert warc.read_archives(empty).collect() == []


def test_every_cut_gives_each_record_once():
    members = [warc.record(i, "u", bytes([i]) * (50 * i), None, False) for i in range(12)]
    fake = gzip.compress(b"not an archive record")  # made up: a valid member without a record
    damaged = members[3][:60] + b"\0" * 20 + members[3][80:]
    raw = b"".join([*members[:6], fake, damaged, b"\x1f\x8b\x08", *members[6:]])
    for size in (1, 37, 200, len(raw)):
        ids = [warc.parse(r)["page_id"] for at in range(0, len(raw), size) for r in warc.records_in(io.BytesIO(raw), at, at + size)]
        assert ids == list(range(12))


def _foreign(headers: dict[str, str], block: bytes) -> bytes:
    """A record as another writer may lay it out, made up for the test."""
    lines = ["WARC/1.0", *[f"{k}:{v}" for k, v in headers.items()], f"content-length: {len(block)}", "", ""]
    return gzip.compress("\r\n".join(lines).encode() + block + b"\r\n\r\n")


def test_archives_of_other_writers_are_read(spark):
    prepare(spark)
    uuid = "urn:uuid:5a1b0c5e-1234-4321-8888-0123456789ab"
    body = b"HTTP/1.1 200 OK\r\ncontent-length: 4\r\n\r\n"
    members = [
        _foreign({"WARC-Type": "warcinfo", "WARC-Record-ID": "<urn:uuid:0>", "Content-Type": "application/warc-fields"}, b"a: b\r\n\r\nc: d"),
        _foreign({"warc-type": " response", "WARC-Record-ID": f"<{uuid}>", "Content-Type": "application/http; msgtype=response"}, body + b"page"),
        _foreign({"WARC-Type": "revisit", "WARC-Record-ID": "<x>", "WARC-Refers-To": f"<{uuid}>", "Content-Type": "application/http"}, body),
        warc.record(-5, "u", b"page", -(1 << 63), True),
    ]
    path = f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/other.warc.gz"
    with open(path, "wb") as out:
        out.write(b"".join(members))
    archives = spark.createDataFrame([(path, sum(map(len, members)))], "path string, n_bytes long")
    got = {r.record_id: r for r in warc.read_archives(archives, range_bytes=100).collect()}
    assert len(got) == 4
    assert (got["urn:uuid:0"].record_type, got["urn:uuid:0"].payload) == ("warcinfo", b"a: b\r\n\r\nc: d")
    assert (got[uuid].record_type, got[uuid].payload, got[uuid].page_id) == ("response", b"page", None)
    assert (got["x"].refers_to_id, got["x"].refers_to, got["x"].payload_bytes, got["x"].payload_digest) == (uuid, None, 4, None)
    assert (got["urn:page:-5"].page_id, got["urn:page:-5"].refers_to) == (-5, -(1 << 63))
