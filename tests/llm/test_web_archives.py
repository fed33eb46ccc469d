"""Pages survive the trip through WARC packages, and other tools can open them."""

from __future__ import annotations

import gzip
import hashlib
import io
import struct
import zipfile

import pyarrow as pa

from keyflow.llm import web_archives as wa

SCHEMA = "page_id long, url string, html string, refers_to string"


def test_round_trip_with_copies_and_odd_rows(spark):
    long_text = "é" * 60
    rows = [
        (7, "http://a/", long_text, "x"),
        (3, None, long_text, "x"),
        (9, "http://c/\r\nd", long_text, None),
        (1, "u", "short", None),
        (2, "u", "short", None),
        (4, "u", None, None),
        (5, "u", "", None),
        (6, "u", "a\r\n\r\nb" * 50_000, None),
        (None, "u", long_text, None),
    ]
    got = {r.page_id: r for r in wa.archived(spark, spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(got) == len(rows)
    for page_id, _, html, _ in rows:
        payload = (html or "").encode()
        assert got[page_id].payload_bytes == len(payload)
        assert got[page_id].payload_digest == hashlib.sha256(payload).hexdigest()
    assert {i: r.refers_to for i, r in got.items() if r.record_type == "revisit"} == {7: 3, 9: 3}


def test_empty_table(spark):
    assert wa.archived(spark, spark.createDataFrame([], SCHEMA)).count() == 0


def test_packages_open_with_a_plain_zip_reader(spark, scratch):
    rows = [(i, f"http://h/{i}", f"page {i}") for i in range(20)]
    written = wa.write_packages(spark, spark.createDataFrame(rows, "page_id long, url string, html string"), scratch)
    seen = 0
    for row in written.collect():
        with zipfile.ZipFile(f"{scratch}/{row.package}") as package:
            assert package.testzip() is None
            seen += gzip.decompress(package.read(wa.DATA_MEMBER)).count(b"WARC/1.1\r\n")
    assert seen == 20


def test_zip64_directory():
    """A directory whose sizes and offsets only fit the ZIP64 fields, built by hand for the test."""
    data = b"payload"
    out = io.BytesIO()
    out.write(struct.pack(wa._LOCAL, 0x04034B50, 45, 0, 0, 0, 0x21, 0, len(data), len(data), 1, 0) + b"a" + data)
    start = out.tell()
    extra = struct.pack("<HHQQQ", 1, 24, len(data), len(data), 0)
    full = 0xFFFFFFFF
    out.write(struct.pack(wa._CENTRAL, 0x02014B50, 45, 45, 0, 0, 0, 0x21, 0, full, full, 1, len(extra), 0, 0, 0, 0, full) + b"a" + extra)
    length, place = out.tell() - start, out.tell()
    out.write(struct.pack(wa._END64, 0x06064B50, 44, 45, 45, 0, 0, 1, 1, length, start))
    out.write(struct.pack(wa._LOCATOR64, 0x07064B50, 0, place, 1) + struct.pack(wa._END, 0x06054B50, 0, 0, 0xFFFF, 0xFFFF, full, full, 0))
    file = pa.BufferReader(out.getvalue())
    (member,) = wa.members(file)
    assert (member.name, member.size) == ("a", len(data))
    file.seek(wa.data_offset(file, member))
    assert file.read(member.size) == data
