"""Web pages in WARC records inside ZIP packages, written and read in parallel.

A package is a ZIP file with two stored (uncompressed) members: ``archive/
data.warc.gz``, in which every record is a gzip member of its own, and
``indexes/index.cdxj``, which holds the position of each record. Because
members are stored, a record can be read with one range read, without
extracting anything. Packages above 4 GB use ZIP64 fields.

Payloads that several pages share are stored once. The page with the smallest
id keeps the payload in a ``response`` record; the others are ``revisit``
records that name it. Small payloads are always stored.

Tasks write packages to the shared work folder under names of their own and
report them in a table. A task that is repeated after a lost executor writes a
new package, and only reported packages are read.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.sources.sinks import run_folder

# Payloads from this size on are stored once.
MIN_SHARED_BYTES = 100
# A package is closed when its records reach this size.
PACKAGE_BYTES = 256 << 20
# Neighbouring records are fetched together, up to this many bytes.
RANGE_BYTES = 4 << 20

DATA_MEMBER = "archive/data.warc.gz"
INDEX_MEMBER = "indexes/index.cdxj"

_LOCAL = "<IHHHHHIIIHH"
_CENTRAL = "<IHHHHHHIIIHHHHHII"
_END = "<IHHHHIIH"
_END64 = "<IQHHIIQQQQ"
_LOCATOR64 = "<IIQI"
_FULL = 0xFFFFFFFF
_DATE_1980 = 0x21


@dataclass(frozen=True)
class Member:
    """A member of a ZIP file; ``offset`` is where its local header starts."""

    name: str
    method: int
    size: int
    offset: int


def open_path(path: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a path or URI, and the path inside it."""
    return pafs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{path}")


class PackageWriter:
    """Writes one ZIP package with stored members, front to back."""

    def __init__(self, stream) -> None:
        self.stream = stream
        self.at = 0
        self.members: list[tuple[bytes, int, int, int]] = []
        self.open: tuple[bytes, int] | None = None
        self.crc = self.size = 0

    def _put(self, data: bytes) -> None:
        self.stream.write(data)
        self.at += len(data)

    def begin(self, name: str) -> None:
        """Start a member; its size and checksum follow its data (flag bit 3)."""
        self.open, self.crc, self.size = (name.encode(), self.at), 0, 0
        self._put(struct.pack(_LOCAL, 0x04034B50, 45, 0x0808, 0, 0, _DATE_1980, 0, 0, 0, len(self.open[0]), 0) + self.open[0])

    def write(self, data: bytes) -> None:
        self.crc = zlib.crc32(data, self.crc)
        self.size += len(data)
        self._put(data)

    def end(self) -> None:
        name, offset = self.open
        sizes = "<IIQQ" if self.size >= _FULL else "<IIII"
        self._put(struct.pack(sizes, 0x08074B50, self.crc, self.size, self.size))
        self.members.append((name, self.crc, self.size, offset))

    def close(self) -> None:
        """Write the central directory, with ZIP64 records where a value needs them."""
        start = self.at
        for name, crc, size, offset in self.members:
            extra = b""
            if size >= _FULL or offset >= _FULL:
                extra = struct.pack("<HHQQQ", 1, 24, size, size, offset)
                size = offset = _FULL
            self._put(
                struct.pack(_CENTRAL, 0x02014B50, 45, 45, 0x0808, 0, 0, _DATE_1980, crc, size, size, len(name), len(extra), 0, 0, 0, 0, offset)
                + name
                + extra
            )
        length, count = self.at - start, len(self.members)
        if start >= _FULL:
            place = self.at
            self._put(struct.pack(_END64, 0x06064B50, 44, 45, 45, 0, 0, count, count, length, start))
            self._put(struct.pack(_LOCATOR64, 0x07064B50, 0, place, 1))
            start = _FULL
        self._put(struct.pack(_END, 0x06054B50, 0, 0, count, count, length, start, 0))
        self.stream.close()


def _read_at(file, offset: int, size: int) -> bytes:
    file.seek(offset)
    data = file.read(size)
    if len(data) != size:
        raise ValueError(f"the archive ends before byte {offset + size}")
    return data


def members(file) -> list[Member]:
    """The members of a ZIP file, from its central directory alone."""
    total = file.size()
    tail = _read_at(file, max(0, total - 65_557), min(total, 65_557))
    at = tail.rfind(b"PK\x05\x06")
    if at < 0:
        raise ValueError("no central directory: not a ZIP file")
    _, _, _, _, count, length, start, _ = struct.unpack_from(_END, tail, at)
    if _FULL in (length, start) or count == 0xFFFF:
        locator = total - len(tail) + at - struct.calcsize(_LOCATOR64)
        _, _, place, _ = struct.unpack(_LOCATOR64, _read_at(file, locator, struct.calcsize(_LOCATOR64)))
        *_, count, length, start = struct.unpack(_END64, _read_at(file, place, struct.calcsize(_END64)))
    directory, found, at = _read_at(file, start, length), [], 0
    for _ in range(count):
        fields = struct.unpack_from(_CENTRAL, directory, at)
        method, packed, size, offset = fields[4], fields[8], fields[9], fields[16]
        names, extras, comment = fields[10:13]
        at += struct.calcsize(_CENTRAL)
        name = directory[at : at + names].decode()
        extra = directory[at + names : at + names + extras]
        at += names + extras + comment
        while len(extra) >= 4:
            kind, n = struct.unpack_from("<HH", extra)
            if kind == 1:  # ZIP64: only the values that did not fit, in this order
                wide = list(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                size = wide.pop(0) if size == _FULL else size
                packed = wide.pop(0) if packed == _FULL else packed
                offset = wide.pop(0) if offset == _FULL else offset
            extra = extra[4 + n :]
        found.append(Member(name, method, size, offset))
    return found


def data_offset(file, member: Member) -> int:
    """Where the data of a stored member starts."""
    if member.method != 0:
        raise ValueError(f"{member.name} is compressed; only stored members allow range reads")
    header = struct.unpack(_LOCAL, _read_at(file, member.offset, struct.calcsize(_LOCAL)))
    return member.offset + struct.calcsize(_LOCAL) + header[9] + header[10]


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC record as a gzip member."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    target = (url or "").replace("\r", "%0D").replace("\n", "%0A")
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if refers_to is not None else 'response'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Target-URI: {target}",
        f"WARC-Payload-Digest: sha256:{digest}",
        "WARC-Date: 1970-01-01T00:00:00Z",
    ]
    if refers_to is not None:
        lines.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        lines.append(f"WARC-Refers-To: <urn:page:{refers_to}>")
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(lines).encode("utf-8", "surrogatepass") + block + b"\r\n\r\n") + packer.flush()


def parse_record(record: bytes) -> dict:
    """Headers of one uncompressed WARC record, with its payload digest and size.

    The payload of a response is hashed anew. A revisit takes both values
    from its headers, which describe the payload that it refers to.
    """
    head, _, rest = record.partition(b"\r\n\r\n")
    pairs = (line.partition(":") for line in head.decode("utf-8", "surrogatepass").split("\r\n")[1:])
    fields = {name.lower(): value.strip() for name, _, value in pairs}
    http, _, payload = rest[: int(fields["content-length"])].partition(b"\r\n\r\n")
    if fields["warc-type"] == "revisit":
        lengths = [line for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:")]
        size, digest = int(lengths[0].partition(b":")[2]), fields["warc-payload-digest"].partition(":")[2]
    else:
        size, digest = len(payload), hashlib.sha256(payload).hexdigest()
    page = lambda name: int(i) if (i := fields.get(name, "")[len("<urn:page:") : -1]) else None
    return {
        "page_id": page("warc-record-id"),
        "payload_bytes": size,
        "payload_digest": digest,
        "record_type": fields["warc-type"],
        "refers_to": page("warc-refers-to"),
        "url": fields["warc-target-uri"],
    }


def write_packages(spark: SparkSession, pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (``page_id, url, html``) to packages in ``folder``.

    Returns ``package, records``: the packages that belong to the result.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    digests = pages.filter(F.octet_length("html") >= MIN_SHARED_BYTES).select("page_id", F.sha2("html", 256).alias("digest"))
    digests.write.parquet(f"{folder}/digests")
    digests = spark.read.parquet(f"{folder}/digests").filter(F.col("page_id").isNotNull())
    # Only payloads that occur twice need a join, and only their pages.
    shared = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    revisits = digests.join(shared, "digest").filter("page_id <> refers_to").select("page_id", "refers_to").distinct()
    located = pages.join(revisits, "page_id", "left")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = open_path(folder)
        system.create_dir(f"{root}/packages", recursive=True)
        done, package, index = [], None, []

        def finish() -> None:
            package.end()
            package.begin(INDEX_MEMBER)
            package.write("".join(index).encode())
            package.end()
            package.close()
            done.append((name, len(index)))

        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "html", "refers_to"))):
                if package is None:
                    name = f"packages/{uuid.uuid4().hex}.zip"
                    package, index = PackageWriter(system.open_output_stream(f"{root}/{name}")), []
                    package.begin(DATA_MEMBER)
                payload = row[2].encode("utf-8", "surrogatepass")
                digest = hashlib.sha256(payload).hexdigest()
                record = _record(row[0], row[1], payload, digest, row[3])
                index.append(f'{digest} {{"offset": {package.size}, "length": {len(record)}}}\n')
                package.write(record)
                if package.size >= PACKAGE_BYTES:
                    finish()
                    package = None
        if package is not None:
            finish()
        yield pa.RecordBatch.from_arrays(
            [pa.array([d[0] for d in done], pa.string()), pa.array([d[1] for d in done], pa.int64())], names=["package", "records"]
        )

    located.mapInArrow(write, "package string, records long").write.parquet(f"{folder}/written")
    return spark.read.parquet(f"{folder}/written")


def _ranges(file) -> Iterator[tuple[int, list[int]]]:
    """Byte ranges of neighbouring records: where each starts, and the records' lengths."""
    found = {m.name: m for m in members(file)}
    base = data_offset(file, found[DATA_MEMBER])
    index = found[INDEX_MEMBER]
    start, lengths = base, []
    for line in _read_at(file, data_offset(file, index), index.size).decode().splitlines():
        offset, length = (int(part.strip(' "}').partition(":")[2]) for part in line.partition("{")[2].split(","))
        if lengths and sum(lengths) + length > RANGE_BYTES:
            yield start, lengths
            start, lengths = base + offset, []
        lengths.append(length)
    if lengths:
        yield start, lengths


def read_packages(spark: SparkSession, packages: DataFrame, folder: str) -> DataFrame:
    """Read every record of the packages: ``page_id, payload_bytes, payload_digest, record_type, refers_to, url``.

    Directories and indexes are parsed first. The resulting byte ranges are
    then spread over all tasks, so one large package is read by many.
    """

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = open_path(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                with system.open_input_file(f"{root}/{name}") as file:
                    parts = list(_ranges(file))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(parts)), pa.array([p[0] for p in parts], pa.int64()), pa.array([p[1] for p in parts], pa.list_(pa.int64()))],
                    names=["package", "start", "lengths"],
                )

    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string"

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = open_path(folder)
        for batch in batches:
            for name, start, lengths in zip(*(c.to_pylist() for c in batch.columns)):
                with system.open_input_file(f"{root}/{name}") as file:
                    data = _read_at(file, start, sum(lengths))
                rows, at = [], 0
                for length in lengths:
                    rows.append(parse_record(zlib.decompress(data[at : at + length], 31)))
                    at += length
                yield pa.RecordBatch.from_pylist(
                    rows,
                    pa.schema([(n, pa.int64() if t == "long" else pa.string()) for n, t in (f.split(" ") for f in schema.split(", "))]),
                )

    ranges = packages.select("package").mapInArrow(locate, "package string, start long, lengths array<long>")
    # A range is a short row that stands for megabytes, so the number of tasks is set, not left to row sizes.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return ranges.repartition(tasks, "package", "start").mapInArrow(fetch, schema)


def archived(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """Write every page to packages and read all records back.

    A null ``html`` is an empty payload and a null ``url`` an empty target. A
    page without an id is always stored whole. Rows that repeat a page are
    archived as often as they occur.
    """
    folder = run_folder(spark, "web-archives")
    return read_packages(spark, write_packages(spark, pages, folder), folder)
