"""WARC archives packaged in ZIP files, read by range without unpacking.

A package holds `archive/data.warc.gz`, one gzip member per record, and
`indexes/index.jsonl` with each record's place, both stored without compression. A reader
finds them through the ZIP file's central directory (ZIP64 included), so a task can read
just the bytes of its own records.
"""

from __future__ import annotations

import base64
import hashlib
import json
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickworks.runtime import materialize, scratch_path

ARCHIVE = "archive/data.warc.gz"
INDEX = "indexes/index.jsonl"
LEAST_REVISIT_BYTES = 1000
#: Records of a package are read in runs of about this many bytes.
RUN_BYTES = 8 << 20
PACKAGE_BYTES = 256 << 20
RECORDS = (
    "record_id string, record_type string, target_uri string, refers_to string, payload_bytes bigint, "
    "payload_digest string, payload binary"
)


class Member(NamedTuple):
    name: str
    offset: int
    size: int
    #: Neither compressed nor encrypted, so that parts of it can be read.
    stored: bool


def opened(path: str):
    """The file system of a path or URI, and the path in it."""
    return pafs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{path}")


def _range(file: BinaryIO, start: int, size: int) -> bytes:
    file.seek(start)
    return file.read(size)


def stored_members(file: BinaryIO, size: int) -> dict[str, Member]:
    """The members of a ZIP file of `size` bytes that can be read by range, by name."""
    return {m.name: m for m in _members(file, size) if m.stored}


def _members(file: BinaryIO, size: int) -> list[Member]:
    """Name and place of the data of every member of a ZIP file of `size` bytes."""
    tail_at = max(0, size - 65557)
    tail = _range(file, tail_at, size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file: it has no end of central directory")
    length, start = struct.unpack_from("<II", tail, end + 12)
    if tail_at + end >= 20:
        locator = _range(file, tail_at + end - 20, 20)
        if locator[:4] == b"PK\x06\x07":
            large = _range(file, struct.unpack_from("<Q", locator, 8)[0], 56)
            length, start = struct.unpack_from("<QQ", large, 40)
    directory, at, members = _range(file, start, length), 0, []
    while directory[at : at + 4] == b"PK\x01\x02":
        flags, method = struct.unpack_from("<HH", directory, at + 8)
        packed, plain, n_name, n_extra, n_comment = struct.unpack_from("<IIHHH", directory, at + 20)
        header = struct.unpack_from("<I", directory, at + 42)[0]
        name = directory[at + 46 : at + 46 + n_name].decode("utf-8" if flags & 0x800 else "cp437")
        extra = directory[at + 46 + n_name : at + 46 + n_name + n_extra]
        at += 46 + n_name + n_extra + n_comment
        while len(extra) >= 4:
            kind, n = struct.unpack_from("<HH", extra)
            if kind == 1:
                # Only the fields that did not fit are here, in this order.
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                plain = next(wide) if plain == 0xFFFFFFFF else plain
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                header = next(wide) if header == 0xFFFFFFFF else header
            extra = extra[4 + n :]
        local = struct.unpack("<HH", _range(file, header + 26, 4))
        members.append(Member(name, header + 30 + sum(local), packed, method == 0 and not flags & 1))
    return members


def _record(row: dict, captured_at: str) -> tuple[bytes, dict]:
    payload = row["payload"] or b""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    revisit = row["refers_to"] is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    fields = [
        ("WARC-Type", "revisit" if revisit else "response"),
        ("WARC-Record-ID", f"<{row['record_id']}>"),
        ("WARC-Date", captured_at),
        ("WARC-Payload-Digest", f"sha1:{digest}"),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    if row["target_uri"] is not None:
        fields.append(("WARC-Target-URI", quote(row["target_uri"], safe="!#$%&'()*+,/:;=?@[]~")))
    if revisit:
        fields.append(("WARC-Refers-To", f"<{row['refers_to']}>"))
        fields.append(("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
    data = packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()
    return data, {"id": row["record_id"], "digest": f"sha1:{digest}"}


def write_packages(records: DataFrame, folder: str, captured_at: str = "2026-01-01T00:00:00Z") -> DataFrame:
    """Writes `records` (record_id, target_uri, payload, refers_to) as ZIP packages into a shared folder.

    Returns (path, records) for each package. Files get fresh names, and only those of
    tasks that succeeded are listed, so a task that runs again does no harm. A record that
    refers to another is written as a revisit without its payload. Null payloads are empty.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = opened(folder)
        system.create_dir(root, recursive=True)
        rows = (row for batch in batches for start in range(0, len(batch), 500) for row in batch.slice(start, 500).to_pylist())
        row = next(rows, None)
        while row is not None:
            name, index, at = f"{uuid.uuid4().hex}.wacz", [], 0
            with system.open_output_stream(f"{root}/{name}") as out, zipfile.ZipFile(out, "w") as package:
                with package.open(zipfile.ZipInfo(ARCHIVE), "w", force_zip64=True) as archive:
                    while row is not None and at < PACKAGE_BYTES:
                        data, entry = _record(row, captured_at)
                        archive.write(data)
                        index.append(json.dumps(entry | {"filename": ARCHIVE.removeprefix("archive/"), "offset": at, "length": len(data)}))
                        at += len(data)
                        row = next(rows, None)
                with package.open(zipfile.ZipInfo(INDEX), "w", force_zip64=True) as listing:
                    listing.write("\n".join(index).encode())
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [len(index)]})

    return materialize(
        records.select("record_id", "target_uri", "payload", "refers_to").mapInArrow(run, "path string, records bigint")
    )


def _runs(path: str) -> Iterator[tuple[int, int]]:
    """Places and sizes of runs of whole records in all archives of a package.

    An archive that no index lists is one run. A compressed archive is an error, as its
    records cannot be read by range.
    """
    system, name = opened(path)
    with system.open_input_file(name) as file:
        members = _members(file, file.size())
        archives = [m for m in members if m.name.startswith("archive/") and m.size]
        if packed := [m.name for m in archives if not m.stored]:
            raise ValueError(f"{path} holds compressed archives: {', '.join(packed)}")
        ends: dict[str, list[tuple[int, int]]] = {}
        for index in members:
            if index.name.startswith("indexes/") and index.stored:
                for line in _range(file, index.offset, index.size).splitlines():
                    entry = json.loads(line)
                    ends.setdefault(entry.get("filename"), []).append((entry["offset"], entry["length"]))
        for archive in archives:
            start = stop = 0
            for offset, length in sorted(ends.get(archive.name.removeprefix("archive/"), [])):
                if offset + length - start > RUN_BYTES and stop > start:
                    yield archive.offset + start, offset - start
                    start = offset
                stop = offset + length
            yield archive.offset + start, archive.size - start


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines) if k}


def _parsed(record: bytes) -> tuple:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = _fields(head)
    block = rest[: int(fields["content-length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    revisit = fields["warc-type"] == "revisit"
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    stated = base64.b32decode(digest).hex() if len(digest) == 32 else digest.lower()
    found = stated if revisit else hashlib.sha1(payload).hexdigest()
    if stated and stated != found:
        raise ValueError(f"record {fields.get('warc-record-id')} does not match its digest")
    size = int(_fields(http).get("content-length", 0)) if revisit else len(payload)
    refers = fields.get("warc-refers-to")
    return (
        fields["warc-record-id"].strip("<>"), fields["warc-type"], fields.get("warc-target-uri"),
        refers and refers.strip("<>"), size, found, None if revisit else payload,
    )


def read_packages(packages: DataFrame) -> DataFrame:
    """Reads the records of the packages in column `path`, in runs spread over all tasks.

    `payload_bytes` and `payload_digest` (hexadecimal SHA-1) describe the full payload, for
    revisits too, whose `payload` is null: `refers_to` names the record that has it. A
    payload that does not match its stated digest is an error.
    """

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                if runs := list(_runs(path)):
                    starts, sizes = zip(*runs)
                    yield pa.RecordBatch.from_pydict({"path": [path] * len(runs), "start": starts, "size": sizes})

    names = [part.split()[0] for part in RECORDS.split(", ")]
    kinds = [pa.string()] * 4 + [pa.int64(), pa.string(), pa.binary()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in batch.to_pylist():
                system, name = opened(run["path"])
                with system.open_input_file(name) as file:
                    data = _range(file, run["start"], run["size"])
                rows: list[tuple] = []
                held = 0
                while data:
                    unpacker = zlib.decompressobj(31)
                    record = unpacker.decompress(data) + unpacker.flush()
                    data = memoryview(data)[len(data) - len(unpacker.unused_data) :]
                    rows.append(_parsed(record))
                    held += len(record)
                    if held > RUN_BYTES or not data:
                        columns = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)]
                        yield pa.RecordBatch.from_arrays(columns, names)
                        rows, held = [], 0

    runs = materialize(packages.select("path").mapInArrow(plan, "path string, start bigint, size bigint"))
    spread = runs.sparkSession.sparkContext.defaultParallelism * 4
    return runs.repartition(spread).mapInArrow(read, RECORDS)


def with_revisits(records: DataFrame, order: str, least_bytes: int = LEAST_REVISIT_BYTES) -> DataFrame:
    """Fills `refers_to` where an equal payload of at least `least_bytes` has a record with a greater `order`.

    Of each set of equal payloads only the record with the greatest `order` keeps it; the
    others refer to its record_id. Null payloads are empty.
    """
    digest = F.when(F.octet_length("payload") >= least_bytes, F.sha1("payload"))
    holders = (
        records.select(digest.alias("shared"), F.col(order).alias("place"), "record_id").where("shared is not null")
        .groupBy("shared").agg(F.max_by("record_id", "place").alias("holder"), F.count("*").alias("n")).where("n > 1").drop("n")
    )
    own = F.coalesce(digest, F.concat(F.lit("-"), "record_id"))
    joined = records.select(own.alias("own"), F.struct("*").alias("row")).join(holders, F.col("own") == F.col("shared"), "left")
    refers = F.when(F.col("holder") != F.col("row.record_id"), F.col("holder"))
    kept = [F.col("row").getField(c).alias(c) for c in records.columns if c != "refers_to"]
    return joined.select(*kept, refers.alias("refers_to"))


def package_folder(spark: SparkSession) -> str:
    """A fresh folder for packages beside the session's checkpoints, which all executors share."""
    return scratch_path(spark, "packages")
