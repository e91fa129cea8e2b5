"""WARC records in ZIP archives: writing them from pages and reading them back by range.

An archive is one ZIP file with two stored members: the gzipped WARC records,
each compressed on its own, and an index that lists where each record starts
and how long it is. A reader finds the members through the ZIP directory and
takes single records from their byte ranges; nothing is unpacked.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import struct
import zipfile
from collections.abc import Callable, Iterator
from itertools import accumulate, pairwise
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.session import hadoop_fs

RECORDS, INDEX = "archive/records.warc.gz", "indexes/records.idx"
#: A read function takes an offset and a length and returns those bytes.
Read = Callable[[int, int], bytes]
RECORD_SCHEMA = "record_id string, record_type string, target_uri string, refers_to string, payload_bytes long, payload_digest string"
#: Stores whose files Python tasks can open themselves, by the scheme of their paths.
RANGED_STORES = ("file", "gs", "s3", "s3a")
#: Bytes of an index that are read at a time, and of archives that one task reads.
INDEX_BLOCK, TASK_BYTES = 1 << 20, 128 << 20


def stored_members(read: Read, size: int) -> dict[str, tuple[int, int]]:
    """Offset and length of every stored member of a ZIP file, from its central directory.

    Reads ZIP64 fields where the 32-bit ones are full. Compressed members have
    no byte range of their own and are left out.
    """
    tail_size = min(size, 22 + 65535 + 20)
    tail = read(size - tail_size, tail_size)
    end = tail.rfind(b"PK\x05\x06")
    while end >= 0 and end + 22 + int.from_bytes(tail[end + 20 : end + 22], "little") != len(tail):
        end = tail.rfind(b"PK\x05\x06", 0, end)
    if end < 0:
        raise ValueError("not a ZIP file: it has no end of central directory")
    entries, length, offset = struct.unpack_from("<H2I", tail, end + 10)
    if end >= 20 and tail[end - 20 : end - 16] == b"PK\x06\x07":
        (at,) = struct.unpack_from("<Q", tail, end - 12)
        entries, length, offset = struct.unpack("<3Q", read(at, 56)[32:56])
    directory, at, members = read(offset, length), 0, {}
    for _ in range(entries):
        flags, method = struct.unpack_from("<2H", directory, at + 8)
        sizes = list(struct.unpack_from("<2I", directory, at + 20))
        name_size, extra_size, comment_size = struct.unpack_from("<3H", directory, at + 28)
        fields = [*reversed(sizes), struct.unpack_from("<I", directory, at + 42)[0]]  # size, stored size, header offset
        name = directory[at + 46 : at + 46 + name_size].decode("utf-8" if flags & 0x800 else "cp437")
        extra = directory[at + 46 + name_size : at + 46 + name_size + extra_size]
        while len(extra) >= 4:
            kind, n = struct.unpack_from("<2H", extra)
            if kind == 1:
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                fields = [next(wide) if f == 0xFFFFFFFF else f for f in fields]
            extra = extra[4 + n :]
        if method == 0:
            header = read(fields[2], 30)
            members[name] = (fields[2] + 30 + sum(struct.unpack_from("<2H", header, 26)), fields[1])
        at += 46 + name_size + extra_size + comment_size
    return members


def _headers(block: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields, named in lower case, and what follows the blank line."""
    head, _, rest = block.partition(b"\r\n\r\n")
    pairs = (line.split(":", 1) for line in head.decode().split("\r\n")[1:])
    return {name.lower(): value.strip() for name, value in pairs}, rest


def _record(row: dict) -> bytes:
    """One WARC record: a response with its payload, or a revisit that names the record which has it."""
    payload, revisit = row["payload"], row["refers_to"] is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    uri = (row["target_uri"] or "").replace("\r", "%0D").replace("\n", "%0A")
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:record:{row['record_id']}>" if row["record_id"] is not None else None,
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": uri or None,
        "WARC-Payload-Digest": f"sha256:{row['payload_digest']}",
        "WARC-Refers-To": f"<urn:record:{row['refers_to']}>" if revisit else None,
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", 3, mtime=0)


def read_record(data: bytes) -> dict:
    """Fields of one gzipped WARC record, with its ``payload`` (null for a revisit)."""
    warc, block = _headers(gzip.decompress(data))
    http, body = _headers(block[: int(warc["content-length"])])
    response = warc["warc-type"] == "response"
    digest = warc["warc-payload-digest"].partition(":")[2]
    if response and hashlib.sha256(body).hexdigest() != digest:
        raise ValueError(f"the payload of {warc.get('warc-record-id')} does not have its digest")
    name = lambda field: warc[field][len("<urn:record:") : -1] if field in warc else None
    return {
        "record_id": name("warc-record-id"), "record_type": warc["warc-type"], "target_uri": warc.get("warc-target-uri"),
        "refers_to": name("warc-refers-to"), "payload_bytes": len(body) if response else int(http["content-length"]),
        "payload_digest": digest, "payload": body if response else None,
    }


def _zip(records: list[tuple[str, bytes]]) -> bytes:
    """A ZIP file of the records and their index, without the line break that is its comment."""
    index, at = [], 0
    for name, data in records:
        index.append(f"{at} {len(data)} {name}\n")
        at += len(data)
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as archive:
        archive.writestr(RECORDS, b"".join(data for _, data in records))
        archive.writestr(INDEX, "".join(index))
        archive.comment = b"\n"
    return out.getbuffer()[:-1].tobytes()


def write_archives(
    pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
    revisit_bytes: int = 100, archive_bytes: int = 8 << 20,
) -> None:
    """Write one WARC record per row of ``pages`` into ZIP files of about ``archive_bytes`` under ``path``.

    Of rows with equal payloads of at least ``revisit_bytes``, the one with the
    smallest id carries the payload and the others revisit it; rows that repeat
    that id carry it, too. A null payload is empty. Rows with a null id are
    written without one, and always with their payload. The files are written
    by Spark's own sink, so a lost executor or a repeated task leaves no
    half-written archive, on any file system.
    """
    payload = F.coalesce(html_col, F.lit(""))
    rows = pages.select(
        F.col(id_col).alias("id"), F.col(url_col).alias("target_uri"), payload.cast("binary").alias("payload"),
        F.sha2(payload, 256).alias("payload_digest"),
    )
    shared = (
        pages.select(F.col(id_col).alias("id"), F.sha2(payload, 256).alias("payload_digest"))
        .where(F.octet_length(payload) >= revisit_bytes).groupBy("payload_digest")
        .agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    )
    rows = rows.join(shared, "payload_digest", "left").select(
        F.col("id").cast("string").alias("record_id"), "target_uri", "payload", "payload_digest",
        F.when(F.col("id") != F.col("first"), F.col("first").cast("string")).alias("refers_to"),
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, size = [], 0
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch[name][i].as_py() for name in batch.schema.names}
                records.append((row["record_id"] or "", _record(row)))
                size += len(records[-1][1])
                if size >= archive_bytes:
                    yield pa.RecordBatch.from_arrays([pa.array([_zip(records)], pa.binary())], ["archive"])
                    records, size = [], 0
        if records:
            yield pa.RecordBatch.from_arrays([pa.array([_zip(records)], pa.binary())], ["archive"])

    # The text sink ends every file with a line break, which each ZIP file declares as its comment.
    archives = rows.mapInArrow(pack, "archive binary").select(F.col("archive").cast("string").alias("value"))
    archives.write.option("maxRecordsPerFile", 1).text(path)


def open_stored(path: str) -> pa.NativeFile:
    """A stored file, named as Spark lists it, opened for reads at any offset."""
    scheme, _, place = path.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem().open_input_file("/" + place.lstrip("/"))
    store, name = fs.FileSystem.from_uri(f"{scheme.replace('s3a', 's3')}:{quote(place)}")
    return store.open_input_file(name)


def record_ranges(read: Read, size: int, range_bytes: int) -> Iterator[tuple[int, list[int]]]:
    """Where the records of an archive lie: the start of each range of neighbours, and their lengths.

    A range has about ``range_bytes``, or one longer record. The index is read in blocks.
    """
    members = stored_members(read, size)
    (first, _), (at, length) = members[RECORDS], members[INDEX]
    start, lengths, rest = first, [], b""
    for block in range(at, at + length, INDEX_BLOCK):
        *lines, rest = (rest + read(block, min(INDEX_BLOCK, at + length - block))).split(b"\n")
        for place, n in (map(int, line.split(b" ", 2)[:2]) for line in lines):
            if lengths and first + place + n - start > range_bytes:
                yield start, lengths
                lengths = []
            start = start if lengths else first + place
            lengths.append(n)
    if lengths:
        yield start, lengths


def read_archives(spark: SparkSession, path: str, payloads: bool = False, range_bytes: int = 4 << 20) -> DataFrame:
    """One row per WARC record in the ZIP files under ``path``, with its ``payload`` if wanted.

    ``payload_bytes`` and ``payload_digest`` describe the full payload, also
    for revisits. A payload that differs from its digest fails the job. Tasks
    read each archive's directory and index by offset, and then share out its
    records in ranges of about ``range_bytes``: no archive is loaded whole, and
    one large archive keeps many tasks busy. Stores that only Spark can open
    (those not in ``RANGED_STORES``) hand each archive to one task as a whole,
    which limits their files to 2 GB.
    """
    schema = RECORD_SCHEMA + (", payload binary" if payloads else "")
    names = [field.split()[0] for field in schema.split(", ")]

    def records(read: Read, start: int, lengths: list[int]) -> Iterator[pa.RecordBatch]:
        data, ends = read(start, sum(lengths)), list(accumulate(lengths, initial=0))
        for i in range(0, len(lengths), 256):
            found = [read_record(data[a:b]) for a, b in pairwise(ends[i : i + 257])]
            kinds = {"payload_bytes": pa.int64(), "payload": pa.binary()}
            yield pa.RecordBatch.from_arrays([pa.array([row[n] for row in found], kinds.get(n, pa.string())) for n in names], names)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch["content"]:
                data = archive.as_buffer()
                read = lambda at, length: data.slice(at, length).to_pybytes()
                for place in record_ranges(read, data.size, range_bytes):
                    yield from records(read, *place)

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, size in zip(batch["path"].to_pylist(), batch["length"].to_pylist()):
                with open_stored(name) as file:
                    for start, lengths in record_ranges(lambda at, n: file.read_at(n, at), size, range_bytes):
                        yield pa.RecordBatch.from_pylist([{"path": name, "start": start, "lengths": lengths}])

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for place in batch.to_pylist():
                with open_stored(place["path"]) as file:
                    yield from records(lambda at, n: file.read_at(n, at), place["start"], place["lengths"])

    files = spark.read.format("binaryFile").load(path).where("length > 0")
    if hadoop_fs(spark, path)[0].getUri().getScheme() not in RANGED_STORES:
        return files.select("content").mapInArrow(unpack, schema)
    stored = files.agg(F.sum("length")).first()[0] or 0
    tasks = max(spark.sparkContext.defaultParallelism, stored // TASK_BYTES)
    ranges = files.select("path", "length").mapInArrow(locate, "path string, start long, lengths array<long>")
    return ranges.repartition(tasks).mapInArrow(fetch, schema)
