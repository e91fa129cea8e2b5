import hashlib
import io
import os
import struct
import zipfile

import pytest

from shoplens.llm import archives


def test_pages_come_back_from_their_archives(spark, odd_dir, tmp_path):
    pages = spark.read.parquet(os.path.join(odd_dir, "pages.parquet"))
    archives.write_archives(pages, str(tmp_path / "a"), archive_bytes=50_000)
    found = archives.read_archives(spark, str(tmp_path / "a"), payloads=True).collect()
    rows = {r.page_id: (r.html or "").encode() for r in pages.collect()}
    first = {}
    for i in sorted(rows):
        first.setdefault(rows[i], i)
    assert len(found) == pages.count() and len(list((tmp_path / "a").glob("part-*"))) > 3
    for r in found:
        payload = rows[int(r.record_id)]
        origin = first[payload] if len(payload) >= 100 else int(r.record_id)
        again = origin != int(r.record_id)
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", str(origin)) if again else ("response", None))
        assert r.payload == (None if again else payload)


def test_archives_are_ordinary_zip_files(spark, odd_dir, tmp_path):
    pages = spark.read.parquet(os.path.join(odd_dir, "pages.parquet"))
    archives.write_archives(pages, str(tmp_path / "a"))
    for path in (tmp_path / "a").glob("part-*"):
        with zipfile.ZipFile(path) as archive:
            assert archive.testzip() is None and archive.namelist() == [archives.RECORDS, archives.INDEX]


def wide_zip() -> bytes:
    """A ZIP64 file made up for the test: all 32-bit fields of its directory are full."""
    full, name, data = 0xFFFFFFFF, b"a.bin", b"stored bytes"
    local = struct.pack("<4s5H3I2H", b"PK\x03\x04", 45, 0, 0, 0, 0, 0, full, full, len(name), 20) + name + struct.pack("<2H2Q", 1, 16, len(data), len(data))
    extra = struct.pack("<2H3Q", 1, 24, len(data), len(data), 0)
    entry = struct.pack("<4s6H3I5H2I", b"PK\x01\x02", 45, 45, 0, 0, 0, 0, 0, full, full, len(name), len(extra), 0, 0, 0, 0, full) + name + extra
    at = len(local) + len(data)
    end = struct.pack("<4sQ2H2I4Q", b"PK\x06\x06", 44, 45, 45, 0, 0, 1, 1, len(entry), at)
    place = struct.pack("<4sIQI", b"PK\x06\x07", 0, at + len(entry), 1)
    return local + data + entry + end + place + struct.pack("<4s4H2IH", b"PK\x05\x06", 0, 0, 0xFFFF, 0xFFFF, full, full, 0)


def test_directories_are_read_by_range():
    data, asked = wide_zip(), []

    def read(at, n):
        asked.append(n)
        return data[at : at + n]

    start, length = archives.stored_members(read, len(data))["a.bin"]
    assert data[start : start + length] == b"stored bytes"
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as archive:
        archive.writestr("packed", b"x" * 1000, zipfile.ZIP_DEFLATED)
        archive.writestr("plain", b"y" * 1000)
        archive.comment = b"PK\x05\x06 in a comment"
    members = archives.stored_members(lambda at, n: out.getvalue()[at : at + n], len(out.getvalue()))
    assert set(members) == {"plain"}
    with pytest.raises(ValueError):
        archives.stored_members(lambda at, n: b"z" * n, 100)


def test_records_are_read_without_loading_their_archive(monkeypatch):
    """One record in the middle costs the directory, the index and its own bytes."""
    monkeypatch.setattr(archives, "INDEX_BLOCK", 64)
    rows = [{"record_id": str(i), "target_uri": "u", "refers_to": None, "payload": os.urandom(20_000), "payload_digest": ""} for i in range(40)]
    for row in rows:
        row["payload_digest"] = hashlib.sha256(row["payload"]).hexdigest()
    data, asked = archives._zip([(row["record_id"], archives._record(row)) for row in rows]) + b"\n", []

    def read(at, n):
        asked.append(n)
        return data[at : at + n]

    ranges = list(archives.record_ranges(read, len(data), 50_000))
    assert [len(lengths) for _, lengths in ranges] == [2] * 20
    start, lengths = ranges[10]
    assert archives.read_record(read(start, lengths[0]))["payload"] == rows[20]["payload"]
    assert sum(asked) < len(data) / 5


def test_stores_that_only_spark_opens_give_the_same_records(spark, odd_dir, tmp_path, monkeypatch):
    pages = spark.read.parquet(os.path.join(odd_dir, "pages.parquet"))
    path = str(tmp_path / "with space")
    archives.write_archives(pages, path, archive_bytes=50_000)
    ranged = archives.read_archives(spark, path, range_bytes=10_000)
    monkeypatch.setattr(archives, "RANGED_STORES", ())
    assert sorted(map(str, ranged.collect())) == sorted(map(str, archives.read_archives(spark, path).collect()))


def test_no_pages(spark, odd_dir, tmp_path):
    pages = spark.read.parquet(os.path.join(odd_dir, "pages.parquet"))
    archives.write_archives(pages.limit(0), str(tmp_path / "a"))
    assert archives.read_archives(spark, str(tmp_path / "a")).count() == 0


def test_pages_without_an_id_or_with_the_same(spark, tmp_path):
    """Made-up pages: equal long payloads, one without an id, one id twice."""
    rows = [(None, "u", "x" * 200), (2, "u", "x" * 200), (3, None, "x" * 200), (2, "v", "x" * 200), (None, None, None)]
    archives.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "a"))
    found = archives.read_archives(spark, str(tmp_path / "a")).collect()
    assert sorted((r.record_id or "", r.record_type, r.refers_to or "", r.payload_bytes) for r in found) == [
        ("", "response", "", 0), ("", "response", "", 200), ("2", "response", "", 200), ("2", "response", "", 200), ("3", "revisit", "2", 200)]
