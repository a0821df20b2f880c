import glob
import gzip
import os
import random
import struct
import zlib

import pytest
from pyspark.sql import functions as F

from tessera.llm.warc import MEMBER_START, base32_sha1, mark_revisits, page_archive_job, read_warc, unpack_members, write_warc


def archive(spark, rows, path):
    pages = spark.createDataFrame(rows, "record_id string, url string, payload binary, refers_to string")
    write_warc(pages, path)


def test_round_trip_over_many_byte_ranges(spark, tmp_path):
    rng = random.Random(3)
    rows = [(f"urn:x:{i}", f"http://a.example/é {i}\r\nX: y" if i % 7 else None, rng.randbytes(rng.choice([0, 10, 3000, 40000])), None)
            for i in range(300)] + [("urn:x:r", "u", b"abc" * 5, "urn:x:1"), ("urn:x:n", None, None, None)]
    path = str(tmp_path / "archive")
    archive(spark, rows, path)
    for file in glob.glob(path + "/part-*"):
        assert gzip.decompress(open(file, "rb").read()).startswith(b"WARC/1.1")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        read = read_warc(spark, path)
        assert read.rdd.getNumPartitions() > 50
        got = {r.record_id: r for r in read.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert len(got) == len(rows)
    for record_id, _, payload, refers in rows:
        r = got[record_id]
        assert (r.payload_bytes, r.payload_digest, r.refers_to) == (len(payload or b""), base32_sha1(payload or b""), refers)
        assert (r.payload, r.record_type) == ((None, "revisit") if refers else (payload or b"", "response"))


def test_large_member_and_magic_inside_data(spark, tmp_path):
    # Stored (incompressible) data keeps the member start visible inside the member.
    payload = random.Random(4).randbytes(9_000_000) + MEMBER_START * 3 + random.Random(5).randbytes(9_000_000)
    archive(spark, [("urn:x:1", "u", payload, None), ("urn:x:2", "u", b"next", None)], str(tmp_path / "a"))
    got = {r.record_id: r.payload for r in read_warc(spark, str(tmp_path / "a")).collect()}
    assert got == {"urn:x:1": payload, "urn:x:2": b"next"}


def test_other_data_is_not_a_member():
    good = gzip.compress(b"WARC/1.0\r\n", mtime=0)[len(MEMBER_START):]
    other = gzip.compress(b"hello", mtime=0)[len(MEMBER_START):]
    assert list(unpack_members(iter([(0, b"noise"), (0, other), (0, good), (1, good)]))) == [b"WARC/1.0\r\n"] * 2


def test_member_start_inside_stored_data():
    record = b"WARC/1.0\r\n" + b"x" * 50 + gzip.compress(b"WARC/1.0 inner", mtime=0) + MEMBER_START + b"y"
    member = gzip.compress(record, compresslevel=0, mtime=0)
    # This writer notes its level in the header; use the common value.
    member = MEMBER_START + member[len(MEMBER_START):]
    pieces = (member * 2).split(MEMBER_START)[1:]
    assert len(pieces) == 6
    assert list(unpack_members((0, p) for p in pieces)) == [record] * 2


def foreign_member(record, flags=0, extra=b"", time=1_700_000_000):
    packer = zlib.compressobj(6, zlib.DEFLATED, -15)
    body = packer.compress(record) + packer.flush()
    return b"\x1f\x8b\x08" + bytes([flags]) + struct.pack("<I", time) + b"\0\x03" + extra + body + struct.pack("<II", zlib.crc32(record), len(record))


def response(i, payload):
    block = b"HTTP/1.1 200 OK\r\n\r\n" + payload
    return b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:x:%d>\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (i, len(block), block)


@pytest.mark.parametrize("name", ["a.warc.gz", "a.warc"])
def test_members_with_any_header(spark, tmp_path, name):
    payloads = [random.Random(i).randbytes(5000) + b"\x1f\x8b\x08" * (i % 2) for i in range(60)]
    headers = [(0, b"", 0), (0, b""), (8, b"page.warc\0"), (4, b"\x04\0abcd"), (12, b"\x03\0\x1f\x8b\x08n\0")]
    members = [foreign_member(response(i, p), *headers[i % 5]) for i, p in enumerate(payloads)]
    for archive_name, data in ((name, members), ("b-" + name, members[1:5])):
        (tmp_path / archive_name).write_bytes(b"".join(data))
    got = sorted((r.record_id, r.payload) for r in read_warc(spark, str(tmp_path)).collect())
    assert got == sorted((f"urn:x:{i}", p) for i, p in [*enumerate(payloads), *list(enumerate(payloads))[1:5]])
    assert read_warc(spark, str(tmp_path / name)).count() == 60


def test_archive_packed_as_a_whole(spark, tmp_path):
    (tmp_path / "a.warc.gz").write_bytes(gzip.compress(b"".join(response(i, b"x" * i) for i in range(20))))
    assert {r.payload_bytes for r in read_warc(spark, str(tmp_path)).collect()} == set(range(20))


@pytest.mark.parametrize("name", ["a.warc.gz", "a.warc"])
@pytest.mark.parametrize("stray", [b"WARC/1.0 not packed", gzip.compress(b"hello"), foreign_member(response(2, b"cut off"))[:-30]])
def test_bytes_outside_records_are_an_error(spark, tmp_path, name, stray):
    (tmp_path / name).write_bytes(foreign_member(response(1, b"x")) + stray)  # damaged on purpose
    with pytest.raises(Exception, match="belong to no record|unfinished record"):
        read_warc(spark, str(tmp_path)).collect()


def test_revisits(spark):
    rows = [(1, b"a"), (5, b"a"), (3, b"a"), (2, b""), (4, b""), (6, b"b"), (None, b"a"), (7, b"c"), (7, b"c")]
    got = mark_revisits(spark.createDataFrame(rows, "k long, p binary"), "k", "p").collect()
    assert sorted(((r.k or 0), r.refers_to) for r in got if r.refers_to) == [(0, 5), (1, 5), (2, 4), (3, 5)]
    got = mark_revisits(spark.createDataFrame(rows, "k long, p binary"), "k", "p", min_bytes=1).collect()
    assert {r.refers_to for r in got if r.p == b""} == {None}


def test_pages_with_nulls(spark, tmp_path):
    rows = [(1, None, None), (2, "u", ""), (None, "v", "x"), (3, "w", "é")]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    got = {r.page_id: r for r in page_archive_job(spark, str(tmp_path)).collect()}
    assert len(got) == 4 and got[1].refers_to == 2 and got[3].payload_digest == base32_sha1("é".encode())
    empty = spark.createDataFrame([], "page_id long, url string, html string")
    empty.write.parquet(str(tmp_path / "none" / "pages.parquet"))
    assert page_archive_job(spark, os.path.join(str(tmp_path), "none")).select(F.count("*")).first()[0] == 0
