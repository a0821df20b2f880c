"""Write web pages as WARC archives and read such archives in parallel byte ranges.

Every record is a gzip member of its own, so an archive can be entered at any
member.  A reading task scans its byte range for the start of a gzip header,
accepts a candidate if it decodes to a WARC header, and owns the records that
start in its range, whose last one it follows past the range's end.  Gzip magic
that occurs inside compressed data is recognised, because the member around it
has not ended yet.

Files go through Spark's own text source, so archives can lie in any file
system that Spark reaches, and a lost task is simply run again.  Files named
``.gz`` are read by one task each, other files in byte ranges.  Members may have
any gzip header.  Bytes that belong to no record are an error.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Callable, Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.batches import TEXT, text_chunks
from tessera.session import new_work_dir

# Gzip magic, deflate: how every member starts.
GZIP_START = b"\x1f\x8b\x08"
# With no flags and no time: how the members written here and by common crawlers start.  Long enough not to occur by chance.
MEMBER_START = GZIP_START + b"\x00\x00\x00\x00\x00"
# Has Spark hand over files named .gz as they are.  Hadoop's shaded client, which Spark ships, has a prefix before some of these names.
PACKED = {"pathGlobFilter": "*.gz"} | {
    prefix + name: value for prefix in ("", "org.apache.hadoop.shaded.") for name, value in (
        ("io.compression.codecs", "org.apache.hadoop.io.compress.PassthroughCodec"), ("io.compress.passthrough.extension", ".gz"))}
NOT_PACKED = {"pathGlobFilter": "{z,gz,*[^z],*[^g]z,*[^.]gz}"}
_INNER_START = re.compile(b"(?<=" + re.escape(MEMBER_START[:4]) + b")(?=" + re.escape(MEMBER_START[4:]) + b")")
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = T.StructType([
    T.StructField("record_id", T.StringType()), T.StructField("record_type", T.StringType()),
    T.StructField("target_uri", T.StringType()), T.StructField("payload_bytes", T.LongType()),
    T.StructField("payload_digest", T.StringType()), T.StructField("refers_to", T.StringType()),
    T.StructField("payload", T.BinaryType())])


def base32_sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode("ascii")


def mark_revisits(pages: DataFrame, key: str, payload: str, min_bytes: int = 0) -> DataFrame:
    """Add ``refers_to``: the largest key with an equal payload, or null for the row that has it.

    Rows with the same largest key, payloads under ``min_bytes`` and groups
    without any key refer to nothing.  Counts are taken per task before they
    are shuffled, so a payload that very many pages share stays cheap.
    """
    digest = F.when(F.length(payload) >= min_bytes, F.sha1(payload))
    rows = pages.withColumn("__digest", digest)
    shared = (rows.where("__digest IS NOT NULL").groupBy(F.col("__digest").alias("__shared"))
              .agg(F.max(key).alias("__largest"), F.count(F.lit(1)).alias("__n")).where("__n > 1").drop("__n"))
    joined = rows.join(shared, F.col("__digest") == F.col("__shared"), "left")
    refers = F.when(~F.col(key).eqNullSafe(F.col("__largest")), F.col("__largest"))
    return joined.withColumn("refers_to", refers).drop("__digest", "__shared", "__largest")


def _member(fields: list[tuple[str, str]], block: bytes) -> bytes:
    head = "".join(f"{name}: {value}\r\n" for name, value in [*fields, ("Content-Length", str(len(block)))])
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    first, *rest = _INNER_START.split(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n")
    data = packer.compress(first)
    for part in rest:  # a new deflate block keeps a member start in the payload from showing in the archive
        data += packer.flush(zlib.Z_FULL_FLUSH) + packer.compress(part)
    data += packer.flush()
    # The writer ends every record with a zero byte.  Members under 16 MiB end with one anyway; after others it is padding.
    return data[:-1] if data[-1] == 0 else data


def _one_line(value: str | None) -> str:
    return "".join(f"%{ord(c):02X}" if c <= " " or c == "\x7f" else c for c in value or "")


def write_warc(pages: DataFrame, path: str, date: datetime | None = None) -> None:
    """Write columns ``record_id``, ``url``, ``payload`` (binary) and ``refers_to`` as records below ``path``.

    A row with ``refers_to`` becomes a revisit record, which leaves the payload
    out; all others become response records.  Null payloads are empty, null
    addresses are empty, and control characters in an address are escaped.
    """
    at = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        info = [("WARC-Type", "warcinfo"), ("WARC-Date", at), ("Content-Type", "application/warc-fields")]
        made = [_member(info, b"format: WARC File Format 1.1\r\n")]
        for chunk in text_chunks(batches):
            for row in chunk.to_pylist():
                payload = row[TEXT] or b""
                fields = [("WARC-Type", "revisit" if row["refers_to"] else "response"), ("WARC-Date", at),
                          ("WARC-Record-ID", f"<{_one_line(row['record_id'])}>"), ("WARC-Target-URI", _one_line(row["url"])),
                          ("WARC-Payload-Digest", f"sha1:{base32_sha1(payload)}"), ("Content-Type", "application/http;msgtype=response")]
                if row["refers_to"]:
                    fields += [("WARC-Refers-To", f"<{_one_line(row['refers_to'])}>"), ("WARC-Profile", PROFILE)]
                http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
                made.append(_member(fields, http.encode() + (b"" if row["refers_to"] else payload)))
            yield pa.RecordBatch.from_arrays([pa.array(made, pa.binary())], ["value"])
            made = []

    rows = pages.select("record_id", "url", "refers_to", F.col("payload").alias(TEXT)).mapInArrow(records, "value binary")
    rows.select(F.col("value").cast("string")).write.option("lineSep", "\0").text(path)


def _header(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(b":") for line in lines.split(b"\r\n")[1:])
    return {name.strip().lower().decode(): value.strip().decode("utf-8", "replace") for name, _, value in pairs}


def parse_record(data: bytes) -> dict | None:
    """The columns of ``RECORDS`` for one unpacked record; ``None`` for types other than response and revisit."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = _header(head)
    if fields.get("warc-type") not in ("response", "revisit"):
        return None
    http, _, payload = rest[:int(fields["content-length"])].partition(b"\r\n\r\n")
    revisit = fields["warc-type"] == "revisit"
    return {"record_id": fields.get("warc-record-id", "").strip("<>"), "record_type": fields["warc-type"],
            "target_uri": fields.get("warc-target-uri"),
            "payload_bytes": int(_header(http).get("content-length", 0)) if revisit else len(payload),
            "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") if revisit else base32_sha1(payload),
            "refers_to": fields.get("warc-refers-to", "").strip("<>") or None, "payload": None if revisit else payload}


def unpack_members(pieces: Iterator[tuple[object, bytes]], start: bytes = MEMBER_START,
                   stray: Callable[[object], None] = lambda where: None) -> Iterator[bytes]:
    """Unpacked members with WARC records from ``(range, bytes)`` pieces that each follow ``start``.

    A piece continues the member before it in its range as long as that has not
    ended, and may hold more members after that.  ``stray`` is called with the
    range of bytes that are neither such a member nor zeros between members.  A
    member not finished at the end of its range raises ``ValueError``: the archive
    is cut off, or was written elsewhere and holds a member start inside compressed
    data in another range.  The latter can be read with ranges as large as the file
    (``spark.sql.files.maxPartitionBytes``).
    """
    unpacker, data, at = None, b"", None
    for where, piece in pieces:
        if data and where != at:
            raise ValueError(f"unfinished record at the end of {at}")
        if unpacker and where != at:
            stray(at)
            unpacker = None
        at, rest = where, start + piece
        while rest := rest if unpacker else rest.lstrip(b"\0"):
            begun, unpacker = bool(unpacker), unpacker or zlib.decompressobj(31)
            try:
                data += unpacker.decompress(rest)
            except zlib.error:
                if data:
                    raise
                stray(at)
                unpacker = None
                if begun:  # what came before was no member; this piece may start one
                    continue
                break
            rest = unpacker.unused_data
            if unpacker.eof or not data[:5] == b"WARC/"[:len(data)]:
                if data.startswith(b"WARC/"):
                    yield data
                elif data:
                    stray(at)
                unpacker, data = None, b""
    if data:
        raise ValueError(f"unfinished record at the end of {at}")
    if unpacker:
        stray(at)


def split_records(member: bytes) -> Iterator[bytes]:
    """The records of an unpacked member, which is one unless an archive was packed as a whole."""
    at = 0
    while at < len(member):
        head = member.find(b"\r\n\r\n", at)
        length = _header(member[at:head]).get("content-length", "") if head >= 0 and member.startswith(b"WARC/", at) else ""
        end = head + 4 + int(length) if length.isdecimal() else len(member) + 1
        if end > len(member):
            raise ValueError(f"no whole record at byte {at} of a member that starts with {member[:200]!r}")
        yield member[at:end]
        at = end
        while member.startswith(b"\r\n", at):
            at += 2


def read_warc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Response and revisit records of the archives below ``path``, with the columns of ``RECORDS``.

    ``payloads=False`` leaves the payload column out once its length and digest are known.
    """
    schema = RECORDS if payloads else T.StructType(RECORDS.fields[:-1])

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pieces():
            last = None
            for chunk in text_chunks(batches):
                for *where, start, piece in zip(*(chunk.column(c).to_pylist() for c in ("file", "at", "start", TEXT))):
                    # Nothing stands before the first piece of a file.
                    yield where, piece if where != last and where[1] == 0 else start + piece
                    last = where

        def stray(where):
            raise ValueError(f"bytes that belong to no record in the range of {where}")

        rows, size = [], 0
        for record in (r for member in unpack_members(pieces(), b"", stray) for r in split_records(member)):
            row = parse_record(record)
            if row:
                rows.append(row)
                size += len(record) if payloads else 0
            if len(rows) >= 5000 or size > 8 << 20:
                yield _batch(rows, schema)
                rows, size = [], 0
        yield _batch(rows, schema)

    def cut(start: bytes, options: dict[str, str]) -> DataFrame:
        files = spark.read.options(encoding="ISO-8859-1", lineSep=start.decode("latin-1"), **options).text(path)
        return files.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("at"),
                            F.lit(start).alias("start"), F.col("value").cast("binary").alias(TEXT))

    raw = cut(MEMBER_START, NOT_PACKED).unionAll(cut(GZIP_START, PACKED))
    return raw.mapInArrow(records, schema)


def _batch(rows: list[dict], schema: T.StructType) -> pa.RecordBatch:
    kinds = {"payload_bytes": pa.int64(), "payload": pa.binary()}
    return pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows], kinds.get(n, pa.string())) for n in schema.names], schema.names)


def page_archive_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, with repeated payloads stored once, and report each page's record as read back."""
    pages = spark.read.parquet(f"{tables_dir.rstrip('/')}/pages.parquet")
    pages = pages.select("page_id", "url", F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"))
    urn = lambda c: F.concat(F.lit("urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("none")))
    marked = mark_revisits(pages, "page_id", "payload")
    path = new_work_dir(spark, "warc")
    write_warc(marked.select(urn("page_id").alias("record_id"), "url", "payload",
                             F.when(F.col("refers_to").isNotNull(), urn("refers_to")).alias("refers_to")), path)
    number = lambda c: F.expr(f"try_cast(substring_index({c}, ':', -1) AS BIGINT)")
    return read_warc(spark, path, payloads=False).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to"))
