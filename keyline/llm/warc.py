"""Write pages as WARC archives, and read archives back even where they are damaged.

Each record is a gzip member of its own.  The reader checks every record: its
member must unpack, its header must parse, its block must have the length the
header states, and its payload the digest.  After a failed check it searches
for the next gzip member or version line and goes on from there, so that later
records are recovered; the bytes passed over are reported as a gap.

Archives are written by Spark's text writer, which reaches any shared storage.
It ends each row with a separator that can't be empty.  A gzip member ends
with the highest byte of its length, which is 0 below 16 MiB, so that byte is
left off and the separator puts it back; longer records are written apart with
their own byte as the separator.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.llm.batches import text_slices
from keyline.session import run_folder

#: Payload bytes that one archive file should hold.
FILE_BYTES = 32 << 20
#: Bytes that a record's headers take at most, besides its url.
HEADERS = 1 << 10
DATE = "1970-01-01T00:00:00Z"
START = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")

RECORDS = "file string, offset long, length long, record_id string, record_type string, url string, refers_to string, payload_bytes long, payload_digest string, problem string"


def digest_of(payload: bytes) -> str:
    """SHA-1 in upper-case base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One record: a response with its payload, or a revisit with the headers alone."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {DATE}"]
    if url is not None:
        head.append("WARC-Target-URI: " + quote(url, safe="".join(map(chr, range(33, 127)))))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head += [f"WARC-Payload-Digest: sha1:{digest_of(payload)}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def headers_of(data: bytes, start: int) -> tuple[dict[str, str], int]:
    """The header fields from ``start`` on, names in lower case, and where the block begins."""
    end = data.find(b"\r\n\r\n", start)
    if end < 0:
        raise ValueError("header does not end")
    lines = data[start:end].decode("utf-8", "replace").split("\r\n")[1:]
    fields = {k.strip().lower(): v.strip() for k, sep, v in (x.partition(":") for x in lines) if sep}
    return fields, end + 4


def read_record(data: bytes, start: int) -> tuple[dict, int]:
    """The record whose version line is at ``start``, checked, and where it ends."""
    fields, at = headers_of(data, start)
    size = int(fields.get("content-length", "-1"))
    end = at + size
    if size < 0 or data[end : end + 4] != b"\r\n\r\n":
        raise ValueError("block has another length than stated")
    kind, payload_bytes = fields.get("warc-type"), None
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    if fields.get("content-type", "").startswith("application/http"):
        http, body = headers_of(data[at:end], 0)
        payload = data[at + body : end]
        payload_bytes = len(payload) if kind != "revisit" else int(http.get("content-length", "0"))
        if kind != "revisit" and digest and digest_of(payload) != digest:
            raise ValueError("payload has another digest than stated")
    out = {"record_id": fields.get("warc-record-id"), "record_type": kind, "url": fields.get("warc-target-uri"), "refers_to": fields.get("warc-refers-to"), "payload_bytes": payload_bytes, "payload_digest": digest}
    return out, end + 4


def unpack(data: bytes, start: int) -> tuple[bytes, int]:
    """The content of the gzip member at ``start`` and where the member ends; fed in steps, as zlib copies what is left."""
    member, view, at, parts = zlib.decompressobj(31), memoryview(data), start, []
    while not member.eof:
        if at >= len(data):
            raise ValueError("gzip member is cut off")
        parts.append(member.decompress(view[at : at + (1 << 14)]))
        at += len(view[at : at + (1 << 14)])
    return b"".join(parts), at - len(member.unused_data)


def salvage(data: bytes) -> Iterator[dict]:
    """All sound records of an archive, and a row with a ``problem`` for each gap between them."""
    at, gap, problem = 0, None, ""
    while at < len(data):
        try:
            if data[at : at + 3] == b"\x1f\x8b\x08":
                inner, end = unpack(data, at)
                found, k = [], 0
                while k < len(inner):
                    if not START.match(inner, k) or inner[k] == 0x1F:
                        raise ValueError("gzip member holds no record")
                    one, k = read_record(inner, k)
                    found.append(one)
            elif START.match(data, at):
                one, end = read_record(data, at)
                found = [one]
            else:
                raise ValueError("no record begins here")
        except (ValueError, zlib.error) as error:
            if gap is None:
                gap, problem = at, str(error)
            later = START.search(data, at + 1)
            at = later.start() if later else len(data)
            continue
        if gap is not None:
            yield {"offset": gap, "length": at - gap, "problem": problem}
            gap = None
        yield from ({"offset": at, "length": end - at, **one} for one in found)
        at = end
    if gap is not None:
        yield {"offset": gap, "length": at - gap, "problem": problem}


def write_archives(pages: DataFrame, folder: str, revisit_from: int = 0) -> None:
    """Write a record for each row of ``pages`` (page_id, url, html) below ``folder``.

    A null html is an empty payload.  Of equal payloads of at least
    ``revisit_from`` bytes, that with the largest page_id is written whole and
    the others refer to it.  Other columns are ignored.
    """
    rows = pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload")).withColumn("digest", F.sha1("payload")).withColumn("size", F.octet_length("payload"))
    # Each byte of a url takes up to three in the header.
    room = F.coalesce(F.octet_length("url"), F.lit(0)).cast("long") * 3 + HEADERS
    first = rows.where(F.col("size") >= revisit_from).groupBy("digest").agg(F.max("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first")
    n, total, longest = rows.agg(F.count("*"), F.sum("size"), F.max(F.col("size") + room)).first()
    linked = rows.join(first, "digest", "left").select("page_id", "url", "payload", "size", F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")).alias("refers_to"))

    for top in range(((longest or 0) >> 24) + 1):

        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in text_slices(batches, "payload"):
                members = []
                for page_id, url, payload, refers_to in zip(*(batch.column(k).to_pylist() for k in range(4))):
                    data = record(page_id, url, payload, refers_to)
                    if len(data) >> 24 == top:
                        members.append(gzip.compress(data, 6, mtime=0)[:-1])
                yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary())], ["member"])

        # A revisit is short whatever its payload's length.
        length = F.when(F.col("refers_to").isNull(), F.col("size")).otherwise(0)
        own = linked.where((length < (top + 1) << 24) & (length + room >= top << 24)).select("page_id", "url", "payload", "refers_to")
        own.mapInArrow(pack, "member binary").select(F.col("member").cast("string")).write.option("lineSep", chr(top)).option("maxRecordsPerFile", max(1, int(n * FILE_BYTES / max(total or 1, 1)))).text(f"{folder}/{top}")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the archives below ``folder``, and a row with a ``problem`` for each damaged stretch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [x.split()[0] for x in RECORDS.split(", ")]
        kinds = [pa.int64() if x.endswith("long") else pa.string() for x in RECORDS.split(", ")]
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content")):
                rows = list(salvage(content.as_py()))
                yield pa.RecordBatch.from_arrays([pa.array([path.as_py()] * len(rows) if name == "file" else [r.get(name) for r in rows], kind) for name, kind in zip(names, kinds)], names)

    return spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder).select("path", "content").mapInArrow(run, RECORDS)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the whole ``pages`` table and list what the archives hold.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``
    and ``refers_to``, the page that a revisit stands for.
    """
    written = f"{run_folder(spark, 'warc')}/archives"
    write_archives(spark.read.parquet(f"{folder}/pages.parquet"), written)
    page = lambda name: F.regexp_extract(name, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
    return read_archives(spark, written).where("problem IS NULL").select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))
