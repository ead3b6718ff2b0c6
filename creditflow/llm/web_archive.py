"""Web archives: pages as WARC records, packed into ZIP files that are read by range.

A package holds ``archive/data.warc.gz`` (one gzip member per record) and
``indexes/index.cdxj`` (one line per record with its place), both stored without further
compression, so a reader finds a record through the ZIP directory and the index and
fetches its bytes alone; nothing is extracted.

Packages are opened with ``pyarrow.fs``, which takes local paths and ``file:``, ``hdfs:``, ``s3:``
and ``gs:`` addresses.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import struct
import uuid
import zipfile
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import Any

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditflow.session import store

ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
PACKAGE_BYTES = 256 << 20
READ_BYTES = 8 << 20


def mark_revisits(pages: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """``page_id``, ``url``, ``payload`` (UTF-8, empty for null) and ``refers_to``.

    Of pages with equal payloads of at least ``least_bytes`` the one with the largest id is stored
    in full; the others refer to it.  Rows that repeat that id are all stored in full;
    rows without an id refer to nothing."""
    pages = pages.select("page_id", "url", F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"))
    known = (pages.where((F.octet_length("payload") >= least_bytes) & F.col("page_id").isNotNull())
             .select("page_id", F.unhex(F.sha2("payload", 256)).alias("digest")).distinct())
    last = known.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = (known.join(last, "digest").where("page_id < refers_to")
                .select(F.col("page_id").alias("of"), F.col("digest").alias("same"), "refers_to"))
    return (pages.join(revisits, (F.col("page_id") == F.col("of")) & (F.unhex(F.sha2("payload", 256)) == F.col("same")), "left")
            .drop("of", "same"))


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC 1.1 record: the response, or a revisit with the response's headers only."""
    kind = "response" if refers_to is None else "revisit"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    head = {
        "WARC-Type": kind, "WARC-Date": date,
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>" if page_id is None else f"<urn:page:{page_id}>",
        "WARC-Target-URI": None if url is None else "".join(url.splitlines()),
        "WARC-Payload-Digest": f"sha1:{hashlib.sha1(payload).hexdigest()}",
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
        "WARC-Profile": None if refers_to is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "Content-Type": "application/http;msgtype=response", "Content-Length": str(len(block)),
    }
    lines = ["WARC/1.1", *(f"{k}: {v}" for k, v in head.items() if v is not None), "", ""]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (as ``mark_revisits`` returns them) into packages under ``folder``.

    Returns ``path``, ``records`` and ``bytes`` of every finished package.  A task that is run again
    writes packages of its own; only those listed in the result count.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, Any]]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                yield from batch.slice(at, 256).to_pylist()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left = rows(batches)
        row = next(left, None)
        while row is not None:
            target, base = fs.FileSystem.from_uri(folder)
            target.create_dir(base, recursive=True)
            name, index, size = f"{uuid.uuid4().hex}.wacz", [], 0
            with target.open_output_stream(f"{base}/{name}") as out, zipfile.ZipFile(out, "w") as package:
                with package.open(ARCHIVE, "w", force_zip64=True) as archive:
                    while row is not None and size < PACKAGE_BYTES:
                        record = gzip.compress(warc_record(**row, date=date), 4, mtime=0)
                        archive.write(record)
                        place = {"offset": size, "length": len(record), "filename": ARCHIVE.rpartition("/")[2]}
                        index.append(f"{''.join((row['url'] or '-').split())} {date} {json.dumps(place)}\n")
                        size += len(record)
                        row = next(left, None)
                package.writestr(INDEX, "".join(index))
            yield pa.record_batch({"path": [f"{folder}/{name}"], "records": pa.array([len(index)], pa.int64()),
                                   "bytes": pa.array([size], pa.int64())})

    return store(pages.select("page_id", "url", "payload", "refers_to")
                 .mapInArrow(lambda b: write(b), "path string, records long, bytes long"), "packages")


def zip_members(file: pa.NativeFile) -> dict[str, tuple[int, int]]:
    """Offset and size of the data of each stored member, from the ZIP and ZIP64 directories."""
    total = file.size()
    tail_at = max(0, total - 65_557 - 20)
    tail = file.read_at(total - tail_at, tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("no ZIP directory")
    count, size, start = struct.unpack_from("<HII", tail, end + 10)
    if 0xFFFF == count or 0xFFFFFFFF in (size, start):
        locator = tail.rfind(b"PK\x06\x07", 0, end)
        at = struct.unpack_from("<Q", tail, locator + 8)[0]
        count, size, start = struct.unpack_from("<QQQ", file.read_at(56, at), 32)
    directory, at, members = file.read_at(size, start), 0, {}
    for _ in range(count):
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, full, name_len, extra_len, note_len = struct.unpack_from("<IIHHH", directory, at + 20)
        header, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46:at + 46 + name_len].decode()
        extra, k = directory[at + 46 + name_len:at + 46 + name_len + extra_len], 0
        while k + 4 <= len(extra):
            tag, length = struct.unpack_from("<HH", extra, k)
            if tag == 1:  # ZIP64: only the fields that did not fit above, in this order
                wide = iter(struct.unpack_from(f"<{length // 8}Q", extra, k + 4))
                full = next(wide) if full == 0xFFFFFFFF else full
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                header = next(wide) if header == 0xFFFFFFFF else header
            k += 4 + length
        if method == 0:
            name_len_there, extra_len_there = struct.unpack("<HH", file.read_at(4, header + 26))
            members[name] = header + 30 + name_len_there + extra_len_there, packed
        at += 46 + name_len + extra_len + note_len
    return members


def parse_record(record: bytes) -> dict[str, Any]:
    """Fields of one WARC record.  Digest and size are computed from a response's payload, and
    taken from the headers of a revisit."""
    head, _, rest = record.partition(b"\r\n\r\n")
    named = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(named["Content-Length"])].partition(b"\r\n\r\n")
    sizes = dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])

    def page(name: str) -> int | None:
        kind, _, value = named.get(name, "").strip("<>").rpartition(":")
        return int(value) if kind == "urn:page" else None

    full = named["WARC-Type"] == "response"
    return {"page_id": page("WARC-Record-ID"), "url": named.get("WARC-Target-URI"), "record_type": named["WARC-Type"],
            "refers_to": page("WARC-Refers-To"), "payload": payload if full else None,
            "payload_bytes": len(payload) if full else int(sizes["Content-Length"]),
            "payload_digest": hashlib.sha1(payload).hexdigest() if full else named["WARC-Payload-Digest"].partition(":")[2]}


def read_package(path: str) -> Iterator[list[dict[str, Any]]]:
    """Records of one package, from all archives in it, in groups whose ranges are adjacent and at most
    ``READ_BYTES`` long (or one record)."""
    source, name = fs.FileSystem.from_uri(path)
    with source.open_input_file(name) as file:
        members = zip_members(file)
        at, size = members[INDEX]
        index = [json.loads(line.split(" ", 2)[2]) for line in file.read_at(size, at).decode().splitlines()]
        places = sorted((members[f"archive/{p['filename']}"][0] + p["offset"], p["length"]) for p in index)
        first = 0
        while first < len(places):
            last, begin = first + 1, places[first][0]
            while last < len(places) and sum(places[last]) - begin <= READ_BYTES:
                last += 1
            data = file.read_at(sum(places[last - 1]) - begin, begin)
            yield [parse_record(gzip.decompress(data[start - begin:start - begin + length]))
                   for start, length in places[first:last]]
            first = last


def read_archives(packages: DataFrame, payload: bool = True) -> DataFrame:
    """All records of the packages at ``path``: ``page_id``, ``url``, ``record_type`` (response or revisit),
    ``refers_to``, ``payload_bytes`` and ``payload_digest`` (SHA-1) of the full payload, and ``payload`` unless
    left out (null for revisits)."""
    fields = [("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
              ("payload_bytes", pa.int64()), ("payload_digest", pa.string())]
    schema = pa.schema(fields + [("payload", pa.binary())] * payload)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                for records in read_package(path):
                    yield pa.RecordBatch.from_pylist(records, schema=schema)

    tasks = int(packages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return packages.select("path").repartition(tasks).mapInArrow(
        read, "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string"
              + ", payload binary" * payload)
