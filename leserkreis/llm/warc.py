"""Web archives (WARC) whose records are compressed one by one with a shared Zstandard dictionary.

Every archive file begins with a skippable frame that holds a dictionary built from the file's own first
records. Each record follows as a frame of its own. Small web pages repeat much of each other, so the
dictionary saves most of what compressing them together would save, and single records stay readable.

Pages with the same payload are stored once; the others refer to it as revisits.
"""

from __future__ import annotations

import base64
import hashlib
import io
import itertools
import re
import struct
from collections.abc import Iterator
from uuid import uuid4

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SKIPPABLE = 0x184D2A5D
#: Payload bytes from which on equal payloads are stored once; records and bytes a dictionary learns from.
REVISIT_BYTES, SAMPLE_BYTES, DICTIONARY_BYTES = 1000, 2 << 20, 64 << 10
#: Uncompressed bytes after which a task begins its next archive file.
FILE_BYTES = 512 << 20
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def plan_revisits(pages: DataFrame, least: int = REVISIT_BYTES) -> DataFrame:
    """page_id, url, html as bytes, digest and refers_to: the page that holds the payload, null if it is this one."""
    html = F.coalesce(F.encode("html", "utf-8"), F.lit(b""))
    plain = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), html.alias("html")).withColumn("digest", F.sha1("html"))
    holders = (
        plain.where(F.octet_length("html") >= least)
        .groupBy("digest").agg(F.max("page_id").alias("holder"), F.count("*").alias("n"))
        .where("n > 1").drop("n")
    )
    holder = F.when(~F.col("holder").eqNullSafe(F.col("page_id")), F.col("holder"))
    return plain.join(holders, "digest", "left").select("page_id", "url", "html", "digest", holder.alias("refers_to"))


def _uri(page_id: int | None) -> bytes:
    return b"<urn:page:%s>" % (b"" if page_id is None else b"%d" % page_id)


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """Arrow's file system for a path or URI, and the path in it. Arrow knows Hadoop's s3a and s3n by the scheme s3."""
    if re.match(r"\w+:/", path):
        return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", path))
    return fs.LocalFileSystem(), path


def make_record(page_id: int, url: str | None, html: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """A response with HTTP headers and payload, or a revisit with the HTTP headers only."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(html)
    block = http + (html if refers_to is None else b"")
    target = re.sub(rb"[\x00-\x20\x7f]", lambda m: b"%%%02X" % m[0][0], (url or "").encode())
    head = [
        b"WARC/1.1", b"WARC-Type: " + (b"response" if refers_to is None else b"revisit"), b"WARC-Record-ID: " + _uri(page_id),
        b"WARC-Date: " + date.encode(), b"WARC-Payload-Digest: sha1:" + base64.b32encode(bytes.fromhex(digest)),
        b"Content-Type: application/http; msgtype=response", b"Content-Length: %d" % len(block),
    ]
    if target:
        head.append(b"WARC-Target-URI: " + target)
    if refers_to is not None:
        head += [b"WARC-Refers-To: " + _uri(refers_to), b"WARC-Profile: " + _PROFILE.encode()]
    return b"\r\n".join(head) + b"\r\n\r\n" + block + b"\r\n\r\n"


def build_dictionary(records: list[bytes]) -> bytes:
    """A dictionary learnt from records; empty where they are too few or too small for one."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records, k=512, d=8).as_bytes()
    except zstandard.ZstdError:
        return b""


def write_archive(out: io.IOBase, records: Iterator[bytes]) -> tuple[int, int]:
    """Write one archive file; returns its records and their bytes."""
    sample, size = [], 0
    for record in records:
        sample.append(record)
        size += len(record)
        if size >= SAMPLE_BYTES:
            break
    dictionary = build_dictionary(sample)
    shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    if dictionary:
        out.write(struct.pack("<II", SKIPPABLE, len(dictionary)) + dictionary)
    press = zstandard.ZstdCompressor(level=3, dict_data=shared, write_content_size=True)
    count = size = 0
    for record in itertools.chain(sample, records):
        out.write(press.compress(record))
        count, size = count + 1, size + len(record)
        if size >= FILE_BYTES:
            break
    return count, size


def read_archive(source: io.IOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record of an archive file."""
    head = source.read(8)
    dictionary = None
    if len(head) == 8 and struct.unpack("<I", head[:4])[0] == SKIPPABLE:
        dictionary = zstandard.ZstdCompressionDict(source.read(struct.unpack("<I", head[4:])[0]))
    else:
        source.seek(0)
    stream = io.BufferedReader(zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(source, read_across_frames=True), 1 << 20)
    while stream.readline():
        headers = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.partition(b": ")
            headers[name.decode()] = value.decode()
        yield headers, stream.read(int(headers["Content-Length"]))
        stream.read(4)


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record for every page into archive files in a folder, and list the files: path, records, bytes.

    `folder` is a path or URI that all executors reach. Of pages with equal payloads of at least
    `REVISIT_BYTES`, the one with the largest page_id holds the payload. A null html is an empty payload, a
    null url leaves the target out, and a null page_id the number in the record's name. Repeated rows are repeated records. The list is complete only when the returned frame has been computed; a
    task that runs again writes new files, and those of the lost attempt are in no list.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = file_system(folder)
        store.create_dir(root)
        rows = (
            (i, u, h.as_py(), d, r)
            for b in batches
            for i, u, h, d, r in zip(*(b.column(k).to_pylist() for k in (0, 1)), b.column(2), *(b.column(k).to_pylist() for k in (3, 4)))
        )
        for row in rows:
            records = (make_record(*r, date) for r in itertools.chain([row], rows))
            name = f"pages-{uuid4().hex}.warc.zst"
            with store.open_output_stream(f"{root}/{name}", compression=None) as out:
                count, size = write_archive(out, records)
            yield pa.RecordBatch.from_pydict({"path": [f"{folder.rstrip('/')}/{name}"], "records": [count], "bytes": [size]})

    return plan_revisits(pages).mapInArrow(run, "path string, records long, bytes long")


def read_archives(files: DataFrame) -> DataFrame:
    """The records of listed archive files.

    page_id, payload_bytes and payload_digest (hex SHA-1) of the full payload, record_type, refers_to. The
    digest of a response is computed from the payload that was read; a record whose payload does not have the
    digest it states fails the job.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        page = lambda uri: int(number) if uri and (number := uri.rstrip(">").rpartition(":")[2]) else None
        for path in itertools.chain.from_iterable(b.column(0).to_pylist() for b in batches):
            store, name = file_system(path)
            rows = []
            with store.open_input_file(name) as source:
                for head, block in read_archive(source):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    stated = base64.b32decode(head["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
                    if head["WARC-Type"] == "response" and hashlib.sha1(payload).hexdigest() != stated:
                        raise ValueError(f"{path}: damaged payload of {head['WARC-Record-ID']}")
                    length = int(re.search(rb"Content-Length: (\d+)", http)[1])
                    rows.append((page(head["WARC-Record-ID"]), length, stated, head["WARC-Type"], page(head.get("WARC-Refers-To"))))
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), _KINDS)], names=_NAMES)

    return files.select("path").mapInArrow(run, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


_NAMES = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
_KINDS = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
