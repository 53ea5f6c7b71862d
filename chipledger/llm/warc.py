"""Deterministic WARC archives, sharded by compressed size.

Records are built and compressed one by one, sorted by id, and cut into files
by the running sum of their compressed sizes. The same pages therefore give
the same files, byte by byte, whatever the cluster. A task writes a file under
a temporary name and renames it when it is complete; a manifest, written last,
lists the files that count.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
from base64 import b32encode
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.fs import materialise
from .scaling import join_groups, running_sum

#: Compressed bytes after which a file ends.
ROLL_BYTES = 32 * 1024 * 1024
DATE = "2000-01-01T00:00:00Z"
REVISIT = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
MANIFEST = "file string, records long, bytes long, sha256 string"
RECORDS = "page_id long, url string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long"


def digest(payload: bytes) -> str:
    """SHA-1 in bare upper-case base32, as WARC headers have it."""
    return b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int, url: str | None, payload: bytes | int, payload_digest: str, refers_to: int | None, date: str = DATE) -> bytes:
    """One gzip member with a response record, or with a revisit record if
    ``refers_to`` is given. A revisit keeps the HTTP headers only, whose
    ``Content-Length`` still tells the size of the payload, so that size is
    enough as its ``payload``."""
    revisit = refers_to is not None
    size = payload if revisit else len(payload)
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block += b"" if revisit else payload
    target = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url or "") or f"urn:page:{page_id}"
    headers = [
        "WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Date: {date}", f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha1:{payload_digest}",
        f"WARC-Block-Digest: sha1:{digest(block)}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}",
    ]
    if revisit:
        headers[3:3] = [f"WARC-Profile: {REVISIT}", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return gzip.compress("\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 6, mtime=0)


def response_column(page_id, url, html) -> F.Column:
    """``size`` and ``digest`` of the payload, and its response record."""
    def build(ids: pd.Series, urls: pd.Series, texts: pd.Series) -> pd.DataFrame:
        payloads = [(text or "").encode() for text in texts]
        sums = list(map(digest, payloads))
        members = [record(*row, None) for row in zip(ids, urls, payloads, sums, strict=True)]
        return pd.DataFrame({"size": list(map(len, payloads)), "digest": sums, "member": members})

    return F.pandas_udf(build, T.StructType.fromDDL("size long, digest string, member binary"))(page_id, url, html)


def revisit_column(page_id, url, size, digests, refers_to) -> F.Column:
    def build(ids: pd.Series, urls: pd.Series, sizes: pd.Series, sums: pd.Series, refers: pd.Series) -> pd.Series:
        return pd.Series([record(i, u, n, s, r) for i, u, n, s, r in zip(ids, urls, sizes, sums, refers, strict=True)], dtype=object)

    return F.pandas_udf(build, T.BinaryType())(page_id, url, size, digests, refers_to)


def write_warc(
    pages: DataFrame, folder: str, roll_bytes: int = ROLL_BYTES, least_bytes: int = 0,
    id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
) -> DataFrame:
    """Write a record per page below ``folder`` and return the manifest.

    ``folder`` must be new and on storage that all executors reach. Of pages
    with equal payloads of at least ``least_bytes``, the one with the largest
    id is stored as a response and the others refer to it. A null html is an
    empty payload, a null URL becomes the page's own urn. Of rows with the same
    id, the one with the largest digest and then URL is written, once; a row
    without an id has no record. No pages give an empty manifest and no files.
    """
    source = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html")).where("page_id IS NOT NULL")
    built = source.select("page_id", "url", response_column(F.col("page_id"), F.col("url"), F.col("html")).alias("r"))
    # Records are built again when they are written: storing them takes more than that.
    length = F.octet_length("r.member").cast("long").alias("response")
    rows = built.select("page_id", F.struct("r.digest", "url", "r.size", length).alias("row"))
    responses = materialise(rows.groupBy("page_id").agg(F.max("row").alias("row")).select("page_id", "row.*"), "warc-responses")
    payloads = responses.select("page_id", "url", "size", "digest").where(F.col("size") >= least_bytes)
    first = payloads.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    copies = join_groups(payloads, first, "digest").where("page_id <> refers_to")
    revisit = revisit_column(*[F.col(c) for c in ("page_id", "url", "size", "digest", "refers_to")])
    revisits = materialise(copies.select("page_id", revisit.alias("revisit")), "warc-revisits")

    # Both sides grow with the pages, so these joins always merge.
    lengths = responses.select("page_id", F.xxhash64("url", "digest").alias("version"), "response").join(revisits.hint("merge"), "page_id", "left")
    final = lengths.select("page_id", "version", "revisit", F.coalesce(F.octet_length("revisit"), "response").cast("long").alias("length"))
    placed = running_sum(final, ["page_id"], "length", "end")
    number = F.floor((F.col("end") - F.col("length")) / roll_bytes).cast("long")
    placed = placed.select("page_id", "version", "revisit", number.alias("number"))
    shards = max(1, placed.select("number").distinct().count())
    members = built.select("page_id", F.xxhash64("url", "r.digest").alias("version"), "r.member")
    sharded = members.join(placed.hint("merge"), ["page_id", "version"]).select(
        "page_id", "number", F.coalesce("revisit", "member").alias("member")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, root = fs.FileSystem.from_uri(folder)
        storage.create_dir(root, recursive=True)
        shard = last = None
        for batch in batches:
            ids, numbers = batch.column("page_id").to_pylist(), batch.column("number").to_pylist()
            for page_id, number, member in zip(ids, numbers, batch.column("member"), strict=True):
                if page_id == last:  # the same row again
                    continue
                last = page_id
                if shard is None or shard.number != number:
                    if shard is not None:
                        yield shard.commit()
                    shard = Shard(storage, root, number)
                shard.add(member.as_py())
        if shard is not None:
            yield shard.commit()

    files = sharded.repartition(shards, "number").sortWithinPartitions("number", "page_id").mapInArrow(write, MANIFEST)
    files.write.parquet(f"{folder}/manifest")
    return pages.sparkSession.read.parquet(f"{folder}/manifest")


class Shard:
    """A file in the making. Another attempt at the same file writes the same
    bytes under another temporary name, so either may be renamed last."""

    def __init__(self, storage: fs.FileSystem, root: str, number: int):
        self.storage, self.number, self.name = storage, number, f"part-{number:08d}.warc.gz"
        self.path, self.temporary = f"{root}/{self.name}", f"{root}/.{self.name}.{uuid.uuid4().hex}"
        self.stream = storage.open_output_stream(self.temporary, compression=None)
        self.records, self.bytes, self.sum = 0, 0, hashlib.sha256()

    def add(self, member: bytes) -> None:
        self.stream.write(member)
        self.records += 1
        self.bytes += len(member)
        self.sum.update(member)

    def commit(self) -> pa.RecordBatch:
        self.stream.close()
        self.storage.move(self.temporary, self.path)
        row = {"file": self.name, "records": self.records, "bytes": self.bytes, "sha256": self.sum.hexdigest()}
        return pa.RecordBatch.from_pylist([row])


def parse(stream) -> Iterator[dict]:
    """Records of an uncompressed WARC stream. Raises ``ValueError`` where a
    payload doesn't have its digest."""
    while line := stream.readline():
        headers = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.decode().partition(": ")
            headers[name] = value
        block = stream.read(int(headers["Content-Length"]))
        stream.read(4)
        http, _, payload = block.partition(b"\r\n\r\n")
        kind, checksum = headers["WARC-Type"], headers["WARC-Payload-Digest"].removeprefix("sha1:")
        if kind == "response" and digest(payload) != checksum:
            raise ValueError(f"{headers['WARC-Record-ID']}: the payload doesn't have its digest")
        page = lambda name, headers=headers: int(headers[name].strip("<>").rpartition(":")[2]) if name in headers else None
        yield {
            "page_id": page("WARC-Record-ID"), "url": headers["WARC-Target-URI"], "payload": payload if kind == "response" else None,
            "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]), "payload_digest": checksum,
            "record_type": kind, "refers_to": page("WARC-Refers-To"),
        }


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all files in the manifest of ``folder``; revisits have a
    null payload."""
    schema = T.StructType.fromDDL(RECORDS)
    names = ["page_id", "url", "payload", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    types = [pa.int64(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.string(), pa.int64()]
    layout = pa.schema(list(zip(names, types, strict=True)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.column("file").to_pylist():
                with storage.open_input_stream(f"{root}/{name}", compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                    rows, held = [], 0
                    for row in parse(stream):
                        rows.append(row)
                        held += len(row["payload"] or b"")
                        if held > 4_000_000 or len(rows) >= 1000:
                            yield pa.RecordBatch.from_pylist(rows, schema=layout)
                            rows, held = [], 0
                    if rows:
                        yield pa.RecordBatch.from_pylist(rows, schema=layout)

    files = spark.read.parquet(f"{folder}/manifest").select("file")
    return files.repartition(max(1, files.count()), "file").mapInArrow(read, schema)
