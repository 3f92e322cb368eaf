"""Web archives: pages to WARC files and back.

Each record is a gzip member of its own, so a reader can start at any record. Pages of
equal payload are stored once; the others become revisit records that refer to it.
Files lie in the shared folder and are reached by its address (a mounted, HDFS or object
store) from every task. A task that runs twice writes files of other names; only those
listed in the stored manifest are read.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsflow.llm.storage import stored
from newsflow.session import run_dir, ship_package, spread

ARCHIVE_BYTES = 256 << 20
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
           "payload_digest string, payload binary")


def write_archives(pages: DataFrame, date: str = "1970-01-01T00:00:00Z", least_bytes: int = 0, id_col: str = "page_id",
                   url_col: str = "url", payload_col: str = "html", archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Writes one record per page; returns the manifest: ``path, records`` of each archive file.

    Of pages with equal payloads of at least ``least_bytes``, that with the largest id is a
    response and the others revisit it. A null payload is empty, a null url is left out,
    and a null id never serves as the response of another page unless all ids are null.
    Rows repeated with the largest id are responses each.
    """
    ship_package(pages.sparkSession)
    folder = run_dir(pages.sparkSession, "llm/warc")
    pages = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).cast("string").alias("url"),
                         F.coalesce(F.col(payload_col).cast("binary"), F.lit(b"")).alias("payload"))
    digest = F.sha1("payload")
    first = (pages.filter(F.octet_length("payload") >= least_bytes).select("page_id", digest.alias("digest"))
             .groupBy("digest").agg(F.max("page_id").alias("response"), F.count(F.lit(1)).alias("pages"))
             .filter("pages > 1").select("digest", "response"))
    linked = pages.withColumn("digest", digest).join(first, "digest", "left").withColumn(
        "refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("response")), F.col("response")))

    def write(batches):
        files = _Archives(folder, archive_bytes)
        for batch in batches:
            for page in batch.to_pylist():
                files.add(_record(page, date))
        yield pa.RecordBatch.from_pydict(files.close(), schema=pa.schema([("path", pa.string()), ("records", pa.int64())]))

    return stored(spread(linked.select("page_id", "url", "payload", "refers_to")).mapInArrow(write, "path string, records long"), "warc-manifest")


def read_archives(manifest: DataFrame, with_payload: bool = True) -> DataFrame:
    """Every record of the listed archives, its framing and digests checked; a broken record raises an error.

    Columns: ``page_id, url, record_type, refers_to, payload_bytes, payload_digest, payload``.
    Size and digest of a revisit are those of the full payload, which it doesn't hold (null).
    """
    ship_package(manifest.sparkSession)

    def read(batches):
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                            ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])
        for batch in batches:
            for path in batch.column("path").to_pylist():
                rows, size = [], 0
                for row in _records(path):
                    size += row["payload_bytes"]
                    rows.append(row if with_payload else row | {"payload": None})
                    if size > 8 << 20 or len(rows) == 5_000:
                        yield pa.RecordBatch.from_pylist(rows, schema=schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return manifest.repartition(max(1, manifest.count())).mapInArrow(read, _RECORD)


def archived_pages(spark, sf_dir: str) -> DataFrame:
    """All pages archived and read back: size, digest and kind of each record."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    return read_archives(write_archives(pages), with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def _file_system(path: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


class _Archives:
    """Archive files that one task writes, a new one when the last is full."""

    def __init__(self, folder: str, limit: int):
        self.folder, self.limit, self.out = folder, limit, None
        self.paths: list[str] = []
        self.records: list[int] = []

    def add(self, record: bytes) -> None:
        if self.out is None or self.out.tell() >= self.limit:
            if self.out:
                self.out.close()
            self.paths.append(f"{self.folder}/{uuid.uuid4().hex}.warc.gz")
            self.records.append(0)
            system, path = _file_system(self.paths[-1])
            system.create_dir(path.rpartition("/")[0])
            self.out = system.open_output_stream(path, compression=None)
        self.out.write(record)
        self.records[-1] += 1

    def close(self) -> dict:
        if self.out:
            self.out.close()
        return {"path": self.paths, "records": self.records}


def _digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _record_id(page_id: int | None) -> str:
    """A UUID whose lower half is the page's id; the upper half tells ids from none."""
    known = page_id is not None
    return f"<urn:uuid:{uuid.UUID(int=(0x70616765_0000_4000 + known) << 64 | (page_id or 0) & (2**64 - 1))}>"


def _page_id(record_id: str) -> int | None:
    value = uuid.UUID(record_id.strip("<>").removeprefix("urn:uuid:")).int
    low = value & (2**64 - 1)
    return (low - 2**64 if low >> 63 else low) if value >> 64 & 1 else None


def _record(page: dict, date: str) -> bytes:
    """A WARC record as one gzip member: the HTTP header, and for a response the payload."""
    payload, revisit = page["payload"], page["refers_to"] is not None
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block += b"" if revisit else payload
    fields = {"WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": _record_id(page["page_id"]), "WARC-Date": date}
    if page["url"] is not None:
        fields["WARC-Target-URI"] = quote(page["url"], safe="%/:=&?~#+!$,;'@()*[]")
    if revisit:
        fields |= {"WARC-Profile": _PROFILE, "WARC-Refers-To": _record_id(page["refers_to"])}
    fields |= {"WARC-Payload-Digest": f"sha1:{_digest(payload)}", "WARC-Block-Digest": f"sha1:{_digest(block)}",
               "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    return pack.compress(head.encode() + block + b"\r\n\r\n") + pack.flush()


def _members(path: str):
    """The content of each gzip member of a file, read and decompressed piece by piece."""
    system, name = _file_system(path)
    with system.open_input_stream(name, compression=None) as source:
        data = source.read(1 << 20)
        while data:
            unpack, parts = zlib.decompressobj(31), []
            while not unpack.eof:
                if not data:
                    raise ValueError(f"{path}: ends within a record")
                parts.append(unpack.decompress(data))
                data = unpack.unused_data if unpack.eof else source.read(1 << 20)
            yield b"".join(parts)
            data = data or source.read(1 << 20)


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode().split("\r\n")
    return {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}


def _records(path: str):
    """The records of an archive, in order."""
    for member in _members(path):
        head, _, rest = member.partition(b"\r\n\r\n")
        fields = _fields(head)
        size = int(fields["content-length"])
        block = rest[:size]
        if not head.startswith(b"WARC/1.") or rest[size:] != b"\r\n\r\n" or f"sha1:{_digest(block)}" != fields["warc-block-digest"]:
            raise ValueError(f"{path}: broken record {fields.get('warc-record-id')}")
        http, _, payload = block.partition(b"\r\n\r\n")
        digest, revisit = fields["warc-payload-digest"].removeprefix("sha1:"), fields["warc-type"] == "revisit"
        if not revisit and _digest(payload) != digest:
            raise ValueError(f"{path}: payload of {fields['warc-record-id']} doesn't match its digest")
        yield {"page_id": _page_id(fields["warc-record-id"]), "url": fields.get("warc-target-uri"), "record_type": fields["warc-type"],
               "refers_to": _page_id(fields["warc-refers-to"]) if revisit else None,
               "payload_bytes": int(_fields(http)["content-length"]), "payload_digest": digest, "payload": None if revisit else payload}
