"""Web archives (WARC 1.1): writing pages, and reading archives in byte ranges side by side.

Every record is a gzip member of its own, as is usual for .warc.gz files. Such a file has no index,
but a task can start anywhere in it: it looks for the bytes that begin a gzip member and tries to
decode a WARC header there. A task owns the records that start inside its range, and reads the last
one to its end.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripfit.llm.stages import settled
from tripfit.sources.tables import fresh_dir, load

MAGIC = b"\x1f\x8b\x08"
RANGE_BYTES = 8 << 20
ARCHIVE_BYTES = 256 << 20
#: The table of pages has no capture time, and a record must state one.
DATE = "2016-01-01T00:00:00Z"
_READ_BYTES = 1 << 18
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _opened(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", path))


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: object, url: str | None, payload: bytes, refers_to: object | None = None) -> bytes:
    """One gzip member with the page's record: a response, or a revisit of the page `refers_to`."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": DATE,
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if url is not None:
        fields["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url)
    if refers_to is not None:
        fields |= {"WARC-Profile": _SAME_PAYLOAD, "WARC-Refers-To": f"<urn:page:{refers_to}>"}
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items()) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode("utf-8", "surrogatepass") + block + b"\r\n\r\n") + packer.flush()


def write_archives(spark: SparkSession, pages: DataFrame, folder: str, least_revisit_bytes: int = 0) -> DataFrame:
    """Write a record for each row of (page_id, url, html) and return the archives' path and bytes.

    Of records with equal payloads, the one with the smallest page_id is the response, and the
    others refer to it without a payload; payloads under `least_revisit_bytes` are always written.
    Null html is an empty payload. Rows that share both that page_id and its payload are all
    responses, and a null page_id comes last. Only the archives returned count: a task that is run
    again writes new ones.
    """
    rows = pages.select("page_id", "url", F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.sha1(F.col("html").cast("binary")))
    firsts = rows.groupBy("digest").agg(F.min("page_id").alias("first"))
    again = (F.octet_length("html") >= least_revisit_bytes) & ~F.col("page_id").eqNullSafe(F.col("first"))
    rows = rows.join(firsts, "digest").select("page_id", "url", "html", F.when(again, F.col("first")).alias("refers_to"))

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = _opened(folder)
        system.create_dir(base, recursive=True)
        file, written = None, []
        for part in parts:
            for page_id, url, html, refers_to in zip(*(column.to_pylist() for column in part.columns)):
                if file is None:
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    file = system.open_output_stream(f"{base}/{name}", compression=None)
                file.write(record(page_id, url, html.encode("utf-8", "surrogatepass"), refers_to))
                if file.tell() >= ARCHIVE_BYTES:
                    written.append((name, file.tell()))
                    file.close()
                    file = None
        if file is not None:
            written.append((name, file.tell()))
            file.close()
        if written:
            names, sizes = zip(*written)
            yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{x}" for x in names]), pa.array(sizes)], ["path", "bytes"])

    return settled(spark, rows.mapInArrow(batches, "path string, bytes long"))


def _member(file: BinaryIO, start: int, least: int | None = None) -> tuple[bytes, int] | None:
    """The content of the gzip member at `start` and where it ends; None if it is none.

    With least, stop once that many bytes are there.
    """
    file.seek(start)
    unpacker, content = zlib.decompressobj(31), []
    size = 0
    while not unpacker.eof and (least is None or size < least):
        data = file.read(_READ_BYTES if least is None else 1024)
        if not data:
            return None
        try:
            content.append(unpacker.decompress(data))
        except zlib.error:
            return None
        size += len(content[-1])
    return b"".join(content), file.tell() - len(unpacker.unused_data)


def _next_start(file: BinaryIO, start: int, end: int) -> int | None:
    """Where the first record at or after `start` and before `end` begins."""
    while start < end:
        file.seek(start)
        data = file.read(min(_READ_BYTES, end - start) + len(MAGIC) - 1)
        if len(data) < len(MAGIC):
            return None
        found = data.find(MAGIC)
        while found >= 0:
            head = _member(file, start + found, least=8)
            if head and head[0].startswith(b"WARC/1."):
                return start + found
            found = data.find(MAGIC, found + 1)
        start += len(data) - len(MAGIC) + 1
    return None


def records_in_range(file: BinaryIO, start: int, end: int) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of every record that starts in the range."""
    while (start := _next_start(file, start, end)) is not None:
        member = _member(file, start)
        if member is None:
            raise ValueError(f"the record at byte {start} is cut off or damaged")
        head, _, rest = member[0].partition(b"\r\n\r\n")
        lines = head.decode("utf-8", "surrogatepass").split("\r\n")[1:]
        fields = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        yield fields, rest[: int(fields["content-length"])]
        start = member[1]


def read_archives(archives: DataFrame, page_id_type: str = "long", range_bytes: int = RANGE_BYTES) -> DataFrame:
    """One row for each record of the archives given by path and bytes.

    Columns: page_id, url, payload_bytes, payload_digest, record_type, refers_to (of a revisit) and
    payload (null for a revisit). The digest of a response is computed from what was read.
    """
    ranges = archives.select("path", F.explode(F.sequence(F.lit(0), F.col("bytes") - 1, F.lit(range_bytes))).alias("start"))

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for path, start in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                system, name = _opened(path)
                with system.open_input_file(name) as file:
                    rows = []
                    for fields, block in records_in_range(file, start, start + range_bytes):
                        http, _, payload = block.partition(b"\r\n\r\n")
                        response = fields["warc-type"] == "response"
                        size = int(re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)[1])
                        digest = payload_digest(payload) if response else fields["warc-payload-digest"].partition(":")[2]
                        ids = [fields.get(k, "").removeprefix("<urn:page:").rstrip(">") or None for k in ("warc-record-id", "warc-refers-to")]
                        rows.append((ids[0], fields.get("warc-target-uri"), size, digest, fields["warc-type"], ids[1], payload if response else None))
                        if len(rows) == 200:
                            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)
                            rows = []
                    if rows:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)

    names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
    kinds = [pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.binary()]
    schema = "page_id string, url string, payload_bytes long, payload_digest string, record_type string, refers_to string, payload binary"
    # A given number keeps Spark from merging these tiny rows, each of which is much work, into one task.
    tasks = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = ranges.repartition(tasks, "path", "start").mapInArrow(batches, schema)
    return found.withColumns({name: F.col(name).cast(page_id_type) for name in ("page_id", "refers_to")})


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all pages to archives and list the records read back from them."""
    pages = load(spark, base_dir, "pages")
    archives = write_archives(spark, pages, fresh_dir(spark, "archives"))
    return read_archives(archives, pages.schema["page_id"].dataType.simpleString()).drop("payload")
