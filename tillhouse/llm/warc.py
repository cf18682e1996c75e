"""Web archives that are written once and read by their index.

Every task writes its pages to archive files of its own, one compressed
member per record, and returns an index row per record: file, offset,
length, URL and digest. The index becomes a table when all tasks have
succeeded, so files of lost or repeated tasks are simply not in it. Readers
choose records in the index, and fetch them with few large reads: the chosen
byte ranges are sorted and neighbours are joined.

A page whose payload another page has too is stored as a short "revisit"
record that refers to the page with the smallest id.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.columns import stored
from tillhouse.session import local_path

# Smaller payloads are always stored in full.
MIN_REVISIT_BYTES = 100
MAX_FILE_BYTES = 1 << 30
# Ranges this close are read together, up to this many bytes at once.
MAX_GAP = 1 << 16
MAX_READ = 1 << 23
# Archive bytes that one task reads.
TASK_BYTES = 1 << 24

INDEX_SCHEMA = (
    "page_id long, url string, payload_digest string, record_type string, file string, offset long, length long"
)
RECORD_SCHEMA = (
    "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"
)
END = b"\r\n"


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path on it."""
    if path.startswith("file:") or "://" not in path:
        return fs.LocalFileSystem(), local_path(path)
    return fs.FileSystem.from_uri(path)


def record_bytes(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One archive record: a response with its payload, or a revisit without."""
    http = [b"HTTP/1.1 200 OK", b"Content-Type: text/html; charset=utf-8", b"Content-Length: %d" % len(payload)]
    block = END.join(http) + 2 * END + (payload if refers_to is None else b"")
    header = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe="%/:?#[]@!$&'()*+,;=~"),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
        "WARC-Profile": None if refers_to is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    lines = ["WARC/1.1", *[f"{k}: {v}" for k, v in header.items() if v is not None]]
    return "\r\n".join(lines).encode() + 2 * END + block + 2 * END


def parse_record(record: bytes) -> dict[str, object]:
    """The fields of a record, with the payload's digest taken from its bytes where it has them."""
    head, _, rest = record.partition(2 * END)
    header = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(header["Content-Length"])]
    http, _, payload = block.partition(2 * END)
    ids = {k: re.fullmatch(r"<urn:page:(-?\d*)>", header.get(k, "")) for k in ("WARC-Record-ID", "WARC-Refers-To")}
    page_id, refers_to = (int(m[1]) if m and m[1] else None for m in ids.values())
    revisit = header["WARC-Type"] == "revisit"
    return {
        "page_id": page_id,
        "url": header.get("WARC-Target-URI"),
        "payload_bytes": int(http.rpartition(b"Content-Length: ")[2]) if revisit else len(payload),
        "payload_digest": header["WARC-Payload-Digest"].removeprefix("sha256:") if revisit else hashlib.sha256(payload).hexdigest(),
        "record_type": header["WARC-Type"],
        "refers_to": refers_to,
        "payload": None if revisit else payload,
    }


def write_archives(
    pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z",
    id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
) -> DataFrame:
    """Write a record per page under ``folder`` and return their index.

    A null page counts as empty. Rows that repeat an id refer to each other
    like any rows with equal payloads, except that a page never refers to
    itself. ``folder`` must be reachable by all executors.
    """
    rows = pages.select(
        F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"), F.coalesce(html_col, F.lit("")).alias("html")
    ).withColumn("digest", F.sha2("html", 256))
    repeated = stored(
        rows.where(F.octet_length("html") >= MIN_REVISIT_BYTES)
        .groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("n"))
        .where("n > 1").select("digest", "first_id"),
        "repeated_payloads",
    )
    refers_to = F.when(F.col("page_id") != F.col("first_id"), F.col("first_id"))
    planned = rows.join(repeated, "digest", "left").select("page_id", "url", "html", "digest", refers_to.alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = file_system(folder)
        system.create_dir(root, recursive=True)
        out, name, offset = None, "", 0
        try:
            for batch in batches:
                index = []
                for page_id, url, html, digest, first in zip(*[c.to_pylist() for c in batch.columns]):
                    if out is None or offset >= MAX_FILE_BYTES:
                        if out is not None:
                            out.close()
                        name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
                        out = system.open_output_stream(f"{root}/{name}", compression=None)
                    member = zlib.compressobj(4, zlib.DEFLATED, 31)
                    record = record_bytes(page_id, url, html.encode("utf-8"), digest, first, date)
                    data = member.compress(record) + member.flush()
                    out.write(data)
                    index.append((page_id, url, digest, "response" if first is None else "revisit", f"{folder}/{name}", offset, len(data)))
                    offset += len(data)
                if index:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*index), [pa.int64(), *[pa.string()] * 4, pa.int64(), pa.int64()])],
                        ["page_id", "url", "payload_digest", "record_type", "file", "offset", "length"],
                    )
        finally:
            if out is not None:
                out.close()

    return stored(planned.mapInArrow(write, INDEX_SCHEMA), "archive_index")


def joined_ranges(rows: list[tuple[str, int, int]]) -> Iterator[tuple[str, int, int, list[tuple[int, int]]]]:
    """Reads (file, start, end) that cover sorted ranges, each with the (offset, length) of its records."""
    held: list[tuple[int, int]] = []
    file, start, end = "", 0, 0
    for name, offset, length in rows:
        if held and (name != file or offset - end > MAX_GAP or offset + length - start > MAX_READ):
            yield file, start, end, held
            held = []
        if not held:
            file, start = name, offset
        held.append((offset, length))
        end = offset + length
    if held:
        yield file, start, end, held


def read_records(index: DataFrame) -> DataFrame:
    """The archive records that rows of an index name, with their payloads."""
    # Index rows are far smaller than what they stand for, so tasks are counted by the bytes to read.
    to_read = index.agg(F.sum("length")).first()[0] or 0
    ranges = (
        index.select("file", "offset", "length")
        .repartitionByRange(max(1, -(-to_read // TASK_BYTES)), "file", "offset")
        .sortWithinPartitions("file", "offset")
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([
            ("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
            ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary()),
        ])
        name, source = "", None
        for batch in batches:
            for file, start, end, members in joined_ranges(list(zip(*[c.to_pylist() for c in batch.columns]))):
                if file != name:
                    system, path = file_system(file)
                    name, source = file, system.open_input_file(path)
                data = source.read_at(end - start, start)
                records = [parse_record(zlib.decompress(data[o - start : o - start + n], 31)) for o, n in members]
                yield pa.RecordBatch.from_pylist(records, schema=schema)

    return ranges.mapInArrow(read, RECORD_SCHEMA)
