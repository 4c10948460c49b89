"""Web archives with an index: records are written once and read back by byte range."""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import groupby

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.llm.staging import fresh_dir, read_table, staged

#: Payloads at least this long are stored once; later copies only refer to them.
REVISIT_BYTES = 1000
#: Ranges closer than this are read in one request, and one request reads at most so much.
GAP_BYTES = 64 << 10
READ_BYTES = 8 << 20
#: Bytes of records that one task reads.
TASK_BYTES = 64 << 20

_INDEX = "archive string, offset long, length long, url string, digest string"
_RECORD = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def _file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """The store of a folder's address; every executor reaches the same one."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri) if ":" in uri else f"file://{uri}")


def _record_id(page_id: int | None) -> str:
    """An id by page, or one of its own for a record without a page."""
    return f"<urn:uuid:{uuid.uuid4()}>" if page_id is None else f"<urn:page:{page_id}>"


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, written: str) -> bytes:
    """One record of the time ``written`` as its own gzip member; with ``refers_to`` it is a revisit, without payload."""
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "")
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http + (payload if refers_to is None else b"")
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: {_record_id(page_id)}",
        f"WARC-Date: {written}",
        f"WARC-Target-URI: {target}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(body)}",
    ]
    if refers_to is not None:
        head += [f"WARC-Refers-To: {_record_id(refers_to)}", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n", 6, mtime=0)


def parse_record(data: bytes) -> tuple[int | None, int, str, str, int | None, bytes]:
    """(page_id, payload bytes, payload digest, record type, refers_to, payload) of one record."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")

    def number(name: str) -> int | None:
        page = re.fullmatch(r"<urn:page:(-?\d+)>", fields.get(name, ""))
        return int(page[1]) if page else None

    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "response" and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return number("WARC-Record-ID"), size, digest, fields["WARC-Type"], number("WARC-Refers-To"), payload


def _write(folder: str, written: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One archive per task.  A task that is run again writes a new file; only what it returns is in the index."""
        store, path = _file_system(folder)
        name, out, at = f"{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            index = []
            for page_id, url, html, digest, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None:
                    store.create_dir(path, recursive=True)
                    out = store.open_output_stream(f"{path}/{name}", compression=None)
                data = record(page_id, url, (html or "").encode(), digest, refers_to, written)
                out.write(data)
                index.append((name, at, len(data), url, digest))
                at += len(data)
            if index:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*index), _INDEX_TYPES)], _INDEX_NAMES)
        if out is not None:
            out.close()

    return run


_INDEX_NAMES = ["archive", "offset", "length", "url", "digest"]
_INDEX_TYPES = [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string()]


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record per row of ``pages`` (page_id, url, html) below ``folder``; return the written index.

    A null html is an empty payload.  Of equal payloads of ``REVISIT_BYTES``
    or more, rows with the largest page_id hold the response and the others
    refer to it; with no page_id among them, each is a response.  Rows that
    repeat a page_id each get a record.
    """
    written = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), payload.alias("html"))
    rows = rows.withColumn("digest", F.sha1(F.encode("html", "UTF-8")))
    kept = (
        rows.where(F.octet_length("html") >= REVISIT_BYTES)
        .groupBy(F.col("digest").alias("same"))
        .agg(F.max("page_id").alias("first"), F.count("*").alias("n"))
        .where("n > 1")
    )
    refers_to = F.when(F.col("page_id").isNull() | (F.col("page_id") != F.col("first")), F.col("first"))
    marked = rows.join(kept, rows["digest"] == kept["same"], "left").select("page_id", "url", "html", "digest", refers_to.alias("refers_to"))
    return staged(marked.mapInArrow(_write(folder, written), _INDEX), "archive-index")


def _read(folder: str, with_payload: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _file_system(folder)

        def ranges() -> Iterator[tuple[str, int, int]]:
            for batch in batches:
                yield from zip(*(batch.column(i).to_pylist() for i in range(3)))

        def emit(rows: list[tuple]) -> pa.RecordBatch:
            types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()][: 5 + with_payload]
            names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names[: len(types)])

        for archive, wanted in groupby(ranges(), key=lambda r: r[0]):
            with store.open_input_file(f"{path}/{archive}") as file:
                group: list[tuple[int, int]] = []
                for _, offset, length in [*wanted, (archive, None, None)]:
                    if group and (offset is None or offset - sum(group[-1]) > GAP_BYTES or offset + length - group[0][0] > READ_BYTES):
                        start = group[0][0]
                        data = file.read_at(sum(group[-1]) - start, start)
                        yield emit([parse_record(data[a - start : a - start + n])[: 5 + with_payload] for a, n in group])
                        group = []
                    if offset is not None:
                        group.append((offset, length))

    return run


def read_records(index: DataFrame, folder: str, with_payload: bool = False) -> DataFrame:
    """Read the records that ``index`` names: sorted by place, with near ranges of an archive in one request."""
    ranges = index.select("archive", "offset", "length")
    tasks = 1 + (ranges.agg(F.sum("length")).first()[0] or 0) // TASK_BYTES
    ordered = ranges.repartitionByRange(tasks, "archive", "offset").sortWithinPartitions("archive", "offset")
    return ordered.mapInArrow(_read(folder, with_payload), _RECORD + (", payload binary" if with_payload else ""))


def web_archives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive every page of the source and describe the records as read back."""
    folder = fresh_dir(spark, "archives")
    return read_records(write_archives(read_table(spark, source_dir, "pages", "page_id", "url", "html"), folder), folder)
