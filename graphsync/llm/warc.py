"""Web archives (WARC 1.1): writing pages, and reading archives in splits.

Each record is a gzip member of its own, so a large archive can be read by many tasks at once.
A task scans its range of bytes for the gzip magic, takes a candidate for a record only if it
decodes to a WARC header, and owns the records that start inside its range, however far the
last one reaches beyond it.

Tasks reach the archives through Arrow's file systems, which need a folder that all executors
share (``file:`` on a mounted share, ``hdfs:``, ``s3:``, ``gs:``).
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from datetime import datetime, timezone

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphsync.llm.text import whole
from graphsync.sources.sinks import write_and_read

#: An archive is closed once it has this many bytes.
ARCHIVE_BYTES = 1 << 30
SPLIT_BYTES = 16 << 20
#: Tasks that read archives, at most; with more splits, each reads several.
MAX_TASKS = 100_000
#: Records made into one data frame at a time.
BATCH = 200
_BLOCK, _CHUNK = 1 << 20, 1 << 16
_MAGIC = b"\x1f\x8b\x08"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

FILES = "path string, length bigint"
RECORDS = ("page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, "
           "payload_digest string, intact boolean, payload binary")


def _open(path: str):
    """File system and path of a location; Hadoop writes local ones as ``file:/folder``."""
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", path))


def with_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``page_id``, ``url``, ``payload``, ``digest`` (hex SHA-1) and ``refers_to``.

    Of pages with equal payloads of at least ``least_bytes`` bytes, all but the one with the
    smallest page_id refer to that one. A null page has an empty payload. Rows that repeat the
    smallest page_id are all kept in full, as are pages of a group without any id.
    """
    rows = pages.select("page_id", "url", whole(F.col("html")).cast("binary").alias("payload")).withColumn("digest", F.sha1("payload"))
    # Only payloads that repeat are joined: one row for each, however many pages have it.
    first = rows.where(F.octet_length("payload") >= least_bytes).groupBy("digest").agg(
        F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    other = F.when(~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id"))
    return rows.join(first, "digest", "left").withColumn("refers_to", other).drop("first_id")


def _record(page_id, url, payload: bytes, digest: str, refers_to, date: str) -> bytes:
    name = lambda i: f"<urn:page:{'' if pd.isna(i) else int(i)}>"
    revisit = not pd.isna(refers_to)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    fields = [
        "WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {name(page_id)}", f"WARC-Date: {date}",
        *([f"WARC-Target-URI: {' '.join(url.split())}"] if url else []),
        f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        *([f"WARC-Profile: {_PROFILE}", f"WARC-Refers-To: {name(refers_to)}"] if revisit else []),
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", "",
    ]
    gzip = zlib.compressobj(4, zlib.DEFLATED, 31)
    return gzip.compress("\r\n".join(fields).encode() + block + b"\r\n\r\n") + gzip.flush()


def write(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write pages (``page_id``, ``url``, ``html``) as archives; returns ``path`` and ``length`` of each.

    Every task writes files of its own under fresh names. Those of tasks that were lost or ran
    twice may stay behind in ``folder``; the returned table, also kept there, leaves them out.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def archive(frames):
        system, base = _open(folder)
        system.create_dir(f"{base}/archives")
        out, size = None, 0
        for frame in frames:
            for row in frame[["page_id", "url", "payload", "digest", "refers_to"]].itertuples(index=False):
                if out is None:
                    name, size = f"archives/{uuid.uuid4().hex}.warc.gz", 0
                    out = system.open_output_stream(f"{base}/{name}", compression=None)
                record = _record(*row, date)
                out.write(record)
                size += len(record)
                if size >= ARCHIVE_BYTES:
                    out.close()
                    out = None
                    yield pd.DataFrame({"path": [f"{folder}/{name}"], "length": [size]})
        if out is not None:
            out.close()
            yield pd.DataFrame({"path": [f"{folder}/{name}"], "length": [size]})

    return write_and_read(pages.sparkSession, with_revisits(pages, least_bytes).mapInPandas(archive, FILES), f"{folder}/files")


def files(spark: SparkSession, folder: str) -> DataFrame:
    """``path`` and ``length`` of all gzipped archives in a folder."""
    return spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(folder).select("path", "length")


class _Source:
    """Bytes of a file by position, read in blocks."""

    def __init__(self, path: str):
        system, name = _open(path)
        self.file, self.start, self.block = system.open_input_file(name), 0, b""

    def read(self, at: int, size: int) -> bytes:
        if at < self.start or at + size > self.start + len(self.block):
            self.start, self.block = at, self.file.read_at(_BLOCK, at)
        return self.block[at - self.start : at - self.start + size]


def _member(source: _Source, at: int):
    """The record in the gzip member at a position and its size there; none if it is no record."""
    gzip, parts, position = zlib.decompressobj(31), [], at
    while not gzip.eof:
        data = source.read(position, _CHUNK)
        try:
            parts.append(gzip.decompress(data))
        except zlib.error:
            return None, 0
        if not data or len(parts) == 1 and not parts[0].startswith(b"WARC/"):
            return None, 0
        position += len(data)
    return b"".join(parts), position - len(gzip.unused_data) - at


def _records(path: str, start: int, end: int):
    """Records that start in a range of bytes."""
    source, at = _Source(path), start
    while at < end:
        data = source.read(at, _CHUNK)
        found = data.find(_MAGIC)
        if found < 0:
            if len(data) < len(_MAGIC):
                return
            at += len(data) - len(_MAGIC) + 1  # the magic may straddle two reads
            continue
        at += found
        if at >= end:
            return
        record, size = _member(source, at)
        if record is not None:
            yield record
        at += size or 1


def _parsed(record: bytes, with_payload: bool) -> tuple:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "replace").split("\r\n")[1:] if ": " in line)
    page = lambda name: int(m[1]) if (m := re.search(r"urn:page:(-?\d+)>", fields.get(name, ""))) else None
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    kind, digest = fields["WARC-Type"], fields.get("WARC-Payload-Digest", "").removeprefix("sha1:")
    told = re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)
    size = int(told[1]) if kind == "revisit" and told else len(payload)
    intact = kind == "revisit" or base64.b32encode(hashlib.sha1(payload).digest()).decode() == digest
    return page("WARC-Record-ID"), fields.get("WARC-Target-URI"), kind, page("WARC-Refers-To"), size, digest, intact, payload if with_payload else None


def read(archives: DataFrame, with_payload: bool = True, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """All records of archives given by ``path`` and ``length``; see ``RECORDS`` for the columns.

    ``intact`` tells if the payload has the digest that its record states; a revisit has no
    payload, and counts as intact. Bytes between records that are no record are skipped.
    """
    def scan(frames):
        for frame in frames:
            for path, start, end in frame[["path", "start", "end"]].itertuples(index=False):
                rows = []
                for record in _records(path, start, end):
                    rows.append(_parsed(record, with_payload))
                    if len(rows) == BATCH:
                        yield _frame(rows)
                        rows = []
                if rows:
                    yield _frame(rows)

    splits = archives.where("length > 0").select("path", "length", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("length") - 1, F.lit(split_bytes).cast("bigint"))).alias("start"))
    splits = splits.select("path", "start", F.least(F.col("start") + split_bytes, F.col("length")).alias("end"))
    # Splits are tiny rows that stand for much work. Spark would read them all in one task, but it
    # keeps to a number of partitions that is asked for.
    return splits.repartition(max(1, min(splits.count(), MAX_TASKS))).mapInPandas(scan, RECORDS)


def _frame(rows: list) -> pd.DataFrame:
    names = [x.split()[0] for x in RECORDS.split(", ")]
    return pd.DataFrame(rows, columns=names).astype({"page_id": "Int64", "refers_to": "Int64"})
