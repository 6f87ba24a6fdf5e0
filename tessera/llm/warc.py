"""WARC archives: a writer that goes through Spark's own file output, and a splittable reader.

An archive holds one gzip member per record. The reader cuts each file into byte ranges; a task scans its
range for the gzip magic, tries to decode a WARC header at each candidate (the same bytes also turn up
inside compressed data), and owns the records that start in its range, reading past the end for the last.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.plans import materialize

MAGIC = b"\x1f\x8b\x08"
RANGE_BYTES = 8 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
RECORD_FIELDS = "record_id string, record_type string, target_uri string, refers_to string, payload_bytes long, payload_digest string, payload binary"


def plan_revisits(pages: DataFrame, id_col: str = "page_id", payload_col: str = "html", least: int = 100) -> DataFrame:
    """``(<id_col>, digest, refers_to)``: the pages whose payload of ``least`` bytes or more is kept with a smaller id.

    Pages without an id keep their payload. An id may have several payloads, each judged by itself.
    Digests are counted in partial aggregates, and payloads are not moved.
    """
    body = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    digests = materialize(pages.select(F.col(id_col).alias("id"), F.sha2(body, 256).alias("digest"), F.octet_length(body).alias("n")), "digests")
    large = digests.where((F.col("n") >= least) & F.col("id").isNotNull())
    first = materialize(large.groupBy("digest").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"), "repeated_payloads")
    return large.join(first, "digest").where(F.col("id") != F.col("first")).select(F.col("id").alias(id_col), "digest", F.col("first").alias("refers_to")).distinct()


def _record(record_id: str, uri: str, payload: bytes, refers_to: str | None) -> bytes:
    """One gzip member with the record of a page; a revisit keeps the HTTP header but not the payload."""
    digest = hashlib.sha256(payload).hexdigest()
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{record_id}>",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Target-URI: {re.sub(r'[\x00-\x20\x7f]', lambda m: f'%{ord(m[0]):02X}', uri)}",
        f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    return gzip.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 5, mtime=0)


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", uri_col: str = "url", payload_col: str = "html") -> None:
    """Write one record per page to archives below ``path``; repeated payloads become revisit records.

    Spark's text output writes the files, so they reach any file system the cluster knows and a lost task
    leaves nothing behind. That output ends each row with a separator. A gzip member of less than 16 MiB
    ends with a zero byte, so the zero byte itself serves as the separator; after a longer member an empty
    one follows, which readers skip. Null payloads and addresses are empty; a repeated id yields one
    record per row, with equal record ids.
    """
    refers = plan_revisits(pages, id_col, payload_col).select(F.col(id_col).alias("_id"), "digest", F.col("refers_to").cast("string"))
    rows = pages.select(F.col(id_col).alias("_id"), F.col(uri_col).cast("string").alias("uri"), F.col(payload_col).cast("binary").alias("payload"))
    rows = rows.withColumn("digest", F.sha2(F.coalesce("payload", F.lit(b"")), 256)).join(refers, ["_id", "digest"], "left").select(F.col("_id").cast("string"), "uri", "payload", "refers_to")

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                out = []
                for row in batch.slice(at, 256).to_pylist():
                    refers_to = row["refers_to"] and f"urn:page:{row['refers_to']}"
                    member = _record(f"urn:page:{row['_id'] or ''}", row["uri"] or "", row["payload"] or b"", refers_to)
                    out.append((member if member[-1] == 0 else member + gzip.compress(b"", mtime=0))[:-1])
                yield pa.record_batch([pa.array(out, pa.binary())], names=["value"])

    members = rows.mapInArrow(records, "value binary").select(F.col("value").cast("string"))
    members.write.option("lineSep", "\0").option("compression", "none").text(path)


def archive_ranges(spark: SparkSession, path: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """``(path, start, end)``: the byte ranges of all files below ``path``, each range a task's work."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path", "length")
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.col("length") - 1, F.lit(0)), F.lit(range_bytes).cast("long")))
    ranges = materialize(files.where("length > 0").select("path", "length", starts.alias("start")), "ranges")
    ranges = ranges.select("path", "start", F.least(F.col("start") + range_bytes, "length").alias("end"))
    n = ranges.count()
    return ranges.repartition(max(1, min(n, 100_000)), "path", "start")


class _Window:
    """Bytes of an open file from a position on, read in steps."""

    def __init__(self, file, start: int, step: int = 1 << 20):
        self.file, self.base, self.step, self.data = file, start, step, b""
        file.seek(start)

    def more(self) -> bool:
        new = self.file.read(self.step)
        self.data += new
        return bool(new)

    def forget(self, position: int) -> None:
        self.data, self.base = self.data[position - self.base :], position


def records_in_range(file, start: int, end: int) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record whose gzip member starts in ``[start, end)``."""
    view, at = _Window(file, start), start
    while at < end:
        found = view.data.find(MAGIC, at - view.base)
        if found < 0:
            at = max(at, view.base + len(view.data) - len(MAGIC) + 1)
            view.forget(at)
            if not view.more():
                return
            continue
        at = view.base + found
        if at >= end:
            return
        view.forget(at)
        member, size = _decode(view)
        if member is None:
            at += 1
            continue
        head, _, block = member.partition(b"\r\n\r\n")
        if member:
            fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "replace").split("\r\n")[1:] if ": " in line)
            yield fields, block[: int(fields.get("Content-Length", len(block)))]
        at += size


def _decode(view: _Window) -> tuple[bytes | None, int]:
    """The member at the window's start and its size; None if no WARC record (or empty member) starts there."""
    decoder, out, used = zlib.decompressobj(31), [], 0
    checked = False
    while not decoder.eof:
        if used == len(view.data) and not view.more():
            return None, 0
        try:
            out.append(decoder.decompress(view.data[used:]))
        except zlib.error:
            return None, 0
        used = len(view.data)
        if not checked and (sum(map(len, out)) >= 5 or decoder.eof):
            checked = True
            start = b"".join(out)[:5]
            if start and start != b"WARC/":
                return None, 0
    return b"".join(out), used - len(decoder.unused_data)


def read_archives(spark: SparkSession, path: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """One row per record of the archives below ``path``, in the columns of ``RECORD_FIELDS``.

    ``payload`` is the HTTP body (null for a revisit, whose ``payload_bytes`` and ``payload_digest`` are
    those of the payload it stands for). The digest of a response is computed from the bytes read.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            [(n, pa.string()) for n in ("record_id", "record_type", "target_uri", "refers_to")]
            + [("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())]
        )
        for batch in batches:
            for row in batch.to_pylist():
                system, name = pafs.FileSystem.from_uri(row["path"])
                with system.open_input_file(name) as file:
                    held, size = [], 0
                    for fields, block in records_in_range(file, row["start"], row["end"]):
                        held.append(_parsed(fields, block))
                        size += len(block)
                        if size > 4 << 20:
                            yield pa.RecordBatch.from_pylist(held, schema)
                            held, size = [], 0
                    yield pa.RecordBatch.from_pylist(held, schema)

    return archive_ranges(spark, path, range_bytes).mapInArrow(read, RECORD_FIELDS)


def _parsed(fields: dict[str, str], block: bytes) -> dict:
    kind = fields.get("WARC-Type", "")
    http, _, body = block.partition(b"\r\n\r\n")
    revisit = kind == "revisit"
    length = re.search(rb"(?im)^content-length: *(\d+)", http)
    bare = lambda name: fields[name].strip("<>") if name in fields else None
    return {
        "record_id": bare("WARC-Record-ID"),
        "record_type": kind,
        "target_uri": fields.get("WARC-Target-URI"),
        "refers_to": bare("WARC-Refers-To"),
        "payload_bytes": int(length[1]) if revisit and length else len(body),
        "payload_digest": fields.get("WARC-Payload-Digest", "").removeprefix("sha256:") if revisit else hashlib.sha256(body).hexdigest(),
        "payload": None if revisit else body,
    }
