"""Converts legacy ARC web archives to WARC, and reads WARC archives.

An ARC file opens with a version block whose last line names the fields of all record headers:
version 1 has five (``URL IP-address Archive-date Content-type Archive-length``), version 2 ten.  Each
record is one header line, then as many bytes as its last field declares.  The converter synthesises
what WARC asks for: record ids from the capture, ISO timestamps, record types and SHA-1 digests.  Of
captures with equal payloads the latest keeps it and the others become revisits of it.

Archives are written and read by Spark, so any file system that Spark reaches will do.  A WARC record
ends with two line breaks; the text writer adds them as its line separator.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maskframe.session import scratch_path

FIELDS = {1: ["url", "ip", "date", "type", "length"],
          2: ["url", "ip", "date", "type", "result", "checksum", "location", "offset", "file", "length"]}
CAPTURES = pa.schema([("record_id", pa.string()), ("url", pa.string()), ("ip", pa.string()), ("date", pa.string()), ("type", pa.string()),
                      ("head", pa.binary()), ("payload", pa.binary()), ("payload_digest", pa.string())])
CAPTURES_DDL = ("record_id string, url string, ip string, date string, type string, head binary, payload binary, "
                "payload_digest string")
RECORDS = pa.schema([("record_type", pa.string()), ("record_id", pa.string()), ("refers_to", pa.string()), ("url", pa.string()),
                     ("date", pa.string()), ("payload_digest", pa.string()), ("head", pa.binary()), ("payload", pa.binary())])
RECORDS_DDL = ("record_type string, record_id string, refers_to string, url string, date string, payload_digest string, "
               "head binary, payload binary")
_BATCH_BYTES = 4 << 20


def opened(content: bytes) -> io.BufferedIOBase:
    """An archive's bytes as a stream, unpacked if it is compressed (as a whole or record by record)."""
    return io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(content))) if content[:2] == b"\x1f\x8b" else io.BytesIO(content)


def digest(data: bytes) -> str:
    """SHA-1 in upper-case base 32."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def timestamp(text: str) -> str:
    """An ARC date (``YYYYMMDDhhmmss``, possibly cut short) in ISO form; the epoch if it is no date."""
    padded = (text + "19700101000000"[len(text):])[:14]
    try:
        return datetime.strptime(padded, "%Y%m%d%H%M%S").replace(tzinfo=timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    except ValueError:
        return "1970-01-01T00:00:00Z"


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """A block's HTTP head (with the blank line; empty if there is none) and its payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    end = block.find(b"\r\n\r\n")
    return (block, b"") if end < 0 else (block[:end + 4], block[end + 4:])


def arc_records(stream: io.BufferedIOBase) -> Iterator[dict]:
    """The captures of an ARC file.  A last record that is cut off is left out."""
    fields = FIELDS[1]
    while line := stream.readline():
        if not line.strip():
            continue
        values = line.decode("utf-8", "replace").rstrip("\r\n").split(" ")
        version = values[0].startswith("filedesc://")
        names = FIELDS[1] if version and len(values) == 5 else FIELDS[2] if version else fields
        extra = len(values) - len(names)  # unescaped spaces belong to the URL
        if extra < 0 or not values[-1].isdigit():
            raise ValueError(f"not an ARC record header: {line[:200]!r}")
        found = dict(zip(names, [" ".join(values[:extra + 1]), *values[extra + 1:]], strict=True))
        block = stream.read(int(found["length"]))
        if len(block) < int(found["length"]):
            return
        if version:
            fields = FIELDS[2 if block[:1] == b"2" else 1]
            continue
        head, payload = split_http(block)
        own = digest(payload)
        date = timestamp(found["date"])
        name = f"{found['url']} {date} {own} {hashlib.sha1(head).hexdigest()}"
        yield {"record_id": f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}", "url": found["url"], "ip": found["ip"], "date": date,
               "type": found["type"], "head": head, "payload": payload, "payload_digest": own}


def warc_records(stream: io.BufferedIOBase) -> Iterator[dict]:
    """The records of a WARC file, except its descriptions of itself."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:200]!r}")
        fields = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.lower()] = value.strip()
        head, payload = split_http(stream.read(int(fields["content-length"])))
        if fields["warc-type"] != "warcinfo":
            yield {"record_type": fields["warc-type"], "record_id": fields["warc-record-id"].strip("<>"),
                   "refers_to": fields.get("warc-refers-to", "").strip("<>") or None, "url": fields.get("warc-target-uri"),
                   "date": fields["warc-date"], "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") or None,
                   "head": head, "payload": payload}


def read_archives(spark: SparkSession, path: str, warc: bool) -> DataFrame:
    """One row per record of the archives in a folder; empty if the folder has none."""
    schema, records = (RECORDS, warc_records) if warc else (CAPTURES, arc_records)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                rows, size = [], 0
                for row in records(opened(content.as_buffer().to_pybytes())):
                    rows.append(row)
                    size += len(row["payload"]) + 200
                    if size > _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "[!_.]*").load(path)
    return files.select("content").mapInArrow(read, RECORDS_DDL if warc else CAPTURES_DDL)


def _text(*parts) -> F.Column:
    """Text and binary parts joined byte by byte (bytes that are no UTF-8 stay as they are)."""
    return F.concat(*[F.lit(p).cast("binary") if isinstance(p, str) else p.cast("binary") for p in parts])


def convert(spark: SparkSession, arc: str, warc: str | None = None, order: F.Column | None = None, file_records: int = 20_000) -> str:
    """Writes the captures of all ARC files in folder ``arc`` as WARC files; returns their folder.

    Records without an HTTP head become resources, which are never revisits.  Of responses with equal
    payloads, empty ones included, the last one stays.  ``order`` says which is last, as a column over the
    captures (``url, date, head, ...``); by default it is the date.  Ties go to the greatest record id.  A WARC
    file holds at most ``file_records`` records.
    """
    warc = warc or scratch_path(spark, "warc")
    captures = read_archives(spark, arc, warc=False)
    order = F.col("date") if order is None else order
    # Only digests and ids are grouped; the payloads cross the network once, to meet the outcome.
    last = captures.where("length(head) > 0").groupBy("payload_digest").agg(
        F.max(F.struct(order.alias("order"), "record_id", "date")).alias("_last"), F.count(F.lit(1)).alias("_copies")).where("_copies > 1")
    last = last.select(F.col("payload_digest").alias("_digest"), F.col("_last.record_id").alias("_keeper"), F.col("_last.date").alias("_kept_on"))
    rows = captures.join(last, (F.col("payload_digest") == F.col("_digest")) & (F.length("head") > 0), "left")
    revisit = F.coalesce(F.col("_keeper") != F.col("record_id"), F.lit(False))
    kind = F.when(revisit, "revisit").when(F.length("head") > 0, "response").otherwise("resource")
    http = F.length("head") > 0
    block = F.when(revisit, F.col("head")).otherwise(_text(F.col("head"), F.col("payload")))
    profile = F.when(revisit, F.concat(
        F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nWARC-Refers-To: <"), "_keeper",
        F.lit(">\r\nWARC-Refers-To-Date: "), "_kept_on", F.lit("\r\n"))).otherwise("")
    record = _text("WARC/1.1\r\nWARC-Type: ", kind, "\r\nWARC-Record-ID: <", F.col("record_id"), ">\r\nWARC-Date: ", F.col("date"),
                   "\r\nWARC-Target-URI: ", F.col("url"), "\r\nWARC-IP-Address: ", F.col("ip"), "\r\nWARC-Payload-Digest: sha1:",
                   F.col("payload_digest"), "\r\n", profile, "Content-Type: ", F.when(http, "application/http;msgtype=response").otherwise(F.col("type")),
                   "\r\nContent-Length: ", F.length(block).cast("string"), "\r\n\r\n", block)
    write_lines(rows.select(record.cast("string").alias("value")), warc, "\r\n\r\n", file_records)
    return warc


def write_lines(lines: DataFrame, path: str, end: str, file_rows: int = 0) -> None:
    """Writes each row's bytes and ``end`` to compressed files, quickly rather than tightly packed, with at most
    ``file_rows`` rows each (0: any number)."""
    (lines.write.option("lineSep", end).option("maxRecordsPerFile", file_rows).option("compression", "gzip").option("zlib.compress.level", "BEST_SPEED").text(path))
