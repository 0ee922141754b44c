"""Convert legacy ARC web archives to WARC, and read WARC files.

An ARC file starts with a version block that names its fields; each record is a header line of those fields, then
as many bytes as it declares. WARC wants more: record ids, types, dates and digests are made from what ARC has, so
converting a file again gives the same records.

WARC files are written by Spark's text writer: a record is a row, and the two line breaks that end a record are the line
separator. They can lie in any file system that Spark knows.
"""

from __future__ import annotations

import gzip
import io
import re
import uuid
from collections.abc import Iterator
from hashlib import sha1

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Payloads from this size on are stored once; equal ones refer to it.
REVISIT_BYTES = 1000
#: Records of one WARC file at most.
FILE_RECORDS = 5000

#: Fields of a record's header line in the two versions of the format.
FIELDS = {
    "1": ("url", "ip", "date", "type", "length"),
    "2": ("url", "ip", "date", "type", "status", "checksum", "location", "offset", "file", "length"),
}

RECORD = "record_id string, url string, date string, ip string, headers binary, payload binary, payload_bytes long, payload_digest string"


def read_arc(content: bytes) -> Iterator[dict]:
    """Records of one ARC file, in the fields of ``RECORD``; ``headers`` are those of the HTTP response, if any."""
    file = gzip.GzipFile(fileobj=io.BytesIO(content)) if content[:2] == b"\x1f\x8b" else io.BytesIO(content)
    fields = FIELDS["1"]
    while line := file.readline():
        if not line.strip():  # line breaks between records
            continue
        values = line.decode("latin-1").rstrip("\r\n").split(" ")
        if values[0].startswith("filedesc:"):
            block = file.read(int(values[-1])).decode("latin-1")
            fields = FIELDS[block.split(" ", 1)[0].strip()]
            continue
        # the URL may hold spaces, the other fields don't
        values = [" ".join(values[: len(values) - len(fields) + 1]), *values[len(values) - len(fields) + 1 :]]
        entry = dict(zip(fields, values))
        block = file.read(int(entry["length"]))
        headers, gap, payload = block.partition(b"\r\n\r\n") if block.startswith(b"HTTP/") else (b"", b"", block)
        digest = sha1(payload).hexdigest()
        yield {
            "record_id": str(uuid.uuid5(uuid.NAMESPACE_URL, f"{entry['url']} {entry['date']} {sha1(headers).hexdigest()} {digest}")),
            "url": entry["url"], "ip": entry["ip"], "date": "{}-{}-{}T{}:{}:{}Z".format(*re.findall(r"^\d{4}|\d\d", entry["date"])),
            "headers": headers + gap, "payload": payload, "payload_bytes": len(payload), "payload_digest": digest,
        }


def _schema(text: str) -> pa.Schema:
    kinds = {"string": pa.string(), "binary": pa.binary(), "long": pa.int64()}
    return pa.schema([(n, kinds[k]) for n, k in (f.split() for f in text.split(", "))])


def _batches(rows: Iterator[dict], schema: pa.Schema, size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    held, total = [], 0
    for row in rows:
        held.append(row)
        total += len(row["payload"] or b"")
        if total > size:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, total = [], 0
    yield pa.RecordBatch.from_pylist(held, schema)


def records(archives: DataFrame) -> DataFrame:
    """All records of ARC files in the column ``content`` (as Spark's ``binaryFile`` source gives them). Null files hold none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for batch in batches for c in batch.column("content") if c.is_valid for r in read_arc(c.as_py()))
        yield from _batches(rows, _schema(RECORD))

    return archives.select("content").mapInArrow(run, RECORD)


def with_revisits(found: DataFrame, order: str) -> DataFrame:
    """Add ``refers_to``: of records with equal payloads, all but that with the largest ``order`` refer to it.

    Payloads under ``REVISIT_BYTES`` refer to nothing. ``order`` is a column of whole numbers, unique to a record.
    Payloads don't take part in the comparison, only digests and sizes do.
    """
    large = found.where(F.col("payload_bytes") >= REVISIT_BYTES).select("payload_digest", "payload_bytes", F.col(order).alias("_order"), "record_id")
    groups = large.groupBy("payload_digest", "payload_bytes").agg(F.max("_order").alias("_last"), F.count("*").alias("_n")).where("_n > 1").drop("_n")
    kept = large.join(groups, ["payload_digest", "payload_bytes"]).where("_order = _last").select("payload_digest", F.col("record_id").alias("refers_to"), "_last")
    return found.join(kept, "payload_digest", "left").withColumn("refers_to", F.when(F.col(order) < F.col("_last"), F.col("refers_to"))).drop("_last")


def write_warc(found: DataFrame, folder: str) -> None:
    """Write records, with ``refers_to`` or null, to gzipped WARC files in a new folder."""
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    revisit = F.col("refers_to").isNotNull()
    payload = F.when(revisit, F.lit(b"")).otherwise(F.col("payload"))
    head = F.concat(
        F.lit("WARC/1.0\r\n"), line("WARC-Type", F.when(revisit, "revisit").when(F.length("headers") > 0, "response").otherwise("resource")),
        line("WARC-Record-ID", F.concat(F.lit("<urn:uuid:"), "record_id", F.lit(">"))), line("WARC-Date", F.col("date")),
        line("WARC-Target-URI", F.col("url")), line("WARC-IP-Address", F.col("ip")), line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        F.when(revisit, F.concat(line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.0/revisit/identical-payload-digest")), line("WARC-Refers-To", F.concat(F.lit("<urn:uuid:"), "refers_to", F.lit(">"))))).otherwise(""),
        line("Content-Type", F.when(F.length("headers") > 0, "application/http; msgtype=response").otherwise("application/octet-stream")),
        line("Content-Length", (F.length("headers") + F.length(payload)).cast("string")), F.lit("\r\n"))
    rows = found.select(F.concat(F.encode(head, "utf-8"), "headers", payload).cast("string").alias("value"))
    rows.write.option("lineSep", "\r\n\r\n").option("compression", "gzip").option("maxRecordsPerFile", FILE_RECORDS).text(folder)


READ = "record_id string, record_type string, refers_to string, url string, date string, payload_digest string, headers binary, payload binary"


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Records of all gzipped WARC files in a folder. A revisit has a null payload."""

    def parse(content: bytes) -> Iterator[dict]:
        file = gzip.GzipFile(fileobj=io.BytesIO(content))
        while line := file.readline():
            if not line.startswith(b"WARC/"):
                continue
            named = {}
            while (line := file.readline()).strip():
                name, _, value = line.decode().rstrip("\r\n").partition(": ")
                named[name] = value
            block = file.read(int(named["Content-Length"]))
            headers, gap, payload = block.partition(b"\r\n\r\n") if "http" in named["Content-Type"] else (b"", b"", block)
            refers = named.get("WARC-Refers-To")
            yield {
                "record_id": named["WARC-Record-ID"][10:-1], "record_type": named["WARC-Type"], "refers_to": refers and refers[10:-1], "url": named["WARC-Target-URI"],
                "date": named["WARC-Date"], "payload_digest": named["WARC-Payload-Digest"].removeprefix("sha1:"), "headers": headers + gap, "payload": None if refers else payload,
            }

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches((r for batch in batches for c in batch.column("content") for r in parse(c.as_py())), _schema(READ))

    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(run, READ)
