"""Conversion of legacy ARC archives to WARC.

ARC files name each record in one header line, whose fields depend on the
version that the file's first record declares, followed by as many bytes as
the line says.  ``read_arc`` parses them; ``to_warc_records`` synthesises what
a WARC record needs (identifier, timestamp, type, digests) and turns repeated
payloads into revisits; ``write_archives`` and ``read_warc`` store and read the
records.  Archives are files of bounded size, each written and read by one
task through Spark's own readers and writers.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.session import scratch_path

# Fields of a record's header line by the version of its archive.
ARC_FIELDS = {
    "1": ("url", "ip", "date", "content_type", "length"),
    "2": ("url", "ip", "date", "content_type", "status", "checksum", "location", "offset", "filename", "length"),
}
ARC_SCHEMA = "archive string, position long, url string, ip string, archived_at string, content_type string, block binary"
WARC_SCHEMA = "archive string, position long, record_type string, headers map<string,string>, block binary"
RECORD_NAMESPACE = uuid.uuid5(uuid.NAMESPACE_URL, "urn:arc-record")
RECORD_END = b"\r\n\r\n"


def arc_records(data: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Position, header fields and block of each record but the file's own.

    Header lines are split from the right, as an URL may hold blanks.  Reading
    stops at a line that is no header or a record that the file cuts short.
    """
    at, version = 0, "1"
    while at < len(data):
        if data[at] in b"\r\n":
            at += 1
            continue
        end = data.find(b"\n", at)
        if end < 0:
            return
        line = data[at:end].decode("utf-8", "replace").rstrip("\r")
        is_own = line.startswith("filedesc://")
        names = ("url", "length") if is_own else ARC_FIELDS[version]
        values = line.rsplit(" ", len(names) - 1)
        if len(values) != len(names) or not values[-1].isdigit():
            return
        fields = dict(zip(names, values))
        block = data[end + 1:end + 1 + int(fields["length"])]
        if len(block) < int(fields["length"]):
            return
        if is_own:
            version = block[:1].decode("ascii", "replace")
            version = version if version in ARC_FIELDS else "1"
        else:
            yield at, fields, block
        at = end + 1 + int(fields["length"])


def warc_records(data: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Position, headers and block of each WARC record, by declared length."""
    at = 0
    while (at := data.find(b"WARC/1.", at)) >= 0:
        end = data.find(RECORD_END, at)
        if end < 0:
            return
        lines = data[at:end].decode("utf-8", "replace").split("\r\n")[1:]
        headers = {k.strip(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
        length = int(headers["Content-Length"])
        yield at, headers, data[end + 4:end + 4 + length]
        at = end + 4 + length


def http_parts(block: bytes) -> tuple[bytes, bytes]:
    """Header and payload of an HTTP response; a block without one is all payload."""
    if block.startswith(b"HTTP/"):
        head, end, payload = block.partition(RECORD_END)
        if end:
            return head + end, payload
    return b"", block


def digest(payload: bytes) -> str:
    """Upper-case base32 SHA-1, as WARC digests are written."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_time(arc_time: str) -> str:
    """An ARC time (YYYYMMDDhhmmss, sometimes shorter) in ISO form; the epoch if unreadable."""
    try:
        return datetime.strptime(arc_time.ljust(14, "0")[:14], "%Y%m%d%H%M%S").strftime("%Y-%m-%dT%H:%M:%SZ")
    except ValueError:
        return datetime.fromtimestamp(0, UTC).strftime("%Y-%m-%dT%H:%M:%SZ")


def archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per archive file (compressed ones are opened while parsing)."""
    return spark.read.format("binaryFile").load(path).select("path", "content")


def opened(content: bytes) -> bytes:
    import gzip
    return gzip.decompress(content) if content[:2] == b"\x1f\x8b" else content


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """Records of the ARC files in ``path``, whole blocks included."""
    def parse(batches):
        for batch in batches:
            for name, content in zip(*(c.to_pylist() for c in batch.columns)):
                yield from packed(((name, at, f["url"], f["ip"], f["date"], f["content_type"], block)
                                   for at, f, block in arc_records(opened(content))), arc_type)

    arc_type = pa.schema([("archive", pa.string()), ("position", pa.int64()), ("url", pa.string()), ("ip", pa.string()),
                          ("archived_at", pa.string()), ("content_type", pa.string()), ("block", pa.binary())])
    return archives(spark, path).mapInArrow(parse, ARC_SCHEMA)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Records of the WARC files in ``path`` with their headers and blocks."""
    def parse(batches):
        for batch in batches:
            for name, content in zip(*(c.to_pylist() for c in batch.columns)):
                yield from packed(((name, at, h.get("WARC-Type"), list(h.items()), block)
                                   for at, h, block in warc_records(opened(content))), warc_type)

    warc_type = pa.schema([("archive", pa.string()), ("position", pa.int64()), ("record_type", pa.string()),
                           ("headers", pa.map_(pa.string(), pa.string())), ("block", pa.binary())])
    return archives(spark, path).mapInArrow(parse, WARC_SCHEMA)


def packed(rows: Iterator[tuple], schema: pa.Schema, most_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Rows, whose last field is a block of bytes, as batches of limited size."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[-1]) + 200
        if size >= most_bytes:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


def to_warc_records(records: DataFrame, order_header: str) -> DataFrame:
    """WARC records (one binary ``record`` each) for the rows of ``read_arc``.

    Of records with equal payloads, the one with the smallest ``order_header``
    (a whole number in its HTTP header) becomes a response and the others
    revisit it, without the payload; ties and records without that header
    follow by archive and position.  Identifiers derive from archive name and
    position, so a task that runs again writes the same record.
    """
    def describe(batches):
        for batch in batches:
            blocks = batch.column(6).to_pylist()
            parts = [http_parts(b) for b in blocks]
            names = ["<urn:uuid:" + str(uuid.uuid5(RECORD_NAMESPACE, f"{a.rsplit('/', 1)[-1]}@{p}")) + ">"
                     for a, p in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())]
            added = [pa.array(names), pa.array([digest(p) for _, p in parts]),
                     pa.array([header_number(h, order_header) for h, _ in parts], pa.int64())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], names=described.fieldNames())

    from pyspark.sql.types import LongType, StringType, StructType
    described = StructType([*records.schema.fields]).add("record_id", StringType()).add("payload_digest", StringType()) \
        .add("number", LongType())
    rows = records.mapInArrow(describe, described)
    order = F.struct(F.coalesce("number", F.lit(2**63 - 1)).alias("number"), F.col("archive"), F.col("position"))
    first = (rows.groupBy("payload_digest")
             .agg(F.min(F.struct(order.alias("order"), "record_id", "url", "archived_at")).alias("first")))
    joined = rows.join(first, "payload_digest")

    def write(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([warc_record(r) for r in batch.to_pylist()], pa.binary())], names=["record"])

    return joined.mapInArrow(write, "record binary")


def header_number(head: bytes, name: str) -> int | None:
    for line in head.decode("latin-1").split("\r\n"):
        key, _, value = line.partition(":")
        if key.strip().lower() == name.lower() and value.strip().isdigit():
            return int(value)
    return None


def warc_record(row: dict) -> bytes:
    """A record as it stands in the archive, without the blank lines behind it."""
    head, _ = http_parts(row["block"])
    repeated = row["record_id"] != row["first"]["record_id"]
    block = head if repeated else row["block"]
    headers = [("WARC-Type", "revisit" if repeated else "response"), ("WARC-Record-ID", row["record_id"]),
               ("WARC-Date", warc_time(row["archived_at"])), ("WARC-Target-URI", row["url"]), ("WARC-IP-Address", row["ip"]),
               ("WARC-Payload-Digest", "sha1:" + row["payload_digest"]),
               ("WARC-Block-Digest", "sha1:" + digest(block))]
    if repeated:
        headers += [("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
                    ("WARC-Refers-To", row["first"]["record_id"]),
                    ("WARC-Refers-To-Target-URI", row["first"]["url"]),
                    ("WARC-Refers-To-Date", warc_time(row["first"]["archived_at"]))]
    headers += [("Content-Type", "application/http; msgtype=response" if head else row["content_type"]),
                ("Content-Length", str(len(block)))]
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers if v) + "\r\n").encode() + block


def write_archives(records: DataFrame, path: str, separator: str = "\r\n\r\n",
                   records_per_file: int = 10_000) -> None:
    """Writes one binary column of records as compressed archive files, each
    record followed by ``separator``.  Spark's text writer stores the bytes as
    they are and commits whole files, so a lost task leaves none behind."""
    column = records.columns[0]
    (records.select(F.col(column).cast("string").alias("value")).write
     .option("lineSep", separator).option("compression", "gzip")
     .option("zlib.compress.level", "TWO").option("maxRecordsPerFile", records_per_file).text(path))


def capture_report(warc: DataFrame, order_header: str) -> DataFrame:
    """What each record of ``read_warc`` says of its capture.

    Columns: number (from its HTTP header ``order_header``), payload_bytes,
    payload_digest, record_type and refers_to, the number of the response that
    a revisit names.
    """
    def describe(batches):
        names = ["number", "payload_bytes", "payload_digest", "record_type", "record_id", "target"]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.string()]
        for batch in batches:
            rows = []
            for r in batch.to_pylist():
                head, payload = http_parts(r["block"])
                headers = dict(r["headers"])
                size = header_number(head, "Content-Length") if r["record_type"] == "revisit" else len(payload)
                rows.append((header_number(head, order_header), size,
                             headers["WARC-Payload-Digest"].removeprefix("sha1:"), r["record_type"],
                             headers["WARC-Record-ID"], headers.get("WARC-Refers-To")))
            columns = zip(*rows) if rows else [[]] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    # Both sides of the join need the rows; the archives are read once for them.
    stored = scratch_path(warc.sparkSession, "captures")
    warc.mapInArrow(describe, "number long, payload_bytes long, payload_digest string, record_type string, "
                              "record_id string, target string").write.parquet(stored)
    rows = warc.sparkSession.read.parquet(stored)
    named = (rows.where("record_type = 'response'")
             .select(F.col("record_id").alias("target"), F.col("number").alias("refers_to")))
    return rows.join(named, "target", "left").drop("target", "record_id")


def convert(spark: SparkSession, arc_path: str, warc_path: str, order_header: str = "X-Record-Number") -> DataFrame:
    """Converts the ARC files in ``arc_path`` into WARC files in the new folder
    ``warc_path`` and returns what those archives hold."""
    write_archives(to_warc_records(read_arc(spark, arc_path), order_header), warc_path)
    return read_warc(spark, warc_path)
