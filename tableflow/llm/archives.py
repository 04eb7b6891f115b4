"""Conversion of ARC archives, the format before WARC, into WARC archives."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Fields of a record's first line, by the version that an archive states in
#: its own first record.
ARC_FIELDS = {
    "1": ("uri", "ip", "date", "mime", "length"),
    "2": ("uri", "ip", "date", "mime", "status", "checksum", "location", "offset", "archive", "length"),
}
#: Rows are handed on whenever so many payload bytes have come together.
_BATCH_BYTES = 4_000_000

_TEXT = ("record_id", "type", "uri", "ip", "date", "mime", "digest", "refers_to", "http_head")
_SCHEMA = ", ".join(f"{c} string" for c in _TEXT) + ", payload_bytes bigint, payload binary"
_ARROW = pa.schema([(c, pa.string()) for c in _TEXT] + [("payload_bytes", pa.int64()), ("payload", pa.binary())])


class _Reader:
    """Reads an archive, compressed or not, from its start to its end."""

    def __init__(self, content: bytes):
        raw = io.BytesIO(content)
        self.file = io.BufferedReader(gzip.GzipFile(fileobj=raw)) if content[:2] == b"\x1f\x8b" else raw

    def line(self) -> bytes:
        """The next line that isn't blank, or nothing at the end."""
        while line := self.file.readline():
            if line.strip():
                return line
        return b""

    def block(self, length: int) -> bytes:
        got = self.file.read(length)
        if len(got) != length:
            raise ValueError(f"Record ends after {len(got)} of {length} bytes")
        return got


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _split_http(block: bytes) -> tuple[str | None, bytes]:
    """HTTP status line with headers, and the payload after them."""
    if not block.startswith(b"HTTP/"):
        return None, block
    head, _, payload = block.partition(b"\r\n\r\n")
    return head.decode("latin-1"), payload


def _warc_date(date: str) -> str:
    """``20260102030405`` (or its first 4 to 12 digits) as ISO 8601."""
    d = (date + "00000101000000"[len(date) :])[:14]
    return f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z"


def arc_records(content: bytes) -> Iterator[dict]:
    """The records of one ARC archive with what WARC asks for besides.

    The first record describes the archive and states its version, which
    decides the fields of all later header lines.  Declared lengths alone tell
    where a record ends.  Identifiers are made from the record's header and
    place, so a second conversion gives them again.
    """
    reader = _Reader(content)
    first = reader.line()
    if not first:
        return
    block = reader.block(int(first.split()[-1]))
    version = block.split(None, 1)[0].decode()
    fields = ARC_FIELDS[version]
    header, number = first, 0
    while header:
        if number:
            values = dict(zip(fields, header.decode("utf-8").split(), strict=True))
            block = reader.block(int(values["length"]))
            http, payload = _split_http(block)
            kind = "response" if http is not None else "resource"
        else:  # its fields are those of version 1 at least
            values = dict(zip(ARC_FIELDS["1"], first.decode("utf-8").split()))
            http, payload, kind = None, block, "warcinfo"
        name = hashlib.sha256(b"%d " % number + first + header).digest()[:16]
        yield {
            "record_id": f"urn:uuid:{uuid.UUID(bytes=name, version=4)}", "type": kind, "uri": values["uri"],
            "ip": values["ip"], "date": _warc_date(values["date"]), "mime": values["mime"],
            "digest": _digest(payload), "refers_to": None, "http_head": http,
            "payload_bytes": len(payload), "payload": payload,
        }
        header, number = reader.line(), number + 1


def warc_records(content: bytes) -> Iterator[dict]:
    """The records of one WARC archive.  A revisit has no payload of its own;
    its length is the one that the HTTP headers declare."""
    reader = _Reader(content)
    while reader.line():  # the version line
        fields = {}
        while (line := reader.file.readline()).strip():
            name, _, value = line.decode("utf-8").partition(":")
            fields[name.strip().lower()] = value.strip()
        http, payload = _split_http(reader.block(int(fields["content-length"])))
        size = len(payload)
        if fields["warc-type"] == "revisit":
            heads = dict(h.lower().split(":", 1) for h in (http or "").split("\r\n")[1:] if ":" in h)
            size = int(heads.get("content-length", 0))
        yield {
            "record_id": fields["warc-record-id"].strip("<>"), "type": fields["warc-type"],
            "uri": fields.get("warc-target-uri"), "ip": fields.get("warc-ip-address"), "date": fields["warc-date"],
            "mime": fields.get("content-type"), "digest": fields["warc-payload-digest"].partition(":")[2],
            "refers_to": fields.get("warc-refers-to", "").strip("<>") or None, "http_head": http,
            "payload_bytes": size, "payload": payload,
        }


def _read(spark: SparkSession, path: str, parse, payloads: bool) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for batch in batches:
            for i in range(batch.num_rows):
                for row in parse(batch.column(0)[i].as_py()):
                    held += len(row["payload"]) + 500
                    rows.append(row if payloads else row | {"payload": None})
                    if held > _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema=_ARROW)
                        rows, held = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema=_ARROW)

    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(run, _SCHEMA)


def read_arc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One row per record of the ARC archives in a folder; ``payload`` is null
    if it isn't wanted."""
    return _read(spark, path, arc_records, payloads)


def read_warc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One row per record of the WARC archives in a folder."""
    return _read(spark, path, warc_records, payloads)


def _header(name: str, value: Column) -> Column:
    """A header line; nothing for a null value."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))


def convert_arc(spark: SparkSession, arc_path: str, warc_path: str, min_bytes: int = 0) -> None:
    """Write the records of ARC archives as WARC 1.1 archives.

    Of the responses with equal payloads of ``min_bytes`` or more, the
    earliest (ties: by identifier) is written whole.  The others become revisit
    records, which keep their HTTP headers and refer to it.  Records that are
    no HTTP response become resources, and an archive's description a
    warcinfo record.  Archives may be compressed, empty or hold any bytes.

    Archives are read one file to a task, as ARC files have no marks to split
    at; keep them at the customary size of about 100 MB.
    """
    records = read_arc(spark, arc_path)
    responses = read_arc(spark, arc_path, payloads=False).where("type = 'response'")
    first = responses.where(F.col("payload_bytes") >= min_bytes).groupBy("digest").agg(
        F.min(F.struct("date", "record_id"))["record_id"].alias("original"),
        F.first("payload_bytes").alias("payload_bytes"),
        F.count("*").alias("copies"),
    )
    first = first.where("copies > 1").drop("copies")
    # Equal digests have equal lengths.  With the length as a second key, both
    # sides are shuffled for the join, so Spark can split a frequent payload.
    joined = records.join(first, ["digest", "payload_bytes"], "left")
    revisit = (F.col("type") == "response") & (F.col("original") != F.col("record_id"))
    revisit = F.coalesce(revisit, F.lit(False))
    http = F.coalesce(F.concat("http_head", F.lit("\r\n\r\n")), F.lit(""))
    block = F.concat(http.cast("binary"), F.when(~revisit, F.col("payload")).otherwise(F.lit(b"")))
    kind = F.when(revisit, "revisit").otherwise(F.col("type"))
    mime = F.when(F.col("type") == "response", "application/http; msgtype=response").otherwise(F.col("mime"))
    profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    head = F.concat(
        F.lit("WARC/1.1\r\n"),
        _header("WARC-Type", kind),
        _header("WARC-Record-ID", F.concat(F.lit("<"), "record_id", F.lit(">"))),
        _header("WARC-Date", F.col("date")),
        _header("WARC-Target-URI", F.when(F.col("type") != "warcinfo", F.col("uri"))),
        _header("WARC-IP-Address", F.when(F.col("type") != "warcinfo", F.col("ip"))),
        _header("WARC-Profile", F.when(revisit, profile)),
        _header("WARC-Refers-To", F.when(revisit, F.concat(F.lit("<"), "original", F.lit(">")))),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        _header("Content-Type", mime),
        _header("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"),
    )
    # A record ends with two line breaks, which the text writer puts after each
    # row; the bytes before them are written as they are.
    lines = joined.select(F.concat(head.cast("binary"), block).cast("string").alias("value"))
    lines.write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(warc_path)
