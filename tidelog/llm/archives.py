"""Converting legacy ARC web archives to WARC, and reading WARC archives.

An ARC archive names its version in its first record. Each record begins with
a line of fields that the version defines, and the last field declares the
length of what follows. The converter makes the WARC headers that such a record
lacks: an identifier, a date, a type and digests.

Captures of the same payload are stored once. The others become ``revisit``
records that name the stored one.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.session import cut_lineage

#: The fields of a record's first line, by ARC version.
ARC_FIELDS = {
    b"1": ("url", "ip", "date", "content_type", "length"),
    b"2": ("url", "ip", "date", "content_type", "result_code", "checksum", "location", "offset", "filename", "length"),
}
#: Records in one archive file, at most.
FILE_RECORDS = 20_000

_BREAK = b"\r\n\r\n"
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD = "url string, ip string, date string, content_type string, http_header binary, payload binary, record_id string, block_digest string, payload_digest string"


def sha1(data: bytes) -> str:
    """The digest as archives write it: base32, upper case."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def arc_records(archive: bytes) -> Iterator[dict]:
    """The records of an ARC archive (gzip or plain) behind its version record.

    A record's line is taken apart from its end, because addresses may hold spaces.
    """
    if archive[:2] == b"\x1f\x8b":
        archive = b"".join(_unzipped([archive]))
    at, fields = 0, None
    while at < len(archive):
        end = archive.find(b"\n", at)
        line = archive[at : end if end >= 0 else len(archive)].strip(b"\r")
        if not line:  # between records
            at = len(archive) if end < 0 else end + 1
            continue
        if fields is None:
            # The version record's own line has the fields of version 1 or 2; its text begins with the number.
            size = int(line.rsplit(b" ", 1)[1])
            version = archive[end + 1 : end + 1 + size].split(b" ", 1)[0]
            if not line.startswith(b"filedesc://") or version not in ARC_FIELDS:
                raise ValueError(f"not an ARC archive of a known version: {line[:80]!r}")
            fields = ARC_FIELDS[version]
        else:
            values = dict(zip(fields, line.rsplit(b" ", len(fields) - 1)))
            if len(values) < len(fields):
                raise ValueError(f"an ARC record's first line lacks fields: {line[:80]!r}")
            size = int(values["length"])
            body = archive[end + 1 : end + 1 + size]
            if len(body) < size:
                raise ValueError(f"an ARC record is cut short: {line[:80]!r}")
            yield {k: v.decode("utf-8", "replace") for k, v in values.items()} | {"body": body, "at": at}
        at = end + 1 + size


def _converted(name: str, record: dict) -> dict:
    body, web = record["body"], record["body"].startswith(b"HTTP/")
    head, gap, payload = body.partition(_BREAK) if web else (b"", b"", body)
    date = record["date"].ljust(14, "0")
    return {
        "url": record["url"],
        "ip": record["ip"],
        "date": f"{date[:4]}-{date[4:6]}-{date[6:8]}T{date[8:10]}:{date[10:12]}:{date[12:14]}Z",
        "content_type": record["content_type"],
        "http_header": head + gap if web else None,
        "payload": payload,
        # The same record gets the same identifier whenever it is converted.
        "record_id": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{name}#{record['at']}')}>",
        "block_digest": sha1(body),
        "payload_digest": sha1(payload),
    }


def convert_arc(archives: DataFrame) -> DataFrame:
    """Per record of the archives (rows with ``path`` and ``content``, as the binary file source gives them): WARC fields.

    An archive without records gives none; null contents are passed over. A
    damaged archive ends the job with its place.
    """
    schema = pa.schema([(n.split()[0], pa.binary() if n.endswith("binary") else pa.string()) for n in RECORD.split(", ")])

    def convert(batches):
        for batch in batches:
            for name, content in zip(batch.column("path"), batch.column("content")):
                rows = []
                for record in arc_records(content.as_py() or b""):
                    rows.append(_converted(name.as_py(), record))
                    if len(rows) == 500:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    return archives.select("path", "content").mapInArrow(convert, RECORD)


def mark_revisits(records: DataFrame, order: Column) -> DataFrame:
    """Add refers_to, refers_to_uri and refers_to_date: of equal payloads, all but the last by ``order`` refer to the last.

    The payloads pass no exchange for that: only records that have an equal
    one elsewhere are looked up, by their identifier.
    """
    slim = cut_lineage(records.select("payload_digest", "record_id", "url", "date", order.alias("order")))
    last = F.max(F.struct("order", "record_id", "url", "date")).alias("last")
    stored = cut_lineage(slim.groupBy("payload_digest").agg(last, F.count("*").alias("n")).filter("n > 1").select("payload_digest", "last"))
    later = slim.join(stored, "payload_digest").filter("record_id <> last.record_id")
    refers = later.select(
        "record_id", F.col("last.record_id").alias("refers_to"), F.col("last.url").alias("refers_to_uri"), F.col("last.date").alias("refers_to_date")
    )
    return records.join(refers, "record_id", "left")


def _line(name: str, value: Column) -> Column:
    # A line end in a value would begin another header.
    return F.when(value.isNotNull(), F.concat(F.lit(f"{name}: "), F.regexp_replace(value, r"[\r\n]+", " "), F.lit("\r\n"))).otherwise("")


def write_warc(records: DataFrame, path: str) -> None:
    """Write the records as gzipped WARC 1.1 archives, responses with their payload and revisits without."""
    revisit, web = F.col("refers_to").isNotNull(), F.col("http_header").isNotNull()
    header = F.coalesce("http_header", F.lit(b""))
    block = F.when(revisit, header).otherwise(F.concat(header, F.coalesce("payload", F.lit(b""))))
    kind = F.when(revisit, "revisit").when(web, "response").otherwise("resource")
    head = F.concat(
        F.lit("WARC/1.1\r\n"),
        _line("WARC-Type", kind),
        _line("WARC-Record-ID", F.col("record_id")),
        _line("WARC-Date", F.col("date")),
        _line("WARC-Target-URI", F.col("url")),
        _line("WARC-IP-Address", F.col("ip")),
        _line("WARC-Profile", F.when(revisit, _SAME_PAYLOAD)),
        _line("WARC-Refers-To", F.col("refers_to")),
        _line("WARC-Refers-To-Target-URI", F.col("refers_to_uri")),
        _line("WARC-Refers-To-Date", F.col("refers_to_date")),
        _line("WARC-Block-Digest", F.when(~revisit, F.concat(F.lit("sha1:"), "block_digest"))),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        _line("Content-Type", F.when(web, "application/http;msgtype=response").otherwise(F.col("content_type"))),
        _line("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"),
    )
    # The text writer puts bytes out as they are; records end with its line end.
    value = F.concat(head.cast("binary"), block).cast("string").alias("value")
    writer = records.select(value).write.option("lineSep", _BREAK.decode()).option("compression", "gzip")
    writer.option("maxRecordsPerFile", FILE_RECORDS).text(path)


def _unzipped(chunks) -> Iterator[bytes]:
    """What the gzip members hold, a few megabytes at a time."""
    for chunk in chunks:
        while chunk:
            member = zlib.decompressobj(31)
            while chunk and not member.eof:
                yield member.decompress(chunk, 1 << 22)
                chunk = member.unconsumed_tail if not member.eof else member.unused_data


def warc_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (by lower-case name) and block of each record, by declared length."""
    parts, held = _unzipped([archive]) if archive[:2] == b"\x1f\x8b" else iter([archive]), bytearray()

    def fill(enough) -> bool:
        while not enough():
            part = next(parts, None)
            if part is None:
                return False
            held.extend(part)
        return True

    at = 0
    while True:
        if at > 1 << 22:
            del held[:at]
            at = 0
        if not fill(lambda: held.find(_BREAK, at) >= 0):
            if held[at:].strip():
                raise ValueError("a WARC record is cut short")
            return
        end = held.index(_BREAK, at)
        lines = held[at:end].decode("utf-8", "replace").split("\r\n")
        headers = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines[1:])}
        first, size = end + 4, int(headers["content-length"])
        if not fill(lambda: len(held) >= first + size + 4):
            raise ValueError("a WARC record is cut short")
        yield headers, bytes(held[first : first + size])
        at = first + size + 4


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Per record: record_id, type, url, date, payload_digest (bare), refers_to, http_header and payload.

    A revisit has no payload; its HTTP header still declares the length.
    """
    files = spark.read.format("binaryFile").load(path)
    names = ["record_id", "type", "url", "date", "payload_digest", "refers_to", "http_header"]
    schema = pa.schema([(n, pa.string()) for n in names] + [("payload", pa.binary())])

    def parse(batches):
        for batch in batches:
            for content in batch.column("content"):
                rows = []
                for headers, block in warc_records(content.as_py()):
                    web = headers.get("content-type", "").startswith("application/http")
                    head, _, payload = block.partition(_BREAK) if web else (b"", b"", block)
                    revisit = headers["warc-type"] == "revisit"
                    digest = headers.get("warc-payload-digest", "").removeprefix("sha1:")
                    values = (headers.get("warc-record-id"), headers["warc-type"], headers.get("warc-target-uri"), headers.get("warc-date"))
                    values += (digest, headers.get("warc-refers-to"), head.decode("utf-8", "replace"), None if revisit else payload)
                    rows.append(dict(zip(schema.names, values)))
                    if len(rows) == 500:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    return files.select("content").mapInArrow(parse, ", ".join(f"{n} string" for n in names) + ", payload binary")
