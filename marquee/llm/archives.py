"""Converting legacy ARC web archives to WARC.

An ARC file starts with a version block that names the fields of its record headers:
version 1 has five, version 2 ten. Each record is a header line, whose last field is the
length in bytes, and that many bytes. The converter reads by these lengths only, never by
what a payload looks like, and makes up what WARC asks for and ARC lacks: a record
identifier, an ISO date, a record type and a payload digest.

Of records with equal payloads of at least ``LEAST_SHARED_BYTES`` bytes the one with the
largest key is written in full, and the others as revisits that refer to it.

Archives are written by Spark as compressed text files and read back by declared lengths.
Payloads are text in UTF-8; other bytes become replacement characters. A record without a
payload has length 0, and a missing URL is a ``-``. No archives give an empty index.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.tables import with_group_keeper, written
from marquee.session import work_dir

LEAST_SHARED_BYTES = 1000
RECORDS_PER_FILE = 1000
RECORD_END = "\r\n\r\n"

_RECORD = "record_key long, url string, date string, record_id string, payload_bytes long, payload_digest string, payload string"
_READ = "record_key long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string, warc_date string"


def arc_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and content of each record after the version block.

    Raises ``ValueError`` for a version block or a header that does not follow the format.
    """
    line, _, rest = archive.partition(b"\n")
    first = line.split(b" ")
    if not first[0].startswith(b"filedesc://") or not first[-1].isdigit():
        raise ValueError("not an ARC file")
    start = len(line) + 1
    block = archive[start:start + int(first[-1])].split(b"\n")
    names = block[1].decode().split(" ")
    at = start + int(first[-1])
    while True:
        while archive[at:at + 1] == b"\n":
            at += 1
        if at >= len(archive):
            return
        end = archive.index(b"\n", at)
        values = archive[at:end].decode("utf-8", "replace").split(" ")
        if len(values) != len(names) or not values[-1].isdigit():
            raise ValueError(f"a record header at byte {at} does not fit version {block[0].decode()}")
        at, length = end + 1, int(values[-1])
        yield dict(zip(names, values)), archive[at:at + length]
        at += length


def http_parts(content: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields (names in lower case) and body of an HTTP response."""
    head, _, body = content.partition(b"\r\n\r\n")
    lines = head.decode("latin-1").split("\r\n")[1:]
    return {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}, body


def _convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for archive in batch.column("content"):
            rows = []
            for header, content in arc_records(archive.as_buffer().to_pybytes()):
                fields, body = http_parts(content)
                stamp = header["Archive-date"]
                date = f"{stamp[:4]}-{stamp[4:6]}-{stamp[6:8]}T{stamp[8:10]}:{stamp[10:12]}:{stamp[12:14]}Z"
                text = body.decode("utf-8", "replace")
                body = text.encode()
                key = int(fields["x-record-key"])
                name = uuid.uuid5(uuid.NAMESPACE_URL, f"{header['URL']} {stamp} {key}")
                rows.append((key, header["URL"], date, f"<urn:uuid:{name}>", len(body), hashlib.sha1(body).hexdigest(), text))
            if rows:
                names = [part.split()[0] for part in _RECORD.split(", ")]
                yield pa.RecordBatch.from_arrays([pa.array(list(column)) for column in zip(*rows)], names=names)


def converted_records(archives: DataFrame) -> DataFrame:
    """The records of ARC files, given whole in the binary column ``content``."""
    return archives.select("content").mapInArrow(_convert, _RECORD)


def warc_text(records: DataFrame) -> DataFrame:
    """One string per WARC record, without the line ends that close it.

    ``records`` also has ``first_key``, the key of the record with the same payload that is
    written in full; a record that is its own first is a response.
    """
    response = F.col("first_key") == F.col("record_key")
    head = F.concat_ws(
        "\r\n", F.lit("HTTP/1.1 200 OK"), F.concat(F.lit("Content-Length: "), "payload_bytes"), F.lit(""), F.lit(""))
    block = F.when(response, F.concat(head, "payload")).otherwise(head)
    lines = [
        F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), F.when(response, "response").otherwise("revisit")),
        F.concat(F.lit("WARC-Record-ID: "), "record_id"), F.concat(F.lit("WARC-Date: "), "date"),
        F.concat(F.lit("WARC-Target-URI: "), "url"), F.concat(F.lit("WARC-Payload-Digest: sha1:"), "payload_digest"),
        F.when(~response, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.concat(F.lit("X-Record-Key: "), "record_key"), F.when(~response, F.concat(F.lit("X-Refers-To-Key: "), "first_key")),
        F.lit("Content-Type: application/http;msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length("block")), F.lit(""), F.col("block")]
    return records.withColumn("block", block).select(F.concat_ws("\r\n", *lines).alias("value"))


def warc_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of each record of a WARC file."""
    at = 0
    while at < len(archive):
        end = archive.index(b"\r\n\r\n", at)
        lines = archive[at:end].decode("utf-8").split("\r\n")
        if not lines[0].startswith("WARC/"):
            raise ValueError(f"no WARC record at byte {at}")
        fields = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines[1:])}
        start = end + 4
        at = start + int(fields["content-length"])
        yield fields, archive[start:at]
        at += 4


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    import zlib

    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.string()]
    for batch in batches:
        for content in batch.column("content"):
            rows = []
            for fields, block in warc_records(zlib.decompress(content.as_buffer(), wbits=31)):
                http, body = http_parts(block)
                digest, kind = fields["warc-payload-digest"].removeprefix("sha1:"), fields["warc-type"]
                if kind == "response" and hashlib.sha1(body).hexdigest() != digest:
                    raise ValueError(f"the payload of {fields['warc-record-id']} does not match its digest")
                first = fields.get("x-refers-to-key")
                rows.append((int(fields["x-record-key"]), int(http["content-length"]), digest, kind,
                             None if first is None else int(first), fields["warc-target-uri"], fields["warc-date"]))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(map(list, zip(*rows)), types)],
                                                 names=[part.split()[0] for part in _READ.split(", ")])


def read_warc(spark, folder: str) -> DataFrame:
    """The records of all WARC files in a folder, with their payloads checked against the digests."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder)
    return files.select("content").mapInArrow(_read, _READ)


def write_warc(records: DataFrame, folder: str) -> None:
    """Write converted records to ``folder``, equal payloads once."""
    digests = written(records.select("record_key", "payload_digest", "payload_bytes"), "digests")
    large = digests.filter(F.col("payload_bytes") >= LEAST_SHARED_BYTES)
    shared = (with_group_keeper(large, "payload_digest", "record_key", "first_key", "uses").filter("uses > 1")
              .select("record_key", "first_key"))
    first = records.join(written(shared, "shared_payloads"), "record_key", "left").withColumn(
        "first_key", F.coalesce("first_key", "record_key"))
    (warc_text(first).write.option("lineSep", RECORD_END).option("compression", "gzip")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder))


def convert_archives(archives: DataFrame) -> DataFrame:
    """Convert ARC files to WARC in the shared folder and give the index of what was written.

    Gives ``record_key, payload_bytes, payload_digest, record_type, refers_to, url, warc_date``.
    """
    folder = work_dir(archives.sparkSession, "warc")
    write_warc(converted_records(archives), folder)
    return read_warc(archives.sparkSession, folder)
