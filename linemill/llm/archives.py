"""Conversion of legacy ARC web archives to WARC.

An ARC file begins with a version block; the version decides which fields a record's header line
has. The last field is the length of what follows. WARC records get equivalent identifiers,
timestamps, types and digests. Archives are read with Spark's binary source and written with its
text source, so they can lie in any storage that Spark reaches.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.llm.storage import small, stored

#: Fields of a record's header line, by version of the ARC format.
ARC_FIELDS = {
    1: ("url", "ip", "date", "mime", "length"),
    2: ("url", "ip", "date", "mime", "status", "checksum", "location", "offset", "filename", "length"),
}
#: Payloads below this size are always kept, as a revisit record would save nothing.
LEAST_REVISIT_BYTES = 1000
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Records are handed to Spark in batches of about so many bytes.
BATCH_BYTES = 8_000_000


def _split_http(block: bytes) -> tuple[bytes, bytes]:
    """The HTTP header with its empty line, and the payload. A block without a header is all payload."""
    end = block.find(b"\r\n\r\n") if block.startswith(b"HTTP/") else -1
    return (block[: end + 4], block[end + 4 :]) if end >= 0 else (b"", block)


def arc_records(file: io.BufferedIOBase) -> Iterator[dict]:
    """Records of one uncompressed ARC file, without its version block."""
    fields = None
    while line := file.readline():
        if not line.strip():
            continue
        names = fields or ARC_FIELDS[1]  # a URL may hold spaces, so the line is split from its end
        values = line.decode("utf-8", "replace").rstrip("\r\n").rsplit(" ", len(names) - 1)
        if fields is None and line.count(b" ") >= 9:  # the version block of a version 2 file
            values = line.decode("utf-8", "replace").rstrip("\r\n").rsplit(" ", len(ARC_FIELDS[2]) - 1)
        length = int(values[-1])
        block = file.read(length)
        if len(block) < length:
            raise EOFError(f"a record declares {length} bytes, {len(block)} are left")
        if fields is None:
            version = int(block.split(b" ", 1)[0])
            fields = ARC_FIELDS[version]
            continue
        head, payload = _split_http(block)
        yield dict(zip(names, values, strict=True)) | {"version": version, "head": head, "payload": payload}


def warc_records(file: io.BufferedIOBase) -> Iterator[dict]:
    """Response and revisit records of one uncompressed WARC file."""
    while line := file.readline():
        if not line.strip():
            continue
        fields = {}
        while (line := file.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.lower()] = value.strip()
        length = int(fields["content-length"])
        block = file.read(length)
        if len(block) < length:
            raise EOFError(f"a record declares {length} bytes, {len(block)} are left")
        kind = fields["warc-type"]
        if kind in ("response", "revisit"):
            head, payload = _split_http(block)
            yield {
                "record_type": kind, "record_id": fields["warc-record-id"], "refers_to": fields.get("warc-refers-to"),
                "url": fields.get("warc-target-uri"), "date": fields["warc-date"], "head": head,
                "payload_digest": fields["warc-payload-digest"].removeprefix("sha1:"),
                "payload_bytes": int(fields["payload-length"]), "payload": payload if kind == "response" else None,
            }


def _read(spark: SparkSession, folder: str, records: Callable, schema: str) -> DataFrame:
    names = [x.split()[0] for x in schema.split(", ")]
    types = {"string": pa.string(), "binary": pa.binary(), "int": pa.int32(), "long": pa.int64()}
    arrow = pa.schema([(x.split()[0], types[x.split()[1]]) for x in schema.split(", ")])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                raw = content.as_py()
                stream = io.BytesIO(raw)
                file = gzip.GzipFile(fileobj=stream) if raw[:2] == b"\x1f\x8b" else stream
                rows, size = [], 0
                for record in records(io.BufferedReader(file)):
                    rows.append({n: record.get(n) for n in names})
                    size += len(record["payload"] or b"")
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, arrow)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, arrow)

    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(parse, schema)


def read_arc(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the ARC files in ``folder``, gzipped or not, of either version. ``head`` is the
    HTTP header of the response and ``payload`` what follows it. A file that ends early fails the job."""
    return _read(
        spark, folder, arc_records,
        "url string, ip string, date string, mime string, version int, head binary, payload binary",
    )


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Response and revisit records of the WARC files in ``folder``; a revisit has no payload of its own."""
    return _read(
        spark, folder, warc_records,
        "record_type string, record_id string, refers_to string, url string, date string, head binary, "
        "payload_digest string, payload_bytes long, payload binary",
    )


def record_id(key: Column) -> Column:
    """A version 8 UUID that holds a 64-bit key, so that equal keys give equal identifiers."""
    digits = F.lower(F.lpad(F.hex(key.cast("long")), 16, "0"))
    part = lambda start, n: F.substring(digits, start, n)
    return F.concat(
        F.lit("<urn:uuid:"), part(1, 8), F.lit("-"), part(9, 4), F.lit("-8"), part(13, 3), F.lit("-8"), part(16, 1),
        F.lit("61-72632d776172>"),
    )


def record_key(identifier: Column) -> Column:
    """The key in an identifier made by ``record_id``."""
    digits = F.regexp_replace(F.regexp_extract(identifier, "uuid:([0-9a-f-]+)", 1), "-", "")
    digits = F.concat(F.substring(digits, 1, 12), F.substring(digits, 14, 3), F.substring(digits, 18, 1))
    return F.when(F.length(digits) == 16, F.conv(digits, 16, -10).cast("long"))


def as_warc(records: DataFrame, least_bytes: int = LEAST_REVISIT_BYTES) -> DataFrame:
    """Synthesise WARC fields for ARC records that have a ``key``.

    Of records with equal payloads of at least ``least_bytes`` bytes the one with the greatest key is
    the response; the others revisit it. Records that share that key are all responses, and so are
    records without a key. Only digests that occur twice or more are gathered, not payloads.
    """
    records = records.withColumns({
        "payload_digest": F.sha1("payload"),
        "payload_bytes": F.octet_length("payload").cast("long"),
    })
    large = records.where(F.col("payload_bytes") >= least_bytes)
    repeated = large.groupBy(F.col("payload_digest").alias("digest")).agg(F.max("key").alias("first"), F.count("*").alias("n"))
    repeated = small(stored(repeated.where("n > 1 and first is not null").drop("n"), "digests"))
    same = (F.col("payload_digest") == F.col("digest")) & (F.col("payload_bytes") >= least_bytes)
    revisits = F.col("first").isNotNull() & (F.col("key") != F.col("first"))
    return (
        records.join(repeated, same, "left")
        .withColumn("record_type", F.when(revisits, "revisit").otherwise("response"))
        .withColumn("record_id", record_id(F.coalesce("key", F.xxhash64("url", "date", "payload_digest"))))
        .withColumn("refers_to", F.when(revisits, record_id(F.col("first"))))
        .drop("digest", "first")
    )


def write_warc(records: DataFrame, folder: str) -> None:
    """Write the result of ``as_warc`` as gzipped WARC files. A date that is not fourteen digits
    becomes the start of 1970; line breaks in a URL become spaces."""
    digits = F.when(F.rlike("date", F.lit(r"^\d{14}$")), F.col("date")).otherwise(F.lit("19700101000000"))
    date = F.regexp_replace(digits, r"(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)", "$1-$2-$3T$4:$5:$6Z")
    revisit = F.col("record_type") == "revisit"
    block = F.when(revisit, F.col("head")).otherwise(F.concat("head", "payload"))
    field = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    fields = F.concat(
        F.lit("WARC/1.1\r\n"),
        field("WARC-Type", F.col("record_type")),
        field("WARC-Record-ID", F.col("record_id")),
        field("WARC-Date", date),
        field("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]+", " ")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        field("Payload-Length", F.col("payload_bytes").cast("string")),
        F.when(revisit, F.concat(field("WARC-Profile", F.lit(IDENTICAL)), field("WARC-Refers-To", F.col("refers_to")))).otherwise(""),
        field("Content-Type", F.lit("application/http; msgtype=response")),
        field("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"),
    )
    # the text source writes the bytes of a string as they are; its line separator ends each record
    whole = F.concat(F.encode(fields, "UTF-8"), block).cast("string")
    records.select(whole.alias("value")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(folder)


def convert_archives(spark: SparkSession, arc_folder: str, warc_folder: str, key: Column) -> None:
    """Convert all ARC files of a folder. ``key`` is a number made from a record's columns."""
    write_warc(as_warc(read_arc(spark, arc_folder).withColumn("key", key)), warc_folder)
