r"""Web archives: write captures as WARC 1.1 files, read them, and put transactions together.

A capture becomes three records: the request, the response (or a revisit, when
its payload was stored before) and metadata about it. The request and the
metadata name the response in WARC-Concurrent-To; joining through that
identifier gives one nested row per capture again.

Files are written and read by Spark's text source with the blank line that ends
a record as separator, so archives can lie in any store that Spark reaches and a
task never holds more than one record at a time. A blank line inside a payload
splits it as well; the reader goes by Content-Length and puts the pieces back.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casework.llm.store import small_batches, stored

SEPARATOR = "\r\n\r\n"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + SEPARATOR
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

#: payload_digest is what the record's header says; found_bytes and found_digest are measured on the payload as read.
RECORD = ("type string, record_id string, concurrent_to string, refers_to string, target_uri string, date string, "
          "payload_digest string, found_bytes long, found_digest string, payload binary")


def base32_sha1(payload: Column) -> Column:
    """SHA-1 of a value in upper-case base32, as archives write it."""
    digest = F.sha1(payload)
    # Ten hexadecimal digits are eight in base 32, whose digits conv() names 0-9 and A-V.
    parts = [F.lpad(F.conv(F.substring(digest, start, 10), 16, 32), 8, "0") for start in (1, 11, 21, 31)]
    return F.translate(F.upper(F.concat(*parts)), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record_id(kind: str, capture_id: Column) -> Column:
    """An identifier that depends on the capture alone, so that a repeated task writes the same."""
    digest = F.md5(F.concat(F.lit(f"{kind} "), capture_id))
    groups = [F.substring(digest, start, length) for start, length in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *groups), F.lit(">"))


def _record(kind: Column | str, fields: dict[str, Column | str], block: Column) -> Column:
    """A record without its closing separator; fields that are null are left out."""
    literal = lambda x: F.lit(x) if isinstance(x, str) else x
    head = [F.concat(F.lit("WARC/1.1\r\nWARC-Type: "), literal(kind))]
    head += [F.concat(F.lit(f"{name}: "), literal(value)) for name, value in fields.items()]
    head.append(F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")))
    return F.concat(F.concat_ws("\r\n", *head), F.lit(SEPARATOR), block)


def write_archives(captures: DataFrame, path: str, date: str) -> None:
    """Write ``captures`` (capture_id, url, payload) as gzipped WARC files into the new folder ``path``.

    Of captures with equal payloads the one with the largest capture_id is stored
    as response, the others as revisits of it. A null payload is an empty one, a
    null url is left out, and control characters and blanks in a url are dropped.
    Rows without a capture_id can't be named and are not written. Other columns
    are not read.
    """
    captures = captures.where("capture_id IS NOT NULL").select(
        "capture_id", F.regexp_replace("url", r"[\x00-\x20\x7F]", "").alias("url"),
        F.coalesce(F.col("payload").cast("string"), F.lit("")).alias("payload"))
    captures = captures.withColumn("digest", base32_sha1(F.col("payload").cast("binary")))
    first = stored(captures.groupBy("digest").agg(F.max("capture_id").alias("stored_in")), "payloads")
    captures = captures.join(first, "digest")

    name = F.col("capture_id").cast("string")
    response, known = _record_id("response", name), F.col("stored_in") != F.col("capture_id")
    common = {"WARC-Target-URI": F.col("url"), "WARC-Date": date}
    beside = common | {"WARC-Concurrent-To": response}
    host = F.coalesce(F.parse_url(F.when(F.col("url").rlike("^https?://[A-Za-z0-9.-]+(/[^%{}|\\\\^`\\[\\]\"<>]*)?$"), F.col("url")),
                                  F.lit("HOST")), F.lit("unknown"))
    records = F.array(
        _record("request", beside | {"WARC-Record-ID": _record_id("request", name),
                                     "Content-Type": "application/http;msgtype=request"},
                F.concat(F.lit("GET "), F.coalesce("url", F.lit("/")), F.lit(" HTTP/1.1\r\nHost: "), host, F.lit(SEPARATOR))),
        _record(F.when(known, F.lit("revisit")).otherwise(F.lit("response")),
                common | {"WARC-Record-ID": response,
                          "WARC-Refers-To": F.when(known, _record_id("response", F.col("stored_in").cast("string"))),
                          "WARC-Profile": F.when(known, F.lit(SAME_PAYLOAD)),
                          "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.col("digest")),
                          "Content-Type": "application/http;msgtype=response"},
                F.concat(F.lit(HTTP_HEAD), F.when(known, F.lit("")).otherwise(F.col("payload")))),
        _record("metadata", beside | {"WARC-Record-ID": _record_id("metadata", name),
                                      "Content-Type": "application/warc-fields"},
                F.concat(F.lit("capture-id: "), name, F.lit("\r\npayload-length: "),
                         F.octet_length("payload").cast("string"), F.lit("\r\n"))))
    captures.select(F.explode(records).alias("value")).write.options(lineSep=SEPARATOR, compression="gzip").text(path)


class _Cut(ValueError):
    """A record ended before its Content-Length."""


def _parsed(head: bytes, block: bytes) -> tuple:
    lines = head.decode("utf-8", "replace").split("\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines[1:])}
    payload = block
    if fields.get("content-type", "").startswith("application/http"):
        payload = block.partition(SEPARATOR.encode())[2]
    kind = fields.get("warc-type")
    if kind == "revisit":
        found = (None, None, None)
    else:
        found = (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(), payload)
    return (kind, fields.get("warc-record-id"), fields.get("warc-concurrent-to"), fields.get("warc-refers-to"),
            fields.get("warc-target-uri"), fields.get("warc-date"),
            fields.get("warc-payload-digest", "").removeprefix("sha1:") or None, *found)


def _length(head: bytes) -> int:
    for line in head.split(b"\r\n"):
        name, _, value = line.partition(b":")
        if name.strip().lower() == b"content-length":
            return int(value)
    raise _Cut(f"no Content-Length in {head[:80]!r}")


def records_of(pieces: Iterator[tuple[str, bytes]]) -> Iterator[tuple]:
    """Records from the (file, piece) pairs that splitting archives at blank lines gives, in order."""
    blank = SEPARATOR.encode()
    source, head, need, parts, size = None, None, 0, [], 0

    def finish() -> Iterator[tuple]:
        if head is not None:
            block = blank.join([*parts, b""])
            if len(block) < need:
                raise _Cut(f"{source}: a record is cut short; compress archives, so that they are read in one piece")
            yield _parsed(head, block[:need])

    for file, piece in pieces:
        if file != source:
            yield from finish()
            source, head = file, None
        if head is None:
            if piece.strip():
                head, parts, size = piece.lstrip(b"\r\n"), [], -len(blank)
                need = _length(head)
            continue
        parts.append(piece)
        size += len(piece) + len(blank)
        if size >= need:
            block = blank.join(parts)
            yield _parsed(head, block[:need])
            head, rest = None, block[need:].lstrip(b"\r\n")
            if rest:
                head, parts, size = rest, [], -len(blank)
                need = _length(head)
    yield from finish()


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [x.split()[0] for x in RECORD.split(", ")]
    types = [pa.string()] * 7 + [pa.int64(), pa.string(), pa.binary()]
    pieces = (pair for batch in batches for pair in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()))
    rows, held = [], 0
    for record in records_of(pieces):
        rows.append(record)
        held += len(record[-1] or b"")
        if len(rows) >= 1000 or held > 16_000_000:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
            rows, held = [], 0
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the gzipped WARC files in ``path``; HTTP headers are taken off the payload."""
    pieces = spark.read.option("lineSep", SEPARATOR).text(path)
    return small_batches(pieces.select(F.col("_metadata.file_path"), F.col("value").cast("binary"))).mapInArrow(_read, RECORD)


def assemble_transactions(records: DataFrame) -> DataFrame:
    """One row per capture: capture (record id), and the structs response, request and metadata.

    Requests and metadata join the response or revisit that they are concurrent
    to. Those whose response is missing still give a row, with a null response;
    records without an identifier are left out, repeated records count once. Of
    several requests of one response the one with the smallest identifier is
    shown, likewise for metadata.
    """
    fields = F.struct("record_id", "type", "target_uri", "date", "payload_digest", "refers_to",
                      "found_bytes", "found_digest", "payload")
    # A numbering, unlike dropDuplicates, lets Spark leave out the payload when the result's reader does not use it.
    repeats = Window.partitionBy("record_id").orderBy("type", "found_digest")
    heads = (records.where("type IN ('response', 'revisit') AND record_id IS NOT NULL")
             .withColumn("repeat", F.row_number().over(repeats)).where("repeat = 1")
             .select(F.col("record_id").alias("capture"), fields.alias("response")))
    beside = F.struct("record_id", "target_uri", "date", "payload")
    members = (records.where("type IN ('request', 'metadata') AND concurrent_to IS NOT NULL")
               .groupBy(F.col("concurrent_to").alias("capture"))
               .agg(F.min(F.when(F.col("type") == "request", beside)).alias("request"),
                    F.min(F.when(F.col("type") == "metadata", beside)).alias("metadata")))
    return heads.join(members, "capture", "full")


def metadata_field(name: str) -> Column:
    """A field of a capture's metadata record."""
    return F.nullif(F.regexp_extract(F.col("metadata.payload").cast("string"), rf"(?m)^{name}: *([^\r\n]*)", 1), F.lit(""))


def archived_captures(transactions: DataFrame) -> DataFrame:
    """Per capture: capture_id, target_uri, payload_bytes, payload_digest, record_type, and refers_to for revisits.

    Size and digest of a response are those of the payload that was read; a revisit
    carries those of the payload that it stands for. refers_to is the capture_id
    of the response, found through its record identifier. Payloads are measured
    where they are read and not used here, so the joins don't move them.
    """
    # Taken out of the struct first, so that the payload beside these fields is dropped before the joins.
    heads = transactions.where("response IS NOT NULL").select(
        "capture", "metadata", "response.type", "response.target_uri", "response.refers_to", "response.payload_digest",
        "response.found_bytes", "response.found_digest")
    kept = F.col("type") == "response"
    captures = heads.select(
        "capture", metadata_field("capture-id").alias("capture_id"), "target_uri",
        F.when(kept, F.col("found_bytes")).otherwise(metadata_field("payload-length").cast("long")).alias("payload_bytes"),
        F.when(kept, F.col("found_digest")).otherwise(F.col("payload_digest")).alias("payload_digest"),
        F.col("type").alias("record_type"), F.col("refers_to").alias("refers"))
    captures = stored(captures, "captures")
    responses = captures.where("record_type = 'response'").select(F.col("capture").alias("refers"),
                                                                  F.col("capture_id").alias("refers_to"))
    return captures.join(responses, "refers", "left").drop("refers", "capture")
