"""Web pages as WARC archives: written in segments, read back and put together again.

A page becomes a ``response`` record, or a ``revisit`` that refers to an
earlier one with the same payload.  A long record is stored as segments:
the first keeps the record's type, the others are ``continuation`` records
that name its identifier and their number.  Archives are plain WARC 1.1
files, compressed as a whole, written and read by Spark.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from diffract.sources.sinks import fresh_folder, write_and_read

#: Bytes of a record's block in one segment, and records in one archive; together they bound an archive's size.
SEGMENT_BYTES = 1 << 16
RECORDS_PER_FILE = 1000
#: Equal payloads below this size are stored again instead of referred to.
SMALLEST_REVISIT = 100
#: Payloads from this size on are sent in chunks of it.
CHUNK_BYTES = 1 << 14

_END = b"\r\n\r\n"
_RECORDS = "origin string, segment int, record_type string, uri string, refers_to string, digest string, total_length long, block binary"


def _http(payload: bytes | None, length: int) -> bytes:
    """The HTTP answer to a request for a page; without a payload only its head."""
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if payload is None or length < CHUNK_BYTES:
        return head + b"Content-Length: %d" % length + _END + (payload or b"")
    parts = (payload[i : i + CHUNK_BYTES] for i in range(0, length, CHUNK_BYTES))
    chunks = b"".join(b"%x\r\n%s\r\n" % (len(part), part) for part in parts)
    return head + b"Transfer-Encoding: chunked" + _END + chunks + b"0" + _END


def _payload(block: bytes) -> tuple[int, bytes]:
    """Declared length and payload of an HTTP answer, with its transfer framing removed."""
    head, _, body = block.partition(_END)
    fields = dict(line.lower().split(b": ", 1) for line in head.split(b"\r\n")[1:])
    if fields.get(b"transfer-encoding") != b"chunked":
        return int(fields[b"content-length"]), body
    parts, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].split(b";")[0], 16)
        if not size:
            payload = b"".join(parts)
            return len(payload), payload
        parts.append(body[line + 2 : line + 2 + size])
        at = line + 4 + size


def _records(page_id: int, uri: str, payload: bytes | None, length: int, digest: str, refers_to: int | None) -> Iterator[bytes]:
    """The segments of one page's record, each without the line ends that close it."""
    block = _http(payload, length)
    fields = [f"WARC-Target-URI: {uri}", f"WARC-Payload-Digest: sha256:{digest}"]
    kind = "response"
    if refers_to is not None:
        kind = "revisit"
        fields += [
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            f"WARC-Refers-To: <urn:page:{refers_to}>",
        ]
    segments = range(0, len(block), SEGMENT_BYTES)
    for number, at in enumerate(segments, 1):
        part = block[at : at + SEGMENT_BYTES]
        head = [f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:page:{page_id}>", *fields]
        if number > 1:
            head = ["WARC-Type: continuation", f"WARC-Record-ID: <urn:page:{page_id}:{number}>", f"WARC-Segment-Origin-ID: <urn:page:{page_id}>"]
        if len(segments) > 1:
            head.append(f"WARC-Segment-Number: {number}")
            if number == len(segments):
                head.append(f"WARC-Segment-Total-Length: {len(block)}")
        head += ["WARC-Date: 2024-01-01T00:00:00Z", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(part)}"]
        yield "\r\n".join(["WARC/1.1", *head]).encode() + _END + part


def write_archives(pages: DataFrame, path: str) -> None:
    """Write a record for every row of ``pages(page_id, url, html)`` to WARC files below ``path``.

    Of pages with equal payloads of at least 100 bytes, the one with the
    smallest ``page_id`` is stored and the others refer to it.  NULL html is
    an empty payload, a NULL url an empty address, whose line breaks become
    spaces.  ``page_id`` must be unique and not NULL.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select("page_id", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", " ").alias("url"), payload.alias("payload"))
    digests = pages.select("page_id", F.sha2("payload", 256).alias("digest"), F.length("payload").alias("length"))
    digests = write_and_read(digests, fresh_folder(pages.sparkSession, "digests"))
    large = digests.where(F.col("length") >= SMALLEST_REVISIT)
    first = large.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    again = large.join(first, "digest").where("page_id <> first").select("page_id", F.col("first").alias("refers_to"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 200):
                rows = batch.slice(at, 200).to_pylist()
                records = [
                    record for r in rows for record in _records(
                        r["page_id"], r["url"], r["payload"] if r["refers_to"] is None else None,
                        len(r["payload"]), hashlib.sha256(r["payload"]).hexdigest(), r["refers_to"],
                    )
                ]
                yield pa.RecordBatch.from_pydict({"value": pa.array(records, pa.binary())})

    records = pages.join(again, "page_id", "left").mapInArrow(encode, "value binary")
    writer = records.select(F.col("value").cast("string")).write.option("lineSep", _END.decode())
    writer.option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def _parse(archive: bytes) -> Iterator[dict]:
    """The records of an archive, found by their declared lengths."""
    at = 0
    while at < len(archive):
        end = archive.index(_END, at)
        head = archive[at:end].decode()
        fields = dict(line.split(": ", 1) for line in head.split("\r\n")[1:])
        start = end + len(_END)
        stop = start + int(fields["Content-Length"])
        if not head.startswith("WARC/") or archive[stop : stop + 4] != _END:
            raise ValueError(f"damaged record at byte {at}")
        total = fields.get("WARC-Segment-Total-Length")
        yield {
            "origin": fields.get("WARC-Segment-Origin-ID", fields["WARC-Record-ID"]),
            "segment": int(fields.get("WARC-Segment-Number", 1)),
            "record_type": fields["WARC-Type"], "uri": fields.get("WARC-Target-URI"), "refers_to": fields.get("WARC-Refers-To"),
            "digest": fields.get("WARC-Payload-Digest", "").removeprefix("sha256:"),
            "total_length": int(total) if total else None if "WARC-Segment-Number" in fields else stop - start,
            "block": archive[start:stop],
        }
        at = stop + len(_END)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """``record_id, uri, record_type, refers_to, payload_bytes, payload_digest, payload`` of the pages in WARC files.

    Segments meet by the record they continue and are joined in order.  A
    record with missing segments, a wrong total length or a payload that
    does not fit its digest is an error.  A revisit has a NULL payload, and
    the size and digest of the one it refers to.
    """
    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                found = list(_parse(zlib.decompress(content.as_buffer(), 47)))
                for at in range(0, len(found), 200):
                    yield pa.RecordBatch.from_pylist(found[at : at + 200], schema)

    schema = pa.schema([
        ("origin", pa.string()), ("segment", pa.int32()), ("record_type", pa.string()), ("uri", pa.string()),
        ("refers_to", pa.string()), ("digest", pa.string()), ("total_length", pa.int64()), ("block", pa.binary()),
    ])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                block = b"".join(part["block"] for part in row["parts"])
                numbers = [part["segment"] for part in row["parts"]]
                if numbers != list(range(1, len(numbers) + 1)) or len(block) != row["total_length"]:
                    raise ValueError(f"incomplete record {row['origin']}")
                length, payload = _payload(block)
                revisit = row["record_type"] == "revisit"
                if not revisit and (len(payload) != length or hashlib.sha256(payload).hexdigest() != row["digest"]):
                    raise ValueError(f"payload of {row['origin']} does not fit its digest")
                rows.append((row["origin"], row["uri"], row["record_type"], row["refers_to"], length, row["digest"], None if revisit else payload))
            kinds = [pa.string()] * 4 + [pa.int64(), pa.string(), pa.binary()]
            names = ["record_id", "uri", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], names)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    first = lambda c: F.max(F.when(F.col("segment") == 1, F.col(c))).alias(c)
    whole = files.mapInArrow(records, _RECORDS).groupBy("origin").agg(
        first("record_type"), first("uri"), first("refers_to"), first("digest"), F.max("total_length").alias("total_length"),
        F.array_sort(F.collect_list(F.struct("segment", "block"))).alias("parts"),
    )
    return whole.mapInArrow(
        decode, "record_id string, uri string, record_type string, refers_to string, payload_bytes long, payload_digest string, payload binary"
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and describe each page's record."""
    path = fresh_folder(spark, "archives")
    write_archives(spark.read.parquet(f"{tables_dir}/pages.parquet"), path)
    number = lambda c: F.regexp_extract(c, r"<urn:page:(-?\d+)>", 1)
    return read_archives(spark, path).select(
        number("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.when(F.col("refers_to").isNotNull(), number("refers_to").cast("long")).alias("refers_to"),
    )
