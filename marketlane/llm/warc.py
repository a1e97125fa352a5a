"""Web archives with one Zstandard frame per record and a shared dictionary.

Web pages repeat each other's markup, which a record compressed alone cannot
use.  A dictionary built from a sample of the records restores that.  Each file
starts with a skippable frame that holds it, then has one frame per record, so
any record can be decompressed by itself and a file needs nothing else.

Files are written by Spark's text writer, which puts a separator after each
row.  The separator used is an empty skippable frame, which every Zstandard
decoder passes over; readers that know it can split a file between records.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlane.functions.lineage import work_dir
from marketlane.sources.tables import table_path

#: Records that the dictionary is built from, at most about this many.
SAMPLE_RECORDS = 2_000
DICTIONARY_BYTES = 64 << 10
LEVEL = 6

#: First bytes of the frame with the dictionary, and the empty frame after each row.
DICTIONARY_MAGIC = b"\x5d\x2a\x4d\x18"
SEPARATOR = "\x50\x2a\x4d\x18\0\0\0\0"

_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _header(fields: dict) -> bytes:
    lines = ["WARC/1.1", *(f"{k}: {v}" for k, v in fields.items() if v is not None)]
    return "\r\n".join(lines).encode("utf-8", "replace") + b"\r\n\r\n"


def make_record(page_id: int | None, address: str | None, payload: bytes, original: int | None) -> bytes:
    """One record: a response with its payload, or a revisit of the page ``original``."""
    http = _HTTP % len(payload)
    body = http + payload if original is None else http
    return _header({
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": None if address is None else " ".join(address.split()),
        "WARC-Payload-Digest": f"sha1:{_digest(payload)}",
        "WARC-Refers-To": None if original is None else f"<urn:page:{original}>",
        "WARC-Profile": None if original is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(body),
    }) + body + b"\r\n\r\n"


def read_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields and HTTP block of a record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return fields, rest[:int(fields["Content-Length"])]


def _dictionary(pages: DataFrame) -> bytes:
    """A dictionary from a sample of records; empty if there are too few to build one."""
    share = SAMPLE_RECORDS / max(1, pages.count())
    if share < 1:
        pages = pages.where(F.pmod(F.xxhash64("page_id", "url"), F.lit(1 << 30)) < int(share * (1 << 30)))

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Zstandard reads at most 128 KiB of a sample.
        samples = [make_record(i, u, (h or "").encode("utf-8", "replace")[:128 << 10], None)
                   for b in batches for i, u, h in zip(*(c.to_pylist() for c in b.columns))]
        try:
            made = zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
        except (zstandard.ZstdError, ValueError):
            made = b""
        yield pa.RecordBatch.from_arrays([pa.array([made], pa.binary())], names=["d"])

    # The sample is bounded, so one task can hold it.
    row = pages.repartition(1).mapInArrow(train, "d binary").first()
    made = bytes(row.d) if row else b""
    # Files are split at the separator, so the dictionary can't hold it either.
    return b"" if SEPARATOR.encode("latin-1") in made else made


def compress_apart(compressor: zstandard.ZstdCompressor, record: bytes) -> bytes:
    """One frame that doesn't hold the separator's bytes, whatever the record holds.

    Only bytes stored as they are can spell the separator.  Ending a block within
    them puts the next block's header between, which takes a few tries at most.
    """
    frame = compressor.compress(record)
    mark = SEPARATOR.encode("latin-1")
    cuts: set[int] = set()
    while mark in frame:
        at = record.find(mark)
        fresh = set()
        while at >= 0:
            fresh.add(at + 1 + len(cuts) % (len(mark) - 1))
            at = record.find(mark, at + 1)
        if not fresh or fresh <= cuts:
            # The separator arose from compressed bytes: cut the record at another place each time.
            fresh = {(len(cuts) * 7919 + 1) % len(record)}
        cuts |= fresh
        writer = compressor.compressobj(size=len(record))
        parts, start = [], 0
        for cut in sorted(cuts):
            parts += [writer.compress(record[start:cut]), writer.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)]
            start = cut
        frame = b"".join([*parts, writer.compress(record[start:]), writer.flush()])
    return frame


def write_archive(pages: DataFrame, path: str, id_col: str = "page_id", address_col: str = "url",
                  html_col: str = "html", least_bytes: int = 0) -> None:
    """Write a record per page to new files at ``path``; the payload is the html in UTF-8.

    Of pages with equal payloads of ``least_bytes`` or more, the one with the
    largest id is a response and the others revisit it.  A null page has an
    empty payload.  Rows that repeat an id and payload are written alike.  A row
    without an id revisits a page that has one, if there is such a page.  Other
    columns are ignored.
    """
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(address_col).alias("url"),
                        F.coalesce(html_col, F.lit("")).alias("html"))
    dictionary = _dictionary(rows)
    keyed = rows.withColumn("digest", F.sha1(F.encode("html", "UTF-8")))
    latest = (keyed.where(F.octet_length("html") >= least_bytes).groupBy("digest")
              .agg(F.max("page_id").alias("latest")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=shared)
        first = [DICTIONARY_MAGIC + len(dictionary).to_bytes(4, "little") + dictionary]
        for batch in batches:
            frames = first
            for page_id, url, page, last in zip(*(c.to_pylist() for c in batch.columns)):
                original = last if last is not None and last != page_id else None
                record = make_record(page_id, url, page.encode("utf-8", "replace"), original)
                frames.append(compress_apart(compressor, record))
            yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], names=["frame"])
            first = []

    (keyed.join(latest, "digest", "left").select("page_id", "url", "html", "latest").mapInArrow(write, "frame binary")
     .select(F.col("frame").cast("string")).write.option("lineSep", SEPARATOR).text(path))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """One row per record: page_id, url, record_type, refers_to, payload_digest, payload_bytes and payload.

    ``payload`` is null for a revisit; its ``payload_bytes`` are those of the page it revisits.
    """
    frames = spark.read.option("lineSep", SEPARATOR).text(path).select(F.col("value").cast("binary").alias("frame"))
    begins = F.substring("frame", 1, 4) == F.lit(DICTIONARY_MAGIC)
    first = frames.where(begins).first()
    dictionary = bytes(first.frame[8:]) if first else b""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
        named = lambda text: int(text[10:-1]) if text and text != "<urn:page:>" else None
        for batch in batches:
            out = []
            for frame in batch.column(0):
                fields, block = read_record(decompressor.decompress(frame.as_py()))
                http, _, payload = block.partition(b"\r\n\r\n")
                is_response = fields["WARC-Type"] == "response"
                out.append((named(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), fields["WARC-Type"],
                            named(fields.get("WARC-Refers-To")), fields["WARC-Payload-Digest"].removeprefix("sha1:"),
                            int(http.rpartition(b" ")[2]), payload if is_response else None))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out) if out else [()] * 7, (
                    pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()))],
                names=["page_id", "url", "record_type", "refers_to", "payload_digest", "payload_bytes", "payload"])

    return frames.where(~begins).mapInArrow(
        read, "page_id long, url string, record_type string, refers_to long, payload_digest string, "
              "payload_bytes long, payload binary")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page of the ``pages`` table and read the records back."""
    path = f"{work_dir(spark, 'warc')}/{uuid.uuid4().hex}"
    write_archive(spark.read.parquet(table_path(root, "pages")), path)
    return read_archive(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
