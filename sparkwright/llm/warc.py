"""Web archives written and read as tables of chunks.

A payload is a sequence of rows: record, chunk number, bytes. Every row
carries the digest of the payload up to and including it, so the last one has
the whole payload's digest and nobody has to put a large payload together.
In the archive a chunk is a WARC segment: the first is the record itself, the
others are continuation records.

Files are written and read by Spark's text source with the version line that
starts each record as line separator. Chunks end early where a payload contains
the version, so every line is exactly one record, files can be split, and they
may lie in any store. The blank lines before a version line aren't part of the
separator: after a payload that ends in a line break, the reader would miss a
separator that starts with one if its buffer ended there.
"""

from __future__ import annotations

import hashlib
from base64 import b32encode
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Payload bytes in one row.
CHUNK_BYTES = 1 << 20
#: Revisits that may be broadcast, about 100 bytes each; more take a shuffle.
BROADCAST_REVISITS = 500_000
VERSION = "WARC/1.1\r\n"
#: Neither in a chunk nor at its end, where the record's own line break follows.
_INSIDE = VERSION.strip().encode()
CHUNKS = ("page_id long, url string, record string, chunk int, data binary, last boolean, "
          "bytes long, digest string")
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def cut(payload: bytes, size: int = CHUNK_BYTES) -> Iterator[memoryview]:
    """Pieces of at most ``size`` bytes, none of which holds a record's version."""
    view, start = memoryview(payload), 0
    while True:
        stop = min(start + size, len(payload))
        found = payload.find(_INSIDE, start, stop)
        if found >= 0:
            stop = found + len(_INSIDE) // 2
        yield view[start:stop]
        start = stop
        if start >= len(payload):
            return


def payload_chunks(pages: DataFrame, page_id: str = "page_id", url: str = "url",
                   payload: str = "html", size: int = CHUNK_BYTES) -> DataFrame:
    """The chunk table of a page table, the same each time it is made.

    ``bytes`` and ``digest`` (SHA-1 in base 32) cover the payload so far. A
    null payload is empty and has one empty chunk. Rows that are equal in all
    three columns share a record id.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [f.split()[0] for f in CHUNKS.split(", ")]
        for batch in batches:
            rows, held = [], 0
            for key, address, body, record in zip(*(c.to_pylist() for c in batch.columns)):
                digest, done = hashlib.sha1(), 0
                for chunk, data in enumerate(cut(body, size)):
                    digest.update(data)
                    done += len(data)
                    held += len(data)
                    rows.append((key, address, record, chunk, bytes(data), done == len(body),
                                 done, b32encode(digest.digest()).decode()))
                    if held > 8 * size:
                        yield _batch(rows, names)
                        rows, held = [], 0
            if rows:
                yield _batch(rows, names)

    body = F.coalesce(F.col(payload).cast("binary"), F.lit(b""))
    name = F.md5(F.concat_ws("|", F.coalesce(F.col(page_id).cast("string"), F.lit("-")),
                             F.coalesce(F.col(url), F.lit("-")), F.xxhash64(body)).cast("binary"))
    name = F.regexp_replace(name, "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5")
    return pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(url).alias("url"),
                        body.alias("body"), name.alias("record")).mapInArrow(run, CHUNKS)


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int32(), pa.binary(), pa.bool_(),
             pa.int64(), pa.string()]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)


def base32(hexadecimal: Column) -> Column:
    """A SHA-1 in base 32 from its 40 hexadecimal digits."""
    parts = [F.lpad(F.conv(F.substring(hexadecimal, 10 * k + 1, 10), 16, 32), 8, "0")
             for k in range(4)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV",
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def revisits(chunks: DataFrame, min_bytes: int = 0) -> DataFrame:
    """The records whose payload a page with a larger id has too: ``record,
    payload_digest, payload_bytes, refers_to, refers_url, refers_record``.

    Payloads under ``min_bytes`` are never shared. Copies are counted before
    the shuffle, however many there are. Null ids refer to others only.
    """
    ends = chunks.where(F.col("last") & (F.col("bytes") >= min_bytes)).select(
        "record", "page_id", "url", "digest", "bytes")
    kept = (ends.groupBy("digest").agg(
        F.max(F.struct("page_id", "url", "record")).alias("kept"), F.count("*").alias("n"))
        .where("n > 1 and kept.page_id is not null"))
    return (ends.join(kept, "digest").where("page_id is null or page_id < kept.page_id")
            .select("record", F.col("digest").alias("payload_digest"),
                    F.col("bytes").alias("payload_bytes"),
                    F.col("kept.page_id").alias("refers_to"), F.col("kept.url").alias("refers_url"),
                    F.col("kept.record").alias("refers_record")).distinct())


def _field(name: str, value: Column) -> Column:
    """A header line; none where the value is null. Line breaks become blanks.
    A value that ends like a version line gets a blank, which reading takes off."""
    clean = F.regexp_replace(value.cast("string"), "[\\r\\n]+", " ")
    clean = F.regexp_replace(clean, r"(WARC/1\.1 *)\z", "$1 ")
    return F.coalesce(F.concat(F.lit(f"{name}: "), clean, F.lit("\r\n")), F.lit(""))


def _base32_sha1(data: Column) -> Column:
    digits = F.sha1(data)
    parts = [F.lpad(F.conv(F.substring(digits, 10 * k + 1, 10), 16, 32), 8, "0")
             for k in range(4)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV",
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archive(chunks: DataFrame, repeated: DataFrame, path: str, date: str) -> None:
    """Write WARC files to the new folder ``path``.

    Records in ``repeated`` become revisits without a payload, all others
    responses. ``date`` is their WARC-Date, such as 2026-01-31T00:00:00Z.
    """
    if repeated.count() <= BROADCAST_REVISITS:
        repeated = F.broadcast(repeated)
    revisit, first = F.col("payload_digest").isNotNull(), F.col("chunk") == 0
    rows = chunks.join(repeated, "record", "left").where(~revisit | first)
    data = F.when(revisit, F.lit(b"")).otherwise(F.col("data"))
    uri = lambda c: F.concat(F.lit("<urn:uuid:"), F.col(c), F.lit(">"))
    several = ~revisit & ~(first & F.col("last"))
    header = F.concat(
        F.lit(VERSION),
        _field("WARC-Type", F.when(revisit, "revisit").when(first, "response")
               .otherwise("continuation")),
        _field("WARC-Record-ID", F.when(first, uri("record")).otherwise(F.concat(
            F.lit("<urn:uuid:"), F.col("record"), F.lit("#"), F.col("chunk"), F.lit(">")))),
        _field("WARC-Date", F.lit(date)),
        _field("WARC-Target-URI", F.col("url")),
        _field("WARC-Segment-Number", F.when(several, F.col("chunk") + 1)),
        _field("WARC-Segment-Origin-ID", F.when(~first, uri("record"))),
        _field("WARC-Segment-Total-Length", F.when(~first & F.col("last"), F.col("bytes"))),
        _field("WARC-Profile", F.when(revisit, REVISIT_PROFILE)),
        _field("WARC-Refers-To", F.when(revisit, uri("refers_record"))),
        _field("WARC-Refers-To-Target-URI", F.col("refers_url")),
        _field("WARC-Block-Digest", F.concat(F.lit("sha1:"), _base32_sha1(data))),
        _field("WARC-Payload-Digest", F.concat(
            F.lit("sha1:"), F.coalesce("payload_digest", F.when(F.col("last"), F.col("digest"))))),
        _field("Content-Type", F.when(~revisit, "text/html")),
        # Fields of this library: where the payload stands after this record.
        _field("Page-ID", F.col("page_id")), _field("Refers-To-Page-ID", F.col("refers_to")),
        _field("Running-Bytes", F.coalesce("payload_bytes", "bytes")),
        _field("Running-Digest", F.coalesce("payload_digest", "digest")),
        F.lit("Content-Length: "), F.octet_length(data).cast("string"), F.lit("\r\n\r\n"))
    rows.select(F.concat(header.cast("binary"), data).cast("string")).write.option(
        "lineSep", "\r\n\r\n").text(path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The chunk table of the archives at ``path``: ``record, page_id, url,
    record_type, chunk, data, bytes, digest, refers_to, intact``.

    ``intact`` tells whether the bytes have the length and digest that the
    record states.
    """
    lines = spark.read.option("lineSep", VERSION).text(path).where("value <> ''")
    parts = lines.select(F.substring_index("value", "\r\n\r\n", 1).alias("head"),
                         F.col("value").cast("binary").alias("raw"))
    field = lambda name: F.nullif(F.regexp_replace(F.regexp_extract(
        "head", f"(?m)^{name}: (.*?)\r?$", 1), r"(WARC/1\.1 *) \z", "$1"), F.lit(""))
    data = F.expr("substring(raw, octet_length(head) + 5, int(size))")
    return (parts.withColumn("size", field("Content-Length").cast("int"))
            .select(F.regexp_extract(F.coalesce(field("WARC-Segment-Origin-ID"),
                                                field("WARC-Record-ID")),
                                     "uuid:([0-9a-f-]+)", 1).alias("record"),
                    field("Page-ID").cast("long").alias("page_id"),
                    field("WARC-Target-URI").alias("url"), field("WARC-Type").alias("record_type"),
                    (F.coalesce(field("WARC-Segment-Number").cast("int"), F.lit(1)) - 1)
                    .alias("chunk"),
                    data.alias("data"), field("Running-Bytes").cast("long").alias("bytes"),
                    field("Running-Digest").alias("digest"),
                    field("Refers-To-Page-ID").cast("long").alias("refers_to"),
                    field("WARC-Block-Digest").alias("stated"), "size")
            .withColumn("intact", (F.octet_length("data") == F.col("size")) & (
                F.col("stated") == F.concat(F.lit("sha1:"), _base32_sha1(F.col("data")))))
            .drop("stated", "size"))


def summarise(chunks: DataFrame) -> DataFrame:
    """One row per archived page, from its chunks in any order: ``page_id, url,
    payload_bytes, payload_digest, record_type, refers_to, intact``. Payloads
    aren't moved; a page archived twice gives two rows."""
    first = F.col("chunk") == 0
    whole = chunks.groupBy("record").agg(
        F.max(F.when(first, F.struct("page_id", "url", "record_type", "refers_to"))).alias("p"),
        F.max(F.struct("chunk", "bytes", "digest")).alias("end"), F.count_if(first).alias("copies"),
        F.bool_and("intact").alias("intact"),
        F.sum(F.octet_length("data")).alias("read"))
    response = F.col("p.record_type") == "response"
    return (whole.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
            .select("p.page_id", "p.url", F.col("end.bytes").alias("payload_bytes"),
                    F.col("end.digest").alias("payload_digest"), "p.record_type", "p.refers_to",
                    (F.col("intact") & (~response | (F.col("read") == F.col("end.bytes")
                                                     * F.col("copies")))).alias("intact")))
