"""WARC archives: write records, read them back, and assemble captures.

One visit to a page leaves several records: the request, the response (or a
revisit record if the same payload is already stored) and metadata. They name each
other as concurrent, which is what puts a capture together again.

Archives are read and written by Spark's text source, so any file system works and
large plain files are split. Records are told apart by the version line that
begins the next one; the writer never lets that line occur inside a payload.
"""

from __future__ import annotations

from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION = "WARC/1.1"
VERSIONS = "WARC/1."  # how the version line of every known version begins
GAP = "\r\n\r\n"  # between a record's header and its block, and after the block
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

RECORD = ("record_type string, record_id string, concurrent_to array<string>, refers_to string, target_uri string, date string, "
          "http_header string, payload binary, payload_bytes long, payload_digest string, damaged boolean")


def base32_sha1(data: Column) -> Column:
    """SHA-1 of binary data in upper-case base32, as archives state it."""
    code = F.sha1(data)
    groups = [F.conv(F.substring(code, 5 * i + 1, 5), 16, 10).cast("int") for i in range(8)]
    return F.concat(*(F.substring(F.lit(BASE32), F.shiftright(g, shift).bitwiseAND(31) + 1, F.lit(1)) for g in groups for shift in (15, 10, 5, 0)))


def mark_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Add ``payload_digest, payload_bytes, record_type, refers_to`` to rows with ``page_id`` and a binary ``payload``.

    Of equal payloads of at least ``least_bytes`` bytes, the one with the smallest
    page_id is the response and the others are revisits of it; smaller payloads are all
    responses. Rows that repeat a page_id repeat its answer. A null payload is empty."""
    payload = F.coalesce("payload", F.lit(b""))
    marked = pages.withColumns({"payload": payload, "payload_digest": base32_sha1(payload), "payload_bytes": F.octet_length(payload).cast("long")})
    firsts = marked.where(F.col("payload_bytes") >= least_bytes).groupBy(F.col("payload_digest").alias("_digest")).agg(F.min("page_id").alias("_first"))
    revisit = F.coalesce(F.col("page_id") != F.col("_first"), F.lit(False))
    return (marked.join(firsts, (F.col("payload_digest") == F.col("_digest")) & (F.col("payload_bytes") >= least_bytes), "left")
            .withColumns({"record_type": F.when(revisit, "revisit").otherwise("response"), "refers_to": F.when(revisit, F.col("_first"))})
            .drop("_digest", "_first"))


def write_archive(records: DataFrame, path: str) -> None:
    """Write ``record_type, record_id, concurrent_to, refers_to, target_uri, date, payload_digest, http_header, payload`` as compressed WARC files.

    ``http_header`` is the start line and headers without the blank line; records
    without one hold their payload alone. A payload that contains the version text is
    sent in chunks that cut it, as HTTP allows, or is refused if it has no HTTP header."""
    def line(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), F.regexp_replace(value.cast("string"), r"[\r\n]+", " "))

    text, half = F.coalesce(F.col("payload").cast("string"), F.lit("")), len(VERSIONS) // 2
    pieces = F.split(text, VERSIONS.replace(".", r"\."), -1)
    joined = F.transform(pieces, lambda p, i: F.concat(F.when(i > 0, VERSIONS[half:]).otherwise(""), p, F.when(i < F.size(pieces) - 1, VERSIONS[:half]).otherwise("")))
    chunks = F.concat(F.array_join(F.transform(joined, lambda c: F.concat(F.hex(F.octet_length(c)), F.lit("\r\n"), c, F.lit("\r\n"))), ""), F.lit(f"0{GAP}"))
    cut = text.contains(VERSIONS)
    safe = F.when(~cut, text).when(F.col("http_header").isNotNull(), chunks).otherwise(F.raise_error(F.lit("a payload without HTTP header contains the version text")))
    header = F.concat("http_header", F.when(cut, "\r\nTransfer-Encoding: chunked").otherwise(""), F.lit(GAP))
    block = F.concat(F.coalesce(header, F.lit("")), safe)
    fields = F.concat_ws("\r\n", F.lit(VERSION), line("WARC-Type", F.col("record_type")), line("WARC-Record-ID", F.col("record_id")),
                         line("WARC-Date", F.col("date")), line("WARC-Target-URI", F.col("target_uri")), line("WARC-Concurrent-To", F.col("concurrent_to")),
                         line("WARC-Refers-To", F.col("refers_to")), line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
                         line("Content-Length", F.octet_length("block")))
    records.withColumn("block", block).select(F.concat(fields, F.lit(GAP), "block").alias("value")).write.option("lineSep", GAP).option("compression", "gzip").text(path)


def _headers(head: bytes) -> list[tuple[str, str]]:
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n"))
    return [(name.strip().lower(), value.strip()) for name, colon, value in pairs if colon]


def _unchunked(data: bytes) -> bytes:
    parts = []
    while data:
        size, _, data = data.partition(b"\r\n")
        n = int(size.split(b";")[0], 16)
        if not n:
            break
        parts.append(data[:n])
        data = data[n + 2:]
    return b"".join(parts)


def parse_record(data: bytes) -> tuple:
    """Fields of one record (see ``RECORD``), given with the whole version line or the end of it."""
    head, _, rest = data.partition(b"\r\n")[2].partition(GAP.encode())
    pairs = _headers(head)
    fields = dict(pairs)
    length = fields.get("content-length", "")
    size = int(length) if length.isdigit() else len(rest)
    kind, payload, http = fields.get("warc-type"), rest[:size], None
    size_stated = None
    if kind in ("request", "response", "revisit") and payload.startswith((b"HTTP/", b"GET ", b"POST ", b"HEAD ")):
        start, _, payload = payload.partition(GAP.encode())
        http, own = start.decode("utf-8", "replace"), dict(_headers(start))
        if "chunked" in own.get("transfer-encoding", "").lower():
            payload = _unchunked(payload)
        size_stated = int(own["content-length"]) if own.get("content-length", "").isdigit() else None
    revisit = kind == "revisit"
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") if revisit else b32encode(sha1(payload).digest()).decode()
    damaged = not length.isdigit() or len(rest) < size or bool(rest[size:].strip())
    return (kind, fields.get("warc-record-id"), [v for k, v in pairs if k == "warc-concurrent-to"], fields.get("warc-refers-to"), fields.get("warc-target-uri"),
            fields.get("warc-date"), http, payload, size_stated if revisit else len(payload), digest, damaged)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """All records of the WARC files at ``path``, one row each.

    A revisit states the size and digest of the payload it refers to; for the
    others both are taken from the payload itself. A record whose block does not have
    its stated length is marked ``damaged``."""
    names = [part.split()[0] for part in RECORD.split(", ")]
    kinds = [pa.string(), pa.string(), pa.list_(pa.string()), *[pa.string()] * 4, pa.binary(), pa.int64(), pa.string(), pa.bool_()]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, 256):
                rows = [parse_record(x) for x in batch.column(0).slice(begin, 256).to_pylist() if x.strip()]
                yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], names=names)

    lines = spark.read.option("lineSep", f"{GAP}{VERSIONS}").text(path)
    return lines.select(F.col("value").cast("binary")).mapInArrow(parse, RECORD)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: ``capture_id, response, requests, metadata``.

    ``response`` is the response, revisit or resource record. Requests and metadata
    belong to the record that they name as concurrent or that names them, also where
    a metadata record names only its request. ``requests`` and ``metadata`` list all their
    records in order. A request without response gives a capture with a null ``response``. Records
    without an id should not occur; each of them is a capture of its own."""
    record = F.struct(*records.columns)
    main = F.col("record_type").isin("response", "revisit", "resource")
    responses = records.where(main).select(F.col("record_id").alias("capture_id"), record.alias("response"))
    parts = records.where(~main)
    named = responses.select(F.explode("response.concurrent_to").alias("record_id"), F.col("capture_id").alias("name"))
    links = parts.select("record_id", F.explode("concurrent_to").alias("name")).union(named).distinct()
    direct = links.join(responses.select(F.col("capture_id").alias("name")).distinct(), "name").groupBy("record_id").agg(F.min("name").alias("direct"))
    # Where a part belongs as far as it says itself; others may name it instead of the response.
    own = parts.select("record_id", F.array_min("concurrent_to").alias("named")).dropDuplicates(["record_id"]).join(direct, "record_id", "left")
    own = own.select("record_id", "direct", "named", F.coalesce("direct", "named", "record_id").alias("own"))
    through = links.join(own.select(F.col("record_id").alias("name"), "own"), "name").groupBy("record_id").agg(F.min("own").alias("through"))
    places = own.join(through, "record_id", "left").select("record_id", F.coalesce("direct", "through", "own").alias("capture_id"))

    def listed(kind: str) -> Column:
        return F.array_sort(F.collect_list(F.when(F.col("record_type") == kind, F.col("part"))))

    placed = parts.select("record_id", "record_type", record.alias("part")).join(places, "record_id", "left")
    sides = placed.groupBy("capture_id").agg(listed("request").alias("requests"), listed("metadata").alias("metadata"))
    return responses.join(sides, "capture_id", "full")
