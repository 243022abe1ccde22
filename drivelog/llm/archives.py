"""Web archives (WARC 1.1) in which equal payloads are stored once.

Headers are grouped by payload digest to find the original of each payload. The captures are then
joined with their originals: an original becomes a response record with its payload, any other
capture of it a revisit record that refers to it. Every record is a gzip member of its own, as WARC
readers expect, so one can be read at its offset without the rest of its file. Archives are written
and read by Spark, so they can lie in any store that Spark reaches.

Defined cases: a null payload is an empty one; payloads shorter than ``least_bytes`` are always
stored; of equal captures the one with the largest key is the original, and repeated rows of it
are responses too; a null address is left out of the header; an empty table gives archives
without records; other columns are ignored, whatever their names; a very long payload makes its
file that much longer.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Payloads below this size are cheaper to store than to refer to.
LEAST_BYTES = 1000
#: Bytes of records that are written at once, and how many such blocks make a file.
BLOCK_BYTES, BLOCKS = 4_000_000, 8
#: Parts over which the captures of one payload are spread.
PARTS = 32
CRLF = "\r\n"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORDS = "key string, url string, record_type string, payload_bytes long, payload_digest string, refers_to string, payload string"


def resolve_revisits(captures: DataFrame, least_bytes: int = LEAST_BYTES) -> DataFrame:
    """Captures (``key``, ``url``, ``payload``) with their digest, size, record type and original."""
    captures = captures.select("key", "url", F.coalesce("payload", F.lit("")).alias("payload")).withColumns(
        {"payload_digest": F.sha1(F.col("payload").cast("binary")), "payload_bytes": F.octet_length("payload").cast("long")}
    )
    large = F.col("payload_bytes") >= least_bytes
    originals = (
        captures.where(large)
        .groupBy("payload_digest")
        .agg(F.max("key").alias("original"), F.count(F.lit(1)).alias("captures"))
        .where("captures > 1")
        .select("payload_digest", "original", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part"))
    )
    # A payload may have very many captures, so they are joined with copies of its original in several parts.
    parted = captures.where(large).withColumn("part", F.pmod(F.xxhash64("key"), F.lit(PARTS)).cast("int"))
    joined = parted.join(originals, ["payload_digest", "part"], "left").drop("part")
    small = captures.where(~large).withColumn("original", F.lit(None).cast(captures.schema["key"].dataType))
    revisit = F.col("original").isNotNull() & ~F.col("key").eqNullSafe(F.col("original"))
    return joined.unionByName(small).select(
        "key",
        "url",
        "payload",
        "payload_bytes",
        "payload_digest",
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.when(revisit, F.col("original")).alias("refers_to"),
    )


def _record_id(key: Column) -> Column:
    return F.concat(F.lit("<urn:x-capture:"), F.coalesce(key.cast("string"), F.lit("")), F.lit(">"))


def write_archives(captures: DataFrame, path: str, date: str = "2024-01-01T00:00:00Z") -> None:
    """Write resolved captures as WARC files of gzipped records under ``path``, headers made anew."""
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "),
        F.col("payload_bytes").cast("string"),
        F.lit(CRLF * 2),
    )
    is_revisit = F.col("record_type") == "revisit"
    block = F.concat(http, F.when(is_revisit, "").otherwise(F.col("payload")))
    header = F.concat_ws(  # leaves out what is null
        CRLF,
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.col("record_type")),
        F.concat(F.lit("WARC-Record-ID: "), _record_id(F.col("key"))),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\r\n]+", " ")),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("payload_digest")),
        F.when(is_revisit, F.lit(f"WARC-Profile: {IDENTICAL}")),
        F.when(is_revisit, F.concat(F.lit("WARC-Refers-To: "), _record_id(F.col("refers_to")))),
        F.lit("Content-Type: application/http;msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length("block").cast("string")),
    )
    record = F.concat(header, F.lit(CRLF * 2), F.col("block"), F.lit(CRLF * 2))
    blocks = captures.withColumn("block", block).select(record.alias("record")).mapInArrow(_compressed, "members binary")
    # Spark's text writer writes bytes as they are and a line end after each value; here that is a zero byte.
    blocks.select(F.col("members").cast("string")).write.options(lineSep="\0", maxRecordsPerFile=BLOCKS).text(path)


def _compressed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of gzip members, one for each record, without the zero byte that ends each block.

    A member ends with the highest byte of its record's size, which is zero below 16 MB. A longer
    record ends its block, and the zero byte after it is padding, which gzip readers skip.
    """
    block = lambda members: pa.RecordBatch.from_arrays([pa.array([b"".join(members)], pa.binary())], ["members"])
    for batch in batches:
        members, size = [], 0
        for record in batch["record"]:
            member = gzip.compress(record.as_py().encode(), 6, mtime=0)
            members.append(member)
            size += len(member)
            if size >= BLOCK_BYTES or member[-1]:
                yield block(_without_last_zero(members))
                members, size = [], 0
        if members:
            yield block(_without_last_zero(members))


def _without_last_zero(members: list[bytes]) -> list[bytes]:
    return members if members[-1][-1] else [*members[:-1], members[-1][:-1]]


def read_records(archive: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record of an open archive, one record in memory at a time."""
    while line := archive.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:60]!r}")
        fields = _fields(archive)
        yield fields, archive.read(int(fields["content-length"]))


def _fields(source: BinaryIO) -> dict[str, str]:
    found = {}
    while line := source.readline().strip():
        name, _, value = line.decode().partition(":")
        found[name.lower()] = value.strip()
    return found


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One row for each record under ``path``: key, url, type, payload size and digest, original, payload.

    Size and digest of a response are those of the payload found in it; a payload that does not
    match its header's digest is an error. A revisit has those of the payload it refers to.
    """

    def row(fields: dict[str, str], block: bytes) -> tuple:
        source = io.BytesIO(block)
        source.readline()
        http, payload = _fields(source), source.read()
        key = lambda name: fields[name][len("<urn:x-capture:") : -1] if name in fields else None
        digest, kind = fields["warc-payload-digest"].removeprefix("sha1:"), fields["warc-type"]
        if kind == "revisit":
            return key("warc-record-id"), fields.get("warc-target-uri"), kind, int(http["content-length"]), digest, key("warc-refers-to"), None
        if hashlib.sha1(payload).hexdigest() != digest:
            raise ValueError(f"damaged payload in {fields['warc-record-id']}")
        text = payload.decode() if payloads else None
        return key("warc-record-id"), fields.get("warc-target-uri"), kind, len(payload), digest, None, text

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = pa.schema([(f.split()[0], {"long": pa.int64()}.get(f.split()[1], pa.string())) for f in RECORDS.split(", ")])
        for batch in batches:
            for content in batch["content"]:
                rows, size = [], 0
                with gzip.GzipFile(fileobj=io.BytesIO(content.as_py())) as archive:
                    for fields, block in read_records(archive):
                        rows.append(row(fields, block))
                        size += len(block) if payloads else 1000
                        if size > 4_000_000:
                            yield _batch(rows, kinds)
                            rows, size = [], 0
                yield _batch(rows, kinds)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.txt").load(path).select("content")
    return files.mapInArrow(run, RECORDS)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)
