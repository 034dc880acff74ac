"""Write and read WARC 1.1 archives with one gzip member per record, deduplicating payloads on write.

Both the writer and the sequential reader stream, so a task processes one record at a time regardless of file size.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ticketlake.llm.columns import digest
from ticketlake.llm.execution import (
    skew_aware_join,
    checkpoint_and_free_shuffles,
    use_small_batches,
)
from ticketlake.llm.storage import open_seekable, open_stream, published
from ticketlake.operators.skew import salted_join
from ticketlake.sources import files

RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "fault": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to_id": pa.string(),
        "date": pa.string(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "payload_digest": pa.string(),
        "http_headers": pa.string(),
        "payload": pa.binary(),
        "stored_bytes": pa.int64(),
    }
)

# The WARC profile URI for a revisit record whose payload is identical to the original's.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_READ_BYTES = 1 << 16
_BATCH_BYTES = 4 << 20


def write_archives(
    pages_df: DataFrame,
    output_dir: str,
    *,
    captured_at: datetime | None = None,
    revisit_from_bytes: int = 0,
    archive_bytes: int = 1 << 30,
) -> DataFrame:
    """Write one WARC record per row and return the ``archive``, ``records`` and ``bytes`` of each file.

    Reads ``page_id``, ``url`` and ``html``; other columns are ignored. A null ``html`` becomes an empty payload
    and a null ``url`` becomes ``about:blank``.

    Payloads of at least ``revisit_from_bytes`` are deduplicated: the row with the lowest ``page_id`` (nulls last) is
    written as a response and its duplicates as revisits. Rows tied for the lowest ID are all written as responses
    with the same record ID. The writer rolls over to a new archive at ``archive_bytes``; empty input writes none.

    Raises FileExistsError if ``output_dir`` exists and is not empty.
    """
    spark = pages_df.sparkSession
    if files.list_dir(spark, output_dir):
        raise FileExistsError(output_dir)
    use_small_batches(spark)
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    payloads_df = pages_df.select(
        "page_id", "url", payload.alias("payload"), digest(payload).alias("key")
    )
    by_digest = payloads_df.where(F.length("payload") >= revisit_from_bytes).groupBy(
        "key"
    )
    duplicates_df = by_digest.agg(
        F.min("page_id").alias("original"), F.count("*").alias("rows")
    ).where("rows > 1")
    joined_df = skew_aware_join(
        payloads_df, duplicates_df.drop("rows"), ["key"], ["page_id", "url"], "left"
    )

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = (
            gzip.compress(_serialize_record(page, warc_date), 6, mtime=0)
            for batch in batches
            for page in batch.to_pylist()
        )
        for file_index, first_member in enumerate(members):
            path = f"{output_dir}/part-{TaskContext.get().partitionId():06}-{file_index:04}.warc.gz"
            record_count = 0
            bytes_written = 0
            with published(path) as stream:
                for member in chain([first_member], members):
                    record_count, bytes_written = (
                        record_count + 1,
                        bytes_written + stream.write(member),
                    )
                    if bytes_written >= archive_bytes:
                        break
            yield pa.record_batch(
                {"archive": [path], "records": [record_count], "bytes": [bytes_written]}
            )

    # Sort within partitions so that a retried task writes identical files.
    sorted_df = joined_df.sortWithinPartitions("page_id", "key", "url").drop("key")
    archives_df = checkpoint_and_free_shuffles(
        sorted_df.mapInArrow(
            write_partition, "archive string, records long, bytes long"
        )
    )
    files.write_json(spark, f"{output_dir}/_SUCCESS", {"captured_at": warc_date})
    return archives_df


def read_archives(
    spark: SparkSession, path: str, *, max_record_bytes: int = 256 << 20
) -> DataFrame:
    """Read the archives in a directory or glob, returning one ``RECORD_SCHEMA`` row per gzip member.

    Each file is read by a single task. ``payload`` is the HTTP body, or the whole block for non-HTTP records, and
    ``payload_digest`` is its base32 SHA-1. A revisit has a null payload and reports its declared digest.
    Corrupt data never fails the read: the member produces a row with ``fault`` set to ``gzip``, ``too_large``,
    ``header``, ``length``, ``block_digest`` or ``payload_digest``.

    Records larger than ``max_record_bytes`` are validated by streaming. A valid one gets the fault ``too_large``
    and omits only ``payload``, whose size is in ``stored_bytes``. Its headers must fit within the limit.
    """

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive_path in chain.from_iterable(
            batch["path"].to_pylist() for batch in batches
        ):
            rows, buffered_bytes = [], 0
            with open_stream(archive_path) as stream:
                for offset, content, fault in _iter_gzip_members(
                    stream, max_record_bytes
                ):
                    if fault == "too_large":
                        fields = _parse_large_record(
                            archive_path, offset, max_record_bytes
                        )
                    else:
                        fields = {"fault": fault} if fault else _parse_record(content)
                    rows.append({"archive": archive_path, "offset": offset} | fields)
                    buffered_bytes += len(content) + len(archive_path)
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                        rows, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)

    return (
        spark.read.format("binaryFile")
        .load(path)
        .select("path")
        .mapInArrow(read_partition, from_arrow_schema(RECORD_SCHEMA))
    )


def catalogue(records_df: DataFrame) -> DataFrame:
    """Return the metadata of the records from ``read_archives``, with revisits resolved to their responses.

    ``payload_bytes`` is the full payload size, and ``refers_to`` is the ``page_id`` of a revisit's response.
    Both are null for a revisit whose response is missing or corrupt. The ``too_large`` fault is cleared because
    payloads are dropped.
    """
    metadata_df = checkpoint_and_free_shuffles(
        records_df.replace("too_large", None, "fault").drop("payload", "http_headers")
    )
    responses = metadata_df.where("record_type = 'response' AND fault IS NULL").groupBy(
        F.col("record_id").alias("target")
    )
    responses = responses.agg(
        F.min("page_id").alias("original"),
        F.min("stored_bytes").alias("original_bytes"),
    )
    # Fall back to the record's own ID so that non-revisits do not skew the join on a null key.
    keyed_df = metadata_df.withColumn("target", F.coalesce("refers_to_id", "record_id"))
    joined_df = salted_join(
        keyed_df, responses, ["target"], ["archive", "offset"], "left"
    )
    is_revisit = F.col("record_type") == "revisit"
    return joined_df.select(
        *metadata_df.drop("stored_bytes").columns,
        F.when(is_revisit, F.col("original_bytes"))
        .otherwise(F.col("stored_bytes"))
        .alias("payload_bytes"),
        F.when(is_revisit, F.col("original")).alias("refers_to"),
    )


def _sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _serialize_record(page: dict, warc_date: str) -> bytes:
    payload = page["payload"]
    payload_digest = _sha1_base32(page["payload"])
    is_revisit = page["original"] not in (None, page["page_id"])

    def make_record_id(page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id} {payload_digest} {warc_date}').urn}>"

    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}"
    block = http_headers.encode() + _BLANK_LINE + (b"" if is_revisit else payload)
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page["page_id"]),
        "WARC-Date": warc_date,
        "WARC-Target-URI": re.sub(
            r"[^!-~]+", lambda match: quote(match[0]), page["url"] or "about:blank"
        ),
        "WARC-Page-ID": page["page_id"],
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE if is_revisit else None,
        "WARC-Refers-To": make_record_id(page["original"]) if is_revisit else None,
        "WARC-Payload-Digest": f"sha1:{payload_digest}",
        "WARC-Block-Digest": f"sha1:{_sha1_base32(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return b"".join([header.encode(), _BLANK_LINE, block, _BLANK_LINE])


def _iter_gzip_members(
    stream: BinaryIO, max_bytes: int
) -> Iterator[tuple[int, bytes, str | None]]:
    """Yield the offset, content and fault of each gzip member.

    A corrupt byte range is reported once, and reading resumes at the next gzip header.
    """
    offset, pending, in_corrupt_range = 0, b"", False
    while pending := pending or stream.read(_READ_BYTES):
        decompressor = zlib.decompressobj(wbits=31)
        raw_chunks = []
        decompressed_chunks = []
        size = 0
        start = offset
        try:
            while not decompressor.eof and (
                chunk := pending[:_READ_BYTES] or stream.read(_READ_BYTES)
            ):
                pending, offset = pending[_READ_BYTES:], offset + len(chunk)
                if max(size, offset - start - _READ_BYTES) > max_bytes:
                    raw_chunks, decompressed_chunks = [], []
                raw_chunks.append(chunk)
                decompressed_chunks.append(decompressor.decompress(chunk))
                size += len(decompressed_chunks[-1])
            is_complete = decompressor.eof
        except zlib.error:
            is_complete = False
        if is_complete:
            unused = decompressor.unused_data
            yield (
                (start, b"", "too_large")
                if size > max_bytes
                else (start, b"".join(decompressed_chunks), None)
            )
        else:
            # The decompressor may have read into valid members, so rescan the consumed bytes for a header.
            unused = b"".join(raw_chunks)[1:]
            magic_index = unused.find(_GZIP_MAGIC)
            unused = unused[magic_index if magic_index >= 0 else 1 - len(_GZIP_MAGIC) :]
            if not in_corrupt_range:
                yield start, b"", "gzip"
        pending = unused + pending
        offset = offset - len(unused)
        in_corrupt_range = not is_complete


def _parse_large_record(archive_path: str, offset: int, max_bytes: int) -> dict:
    """Parse a record too large to buffer by re-reading its gzip member, which is known to be complete."""

    def iter_decompressed_chunks(stream: BinaryIO) -> Iterator[bytes]:
        decompressor = zlib.decompressobj(wbits=31)
        while not decompressor.eof and (
            raw_chunk := decompressor.unconsumed_tail or stream.read(_READ_BYTES)
        ):
            yield decompressor.decompress(raw_chunk, _BATCH_BYTES)

    with open_seekable(archive_path) as stream:
        stream.seek(offset)
        chunks, prefix = iter_decompressed_chunks(stream), b""
        for chunk in chunks:
            prefix += chunk
            if prefix.count(_BLANK_LINE) >= 2 or len(prefix) > max_bytes:
                break
        return (
            {"fault": "too_large"} | _parse_record(prefix, chunks) | {"payload": None}
        )


def _parse_record(content: bytes, remaining_chunks: Iterable[bytes] = ()) -> dict:
    """A record's columns. The block ends where its Content-Length says, whatever it contains.

    ``content`` holds at least the headers. What follows in ``more`` is measured and checked, but not kept.
    """
    header, separator, body = content.partition(_BLANK_LINE)
    version, *lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split(
        "\r\n"
    )
    fields = {
        name.strip().lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    length = _parse_int64(fields.get("content-length", ""))
    if not separator or not version.startswith("WARC/") or length is None or length < 0:
        return {"fault": "header"}
    row = {
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "refers_to_id": fields.get("warc-refers-to"),
        "date": fields.get("warc-date"),
        "url": fields.get("warc-target-uri"),
        "page_id": _parse_int64(fields.get("warc-page-id", "")),
    }
    http_headers, payload = None, body[:length]
    if fields.get("content-type", "").startswith("application/http"):
        http_headers, separator, payload = payload.partition(_BLANK_LINE)
    payload_start = min(length, len(body)) - len(payload)
    declared_digest = fields.get("warc-payload-digest", "")
    block_hasher = _DigestAccumulator(fields.get("warc-block-digest", ""))
    payload_hasher = _DigestAccumulator(declared_digest, "sha1")
    bytes_read, trailer = 0, b""
    for chunk in chain([body], remaining_chunks):
        block = memoryview(chunk)[: max(length - bytes_read, 0)]
        block_hasher.update(block)
        payload_hasher.update(block[max(payload_start - bytes_read, 0) :])
        bytes_read = bytes_read + len(chunk)
        trailer = (trailer + chunk[len(block) :])[: len(_BLANK_LINE) + 1]
    if trailer != _BLANK_LINE:
        return row | {"fault": "length"}
    if not block_hasher.fit():
        return row | {"fault": "block_digest"}
    if not separator and payload_start < length:
        return row | {"fault": "header"}
    if http_headers is not None:
        row["http_headers"] = http_headers.decode("latin-1")
    if row["record_type"] == "revisit":
        return row | {
            "payload_digest": declared_digest.partition(":")[2].upper() or None
        }
    if not payload_hasher.fit():
        return row | {"fault": "payload_digest"}
    actual_digest = base64.b32encode(payload_hasher.hashes["sha1"].digest()).decode()
    return row | {
        "payload_digest": actual_digest,
        "payload": payload,
        "stored_bytes": length - payload_start,
    }


def _parse_int64(text: str) -> int | None:
    return (
        int(text)
        if re.fullmatch("-?[0-9]{1,19}", text) and -(1 << 63) <= int(text) < 1 << 63
        else None
    )


class _DigestAccumulator:
    """Incrementally hash data with the algorithm in ``declared_digest`` (e.g. ``sha1:...``) and ``extra_algorithms``."""

    def __init__(self, declared_digest: str, *extra_algorithms: str) -> None:
        algorithm, _, value = declared_digest.lower().partition(":")
        self.algorithm = algorithm.replace("-", "")
        self.value = value.rstrip("=")
        supported_algorithms = {self.algorithm, *extra_algorithms} & {
            "md5",
            "sha1",
            "sha256",
            "sha512",
        }
        self.hashes = {name: hashlib.new(name) for name in supported_algorithms}

    def update(self, data: memoryview) -> None:
        for hasher in self.hashes.values():
            hasher.update(data)

    def fit(self) -> bool:
        """Return whether the declared base32 or hex digest matches. Missing digests and unsupported algorithms pass."""
        if self.algorithm not in self.hashes:
            return True
        actual_digest = self.hashes[self.algorithm].digest()
        return self.value in (
            actual_digest.hex(),
            base64.b32encode(actual_digest).decode().lower().rstrip("="),
        )
