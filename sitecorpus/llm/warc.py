"""Write pages to WARC archives (ISO 28500) and read them back, deduplicating large payloads.

Each record is a separate gzip member, so an index can reference it by offset. Tasks read and write the archives
directly through PyArrow file systems. Each task attempt uses unique file names, and the folder's manifest lists only
the archives reported by successful tasks, so losing an executor cannot produce partial or duplicate records.
"""

import hashlib
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from typing import Any
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from sitecorpus.llm.arrays import split_batches
from sitecorpus.llm.inputs import deduplicate_by_key
from sitecorpus.runtime import files
from sitecorpus.runtime.shipping import register_module_by_value
from sitecorpus.runtime.skew import lookup_join
from sitecorpus.runtime.staging import stage, store

register_module_by_value(__name__)

ARCHIVE_BYTES = 256 << 20
DEFAULT_CAPTURE_TIME = datetime(1970, 1, 1, tzinfo=UTC)

_MANIFEST = "manifest"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_LEVEL = 3
_READ_BYTES = 1 << 14
_BATCH_BYTES = 4 << 20
_CAPTURE_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "captured_at": pa.timestamp("us", "UTC"),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    time_column: str | None = None,
    min_revisit_bytes: int = 100,
) -> DataFrame:
    """Write one WARC record per page to a new folder and return the manifest (``archive``, ``records``).

    The payload is the full ``html`` encoded as UTF-8. Identical payloads of at least ``min_revisit_bytes`` are
    deduplicated: the lowest ``page_id`` gets a response record and the rest get revisit records. Smaller payloads
    are always written as responses.

    A null ``html`` is treated as empty, a null ``url`` becomes ``about:blank``, and spaces and control characters in
    URLs are percent-encoded. Missing timestamps default to `DEFAULT_CAPTURE_TIME`. Rows with a null ``page_id`` are
    dropped, duplicate IDs keep the row with the minimum ``html``, and other columns are ignored. Empty input produces
    an empty manifest.
    """
    spark = pages.sparkSession
    capture_time = F.unix_seconds(time_column) if time_column else F.lit(None)
    pages = pages.select(
        F.col("page_id").cast("bigint"),
        "url",
        "html",
        F.coalesce(capture_time, F.lit(0)).alias("time"),
    )
    pages = deduplicate_by_key(pages, "page_id", "html").selectExpr(
        "page_id",
        "url",
        "time",
        "binary(coalesce(html, '')) AS payload",
        "sha2(payload, 256) AS digest",
    )
    originals = (
        pages.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.expr("min(struct(page_id, url, time)) AS original"),
            F.expr("count(*) AS copies"),
        )
        .where("copies > 1")
        .drop("copies")
    )
    records = lookup_join(
        pages, stage(originals), ["digest"], "left", split_by="page_id"
    )
    write_partition = partial(
        _write,
        folder=files.get_qualified_uri(spark, folder),
        crawl=uuid4().hex,
        limit=ARCHIVE_BYTES,
    )
    return store(
        records.mapInArrow(write_partition, "archive string, records long"),
        f"{folder}/{_MANIFEST}",
    )


def read_captures(
    spark: SparkSession, folder: str, payloads: bool = False
) -> DataFrame:
    """Return one row per WARC record in ``folder``, with the ``offset`` and ``length`` of its gzip member.

    Payloads are validated against their digests, and a corrupt archive fails the job. If ``payloads`` is true, an
    extra column holds the response payloads. Revisit records report the size and digest of the original payload.
    """
    manifest = spark.read.schema("archive string").parquet(f"{folder}/{_MANIFEST}")
    schema = (
        _CAPTURE_SCHEMA.append(pa.field("payload", pa.binary()))
        if payloads
        else _CAPTURE_SCHEMA
    )
    read_partition = partial(
        _read, folder=files.get_qualified_uri(spark, folder), schema=schema
    )
    return manifest.repartitionByRange(max(manifest.count(), 1), "archive").mapInArrow(
        read_partition, from_arrow_schema(schema)
    )


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``page_id``, ``url``, ``captured_at`` and ``html`` for every archived page, resolving revisit records."""
    captures = stage(read_captures(spark, folder, payloads=True))
    bodies = captures.where("refers_to IS NULL").selectExpr(
        "page_id AS holder", "string(payload) AS html"
    )
    page_refs = captures.selectExpr(
        "page_id", "url", "captured_at", "coalesce(refers_to, page_id) AS holder"
    )
    return lookup_join(page_refs, bodies, ["holder"], "left", split_by="page_id").drop(
        "holder"
    )


def _get_record_identity(page: dict[str, Any], crawl: str) -> tuple[str, str, str]:
    """Return the WARC record ID, target URI and date for a page."""
    return (
        f"<urn:sitecorpus:{crawl}:{page['page_id']}>",
        quote(page["url"] or "about:blank", safe="%/:?#[]@!$&'()*+,;="),
        datetime.fromtimestamp(page["time"], UTC).isoformat().replace("+00:00", "Z"),
    )


def _build_warc_record(page: dict[str, Any], crawl: str) -> bytes:
    payload = page["payload"]
    original = page["original"]
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    fields = {"WARC-Type": "response"}
    fields.update(
        zip(
            ("WARC-Record-ID", "WARC-Target-URI", "WARC-Date"),
            _get_record_identity(page, crawl),
        )
    )
    if original and original["page_id"] != page["page_id"]:
        fields["WARC-Type"] = "revisit"
        fields["WARC-Profile"] = (
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        )
        refers_to_fields = (
            "WARC-Refers-To",
            "WARC-Refers-To-Target-URI",
            "WARC-Refers-To-Date",
        )
        fields.update(zip(refers_to_fields, _get_record_identity(original, crawl)))
    else:
        block += payload
    fields["WARC-Payload-Digest"] = f"sha256:{page['digest']}"
    fields["Content-Type"] = "application/http; msgtype=response"
    fields["Content-Length"] = str(len(block))
    header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), block)


def _write(
    batches: Iterator[pa.RecordBatch], folder: str, crawl: str, limit: int
) -> Iterator[pa.RecordBatch]:
    file_system, path = FileSystem.from_uri(folder)
    pages = (
        page
        for batch in split_batches(batches, "payload")
        for page in batch.to_pylist()
    )
    for first_page in pages:
        archive_name = f"{uuid4().hex}.warc.gz"
        record_count = 0
        with file_system.open_output_stream(
            f"{path}/{archive_name}", compression=None, buffer_size=_BATCH_BYTES
        ) as archive:
            for page in chain([first_page], pages):
                archive.write(
                    zlib.compress(
                        _build_warc_record(page, crawl), _GZIP_LEVEL, _GZIP_WBITS
                    )
                )
                record_count += 1
                if archive.tell() >= limit:
                    break
        yield pa.record_batch({"archive": [archive_name], "records": [record_count]})


def _iter_gzip_members(archive: pa.NativeFile) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member."""
    offset, pending = 0, b""
    while pending := pending or archive.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = []
        length = 0
        while not decompressor.eof:
            if not pending:
                raise ValueError(f"the record at byte {offset} is cut off")
            chunks.append(decompressor.decompress(pending))
            length += len(pending) - len(decompressor.unused_data)
            pending = (
                decompressor.unused_data
                if decompressor.eof
                else archive.read(_READ_BYTES)
            )
        yield offset, length, b"".join(chunks)
        offset += length


def _parse_message(data: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC record or HTTP response into its headers, keyed by lowercase name, and its body."""
    header, _, body = data.partition(b"\r\n\r\n")
    fields = (line.partition(":") for line in header.decode().split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in fields}, body


def _parse_page_id(record_id: str | None) -> int | None:
    return int(record_id.rstrip(">").rpartition(":")[2]) if record_id else None


def _parse_capture(record: bytes) -> dict[str, Any]:
    warc_headers, body = _parse_message(record)
    http_headers, payload = _parse_message(body[: int(warc_headers["content-length"])])
    digest = warc_headers["warc-payload-digest"].removeprefix("sha256:")
    is_response = warc_headers["warc-type"] == "response"
    if is_response and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(
            f"the payload of {warc_headers['warc-record-id']} does not match its digest"
        )
    return {
        "page_id": _parse_page_id(warc_headers["warc-record-id"]),
        "url": warc_headers["warc-target-uri"],
        "captured_at": datetime.fromisoformat(warc_headers["warc-date"]),
        "record_type": warc_headers["warc-type"],
        "refers_to": _parse_page_id(warc_headers.get("warc-refers-to")),
        "payload_bytes": (
            len(payload) if is_response else int(http_headers["content-length"])
        ),
        "payload_digest": digest,
        "payload": payload if is_response else None,
    }


def _read(
    batches: Iterator[pa.RecordBatch], folder: str, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    file_system, path = FileSystem.from_uri(folder)
    for archive_name in (
        name for batch in batches for name in batch["archive"].to_pylist()
    ):
        captures, batch_bytes = [], 0
        with file_system.open_input_stream(
            f"{path}/{archive_name}", compression=None, buffer_size=_BATCH_BYTES
        ) as archive:
            try:
                for offset, length, record in _iter_gzip_members(archive):
                    captures.append(
                        _parse_capture(record)
                        | {"archive": archive_name, "offset": offset, "length": length}
                    )
                    if (batch_bytes := batch_bytes + len(record)) >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(captures, schema)
                        captures, batch_bytes = [], 0
            except (KeyError, ValueError, zlib.error) as error:
                raise ValueError(
                    f"{folder}/{archive_name} is damaged: {error}"
                ) from error
        yield pa.RecordBatch.from_pylist(captures, schema)
