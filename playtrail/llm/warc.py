"""Read and write WARC 1.1 archives with payload deduplication.

Each record is a separate gzip member, so an index can address it by offset. When executors can access the
folder directly, tasks stream archives and buffer only a few records at a time. On other Hadoop file systems,
I/O falls back to Spark's writer and reader, and a task must load a whole archive into memory to read it.
"""

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain, groupby, islice
from operator import itemgetter
from string import punctuation
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playtrail.llm.corpus import (
    CHUNK_BYTES,
    CHUNK_ROWS,
    arrow_schema,
    to_record_batch,
    stored,
    text_bytes,
    iter_row_chunks,
)
from playtrail.operators.joins import lookup_join, skew_join
from playtrail.session import get_shuffle_partitions
from playtrail.sources import files
from playtrail.sources.task_files import (
    BUFFER_BYTES,
    can_open,
    resolve_arrow_path,
    whole_file,
)

MIN_REVISIT_BYTES = 100
ARCHIVE_BYTES = 128 << 20
UNKNOWN_TIME = datetime(1970, 1, 1, tzinfo=timezone.utc)
UNKNOWN_URL = "about:blank"

CAPTURES_SCHEMA = (
    "archive string, offset long, length long, record_type string, page_id long, url string, captured_at timestamp, "
    "payload_bytes long, payload_digest string, refers_to long"
)
RECORDS_SCHEMA = f"{CAPTURES_SCHEMA}, payload binary"

# The standard WARC profile for revisit records with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_READ_BYTES = 1 << 14
_ARCHIVES_SCHEMA = "archive string, records long, bytes long"


class WarcRecord(NamedTuple):
    """A row matching ``RECORDS_SCHEMA``."""

    archive: str
    offset: int
    length: int
    record_type: str
    page_id: int | None
    url: str
    captured_at: datetime
    payload_bytes: int | None
    payload_digest: str | None
    refers_to: int | None
    payload: bytes | None


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: Column | str | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one record per row (``page_id``, ``url``, ``html``) to a new folder and return one row per ``archive``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is written as
    a response, and the others as revisit records that reference it and omit the payload. The writer rolls
    over to a new archive once the current one reaches ``archive_bytes``.

    Null HTML is written as an empty payload, a missing URL as ``about:blank``, and a missing timestamp as the
    Unix epoch. Whitespace and other invalid URL characters are percent-encoded. Duplicate rows produce
    identical records, a row with a null id is always a response, and other columns are ignored. Empty
    input produces no archives.
    """
    spark = pages.sparkSession
    if files.exists(spark, folder):
        raise FileExistsError(folder)
    output_path = files.qualify_path(spark, folder)
    timestamp = (
        F.lit(UNKNOWN_TIME)
        if captured_at is None
        else F.coalesce(captured_at, F.lit(UNKNOWN_TIME))
    )
    url = F.col("url").cast("string").alias("url")
    capture = F.struct(
        F.col("page_id").cast("long").alias("page_id"),
        url,
        timestamp.alias("captured_at"),
    )
    captures = pages.select(
        capture.alias("capture"), text_bytes("html").alias("payload")
    )
    captures = captures.withColumn("digest", F.sha2("payload", 256))

    dedup_candidates = captures.filter(
        F.col("capture.page_id").isNotNull()
        & (F.length("payload") >= min_revisit_bytes)
    )
    originals = dedup_candidates.groupBy("digest").agg(
        F.min("capture").alias("original"), F.count("*").alias("copies")
    )
    joined = skew_join(
        captures,
        stored(originals.filter("copies > 1").drop("copies"), "originals"),
        "digest",
        "left",
    )
    is_revisit = F.col("original.page_id") < F.col("capture.page_id")
    records = joined.select(
        "capture",
        F.when(is_revisit, F.col("original")).alias("original"),
        "digest",
        F.length("payload").alias("payload_bytes"),
        F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload")).alias("payload"),
    )
    # Sort for deterministic output, so that a retried task writes the same files.
    ordered = records.sortWithinPartitions("capture", "digest")
    write_fn = _write_in_tasks if can_open(spark, output_path) else _write_with_spark
    return write_fn(ordered, output_path, archive_bytes)


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the ``archive`` paths under a folder."""
    warc_files = spark.read.format("binaryFile").load(
        folder, pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    return warc_files.select(F.col("path").alias("archive"))


def read_archives(archives: DataFrame) -> DataFrame:
    """Read the response and revisit records of each ``archive`` into a DataFrame with ``RECORDS_SCHEMA``.

    A response's size and SHA-256 are computed from the bytes read. A revisit has a null ``payload`` and reports
    the size and digest of the payload it references. A corrupt or truncated archive raises an error.
    """
    output_schema = arrow_schema(RECORDS_SCHEMA)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for record in chain.from_iterable(scan_archives(batches)):
            rows.append(record)
            buffered_bytes += record.length + len(record.payload or b"")
            if buffered_bytes >= CHUNK_BYTES:
                yield to_record_batch(rows, output_schema)
                rows, buffered_bytes = [], 0
        yield to_record_batch(rows, output_schema)

    return distribute_archives(archives).mapInArrow(read_partition, RECORDS_SCHEMA)


def distribute_archives(archives: DataFrame) -> DataFrame:
    """Distribute ``archive`` paths evenly across tasks, loading ``content`` if tasks cannot open them directly."""
    spark = archives.sparkSession
    paths = archives.select("archive")
    folders = [
        folder
        for (folder,) in paths.select(F.regexp_replace("archive", r"/[^/]*\z", ""))
        .distinct()
        .collect()
    ]
    if all(can_open(spark, files.qualify_path(spark, folder)) for folder in folders):
        return paths.repartition(get_shuffle_partitions(spark)).withColumn(
            "content", F.lit(None).cast("binary")
        )
    contents = (
        spark.read.format("binaryFile")
        .load(folders)
        .selectExpr("path AS archive", "content")
    )
    return lookup_join(contents, paths, "archive", "left_semi")


def scan_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[Iterator[WarcRecord]]:
    """Yield a ``scan_archive`` iterator for each row produced by ``distribute_archives``."""
    for batch in batches:
        for archive, content in zip(batch["archive"].to_pylist(), batch["content"]):
            yield scan_archive(archive, content.as_buffer())


def scan_archive(archive: str, buffer: pa.Buffer | None = None) -> Iterator[WarcRecord]:
    """Yield an archive's response and revisit records in file order, reading from ``buffer`` if provided."""
    for offset, length, content in _iter_gzip_members(archive, buffer):
        header, block = _parse_header(content)
        content_length = int(header["content-length"])
        if block[content_length:] != _BLANK_LINE:
            raise ValueError(f"{archive} has no single whole record at byte {offset}")
        http_header, payload = _parse_header(block[:content_length])
        if header["warc-type"] == "response":
            payload_fields = (
                len(payload),
                hashlib.sha256(payload).hexdigest(),
                None,
                payload,
            )
        elif header["warc-type"] == "revisit":
            digest = (
                header.get("warc-payload-digest", "").partition("sha256:")[2] or None
            )
            payload_fields = (
                _get_int_field(http_header, "content-length"),
                digest,
                _get_int_field(header, "refers-to-page-id"),
                None,
            )
        else:
            continue
        capture = (
            _get_int_field(header, "page-id"),
            header["warc-target-uri"],
            datetime.fromisoformat(header["warc-date"]),
        )
        yield WarcRecord(
            archive, offset, length, header["warc-type"], *capture, *payload_fields
        )


def _format_record(
    capture: dict,
    original: dict | None,
    digest: str,
    payload_bytes: int,
    payload: bytes,
) -> bytes:
    http_header = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": payload_bytes,
    }
    block = _format_header("HTTP/1.1 200 OK", http_header) + payload
    record_id, target_uri, date = _get_record_identity(capture, digest)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": record_id,
        "WARC-Target-URI": target_uri,
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": capture["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        refers_to_names = (
            "WARC-Refers-To",
            "WARC-Refers-To-Target-URI",
            "WARC-Refers-To-Date",
        )
        fields |= dict(zip(refers_to_names, _get_record_identity(original, digest)))
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "Refers-To-Page-ID": original["page_id"],
        }
    return zlib.compress(
        _format_header("WARC/1.1", fields) + block + _BLANK_LINE, wbits=_GZIP_WBITS
    )


def _get_record_identity(capture: dict, digest: str) -> tuple[str, str, str]:
    """Return a capture's record id, target URI and date. The id is deterministic, so other tasks can reference it."""
    target_uri = quote(capture["url"] or UNKNOWN_URL, safe=punctuation)
    date = (
        capture["captured_at"]
        .astimezone(timezone.utc)
        .isoformat()
        .replace("+00:00", "Z")
    )
    record_key = f"{target_uri} {date} {capture['page_id']} {digest}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, record_key).urn}>", target_uri, date


def _format_header(first_line: str, fields: dict) -> bytes:
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _parse_header(content: bytes) -> tuple[dict[str, str], bytes]:
    """Return the header fields after the first line, keyed by lower-cased name, and the body that follows."""
    header, _, body = content.partition(_BLANK_LINE)
    fields = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in fields}, body


def _get_int_field(fields: dict[str, str], name: str) -> int | None:
    return int(fields[name]) if name in fields else None


def _assign_archive_names(
    batches: Iterator[pa.RecordBatch], archive_bytes: int
) -> Iterator[tuple[str, bytes]]:
    """Yield the archive file name and serialised record for each row in a partition."""
    file_index = file_size = 0
    for row in chain.from_iterable(iter_row_chunks(batches, "payload")):
        if file_size >= archive_bytes:
            file_index, file_size = file_index + 1, 0
        member = _format_record(*row)
        file_size += len(member)
        yield f"part-{TaskContext.get().partitionId():05}-{file_index:03}.warc.gz", member


def _write_in_tasks(ordered: DataFrame, folder: str, archive_bytes: int) -> DataFrame:
    output_schema = arrow_schema(_ARCHIVES_SCHEMA)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = resolve_arrow_path(folder)
        for name, members in groupby(
            _assign_archive_names(batches, archive_bytes), itemgetter(0)
        ):
            with whole_file(filesystem, f"{base_path}/{name}") as stream:
                sizes = [stream.write(member) for _, member in members]
            yield to_record_batch(
                [(f"{folder}/{name}", len(sizes), sum(sizes))], output_schema
            )

    return stored(ordered.mapInArrow(write_partition, _ARCHIVES_SCHEMA), "archives")


def _write_with_spark(ordered: DataFrame, folder: str, archive_bytes: int) -> DataFrame:
    """Write archives with Spark's text writer, which preserves raw bytes but appends a separator to each row.

    A gzip member under 16 MB uncompressed ends in a zero byte, so that byte is stripped and used as the separator.
    A larger member has an empty member appended to provide the zero byte.
    """
    spark = ordered.sparkSession
    schema = "name string, place long, line binary"
    output_schema = arrow_schema(schema)

    def encode_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            (
                name,
                position,
                (
                    member + zlib.compress(b"", wbits=_GZIP_WBITS)
                    if member[-1]
                    else member
                )[:-1],
            )
            for position, (name, member) in enumerate(
                _assign_archive_names(batches, archive_bytes)
            )
        )
        while chunk := list(islice(rows, CHUNK_ROWS)):
            yield to_record_batch(chunk, output_schema)

    lines = stored(ordered.mapInArrow(encode_lines, schema), "archive-members")
    by_archive = lines.repartition("name").sortWithinPartitions("name", "place")
    files.write_named_files(
        by_archive.select("name", F.col("line").cast("string")),
        folder,
        "{name}",
        separator="\0",
    )
    archive = F.concat(F.lit(f"{folder}/"), "name").alias("archive")
    archive_stats = lines.groupBy(archive).agg(
        F.count("*").alias("records"), F.sum(F.length("line") + 1).alias("bytes")
    )
    return stored(archive_stats, "archives")


def _open_archive(archive: str) -> pa.NativeFile:
    filesystem, path = resolve_arrow_path(archive)
    return filesystem.open_input_stream(
        path, compression=None, buffer_size=BUFFER_BYTES
    )


def _iter_gzip_members(
    archive: str, buffer: pa.Buffer | None
) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each non-empty gzip member in a file."""
    with (
        _open_archive(archive) if buffer is None else pa.BufferReader(buffer)
    ) as stream:
        offset, pending = 0, b""
        while pending := pending or stream.read(_READ_BYTES):
            decompressor = zlib.decompressobj(_GZIP_WBITS)
            parts, length = [decompressor.decompress(pending)], len(pending)
            while not decompressor.eof:
                if not (pending := stream.read(_READ_BYTES)):
                    raise ValueError(
                        f"{archive} ends inside the record at byte {offset}"
                    )
                parts.append(decompressor.decompress(pending))
                length += len(pending)
            pending = decompressor.unused_data
            if content := b"".join(parts):
                yield offset, length - len(pending), content
            offset += length - len(pending)
