"""Read pages and snapshots from individual JSON landing files into the input table schemas.

A poller saves each response as ``listener_id=<id>/batch_id=<id>/<any name>``, preferably under a
``landed_on=<date>`` partition for the UTC date. A listener's snapshot is stored at ``listener_id=<id>/<any name>``.
Files may be gzip-compressed. They are read whole and parsed by the operators, so empty, multi-line and
corrupt files are handled the same way as input table rows.

A page is identified by listener, batch and file. A second file in a batch directory therefore never replaces
the first: it is treated as another page, deduplicated, or reported as invalid.
"""

import gzip
import io
import logging
import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playtrail import schemas
from playtrail.functions.payloads import parse_object
from playtrail.operators.groups import union_all
from playtrail.session import create_empty_df, materialize, register_pickle_by_value
from playtrail.sources import files
from playtrail.sources.listing import FileListing, list_files

log = logging.getLogger(__name__)

PAGE_ID_COLUMNS = ("listener_id", "batch_id")
# A full page is about 100 KB. A file over this limit is not a page and would exhaust task memory on every run.
MAX_PAGE_BYTES = 16 << 20
# The equivalent limit for snapshots, enough for about a million entries.
MAX_SNAPSHOT_BYTES = 256 << 20

_GZIP_MAGIC = b"\x1f\x8b"

register_pickle_by_value(__name__)


def add_ids_from_path(files_df: DataFrame, *ids: str) -> DataFrame:
    """Extract the ``ids`` columns from the partition directories in ``path``, setting ``fault`` if one is missing."""
    id_columns = {
        name: F.regexp_extract("path", rf"/{name}=(-?\d+)/", 1).try_cast("long")
        for name in ids
    }
    missing_id_error = F.coalesce(
        *(F.when(F.col(name).isNull(), f"no folder {name}=<id>") for name in ids)
    )
    return files_df.withColumns(id_columns).withColumn("fault", missing_id_error)


def load_page_files(listing: FileListing, wanted: DataFrame) -> DataFrame:
    """Load and classify the ``wanted`` files, which carry ``PAGE_ID_COLUMNS``, and checkpoint the result.

    ``fault`` is set for invalid files: those outside a batch directory, over the size limit, or unparseable when
    the batch also has a parseable file. ``is_copy`` flags duplicates within a batch. All other files are pages,
    whether or not they parse. Files deleted since the listing are omitted.
    """
    size_error = F.when(F.col("bytes") > MAX_PAGE_BYTES, "too large for a page")
    wanted = wanted.withColumn("fault", F.coalesce("fault", size_error))
    batch_window = Window.partitionBy(*PAGE_ID_COLUMNS)
    counted_df = materialize(
        wanted.filter("fault IS NULL").withColumn(
            "_files", F.count("*").over(batch_window)
        )
    )
    single_file_df = counted_df.filter("_files = 1")
    multi_file_df = counted_df.filter("_files > 1")
    loaded_df = _load_payloads(
        listing, single_file_df, MAX_PAGE_BYTES, *PAGE_ID_COLUMNS
    ).withColumn("is_copy", F.lit(False))
    if not multi_file_df.isEmpty():
        loaded_df = union_all(
            loaded_df, _load_and_compare_files(listing, multi_file_df)
        )
    return materialize(
        union_all(loaded_df.drop("_files"), wanted.filter("fault IS NOT NULL"))
    )


def _load_and_compare_files(listing: FileListing, wanted: DataFrame) -> DataFrame:
    """Load multi-file batches and flag duplicate and invalid files. Only these payloads need a shuffle."""
    batch_window = Window.partitionBy(*PAGE_ID_COLUMNS)
    is_readable = F.when(
        F.count("*").over(batch_window) > 1,
        parse_object(F.col("payload"), "error: STRING").isNotNull(),
    )
    loaded_df = _load_payloads(
        listing, wanted, MAX_PAGE_BYTES, *PAGE_ID_COLUMNS
    ).withColumn("is_readable", is_readable)
    status_columns = {
        "fault": F.when(
            ~F.col("is_readable") & F.bool_or("is_readable").over(batch_window),
            "unreadable beside a page",
        ),
        "is_copy": F.lag("payload")
        .over(batch_window.orderBy("payload", "path"))
        .eqNullSafe(F.col("payload")),
    }
    return loaded_df.withColumns(status_columns).drop("is_readable")


def page_file(path: str) -> Column:
    """Extract the file name relative to its batch directory."""
    return F.regexp_extract(path, r"(?s)/batch_id=-?\d+/(.*)", 1)


def select_pages(loaded_df: DataFrame) -> DataFrame:
    """Select valid, deduplicated pages, with the file's write time as ``fetched_at`` and name as ``page_file``."""
    file_name = page_file("path")
    return loaded_df.filter("fault IS NULL AND NOT is_copy").select(
        "batch_id",
        "listener_id",
        F.col("written_at").alias("fetched_at"),
        "payload",
        file_name.alias("page_file"),
    )


def describe_invalid_files(files_df: DataFrame) -> str | None:
    """Return a message summarizing the invalid files, or ``None`` if there are none."""
    count, example = (
        files_df.filter("fault IS NOT NULL")
        .agg(F.count("*"), F.min(F.struct("path", "fault")))
        .first()
    )
    return (
        f"{count} stray files, for example {example.path}: {example.fault}"
        if count
        else None
    )


def read_page_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read all pages in a landing directory. Invalid files are logged and skipped."""
    listing = list_files(spark, folder)
    return select_pages(
        _log_invalid_files(
            load_page_files(listing, add_ids_from_path(listing.files, *PAGE_ID_COLUMNS))
        )
    )


def read_snapshot_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each listener's snapshot file, or no rows if the directory is missing. Invalid files are logged and skipped."""
    if not files.exists(spark, folder):
        return create_empty_df(spark, schemas.SNAPSHOT_FILES_SCHEMA)
    listing = list_files(spark, folder)
    return load_snapshot_files(listing, add_ids_from_path(listing.files, "listener_id"))


def load_snapshot_files(listing: FileListing, wanted: DataFrame) -> DataFrame:
    """Load the ``wanted`` files, which carry ``listener_id``, and return one snapshot per listener.

    If a listener has several files, prefer parseable ones, then the most recently written, then the first by name.
    The rest are logged as invalid, so a report or an old version in the same directory is harmless.
    """
    size_error = F.when(F.col("bytes") > MAX_SNAPSHOT_BYTES, "too large for a snapshot")
    wanted = wanted.withColumn("fault", F.coalesce("fault", size_error))
    listener_window = Window.partitionBy("listener_id")
    is_readable = F.when(
        F.count("*").over(listener_window) > 1,
        parse_object(F.col("payload"), "total_plays: STRING").isNotNull(),
    )
    loaded_df = _load_payloads(
        listing, wanted, MAX_SNAPSHOT_BYTES, "listener_id"
    ).withColumn("is_readable", is_readable)
    row_num = F.row_number().over(
        listener_window.orderBy(F.desc("is_readable"), F.desc("written_at"), "path")
    )
    ranked_df = loaded_df.withColumn(
        "fault", F.when(row_num > 1, "beside the listener's snapshot")
    )
    classified_df = _log_invalid_files(
        materialize(union_all(ranked_df, wanted.filter("fault IS NOT NULL")))
    )
    return classified_df.filter("fault IS NULL").select("listener_id", "payload")


def read_file_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream files from a landing directory using Spark's ``binaryFile`` source and its schema."""
    schema = (
        "path STRING, modificationTime TIMESTAMP_LTZ, length BIGINT, content BINARY"
    )
    # By default Spark ignores files a week older than the latest one, but late pages must always be ingested.
    reader = spark.readStream.format("binaryFile").options(
        recursiveFileLookup=True, maxFileAge="36500d"
    )
    return reader.load(folder, schema=schema, ignoreMissingFiles=True).filter(
        F.col("length") <= MAX_PAGE_BYTES
    )


def _log_invalid_files(files_df: DataFrame) -> DataFrame:
    if message := describe_invalid_files(files_df):
        log.warning(message)
    return files_df


def _load_payloads(
    listing: FileListing, wanted: DataFrame, max_bytes: int, *partition_columns: str
) -> DataFrame:
    loaded_df = listing.with_content(wanted.filter("fault IS NULL"), *partition_columns)
    return loaded_df.withColumn(
        "payload", _decode_content(F.col("content"), max_bytes)
    ).drop("content")


def _decode_content(content: Column, max_bytes: int) -> Column:
    @F.arrow_udf("string")
    def decode(contents: pa.Array) -> pa.Array:
        texts = (
            _decompress(data, max_bytes).decode(errors="replace")
            for data in contents.to_pylist()
        )
        return pa.array(texts, pa.string())

    return decode(content)


def _decompress(data: bytes, max_bytes: int) -> bytes:
    """Decompress gzip data. Corrupt or oversized archives are returned as is and fail parsing like any corrupt file."""
    if not data.startswith(_GZIP_MAGIC):
        return data
    try:
        content = gzip.GzipFile(fileobj=io.BytesIO(data)).read(max_bytes + 1)
    except (OSError, EOFError, zlib.error):
        return data
    return content if len(content) <= max_bytes else data
