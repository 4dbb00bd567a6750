"""Full and incremental file listing for a directory.

Listing is distributed across tasks, one directory level at a time, so no single process holds every file name.
Two watermarks keep its cost from growing as old pages accumulate:

- Each listener directory has a watermark at its highest batch ID, and only batches past it are opened. Checksums
  of the older batches' names and modification times detect late-arriving pages. There is one checksum per doubling
  of the distance from the watermark, so a late page only reopens batches of a similar age.
- Listener directories may be partitioned by ``landed_on=<date>``. Closed dates are then pruned entirely.

Any other ``<name>=<value>`` partitions above the listener directories are listed in parallel. A poller with millions
of listeners should partition them this way, since a single directory can only be listed by one task.

If only Spark can access a directory, its file source lists the open dates instead.
"""

import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import date
from functools import cache
from itertools import chain, islice, zip_longest

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playtrail import schemas
from playtrail.session import (
    create_empty_df,
    materialize,
    register_pickle_by_value,
    get_shuffle_partitions,
)
from playtrail.sources import files
from playtrail.sources.task_files import can_open, resolve_arrow_path

DAY_DIR_PATTERN = re.compile(r"landed_on=(\d{4}-\d\d-\d\d)")

_GROUP_DIR_PATTERN = r"/(?!listener_id=|batch_id=)\w+=[^/]*$"
_BATCH_DIR_PATTERN = re.compile(r"batch_id=(-?\d+)")
# An entry is a file, a directory (null bytes), or a listener directory's new watermark (non-null checksums).
_ENTRY_SCHEMA = "path STRING, bytes BIGINT, written_micros BIGINT, last_batch BIGINT, checksums ARRAY<BIGINT>"
_ENTRY_BATCH_SIZE = 10_000
_FILE_BATCH_SIZE = 64

register_pickle_by_value(__name__)


@dataclass(frozen=True)
class FileListing:
    """Materialized ``files`` (``path``, ``bytes``, ``written_at``) and the watermarks (``marks``) for the next listing.

    ``folder`` is set if tasks did the listing. If Spark's file source did, ``scan`` is that source and ``marks`` is None.
    """

    files: DataFrame
    folder: str | None = None
    marks: DataFrame | None = None
    scan: DataFrame | None = None

    def with_content(self, wanted: DataFrame, *partition_cols: str) -> DataFrame:
        """Add a binary ``content`` column to the ``wanted`` files. Files with equal ``partition_cols`` share a task.

        Files deleted since the listing, for example by a retention policy, are dropped.
        """
        if self.scan is None:
            # Repartition explicitly: the paths are too small for Spark to parallelize the reads on its own.
            repartitioned_df = wanted.repartition(
                get_shuffle_partitions(wanted.sparkSession), *partition_cols
            )
            return repartitioned_df.withColumn(
                "content", _read_content(self.folder)
            ).dropna(subset="content")
        # Both filters are pushed down to the file source, which applies them without opening any files.
        min_written_micros, max_bytes = wanted.agg(
            F.unix_micros(F.min("written_at")), F.max("bytes")
        ).first()
        is_recent = F.col("modificationTime") >= F.timestamp_micros(
            F.lit(min_written_micros).cast("long")
        )
        contents_df = self.scan.where(
            is_recent & (F.col("length") <= max_bytes)
        ).select("path", "content")
        content = F.coalesce("content", F.when(F.col("bytes") == 0, F.lit(b"")))
        return (
            wanted.join(contents_df, "path", "left")
            .withColumn("content", content)
            .dropna(subset="content")
        )


def list_files(
    spark: SparkSession,
    folder: str,
    marks: DataFrame | None = None,
    since: date = date.min,
    skip_corrupt: bool = False,
) -> FileListing:
    """List files recursively, skipping those covered by the watermarks in ``marks`` and date partitions before ``since``.

    Names starting with a dot or an underscore are ignored, so writers can use them for in-progress files.
    With ``skip_corrupt``, a file that Spark cannot read, such as one with a bad checksum, is treated as deleted.
    """
    if not files.exists(spark, folder):
        raise FileNotFoundError(folder)
    folder = files.qualify_path(spark, folder)
    if not can_open(spark, folder):
        return _list_with_spark(spark, folder, since, skip_corrupt)
    return list_in_tasks(spark, folder, marks, since)


def list_in_tasks(
    spark: SparkSession,
    folder: str,
    marks: DataFrame | None = None,
    since: date = date.min,
) -> FileListing:
    """List files like ``list_files``, given an absolute path that tasks are known to be able to open."""

    def expand_entries(
        entries_df: DataFrame, visit: Callable[[_DirectoryWalker, dict], Iterable[dict]]
    ) -> DataFrame:
        arrow_schema = to_arrow_schema(StructType.fromDDL(_ENTRY_SCHEMA))

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            walker = _DirectoryWalker(folder, since)
            results = chain.from_iterable(
                visit(walker, entry) for batch in batches for entry in batch.to_pylist()
            )
            while chunk := list(islice(results, _ENTRY_BATCH_SIZE)):
                yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

        return materialize(entries_df.mapInArrow(process_partition, _ENTRY_SCHEMA))

    marks = (
        create_empty_df(spark, schemas.LANDING_WATERMARKS_SCHEMA)
        if marks is None
        else marks
    )
    num_partitions = get_shuffle_partitions(spark)
    roots_df = expand_entries(
        spark.range(1, numPartitions=1).select(F.lit(folder).alias("path")),
        _DirectoryWalker.ungrouped,
    )
    while not roots_df.where(
        F.col("bytes").isNull() & F.col("path").rlike(_GROUP_DIR_PATTERN)
    ).isEmpty():
        roots_df = expand_entries(
            roots_df.repartition(num_partitions, "path"), _DirectoryWalker.ungrouped
        )
    watermarked_df = roots_df.drop("last_batch", "checksums").join(
        marks, "path", "left"
    )
    changes_df = expand_entries(
        watermarked_df.repartition(num_partitions, "path"), _DirectoryWalker.changes
    )
    files_df = expand_entries(
        changes_df.where("checksums IS NULL").repartition(num_partitions, "path"),
        _DirectoryWalker.all_files,
    )
    return FileListing(
        files_df.select(
            "path", "bytes", F.timestamp_micros("written_micros").alias("written_at")
        ),
        folder,
        changes_df.where("checksums IS NOT NULL").select(*marks.columns),
    )


def reopen_batches(marks: DataFrame, batches_df: DataFrame) -> DataFrame:
    """Invalidate the checksums covering the given batches (``listener_id``, ``batch_id``) that are behind the watermark."""
    listener_marks_df = marks.withColumn(
        "listener_id",
        F.regexp_extract("path", r"/listener_id=(-?\d+)$", 1).try_cast("long"),
    )
    old_batches_df = listener_marks_df.join(batches_df, "listener_id").where(
        "batch_id < last_batch"
    )
    ages_df = old_batches_df.groupBy("path").agg(
        F.collect_set(F.length(F.bin(F.expr("last_batch - batch_id")))).alias("ages")
    )
    invalidated_checksums = F.expr(
        "transform(checksums, (checksum, age) -> if(array_contains(ages, age), -1, checksum))"
    )
    return (
        marks.join(ages_df, "path", "left")
        .withColumn("checksums", invalidated_checksums)
        .drop("ages")
    )


def listing_from_scan(scan: DataFrame, uris_df: DataFrame) -> FileListing:
    """Build a listing from a binary file scan. The scan omits empty files, so ``uris_df`` must list every file."""
    metadata_df = scan.selectExpr(
        "path", "length AS bytes", "modificationTime AS written_at"
    )
    paths_df = uris_df.select(uri_to_path(F.col(uris_df.columns[0])).alias("path"))
    return FileListing(
        materialize(paths_df.join(metadata_df, "path", "left").fillna({"bytes": 0})),
        scan=scan,
    )


def uri_to_path(uri: Column) -> Column:
    """Convert a percent-encoded URI to a Hadoop-style path."""
    return F.regexp_replace(
        F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B"))),
        r"\A([^:/]+):///",
        "$1:/",
    )


def _list_with_spark(
    spark: SparkSession, folder: str, since: date, skip_corrupt: bool
) -> FileListing:
    roots = [folder]
    if since > date.min:
        # Spark treats each root as a glob, so escape any special characters in unexpected names.
        names = (
            name
            for name in files.list_names(spark, folder)
            if _is_in_date_range(name, since)
        )
        roots = [
            f"{folder}/" + re.sub(r"[][{}*?\\]", r"\\\g<0>", name) for name in names
        ] or roots
    reader = spark.read.format("binaryFile").options(
        ignoreMissingFiles=True, ignoreCorruptFiles=skip_corrupt
    )
    scan = reader.load(roots, recursiveFileLookup=True)
    return listing_from_scan(
        scan,
        spark.createDataFrame(
            pa.table({"uri": pa.array(files.get_input_files(scan), pa.string())})
        ),
    )


def _is_in_date_range(name: str, since: date) -> bool:
    date_match = DAY_DIR_PATTERN.fullmatch(name)
    return not date_match or date_match[1] >= since.isoformat()


class _DirectoryWalker:
    """Traversal steps that tasks use to expand an entry under ``folder`` into further entries."""

    def __init__(self, folder: str, since: date):
        self.folder, self.since = folder, since
        self.system, self.base = resolve_arrow_path(folder)

    def ungrouped(self, entry: dict) -> list[dict]:
        """Expand the root or a partition of listeners, pruning dates before ``since``. Other entries pass through."""
        if entry["path"] != self.folder and not re.search(
            _GROUP_DIR_PATTERN, entry["path"]
        ):
            return [entry]
        return [
            child
            for child in self._inside(entry)
            if _is_in_date_range(_entry_name(child), self.since)
        ]

    def changes(self, listener_dir: dict) -> Iterator[dict]:
        """Yield a listener directory's new watermark, then every entry that the previous watermark does not cover."""
        children = self._inside(listener_dir)
        batch_ids = list(map(_parse_batch_id, children))

        # Files in the latest batch may still be growing, so it and any non-batch entries are checksummed
        # by the paths and sizes of all their files.
        @cache
        def get_file_sizes(index: int) -> list[tuple]:
            return sorted(
                (file["path"], file["bytes"])
                for file in self.all_files(children[index])
            )

        def compute_checksums(watermark: int | None) -> list[int]:
            ages = {
                index: age
                for index, batch_id in enumerate(batch_ids)
                if (age := _age(batch_id, watermark)) is not None
            }
            checksums = [0] * (max(ages.values(), default=0) + 1)
            for index, age in ages.items():
                state = (
                    (batch_ids[index], children[index]["written_micros"])
                    if age
                    else get_file_sizes(index)
                )
                checksums[age] += zlib.crc32(repr(state).encode())
            return checksums

        old_watermark = listener_dir["last_batch"]
        new_watermark = max(
            (batch_id for batch_id in batch_ids if batch_id is not None), default=None
        )
        unchanged = [
            current == previous
            for current, previous in zip_longest(
                compute_checksums(old_watermark), listener_dir["checksums"] or []
            )
        ]
        yield {
            "path": listener_dir["path"],
            "last_batch": new_watermark,
            "checksums": compute_checksums(new_watermark),
        }
        for entry, batch_id in zip(children, batch_ids):
            if (age := _age(batch_id, old_watermark)) is None or not unchanged[age]:
                yield entry

    def all_files(self, entry: dict) -> list[dict]:
        """Return all files at or below an entry."""
        return [
            child
            for child in self._inside(entry, recursive=True)
            if child["bytes"] is not None
        ]

    def _inside(self, entry: dict, recursive: bool = False) -> list[dict]:
        if entry.get("bytes") is not None:
            return [{name: entry[name] for name in ("path", "bytes", "written_micros")}]
        arrow_path = self.base + entry["path"].removeprefix(self.folder)
        return [
            {
                "path": self.folder + relative_path,
                "bytes": info.size,
                "written_micros": (info.mtime_ns or 0) // 1000,
            }
            for info in self.system.get_file_info(
                fs.FileSelector(arrow_path, allow_not_found=True, recursive=recursive)
            )
            if not re.search(
                r"/[._]|\._COPYING_\Z",
                relative_path := info.path.removeprefix(self.base),
            )
        ]


def _entry_name(entry: dict) -> str:
    return entry["path"].rpartition("/")[2]


def _parse_batch_id(entry: dict) -> int | None:
    match = _BATCH_DIR_PATTERN.fullmatch(_entry_name(entry))
    return int(match[1]) if match and int(match[1]).bit_length() < 64 else None


def _age(batch_id: int | None, watermark: int | None) -> int | None:
    """Return an entry's checksum index: 0 for the watermark batch and non-batch entries, None past the watermark."""
    if batch_id is None:
        return 0
    return (
        None
        if watermark is None or batch_id > watermark
        else (watermark - batch_id).bit_length()
    )


def _read_content(folder: str) -> Column:
    """Read the raw bytes of each ``path`` under ``folder``, never decompressing by extension. Missing files give null."""

    @F.arrow_udf("binary")
    def read_files(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        filesystem, base_path = resolve_arrow_path(folder)

        def read_file(path: str) -> bytes | None:
            try:
                with filesystem.open_input_stream(
                    base_path + path.removeprefix(folder), compression=None
                ) as stream:
                    return stream.read()
            except FileNotFoundError:
                return None

        for paths in batches:
            for start in range(0, len(paths), _FILE_BATCH_SIZE):
                yield pa.array(
                    map(read_file, paths[start : start + _FILE_BATCH_SIZE].to_pylist()),
                    pa.binary(),
                )

    # Mark the UDF nondeterministic, or Spark would read every file again to evaluate a filter on its content.
    return read_files.asNondeterministic()("path")
