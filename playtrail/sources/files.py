"""Hadoop file system utilities for operations that DataFrame readers and writers do not provide."""

import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager
from itertools import islice
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

_RENAME_THREADS = 32
_NAME_BATCH_SIZE = 10_000


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's entries, excluding hidden ones."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def get_input_files(scan: DataFrame) -> list[str]:
    """Return the URIs of a scan's input files, including empty files, in one bulk transfer from the JVM."""
    return scan.sparkSession._jvm.org.apache.hadoop.util.StringUtils.join(
        " ", scan._jdf.inputFiles()
    ).split()


def make_dir(spark: SparkSession, path: str) -> None:
    """Create a directory if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small UTF-8 file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small UTF-8 file. Never overwrites an existing file."""
    staging_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, staging_path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(bytearray(text.encode()))
    move(spark, staging_path, path)


def move(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a fully written file or directory to ``new_path``, which must not already exist."""
    fs, src_path = _resolve_hadoop_path(spark, path)
    _, dst_path = _resolve_hadoop_path(spark, new_path)
    fs.mkdirs(dst_path.getParent())
    if fs.exists(dst_path) or not fs.rename(src_path, dst_path):
        raise FileExistsError(new_path)


def replace(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a fully written file to ``new_path``, overwriting any existing file."""
    fs, src_path = _resolve_hadoop_path(spark, path)
    _, dst_path = _resolve_hadoop_path(spark, new_path)
    fs.mkdirs(dst_path.getParent())
    if not fs.exists(dst_path) and fs.rename(src_path, dst_path):
        return
    fs_package = spark._jvm.org.apache.hadoop.fs
    hadoop_conf = spark._jsc.hadoopConfiguration()
    try:
        file_context = fs_package.FileContext.getFileContext(
            src_path.toUri(), hadoop_conf
        )
    except Py4JJavaError:
        # Some object stores cannot overwrite on rename. Copying is safe, as the new content is visible only on close.
        fs_package.FileUtil.copy(fs, src_path, fs, dst_path, False, True, hadoop_conf)
    else:
        options = spark.sparkContext._gateway.new_array(fs_package.Options.Rename, 1)
        options[0] = fs_package.Options.Rename.OVERWRITE
        file_context.rename(src_path, dst_path, options)


def write_named_files(
    lines: DataFrame, folder: str, path_template: str, separator: str = "\n"
) -> None:
    """Write the last column to files named by formatting ``path_template`` with the other columns.

    Existing files are overwritten. All rows of a file must be in one partition, sorted by those other columns and
    then by line order. Tasks write all content with Spark's text writer, and the driver then renames the files
    into place, as in a regular job commit.
    """
    spark = lines.sparkSession
    partition_columns = lines.columns[:-1]

    def commit_file(path: str) -> None:
        partition_values = dict(
            unquote(part).split("=", 1)
            for part in path.split("/")[-len(partition_columns) - 1 : -1]
        )
        replace(spark, path, f"{folder}/{path_template.format(**partition_values)}")

    with draft_folder(spark, folder) as staging_dir, ThreadPoolExecutor(
        _RENAME_THREADS
    ) as pool:
        lines.write.partitionBy(*partition_columns).option("maxRecordsPerFile", 0).text(
            f"{staging_dir}/texts", "none", separator
        )
        staged_df = spark.read.format("binaryFile").load(
            f"{staging_dir}/texts", recursiveFileLookup=True
        )
        paths = (
            path
            for (path,) in staged_df.select("path").toLocalIterator(
                prefetchPartitions=True
            )
        )
        while path_batch := list(islice(paths, _NAME_BATCH_SIZE)):
            list(pool.map(commit_file, path_batch))


def delete_dir(spark: SparkSession, folder: str) -> None:
    """Recursively delete a directory. Use only on directories the caller created in the current run."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.delete(hadoop_path, True)


@contextmanager
def draft_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a staging directory hidden from readers of ``parent``, and delete it on exit."""
    staging_dir = f"{parent}/_draft-{uuid.uuid4().hex}"
    make_dir(spark, staging_dir)
    try:
        yield staging_dir
    finally:
        delete_dir(spark, staging_dir)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
