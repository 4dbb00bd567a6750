"""Versioned exports with an atomic switch from one version to the next.

Each export is a plain Parquet directory under ``_exports``. Once it is fully written, it is committed by creating
a pointer file ``export-<number>.txt`` with its relative path; the highest number is the current version. Files
are immutable, so a failure at any point leaves either the old or the new export current, and in-progress reads
of the old version can finish.
"""

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

from playtrail import schemas
from playtrail.sources import files

# Readers that scan the whole directory skip this hidden name, so they never combine two export versions.
_VERSIONS_DIR = "_exports"
_POINTER_PATTERN = re.compile(r"export-(\d{8})\.txt")


def write_export(df: DataFrame, export_dir: str) -> str:
    """Write and commit ``df`` as the current export, and return its path.

    Raises ``FileExistsError`` if the directory contains unrelated files or a concurrent writer committed first.
    """
    spark = df.sparkSession
    export_dir = files.qualify_path(spark, export_dir)
    version = _get_latest_version(spark, export_dir) + 1
    relative_path = f"{_VERSIONS_DIR}/{version:08}-{uuid.uuid4().hex}"
    df.write.parquet(f"{export_dir}/{relative_path}")
    files.create_text(spark, _pointer_path(export_dir, version), f"{relative_path}\n")
    return f"{export_dir}/{relative_path}"


def get_current_export_path(spark: SparkSession, export_dir: str) -> str:
    """Return the Parquet path of the current export. Raises ``FileNotFoundError`` if none has been committed."""
    export_dir = files.qualify_path(spark, export_dir)
    if not (version := _get_latest_version(spark, export_dir)):
        raise FileNotFoundError(f"{export_dir} holds no export")
    return f"{export_dir}/{files.read_text(spark, _pointer_path(export_dir, version)).strip()}"


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read the current export from a versioned directory, or a plain Parquet table with the same schema."""
    is_versioned = files.exists(spark, f"{path}/{_VERSIONS_DIR}")
    return spark.read.schema(schemas.TRACK_EXPORTS_SCHEMA).parquet(
        get_current_export_path(spark, path) if is_versioned else path
    )


def list_superseded_exports(spark: SparkSession, export_dir: str) -> list[str]:
    """List older and abandoned exports for a retention policy, skipping higher versions that may be in progress."""
    versions_dir, _, current_name = get_current_export_path(
        spark, export_dir
    ).rpartition("/")
    names = (
        name for name in files.list_names(spark, versions_dir) if name != current_name
    )
    return [
        f"{versions_dir}/{name}"
        for name in names
        if name.partition("-")[0] <= current_name.partition("-")[0]
    ]


def _get_latest_version(spark: SparkSession, export_dir: str) -> int:
    names = (
        files.list_names(spark, export_dir) if files.exists(spark, export_dir) else []
    )
    if unexpected_names := [
        name for name in names if not _POINTER_PATTERN.fullmatch(name)
    ]:
        raise FileExistsError(
            f"{export_dir} holds {unexpected_names[0]}, which is no part of an export"
        )
    return int(_POINTER_PATTERN.fullmatch(names[-1])[1]) if names else 0


def _pointer_path(export_dir: str, version: int) -> str:
    return f"{export_dir}/export-{version:08}.txt"
