"""Helpers for reading and writing individual files from Spark tasks through Arrow file systems.

Spark's readers skip empty files and collect every listing on the driver, and its writers cannot control output
file names. However, Arrow ignores the Hadoop configuration, so it is only used where that is known to be safe.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from playtrail.session import register_pickle_by_value

BUFFER_BYTES = 1 << 20
# Comma-separated URI schemes for which Arrow on the executors resolves the same files as Spark.
SCHEMES_CONF = "spark.playtrail.taskFileSchemes"

register_pickle_by_value(__name__)


def can_open(spark: SparkSession, hadoop_path: str) -> bool:
    """Return whether tasks may open an absolute path directly. By default, only mounted file systems qualify."""
    return hadoop_path.partition(":")[0] in spark.conf.get(SCHEMES_CONF, "file").split(
        ","
    )


def resolve_arrow_path(hadoop_path: str) -> tuple[fs.FileSystem, str]:
    """Resolve an absolute Hadoop-style path to an Arrow file system and path."""
    return fs.FileSystem.from_uri(
        quote(hadoop_path.replace("s3a://", "s3://", 1), safe=":/@")
    )


@contextmanager
def whole_file(system: fs.FileSystem, path: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and move it to ``path`` only once complete, replacing any existing file."""
    parent_dir = path.rpartition("/")[0]
    temp_path = f"{parent_dir}/_draft-{uuid.uuid4().hex}"
    system.create_dir(parent_dir)
    with system.open_output_stream(
        temp_path, compression=None, buffer_size=BUFFER_BYTES
    ) as stream:
        yield stream
    system.move(temp_path, path)
