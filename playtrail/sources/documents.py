"""Write each listener's documents as single files at stable paths.

Spark's writers generate their own file names. When tasks can access the output directory directly, they write
and name the documents themselves. On any other Hadoop file system, Spark's text writer writes them to a staging
directory and each file is then renamed into place, as in Spark's own commit protocol. In both cases, readers
never see a partially written document.
"""

from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame

from playtrail.session import register_pickle_by_value, get_shuffle_partitions
from playtrail.sources import files
from playtrail.sources.task_files import can_open, resolve_arrow_path, whole_file

_DOCUMENT_KEY = ("listener_id", "name")

register_pickle_by_value(__name__)


def write_document_files(chunks_df: DataFrame, output_dir: str) -> None:
    """Write or replace ``folder/listener_id=<id>/<name>`` with the pieces of ``text`` in order of ``position``.

    Each piece is followed by a line break. Other files in the folder stay as they are.
    """
    spark = chunks_df.sparkSession
    output_dir = files.qualify_path(spark, output_dir)
    sorted_df = chunks_df.repartition(
        get_shuffle_partitions(spark), *_DOCUMENT_KEY
    ).sortWithinPartitions(*_DOCUMENT_KEY, "position")
    if can_open(spark, output_dir):
        _write_on_executors(sorted_df, output_dir)
    else:
        files.write_named_files(
            sorted_df.select(*_DOCUMENT_KEY, "text"),
            output_dir,
            "listener_id={listener_id}/{name}",
        )


def _write_on_executors(sorted_df: DataFrame, output_dir: str) -> None:
    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = resolve_arrow_path(output_dir)
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        for (listener_id, name), chunks in groupby(rows, itemgetter(*_DOCUMENT_KEY)):
            with whole_file(
                fs, f"{base_path}/listener_id={listener_id}/{name}"
            ) as stream:
                for chunk in chunks:
                    stream.write(f"{chunk['text']}\n".encode())
        return iter(())

    sorted_df.mapInArrow(write_partition, "listener_id BIGINT").write.format(
        "noop"
    ).mode("append").save()
