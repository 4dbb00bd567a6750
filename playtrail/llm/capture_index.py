"""Index web archive captures by URL key and time, using an external merge sort.

Each archive is read into sorted runs of captures. Spark range-partitions all runs on the same sampled
keys, and each task merges the run segments in its partition with a loser tree. Partition boundaries can
fall between captures of the same URL, so a frequently crawled URL is spread across several tasks.
"""

import math
import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import islice, pairwise
from typing import TypeVar
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtrail.llm.corpus import arrow_schema, to_record_batch, stored
from playtrail.llm.warc import (
    CAPTURES_SCHEMA,
    WarcRecord,
    scan_archives,
    distribute_archives,
)
from playtrail.operators.joins import skew_join
from playtrail.operators.ranking import assign_row_numbers_presorted
from playtrail.session import get_shuffle_partitions

CAPTURES_PER_RUN = 50_000
CAPTURES_PER_RANGE = 100_000

_SORT_COLUMNS = ("url_key", "captured_at", "tie_break", "archive", "offset")
_DEFAULT_PORTS = {"http": 80, "https": 443}

T = TypeVar("T")


def build_capture_index(
    archives_df: DataFrame,
    run_captures: int = CAPTURES_PER_RUN,
    range_captures: int = CAPTURES_PER_RANGE,
) -> DataFrame:
    """Build an index of all captures in each ``archive``, including the ``CAPTURES_SCHEMA`` columns.

    ``index_position`` is the 0-based row number ordered by ``url_key``, time and page id (nulls first),
    with ties broken by file order. ``capture_number`` runs from 1 to ``n_captures`` within each key.
    ``run_captures`` and ``range_captures`` bound per-task memory and do not affect the result.
    """
    runs_df = stored(_build_sorted_runs(archives_df, run_captures), "capture-runs")
    num_partitions = max(
        get_shuffle_partitions(archives_df.sparkSession),
        math.ceil(runs_df.count() / range_captures),
    )
    merged_df = runs_df.repartitionByRange(num_partitions, *_SORT_COLUMNS).mapInArrow(
        _merge_range, runs_df.schema
    )
    index_df, _ = assign_row_numbers_presorted(
        merged_df.drop("tie_break", "run", "run_position"), "index_position"
    )

    key_stats_df = index_df.groupBy("url_key").agg(
        F.min("index_position").alias("first"), F.count("*").alias("n_captures")
    )
    capture_number = F.col("index_position") - F.col("first") + 1
    return (
        skew_join(index_df, key_stats_df, "url_key")
        .withColumn("capture_number", capture_number)
        .drop("first")
    )


def url_key(url: str) -> str:
    """Canonicalize a URL into a lowercase SURT-style key that sorts by domain: ``org,example)/path?a=1&b=2``.

    The scheme, user info, leading ``www``, default port and fragment are dropped, and query parameters
    are sorted. A URL without a parseable host is only lowercased.
    """
    try:
        parts = urlsplit(url.lower())
        host, port = parts.hostname, parts.port
    except ValueError:
        return url.lower()
    if not host:
        return url.lower()
    key = ",".join(reversed(re.sub(r"^www\d*\.", "", host).strip(".").split(".")))
    if port not in (None, _DEFAULT_PORTS.get(parts.scheme)):
        key += f":{port}"
    key += f"){parts.path or '/'}"
    return f"{key}?{'&'.join(sorted(parts.query.split('&')))}" if parts.query else key


def merge_runs(runs: Sequence[Iterable[T]]) -> Iterator[T]:
    """K-way merge sorted runs with a loser tree, using one comparison per level for each element.

    Leaf ``len(runs) + i`` corresponds to run i. Each internal node stores the loser of its comparison,
    so advancing the winning run only repeats the comparisons on its leaf-to-root path.
    """
    iterators = [iter(run) for run in runs]
    num_leaves = len(iterators)

    def next_entry(run_index: int) -> tuple:
        """Return ``(is_exhausted, element, run_index)`` for a run's next element, so exhausted runs sort last."""
        return next(
            ((False, element, run_index) for element in iterators[run_index]),
            (True, None, run_index),
        )

    winners = [None] * num_leaves + [
        next_entry(run_index) for run_index in range(num_leaves)
    ]
    losers = [None] * num_leaves
    for node in range(num_leaves - 1, 0, -1):
        winners[node], losers[node] = sorted(winners[2 * node : 2 * node + 2])

    winner = winners[1] if num_leaves else (True,)
    while not winner[0]:
        _, element, run_index = winner
        yield element
        winner = next_entry(run_index)
        node = (num_leaves + run_index) // 2
        while node:
            if losers[node] < winner:
                winner, losers[node] = losers[node], winner
            node //= 2


def _build_sorted_runs(archives_df: DataFrame, run_captures: int) -> DataFrame:
    """Read each archive's captures into sorted runs. Each ``run`` is identified by its starting offset."""
    schema = f"{CAPTURES_SCHEMA}, url_key string, tie_break long"
    batch_schema = arrow_schema(schema)

    def to_capture_row(record: WarcRecord) -> tuple:
        return (
            *record[:-1],
            url_key(record.url),
            np.iinfo(np.int64).min if record.page_id is None else record.page_id,
        )

    def read_sorted_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in scan_archives(batches):
            captures = map(to_capture_row, records)
            while rows := list(islice(captures, run_captures)):
                run = to_record_batch(rows, batch_schema)
                run = run.append_column(
                    "run", pa.repeat(run["offset"][0], len(rows))
                ).sort_by(_ascending_sort_keys(_SORT_COLUMNS))
                yield run.append_column("run_position", pa.array(np.arange(len(rows))))

    return distribute_archives(archives_df).mapInArrow(
        read_sorted_runs, f"{schema}, run long, run_position long"
    )


def _merge_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the sorted run segments in one range partition."""
    input_batches = list(batches)
    if not input_batches:
        return
    # A shuffle does not preserve row order, so first restore the order within each run.
    captures = pa.Table.from_batches(input_batches).sort_by(
        _ascending_sort_keys(["archive", "run", "run_position"])
    )
    sort_keys = list(
        zip(
            *(captures[name].to_numpy().tolist() for name in _SORT_COLUMNS),
            range(len(captures)),
        )
    )
    archives = captures["archive"].to_numpy()
    run_ids = captures["run"].to_numpy()
    run_boundaries = (
        np.flatnonzero((archives[1:] != archives[:-1]) | (run_ids[1:] != run_ids[:-1]))
        + 1
    )
    merged_keys = merge_runs(
        [
            sort_keys[start:end]
            for start, end in pairwise([0, *run_boundaries, len(sort_keys)])
        ]
    )
    yield from captures.take([key[-1] for key in merged_keys]).to_batches(
        max_chunksize=10_000
    )


def _ascending_sort_keys(column_names: Sequence[str]) -> list[tuple[str, str]]:
    return [(name, "ascending") for name in column_names]
