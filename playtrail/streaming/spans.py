"""Stored activity spans that are extended and merged by new events, however late they arrive.

Spark's session windows either drop late events behind a watermark or emit every session in every
batch. Storing the spans in a table instead lets each batch rewrite only the spans it affects.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtrail.functions.times import DAY_SECONDS, gap_exceeds
from playtrail.operators.groups import union_all
from playtrail.operators.joins import lookup_join
from playtrail.operators.sessions import session_spans
from playtrail.session import materialize
from playtrail.sources.store import Commit, Table, Version


def define_span_table(name: str) -> Table:
    """Define a table of per-listener spans and event counts, sorted by end time to cluster recent spans."""
    schema = "listener_id BIGINT, started_at TIMESTAMP_LTZ, ended_at TIMESTAMP_LTZ, events BIGINT"
    return Table(name, schema, key=("listener_id", "started_at"), order=("ended_at",))


def upsert_spans(
    commit: Commit, table: Table, events: DataFrame, time_col: str, gap: int
) -> DataFrame:
    """Merge events into the stored spans, writing only changed spans, and return the events' listener IDs."""
    time_ranges = events.groupBy("listener_id").agg(
        F.min(time_col).alias("first"), F.max(time_col).alias("last")
    )
    time_ranges = materialize(time_ranges)
    stored = materialize(
        lookup_join(
            _read_nearby_spans(commit, table, time_ranges, gap),
            time_ranges,
            "listener_id",
        )
        .filter(~gap_exceeds(F.col("ended_at"), F.col("first"), gap))
        .filter(~gap_exceeds(F.col("last"), F.col("started_at"), gap))
        .select(*table.columns)
    )
    merged = materialize(session_spans(events, time_col, gap, stored))
    upserts = merged.join(stored, table.columns, "left_anti")
    deletes = stored.join(merged, list(table.key), "left_anti")
    commit.upsert(table, upserts, removed=deletes, size=merged.count())
    return time_ranges.select("listener_id")


def _read_nearby_spans(
    version: Version, table: Table, time_ranges: DataFrame, gap: int
) -> DataFrame:
    """Read a superset of the spans within ``gap`` of each listener's time range, pruning by listener and time.

    Listeners whose events start over a day before the median are scanned separately, so one late event does not
    widen the scan for everyone. A span's end only increases, so filtering on it cannot expose a stale row version.
    """
    start = F.unix_seconds("first")
    median_start = (
        time_ranges.agg(F.percentile_approx(start, 0.5, 100)).first()[0]
        if version.paths(table)
        else None
    )
    if median_start is None:
        return version.read(table).limit(0)
    is_late = start < median_start - DAY_SECONDS
    scans = []
    for late, first, last in (
        time_ranges.groupBy(is_late)
        .agg(F.min(start), F.max(F.unix_seconds("last")))
        .collect()
    ):
        since, until = (
            F.timestamp_seconds(F.lit(seconds))
            for seconds in (first - gap, last + gap + 1)
        )
        in_range = (F.col("started_at") < until) & (
            F.col("ended_at").isNull() | (F.col("ended_at") >= since)
        )
        scans.append(
            version.read(
                table,
                time_ranges.filter(is_late == late).select("listener_id"),
                where=in_range,
            )
        )
    return union_all(*scans)
