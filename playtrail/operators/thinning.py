"""Snapshot backup retention: select the versions to keep so that every play in any version stays restorable.

Successive versions mostly overlap. Processing them in order, a version can be dropped if each of its plays is in
an earlier retained version or in any later version. The decision therefore depends only on the plays that last
appear in that version, and only on the spans of consecutive versions that contain each of those plays.

Spark aggregates the entries to a few such spans per version. Each decision depends on the previous ones, so the
selection is a sequential scan over these small numeric rows, at most one per listener sync.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playtrail.functions.numbers import coalesce_zero
from playtrail.operators.groups import full_outer_join_all
from playtrail.operators.ranking import top_k
from playtrail.operators.snapshots import parse_snapshots, valid_snapshot_entries
from playtrail.schemas import LISTENER_KEY, NAME_COLUMNS
from playtrail.session import materialize, register_pickle_by_value

VERSION_KEY = ("backup_id", "listener_id")

_POSITION_KEY = ("listener_id", "place")

register_pickle_by_value(__name__)


def classify_backup_versions(backups: DataFrame) -> DataFrame:
    """Return each version's ``outcome`` (kept, dropped or unreadable), distinct ``plays`` and ``sole_plays``.

    A play is identified by its local time, song, artists and album. A listener's latest readable version is always kept.
    ``sole_plays`` counts the plays in a kept version that are in no other kept one. A multipart version counts as one.
    """
    versions = (
        parse_snapshots(backups)
        .groupBy(*VERSION_KEY)
        .agg(F.every(F.col("document").isNotNull()).alias("is_readable"))
    )
    versions = materialize(versions)
    ranked_versions = materialize(
        top_k(
            versions.filter("is_readable"),
            LISTENER_KEY,
            ["backup_id"],
            None,
            rank="place",
        )
    )
    play_hash = F.unhex(
        F.sha2(F.to_json(F.struct("played_at_local", *NAME_COLUMNS)), 256)
    )
    entries = valid_snapshot_entries(backups).select(
        *VERSION_KEY, play_hash.alias("play")
    )
    version_plays = materialize(
        entries.join(ranked_versions, list(VERSION_KEY))
        .select(*_POSITION_KEY, "play")
        .distinct()
    )

    latest_versions = ranked_versions.groupBy("listener_id").agg(
        F.max("place").alias("place")
    )
    retained_versions = materialize(
        _select_covering_versions(_coverage_constraints(version_plays))
        .union(latest_versions)
        .distinct()
    )
    grouped_by_play = version_plays.join(
        retained_versions, list(_POSITION_KEY), "left_semi"
    ).groupBy("listener_id", "play")
    exclusive_plays = grouped_by_play.agg(
        F.count("*").alias("holders"), F.min("place").alias("place")
    ).filter("holders = 1")
    version_metrics = full_outer_join_all(
        _POSITION_KEY,
        ranked_versions,
        retained_versions.withColumn("is_kept", F.lit(True)),
        version_plays.groupBy(*_POSITION_KEY).agg(F.count("*").alias("plays")),
        exclusive_plays.groupBy(*_POSITION_KEY).agg(F.count("*").alias("sole_plays")),
    )
    outcome = (
        F.when(~F.col("is_readable"), "unreadable")
        .when(F.col("is_kept"), "kept")
        .otherwise("dropped")
    )
    return version_metrics.unionByName(
        versions.filter("NOT is_readable"), allowMissingColumns=True
    ).select(
        *VERSION_KEY,
        outcome.alias("outcome"),
        *(coalesce_zero(name).alias(name) for name in ("plays", "sole_plays"))
    )


def _coverage_constraints(version_plays: DataFrame) -> DataFrame:
    """List the version spans that contain each play, and collect the distinct lists under the play's last version."""
    run_id = F.col("place") - F.row_number().over(
        Window.partitionBy("listener_id", "play").orderBy("place")
    )
    span = F.array(F.min("place"), F.max("place"))
    spans = (
        version_plays.withColumn("run", run_id)
        .groupBy("listener_id", "play", "run")
        .agg(span.alias("span"))
    )
    spans_by_play = spans.groupBy("listener_id", "play").agg(
        F.max(F.col("span")[1]).alias("place"),
        F.sort_array(F.collect_list("span")).alias("spans"),
    )
    return spans_by_play.groupBy(*_POSITION_KEY).agg(
        F.collect_set("spans").alias("claims")
    )


def _select_covering_versions(constraints: DataFrame) -> DataFrame:
    """Greedily select each version that has a constraint whose spans contain no previously selected version."""

    def select_in_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_listener_id, selected = None, []

        def is_covered(spans: list[list[int]]) -> bool:
            return any(
                bisect_left(selected, start) < bisect_right(selected, end)
                for start, end in spans
            )

        for batch in batches:
            keep_mask = []
            for listener_id, position, version_constraints in zip(
                *(column.to_pylist() for column in batch.columns)
            ):
                if listener_id != current_listener_id:
                    current_listener_id, selected = listener_id, []
                keep_mask.append(not all(map(is_covered, version_constraints)))
                if keep_mask[-1]:
                    selected.append(position)
            yield batch.select(list(_POSITION_KEY)).filter(
                pa.array(keep_mask, pa.bool_())
            )

    sorted_constraints = constraints.repartition("listener_id").sortWithinPartitions(
        *_POSITION_KEY
    )
    return sorted_constraints.mapInArrow(
        select_in_partition, "listener_id BIGINT, place INT"
    )
