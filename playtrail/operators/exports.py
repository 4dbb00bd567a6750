"""Export, import and validate play history in the text-based schema of a single-listener database."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtrail.functions.payloads import is_json_null, parse_string_list
from playtrail.functions.times import (
    parse_local_timestamp,
    to_utc_ntz,
    format_local_timestamp,
    weekday_name,
)
from playtrail.operators.history import candidate_history_keys
from playtrail.operators.joins import skew_join
from playtrail.operators.sequences import slice_by_quantile, with_running_sum
from playtrail.schemas import LISTENER_KEY, NAME_COLUMNS, PLAY_KEY
from playtrail.session import materialize

ROW_KEY = ("listener_id", "row_id")
INVALID_OUTCOMES = ("bad_time", "bad_artists")


def to_export_layout(plays: DataFrame) -> DataFrame:
    """Convert plays to the export schema, numbering each listener's rows from 1 in arrival order."""
    numbered = with_running_sum(
        slice_by_quantile(plays, "play_id"),
        LISTENER_KEY,
        ["play_id"],
        F.lit(1),
        "row_id",
    )
    return numbered.select(
        *ROW_KEY,
        "song_name",
        F.to_json("artists").alias("artists"),
        "album",
        format_local_timestamp(F.col("played_at_local")).alias("played_at"),
        F.col("played_at_date").cast("string"),
        "played_at_hour",
        "played_at_weekday",
        to_utc_ntz(F.col("created_at")).cast("string").alias("created_at"),
    )


def convert_tracks(exports: DataFrame) -> DataFrame:
    """Deduplicate exported rows and parse their timestamp and artist list; unparseable values become null."""
    artists_json = F.col("artists")
    artists = F.when(is_json_null(artists_json), F.array()).otherwise(
        F.array_compact(parse_string_list(artists_json))
    )
    local_time = parse_local_timestamp(F.col("played_at")).alias("played_at_local")
    deduplicated = exports.select(*ROW_KEY, "played_at", *NAME_COLUMNS).distinct()
    return deduplicated.select(
        *ROW_KEY, local_time, "song_name", artists.alias("artists"), "album"
    )


def classify_import_rows(exports: DataFrame, history: DataFrame) -> DataFrame:
    """Label each converted row with its ``outcome``: bad_time, bad_artists, stored, duplicate or inserted."""
    converted = materialize(convert_tracks(exports))
    invalid_reason = F.when(F.col("played_at_local").isNull(), "bad_time").when(
        F.col("artists").isNull(), "bad_artists"
    )
    valid_rows = converted.filter(invalid_reason.isNull())
    new_keys = _first_row_per_key(valid_rows).join(
        candidate_history_keys(history, valid_rows), list(PLAY_KEY), "left_anti"
    )
    outcome = (
        F.when(F.col("first_row_id").isNull(), "stored")
        .when(F.col("row_id") == F.col("first_row_id"), "inserted")
        .otherwise("duplicate")
    )
    classified = skew_join(valid_rows, new_keys, PLAY_KEY, "left").select(
        *converted.columns, outcome.alias("outcome")
    )
    return classified.unionByName(
        converted.filter(invalid_reason.isNotNull()).withColumn(
            "outcome", invalid_reason
        )
    )


def audit_track_exports(exports: DataFrame) -> DataFrame:
    """Return one row per validation rule that an exported row violates; valid rows produce no output."""
    local_time = F.col("played_at_local")
    has_valid_artists = F.forall(parse_string_list(F.col("artists")), F.isnotnull)
    # Comparisons with a null timestamp evaluate to null, so the date, hour and weekday rules skip those rows.
    rules = {
        "bad_artists": ~has_valid_artists.eqNullSafe(True),
        "bad_time": local_time.isNull(),
        "wrong_date": F.col("played_at_date") != local_time.cast("date").cast("string"),
        "wrong_hour": F.col("played_at_hour") != F.hour(local_time),
        "wrong_weekday": F.col("played_at_weekday")
        != weekday_name(local_time.cast("date")),
    }
    rule_results = materialize(
        exports.withColumn("played_at_local", parse_local_timestamp(F.col("played_at")))
        .select(
            *ROW_KEY,
            local_time,
            *(is_violated.alias(rule) for rule, is_violated in rules.items()),
        )
        .distinct()
    )
    violations = rule_results.unpivot(
        list(ROW_KEY), list(rules), "broken_rule", "is_broken"
    ).filter("is_broken")
    with_valid_time = rule_results.filter(local_time.isNotNull())
    duplicates = skew_join(
        with_valid_time,
        _first_row_per_key(with_valid_time).filter("row_count > 1"),
        PLAY_KEY,
    ).filter("row_id > first_row_id")
    return violations.drop("is_broken").unionByName(
        duplicates.select(*ROW_KEY, F.lit("repeated_key").alias("broken_rule"))
    )


def _first_row_per_key(df: DataFrame) -> DataFrame:
    return df.groupBy(*PLAY_KEY).agg(
        F.min("row_id").alias("first_row_id"), F.count("*").alias("row_count")
    )
