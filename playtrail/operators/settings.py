"""Resolve listener settings and apply defaults."""

from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtrail import defaults
from playtrail.functions.zones import resolve_zone_name, resolve_zone_id
from playtrail.operators.groups import distinct_listener_ids
from playtrail.operators.joins import lookup_join

# The largest page size the upstream service returns.
MAX_PAGE_SIZE = 50
_MAX_SNAPSHOT_SIZE = 2**31 - 1


@dataclass(frozen=True)
class DefaultSettings:
    """Deployment-wide defaults for listeners who have no valid setting of their own."""

    zone_name: str = defaults.TIME_ZONE
    snapshot_size: int = defaults.SNAPSHOT_SIZE
    page_size: int = defaults.PAGE_SIZE


def with_defaults(listeners: DataFrame, default_settings: DefaultSettings) -> DataFrame:
    """Attach deployment defaults to the settings table, so that every job that receives it applies them.

    The defaults are stored in the schema metadata. Raises ``ValueError`` if any of them is invalid.
    """
    if resolve_zone_name(default_settings.zone_name) is None:
        raise ValueError(
            f"the default zone {default_settings.zone_name!r} is no IANA name"
        )
    if not 1 <= default_settings.snapshot_size <= _MAX_SNAPSHOT_SIZE:
        raise ValueError(
            f"the default snapshot size must be a positive 32-bit number, got {default_settings.snapshot_size}"
        )
    if not 1 <= default_settings.page_size <= MAX_PAGE_SIZE:
        raise ValueError(
            f"the default page size must be from 1 to {MAX_PAGE_SIZE}, got {default_settings.page_size}"
        )
    return listeners.withMetadata("zone_name", {"defaults": asdict(default_settings)})


def get_defaults(listeners: DataFrame) -> DefaultSettings:
    """Read the defaults from the settings table's schema metadata."""
    return DefaultSettings(**listeners.schema["zone_name"].metadata.get("defaults", {}))


def resolve_settings(listeners: DataFrame, *other_dfs: DataFrame) -> DataFrame:
    """Return the effective settings and a validity flag for each listener in any of the input tables.

    Settings are valid if the time zone is known and no numeric setting is out of range.
    """
    all_listeners = (
        listeners.join(distinct_listener_ids(*other_dfs), "listener_id", "full")
        if other_dfs
        else listeners
    )
    return _with_effective_settings(all_listeners).select(
        "listener_id",
        "zone_name",
        F.col("zone").isNotNull().alias("zone_known"),
        "snapshot_size",
        "page_size",
        (
            F.col("zone").isNotNull()
            & _is_unset_or_valid("max_history_size", "snapshot_size")
            & _is_unset_or_valid("fetch_limit", "page_size")
        ).alias("is_valid"),
    )


def with_settings(
    df: DataFrame, listeners: DataFrame, *setting_names: str
) -> DataFrame:
    """Add the listener's ``zone``, ``zone_name``, ``snapshot_size`` or ``page_size`` to each row.

    ``zone`` is null for a listener whose zone name is unknown.
    """
    default_values = asdict(get_defaults(listeners))
    default_values["zone"] = resolve_zone_name(default_values["zone_name"])
    settings = _with_effective_settings(listeners).select(
        "listener_id", *setting_names, F.lit(True).alias("_is_set")
    )
    setting_columns = [
        F.when(F.col("_is_set"), F.col(name))
        .otherwise(default_values[name])
        .alias(name)
        for name in setting_names
    ]
    return lookup_join(df, settings, "listener_id", "left").select(
        *df.columns, *setting_columns
    )


def _with_effective_settings(settings: DataFrame) -> DataFrame:
    default_settings = get_defaults(settings)
    history_size = F.col("max_history_size")
    fetch_limit = F.col("fetch_limit")
    return settings.withColumns(
        {
            "zone_name": F.coalesce("zone_name", F.lit(default_settings.zone_name)),
            "snapshot_size": F.when(history_size > 0, history_size).otherwise(
                default_settings.snapshot_size
            ),
            "page_size": F.when(
                fetch_limit.between(1, MAX_PAGE_SIZE), fetch_limit
            ).otherwise(default_settings.page_size),
        }
    ).withColumn("zone", resolve_zone_id("zone_name"))


def _is_unset_or_valid(configured_column: str, effective_column: str) -> Column:
    return F.col(configured_column).isNull() | (
        F.col(configured_column) == F.col(effective_column)
    )
