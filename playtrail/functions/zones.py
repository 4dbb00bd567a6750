"""Time zone resolution. Only exact IANA names are valid, although Spark also accepts offsets and short ids."""

from datetime import date, datetime
from functools import cache
from zoneinfo import ZoneInfo

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from playtrail import defaults

# IANA names missing from Java's available zone ids, mapped to equivalent zones.
_ZONE_ALIASES = {
    "EST": "America/Panama",
    "Factory": "Etc/UTC",
    "GMT+0": "Etc/GMT",
    "GMT-0": "Etc/GMT",
    "HST": "Pacific/Honolulu",
    "MST": "America/Phoenix",
    "ROC": "Asia/Taipei",
}


def resolve_zone_id(name_column: str) -> Column:
    """Resolve a column of time zone names to Spark zone ids, returning null for non-IANA names."""
    alias_cases = " ".join(
        f"WHEN {name_column} = '{name}' THEN '{zone}'"
        for name, zone in _ZONE_ALIASES.items()
    )
    jvm_zone_literals = ", ".join(f"'{name}'" for name in _get_jvm_zones())
    return F.expr(
        f"CASE WHEN {name_column} IN ({jvm_zone_literals}) THEN {name_column} {alias_cases} END"
    )


def resolve_zone_name(name: str) -> str | None:
    """Resolve a single time zone name using the same rules as ``resolve_zone_id``."""
    return name if name in _get_jvm_zones() else _ZONE_ALIASES.get(name)


def today(zone: str = defaults.TIME_ZONE) -> date:
    """Return the current date in ``zone``, regardless of the system time zone."""
    return datetime.now(ZoneInfo(zone)).date()


@cache
def _get_jvm_zones() -> tuple[str, ...]:
    """Return the IANA names in the JVM's time zone database, which Spark uses for conversions."""
    java = SparkSession.active()._jvm.java
    names = java.lang.String.join(" ", java.time.ZoneId.getAvailableZoneIds()).split()
    return tuple(sorted(name for name in names if not name.startswith("SystemV/")))
