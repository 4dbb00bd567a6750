"""Builders for small input tables."""

import json
from datetime import datetime, timedelta, timezone
from pathlib import Path
from zoneinfo import ZoneInfo

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playtrail import schemas

TABLE_SCHEMAS = {
    "plays": schemas.PLAYS_SCHEMA,
    "listeners": schemas.LISTENERS_SCHEMA,
    "play_counters": schemas.PLAY_COUNTERS_SCHEMA,
    "poll_pages": schemas.POLL_PAGES_SCHEMA,
    "snapshot_files": schemas.SNAPSHOT_FILES_SCHEMA,
    "snapshot_backups": schemas.SNAPSHOT_BACKUPS_SCHEMA,
    "track_exports": schemas.TRACK_EXPORTS_SCHEMA,
}


def utc(text: str) -> datetime:
    """Parse an ISO string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def wall(text: str) -> datetime:
    """Parse an ISO string as a wall-clock datetime."""
    return datetime.fromisoformat(text)


def play(
    play_id,
    listener_id,
    played_at,
    song="Intro",
    artists=("Ann",),
    album="Hits",
    zone="UTC",
    lag=60.0,
) -> tuple:
    """Build a ``plays`` row. Its creation time is ``lag`` seconds after ``played_at``, or null if ``lag`` is None."""
    timestamp = utc(played_at) if isinstance(played_at, str) else played_at
    local_time = timestamp.astimezone(ZoneInfo(zone)).replace(
        tzinfo=None, microsecond=0, fold=0
    )
    created_at = None if lag is None else timestamp + timedelta(seconds=lag)
    date_parts = (local_time.date(), local_time.hour, local_time.strftime("%A"))
    return (
        play_id,
        listener_id,
        song,
        list(artists),
        album,
        local_time,
        timestamp,
        *date_parts,
        created_at,
    )


def item(played_at, song="Intro", artists=("Ann",), album="Hits") -> dict:
    """Build a poll page item."""
    track = {
        "name": song,
        "artists": [{"name": name} for name in artists],
        "album": {"name": album},
    }
    return {"played_at": played_at, "track": track}


def page(batch_id, listener_id, items, fetched_at="2024-10-27 12:00") -> tuple:
    """Build a ``poll_pages`` row. A list of items is serialized to JSON; any other payload is used as is."""
    payload = json.dumps({"items": items}) if isinstance(items, list) else items
    return (
        batch_id,
        listener_id,
        utc(fetched_at) if isinstance(fetched_at, str) else fetched_at,
        payload,
    )


def entry(played_at, song="Intro", artists=("Ann",), album="Hits") -> dict:
    """Build a snapshot entry."""
    return {
        "song_name": song,
        "artists": artists and list(artists),
        "album": album,
        "played_at": played_at,
    }


def snapshot(entries, total=None) -> str:
    """Build a snapshot JSON document."""
    return json.dumps(
        {"total_plays": total, "tracks": entries}, indent=4, ensure_ascii=False
    )


def make_df(schema: str, rows) -> DataFrame:
    """Create a DataFrame from a DDL schema and row tuples."""
    return SparkSession.active().createDataFrame(
        _to_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def make_plays_df(rows) -> DataFrame:
    """Create a ``plays`` DataFrame."""
    return make_df(schemas.PLAYS_SCHEMA, rows)


def make_pages_df(*rows) -> DataFrame:
    """Create a ``poll_pages`` DataFrame."""
    return make_df(schemas.POLL_PAGES_SCHEMA, rows)


def listeners_frame(*rows) -> DataFrame:
    """Create a ``listeners`` DataFrame."""
    return make_df(schemas.LISTENERS_SCHEMA, rows)


def write_tables(directory: Path, **tables) -> str:
    """Write all input tables to a directory as Parquet. Omitted tables are written empty."""
    directory.mkdir(exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(schema, tables.get(name, [])), directory / f"{name}.parquet"
        )
    return str(directory)


def write_landing_file(
    directory: Path, content: str | bytes, name: str = "document.json"
) -> None:
    """Write a document, creating the directory if needed."""
    directory.mkdir(parents=True, exist_ok=True)
    (directory / name).write_bytes(
        content.encode() if isinstance(content, str) else content
    )


def write_page_file(
    directory: Path,
    listener_id: int,
    batch_id: int,
    *items,
    name: str = "document.json",
) -> None:
    """Write a page file using the poller's partition layout."""
    write_landing_file(
        directory / f"listener_id={listener_id}/batch_id={batch_id}",
        json.dumps({"items": items}, indent=2),
        name,
    )


def _to_arrow_table(schema: str, rows) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )
