"""Command-line interface, with one subcommand for each job or report on a store."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timezone

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtrail import defaults, schemas
from playtrail.operators import charts, streaks, summary
from playtrail.operators.settings import DefaultSettings, with_defaults
from playtrail.plans import (
    erasure,
    folders,
    maintenance,
    merging,
    publish,
    repair,
    retention,
    transfer,
    warehouse,
)
from playtrail.plans.steps import validate_settings
from playtrail.session import create_empty_df, session_builder
from playtrail.sources import exports, landing
from playtrail.sources.layout import (
    COUNTERS,
    HISTORY,
    KEYED_TABLES,
    RECEIVED_BACKUPS,
    REPORTS,
    SNAPSHOT_BACKUPS,
    TABLES,
)
from playtrail.sources.listing import list_files
from playtrail.sources.store import Store, Table
from playtrail.sources.tables import Tables
from playtrail.streaming import pages, plays

log = logging.getLogger("playtrail")

OPTIONS = {
    "--pages": dict(
        required=True,
        help="folder of pages, as [landed_on=<date>/]listener_id=<id>/batch_id=<id>/<file>",
    ),
    "--snapshots": dict(help="folder of snapshot files, as listener_id=<id>/<file>"),
    "--listeners": dict(
        help="Parquet table of listeners' settings; without it, the defaults apply to everyone"
    ),
    "--plays": dict(required=True, help="Parquet table of plays"),
    "--counters": dict(help="Parquet table of lifetime counters"),
    "--exports": dict(
        required=True, help="Parquet table of exported rows, or a folder of exports"
    ),
    "--backups": dict(
        help="Parquet table of snapshot versions; by default those that the store has kept"
    ),
    "--tables": dict(
        help="folder of input tables, as <name>.parquet, that the store is to keep from now on"
    ),
    "--before": dict(
        required=True,
        type=datetime.fromisoformat,
        help="a date or time, in UTC unless it has an offset",
    ),
    "--to": dict(required=True, help="folder to write to"),
    "--files": dict(
        help="folder in which to keep listener_id=<id>/snapshot.json and report.md up to date"
    ),
    "--zone": dict(
        default=defaults.TIME_ZONE, help="the time zone of listeners who have set none"
    ),
    "--snapshot-size": dict(
        type=int,
        default=defaults.SNAPSHOT_SIZE,
        help="for listeners who have set no valid one",
    ),
    "--page-size": dict(
        type=int,
        default=defaults.PAGE_SIZE,
        help="for listeners who have set no valid one",
    ),
    "--reread": dict(
        action="store_true",
        help="read files that earlier runs took again, as after correcting a zone",
    ),
    "--sweep": dict(
        action="store_true",
        help="list all landed files, and not only those past the last run's marks",
    ),
    "--everyone": dict(
        action="store_true",
        help="report the totals of all listeners, and not only of the polled ones",
    ),
    "--exported": dict(
        help="a folder of exports whose earlier versions are to be listed too"
    ),
    "--reconcile": dict(
        action="store_true",
        help="follow the plays that were erased, merged or rezoned as well",
    ),
    "--landed": dict(help="a folder of pages whose spent ones are to be listed too"),
    "--as-of": dict(
        type=date.fromisoformat,
        help="the date from which current streaks count back; by default today",
    ),
    "--strict": dict(
        action="store_true",
        help="fail on bad settings, pages or items instead of setting them aside",
    ),
    "--no-publish": dict(
        action="store_true", help="leave snapshots and reports to a later sync"
    ),
    "--every": dict(
        help="keep running, at an interval such as '30 minutes'; by default stop when caught up"
    ),
    "--listener": dict(
        type=int, help="only this listener; by default all listeners together"
    ),
    "-n": dict(type=int, default=defaults.TOP_N, help="the length of the chart"),
}
SETTINGS_OPTIONS = ("--listeners", "--zone", "--snapshot-size", "--page-size")
INGEST_OPTIONS = ("--pages", "--files", *SETTINGS_OPTIONS, "--as-of")


@dataclass
class CommandContext:
    """The Spark session, store and parsed arguments for one CLI invocation."""

    spark: SparkSession
    store: Store
    args: argparse.Namespace

    def parquet(self, path: str | None, schema: str) -> DataFrame:
        """Read a Parquet table, or return an empty DataFrame if no path is given."""
        return (
            self.spark.read.schema(schema).parquet(path)
            if path
            else create_empty_df(self.spark, schema)
        )

    def listeners(self) -> DataFrame:
        """Read the current listener settings and apply this run's defaults."""
        default_settings = DefaultSettings(
            self.args.zone, self.args.snapshot_size, self.args.page_size
        )
        return with_defaults(
            self.parquet(self.args.listeners, schemas.LISTENERS_SCHEMA),
            default_settings,
        )

    def chosen(self, table: Table) -> DataFrame:
        """Read a table from the store, filtered by ``--listener`` if given."""
        if self.args.listener is None:
            return self.store.read(table)
        listener_id_df = self.spark.range(1).select(
            F.lit(self.args.listener).cast("long").alias("listener_id")
        )
        return self.store.latest().read(table, listener_id_df)


def _adopt(run: CommandContext) -> DataFrame:
    """Bootstrap a store from existing Parquet tables, without copying them."""
    transfer.bootstrap_history(run.store, run.args.plays, run.args.counters)
    return run.store.read(HISTORY).agg(F.count("*").alias("history_plays"))


def _sync(run: CommandContext) -> DataFrame:
    """Merge newly landed pages into the history, update the counters and republish."""
    args = run.args
    options = {
        name: getattr(args, name)
        for name in ("as_of", "strict", "everyone", "sweep", "reread")
    }
    options["publish"] = not args.no_publish
    metrics_df = folders.sync_folders(
        run.store, args.pages, args.files, run.listeners(), args.snapshots, **options
    )
    metric_columns = [name for name in metrics_df.columns if name != "listener_id"]
    return metrics_df.agg(
        *(F.sum(F.col(name).cast("long")).alias(name) for name in metric_columns)
    ).fillna(0)


def _stream(run: CommandContext) -> DataFrame:
    """Sync pages as they land, resuming where the last run stopped."""
    args = run.args
    validate_settings(run.listeners())
    pages.stream_folders(
        run.store, args.pages, args.files, run.listeners, args.as_of, args.every
    ).awaitTermination()
    return run.store.read(HISTORY).agg(F.count("*").alias("history_plays"))


def _migrate(run: CommandContext) -> DataFrame:
    """Backfill the history from snapshot files, without syncing."""
    if not run.args.snapshots:
        raise ValueError("there is nothing to migrate without --snapshots")
    migrated_df = folders.migrate_folder(
        run.store, run.args.snapshots, run.listeners(), run.args.reread
    )
    return migrated_df.agg(F.count("*").alias("migrated_plays"))


def _audit(run: CommandContext) -> DataFrame:
    """Count landed files by state: pending, overlooked, stray, held, spent or gone."""
    by_state = retention.audit_landing(run.store, run.args.pages).groupBy("state")
    return by_state.agg(
        F.count("*").alias("files"), F.min("path").alias("example")
    ).orderBy("state")


def _publish(run: CommandContext) -> DataFrame:
    """Rebuild every listener's snapshot and report."""
    with run.store.commit() as commit:
        publish.publish(commit, run.listeners(), run.args.as_of)
    if run.args.files:
        folders.write_documents(run.store, run.args.files)
    return commit.read(REPORTS).agg(F.count("*").alias("reports"))


def _resize(run: CommandContext) -> DataFrame:
    """Republish the snapshots that a changed snapshot size makes longer or shorter."""
    resized_df = publish.resize_snapshots(run.store, run.listeners())
    if run.args.files:
        folders.write_documents(run.store, run.args.files)
    return resized_df.agg(F.count_distinct("listener_id").alias("resized_snapshots"))


def _repair(run: CommandContext) -> DataFrame:
    """Rewrite the published files that are missing or differ from the store."""
    return (
        repair.repair_documents(run.store, run.args.to)
        .groupBy("state")
        .count()
        .orderBy("state")
    )


def _import(run: CommandContext) -> DataFrame:
    """Merge tables exported from single-listener databases into the history."""
    export_df = exports.read_export(run.spark, run.args.exports)
    return (
        transfer.import_tracks(run.store, export_df, run.listeners())
        .groupBy("outcome")
        .count()
        .orderBy("outcome")
    )


def _export(run: CommandContext) -> DataFrame:
    """Export the history in the text format of a single-listener database."""
    exported_df = transfer.export_tracks(run.chosen(HISTORY), run.args.to)
    path = exports.get_current_export_path(run.spark, run.args.to)
    return exported_df.agg(F.count("*").alias("plays"), F.lit(path).alias("path"))


def _warehouse(run: CommandContext) -> DataFrame:
    """Incrementally load new plays into a warehouse of plays, songs, albums and artists."""
    target_store = Store(run.spark, run.args.to)
    if run.args.reconcile:
        counts = map(F.lit, warehouse.reconcile_history(target_store, run.store))
        return (
            run.spark.range(1).select(*counts).toDF("retracted_plays", "loaded_plays")
        )
    return run.spark.range(1).select(
        F.lit(warehouse.load_history(target_store, run.store)).alias("loaded_plays")
    )


def _restore(run: CommandContext) -> DataFrame:
    """Restore plays missing from the history using snapshot backups."""
    path = run.args.backups
    backups_df = (
        run.parquet(path, schemas.SNAPSHOT_BACKUPS_SCHEMA)
        if path
        else run.store.read(SNAPSHOT_BACKUPS)
    )
    backup_plays_df = transfer.restore_from_backups(
        run.store, backups_df, run.listeners()
    )
    return backup_plays_df.agg(F.count_if(~F.col("in_history")).alias("restored_plays"))


def _rezone(run: CommandContext) -> DataFrame:
    """Recompute local times after listeners have changed their time zone."""
    if not run.args.listeners:
        raise ValueError(
            "without --listeners, every play would move to the default zone"
        )
    changes_df = maintenance.convert_history_timezones(run.store, run.listeners())
    return changes_df.agg(
        F.count_if("kept").alias("moved_plays"),
        F.count_if(~F.col("kept")).alias("dropped_plays"),
    )


def _merge_accounts(run: CommandContext) -> DataFrame:
    """Merge listener ids that track the same account into the lowest id."""
    outcomes_df = merging.merge_accounts(run.store, run.listeners(), run.args.as_of)
    if run.args.files:
        folders.write_documents(run.store, run.args.files)
    return outcomes_df.groupBy("outcome").count().orderBy("outcome")


def _prune_backups(run: CommandContext) -> DataFrame:
    """Prune snapshot backups whose plays are all covered by other versions."""
    own_df, received_df = (
        maintenance.prune_backups(run.store, table)
        for table in (SNAPSHOT_BACKUPS, RECEIVED_BACKUPS)
    )
    return own_df.union(received_df).groupBy("outcome").count().orderBy("outcome")


def _compact(run: CommandContext) -> DataFrame:
    """Compact small files in the history (one directory per date) and in the other tables."""
    maintenance.compact_logs(
        run.store, [*KEYED_TABLES, *pages.KEYED_TABLES, *plays.KEYED_TABLES]
    )
    return maintenance.compact_history(run.store).agg(
        F.count_if("rewritten").alias("rewritten_dates")
    )


def _erase(run: CommandContext) -> DataFrame:
    """Erase listeners whose last play and last poll precede the cutoff, and list pending deletions."""
    args = run.args
    polls_df = landing.add_ids_from_path(
        list_files(run.spark, args.pages).files, *landing.PAGE_ID_COLUMNS
    ).filter("fault IS NULL")
    if args.tables:
        erasure.register_inputs(run.store, Tables(run.spark, args.tables))
    cutoff = args.before.replace(tzinfo=args.before.tzinfo or timezone.utc)
    tables = [*TABLES, *pages.TABLES, *plays.KEYED_TABLES]
    report_df = erasure.erase_listeners(
        run.store,
        cutoff,
        polls_df.withColumnRenamed("written_at", "fetched_at"),
        tables,
    )
    return report_df.filter("erased").select(
        "listener_id", "rows_removed", "documents_left", "awaiting_deletion"
    )


def _list_superseded(run: CommandContext) -> DataFrame:
    """List the directories and document files that the store no longer uses, for a retention policy to delete."""
    superseded_exports = (
        exports.list_superseded_exports(run.spark, run.args.exported)
        if run.args.exported
        else []
    )
    unused_df = run.spark.createDataFrame(
        [(path,) for path in run.store.superseded_paths() + superseded_exports],
        "path STRING",
    )
    if run.args.landed:
        unused_df = unused_df.union(
            retention.find_deletable_pages(run.store, run.args.landed)
        )
    return (
        unused_df.union(folders.find_orphaned_documents(run.store, run.args.files))
        if run.args.files
        else unused_df
    )


def _stats(run: CommandContext) -> DataFrame:
    """Show totals, distinct counts, top lists, streaks, daily average and histograms."""
    return summary.stats_summary(
        run.chosen(HISTORY),
        run.chosen(COUNTERS),
        as_of=run.args.as_of,
        by=schemas.GLOBAL_KEY,
    )


def _streak(run: CommandContext) -> DataFrame:
    """Show the current and longest streaks of listening days."""
    return streaks.listening_streaks(
        run.chosen(HISTORY), run.args.as_of, by=schemas.GLOBAL_KEY
    )


def _top_artists(run: CommandContext) -> DataFrame:
    """Show the most played artists."""
    return charts.top_artists(run.chosen(HISTORY), run.args.n).orderBy("chart_rank")


def _top_albums(run: CommandContext) -> DataFrame:
    """Show the most played albums."""
    return charts.top_albums(run.chosen(HISTORY), run.args.n).orderBy("chart_rank")


def _top_songs(run: CommandContext) -> DataFrame:
    """Show the most played songs."""
    return charts.top_songs(run.chosen(HISTORY), run.args.n).orderBy("chart_rank")


COMMANDS: dict[str, tuple[Callable[[CommandContext], DataFrame], Sequence[str]]] = {
    "adopt": (_adopt, ["--plays", "--counters"]),
    "sync": (
        _sync,
        [
            *INGEST_OPTIONS,
            "--snapshots",
            "--strict",
            "--no-publish",
            "--everyone",
            "--sweep",
            "--reread",
        ],
    ),
    "stream": (_stream, [*INGEST_OPTIONS, "--every"]),
    "migrate": (_migrate, ["--snapshots", *SETTINGS_OPTIONS, "--reread"]),
    "audit": (_audit, ["--pages"]),
    "publish": (_publish, [*SETTINGS_OPTIONS, "--as-of", "--files"]),
    "resize": (_resize, [*SETTINGS_OPTIONS, "--files"]),
    "repair": (_repair, ["--to"]),
    "import": (_import, ["--exports", *SETTINGS_OPTIONS]),
    "export": (_export, ["--to", "--listener"]),
    "warehouse": (_warehouse, ["--to", "--reconcile"]),
    "restore": (_restore, ["--backups", *SETTINGS_OPTIONS]),
    "rezone": (_rezone, SETTINGS_OPTIONS),
    "merge-accounts": (_merge_accounts, [*SETTINGS_OPTIONS, "--as-of", "--files"]),
    "thin": (_prune_backups, []),
    "compact": (_compact, []),
    "erase": (_erase, ["--before", "--pages", "--tables"]),
    "superseded": (_list_superseded, ["--files", "--exported", "--landed"]),
    "stats": (_stats, ["--listener", "--as-of"]),
    "streak": (_streak, ["--listener", "--as-of"]),
    "top-artists": (_top_artists, ["--listener", "-n"]),
    "top-albums": (_top_albums, ["--listener", "-n"]),
    "top-songs": (_top_songs, ["--listener", "-n"]),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and print its result as JSON Lines. Return 0 on success and 1 on failure."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(name)s: %(levelname)s: %(message)s")
    spark = (
        SparkSession.getActiveSession()
        or session_builder(f"playtrail {args.command}").getOrCreate()
    )
    try:
        result_df = args.job(CommandContext(spark, Store(spark, args.store), args))
        for (line,) in result_df.select(F.to_json(F.struct("*"))).toLocalIterator():
            print(line)
    except (ValueError, OSError, PySparkException, Py4JError) as error:
        log.error("%s failed: %s", args.command, error)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="playtrail", description="Keep and analyse listening histories on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (job, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "store", help="folder of the store; it need not exist yet"
        )
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    return parser
