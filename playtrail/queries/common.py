"""Shared constants and helpers for the built-in queries."""

from datetime import date, datetime, timezone
from importlib import resources
from string import Template

from pyspark.sql import SparkSession

from playtrail.plans.transfer import bootstrap_history
from playtrail.session import new_scratch_path
from playtrail.sources.store import Store
from playtrail.sources.tables import Tables

# Fixed default dates keep query results reproducible: the date treated as today, the last day of
# model training data, and the inactivity cutoff for erasing a listener.
AS_OF = date(2024, 10, 25)
CUTOFF = date(2024, 9, 27)
ERASURE_CUTOFF = datetime(2023, 10, 26, tzinfo=timezone.utc)


def create_empty_store(spark: SparkSession) -> Store:
    """Create an empty store in the shared scratch directory."""
    return Store(spark, new_scratch_path(spark, "store"))


def create_store_from_tables(tables: Tables) -> Store:
    """Create a store whose history and counters are initialized from the input tables, without copying them."""
    store = create_empty_store(tables.spark)
    bootstrap_history(store, tables.path("plays"), tables.path("play_counters"))
    return store


def load_reference_sql(name: str) -> str:
    """Load the DuckDB SQL that computes a query's expected result from views of the input tables, without Spark.

    A ``$name`` placeholder in a SQL file expands to the statement in ``name.sql``.
    """
    template = Template(
        resources.files(__package__)
        .joinpath("sql", f"{name}.sql")
        .read_text(encoding="utf-8")
    )
    return template.substitute(
        {key: f"({load_reference_sql(key)})" for key in template.get_identifiers()}
    )
