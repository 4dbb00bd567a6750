"""Reconcile the published files with the store, and rewrite those that are missing or modified.

A sync only writes documents for listeners with new plays, so a corrupted file would otherwise stay corrupted
until its listener's next play, which may never happen.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtrail.plans.folders import (
    REPORT_FILE,
    SNAPSHOT_FILE,
    read_published_fragments,
    write_documents,
)
from playtrail.session import materialize
from playtrail.sources import files, landing
from playtrail.sources.listing import list_files
from playtrail.sources.store import Store

DOCUMENT_KEY = ["listener_id", "name"]


def audit_documents(store: Store, output_folder: str) -> DataFrame:
    """Return the ``state`` of each document by ``listener_id`` and ``name``. ``output_folder`` must exist.

    The state is ``intact`` if the file matches the store byte for byte, ``differs`` if it does not, ``missing`` if
    there is no file, ``withdrawn`` if only the file exists, and ``unchecked`` if it is too large to load in a task.
    Contents are compared only when the sizes match, using checksums of the stored fragments.
    """
    line = F.concat("text", F.lit("\n"))
    part = F.struct(
        "position", F.octet_length(line).alias("size"), F.md5(line).alias("digest")
    )
    expected = (
        read_published_fragments(store.latest())
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.sum(part["size"]).alias("due_bytes"),
            F.sort_array(F.collect_list(part)).alias("parts"),
        )
    )
    listing = list_files(store.spark, output_folder, skip_corrupt=True)
    name = F.col("name")
    expected_path = F.format_string(
        "%s/listener_id=%d/%s",
        F.lit(files.qualify_path(store.spark, output_folder)),
        "listener_id",
        name,
    )
    listed = landing.add_ids_from_path(listing.files, "listener_id").withColumn(
        "name", F.substring_index("path", "/", -1)
    )
    actual = listed.filter(
        name.isin(SNAPSHOT_FILE, REPORT_FILE) & (F.col("path") == expected_path)
    )
    joined = materialize(actual.join(expected, DOCUMENT_KEY, "full"))

    size_matches = F.col("bytes") == F.col("due_bytes")
    is_too_large = F.col("bytes") > landing.MAX_SNAPSHOT_BYTES
    loaded = listing.with_content(
        joined.filter(size_matches & ~is_too_large), "listener_id"
    )
    compared = loaded.select(
        *DOCUMENT_KEY,
        _content_matches_parts(F.col("content"), F.col("parts")).alias("is_equal")
    )
    state = (
        F.when(F.col("path").isNull(), "missing")
        .when(F.col("parts").isNull(), "withdrawn")
        .when(F.col("is_equal"), "intact")
        .when(size_matches & is_too_large, "unchecked")
        .otherwise("differs")
    )
    return materialize(
        joined.join(compared, DOCUMENT_KEY, "left").select(
            *DOCUMENT_KEY, state.alias("state")
        )
    )


def repair_documents(store: Store, output_folder: str) -> DataFrame:
    """Rewrite the documents not verified as intact, and return the pre-repair ``audit_documents`` result.

    Each file is replaced in full, so an interrupted repair is safe to rerun. Withdrawn files are not deleted.
    """
    files.make_dir(store.spark, output_folder)
    audited = audit_documents(store, output_folder)
    write_documents(
        store,
        output_folder,
        only=audited.filter("state != 'intact'").select(*DOCUMENT_KEY),
    )
    return audited


def _content_matches_parts(content: Column, parts: Column) -> Column:
    def advance_if_match(offset: Column, part: Column) -> Column:
        return F.when(
            F.md5(F.substring(content, offset, part["size"])) == part["digest"],
            offset + part["size"],
        )

    return F.aggregate(parts, F.lit(1), advance_if_match).isNotNull()
