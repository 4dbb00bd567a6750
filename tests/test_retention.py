"""Test that the audit covers every landing file and that deleting fully processed ones never loses or duplicates plays."""

from pathlib import Path

from playtrail.plans import folders, retention
from playtrail.sources import layout
from tests.builders import (
    make_df,
    item,
    write_landing_file,
    write_page_file,
    listeners_frame,
)
from tests.comparison import rows

INVALID_ZONE_LISTENER = (2, "Europe/Lundon", None, None)


def at(minute: int) -> dict:
    return item(f"2024-01-02T10:{minute:02}:00Z")


def get_batch_states(store, pages_dir: Path) -> dict[int | None, str]:
    return dict(
        retention.audit_landing(store, str(pages_dir))
        .select("batch_id", "state")
        .collect()
    )


def test_only_fully_processed_pages_are_deletable(store, tmp_path):
    pages_dir = tmp_path / "pages"
    old_partition = pages_dir / "landed_on=2024-01-01"
    current_partition = pages_dir / "landed_on=2024-01-05"
    write_page_file(old_partition, 1, 1, at(1), item("never"))
    # Simulate a truncated page.
    write_landing_file(old_partition / "listener_id=1/batch_id=2", '{"items": [')
    write_page_file(old_partition, 2, 3, at(3))
    write_page_file(current_partition, 1, 5, at(5))
    write_page_file(current_partition, 2, 6)
    write_landing_file(pages_dir, "Pages land here.", "README.txt")
    folders.sync_folders(
        store,
        str(pages_dir),
        None,
        listeners_frame(INVALID_ZONE_LISTENER),
        publish=False,
    )
    write_page_file(old_partition, 1, 4, at(4))
    write_page_file(current_partition, 1, 7, at(7))

    [(deletable_path,)] = rows(retention.find_deletable_pages(store, str(pages_dir)))
    Path(deletable_path.removeprefix("file:")).unlink()
    expected = {
        1: "gone",
        2: "held",
        3: "held",
        4: "overlooked",
        5: "spent",
        6: "spent",
        7: "pending",
        None: "stray",
    }
    assert get_batch_states(store, pages_dir) == expected

    folders.sync_folders(
        store, str(pages_dir), None, listeners_frame(), publish=False, reread=True
    )
    assert rows(store.read(layout.HISTORY).select("batch_id")) == [
        (1,),
        (3,),
        (4,),
        (5,),
        (7,),
    ]


def test_retains_pages_rejected_before_and_after_listener_merge(store, tmp_path):
    pages_dir = tmp_path / "pages"
    for batch_id in (1, 2, 3):
        write_page_file(pages_dir, 9, batch_id)
    with store.commit() as commit:
        folders.ingest_page_files(
            commit, folders.list_files_after_watermarks(commit, f"file:{pages_dir}")
        )
        rejects = [
            (batch_id, 0, listener_id, "unknown_zone", None, "document.json")
            for batch_id, listener_id in ((1, 9), (2, 2))
        ]
        commit.upsert(
            layout.REJECTED_ITEMS, make_df(layout.REJECTED_ITEMS.schema, rejects)
        )
        commit.upsert(layout.RETIRED_IDS, make_df(layout.RETIRED_IDS.schema, [(9, 2)]))
    assert get_batch_states(store, pages_dir) == {1: "held", 2: "held", 3: "spent"}
