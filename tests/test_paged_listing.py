"""Test recursive directory listing on file systems that are not mounted locally."""

import tracemalloc
import uuid

import pytest
from modelyard.session import with_settings
from modelyard.sources import folder_trees, paged_listing
from modelyard.sources.folder_trees import list_folder_tree
from modelyard.sources.paged_listing import PagedTreeLister
from tests.support.comparison import rows

FILE_NAMES = [
    "top.txt",
    "Train/stray.png",
    "Train/50%20+ [x]/_a.JPG",
    "Train/small/.b.png",
    "Train/small/deeper/still/c.png",
    *(f"Test/crowded/{i}.png" for i in range(12)),
    "Test/crowded/inner/d.png",
]


@pytest.fixture
def store(spark, tmp_path):
    """Yield a ViewFs URI for ``tmp_path`` that only Spark can open."""
    mount_table = uuid.uuid4().hex
    with with_settings(
        spark, {f"fs.viewfs.mounttable.{mount_table}.link./tree": tmp_path.as_uri()}
    ):
        yield f"viewfs://{mount_table}/tree"


def create_files(root, names):
    for name in names:
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(b"x" * (len(name) % 3))


def rows_with_epoch_seconds(listing_df):
    return rows(
        listing_df.withColumn("modified_at", listing_df.modified_at.cast("bigint"))
    )


def test_paginates_large_directories_and_lists_others_in_tasks(
    spark, tmp_path, monkeypatch
):
    create_files(tmp_path, FILE_NAMES)
    expected = rows_with_epoch_seconds(list_folder_tree(spark, str(tmp_path)))
    paged_dirs = []
    original_pages = PagedTreeLister.pages
    monkeypatch.setattr(folder_trees, "is_mounted", lambda root: False)
    monkeypatch.setattr(folder_trees, "ENTRIES_PER_LISTING", 10)
    monkeypatch.setattr(
        PagedTreeLister,
        "pages",
        lambda lister, name: paged_dirs.append(name) or original_pages(lister, name),
    )
    assert (
        rows_with_epoch_seconds(list_folder_tree(spark, tmp_path.as_uri())) == expected
    )
    assert sorted(paged_dirs) == ["", "Test", "Test/crowded", "Train"]


def test_memory_stays_bounded_for_large_directory(spark, tmp_path, store, monkeypatch):
    monkeypatch.setattr(paged_listing, "ENTRIES_PER_PAGE", 50)
    monkeypatch.setattr(folder_trees, "FILES_PER_TASK", 100)
    memory_samples = []
    original_entry_batch = folder_trees._entry_batch
    listing_filters = [tracemalloc.Filter(True, paged_listing.__file__)]

    def entry_batch_spy(entries):
        memory_samples.append(
            sum(
                trace.size
                for trace in tracemalloc.take_snapshot()
                .filter_traces(listing_filters)
                .traces
            )
        )
        return original_entry_batch(entries)

    monkeypatch.setattr(folder_trees, "_entry_batch", entry_batch_spy)
    create_files(tmp_path, (f"Train/crowded/{i}.png" for i in range(2_000)))
    tracemalloc.start()
    try:
        listing_df = list_folder_tree(spark, store)
    finally:
        tracemalloc.stop()
    assert listing_df.count() == 2_000 and len(memory_samples) > 20
    assert max(memory_samples) < 2 * max(memory_samples[:3])
