"""Syncing from .eml files reads only new messages and matches a sync from their archive."""

from datetime import date, datetime
from pathlib import Path

import pytest

from mailframe.cli import main
from mailframe.jobs import archives
from mailframe.jobs.archives import as_attempts, pack_eml_tree, sync_eml_tree
from mailframe.jobs.sync import SyncReport, sync
from mailframe.operators.downloads import first_raw_downloads
from mailframe.plans.workspace import read_table, create_scratch_store
from mailframe.schemas import ADDRESSES, ARCHIVE, DOWNLOADS, MESSAGES, REJECTS
from mailframe.sources.eml import list_eml_files, read_eml_files, write_eml_tree
from mailframe.sources.file_trees import FileTree
from tests.support.rows import (
    to_multiset,
    create_df,
    key,
    manifest_entry,
    mail,
    message,
)

SAMPLE_MAIL = mail(b"hello", From="Al <al@x.example>")


def create_eml_tree(spark, base_dir: Path, rows: list[dict]) -> str:
    write_eml_tree(create_df(spark, ARCHIVE, rows), str(base_dir / "tree"))
    return str(base_dir / "tree")


@pytest.fixture
def opened(monkeypatch) -> list[int]:
    """Record the UID of each file that a sync reads."""
    uids = []

    def spy_read_eml_files(tree, files_df):
        uids.extend(row.uid for row in files_df.collect())
        return read_eml_files(tree, files_df)

    monkeypatch.setattr(archives, "read_eml_files", spy_read_eml_files)
    return uids


def test_eml_sync_matches_archive_sync(spark, data_dirs, tmp_path, writes):
    data_dir = data_dirs["small"]
    root = str(tmp_path / "tree")
    write_eml_tree(first_raw_downloads(read_table(spark, data_dir, DOWNLOADS)), root)
    eml_store, archive_store = (
        create_scratch_store(spark, data_dir, MESSAGES, ADDRESSES) for _ in range(2)
    )
    writes.clear()
    archive_df = pack_eml_tree(spark, root, str(tmp_path / "archive"))
    report = sync_eml_tree(root, eml_store)
    assert not any({"raw", "body"} & write.shuffled for write in writes)

    assert (
        report == sync(as_attempts(archive_df), archive_store) and report.messages_added
    )
    for table in (MESSAGES, ADDRESSES, REJECTS):
        assert to_multiset(eml_store.read(table)) == to_multiset(
            archive_store.read(table)
        )


def test_reads_only_one_file_per_new_key(spark, store, tmp_path, opened):
    rows = [manifest_entry(uid, raw=SAMPLE_MAIL) for uid in (1, 2, 3)] + [
        manifest_entry(3, '"Inbox"', raw=SAMPLE_MAIL)
    ]
    rows.append(
        manifest_entry(
            4, internal_date=datetime(2015, 12, 31, 23, 59, 59), raw=SAMPLE_MAIL
        )
    )
    root = create_eml_tree(spark, tmp_path, rows)
    store.append(MESSAGES, create_df(spark, MESSAGES, [message(1, '"Inbox"')]))
    store.append(
        REJECTS,
        create_df(spark, REJECTS, [key(uid, error="refused") for uid in (2, 9)]),
    )

    assert sync_eml_tree(root, store, date(2016, 1, 1)) == SyncReport(2, 2)
    assert sorted(opened) == [2, 3]
    assert to_multiset(store.read(REJECTS), ["uid"]) == to_multiset([(9,)])

    table_paths = list(map(store.paths, store.tables()))
    main(["sync", store.root, "--eml", root, "--since", "2016-01-01"])
    store.refresh()
    assert list(map(store.paths, store.tables())) == table_paths

    # The previous run updated the key index, so the next one has nothing to commit.
    version = store.version
    assert sync_eml_tree(root, store, date(2016, 1, 1)) == SyncReport(0, 0)
    assert sorted(opened) == [2, 3] and store.version == version


def test_interrupted_load_resumes_with_remaining_files(
    spark, store, tmp_path, opened, monkeypatch
):
    root = create_eml_tree(
        spark, tmp_path, [manifest_entry(uid, raw=SAMPLE_MAIL) for uid in range(6)]
    )
    store_files = archives._store_files

    def store_then_interrupt(*args):
        store_files(*args)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(archives, "_store_files", store_then_interrupt)
        sync_eml_tree(root, store, portions=2)
    assert sync_eml_tree(root, store) == SyncReport(3, 6)
    assert sorted(opened) == list(range(6))


def test_large_folder_is_partitioned_by_byte_size(spark, tmp_path):
    rows = [manifest_entry(uid, raw=bytes(1_000)) for uid in range(400)]
    tree = FileTree.at(spark, create_eml_tree(spark, tmp_path, rows))
    eml_df = read_eml_files(tree, list_eml_files(spark, tree), bytes_per_task=20_000)
    rows_per_partition = to_multiset(eml_df.selectExpr("spark_partition_id()"))
    assert rows_per_partition.total() == 400 and max(rows_per_partition.values()) <= 40
