import tracemalloc
from datetime import datetime

import pytest

from mailframe.jobs.archives import pack_eml_tree
from mailframe.plans.archiving import archive_scan
from mailframe.schemas import ARCHIVE
from mailframe.sources.eml import read_eml_tree, write_eml_tree
from mailframe.sources.file_trees import FileTree, UnrecognizedPathError, list_files
from mailframe.sources.scratch import EXPORT_SETTING, export_path
from tests.support.rows import assert_rows_equal, to_multiset, create_df, manifest_entry

EDGE_CASE_NAMES = [
    "2016",
    "a/b",
    "100% done",
    "%2F",
    "a+b c",
    "Re: x=y",
    "..",
    "",
    "_hidden",
    "é*[?]{}",
]


@pytest.fixture(params=["", "viewfs://cluster/disk"], ids=["mounted", "through Hadoop"])
def prefix(request):
    return request.param


def test_round_trip_preserves_keys_timestamps_and_raw_bytes(spark, tmp_path, prefix):
    rows = [
        manifest_entry(2**63 - 1, name, account=name, raw=bytes(range(256)))
        for name in EDGE_CASE_NAMES
    ]
    rows.append(
        manifest_entry(
            1, uidvalidity=2**40, internal_date=datetime(2016, 3, 13, 2, 30), raw=b"x"
        )
    )
    rows.append(manifest_entry(1, "очень длинное имя " * 8, raw=b"x"))
    root = str(tmp_path / "tree")
    assert write_eml_tree(create_df(spark, ARCHIVE, rows), root) == len(rows)
    assert_rows_equal(read_eml_tree(spark, prefix + root), rows)


def test_reads_only_message_files_and_logs_unrecognized_paths(
    spark, tmp_path, prefix, caplog
):
    partition_dir = tmp_path / "account=a+b" / "mailbox=50% off" / "uidvalidity=1"
    partition_dir.mkdir(parents=True)
    for name in ("1.eml", "notes.txt", "notes.eml", ".draft-1"):
        (partition_dir / name).write_bytes(b"x")
    (partition_dir / "2.eml").touch()
    (tmp_path / "3.eml").write_bytes(b"x")
    messages_df = read_eml_tree(spark, f"{prefix}{tmp_path}")
    assert to_multiset(messages_df, ["account", "mailbox", "uid"]) == to_multiset(
        [("a+b", "50% off", 1)]
    )
    assert f"cannot be placed in a mailbox: 3, such as {tmp_path}/3.eml" in caplog.text


def test_pack_rejects_paths_without_message_keys(spark, tmp_path):
    (tmp_path / "Re: offer.eml").write_bytes(b"x")
    with pytest.raises(UnrecognizedPathError, match="Re: offer.eml"):
        pack_eml_tree(spark, str(tmp_path), str(tmp_path / "archive"))


def test_large_directory_listing_uses_bounded_memory_and_is_split_across_tasks(
    spark, tmp_path
):
    partition_dir = tmp_path / "account=ann" / "mailbox=Inbox" / "uidvalidity=1"
    partition_dir.mkdir(parents=True)
    for uid in range(25_000):
        (partition_dir / f"{uid}.eml").write_bytes(b"x")
    tree = FileTree.at(spark, str(tmp_path))

    tracemalloc.start()
    assert sum(1 for _ in tree.entries(str(partition_dir))) == 25_000
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 250_000

    counts_per_task = (
        list_files(spark, tree).groupBy("_metadata.file_path").count().collect()
    )
    assert sum(row["count"] for row in counts_per_task) == 25_000
    assert max(row["count"] for row in counts_per_task) < 5_000


def test_export_rejects_existing_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        write_eml_tree(create_df(spark, ARCHIVE, []), str(tmp_path))


def test_export_does_not_require_mounted_checkpoint_directory(
    spark, data_dirs, tmp_path, monkeypatch
):
    expected = to_multiset(archive_scan(spark, data_dirs["awkward"]))
    session = spark.newSession()
    session.conf.set(EXPORT_SETTING, str(tmp_path / "exports"))
    remote_root = f"viewfs://cluster/disk{tmp_path}/scratch"
    monkeypatch.setattr(
        "mailframe.sources.scratch.checkpoint_root", lambda _: remote_root
    )

    assert to_multiset(archive_scan(session, data_dirs["awkward"])) == expected
    assert any(tmp_path.glob("exports/**/*.eml")) and any(
        tmp_path.glob("scratch/**/*.parquet")
    )


def test_export_on_cluster_does_not_fall_back_to_local_directory(
    spark, tmp_path, monkeypatch
):
    remote_root = f"viewfs://cluster/disk{tmp_path}/scratch"
    monkeypatch.setattr(
        "mailframe.sources.scratch.checkpoint_root", lambda _: remote_root
    )
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match=EXPORT_SETTING):
        export_path(spark, "eml")
