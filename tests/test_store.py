import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from mailframe.jobs import curation, migrations
from mailframe.plans.reporting import uncategorized_host_counts
from mailframe.plans.workspace import create_scratch_store
from mailframe.schemas import ADDRESSES, HOSTS, LABEL_EDITS, MANIFEST, MESSAGES
from mailframe.sources.folders import Folder
from mailframe.sources.scratch import checkpoint_root, materialize, short_lived_scratch
from mailframe.sources.store import MailStore, StoreError
from tests.support.awkward_mail import EDGE_CASE_TABLES
from tests.support.rows import address, to_multiset, create_df, host, message

STORED_TABLES = (MESSAGES, ADDRESSES, HOSTS)


def add_host(store, name, category=None):
    return store.append(HOSTS, create_df(store.spark, HOSTS, [host(name, category)]))


def committed_hosts(store) -> dict:
    return dict(MailStore.open(store.spark, store.root).read(HOSTS).collect())


def test_missing_store_or_table_raises_descriptive_error(spark, store, tmp_path):
    with pytest.raises(StoreError, match="no mail store"):
        MailStore.open(spark, str(tmp_path / "elsewhere"))
    with pytest.raises(StoreError, match="no table stored_messages"):
        create_scratch_store(spark, str(tmp_path), MESSAGES)
    with pytest.raises(StoreError, match="no table mail_manifest"):
        store.read(MANIFEST)

    add_host(store, "a")
    shutil.copytree(
        store.root, tmp_path / "partial", ignore=shutil.ignore_patterns(HOSTS.name)
    )
    with pytest.raises(StoreError, match="Cannot read table stored_hosts"):
        MailStore.open(spark, str(tmp_path / "partial")).register_views()


def test_create_fails_if_store_exists(spark, store):
    with pytest.raises(StoreError, match="already"):
        MailStore.create(spark, store.root)


def test_replace_can_read_from_target_table(store):
    add_host(store, "a", "")
    snapshot = store.read(HOSTS)
    store.replace(HOSTS, snapshot.withColumn("category", lit("new")))
    assert committed_hosts(store) == {"a": "new"}
    assert snapshot.collect() == [("a", "")]


def test_failed_write_leaves_table_unchanged(spark, store):
    add_host(store, "a", "kept")
    category = when(col("id") == 99, raise_error("disk full")).cast("string")
    df = spark.range(100).select(
        lit("x").alias("host_name"), category.alias("category")
    )
    with pytest.raises(Exception, match="disk full"):
        store.replace(HOSTS, df)
    assert committed_hosts(store) == {"a": "kept"}


def test_transaction_is_atomic(store):
    with pytest.raises(KeyboardInterrupt), store.transaction():
        add_host(store, "a")
        assert store.read(HOSTS).count() == 1
        assert committed_hosts(store) == {}
        raise KeyboardInterrupt
    add_host(store, "b")
    assert committed_hosts(store) == {"b": None}


def test_stale_writer_is_rejected(spark, store):
    stale_store = MailStore.open(spark, store.root)
    add_host(store, "a")
    with pytest.raises(StoreError, match="Another writer"):
        add_host(stale_store, "b")
    assert committed_hosts(store) == {"a": None}


def test_incremental_read_works_until_compaction(store):
    add_host(store, "a")
    version = store.version
    add_host(store, "b")
    assert store.read_appended(HOSTS, version).collect() == [("b", None)]

    store.compact(HOSTS)
    assert len(store.paths(HOSTS)) == 1
    assert committed_hosts(store) == {"a": None, "b": None}
    with pytest.raises(StoreError, match="rewritten"):
        store.read_appended(HOSTS, version)


def test_merge_recent_does_not_rewrite_large_older_folder(spark, store):
    large_batch = spark.range(20_000).selectExpr(
        "md5(string(id)) AS host_name", "'old' AS category"
    )
    store.append(HOSTS, large_batch)
    [large_path] = store.paths(HOSTS)
    for name in "abc":
        add_host(store, name)
    store.merge_recent(HOSTS, max_folders=3)
    assert store.paths(HOSTS)[:-1] == [large_path]
    assert len(committed_hosts(store)) == 20_003


def test_sql_and_plans_run_on_a_store(spark, store):
    add_host(store, "x.example")
    store.append(MESSAGES, create_df(spark, MESSAGES, [message(1, "2016")]))
    store.append(
        ADDRESSES,
        create_df(spark, ADDRESSES, [address(1, "from", "a@x.example", "2016")]),
    )
    store.register_views()
    assert spark.sql("SELECT mailbox FROM stored_messages").collect() == [("2016",)]
    assert uncategorized_host_counts(spark, store.root).collect() == [
        ("x.example", None, 1)
    ]


def merge_edits(store):
    curation.merge_label_edits(
        store, create_df(store.spark, LABEL_EDITS, EDGE_CASE_TABLES[LABEL_EDITS])
    )


@pytest.mark.parametrize(
    "job",
    [
        curation.append_new_hosts,
        curation.maintain_hosts,
        merge_edits,
        migrations.lower_case_addresses,
        migrations.lower_case_hosts,
        migrations.unquote_mailboxes,
    ],
)
def test_job_is_idempotent_and_leaves_input_files_unchanged(spark, data_dirs, job):
    def read_input_files():
        return {
            path: path.read_bytes() for path in Path(data_dirs["awkward"]).iterdir()
        }

    original_files = read_input_files()
    store = create_scratch_store(spark, data_dirs["awkward"], *STORED_TABLES)
    snapshots = [[to_multiset(store.read(table)) for table in STORED_TABLES]]
    for _ in range(2):
        job(store)
        snapshots.append([to_multiset(store.read(table)) for table in STORED_TABLES])
    assert snapshots[0] != snapshots[1] == snapshots[2]
    assert read_input_files() == original_files


def test_materialize_writes_to_checkpoint_dir(spark):
    root = checkpoint_root(spark).removeprefix("file:")
    assert all(root in path for path in materialize(spark.range(3)).inputFiles())


def test_scratch_context_deletes_only_its_own_intermediate_tables(spark):
    outer_df = materialize(spark.range(3))
    with short_lived_scratch(spark):
        inner_path = Folder(spark.sparkContext, materialize(outer_df).inputFiles()[0])
        assert inner_path.exists()
    assert not inner_path.exists()
    assert materialize(outer_df).count() == 3


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))
