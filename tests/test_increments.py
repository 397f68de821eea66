"""Incremental runs scale with the volume of new mail, not the store size, and miss no records."""

import re
from datetime import date, datetime

import pytest
from pyspark.sql.functions import expr, lit

from mailframe.algorithms.positions import rows_at, with_row_position
from mailframe.cli import main
from mailframe.functions import addresses
from mailframe.jobs.extraction import extract_pending
from mailframe.jobs.retention import purge_before
from mailframe.jobs.sync import SyncReport, store_new_messages, sync
from mailframe.schemas import ADDRESSES, DOWNLOADS, MANIFEST, MESSAGES
from mailframe.sources.key_index import KeyIndex
from mailframe.sources.scratch import materialize
from mailframe.sources.store import MailStore
from mailframe.sources.tables import Period
from tests.support.plans import physical_plan, count_rows_read, shuffled_columns
from tests.support.rows import (
    address,
    to_multiset,
    download,
    create_df,
    key,
    mail,
    generate_messages,
    message,
)

SAMPLE_MAIL = mail(From="Al <al@x.example>", To="bare@x.example")


def add(store: MailStore, *rows: dict, table=MESSAGES) -> None:
    store.append(table, create_df(store.spark, table, rows))


def create_download_log(store: MailStore, *uids: int):
    return materialize(
        create_df(
            store.spark, DOWNLOADS, [download(uid, uid, SAMPLE_MAIL) for uid in uids]
        )
    )


def missing_uids(index: KeyIndex, *uids: int) -> list[int]:
    keys_df = create_df(index.store.spark, MANIFEST, map(key, uids))
    return sorted(row.uid for row in index.missing(keys_df).collect())


def test_lookup_prunes_buckets_and_does_not_shuffle_stored_keys(
    spark, store, as_if_huge
):
    store.append(MESSAGES, generate_messages(spark, 20_000, accounts=2_000))
    keys_df = create_df(spark, MANIFEST, [key(uid, account="7") for uid in (9, 10)])
    with KeyIndex(store, min_buckets=16).lookup(keys_df) as flagged_df:
        assert to_multiset(flagged_df, ["uid", "is_new"]) == to_multiset(
            [(9, False), (10, True)]
        )
        assert "SelectedBucketsCount: 1 out of 16" in physical_plan(flagged_df)
        assert "SortMergeJoin" in physical_plan(flagged_df)
        assert "uid" in shuffled_columns(flagged_df) and "uids" not in shuffled_columns(
            flagged_df
        )
        assert "buf" not in shuffled_columns(flagged_df)
    assert not spark.catalog.listTables(pattern="mailframe_keys*")


def test_index_distinguishes_similar_keys(spark, store):
    add(store, message(-1, '"Inbox"'), message(1024), message(5, "b:c", account="a"))
    new_keys = [
        key(5, "c", account="a:b"),
        key(1024, uidvalidity=2),
        key(1024, "inbox"),
        key(0),
    ]
    keys_df = create_df(spark, MANIFEST, [key(-1), key(1024, '"Inbox"'), *new_keys])
    assert to_multiset(KeyIndex(store).missing(keys_df)) == to_multiset(
        create_df(spark, MANIFEST, new_keys)
    )


def test_index_tracks_appends_compactions_and_purges(spark, store):
    index = KeyIndex(store, min_buckets=2)
    for uid in range(10):
        add(store, message(uid, internal_date=datetime(2010 + uid, 1, 1)))
        assert missing_uids(index, 0, uid, uid + 1) == [uid + 1]
    index_metadata = store.bookmark(MESSAGES, "key_index").note
    assert len(index_metadata[1]) < 8

    store.compact(MESSAGES)
    assert missing_uids(index, 3, 10) == [10]
    assert store.bookmark(MESSAGES, "key_index").note == index_metadata

    purge_before(store, date(2015, 1, 1))
    assert missing_uids(KeyIndex(MailStore.open(spark, store.root)), 4, 5) == [4]


def test_bucket_count_grows_with_index_size(spark, store):
    index = KeyIndex(store, min_buckets=1, keys_per_bucket=100)
    bucket_counts = []
    add(store, message(1))
    for batch_size in (0, 300, 700):
        store.append(
            MESSAGES, generate_messages(spark, batch_size, accounts=batch_size + 1)
        )
        assert missing_uids(index, 1, 2) == [2]
        bucket_counts.append(store.bookmark(MESSAGES, "key_index").note[0])
    assert bucket_counts == [1, 1, 11]


def test_index_excludes_keys_from_aborted_transaction(store):
    with pytest.raises(KeyboardInterrupt), store.transaction():
        add(store, message(1))
        assert missing_uids(KeyIndex(store), 1) == []
        raise KeyboardInterrupt
    assert missing_uids(KeyIndex(store), 1) == [1]


def test_sync_supports_arbitrary_hadoop_paths(spark, tmp_path):
    store = MailStore.create(spark, f"viewfs://cluster/disk{tmp_path}/Ann's 100% mail")
    assert (
        sync(create_download_log(store, 1), store)
        == sync(create_download_log(store, 1, 2), store)
        == SyncReport(1, 1)
    )


def test_incremental_sync_does_not_read_existing_messages_or_addresses(
    spark, store, writes
):
    store.append(MESSAGES, generate_messages(spark, 50_000, accounts=50))
    sync(create_download_log(store, 1), store)
    existing_paths = store.paths(MESSAGES)[0], store.paths(ADDRESSES)[0]
    attempts_df = create_download_log(store, 1, 2)
    reports = []
    writes.clear()
    for _ in range(2):
        assert (
            count_rows_read(spark, lambda: reports.append(sync(attempts_df, store)))
            < 100
        )
    assert reports == [SyncReport(1, 1), SyncReport(0, 0)]
    assert not any(path in write.plan for write in writes for path in existing_paths)

    version = store.version
    sync(attempts_df, store)
    assert store.version == version


def test_extraction_catches_up_after_interruption_and_compaction(store):
    sync(create_download_log(store, 1), store)
    store_new_messages(create_download_log(store, 2), store)
    assert [row.uid for row in extract_pending(store).collect()] == [2]

    store_new_messages(create_download_log(store, 3), store)
    store.compact(MESSAGES)
    assert [row.uid for row in extract_pending(store).collect()] == [3]


def test_compaction_does_not_trigger_reextraction(store, writes):
    sync(create_download_log(store, 1), store)
    for table in (MESSAGES, ADDRESSES):
        store.compact(table)
    writes.clear()
    assert extract_pending(store).isEmpty() and not writes
    assert extract_pending(store, rescan=True).isEmpty() and writes


def test_extraction_backfills_after_address_loss_or_pattern_change(store, monkeypatch):
    add(store, message(1, from_header="Al <al@x.example>", to_header="bare@x.example"))
    add(store, message(2, to_header="local@machine"))
    extract_pending(store)
    store.replace(ADDRESSES, store.read(ADDRESSES).limit(0))

    def extract_addresses(matcher) -> list[str]:
        return [row.email_address for row in extract_pending(store, matcher).collect()]

    assert extract_addresses(addresses.spaced_addresses) == ["al@x.example"]
    assert extract_addresses(addresses.all_addresses) == ["bare@x.example"]
    monkeypatch.setattr(addresses, "ANY_ADDRESS", r"\w+@\w+")
    assert extract_addresses(addresses.all_addresses) == ["local@machine"]


def test_extraction_skips_field_with_addresses_stored_before_message(store):
    headers = {"from_header": "Al <al@x.example>", "to_header": "Bo <bo@x.example>"}
    add(store, address(1, "from", "early@x.example"), table=ADDRESSES)
    extract_pending(store)
    add(store, message(1, **headers))
    assert to_multiset(extract_pending(store), ["uid", "source_field"]) == to_multiset(
        [(1, "to")]
    )

    add(store, address(2, "to", "early@x.example"), table=ADDRESSES)
    add(store, message(2, **headers))
    assert to_multiset(extract_pending(store), ["uid", "source_field"]) == to_multiset(
        [(2, "from")]
    )


@pytest.mark.parametrize("max_words", [10**6, 20])
def test_selects_rows_by_position_without_shuffling_payload(
    spark, as_if_huge, max_words
):
    wide_df = spark.range(0, 5_000, numPartitions=6).withColumn(
        "body", expr("string(id)")
    )
    indexed_df = with_row_position(materialize(wide_df))
    batches = list(
        rows_at(indexed_df, indexed_df.filter("id % 7 = 0 OR id < 130"), max_words)
    )
    selected_ids = sorted(
        int(row.body) for batch_df in batches for row in batch_df.collect()
    )
    assert selected_ids == [
        row_id for row_id in range(5_000) if row_id % 7 == 0 or row_id < 130
    ]
    assert (len(batches) > 1) == (max_words == 20)
    assert not any("body" in shuffled_columns(batch_df) for batch_df in batches)


def test_period_filter_prunes_month_partitions(spark, store, capsys, as_if_huge):
    timestamps = [
        datetime(2016, 1, 31, 23, 59, 59),
        datetime(2016, 2, 1),
        datetime(2016, 2, 29),
    ]
    timestamps += [datetime(2016, 3, 1), None]
    arrival = lit("2012-12-12").cast("timestamp_ntz")
    store.append(
        MESSAGES,
        generate_messages(spark, 50_000, 5_000).withColumn("internal_date", arrival),
    )
    store.compact(MESSAGES)
    for uid, timestamp in enumerate(timestamps):
        add(store, message(uid, internal_date=timestamp))
    store.merge_recent(MESSAGES, max_folders=2)
    add(store, message(5, internal_date=timestamps[2]), message(6, internal_date=None))
    assert len(store.paths(MESSAGES)) == 3 and store.read(MESSAGES).count() == 50_007

    february_df = store.read(MESSAGES, Period(date(2016, 2, 1), date(2016, 3, 1)))
    assert february_df.schema == MESSAGES.schema
    assert count_rows_read(spark, february_df.collect) <= 4
    assert sorted(row.uid for row in february_df.collect()) == [1, 2, 5]
    assert re.search(
        r"PartitionFilters: \[[^]]*>= 201602[^]]*<= 201602", physical_plan(february_df)
    )

    store.register_views()
    march_df = spark.sql(
        "SELECT uid FROM messages_by_month WHERE arrival_month = 201603"
    )
    assert re.search(r"PartitionFilters: \[[^]]*= 201603", physical_plan(march_df))
    assert march_df.collect() == [(3,)]

    query = "SELECT 1000 + sum(uid) FROM dated_messages"
    main(["sql", store.root, query, "--arrived-from", "2016-02-15"])
    assert "1010" in capsys.readouterr().out
