from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from mailframe.cli import main
from mailframe.jobs.retention import PURGED_TABLES, purge_before
from mailframe.schemas import ADDRESSES, HOSTS, MBOX_MESSAGES, MESSAGES, REJECTS
from mailframe.sources.store import MailStore
from tests.support.rows import address, to_multiset, create_df, host, key, message

KEEP_FROM = date(2016, 1, 1)
RETAINED_ROWS = {
    MESSAGES: [
        message(2, internal_date=datetime(2016, 1, 1)),
        message(3, internal_date=None),
    ],
    ADDRESSES: [address(2, "to", "a@shared"), address(1, "to", "a@orphan", '"Inbox"')],
    HOSTS: [
        host("shared"),
        host("orphan"),
        host("idle"),
        host("open", "??"),
        host("blank", ""),
    ],
}
EXPIRED_ROWS = {
    MESSAGES: [
        message(1, internal_date=datetime(2015, 12, 31, 23, 59, 59), body="expired")
    ],
    ADDRESSES: [
        address(1, "to", f"expired@{domain}")
        for domain in ("shared", "open", "blank", "expired")
    ],
    HOSTS: [host("expired")],
}


@pytest.fixture
def filled(spark, store):
    for table in PURGED_TABLES:
        store.append(
            table, create_df(spark, table, RETAINED_ROWS[table] + EXPIRED_ROWS[table])
        )
    return store


def test_purge_rolls_back_on_interrupt_and_is_idempotent(filled):
    with pytest.raises(KeyboardInterrupt), filled.transaction():
        purge_before(filled, KEEP_FROM)
        raise KeyboardInterrupt

    assert to_multiset(purge_before(filled, KEEP_FROM)) == to_multiset(
        [
            ("stored_messages", "ann", 2, 1),
            ("stored_addresses", "ann", 2, 4),
            ("stored_hosts", None, 5, 1),
        ]
    )
    assert {row.num_deleted for row in purge_before(filled, KEEP_FROM).collect()} == {0}
    for table in PURGED_TABLES:
        assert to_multiset(filled.read(table)) == to_multiset(
            create_df(filled.spark, table, RETAINED_ROWS[table])
        )


def test_purged_copy_is_self_contained_and_excludes_expired_mail(
    spark, filled, tmp_path
):
    copy_root = tmp_path / "purged"
    main(
        ["purge", filled.root, "--keep-from", str(KEEP_FROM), "--into", str(copy_root)]
    )

    store = MailStore.open(spark, str(copy_root))
    assert all(
        path.startswith(str(copy_root))
        for table in PURGED_TABLES
        for path in store.paths(table)
    )
    contents = [
        pq.read_table(path).to_pylist() for path in copy_root.glob("**/*.parquet")
    ]
    assert "shared" in str(contents) and "expired" not in str(contents)
    assert filled.read(MESSAGES).count() == 3


def test_purged_copy_preserves_other_tables(spark, filled, tmp_path):
    filled.append(REJECTS, create_df(spark, REJECTS, [key(7, error="refused")]))
    filled.append(
        MBOX_MESSAGES, create_df(spark, MBOX_MESSAGES, [message(None, position=1)])
    )
    copy_root = str(tmp_path / "purged")
    main(["purge", filled.root, "--keep-from", str(KEEP_FROM), "--into", copy_root])

    store = MailStore.open(spark, copy_root)
    for table in (REJECTS, MBOX_MESSAGES):
        assert store.read(table).collect() == filled.read(table).collect()
        assert all(path.startswith(copy_root) for path in store.paths(table))


def test_in_place_purge_warns_that_old_files_remain(filled, caplog):
    main(["purge", filled.root, "--keep-from", str(KEEP_FROM)])
    assert "still hold the deleted mail" in caplog.text
