import imaplib
import json
import ssl
from datetime import date, datetime
from unittest.mock import Mock

import pytest
from pyspark import cloudpickle

from mailframe.jobs.copy import sync_accounts
from mailframe.schemas import ACCOUNTS, ADDRESSES, MESSAGES, REJECTS
from mailframe.sources.imap import ImapServers
from mailframe.sources.imap_session import PasswordFiles, Session, TlsLogin
from tests.support import fake_imap
from tests.support.fake_imap import FakeServer
from tests.support.rows import NOON, account, to_multiset, create_df, key, mail

cloudpickle.register_pickle_by_value(fake_imap)

JUNE_INTERNAL_DATE = " 1-Jun-2016 14:00:00 +0200"
SAMPLE_MAIL = mail(b"hello", From="Al <al@x.example>")


def run_sync(store, server, *account_names, **options):
    accounts_df = create_df(store.spark, ACCOUNTS, map(account, account_names))
    return sync_accounts(
        accounts_df, store, ImapServers(server, retry_waits=[0], **options)
    )


def test_sync_copies_new_mail_and_tolerates_failures(store, tmp_path):
    inbox = {
        1: ("31-Mar-2015 23:30:00 -0100", SAMPLE_MAIL),
        2: ("01-Apr-2015 00:30:00 +0100", SAMPLE_MAIL),
        3: (JUNE_INTERNAL_DATE, None),
        **dict.fromkeys([4, 5, 6], (JUNE_INTERNAL_DATE, SAMPLE_MAIL)),
    }
    folders = {
        "Inbox": (7, inbox),
        'say "hi"': (8, {10: (JUNE_INTERNAL_DATE, SAMPLE_MAIL)}),
        "Empty": (9, {}),
    }
    server = FakeServer(
        {"ann": folders}, tmp_path, refused_uids={5}, drops_once_at_uid=10
    )

    assert to_multiset(run_sync(store, server, "ann", "locked")) == to_multiset(
        [
            ("ann", "Inbox", 5, 5, 3, "error: NO b'message is damaged'"),
            ("ann", 'say \\"hi\\', 1, 1, 1, None),
            ("ann", "Empty", 0, 0, 0, None),
            ("locked", None, 0, 0, 0, "error: LOGIN failed"),
        ]
    )
    assert to_multiset(
        store.read(MESSAGES), ["uidvalidity", "uid", "internal_date", "body"]
    ) == to_multiset(
        [
            (7, 1, datetime(2015, 4, 1, 0, 30), "hello"),
            (7, 4, NOON, "hello"),
            (7, 6, NOON, "hello"),
            (8, 10, NOON, "hello"),
        ]
    )
    assert store.read(ADDRESSES).count() == 4
    errors = {row.uid: row.error for row in store.read(REJECTS).collect()}
    assert errors.keys() == {3, 5} and "damaged" in errors[5]
    assert server.noted("login").count("locked") == 1

    prior_fetch_count, server.refused_uids = len(server.noted("fetch")), set()
    run_sync(store, server, "ann")
    assert sorted(server.noted("fetch")[prior_fetch_count:]) == ["3", "5"]
    assert [row.uid for row in store.read(REJECTS).collect()] == [3]
    assert store.read(MESSAGES).count() == 5


def test_large_folder_is_split_across_bounded_number_of_connections(store, tmp_path):
    inbox = dict.fromkeys(range(1, 201), (JUNE_INTERNAL_DATE, SAMPLE_MAIL))
    server = FakeServer({"ann": {"Inbox": (1, inbox)}}, tmp_path)
    run_sync(
        store,
        server,
        "ann",
        max_connections=2,
        messages_per_search=30,
        messages_per_fetch=5,
    )

    assert sorted(map(int, server.noted("fetch"))) == list(inbox)
    # One connection to list folders, one to open them, two to search and two to fetch.
    assert len(server.noted("login")) == len(server.noted("logout")) <= 6


def test_deletion_between_pages_does_not_skip_other_messages(store, tmp_path):
    inbox = dict.fromkeys([1, 2, 3, 4, 5, 2**32 - 1], (JUNE_INTERNAL_DATE, SAMPLE_MAIL))
    server = FakeServer(
        {"ann": {"Inbox": (1, inbox)}}, tmp_path, deletes_after_first_page=1
    )
    run_sync(store, server, "ann", max_connections=1, messages_per_search=3)
    assert sorted(row.uid for row in store.read(MESSAGES).collect()) == list(inbox)[1:]


def test_message_with_malformed_internal_date_is_retried_next_run(
    spark, store, tmp_path
):
    inbox = {
        1: (JUNE_INTERNAL_DATE, SAMPLE_MAIL),
        2: ("01-Jun-2016 noonish", SAMPLE_MAIL),
    }
    servers = ImapServers(FakeServer({"ann": {"Inbox": (1, inbox)}}, tmp_path))
    accounts_df = create_df(spark, ACCOUNTS, [account("ann")])
    [result] = sync_accounts(accounts_df, store, servers).collect()
    assert result.num_copied == 1 and "uid 2" in result.error

    inbox[2] = inbox[1]
    assert sync_accounts(accounts_df, store, servers).collect() == [
        ("ann", "Inbox", 2, 1, 1, None)
    ]


def test_interrupted_initial_load_resumes_after_last_batch(spark, store, tmp_path):
    inbox = dict.fromkeys(range(1, 11), (JUNE_INTERNAL_DATE, SAMPLE_MAIL))
    server = FakeServer({"ann": {"Inbox": (1, inbox)}}, tmp_path)

    class InterruptOnSecondBatch(ImapServers):
        def download(self, accounts_df, requested_df):
            if server.noted("fetch"):
                raise KeyboardInterrupt
            return super().download(accounts_df, requested_df)

    accounts_df = create_df(spark, ACCOUNTS, [account("ann")])
    with pytest.raises(KeyboardInterrupt):
        sync_accounts(accounts_df, store, InterruptOnSecondBatch(server), portions=2)
    assert store.read(MESSAGES).count() == 5

    run_sync(store, server, "ann")
    assert sorted(map(int, server.noted("fetch"))) == list(inbox)
    assert store.read(ADDRESSES).count() == 10


def sync_and_get_search_ranges(store, server, **options) -> list[str]:
    """Run a sync and return the UID ranges it searched."""
    prior_search_count = len(server.noted("search"))
    accounts_df = create_df(store.spark, ACCOUNTS, [account("ann")])
    sync_accounts(accounts_df, store, ImapServers(server, retry_waits=[0]), **options)
    return sorted(server.noted("search")[prior_search_count:])


def test_incremental_sync_searches_only_new_uids_rejects_and_renumbered_folders(
    store, tmp_path
):
    inbox = dict.fromkeys(range(1, 10), (JUNE_INTERNAL_DATE, SAMPLE_MAIL))
    folders = {"Inbox": (1, inbox)}
    server = FakeServer({"ann": folders}, tmp_path, refused_uids={3})
    assert sync_and_get_search_ranges(store, server) == ["1:4294967295"]

    inbox[12], server.refused_uids = inbox[1], set()
    assert sync_and_get_search_ranges(store, server) == ["10:4294967295", "3:3"]
    assert sync_and_get_search_ranges(store, server) == []

    folders["Inbox"] = (2, {1: inbox[1]})
    assert sync_and_get_search_ranges(store, server) == ["1:4294967295"]
    expected = [(2, 1), *((1, uid) for uid in inbox)]
    assert to_multiset(store.read(MESSAGES), ["uidvalidity", "uid"]) == to_multiset(
        expected
    )


def test_earlier_start_date_or_rescan_ignores_cursor(store, tmp_path):
    server = FakeServer(
        {"ann": {"Inbox": (1, {1: (JUNE_INTERNAL_DATE, SAMPLE_MAIL)})}}, tmp_path
    )
    sync_and_get_search_ranges(store, server, since=date(2017, 1, 1))
    assert store.read(MESSAGES).isEmpty()
    assert (
        sync_and_get_search_ranges(store, server)
        == sync_and_get_search_ranges(store, server, rescan=True)
        == ["1:4294967295"]
    )
    assert store.read(MESSAGES).count() == 1


def test_search_starts_at_last_cursor_when_server_omits_uidnext(tmp_path):
    server = FakeServer(
        {"ann": {"Inbox": (1, {1: (JUNE_INTERNAL_DATE, SAMPLE_MAIL)})}},
        tmp_path,
        tells_next_uid=False,
    )
    folder = key(None, page_size=5, known_epoch=1, known_up_to=2)
    (response,) = Session(server, []).answer(Session.describe_folder, [folder])
    assert (response["next_uid"], response["page_starts"]) == (None, [2])


def test_fetch_batches_small_messages_up_to_byte_limit(store, tmp_path):
    sizes = [10] * 60 + [400, 400, 400, 5_000, 10, 10, 10]
    inbox = {
        uid: (JUNE_INTERNAL_DATE, b"x" * size) for uid, size in enumerate(sizes, 1)
    }
    server = FakeServer({"ann": {"Inbox": (1, inbox)}}, tmp_path, unmeasured_uids={66})
    run_sync(store, server, "ann", bytes_per_fetch=1_000)

    calls = list(map(json.loads, server.noted("call")))
    assert calls == [list(range(1, 62)), [62, 63], [64], [65], [66], [67]]
    assert store.read(MESSAGES).count() == len(sizes)


def test_stale_uids_are_not_fetched_after_uidvalidity_change(tmp_path):
    server = FakeServer(
        {"ann": {"Inbox": (2, {1: (JUNE_INTERNAL_DATE, SAMPLE_MAIL)})}}, tmp_path
    )
    (response,) = Session(server, []).answer(Session.fetch, [key(1, uidvalidity=1)])
    assert "renumbered" in response["error"]
    assert not server.noted("fetch")


def test_unreachable_server_is_skipped_after_retries_are_exhausted():
    login = Mock(side_effect=TimeoutError("no route"))
    session = Session(login, retry_waits=[0, 0])
    for _ in range(2):
        responses = session.answer(Session.fetch, [key(1), key(2)])
        assert [response["error"] for response in responses] == [
            "TimeoutError: no route"
        ] * 2
    assert login.call_count == 3


def test_login_verifies_certificate_and_reads_password_from_file(tmp_path, monkeypatch):
    # Dummy password, used only in this test.
    (tmp_path / "ann").write_text("not-a-real-password\n")
    monkeypatch.setattr(imaplib, "IMAP4_SSL", connect := Mock())
    login = TlsLogin(PasswordFiles(str(tmp_path)))

    with pytest.raises(LookupError, match="no password"):
        login(account("bob"))
    connect.assert_not_called()

    login(account("ann", "ann@home.example"))
    context = connect.call_args.kwargs["ssl_context"]
    assert context.check_hostname and context.verify_mode == ssl.CERT_REQUIRED
    connect.return_value.login.assert_called_once_with(
        "ann@home.example", "not-a-real-password"
    )
