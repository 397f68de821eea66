import mailbox
from collections import Counter
from datetime import datetime
from hashlib import sha256

import pytest
from pyspark.errors import PythonException

from mailframe.cli import main
from mailframe.jobs.archives import import_mbox_tree
from mailframe.plans.archiving import mbox_import
from mailframe.schemas import ARCHIVE, DOWNLOADS, MBOX_MESSAGES
from mailframe.sources.mbox import read_mbox_tree, with_position, write_mbox_tree
from mailframe.sources.scratch import materialize
from tests.support import plain_mail
from tests.support.rows import (
    assert_rows_equal,
    to_multiset,
    create_df,
    manifest_entry,
    load,
    mail,
)

EDGE_CASE_MESSAGES = [
    b"From the very start\n",
    mail(b"From here\r\n>From there\n>>From afar\n From not\rFrom nor\n\nFrom "),
    b"\n",
    b"\n\n\r\n",
    bytes(range(256)),
    b"x" * 3_000 + b"\r",
]


def ensure_trailing_newline(raw: bytes) -> bytes:
    return raw.removesuffix(b"\n") + b"\n"


@pytest.mark.parametrize("range_bytes", [1, 37, 10**6])
def test_messages_round_trip_for_any_split_size(spark, tmp_path, range_bytes):
    rows = [
        manifest_entry(uid, '50% "a/b"', raw=raw)
        for uid, raw in enumerate([b"", *EDGE_CASE_MESSAGES])
    ]
    assert write_mbox_tree(create_df(spark, ARCHIVE, rows), str(tmp_path / "tree")) == 1
    assert len(mailbox.mbox(next(tmp_path.glob("**/*.mbox")))) == len(
        EDGE_CASE_MESSAGES
    )

    actual = with_position(
        materialize(read_mbox_tree(spark, str(tmp_path / "tree"), range_bytes))
    )
    expected = [
        row | {"position": row["uid"], "raw": ensure_trailing_newline(row["raw"])}
        for row in rows
    ]
    assert_rows_equal(actual, expected[1:])


def test_third_party_mbox_import_is_idempotent(store, tmp_path):
    partition_dir = (
        tmp_path / "tree" / "account=ann" / "mailbox=Inbox" / "uidvalidity=1"
    )
    partition_dir.mkdir(parents=True)
    (partition_dir / "Inbox.mbox").write_bytes(
        b"From 17@x Mon Jan 11 10:00:00 +0100 2016\r\nSubject: one\r\n\r\nfirst\r\n\r\n"
        b"From nobody\nSubject: two\n\nsecond"
    )
    for _ in range(2):
        main(["import-mbox", store.root, str(tmp_path / "tree")])
    store.refresh()
    assert to_multiset(
        store.read(MBOX_MESSAGES), ["position", "internal_date", "subject", "body"]
    ) == to_multiset(
        [
            (1, datetime(2016, 1, 11, 9), "one", "first\r\n"),
            (2, None, "two", "second\n"),
        ]
    )


def write_mbox(path, subjects: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"From -\nSubject: {subject}\n\n" for subject in subjects))


def test_unpartitioned_files_require_account_option(store, tmp_path, capsys):
    mbox_root = tmp_path / "tree"
    write_mbox(mbox_root / "Inbox.mbox", "a")
    write_mbox(mbox_root / "Work" / "50% é.mbox" / "mbox", "b")
    with pytest.raises(SystemExit):
        main(["import-mbox", store.root, str(mbox_root)])
    assert "Inbox.mbox" in capsys.readouterr().err

    main(["import-mbox", store.root, str(mbox_root), "--account", "ann"])
    store.refresh()
    assert to_multiset(
        store.read(MBOX_MESSAGES), ["account", "mailbox", "uidvalidity", "subject"]
    ) == to_multiset([("ann", "Inbox", 0, "a"), ("ann", "Work/50% é", 0, "b")])


def test_reimporting_changed_export_appends_only_new_messages(store, tmp_path):
    for subjects in ("abc", "bcdbe"):
        write_mbox(tmp_path / "tree" / "Inbox.mbox", subjects)
        import_mbox_tree(str(tmp_path / "tree"), store, "ann")
    assert to_multiset(
        store.read(MBOX_MESSAGES), ["position", "subject"]
    ) == to_multiset(enumerate("abcdbe", 1))


def test_import_rejects_non_mbox_file(store, tmp_path):
    (tmp_path / "Inbox.mbox").write_bytes(b"Subject: no envelope\n\nFrom here on\n")
    with pytest.raises(PythonException, match="is no mbox file"):
        import_mbox_tree(str(tmp_path), store, "ann", strict=False)


def test_round_trip_matches_the_standard_parser(spark, data_dir):
    expected, positions = [], Counter()
    downloaded = plain_mail.first_downloads(load(data_dir, DOWNLOADS))
    for row in sorted(downloaded, key=plain_mail.stored_key):
        if row["raw"]:
            raw = ensure_trailing_newline(row["raw"])
            mailbox_key = plain_mail.stored_key(row)[:3]
            positions[mailbox_key] += 1
            row["internal_date"] = row["internal_date"].replace(microsecond=0)
            row |= {
                "raw": raw,
                "position": positions[mailbox_key],
                "sha256": sha256(raw).hexdigest(),
            }
            expected.append(plain_mail.parse_attempt(row))
    assert_rows_equal(mbox_import(spark, data_dir), expected)
