"""Test that the rejects table is rewritten only when a row must be deleted or replaced."""

import pytest

from mailframe.jobs.rejects import update_rejects
from mailframe.schemas import MESSAGES, REJECTS
from mailframe.sources.store import MailStore
from tests.support.rows import to_multiset, create_df, key, message

PREVIOUS_ATTEMPTS = [(1, "gone"), (2, "timeout"), (3, None)]


def record_attempts(
    store: MailStore, uid_errors: list[tuple], stored_uids: list[int]
) -> None:
    attempts = create_df(
        store.spark, REJECTS, [key(uid, error=error) for uid, error in uid_errors]
    )
    update_rejects(
        store, attempts, create_df(store.spark, MESSAGES, map(message, stored_uids))
    )


@pytest.mark.parametrize(
    ("tried", "stored", "expected", "kept_folders", "new_folders"),
    [
        ([(1, "gone"), (3, None), (4, "gone")], [4], PREVIOUS_ATTEMPTS, 1, 0),
        ([], [], PREVIOUS_ATTEMPTS, 1, 0),
        ([(1, "gone"), (4, "gone")], [], [*PREVIOUS_ATTEMPTS, (4, "gone")], 1, 1),
        ([(2, "gone"), (4, "gone")], [2], [(1, "gone"), (3, None), (4, "gone")], 0, 1),
        ([(2, "gone")], [], [(1, "gone"), (2, "gone"), (3, None)], 0, 1),
    ],
    ids=["same failures", "nothing tried", "new failure", "released", "another error"],
)
def test_update_rejects_writes_only_on_change(
    store, tried, stored, expected, kept_folders, new_folders
):
    record_attempts(store, PREVIOUS_ATTEMPTS, [])
    before = set(store.paths(REJECTS))
    record_attempts(store, tried, stored)
    after = set(store.paths(REJECTS))
    assert to_multiset(store.read(REJECTS), ["uid", "error"]) == to_multiset(expected)
    assert (len(after & before), len(after - before)) == (kept_folders, new_folders)
