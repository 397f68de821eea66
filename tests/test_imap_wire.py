"""Test `Session` against the real `imaplib`, using a scripted transcript instead of a socket."""

import imaplib
import io

from mailframe.sources.imap_session import Session
from tests.support.rows import key

EXAMINE_RESPONSE = (
    b"* 3 EXISTS\r\n* OK [UIDVALIDITY 7] valid\r\n* OK [UIDNEXT 10] next\r\n"
)

# Maps each allowed client command to its untagged response lines.
TRANSCRIPT = {
    b"CAPABILITY": b"* CAPABILITY IMAP4rev1\r\n",
    b'LIST "" *': (
        b'* LIST (\\HasNoChildren) "/" "Bulk Mail"\r\n'
        b'* LIST (\\Noselect) "\\\\" Shared\r\n'
        b'* LIST () NIL {5}\r\na "b"\r\n'
    ),
    b'EXAMINE "Bulk Mail"': EXAMINE_RESPONSE,
    b'EXAMINE "a \\"b\\""': EXAMINE_RESPONSE,
    b"UID SEARCH UID 1:100 SINCE 31-Mar-2015": b"* SEARCH 4 9\r\n",
    b"UID SEARCH UID 1:100 SINCE 31-Mar-2030": b"* SEARCH\r\n",
    b"UID SEARCH 2,3": b"* SEARCH 9 4\r\n",
    b"UID FETCH 4:9 (UID INTERNALDATE)": (
        b'* 2 FETCH (UID 4 INTERNALDATE " 1-Jun-2016 14:00:00 +0200")\r\n'
        b"* 1 FETCH (FLAGS (\\Seen))\r\n"
        b'* 3 FETCH (INTERNALDATE "02-Jun-2016 00:00:00 +0000" UID 9)\r\n'
    ),
    b"UID FETCH 4,5,9 (UID BODY.PEEK[])": (
        b"* 2 FETCH (UID 4 BODY[] {9}\r\nUID 5\r\n\xff))\r\n* 3 FETCH (BODY[] {0}\r\n UID 9)\r\n"
    ),
    b"UID FETCH 4,5,9 (UID RFC822.SIZE)": (
        b"* 2 FETCH (UID 4 RFC822.SIZE 9)\r\n"
        b"* 1 FETCH (FLAGS (\\Seen))\r\n"
        b"* 3 FETCH (RFC822.SIZE 0 UID 9)\r\n"
    ),
    b"LOGOUT": b"* BYE\r\n",
}


class ScriptedConnection(imaplib.IMAP4):
    def open(self, *_address):
        self.replies = io.BytesIO(b"* PREAUTH ready\r\n")

    def send(self, data):
        tag, _, command = data.rstrip().partition(b" ")
        status = (
            b" OK [READ-ONLY] done" if command.startswith(b"EXAMINE") else b" OK done"
        )
        self.replies = io.BytesIO(TRANSCRIPT[command] + tag + status + b"\r\n")

    def read(self, size):
        return self.replies.read(size)

    def readline(self):
        return self.replies.readline()

    def shutdown(self):
        self.replies.close()


def run_command(command, *requests, columns):
    session = Session(lambda _account: ScriptedConnection(), retry_waits=[])
    responses = session.answer(command, requests)
    session.close()
    return [
        tuple(response.get(column) for column in (*columns, "error"))
        for response in responses
    ]


def test_list_folders_handles_quoted_atom_and_literal_names():
    assert run_command(Session.list_folders, {}, columns=["list_reply"]) == [
        (r'(\HasNoChildren) "/" "Bulk Mail"', None),
        (r'(\Noselect) "\" Shared', None),
        (r'() NIL "a \"b\""', None),
    ]


def test_folder_opens_when_normalization_strips_trailing_quote():
    folder = {"mailbox": r'"a \"b\""'.strip('"'), "page_size": 1}
    folder_info = run_command(
        Session.describe_folder, folder, columns=["uidvalidity", "page_starts"]
    )
    assert folder_info == [(7, [1, 4, 9], None)]


def test_search_pages():
    page = key(None, "Bulk Mail", uidvalidity=7, first=1, last=100, since="31-Mar-2015")
    assert run_command(Session.search_page, page, columns=["uid", "arrival"]) == [
        (4, " 1-Jun-2016 14:00:00 +0200", None),
        (9, "02-Jun-2016 00:00:00 +0000", None),
    ]
    assert (
        run_command(
            Session.search_page, {**page, "since": "31-Mar-2030"}, columns=["uid"]
        )
        == []
    )


def test_fetch_matches_bodies_to_uids():
    requests = [key(uid, "Bulk Mail", uidvalidity=7) for uid in (4, 5, 9)]
    assert run_command(Session.fetch, *requests, columns=["uid", "raw"]) == [
        (4, b"UID 5\r\n\xff)", None),
        (5, None, None),
        (9, b"", None),
    ]


def test_pagination_resumes_from_cursor_only_when_uidvalidity_matches():
    def get_page_starts(**cursor):
        folder = {"mailbox": "Bulk Mail", "page_size": 1, **cursor}
        return run_command(
            Session.describe_folder, folder, columns=["next_uid", "page_starts"]
        )

    assert get_page_starts(known_epoch=7, known_up_to=5) == [(10, [5, 9], None)]
    assert get_page_starts(known_epoch=7, known_up_to=10) == [(10, [], None)]
    assert get_page_starts(known_epoch=6, known_up_to=10) == [(10, [1, 4, 9], None)]


def test_sizes_are_matched_to_uids():
    session = Session(lambda _account: ScriptedConnection(), retry_waits=[])
    assert session.sizes(
        [key(uid, "Bulk Mail", uidvalidity=7) for uid in (4, 5, 9)]
    ) == {4: 9, 9: 0}
