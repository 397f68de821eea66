"""An in-process fake `imaplib` connection that opens no sockets."""

import imaplib
import time
import uuid
from dataclasses import dataclass, field
from datetime import datetime
from pathlib import Path

# account -> folder name -> (UIDVALIDITY, UID -> (INTERNALDATE string, raw message))
ServerContents = dict[str, dict[str, tuple[int, dict[int, tuple[str, bytes | None]]]]]


@dataclass
class FakeServer:
    """A fake `Login`. Events are logged to files because tasks run in separate processes."""

    contents: ServerContents
    notes: Path
    refused_uids: set[int] = field(default_factory=set)
    drops_once_at_uid: int | None = None
    deletes_after_first_page: int | None = None
    tells_next_uid: bool = True
    unmeasured_uids: set[int] = field(default_factory=set)

    def __call__(self, account: dict) -> "FakeConnection":
        self.note("login", account["account"])
        if account["account"] not in self.contents:
            raise imaplib.IMAP4.error("LOGIN failed")
        return FakeConnection(self, account["account"])

    def note(self, event: str, detail: object) -> None:
        (self.notes / f"{time.time_ns()}-{uuid.uuid4().hex}.{event}").write_text(
            str(detail)
        )

    def noted(self, event: str) -> list[str]:
        return [path.read_text() for path in sorted(self.notes.glob(f"*.{event}"))]


class FakeConnection:
    def __init__(self, server: FakeServer, account: str):
        self.server = server
        self.account = account
        self.folders = server.contents[account]

    def list(self):
        replies = [rb'(\Noselect) "/" "[Shared]"']
        for name in self.folders:
            if '"' in name:
                replies += [(b'() "/" {%d}' % len(name), name.encode()), b""]
            else:
                replies.append(rb'(\HasNoChildren) "\\" "%s"' % name.encode())
        return "OK", replies

    def select(self, mailbox, readonly=False):
        assert readonly
        self.epoch, self.mail = self.folders[mailbox[1:-1].replace('\\"', '"')]
        return "OK", [b"%d" % len(self.mail)]

    def response(self, code):
        if code == "UIDVALIDITY":
            return code, [b"%d" % self.epoch]
        next_uid = max(self.mail, default=0) + 1
        return code, [b"%d" % next_uid if self.server.tells_next_uid else None]

    def uid(self, command, message_set, *args):
        if args == ("(UID BODY.PEEK[])",):
            return self._bodies([int(uid) for uid in message_set.split(",")])
        if args == ("(UID RFC822.SIZE)",):
            return "OK", [
                b"1 (RFC822.SIZE %d UID %d)" % (len(self.mail[uid][1] or b""), uid)
                for uid in set(map(int, message_set.split(",")))
                - self.server.unmeasured_uids
            ]
        if command == "SEARCH":
            self.server.note("search", args[0] if args else message_set)
            return "OK", [" ".join(map(str, self._search(message_set, *args))).encode()]
        first_uid, last_uid = map(int, message_set.split(":"))
        return "OK", [
            f'1 (INTERNALDATE "{internal_date}" UID {uid})'.encode()
            for uid, (internal_date, _) in self.mail.items()
            if first_uid <= uid <= last_uid
        ]

    def logout(self):
        self.server.note("logout", self.account)

    def _search(self, search_key, uid_range=None, _since=None, day=None):
        if search_key != "UID":
            return [
                sorted(self.mail)[int(seq_num) - 1] for seq_num in search_key.split(",")
            ]
        first_uid, last_uid = map(int, uid_range.split(":"))
        page = [uid for uid in self.mail if first_uid <= uid <= last_uid]
        matched_uids = [
            uid for uid in page if _parse_date(self.mail[uid][0]) >= _parse_date(day)
        ]
        self.mail.pop(self.server.deletes_after_first_page, None)
        return matched_uids

    def _bodies(self, uids):
        if self.server.drops_once_at_uid in uids and not self.server.noted("drop"):
            self.server.note("drop", uids)
            raise imaplib.IMAP4.abort("connection reset")
        if self.server.refused_uids.intersection(uids):
            return "NO", [b"message is damaged"]
        replies = []
        self.server.note("call", uids)
        for uid in uids:
            self.server.note("fetch", uid)
            if (raw := self.mail[uid][1]) is None:
                continue
            if uid % 2:
                replies += [(b"1 (UID %d BODY[] {%d}" % (uid, len(raw)), raw), b")"]
            else:
                replies += [(b"1 (BODY[] {%d}" % len(raw), raw), b" UID %d)" % uid]
        return "OK", replies or [None]


def _parse_date(text: str) -> datetime:
    return datetime.strptime(text.split()[0], "%d-%b-%Y")
