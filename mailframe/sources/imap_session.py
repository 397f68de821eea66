"""One read-only IMAP connection, as used inside a task. The protocol itself is `imaplib`'s."""

import imaplib
import re
import ssl
import time
from collections.abc import Callable, Sequence
from contextlib import suppress
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path
from urllib.parse import quote

# A request or an answer is one table row.
Record = dict[str, object]
Login = Callable[[Record], imaplib.IMAP4]
Command = Callable[["Session", Sequence[Record]], list[Record]]

DEFAULT_PASSWORD_FOLDER = "/run/secrets/mailframe"

_NETWORK_ERRORS = (imaplib.IMAP4.abort, OSError)
_NON_RETRYABLE_ERRORS = (imaplib.IMAP4.error, LookupError, UnicodeError)

_UID_PATTERN = re.compile(rb"\bUID (\d+)")
_SIZE_PATTERN = re.compile(rb"\bRFC822\.SIZE (\d+)")
_INTERNAL_DATE_PATTERN = re.compile(rb'\bINTERNALDATE "([^"]*)"')


@dataclass(frozen=True)
class PasswordFiles:
    """Passwords in a folder mounted on every executor, in one file named after each account."""

    folder: str = DEFAULT_PASSWORD_FOLDER

    def __call__(self, account: str) -> str:
        try:
            return (
                (Path(self.folder) / quote(account, safe="@"))
                .read_text()
                .rstrip("\r\n")
            )
        except OSError as error:
            raise LookupError(
                f"no password for this account ({error.strerror})"
            ) from None


@dataclass(frozen=True)
class TlsLogin:
    """Log in over verified TLS. The password is looked up on the executor and stays there."""

    password_of: Callable[[str], str] = PasswordFiles()
    timeout_seconds: float = 60.0

    def __call__(self, account: Record) -> imaplib.IMAP4:
        password = self.password_of(account["account"])
        connection = imaplib.IMAP4_SSL(
            account["imap_host"],
            account["imap_port"],
            ssl_context=ssl.create_default_context(),
            timeout=self.timeout_seconds,
        )
        try:
            connection.login(account["username"], password)
        except BaseException:
            connection.shutdown()
            raise
        return connection


class Session:
    """Runs commands for one account, reconnecting after network faults."""

    def __init__(self, login: Login, retry_waits: Sequence[float]):
        self._login = login
        self._retry_waits = retry_waits
        self._connection = self._open_folder = self._login_fault = None

    def answer(self, command: Command, requests: Sequence[Record]) -> list[Record]:
        """The command's rows, or each request with an `error`. Never raises for a server fault."""
        if self._login_fault:
            # Further attempts to log in would only get the account locked.
            return _build_error_records(requests, self._login_fault)
        try:
            return self._run_with_retries(command, requests)
        except (*_NETWORK_ERRORS, *_NON_RETRYABLE_ERRORS) as fault:
            if len(requests) == 1:
                return _build_error_records(requests, fault)
        # One bad message must not hold back the others that were asked for with it.
        half = len(requests) // 2
        return self.answer(command, requests[:half]) + self.answer(
            command, requests[half:]
        )

    def sizes(self, requests: Sequence[Record]) -> dict[int, int]:
        """The bytes of each requested uid for which the server states them."""
        if not self._login_fault:
            with suppress(*_NETWORK_ERRORS, *_NON_RETRYABLE_ERRORS):
                stated = self._run_with_retries(Session.measure, requests)
                return {row["uid"]: row["size"] for row in stated}
        return {}

    def close(self) -> None:
        connection, self._connection, self._open_folder = self._connection, None, None
        if connection:
            with suppress(imaplib.IMAP4.error, OSError):
                connection.logout()

    def list_folders(self, requests: Sequence[Record]) -> list[Record]:
        replies = []
        for reply in filter(None, _check_response(self._connection.list())):
            if isinstance(reply, tuple):
                # The name came as a literal; put it in the usual quoted form.
                name = re.sub(rb'[\\"]', rb"\\\g<0>", reply[1])
                reply = reply[0].rpartition(b"{")[0] + b'"' + name + b'"'
            # A backslash as delimiter comes escaped; the folder table wants the one character.
            text = reply.decode(errors="replace").replace(') "\\\\" ', ') "\\" ', 1)
            replies.append({**requests[0], "list_reply": text})
        return replies

    def describe_folder(self, requests: Sequence[Record]) -> list[Record]:
        """The folder's epoch and next uid, and the uids that cut it into pages of `page_size`.

        If its epoch is the `known_epoch`, the pages leave out the uids below `known_up_to`.
        """
        (folder,) = requests
        uidvalidity, size, next_uid = self._examine(folder["mailbox"])
        first = folder["known_up_to"] if folder.get("known_epoch") == uidvalidity else 1
        at_most = size if next_uid is None else min(size, next_uid - first)
        starts = {first} if at_most > 0 else set()
        if at_most > folder["page_size"]:
            numbers = range(1 + folder["page_size"], size + 1, folder["page_size"])
            starts.update(
                cut for cut in self._search(",".join(map(str, numbers))) if cut > first
            )
        described = {"uidvalidity": uidvalidity, "next_uid": next_uid}
        return [{**folder, **described, "page_starts": sorted(starts)}]

    def search_page(self, requests: Sequence[Record]) -> list[Record]:
        """Pages are ranges of uids, which unlike message numbers do not shift on a deletion."""
        (page,) = requests
        self._enter_epoch(page)
        uids = self._search(
            "UID", f"{page['first']}:{page['last']}", "SINCE", page["since"]
        )
        if not uids:
            return []
        dates = self._connection.uid(
            "FETCH", f"{min(uids)}:{max(uids)}", "(UID INTERNALDATE)"
        )
        arrivals = {}
        for line in filter(None, _check_response(dates)):
            if (uid := _UID_PATTERN.search(line)) and not arrivals.get(int(uid[1])):
                arrival = _INTERNAL_DATE_PATTERN.search(line)
                arrivals[int(uid[1])] = arrival and arrival[1].decode(errors="replace")
        return [
            {**page, "uid": uid, "arrival": arrival}
            for uid, arrival in arrivals.items()
        ]

    def measure(self, requests: Sequence[Record]) -> list[Record]:
        lines = filter(None, self._fetch_items(requests, "(UID RFC822.SIZE)"))
        found = (
            (_UID_PATTERN.search(line), _SIZE_PATTERN.search(line)) for line in lines
        )
        return [
            {"uid": int(uid[1]), "size": int(size[1])}
            for uid, size in found
            if uid and size
        ]

    def fetch(self, requests: Sequence[Record]) -> list[Record]:
        replies = self._fetch_items(requests, "(UID BODY.PEEK[])")
        bodies = {}
        for reply, after in pairwise([*replies, b""]):
            # Servers may name the uid before the message or after it.
            if isinstance(reply, tuple) and (
                uid := _UID_PATTERN.search(reply[0]) or _UID_PATTERN.search(after)
            ):
                bodies[int(uid[1])] = reply[1]
        return [{**request, "raw": bodies.get(request["uid"])} for request in requests]

    def _run_with_retries(
        self, command: Command, requests: Sequence[Record]
    ) -> list[Record]:
        for wait in self._retry_waits:
            with suppress(*_NETWORK_ERRORS):
                return self._run(command, requests)
            time.sleep(wait)
        return self._run(command, requests)

    def _run(self, command: Command, requests: Sequence[Record]) -> list[Record]:
        if not self._connection:
            try:
                self._connection, self._login_fault = self._login(requests[0]), None
            except (*_NETWORK_ERRORS, *_NON_RETRYABLE_ERRORS) as fault:
                self._login_fault = fault
                raise
        try:
            return command(self, requests)
        except _NETWORK_ERRORS:
            self.close()
            raise

    def _fetch_items(self, requests: Sequence[Record], items: str) -> list:
        self._enter_epoch(requests[0])
        uids = ",".join(str(request["uid"]) for request in requests)
        return _check_response(self._connection.uid("FETCH", uids, items))

    def _search(self, *criteria: str) -> list[int]:
        lines = _check_response(self._connection.uid("SEARCH", *criteria))
        return [int(uid) for line in filter(None, lines) for uid in line.split()]

    def _enter_epoch(self, request: Record) -> None:
        """Open the request's folder. Uids of another epoch would mean other mail."""
        if self._examine(request["mailbox"])[0] != request["uidvalidity"]:
            raise imaplib.IMAP4.error("the folder was renumbered during the sync")

    def _examine(self, mailbox: str) -> tuple[int, int, int | None]:
        """The folder's epoch, its number of messages and, if the server tells, its next uid."""
        if not self._open_folder or self._open_folder[0] != mailbox:
            self._open_folder = None
            # Cleaning a name that ends in an escaped quote took that quote off too.
            lost_quote = '"' * ((len(mailbox) - len(mailbox.rstrip("\\"))) % 2)
            sizes = _check_response(
                self._connection.select(f'"{mailbox}{lost_quote}"', readonly=True)
            )
            epoch = self._connection.response("UIDVALIDITY")[1][-1]
            if epoch is None:
                raise imaplib.IMAP4.error(
                    "the server keeps no lasting uids for the folder"
                )
            next_uid = self._connection.response("UIDNEXT")[1][-1]
            self._open_folder = (
                mailbox,
                int(epoch),
                int(sizes[-1] or 0),
                int(next_uid or 0) or None,
            )
        return self._open_folder[1:]


def _check_response(response: tuple[str, list]) -> list:
    status, lines = response
    if status != "OK":
        raise imaplib.IMAP4.error(f"{status} {lines[-1]!r}")
    return lines


def _build_error_records(requests: Sequence[Record], fault: Exception) -> list[Record]:
    return [
        {**request, "error": f"{type(fault).__name__}: {fault}"} for request in requests
    ]
