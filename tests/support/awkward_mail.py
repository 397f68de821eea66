"""Small synthetic input tables covering the edge cases that the plans must handle."""

from datetime import datetime, timedelta

from mailframe.schemas import (
    ACCOUNTS,
    ADDRESSES,
    DOWNLOADS,
    HOSTS,
    LABEL_EDITS,
    LISTINGS,
    MANIFEST,
    MESSAGES,
)
from tests.support.rows import (
    NOON,
    account,
    address,
    download,
    label_edit,
    host,
    manifest_entry,
    mail,
    message,
    multipart,
)

START = datetime(2015, 4, 1)
TICK = timedelta(microseconds=1)
# Falls in the daylight saving gap of the test session's time zone.
DST_GAP_TIME = datetime(2016, 3, 13, 2, 30, 0, 700_000)
DATE = "Wed, 01 Jun 2016 11:59:00 +0000"


def _after_noon(**offset) -> datetime:
    return NOON + timedelta(**offset)


def _make_list_reply(text, uidvalidity=1, owner="ann") -> dict:
    return {"account": owner, "list_reply": text, "uidvalidity": uidvalidity}


_LISTINGS = [
    _make_list_reply(r'(\HasNoChildren) "/" "Inbox"'),
    _make_list_reply(r'(\Marked \HasNoChildren) "." Inbox', None),
    _make_list_reply('() NIL "Bulk Mail"'),
    _make_list_reply('() "/" "Renumbered"', 1),
    _make_list_reply('() "/" Renumbered', 2),
    _make_list_reply('() "/" "No epoch"', None),
    _make_list_reply('() "/" "Closed"'),
    _make_list_reply(r'(\NOSELECT) "/" "Closed"'),
    _make_list_reply(r'(\Noselectable) "/" "say \"hi\" \Noselect"'),
    _make_list_reply('() "/" "100% a/b:c=d+é"'),
    _make_list_reply('() "/" Inbox', owner="bob"),
    _make_list_reply('() "/" Inbox', owner="unconfigured"),
    *map(
        _make_list_reply,
        [None, "", r"(\HasNoChildren", '() "/" ', '() "//" Wide', '()  "/" Spaced'],
    ),
]

_MANIFEST = [
    *(
        manifest_entry(uid)
        for uid in (1, 2, 20, 21, 21, 22, 23, 24, 65535, 65536, 65537, 2**32 + 1)
    ),
    manifest_entry(21, '"Inbox"', internal_date=_after_noon(days=-1)),
    manifest_entry(25, internal_date=START - timedelta(seconds=1)),
    manifest_entry(26, internal_date=START),
    manifest_entry(27, internal_date=DST_GAP_TIME),
    manifest_entry(28, internal_date=datetime(2019, 2, 28, 23, 59, 59)),
    manifest_entry(20, "inbox"),
    manifest_entry(20, '"Bulk Mail"'),
    manifest_entry(20, "Closed"),
    manifest_entry(20, "No epoch"),
    manifest_entry(20, account="bob"),
    manifest_entry(20, account="unconfigured"),
    manifest_entry(9, "Renumbered"),
    manifest_entry(5, "Renumbered", uidvalidity=2),
    manifest_entry(5, '"Renumbered"', uidvalidity=2),
    *(
        manifest_entry(uid, "Renumbered", uidvalidity=2, internal_date=START)
        for uid in (6, 7)
    ),
]

_RECRUITER_MAIL = mail(
    b"Hi", From="Rae <Rae@Jobs.example>, rob@jobs.example", Date=DATE
)
_DOWNLOADS = [
    download(1, 20, None),
    download(
        2, 21, mail(b"first", From="Al <al@new.example>", Message_ID="<a>"), '"Inbox"'
    ),
    download(
        2, 21, mail(b"first", From="Al <al@new.example>", Message_ID="<a>"), '"Inbox"'
    ),
    download(3, 21, b"From: Al <al@cut.exa"),
    download(4, 22, b""),
    download(5, 23, None),
    download(5, 23, None),
    download(6, 1, mail(b"stored already", From="Ed <ed@Upper.example>")),
    download(
        7,
        25,
        mail(From="Ed <ed@old.example>"),
        internal_date=START - timedelta(seconds=1),
    ),
    download(
        8,
        26,
        b"SUBJECT:\n  caf\xe9 \xc3\xa9 \nto:\nCc: a@b.c\ncc: x\n",
        internal_date=START,
    ),
    download(
        9,
        27,
        b"Subject: a\r\nno header\r\nFrom: b@c.d\r\n\r\n",
        internal_date=DST_GAP_TIME,
    ),
    download(
        10,
        20,
        mail(From="x@open.example, y@jobs.example", To="z@to.example"),
        '"Bulk Mail"',
    ),
    download(
        11, 2**40, mail(From="me@Junk.example"), "100% a/b:c=d+é", uidvalidity=2**33
    ),
    download(
        12, 1, multipart(mail(b"text"), References="<b> <a>", Subject="s"), "2016"
    ),
    download(13, 30, _RECRUITER_MAIL),
    download(14, 31, _RECRUITER_MAIL, internal_date=_after_noon(minutes=60)),
    download(15, 32, _RECRUITER_MAIL, internal_date=_after_noon(minutes=90) + TICK),
    download(
        16, 33, mail(From="rob@jobs.example", In_Reply_To="<b>"), internal_date=START
    ),
    download(17, 99, mail(From="Has Orphan <o@x.example>", To="Me <ann@home.example>")),
    download(
        18, 20, mail(Message_ID="<a>"), account="bob", fetched_at=_after_noon(hours=24)
    ),
    download(
        30,
        20,
        mail(b"at last", From="Al <al@new.example>"),
        fetched_at=_after_noon(days=2),
    ),
    download(31, 21, mail(b"again", From="Al <al@other.example>")),
    download(32, 23, None, '"Inbox"', fetched_at=_after_noon(days=3)),
    download(
        33, 30, _RECRUITER_MAIL, account="bob", internal_date=_after_noon(minutes=30)
    ),
]

_JOB_OFFER_FIELDS = {
    "from_header": "Rae <rae@jobs.example>",
    "subject": "Remote",
    "body": "remote, SALARY",
}
_MESSAGES = [
    message(1, sent=DATE, received="FROM\r\n Relay.example (x)", **_JOB_OFFER_FIELDS),
    message(
        1,
        '"Inbox"',
        sent=DATE,
        internal_date=None,
        received="from ",
        **_JOB_OFFER_FIELDS,
    ),
    message(1, '""Inbox""', sent=DATE, cc_header="", **_JOB_OFFER_FIELDS),
    message(
        1, account="bob", sent=DATE, received="by relay.example", **_JOB_OFFER_FIELDS
    ),
    message(
        2,
        sent="Thu, 31 Dec 2015 23:30:00 -0500",
        internal_date=DST_GAP_TIME,
        cc_header=" ",
    ),
    message(
        3,
        sent="31 Feb 2016 10:00 +0000",
        to_header="undisclosed-recipients:;",
        subject="",
    ),
    message(4, sent="1 Jun 16 9:00 EDT", to_header="A a@x.example, B <b@x.example>"),
    message(
        5, internal_date=None, from_header="bare@x.example", body="remotelyKremote"
    ),
    message(6, internal_date=_after_noon(days=200), received="from relay.example"),
    message(
        1, '"Bulk Mail"', received="from relay.example", subject="=?utf-8?q?50=25?="
    ),
    message(1, "Bulk Mail/Kept", subject="kept"),
    message(1, "Sent", internal_date=NOON, subject="same time"),
    message(2, '"Sent"', internal_date=_after_noon(days=30), subject="last moment"),
    message(
        3,
        "Sent",
        internal_date=DST_GAP_TIME + timedelta(hours=1) - TICK,
        subject="soon",
    ),
    message(1, "Renumbered", subject="one candidate"),
    message(2, '"Renumbered"', internal_date=START, subject="two candidates"),
    message(3, "Renumbered", internal_date=None, subject="no candidate"),
]

_ADDRESSES = [
    address(1, "from", "rae@jobs.example", name="Rae"),
    address(1, "from", "rae@jobs.example", name="Rae"),
    address(1, "from", "RAE@jobs.example", name="R."),
    address(1, "from", "shop@shop.example", name=""),
    address(1, "to", "ann@home.example", name="Zed"),
    address(1, "cc", "Ann@Home.example", name="Ann"),
    address(1, "from", "rae@jobs.example", '"Inbox"'),
    address(1, "from", "rae@jobs.example", account="bob"),
    address(2, "from", "rae@jobs.example"),
    address(2, "to", "rae@jobs.example"),
    address(3, "from", "Éva@Ünï.example"),
    address(3, "from", "rob@jobs.example"),
    address(3, "cc", "no-at-sign", host_name=""),
    address(4, "from", "a@b@Jobs.example"),
    address(4, "from", "new@open.example", name="Help@Shop.example"),
    address(4, "from", "new@open.example"),
    address(5, "cc", "rae@jobs.example"),
    address(6, "from", "x@a.b.shop.example"),
    address(6, "from", "x@padded.example"),
    *(
        address(1, "from", f"x@{name}.example", '"Bulk Mail"')
        for name in ("open", "unsure", "blank", "shop", "unregistered")
    ),
    address(1, "to", "x@victim.example", '"Bulk Mail"'),
    address(1, "from", "x@kept.example", "Bulk Mail/Kept"),
    address(1, "from", "x@orphan.example", "Bulk Mail"),
    address(99, "from", "o@x.example"),
    address(1, "from", "x@x.example", account="only addresses"),
    *(
        row
        for uid, mailbox in ((1, "Sent"), (2, '"Sent"'), (3, "Sent"))
        for row in (
            address(uid, "from", "ann@home.example", mailbox),
            address(uid, "to", "Rae@Jobs.example", mailbox),
        )
    ),
]

_HOSTS = [
    host("jobs.example", "recruiter"),
    host("Jobs.example", "agency"),
    host("padded.example", "recruiter "),
    host("shop.example", "shop"),
    host("b.shop.example", "??"),
    host("a.b.shop.example"),
    host("xshop.example"),
    host("example", "work"),
    host("open.example"),
    host("Open.example", "??"),
    host("unsure.example", "??"),
    host("Unsure.example", "work"),
    host("UNSURE.example", "shop"),
    host("blank.example", ""),
    host("www.blank.example"),
    host("Upper.example"),
    host("Ünï.example"),
    *map(host, ["victim.example", "kept.example", "orphan.example"]),
]

_EDITS = [
    label_edit(1, "jobs.example", "late", _after_noon(days=1)),
    label_edit(2, "jobs.example", "work", START),
    label_edit(3, "jobs.example", "loser"),
    label_edit(4, "jobs.example", "work"),
    label_edit(4, "jobs.example", "work"),
    label_edit(5, "jobs.example", None, NOON + TICK),
    label_edit(6, "jobs.example", None, _after_noon(hours=13)),
    label_edit(7, "shop.example", None),
    label_edit(8, "open.example", None, DST_GAP_TIME),
    label_edit(9, "nowhere.example", None),
    label_edit(10, "jobs.example", "ancient", datetime(1969, 12, 31, 23, 59, 59)),
]

EDGE_CASE_TABLES = {
    ACCOUNTS: [account("ann", "Ann@Home.example"), account("bob"), account("no mail")],
    LISTINGS: _LISTINGS,
    MANIFEST: _MANIFEST,
    DOWNLOADS: _DOWNLOADS,
    MESSAGES: _MESSAGES,
    ADDRESSES: _ADDRESSES,
    HOSTS: _HOSTS,
    LABEL_EDITS: _EDITS,
}
