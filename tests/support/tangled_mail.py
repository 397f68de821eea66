"""Random input tables with low-cardinality values, so keys, names and timestamps often collide."""

import random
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
    Table,
)
from tests.support.plain_mail import clean_key, stored_key
from tests.support.rows import account, label_edit, host, key, mail, multipart

ACCOUNT_NAMES = ["ann", "Ann", "bob"]
FOLDERS = ["Inbox", '"Inbox"', "Sent", '"Sent"', "Bulk Mail", '"Bulk Mail"']
HOST_NAMES = [
    f"{subdomain}{name}.example"
    for subdomain in ("", "m.", "a.m.")
    for name in "xXyzZw"
]
CATEGORIES = [None, None, "??", "", "recruiter", "recruiter", "spam", "shop", "Shop"]
DATES = [
    None,
    "",
    "soon",
    "31 Mar 15 23:59 EST",
    "Fri, 1 Jan 2016 0:30 +0100",
    "2 Apr 2015 9:00",
]
TIME_STEPS = [
    timedelta(microseconds=1),
    timedelta(minutes=30),
    timedelta(hours=24),
    timedelta(days=30),
]


def generate_random_tables(seed: int) -> dict[Table, list[dict]]:
    rng = random.Random(seed)
    choice = rng.choice

    def random_time() -> datetime:
        return datetime(2015, 4, 1) + choice(TIME_STEPS) * rng.randint(-1, 4)

    def random_email() -> str:
        return f"{choice('abAc')}@{choice(HOST_NAMES)}"

    def random_header() -> str:
        templates = ["{}", "N <{}>", '"N, M" <{}>']
        return ", ".join(
            choice(templates).format(random_email()) for _ in range(rng.randrange(3))
        )

    def random_key(**fields) -> dict:
        return key(
            rng.randrange(6),
            choice(FOLDERS),
            choice(ACCOUNT_NAMES),
            choice([1, 1, 2]),
            **fields,
        )

    def add_duplicates(rows) -> list[dict]:
        rows = [*rows]
        return rng.sample(rows + rng.sample(rows, 10), len(rows) + 10)

    def random_distinct_keys(count: int) -> list[dict]:
        return [
            *{
                stored_key(row): row for row in (random_key() for _ in range(count))
            }.values()
        ]

    def random_raw_message() -> bytes | None:
        id_headers = {
            name: f"<{rng.randrange(60)}>" for name in ("Message_ID", "References")
        }
        headers = {
            "From": random_header(),
            "To": random_header(),
            "Date": choice(DATES[1:]),
            **id_headers,
        }
        return choice(
            [
                None,
                None,
                b"",
                mail(b"text", **headers),
                multipart(mail(b"x"), **headers),
            ]
        )

    internal_dates = {}
    downloads = [
        random_key(fetch_id=i, fetched_at=random_time(), raw=random_raw_message())
        for i in range(200)
    ]
    for row in downloads:
        row["internal_date"] = internal_dates.setdefault(clean_key(row), random_time())

    contents = [
        {
            "to_header": random_header(),
            "from_header": choice([None, random_header()]),
            "cc_header": choice([None, random_header()]),
            "subject": choice([None, "", "Remote", "=?utf-8?q?salary?="]),
            "sent": choice(DATES),
            "body": choice(["", "remote remote", "a contract"]),
        }
        for _ in range(40)
    ]
    messages = [
        {
            **row,
            **choice(contents),
            "internal_date": choice(
                [None, random_time(), random_time(), random_time()]
            ),
        }
        | {"received": choice([None, "by x", f"from {choice(HOST_NAMES)} by x"])}
        for row in random_distinct_keys(130)
    ]
    addresses = [
        random_key(
            source_field=choice(["from", "from", "to", "cc"]),
            name=choice([None, "", "N", "M"]),
        )
        | {"email_address": email_address, "host_name": email_address.partition("@")[2]}
        for email_address in (random_email() for _ in range(700))
    ]
    listings = [
        {"account": choice(ACCOUNT_NAMES), "uidvalidity": choice([None, 1, 1, 1, 2])}
        | {"list_reply": f'({flags}) "/" {choice(FOLDERS)}'}
        for flags in ["\\Noselect", *[""] * 14]
    ]
    edits = [
        label_edit(i, choice(HOST_NAMES[4:]), choice(CATEGORIES), random_time())
        for i in range(80)
    ]
    return {
        ACCOUNTS: [account("ann", "A@x.example"), account("bob", "b@Y.example")],
        LISTINGS: add_duplicates(listings),
        MANIFEST: add_duplicates(
            {**row, "internal_date": random_time()} for row in random_distinct_keys(200)
        ),
        DOWNLOADS: add_duplicates(downloads),
        MESSAGES: messages,
        ADDRESSES: add_duplicates(addresses),
        HOSTS: [host(name, choice(CATEGORIES)) for name in HOST_NAMES[:-3]],
        LABEL_EDITS: add_duplicates(edits),
    }
