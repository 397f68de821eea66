"""Reference mail processing without Spark, using lists of dicts and the stdlib email parser."""

import email
import re
from datetime import datetime
from email.message import Message

from mailframe.functions.addresses import SPACED_ADDRESS
from mailframe.schemas import MESSAGE_KEY

SINCE = datetime(2015, 4, 1)


def stored_key(row: dict) -> tuple:
    return tuple(row[column] for column in MESSAGE_KEY)


def unquote_mailbox(row: dict) -> dict:
    return {**row, "mailbox": row["mailbox"].strip('"')}


def clean_key(row: dict) -> tuple:
    return stored_key(unquote_mailbox(row))


def first_downloads(attempts: list[dict]) -> list[dict]:
    first_by_key = {}
    for attempt in sorted(attempts, key=lambda row: row["fetch_id"]):
        if attempt["raw"] is not None:
            first_by_key.setdefault(clean_key(attempt), unquote_mailbox(attempt))
    return list(first_by_key.values())


def get_header(raw: bytes, name: str) -> str | None:
    for header_name, value in email.message_from_bytes(raw).raw_items():
        if header_name.lower() == name.lower():
            return (
                value.encode("ascii", "surrogateescape")
                .lstrip()
                .decode(errors="ignore")
            )
    return None


def get_leaf_parts(raw: bytes) -> list[Message]:
    return [
        part for part in email.message_from_bytes(raw).walk() if not part.is_multipart()
    ]


def find_body_part(raw: bytes) -> tuple[int, Message] | tuple[None, None]:
    """Return the body's 1-based leaf index and MIME part, or (None, None) if there is no body."""
    candidates = list(enumerate(get_leaf_parts(raw), start=1))
    if email.message_from_bytes(raw).is_multipart():
        candidates = [
            (part_number, part)
            for part_number, part in candidates
            if part.get_content_type() == "text/plain"
            if "attachment" not in str(part["Content-Disposition"])
        ]
    return candidates[0] if candidates else (None, None)


def decode_part(part: Message, errors: str = "ignore") -> str:
    payload = part.get_payload(decode=True)
    try:
        return payload.decode(part.get_content_charset("utf-8"), errors)
    except LookupError:
        return payload.decode("utf-8", errors)


def parse_attempt(attempt: dict) -> dict:
    raw = attempt["raw"]
    part_number, part = find_body_part(raw)
    return {
        **attempt,
        "to_header": get_header(raw, "to") or "",
        "from_header": get_header(raw, "from"),
        "subject": get_header(raw, "subject"),
        "cc_header": get_header(raw, "cc"),
        "sent": get_header(raw, "date"),
        "received": get_header(raw, "received"),
        "body": decode_part(part) if part_number else "",
    }


def new_messages(
    attempts: list[dict], messages: list[dict]
) -> tuple[list[dict], set[tuple]]:
    """Return the messages that a sync appends and the keys that it rejects."""
    existing_keys = set(map(clean_key, messages))
    pending = [
        a
        for a in attempts
        if a["internal_date"] >= SINCE and clean_key(a) not in existing_keys
    ]
    new_rows = [parse_attempt(attempt) for attempt in first_downloads(pending)]
    return new_rows, set(map(clean_key, pending)) - set(map(stored_key, new_rows))


def new_addresses(messages: list[dict], addresses: list[dict]) -> list[dict]:
    existing_keys = {(stored_key(row), row["source_field"]) for row in addresses}
    return [
        dict(
            row,
            source_field=field,
            name=match[1],
            email_address=match[2],
            host_name=match[3],
        )
        for row in messages
        for field in ("to", "from", "cc")
        if (stored_key(row), field) not in existing_keys
        for match in re.finditer(SPACED_ADDRESS, row[f"{field}_header"] or "")
    ]
