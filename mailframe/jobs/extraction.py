"""Incrementally populate the address table from stored message headers.

A field is pending if it has no address row. Finding all pending fields requires a full scan of both
tables, so each run commits bookmarks and the next reads only the messages appended since. The job
falls back to a full scan if the tables were modified in any other way or the matcher has changed.
"""

import logging
import re
from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from mailframe.functions.addresses import Matcher, spaced_addresses
from mailframe.operators.addresses import (
    ADDRESS_HEADERS,
    FIELD_KEY,
    address_fields,
    extract_addresses,
    fields_with_keys,
    pending_or_orphaned_keys,
)
from mailframe.schemas import ADDRESSES, MESSAGE_KEY_TYPES, MESSAGES, TEXT, Table
from mailframe.sources.scratch import materialize
from mailframe.sources.store import MailStore
from mailframe.sources.tables import read_parquet

# Fields with address rows but no parent message. They are not pending if the message arrives later.
ORPHAN_FIELDS = Table.of("orphan_fields", **MESSAGE_KEY_TYPES, source_field=TEXT)

_BOOKMARK_READER = "extraction"

log = logging.getLogger(__name__)


def extract_pending(
    store: MailStore, matcher: Matcher = spaced_addresses, rescan: bool = False
) -> DataFrame:
    """Extract addresses from all pending fields, append them in a single commit and return them.

    Set `rescan` to ignore the bookmarks and force a full scan, e.g. after linked files change.
    """
    fingerprint = _fingerprint_matcher(matcher)
    unprocessed_folders = (
        None if rescan else _find_unprocessed_folders(store, fingerprint)
    )
    if unprocessed_folders == []:
        log.info("No message was stored since the last extraction")
        return read_parquet(store.spark, ADDRESSES)

    with store.transaction():
        if unprocessed_folders:
            messages = read_parquet(store.spark, MESSAGES, *unprocessed_folders)
            orphans = store.read(ORPHAN_FIELDS)
            fields = pending = address_fields(messages).join(
                orphans, FIELD_KEY, "left_anti"
            )
        else:
            messages = store.read(MESSAGES)
            unmatched_keys = materialize(
                pending_or_orphaned_keys(messages, store.read(ADDRESSES))
            )
            store.replace(ORPHAN_FIELDS, unmatched_keys.filter("NOT is_pending"))
            pending = unmatched_keys.filter("is_pending")
            fields = fields_with_keys(messages, pending)
        new_addresses = store.append(ADDRESSES, extract_addresses(fields, matcher))
        for table in (MESSAGES, ADDRESSES):
            store.set_bookmark(table, _BOOKMARK_READER, fingerprint)
    if log.isEnabledFor(logging.INFO):
        _log_totals(pending, new_addresses)
    return new_addresses


def _find_unprocessed_folders(store: MailStore, fingerprint: str) -> list[str] | None:
    """Return message data folders added since the bookmark, or None if a full scan is required."""
    message_bookmark, address_bookmark = (
        store.bookmark(table, _BOOKMARK_READER) for table in (MESSAGES, ADDRESSES)
    )
    if (
        message_bookmark
        and address_bookmark
        and message_bookmark.note == fingerprint
        and not address_bookmark.unread
    ):
        return message_bookmark.unread
    return None


def _fingerprint_matcher(matcher: Matcher) -> str:
    """Hash the matcher's expression, ignoring the generated suffixes of its lambda variables."""
    expression = re.sub(r"\b([xyz])_\d+\b", r"\1", str(matcher(col("field"))))
    return sha256(expression.encode()).hexdigest()


def _log_totals(fields: DataFrame, new_addresses: DataFrame) -> None:
    combined = fields.select("source_field", lit("header").alias("kind")).unionByName(
        new_addresses.select("source_field", lit("address").alias("kind"))
    )
    totals = {
        row[:2]: row["count"]
        for row in combined.groupBy(*combined.columns).count().collect()
    }
    for field in ADDRESS_HEADERS:
        num_headers, num_addresses = (
            totals.get((field, kind), 0) for kind in ("header", "address")
        )
        log.info(
            "Read %d '%s' headers and added %d addresses",
            num_headers,
            field,
            num_addresses,
        )
