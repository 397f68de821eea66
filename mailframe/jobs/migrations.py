"""One-off, idempotent data migrations for a store."""

from pyspark.sql import DataFrame

from mailframe.operators.addresses import (
    address_differences,
    normalize_addresses,
    rebuild_addresses,
)
from mailframe.operators.duplicates import (
    canonical_mailbox_variants,
    redundant_mailbox_variants,
)
from mailframe.operators.hosts import merge_case_variants
from mailframe.operators.listings import with_clean_mailbox
from mailframe.schemas import ADDRESSES, HOSTS, MESSAGE_KEY, MESSAGES, Table
from mailframe.sources.scratch import materialize
from mailframe.sources.store import MailStore

REBUILT_ADDRESSES = Table("rebuilt_addresses", ADDRESSES.schema)


def lower_case_addresses(store: MailStore) -> DataFrame:
    """Lowercase all stored addresses, recompute their hosts and return the updated table."""
    return store.replace(ADDRESSES, normalize_addresses(store.read(ADDRESSES)))


def lower_case_hosts(store: MailStore) -> DataFrame:
    """Merge hosts that differ only in case and return them with their variants and conflicts."""
    merged = materialize(merge_case_variants(store.read(HOSTS)))
    store.replace(HOSTS, merged)
    return merged


def unquote_mailboxes(store: MailStore) -> DataFrame:
    """Strip quotes from mailbox names in the message and address tables in a single commit.

    Messages stored under several variants of a mailbox name are deduplicated, keeping the canonical
    variant and its addresses. Returns each retained message's new key, `old_mailbox` and
    `num_dropped`.
    """
    messages = store.read(MESSAGES)
    canonical = materialize(canonical_mailbox_variants(messages))
    duplicates = materialize(redundant_mailbox_variants(messages, canonical))
    with store.transaction():
        for table in (MESSAGES, ADDRESSES):
            deduplicated = store.read(table).join(duplicates, MESSAGE_KEY, "left_anti")
            store.replace(table, with_clean_mailbox(deduplicated))
    return canonical


def propose_address_repair(store: MailStore) -> DataFrame:
    """Rebuild addresses into REBUILT_ADDRESSES and return the diff against the address table."""
    rebuilt = store.replace(REBUILT_ADDRESSES, rebuild_addresses(store.read(MESSAGES)))
    return address_differences(store.read(ADDRESSES), rebuilt)
