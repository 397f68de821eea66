"""Maintain the host table. Labels cannot be recomputed, so each change writes a new snapshot."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from mailframe.functions.mailboxes import JUNK_MAILBOX
from mailframe.operators.hosts import register_and_label_hosts, unregistered_hosts
from mailframe.operators.labels import latest_labels, upsert_labels
from mailframe.schemas import ADDRESSES, HOSTS, MESSAGES
from mailframe.sources.scratch import materialize
from mailframe.sources.store import MailStore


def append_new_hosts(store: MailStore) -> DataFrame:
    """Append unregistered hosts with a null category and return them."""
    new_hosts = unregistered_hosts(store.read(ADDRESSES), store.read(HOSTS))
    return store.append(HOSTS, new_hosts.withColumn("category", lit(None)))


def maintain_hosts(store: MailStore, junk_mailbox: str = JUNK_MAILBOX) -> DataFrame:
    """Register new hosts, label uncategorized junk senders as spam and return the host table."""
    messages, addresses, hosts = (
        store.read(table) for table in (MESSAGES, ADDRESSES, HOSTS)
    )
    return store.replace(
        HOSTS, register_and_label_hosts(messages, addresses, hosts, junk_mailbox)
    )


def merge_label_edits(store: MailStore, edits: DataFrame) -> DataFrame:
    """Upsert the latest label edit per host and return the table with each host's `outcome`."""
    merged = materialize(upsert_labels(store.read(HOSTS), latest_labels(edits)))
    store.replace(HOSTS, merged)
    return merged


def curate(
    store: MailStore, edits: DataFrame, junk_mailbox: str = JUNK_MAILBOX
) -> DataFrame:
    """Apply labelling rules, then manual edits, in a single commit. Manual labels take precedence."""
    with store.transaction():
        auto_labelled_hosts = maintain_hosts(store, junk_mailbox)
        return store.replace(
            HOSTS, upsert_labels(auto_labelled_hosts, latest_labels(edits))
        )
