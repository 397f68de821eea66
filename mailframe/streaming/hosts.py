"""Streaming jobs that maintain the host table and the tables derived from it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, struct, when

from mailframe.algorithms.joins import anti_join_history
from mailframe.functions.addresses import all_addresses_lowered, is_sender
from mailframe.functions.categories import SPAM, is_undecided
from mailframe.functions.mailboxes import JUNK_MAILBOX, is_in_mailbox
from mailframe.functions.text import lowercase_column
from mailframe.operators.addresses import (
    ADDRESS_HEADERS,
    address_fields,
    by_sender_host,
    extract_addresses,
)
from mailframe.operators.downloads import stored_header
from mailframe.operators.hosts import label_uncategorized_hosts
from mailframe.operators.labels import latest_labels, upsert_labels
from mailframe.operators.volumes import category_totals, emails_per_host
from mailframe.schemas import ADDRESSES, HOSTS, LONG, TEXT, TIME, Table
from mailframe.sources.scratch import materialize
from mailframe.sources.store import MailStore
from mailframe.streaming.first_sight import on_new_messages
from mailframe.streaming.runner import StreamJob

HOST_ALERTS = Table.of(
    "host_alerts", host_name=TEXT, fetch_id=LONG, account=TEXT, fetched_at=TIME
)
HOST_EMAILS = Table.of("host_emails", host_name=TEXT, num_emails=LONG)
CATEGORY_TOTALS = Table.of(
    "category_totals", category=TEXT, num_hosts=LONG, num_emails=LONG
)


def host_labeling_job(
    attempts: DataFrame, store: MailStore, junk_mailbox: str = JUNK_MAILBOX
) -> StreamJob:
    """Register the hosts of incoming mail, and label uncategorized junk senders as spam."""

    def update_hosts(messages: DataFrame) -> None:
        is_junk = is_sender() & is_in_mailbox(junk_mailbox)
        batch_hosts = (
            extract_addresses(address_fields(messages), all_addresses_lowered)
            .groupBy("host_name")
            .agg(when(bool_or(is_junk), SPAM).alias("category"))
        )
        batch_hosts = materialize(batch_hosts)
        existing_hosts = store.read(HOSTS)
        junk_senders = batch_hosts.filter(col("category") == SPAM).select("host_name")
        # New hosts are appended; the table is rewritten only if a registered host changes.
        if (
            not existing_hosts.filter(is_undecided())
            .join(junk_senders, "host_name")
            .isEmpty()
        ):
            store.replace(
                HOSTS, label_uncategorized_hosts(existing_hosts, junk_senders)
            )
        store.append(
            HOSTS, anti_join_history(batch_hosts, existing_hosts, ["host_name"])
        )

    headers = [stored_header(column) for column in ADDRESS_HEADERS.values()]
    return on_new_messages("host_labeling", attempts, store, headers, update_hosts)


def new_host_alerts_job(attempts: DataFrame, store: MailStore) -> StreamJob:
    """Append the first message from each unregistered sender host to HOST_ALERTS."""

    def append_alerts(messages: DataFrame) -> None:
        first_messages = materialize(
            by_sender_host(messages)
            .groupBy("host_name")
            .agg(F.min(struct("fetch_id", "account", "fetched_at")).alias("first"))
            .select("host_name", "first.*")
        )
        registered_hosts = store.read(HOSTS).select(lowercase_column("host_name"))
        known_hosts = registered_hosts.union(
            store.read(HOST_ALERTS).select("host_name")
        )
        store.append(
            HOST_ALERTS, anti_join_history(first_messages, known_hosts, ["host_name"])
        )

    columns = ["fetch_id", "fetched_at", stored_header("from_header")]
    return on_new_messages(
        "host_alerts", attempts, store, columns, append_alerts, [HOST_ALERTS]
    )


def category_totals_job(edits: DataFrame, store: MailStore) -> StreamJob:
    """Upsert label edits, which may arrive out of order, and keep CATEGORY_TOTALS up to date.

    Streaming state tracks each host's latest edit, so an older edit that arrives late is ignored.
    Mail is counted per host once, on the first run; micro-batches touch only host-level tables.
    """

    def update_totals() -> None:
        store.replace(
            CATEGORY_TOTALS, category_totals(store.read(HOSTS), store.read(HOST_EMAILS))
        )

    def initialize_counts() -> None:
        store.replace(HOST_EMAILS, emails_per_host(store.read(ADDRESSES)))
        update_totals()

    def apply_labels(labels: DataFrame) -> None:
        store.replace(HOSTS, upsert_labels(store.read(HOSTS), labels))
        update_totals()

    return StreamJob(
        "category_totals",
        store,
        latest_labels(edits),
        apply_labels,
        "update",
        initialize_counts,
    )
