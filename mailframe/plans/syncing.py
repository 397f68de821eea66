"""Plans for ingesting mail into a store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from mailframe.jobs import copy, extraction, rejects, sync
from mailframe.operators import audits, downloads, listings
from mailframe.operators.addresses import with_address_count
from mailframe.plans.listing import imap_manifest
from mailframe.plans.workspace import read_table, read_tables, create_scratch_store
from mailframe.schemas import (
    ACCOUNTS,
    ADDRESSES,
    DOWNLOADS,
    MESSAGE_KEY,
    LISTINGS,
    MANIFEST,
    MESSAGES,
    REJECTS,
)
from mailframe.sources.scratch import materialize
from mailframe.sources.servers import RecordedServers
from mailframe.sources.store import MailStore


def incremental_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest new downloads, extract pending addresses, and return all stored messages."""
    store = create_scratch_store(spark, data_dir, MESSAGES, ADDRESSES)
    existing_messages = store.read(MESSAGES)
    start_version = store.version
    sync.sync(read_table(spark, data_dir, DOWNLOADS), store)

    new_messages = store.read_appended(MESSAGES, since_version=start_version)
    output_columns = [*MESSAGE_KEY, "internal_date", "subject", "body"]
    messages = existing_messages.select(
        *output_columns, lit(False).alias("is_new")
    ).union(new_messages.select(*output_columns, lit(True).alias("is_new")))
    return with_address_count(messages, store.read(ADDRESSES))


def sync_restart_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a sync that is interrupted twice, and return the final row counts per mailbox.

    The first run stops after writing half of the new messages, the second after writing messages
    but before writing their addresses. The third completes, and a fourth verifies idempotency.
    """
    attempts = read_table(spark, data_dir, DOWNLOADS)
    root = create_scratch_store(spark, data_dir, MESSAGES, ADDRESSES).root
    for num_batches in (2, 1):
        next(
            sync.sync_in_steps(
                attempts, MailStore.open(spark, root), portions=num_batches
            )
        )
    sync.sync(attempts, MailStore.open(spark, root))

    store = MailStore.open(spark, root)
    if (rerun_report := sync.sync(attempts, store)) != sync.SyncReport(0, 0):
        raise RuntimeError(
            f"A sync of a finished store still added rows: {rerun_report}"
        )
    return audits.rows_per_folder(
        *(store.read(table) for table in (MESSAGES, ADDRESSES, REJECTS))
    )


def imap_copy_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy new messages from the recorded servers into the store and return the appended rows."""
    store = create_scratch_store(spark, data_dir, MESSAGES)
    accounts = read_table(spark, data_dir, ACCOUNTS)
    return copy.copy_new_mail(
        accounts, store, _recorded_servers(spark, data_dir)
    ).messages


def imap_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Download only the listed messages missing from the store and return their checksums."""
    accounts, messages = read_tables(spark, data_dir, ACCOUNTS, MESSAGES)
    new_messages = materialize(
        listings.find_new_messages(imap_manifest(spark, data_dir), messages)
    )
    attempts = _recorded_servers(spark, data_dir).download(accounts, new_messages)
    checksums = downloads.first_downloads(attempts, *downloads.size_and_checksum())
    return checksums.join(new_messages, MESSAGE_KEY, "left_semi")


def message_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new downloads and return the full message table."""
    store = create_scratch_store(spark, data_dir, MESSAGES)
    sync.store_new_messages(read_table(spark, data_dir, DOWNLOADS), store)
    return store.read(MESSAGES)


def extract_pending_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append addresses from headers with no address rows yet and return the appended rows."""
    return extraction.extract_pending(
        create_scratch_store(spark, data_dir, MESSAGES, ADDRESSES)
    )


def address_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append addresses from headers with no address rows yet and return the full address table."""
    store = create_scratch_store(spark, data_dir, MESSAGES, ADDRESSES)
    extraction.extract_pending(store)
    return store.read(ADDRESSES)


def reject_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine messages whose download attempts all failed, so they are not silently dropped."""
    attempts = read_table(spark, data_dir, DOWNLOADS)
    return rejects.quarantine_failures(attempts, create_scratch_store(spark, data_dir))


def _recorded_servers(spark: SparkSession, data_dir: str) -> RecordedServers:
    return RecordedServers(*read_tables(spark, data_dir, LISTINGS, MANIFEST, DOWNLOADS))
