"""Plans for store audits and maintenance."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from mailframe.jobs import migrations, retention
from mailframe.operators import audits, duplicates
from mailframe.operators.addresses import with_address_count
from mailframe.operators.listings import DEFAULT_SINCE
from mailframe.plans.workspace import read_table, read_stored_mail, create_scratch_store
from mailframe.schemas import ADDRESSES, HOSTS, MESSAGES


def store_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each account for referential integrity issues that exclude messages from reports."""
    return audits.integrity_by_account(*read_stored_mail(spark, data_dir))


def duplicate_message_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate messages within each account, which inflate its counts."""
    return duplicates.find_duplicate_messages(read_table(spark, data_dir, MESSAGES))


def address_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize stored addresses to lowercase and derive each host from its address."""
    return migrations.lower_case_addresses(
        create_scratch_store(spark, data_dir, ADDRESSES)
    )


def address_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-extract addresses with the broader pattern and report errors from previous runs."""
    return migrations.propose_address_repair(
        create_scratch_store(spark, data_dir, MESSAGES, ADDRESSES)
    )


def host_case_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge hosts that differ only in case, preserving their labels and flagging conflicts."""
    return migrations.lower_case_hosts(create_scratch_store(spark, data_dir, HOSTS))


def mailbox_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip quotes from folder names and deduplicate messages stored under both forms."""
    store = create_scratch_store(spark, data_dir, MESSAGES, ADDRESSES)
    deduplicated_messages = migrations.unquote_mailboxes(store)
    return with_address_count(deduplicated_messages, store.read(ADDRESSES))


def store_retention_purge(
    spark: SparkSession, data_dir: str, keep_from: date = DEFAULT_SINCE
) -> DataFrame:
    """Purge messages before `keep_from`, their addresses and unused hosts; return row counts."""
    store = create_scratch_store(spark, data_dir, *retention.PURGED_TABLES)
    return retention.purge_before(store, keep_from)
