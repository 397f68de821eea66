"""Plans for contacts, conversation threads and the sender-recipient graph."""

from pyspark.sql import DataFrame, SparkSession

from mailframe.operators import contacts, correspondence, identities, threads
from mailframe.plans.workspace import read_table, read_tables, read_stored_mail
from mailframe.schemas import ACCOUNTS, ADDRESSES, DOWNLOADS, MENTIONS, MESSAGES


def address_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """List contacts per account with their usual name, message counts and first/last contact."""
    return contacts.address_book(*read_tables(spark, data_dir, MESSAGES, ADDRESSES))


def top_senders_per_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten sender addresses per account by message count."""
    return contacts.top_senders(
        *read_tables(spark, data_dir, MESSAGES, ADDRESSES, ACCOUNTS)
    )


def recruiter_reply_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the account owner replied to each recruiter message, and the reply delay."""
    return contacts.reply_delays(*read_stored_mail(spark, data_dir))


def contact_identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each address to an identity so that reports can count distinct people."""
    return identities.resolve_identities(read_table(spark, data_dir, ADDRESSES))


def contact_mention_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve identities for the addresses mentioned in mail outside the store."""
    return identities.resolve_identities(read_table(spark, data_dir, MENTIONS))


def thread_reconstruction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each account's downloaded messages into conversation threads."""
    return threads.message_threads(read_table(spark, data_dir, DOWNLOADS))


def correspondence_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build sender-recipient edges with message counts, flagging reciprocal edges."""
    return correspondence.correspondence_edges(read_table(spark, data_dir, ADDRESSES))


def correspondent_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group addresses into connected components over reciprocal edges."""
    return correspondence.correspondent_groups(read_table(spark, data_dir, ADDRESSES))


def correspondent_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score addresses by their centrality in the sender-recipient graph."""
    return correspondence.correspondent_rank(read_table(spark, data_dir, ADDRESSES))


def trusted_contact_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hops from an account owner to each address along sent mail, for allow-lists."""
    return correspondence.hops_from_owners(
        *read_tables(spark, data_dir, ADDRESSES, ACCOUNTS)
    )
