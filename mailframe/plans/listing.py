"""Plans for listing server contents and reconciling them with the store."""

from pyspark.sql import DataFrame, SparkSession

from mailframe.operators import audits, listings
from mailframe.plans.workspace import read_table, read_tables
from mailframe.schemas import ACCOUNTS, LISTINGS, MANIFEST, MESSAGES


def mailbox_list_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse IMAP LIST responses into a table of mailboxes, flagging which are selectable."""
    return listings.parse_folder_list(read_table(spark, data_dir, LISTINGS))


def since_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the manifest to messages that arrived on or after the start date."""
    return listings.arrived_since(read_table(spark, data_dir, MANIFEST))


def imap_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List messages since the start date in the selectable folders of configured accounts."""
    accounts, responses, manifest = read_tables(
        spark, data_dir, ACCOUNTS, LISTINGS, MANIFEST
    )
    folders = listings.selectable_folders(
        responses.join(accounts, "account", "left_semi")
    )
    return listings.filter_by_folders(listings.listed_messages(manifest), folders)


def new_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listed messages that are not yet stored and need to be downloaded."""
    manifest, messages = read_tables(spark, data_dir, MANIFEST, MESSAGES)
    return listings.find_new_messages(listings.listed_messages(manifest), messages)


def fetch_uid_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group new messages into contiguous UID ranges to reduce the number of fetch requests."""
    return listings.uid_ranges(new_messages(spark, data_dir))


def mailbox_sync_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages per mailbox that pass the date filter, and how many of them are new."""
    responses, manifest, messages = read_tables(
        spark, data_dir, LISTINGS, MANIFEST, MESSAGES
    )
    flagged_messages = listings.flag_new(listings.listed_messages(manifest), messages)
    return listings.folder_sync_stats(
        listings.selectable_folders(responses), flagged_messages
    )


def server_deletion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored messages that the server no longer lists, which a sync does not detect."""
    return audits.unlisted_messages(*read_tables(spark, data_dir, MESSAGES, MANIFEST))


def uidvalidity_remap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map stored messages to their new UIDs after a UIDVALIDITY change, to avoid re-downloading."""
    return audits.renumbered_messages(*read_tables(spark, data_dir, MESSAGES, MANIFEST))
