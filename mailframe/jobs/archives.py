"""Jobs that build raw mail archives and load or sync a store from them."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sha2, struct

from mailframe.algorithms.portions import portions_in_order
from mailframe.functions.addresses import (
    Matcher,
    all_addresses_lowered,
    spaced_addresses,
)
from mailframe.functions.headers import header_block
from mailframe.jobs.curation import maintain_hosts
from mailframe.jobs.extraction import extract_pending
from mailframe.jobs.rejects import update_rejects
from mailframe.jobs.sync import SyncReport, store_new_messages
from mailframe.operators.downloads import (
    NO_CONTENT_ERROR,
    first_raw_downloads,
    message_contents,
    parse_attempts,
)
from mailframe.operators.listings import (
    DEFAULT_SINCE,
    arrived_since,
    with_clean_mailbox,
)
from mailframe.schemas import ARCHIVE, MESSAGE_KEY, MBOX_MESSAGES, MESSAGES
from mailframe.sources.eml import list_eml_files, read_eml_files, read_eml_tree
from mailframe.sources.file_trees import FileTree
from mailframe.sources.key_index import KeyIndex
from mailframe.sources.mbox import find_new_messages, read_mbox_tree
from mailframe.sources.scratch import materialize, short_lived_scratch
from mailframe.sources.store import MailStore
from mailframe.sources.tables import write_parquet


def compact_downloads(attempts: DataFrame, archive_path: str) -> DataFrame:
    """Deduplicate downloaded messages, write them to an archive and return it."""
    return write_parquet(first_raw_downloads(attempts), ARCHIVE, archive_path)


def pack_eml_tree(
    spark: SparkSession, tree_root: str, archive_path: str, strict: bool = True
) -> DataFrame:
    """Compact a tree of .eml files into an archive, which is much cheaper to scan, and return it.

    Each task writes the files it reads, so raw messages are never shuffled. In `strict` mode, the
    job fails if any file does not match the expected directory layout.
    """
    return write_parquet(read_eml_tree(spark, tree_root, strict), ARCHIVE, archive_path)


def sync_eml_tree(
    tree_root: str,
    store: MailStore,
    since: date = DEFAULT_SINCE,
    portions: int = 1,
    matcher: Matcher = spaced_addresses,
    strict: bool = True,
) -> SyncReport:
    """Ingest new messages from a tree of .eml files, then extract all pending addresses.

    Files are filtered by path and timestamp, so those already stored or older than `since` are
    never opened. Each remaining file is read, parsed and written within one task. Files that share
    a key, such as 7.eml and 007.eml, are deduplicated by keeping the first by path. Set `portions`
    to commit a large initial load in several batches.
    """
    tree = FileTree.at(store.spark, tree_root)
    num_added = 0
    with short_lived_scratch(store.spark):
        listing = arrived_since(list_eml_files(store.spark, tree, strict), since)
        new_files = KeyIndex(store).missing(with_clean_mailbox(listing))
        first_file = F.min(struct("path", "internal_date", "size")).alias("file")
        files_to_load = materialize(
            new_files.groupBy(*MESSAGE_KEY)
            .agg(first_file)
            .select(*MESSAGE_KEY, "file.*")
        )
        for files in portions_in_order(files_to_load, "uid", portions):
            if not files.isEmpty():
                num_added += _store_files(store, tree, files).count()
    return SyncReport(num_added, extract_pending(store, matcher).count())


def as_attempts(archive: DataFrame) -> DataFrame:
    """Convert an archive to a download log so that any sync job can read it.

    Messages from the same file share a `fetch_id`, so a batched sync reads each file in only one
    batch.
    """
    return archive.withColumn("fetch_id", F.hash("_metadata.file_path").cast("long"))


def import_mbox_tree(
    tree_root: str, store: MailStore, account: str | None = None, strict: bool = True
) -> DataFrame:
    """Append new messages from a tree of mbox files to MBOX_MESSAGES and return them.

    Standalone files such as Inbox.mbox require an `account`. In `strict` mode, the job fails if any
    file does not match the expected directory layout. Raw bytes are parsed in the task that reads
    them.
    """
    raw_messages = read_mbox_tree(
        store.spark, tree_root, account=account, strict=strict
    )
    content_cols = sha2("raw", 256).alias("sha256"), *message_contents()
    parsed = raw_messages.withColumn("header_block", header_block(col("raw"))).select(
        "*", *content_cols
    )
    messages = materialize(parsed.drop("raw", "header_block"))
    with store.transaction():
        store.declare(MBOX_MESSAGES)
        return store.append(
            MBOX_MESSAGES, find_new_messages(messages, store.read(MBOX_MESSAGES))
        )


def first_load(
    attempts: DataFrame, store: MailStore, since: date = DEFAULT_SINCE
) -> None:
    """Populate a new store with messages, addresses and labelled hosts.

    There are no existing address rows to stay consistent with, so this uses the broader address
    pattern and lowercases addresses on ingest.
    """
    with store.transaction():
        store_new_messages(attempts, store, since)
        extract_pending(store, all_addresses_lowered)
    maintain_hosts(store)


def _store_files(store: MailStore, tree: FileTree, files: DataFrame) -> DataFrame:
    """Append the messages in `files`, whose keys must be new and unique, and clear their rejects."""
    attempts = read_eml_files(tree, files).withColumn("fetch_id", lit(0).cast("long"))
    with store.transaction():
        appended = store.append(MESSAGES, parse_attempts(attempts))
        update_rejects(
            store, files.withColumn("error", lit(NO_CONTENT_ERROR)), appended
        )
    return appended
