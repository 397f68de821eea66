"""Incrementally copy messages from mail servers into a store."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from mailframe.algorithms.portions import portions_in_order
from mailframe.functions.addresses import Matcher, spaced_addresses
from mailframe.jobs.extraction import extract_pending
from mailframe.jobs.intake import store_first_attempts
from mailframe.operators.downloads import NO_CONTENT_ERROR, parse_attempts
from mailframe.operators.listings import (
    DEFAULT_SINCE,
    folder_sync_stats,
    listed_messages,
)
from mailframe.schemas import (
    FOLDER_KEY,
    MESSAGE_KEY,
    LONG,
    MESSAGES,
    REJECTS,
    TEXT,
    Table,
)
from mailframe.sources.imap import CURSORS, ImapServers
from mailframe.sources.key_index import KeyIndex
from mailframe.sources.scratch import materialize, short_lived_scratch
from mailframe.sources.servers import MailServers
from mailframe.sources.store import MailStore

# Both tables are overwritten on each run.
FOLDER_STATS = Table.of(
    "folder_stats", account=TEXT, mailbox=TEXT, num_matching=LONG, num_new=LONG
)
SERVER_FAULTS = Table.of("server_faults", account=TEXT, mailbox=TEXT, error=TEXT)


@dataclass(frozen=True)
class CopyReport:
    """The appended messages and per-folder counts of matching and new messages."""

    messages: DataFrame
    folder_stats: DataFrame


def copy_new_mail(
    accounts: DataFrame,
    store: MailStore,
    servers: MailServers,
    since: date = DEFAULT_SINCE,
    portions: int = 1,
) -> CopyReport:
    """List each account's folders, search them by date and download messages not yet stored.

    Failed downloads are recorded as rejects and retried on the next run. Set `portions` to commit
    a large initial load in several batches, so that an interruption loses at most one.
    """
    start_version = store.version
    folders = servers.folders(accounts)
    listing = materialize(
        listed_messages(servers.search(accounts, folders, since), since)
    )
    with KeyIndex(store).lookup(listing) as flagged_listing:
        flagged_listing = materialize(flagged_listing)
    stats = store.replace(FOLDER_STATS, folder_sync_stats(folders, flagged_listing))
    for batch in portions_in_order(flagged_listing.filter("is_new"), "uid", portions):
        _store_downloads(store, batch, servers.download(accounts, batch))
    return CopyReport(store.read_appended(MESSAGES, since_version=start_version), stats)


def sync_accounts(
    accounts: DataFrame,
    store: MailStore,
    servers: ImapServers,
    since: date = DEFAULT_SINCE,
    portions: int = 1,
    matcher: Matcher = spaced_addresses,
    rescan: bool = False,
) -> DataFrame:
    """Copy new messages from live accounts and extract their addresses.

    Returns per-folder counts of matching, new and copied messages. A failure to list, fetch dates
    or download in one folder does not block the others. The result shows one `error` per folder;
    all errors are written to SERVER_FAULTS. An account that cannot be listed at all gets a single
    error row with a null mailbox.

    Each folder is searched only for its rejects and from its cursor, the UID at which its last
    complete search ended. Only those messages count as matching. The whole folder is searched if
    its UIDs were reassigned, if `since` is earlier than the cursor's, or if `rescan` is set.
    """
    store.declare(CURSORS)
    saved_cursors = store.read(CURSORS)
    servers.resume(
        saved_cursors.filter((col("since") <= since) & lit(not rescan)),
        store.read(REJECTS),
    )
    report = copy_new_mail(accounts, store, servers, since, portions)
    with store.transaction():
        faults = store.replace(SERVER_FAULTS, servers.faults())
        updated_cursors = servers.cursors()
        store.replace(
            CURSORS,
            saved_cursors.join(updated_cursors, FOLDER_KEY, "left_anti").unionByName(
                updated_cursors
            ),
        )
    extract_pending(store, matcher)
    return _summarize_folders(report, faults)


def _store_downloads(
    store: MailStore, requested: DataFrame, attempts: DataFrame
) -> None:
    """Store downloads using the listing's arrival time, for consistency with the date filter."""
    errors = (
        attempts.filter(col("error").isNotNull())
        .select(*MESSAGE_KEY, "error")
        .dropDuplicates(MESSAGE_KEY)
    )
    attempted = requested.join(errors, MESSAGE_KEY, "left").fillna(
        {"error": NO_CONTENT_ERROR}
    )
    listing = attempted.withColumnRenamed("internal_date", "listed_date")
    with short_lived_scratch(store.spark):
        store_first_attempts(store, listing, materialize(parse_attempts(attempts)))


def _summarize_folders(report: CopyReport, faults: DataFrame) -> DataFrame:
    copied_counts = report.messages.groupBy(*FOLDER_KEY).agg(
        count("*").alias("num_copied")
    )
    count_cols = ("num_matching", "num_new", "num_copied")
    return (
        report.folder_stats.unionByName(copied_counts, allowMissingColumns=True)
        .unionByName(faults, allowMissingColumns=True)
        .groupBy(*FOLDER_KEY)
        .agg(
            *(F.sum(column).alias(column) for column in count_cols),
            F.min("error").alias("error")
        )
        .fillna(0, count_cols)
    )
