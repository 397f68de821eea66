"""Parse IMAP server listings and compare them with stored messages."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, every, lit, regexp_extract

from mailframe.algorithms.joins import join_lookup
from mailframe.algorithms.runs import find_consecutive_runs
from mailframe.functions.columns import zero_if_null
from mailframe.functions.mailboxes import unquote_mailbox
from mailframe.functions.times import time_literal
from mailframe.schemas import EPOCH_KEY, FOLDER_KEY, MESSAGE_KEY

DEFAULT_SINCE = date(2015, 4, 1)

# IMAP LIST response format: (flags) delimiter name.
_LIST_REPLY_PATTERN = r'(?s)\A\(([^()]*)\) (?:"."|NIL) (.+)\z'


def with_clean_mailbox(df: DataFrame) -> DataFrame:
    return df.withColumn("mailbox", unquote_mailbox("mailbox"))


def clean_keys(df: DataFrame) -> DataFrame:
    return with_clean_mailbox(df.select(*MESSAGE_KEY))


def arrived_since(df: DataFrame, since: date = DEFAULT_SINCE) -> DataFrame:
    """Filter to messages the server received at or after `since`, ignoring the Date header."""
    return df.filter(col("internal_date") >= time_literal(since))


def parse_folder_list(listings: DataFrame) -> DataFrame:
    """Parse LIST responses into one row per folder, with its UIDVALIDITY and `selectable` flag."""
    flags = regexp_extract("list_reply", _LIST_REPLY_PATTERN, 1)
    name = regexp_extract("list_reply", _LIST_REPLY_PATTERN, 2)
    return (
        listings.filter(col("list_reply").rlike(_LIST_REPLY_PATTERN))
        .groupBy("account", unquote_mailbox(name).alias("mailbox"))
        .agg(
            every(~flags.rlike(r"(?i)(?:\A| )\\noselect(?: |\z)")).alias("selectable"),
            F.max("uidvalidity").alias("uidvalidity"),
        )
    )


def selectable_folders(listings: DataFrame) -> DataFrame:
    return parse_folder_list(listings).filter("selectable").select(*EPOCH_KEY)


def listed_messages(manifest: DataFrame, since: date = DEFAULT_SINCE) -> DataFrame:
    """Deduplicate manifest entries by key, keeping the earliest arrival at or after `since`."""
    return (
        with_clean_mailbox(arrived_since(manifest, since))
        .groupBy(*MESSAGE_KEY)
        .agg(F.min("internal_date").alias("internal_date"))
    )


def filter_by_folders(df: DataFrame, folders: DataFrame) -> DataFrame:
    """Filter to rows in the current UIDVALIDITY epoch of one of the given folders."""
    return join_lookup(with_clean_mailbox(df), folders, EPOCH_KEY, "left_semi")


def find_new_messages(listed: DataFrame, messages: DataFrame) -> DataFrame:
    """Return listed messages not yet stored under either the quoted or unquoted folder name."""
    return listed.join(clean_keys(messages), MESSAGE_KEY, "left_anti")


def flag_new(listed: DataFrame, messages: DataFrame) -> DataFrame:
    """Add `is_new` to every listed message, true for those that `find_new_messages` returns."""
    stored_keys = clean_keys(messages).distinct().withColumn("is_new", lit(False))
    return listed.join(stored_keys, MESSAGE_KEY, "left").fillna({"is_new": True})


def uid_ranges(message_keys: DataFrame) -> DataFrame:
    """Collapse distinct message keys into consecutive UID ranges, each fetchable in one request."""
    return find_consecutive_runs(message_keys, EPOCH_KEY, "uid").select(
        *EPOCH_KEY,
        col("first").alias("first_uid"),
        col("last").alias("last_uid"),
        (col("last") - col("first") + 1).alias("num_uids"),
    )


def folder_sync_stats(folders: DataFrame, flagged_messages: DataFrame) -> DataFrame:
    """Count the messages in each folder's current epoch, and those marked new by `flag_new`."""
    counts = flagged_messages.groupBy(*EPOCH_KEY).agg(
        count("*").alias("num_matching"), count_if("is_new").alias("num_new")
    )
    return folders.join(counts, EPOCH_KEY, "left").select(
        *FOLDER_KEY, zero_if_null("num_matching"), zero_if_null("num_new")
    )
