"""Detail and summary reports on the stored messages, addresses and hosts.

An address row is included only if its message is stored. Reports that show categories also require
its host to be registered.
"""

from datetime import UTC, date, datetime
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, desc, isnotnull, lit

from mailframe.algorithms.joins import bloom_prefilter
from mailframe.functions.categories import RECRUITER
from mailframe.functions.charsets import decode_header
from mailframe.functions.times import format_month, parse_date_header, format_year
from mailframe.operators.addresses import senders, to_recipients
from mailframe.schemas import MESSAGE_KEY
from mailframe.sources.scratch import materialize

_SENDER_COLUMNS = [
    "category",
    "host_name",
    *MESSAGE_KEY,
    "name",
    "email_address",
    "subject",
    "sent",
]


def with_sent_time(messages: DataFrame) -> DataFrame:
    return messages.withColumn("sent_ts", parse_date_header("sent"))


def with_sent_month(messages: DataFrame) -> DataFrame:
    """Add the Date header's UTC `year` and `month` as zero-padded strings; null if unparseable."""
    date_parts = {"year": format_year("sent_ts"), "month": format_month("sent_ts")}
    return with_sent_time(messages).withColumns(date_parts).drop("sent_ts")


def sent_years(messages: DataFrame, as_of: date | None = None) -> DataFrame:
    """Return each Date header with its parsed year and the year of `as_of` (default: today)."""
    current_year = (as_of or datetime.now(UTC)).year
    return messages.select(
        "sent",
        format_year(parse_date_header("sent")).alias("sent_year"),
        lit(f"{current_year:04}").alias("current_year"),
    )


def readable_subjects(messages: DataFrame) -> DataFrame:
    return messages.select(
        *MESSAGE_KEY, decode_header(col("subject")).alias("subject_text")
    )


def messages_with_recipients(messages: DataFrame, addresses: DataFrame) -> DataFrame:
    """Return one row per message and To recipient, or one row with nulls if a message has none."""
    recipients = to_recipients(addresses).select(
        *MESSAGE_KEY,
        col("name").alias("to_name"),
        col("email_address").alias("to_email"),
        col("host_name").alias("to_email_host"),
    )
    # Spark cannot split a skewed key on the nullable side of an outer join, so union an inner join
    # with an anti join. Keys are never null, but the explicit filter lets both joins reuse one
    # shuffle of messages.
    headers = messages.select(*MESSAGE_KEY, "sent", "subject").filter(
        reduce(and_, map(isnotnull, MESSAGE_KEY))
    )
    unmatched = headers.join(
        recipients.select(*MESSAGE_KEY).distinct(), MESSAGE_KEY, "left_anti"
    )
    return headers.join(recipients, MESSAGE_KEY).unionByName(
        unmatched, allowMissingColumns=True
    )


def sender_details(
    messages: DataFrame, addresses: DataFrame, hosts: DataFrame, *, ordered: bool = True
) -> DataFrame:
    """Join each From address to its message and its host's category."""
    report = (
        senders(addresses)
        .join(hosts, "host_name")
        .join(messages, MESSAGE_KEY)
        .select(*_SENDER_COLUMNS)
    )
    return _sort_with_tiebreaker(report, "category", "host_name") if ordered else report


def uncategorized_sender_messages(
    messages: DataFrame, addresses: DataFrame, hosts: DataFrame, *, ordered: bool = True
) -> DataFrame:
    """Return `sender_details` for hosts with a null category, plus message bodies for labelling."""
    uncategorized = hosts.filter(col("category").isNull())
    report = _messages_for_hosts(messages, senders(addresses), uncategorized).select(
        *_SENDER_COLUMNS, "body"
    )
    return _sort_with_tiebreaker(report, "host_name") if ordered else report


def uncategorized_host_counts(
    messages: DataFrame, addresses: DataFrame, hosts: DataFrame
) -> DataFrame:
    """Count From address rows for each host with a null category, sorted by host name."""
    counts = (
        senders(addresses)
        .join(messages, MESSAGE_KEY, "left_semi")
        .groupBy("host_name")
        .agg(count("*").alias("num_emails"))
    )
    return (
        hosts.filter(col("category").isNull())
        .join(counts, "host_name")
        .orderBy("host_name")
    )


def category_messages(
    messages: DataFrame,
    addresses: DataFrame,
    hosts: DataFrame,
    category: str = RECRUITER,
    *,
    ordered: bool = True,
) -> DataFrame:
    """Return addresses from any field whose host is in `category`, joined to their messages.

    If `ordered`, rows are sorted by sent month, newest first.
    """
    joined = _messages_for_hosts(
        messages, addresses, hosts.filter(col("category") == category)
    )
    report = with_sent_month(joined).select(
        "category",
        *MESSAGE_KEY,
        "name",
        "email_address",
        "subject",
        "sent",
        "year",
        "month",
        "body",
    )
    return (
        _sort_with_tiebreaker(report, desc("year"), desc("month"))
        if ordered
        else report
    )


def _messages_for_hosts(
    messages: DataFrame, addresses: DataFrame, hosts: DataFrame
) -> DataFrame:
    """Join the address rows of a small set of hosts to their messages.

    A Bloom filter drops most non-matching messages before their bodies are shuffled.
    """
    host_addresses = materialize(addresses.join(hosts, "host_name"))
    return host_addresses.join(
        bloom_prefilter(messages, host_addresses, MESSAGE_KEY), MESSAGE_KEY
    )


def _sort_with_tiebreaker(df: DataFrame, *sort_cols: Column | str) -> DataFrame:
    """Sort by `sort_cols`, breaking ties by message key and email address.

    Tied rows go to the same partition, so a high-volume host or month would otherwise cause skew.
    """
    return df.orderBy(*sort_cols, *MESSAGE_KEY, "email_address")
