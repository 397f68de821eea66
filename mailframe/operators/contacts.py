"""Contact statistics per account. Addresses are lowercased for comparison."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    desc,
    lit,
    lower,
    nullif,
    row_number,
    when,
)

from mailframe.algorithms.timelines import as_of_join
from mailframe.functions.addresses import is_recipient, is_sender
from mailframe.functions.categories import RECRUITER
from mailframe.functions.columns import most_frequent
from mailframe.functions.mailboxes import SENT_MAILBOX, is_in_mailbox
from mailframe.functions.text import lowercase_column
from mailframe.functions.times import seconds_between
from mailframe.operators.addresses import messages_by_sender, to_recipients
from mailframe.operators.volumes import filter_by_category
from mailframe.schemas import MESSAGE_KEY

_CONTACT_KEY = ["account", "email_address"]


def address_book(messages: DataFrame, addresses: DataFrame) -> DataFrame:
    """Return the most frequent name, from/to counts and first/last seen per account and address."""
    occurrences = (
        addresses.groupBy(
            *MESSAGE_KEY,
            lowercase_column("email_address"),
            nullif("name", lit("")).alias("name"),
        )
        .agg(
            count("*").alias("count"),
            bool_or(is_sender()).alias("wrote"),
            bool_or(is_recipient()).alias("received"),
        )
        .join(messages.select(*MESSAGE_KEY, "internal_date"), MESSAGE_KEY)
    )
    # Count an address once per message, even if it appears under several display names.
    message_window = Window.partitionBy(*MESSAGE_KEY, "email_address")
    is_first_name = row_number().over(message_window.orderBy("name")) == 1
    name_stats = (
        occurrences.withColumns(
            {
                role: is_first_name & F.max(role).over(message_window)
                for role in ("wrote", "received")
            }
        )
        .groupBy(*_CONTACT_KEY, "name")
        .agg(
            F.sum("count").alias("count"),
            count_if("wrote").alias("num_from"),
            count_if("received").alias("num_to"),
            F.min("internal_date").alias("first_seen"),
            F.max("internal_date").alias("last_seen"),
        )
    )
    return name_stats.groupBy(*_CONTACT_KEY).agg(
        most_frequent("name"),
        F.sum("num_from").alias("num_from"),
        F.sum("num_to").alias("num_to"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


def top_senders(
    messages: DataFrame, addresses: DataFrame, accounts: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each account's `top_n` senders by message count, excluding its own address."""
    owner_addresses = accounts.select(
        "account", lower("username").alias("email_address")
    )
    counts = (
        messages_by_sender(messages, addresses, lowercase_column("email_address"))
        .groupBy(*_CONTACT_KEY)
        .agg(count("*").alias("num_messages"))
        .join(owner_addresses, _CONTACT_KEY, "left_anti")
    )
    # Spark also applies the rank limit before the shuffle, so no task receives a whole account.
    rank_window = Window.partitionBy("account").orderBy(
        desc("num_messages"), "email_address"
    )
    return counts.select(
        "account",
        row_number().over(rank_window).alias("sender_rank"),
        "email_address",
        "num_messages",
    ).filter(col("sender_rank") <= top_n)


def reply_delays(
    messages: DataFrame,
    addresses: DataFrame,
    hosts: DataFrame,
    category: str = RECRUITER,
    max_delay: timedelta = timedelta(days=30),
) -> DataFrame:
    """Find the owner's next message to the sender, per incoming message and sender in `category`."""
    dated = messages.select(*MESSAGE_KEY, "internal_date").dropna(
        subset="internal_date"
    )
    is_outgoing = is_in_mailbox(SENT_MAILBOX)
    incoming = messages_by_sender(
        dated.filter(~is_outgoing),
        filter_by_category(addresses, hosts, category),
        lowercase_column("email_address"),
    )
    outgoing = (
        to_recipients(addresses)
        .join(dated.filter(is_outgoing), MESSAGE_KEY)
        .select("account", lowercase_column("email_address"), "internal_date")
    )
    joined = as_of_join(
        incoming, outgoing, _CONTACT_KEY, "internal_date", forward=True, strict=True
    )

    delay = seconds_between(col("internal_date"), col("nearest.internal_date"))
    is_reply = delay <= int(max_delay.total_seconds())
    return joined.select(
        *MESSAGE_KEY,
        "email_address",
        when(is_reply, col("nearest.internal_date")).alias("replied_at"),
        when(is_reply, delay.cast("long")).alias("delay_seconds"),
    )
