"""Detect display name spoofing, where a sender's name contains an address at another host."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, regexp_extract, substring_index

from mailframe.functions.mailboxes import JUNK_MAILBOX, is_in_mailbox
from mailframe.functions.text import ascii_lower
from mailframe.operators.addresses import senders
from mailframe.schemas import MESSAGE_KEY

# The lookbehind anchors matches to the start of a token, and possessive quantifiers prevent
# backtracking. Together they keep matching linear on adversarial input.
_DISPLAY_ADDRESS_PATTERN = (
    r"(?<![a-z0-9_.+-])[a-z0-9_.+-]++@[a-z0-9-]++(?:\.[a-z0-9-]++)++"
)


def find_spoofed_names(
    messages: DataFrame,
    addresses: DataFrame,
    hosts: DataFrame,
    junk_mailbox: str = JUNK_MAILBOX,
) -> DataFrame:
    """Find senders of stored messages whose address and `shown_address` have unrelated hosts.

    Hosts are related if they are equal or one is a subdomain of the other, ignoring ASCII case.
    `shown_category` is the spoofed host's label, and `is_junk` flags messages in the junk folder.
    """
    shown_address = regexp_extract(ascii_lower("name"), _DISPLAY_ADDRESS_PATTERN, 0)
    shown_host = substring_index("shown_address", "@", -1)
    real_host = ascii_lower("host_name")
    is_related = _is_within_domain(shown_host, real_host) | _is_within_domain(
        real_host, shown_host
    )
    spoofed_senders = (
        senders(addresses)
        .filter(col("name").contains("@"))
        .withColumn("shown_address", shown_address)
        .filter((shown_host != "") & ~is_related)
        .select(
            *MESSAGE_KEY,
            ascii_lower("email_address").alias("email_address"),
            "shown_address",
        )
        .join(messages, MESSAGE_KEY, "left_semi")
        .distinct()
    )
    return spoofed_senders.join(hosts, shown_host == col("host_name"), "left").select(
        *spoofed_senders.columns,
        col("category").alias("shown_category"),
        is_in_mailbox(junk_mailbox).alias("is_junk"),
    )


def _is_within_domain(host: Column, domain: Column) -> Column:
    return concat(lit("."), host).endswith(concat(lit("."), domain))
