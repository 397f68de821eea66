"""Host registration and rule-based labelling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from mailframe.functions.categories import SPAM, is_undecided
from mailframe.functions.mailboxes import JUNK_MAILBOX, is_in_mailbox
from mailframe.functions.text import ascii_lower
from mailframe.operators.addresses import senders
from mailframe.schemas import MESSAGE_KEY


def distinct_hosts(addresses: DataFrame) -> DataFrame:
    return addresses.select("host_name").distinct()


def unregistered_hosts(addresses: DataFrame, hosts: DataFrame) -> DataFrame:
    return distinct_hosts(addresses).join(hosts, "host_name", "left_anti")


def register_hosts(hosts: DataFrame, addresses: DataFrame) -> DataFrame:
    """Append unregistered hosts from any address field, with a null category."""
    return hosts.unionByName(
        unregistered_hosts(addresses, hosts), allowMissingColumns=True
    )


def junk_senders(
    messages: DataFrame, addresses: DataFrame, junk_mailbox: str = JUNK_MAILBOX
) -> DataFrame:
    """Return the distinct sender hosts of stored messages in the junk folder."""
    is_junk = is_in_mailbox(junk_mailbox)
    return distinct_hosts(
        senders(addresses)
        .filter(is_junk)
        .join(messages.filter(is_junk), MESSAGE_KEY, "left_semi")
    )


def label_uncategorized_hosts(
    hosts: DataFrame, targets: DataFrame, label: str = SPAM
) -> DataFrame:
    """Assign `label` to the uncategorized hosts in `targets`, which must have no duplicates."""
    flagged_hosts = hosts.join(
        targets.withColumn("is_chosen", lit(True)), "host_name", "left"
    )
    category = when(col("is_chosen") & is_undecided(), label).otherwise(col("category"))
    return flagged_hosts.select("host_name", category.alias("category"))


def register_and_label_hosts(
    messages: DataFrame,
    addresses: DataFrame,
    hosts: DataFrame,
    junk_mailbox: str = JUNK_MAILBOX,
) -> DataFrame:
    """Register new hosts, then label uncategorized junk senders as spam."""
    registered = register_hosts(hosts, addresses)
    return label_uncategorized_hosts(
        registered, junk_senders(messages, addresses, junk_mailbox)
    )


def merge_case_variants(hosts: DataFrame) -> DataFrame:
    """Deduplicate hosts by lowercase name, flagging case variants with conflicting labels.

    The lowercase variant's label takes precedence, followed by the minimum of the other labels,
    then the undecided marker.
    """
    normalized_name = ascii_lower("host_name")
    label = when(~is_undecided(), col("category"))
    preferred_label = when(col("host_name") == normalized_name, label)
    return hosts.groupBy(normalized_name.alias("host_name")).agg(
        coalesce(F.min(preferred_label), F.min(label), F.min("category")).alias(
            "category"
        ),
        count("*").alias("num_spellings"),
        (~F.min(label).eqNullSafe(F.max(label))).alias("has_conflict"),
    )
