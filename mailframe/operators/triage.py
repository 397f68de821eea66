"""Prioritize uncategorized hosts for manual review and suggest labels for them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    expr,
    lit,
    max_by,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
)

from mailframe.algorithms.components import symmetrize_edges
from mailframe.algorithms.waves import commonest_label, propagate_labels
from mailframe.functions.addresses import is_recipient, is_sender
from mailframe.functions.categories import is_undecided
from mailframe.functions.headers import extract_relay
from mailframe.functions.mailboxes import JUNK_MAILBOX, SENT_MAILBOX, is_in_mailbox
from mailframe.functions.times import decimal_epoch_seconds
from mailframe.operators.addresses import messages_by_sender, senders
from mailframe.schemas import MESSAGE_KEY


def review_queue(
    messages: DataFrame, addresses: DataFrame, hosts: DataFrame, limit: int = 100
) -> DataFrame:
    """Return the top uncategorized or unregistered sender hosts by message count.

    Each row includes the arrival time and subject of the host's latest message.
    """
    newest_first = struct(
        col("internal_date").isNull().alias("is_undated"),
        (-decimal_epoch_seconds(col("internal_date"))).alias("age"),
        *MESSAGE_KEY,
        "internal_date",
        "subject",
    )
    host_stats = (
        messages_by_sender(messages, addresses)
        .groupBy("host_name", "account")
        .agg(count("*").alias("num_messages"), F.min(newest_first).alias("latest"))
        .groupBy("host_name")
        .agg(
            F.sum("num_messages").alias("num_messages"),
            count("*").alias("num_accounts"),
            F.min("latest").alias("latest"),
        )
    )
    candidates = _exclude_categorized_hosts(host_stats, hosts).select(
        (-col("num_messages")).alias("order"),
        "host_name",
        "num_messages",
        "num_accounts",
        col("latest.internal_date").alias("last_arrival"),
        col("latest.subject").alias("last_subject"),
    )
    top_hosts = candidates.orderBy("order", "host_name").limit(limit)
    return (
        top_hosts.agg(sort_array(collect_list(struct("*"))).alias("queue"))
        .select(posexplode("queue").alias("position", "entry"))
        .select((col("position") + 1).alias("queue_position"), "entry.*")
        .drop("order")
    )


def spam_rule_evidence(
    messages: DataFrame,
    addresses: DataFrame,
    hosts: DataFrame,
    junk_mailbox: str = JUNK_MAILBOX,
) -> DataFrame:
    """Return hosts the spam rule would label, with junk, non-junk and outbound message counts."""
    message_hosts = (
        addresses.filter(is_sender() | (is_recipient() & is_in_mailbox(SENT_MAILBOX)))
        .select(*MESSAGE_KEY, "host_name", is_sender().alias("is_sender"))
        .distinct()
        .join(messages, MESSAGE_KEY, "left_semi")
    )
    counts = message_hosts.groupBy("host_name").agg(
        count_if(col("is_sender") & is_in_mailbox(junk_mailbox)).alias("num_junk"),
        count_if(col("is_sender") & ~is_in_mailbox(junk_mailbox)).alias("num_other"),
        count_if(~col("is_sender")).alias("num_written_to"),
    )
    return _exclude_categorized_hosts(counts.filter(col("num_junk") > 0), hosts).select(
        "host_name",
        "num_junk",
        "num_other",
        (col("num_junk") / (col("num_junk") + col("num_other"))).alias("junk_share"),
        "num_written_to",
    )


def labels_from_parent_domains(hosts: DataFrame) -> DataFrame:
    """Suggest a label for each uncategorized host from its longest labelled parent domain.

    Top-level domains are not considered.
    """
    num_parts = size(split("host_name", r"\."))
    parent_domains = (
        hosts.filter(is_undecided() & (num_parts > 2))
        .select("host_name", explode(sequence(lit(2), num_parts - 1)).alias("depth"))
        .withColumn("parent_host", expr("substring_index(host_name, '.', -depth)"))
    )
    labelled_hosts = hosts.filter(~is_undecided()).withColumnRenamed(
        "host_name", "parent_host"
    )
    return (
        parent_domains.join(labelled_hosts, "parent_host")
        .groupBy("host_name")
        .agg(
            max_by("parent_host", "depth").alias("parent_host"),
            max_by("category", "depth").alias("suggested_category"),
        )
    )


def labels_from_shared_relays(
    messages: DataFrame, addresses: DataFrame, hosts: DataFrame
) -> DataFrame:
    """Suggest labels for uncategorized hosts by label propagation over the host-relay graph.

    Each node is labelled by majority vote in the first iteration that reaches it.
    """
    message_relays = messages.select(
        *MESSAGE_KEY, extract_relay("received").alias("relay")
    ).dropna(subset="relay")
    host_relays = (
        senders(addresses)
        .join(message_relays, MESSAGE_KEY)
        .select("host_name", "relay")
        .distinct()
        .join(hosts, "host_name", "left_semi")
    )
    edges = host_relays.select(
        _typed_node_id("host_name").alias("src"), _typed_node_id("relay").alias("dst")
    )
    nodes = hosts.withColumn("node", _typed_node_id("host_name"))
    seeds = nodes.filter(~is_undecided()).withColumnRenamed("category", "label")
    propagated_labels = propagate_labels(
        symmetrize_edges(edges), seeds, commonest_label
    )
    return (
        nodes.filter(is_undecided())
        .join(propagated_labels, "node", "left")
        .select(
            "host_name",
            col("label").alias("suggested_category"),
            col("wave").alias("round_number"),
        )
    )


def _typed_node_id(column: str) -> Column:
    """Prefix the value with its column name so host and relay node IDs cannot collide."""
    return concat(lit(f"{column}:"), column)


def _exclude_categorized_hosts(df: DataFrame, hosts: DataFrame) -> DataFrame:
    return df.join(hosts.filter(~is_undecided()), "host_name", "left_anti")
