"""The directed sender-to-recipient graph of lowercase addresses, across all accounts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, greatest, least, lower

from mailframe.algorithms.components import connected_components
from mailframe.algorithms.pagerank import pagerank
from mailframe.algorithms.waves import smallest_label, propagate_labels
from mailframe.functions.addresses import is_recipient, is_sender
from mailframe.schemas import MESSAGE_KEY


def build_weighted_edges(addresses: DataFrame) -> DataFrame:
    """Build edges from sender (`src`) to recipient (`dst`), weighted by distinct message count."""
    address = lower("email_address")
    senders = (
        addresses.filter(is_sender())
        .select(*MESSAGE_KEY, address.alias("src"))
        .distinct()
    )
    recipients = (
        addresses.filter(is_recipient())
        .select(*MESSAGE_KEY, address.alias("dst"))
        .distinct()
    )
    return (
        senders.join(recipients, MESSAGE_KEY)
        .filter(col("src") != col("dst"))
        .groupBy("src", "dst")
        .agg(count("*").alias("weight"))
    )


def correspondence_edges(addresses: DataFrame) -> DataFrame:
    """Return each sender-recipient edge with its message count and whether it is bidirectional."""
    return _with_mutual_flag(build_weighted_edges(addresses)).select(
        col("src").alias("sender"),
        col("dst").alias("recipient"),
        col("weight").alias("num_messages"),
        "is_mutual",
    )


def correspondent_groups(addresses: DataFrame) -> DataFrame:
    """Find connected components over mutual edges, each identified by its smallest address."""
    mutual_edges = _with_mutual_flag(build_weighted_edges(addresses)).filter(
        "is_mutual and src < dst"
    )
    return connected_components(mutual_edges).select(
        col("node").alias("email_address"),
        col("component").alias("group_id"),
        col("size").alias("group_size"),
    )


def correspondent_rank(addresses: DataFrame) -> DataFrame:
    """Compute PageRank for each address with an edge, scaled to a mean of 1 and accurate to 1%."""
    return pagerank(build_weighted_edges(addresses)).withColumnRenamed(
        "node", "email_address"
    )


def hops_from_owners(addresses: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return each address's shortest-path distance from any account owner, or null if unreachable."""
    nodes = addresses.select(lower("email_address").alias("node")).distinct()
    owners = accounts.select(lower("username").alias("node")).distinct()
    reachable = propagate_labels(
        build_weighted_edges(addresses),
        owners.withColumn("label", col("node")),
        smallest_label,
    )
    return nodes.join(reachable, "node", "left").select(
        col("node").alias("email_address"),
        col("wave").alias("hops"),
        col("label").alias("nearest_owner"),
    )


def _with_mutual_flag(edges: DataFrame) -> DataFrame:
    pair_window = Window.partitionBy(least("src", "dst"), greatest("src", "dst"))
    return edges.withColumn("is_mutual", count("*").over(pair_window) == 2)
