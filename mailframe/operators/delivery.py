"""Mail delivery metrics: relay usage and delivery latency."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    equal_null,
    lower,
    when,
)

from mailframe.algorithms.percentiles import exact_percentiles
from mailframe.functions.columns import zero_if_null
from mailframe.functions.headers import extract_relay
from mailframe.functions.mailboxes import JUNK_MAILBOX, is_in_mailbox
from mailframe.functions.text import lowercase_column
from mailframe.functions.times import epoch_seconds, parse_date_header
from mailframe.operators.addresses import messages_by_sender, senders
from mailframe.schemas import MESSAGE_KEY
from mailframe.sources.scratch import materialize


def relay_profile(
    messages: DataFrame, addresses: DataFrame, junk_mailbox: str = JUNK_MAILBOX
) -> DataFrame:
    """Count messages, junk and distinct sender hosts per relay. Missing relays group under null."""
    message_relays = messages.select(
        *MESSAGE_KEY, extract_relay("received").alias("relay")
    )
    volumes = message_relays.groupBy("relay").agg(
        count("*").alias("num_messages"),
        count_if(is_in_mailbox(junk_mailbox)).alias("num_junk"),
    )
    sender_hosts = (
        senders(addresses)
        .join(message_relays, MESSAGE_KEY)
        .groupBy(col("relay").alias("used_relay"))
        .agg(count_distinct(lower("host_name")).alias("num_sender_hosts"))
    )
    return volumes.join(sender_hosts, equal_null("relay", "used_relay"), "left").select(
        *volumes.columns, zero_if_null("num_sender_hosts")
    )


def delivery_delays(messages: DataFrame, addresses: DataFrame) -> DataFrame:
    """Compute the exact median and p95 of seconds from Date header to arrival, per sender host.

    Negative delays are kept and counted, since they reveal clock skew.
    """
    delay = epoch_seconds(col("internal_date")) - epoch_seconds(
        parse_date_header("sent")
    )
    message_delays = messages.select(*MESSAGE_KEY, delay.alias("delay"))
    host_delays = messages_by_sender(
        message_delays, addresses, lowercase_column("host_name")
    )
    # Filter after materializing, so Spark does not parse each date twice.
    histogram = materialize(host_delays.groupBy("host_name", "delay").count()).dropna(
        subset="delay"
    )

    totals = histogram.groupBy("host_name").agg(
        F.sum("count").alias("num_messages"),
        F.sum(when(col("delay") < 0, col("count")).otherwise(0)).alias("num_negative"),
    )
    percentiles = exact_percentiles(
        histogram, ["host_name"], "delay", {"median_seconds": 50, "p95_seconds": 95}
    )
    return totals.join(percentiles, "host_name")
