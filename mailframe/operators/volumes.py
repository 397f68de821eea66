"""Message volume aggregations by host, category and time period."""

from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    equal_null,
    explode,
    grouping_id,
    lag,
    lead,
    lit,
    sequence,
    when,
)

from mailframe.functions.categories import RECRUITER
from mailframe.functions.columns import zero_if_null
from mailframe.functions.times import month_index, month_start
from mailframe.operators.addresses import messages_by_sender, senders
from mailframe.operators.reports import with_sent_month
from mailframe.schemas import MESSAGE_KEY

# Rollup grains keyed by `grouping_id`, which has a bit set for each rolled-up column.
_GRAINS = {0b000: "month", 0b001: "year", 0b011: "category", 0b111: "total"}


def filter_by_category(df: DataFrame, hosts: DataFrame, category: str) -> DataFrame:
    """Filter to rows whose host is registered with exactly the given category.

    Group by host before this step rather than right after it. Otherwise the aggregation reuses the
    join's partitioning, and Spark can no longer split skewed partitions.
    """
    return df.join(hosts.filter(col("category") == category), "host_name", "left_semi")


def monthly_counts(
    messages: DataFrame,
    addresses: DataFrame,
    hosts: DataFrame,
    category: str = RECRUITER,
    by: Literal["host_name", "email_address"] = "host_name",
) -> DataFrame:
    """Count messages in `category` per sender and Date header month, newest month first."""
    message_senders = (
        senders(addresses)
        .select(*dict.fromkeys([*MESSAGE_KEY, "host_name", by]))
        .distinct()
    )
    joined = filter_by_category(message_senders, hosts, category).join(
        messages, MESSAGE_KEY
    )
    return count_by_sent_month(joined, by).orderBy(desc("year"), desc("month"), by)


def count_by_sent_month(df: DataFrame, by: str = "host_name") -> DataFrame:
    """Count rows per sender and `sent` month, grouping undated rows under a null year and month."""
    return (
        with_sent_month(df)
        .groupBy(by, "year", "month")
        .agg(count("*").alias("num_emails"))
    )


def monthly_trend(
    messages: DataFrame,
    addresses: DataFrame,
    hosts: DataFrame,
    category: str = RECRUITER,
) -> DataFrame:
    """Compute gap-filled monthly counts per host, with monthly change and a rolling 3-month total.

    Uses arrival time because senders' clocks can be years off. Each window partition has one row
    per month, regardless of the host's message volume.
    """
    dated_messages = messages.filter(col("internal_date").isNotNull())
    active_months = (
        filter_by_category(
            messages_by_sender(dated_messages, addresses), hosts, category
        )
        .groupBy("host_name", month_start("internal_date").alias("month_start"))
        .count()
    )
    host_window = Window.partitionBy("host_name").orderBy("month_start")
    gap_months = lead(month_index("month_start")).over(host_window) - (
        month_index("month_start") + 1
    )
    series = (
        active_months.withColumn("silence", coalesce(gap_months, lit(0)))
        .withColumn("offset", explode(sequence(lit(0), "silence")))
        .select(
            "host_name",
            add_months("month_start", col("offset")).alias("month_start"),
            when(col("offset") == 0, col("count")).otherwise(0).alias("num_emails"),
        )
    )
    return series.withColumns(
        {
            "monthly_change": col("num_emails") - lag("num_emails").over(host_window),
            "three_month_total": F.sum("num_emails").over(
                host_window.rowsBetween(-2, 0)
            ),
        }
    )


def category_rollup(
    messages: DataFrame, addresses: DataFrame, hosts: DataFrame
) -> DataFrame:
    """Count distinct messages and sender hosts by category, year and month, with subtotals."""
    joined = with_sent_month(messages_by_sender(messages, addresses)).join(
        hosts, "host_name"
    )
    grain = coalesce(
        *(when(grouping_id() == mask, name) for mask, name in _GRAINS.items())
    )
    return (
        joined.rollup("category", "year", "month")
        .agg(
            grain.alias("grain"),
            count_distinct(*MESSAGE_KEY).alias("num_messages"),
            count_distinct("host_name").alias("num_hosts"),
        )
        .select("grain", "category", "year", "month", "num_messages", "num_hosts")
    )


def category_coverage(
    messages: DataFrame, addresses: DataFrame, hosts: DataFrame
) -> DataFrame:
    """Count hosts, sending hosts and distinct messages per category, including null."""
    joined = (
        senders(addresses)
        .join(messages, MESSAGE_KEY, "left_semi")
        .join(hosts, "host_name")
    )
    sender_stats = joined.groupBy(col("category").alias("sender_category")).agg(
        count_distinct("host_name").alias("num_sending_hosts"),
        count_distinct(*MESSAGE_KEY).alias("num_messages"),
    )
    host_counts = hosts.groupBy("category").agg(count("*").alias("num_hosts"))
    return host_counts.join(
        sender_stats, equal_null("category", "sender_category"), "left"
    ).select(
        "category",
        "num_hosts",
        zero_if_null("num_sending_hosts"),
        zero_if_null("num_messages"),
    )


def emails_per_host(addresses: DataFrame) -> DataFrame:
    """Count From address rows per host, whether or not their message is stored."""
    return senders(addresses).groupBy("host_name").agg(count("*").alias("num_emails"))


def category_totals(hosts: DataFrame, email_counts: DataFrame) -> DataFrame:
    """Count hosts and sum their `emails_per_host` counts for each category."""
    return (
        hosts.join(email_counts, "host_name", "left")
        .groupBy("category")
        .agg(
            count("*").alias("num_hosts"),
            F.sum(zero_if_null("num_emails")).alias("num_emails"),
        )
    )
