"""Approximate aggregations that use fixed-size, mergeable sketches to avoid a full shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
    lower,
    octet_length,
    percentile_approx,
    sequence,
    when,
    xxhash64,
)

from mailframe.functions.text import lowercase_column
from mailframe.functions.times import month_start
from mailframe.operators.addresses import senders
from mailframe.operators.downloads import first_downloads
from mailframe.schemas import MESSAGE_KEY

# HyperLogLog with 2**13 registers: about 1% standard error, and near exact for small sets.
_SKETCH_BITS = 13
_QUANTILE_ACCURACY = 2_000


def host_reach(addresses: DataFrame) -> DataFrame:
    """Count From rows and approximate distinct addresses and accounts per sender host."""
    return (
        senders(addresses)
        .groupBy(lowercase_column("host_name"))
        .agg(
            count("*").alias("num_emails"),
            _estimate_cardinality(_sketch(lower("email_address"))).alias(
                "approx_senders"
            ),
            _estimate_cardinality(_sketch(col("account"))).alias("approx_accounts"),
        )
    )


def rolling_senders(messages: DataFrame, addresses: DataFrame) -> DataFrame:
    """Estimate distinct senders per month and over a trailing 12-month window.

    Builds one sketch per month, then merges the sketches to compute the rolling estimates.
    """
    monthly_sketches = (
        senders(addresses)
        .join(messages.filter(col("internal_date").isNotNull()), MESSAGE_KEY)
        .groupBy(month_start("internal_date").alias("month"))
        .agg(_sketch(lower("email_address")).alias("sketch"))
    )
    monthly_estimate = when(col("age") == 0, _estimate_cardinality("sketch"))
    return (
        monthly_sketches.withColumn("age", explode(sequence(lit(0), lit(11))))
        .groupBy(add_months("month", col("age")).alias("month_start"))
        .agg(
            F.max(monthly_estimate).alias("approx_senders"),
            _estimate_cardinality(hll_union_agg("sketch")).alias("approx_senders_12m"),
        )
        .dropna(subset="approx_senders")
    )


def heavy_hitter_addresses(addresses: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return the addresses that appear in at least `min_share` of all rows, with their counts.

    A frequent-items sketch yields at most 1 / min_share candidates with no false negatives. A
    second pass counts only those, removing false positives without shuffling the long tail.
    """
    mentions = addresses.select(lowercase_column("email_address"))
    candidates = mentions.freqItems(["email_address"], min_share).first()[0]
    return (
        mentions.filter(col("email_address").isin(candidates))
        .groupBy("email_address")
        .agg(count("*").alias("approx_count"))
        .filter(col("approx_count") / max(mentions.count(), 1) >= min_share)
    )


def message_size_quantiles(attempts: DataFrame) -> DataFrame:
    """Compute the message count, total bytes and approximate size percentiles per folder name."""
    percentiles = (50, 90, 99)
    quantiles = percentile_approx(
        "size", [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    return (
        first_downloads(attempts, octet_length("raw").cast("long").alias("size"))
        .groupBy("mailbox")
        .agg(
            count("*").alias("num_messages"),
            F.sum("size").alias("total_bytes"),
            *(
                quantiles[index].alias(f"p{p}_bytes")
                for index, p in enumerate(percentiles)
            ),
        )
    )


def _sketch(value: Column) -> Column:
    """Build an HLL sketch, hashing values first because the sketch ignores empty strings."""
    return hll_sketch_agg(xxhash64(value), _SKETCH_BITS)


def _estimate_cardinality(sketch: Column | str) -> Column:
    """Estimate the distinct count. The self-union makes the estimate independent of row order."""
    return hll_sketch_estimate(hll_union(sketch, sketch))
