"""Build and query the address table, which has one row per address found in a header."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    lower,
    nullif,
    size,
    struct,
    transform,
    when,
)

from mailframe.algorithms.joins import bloom_prefilter
from mailframe.functions.addresses import (
    Matcher,
    all_addresses,
    extract_host,
    is_sender,
    spaced_addresses,
)
from mailframe.functions.text import ascii_lower
from mailframe.schemas import MESSAGE_KEY
from mailframe.sources.scratch import materialize

# Maps each `source_field` to the message column it is read from.
ADDRESS_HEADERS = {"to": "to_header", "from": "from_header", "cc": "cc_header"}
FIELD_KEY = [*MESSAGE_KEY, "source_field"]


def address_fields(messages: DataFrame) -> DataFrame:
    """Unpivot the non-empty To, From and CC headers into `source_field` and `field`."""
    headers = [col(column).alias(field) for field, column in ADDRESS_HEADERS.items()]
    return messages.unpivot(MESSAGE_KEY, headers, "source_field", "field").filter(
        col("field") != ""
    )


def pending_keys(messages: DataFrame, addresses: DataFrame) -> DataFrame:
    """Return the keys of fields with no address row. A field with no address always stays pending."""
    return (
        pending_or_orphaned_keys(messages, addresses)
        .filter("is_pending")
        .select(*FIELD_KEY)
    )


def pending_or_orphaned_keys(messages: DataFrame, addresses: DataFrame) -> DataFrame:
    """Return the keys of fields with no address row (`is_pending`), or with rows but no message.

    Only message keys and a few flags are shuffled, never the header text.
    """
    non_empty_flags = [
        (col(column) != "").alias(field) for field, column in ADDRESS_HEADERS.items()
    ]
    pending_overrides = [
        when(col("source_field") == field, False) for field in ADDRESS_HEADERS
    ]
    return (
        messages.select(*MESSAGE_KEY, lit(False).alias("is_orphan"), *non_empty_flags)
        .union(addresses.select(*MESSAGE_KEY, lit(True), *pending_overrides))
        .groupBy(*MESSAGE_KEY)
        .agg(*(bool_and(flag).alias(flag) for flag in ("is_orphan", *ADDRESS_HEADERS)))
        .unpivot(
            [*MESSAGE_KEY, "is_orphan"],
            list(ADDRESS_HEADERS),
            "source_field",
            "is_pending",
        )
        .filter("is_pending != is_orphan")
        .select(*FIELD_KEY, "is_pending")
    )


def fields_with_keys(messages: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join the fields to materialized `keys`. A Bloom filter drops most others during the scan."""
    return bloom_prefilter(address_fields(messages), keys, FIELD_KEY).join(
        keys, FIELD_KEY, "left_semi"
    )


def pending_fields(messages: DataFrame, addresses: DataFrame) -> DataFrame:
    """Return the fields identified by `pending_keys`, with their header text."""
    return fields_with_keys(messages, materialize(pending_keys(messages, addresses)))


def extract_addresses(fields: DataFrame, matcher: Matcher) -> DataFrame:
    """Explode `field` into one row per match, with `email_address`, `name` and `host_name`."""
    passthrough_cols = fields.drop("field").columns
    return fields.select(*passthrough_cols, inline(matcher("field"))).withColumns(
        {"name": nullif("name", lit("")), "host_name": extract_host("email_address")}
    )


def rebuild_addresses(messages: DataFrame) -> DataFrame:
    """Rebuild the address table from all address headers with the broader `all_addresses` matcher."""
    return extract_addresses(address_fields(messages), all_addresses)


def extraction_stats(
    fields: DataFrame, matcher: Matcher = spaced_addresses
) -> DataFrame:
    """Count headers and matches per source field. All three fields appear, even for empty input."""
    match_counts = fields.select(
        "source_field", size(matcher("field")).alias("matches")
    )
    field_stats = []
    for field in ADDRESS_HEADERS:
        matches = when(col("source_field") == field, col("matches"))
        field_stats.append(
            struct(
                lit(field).alias("source_field"),
                count(matches).alias("num_fields"),
                coalesce(F.sum(matches), lit(0)).alias("num_addresses"),
            )
        )
    return match_counts.agg(array(*field_stats).alias("rows")).select(inline("rows"))


def with_host(addresses: DataFrame) -> DataFrame:
    return addresses.withColumn("host_name", extract_host("email_address"))


def to_recipients(addresses: DataFrame) -> DataFrame:
    return addresses.filter(col("source_field") == "to")


def normalize_addresses(addresses: DataFrame) -> DataFrame:
    """Lowercase each address and recompute its host."""
    return with_host(
        addresses.withColumn("email_address", ascii_lower("email_address"))
    )


def address_differences(stored: DataFrame, extracted: DataFrame) -> DataFrame:
    """Return the addresses whose count within a field differs between the two tables."""
    combined = stored.withColumn("is_stored", lit(True)).unionByName(
        extracted.withColumn("is_stored", lit(False))
    )
    return (
        combined.groupBy(*FIELD_KEY, "email_address")
        .agg(
            count_if("is_stored").alias("stored_count"),
            count_if(~col("is_stored")).alias("found_count"),
        )
        .filter(col("stored_count") != col("found_count"))
    )


def senders(addresses: DataFrame) -> DataFrame:
    return addresses.filter(is_sender())


def messages_by_sender(
    messages: DataFrame, addresses: DataFrame, sender_col: Column | str = "host_name"
) -> DataFrame:
    """Join each message to the distinct `sender_col` values of its From addresses.

    Address rows are deduplicated before the join, so each message counts once per sender.
    """
    return (
        senders(addresses)
        .select(*MESSAGE_KEY, sender_col)
        .distinct()
        .join(messages, MESSAGE_KEY)
    )


def by_sender_host(messages: DataFrame) -> DataFrame:
    """Explode each message into one row per distinct lowercase `host_name` in its `from_header`."""
    hosts = transform(
        all_addresses("from_header"),
        lambda match: lower(extract_host(match["email_address"])),
    )
    return messages.withColumn("host_name", explode(array_distinct(hosts)))


def with_address_count(messages: DataFrame, addresses: DataFrame) -> DataFrame:
    """Add `num_addresses`, the number of address rows that match the message key exactly."""
    counts = addresses.groupBy(*MESSAGE_KEY).agg(count("*").alias("num_addresses"))
    return messages.join(counts, MESSAGE_KEY, "left").fillna({"num_addresses": 0})
