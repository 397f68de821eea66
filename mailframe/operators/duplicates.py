"""Duplicate detection for stored messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    length,
    sha2,
    struct,
    to_json,
    unhex,
)

from mailframe.algorithms.joins import join_lookup
from mailframe.operators.listings import with_clean_mailbox
from mailframe.schemas import MESSAGE_KEY
from mailframe.sources.scratch import materialize

_COMPARED_HEADERS = ["from_header", "to_header", "cc_header", "subject", "sent"]


def find_duplicate_messages(messages: DataFrame) -> DataFrame:
    """Find messages with identical headers and body within an account, and flag the earliest copy.

    Content is compared by SHA-256, so the text is read once and never shuffled.
    """
    # JSON delimits the headers from each other and from the body, and distinguishes null from ''.
    content = concat(to_json(struct("account", *_COMPARED_HEADERS)), "body")
    digests = materialize(
        messages.select(
            *MESSAGE_KEY, "internal_date", unhex(sha2(content, 256)).alias("digest")
        )
    )
    sort_key = struct(
        col("internal_date").isNull().alias("is_undated"), "internal_date", *MESSAGE_KEY
    )
    duplicate_groups = (
        digests.groupBy("digest")
        .agg(count("*").alias("num_copies"), F.min(sort_key).alias("first"))
        .filter(col("num_copies") > 1)
    )
    return join_lookup(digests, duplicate_groups, ["digest"]).select(
        *MESSAGE_KEY, "num_copies", (sort_key == col("first")).alias("is_first")
    )


def canonical_mailbox_variants(messages: DataFrame) -> DataFrame:
    """Select the mailbox name variant to keep for each normalized key, and count the others.

    The shortest variant is kept, with ties broken lexicographically.
    """
    variants = messages.select(
        *MESSAGE_KEY,
        struct(length("mailbox").alias("length"), "mailbox").alias("spelling")
    )
    return (
        with_clean_mailbox(variants)
        .groupBy(*MESSAGE_KEY)
        .agg(
            F.min("spelling")["mailbox"].alias("old_mailbox"),
            (count("*") - 1).alias("num_dropped"),
        )
    )


def redundant_mailbox_variants(
    messages: DataFrame, canonical_variants: DataFrame
) -> DataFrame:
    """Return the stored keys that `canonical_mailbox_variants` did not select."""
    duplicate_keys = canonical_variants.filter(col("num_dropped") > 0)
    return (
        with_clean_mailbox(
            messages.select(*MESSAGE_KEY, col("mailbox").alias("spelling"))
        )
        .join(duplicate_keys, MESSAGE_KEY)
        .filter(col("spelling") != col("old_mailbox"))
        .withColumn("mailbox", col("spelling"))
        .select(*MESSAGE_KEY)
    )
