"""Hashed bag-of-words features for messages and hosts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    concat,
    concat_ws,
    explode_outer,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    transform,
)

from mailframe.functions.headers import extract_relay
from mailframe.functions.text import subject_and_body, tokenize_words
from mailframe.operators.addresses import messages_by_sender
from mailframe.schemas import MESSAGE_KEY

# Feature hashing avoids building a vocabulary and bounds model size.
NUM_TERMS = 2**18

# Sentinel term added to every message. It prevents empty term arrays, and its count is the message count.
ANY_MESSAGE = 0


def text_features() -> Column:
    return tokenize_words(subject_and_body())


def origin_features() -> Column:
    """Return the sender hosts and the relay, prefixed to distinguish them from word tokens."""
    hosts = regexp_extract_all(
        lower(concat_ws("", "from_header")), lit(r"@[\w.-]++"), 0
    )
    return array_append(
        hosts, concat_ws(" ", lit("relayed by"), extract_relay("received"))
    )


def terms(*features: Column, places: int = NUM_TERMS) -> Column:
    """Hash the feature arrays to distinct term ids below `places`, always including ANY_MESSAGE."""
    num_buckets = lit(places - 1)
    hashed = transform(
        concat(*features), lambda token: pmod(F.hash(token), num_buckets) + 1
    )
    return array_distinct(array_append(hashed, ANY_MESSAGE))


def count_host_terms(
    messages: DataFrame, addresses: DataFrame, message_terms: Column
) -> DataFrame:
    """Return the `count` of messages containing each `term`, per sender `host_name`.

    Terms are extracted before the join to avoid shuffling message bodies. `explode_outer` is used
    because `explode` would make Spark compute the terms a second time to filter out empty arrays.
    """
    return (
        messages_by_sender(
            messages.select(*MESSAGE_KEY, message_terms.alias("terms")), addresses
        )
        .select("host_name", explode_outer("terms").alias("term"))
        .groupBy("host_name", "term")
        .count()
    )
