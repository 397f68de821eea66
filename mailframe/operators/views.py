"""Derived views that make ad hoc SQL on a store easier."""

from pyspark.sql import DataFrame

from mailframe.operators.addresses import (
    FIELD_KEY,
    address_fields,
    pending_keys,
    to_recipients,
    with_host,
)
from mailframe.operators.reports import with_sent_time


def derived_views(messages: DataFrame, addresses: DataFrame) -> dict[str, DataFrame]:
    """Return the derived views keyed by name. They are evaluated lazily, not materialized."""
    pending = pending_keys(messages, addresses)
    return {
        "dated_messages": with_sent_time(messages),
        "addresses_with_host": with_host(addresses),
        "to_addresses_with_host": to_recipients(with_host(addresses)),
        "pending_address_fields": address_fields(messages).join(
            pending, FIELD_KEY, "left_semi"
        ),
    }
