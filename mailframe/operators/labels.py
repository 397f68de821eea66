"""Manual host labels. The latest edit takes precedence, with ties broken by highest `edit_id`."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, equal_null, max_by, struct, when

from mailframe.algorithms.timelines import as_of_join, with_nearest_event
from mailframe.operators.addresses import messages_by_sender
from mailframe.schemas import MESSAGE_KEY


def latest_labels(edits: DataFrame) -> DataFrame:
    """Return the latest label for each edited host, or null if the label was cleared."""
    sort_key = struct("edited_at", "edit_id")
    return edits.groupBy("host_name").agg(
        max_by("category", sort_key).alias("category")
    )


def upsert_labels(hosts: DataFrame, labels: DataFrame) -> DataFrame:
    """Upsert `labels` into the host table and report the `outcome` for each host."""
    existing = hosts.select("host_name", struct("category").alias("stored"))
    updates = labels.select("host_name", struct("category").alias("edited"))
    category = coalesce("edited", "stored")["category"]
    outcome = (
        when(col("stored").isNull(), "inserted")
        .when(category.eqNullSafe(col("stored.category")), "unchanged")
        .otherwise("updated")
    )
    return existing.join(updates, "host_name", "full").select(
        "host_name", category.alias("category"), outcome.alias("outcome")
    )


def label_periods(edits: DataFrame) -> DataFrame:
    """Build each host's SCD Type 2 label history.

    The [valid_from, valid_to) intervals are contiguous, and the last one is open-ended.
    """
    timeline = (
        edits.groupBy("host_name", "edited_at")
        .agg(max_by("category", "edit_id").alias("category"))
        .select(
            "host_name", "edited_at", struct("edited_at", "category").alias("event")
        )
    )
    with_previous = with_nearest_event(
        timeline, ["host_name"], "edited_at", strict=True
    )
    is_unchanged = col("nearest").isNotNull() & equal_null(
        "nearest.category", "event.category"
    )
    changes = with_previous.filter(~is_unchanged).drop("nearest")
    with_next = with_nearest_event(
        changes, ["host_name"], "edited_at", forward=True, strict=True
    )
    return with_next.select(
        "host_name",
        "event.category",
        col("edited_at").alias("valid_from"),
        col("nearest.edited_at").alias("valid_to"),
    )


def labels_at_arrival(
    messages: DataFrame, addresses: DataFrame, edits: DataFrame
) -> DataFrame:
    """Return the label edit in effect at arrival time for each message and sender host."""
    arrivals = messages_by_sender(
        messages.select(*MESSAGE_KEY, "internal_date"), addresses
    )
    events = edits.select(
        "host_name", col("edited_at").alias("internal_date"), "edit_id", "category"
    )
    return as_of_join(arrivals, events, ["host_name"], "internal_date").select(
        *MESSAGE_KEY, "host_name", "nearest.edit_id", "nearest.category"
    )
