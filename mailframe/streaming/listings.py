"""Streaming aggregations over server listings, which may be duplicated or out of order."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from mailframe.operators.listings import (
    DEFAULT_SINCE,
    arrived_since,
    with_clean_mailbox,
)
from mailframe.schemas import (
    DAY,
    FOLDER_KEY,
    MESSAGE_KEY,
    MESSAGE_KEY_TYPES,
    LONG,
    TEXT,
    TIME,
    Table,
)
from mailframe.sources.scratch import materialize
from mailframe.sources.store import MailStore
from mailframe.streaming.runner import StreamJob
from mailframe.streaming.stored_keys import StoredKeys
from mailframe.streaming.upserts import UpsertTable

DAILY_VOLUME = UpsertTable(
    Table.of(
        "daily_volume",
        account=TEXT,
        mailbox=TEXT,
        arrival_day=DAY,
        num_messages=LONG,
        revision=LONG,
    ),
    key=[*FOLDER_KEY, "arrival_day"],
)
FETCH_BACKLOG = UpsertTable(
    Table.of(
        "fetch_backlog",
        **MESSAGE_KEY_TYPES,
        internal_date=TIME,
        first_fetched_at=TIME,
        fetch_state=TEXT,
        revision=LONG,
    ),
    key=MESSAGE_KEY,
)


def daily_volume_job(manifest: DataFrame, store: MailStore) -> StreamJob:
    """Maintain distinct message counts per mailbox and arrival day in DAILY_VOLUME."""
    counts = (
        with_clean_mailbox(manifest)
        .select(*MESSAGE_KEY, col("internal_date").cast("date").alias("arrival_day"))
        .dropDuplicates()
        .groupBy(*DAILY_VOLUME.key)
        .agg(count("*").alias("num_messages"))
    )
    return StreamJob(
        "daily_volume",
        store,
        counts,
        lambda updates: DAILY_VOLUME.upsert(store, updates),
        output_mode="update",
        before_first_batch=lambda: store.clear(DAILY_VOLUME.table),
    )


def fetch_backlog_job(
    manifest: DataFrame,
    attempts: DataFrame,
    store: MailStore,
    since: date = DEFAULT_SINCE,
    deadline: timedelta = timedelta(hours=24),
) -> StreamJob:
    """Track each listed, unstored message in FETCH_BACKLOG as on time, late or missing.

    The two streams are unioned and aggregated to two timestamps per key. Unlike a stream-stream
    outer join, this needs no watermark and keeps no duplicate rows or raw mail in state.
    """
    listings = arrived_since(manifest, since).select(*MESSAGE_KEY, "internal_date")
    downloads = attempts.filter(col("raw").isNotNull()).select(
        *MESSAGE_KEY, "fetched_at"
    )
    events = with_clean_mailbox(
        listings.unionByName(downloads, allowMissingColumns=True)
    )
    earliest_times = events.groupBy(*MESSAGE_KEY).agg(
        F.min("internal_date").alias("internal_date"),
        F.min("fetched_at").alias("first_fetched_at"),
    )
    fetch_state = (
        when(col("first_fetched_at").isNull(), "missing")
        .when(col("first_fetched_at") <= col("internal_date") + deadline, "on_time")
        .otherwise("late")
    )
    job_name = "seeded_backlog"
    stored_keys = StoredKeys(job_name, store)

    def initialize() -> None:
        stored_keys.begin()
        store.clear(FETCH_BACKLOG.table)

    def update_backlog(batch_df: DataFrame) -> None:
        # AQE is disabled in a stateful stream's session, so switch to the store's session.
        df = materialize(batch_df, session=store.spark)
        with stored_keys.new_keys(df) as new_keys:
            updates = df.dropna(subset="internal_date").join(
                new_keys, MESSAGE_KEY, "left_semi"
            )
            FETCH_BACKLOG.upsert(store, updates.withColumn("fetch_state", fetch_state))

    flagged_keys = stored_keys.flag(events, will_store=lit(False), output_mode="update")
    combined_df = earliest_times.unionByName(flagged_keys, allowMissingColumns=True)
    return StreamJob(job_name, store, combined_df, update_backlog, "update", initialize)
