"""Incrementally ingest messages and addresses from the download log."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from mailframe.functions.addresses import Matcher, spaced_addresses
from mailframe.jobs.extraction import extract_pending
from mailframe.jobs.intake import store_first_attempts
from mailframe.operators.downloads import parse_attempts
from mailframe.operators.listings import DEFAULT_SINCE, arrived_since
from mailframe.sources.scratch import materialize
from mailframe.sources.store import MailStore
from mailframe.streaming.runner import StreamJob
from mailframe.streaming.stored_keys import StoredKeys


def sync_job(
    attempts: DataFrame,
    store: MailStore,
    since: date = DEFAULT_SINCE,
    matcher: Matcher = spaced_addresses,
) -> StreamJob:
    """Produce the same tables as a batch sync, committing messages and addresses atomically.

    Only the first micro-batch reads previously stored messages and their addresses.
    """
    job_name = "seeded_sync"
    recent_attempts = arrived_since(attempts, since)
    stored_keys = StoredKeys(job_name, store)

    def initialize() -> None:
        stored_keys.begin()
        extract_pending(store, matcher)

    def write_batch(batch_df: DataFrame) -> None:
        # AQE is disabled in a stateful stream's session, so switch to the store's session.
        df = materialize(batch_df, session=store.spark)
        with stored_keys.new_keys(df) as new_keys:
            store_first_attempts(store, new_keys, df)
        extract_pending(store, matcher)

    flagged_keys = stored_keys.flag(recent_attempts, will_store=col("raw").isNotNull())
    combined_df = parse_attempts(recent_attempts).unionByName(
        flagged_keys, allowMissingColumns=True
    )
    return StreamJob(
        job_name, store, combined_df, write_batch, before_first_batch=initialize
    )
