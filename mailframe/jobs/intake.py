"""Ingestion steps, shared by all sync jobs, that turn download attempts into stored messages.

Keys are shuffled, but message content is not. Messages are parsed and materialized in the task that
reads them, and the selected attempts are then read from those files by row position.
"""

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct

from mailframe.algorithms.joins import bloom_prefilter
from mailframe.algorithms.positions import POSITION_COLUMNS, rows_at, with_row_position
from mailframe.jobs.rejects import update_rejects
from mailframe.operators.downloads import NO_CONTENT_ERROR, keep_first_attempts
from mailframe.operators.listings import with_clean_mailbox
from mailframe.schemas import MESSAGE_KEY, MESSAGES
from mailframe.sources.key_index import KeyIndex
from mailframe.sources.scratch import materialize
from mailframe.sources.store import MailStore
from mailframe.sources.tables import read_parquet


def find_new_attempts(
    attempts: DataFrame, index: KeyIndex
) -> tuple[DataFrame, DataFrame] | None:
    """Return the normalized keys missing from the index, along with their attempts.

    The attempts may include Bloom filter false positives. If there are no new keys, returns None
    without reading any raw messages.
    """
    attempts = with_clean_mailbox(attempts)
    id_bounds = F.min("fetch_id").alias("first_id"), F.max("fetch_id").alias("last_id")
    new_keys = index.missing(
        materialize(attempts.groupBy(*MESSAGE_KEY).agg(*id_bounds))
    )
    first_id, last_id = new_keys.agg(F.min("first_id"), F.max("last_id")).first()
    if first_id is None:
        return None
    # The range predicate lets the scan skip parts of the log that contain only known messages.
    candidates = attempts.filter(col("fetch_id").between(first_id, last_id))
    return new_keys.select(*MESSAGE_KEY), bloom_prefilter(
        candidates, new_keys, MESSAGE_KEY
    )


def store_first_attempts(
    store: MailStore, new_keys: DataFrame, parsed: DataFrame
) -> DataFrame:
    """Append and return the lowest `attempt` per new key, recording keys without one as rejects.

    `parsed` must be read directly from Parquet. `new_keys` may include an `error` column to record
    for rejects, and a `listed_date` column that overrides the attempt's arrival time.
    """
    parsed = with_row_position(parsed).filter("attempt IS NOT NULL")
    # Break ties between duplicate rows by position so that task retries are deterministic.
    sort_key = struct("attempt", *POSITION_COLUMNS).alias("attempt")
    attempt_metadata = parsed.select(
        *MESSAGE_KEY, sort_key, "internal_date", *POSITION_COLUMNS
    )
    first_attempts = keep_first_attempts(attempt_metadata).join(new_keys, MESSAGE_KEY)
    select_rows = _apply_listing_dates if "listed_date" in new_keys.columns else rows_at
    attempted = (
        new_keys
        if "error" in new_keys.columns
        else new_keys.withColumn("error", lit(NO_CONTENT_ERROR))
    )
    with store.transaction():
        batches = [
            store.append(MESSAGES, batch)
            for batch in select_rows(parsed, first_attempts)
        ]
        appended = reduce(
            DataFrame.union, batches or [read_parquet(store.spark, MESSAGES)]
        )
        update_rejects(store, attempted, appended)
    return appended


def _apply_listing_dates(parsed: DataFrame, winners: DataFrame) -> Iterator[DataFrame]:
    """Yield batches of the selected messages with `internal_date` set to `listed_date`.

    Only messages whose two dates differ are joined. Dates from a live server always match.
    """
    winners = materialize(winners)
    dates_match = expr("internal_date <=> listed_date")
    yield from rows_at(parsed, winners.filter(dates_match))
    date_overrides = winners.filter(~dates_match).select(
        *POSITION_COLUMNS, col("listed_date").alias("internal_date")
    )
    if not date_overrides.isEmpty():
        for batch in rows_at(parsed, date_overrides):
            yield batch.drop("internal_date").join(date_overrides, POSITION_COLUMNS)
