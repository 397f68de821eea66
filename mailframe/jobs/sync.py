"""Incrementally sync a store from a download log.

Progress is derived from the store alone: a message is new if its key is missing, and a field is
pending if it has no address row. Late-arriving mail is therefore ingested regardless of age, and
rerunning an interrupted sync completes it. After the initial load, a run reads only the log's keys,
their key index buckets and the new mail, not existing messages or their addresses.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from mailframe.algorithms.portions import portions_in_order
from mailframe.functions.addresses import Matcher, spaced_addresses
from mailframe.jobs.extraction import extract_pending
from mailframe.jobs.intake import find_new_attempts, store_first_attempts
from mailframe.operators.downloads import parse_attempts
from mailframe.operators.listings import DEFAULT_SINCE, arrived_since
from mailframe.schemas import MESSAGES
from mailframe.sources.key_index import KeyIndex
from mailframe.sources.scratch import materialize, short_lived_scratch
from mailframe.sources.store import MailStore
from mailframe.sources.tables import read_parquet

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SyncReport:
    """Cumulative row counts committed by a sync run."""

    messages_added: int
    addresses_added: int


def sync(
    attempts: DataFrame,
    store: MailStore,
    since: date = DEFAULT_SINCE,
    portions: int = 1,
    matcher: Matcher = spaced_addresses,
) -> SyncReport:
    """Ingest new messages from the download attempts, then extract all pending addresses.

    Set `portions` to commit a large initial load in batches, so a failure loses at most one batch.
    """
    *_, report = sync_in_steps(attempts, store, since, portions, matcher)
    log.info(
        "Added %d messages and %d addresses",
        report.messages_added,
        report.addresses_added,
    )
    return report


def sync_in_steps(
    attempts: DataFrame,
    store: MailStore,
    since: date = DEFAULT_SINCE,
    portions: int = 1,
    matcher: Matcher = spaced_addresses,
) -> Iterator[SyncReport]:
    """Run `sync`, yielding a report after each message batch and after address extraction."""
    messages_added = 0
    for batch in portions_in_order(attempts, "fetch_id", portions):
        messages_added += store_new_messages(batch, store, since).count()
        yield SyncReport(messages_added, 0)
    yield SyncReport(messages_added, extract_pending(store, matcher).count())


def store_new_messages(
    attempts: DataFrame, store: MailStore, since: date = DEFAULT_SINCE
) -> DataFrame:
    """Append and return the messages not yet in the store, recording failures as rejects.

    Keys are compared first, so messages that are already stored rarely need to be parsed.
    """
    with short_lived_scratch(store.spark):
        if result := find_new_attempts(arrived_since(attempts, since), KeyIndex(store)):
            new_attempts, candidates = result
            return store_first_attempts(
                store, new_attempts, materialize(parse_attempts(candidates))
            )
    return read_parquet(store.spark, MESSAGES)
