"""Track messages that failed to download.

These tables are informational only. They never prevent a later run from retrying a key.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, count_distinct, lit

from mailframe.algorithms.joins import anti_join_history, bloom_prefilter, exclude_keys
from mailframe.operators.downloads import NO_CONTENT_ERROR
from mailframe.operators.listings import with_clean_mailbox
from mailframe.schemas import (
    MESSAGE_KEY,
    MESSAGE_KEY_TYPES,
    LONG,
    REJECTS,
    TEXT,
    TIME,
    Table,
)
from mailframe.sources.scratch import materialize
from mailframe.sources.store import MailStore

QUARANTINE = Table.of(
    "quarantine", **MESSAGE_KEY_TYPES, num_attempts=LONG, last_attempt=TIME, error=TEXT
)
FAILED_ATTEMPTS = Table.of(
    "failed_attempts", **MESSAGE_KEY_TYPES, fetch_id=LONG, fetched_at=TIME
)


def update_rejects(store: MailStore, attempted: DataFrame, stored: DataFrame) -> None:
    """Upsert a reject with its `error` for each `attempted` key not in `stored`; clear the others.

    New failures are appended, and a repeat failure with the same error is a no-op. The table is
    rewritten only when a reject is cleared or its error changes, and then with minimal shuffling.
    """
    failures = attempted.select(*REJECTS.columns).join(stored, MESSAGE_KEY, "left_anti")
    if not store.paths(REJECTS):
        store.append(REJECTS, failures)
        return

    existing = store.read(REJECTS)
    retried = bloom_prefilter(existing, attempted, MESSAGE_KEY).join(
        attempted, MESSAGE_KEY, "left_semi"
    )
    changes = materialize(_diff_rows(retried, failures))
    is_append_only = changes.agg(bool_and("is_added")).first()[0]
    if is_append_only is None:
        return
    inserts = changes.filter("is_added").drop("is_added")
    with store.transaction():
        if is_append_only:
            store.append(REJECTS, inserts)
            store.merge_recent(REJECTS)
        else:
            store.replace(
                REJECTS,
                exclude_keys(existing, changes, MESSAGE_KEY).unionByName(inserts),
            )


def quarantine_failures(attempts: DataFrame, store: MailStore) -> DataFrame:
    """Quarantine the keys in a download log whose attempts all failed, with one row per key.

    Attempts accumulate across logs, which may overlap, and a later successful attempt removes the
    key from quarantine. Returns the full quarantine table.
    """
    is_failed = col("raw").isNull().alias("failed")
    outcomes = materialize(
        with_clean_mailbox(attempts).select(*FAILED_ATTEMPTS.columns, is_failed)
    )
    with store.transaction():
        store.declare(FAILED_ATTEMPTS)
        failures = store.read(FAILED_ATTEMPTS).union(
            outcomes.filter("failed").drop("failed")
        )
        unresolved = anti_join_history(
            failures, outcomes.filter("NOT failed"), MESSAGE_KEY
        ).distinct()
        failures_by_key = store.replace(FAILED_ATTEMPTS, unresolved).groupBy(
            *MESSAGE_KEY
        )
        summary = failures_by_key.agg(
            count_distinct("fetch_id").alias("num_attempts"),
            F.max("fetched_at").alias("last_attempt"),
            lit(NO_CONTENT_ERROR).alias("error"),
        )
        return store.replace(QUARANTINE, summary)


def _diff_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the distinct symmetric difference, with `is_added` true for rows only in `after`."""
    combined = before.withColumn("is_after", lit(False)).unionByName(
        after.withColumn("is_after", lit(True))
    )
    flag_cols = bool_and("is_after").alias("is_added"), bool_or("is_after").alias(
        "remains"
    )
    flagged_rows = combined.groupBy(*before.columns).agg(*flag_cols)
    return flagged_rows.filter("is_added OR NOT remains").drop("remains")
