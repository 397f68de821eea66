"""Deduplicate a stream's keys against stored messages without scanning the store in every batch.

Spark's state store holds a bitmap of the stored UIDs per key block, and is seeded from the message
table in a job's first micro-batch. Once another job modifies that table, the state is stale, and
every later micro-batch falls back to looking up its keys in the bucketed key index.
"""

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.streaming.stateful_processor import TimerValues
from pyspark.sql.types import BooleanType, StructType

from mailframe.operators.listings import with_clean_mailbox
from mailframe.schemas import BYTES, MESSAGE_KEY, MESSAGE_KEY_TYPES, MESSAGES, Table
from mailframe.sources.key_index import (
    BLOCK_BITS,
    KeyIndex,
    key_block_id,
    group_uids_by_block,
)
from mailframe.sources.store import MailStore

_UIDS_PER_BLOCK = 2**BLOCK_BITS
_FLAGGED_KEYS_SCHEMA = Table.of(
    "flagged_keys", **MESSAGE_KEY_TYPES, is_new=BooleanType()
).schema


class StoredKeys:
    """Deduplication state for one job.

    The job must include `flag` in its stream and call `begin` on its first run.
    """

    def __init__(self, job: str, store: MailStore):
        self._job, self._store = job, store
        self._seed = store.read(MESSAGES)
        self._seed_paths = store.paths(MESSAGES)

    def flag(
        self, df: DataFrame, will_store: Column, output_mode: str = "append"
    ) -> DataFrame:
        """Emit each normalized key once per batch, with `is_new` set if it was not already stored.

        Keys of rows that satisfy `will_store` are treated as stored in later batches.
        """
        candidates = with_clean_mailbox(df).select(
            key_block_id(), *MESSAGE_KEY, will_store.alias("will_store")
        )
        initial_state = group_uids_by_block(with_clean_mailbox(self._seed)).groupBy(
            "block"
        )
        return candidates.groupBy("block").transformWithStateInPandas(
            _StoredUids(),
            _FLAGGED_KEYS_SCHEMA,
            output_mode,
            timeMode="none",
            initialState=initial_state,
        )

    def begin(self) -> None:
        if self._store.paths(MESSAGES) == self._seed_paths:
            self._store.set_bookmark(MESSAGES, self._job)

    @contextmanager
    def new_keys(self, batch_df: DataFrame) -> Iterator[DataFrame]:
        """Yield the flagged keys of a materialized batch that are missing from the store.

        Any writes for those keys must happen inside the `with` block.
        """
        bookmark = self._store.bookmark(MESSAGES, self._job)
        if bookmark and not bookmark.unread:
            yield batch_df.where("is_new").select(*MESSAGE_KEY)
            self._store.set_bookmark(MESSAGES, self._job)
        else:
            yield KeyIndex(self._store).missing(
                batch_df.where("is_new IS NOT NULL").select(*MESSAGE_KEY)
            )


class _StoredUids(StatefulProcessor):
    """Track the stored UIDs of each key block in a bitmap.

    Holds a block's bitmap and one input batch at a time, regardless of the number of duplicates.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._bitmap = handle.getValueState("stored", StructType().add("bits", BYTES))

    def handleInitialState(
        self, key: tuple, initial_state: pd.DataFrame, timers: TimerValues
    ) -> None:
        # For a block without stored keys, Spark may pass a DataFrame with no columns.
        for uids in initial_state.get("uids", ()):
            self._save(
                np.isin(np.arange(_UIDS_PER_BLOCK), np.asarray(uids) % _UIDS_PER_BLOCK)
            )

    def handleInputRows(
        self, key: tuple, batches: Iterator[pd.DataFrame], timers: TimerValues
    ) -> Iterator[pd.DataFrame]:
        (bits,) = self._bitmap.get() or (bytes(_UIDS_PER_BLOCK // 8),)
        stored = np.unpackbits(np.frombuffer(bits, np.uint8)).astype(bool)
        seen, to_store = np.zeros((2, _UIDS_PER_BLOCK), bool)
        for pdf in filter(len, batches):
            offsets = pdf["uid"].to_numpy() % _UIDS_PER_BLOCK
            to_store[offsets[pdf["will_store"].to_numpy()]] = True
            unique_offsets, first_indices = np.unique(offsets, return_index=True)
            first_indices = first_indices[~seen[unique_offsets]]
            seen[unique_offsets] = True
            keys = {
                column: pdf[column].to_numpy()[first_indices] for column in MESSAGE_KEY
            }
            yield pd.DataFrame(keys | {"is_new": ~stored[offsets[first_indices]]})
        if (to_store & ~stored).any():
            self._save(stored | to_store)

    def _save(self, flags: np.ndarray) -> None:
        self._bitmap.update((np.packbits(flags).tobytes(),))
