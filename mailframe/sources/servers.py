"""The mail server interface used by a sync, and a table-backed implementation."""

from dataclasses import dataclass
from datetime import date
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from mailframe.algorithms.joins import bloom_prefilter
from mailframe.operators.listings import (
    arrived_since,
    filter_by_folders,
    selectable_folders,
    with_clean_mailbox,
)
from mailframe.schemas import MESSAGE_KEY


class MailServers(Protocol):
    def folders(self, accounts: DataFrame) -> DataFrame:
        """Return the accounts' selectable folders: `account`, `mailbox`, `uidvalidity`."""

    def search(self, accounts: DataFrame, folders: DataFrame, since: date) -> DataFrame:
        """Return the key and `internal_date` of messages in `folders` received on or after `since`.

        The result may also include older messages.
        """

    def download(self, accounts: DataFrame, requested_keys: DataFrame) -> DataFrame:
        """Return download attempts for `requested_keys`, with an `error` where the cause is known.

        A recorded log may return a few extra keys. Callers drop them after parsing, since an exact
        join before parsing would shuffle the raw messages.
        """


@dataclass(frozen=True)
class RecordedServers:
    """A `MailServers` implementation that replays server responses from a collector's tables."""

    listings: DataFrame
    manifest: DataFrame
    downloads: DataFrame

    def folders(self, accounts: DataFrame) -> DataFrame:
        return selectable_folders(self.listings.join(accounts, "account", "left_semi"))

    def search(self, accounts: DataFrame, folders: DataFrame, since: date) -> DataFrame:
        return filter_by_folders(arrived_since(self.manifest, since), folders)

    def download(self, accounts: DataFrame, requested_keys: DataFrame) -> DataFrame:
        candidates = bloom_prefilter(
            with_clean_mailbox(self.downloads), requested_keys, MESSAGE_KEY
        )
        return candidates.withColumn("error", lit(None).cast("string"))
