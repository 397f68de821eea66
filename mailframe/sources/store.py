"""A versioned store of Parquet tables with atomic commits.

    ROOT/TABLE/WRITE_ID/            immutable Parquet files from a single write
    ROOT/_versions/0000000007.json  the folders that make up each table after commit 7,
                                    and the progress of the jobs that consume them

Rows become visible only when a version file references their folder, so a job that fails at any
point leaves the previous state intact. Nothing is overwritten or deleted. A store supports one
writer at a time: a commit based on a stale version is rejected.
"""

import json
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from typing import Any, NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from mailframe.schemas import ADDRESSES, HOSTS, MESSAGE_KEY, MESSAGES, REJECTS, Table
from mailframe.sources.folders import Folder
from mailframe.sources.tables import (
    BY_MONTH_SUFFIX,
    Period,
    read_parquet,
    read_with_month,
    write_parquet,
)

CORE_TABLES = (MESSAGES, ADDRESSES, HOSTS, REJECTS)
MAX_FOLDERS = 16

# Version file keys that hold job metadata rather than tables.
_BATCHES, _BOOKMARKS = "_batches", "_bookmarks"


class StoreError(RuntimeError):
    """The store, or one of its tables, is not in the state that a job requires."""


class Bookmark(NamedTuple):
    """The metadata a job saved after fully reading a table, and the folders appended since."""

    note: Any
    unread: list[str]


class MailStore:
    """A handle to the latest version of a store. Use `create` or `open` to get an instance."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._versions = Folder(spark.sparkContext, f"{self.root}/_versions")
        self._in_transaction = False
        self.version = int(
            (self._versions.last_name("*.json") or "0").removesuffix(".json")
        )
        self.refresh()

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> "MailStore":
        store = cls(spark, root)
        if not store.version:
            raise StoreError(f"There is no mail store at {root}.")
        return store

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        root: str,
        initial_paths: Mapping[Table, list[str]] | None = None,
    ) -> "MailStore":
        """Create a store whose tables are empty or initialized from existing Parquet paths.

        Those paths are referenced rather than copied, and never written to, so a large table
        gets a writable zero-copy clone.
        """
        store = cls(spark, root)
        if store.version:
            raise StoreError(f"There already is a mail store at {root}.")
        with store.transaction():
            store.declare(*CORE_TABLES)
            for table, paths in (initial_paths or {}).items():
                linked_folders = [Folder(spark.sparkContext, path) for path in paths]
                if not all(folder.exists() for folder in linked_folders):
                    raise StoreError(
                        f"There is no table {table.name} at {', '.join(paths)}."
                    )
                store._folders[table.name] = [
                    folder.qualified_path() for folder in linked_folders
                ]
        return store

    @classmethod
    def open_or_create(
        cls,
        spark: SparkSession,
        root: str,
        initial_paths: Mapping[Table, list[str]] | None = None,
    ) -> "MailStore":
        """Open the store, creating it if it does not exist."""
        store = cls(spark, root)
        return store if store.version else cls.create(spark, root, initial_paths)

    def refresh(self) -> None:
        """Load the latest committed version."""
        while self._versions.exists(_version_file(self.version + 1)):
            self.version += 1
        self._folders = self._load(self.version) if self.version else {}

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Commit all changes made in the block atomically, or roll them back if it raises."""
        if self._in_transaction:
            yield
            return
        snapshot, self._in_transaction = dict(self._folders), True
        try:
            yield
            if self._folders != snapshot:
                self._commit()
        except BaseException:
            self._folders = snapshot
            raise
        finally:
            self._in_transaction = False

    def has(self, table: Table) -> bool:
        return table.name in self._folders

    def tables(self) -> list[Table]:
        """Return the core tables and any additional tables written by jobs."""
        tables_by_name = {table.name: table for table in CORE_TABLES}
        for name, folders in self._folders.items():
            if folders and name not in (*tables_by_name, _BATCHES, _BOOKMARKS):
                tables_by_name[name] = Table(
                    name, self.spark.read.parquet(self._resolve(folders[0])).schema
                )
        return list(tables_by_name.values())

    def declare(self, *tables: Table) -> None:
        """Create an empty table for each of the given tables that does not exist."""
        self.clear(*(table for table in tables if not self.has(table)))

    def clear(self, *tables: Table) -> None:
        """Truncate the tables, creating any that do not exist."""
        with self.transaction():
            for table in tables:
                self._folders[table.name] = []
                self._put_bookmarks(table, {})

    def paths(self, table: Table) -> list[str]:
        """Return the table's current data paths, excluding folders used only by earlier versions."""
        if not self.has(table):
            raise StoreError(f"The store at {self.root} has no table {table.name}.")
        return [self._resolve(folder) for folder in self._folders[table.name]]

    def read(self, table: Table, period: Period = Period()) -> DataFrame:
        """Read a table snapshot, optionally filtered by period. Later commits do not affect it."""
        try:
            return read_parquet(self.spark, table, *self.paths(table), period=period)
        except AnalysisException as error:
            raise StoreError(
                f"Cannot read table {table.name} at {self.root}: {error}"
            ) from error

    def read_appended(self, table: Table, since_version: int) -> DataFrame:
        """Read the rows appended after `since_version`. Raise if the table was rewritten since."""
        previous_folders = self._load(since_version).get(table.name, [])
        if self._folders[table.name][: len(previous_folders)] != previous_folders:
            raise StoreError(
                f"Table {table.name} was rewritten after version {since_version}."
            )
        return read_parquet(
            self.spark, table, *self.paths(table)[len(previous_folders) :]
        )

    def append(self, table: Table, rows: DataFrame) -> DataFrame:
        """Append rows to a table and return them as written."""
        return self._write(table, rows, kept=self._folders.get(table.name, []))

    def replace(self, table: Table, rows: DataFrame) -> DataFrame:
        """Replace a table's contents with `rows`, which may be derived from the same table."""
        return self._write(table, rows, kept=[])

    def compact(self, table: Table) -> None:
        """Compact the folders left by repeated appends into evenly sized files.

        Mail is sorted by message key, so that a filter on account or mailbox skips most files.
        Messages are also partitioned by arrival month.
        """
        self._merge(table, keep=0)

    def merge_recent(
        self,
        table: Table,
        max_folders: int = MAX_FOLDERS,
        combine: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """If the table exceeds `max_folders`, compact the newest, applying `combine` to their rows."""
        paths = self.paths(table)
        if len(paths) > max_folders:
            sizes = [Folder(self.spark.sparkContext, path).size() for path in paths]
            self._merge(table, count_parts_to_skip(sizes, max_folders), combine)

    def crowded_tables(self, max_folders: int) -> list[Table]:
        """Return the tables that have more than `max_folders` folders."""
        names = {
            name
            for name, folders in self._folders.items()
            if len(folders) > max_folders
        }
        return (
            [table for table in self.tables() if table.name in names] if names else []
        )

    def last_batch(self, job: str) -> int | None:
        """Return the last committed batch ID of a streaming job."""
        return self._folders.get(_BATCHES, {}).get(job)

    def note_batch(self, job: str, batch_id: int | None) -> None:
        with self.transaction():
            self._folders[_BATCHES] = self._folders.get(_BATCHES, {}) | {job: batch_id}

    def bookmark(self, table: Table, job: str) -> Bookmark | None:
        """Return the job's bookmark, or None if it is unset or was invalidated by a rewrite."""
        if bookmark := self._bookmarks(table).get(job):
            return Bookmark(bookmark["note"], self.paths(table)[bookmark["folders"] :])
        return None

    def set_bookmark(self, table: Table, job: str, note: Any = None) -> None:
        """Record that the job has read the whole table, with a JSON-serializable note."""
        bookmark = {"folders": len(self.paths(table)), "note": note}
        self._put_bookmarks(table, self._bookmarks(table) | {job: bookmark})

    def register_views(self, period: Period = Period()) -> None:
        """Register all tables as temporary views, with messages filtered by `period`.

        `messages_by_month` also exposes `arrival_month` for partition pruning.
        """
        for table in self.tables():
            df = self.read(table, period) if table == MESSAGES else self.read(table)
            df.createOrReplaceTempView(table.name)
        by_month_df = read_with_month(self.spark, MESSAGES, *self.paths(MESSAGES))
        period.of(by_month_df).createOrReplaceTempView("messages_by_month")

    def _merge(self, table: Table, keep: int, combine: Callable | None = None) -> None:
        """Compact all but the first `keep` folders.

        Up-to-date bookmarks stay up to date unless `combine` is given.
        """
        folders = self._folders[table.name]
        bookmarks = self._bookmarks(table)
        df = read_parquet(self.spark, table, *self.paths(table)[keep:])
        with self.transaction():
            if table == MESSAGES:
                self._write(table, df, folders[:keep], BY_MONTH_SUFFIX)
            else:
                self._write(table, (combine or _sort_or_rebalance)(df), folders[:keep])
            for job, bookmark in bookmarks.items():
                if bookmark["folders"] == len(folders) and not combine:
                    self.set_bookmark(table, job, bookmark["note"])

    def _write(
        self, table: Table, rows: DataFrame, kept: list[str], suffix: str = ""
    ) -> DataFrame:
        folder = f"{table.name}/{uuid.uuid4().hex}{suffix}"
        write_parquet(rows, table, self._resolve(folder))
        with self.transaction():
            self._folders[table.name] = [*kept, folder]
            if bookmarks := self._bookmarks(table).items():
                self._put_bookmarks(
                    table, {job: b for job, b in bookmarks if b["folders"] <= len(kept)}
                )
        return read_parquet(self.spark, table, self._resolve(folder))

    def _bookmarks(self, table: Table) -> dict[str, dict]:
        return self._folders.get(_BOOKMARKS, {}).get(table.name, {})

    def _put_bookmarks(self, table: Table, bookmarks: dict[str, dict]) -> None:
        with self.transaction():
            self._folders[_BOOKMARKS] = self._folders.get(_BOOKMARKS, {}) | {
                table.name: bookmarks
            }

    def _resolve(self, folder: str) -> str:
        """Return a folder's full path. Managed folders use relative paths so a store can be moved."""
        return folder if ":" in folder else f"{self.root}/{folder}"

    def _load(self, version: int) -> dict:
        return json.loads(self._versions.read_text(_version_file(version)))

    def _commit(self) -> None:
        try:
            self._versions.publish_text(
                _version_file(self.version + 1), json.dumps(self._folders)
            )
        except FileExistsError as error:
            raise StoreError(
                f"Another writer has changed the store at {self.root}."
            ) from error
        self.version += 1


def count_parts_to_skip(sizes: list[int], max_parts: int) -> int:
    """Return how many of the oldest parts to exclude when compacting the rest into one.

    An older part is included only once the newer ones total at least half its size, which keeps
    write amplification low as appends accumulate.
    """
    num_skipped = max_parts - 1
    while num_skipped and sizes[num_skipped - 1] <= 2 * sum(sizes[num_skipped:]):
        num_skipped -= 1
    return num_skipped


def _sort_or_rebalance(rows: DataFrame) -> DataFrame:
    return (
        rows.orderBy(*MESSAGE_KEY)
        if set(MESSAGE_KEY) <= set(rows.columns)
        else rows.hint("rebalance")
    )


def _version_file(version: int) -> str:
    return f"{version:010}.json"
