"""Mail directory trees with the layout ROOT/account=A/mailbox=M/uidvalidity=V/FILE.

Names are percent-encoded; those too long for one path segment continue in subdirectories prefixed
with '+'. Spark's built-in file sources collect all paths on the driver, which does not scale to one
file per message, so listing and reading run on the executors instead. On a mounted file system,
directory entries are streamed and metadata lookups are distributed across tasks, so a directory
may hold any number of files. On other file systems, Arrow lists a whole directory at once.
"""

import logging
import os
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import batched
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract,
    replace,
    substring_index,
    try_url_decode,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from mailframe.session import task_count
from mailframe.sources.folders import Folder
from mailframe.sources.scratch import materialize

# Map Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

_FILE_INFO_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "is_folder": pa.bool_(),
        "size": pa.int64(),
        "modified": pa.int64(),
    }
)
_ENTRIES_PER_BATCH = 10_000

_MAX_SEGMENT_LENGTH = 240
_CONTINUATION_MARKER = "/+"
_NAME_PATTERN = r"([^/]*(?:/\+[^/]*)*)"
_EPOCH_PATH_PATTERN = (
    rf"/account={_NAME_PATTERN}/mailbox={_NAME_PATTERN}/uidvalidity=(-?\d+)/[^/]+\z"
)

log = logging.getLogger(__name__)


class UnrecognizedPathError(ValueError):
    """Raised when no key can be parsed from the path of a potential mail file."""


@dataclass(frozen=True)
class FileTree:
    """An existing directory tree. `files` is its file system, which is also usable on executors."""

    files: FileSystem
    root: str

    @classmethod
    def at(cls, spark: SparkSession, root: str) -> "FileTree":
        folder = Folder(spark.sparkContext, root)
        if not folder.exists():
            raise FileNotFoundError(f"There is no folder {root}.")
        scheme, authority, path = folder.location()
        scheme = _ARROW_SCHEMES.get(scheme, scheme)
        return cls(*FileSystem.from_uri(f"{scheme}://{authority}{quote(path)}"))

    def entries(self, folder: str) -> Iterator[dict]:
        """Yield a directory's direct children. Omit size and mtime if they need an extra call."""
        if isinstance(self.files, LocalFileSystem):
            with os.scandir(folder) as children:
                yield from (
                    {"path": entry.path, "is_folder": entry.is_dir()}
                    for entry in children
                )
        else:
            yield from map(
                _file_info_to_dict, self.files.get_file_info(FileSelector(folder))
            )

    def contents(self, entry: dict, recursive: bool) -> Iterator[dict]:
        """Yield a directory's contents, or the entry itself if it is a file."""
        for child in self.entries(entry["path"]) if entry["is_folder"] else [entry]:
            if recursive and child["is_folder"]:
                yield from self.contents(child, recursive)
            else:
                yield child

    def measured(self, entry: dict) -> list[dict]:
        """Return the file entry in a one-element list, fetching its size and mtime if missing."""
        has_size = entry["size"] is not None
        return [
            (
                entry
                if has_size
                else _file_info_to_dict(self.files.get_file_info(entry["path"]))
            )
        ]


def list_files(spark: SparkSession, tree: FileTree) -> DataFrame:
    """List non-empty files with `path`, `name`, `size`, `modified` (Unix seconds) and epoch key.

    Keys are null for paths that do not match the layout. They are parsed from the paths because
    partition discovery would infer a folder named 2016 as a number. The root may also be a
    subtree, such as a single account's directory.
    """
    schema = from_arrow_schema(_FILE_INFO_SCHEMA)
    entries = spark.range(1, numPartitions=1).select(
        lit(tree.root).alias("path"), lit(True).alias("is_folder")
    )
    # Repartition after each level (account, mailbox, epoch, file) to parallelize the listing.
    for recursive in (False, False, False, True):
        expand_level = partial(
            _expand_entries, partial(tree.contents, recursive=recursive)
        )
        entries = entries.mapInArrow(expand_level, schema).repartition(
            task_count(spark), "path"
        )
    files = materialize(
        entries.mapInArrow(partial(_expand_entries, tree.measured), schema)
    )

    matches_layout = col("path").rlike(_EPOCH_PATH_PATTERN)
    account, mailbox, uidvalidity = (
        when(matches_layout, regexp_extract("path", _EPOCH_PATH_PATTERN, group))
        for group in (1, 2, 3)
    )
    return files.where("size > 0").select(
        _unescape(account).alias("account"),
        _unescape(mailbox).alias("mailbox"),
        uidvalidity.try_cast("long").alias("uidvalidity"),
        substring_index("path", "/", -1).alias("name"),
        *files.drop("is_folder").columns,
    )


def filter_mail_files(
    files: DataFrame, has_key: Column, suffix: str, strict: bool
) -> DataFrame:
    """Keep non-hidden files with a key. Log the rest, or raise UnrecognizedPathError if `strict`.

    Files whose names start with '.' or '_' and lack `suffix` are metadata and are not reported.
    """
    name = col("name")
    is_mail = coalesce(has_key, lit(False)) & ~name.startswith(".")
    unrecognized_files = files.where(
        ~is_mail & (name.endswith(suffix) | ~name.rlike(r"\A[._]"))
    )
    count, example_path = unrecognized_files.agg(F.count("*"), F.min("path")).first()
    if count:
        error_message = (
            f"Files that cannot be placed in a mailbox: {count}, such as {example_path}"
        )
        if strict:
            raise UnrecognizedPathError(error_message)
        log.warning(error_message)
    return files.where(is_mail)


def create_export_root(spark: SparkSession, root: str) -> str:
    """Create the export directory, which must be on a file system mounted on every executor."""
    path = Folder(spark.sparkContext, root).mounted_path()
    if path is None:
        raise ValueError(
            f"Mail files must be written to a mounted file system, not to {root}."
        )
    os.makedirs(path)
    return path


def made_epoch_folder(root: str, account: str, mailbox: str, uidvalidity: int) -> str:
    if not os.path.isdir(root):
        raise FileNotFoundError(f"{root} is not mounted on this executor.")
    account = _escape(account)
    mailbox = _escape(mailbox)
    folder = f"{root}/account={account}/mailbox={mailbox}/uidvalidity={uidvalidity}"
    os.makedirs(folder, exist_ok=True)
    return folder


@contextmanager
def whole_file(
    folder: str, name: str, modified: int | None = None
) -> Iterator[BinaryIO]:
    """Write atomically, so failed or duplicate tasks leave no partial file at the final path."""
    temp_path = f"{folder}/.draft-{uuid.uuid4().hex}"
    with open(temp_path, "xb") as file:
        yield file
    if modified is not None:
        os.utime(temp_path, (modified, modified))
    os.replace(temp_path, f"{folder}/{name}")


def _file_info_to_dict(info: FileInfo) -> dict:
    values = (
        info.path,
        info.type == FileType.Directory,
        info.size,
        (info.mtime_ns or 0) // 10**9,
    )
    return dict(zip(_FILE_INFO_SCHEMA.names, values))


def _expand_entries(
    replacements: Callable[[dict], Iterable[dict]], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    expanded = (
        entry
        for batch in batches
        for row in batch.to_pylist()
        for entry in replacements(row)
    )
    for entries in batched(expanded, _ENTRIES_PER_BATCH):
        yield pa.RecordBatch.from_pylist(entries, _FILE_INFO_SCHEMA)


def _escape(name: str) -> str:
    return _CONTINUATION_MARKER.join(
        map("".join, batched(quote(name, safe=""), _MAX_SEGMENT_LENGTH))
    )


def _unescape(escaped_name: Column) -> Column:
    name = replace(escaped_name, lit(_CONTINUATION_MARKER))
    # A '+' in a path is a literal plus sign, but `url_decode` would decode it as a space.
    return coalesce(try_url_decode(replace(name, lit("+"), lit("%2B"))), name)
