"""Read and write directory trees with one mbox file per mail folder, in mboxrd format.

Each message follows an envelope line that starts with 'From ' and contains its arrival time, and
ends with a blank line. Message lines that look like an envelope are escaped with an extra '>'.
Files are read in byte ranges, so they can be much larger than a worker's memory.
"""

import io
import re
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lit,
    octet_length,
    regexp_replace,
    row_number,
    sequence,
    struct,
    substr,
)

from mailframe.algorithms.joins import join_lookup
from mailframe.functions.times import parse_date_header
from mailframe.schemas import EPOCH_KEY, MESSAGE_KEY
from mailframe.session import task_count
from mailframe.sources.file_trees import (
    FileTree,
    list_files,
    made_epoch_folder,
    filter_mail_files,
    create_export_root,
    whole_file,
)
from mailframe.sources.scratch import materialize

RANGE_BYTES = 2**24

# Some mail clients export a NAME.mbox directory that contains the mbox file.
_SUFFIX_PATTERN = r"\.mbox(?:/mbox)?\z"
_ENVELOPE_START = b"\nFrom "
_MBOX_START_PATTERN = re.compile(rb"(?:\r?\n)*+(?:From |\Z)")
_FROM_ESCAPE_PATTERN = re.compile(rb"^(?=>*+From )", re.MULTILINE)
_FROM_UNESCAPE_PATTERN = re.compile(rb"^>(?=>*+From )", re.MULTILINE)
# Capture groups: month, day, time, optional time zone, year.
_ENVELOPE_TIME_PATTERN = (
    r"\A.* (\w{3}) +(\d\d?) ([\d:]+)( [+-]\d{4}| [A-Z]+)? (\d{4})\s*\z"
)

_RANGE_KEY = [*EPOCH_KEY, "name", "start"]
_MESSAGE_SCHEMA = (
    "account string, mailbox string, uidvalidity long, name string, start long, "
    "number long, envelope string, raw binary"
)


def read_mbox_tree(
    spark: SparkSession,
    root: str,
    range_bytes: int = RANGE_BYTES,
    account: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Read the folder epoch, `internal_date` and `raw` bytes of every message in the .mbox files.

    A file with no key in its path, such as Work/Inbox.mbox, maps to the folder Work/Inbox of
    `account`, with epoch 0. Files that cannot be mapped either way are logged, or raise an error if
    `strict` is set. `internal_date` is null if the envelope has no parseable timestamp. The other
    columns record each message's source location, for use by `with_position`.
    """
    tree = FileTree.at(spark, root)
    files = list_files(spark, tree)
    if account is not None:
        relative_path = substr("path", lit(len(tree.root.rstrip("/")) + 2))
        mailbox = coalesce(
            "mailbox", regexp_replace(relative_path, _SUFFIX_PATTERN, "")
        )
        files = files.withColumn("mailbox", mailbox).fillna(
            {"account": account, "uidvalidity": 0}
        )
    is_importable = col("uidvalidity").isNotNull() & col("path").rlike(_SUFFIX_PATTERN)

    offsets = sequence(lit(0), col("size") - 1, lit(range_bytes))
    arrival = parse_date_header(
        regexp_replace("envelope", _ENVELOPE_TIME_PATTERN, "$2 $1 $5 $3$4")
    )
    return (
        filter_mail_files(files, is_importable, ".mbox", strict)
        .select(*EPOCH_KEY, "name", explode(offsets).alias("start"), "path")
        .repartition(task_count(spark))
        .mapInArrow(partial(_read_ranges, tree, range_bytes), _MESSAGE_SCHEMA)
        .withColumn("internal_date", arrival)
        .drop("envelope")
    )


def with_position(messages: DataFrame) -> DataFrame:
    """Add a 1-based `position` within each folder, using cumulative counts over its byte ranges.

    `messages` is scanned twice, so reduce it to the required data and materialize it first.
    """
    window = Window.partitionBy(*EPOCH_KEY).orderBy("name", "start")
    preceding_count = (F.sum("count").over(window) - col("count")).alias("before")
    ranges = messages.groupBy(*_RANGE_KEY).count().select(*_RANGE_KEY, preceding_count)
    numbered = messages.join(ranges, _RANGE_KEY).withColumn(
        "position", expr("before + number")
    )
    return numbered.drop("name", "start", "number", "before")


def find_new_messages(messages: DataFrame, imported: DataFrame) -> DataFrame:
    """Return messages not yet imported, numbered in order after their folder's last position.

    A message is identified by its `sha256` and its occurrence number among duplicates. A later
    export therefore adds exactly the new messages, even if others were deleted or reordered.
    """
    location_key = [*_RANGE_KEY, "number"]
    occurrence = row_number().over(
        Window.partitionBy(*EPOCH_KEY, "sha256").orderBy(*location_key)
    )
    imported_counts = imported.groupBy(*EPOCH_KEY, "sha256").count()
    new_messages = (
        messages.select(*location_key, "sha256", occurrence.alias("copy"))
        .join(imported_counts, [*EPOCH_KEY, "sha256"], "left")
        .filter("copy > coalesce(count, 0)")
        .select(*location_key, struct("name", "start", "number").alias("found"))
        .withColumn(
            "number",
            row_number().over(Window.partitionBy(*_RANGE_KEY).orderBy("number")),
        )
    )
    max_positions = imported.groupBy(*EPOCH_KEY).agg(F.max("position").alias("last"))
    positions = join_lookup(
        with_position(materialize(new_messages)), max_positions, EPOCH_KEY, "left"
    ).select(*EPOCH_KEY, "found.*", expr("position + coalesce(last, 0) AS position"))
    return messages.join(positions, location_key)


def write_mbox_tree(archive: DataFrame, root: str) -> int:
    """Export one file per folder epoch to a new, mounted directory and return the file count.

    Messages are written in UID order, and empty ones are skipped. Each file is streamed by a
    single task, so the largest folder determines the runtime but not the memory usage.
    """
    path = create_export_root(archive.sparkSession, root)
    file_counts = (
        archive.filter(octet_length("raw") > 0)
        .repartition(*EPOCH_KEY)
        .sortWithinPartitions(*MESSAGE_KEY)
        .select(*EPOCH_KEY, "internal_date", "raw")
        .mapInArrow(partial(_write_files, path), "files long")
    )
    return file_counts.agg(F.sum("files")).first()[0] or 0


def _read_ranges(
    tree: FileTree, range_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for split in (row for batch in batches for row in batch.to_pylist()):
        path = split.pop("path")
        with io.BufferedReader(tree.files.open_input_file(path), 2**20) as file:
            if not split["start"] and not _MBOX_START_PATTERN.match(file.peek()):
                raise ValueError(
                    f"{path} is no mbox file: it does not start with an envelope."
                )
            entries = _read_entries_in_range(file, split["start"], range_bytes)
        if entries:
            rows = [
                split | {"number": n} | _parse_entry(entry)
                for n, entry in enumerate(entries, 1)
            ]
            yield pa.RecordBatch.from_pylist(rows)


def _read_entries_in_range(file: BinaryIO, start: int, length: int) -> list[bytes]:
    """Read each entry (envelope and message) starting in the range, minus its final blank line."""
    file.seek(max(start - 1, 0))
    data = file.read(length + 1) if start else b"\n" + file.read(length)
    if not data.endswith(b"\n"):
        data += file.readline()
    if _ENVELOPE_START not in data:
        return []
    remaining_lines = []
    while (line := file.readline()) and not line.startswith(b"From "):
        remaining_lines.append(line)
    return (
        b"".join([data, *remaining_lines])
        .removesuffix(b"\n")
        .split(_ENVELOPE_START)[1:]
    )


def _parse_entry(entry: bytes) -> dict:
    if entry.endswith(b"\n\r"):
        entry = entry[:-1]
    envelope, _, raw = (entry.removesuffix(b"\n") + b"\n").partition(b"\n")
    unescaped = _FROM_UNESCAPE_PATTERN.sub(b"", raw) if b">From " in raw else raw
    return {"envelope": envelope.decode("latin-1"), "raw": unescaped}


def _write_files(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    file_count = 0
    for epoch, messages in groupby(rows, lambda row: row[: len(EPOCH_KEY)]):
        with whole_file(made_epoch_folder(root, *epoch), "mail.mbox") as file:
            for *_, arrival, raw in messages:
                escaped = (
                    _FROM_ESCAPE_PATTERN.sub(b">", raw) if b"From " in raw else raw
                )
                envelope = f"From - {arrival.ctime() if arrival else ''}\n".encode()
                file.writelines([envelope, escaped.removesuffix(b"\n"), b"\n\n"])
        file_count += 1
    yield pa.record_batch({"files": [file_count]})
