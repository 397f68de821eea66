"""Read and write directory trees with one UID.eml file per message and arrival time as mtime."""

from collections.abc import Iterator
from functools import lru_cache, partial
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, regexp_extract

from mailframe.functions.times import epoch_seconds, from_epoch_seconds
from mailframe.schemas import ARCHIVE, MESSAGE_KEY
from mailframe.session import task_count
from mailframe.sources.file_trees import (
    FileTree,
    list_files,
    made_epoch_folder,
    filter_mail_files,
    create_export_root,
    whole_file,
)

BYTES_PER_TASK = 2**28

_BYTES_PER_BATCH = 2**23


def read_eml_tree(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """Read the key, `internal_date` and `raw` bytes of each non-empty message file under `root`.

    Paths with no parsable message key are logged, or raise an error if `strict` is set.
    """
    tree = FileTree.at(spark, root)
    return read_eml_files(tree, list_eml_files(spark, tree, strict))


def list_eml_files(
    spark: SparkSession, tree: FileTree, strict: bool = False
) -> DataFrame:
    """List each non-empty .eml file's key, `internal_date`, `path` and `size` without opening it."""
    uid = regexp_extract("name", r"\A(-?\d+)\.eml\z", 1).try_cast("long")
    has_key = col("uidvalidity").isNotNull() & col("uid").isNotNull()
    files = filter_mail_files(
        list_files(spark, tree).withColumn("uid", uid), has_key, ".eml", strict
    )
    arrival_time = from_epoch_seconds(col("modified")).alias("internal_date")
    return files.select(*MESSAGE_KEY, arrival_time, "path", "size")


def read_eml_files(
    tree: FileTree, files: DataFrame, bytes_per_task: int = BYTES_PER_TASK
) -> DataFrame:
    """Read the key, `internal_date` and `raw` bytes of the listed files.

    Files are repartitioned by path, regardless of folder, and the partition count scales with
    their total size. `files` is evaluated twice, so pass a materialized DataFrame.
    """
    total_bytes = files.agg(F.sum("size")).first()[0] or 0
    num_tasks = max(task_count(files.sparkSession), ceil(total_bytes / bytes_per_task))
    return files.repartition(num_tasks, "path").mapInArrow(
        partial(_read_files, tree), ARCHIVE.schema
    )


def write_eml_tree(archive: DataFrame, root: str) -> int:
    """Export one file per message to a new directory and return the number of files written.

    Object stores cannot set modification times, so `root` must be a path on a file system that
    every executor has mounted.
    """
    path = create_export_root(archive.sparkSession, root)
    messages = archive.select(
        *MESSAGE_KEY, epoch_seconds(col("internal_date")).alias("arrival"), "raw"
    )
    file_counts = messages.mapInArrow(partial(_write_files, path), "files long")
    return file_counts.agg(F.sum("files")).first()[0] or 0


def _read_files(
    tree: FileTree, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = batch.select([*MESSAGE_KEY, "internal_date"])
        buffer = []
        buffered_bytes = 0
        for num_read, path in enumerate(batch["path"].to_pylist(), 1):
            with tree.files.open_input_file(path) as file:
                buffer.append(file.read())
            buffered_bytes += len(buffer[-1])
            if buffered_bytes >= _BYTES_PER_BATCH or num_read == len(batch):
                yield keys[num_read - len(buffer) : num_read].append_column(
                    "raw", pa.array(buffer)
                )
                buffer, buffered_bytes = [], 0


def _write_files(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    ensure_epoch_dir = lru_cache(maxsize=1024)(partial(made_epoch_folder, root))
    for batch in batches:
        for *epoch_key, uid, mtime, raw in zip(*batch.to_pydict().values()):
            with whole_file(
                ensure_epoch_dir(*epoch_key), f"{uid}.eml", modified=mtime
            ) as file:
                file.write(raw)
        yield pa.record_batch({"files": [batch.num_rows]})
