"""Intermediate tables in the cluster's shared checkpoint directory."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from mailframe.session import is_local
from mailframe.sources.folders import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
EXPORT_SETTING = "spark.mailframe.export.dir"

_scoped_scratch_folder: ContextVar[str | None] = ContextVar(
    "block_folder", default=None
)


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint directory, which must be configured except in local mode."""
    context = spark.sparkContext
    if (
        configured_dir := spark.conf.get(CHECKPOINT_SETTING, None)
        or context.getCheckpointDir()
    ):
        return configured_dir
    if not is_local(context.master):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="mailframe-"))
    return context.getCheckpointDir()


@cache
def _application_folder(context: SparkContext, root: str) -> str:
    return Folder(context, root).child_until_exit("mailframe")


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique temporary path accessible to all executors.

    It is deleted when the application or the enclosing `short_lived_scratch` context exits.
    """
    folder = _scoped_scratch_folder.get() or _application_folder(
        spark.sparkContext, checkpoint_root(spark)
    )
    return f"{folder}/{prefix}-{uuid.uuid4().hex}"


def export_path(spark: SparkSession, prefix: str) -> str:
    """Return a path like `scratch_path`, but on a mounted file system, as mail exports require.

    Uses EXPORT_SETTING if set, otherwise a mounted checkpoint directory. Only a local session may
    fall back to its warehouse directory, which other machines cannot access by default.
    """
    context = spark.sparkContext
    configured_dir = spark.conf.get(EXPORT_SETTING, None)
    fallbacks = (
        [spark.conf.get("spark.sql.warehouse.dir")] if is_local(context.master) else []
    )
    for root in (
        [configured_dir] if configured_dir else [checkpoint_root(spark), *fallbacks]
    ):
        if Folder(context, root).mounted_path():
            return f"{_application_folder(context, root)}/{prefix}-{uuid.uuid4().hex}"
    raise RuntimeError(
        f"Set {EXPORT_SETTING} to a file: folder that all executors have mounted."
    )


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete this context's intermediate tables on exit so they do not accumulate in long jobs."""
    with Folder(spark.sparkContext, checkpoint_root(spark)).temporary_child(
        "mailframe"
    ) as folder:
        token = _scoped_scratch_folder.set(folder)
        try:
            yield
        finally:
            _scoped_scratch_folder.reset(token)


def materialize(
    df: DataFrame,
    *,
    read_as: StructType | None = None,
    session: SparkSession | None = None,
) -> DataFrame:
    """Write `df` to scratch storage and read it back, by default in the same session.

    The result is computed once and survives executor loss. Parquet also gives the planner
    accurate size statistics and allows column pruning in later steps.
    """
    path = scratch_path(df.sparkSession, "table")
    df.write.parquet(path)
    return (session or df.sparkSession).read.schema(read_as or df.schema).parquet(path)
