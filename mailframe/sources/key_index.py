"""An index of a table's message keys, stored alongside it as a bucketed Spark table.

Each folder's UIDs are split into blocks, and each index row lists the stored UIDs of one block.
Rows are bucketed by block, so a lookup shuffles only the requested keys. Since new messages have
adjacent UIDs, a small lookup reads only the few buckets that contain its blocks.

Each update writes a new segment, which is committed once the table's bookmark references it. The
index is derived data and is rebuilt when the table is rewritten or the index outgrows its buckets.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    array_contains,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    flatten,
    lit,
    octet_length,
    shiftright,
    sort_array,
)

from mailframe.algorithms.joins import build_pruning_filter
from mailframe.functions.mailboxes import unquote_mailbox
from mailframe.schemas import MESSAGES, Table
from mailframe.sources.scratch import materialize
from mailframe.sources.store import MailStore, count_parts_to_skip
from mailframe.sources.tables import read_parquet

BLOCK_BITS = 10

_READER_NAME = "key_index"
_MAX_BUCKETS = 2**16
_MAX_SEGMENTS = 8
_MAX_FILTER_BLOCKS = 5_000


def key_block_id(mailbox: Column | str = "mailbox") -> Column:
    """Build the ID shared by an epoch's keys whose UIDs differ only in the low BLOCK_BITS bits."""
    numeric_parts = (
        shiftright("uid", BLOCK_BITS),
        "uidvalidity",
        octet_length("account"),
    )
    return concat_ws(":", *numeric_parts, "account", mailbox).alias("block")


def group_uids_by_block(df: DataFrame, mailbox: Column | str = "mailbox") -> DataFrame:
    uids = sort_array(collect_set("uid")).alias("uids")
    return df.groupBy(key_block_id(mailbox)).agg(uids)


@dataclass(frozen=True)
class KeyIndex:
    """The key index of one table. With `any_spelling`, quotes around folder names are ignored."""

    store: MailStore
    table: Table = MESSAGES
    any_spelling: bool = True
    min_buckets: int = 8
    keys_per_bucket: int = 2**22

    def missing(self, df: DataFrame) -> DataFrame:
        """Materialize the rows whose keys are not in the table. Pass a materialized `df`."""
        with self.lookup(df) as flagged:
            return materialize(flagged.filter("is_new").drop("is_new"))

    @contextmanager
    def lookup(self, df: DataFrame) -> Iterator[DataFrame]:
        """Update the index and yield `df` with an `is_new` flag, valid only inside the context."""
        lookup_df = df.withColumn("block", key_block_id(self._mailbox))
        num_keys, num_blocks = lookup_df.agg(
            count("*"), approx_count_distinct("block", 0.2)
        ).first()
        num_buckets, segments = self._update(num_keys)
        # Above this many blocks, almost no buckets can be pruned.
        max_blocks = min(4 * num_buckets, _MAX_FILTER_BLOCKS)
        block_filter = (
            build_pruning_filter(lookup_df, "block", 2 * max_blocks)
            if num_blocks <= max_blocks
            else lit(True)
        )
        with self._opened(num_buckets, segments) as index_df:
            is_stored = coalesce(array_contains("uids", col("uid")), lit(False))
            joined = lookup_df.join(
                _merge_block_uids(index_df.filter(block_filter)), "block", "left"
            )
            yield joined.select(*df.columns, (~is_stored).alias("is_new"))

    @property
    def _mailbox(self) -> Column:
        return unquote_mailbox("mailbox") if self.any_spelling else col("mailbox")

    @property
    def _root(self) -> str:
        return f"{self.store.root}/_keys/{self.table.name}"

    def _update(self, num_lookup_keys: int) -> tuple[int, dict[str, int]]:
        """Update the index and return its bucket count and per-segment key counts, oldest first.

        A lookup runs one task per bucket, so bucket sizing also includes `num_lookup_keys`.
        """
        bookmark = self.store.bookmark(self.table, _READER_NAME)
        num_buckets, segments = bookmark.note if bookmark else (0, {})
        unread_paths = bookmark.unread if bookmark else self.store.paths(self.table)
        df = read_parquet(self.store.spark, self.table, *unread_paths)
        num_new_keys = df.count() if unread_paths else 0
        total_keys = sum(segments.values()) + num_new_keys

        required_buckets = max(
            self.min_buckets,
            ceil((total_keys + num_lookup_keys) / self.keys_per_bucket),
        )
        if min(required_buckets, _MAX_BUCKETS) > 4 * num_buckets:
            num_buckets = min(required_buckets, _MAX_BUCKETS)
            segments = {}
            df = self.store.read(self.table)
            num_new_keys = total_keys
        elif not unread_paths:
            return num_buckets, segments
        if num_new_keys:
            segment = self._write(num_buckets, group_uids_by_block(df, self._mailbox))
            segments = self._merged(num_buckets, segments | {segment: num_new_keys})
        self.store.set_bookmark(self.table, _READER_NAME, [num_buckets, segments])
        return num_buckets, segments

    def _merged(self, num_buckets: int, segments: dict[str, int]) -> dict[str, int]:
        if len(segments) <= _MAX_SEGMENTS:
            return segments
        ordered_segments = list(segments.items())
        num_skipped = count_parts_to_skip(list(segments.values()), _MAX_SEGMENTS)
        with self._opened(
            num_buckets, to_compact := dict(ordered_segments[num_skipped:])
        ) as index_df:
            segment = self._write(num_buckets, _merge_block_uids(index_df))
        return dict(ordered_segments[:num_skipped]) | {
            segment: sum(to_compact.values())
        }

    def _write(self, num_buckets: int, blocks: DataFrame) -> str:
        segment = uuid.uuid4().hex
        writer = blocks.repartition(num_buckets, "block").write.bucketBy(
            num_buckets, "block"
        )
        with self._catalog_name() as name:
            path = f"{self._root}/segment={segment}"
            writer.sortBy("block").saveAsTable(name, "parquet", path=path)
        return segment

    @contextmanager
    def _opened(
        self, num_buckets: int, segments: dict[str, int]
    ) -> Iterator[DataFrame]:
        spark = self.store.spark
        with self._catalog_name() as name:
            spark.sql(
                f"CREATE TABLE {name} (block string, uids array<long>) USING parquet "
                f"PARTITIONED BY (segment string) CLUSTERED BY (block) INTO {num_buckets} BUCKETS "
                "LOCATION :root",
                {"root": self._root},
            )
            if segments:
                partition_specs = " ".join(
                    f"PARTITION (segment = '{segment}')" for segment in segments
                )
                spark.sql(f"ALTER TABLE {name} ADD {partition_specs}")
            yield spark.table(name)

    @contextmanager
    def _catalog_name(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark reads bucketing metadata only from the catalog. Dropping the table keeps its files.
        """
        name = f"mailframe_keys_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self.store.spark.sql(f"DROP TABLE IF EXISTS {name}")


def _merge_block_uids(index_df: DataFrame) -> DataFrame:
    return index_df.groupBy("block").agg(flatten(collect_list("uids")).alias("uids"))
