"""Plans for archiving raw mail and initializing new stores."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from mailframe.jobs import archives, attachments
from mailframe.operators import audits, downloads, reports
from mailframe.plans.workspace import read_table, create_scratch_store
from mailframe.schemas import (
    ADDRESSES,
    DOWNLOADS,
    EPOCH_KEY,
    HOSTS,
    MESSAGE_KEY,
    MESSAGES,
)
from mailframe.sources.eml import write_eml_tree
from mailframe.sources.mbox import write_mbox_tree
from mailframe.sources.scratch import export_path, scratch_path
from mailframe.sources.store import MailStore

_STORED_TABLES = (MESSAGES, ADDRESSES, HOSTS)


def archive_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export messages as .eml files, load them into a table, and return sizes and checksums."""
    attempts = read_table(spark, data_dir, DOWNLOADS)
    export_dir = export_path(spark, "eml")
    write_eml_tree(downloads.first_raw_downloads(attempts), export_dir)
    archive = archives.pack_eml_tree(spark, export_dir, scratch_path(spark, "archive"))
    return archive.select(*MESSAGE_KEY, "internal_date", *downloads.size_and_checksum())


def mbox_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one mbox file per folder, re-import the files, and return the stored messages."""
    export_dir = export_path(spark, "mbox")
    attempts = read_table(spark, data_dir, DOWNLOADS)
    write_mbox_tree(downloads.first_raw_downloads(attempts), export_dir)
    imported = archives.import_mbox_tree(
        export_dir, create_scratch_store(spark, data_dir)
    )
    output_cols = (
        "position",
        "internal_date",
        "sha256",
        "from_header",
        "subject",
        "body",
    )
    return imported.select(*EPOCH_KEY, *output_cols)


def archive_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the download log to one row per message and report its size per account and month."""
    attempts = read_table(spark, data_dir, DOWNLOADS)
    archive = archives.compact_downloads(attempts, scratch_path(spark, "archive"))
    return downloads.archive_volume(attempts, archive)


def attachment_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive deduplicated attachments with links to their messages, and summarize their usage."""
    attempts = read_table(spark, data_dir, DOWNLOADS)
    root = scratch_path(spark, "attachments")
    return attachments.summarize_contents(
        attachments.archive_attachments(attempts, root)
    )


def archive_to_host_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw mail into a new store and return the uncategorized sender hosts."""
    store = create_scratch_store(spark, data_dir, HOSTS)
    archives.first_load(read_table(spark, data_dir, DOWNLOADS), store)
    return reports.uncategorized_host_counts(
        *(store.read(table) for table in _STORED_TABLES)
    )


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a store, register its SQL views, and report the completeness of each column."""
    store = create_scratch_store(spark, data_dir, *_STORED_TABLES)
    with store.transaction():
        for table in _STORED_TABLES:
            store.compact(table)

    MailStore.open(spark, store.root).register_views()
    column_stats = (
        audits.column_fill(table.name, spark.table(table.name))
        for table in _STORED_TABLES
    )
    return reduce(DataFrame.union, column_stats)
