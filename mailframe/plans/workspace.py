"""Helpers for locating and reading a plan's input tables and creating scratch stores from them."""

from pyspark.sql import DataFrame, SparkSession

from mailframe.schemas import ADDRESSES, HOSTS, MESSAGES, Table
from mailframe.sources.scratch import scratch_path
from mailframe.sources.store import MailStore
from mailframe.sources.tables import read_parquet


def input_paths(
    spark: SparkSession, data_dir: str, *tables: Table
) -> dict[Table, list[str]]:
    """Resolve each table's paths from the store at `data_dir`, falling back to NAME.parquet."""
    store = MailStore(spark, data_dir)
    return {
        table: (
            store.paths(table)
            if store.has(table)
            else [f"{data_dir}/{table.name}.parquet"]
        )
        for table in tables
    }


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    paths = input_paths(spark, data_dir, *tables)
    return [read_parquet(spark, table, *paths[table]) for table in tables]


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    return read_tables(spark, data_dir, table)[0]


def read_stored_mail(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the message, address and host tables, in the order that operators expect."""
    return read_tables(spark, data_dir, MESSAGES, ADDRESSES, HOSTS)


def create_scratch_store(
    spark: SparkSession, data_dir: str, *tables: Table
) -> MailStore:
    """Create a scratch store seeded with `tables` from `data_dir`. Other tables start empty."""
    seed_paths = input_paths(spark, data_dir, *tables)
    return MailStore.create(spark, scratch_path(spark, "store"), seed_paths)
