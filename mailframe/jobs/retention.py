"""Delete mail older than a retention cutoff date."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from mailframe.functions.times import time_literal
from mailframe.operators.hosts import distinct_hosts
from mailframe.schemas import ADDRESSES, HOSTS, MESSAGE_KEY, MESSAGES, TEXT, Table
from mailframe.sources.store import MailStore
from mailframe.sources.tables import Period

PURGED_TABLES = (MESSAGES, ADDRESSES, HOSTS)


def purge_before(store: MailStore, cutoff: date) -> DataFrame:
    """Delete messages older than `cutoff`, their addresses, and newly orphaned unlabelled hosts.

    Undated messages, addresses without a message and hosts with any category are retained. All
    three tables are updated in one commit. Returns `num_kept` and `num_deleted` per table and account.

    Other tables, including `mbox_messages`, are not modified. A store never deletes the files of
    earlier versions, so use `purge_into` to remove the mail permanently.
    """
    messages, addresses, hosts = map(store.read, PURGED_TABLES)
    is_expired = col("internal_date") < time_literal(cutoff)
    expired = store.read(MESSAGES, Period(end=cutoff))
    with store.transaction():
        store.replace(
            MESSAGES, messages.filter(~is_expired | col("internal_date").isNull())
        )
        retained_addresses = store.replace(
            ADDRESSES, addresses.join(expired, MESSAGE_KEY, "left_anti")
        )
        orphaned_hosts = (
            distinct_hosts(addresses)
            .subtract(distinct_hosts(retained_addresses))
            .toDF("unused")
        )
        is_purgeable = (col("host_name") == col("unused")) & col("category").isNull()
        store.replace(HOSTS, hosts.join(orphaned_hosts, is_purgeable, "left_anti"))

    host_totals = _count_kept_and_deleted(store, HOSTS, hosts, [])
    return (
        _count_kept_and_deleted(store, MESSAGES, messages, ["account"])
        .unionByName(_count_kept_and_deleted(store, ADDRESSES, addresses, ["account"]))
        .unionByName(host_totals.withColumn("account", lit(None).cast(TEXT)))
    )


def purge_into(store: MailStore, root: str, cutoff: date) -> DataFrame:
    """Write a purged copy of the store to `root`, with its own data files for every table.

    Streaming progress is not copied, so streaming jobs start from scratch in the new store.
    """
    tables = store.tables()
    target = MailStore.open_or_create(
        store.spark, root, {table: store.paths(table) for table in tables}
    )
    with target.transaction():
        for table in target.tables():
            if table not in PURGED_TABLES:
                target.replace(table, target.read(table))
        return purge_before(target, cutoff)


def _count_kept_and_deleted(
    store: MailStore, table: Table, before_df: DataFrame, keys: list[str]
) -> DataFrame:
    after_df = store.read(table).select(*keys, lit(True).alias("is_after"))
    num_kept = count_if("is_after")
    return (
        after_df.union(before_df.select(*keys, lit(False)))
        .groupBy(*keys)
        .agg(
            num_kept.alias("num_kept"),
            (count_if(~col("is_after")) - num_kept).alias("num_deleted"),
        )
        .select(lit(table.name).alias("table_name"), "*")
    )
