"""Store integrity checks and reconciliation against the current server listings."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from mailframe.algorithms.joins import join_lookup
from mailframe.functions.addresses import is_sender
from mailframe.functions.columns import zero_if_null
from mailframe.functions.times import parse_date_header
from mailframe.operators.listings import clean_keys, with_clean_mailbox
from mailframe.schemas import FOLDER_KEY, MESSAGE_KEY


def unlisted_messages(messages: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return stored messages that the server no longer lists, with the likely `reason`."""
    unlisted = _normalize_mailbox(messages).join(
        clean_keys(manifest).distinct(), MESSAGE_KEY, "left_anti"
    )
    reason = (
        when(col("new_uidvalidity").isNull(), "mailbox_absent")
        .when(col("new_uidvalidity") != col("uidvalidity"), "renumbered")
        .otherwise("deleted")
    )
    joined = join_lookup(unlisted, _latest_uidvalidity(manifest), FOLDER_KEY, "left")
    return _restore_stored_mailbox(joined).select(
        *MESSAGE_KEY, "internal_date", reason.alias("reason")
    )


def renumbered_messages(messages: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return messages with a stale UIDVALIDITY, and the new UID if arrival time matches exactly one."""
    stale = join_lookup(
        _normalize_mailbox(messages), _latest_uidvalidity(manifest), FOLDER_KEY
    ).filter(col("uidvalidity") < col("new_uidvalidity"))
    join_keys = [*FOLDER_KEY, "new_uidvalidity", "internal_date"]
    candidates = (
        with_clean_mailbox(manifest)
        .withColumnRenamed("uidvalidity", "new_uidvalidity")
        .groupBy(*join_keys)
        .agg(
            count_distinct("uid").alias("num_candidates"),
            F.min("uid").alias("candidate"),
        )
    )
    return _restore_stored_mailbox(
        join_lookup(stale, candidates, join_keys, "left")
    ).select(
        *MESSAGE_KEY,
        "new_uidvalidity",
        zero_if_null("num_candidates"),
        when(col("num_candidates") == 1, col("candidate")).alias("new_uid"),
    )


def integrity_by_account(
    messages: DataFrame, addresses: DataFrame, hosts: DataFrame
) -> DataFrame:
    """Count, per account, the integrity issues in the three tables that exclude mail from reports."""
    message_flags = messages.select(
        *MESSAGE_KEY, parse_date_header("sent").isNull().alias("is_undated")
    )
    address_stats = addresses.groupBy(*MESSAGE_KEY).agg(
        count("*").alias("rows"), bool_or(is_sender()).alias("has_sender")
    )
    is_stored = col("is_undated").isNotNull()
    address_count = zero_if_null("rows")
    account_stats = (
        message_flags.join(address_stats, MESSAGE_KEY, "full")
        .groupBy("account")
        .agg(
            count_if(is_stored).alias("num_messages"),
            count_if(is_stored & ~col("has_sender").eqNullSafe(True)).alias(
                "num_without_sender"
            ),
            count_if("is_undated").alias("num_undated"),
            F.sum(address_count).alias("num_addresses"),
            F.sum(when(is_stored, 0).otherwise(address_count)).alias("num_orphans"),
        )
    )
    unregistered = (
        addresses.groupBy("account", "host_name")
        .count()
        .join(hosts, "host_name", "left_anti")
        .groupBy("account")
        .agg(F.sum("count").alias("num_unregistered"))
    )
    return account_stats.join(unregistered, "account", "left").fillna(
        {"num_unregistered": 0}
    )


def rows_per_folder(
    messages: DataFrame, addresses: DataFrame, rejects: DataFrame
) -> DataFrame:
    """Count each table's rows per account and mailbox, without normalizing mailbox names."""
    tables = {
        "num_messages": messages,
        "num_addresses": addresses,
        "num_rejects": rejects,
    }
    tagged = (
        df.select(*FOLDER_KEY, lit(name).alias("table")) for name, df in tables.items()
    )
    counts = (count_if(col("table") == name).alias(name) for name in tables)
    return reduce(DataFrame.union, tagged).groupBy(*FOLDER_KEY).agg(*counts)


def column_fill(table_name: str, df: DataFrame) -> DataFrame:
    """Count rows, nulls and empty strings for every column in a single scan."""
    column_stats = [
        struct(
            lit(table_name).alias("table_name"),
            lit(name).alias("column_name"),
            count("*").alias("num_rows"),
            count_if(isnull(name)).alias("num_nulls"),
            count_if(col(name) == "" if dtype == "string" else lit(False)).alias(
                "num_empty"
            ),
        )
        for name, dtype in df.dtypes
    ]
    return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))


def _latest_uidvalidity(manifest: DataFrame) -> DataFrame:
    return (
        with_clean_mailbox(manifest)
        .groupBy(*FOLDER_KEY)
        .agg(F.max("uidvalidity").alias("new_uidvalidity"))
    )


def _normalize_mailbox(messages: DataFrame) -> DataFrame:
    """Normalize `mailbox` for comparison, saving the original for `_restore_stored_mailbox`."""
    return with_clean_mailbox(messages.withColumn("stored_mailbox", col("mailbox")))


def _restore_stored_mailbox(df: DataFrame) -> DataFrame:
    return df.withColumn("mailbox", col("stored_mailbox"))
