"""Read and write Parquet with an explicit schema."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, year

from mailframe.functions.times import time_literal
from mailframe.schemas import INT, MESSAGE_KEY, Table

# A folder with this suffix is partitioned into subfolders such as `arrival_month=201606`.
BY_MONTH_SUFFIX = "-by-month"
MONTH_COLUMN = "arrival_month"


@dataclass(frozen=True)
class Period:
    """An arrival date range from `start` (inclusive) to `end` (exclusive).

    Both bounds are optional. Mail with a null date is included only when neither is set.
    """

    start: date | None = None
    end: date | None = None

    def of(self, df: DataFrame) -> DataFrame:
        """Filter rows to this period. Requires MONTH_COLUMN, which is used for partition pruning."""
        arrival = col("internal_date")
        month = col(MONTH_COLUMN)
        if self.start:
            start = time_literal(self.start)
            df = df.filter((arrival >= start) & (month >= _month_of(start)))
        if self.end:
            end = time_literal(self.end)
            last_day = time_literal(self.end - timedelta(days=1))
            df = df.filter((arrival < end) & (month <= _month_of(last_day)))
        return df


def read_parquet(
    spark: SparkSession, table: Table, *paths: str, period: Period = Period()
) -> DataFrame:
    """Read Parquet files or folders with the table's schema, optionally filtered by period.

    Return an empty DataFrame if no paths are given.
    """
    if period != Period() or any(path.endswith(BY_MONTH_SUFFIX) for path in paths):
        return period.of(read_with_month(spark, table, *paths)).drop(MONTH_COLUMN)
    if not paths:
        # The limit lets the optimizer see that the table is empty and plan accordingly.
        return spark.createDataFrame([], table.schema).limit(0)
    return spark.read.schema(table.schema).parquet(*paths)


def read_with_month(spark: SparkSession, table: Table, *paths: str) -> DataFrame:
    """Read the table with MONTH_COLUMN, taken from partition values or derived if unpartitioned."""
    partitioned_paths = [path for path in paths if path.endswith(BY_MONTH_SUFFIX)]
    df = _with_month(
        read_parquet(spark, table, *(p for p in paths if p not in partitioned_paths))
    )
    if not partitioned_paths:
        return df
    # Without this option, partition discovery fails when there is more than one root folder.
    reader = spark.read.option("ignoreInvalidPartitionPaths", True)
    return (
        reader.schema(table.schema[:].add(MONTH_COLUMN, INT))
        .parquet(*partitioned_paths)
        .unionByName(df)
    )


def write_parquet(df: DataFrame, table: Table, path: str) -> DataFrame:
    """Write the table's columns to a path that must not exist yet, and return the written rows.

    Month-partitioned output is sorted by month and key, which spreads skewed months across tasks.
    """
    df = df.select(*table.columns).to(table.schema)
    partition_columns = []
    if path.endswith(BY_MONTH_SUFFIX):
        df = _with_month(df).orderBy(MONTH_COLUMN, *MESSAGE_KEY)
        partition_columns = [MONTH_COLUMN]
    df.write.mode("errorifexists").partitionBy(partition_columns).parquet(path)
    return read_parquet(df.sparkSession, table, path)


def _with_month(df: DataFrame) -> DataFrame:
    return df.withColumn(MONTH_COLUMN, _month_of(col("internal_date")))


def _month_of(timestamp: Column) -> Column:
    return 100 * year(timestamp) + F.month(timestamp)
