"""Find runs of consecutive integers (gaps and islands)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lag, shiftright, when


def find_consecutive_runs(
    df: DataFrame, keys: list[str], value_col: str, block_bits: int = 16
) -> DataFrame:
    """Return the `first` and `last` of each maximal run of consecutive distinct values, per key.

    Runs are first found within blocks of 2**block_bits values, spreading a hot key over many tasks.
    Only runs that touch a block boundary, at most two per block, are then merged across blocks.
    """
    singleton_runs = df.select(
        *keys,
        shiftright(value_col, block_bits).alias("block"),
        col(value_col).alias("first"),
        col(value_col).alias("last"),
    )
    block_runs = _merge_adjacent_runs(singleton_runs, [*keys, "block"])

    mask = 2**block_bits - 1
    is_interior = (col("first").bitwiseAND(mask) != 0) & (
        col("last").bitwiseAND(mask) != mask
    )
    regrouped = block_runs.withColumn("block", when(is_interior, col("block")))
    return _merge_adjacent_runs(regrouped, [*keys, "block"]).drop("block")


def _merge_adjacent_runs(runs: DataFrame, keys: list[str]) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy("first")
    return (
        runs.withColumn("after_gap", col("first") > lag("last").over(window) + 1)
        .withColumn("run", count_if("after_gap").over(window))
        .groupBy(*keys, "run")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .drop("run")
    )
