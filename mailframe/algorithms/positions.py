"""Select rows of a stored table by file and row index, so that wide columns are never shuffled.

Rows are selected using a few narrow columns and their position. The selection is then broadcast
to the scan as a bitmap with one bit per row.
"""

from collections.abc import Iterator
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    expr,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from mailframe.sources.scratch import materialize

POSITION_COLUMNS = ["in_file", "at_row"]

# Caps a broadcast at 2**21 rows of three longs, which cover up to 134 million rows of the table.
MAX_BITMAP_WORDS = 2**21


def with_row_position(df: DataFrame) -> DataFrame:
    """Add POSITION_COLUMNS to a DataFrame read directly from Parquet files."""
    position_exprs = xxhash64("_metadata.file_path"), col("_metadata.row_index")
    return df.withColumns(dict(zip(POSITION_COLUMNS, position_exprs)))


def rows_at(
    positioned: DataFrame, chosen: DataFrame, max_words: int = MAX_BITMAP_WORDS
) -> Iterator[DataFrame]:
    """Yield the rows whose POSITION_COLUMNS match `chosen`, partitioned to bound the bitmap size.

    Each partition reads only its own files. Write each one before requesting the next. An empty
    table yields nothing. `chosen` must be materialized or deterministic.
    """
    word = shiftright("at_row", 6)
    bit = expr("shiftleft(1L, int(at_row & 63))")
    grouped_by_word = chosen.groupBy(col("in_file").alias("_file"), word.alias("_word"))
    bitmap = grouped_by_word.agg(bit_or(bit).alias("_bits"))
    num_rows = positioned.count()
    num_partitions = min(num_rows, 1)
    if num_rows > max_words:
        bitmap = materialize(bitmap)
        num_partitions = _count_required_partitions(bitmap, max_words)

    is_same_word = (col("in_file") == col("_file")) & (word == col("_word"))
    is_selected = is_same_word & (bit.bitwiseAND(col("_bits")) != 0)
    for i in range(num_partitions):
        partition_bits = broadcast(
            bitmap.filter(_file_partition_id("_file", num_partitions) == i)
        )
        partition_df = positioned.filter(
            _file_partition_id("in_file", num_partitions) == i
        )
        yield partition_df.join(partition_bits, is_selected, "left_semi")


def _count_required_partitions(bitmap: DataFrame, max_words: int) -> int:
    """Return a partition count that leaves no hash partition oversized. Files are never split."""
    words_per_file = bitmap.groupBy("_file").count()
    total_words, max_file_words = words_per_file.agg(
        F.sum("count"), F.max("count")
    ).first()
    num_partitions = ceil((total_words or 1) / max_words)
    while num_partitions > 1:
        sizes = words_per_file.groupBy(_file_partition_id("_file", num_partitions)).agg(
            F.sum("count").alias("words")
        )
        if sizes.filter(col("words") > max_words + max_file_words).isEmpty():
            break
        num_partitions *= 2
    return num_partitions


def _file_partition_id(file_col: str, num_partitions: int) -> Column:
    return pmod(file_col, lit(num_partitions))
