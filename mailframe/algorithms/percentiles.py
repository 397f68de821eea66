"""Exact integer percentiles without collecting all of a key's values in one task."""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright, when


def exact_percentiles(
    histogram: DataFrame,
    keys: list[str],
    value_col: str,
    percentiles: Mapping[str, int],
    band_bits: int = 16,
) -> DataFrame:
    """Compute each named percentile per key, as the value at rank ceil(n * percent / 100).

    `histogram` has one row per key and value, with its `count`. A first pass buckets the values
    into bands of width 2**band_bits. Only the bands that contain a target rank are then sorted.
    """
    banded = histogram.withColumn("band", shiftright(value_col, band_bits))

    key_window = Window.partitionBy(*keys)
    bands = (
        banded.groupBy(*keys, "band")
        .agg(F.sum("count").alias("size"))
        .withColumns(
            {
                "below": F.sum("size").over(key_window.orderBy("band")) - col("size"),
                "total": F.sum("size").over(key_window),
            }
        )
    )
    contains_target_rank = reduce(
        or_,
        (
            ~_reaches_percentile(col("below"), percent)
            & _reaches_percentile(col("below") + col("size"), percent)
            for percent in percentiles.values()
        ),
    )

    band_window = Window.partitionBy(*keys, "band").orderBy(value_col)
    ranked = banded.join(
        bands.filter(contains_target_rank), [*keys, "band"]
    ).withColumn("position", col("below") + F.sum("count").over(band_window))
    return ranked.groupBy(*keys).agg(
        *(
            F.min(
                when(_reaches_percentile(col("position"), percent), col(value_col))
            ).alias(name)
            for name, percent in percentiles.items()
        )
    )


def _reaches_percentile(rank: Column, percent: int) -> Column:
    return rank * 100 >= col("total") * percent
