"""Building blocks for larger expressions."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    isnotnull,
    lit,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row, however often `body` uses it.

    Reusing a Column copies its expression, and Spark does not share the copies inside filters
    and conditional branches. That matters when the value is a regular expression match.
    """
    return transform(array(value), body)[0]


def map_non_null(
    function: Callable, result_type: pa.DataType, column: Column | str
) -> Column:
    """Apply a Python function to the non-null values of a column, an Arrow batch at a time."""

    def apply(values: pa.Array) -> pa.Array:
        results = [
            function(value.as_py()) if value.is_valid else None for value in values
        ]
        return pa.array(results, result_type)

    apply.__name__ = function.__name__
    return arrow_udf(apply, from_arrow_type(result_type))(column)


def zero_if_null(name: str) -> Column:
    """A count from the optional side of an outer join."""
    return coalesce(name, lit(0)).alias(name)


def most_frequent(name: str) -> Column:
    """Aggregate rows of `name` and `count` to the commonest non-null value, then the smallest."""
    candidate = when(isnotnull(name), struct((-col("count")).alias("order"), name))
    return F.min(candidate)[name].alias(name)
