"""Apply vectorised Python functions to text columns with bounded memory use."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    inline,
    lit,
    make_valid_utf8,
)
from pyspark.sql.pandas.types import from_arrow_type

# Intermediate arrays are tens of times larger than the input text, so process batches in slices.
SLICE_BYTES = 2**21


def bounded_ranges(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most `max_weight`. Oversized items get their own slice."""
    prefix_sums = np.concatenate([[0], np.cumsum(weights, dtype=np.int64)])
    start = 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(prefix_sums, prefix_sums[start] + max_weight, "right"))
            - 1,
        )
        yield slice(start, stop)
        start = stop


def sanitize_text(text: Column | str) -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    return coalesce(make_valid_utf8(text), lit(""))


def text_ranges(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    return bounded_ranges(pc.binary_length(texts).to_numpy(), slice_bytes)


def map_texts(
    func: Callable[[pa.StringArray], pa.Array],
    result_type: pa.DataType,
    text: Column | str,
) -> Column:
    """Apply `func` as an Arrow UDF. It takes complete, non-null texts and returns one result per text."""

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        results = [
            func(texts[row_slice].cast(pa.string())) for row_slice in text_ranges(texts)
        ]
        return pa.chunked_array(results, result_type).combine_chunks()

    return arrow_udf(apply_in_slices, from_arrow_type(result_type))(sanitize_text(text))


def struct_array(struct_type: pa.StructType, *columns) -> pa.StructArray:
    arrays = [
        pa.array(values, field.type) for values, field in zip(columns, struct_type)
    ]
    return pa.StructArray.from_arrays(arrays, fields=list(struct_type))


def with_struct_fields(
    df: DataFrame, struct: Column, struct_type: pa.StructType
) -> DataFrame:
    """Expand a struct into columns without letting filter pushdown evaluate it twice."""
    return df.drop(*struct_type.names).select("*", inline(array(struct)))


def unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
