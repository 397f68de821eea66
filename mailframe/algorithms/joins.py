"""Join helpers for skewed keys and for joining a small table to a large history table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    xxhash64,
)

# Caps the broadcast Bloom filter at 2**23 rows of two longs: 128 MiB, or about 3x as a hash table.
SIEVE_WORDS = 2**23

_MAX_PARTITIONS = 2**31 - 1


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to a lookup table just aggregated by `keys`, allowing AQE skew join handling.

    AQE splits a skewed partition only if both sides of the join read directly from a shuffle, and
    an aggregate on the join keys is not shuffled again. The coalesce moves no rows; it only
    discards the lookup's known output partitioning.
    """
    return df.join(lookup.coalesce(_MAX_PARTITIONS), keys, how)


def bloom_prefilter(df: DataFrame, keys_df: DataFrame, keys: list[str]) -> DataFrame:
    """Drop most rows whose keys are not in `keys_df`, without shuffling `df`.

    There are no false negatives, but false positives are possible, so an exact join must follow.
    """
    return split_by_bloom_filter(df, keys_df, keys)[0]


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, keys: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose keys may be in `keys_df` and rows whose keys definitely are not.

    Uses a single-hash Bloom filter and broadcasts only its non-zero words: at most one per key, and
    never more than SIEVE_WORDS. The false positive rate is 0.2% at a million keys and 17% at a
    hundred million. `keys_df` is evaluated more than once, so pass a materialized DataFrame.
    """
    word, bit = _bloom_bit_position(xxhash64(*keys))
    bitmap = keys_df.groupBy(word.alias("_word")).agg(bit_or(bit).alias("_bits"))
    is_set = (word == bitmap["_word"]) & (bit.bitwiseAND(bitmap["_bits"]) != 0)
    return tuple(
        df.join(broadcast(bitmap), is_set, how) for how in ("left_semi", "left_anti")
    )


def anti_join_history(df: DataFrame, history: DataFrame, keys: list[str]) -> DataFrame:
    """Run an exact anti-join that scans a large `history` but shuffles only candidate matches.

    The keys of `df` are evaluated more than once, so materialize it if it is expensive to compute.
    """
    return df.join(bloom_prefilter(history.select(*keys), df, keys), keys, "left_anti")


def exclude_keys(history: DataFrame, keys_df: DataFrame, keys: list[str]) -> DataFrame:
    """Drop rows of a large `history` whose keys are in `keys_df`, shuffling only candidate matches.

    `keys_df` is evaluated more than once, so pass a materialized DataFrame.
    """
    candidates, unmatched = split_by_bloom_filter(history, keys_df, keys)
    return unmatched.unionByName(candidates.join(keys_df, keys, "left_anti"))


def build_pruning_filter(df: DataFrame, column: str, max_values: int = 2_000) -> Column:
    """Build a predicate matching all rows of `df`, for data skipping on a table sorted by `column`.

    Returns an IN filter on the distinct values of `column`, which must be non-null, or a literal
    true if there are more than `max_values`.
    """
    values = [value for (value,) in df.select(column).distinct().take(max_values + 1)]
    return col(column).isin(values) if len(values) <= max_values else lit(True)


def _bloom_bit_position(key_hash: Column) -> tuple[Column, Column]:
    word = shiftright(key_hash, 6).bitwiseAND(SIEVE_WORDS - 1)
    bit = call_function(
        "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    return word, bit
