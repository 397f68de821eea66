"""An inverted index for word and phrase search over stored mail without scanning message bodies.

The index is a separate store. Each update writes one file per message key range, sorted by term
and key, so a search reads only the pages that contain its terms.
"""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_distinct,
    explode,
    flatten,
    get,
    inline,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, BooleanType

from mailframe.algorithms.joins import (
    bloom_prefilter,
    split_by_bloom_filter,
    exclude_keys,
)
from mailframe.functions.charsets import decode_header
from mailframe.schemas import INT, MESSAGE_KEY, MESSAGE_KEY_TYPES, MESSAGES, TEXT, Table
from mailframe.sources.key_index import KeyIndex
from mailframe.sources.scratch import materialize, short_lived_scratch
from mailframe.sources.store import MailStore
from mailframe.sources.tables import Period, read_parquet

# A message has one or two postings per term, exactly one of which has `is_first` set.
POSTINGS = Table.of(
    "postings",
    term=TEXT,
    **MESSAGE_KEY_TYPES,
    field=TEXT,
    positions=ArrayType(INT),
    is_first=BooleanType(),
)
# Includes messages with no terms, so that they are not reprocessed.
INDEXED_MESSAGES = Table.of("indexed_messages", **MESSAGE_KEY_TYPES)

# While a task sorts them, postings take about 20 times the size of the source text.
TEXT_BYTES_PER_TASK = 12 * 2**20

_FIELDS = ("subject", "body")
_TERM = r"[\p{L}\p{M}\p{N}]+"
_BOOKMARK_READER = "whole_folders"


def update_index(store: MailStore, root: str, period: Period = Period()) -> MailStore:
    """Add the store's unindexed messages within `period` to the index at `root`, in one commit.

    Folders fully indexed by an earlier run are skipped. If the store has since been rewritten,
    e.g. by a purge, the same commit removes deleted messages from the index, regardless of
    `period`. Their terms remain in the files of earlier index versions.
    """
    index = MailStore.open_or_create(store.spark, root)
    with short_lived_scratch(store.spark), index.transaction():
        index.declare(POSTINGS, INDEXED_MESSAGES)
        bookmark = index.bookmark(INDEXED_MESSAGES, _BOOKMARK_READER)
        folders = store.paths(MESSAGES)
        is_append_only = (
            bookmark and not bookmark.unread and set(bookmark.note) <= set(folders)
        )
        if index.paths(INDEXED_MESSAGES) and not is_append_only:
            _drop_deleted(index, store.read(MESSAGES))
        if pending_folders := [
            folder for folder in folders if not bookmark or folder not in bookmark.note
        ]:
            _index_new_messages(
                index,
                read_parquet(store.spark, MESSAGES, *pending_folders, period=period),
            )
        if period == Period():
            index.set_bookmark(INDEXED_MESSAGES, _BOOKMARK_READER, folders)
        index.merge_recent(INDEXED_MESSAGES)
        index.merge_recent(
            POSTINGS, combine=lambda df: df.orderBy("term", *MESSAGE_KEY)
        )
    return index


def find(index: MailStore, phrase: str) -> DataFrame:
    """Return the keys of messages whose subject or body contains the phrase's terms consecutively.

    Matching is case-insensitive and ignores separators between terms.
    """
    terms = index.spark.range(1).select(_tokenize(lit(phrase))).first()[0]
    if not terms:
        raise ValueError(f"There is no word to search for in {phrase!r}.")
    offsets = F.filter(
        lit(list(range(len(terms)))), lambda i: lit(terms)[i] == col("term")
    )
    return (
        index.read(POSTINGS)
        .filter(col("term").isin(terms))
        .withColumn("offset", explode(offsets))
        .select(*MESSAGE_KEY, "field", "offset", explode("positions").alias("position"))
        .groupBy(*MESSAGE_KEY, "field", col("position") - col("offset"))
        .count()
        .filter(col("count") == len(terms))
        .select(*MESSAGE_KEY)
        .distinct()
    )


def compute_term_statistics(index: MailStore) -> DataFrame:
    """Return the message, account and occurrence counts and the sum of positions for each term."""
    position_sum = aggregate(
        "positions", lit(0).cast("long"), lambda acc, position: acc + position
    )
    # For indexes written without `is_first`, fall back to counting distinct message keys.
    fallback_key = when(col("is_first").isNull(), struct(*MESSAGE_KEY))
    per_account = (
        index.read(POSTINGS)
        .groupBy("term", "account", fallback_key)
        .agg(
            coalesce(F.sum(col("is_first").cast("long")), lit(1)).alias("num_messages"),
            F.sum(size("positions")).alias("num_occurrences"),
            F.sum(position_sum).alias("position_sum"),
        )
    )
    return per_account.groupBy("term").agg(
        F.sum("num_messages").alias("num_messages"),
        count_distinct("account").alias("num_accounts"),
        *(
            F.sum(metric).alias(metric)
            for metric in ("num_occurrences", "position_sum")
        ),
    )


def build_postings(messages: DataFrame) -> DataFrame:
    """Build POSTINGS rows from decoded subjects and full bodies, in index order, with one shuffle.

    The text is shuffled because it is much smaller than its postings. Its size is measured first
    to choose a partition count that lets each task sort in memory.
    """
    text_bytes = (
        messages.agg(F.sum(octet_length(concat_ws(" ", *_FIELDS)))).first()[0] or 0
    )
    parallelism = messages.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        1, min(parallelism, text_bytes // 2**20), ceil(text_bytes / TEXT_BYTES_PER_TASK)
    )
    occurrences = (
        messages.select(
            *MESSAGE_KEY, decode_header(col("subject")).alias("subject"), "body"
        )
        .repartitionByRange(num_partitions, *MESSAGE_KEY)
        .groupBy(*MESSAGE_KEY)
        .agg(*(collect_list(field).alias(field) for field in _FIELDS))
        .select(
            *MESSAGE_KEY,
            sort_array(concat(*map(_term_occurrences, _FIELDS))).alias("occurrences"),
        )
    )
    return _occurrences_to_postings(occurrences).sortWithinPartitions(
        "term", *MESSAGE_KEY
    )


def _index_new_messages(index: MailStore, messages: DataFrame) -> None:
    """Index new messages, joining bodies only where the Bloom filters are inconclusive."""
    key_index = KeyIndex(index, INDEXED_MESSAGES, any_spelling=False)
    with key_index.lookup(messages.select(*MESSAGE_KEY)) as flagged_keys:
        flagged_keys = materialize(flagged_keys)
    new_keys = flagged_keys.filter("is_new")
    existing_keys = flagged_keys.filter("NOT is_new")
    if not new_keys.isEmpty():
        maybe_new, definitely_new = split_by_bloom_filter(
            bloom_prefilter(messages, new_keys, MESSAGE_KEY), existing_keys, MESSAGE_KEY
        )
        index.append(
            POSTINGS,
            build_postings(
                definitely_new.unionByName(
                    maybe_new.join(new_keys, MESSAGE_KEY, "left_semi")
                )
            ),
        )
        index.append(INDEXED_MESSAGES, new_keys)


def _drop_deleted(index: MailStore, messages: DataFrame) -> None:
    """Remove deleted messages by key, without recomputing or reshuffling the remaining postings."""
    deleted_keys = materialize(
        index.read(INDEXED_MESSAGES).join(messages, MESSAGE_KEY, "left_anti")
    )
    if not deleted_keys.isEmpty():
        retained_postings = exclude_keys(
            index.read(POSTINGS), deleted_keys, MESSAGE_KEY
        )
        index.replace(
            POSTINGS, retained_postings.sortWithinPartitions("term", *MESSAGE_KEY)
        )
        index.replace(
            INDEXED_MESSAGES,
            exclude_keys(index.read(INDEXED_MESSAGES), deleted_keys, MESSAGE_KEY),
        )


def _tokenize(text: Column) -> Column:
    """Split text into lowercase tokens of Unicode letters, marks and numbers."""
    return transform(
        regexp_extract_all(text, lit(_TERM), 0), lambda token: lower(token)
    )


def _term_occurrences(field: str) -> Column:
    """Return the `term`, `field` and `position` of every token in a string array column."""

    def build_occurrence(term: Column, i: Column) -> Column:
        position = (i + 1).alias("position")
        return struct(term.alias("term"), lit(field).alias("field"), position)

    return flatten(
        transform(field, lambda text: transform(_tokenize(text), build_occurrence))
    )


def _occurrences_to_postings(messages: DataFrame) -> DataFrame:
    """Group each message's sorted `occurrences` into one posting per term and field."""
    occurrences = col("occurrences")

    def differs_from_previous(name: str, i: Column) -> Column:
        return ~occurrences[i][name].eqNullSafe(get(occurrences, i - 1)[name])

    def build_posting(start: Column, group_index: Column) -> Column:
        end = coalesce(get("starts", group_index + 1), size(occurrences))
        positions = transform(
            sequence(start, end - 1), lambda i: occurrences[i]["position"]
        )
        return struct(
            *(occurrences[start][name].alias(name) for name in ("term", "field")),
            positions.alias("positions"),
            differs_from_previous("term", start).alias("is_first"),
        )

    indices = transform(occurrences, lambda _, i: i)
    starts = F.filter(
        indices,
        lambda i: differs_from_previous("term", i) | differs_from_previous("field", i),
    )
    return (
        messages.withColumn("starts", starts)
        .select(*MESSAGE_KEY, inline(transform("starts", build_posting)))
        .select(*POSTINGS.columns)
    )
