"""Cluster messages into topics and track each topic's monthly share."""

from math import ceil

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    desc,
    explode,
    greatest,
    lit,
    pmod,
    regexp_replace,
    row_number,
    size,
    sort_array,
    split,
    struct,
    xxhash64,
)

from mailframe.algorithms.joins import join_lookup
from mailframe.functions.categories import RECRUITER
from mailframe.functions.text import extract_letter_tokens, strip_markup
from mailframe.functions.times import month_start
from mailframe.learning.clusters import (
    DIMENSIONS,
    materialize_count_vectors,
    assign_clusters,
)
from mailframe.operators.addresses import senders
from mailframe.operators.volumes import filter_by_category
from mailframe.schemas import MESSAGE_KEY
from mailframe.sources.scratch import materialize

# A task that groups words by message holds nearly all of them in a hash table.
WORDS_PER_TASK = 2**19

# Matches URLs and line prefixes such as 'Re:' or a calendar entry's 'SUMMARY:'.
_BOILERPLATE_PATTERN = (
    r"(?m)https?://[^\s<>]*+|^(?:(?i:re|fwd?): *+)++|^[A-Z-]++:(?=\S)"
)


def compute_monthly_topics(
    messages: DataFrame,
    addresses: DataFrame,
    hosts: DataFrame,
    category: str = RECRUITER,
    topics: int = 6,
    seed: int = 1,
) -> DataFrame:
    """Run `cluster_topics_by_month` on the stored messages sent by hosts in `category`."""
    sent_by_category = senders(filter_by_category(addresses, hosts, category))
    return cluster_topics_by_month(
        messages.join(sent_by_category, MESSAGE_KEY, "left_semi"),
        MESSAGE_KEY,
        topics,
        seed,
    )


def cluster_topics_by_month(
    messages: DataFrame, keys: list[str], topics: int, seed: int = 1
) -> DataFrame:
    """Cluster messages, identified by `keys`, into topics and aggregate them by arrival month.

    Returns one row per observed month and topic, with its `top_words`, `num_messages` and `share`
    of the month. Undated messages get a null month, and messages with no words get a null topic.
    """
    lines = materialize(_tokenize_lines(messages, keys))
    num_partitions = _estimate_num_partitions(lines)
    word_weights = materialize(_compute_word_weights(lines, keys, num_partitions))
    vectors = materialize_count_vectors(
        _sum_term_weights(word_weights, keys, num_partitions),
        keys,
        F.sum("count").alias("substance"),
    )
    assignments = assign_clusters(
        vectors, topics, seed, weight="substance", trial_factor=4
    )
    assignments = materialize(
        assignments.select(*keys, col("cluster_id").alias("topic_id"))
    )

    month_total = F.sum("num_messages").over(Window.partitionBy("month_start"))
    return (
        messages.groupBy(*keys)
        .agg(F.min(month_start("internal_date")).alias("month_start"))
        .join(assignments, keys, "left")
        .groupBy("month_start", "topic_id")
        .agg(count("*").alias("num_messages"))
        .withColumn("share", col("num_messages") / month_total)
        .join(
            _select_top_words(
                word_weights.join(
                    _repartition_by_message(assignments, keys, num_partitions), keys
                )
            ),
            "topic_id",
            "left",
        )
        .select("month_start", "topic_id", "top_words", "num_messages", "share")
    )


def _tokenize_lines(messages: DataFrame, keys: list[str]) -> DataFrame:
    """Return each message line's hash (`line`) and its distinct `words`, excluding stop words."""
    text = strip_markup(concat_ws("\n", "subject", "body"))
    stop_words = lit(StopWordsRemover.loadDefaultStopWords("english"))
    return (
        messages.select(
            *keys, explode(split(regexp_replace(text, _BOILERPLATE_PATTERN, " "), "\n"))
        )
        .select(*keys, extract_letter_tokens(col("col")).alias("words"))
        .select(
            *keys, xxhash64("words").alias("line"), array_except("words", stop_words)
        )
        .toDF(*keys, "line", "words")
    )


def _estimate_num_partitions(lines: DataFrame) -> int | None:
    """Return a partition count based on word count, or None if the default parallelism suffices.

    Spark sizes partitions by compressed bytes, which greatly underestimates the words' memory use.
    """
    num_words = lines.agg(F.sum(greatest(size("words"), lit(1)))).first()[0] or 0
    num_partitions = ceil(num_words / WORDS_PER_TASK)
    return (
        num_partitions
        if num_partitions > lines.sparkSession.sparkContext.defaultParallelism
        else None
    )


def _repartition_by_message(
    df: DataFrame, keys: list[str], num_partitions: int | None
) -> DataFrame:
    """Repartition by message key if a count is given, for reuse by later aggregations and joins."""
    return df.repartition(num_partitions, *keys) if num_partitions else df


def _compute_word_weights(
    lines: DataFrame, keys: list[str], num_partitions: int | None
) -> DataFrame:
    """Weight each message's words. A line shared by n messages, such as a footer, has weight 1/n."""
    line_frequencies = (
        _repartition_by_message(lines.select(*keys, "line"), keys, num_partitions)
        .groupBy("line")
        .agg(count_distinct(*keys).alias("sharers"))
    )
    return (
        _repartition_by_message(
            join_lookup(lines.filter(size("words") > 0), line_frequencies, ["line"]),
            keys,
            num_partitions,
        )
        .select(*keys, explode("words").alias("word"), "sharers")
        .groupBy(*keys, "word")
        .agg((1 / F.min("sharers")).alias("weight"))
    )


def _sum_term_weights(
    word_weights: DataFrame, keys: list[str], num_partitions: int | None
) -> DataFrame:
    """Hash words to terms and sum their weights into a `count` per message and `term`."""
    term = pmod(F.hash("word"), lit(DIMENSIONS)).alias("term")
    hashed = _repartition_by_message(
        word_weights.select(*keys, term, "weight"), keys, num_partitions
    )
    term_weights = hashed.groupBy(*keys, "term").agg(F.sum("weight").alias("count"))
    # K-means initialization depends on how the vectors are partitioned. The coalesce hides this
    # partitioning from the planner, so Spark partitions them by size rather than by `num_partitions`.
    return term_weights.coalesce(num_partitions) if num_partitions else term_weights


def _select_top_words(word_weights: DataFrame, top_n: int = 8) -> DataFrame:
    """Return the top words per topic, ranked by their weight and exclusivity to that topic."""
    exclusivity = col("weight") / F.sum("weight").over(Window.partitionBy("word"))
    rank_window = Window.partitionBy("topic_id").orderBy(desc("score"), "word")
    ranked_words = sort_array(collect_list(struct("rank", "word")))["word"]
    return (
        word_weights.groupBy("topic_id", "word")
        .agg(F.sum("weight").alias("weight"))
        .withColumn("score", F.round(col("weight") * exclusivity * exclusivity, 9))
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= top_n)
        .groupBy("topic_id")
        .agg(array_join(ranked_words, ", ").alias("top_words"))
    )
