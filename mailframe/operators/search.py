"""Keyword search over subjects and bodies, ranked by BM25."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_remove,
    avg,
    col,
    count,
    count_if,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    size,
    transform,
)

from mailframe.functions.text import subject_and_body
from mailframe.schemas import MESSAGE_KEY
from mailframe.sources.scratch import materialize

JOB_OFFER_TERMS = ("remote", "contract", "salary")


def keyword_search(
    messages: DataFrame,
    terms: Sequence[str] = JOB_OFFER_TERMS,
    k1: float = 1.2,
    b: float = 0.75,
) -> DataFrame:
    """Return messages containing any term as a token, with `num_terms` matched and a BM25 `score`.

    Tokens are case-insensitive ASCII alphanumeric sequences. The text is scanned once and
    reduced to per-message counts, so no tokens are shuffled.
    """
    if not terms or not all(term.isascii() and term.isalnum() for term in terms):
        raise ValueError(
            f"Search terms must be runs of ASCII letters and digits, not {terms!r}."
        )
    term_columns = {term.lower(): f"count_{term.lower()}" for term in terms}
    counts = materialize(_term_counts(messages, term_columns))

    corpus_stats = counts.agg(
        count("*").alias("size"),
        avg("length").alias("mean_length"),
        *(count_if(col(column) > 0).alias(column) for column in term_columns.values()),
    ).first()

    saturation = k1 * (1 - b + b * col("length") / (corpus_stats.mean_length or 1.0))
    score = sum(
        math.log(
            1
            + (corpus_stats.size - corpus_stats[column] + 0.5)
            / (corpus_stats[column] + 0.5)
        )
        * ((k1 + 1) * col(column) / (col(column) + saturation))
        for column in term_columns.values()
    )
    num_terms = sum((col(column) > 0).cast("int") for column in term_columns.values())
    return counts.filter(num_terms > 0).select(
        *MESSAGE_KEY, num_terms.alias("num_terms"), score.alias("score")
    )


def _term_counts(messages: DataFrame, term_columns: dict[str, str]) -> DataFrame:
    # A leading lookahead on the first character halves the cost of the scan.
    first_chars = "".join(term[0] + term[0].upper() for term in term_columns)
    pattern = rf"(?=[{first_chars}])(?<!\p{{Alnum}})(?i:{'|'.join(term_columns)})(?!\p{{Alnum}})"
    matches = regexp_extract_all(subject_and_body(), lit(pattern), 0)
    message_matches = messages.select(
        *MESSAGE_KEY,
        regexp_count(subject_and_body(), lit(r"\p{Alnum}+")).alias("length"),
        transform(matches, lambda token: lower(token)).alias("hits"),
    )
    term_frequencies = {
        column: size("hits") - size(array_remove("hits", term))
        for term, column in term_columns.items()
    }
    return message_matches.withColumns(term_frequencies).drop("hits")
