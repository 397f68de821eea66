"""Per-document text statistics and the fixed quality rules based on them."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from mailframe.llm.batches import map_texts, struct_array, with_struct_fields
from mailframe.llm.words import (
    Ragged,
    dense_ids,
    lengths_to_offsets,
    flag_repeated_words,
    split_words,
)

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

BASE_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

_EXTRA_COUNTS = ["n_lines", "n_short_words", "n_capital_words", "n_marked_words"]
_COUNTS_TYPE = pa.struct(dict.fromkeys(BASE_COUNTS + _EXTRA_COUNTS, pa.int64()))
_WHITE_SPACE = " \t\n\v\f\r"


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Add full-text count columns (all 0 for null or empty text) and the `base_failed` flag.

    - `n_words` counts words split on ASCII whitespace, and `word_chars` counts their code points.
    - `n_symbols` counts the characters `#*$%&|<>`.
    - `n_lines` counts non-blank lines, and `n_dup_lines` those that duplicate an earlier line.
    - `n_repeat_words` counts words covered by a word trigram that occurs more than once.
    - `n_short_words` counts words of up to three code points, `n_capital_words` those with an
      uppercase letter, and `n_marked_words` those with a non-letter, such as a comma or a digit.
    - `base_failed` flags texts with fewer than 50 words or more than 50% repeated words.
    """
    stats_df = with_struct_fields(
        docs, map_texts(count_texts, _COUNTS_TYPE, "text"), _COUNTS_TYPE
    )
    n_words = col("n_words")
    n_repeat_words = col("n_repeat_words")
    failed = (n_words < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
    )
    return stats_df.withColumn("base_failed", failed)


def count_texts(texts: pa.StringArray) -> pa.StructArray:
    vocabulary, words = split_words(texts)

    def sum_per_text(word_values: pa.Array) -> np.ndarray:
        return words.totals(word_values.to_numpy(zero_copy_only=False)[words.values])

    lines = _lines_with_words(texts)
    return struct_array(
        _COUNTS_TYPE,
        words.lengths,
        sum_per_text(pc.utf8_length(vocabulary)),
        sum_per_text(pc.count_substring_regex(vocabulary, "[#*$%&|<>]")),
        lines.lengths - lines.distinct().lengths,
        words.totals(flag_repeated_words(words, 3)),
        lines.lengths,
        sum_per_text(pc.less_equal(pc.utf8_length(vocabulary), 3)),
        sum_per_text(pc.match_substring_regex(vocabulary, r"\p{Lu}")),
        sum_per_text(pc.match_substring_regex(vocabulary, r"[^\pL\pM]")),
    )


def _lines_with_words(texts: pa.StringArray) -> Ragged:
    lines = pc.split_pattern(texts, "\n")
    has_word = (
        pc.binary_length(pc.ascii_ltrim(lines.values, _WHITE_SPACE)).to_numpy() > 0
    )
    offsets = lengths_to_offsets(has_word)[lines.offsets.to_numpy()]
    return Ragged(dense_ids(lines.values)[has_word], offsets)
