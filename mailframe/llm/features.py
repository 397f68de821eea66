"""Featurize texts as averaged bags of hashed features."""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from mailframe.llm.batches import text_ranges
from mailframe.llm.words import (
    Ragged,
    hash_strings,
    index_ranges,
    splitmix64,
    lengths_to_offsets,
    split_words,
)

_TRAINING_SLICE_BYTES = 2**19


@dataclass(frozen=True)
class Sparse:
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray | float
    shape: tuple[int, int]

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, self.values * vector[self.rows], self.shape[1])

    def with_column(self, column: np.ndarray) -> "Sparse":
        n_rows, n_cols = self.shape
        new_entries = np.arange(n_rows), np.full(n_rows, n_cols), column
        entries = map(np.append, (self.rows, self.columns, self.values), new_entries)
        return Sparse(*entries, shape=(n_rows, n_cols + 1))


@dataclass(frozen=True)
class Bags:
    """A text-feature matrix, factored into a text-word matrix and a word-feature matrix.

    Each word has dozens of features, which are stored only once however many texts contain it.
    """

    text_words: Sparse
    word_features: Sparse
    sizes: np.ndarray

    @classmethod
    def of(cls, words: Ragged, word_features: Sparse, padding: float) -> "Bags":
        """Build bags, adding `padding` to each size so one word cannot dominate a short text."""
        shape = (len(words), word_features.shape[0])
        keys, counts = np.unique(words.owners << 32 | words.values, return_counts=True)
        text_words = Sparse(
            keys >> 32, keys & 0xFFFFFFFF, counts.astype(np.float32), shape
        )
        sizes = text_words.times(np.bincount(word_features.rows, minlength=shape[1]))
        return cls(text_words, word_features, sizes + padding)

    def average(self, feature_values: np.ndarray) -> np.ndarray:
        """Return the mean of `feature_values` over the features of each text."""
        return (
            self.text_words.times(self.word_features.times(feature_values)) / self.sizes
        )

    def spread(self, text_values: np.ndarray, totals: np.ndarray) -> None:
        """Distribute each text's value over its features' `totals` (the transpose of `average`)."""
        self._add_words(
            self.text_words.transposed_times(text_values / self.sizes), totals
        )

    def count_presence(self, text_mask: np.ndarray, totals: np.ndarray) -> None:
        """Add the selected texts' feature counts to `totals`, counting each word once per text."""
        self._add_words(
            replace(self.text_words, values=1.0).transposed_times(text_mask), totals
        )

    def only_features(self, feature_ids: np.ndarray) -> Sparse:
        """Return the unfactored text-feature matrix of averages, restricted to `feature_ids`."""
        by_word = self.word_features
        by_text = self.text_words
        feature_to_column = np.full(by_word.shape[1], -1, np.int32)
        feature_to_column[feature_ids] = np.arange(len(feature_ids))
        columns = feature_to_column[by_word.columns]
        word_ids = by_word.rows[columns >= 0]
        columns = columns[columns >= 0]
        counts = np.bincount(word_ids, minlength=by_word.shape[0])

        expanded = index_ranges(
            lengths_to_offsets(counts)[by_text.columns], counts[by_text.columns]
        )
        columns = columns[np.argsort(word_ids, kind="stable")][expanded.values]
        cells = pc.dictionary_encode(by_text.rows[expanded.owners] << 32 | columns)
        totals = np.bincount(cells.indices.to_numpy(), by_text.values[expanded.owners])
        rows, columns = np.divmod(cells.dictionary.to_numpy(), 2**32)
        return Sparse(
            rows,
            columns,
            totals / self.sizes[rows],
            (len(self.sizes), len(feature_ids)),
        )

    def _add_words(self, word_values: np.ndarray, totals: np.ndarray) -> None:
        by_word = self.word_features
        np.add.at(
            totals, by_word.columns, word_values.astype(totals.dtype)[by_word.rows]
        )


Featurizer = Callable[[pa.StringArray], Bags]


def featurize_in_slices(
    featurize: Featurizer, texts: pa.StringArray
) -> Iterator[tuple[slice, Bags]]:
    return (
        (batch, featurize(texts[batch]))
        for batch in text_ranges(texts, _TRAINING_SLICE_BYTES)
    )


def count_features_by_class(
    featurize: Featurizer, texts: pa.StringArray, labels: np.ndarray
) -> np.ndarray:
    """Count feature occurrences per class, as an array of shape (n_classes, n_features)."""
    totals = np.zeros(
        (labels.max() + 1, featurize(texts[:1]).word_features.shape[1]), np.float32
    )
    for batch, bags in featurize_in_slices(featurize, texts):
        for label, class_totals in enumerate(totals):
            bags.count_presence(labels[batch] == label, class_totals)
    return totals


def log_count_ratio(
    pos_counts: np.ndarray, neg_counts: np.ndarray, prior_count: float = 4.0
) -> np.ndarray:
    """Return each feature's smoothed log-count ratio. Rare features are shrunk toward zero."""
    pos_fraction = (pos_counts.sum() + 1) / (pos_counts.sum() + neg_counts.sum() + 2)
    return np.log(
        (pos_counts / pos_fraction + prior_count)
        / (neg_counts / (1 - pos_fraction) + prior_count)
    )


def top_positive_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of up to `k` of the largest positive scores."""
    positive = np.flatnonzero(scores > 0)
    return positive[np.argsort(-scores[positive], kind="stable")[:k]]


def build_feature_matrix(
    featurize: Featurizer, texts: pa.StringArray, feature_ids: np.ndarray
) -> Sparse:
    """Build the text-feature matrix for `feature_ids` in slices, to avoid holding all features."""
    entries = []
    for batch, bags in featurize_in_slices(featurize, texts):
        matrix = bags.only_features(feature_ids)
        entries.append((matrix.rows + batch.start, matrix.columns, matrix.values))
    return Sparse(
        *map(np.concatenate, zip(*entries)), shape=(len(texts), len(feature_ids))
    )


def normalize_words(vocabulary: pa.StringArray) -> pa.StringArray:
    """Lowercase words and strip leading and trailing ASCII punctuation."""
    return pc.ascii_trim(
        pc.utf8_lower(vocabulary), r"""!"#$%&'()*+,-./:;<=>?@[\]^_`{|}~"""
    )


def hash_to_bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return ((hashes >> 32) * np.uint64(buckets) >> 32).astype(np.int64)


def subword_bags(
    texts: pa.StringArray, ngram_sizes: range, buckets: int, padding: float
) -> Bags:
    """Build bags of each word and the character n-grams of `<word>`, for n in `ngram_sizes`."""
    vocabulary, words = split_words(texts)
    normalized = normalize_words(vocabulary).dictionary_encode()
    words = Ragged(normalized.indices.to_numpy()[words.values], words.offsets)

    marked = _add_boundary_markers(normalized.dictionary)
    char_to_word = np.repeat(np.arange(len(marked)), pc.utf8_length(marked).to_numpy())
    word_ids = [np.arange(len(marked))]
    hashes = [hash_strings(marked)]
    for size, ngrams in _ngram_hashes(
        "".join(marked.to_numpy(zero_copy_only=False)), ngram_sizes
    ):
        within_word = char_to_word[: len(ngrams)] == char_to_word[size - 1 :]
        word_ids.append(char_to_word[size - 1 :][within_word])
        hashes.append(ngrams[within_word])
    features = np.concatenate([hash_to_bucket(chunk, buckets) for chunk in hashes])
    word_features = Sparse(
        np.concatenate(word_ids), features, 1.0, (len(marked), buckets)
    )
    return Bags.of(words, word_features, padding)


def bags_to_score(
    texts: pa.StringArray,
    ngram_sizes: range,
    buckets: int,
    padding: float,
    window_size: int = 2**19,
) -> Bags:
    """Build bags with the same averages as `subword_bags`, for a slice that may be one huge text.

    An oversized text is accumulated `window_size` characters at a time into one count per bucket.
    """
    if len(texts) != 1 or texts.nbytes <= window_size:
        return subword_bags(texts, ngram_sizes, buckets, padding)
    counts = np.zeros(buckets)
    chunk_or_long_word = re.compile(
        rf".{{1,{window_size}}}(?!\S)|\s?(\S+)", re.ASCII | re.DOTALL
    )
    for match in chunk_or_long_word.finditer(texts[0].as_py()):
        if match[1] is None:
            bags = subword_bags(pa.array([match[0]]), ngram_sizes, buckets, 0)
            word_counts = bags.text_words.transposed_times(np.ones(1))
            counts += bags.word_features.transposed_times(word_counts)
        else:
            for hashes in _hashes_by_window(match[1], ngram_sizes, window_size):
                np.add.at(counts, hash_to_bucket(hashes, buckets), 1.0)

    features = np.flatnonzero(counts)
    zero_index = np.zeros(1, int)
    word_features = Sparse(
        np.zeros_like(features), features, counts[features], (1, buckets)
    )
    return Bags(
        Sparse(zero_index, zero_index, 1.0, (1, 1)),
        word_features,
        counts.sum(keepdims=True) + padding,
    )


def _hashes_by_window(
    word: str, ngram_sizes: range, window_size: int
) -> Iterator[np.ndarray]:
    """Yield the feature hashes of one word, one window at a time.

    Windows overlap, and each n-gram is counted only in the window where it starts.
    """
    marked = _add_boundary_markers(normalize_words(pa.array([word])))
    yield hash_strings(marked)
    text = marked[0].as_py()
    for start in range(0, len(text), window_size):
        for _, ngrams in _ngram_hashes(
            text[start : start + window_size + ngram_sizes.stop], ngram_sizes
        ):
            yield ngrams[:window_size]


def _add_boundary_markers(words: pa.StringArray) -> pa.StringArray:
    return pc.binary_join_element_wise("<", words, ">", "")


def _ngram_hashes(text: str, ngram_sizes: range) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each n-gram size with the hashes of the n-grams at every start position."""
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    hashes = np.zeros(len(code_points) + 1, np.uint64)
    for size in range(1, ngram_sizes.stop):
        hashes = splitmix64(hashes[:-1] + code_points[size - 1 :])
        if size in ngram_sizes:
            yield size, hashes
