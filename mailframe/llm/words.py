"""Words and word n-grams for a batch of texts, stored as flat arrays."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


@dataclass(frozen=True)
class Ragged:
    """An array of variable-length rows. Row i is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def rows(self) -> list[np.ndarray]:
        return np.split(self.values, self.offsets[1:])[:-1]

    def totals(self, weights: np.ndarray) -> np.ndarray:
        """Return the row sums of `weights`, an integer or boolean array aligned with `values`."""
        return np.diff(lengths_to_offsets(weights)[self.offsets])

    def distinct(self) -> "Ragged":
        """Return a copy with each row sorted and deduplicated."""
        sorted_rows = Ragged(self.values.copy(), self.offsets)
        for row in sorted_rows.rows():
            row.sort()
        is_first = np.ones(len(self.values), bool)
        is_first[1:] = sorted_rows.values[1:] != sorted_rows.values[:-1]
        is_first[self.offsets[:-1][self.lengths > 0]] = True
        return Ragged(
            sorted_rows.values[is_first], lengths_to_offsets(is_first)[self.offsets]
        )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def index_ranges(starts: np.ndarray, lengths: np.ndarray) -> Ragged:
    """Return one row of consecutive indices for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return Ragged(
        np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1]), offsets
    )


def split_words(texts: pa.StringArray) -> tuple[pa.StringArray, Ragged]:
    """Split on ASCII whitespace and return the vocabulary and each text's indices into it."""
    parts = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(parts.values).to_numpy() > 0
    words = parts.values.filter(is_word).dictionary_encode()
    offsets = lengths_to_offsets(is_word)[parts.offsets.to_numpy()]
    return words.dictionary, Ragged(words.indices.to_numpy().astype(np.int64), offsets)


def hash_strings(strings: pa.StringArray) -> np.ndarray:
    values = strings.to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def dense_ids(keys: np.ndarray | pa.Array) -> np.ndarray:
    """Encode keys as consecutive ids from 0, in order of first appearance."""
    return pc.dictionary_encode(keys).indices.to_numpy().astype(np.int64)


def window_ids(words: Ragged, ngram_size: int) -> Ragged:
    """Encode each text's n-grams as integer ids that are collision-free within the batch."""
    return _fold_windows(
        Ragged(words.values + 1, words.offsets), ngram_size, _encode_pairs
    )


def window_hashes(vocabulary: pa.StringArray, words: Ragged, ngram_size: int) -> Ragged:
    """Hash each text's n-grams to 64-bit values that are stable across batches."""
    hashed = Ragged(hash_strings(vocabulary)[words.values], words.offsets)
    return _fold_windows(
        hashed, ngram_size, lambda acc, word_hash: splitmix64(acc) + word_hash
    )


def flag_repeated_words(words: Ragged, ngram_size: int) -> np.ndarray:
    """Flag words covered by an n-gram that occurs more than once in the same text."""
    ngrams = window_ids(words, ngram_size)
    ngram_keys = _encode_pairs(ngrams.values, ngrams.owners)
    order = np.argsort(ngram_keys)
    duplicates = np.flatnonzero(np.diff(ngram_keys[order]) == 0)
    starts = index_ranges(words.offsets[:-1], ngrams.lengths).values
    duplicate_starts = starts[order[np.concatenate([duplicates, duplicates + 1])]]
    flags = np.zeros(len(words.values), bool)
    for shift in range(ngram_size):
        flags[duplicate_starts + shift] = True
    return flags


def _encode_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Encode each pair of non-negative integers as one id, reindexing `first` if it would overflow."""
    base = int(second.max(initial=0)) + 1
    return (
        first if first.max(initial=0) < 2**62 // base else dense_ids(first)
    ) * base + second


def _fold_windows(words: Ragged, ngram_size: int, combine: Callable) -> Ragged:
    """Reduce each n-gram with `combine`. Short non-empty texts yield one zero-padded n-gram."""
    counts = np.maximum(words.lengths - ngram_size + 1, words.lengths > 0)
    starts = index_ranges(words.offsets[:-1], counts)
    remaining = np.repeat(words.offsets[1:], counts) - starts.values
    acc = words.values[starts.values]
    for shift in range(1, ngram_size):
        next_words = words.values.take(starts.values + shift, mode="clip")
        acc = combine(acc, next_words * (remaining > shift))
    return Ragged(acc, starts.offsets)
