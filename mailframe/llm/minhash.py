"""b-bit MinHash sketches of word shingles (Li and König, WWW 2010).

A text's MinHash values are used in two ways. LSH banding turns them into bucket keys, and similar
texts share at least one key with high probability. Their low bits are also packed into a signature
of a few 64-bit words, from which similarity is estimated with a popcount.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from mailframe.llm.batches import struct_array
from mailframe.llm.words import (
    Ragged,
    dense_ids,
    splitmix64,
    lengths_to_offsets,
    split_words,
    window_hashes,
    window_ids,
)

SKETCH = pa.struct(
    {
        "n_shingles": pa.int64(),
        "set_digest": pa.binary(),
        "buckets": pa.list_(pa.int64()),
        "signature": pa.list_(pa.int64()),
    }
)
_MATRIX_CELLS = 2**22


@dataclass(frozen=True)
class MinHash:
    """Near-duplicate detection over words split on ASCII whitespace, with A-Z lowercased.

    Each text is represented by its distinct shingles of `shingle_words` words. A shorter text has
    one shingle, and a text without words has none. Two texts are near duplicates if the Jaccard
    similarity of their sets is at least `threshold`. For a pair exactly at the threshold, banding
    and signature filtering each have a false negative rate of at most `miss_chance`.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    hashes: int = 256
    bits: int = 2
    miss_chance: float = 5e-6

    def __post_init__(self):
        if self.bits not in (1, 2, 4, 8) or self.hashes * self.bits % 64:
            raise ValueError(
                "Keep 1, 2, 4 or 8 bits of each minimum, and fill whole 64-bit words."
            )
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "The threshold must be in (0, 1], and a shingle needs a word."
            )

    @property
    def band_rows(self) -> int:
        """The most rows per band that satisfy `miss_chance`, which minimizes false positives."""
        return max(
            rows
            for rows in range(1, self.hashes + 1)
            if rows == 1
            or (1 - self.threshold**rows) ** (self.hashes // rows) <= self.miss_chance
        )

    @property
    def min_estimate(self) -> float:
        """The lowest similarity estimate expected for a true near duplicate, given `miss_chance`."""
        p_match = self.threshold + (1 - self.threshold) / 2**self.bits
        n = self.hashes
        pmf = (
            math.comb(n, k) * p_match**k * (1 - p_match) ** (n - k)
            for k in range(n + 1)
        )
        min_matches = sum(cdf <= self.miss_chance for cdf in accumulate(pmf))
        return self._corrected(min_matches - 0.5)

    def shingles(self, texts: pa.StringArray) -> Ragged:
        """Return each text's distinct shingles as sorted 64-bit hashes."""
        return window_hashes(
            *split_words(pc.ascii_lower(texts)), self.shingle_words
        ).distinct()

    def sketch(self, texts: pa.StringArray) -> pa.StructArray:
        """Return each text's shingle count, set digest and, if non-empty, buckets and signature."""
        shingle_sets = self.shingles(texts)
        min_hashes = self._minima(shingle_sets)

        def to_list_array(matrix: np.ndarray) -> pa.ListArray:
            offsets = lengths_to_offsets((shingle_sets.lengths > 0) * len(matrix))
            return pa.ListArray.from_arrays(offsets, matrix.T.ravel().view(np.int64))

        digests = [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets.rows()]
        buckets = to_list_array(self._buckets(min_hashes))
        signatures = to_list_array(self._pack(min_hashes))
        return struct_array(SKETCH, shingle_sets.lengths, digests, buckets, signatures)

    def signature_matrix(self, signatures: pa.ListArray) -> np.ndarray:
        return (
            signatures.flatten().to_numpy().view(np.uint64).reshape(len(signatures), -1)
        )

    def estimate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity from packed signatures, correcting for random collisions."""
        mismatches = left ^ right
        for shift in (1, 2, 4)[: self.bits.bit_length() - 1]:
            mismatches |= mismatches >> shift
        mismatches &= np.uint64((2**64 - 1) // (2**self.bits - 1))
        return self._corrected(
            self.hashes - np.bitwise_count(mismatches).sum(-1, np.int32)
        )

    def confirm(self, texts: pa.StringArray) -> np.ndarray:
        """Flag the pairs in a small batch whose exact Jaccard similarity meets the threshold."""
        _, words = split_words(pc.ascii_lower(texts))
        shingle_sets = window_ids(words, self.shingle_words).distinct()
        shingle_ids = dense_ids(shingle_sets.values)
        is_shared = np.bincount(shingle_ids) > 1
        mask = is_shared[shingle_ids]
        rows = shingle_sets.owners[mask]
        columns = (np.cumsum(is_shared) - 1)[shingle_ids[mask]]

        intersection = np.zeros((len(shingle_sets), len(shingle_sets)), np.int64)
        n_shared = is_shared.sum()
        chunk_size = max(_MATRIX_CELLS // len(shingle_sets), 1)
        for start in range(0, n_shared, chunk_size):
            in_chunk = (columns >= start) & (columns < start + chunk_size)
            incidence = np.zeros(
                (len(shingle_sets), min(chunk_size, n_shared - start)), np.float32
            )
            incidence[rows[in_chunk], columns[in_chunk] - start] = 1
            intersection += (incidence @ incidence.T).astype(np.int64)
        union = np.add.outer(shingle_sets.lengths, shingle_sets.lengths) - intersection
        ratio = Fraction(self.threshold).limit_denominator()
        return (intersection > 0) & (
            ratio.denominator * intersection >= ratio.numerator * union
        )

    def _corrected(self, n_matches):
        p_collision = 0.5**self.bits
        return (n_matches / self.hashes - p_collision) / (1 - p_collision)

    def _minima(self, shingle_sets: Ragged) -> np.ndarray:
        """Return a (hashes, non-empty sets) MinHash matrix, permuting with odd multipliers."""
        seeds = splitmix64(np.arange(1, self.hashes + 1, dtype=np.uint64))
        shingles = splitmix64(shingle_sets.values).astype(np.uint32)
        starts = shingle_sets.offsets[:-1][shingle_sets.lengths > 0]
        min_hashes = np.empty((self.hashes, len(starts)), np.uint32)
        permuted = np.empty_like(shingles)
        for multiplier, row in zip(seeds.astype(np.uint32) | 1, min_hashes):
            np.minimum.reduceat(
                np.multiply(shingles, multiplier, out=permuted), starts, out=row
            )
        # The low bits of a product are poorly mixed, so rehash each minimum.
        return splitmix64(min_hashes + seeds[:, None])

    def _buckets(self, min_hashes: np.ndarray) -> np.ndarray:
        band_rows = self.band_rows
        n_bands = self.hashes // band_rows
        return (
            min_hashes[: n_bands * band_rows]
            .reshape(n_bands, band_rows, min_hashes.shape[1])
            .sum(axis=1)
        )

    def _pack(self, min_hashes: np.ndarray) -> np.ndarray:
        shifts = np.arange(0, 64, self.bits, dtype=np.uint64)[:, None]
        shape = self.hashes // len(shifts), len(shifts), min_hashes.shape[1]
        low_bits = min_hashes.reshape(shape) & np.uint64(2**self.bits - 1)
        return np.bitwise_or.reduce(low_bits << shifts, axis=1)
