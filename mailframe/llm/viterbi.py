"""Streaming Viterbi tokenization of characters into vocabulary pieces.

The search tracks only the boundaries where a partially matched piece starts, so their number is
bounded by the maximum piece length. Each has a backpointer along its best path. At intervals of
that length, the paths are traced back to their latest common boundary. Later input cannot change
the pieces before that boundary, so they are emitted and released.

For a unigram vocabulary, the best path has the highest total score. Byte-pair encoding (BPE) scores
are merge ranks, so summing them is meaningless. However, a sequence of pieces is the BPE encoding
of its text if and only if every adjacent pair is the encoding of its own text (Berglund and van der
Merwe, 2023). Allowing only those transitions leaves a single path, which is that encoding.
"""

from collections.abc import Iterable, Iterator, Mapping
from functools import lru_cache

# A boundary is [position, piece ending here, backpointer to the previous boundary, path score].
# Plain lists are used because one is allocated per character.
_POSITION, _PIECE, _BEFORE, _SCORE = range(4)
Boundary = list
OpenPieces = list[tuple[str, Boundary]]


class PieceSearch:
    """Viterbi search over a vocabulary. Each out-of-vocabulary character becomes its own piece."""

    def __init__(self, scores: Mapping[str, float], scores_are_ranks: bool):
        self._scores = scores
        self._prefixes = {
            piece[:end] for piece in scores for end in range(1, len(piece) + 1)
        }
        self._longest = max(map(len, scores), default=1)
        self._unknown_score = min(scores.values(), default=0) - 10
        self._step = self._byte_pair_step if scores_are_ranks else self._unigram_step
        self._stay_apart = lru_cache(2**18)(self._survive_merging)

    def pieces(self, characters: Iterable[str]) -> Iterator[str]:
        """Yield the pieces on the best path once later input can no longer change them."""
        prefixes, step = self._prefixes, self._step
        committed = latest = [0, "", None, 0.0]
        window: OpenPieces = []
        for position, character in enumerate(characters, 1):
            window = [
                (extended, start)
                for text, start in window
                if (extended := text + character) in prefixes
            ]
            window.append((character, latest))
            latest = step(window, position)
            if position % self._longest == 0:
                common = _latest_common_boundary([start for _, start in window])
                yield from _pieces_between(committed, common)
                committed, common[_BEFORE] = common, None
        yield from _pieces_between(committed, latest)

    def _unigram_step(self, window: OpenPieces, position: int) -> Boundary:
        candidates = (
            [
                position,
                text,
                start,
                start[_SCORE] + self._scores.get(text, self._unknown_score),
            ]
            for text, start in window
            if text in self._scores or len(text) == 1
        )
        return max(candidates, key=lambda boundary: boundary[_SCORE])

    def _byte_pair_step(self, window: OpenPieces, position: int) -> Boundary:
        """Return the boundary of the only valid piece ending here, defaulting to the last character."""
        for text, start in window[:-1]:
            if text in self._scores and self._stay_apart(start[_PIECE], text):
                return [position, text, start, 0.0]
        return [position, *window[-1], 0.0]

    def _survive_merging(self, left: str, right: str) -> bool:
        """Return whether BPE encodes `left + right` as exactly these two pieces."""
        parts = list(left + right)
        get_rank = self._scores.get
        no_merge = float("-inf")
        while len(parts) > 1:
            ranks = [
                get_rank(first + second, no_merge)
                for first, second in zip(parts, parts[1:])
            ]
            if (best_rank := max(ranks)) == no_merge:
                break
            index = ranks.index(best_rank)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return parts == ([left, right] if left else [right])


def _latest_common_boundary(boundaries: list[Boundary]) -> Boundary:
    """Follow backpointers to the latest common ancestor of `boundaries`."""
    common = boundaries[0]
    for other in boundaries[1:]:
        while other is not common:
            if other[_POSITION] > common[_POSITION]:
                other = other[_BEFORE]
            else:
                common = common[_BEFORE]
    return common


def _pieces_between(start: Boundary, end: Boundary) -> list[str]:
    pieces = []
    while end is not start:
        pieces.append(end[_PIECE])
        end = end[_BEFORE]
    return pieces[::-1]
