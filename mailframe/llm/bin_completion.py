"""Bin completion (Korf, AAAI 2002): branch and bound over whole bins instead of single items.

Each step opens a bin with the largest remaining item and branches on its completions. Only
undominated completions are tried: those in which no subset could be swapped for one larger item. A
branch is pruned once its waste, plus a lower bound on the remaining waste, cannot beat the
incumbent. Incumbents come from best fit decreasing, run at the start and at the step limit.

Items are identified only by size, so duplicate items do not add branches. Sets of sizes are stored
as integer bitsets.
"""

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

Bin = tuple[int, ...]

_FEW = 3


@dataclass(frozen=True)
class Solution:
    """The item sizes in each bin. `is_optimal` is true if the bin count is proven minimal."""

    bins: list[Bin]
    is_optimal: bool


def complete_bins(
    sizes: Sequence[int],
    capacity: int,
    max_steps: int,
    incumbent: list[Bin] | None = None,
) -> Solution:
    """Pack all `sizes`, each from 1 to `capacity`, into no more bins than best fit or `incumbent`.

    `max_steps` only limits the search for a better packing. Every item is always packed.
    """
    best = min(
        filter(None, [best_fit(sizes, capacity), incumbent]), key=len, default=[]
    )
    search = _Search(sizes, capacity, max_steps)
    try:
        for bins in search.improvements(len(best)):
            best = bins
    except _StepLimitReached:
        remaining = Counter(sizes) - Counter(
            size for packed in search.path for size in packed
        )
        fallback = search.path + best_fit(remaining.elements(), capacity)
        best = min(best, fallback, key=len)
        return Solution(best, len(best) == search.fewest_possible)
    return Solution(best, True)


def best_fit(sizes: Iterable[int], capacity: int) -> list[Bin]:
    """Pack items by best fit decreasing: largest first, each into the fullest bin that fits it."""
    bins = []
    free_spaces = []
    bins_by_space = defaultdict(list)
    for size in sorted(sizes, reverse=True):
        index = bisect_left(free_spaces, size)
        if index == len(free_spaces):
            space, target_bin = capacity, []
            bins.append(target_bin)
        else:
            space = free_spaces[index]
            target_bin = bins_by_space[space].pop()
            if not bins_by_space[space]:
                del free_spaces[index]
        target_bin.append(size)
        if not bins_by_space[space - size]:
            insort(free_spaces, space - size)
        bins_by_space[space - size].append(target_bin)
    return list(map(tuple, bins))


class RemainingItems:
    """A multiset of the items that have not been packed yet."""

    def __init__(self, sizes: Iterable[int], capacity: int):
        self.capacity = capacity
        self.counts = [0] * (capacity + 1)
        # For each available size s, `present` has bit s set and `mirrored` has bit capacity - s.
        self.present = self.mirrored = 0
        for size, copies in Counter(sizes).items():
            self.put(size, copies)

    def put(self, size: int, copies: int = 1) -> None:
        if not self.counts[size]:
            self._flip(size)
        self.counts[size] += copies

    def take(self, size: int, copies: int = 1) -> None:
        self.counts[size] -= copies
        if not self.counts[size]:
            self._flip(size)

    def sums_up_to(self, limit: int) -> int:
        """Return a bitset of the reachable subset sums up to `limit`."""
        sums, mask = 1, _range_bitset(0, limit)
        for size in _iter_sizes_descending(self.present & mask):
            copies = min(self.counts[size], limit // size)
            multiplier = 1
            while copies:
                sums |= (sums << size * min(multiplier, copies)) & mask
                copies = max(copies - multiplier, 0)
                multiplier = 2 * multiplier
        return sums

    def dominates(self, completion: Bin, slack: int) -> bool:
        """Check whether a remaining item can replace a subset of `completion` or fit in `slack`."""
        sums = 1
        multi_item_sums = 0
        replacements = _range_bitset(1, slack)
        for size in completion:
            multi_item_sums |= (sums & ~1) << size
            sums |= sums << size
            replacements |= _range_bitset(size + 1, size + slack)
        for total in _iter_sizes_descending(multi_item_sums):
            replacements |= _range_bitset(total, total + slack)
        return bool(replacements & self.present)

    def least_waste(self) -> int:
        """Return a lower bound on the waste in bins with an item over half the capacity.

        The bound uses a fractional relaxation in which smaller items may be split across bins.
        """
        waste = carryover = 0
        for space in range(1, (self.capacity + 1) // 2):
            carryover += space * (
                self.counts[space] - self.counts[self.capacity - space]
            )
            if carryover < 0:
                waste, carryover = waste - carryover, 0
        return waste

    def _flip(self, size: int) -> None:
        self.present ^= 1 << size
        self.mirrored ^= 1 << self.capacity - size


class _StepLimitReached(Exception):
    """Raised when the search exceeds its step budget."""


class _Search:
    """A depth-first search whose `path` holds the bins completed so far."""

    def __init__(self, sizes: Sequence[int], capacity: int, max_steps: int):
        self.stock = RemainingItems(sizes, capacity)
        self.total = sum(sizes)
        self.path = []
        self.fewest_possible = -(-(self.total + self.stock.least_waste()) // capacity)
        self._steps_left = max_steps
        self._commonest = max(range(capacity + 1), key=self.stock.counts.__getitem__)
        # The maximum additional waste that still allows the result to beat the incumbent.
        self._allowance = 0

    def improvements(self, incumbent_bins: int) -> Iterator[list[Bin]]:
        """Yield successively better packings. The last one, or else the incumbent, is optimal."""
        capacity = self.stock.capacity
        upper_bound = incumbent_bins
        self._allowance = (upper_bound - 1) * capacity - self.total
        branches = [self._completions()]
        while branches and upper_bound > self.fewest_possible:
            if next(branches[-1], None) is None:
                branches.pop()
            elif self.stock.present:
                branches.append(self._completions())
            else:
                self._allowance -= (upper_bound - len(self.path)) * capacity
                upper_bound = len(self.path)
                yield list(self.path)

    def _completions(self) -> Iterator[Bin]:
        """Yield each undominated bin containing the largest item, fullest first.

        Each bin stays on `path` until the generator resumes.
        """
        remaining = self.stock
        largest = remaining.present.bit_length() - 1
        remaining.take(largest)
        for completion, waste in self._fillings(remaining.capacity - largest):
            self._spend(len(completion))
            if remaining.dominates(completion, waste) or self._is_hopeless(waste):
                continue
            self._allowance -= waste
            self.path.append((largest, *completion))
            yield self.path[-1]
            self.path.pop()
            self._allowance += waste
        remaining.put(largest)

    def _is_hopeless(self, waste: int) -> bool:
        """Check whether the branch must exceed the waste budget and can be pruned.

        The lower bound takes a pass over all sizes, so it is computed only where it can prune.
        """
        remaining = self.stock
        if (
            0 < waste <= self._allowance
            and remaining.present >> remaining.capacity // 2 + 1
        ):
            self._spend(remaining.capacity // 128)
            return waste + remaining.least_waste() > self._allowance
        return waste > self._allowance

    def _fillings(self, space: int) -> Iterator[tuple[Bin, int]]:
        """Yield subsets that fit in `space` with their waste, ordered by waste, then item count.

        The items of a subset are removed from `stock` until the generator resumes.
        """
        # Small subsets fill most bins exactly, and finding them is cheaper than all subset sums.
        for count in range(_FEW + 1):
            yield from ((subset, 0) for subset in self._exact_fillings(space, count, 1))
        present = self.stock.present
        self._spend(present.bit_count() // 4)
        smallest = (present & -present).bit_length() - 1
        for total in _iter_sizes_descending(self.stock.sums_up_to(space)):
            waste = space - total
            for count in range(0 if waste else _FEW + 1, total // smallest + 1):
                if waste > self._allowance:
                    return
                yield from (
                    (subset, waste) for subset in self._exact_fillings(total, count, 1)
                )

    def _exact_fillings(self, total: int, count: int, min_size: int) -> Iterator[Bin]:
        """Yield subsets of `count` items, each at least `min_size`, that sum to `total`.

        The most evenly sized subsets come first, saving small items for the last and hardest bins.
        Only a pair with the most common size precedes them, to avoid leaving many copies unpaired.
        """
        self._spend(1)
        remaining = self.stock
        if not count:
            yield from [] if total else [()]
            return
        max_rest_sum = (count - 1) * (remaining.present.bit_length() - 1)
        candidates = remaining.present & _range_bitset(
            max(min_size, total - max_rest_sum), total // count
        )
        preferred = 0
        if count == 2:
            candidates &= remaining.mirrored >> remaining.capacity - total
            preferred = candidates & 1 << max(
                0, min(self._commonest, total - self._commonest)
            )
        for size in chain(
            _iter_sizes_descending(preferred),
            _iter_sizes_descending(candidates ^ preferred),
        ):
            for copies in range(min(remaining.counts[size], count), 0, -1):
                remaining.take(size, copies)
                for larger in self._exact_fillings(
                    total - copies * size, count - copies, size + 1
                ):
                    yield larger + (size,) * copies
                remaining.put(size, copies)

    def _spend(self, steps: int) -> None:
        self._steps_left -= steps
        if self._steps_left < 0:
            raise _StepLimitReached


def _range_bitset(low: int, high: int) -> int:
    """Return a bitset of the sizes from `low` to `high`, inclusive."""
    return (1 << high + 1) - (1 << low) if low <= high else 0


def _iter_sizes_descending(sizes: int) -> Iterator[int]:
    while sizes:
        yield (size := sizes.bit_length() - 1)
        sizes ^= 1 << size
