"""Branch-and-bound bin packing, based on Korf, "A New Algorithm for Optimal Bin Packing" (2002).

A bin is a tuple of item sizes. Sets of sizes and subset sums are stored as integer bitsets.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence

Bin = tuple[int, ...]

BEST_FITS = 32


def pack(sizes: Sequence[int], capacity: int, max_steps: int) -> list[Bin]:
    """Return the packing with the fewest bins found within ``max_steps``, never worse than best-fit decreasing.

    Each search node fills the bin containing the largest remaining item and branches on its undominated completions,
    fullest first. A branch is pruned if it wastes too much space to improve on the incumbent. The incumbent comes
    from best-fit decreasing, run first on all items and then periodically on the remaining ones.
    If the search finishes within the step budget, the result is optimal.
    """
    best = best_fit_decreasing(sizes, capacity)
    total = sum(sizes)
    min_bins = lower_bound(sizes, capacity)
    remaining = _RemainingItems(sizes, capacity, max_steps)
    bins: list[Bin] = []
    branches = [remaining.completions()]
    waste, stride = 0, len(best) // BEST_FITS + 1
    next_heuristic_depth = stride
    while branches and len(best) > min_bins and remaining.steps_left > 0:
        completion = next(branches[-1], None)
        if (
            completion
            and waste + capacity - sum(completion) <= (len(best) - 1) * capacity - total
        ):
            remaining.take(completion)
            bins.append(completion)
            waste += capacity - sum(completion)
            branches.append(remaining.completions())
            if not remaining.sizes or len(bins) == next_heuristic_depth:
                next_heuristic_depth += stride
                # Prefer the new packing on a tie, because its waste is concentrated in fewer bins.
                best = min(
                    bins
                    + best_fit_decreasing(list(remaining.counts.elements()), capacity),
                    best,
                    key=len,
                )
        else:
            branches.pop()
            if bins:
                waste -= capacity - sum(bins[-1])
                remaining.put_back(bins.pop())
    return best


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[Bin]:
    """Place each item, largest first, in the fullest bin that can hold it."""
    bins_by_residual: dict[int, list[list[int]]] = defaultdict(list)
    residual_bits = 0
    for size in sorted(sizes, reverse=True):
        residual, items = capacity, []
        if feasible_bits := residual_bits >> size:
            residual = size + (feasible_bits & -feasible_bits).bit_length() - 1
            items = bins_by_residual[residual].pop()
            if not bins_by_residual[residual]:
                residual_bits ^= 1 << residual
        items.append(size)
        bins_by_residual[residual - size].append(items)
        residual_bits |= 1 << residual - size
    return [tuple(items) for bins in bins_by_residual.values() for items in bins]


def lower_bound(sizes: Sequence[int], capacity: int) -> int:
    """Bound the bin count using the total size plus the space large items waste even if small ones could be split."""
    small_sizes = sorted((size for size in sizes if 2 * size <= capacity), reverse=True)
    waste = carry = 0
    for residual in sorted(capacity - size for size in sizes if 2 * size > capacity):
        while small_sizes and small_sizes[-1] <= residual:
            carry += small_sizes.pop()
        waste += max(0, residual - carry)
        carry = max(0, carry - residual)
    return -(-(sum(sizes) + waste) // capacity)


class _RemainingItems:
    """A multiset of unpacked items, with ``counts`` per size and the distinct ``sizes`` in ascending order."""

    def __init__(self, sizes: Sequence[int], capacity: int, max_steps: int) -> None:
        self.capacity = capacity
        self.counts = Counter(sizes)
        self.sizes = sorted(self.counts)
        self.steps_left = max_steps

    def take(self, items: Bin) -> None:
        for size in items:
            self.counts[size] -= 1
            if not self.counts[size]:
                del self.sizes[bisect_left(self.sizes, size)]

    def put_back(self, items: Bin) -> None:
        for size in items:
            if not self.counts[size]:
                insort(self.sizes, size)
            self.counts[size] += 1

    def completions(self) -> Iterator[Bin]:
        """Yield undominated bins containing the largest item, fullest first. Restore the items before resuming."""
        if not self.sizes:
            return
        largest = self.sizes[-1]
        residual = self.capacity - largest
        subset_sums = self._attainable(residual, largest)
        while subset_sums and self.steps_left > 0:
            total = subset_sums.bit_length() - 1
            subset_sums ^= 1 << total
            for subset in self._summing_to(total, largest):
                if not self._is_dominated(largest, subset, residual - total):
                    yield largest, *subset
                if subset == (residual,):
                    return

    def _attainable(self, residual: int, largest: int) -> int:
        """Return a bitset of the subset sums up to ``residual``, excluding the largest item."""
        if self.counts[residual] > (residual == largest):
            return 1 << residual
        subset_sums, mask = 1, (2 << residual) - 1
        for size in self.sizes[: bisect_right(self.sizes, residual)]:
            if not (mask ^ subset_sums) >> size:
                break
            for _ in range(
                min(self.counts[size] - (size == largest), residual // size)
            ):
                subset_sums |= subset_sums << size & mask
        return subset_sums

    def _summing_to(self, total: int, largest: int) -> Iterator[Bin]:
        """Yield each subset that sums to ``total``, excluding the largest item and trying larger items first."""
        selected, remainder = [largest], total
        index = bisect_right(self.sizes, remainder) - 1
        while self.steps_left > 0:
            self.steps_left -= 1
            if not remainder:
                yield tuple(selected[1:])
            if index < 0:
                if len(selected) == 1:
                    return
                remainder += selected[-1]
                index = bisect_left(self.sizes, selected.pop()) - 1
                continue
            size = self.sizes[index]
            if 0 < remainder - size < self.sizes[0]:
                index = bisect_right(self.sizes, remainder - self.sizes[0]) - 1
            elif selected.count(size) == self.counts[size]:
                index -= 1
            else:
                selected.append(size)
                remainder -= size
                index = min(index, bisect_right(self.sizes, remainder) - 1)

    def _is_dominated(self, largest: int, subset: Bin, slack: int) -> bool:
        """Check whether an unused item could be added, or replace one smaller item or several with no larger sum."""
        single_sums = multi_sums = 0
        for size in subset:
            multi_sums |= (single_sums | multi_sums) << size
            single_sums |= 1 << size
        subset_sums = multi_sums | single_sums | 1
        used = Counter((largest, *subset))
        while subset_sums:
            freed = subset_sums.bit_length() - 1
            subset_sums ^= 1 << freed
            min_size = freed if multi_sums >> freed & 1 else freed + 1
            candidates = self.sizes[
                bisect_left(self.sizes, min_size) : bisect_right(
                    self.sizes, freed + slack
                )
            ]
            if any(self.counts[size] > used[size] for size in candidates):
                return True
        return False
