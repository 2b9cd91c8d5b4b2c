"""Bin packing for a single pool of item lengths, using bin completion (Korf, 2003)."""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import islice

# The item lengths in one bin, in descending order.
BinContents = tuple[int, ...]


def pack_bins(lengths: Sequence[int], capacity: int, steps: int) -> list[BinContents]:
    """Pack positive lengths into as few bins as possible, evaluating at most ``steps`` bin completions.

    Best-fit decreasing provides the initial incumbent. The search completes one bin at a time around the
    longest remaining item, trying only undominated completions in order of increasing waste. A branch is pruned
    when its waste rules out using fewer bins than the incumbent. Each time a branch packs another quarter of
    its remaining items, best-fit decreasing extends it into a candidate incumbent. The result is optimal if the
    search finishes within the step budget.
    """
    best = pack_best_fit_decreasing(lengths, capacity)
    lower_bound = compute_lower_bound(lengths, capacity)
    total_length = sum(lengths)
    state = _SearchState(lengths, capacity, steps)
    path: list[BinContents] = []
    tried_counts = [0]
    waste = 0
    best_fit_threshold = len(lengths) * 3 // 4
    while len(best) > lower_bound and tried_counts and state.steps > 0:
        max_waste = (len(best) - 1) * capacity - total_length - waste
        # Store only the number of completions tried per level, so memory does not grow with the search.
        if completion := next(
            islice(state.fillings(max_waste), tried_counts[-1], None), None
        ):
            state.take(completion)
            path.append(completion)
            waste += capacity - sum(completion)
            tried_counts[-1] += 1
            tried_counts.append(0)
            if len(state.lengths) <= best_fit_threshold:
                best = min(
                    best,
                    path + pack_best_fit_decreasing(state.lengths, capacity),
                    key=len,
                )
                best_fit_threshold = len(state.lengths) * 3 // 4
        else:
            tried_counts.pop()
            if path:
                waste -= capacity - sum(path[-1])
                state.put_back(path.pop())
    return best


def pack_best_fit_decreasing(
    lengths: Sequence[int], capacity: int
) -> list[BinContents]:
    """Place each item, longest first, into the fullest bin that has room for it."""
    bins: list[tuple[int, BinContents]] = []
    for length in sorted(lengths, reverse=True):
        best_fit_index = bisect_left(bins, (length,))
        free_space, contents = (
            bins.pop(best_fit_index) if best_fit_index < len(bins) else (capacity, ())
        )
        insort(bins, (free_space - length, (*contents, length)))
    return [contents for _, contents in bins]


def compute_lower_bound(lengths: Sequence[int], capacity: int) -> int:
    """Return a lower bound on the number of bins required."""
    counts = Counter(lengths)
    return max(
        _wasted_space_bound(lengths, capacity),
        *(_fekete_schepers_bound(counts, capacity, k) for k in range(1, 21)),
    )


def _fekete_schepers_bound(counts: Counter[int], capacity: int, k: int) -> int:
    """Return the lower bound of Fekete and Schepers (2001).

    A bin holds at most ``k`` items longer than ``capacity / (k + 1)``.
    """
    total_weight = sum(
        count * (((k + 1) * length - 1) // capacity) for length, count in counts.items()
    )
    return -(-total_weight // k)


def _wasted_space_bound(lengths: Sequence[int], capacity: int) -> int:
    """Return a lower bound that counts the free space in a long item's bin as waste unless short items can fill it."""
    sorted_lengths = sorted(lengths)
    waste = available = start = 0
    for length in reversed(
        sorted_lengths[bisect_right(sorted_lengths, capacity // 2) :]
    ):
        free_space = capacity - length
        stop = bisect_right(sorted_lengths, free_space)
        available += sum(sorted_lengths[start:stop])
        waste = waste + max(free_space - available, 0)
        available = max(available - free_space, 0)
        start = stop
    return -(-(sum(sorted_lengths) + waste) // capacity)


class _SearchState:
    """The unpacked item lengths, in ascending order, and the remaining step budget."""

    def __init__(self, lengths: Sequence[int], capacity: int, steps: int) -> None:
        self.lengths = sorted(lengths)
        self.capacity = capacity
        self.steps = steps

    def take(self, completion: BinContents) -> None:
        for length in completion:
            del self.lengths[bisect_left(self.lengths, length)]

    def put_back(self, completion: BinContents) -> None:
        for length in completion:
            insort(self.lengths, length)

    def fillings(self, max_waste: int) -> Iterator[BinContents]:
        """Yield undominated completions of the longest item's bin that waste at most ``max_waste``, fullest first."""
        if not self.lengths or max_waste < 0:
            return
        longest = self.lengths[-1]
        free_space = self.capacity - longest
        candidates = self.lengths[
            : bisect_right(self.lengths, free_space, hi=len(self.lengths) - 1)
        ]
        subset_sums = _compute_subset_sums(candidates, free_space)
        remaining_sums = subset_sums[-1]
        while (
            remaining_sums
            and free_space - (total := remaining_sums.bit_length() - 1) <= max_waste
        ):
            remaining_sums ^= 1 << total
            for subset in _iter_subsets(
                candidates, len(candidates), total, subset_sums
            ):
                self.steps -= 1
                if self.steps < 0:
                    return
                if not _is_dominated(subset, free_space - total, candidates):
                    yield (longest, *subset)


def _compute_subset_sums(lengths: list[int], max_sum: int) -> list[int]:
    """Return bitsets where entry ``n`` marks the subset sums of the first ``n`` lengths, up to ``max_sum``.

    The list ends early once the remaining lengths cannot produce any new sums.
    """
    full_mask = (2 << max_sum) - 1
    subset_sums = [1]
    for length in lengths:
        if subset_sums[-1] >> length == full_mask >> length:
            break
        subset_sums.append((subset_sums[-1] | subset_sums[-1] << length) & full_mask)
    return subset_sums


def _iter_subsets(
    lengths: list[int], count: int, target: int, subset_sums: list[int]
) -> Iterator[BinContents]:
    """Yield distinct subsets of the first ``count`` lengths that sum to ``target``, those with longer items first."""
    if target == 0:
        yield ()
        return
    count = bisect_right(lengths, target, hi=count)
    while count and subset_sums[min(count, len(subset_sums) - 1)] >> target & 1:
        length = lengths[count - 1]
        num_shorter = bisect_left(lengths, length)
        for copies in range(min(count - num_shorter, target // length), 0, -1):
            for rest in _iter_subsets(
                lengths, num_shorter, target - copies * length, subset_sums
            ):
                yield (length,) * copies + rest
        count = num_shorter


def _is_dominated(subset: BinContents, waste: int, lengths: list[int]) -> bool:
    """Check whether a bin completion is dominated.

    It is dominated if an excluded item fits in the free space, or can replace either one shorter item or
    several items whose combined length does not exceed its own.
    """

    def has_excluded_item(min_length: int, max_length: int) -> bool:
        num_in_range = bisect_right(lengths, max_length) - bisect_left(
            lengths, min_length
        )
        return num_in_range > bisect_right(included, max_length) - bisect_left(
            included, min_length
        )

    included = sorted(subset)
    single_item_sums = multi_item_sums = 0
    for length in included:
        multi_item_sums |= (single_item_sums | multi_item_sums) << length
        single_item_sums |= 1 << length
    while multi_item_sums:
        total = multi_item_sums.bit_length() - 1
        if has_excluded_item(total, total + waste):
            return True
        multi_item_sums ^= 1 << total
    return any(
        has_excluded_item(length + 1, length + waste) for length in {0, *included}
    )
