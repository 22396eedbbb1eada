"""Minimum bin slack packing over a histogram of lengths.

Based on Gupta and Ho, "A new heuristic algorithm for the one-dimensional bin-packing problem" (1999), with the longest
item placed first, as proposed by Fleszar and Hindi (2002). Runtime depends on the capacity, not on the number of items.
"""

import bisect
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence


def plan_windows(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield packing patterns (multisets of lengths that fit one window) and the number of windows that use each.

    A pattern is repeated until too few items of one of its lengths remain. The remaining count is then less than
    a window holds and less than half the previous count, so this happens only about log2(capacity) times per length.
    """
    available = dict(histogram)
    lengths = sorted(available)
    while lengths:
        longest = lengths[-1]
        available[longest] -= 1
        pattern = best_fit_subset(lengths, available, capacity - longest)
        available[longest] += 1
        pattern[longest] += 1
        n_windows = min(available[length] // count for length, count in pattern.items())
        for length, count in pattern.items():
            available[length] -= count * n_windows
            if not available[length]:
                del lengths[bisect.bisect_left(lengths, length)]
        yield pattern, n_windows


def best_fit_subset(
    lengths: Sequence[int], available: Mapping[int, int], capacity: int
) -> Counter:
    """Return the item counts per length that come closest to filling ``capacity``, preferring longer items.

    ``lengths`` must be sorted ascending. Solves bounded subset sum with a bitset: bit s is set if a subset of the items
    processed so far sums to s. Items of each length are added in groups of 1, 2, 4 and so on (binary splitting), which
    can form any count, and the solution is reconstructed by backtracking.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    steps = []
    for index in reversed(range(bisect.bisect_right(lengths, capacity))):
        length = lengths[index]
        n_remaining = min(available[length], capacity // length)
        group_size = 1
        while n_remaining:
            group_size = min(group_size, n_remaining)
            steps.append((length, group_size, reachable))
            reachable |= reachable << length * group_size & capacity_mask
            n_remaining = n_remaining - group_size
            group_size = 2 * group_size
        if reachable >> capacity:
            break

    selected, remaining_sum = Counter(), reachable.bit_length() - 1
    while remaining_sum:
        # Reachability is monotonic, so binary search finds the step that first made this sum reachable.
        step_index = (
            bisect.bisect_left(steps, 1, key=lambda step: step[2] >> remaining_sum & 1)
            - 1
        )
        length, group_size, _ = steps[step_index]
        selected[length] += group_size
        remaining_sum -= length * group_size
    return selected
