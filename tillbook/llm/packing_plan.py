"""Bin packing on a histogram of lengths: Martello and Toth's dominance reduction, then best fit decreasing.

Pieces of equal length are interchangeable, so a plan consists of length patterns and a sequence count for each.
Its size and cost depend on the capacity, not on the number of pieces.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping

import numpy as np

# The layout of one sequence, as ordered (length, piece count) pairs.
PackingPattern = tuple[tuple[int, int], ...]


def plan_sequences(
    histogram: Mapping[int, int], capacity: int
) -> list[tuple[PackingPattern, int]]:
    """Return (pattern, sequence count) pairs that pack exactly ``histogram[length]`` pieces of each length."""
    fixed, remainder = reduce_by_dominance(histogram, capacity)
    return fixed + best_fit_decreasing(remainder, capacity)


def reduce_by_dominance(
    histogram: Mapping[int, int], capacity: int
) -> tuple[list[tuple[PackingPattern, int]], dict[int, int]]:
    """Return sequences of up to three pieces that belong to some optimal packing, and the remaining histogram.

    Removing pieces only removes alternatives, so a dominant pattern can be repeated until its pieces run out.
    """
    counts = np.zeros(capacity + 1, np.int64)
    counts[list(histogram)] = list(histogram.values())
    fixed, prev_num_fixed = [], None
    while len(fixed) != prev_num_fixed:
        prev_num_fixed = len(fixed)
        for length in np.flatnonzero(counts)[::-1].tolist():
            while (
                counts[length]
                and (completion := _find_dominant_completion(counts, length, capacity))
                is not None
            ):
                pattern = tuple(Counter([length, *completion]).items())
                num_sequences = min(
                    int(counts[size]) // per_sequence for size, per_sequence in pattern
                )
                for size, per_sequence in pattern:
                    counts[size] -= per_sequence * num_sequences
                fixed.append((pattern, num_sequences))
    return fixed, {
        length: int(counts[length]) for length in np.flatnonzero(counts).tolist()
    }


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> list[tuple[PackingPattern, int]]:
    """Assign each piece, longest first, to the sequence with the least free space that can hold it."""
    groups: list[tuple[int, PackingPattern, int]] = [
        (capacity, (), sum(histogram.values()))
    ]
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            free_space, pattern, num_sequences = groups.pop(
                bisect_left(groups, (length,))
            )
            # Adding a piece only reduces free space, so the same sequence stays the best fit while another piece fits.
            per_sequence = min(free_space // length, remaining)
            num_filled = min(num_sequences, remaining // per_sequence)
            remaining -= num_filled * per_sequence
            insort(
                groups,
                (
                    free_space - per_sequence * length,
                    (*pattern, (length, per_sequence)),
                    num_filled,
                ),
            )
            if num_filled < num_sequences:
                insort(groups, (free_space, pattern, num_sequences - num_filled))
    return [(pattern, num_sequences) for _, pattern, num_sequences in groups if pattern]


def _find_dominant_completion(
    counts: np.ndarray, length: int, capacity: int
) -> list[int] | None:
    """Return up to two lengths that dominate all other completions of a bin holding a ``length`` piece, or None."""
    free_space = capacity - length
    sizes = np.arange(free_space + 1)
    candidates = np.repeat(sizes, np.minimum(counts[sizes] - (sizes == length), 3))
    if not len(candidates):
        return []
    largest = int(candidates[-1])
    if (
        largest == free_space
        or len(candidates) == 1
        or candidates[:2].sum() > free_space
    ):
        return [largest]
    if len(candidates) > 2 and candidates[:3].sum() <= free_space:
        return None

    # At most two pieces fit, so it suffices to pair each with the largest feasible piece no larger than itself.
    pair_indices = (
        np.minimum(
            np.searchsorted(candidates, free_space - candidates, "right"),
            np.arange(len(candidates)),
        )
        - 1
    )
    larger = candidates[pair_indices >= 0]
    smaller = candidates[pair_indices[pair_indices >= 0]]
    undominated_smaller = smaller[larger + smaller > largest]
    if not len(undominated_smaller):
        return [largest]
    if pair_indices[-1] >= 0 and smaller[-1] >= undominated_smaller.max():
        return [largest, int(smaller[-1])]
    return None
