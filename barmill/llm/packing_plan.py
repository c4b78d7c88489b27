"""Computes sequence packing patterns and their repeat counts from a length histogram.

This is the non-negative least squares histogram packing of Krell et al. (2021), "Efficient Sequence
Packing without Cross-contamination". Its cost depends only on window size, not on corpus size.
"""

from collections import Counter
from typing import NamedTuple

import numpy as np

_TOLERANCE = 1e-10
_GAP_QUANTILES = 256


class PackingPattern(NamedTuple):
    """A sequence layout with ``contents[length]`` pieces of each length, used ``repeats`` times."""

    contents: Counter
    repeats: int


class SplitPlan(NamedTuple):
    """A plan to split a fraction ``shares[length]`` of pieces to sizes drawn uniformly from ``gaps``."""

    shares: list[float]
    gaps: list[int]


def plan_sequences(histogram: np.ndarray) -> list[PackingPattern]:
    """Return packing patterns that cover exactly ``histogram[length]`` pieces of each length >= 1.

    The window size is the last index of the histogram. The solver's repeat counts are rounded and
    capped by the available pieces, and any remaining pieces are packed greedily.
    """
    remaining = histogram.astype(np.int64)
    remaining[0] = 0
    combinations = exact_fit_combinations(len(remaining) - 1)
    solution = solve_repeats(combinations, remaining)
    patterns = []

    def add_pattern(contents: Counter, max_repeats: float) -> None:
        repeats = int(
            min(
                max_repeats,
                *(remaining[length] // count for length, count in contents.items()),
            )
        )
        if repeats:
            patterns.append(PackingPattern(contents, repeats))
            remaining[list(contents)] -= repeats * np.array(list(contents.values()))

    for index in np.argsort(-solution, kind="stable")[: np.count_nonzero(solution)]:
        add_pattern(
            Counter(filter(None, combinations[index].tolist())),
            np.rint(solution[index]),
        )
    while remaining.any():
        add_pattern(_greedy_fill_sequence(remaining), np.inf)
    return patterns


def plan_splits(
    histogram: np.ndarray, patterns: list[PackingPattern], max_padding: float
) -> SplitPlan | None:
    """Plan how to split pieces from the least-filled sequences to fill the gaps in the others.

    Returns None if the padding fraction is at most ``max_padding`` or no sequence would be saved.
    """
    window = len(histogram) - 1
    patterns = sorted(patterns, key=lambda pattern: sum(pattern.contents.elements()))
    gaps = np.array(
        [window - sum(pattern.contents.elements()) for pattern in patterns], np.int64
    )
    repeats = np.array([pattern.repeats for pattern in patterns], np.int64)
    sequences_saved = gaps @ repeats // window
    if sequences_saved <= max_padding * repeats.sum():
        return None

    removed_repeats = np.clip(
        sequences_saved - (np.cumsum(repeats) - repeats), 0, repeats
    )
    split_counts = np.zeros(len(histogram))
    for (contents, _), count in zip(patterns, removed_repeats):
        split_counts[list(contents)] += count * np.array(list(contents.values()))
    gap_cumsum = np.cumsum(gaps * (repeats - removed_repeats))
    quantile_idx = gap_cumsum.searchsorted(
        (np.arange(_GAP_QUANTILES) + 0.5) / _GAP_QUANTILES * gap_cumsum[-1]
    )
    return SplitPlan(
        (split_counts / np.maximum(histogram, 1)).tolist(), gaps[quantile_idx].tolist()
    )


def exact_fit_combinations(window: int) -> np.ndarray:
    """Enumerate all combinations of up to three lengths that sum to ``window``, padded with 0."""
    return np.array(
        [
            (shortest, middle, window - shortest - middle)
            for shortest in range(window // 3 + 1)
            for middle in range(shortest, (window - shortest) // 2 + 1)
        ]
    )


def solve_repeats(combinations: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Solve for the non-negative repeat counts of ``combinations`` that best fit the histogram.

    Uses the active set method of Lawson and Hanson (1974). It selects no more combinations than
    there are lengths, which keeps the rounding loss small.
    """
    scale = max(histogram.max(), 1)
    target = histogram[1:] / scale
    active = np.zeros(0, int)
    columns = np.zeros((0, len(target)))
    repeats = np.zeros(0)
    prev_error = np.inf
    while True:
        residual = target - repeats @ columns
        gains = np.append(0, residual)[combinations].sum(axis=1)
        best = gains.argmax()
        # Each step should reduce the error; also stop if floating-point rounding stalls progress.
        if gains[best] <= _TOLERANCE or residual @ residual >= prev_error:
            break
        prev_error = residual @ residual
        active = np.append(active, best)
        repeats = np.append(repeats, 0)
        column = np.bincount(combinations[best], minlength=len(histogram))[1:]
        columns = np.vstack([columns, column])
        while (
            trial := np.linalg.solve(columns @ columns.T, columns @ target)
        ).min() < 0:
            negative_idx = np.flatnonzero(trial < 0)
            step_sizes = repeats[negative_idx] / (
                repeats[negative_idx] - trial[negative_idx]
            )
            repeats = np.maximum(repeats + step_sizes.min() * (trial - repeats), 0)
            keep_mask = np.arange(len(active)) != negative_idx[step_sizes.argmin()]
            active = active[keep_mask]
            columns = columns[keep_mask]
            repeats = repeats[keep_mask]
        repeats = trial
    return np.bincount(active, repeats * scale, len(combinations))


def _greedy_fill_sequence(remaining: np.ndarray) -> Counter:
    """Fill one sequence by repeatedly taking the longest piece that fits.

    After the first piece, prefer a piece or pair that fills the remaining capacity exactly.
    """
    remaining, capacity, contents = remaining.copy(), len(remaining) - 1, Counter()
    while len(candidates := np.flatnonzero(remaining[: capacity + 1])):
        complements = capacity - candidates
        exact_fits = candidates[
            (complements == 0) | (remaining[complements] > (complements == candidates))
        ]
        length = int(exact_fits[-1] if contents and len(exact_fits) else candidates[-1])
        contents[length] += 1
        remaining[length] -= 1
        capacity -= length
    return contents
