"""Plan sequence packing from a length histogram using non-negative least squares (Krell et al., 2021).

The cost depends only on the sequence capacity, not on the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

# Patterns are enumerated over this many of the most frequent lengths; pieces of other lengths are packed as residuals.
MAX_FITTED_LENGTHS = 1024
# Pieces up to this fraction of the capacity are also residuals. Otherwise, patterns would use them for exact fits that
# longer pieces can achieve too, leaving none to fill the gaps among the other residuals.
_FILLER_SHARE = 1 / 8
# Fitting stops when no pattern can absorb more than this fraction of a piece, since the gain would be lost to rounding.
_TOLERANCE = 0.05
_MAX_STEPS_PER_LENGTH = 3


class PackingPattern(NamedTuple):
    """A layout shared by ``repeats`` sequences. Each ``(length, times)`` run holds ``times`` pieces of that length."""

    runs: tuple[tuple[int, int], ...]
    repeats: int


def plan_sequences(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Build a packing plan with exactly one slot per piece.

    Repeat counts of the patterns that fill a sequence exactly are fitted to the histogram, then rounded down and capped
    by the available pieces. The remaining pieces are packed with best-fit decreasing.
    """
    remaining, plan = Counter(histogram), []
    for lengths, repeats in fit_patterns(histogram, capacity):
        required = Counter(lengths)
        if n_sequences := min(
            int(repeats + _TOLERANCE),
            *(remaining[length] // times for length, times in required.items()),
        ):
            plan.append(PackingPattern(tuple(required.items()), n_sequences))
            remaining.subtract(
                {length: times * n_sequences for length, times in required.items()}
            )
    return plan + best_fit_decreasing(+remaining, capacity)


def fit_patterns(
    histogram: Mapping[int, int], capacity: int
) -> list[tuple[list[int], float]]:
    """Return the two- or three-piece patterns that best fit the histogram, with their repeat counts, longest first."""
    eligible_lengths = (
        length for length in histogram if capacity * _FILLER_SHARE < length < capacity
    )
    most_frequent = sorted(eligible_lengths, key=lambda x: (-histogram[x], x))[
        :MAX_FITTED_LENGTHS
    ]
    lengths = np.array(sorted([0, *most_frequent]))
    middle, longest = np.triu_indices(len(lengths))
    remainder = capacity - lengths[longest] - lengths[middle]
    shortest = np.minimum(lengths.searchsorted(remainder), middle)
    patterns = np.array([longest, middle, shortest])[:, lengths[shortest] == remainder]

    # Weight residuals by token count, since short pieces are easy to pack afterwards.
    weights = lengths / capacity
    selected, repeats = nnls(
        patterns,
        weights,
        np.array([histogram.get(length, 0) for length in lengths.tolist()]),
    )
    fitted = zip(
        lengths[patterns[:, selected]].T.tolist(), repeats.tolist(), strict=True
    )
    return sorted(
        (
            ([length for length in pattern if length], count)
            for pattern, count in fitted
        ),
        reverse=True,
    )


def nnls(
    patterns: np.ndarray, weights: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Minimise ``|weights * (counts - fitted)|`` over non-negative repeats with the Lawson-Hanson active set method.

    Each column of ``patterns`` lists the entries of ``counts`` that one repeat contributes to. Returns the indices of
    the selected columns, at most one per entry, and their repeat counts. The inverse of their Gram matrix is updated
    incrementally as columns enter and leave.
    """
    sq_weights = weights**2
    selected = np.empty(0, int)
    repeats = np.empty(0)
    buffer = np.empty((len(counts) + 1,) * 2)
    sq_norms = sum(
        sq_weights[entries] * (patterns == entries).sum(axis=0) for entries in patterns
    )
    for _ in range(_MAX_STEPS_PER_LENGTH * len(counts) if patterns.size else 0):
        active = patterns[:, selected]
        residual = sq_weights * (
            counts
            - np.bincount(active.ravel(), np.tile(repeats, len(active)), len(counts))
        )
        slopes = residual.take(patterns).sum(axis=0)
        entering = np.where(
            slopes > _TOLERANCE * sq_norms, slopes**2 / sq_norms, 0
        ).argmax()
        gram_column = (
            sq_weights * np.bincount(patterns[:, entering], minlength=len(counts))
        )[active].sum(axis=0)
        direction = np.append(
            buffer[: len(selected), : len(selected)] @ -gram_column, 1
        )
        schur_complement = sq_norms[entering] + gram_column @ direction[:-1]
        if (
            slopes[entering] <= _TOLERANCE * sq_norms[entering]
            or schur_complement <= 1e-12
            or len(selected) == len(counts)
        ):
            break
        inverse = buffer[: len(direction), : len(direction)]
        inverse[-1] = inverse[:, -1] = 0
        _add_outer(inverse, direction / schur_complement, direction)
        selected = np.append(selected, entering)
        repeats = np.append(repeats, 0)
        target = repeats + inverse @ slopes[selected]

        while (negative := np.flatnonzero(target < 0)).size:
            step_sizes = repeats[negative] / (repeats[negative] - target[negative])
            leaving = negative[step_sizes.argmin()]
            repeats += step_sizes.min() * (target - repeats)
            column = inverse[leaving] / inverse[leaving, leaving]
            target -= column * target[leaving]
            _add_outer(inverse, column, -inverse[leaving])
            for array in (selected, repeats, target, inverse, inverse.T):
                array[leaving] = array[-1]
            selected = selected[:-1]
            repeats = repeats[:-1]
            target = target[:-1]
            inverse = inverse[:-1, :-1]
        repeats = target
    return selected, repeats


def _add_outer(
    matrix: np.ndarray, left: np.ndarray, right: np.ndarray, block_rows: int = 32
) -> None:
    """Add ``outer(left, right)`` to ``matrix`` in place, in row blocks to keep the products in the CPU cache."""
    for start in range(0, len(left), block_rows):
        matrix[start : start + block_rows] += np.outer(
            left[start : start + block_rows], right
        )


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Pack each piece, longest first, where it leaves the least free space. Identical sequences are filled in bulk."""
    groups = [(capacity, PackingPattern((), sum(histogram.values())))]
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            free_space, (runs, repeats) = groups.pop(bisect_left(groups, (length,)))
            times = min(free_space // length, remaining)
            n_filled = min(repeats, remaining // times)
            insort(
                groups,
                (
                    free_space - times * length,
                    PackingPattern((*runs, (length, times)), n_filled),
                ),
            )
            if n_filled < repeats:
                insort(groups, (free_space, PackingPattern(runs, repeats - n_filled)))
            remaining -= n_filled * times
    return [pattern for _, pattern in groups if pattern.runs]
