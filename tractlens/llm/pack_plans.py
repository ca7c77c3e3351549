"""Histogram-based sequence packing: plan which lengths share a sequence, and how often.

The cost depends on the sequence capacity, not on the number of documents. The method follows
Krell et al., "Efficient sequence packing without cross-contamination" (2021).
"""

from bisect import bisect_left, insort
from collections import Counter
from typing import NamedTuple

import numpy as np

# Number of patterns enumerated per length and depth.
_VARIANTS = 3

# Number of fitting rounds. Pieces left over after rounding are refitted with new patterns.
_FITS = 3

_GRADIENT_STEPS = 200
_GOLDEN_RATIO = (5**0.5 - 1) / 2


class Pack(NamedTuple):
    """A packing pattern of ``(length, count)`` pairs, used for ``repeats`` sequences."""

    contents: tuple[tuple[int, int], ...]
    repeats: int


def plan_packs(
    histogram: np.ndarray, max_depth: int = 4
) -> tuple[list[Pack], list[Pack]]:
    """Return the fitted packs, which are all full, and best-fit packs for the residual pieces.

    ``histogram[n]`` is the number of pieces of length ``n``, from 0 up to the capacity. Together,
    the packs cover each piece exactly once.
    """
    remaining, fitted = histogram.astype(np.int64), []
    for _ in range(_FITS):
        patterns = enumerate_patterns(remaining, max_depth)
        fitted += _allocate_rounded_packs(
            patterns, fit_repeat_counts(patterns, remaining), remaining
        )
    return fitted, pack_best_fit(remaining)


def enumerate_patterns(histogram: np.ndarray, max_depth: int) -> np.ndarray:
    """Return patterns of up to ``max_depth`` lengths that exactly fill a sequence, zero-padded.

    All single pieces and pairs are listed. Deeper patterns number in the billions, so only a few
    are sampled per length and depth. The intermediate pieces come from evenly spread quantiles of
    the lengths that still fit, and the last piece fills the remaining space.
    """
    capacity = len(histogram) - 1
    cum_counts = np.cumsum(histogram)
    anchors = np.repeat(np.flatnonzero(histogram), _VARIANTS)
    valid_patterns = []
    for depth in range(1, max_depth + 1):
        patterns = np.zeros((len(anchors), max_depth), np.int64)
        patterns[:, 0] = anchors
        for slot in range(1, depth - 1):
            slack = np.maximum(capacity - patterns.sum(axis=1), 0)
            quantiles = (
                np.arange(len(anchors)) * _GOLDEN_RATIO * np.sqrt(slot + depth**2) % 1
            )
            patterns[:, slot] = np.searchsorted(
                cum_counts, quantiles * cum_counts[slack], "right"
            )
        if depth > 1:
            patterns[:, depth - 1] = np.maximum(capacity - patterns.sum(axis=1), 0)
        is_available = ((histogram[patterns] > 0) | (patterns == 0)).all(axis=1)
        valid_patterns.append(
            patterns[is_available & (patterns.sum(axis=1) == capacity)]
        )
    return np.unique(np.sort(np.concatenate(valid_patterns), axis=1), axis=0)


def fit_repeat_counts(
    patterns: np.ndarray, histogram: np.ndarray, steps: int = _GRADIENT_STEPS
) -> np.ndarray:
    """Fit pattern repeat counts to the histogram by weighted non-negative least squares.

    Each length's squared error is weighted by the length, since short pieces are easy to place
    later, and divided by its piece count. The solver is accelerated projected gradient descent.
    """
    weights = np.arange(len(histogram)) / np.maximum(histogram, 1)
    slot_lengths = np.ascontiguousarray(patterns.T)

    def count_pieces(repeats: np.ndarray) -> np.ndarray:
        return sum(
            np.bincount(lengths, repeats, len(histogram)) for lengths in slot_lengths
        )

    def gradient(errors: np.ndarray) -> np.ndarray:
        return (weights * errors)[slot_lengths].sum(axis=0)

    # A diagonal preconditioner that dominates the normal matrix gives a safe step size per pattern.
    scale = np.where(slot_lengths > 0, histogram[slot_lengths], np.inf).min(
        axis=0, initial=np.inf
    )
    step_size = scale / gradient(count_pieces(scale))
    repeats = lookahead = np.zeros(len(patterns))
    for i in range(steps):
        updated = np.maximum(
            lookahead - step_size * gradient(count_pieces(lookahead) - histogram), 0
        )
        repeats, lookahead = updated, updated + i / (i + 3) * (updated - repeats)
    return repeats


def pack_best_fit(histogram: np.ndarray) -> list[Pack]:
    """Pack by best-fit decreasing, handling equal-length pieces and identical sequences in bulk."""
    capacity = len(histogram) - 1
    # Bins are sorted by remaining capacity. The last entry represents the still-empty sequences.
    bins = [(capacity, Pack((), int(histogram.sum())))]
    for length in np.flatnonzero(histogram)[::-1].tolist():
        remaining = int(histogram[length])
        while remaining:
            slack, pack = bins.pop(bisect_left(bins, (length,)))
            count = min(slack // length, remaining)
            repeats = min(pack.repeats, remaining // count)
            extended = Pack((*pack.contents, (length, count)), repeats)
            insort(bins, (slack - count * length, extended))
            if repeats < pack.repeats:
                insort(bins, (slack, Pack(pack.contents, pack.repeats - repeats)))
            remaining -= count * repeats
    return [pack for _, pack in bins if pack.contents]


def _allocate_rounded_packs(
    patterns: np.ndarray, repeats: np.ndarray, remaining: np.ndarray
) -> list[Pack]:
    """Build packs from rounded repeat counts, capped by ``remaining``, which is updated in place."""
    packs = []
    for index in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats > 0.5)]:
        contents = Counter(
            length for length in patterns[index, ::-1].tolist() if length
        )
        available = min(
            int(remaining[length]) // count for length, count in contents.items()
        )
        if allocated := min(round(repeats[index]), available):
            packs.append(Pack(tuple(contents.items()), allocated))
            for length, count in contents.items():
                remaining[length] -= count * allocated
    return packs
