"""Improved consistent weighted sampling (Ioffe, 2010).

Two weighted sets produce the same sample with a probability equal to their weighted Jaccard
similarity. All randomness is derived from element hashes, so sampling is consistent across tasks.
"""

from functools import cache

import numpy as np

# Number of elements scored per chunk, sized to keep the matrices in the CPU cache.
_ELEMENTS_PER_PASS = 128

_QUANTILES = 2**16


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    values = values ^ values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def draw_samples(
    elements: np.ndarray, weights: np.ndarray, n_samples: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the selected element index and quantised weight level for ``n_samples`` draws.

    Elements must be distinct unsigned 64-bit hashes, and weights must be positive.
    """
    gamma, exponential = _build_quantile_tables()
    draws = np.arange(n_samples)
    seeds = mix64(draws.astype(np.uint64) + 1)[:, None]
    log_weights = np.log(weights).astype(np.float32)
    best_score = np.full(n_samples, np.inf, np.float32)
    indices = np.zeros(n_samples, np.int64)
    levels = np.zeros(n_samples, np.int64)
    for start in range(0, len(elements), _ELEMENTS_PER_PASS):
        chunk = slice(start, start + _ELEMENTS_PER_PASS)
        bits = mix64(elements[chunk] ^ seeds).view(np.uint16).reshape(n_samples, -1, 4)
        # In the paper's notation: r and c follow Gamma(2, 1), and beta is uniform.
        r = gamma.take(bits[..., 0])
        c = exponential.take(bits[..., 1]) + exponential.take(bits[..., 2])
        beta = bits[..., 3] * np.float32(1 / _QUANTILES)
        level = np.floor(log_weights[chunk] / r + beta)
        score = np.log(c) - r * (level - beta + 1)

        argmin = score.argmin(axis=1)
        improved = np.flatnonzero(score[draws, argmin] < best_score)
        best_score[improved] = score[improved, argmin[improved]]
        indices[improved], levels[improved] = (
            start + argmin[improved],
            level[improved, argmin[improved]],
        )
    return indices, levels


def compute_band_keys(
    elements: np.ndarray, levels: np.ndarray, n_bands: int
) -> np.ndarray:
    """Hash each band of consecutive (element, level) samples into one LSH key."""
    position_hashes = mix64(np.arange(1, len(elements) + 1, dtype=np.uint64))
    sample_hashes = mix64(mix64(elements ^ position_hashes) + levels.view(np.uint64))
    return np.bitwise_xor.reduce(sample_hashes.reshape(n_bands, -1), axis=1).view(
        np.int64
    )


@cache
def _build_quantile_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build inverse CDF lookup tables for the Gamma(2, 1) and exponential distributions."""
    probabilities = (np.arange(_QUANTILES) + 0.5) / _QUANTILES
    grid = np.linspace(0, 16, 4 * _QUANTILES)
    gamma = np.interp(probabilities, 1 - (1 + grid) * np.exp(-grid), grid)
    return gamma.astype(np.float32), -np.log(probabilities).astype(np.float32)
