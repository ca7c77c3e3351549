"""Character n-gram counts, hashed into a fixed number of features."""

import unicodedata
from collections.abc import Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tractlens.llm.ragged import lengths_to_offsets, lengths_to_parent_indices

FEATURE_BITS = 22
FEATURES = 2**FEATURE_BITS

# Number of characters hashed per chunk, sized to keep the arrays in the CPU cache.
_CHARS_PER_PASS = 2**15

# Odd multipliers with well-mixed bits, taken from SplitMix64.
_BASE = np.uint64(0x9E3779B97F4A7C15)
_SCRAMBLER = np.uint64(0xBF58476D1CE4E5B9)


def ngram_counts(
    texts: pa.Array, orders: Sequence[int], feature_mask: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return parallel arrays of text indices, features and counts, sorted by text and feature.

    An n-gram is n consecutive code points of a lowercased word padded with a space on each side.
    The optional boolean ``feature_mask`` selects which features to return.
    """
    padded = [f" {text} " for text in pc.utf8_lower(texts).to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    offsets = lengths_to_offsets(np.array([*map(len, padded)]))
    partial_counts = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    num_unmerged = 0
    for start in range(0, len(code_points), _CHARS_PER_PASS):
        chunk = code_points[start : start + _CHARS_PER_PASS + max(orders) - 1]
        text_prefixes = (
            lengths_to_parent_indices(np.diff(np.clip(offsets - start, 0, len(chunk))))
            << FEATURE_BITS
        )
        in_word = _build_word_char_mask().take(chunk, mode="clip")
        codes = (chunk * in_word).astype(np.uint64) + 1
        hashes, is_ngram, packed_keys = codes, in_word, []
        for order in range(1, max(orders) + 1):
            if order > 1:
                hashes = hashes[:-1] * _BASE + codes[order - 1 :]
                prev_in_word = in_word[order - 2 : -1]
                is_ngram = (
                    is_ngram[:-1] & prev_in_word
                    if order > 2
                    else prev_in_word | in_word[1:]
                )
            if order in orders:
                features = (hashes * _SCRAMBLER >> 64 - FEATURE_BITS).view(np.int64)
                mask = (
                    is_ngram
                    if feature_mask is None
                    else is_ngram & feature_mask.take(features)
                )
                indices = np.flatnonzero(mask[:_CHARS_PER_PASS])
                packed_keys.append(text_prefixes.take(indices) | features.take(indices))
        partial_counts.append(
            np.unique(np.concatenate(packed_keys), return_counts=True)
        )
        num_unmerged += len(partial_counts[-1][0])
        if num_unmerged > FEATURES:
            partial_counts = [_merge_counts(partial_counts)]
            num_unmerged = 0
    packed_keys, counts = _merge_counts(partial_counts)
    return packed_keys >> FEATURE_BITS, packed_keys & FEATURES - 1, counts


def _merge_counts(
    partial_counts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Merge sorted partial counts into distinct values and their total counts."""
    values, counts = map(np.concatenate, zip(*partial_counts))
    order = np.argsort(values, kind="stable")
    group_starts = np.flatnonzero(np.diff(values[order], prepend=-1))
    return values[order[group_starts]], np.add.reduceat(counts[order], group_starts)


@cache
def _build_word_char_mask() -> np.ndarray:
    """Build a mask of letter, mark and digit code points. The last entry covers all higher ones."""
    categories = (unicodedata.category(chr(code_point)) for code_point in range(2**16))
    return np.array([*(category[0] in "LMN" for category in categories), True])
