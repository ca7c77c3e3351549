"""TF-IDF weights for word shingles, using corpus-wide document frequencies.

Exploding to one row per shingle would multiply the data size. Instead, texts are partitioned into
blocks by key, and shingles into buckets by hash. Each block sends its counts to each bucket as one
packed row and receives the totals in the same order. This avoids skew: even a very common shingle
costs only one entry per block, and block and bucket sizes do not grow with the corpus.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractlens.llm.ragged import (
    expand_ranges,
    from_binary,
    lengths_to_offsets,
    lengths_to_parent_indices,
    to_binary,
)
from tractlens.llm.runtime import (
    ColumnBatch,
    map_batches,
    map_cogroups,
    map_groups,
    split_batches_by_size,
)
from tractlens.llm.texts import text_key, text_or_empty
from tractlens.llm.weighted_minhash import mix64
from tractlens.llm.words import blank_separators, hash_words

PROFILE_SCHEMA = (
    "text_key binary, shingles array<bigint>, weights array<double>, "
    "own_weight double, total_weight double, "
    "counts array<int>, own_count double, total_count double"
)

_BLOCK_BYTES = 6 * 1024**2
_ROW_BYTES = 64
_MAX_SEEN_TEXTS = 200_000

# Number of hash bytes that identify a shingle within a bucket of about a million. Roughly one
# shingle in a million collides and is counted with another, regardless of corpus size.
_FINGERPRINT_BYTES = 5


def build_weighted_profiles(
    docs: DataFrame, shingle_words: int, min_shared: float
) -> DataFrame:
    """Build a profile for each distinct text sharing at least ``min_shared`` of its shingles.

    A shingle's weight is ``tf * (1 + ln((1 + N) / (1 + df)))``. ``N`` and ``df`` count distinct
    texts, so exact duplicates do not affect the weights. ``shingles`` lists the shingles shared
    with other texts in a consistent global order, rarest first. Shingles unique to one text cannot
    match, so only their total weight, ``own_weight``, is kept.

    ``counts``, ``own_count`` and ``total_count`` are the ``tf``-only equivalents. Rarer shingles
    have higher weights, so a prefix's fraction of the total count never exceeds its fraction of the
    total weight. A pair pruned by that fraction of the count is therefore also pruned by weight.

    Words are lowercased and stripped of ASCII punctuation. A text shorter than ``shingle_words``
    produces a single shingle, and a text without words has no profile.
    """
    texts = docs.select(text_key(), text_or_empty())
    sizes = texts.select(
        "text_key", (F.octet_length("text") + _ROW_BYTES).alias("size")
    ).distinct()
    n_texts, total_bytes = sizes.agg(F.count("*"), F.sum("size")).first()
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(math.ceil((total_bytes or 0) / _BLOCK_BYTES), parallelism)

    blocks = (
        map_batches(texts, _pack_words, "text_key binary, words binary")
        .withColumn(
            "block", F.pmod(F.xxhash64("text_key"), F.lit(n_partitions)).cast("int")
        )
        .repartition(n_partitions, "block")
        .dropDuplicates(["block", "text_key"])
    )
    counts = map_groups(
        blocks,
        "block",
        partial(_count_block_shingles, shingle_words, n_partitions),
        "bucket int, block int, prints binary, counts binary",
    )
    totals = map_groups(
        counts.repartition(n_partitions, "bucket"),
        "bucket",
        _sum_bucket_counts,
        "bucket int, block int, totals binary",
    )
    compute_weights = partial(
        _compute_block_weights, shingle_words, n_texts, min_shared
    )
    totals_by_block = totals.repartition(n_partitions, "block")
    return map_cogroups(
        blocks, totals_by_block, "block", compute_weights, PROFILE_SCHEMA
    )


class _Shingled(NamedTuple):
    """A block's sorted distinct ``hashes`` and the ``tf`` of each (text, shingle) index pair."""

    hashes: np.ndarray
    text: np.ndarray
    shingle: np.ndarray
    tf: np.ndarray

    @classmethod
    def of(cls, block: pa.Table, shingle_words: int) -> "_Shingled":
        decompress = zstandard.ZstdDecompressor().decompress
        word_hashes, offsets = hash_words(
            [*map(decompress, block["words"].to_pylist())]
        )
        lengths = np.diff(offsets)
        counts = np.maximum(lengths - shingle_words + 1, np.minimum(lengths, 1))
        # Zero-pad each text so that a short one still forms a full shingle.
        padded = np.insert(word_hashes, np.repeat(offsets[1:], shingle_words), 0)
        starts = expand_ranges(
            offsets[:-1] + shingle_words * np.arange(len(counts)), counts
        )
        hashes = np.zeros(len(starts), np.uint64)
        for position in range(shingle_words):
            hashes = mix64(hashes + padded[position:][starts])
        hashes, shingle_idx = np.unique(hashes, return_inverse=True)
        pairs, tf = np.unique(
            lengths_to_parent_indices(counts) << 32 | shingle_idx, return_counts=True
        )
        return cls(hashes, pairs >> 32, pairs & 0xFFFFFFFF, tf)


def _pack_words(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
    """Normalize and compress each text's words, with best-effort deduplication within the task.

    Compressed words take less space than their hashes.
    """
    seen, compress = set(), zstandard.ZstdCompressor(level=1).compress
    for batch in split_batches_by_size(batches, "text", _BLOCK_BYTES):
        keys = batch["text_key"].to_pylist()
        row_idx_by_key = {
            key: row_idx for row_idx, key in enumerate(keys) if key not in seen
        }
        seen = set(keys) if len(seen) > _MAX_SEEN_TEXTS else seen.union(keys)
        deduped = batch.take(np.fromiter(row_idx_by_key.values(), np.int64))
        texts = pc.utf8_lower(deduped["text"]).cast(pa.binary()).to_pylist()
        yield {
            "text_key": deduped["text_key"],
            "words": [*map(compress, map(blank_separators, texts))],
        }


def _count_block_shingles(
    shingle_words: int, buckets: int, block: pa.Table
) -> ColumnBatch:
    shingled = _Shingled.of(block, shingle_words)
    # The high bits of a hash select its bucket; the low bits are its fingerprint.
    bucket_ids, sizes = np.unique(
        (shingled.hashes >> 32) * buckets >> 32, return_counts=True
    )
    fingerprints = (
        shingled.hashes.view(np.uint8).reshape(-1, 8)[:, :_FINGERPRINT_BYTES].flatten()
    )
    return {
        "bucket": bucket_ids,
        "block": pa.repeat(block["block"][0], len(bucket_ids)),
        "prints": to_binary(
            fingerprints, lengths_to_offsets(sizes) * _FINGERPRINT_BYTES
        ),
        "counts": to_binary(
            np.bincount(shingled.shingle).astype(np.uint32), lengths_to_offsets(sizes)
        ),
    }


def _sum_bucket_counts(rows: pa.Table) -> ColumnBatch:
    counts, offsets = from_binary(rows["counts"], np.uint32)
    fingerprints = np.zeros((len(counts), 8), np.uint8)
    fingerprints[:, :_FINGERPRINT_BYTES] = from_binary(rows["prints"])[0].reshape(
        -1, _FINGERPRINT_BYTES
    )
    _, shingle_idx = np.unique(
        fingerprints.view(np.uint64).ravel(), return_inverse=True
    )
    totals = np.bincount(shingle_idx, counts).astype(np.float32)[shingle_idx]
    return {
        "bucket": rows["bucket"],
        "block": rows["block"],
        "totals": to_binary(totals, offsets),
    }


def _compute_block_weights(
    shingle_words: int,
    n_texts: int,
    min_shared: float,
    block: pa.Table,
    answers: pa.Table,
) -> ColumnBatch:
    hashes, text_idx, shingle_idx, tf = _Shingled.of(block, shingle_words)
    doc_freq = from_binary(answers.sort_by("bucket")["totals"], np.float32)[0][
        shingle_idx
    ].astype(float)
    weights = tf * (1 + np.log((1 + n_texts) / (1 + doc_freq)))
    total_weight = np.bincount(text_idx, weights, len(block))
    unique_weight = np.bincount(text_idx, weights * (doc_freq == 1), len(block))
    total_count = np.bincount(text_idx, tf, len(block))
    unique_count = np.bincount(text_idx, tf * (doc_freq == 1), len(block))
    is_candidate = (total_count > 0) & (
        total_count - unique_count >= min_shared * total_count
    )
    shared_idx = np.flatnonzero(is_candidate[text_idx] & (doc_freq > 1))
    shared_idx = shared_idx[np.lexsort((doc_freq[shared_idx], text_idx[shared_idx]))]
    offsets = lengths_to_offsets(
        np.bincount(text_idx[shared_idx], minlength=len(block))[is_candidate]
    )
    return {
        "text_key": block["text_key"].filter(is_candidate),
        "shingles": pa.ListArray.from_arrays(
            offsets, hashes[shingle_idx[shared_idx]].view(np.int64)
        ),
        "weights": pa.ListArray.from_arrays(offsets, weights[shared_idx]),
        "own_weight": unique_weight[is_candidate],
        "total_weight": total_weight[is_candidate],
        "counts": pa.ListArray.from_arrays(offsets, tf[shared_idx].astype(np.int32)),
        "own_count": unique_count[is_candidate],
        "total_count": total_count[is_candidate],
    }
