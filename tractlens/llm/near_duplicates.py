"""Near-duplicate detection using weighted MinHash over TF-IDF shingles.

Two texts match if they are similar under either TF-IDF or plain TF weighting. TF-IDF discounts
differing boilerplate. TF is needed because near duplicates raise the document frequency of the very
shingles they share, so their TF-IDF similarity drops as their number grows.

1. Deduplicate exact copies and compute weighted shingles for each distinct text. Prune texts whose
   fraction of shared shingles is below the threshold, since they cannot match any other text.
2. Hash consistent weighted samples into LSH bands under both weightings. In each bucket, the text
   with the most frequent shingles is the leader, and the others join its candidate group.
3. Verify leaders against their candidates by weighted Jaccard similarity. This links most of a
   cluster of near duplicates in linear time.
4. Verify texts outside a group's largest cluster against the whole group, so that no edge between
   candidates is missed. If there are many such texts, :mod:`tractlens.llm.prefix_filter` first
   separates those that cannot be similar.

Verification runs on the bounded tiles of :mod:`tractlens.llm.tiles`, and each tile returns only
edges that merge two clusters.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractlens.llm.prefix_filter import group_by_prefix_filter, split_by_length
from tractlens.llm.ragged import lengths_to_offsets, lengths_to_parent_indices
from tractlens.llm.runtime import ColumnBatch, map_batches, map_groups, store
from tractlens.llm.shingle_weights import build_weighted_profiles
from tractlens.llm.texts import text_key
from tractlens.llm.tiles import assign_cells, compute_grades, explode_tiles
from tractlens.llm.weighted_minhash import compute_band_keys, draw_samples
from tractlens.operators.components import connected_components
from tractlens.operators.joins import lookup_join

# Approximate shingle budget per cell (a tile is two cells), and the overhead added for each text.
_CELL_SHINGLES = 100_000
_SHINGLES_PER_TEXT = 100

# Tolerance so that floating-point error in weight sums cannot reject a pair at the threshold.
_ROUNDING = 1e-9

# False negative rate: the probability that two texts exactly at the threshold share no band.
_MISS_CHANCE = 5e-5

_MEMBER = ("text_key", "size", "grade")

# Profile columns for a text's (shared, unshared, total) shingle weights, under TF-IDF and TF.
_WEIGHTINGS = (
    ("weights", "own_weight", "total_weight"),
    ("counts", "own_count", "total_count"),
)


def cluster_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    bands: int | None = None,
    band_samples: int = 5,
) -> DataFrame:
    """Assign each row to a cluster of near duplicates.

    Returns ``doc_id``, ``class_id``, ``class_size``, ``kept`` and ``text_key``. A cluster is a
    connected component of documents linked by similarities of at least ``threshold``. Its smallest
    id is the ``class_id``, and that document is marked ``kept``. By default, ``bands`` is chosen so
    that a pair at the threshold becomes a candidate with probability 0.99995 (25 bands for 0.8).

    A pair's similarity is the greater of its TF-IDF and TF similarities, so texts that share enough
    of their shingles are linked regardless of how many other near duplicates exist.

    Identical texts always share a cluster, with null treated as empty. Texts without words match
    only identical texts. A null id is kept only if its cluster has no other id. Duplicate rows are
    all counted and get the same result. Texts of any length are compared in full. Empty input
    gives empty output, and other columns are ignored regardless of their names.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must lie above 0, and at 1 at most.")
    collision_prob = (threshold - _ROUNDING) ** band_samples
    bands = bands or math.ceil(math.log(_MISS_CHANCE) / math.log1p(-collision_prob))
    profiles = store(
        build_weighted_profiles(docs, shingle_words, threshold - _ROUNDING)
    )
    candidates = _build_candidate_groups(
        profiles, bands, band_samples, threshold - _ROUNDING
    )
    roots = _find_verified_components(candidates, profiles, threshold - _ROUNDING)

    members = store(
        _with_roots(store(docs.select("doc_id", text_key())), "text_key", roots)
    )
    sort_key = F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "text_key")
    clusters = members.groupBy("root").agg(
        F.min(sort_key).alias("keeper"), F.count("*").alias("n")
    )
    canonical = F.coalesce("keeper", sort_key)
    return lookup_join(members, store(clusters.filter("n > 1")), ["root"]).select(
        "doc_id",
        canonical["doc_id"].alias("class_id"),
        F.coalesce("n", F.lit(1)).alias("class_size"),
        (canonical == sort_key).alias("kept"),
        "text_key",
    )


def drop_near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Keep exactly one row per near-duplicate cluster, preserving all columns."""
    clusters = cluster_near_duplicates(docs, threshold)
    canonical_keys = clusters.filter("kept").select(
        F.struct("doc_id", "text_key").alias("key")
    )
    rows = docs.select(
        F.struct("doc_id", text_key()).alias("key"), F.struct("*").alias("row")
    )
    return (
        rows.join(canonical_keys, "key", "left_semi")
        .dropDuplicates(["key"])
        .select("row.*")
    )


def _build_candidate_groups(
    profiles: DataFrame, bands: int, band_samples: int, threshold: float
) -> DataFrame:
    """Return each text that shares an LSH bucket, once per distinct bucket ``leader``."""
    schema = "band bigint, text_key binary, size bigint, grade int, rarity double"
    banded = store(
        map_batches(
            profiles,
            partial(_compute_lsh_bands, bands, band_samples, threshold),
            schema,
        )
    )
    leaders = (
        banded.groupBy("band")
        .agg(
            F.min(F.struct("rarity", "text_key")).alias("best"),
            F.count("*").alias("texts"),
        )
        .filter("texts > 1")
        .selectExpr("band", "best.text_key AS leader")
    )
    with_leaders = lookup_join(banded, store(leaders), ["band"], "inner")
    return store(with_leaders.select("leader", *_MEMBER).distinct())


def _find_verified_components(
    candidates: DataFrame, profiles: DataFrame, threshold: float
) -> DataFrame:
    """Verify candidate pairs and return the connected components of the resulting edges."""
    leader_pass = candidates.selectExpr(
        "leader AS hood", *_MEMBER, "text_key AS root", "text_key = leader AS is_probe"
    )
    roots = connected_components(_find_verified_edges(leader_pass, profiles, threshold))

    groups = _with_roots(candidates, "leader", roots).selectExpr(
        "root AS hood", *_MEMBER
    )
    # A text has at most one row per band here, so this join has no hot keys.
    members = groups.distinct().join(
        roots.withColumnRenamed("node", "text_key"), "text_key", "left"
    )
    remaining = _flag_probes(members.withColumn("root", F.coalesce("root", "text_key")))
    oversized = remaining.filter("is_crowd")
    if not oversized.isEmpty():
        near, far = split_by_length(
            group_by_prefix_filter(oversized, profiles, threshold), profiles, threshold
        )
        remaining = remaining.filter("NOT is_crowd").unionByName(_flag_probes(near))
        remaining = remaining.drop("is_crowd").unionByName(far)
    return connected_components(
        roots.union(_find_verified_edges(remaining, profiles, threshold))
    )


def _flag_probes(members: DataFrame) -> DataFrame:
    """Keep groups with multiple clusters, and flag members outside the largest one as probes.

    ``is_crowd`` marks groups whose probes do not fit in a single cell.
    """
    members = store(members)
    mixed_groups = (
        members.groupBy("hood", "root")
        .agg(F.sum("size").alias("size"))
        .groupBy("hood")
        .agg(
            F.max(F.struct("size", "root"))["root"].alias("largest"),
            (F.sum("size") - F.max("size")).alias("others"),
        )
        .filter("others > 0")
    )
    flags = ("root <> largest AS is_probe", f"others > {_CELL_SHINGLES} AS is_crowd")
    mixed_members = lookup_join(members, store(mixed_groups), ["hood"], "inner")
    return store(mixed_members.selectExpr(*members.columns, *flags))


def _with_roots(df: DataFrame, key_col: str, roots: DataFrame) -> DataFrame:
    joined = lookup_join(df, roots.withColumnRenamed("node", key_col), [key_col])
    return joined.withColumn("root", F.coalesce("root", key_col))


def _find_verified_edges(
    members: DataFrame, profiles: DataFrame, threshold: float
) -> DataFrame:
    """Return edges between the roots of each probe and of similar texts in its group (``hood``)."""
    profile_cols = ("shingles", "weights", "total_weight", "counts", "total_count")
    # Build the hash table from the small side so the large profiles are streamed without a sort.
    tiles = (
        assign_cells(members, _CELL_SHINGLES)
        .hint("shuffle_hash")
        .join(profiles, "text_key")
        .select(explode_tiles(), "root", "is_probe", *profile_cols)
    )
    link_tile = partial(_link_similar_in_tile, threshold)
    return store(map_groups(tiles, "tile", link_tile, "node binary, root binary"))


def _compute_lsh_bands(
    bands: int, band_samples: int, threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[ColumnBatch]:
    for batch in batches:
        lengths = batch["shingles"].value_lengths().to_numpy()
        unshared = batch["own_count"].to_numpy()
        total = batch["total_count"].to_numpy()
        for shared_col, unshared_col, _ in _WEIGHTINGS:
            keys = [
                *_iter_candidate_band_keys(
                    batch, shared_col, unshared_col, bands, band_samples
                )
            ]
            rows = lengths_to_parent_indices(
                np.array([len(row_keys) for row_keys in keys])
            )
            yield {
                "band": np.concatenate(keys),
                "text_key": batch["text_key"].take(rows),
                "size": lengths[rows] + _SHINGLES_PER_TEXT,
                "grade": compute_grades(unshared, total, threshold)[rows],
                "rarity": (batch["total_weight"].to_numpy() / lengths)[rows],
            }


def _iter_candidate_band_keys(
    batch: pa.RecordBatch,
    shared_col: str,
    unshared_col: str,
    bands: int,
    band_samples: int,
) -> Iterator[np.ndarray]:
    """Yield each text's band keys under one weighting, skipping bands that cannot collide."""
    unshared_weights = batch[unshared_col].to_numpy()
    for row, key in enumerate(batch["text_key"].to_pylist()):
        elements = batch["shingles"][row].values.to_numpy().view(np.uint64)
        weights = batch[shared_col][row].values.to_numpy()
        shared_count = len(elements)
        if unshared_weights[row] > 0:
            # Treat all unshared shingles as one element, which preserves collision probabilities.
            elements = np.append(elements, np.frombuffer(key, np.uint64, 1))
            weights = np.append(weights, unshared_weights[row])
        sample_indices, levels = draw_samples(elements, weights, bands * band_samples)
        can_collide = (sample_indices < shared_count).reshape(bands, -1).all(axis=1)
        yield compute_band_keys(elements[sample_indices], levels, bands)[can_collide]


def _link_similar_in_tile(threshold: float, tile: pa.Table) -> ColumnBatch:
    shingles = tile["shingles"].combine_chunks()
    codes = shingles.flatten().dictionary_encode().indices.to_numpy().astype(np.intp)
    offsets = lengths_to_offsets(shingles.value_lengths().to_numpy())
    weightings = [
        (
            tile[shared].combine_chunks().flatten().to_numpy().astype(float),
            tile[total].to_numpy(),
        )
        for shared, _, total in _WEIGHTINGS
    ]
    roots = tile["root"].combine_chunks().dictionary_encode()
    root_codes = roots.indices.to_numpy()
    labels = np.arange(len(roots.dictionary))

    probe_weights = np.zeros(codes.max() + 1)
    for probe in np.flatnonzero(tile["is_probe"].to_numpy()):
        if (labels == labels[0]).all():
            break
        probe_slice = slice(offsets[probe], offsets[probe + 1])
        is_similar = np.zeros(len(tile), bool)
        for weights, totals in weightings:
            probe_weights[codes[probe_slice]] = weights[probe_slice]
            intersection = np.add.reduceat(
                np.minimum(probe_weights[codes], weights), offsets[:-1]
            )
            is_similar |= intersection >= threshold * (
                totals + totals[probe] - intersection
            )
        probe_weights[codes[probe_slice]] = 0
        merge_mask = np.isin(labels, labels[root_codes[is_similar]])
        labels[merge_mask] = labels[root_codes[probe]]
    merged = np.flatnonzero(labels != np.arange(len(labels)))
    return {
        "node": roots.dictionary.take(merged),
        "root": roots.dictionary.take(labels[merged]),
    }
