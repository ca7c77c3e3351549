import math
import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import documents, prose, sample_rows, text
from tests.support import collect_sorted_rows, write_tables
from tractlens.llm import jobs, near_duplicates
from tractlens.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from tractlens.llm.shingle_weights import build_weighted_profiles
from tractlens.llm.weighted_minhash import draw_samples, mix64
from tractlens.llm.words import hash_words


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def brute_force_clusters(
    texts: dict[int, str], threshold: float = 0.8
) -> dict[int, int]:
    """Cluster texts by TF-IDF or TF Jaccard similarity, checking all pairs sharing a shingle."""
    counts = {}
    for content in set(texts.values()):
        words = re.findall(r"[0-9a-z\x80-\U0010ffff]+", content.lower())
        starts = range(max(len(words) - 4, bool(words)))
        counts[content] = Counter(tuple(words[start : start + 5]) for start in starts)
    doc_freq = Counter(shingle for shingles in counts.values() for shingle in shingles)
    idf = {
        shingle: 1 + math.log((1 + len(counts)) / (1 + n))
        for shingle, n in doc_freq.items()
    }

    def similarity(left: Counter, right: Counter) -> float:
        min_weights, max_weights = (
            [idf[s] * n for s, n in c.items()] for c in (left & right, left | right)
        )
        return max(
            sum(min_weights) / sum(max_weights),
            (left & right).total() / (left | right).total(),
        )

    inverted_index = defaultdict(list)
    for doc_id, content in texts.items():
        for shingle in [content, *counts[content]]:
            inverted_index[shingle].append(doc_id)
    pairs = {
        pair
        for ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(ids, 2)
    }
    edges = [
        (left, right)
        for left, right in pairs
        if texts[left] == texts[right]
        or similarity(counts[texts[left]], counts[texts[right]]) >= threshold
    ]
    return reference_connected_components(texts, edges)


def apply_random_edits(words: list[str], seed: int, n_edits: int) -> str:
    edited = list(words)
    for position, word in zip(
        random.Random(seed).sample(range(len(words)), n_edits), prose(seed, n_edits)
    ):
        edited[position] = word
    return " ".join(edited)


@pytest.mark.parametrize("scale", [0.01, 1, 300])
def test_minhash_collision_rate_approximates_weighted_jaccard(scale):
    rng = np.random.default_rng(1)
    elements = mix64(np.arange(1, 301, dtype=np.uint64))
    left_weights = rng.uniform(0.1, 3, 300) * scale
    right_weights = left_weights * rng.uniform(0.4, 1.6, 300)
    (left_samples, left_levels), (right_samples, right_levels) = (
        draw_samples(elements, weights, 8000)
        for weights in (left_weights, right_weights)
    )
    collision_rate = np.mean(
        (left_samples == right_samples) & (left_levels == right_levels)
    )
    similarity = (
        np.minimum(left_weights, right_weights).sum()
        / np.maximum(left_weights, right_weights).sum()
    )
    assert collision_rate == pytest.approx(similarity, abs=0.02)


def test_weights_are_tf_idf_over_distinct_texts(spark):
    docs = documents(spark, [(1, "a b a b a"), (2, "A, b c"), (3, "A, b c"), (4, "x")])
    profiles = collect_sorted_rows(
        build_weighted_profiles(docs, 2, 0).select("own_weight", "total_weight")
    )
    shared_idf = 1 + math.log(4 / 3)
    rare_idf = 1 + math.log(4 / 2)
    expected = [
        (rare_idf, rare_idf),
        (rare_idf, rare_idf + shared_idf),
        (2 * rare_idf, 2 * rare_idf + 2 * shared_idf),
    ]
    assert profiles == [pytest.approx(row) for row in expected]


def test_sample_clusters_match_brute_force(spark, sample_dir):
    expected = brute_force_clusters(
        {r["doc_id"]: r["text"] for r in sample_rows(sample_dir, "documents")}
    )
    sizes = Counter(expected.values())
    assert collect_sorted_rows(jobs.near_duplicate_groups(spark, sample_dir)) == [
        (doc_id, root, sizes[root], doc_id == root)
        for doc_id, root in sorted(expected.items())
    ]


def test_clusters_match_brute_force_with_many_pairs_near_threshold(
    spark, settings, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "_CELL_SHINGLES", 4000)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    for variant_edit_limit, copy_edit_limit, n_clusters in [(5, 4, 4), (7, 5, 46)]:
        variants = [
            apply_random_edits(prose(0, 200), seed, seed % variant_edit_limit).split()
            for seed in range(1, 31)
        ]
        texts = {
            i: apply_random_edits(variants[i % 30], 100 + i, i % copy_edit_limit)
            for i in range(120)
        }
        texts |= {i: text(i, 30) for i in range(1000, 1400)}
        expected = brute_force_clusters(texts)
        assert len({expected[i] for i in range(120)}) == n_clusters

        clusters_df = cluster_near_duplicates(documents(spark, texts.items()))
        assert dict(collect_sorted_rows(clusters_df, "doc_id", "class_id")) == expected


@pytest.mark.parametrize("copies", [1, 400])
def test_detects_near_duplicates_regardless_of_cluster_size(spark, copies):
    # Three edits preserve at least 181 of 196 shingles, a similarity of 0.85 to the original.
    texts = [
        text(0, 200),
        *(apply_random_edits(prose(0, 200), 1 + i, 3) for i in range(copies)),
    ]
    texts += [text(i, 30) for i in range(1000, 1100)]
    clusters_df = cluster_near_duplicates(documents(spark, enumerate(texts)))
    assert collect_sorted_rows(
        clusters_df.filter("class_size > 1").groupBy("class_id").count()
    ) == [(0, copies + 1)]


def test_detects_near_duplicates_with_different_boilerplate(spark):
    # The first two texts share only 96 of 126 shingles, but those shingles have a high IDF.
    texts = [f"{text(i % 2, 15)} {text(10 + max(i, 1), 100)}" for i in range(200)]
    clusters_df = cluster_near_duplicates(documents(spark, enumerate(texts)))
    assert collect_sorted_rows(
        clusters_df.filter("class_size > 1"), "doc_id", "class_id"
    ) == [(0, 0), (1, 0)]


@pytest.fixture
def tile_rows(monkeypatch) -> list[int]:
    """Record the tile row count of each verification pass, with cells limited to a few texts."""
    counts = []
    map_groups = near_duplicates.map_groups

    def map_groups_spy(tiles, *args):
        counts.append(tiles.count())
        return map_groups(tiles, *args)

    monkeypatch.setattr(near_duplicates, "map_groups", map_groups_spy)
    monkeypatch.setattr(near_duplicates, "_CELL_SHINGLES", 2000)
    return counts


def test_verification_is_linear_for_large_cluster_with_dissimilar_bucket_leader(
    spark, tile_rows
):
    # The prefix is so common that it is the leader of the buckets it shares with the near-duplicates.
    original = prose(0, 200)
    prefix = " ".join(original[:160])
    texts = [prefix, *(f"{' '.join(original)} {i}" for i in range(600))]
    texts += [f"{prefix} {text(i, 100)}" for i in range(1, 1200)]
    clusters_df = cluster_near_duplicates(documents(spark, enumerate(texts)))
    assert collect_sorted_rows(
        clusters_df.filter("class_size > 1").groupBy("class_id").count()
    ) == [(1, 600)]
    assert sum(tile_rows) < 6 * 600


def test_verification_is_linear_for_large_clusters_with_long_shared_prefix(
    spark, tile_rows
):
    originals = [prose(0, 410) + prose(i, 90) for i in (1, 2, 3)]
    for size in (300, 600):
        texts = [
            apply_random_edits(originals[i % 3], 10 + i, 1) for i in range(3 * size)
        ]
        clusters_df = cluster_near_duplicates(documents(spark, enumerate(texts)))
        assert collect_sorted_rows(clusters_df.groupBy("class_id").count()) == [
            (i, size) for i in range(3)
        ]
    assert sum(tile_rows[2:]) < 2.2 * sum(tile_rows[:2])
    assert tile_rows[1] == tile_rows[3] == 0


def test_heavily_edited_copies_are_compared_only_with_short_texts_in_group(
    spark, tile_rows
):
    # A text whose last 28 words are replaced is similar only to the truncated original.
    original = prose(0, 200)
    texts = [" ".join(original), " ".join(original[:172])]
    texts += [apply_random_edits(original, i, 1) for i in range(1, 301)]
    texts += [apply_random_edits(original, i, 7) for i in range(301, 501)]
    texts += [" ".join(original[:172] + prose(i, 28)) for i in range(501, 511)]
    clusters_df = cluster_near_duplicates(documents(spark, enumerate(texts)))
    member_ids = {
        doc_id
        for (doc_id,) in collect_sorted_rows(
            clusters_df.filter("class_id = 0"), "doc_id"
        )
    }
    assert member_ids >= {*range(302), *range(502, 512)}
    assert len(member_ids) < 330
    assert tile_rows[1] < 4 * len(texts)


@given(
    st.lists(
        st.lists(st.sampled_from(["a", "b", "é", "x" * 7, "y" * 30, " "])).map("".join)
    )
)
def test_word_hashes_are_equal_only_for_equal_words(texts):
    hashes, offsets = hash_words([content.encode() for content in texts])
    words = [word for content in texts for word in content.split()]
    assert np.diff(offsets).tolist() == [len(content.split()) for content in texts]
    assert len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes)))


def test_32_bit_hash_collisions_do_not_merge_clusters_at_custom_threshold(
    spark, tmp_path
):
    words_by_hash = defaultdict(set)
    for word in prose(0, 400_000):
        words_by_hash[xxhash.xxh32_intdigest(word)].add(word)
    texts = dict(
        enumerate(
            word for words in words_by_hash.values() if len(words) > 1 for word in words
        )
    )
    assert texts
    texts |= {
        1000 + i: apply_random_edits(prose(i // 2, 200), 99 + i, i // 6)
        for i in range(60)
    }
    expected = brute_force_clusters(texts, 0.5)
    assert expected != brute_force_clusters(texts)

    docs = pa.table({"doc_id": [*texts], "text": [*texts.values()]})
    input_dir = write_tables(tmp_path, documents=docs)
    clusters_df = jobs.near_duplicate_groups(spark, input_dir, similarity=0.5)
    assert dict(collect_sorted_rows(clusters_df, "doc_id", "class_id")) == expected


def test_handles_edge_case_rows(spark):
    long_doc_words = prose(1, 60_000)
    rows = [
        *[
            (1, None),
            (2, ""),
            (3, "?!"),
            (4, "..."),
            (5, "Two words"),
            (6, "two WORDS."),
        ],
        *[(None, text(2, 50)), (7, text(2, 50)), (7, text(2, 50)), (None, text(3, 50))],
        *[
            (8, " ".join(long_doc_words)),
            (9, apply_random_edits(long_doc_words, 4, 20)),
            (9, text(5, 50)),
        ],
    ]
    docs = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [rows[i] for i in (0, 2, 3, 4, 7, 10, 12, 9)]
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text", "key") == [
        (*row, "theirs") for row in expected
    ]


def test_handles_empty_input(spark):
    assert cluster_near_duplicates(documents(spark, [])).count() == 0
