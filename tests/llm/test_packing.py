import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    documents,
    load_reference_tokenizer,
    get_physical_plan,
    sample_rows,
    table,
    text,
)
from tests.support import collect_sorted_rows
from tractlens.llm import jobs
from tractlens.llm.pack_plans import (
    enumerate_patterns,
    fit_repeat_counts,
    pack_best_fit,
    plan_packs,
)
from tractlens.llm.packing import (
    assemble_sequences,
    tokenize_into_pieces,
    pack_and_assemble,
    pack_pieces,
)
from tractlens.llm.tokenization import get_tokenizer_path

TOKENIZER = "word_bpe_49k.json"


def sequences_of(packs) -> int:
    return sum(pack.repeats for pack in packs)


def reference_best_fit_bin_count(lengths: list[int], capacity: int) -> int:
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        remaining = min(
            (remaining for remaining in remaining_capacities if remaining >= length),
            default=capacity,
        )
        if remaining < capacity:
            remaining_capacities.remove(remaining)
        remaining_capacities.append(remaining - length)
    return len(remaining_capacities)


def get_sequence_lengths(layout) -> list[int]:
    """Return each sequence's length, asserting that offsets and IDs are contiguous from 0."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in collect_sorted_rows(
        layout, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert list(sequence_lengths) == list(range(len(sequence_lengths)))
    return list(sequence_lengths.values())


@settings(deadline=None)
@given(st.lists(st.integers(1, 24), max_size=80))
def test_plans_pack_each_piece_exactly_once(lengths):
    histogram = np.bincount(np.array(lengths, int), minlength=25)
    fitted, residual = plan_packs(histogram)
    packed_counts = Counter()
    for pack in fitted + residual:
        size = sum(length * count for length, count in pack.contents)
        assert size == 24 if pack in fitted else size <= 24
        for length, count in pack.contents:
            packed_counts[length] += count * pack.repeats
    assert packed_counts == Counter(lengths)
    assert sequences_of(pack_best_fit(histogram)) == reference_best_fit_bin_count(
        lengths, 24
    )


def test_fitted_repeat_counts_satisfy_kkt_conditions():
    histogram = np.array([0, 5, 0, 40, 7, 0, 90, 3, 0, 11, 2])
    patterns = enumerate_patterns(histogram, 3)
    matrix = np.array([np.bincount(pattern, minlength=11) for pattern in patterns]).T
    repeats = fit_repeat_counts(patterns, histogram, steps=20_000)
    gradient = matrix.T @ (
        np.arange(11) / np.maximum(histogram, 1) * (matrix @ repeats - histogram)
    )
    assert repeats.min() >= 0 and gradient.min() > -1e-6
    assert np.abs(gradient * repeats).max() < 1e-5


def test_pattern_packing_outperforms_best_fit_on_adversarial_input():
    histogram = np.bincount([51, 27, 26, 23, 23], minlength=101) * 6000
    assert sequences_of(pack_best_fit(histogram)) == 11_000
    assert sum(map(sequences_of, plan_packs(histogram))) < 9100


@pytest.mark.parametrize("scale", [1, 10**6])
def test_fitted_patterns_cover_most_of_a_realistic_corpus(scale):
    lengths = np.random.default_rng(0).lognormal(6.5, 1, 50_000).astype(int) % 4096 + 1
    fitted, residual = map(
        sequences_of, plan_packs(np.bincount(lengths, minlength=4097) * scale)
    )
    assert fitted > 4 * residual
    assert fitted + residual < 1.001 * scale * lengths.sum() / 4096


def test_sample_packs_into_minimum_number_of_sequences(spark, sample_dir):
    tokenizer = load_reference_tokenizer(TOKENIZER)
    expected = []
    for row in sample_rows(sample_dir, "documents"):
        ids = np.array(
            [*tokenizer.encode(row["text"], add_special_tokens=False).ids, 1], "<u4"
        )
        for i, start in enumerate(range(0, len(ids), 4096)):
            piece = ids[start : start + 4096]
            expected.append((row["doc_id"], i, start, len(piece), zlib.crc32(piece)))
    layout = jobs.packed_sequences(spark, sample_dir).toArrow()
    assert collect_sorted_rows(
        layout, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == sorted(expected)
    lengths = get_sequence_lengths(layout)
    assert max(lengths) <= 4096 and len(lengths) == -(-sum(lengths) // 4096)


def test_assembly_preserves_token_ids_for_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "a"),
        (3, "a b"),
        (3, "a b"),
        (4, "a " * 15),
        (5, text(1, 900)),
    ]
    pieces = tokenize_into_pieces(
        documents(spark, rows), get_tokenizer_path(TOKENIZER), 1, 16
    )
    short_doc_lengths = collect_sorted_rows(
        pieces.filter("doc_id IS DISTINCT FROM 5"), "doc_id", "length"
    )
    assert short_doc_lengths == [(1, 1), (2, 1), (3, 3), (3, 3), (4, 16), (None, 2)]

    layout = pack_pieces(pieces, 16)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(layout).collect()
    }
    for row in layout.collect():
        assert sequences[row.sequence_id][4 * row.offset :][: 4 * row.length] == row.ids


@pytest.mark.parametrize(("end_id", "id_bytes"), [(1, 2), (70_000, 4)])
def test_token_ids_are_shuffled_once_using_narrowest_dtype(
    spark, settings, end_id, id_bytes
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.files.maxRecordsPerFile": 600,
        }
    )
    docs = documents(spark, [(i, text(i, 1 + i % 40)) for i in range(900)])
    path = get_tokenizer_path(TOKENIZER)
    uint32_df = tokenize_into_pieces(docs, path, end_id, 32)
    compact_df = tokenize_into_pieces(docs, path, end_id, 32, True)
    assert compact_df.filter(f"length(ids) <> {id_bytes} * length").isEmpty()

    layout, sequences = pack_and_assemble(compact_df, 32)
    operators = re.findall(
        r"Exchange \w+\([a-z_]+|MapInArrow|Join", get_physical_plan(sequences)
    )
    exchanges = [f"Exchange hashpartitioning({key}" for key in ("sequence_id", "file")]
    assert operators == ["MapInArrow", exchanges[0], "MapInArrow", exchanges[1]]
    ids = {row.sequence_id: row.ids for row in sequences.collect()}
    actual = {
        (row.doc_id, row.piece): ids[row.sequence_id][4 * row.offset :][
            : 4 * row.length
        ]
        for row in layout.collect()
    }
    assert actual == {(row.doc_id, row.piece): row.ids for row in uint32_df.collect()}


def test_handles_skewed_lengths_and_column_name_collisions(spark):
    pieces = table(
        spark, [(1, -1)] * 5000 + [(7, -1)] * 300, "length bigint, offset bigint"
    )
    layout = pack_pieces(pieces, 10)
    assert get_sequence_lengths(layout) == [10] * 710
    assert collect_sorted_rows(layout.select("rank").distinct()) == [("theirs",)]


def test_handles_empty_input_and_rejects_invalid_lengths(spark):
    assert jobs.build_packing_layout(documents(spark, [])).count() == 0
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(table(spark, [(0,), (None,), (11,), (5,)], "length bigint"), 10)
