"""Tiles cover every candidate pair while staying bounded in number and size."""

from collections import defaultdict
from itertools import combinations

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tractlens.llm.tiles import GRADES, assign_cells, compute_grades, explode_tiles
from tractlens.sources.workspace import create_literal_table

CELL_TEXTS = 10


def collect_tile_members(spark, members: list[tuple[int, bool]]) -> list[list[int]]:
    """Return the sorted member indices of each tile, given ``(grade, is_probe)`` members."""
    rows = [(b"hood", text_key, 1, *member) for text_key, member in enumerate(members)]
    schema = "hood binary, text_key int, size bigint, grade int, is_probe boolean"
    cells_df = assign_cells(create_literal_table(spark, rows, schema), CELL_TEXTS)
    tiles = defaultdict(list)
    for tile, text_key in cells_df.select(explode_tiles(), "text_key").collect():
        tiles[tile].append(text_key)
    return [sorted(tile) for tile in tiles.values()]


@given(
    shared=st.lists(
        st.tuples(st.floats(9, 10), st.floats(9, 10)), min_size=1, max_size=4
    ),
    own=st.tuples(st.floats(0, 5), st.floats(0, 5)),
)
def test_grades_never_prune_pair_at_threshold(shared, own):
    weights, own = np.array(shared), np.array(own)
    similarity = weights.min(axis=1).sum() / (weights.max(axis=1).sum() + own.sum())
    assert (
        compute_grades(own, own + weights.sum(axis=0), similarity - 1e-9).sum() < GRADES
    )


def test_every_candidate_pair_shares_a_tile(spark):
    members = [(i % (GRADES + 1), i % 3 == 0) for i in range(600)]
    tiles = collect_tile_members(spark, members)
    candidate_pairs = {
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(members), 2)
        if (a[1] or b[1]) and a[0] + b[0] < GRADES
    }
    assert candidate_pairs <= {pair for tile in tiles for pair in combinations(tile, 2)}
    assert max(map(len, tiles)) <= 4 * CELL_TEXTS


def test_probe_pair_gets_a_tile_and_non_probe_pair_does_not(spark):
    assert collect_tile_members(spark, [(0, True), (0, True)]) == [[0, 1]]
    assert collect_tile_members(spark, [(0, False), (0, False)]) == []


def test_template_variants_are_tiled_only_with_base_template(spark):
    variants = [(GRADES // 2, True)] * 2000
    assert collect_tile_members(spark, variants) == []
    tiles = collect_tile_members(spark, [(0, False), *variants])
    assert all(tile[0] == 0 for tile in tiles)
    assert sorted(text_key for tile in tiles for text_key in tile[1:]) == list(
        range(1, 2001)
    )
