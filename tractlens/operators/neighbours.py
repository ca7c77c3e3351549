"""Exact nearest-neighbour search by Manhattan (L1) distance, within groups of any size.

A group with few candidates fits in a single cell (index node). Larger groups are sorted along a
Z-order curve and packed into an R-tree. Each cell has a bounded number of entries (``parts``), each
with a bounding box. Queries traverse the tree from the root, with one shuffle per level, pruning
boxes that are farther away than the nearest point found so far. An outlier therefore costs no more
than any other query.

A cell's entries are not replicated per query. They are shuffled to the same task as the cell's
queries and sorted ahead of them, and the queries are then streamed in batches.
"""

import sys
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tractlens.operators.filters import all_present
from tractlens.operators.joins import lookup_join
from tractlens.operators.keys import positions_within
from tractlens.sources.workspace import materialize

# Pickle this module by value so the package does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CELL_PARTS = 512

# A cell with more queries than this is salted to spread it across several tasks.
_VISITS_PER_SHARE = 50_000

# Number of distances computed per chunk, chosen so the matrices fit in the CPU cache.
_PAIRS_PER_PASS = 16_000

_CELL = ["group_id", "cell"]


def nearest_neighbours(
    queries_df: DataFrame,
    candidates_df: DataFrame,
    group_keys: Sequence[str],
    axes: Sequence[str],
    cell_parts: int = CELL_PARTS,
) -> DataFrame:
    """Return all candidates at the minimum ``distance`` from each query point within its group.

    Both inputs must have distinct, non-null points with up to five integer ``axes``, and should be
    materialized. Each output row has the query's group keys and axes, and the candidate's other
    columns.
    """
    point = [*group_keys, *axes]
    payload = [name for name in candidates_df.columns if name not in point]
    inputs = [
        df.filter(all_present(*point))
        for df in (queries_df.select(*point), candidates_df)
    ]
    group_sizes_df = (
        inputs[1].groupBy(*group_keys).agg(F.count("*").alias("group_size"))
    )
    large_groups_df = materialize(
        group_sizes_df.filter(F.col("group_size") > cell_parts).select(*group_keys)
    )
    small_group_inputs, large_group_inputs = (
        [lookup_join(df, large_groups_df, group_keys, how) for df in inputs]
        for how in ("left_anti", "left_semi")
    )
    matches_df = _enter(*small_group_inputs, group_keys, point, axes, payload).drop(
        "bound"
    )
    if large_groups_df.isEmpty():
        return matches_df
    return matches_df.unionByName(
        _descend(*large_group_inputs, group_keys, axes, payload, cell_parts)
    )


def _descend(
    queries_df: DataFrame,
    candidates_df: DataFrame,
    group_keys: Sequence[str],
    axes: Sequence[str],
    payload: Sequence[str],
    cell_parts: int,
) -> DataFrame:
    """Build and traverse the index to find nearest neighbours in groups spanning multiple cells."""
    # Materialize the sort keys, as sorting by expressions re-evaluates them for every comparison.
    z_order_cols = {f"_curve_{i}": bits for i, bits in enumerate(_z_order(axes))}
    encoded_df = materialize(candidates_df.withColumns(z_order_cols))
    ranked_df = materialize(
        positions_within(encoded_df, group_keys, list(z_order_cols)).drop(*z_order_cols)
    )
    roots_df = materialize(
        ranked_df.filter("position = 0").select(*group_keys, "group_id", "group_size")
    )
    root_queries_df = materialize(
        lookup_join(queries_df, roots_df, group_keys, "inner")
    ).selectExpr("*", "0L AS position")

    point = [*group_keys, *axes]
    frontier_df = root_queries_df.filter("false")
    visit_cols = [*point, "group_id", F.col("position").alias("cell")]
    for level, parts in reversed(
        [*enumerate(_build_index_levels(ranked_df, axes, cell_parts))]
    ):
        min_size = cell_parts**level + 1
        max_size = cell_parts ** (level + 1)
        new_queries_df = root_queries_df.filter(
            F.col("group_size").between(min_size, max_size)
        )
        visits = frontier_df.select(*visit_cols).union(
            new_queries_df.select(*visit_cols)
        )
        output_cols, box = (
            (["group_id", "position"], _bounding_box_columns(axes))
            if level
            else (payload, [])
        )
        matches_df = _enter(visits, parts, _CELL, point, axes, output_cols, box)
        min_bound = F.min("bound").over(Window.partitionBy(*point))
        frontier_df = materialize(
            matches_df.withColumn("bound", min_bound).filter("distance <= bound")
        )
    return frontier_df.select(*point, "distance", *payload)


def _z_order(axes: Sequence[str]) -> list[Column]:
    """Return the Z-order (Morton) code of the coordinates as bigints, most significant first.

    Parsing a coordinate's binary digits in a higher base spreads its bits out for interleaving.
    """
    bits_per_axis = 63 // len(axes)

    def spread_bits(axis_index: int, shift: int) -> str:
        digits = f"bin(shiftright({axes[axis_index]} + {2**62}L, {shift}) & {2**bits_per_axis - 1}L)"
        return f"shiftleft(bigint(conv({digits}, {2 ** len(axes)}, 10)), {axis_index})"

    shifts = reversed(range(0, 63, bits_per_axis))
    return [
        F.expr(" | ".join(spread_bits(i, shift) for i in range(len(axes))))
        for shift in shifts
    ]


def _bounding_box_columns(axes: Sequence[str]) -> list[str]:
    """Return the column names of a bounding box, lower bounds first."""
    return [prefix + axis for prefix in ("low_", "high_") for axis in axes]


def _build_index_levels(
    ranked_df: DataFrame, axes: Sequence[str], cell_parts: int
) -> list[DataFrame]:
    """Return the entries of each index level with their ``cell``, from the leaves up.

    Leaf entries are points. Higher-level entries are bounding boxes with a representative point.
    """
    cell = F.expr(f"position div {cell_parts}")
    # Offsets are unique within a cell, so min_by takes every coordinate from the same point.
    midpoint_offset = F.abs(F.col("position") % cell_parts * 4 - (2 * cell_parts - 1))
    representative_point = [
        F.min_by(axis, midpoint_offset).alias(axis) for axis in axes
    ]

    max_group_size = ranked_df.agg(F.max("group_size")).first()[0]
    levels = [ranked_df.withColumn("cell", cell)]
    while cell_parts ** len(levels) < max_group_size:
        box_exprs = [
            agg_func(prefix + axis if len(levels) > 1 else axis).alias(prefix + axis)
            for prefix, agg_func in (("low_", F.min), ("high_", F.max))
            for axis in axes
        ]
        children_df = levels[-1].filter(F.col("group_size") > cell_parts ** len(levels))
        boxes_df = children_df.groupBy("group_id", "group_size", "cell").agg(
            *representative_point, *box_exprs
        )
        entries_df = boxes_df.withColumnRenamed("cell", "position").withColumn(
            "cell", cell
        )
        levels.append(materialize(entries_df))
    return levels


def _enter(
    visits: DataFrame,
    parts: DataFrame,
    cell: Sequence[str],
    point: Sequence[str],
    axes: Sequence[str],
    kept: Sequence[str],
    box: Sequence[str] = (),
) -> DataFrame:
    """Match each query to the entries of its cell that may contain its nearest neighbour.

    Each match includes the entry's ``kept`` columns. ``distance`` is measured to the entry's
    ``box`` if it has one, and otherwise to its point. ``bound`` is the distance to the nearest
    point seen in the cell.
    """
    salt_counts_df = visits.groupBy(*cell).agg(
        F.ceil(F.count("*") / _VISITS_PER_SHARE).alias("_shares")
    )
    hot_cells_df = materialize(salt_counts_df.filter("_shares > 1"))
    n_salts = F.coalesce("_shares", F.lit(1))
    salted_queries_df = lookup_join(visits, hot_cells_df, cell).select(
        *visits.columns,
        F.pmod(F.xxhash64(*axes), n_salts).alias("_share"),
        F.lit(True).alias("_is_visit"),
    )
    replicated_entries_df = lookup_join(parts, hot_cells_df, cell).select(
        *dict.fromkeys([*cell, *axes, *box, *kept]),
        F.explode(F.sequence(F.lit(0), n_salts - 1)).alias("_share"),
        F.lit(False).alias("_is_visit"),
    )
    combined_df = salted_queries_df.unionByName(
        replicated_entries_df, allowMissingColumns=True
    )
    key = [*cell, "_share"]
    # Sort by a hash first so most comparisons use the sort prefix without reading the rows.
    sorted_df = combined_df.repartition(*key).sortWithinPartitions(
        F.xxhash64(*key), *key, "_is_visit"
    )
    schema = combined_df.select(
        *point, F.expr("0L AS distance"), F.expr("0L AS bound"), *kept
    ).schema
    return sorted_df.mapInArrow(
        partial(_search_cells, key, point, axes, box, kept), schema
    )


def _search_cells(
    key: Sequence[str],
    point: Sequence[str],
    axes: Sequence[str],
    box: Sequence[str],
    kept: Sequence[str],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Match queries against their cell's entries, which precede them in the sorted input.

    Only the last cell's entries are buffered between batches.
    """

    def extract_coords(table: pa.Table, columns: Sequence[str]) -> np.ndarray:
        return np.array([table[name].to_numpy() for name in columns], np.int64)

    buffered_entries = []
    for batch in batches:
        table = pa.Table.from_batches([*buffered_entries, batch]).combine_chunks()
        key_changes = [
            pc.not_equal(table[name][1:], table[name][:-1]).to_numpy() for name in key
        ]
        cell_ids = np.concatenate([[0], np.cumsum(np.any(key_changes, axis=0))])
        is_query = table["_is_visit"].to_numpy()
        queries, entries = table.filter(is_query), table.filter(~is_query)
        query_offsets, entry_offsets = (
            np.searchsorted(cell_ids[mask], np.arange(cell_ids[-1] + 2))
            for mask in (is_query, ~is_query)
        )
        buffered_entries = entries.slice(entry_offsets[-2]).to_batches()

        query_coords = extract_coords(queries, axes)
        entry_coords = extract_coords(entries, [*axes, *box])
        matches = []
        for cell_id in np.flatnonzero(np.diff(query_offsets) * np.diff(entry_offsets)):
            cell_coords = entry_coords[
                :, entry_offsets[cell_id] : entry_offsets[cell_id + 1]
            ]
            chunk_size = _PAIRS_PER_PASS // cell_coords.shape[1] + 1
            end = query_offsets[cell_id + 1]
            for start in range(query_offsets[cell_id], end, chunk_size):
                query_idx, entry_idx, *metrics = _find_pairs_within_bound(
                    query_coords[:, start : min(start + chunk_size, end)], cell_coords
                )
                matches.append(
                    (query_idx + start, entry_idx + entry_offsets[cell_id], *metrics)
                )
        if matches:
            query_idx, entry_idx, *metrics = map(np.concatenate, zip(*matches))
            arrays = [
                *queries.select(point).take(query_idx).columns,
                *map(pa.array, metrics),
            ]
            arrays += [entries[name].take(entry_idx) for name in kept]
            yield from pa.table(
                arrays, [*point, "distance", "bound", *kept]
            ).to_batches()


def _find_pairs_within_bound(
    query_coords: np.ndarray, parts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the query index, entry index, distance and bound of each pair within the bound.

    Both inputs have one row per axis. For bounding boxes, ``parts`` has additional rows for the
    lower and then the upper corner.
    """
    query_coords = query_coords[:, :, None]
    points, *box = parts.reshape(-1, len(query_coords), parts.shape[1])
    distances = sum(np.abs(point - query) for query, point in zip(query_coords, points))
    bounds = distances.min(axis=1)
    if box:
        distances = sum(
            np.abs(query.clip(low, high) - query)
            for query, low, high in zip(query_coords, *box)
        )
    query_idx, entry_idx = np.divmod(
        np.flatnonzero(distances <= bounds[:, None]), parts.shape[1]
    )
    return query_idx, entry_idx, distances[query_idx, entry_idx], bounds[query_idx]
