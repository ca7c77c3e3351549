"""Tests for county outlines and hot spot detection on synthetic geometries and sample data."""

import json
import math
import time
from collections import Counter, defaultdict
from itertools import pairwise, product

import pytest

from tests.support import (
    assert_same_rows,
    make_loan,
    collect_sorted_rows,
    run_sql,
    make_unit_square,
    write_tables,
)
from tractlens.functions import polygons
from tractlens.plans import geography, geography_sql
from tractlens.sources.releases import current_release


def reference_outline_metrics(rings: list[list[dict]]) -> tuple[int, float, int, float]:
    """Dissolve a county's rings and return the edge count, perimeter, component count and area."""
    points = ([(point["lon"], point["lat"]) for point in ring] for ring in rings)
    edge_counts = Counter(edge for ring in points for edge in pairwise(ring))
    edges = [
        *(
            edge_counts - Counter({(b, a): n for (a, b), n in edge_counts.items()})
        ).elements()
    ]
    components = {point: {point} for edge in edges for point in edge}
    for edge in edges:
        smaller, larger = sorted(map(components.get, edge), key=len)
        larger |= smaller
        components |= dict.fromkeys(smaller, larger)
    area = math.fsum((b[0] - a[0]) * (b[1] + a[1]) / 2 for a, b in edges)
    perimeter = sum(math.dist(*edge) for edge in edges)
    return len(edges), perimeter, len({*map(id, components.values())}), area


def test_dissolve_removes_shared_edges_and_preserves_holes(spark, tmp_path, output_dir):
    # Eight squares around a hole, one touching a corner, one disjoint, and one in the next county.
    origins = [
        *(origin for origin in product(range(3), range(3)) if origin != (1, 1)),
        (3, 3),
        (9, 9),
    ]
    boundaries = [
        (i, 17, 31, i, [make_unit_square(*origin)]) for i, origin in enumerate(origins)
    ]
    rates = [
        (1, 7, None, 1, "90_plus"),
        (2, 7, None, 2, "90_plus"),
        (3, 7, None, 9, "90_PLUS"),
    ]
    data_dir = write_tables(
        tmp_path,
        tract_boundaries=[*boundaries, (99, 17, 43, 1, [make_unit_square(3, 0)])],
        wh_counties=[(7, 17, 31, "Ash"), (8, 17, 97, "Elm")],
        wh_delinquency=[*rates, (4, 8, None, 3, "90_plus")],
    )
    assert collect_sorted_rows(
        geography.county_delinquency_map(spark, data_dir, output_dir=output_dir)
    ) == [
        (17, 31, 10, 24, 24, 3, 10, 1.5),
        (17, 43, 1, 4, 4, 1, 1, None),
    ]
    release = current_release(spark, output_dir)
    assert collect_sorted_rows(release.read("unmapped_counties")) == [(17, 97, 3)]
    geometry = release.read("county_layer").filter("county_fips = 31").first().geometry
    parts = json.loads(geometry)["coordinates"]
    assert sorted([len(ring) - 1 for ring in part] for part in parts) == [
        [4],
        [4],
        [12, 4],
    ]
    assert all(ring[0] == ring[-1] for part in parts for ring in part)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
def test_outlines_match_reference_edge_cancellation(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    counties = defaultdict(list)
    boundaries_sql = f"FROM tract_boundaries SEMI JOIN ({geography_sql.TRACT_LENDING_MAP}) USING (shape_id)"
    for record in run_sql(boundaries_sql, data_dir).to_pylist():
        counties[record["state_fips"], record["county_fips"]].append(record["rings"])
    assert collect_sorted_rows(
        geography.county_delinquency_map(spark, data_dir).drop("avg_90_delinq")
    ) == [
        pytest.approx(
            (*county_key, len(tracts), *reference_outline_metrics(sum(tracts, [])))
        )
        for county_key, tracts in sorted(counties.items())
    ]


def test_adjacent_high_rate_tracts_form_hot_spot(spark, tmp_path):
    boundaries = [(i, 17, 31, i, [make_unit_square(i, 0)]) for i in range(13)]
    loans = [make_loan(tract_2020=i, rate_orig=9 if i < 3 else 5) for i in range(12)]
    data_dir = write_tables(tmp_path, tract_boundaries=boundaries, loan_records=loans)
    actual = collect_sorted_rows(geography.rate_hot_spots(spark, data_dir))
    assert actual[1] == (17, 31, 1, 9, 3, 9, pytest.approx(math.sqrt(11)), "hot")
    assert [row[-1] for row in actual] == ["hot"] * 2 + ["none"] * 10
    assert actual[-1][4] == 2


@pytest.mark.parametrize("street", [0, 6])
def test_hot_spots_handle_many_tracts_with_identical_geometry(spark, tmp_path, street):
    x_offsets = [0] * 300 + [*range(street)]
    data_dir = write_tables(
        tmp_path,
        tract_boundaries=[
            (i, 17, 31, i, [make_unit_square(x, 0)]) for i, x in enumerate(x_offsets)
        ],
        loan_records=[
            make_loan(tract_2020=i, rate_orig=5 + i % 7) for i in range(len(x_offsets))
        ],
    )
    expected = run_sql(geography_sql.RATE_HOT_SPOTS, data_dir)
    assert_same_rows(geography.rate_hot_spots(spark, data_dir), expected)


def test_neighbours_are_deduplicated_across_skewed_and_unskewed_vertices(
    spark, tmp_path, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    origins = [
        (x, y) for x, y in product(range(5), range(4)) for _ in range(1 + x * y % 6)
    ]
    data_dir = write_tables(
        tmp_path,
        tract_boundaries=[
            (i, 17, 31, i, [make_unit_square(*origin)])
            for i, origin in enumerate(origins)
        ],
        loan_records=[
            make_loan(tract_2020=i, rate_orig=5 + i % 7) for i in range(len(origins))
        ],
    )
    expected = run_sql(geography_sql.RATE_HOT_SPOTS, data_dir)
    assert_same_rows(geography.rate_hot_spots(spark, data_dir), expected)


def test_distinct_points_avoids_quadratic_comparisons(spark):
    # Each point appears at both latitude 0.0 and -0.0. A pairwise scan would compare 10^10 pairs.
    point_expr = "struct(double(no % 100000) AS lon, if(no < 100000, 0D, -0D) AS lat)"
    ring_expr = f"transform(sequence(id, 199999), no -> {point_expr})"
    outline_df = spark.range(1).selectExpr(f"array({ring_expr}) AS rings")
    start = time.monotonic()
    points_df = outline_df.select(polygons.distinct_points("rings").alias("points"))
    assert collect_sorted_rows(points_df.selectExpr("size(points)")) == [(100_000,)]
    assert time.monotonic() - start < 30
