"""Tests for reading shapefile boundaries and joining loan data to them. All shapes are synthetic."""

import json
import struct
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import make_loan, collect_sorted_rows, run_sql, write_tables
from tractlens.errors import SourceError
from tractlens.plans.geography import tract_lending_map
from tractlens.sources.releases import current_release
from tractlens.sources.shapefiles import read_polygons


def make_square(low: float, high: float) -> list[list[float]]:
    """Return a square as a closed clockwise ring."""
    return [[low, low], [low, high], [high, high], [high, low], [low, low]]


def write_layer(
    base_path: Path, records: list[tuple], suffix: str = "", deleted=()
) -> None:
    """Write ``(state, county, tract, rings)`` records as a shapefile; empty rings give a null shape."""
    shp_records = b""
    for record_number, (*_, rings) in enumerate(records, 1):
        body = struct.pack("<i", 5 if rings else 0)
        if rings:
            xs, ys = zip(*(point for ring in rings for point in ring))
            ring_offsets = [sum(map(len, rings[:index])) for index in range(len(rings))]
            body += struct.pack(
                "<4d2i", min(xs), min(ys), max(xs), max(ys), len(rings), len(xs)
            )
            body += struct.pack(f"<{len(rings)}i", *ring_offsets)
            body += b"".join(struct.pack("<2d", *point) for point in zip(xs, ys))
        shp_records += struct.pack(">2i", record_number, len(body) // 2) + body
    shp_header = struct.pack(">i20xi", 9994, 50 + len(shp_records) // 2) + struct.pack(
        "<2i64x", 1000, 5
    )
    base_path.parent.mkdir(parents=True, exist_ok=True)
    base_path.with_suffix(".shp").write_bytes(shp_header + shp_records)

    dbf_bytes = struct.pack("<B3xIHH20x", 3, len(records), 129, 12)
    for name, width in (("STATEFP", 2), ("COUNTYFP", 3), ("tractce", 6)):
        dbf_bytes += struct.pack("<11sc4xB15x", (name + suffix).encode(), b"C", width)
    dbf_bytes += b"\r"
    for state, county, tract, _ in records:
        dbf_bytes += f"{'*' if tract in deleted else ' '}{state:02d}{county:03d}{tract:06d}".encode()
    base_path.with_suffix(".dbf").write_bytes(dbf_bytes)


def test_holes_are_assigned_to_innermost_enclosing_exterior_ring(
    spark, tmp_path, output_dir
):
    outer_shell = make_square(0, 9)
    outer_hole = make_square(1, 8)
    inner_shell = make_square(2, 7)
    inner_hole = make_square(3, 4)
    disjoint_shell = make_square(20, 21)
    write_layer(
        tmp_path / "layer",
        [
            (
                17,
                31,
                100,
                [
                    inner_hole[::-1],
                    outer_shell,
                    disjoint_shell,
                    outer_hole[::-1],
                    inner_shell,
                ],
            )
        ],
    )
    record = read_polygons(spark, str(tmp_path)).first()
    assert record.attributes == {
        "STATEFP": "17",
        "COUNTYFP": "031",
        "TRACTCE": "000100",
    }
    tract_lending_map(
        spark, write_tables(tmp_path, loan_records=[]), str(tmp_path), output_dir
    )
    tract = current_release(spark, output_dir).read("tract_layer").first()
    assert [tract.min_lon, tract.min_lat, tract.max_lon, tract.max_lat] == [
        0,
        0,
        21,
        21,
    ]
    assert (tract.parts, tract.holes, tract.area) == (3, 2, 81 - 49 + 25 - 1 + 1)
    polygons = json.loads(tract.geometry)["coordinates"]
    assert sorted(polygons) == [
        [outer_shell[::-1], outer_hole],
        [inner_shell[::-1], inner_hole],
        [disjoint_shell[::-1]],
    ]


def test_lending_map_keeps_tracts_missing_loans_or_boundary(
    spark, tmp_path, output_dir
):
    shapes_dir = tmp_path / "shapes"
    first_layer = [
        (17, 31, 900, [make_square(8, 9)]),
        (17, 31, 100, [make_square(0, 1)]),
        (17, 31, 300, []),
    ]
    write_layer(shapes_dir / "a", first_layer, deleted=[900])
    write_layer(
        shapes_dir / "more" / "a",
        [(17, 43, 100, [make_square(2, 3)]), first_layer[1]],
        suffix="20",
    )
    loans = [
        make_loan(),
        make_loan(rate_orig=7.5),
        make_loan(tract_2020=200),
        make_loan(tract_2020=None),
    ]
    input_dir = write_tables(tmp_path, loan_records=loans)
    layer_df = tract_lending_map(spark, input_dir, str(shapes_dir), output_dir)

    actual = {
        row[1:3]: (row.loans, row.avg_rate, row.max_lon) for row in layer_df.collect()
    }
    assert actual == {
        (31, 100): (2, 7.0, 1.0),
        (31, 200): (1, 6.5, None),
        (43, 100): (0, None, 3.0),
    }
    release = current_release(spark, output_dir)
    rejected = collect_sorted_rows(
        release.read("rejected_boundaries"), "layer", "tract_2020", "reason"
    )
    assert rejected == [("a", 100, "superseded"), ("a", 300, "unusable")]
    assert collect_sorted_rows(release.read("unmapped_tracts")) == [(17, 31, 200, 1)]
    assert collect_sorted_rows(
        release.read("unplaced_loans"), "county_fips", "tract_2020"
    ) == [(31, None)]
    lines = release.read("tract_features").collect()
    features = [json.loads(line.value) for line in lines]
    features.sort(key=lambda feature: feature["properties"]["loans"])
    assert [feature["properties"]["loans"] for feature in features] == [0, 1, 2]
    assert features[1]["geometry"] is None
    assert features[2]["geometry"]["coordinates"] == [[make_square(0, 1)[::-1]]]


@pytest.mark.parametrize(
    ("extension", "end"),
    [("shp", -5), ("dbf", -5), pytest.param("shp", 100, id="between-records")],
)
def test_truncated_file_error_includes_file_name(spark, tmp_path, extension, end):
    write_layer(tmp_path / "layer", [(17, 31, 100, [make_square(0, 1)])])
    path = tmp_path / f"layer.{extension}"
    path.write_bytes(path.read_bytes()[:end])
    with pytest.raises(PySparkException, match=f"layer.{extension} cannot be read"):
        read_polygons(spark, str(tmp_path)).collect()


def test_extensions_are_case_insensitive_and_missing_dbf_error_names_layer(
    spark, tmp_path
):
    for name in ("lower", "upper", "_hidden"):
        write_layer(tmp_path / name, [(17, 31, 100, [make_square(0, 1)])])
    (tmp_path / "upper.shp").rename(tmp_path / "upper.SHP")
    layers = collect_sorted_rows(read_polygons(spark, str(tmp_path)), "layer")
    assert layers == [("_hidden",), ("lower",), ("upper",)]
    (tmp_path / "alone.shp").write_bytes((tmp_path / "lower.shp").read_bytes())
    with pytest.raises(SourceError, match="unlike alone"):
        read_polygons(spark, str(tmp_path))


def test_large_layer_is_decoded_by_multiple_tasks(spark, tmp_path):
    write_layer(
        tmp_path / "layer",
        [(17, 31, i, [make_square(i, i + 1)]) for i in range(1, 200)],
    )
    polygons_df = read_polygons(spark, str(tmp_path), range_bytes=5000)
    rows = polygons_df.withColumn("task", F.spark_partition_id()).collect()
    assert len({row.task for row in rows}) > 3
    actual = [
        (r.record_no, int(r.attributes["TRACTCE"]), r.rings[0][0].lon) for r in rows
    ]
    assert sorted(actual) == [(i, i, i) for i in range(1, 200)]


def test_sample_lending_map_counts_each_loan_with_tract_key_once(
    spark, sample_dir, output_dir
):
    tract_lending_map(spark, sample_dir, output_dir=output_dir)
    layer_pdf = current_release(spark, output_dir).read("tract_layer").toPandas()
    expected = run_sql(
        "SELECT count(state_fips + county_fips + tract_2020) FROM loan_records",
        sample_dir,
    )
    assert [(layer_pdf.loans.sum(),)] == collect_sorted_rows(expected)
    assert layer_pdf.geometry.notna().mean() > 0.9
    assert all(
        json.loads(geometry)["coordinates"] for geometry in layer_pdf.geometry.dropna()
    )
