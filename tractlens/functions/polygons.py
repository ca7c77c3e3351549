"""Polygons as ``lon``/``lat`` rings. Exterior rings are clockwise and holes counterclockwise."""

import json
import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Pickle this module by value so the package does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BOX_SIDES = ("min_lon", "min_lat", "max_lon", "max_lat")

_Point = tuple[float, float]


def are_valid_rings(rings: str) -> Column:
    """Check that rings are present and each is closed, with at least four points, all finite."""
    is_finite = "coalesce(abs(point.lon) + abs(point.lat) < double('inf'), false)"
    is_closed = "get(ring, 0) = try_element_at(ring, -1)"
    is_valid = f"size(ring) >= 4 AND {is_closed} AND forall(ring, point -> {is_finite})"
    return F.expr(
        f"(size({rings}) > 0 AND forall({rings}, ring -> {is_valid})) IS TRUE"
    )


def measure_rings(rings: str) -> dict[str, Column]:
    """Return columns for the ``parts`` and ``holes`` counts, the ``area`` and the bounding box."""
    x, y = (f"(ring[no{{}}].{axis} - ring[0].{axis})".format for axis in ("lon", "lat"))
    shoelace_step = f"total + ({x('')} * {y(' - 1')} - {x(' - 1')} * {y('')}) / 2"
    area = f"aggregate(sequence(1, size(ring) - 1), 0D, (total, no) -> {shoelace_step})"
    areas = F.expr(f"transform({rings}, ring -> {area})")
    points = F.flatten(rings)
    bounds = (
        agg(points[axis])
        for agg in (F.array_min, F.array_max)
        for axis in ("lon", "lat")
    )
    return {
        "parts": F.array_size(F.filter(areas, lambda ring_area: ring_area > 0)),
        "holes": F.array_size(F.filter(areas, lambda ring_area: ring_area < 0)),
        "area": F.aggregate(areas, F.lit(0.0), lambda acc, ring_area: acc + ring_area),
        **dict(zip(BOX_SIDES, bounds)),
    }


def distinct_points(rings: str) -> Column:
    """Return the distinct points across all rings.

    Deduplicates by sorting, since ``array_distinct`` compares structs pairwise.
    """
    sorted_points = (
        f"sort_array(transform(flatten({rings}), it -> {_normalise_point('it')}))"
    )
    deduplicated = "filter(points, (it, no) -> NOT it <=> get(points, no - 1))"
    # Bind the sorted array to a lambda argument so the sort is evaluated only once.
    return F.expr(f"transform(array({sorted_points}), points -> {deduplicated})[0]")


def edges(rings: str) -> Column:
    """Return the directed ring edges from ``tail`` to ``head``, excluding zero-length edges."""
    edge = f"struct({_normalise_point('ring[no - 1]')} AS tail, {_normalise_point('ring[no]')} AS head)"
    ring_edges = f"transform({rings}, ring -> transform(sequence(1, size(ring) - 1), no -> {edge}))"
    return F.expr(f"filter(flatten({ring_edges}), it -> it.tail <> it.head)")


def assemble_rings(edges: str) -> Column:
    """Assemble directed edges into closed ``rings`` with no repeated vertices.

    Every vertex must have equal in-degree and out-degree. ``pieces`` is the number of connected
    components, where rings are connected if they share a vertex.
    """
    schema = StructType.fromDDL(
        "rings array<array<struct<lon: double, lat: double>>>, pieces bigint"
    )
    arrow_type = to_arrow_type(schema)

    def convert(shapes: pa.Array) -> pa.Array:
        def to_points(endpoints: pa.StructArray) -> Iterator[_Point]:
            return zip(*(axis.to_numpy().tolist() for axis in endpoints.flatten()))

        ring_sets = (
            _trace_closed_rings(zip(*map(to_points, shape.values.flatten())))
            for shape in shapes
        )
        return pa.array(
            [(rings, _count_connected_components(rings)) for rings in ring_sets],
            arrow_type,
        )

    return F.arrow_udf(convert, schema)(edges)


def to_geojson(rings: str) -> Column:
    """Convert valid rings to a GeoJSON MultiPolygon.

    Each hole is assigned to the smallest exterior ring that encloses it.
    """

    def convert(shapes: pa.Array) -> pa.Array:
        def to_points(ring: pa.ListScalar) -> np.ndarray:
            return np.column_stack(ring.values.flatten())

        geojson = [
            _to_multipolygon([*map(to_points, shape)]) if shape.is_valid else None
            for shape in shapes
        ]
        return pa.array(geojson, pa.string())

    return F.arrow_udf(convert, "string")(rings)


def _normalise_point(point: str) -> str:
    """Return SQL that normalises -0.0 coordinates to 0.0 by adding zero."""
    return f"struct({point}.lon + 0 AS lon, {point}.lat + 0 AS lat)"


def _trace_closed_rings(
    directed_edges: Iterable[tuple[_Point, _Point]],
) -> list[list[_Point]]:
    """Traverse the edges, extracting a ring whenever the current path revisits a vertex."""
    adjacency, rings = defaultdict(list), []
    for tail, head in directed_edges:
        adjacency[tail].append(head)
    for start in list(adjacency):
        path, on_path = [start], {start}
        while adjacency[path[-1]]:
            point = adjacency[path[-1]].pop()
            if point in on_path:
                cycle_start = path.index(point)
                rings.append([*path[cycle_start:], point])
                on_path.difference_update(path[cycle_start:])
                del path[cycle_start:]
            path.append(point)
            on_path.add(point)
    return rings


def _count_connected_components(rings: list[list[_Point]]) -> int:
    rings_by_point = defaultdict(list)
    unvisited = set(range(len(rings)))
    num_components = 0
    for idx, ring in enumerate(rings):
        for point in ring:
            rings_by_point[point].append(idx)
    while unvisited:
        stack = [unvisited.pop()]
        num_components = num_components + 1
        while stack:
            ring = rings[stack.pop()]
            adjacent = unvisited & {
                idx for point in ring for idx in rings_by_point.pop(point, ())
            }
            unvisited -= adjacent
            stack += adjacent
    return num_components


def _to_multipolygon(rings: list[np.ndarray]) -> str:
    """Serialise rings, given in any order, reversing their winding order as GeoJSON requires."""
    exteriors = sorted(
        (ring for ring in rings if _signed_area(ring) < 0),
        key=_signed_area,
        reverse=True,
    )
    polygons = [[exterior] for exterior in exteriors]
    for hole in (ring for ring in rings if _signed_area(ring) > 0):
        edge_midpoint = hole[:2].mean(axis=0)
        enclosing = next(
            (shape for shape in polygons if _encloses(shape[0], edge_midpoint)), None
        )
        if enclosing is None:
            polygons.append([hole[::-1]])
        else:
            enclosing.append(hole)
    coordinates = [[ring[::-1].tolist() for ring in polygon] for polygon in polygons]
    return json.dumps(
        {"type": "MultiPolygon", "coordinates": coordinates}, separators=(",", ":")
    )


def _signed_area(ring: np.ndarray) -> float:
    """Return the signed area of a ring, which is negative if the ring is clockwise."""
    x, y = (ring - ring[:1]).T
    return (x[:-1] @ y[1:] - x[1:] @ y[:-1]) / 2


def _encloses(ring: np.ndarray, point: np.ndarray) -> bool:
    start, end = ring[:-1] - point, ring[1:] - point
    crosses_latitude = (start[:, 1] > 0) != (end[:, 1] > 0)
    is_east = (start[:, 0] * end[:, 1] > end[:, 0] * start[:, 1]) == (
        end[:, 1] > start[:, 1]
    )
    return np.count_nonzero(crosses_latitude & is_east) % 2 == 1
