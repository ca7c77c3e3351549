"""Read polygon shapefiles into a DataFrame, per the ESRI Shapefile Technical Description (1998).

A layer is a ``.shp`` geometry file and a ``.dbf`` attribute file with the same stem. One task per
layer scans the record headers and splits it into byte ranges. The ranges are then decoded in
parallel, each reading from both files, so no file has to be loaded into memory in full.
"""

import itertools
import struct
import sys
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from io import BufferedReader

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tractlens.errors import SourceError
from tractlens.schemas import COLUMN_TYPES
from tractlens.sources.filesystem import Folder, resolve_task_file_system
from tractlens.sources.workspace import create_literal_table, materialize

# Pickle this module by value so the package does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RANGE_BYTES = 8 * 1024**2

# Shapefile format constants: magic number, header size and shape type codes.
_FILE_CODE, _HEADER_BYTES = 9994, 100
_NULL_SHAPE, _POLYGON_SHAPES = 0, (5, 15, 25)

_LAYER_COLUMNS = "layer string, shp string, dbf string"
_RANGE_COLUMNS = f"{_LAYER_COLUMNS}, records_before int, start bigint, end bigint"


def read_polygons(
    spark: SparkSession, folder: str, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Read all records under the folder as ``layer``, ``record_no``, ``attributes`` and ``rings``.

    Attributes are strings keyed by uppercase field name, and rings are not reprojected. Extensions
    are case-insensitive. A missing or corrupt file raises an error that names the layer.
    """
    layers = _list_layers(Folder(spark, folder))
    range_schema = to_arrow_schema(StructType.fromDDL(_RANGE_COLUMNS))
    schema = StructType.fromDDL(
        "layer string, record_no int, attributes map<string, string>"
    )
    record_schema = to_arrow_schema(schema.add("rings", COLUMN_TYPES["rings"]))

    def split_layers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for layer in (layer for batch in batches for layer in batch.to_pylist()):
            yield pa.RecordBatch.from_pylist(
                list(_split_into_ranges(layer, range_bytes)), range_schema
            )

    def decode_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for byte_range in (
            byte_range for batch in batches for byte_range in batch.to_pylist()
        ):
            records = pa.RecordBatch.from_pydict(
                _decode_range(byte_range), record_schema
            )
            yield records.filter(records["attributes"].is_valid())

    layers_df = create_literal_table(spark, layers, _LAYER_COLUMNS).repartition(
        len(layers)
    )
    ranges_df = materialize(layers_df.mapInArrow(split_layers, _RANGE_COLUMNS))
    return ranges_df.repartition(max(ranges_df.count(), 1)).mapInArrow(
        decode_ranges, schema
    )


def _list_layers(folder: Folder) -> list[tuple[str, str, str]]:
    root = folder.qualified()
    layers = defaultdict(lambda: {"shp": [], "dbf": []})
    for name in folder.file_sizes():
        stem, _, extension = name.rpartition(".")
        if extension.lower() in ("shp", "dbf"):
            layers[stem][extension.lower()].append(f"{root}/{name}")
    if not layers:
        raise SourceError(f"There are no shapefiles in {root}.")
    if invalid := [
        stem
        for stem, paths in layers.items()
        if not len(paths["shp"]) == len(paths["dbf"]) == 1
    ]:
        raise SourceError(
            f"Each layer needs one .shp and one .dbf file, unlike {', '.join(invalid)}."
        )
    return [(stem, *paths["shp"], *paths["dbf"]) for stem, paths in layers.items()]


@contextmanager
def _opened(path: str) -> Iterator[BufferedReader]:
    file_system, resolved_path = resolve_task_file_system(path)
    with BufferedReader(file_system.open_input_file(resolved_path), 1024**2) as file:
        try:
            yield file
        except (ValueError, IndexError, struct.error) as error:
            raise ValueError(f"{path} cannot be read: {error}") from error


def _read_bytes(file: BufferedReader, offset: int, size: int) -> bytes:
    file.seek(offset)
    if len(content := file.read(size)) < size:
        raise ValueError("it is cut short")
    return content


def _split_into_ranges(layer: dict, range_bytes: int) -> Iterator[dict]:
    with _opened(layer["shp"]) as file:
        file_code, file_words = struct.unpack(">i20xi", _read_bytes(file, 0, 28))
        if file_code != _FILE_CODE:
            raise ValueError("it is not a shapefile")
        start = end = _HEADER_BYTES
        records_before = n_records = 0
        while end < 2 * file_words:
            (content_words,) = struct.unpack(">4xI", _read_bytes(file, end, 8))
            end, n_records = end + 8 + 2 * content_words, n_records + 1
            if end - start >= range_bytes or end >= 2 * file_words:
                yield layer | {
                    "records_before": records_before,
                    "start": start,
                    "end": end,
                }
                start, records_before = end, n_records
    with _opened(layer["dbf"]) as file:
        if struct.unpack("<I", _read_bytes(file, 4, 4)) != (n_records,):
            raise ValueError(
                f"it does not have one row for each of the {n_records} shapes"
            )


def _decode_range(byte_range: dict) -> dict:
    with _opened(byte_range["shp"]) as file:
        rings = _parse_rings(
            _read_bytes(
                file, byte_range["start"], byte_range["end"] - byte_range["start"]
            )
        )
    with _opened(byte_range["dbf"]) as file:
        attributes = list(
            _read_attributes(file, byte_range["records_before"], len(rings))
        )
    return {
        "layer": [byte_range["layer"]] * len(rings),
        "record_no": byte_range["records_before"] + 1 + np.arange(len(rings)),
        "attributes": attributes,
        "rings": rings,
    }


def _parse_rings(content: bytes) -> pa.Array:
    """Parse the polygon rings of consecutive records. Null shapes have no rings."""
    points = [np.zeros(0)]
    ring_sizes = [0]
    ring_counts = [0]
    offset = 0
    while offset < len(content):
        (content_words,), body_start = (
            struct.unpack_from(">4xI", content, offset),
            offset + 8,
        )
        (shape_type,) = struct.unpack_from("<i", content, body_start)
        if shape_type == _NULL_SHAPE:
            ring_counts.append(0)
        elif shape_type in _POLYGON_SHAPES:
            n_rings, n_points = struct.unpack_from("<2i", content, body_start + 36)
            ring_starts = np.frombuffer(content, "<i4", n_rings, body_start + 44)
            points.append(
                np.frombuffer(
                    content, "<f8", 2 * n_points, body_start + 44 + 4 * n_rings
                )
            )
            ring_sizes += np.diff(ring_starts, append=n_points).tolist()
            ring_counts.append(n_rings)
        else:
            raise ValueError(f"shape type {shape_type} is not a polygon")
        offset = body_start + 2 * content_words
    lon, lat = np.concatenate(points).reshape(-1, 2).T
    vertices = pa.StructArray.from_arrays([lon, lat], ["lon", "lat"])
    rings = pa.ListArray.from_arrays(np.cumsum(ring_sizes), vertices)
    return pa.ListArray.from_arrays(np.cumsum(ring_counts), rings)


def _read_attributes(
    file: BufferedReader, start_row: int, n_rows: int
) -> Iterator[dict | None]:
    """Yield the attributes of consecutive DBF rows, or None for rows marked as deleted."""
    header_bytes, row_bytes = struct.unpack("<HH", _read_bytes(file, 8, 4))
    header = _read_bytes(file, 0, header_bytes)
    fields = {}
    start = 1
    for offset in itertools.takewhile(
        lambda pos: header[pos] != 0x0D, range(32, header_bytes, 32)
    ):
        name, width = header[offset : offset + 11].split(b"\0")[0], header[offset + 16]
        fields[name.decode().upper()] = slice(start, start + width)
        start += width
    for index in range(start_row, start_row + n_rows):
        row = _read_bytes(file, header_bytes + index * row_bytes, row_bytes)
        values = {
            name: row[span].decode(errors="replace").strip()
            for name, span in fields.items()
        }
        yield None if row.startswith(b"*") else values
