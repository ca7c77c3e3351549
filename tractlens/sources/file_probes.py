"""Validate that the files in a delivery are readable by Spark.

Spark's readers fail the whole job on a single corrupt archive, and silently skip files whose names
start with a dot or an underscore. Tasks therefore test-decompress each archive once and copy hidden
files to the shared folder. No other files are opened here.
"""

import bz2
import gzip
import re
import shutil
import sys
import uuid
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import SparkSession

from tractlens.sources.filesystem import Folder, resolve_task_file_system
from tractlens.sources.workspace import create_literal_table, new_temp_path

# Pickle this module by value so the package does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FILE_COLUMNS = "file_name string, path string, problem string"

_CSV_NAME = re.compile(r".*\.csv(\.gz|\.bz2)?", re.IGNORECASE | re.DOTALL)
_DECOMPRESSORS = {"gz": gzip.open, "bz2": bz2.open}
_CHUNK_BYTES = 1024**2


class DeliveredFile(NamedTuple):
    """A file's name relative to its delivery, its read path, and the reason if it is unreadable."""

    file_name: str
    path: str
    problem: str | None = None


def probe_files(spark: SparkSession, folder: str) -> list[DeliveredFile]:
    """List the folder recursively and return every file with its validation result."""
    delivery = Folder(spark, folder)
    root = delivery.qualified()
    resolved = []
    to_probe = []
    for name, size in delivery.file_sizes().items():
        file = DeliveredFile(name, f"{root}/{name}")
        if not _CSV_NAME.fullmatch(name):
            resolved.append(file._replace(problem="not named as a CSV file"))
        elif not size:
            resolved.append(file._replace(problem="no content"))
        else:
            needs_probe = _is_hidden(name) or _get_suffix(name) in _DECOMPRESSORS
            (to_probe if needs_probe else resolved).append(file)
    if not to_probe:
        return resolved
    staging_dir = Folder(spark, new_temp_path(spark, "copies")).qualified()

    def probe_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                file | _probe_file(file["path"], staging_dir)
                for file in batch.to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(rows, batch.schema)

    files_df = create_literal_table(spark, to_probe, FILE_COLUMNS).repartition(
        len(to_probe)
    )
    probed = files_df.mapInArrow(probe_batches, FILE_COLUMNS).collect()
    return [*resolved, *map(DeliveredFile._make, probed)]


def _get_suffix(name: str) -> str:
    return name.rpartition(".")[2].lower()


def _is_hidden(name: str) -> bool:
    return name.rpartition("/")[2].startswith((".", "_"))


def _probe_file(path: str, staging_dir: str) -> dict:
    """Return the ``problem`` of a corrupt archive, or copy a hidden file and return its new ``path``."""
    source_fs, source_path = resolve_task_file_system(path)
    with source_fs.open_input_file(source_path) as file:
        if _get_suffix(path) in _DECOMPRESSORS and (
            error := _find_archive_error(file, _get_suffix(path))
        ):
            return {"problem": f"damaged: {error}"}
        if not _is_hidden(path):
            return {}
        (target_fs, folder), name = (
            resolve_task_file_system(staging_dir),
            f"{uuid.uuid4().hex}.{_get_suffix(path)}",
        )
        target_fs.create_dir(folder)
        file.seek(0)
        with target_fs.open_output_stream(
            f"{folder}/{name}", compression=None
        ) as target_file:
            shutil.copyfileobj(file, target_file, _CHUNK_BYTES)
    return {"path": f"{staging_dir}/{name}"}


def _find_archive_error(archive: pa.NativeFile, suffix: str) -> Exception | None:
    try:
        with _DECOMPRESSORS[suffix](archive) as stream:
            while stream.read(_CHUNK_BYTES):
                continue
    except (EOFError, gzip.BadGzipFile, zlib.error) as error:
        return error
    except OSError as error:
        # bz2 signals corruption only through this message. Any other OSError is a storage failure.
        if "Invalid data stream" not in str(error):
            raise
        return error
    return None
