"""Binary shard files written by tasks and committed through a manifest.

Each task writes to a unique temporary file and renames it on completion. The final name includes a
content hash, so a retried or speculative attempt finds the existing file and never overwrites it.
The manifest is written last, and readers open only the files it lists.
"""

import hashlib
import json
import uuid
from collections.abc import Iterable

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from tractlens.errors import PublishError, SourceError
from tractlens.sources.filesystem import Folder, resolve_task_file_system

MANIFEST = "manifest.jsonl"

_BUFFER_BYTES = 1024**2


class ShardFolder:
    """A folder handle that is created on the driver and can also be used on executors."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = Folder(spark, location).qualified()

    def draft(self) -> "DraftFile":
        """Open a new temporary file for writing."""
        return DraftFile(*resolve_task_file_system(self.location))

    def open(self, name: str) -> pa.NativeFile:
        """Open a file for random-access reads."""
        filesystem, path = resolve_task_file_system(self.location)
        return filesystem.open_input_file(f"{path}/{name}")


class DraftFile:
    """An in-progress temporary file. ``size`` is the number of bytes written so far."""

    def __init__(self, filesystem: fs.FileSystem, folder: str):
        filesystem.create_dir(folder)
        self._files, self._folder = filesystem, folder
        self._path = f"{folder}/.{uuid.uuid4().hex}.open"
        self._stream = filesystem.open_output_stream(self._path, None, _BUFFER_BYTES)
        self._digest = hashlib.sha256()
        self.size = 0

    def write(self, content: bytes) -> None:
        """Append bytes."""
        self._stream.write(content)
        self._digest.update(content)
        self.size += len(content)

    def finish(self, stem: str, extension: str) -> dict:
        """Move the file to its final name and return its ``file``, ``bytes`` and ``sha256``."""
        self._stream.close()
        digest = self._digest.hexdigest()
        name = f"{stem}-{digest[:12]}{extension}"
        if self._files.get_file_info(f"{self._folder}/{name}").is_file:
            self._files.delete_file(self._path)
        else:
            self._files.move(self._path, f"{self._folder}/{name}")
        return {"file": name, "bytes": self.size, "sha256": digest}


def prepare_output_folder(spark: SparkSession, location: str) -> ShardFolder:
    """Return the output folder, or raise if it has a manifest. Uncommitted files are harmless."""
    if Folder(spark, location).has(MANIFEST):
        raise PublishError(f"{location} already holds a committed set of files.")
    return ShardFolder(spark, location)


def commit_manifest(
    spark: SparkSession, location: str, entries: Iterable[dict]
) -> None:
    """Publish the files atomically by writing a manifest with one line per file."""
    lines = "".join(f"{json.dumps(entry)}\n" for entry in entries)
    if not Folder(spark, location).create_text(MANIFEST, lines):
        raise PublishError(f"Another run committed to {location} first.")


def read_manifest(spark: SparkSession, location: str, columns: str) -> DataFrame:
    """Read the manifest, repartitioned so that each committed file gets its own task."""
    if not Folder(spark, location).has(MANIFEST):
        raise SourceError(
            f"{location} has no manifest, so nothing was committed to it."
        )
    entries = spark.read.json(f"{location}/{MANIFEST}", columns, mode="FAILFAST")
    return entries.repartition(max(entries.count(), 1))
