"""File system operations that DataFrame readers and writers do not provide.

:class:`Folder` uses the session's Hadoop configuration, so it can access any storage that Spark
can. Python tasks use Arrow's file systems instead: local, HDFS, S3, GCS and Azure.
"""

import sys
import uuid
from urllib.parse import quote

from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import SparkSession

# Pickle this module by value so the package does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def resolve_task_file_system(qualified_path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a :meth:`Folder.qualified` path to an Arrow file system and path for use in tasks."""
    scheme, _, path = qualified_path.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(path, '/:@')}"
    )


class Folder:
    """A folder on a Hadoop-compatible file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._path_class = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._path_class(str(location))
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified path, which is independent of the working directory."""
        return self._files.makeQualified(self._root).toString()

    def uri(self) -> str:
        """Return the fully qualified path as a percent-encoded URI."""
        return self._files.makeQualified(self._root).toUri().toString()

    def is_file(self) -> bool:
        """Return whether the path is a regular file rather than a folder."""
        return self._files.isFile(self._root)

    def is_empty(self) -> bool:
        """Return whether the folder, which must exist, is empty apart from entries Spark skips."""
        statuses = self._files.listStatus(self._root)
        return all(
            status.getPath().getName().startswith(("_", ".")) for status in statuses
        )

    def has(self, name: str) -> bool:
        """Return whether the folder contains a file or subfolder with this name."""
        return self._files.exists(self._path(name))

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self._files.exists(self._root):
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._root)
        )

    def size(self) -> int:
        """Return the size in bytes of the regular file at this path."""
        return self._files.getFileStatus(self._root).getLen()

    def parquet_rows(self) -> int:
        """Read the row count from the footer of the Parquet file at this path."""
        input_file_class = getattr(
            self._jvm, "org.apache.parquet.hadoop.util.HadoopInputFile"
        )
        reader_class = getattr(self._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
        reader = reader_class.open(
            input_file_class.fromPath(self._root, self._files.getConf())
        )
        try:
            return reader.getRecordCount()
        finally:
            reader.close()

    def file_sizes(self) -> dict[str, int]:
        """List all files recursively, including hidden ones, and return sizes by relative path."""
        sizes, pending = {}, [("", self._root)]
        while pending:
            prefix, folder = pending.pop()
            for status in self._files.listStatus(folder):
                name = prefix + status.getPath().getName()
                if status.isDirectory():
                    pending.append((f"{name}/", status.getPath()))
                else:
                    sizes[name] = status.getLen()
        return dict(sorted(sizes.items()))

    def read_text(self, name: str) -> str:
        """Read a small file as UTF-8 text."""
        stream = self._files.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        """Create a small text file atomically. Return False if it already exists."""
        return self.create_file(name, text.encode())

    def create_file(self, name: str, content: bytes) -> bool:
        """Create a small file atomically via a rename. Return False if it already exists."""
        temp_path = self._path(f".{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        return not self.has(name) and self._files.rename(temp_path, self._path(name))

    def remove(self) -> None:
        """Delete the folder recursively. Only call this on folders created by the current run."""
        self._files.delete(self._root, True)

    def _path(self, name: str):
        return self._path_class(self._root, name)
